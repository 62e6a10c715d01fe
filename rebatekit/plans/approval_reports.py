"""Fund-request jobs over the stored requests and the approval decision log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import approvals
from ..sources.tables import STATUS_COLUMNS, Tables, materialize, work_path


def validate_decisions(spark: SparkSession, root: str) -> DataFrame:
    """Every logged decision with whether it is valid and the status it sets."""
    return approvals.validate_decisions(Tables(spark, root).approval_decisions)


def apply_approval_decisions(spark: SparkSession, root: str,
                             out_path: str | None = None) -> DataFrame:
    """Requests with every valid decision applied; the new table is written to a new location.

    Decisions for unknown requests and invalid decisions are written beside it
    (``errors`` and ``invalid``).
    """
    t = Tables(spark, root)
    updated, unknown, invalid = approvals.apply_decisions(t.fund_requests,
                                                          t.approval_decisions)
    base = out_path or work_path(spark, "fund_requests")
    unknown.write.parquet(base + "-errors")
    invalid.write.parquet(base + "-invalid")
    return materialize(updated, base).select("request_id", *STATUS_COLUMNS)


def request_board(spark: SparkSession, root: str) -> DataFrame:
    """Fund requests newest first, missing statuses shown as Pending."""
    return approvals.request_board(Tables(spark, root).fund_requests).select(
        "position", "request_id", "customer_name", "request_date", "amount_requested",
        *STATUS_COLUMNS, "created_at")


def route_requests(spark: SparkSession, root: str) -> DataFrame:
    """Who is notified after each submission and valid decision."""
    t = Tables(spark, root)
    return approvals.route(t.fund_requests, t.approval_decisions)


def render_fund_requests(spark: SparkSession, root: str, out_path: str | None = None
                         ) -> DataFrame:
    """Each request's document after all decisions, stored in its document column."""
    t = Tables(spark, root)
    updated, _, _ = approvals.apply_decisions(t.fund_requests, t.approval_decisions)
    rendered = approvals.render_requests(updated, t.company_profiles)
    stored = materialize(rendered.withColumn("document", F.encode("html", "UTF-8")),
                         out_path or work_path(spark, "fund_requests"))
    return stored.select("request_id", "html")
