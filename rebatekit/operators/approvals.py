"""Fund requests through four approvers.

A request carries one status column per role. A decision is (request, role,
action); only the four roles and the actions ``approve`` / ``reject`` are valid,
case and spaces included. For each request and role, the valid decision with
the greatest (decided_at, decision_id) sets that role's status, so decisions
may arrive in any order and replays change nothing. Approval order between
roles is not enforced.

Routing: a submission notifies the Manager; a decision by a
role notifies the next role whether it approved or rejected; the last role's
approval notifies finance and its rejection notifies nobody.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import html_text
from ..sources.numbering import next_id, number_rows
from ..sources.tables import FUND_REQUEST_FIELDS, STATUS_COLUMNS

# The approval roles in order, with the status column each one sets.
ROLE_STATUS = {
    "Manager": "manager_status",
    "BrandManager": "brand_manager_status",
    "MarketingHead": "marketing_head_status",
    "HeadOfSales": "head_of_sales_status",
}
ROLES = list(ROLE_STATUS)
NEXT_ROLE = {"Manager": "BrandManager", "BrandManager": "MarketingHead",
             "MarketingHead": "HeadOfSales"}
ACTION_STATUS = {"approve": "Approved", "reject": "Rejected"}
FINANCE = "finance"
PLACEHOLDER_EMAIL = "approver@example.com"


def validate_decisions(decisions: DataFrame) -> DataFrame:
    """Every decision with ``valid`` and the ``status`` it sets (NULL when invalid)."""
    valid = F.coalesce(F.col("role").isin(*ROLES) & F.col("action").isin(*ACTION_STATUS),
                       F.lit(False))
    status = F.when(valid & (F.col("action") == "approve"), "Approved").when(
        valid & (F.col("action") == "reject"), "Rejected")
    return decisions.withColumn("valid", valid).withColumn("status", status)


def latest_statuses(decisions: DataFrame) -> DataFrame:
    """Per request, each role's latest valid decision as struct(decided_at, decision_id, status).

    One grouped aggregation; it is also the state of the streaming form.
    """
    valid = validate_decisions(decisions).filter("valid")
    aggs = [F.max(F.when(F.col("role") == role,
                         F.struct("decided_at", "decision_id", "status"))).alias(column)
            for role, column in ROLE_STATUS.items()]
    return valid.groupBy("request_id").agg(*aggs)


def apply_statuses(requests: DataFrame, latest: DataFrame) -> DataFrame:
    """Requests with each role's status replaced by its latest decision, else as stored."""
    renamed = latest.select("request_id", *[F.col(c).alias(f"_new_{c}") for c in STATUS_COLUMNS])
    joined = requests.join(renamed, "request_id", "left")
    out = [F.coalesce(F.col(f"_new_{c}.status"), F.col(c)).alias(c) if c in STATUS_COLUMNS
           else F.col(c) for c in requests.columns]
    return joined.select(*out)


def apply_decisions(requests: DataFrame, decisions: DataFrame
                    ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply all valid decisions.

    Returns (new requests, decisions for unknown requests, invalid decisions).
    """
    checked = validate_decisions(decisions)
    updated = apply_statuses(requests, latest_statuses(decisions))
    unknown = (checked.filter("valid")
               .join(requests.select("request_id"), "request_id", "left_anti")
               .withColumn("error", F.lit("unknown request")))
    invalid = checked.filter(~F.col("valid"))
    return updated, unknown, invalid


def request_board(requests: DataFrame) -> DataFrame:
    """Requests newest first without documents; a NULL or empty status reads ``Pending``."""
    shown = requests.select(
        "request_id", *FUND_REQUEST_FIELDS,
        *[F.when(F.coalesce(F.col(c), F.lit("")) == "", F.lit("Pending")).otherwise(F.col(c))
          .alias(c) for c in STATUS_COLUMNS], "created_at")
    return number_rows(shown, [F.col("created_at").desc_nulls_last(),
                               F.col("request_id").asc_nulls_last()])


def submit_requests(requests: DataFrame, submissions: DataFrame, as_of: dt.datetime,
                    order: list) -> tuple[DataFrame, DataFrame]:
    """New request rows for non-empty submissions; all nine fields blank is rejected."""
    blank = None
    for f in FUND_REQUEST_FIELDS:
        cond = F.coalesce(F.col(f).cast("string"), F.lit("")) == ""
        blank = cond if blank is None else blank & cond
    rejected = submissions.filter(blank).withColumn("reason", F.lit("empty submission"))
    accepted = submissions.filter(~blank)
    numbered = number_rows(accepted, order, name="request_id",
                           start=next_id(requests, "request_id"))
    stamp = F.lit(as_of.replace(tzinfo=None)).cast("timestamp_ntz")
    rows = numbered.select(
        "request_id", *FUND_REQUEST_FIELDS,
        *[F.lit(None).cast("string").alias(c) for c in STATUS_COLUMNS],
        F.lit(None).cast("binary").alias("document"), stamp.alias("created_at"))
    return rows.select(*requests.columns), rejected


def route(requests: DataFrame, decisions: DataFrame) -> DataFrame:
    """Who is notified after each submission and each valid decision."""
    submissions = requests.select(
        "request_id", F.lit("submission").alias("event"),
        F.lit(None).cast("bigint").alias("decision_id"), F.lit(None).cast("string").alias(
            "from_role"), F.lit(None).cast("string").alias("status"),
        F.lit("Manager").alias("to_role"))
    nxt = F.create_map(*[x for k, v in NEXT_ROLE.items() for x in (F.lit(k), F.lit(v))])
    to_role = (F.when(F.col("role") == "HeadOfSales",
                      F.when(F.col("status") == "Approved", F.lit(FINANCE)))
               .otherwise(F.try_element_at(nxt, F.col("role"))))
    decided = (validate_decisions(decisions).filter("valid")
               .select("request_id", F.lit("decision").alias("event"), "decision_id",
                       F.col("role").alias("from_role"), "status", to_role.alias("to_role"))
               .filter(F.col("to_role").isNotNull()))
    return submissions.unionByName(decided)


def _usable(col: Column) -> Column:
    return F.when(col.isNotNull() & (col != "") & (col != PLACEHOLDER_EMAIL), col)


def resolve_approvers(routed: DataFrame, configured: dict[str, str | None],
                      directory: DataFrame | None = None) -> DataFrame:
    """Attach an address: the configured one, else the role directory's, else the placeholder.

    A configured address counts only when it is not NULL, empty or the
    placeholder itself. ``directory`` has columns (role, email); the lowest
    address per role is used.
    """
    spark = routed.sparkSession
    config = spark.createDataFrame(
        [(role, addr) for role, addr in configured.items()], "to_role string, configured string")
    resolved = routed.join(F.broadcast(config), "to_role", "left")
    fallback = F.lit(None).cast("string")
    if directory is not None:
        firsts = (directory.filter(_usable(F.col("email")).isNotNull())
                  .groupBy(F.col("role").alias("to_role")).agg(F.min("email").alias("_dir")))
        resolved = resolved.join(firsts, "to_role", "left")
        fallback = F.col("_dir")
    email = F.coalesce(_usable(F.col("configured")), fallback, F.lit(PLACEHOLDER_EMAIL))
    return resolved.withColumn("email", email)


def outbox(resolved: DataFrame, base_url: str, finance_email: str | None) -> DataFrame:
    """Outgoing messages: recipient, subject, approve and reject links, attachment name.

    Finance messages are dropped when no finance address is set.
    """
    is_finance = F.col("to_role") == FINANCE
    rid = F.col("request_id").cast("string")

    def link(action: str) -> Column:
        return F.when(~is_finance, F.concat(
            F.lit(base_url.rstrip("/") + "/representatives/approval/"), rid, F.lit("/"),
            F.col("to_role"), F.lit("/" + action)))

    subject = F.when(is_finance, F.concat(F.lit("Fund request "), rid,
                                          F.lit(" approved for payment"))).otherwise(
        F.concat(F.lit("Fund request "), rid, F.lit(" awaits your approval")))
    kept = resolved if finance_email else resolved.filter(~is_finance)
    return kept.select("request_id", "decision_id", F.col("email").alias("recipient"),
                       subject.alias("subject"), link("approve").alias("approve_link"),
                       link("reject").alias("reject_link"),
                       F.concat(F.lit("request_"), rid, F.lit(".pdf")).alias("attachment"))


REQUEST_TEMPLATE = (
    "<!DOCTYPE html><html><head><meta charset=\"utf-8\"><title>Fund request %s</title></head>"
    "<body><header><h1>%s</h1></header><h2>Fund request %s</h2><table>"
    "<tr><th>PSR manager</th><td>%s</td></tr><tr><th>Brand manager</th><td>%s</td></tr>"
    "<tr><th>Brands</th><td>%s</td></tr><tr><th>Customer information</th><td>%s</td></tr>"
    "<tr><th>Customer</th><td>%s</td></tr><tr><th>Request date</th><td>%s</td></tr>"
    "<tr><th>Amount requested</th><td>%s</td></tr><tr><th>Details</th><td>%s</td></tr>"
    "<tr><th>Card</th><td>%s</td></tr></table><h2>Approvals</h2><table>"
    "<tr><th>Manager</th><td>%s</td></tr><tr><th>Brand manager</th><td>%s</td></tr>"
    "<tr><th>Marketing head</th><td>%s</td></tr><tr><th>Head of sales</th><td>%s</td></tr>"
    "</table></body></html>"
)


def render_requests(requests: DataFrame, companies: DataFrame) -> DataFrame:
    """Each request's HTML document from the lowest-id company, its fields and its statuses."""
    header = (companies.orderBy(F.col("company_id").asc_nulls_last()).limit(1)
              .select("registered_company_name").scalar())

    def entered(c: str) -> Column:
        text = F.date_format(c, "yyyy-MM-dd") if c == "request_date" else F.col(c)
        return html_text(F.when(F.coalesce(text, F.lit("")) != "", text))

    rid = html_text(F.col("request_id").cast("string"))
    html = F.format_string(
        REQUEST_TEMPLATE, rid, html_text(header), rid,
        *[entered(c) for c in FUND_REQUEST_FIELDS],
        *[html_text(F.col(c), "Pending") for c in STATUS_COLUMNS])
    return requests.withColumn("html", html)


def fetch_documents(table: DataFrame, ids: DataFrame, id_column: str) -> DataFrame:
    """One row per distinct requested id: found, and the stored document (NULL when absent)."""
    requested = ids.select(id_column).distinct()
    # Only requested documents move, whichever way the joins are run.
    stored = table.join(requested, id_column, "left_semi").select(
        id_column, "document", F.lit(True).alias("found"))
    return (requested.join(stored, id_column, "left")
            .select(id_column, F.coalesce("found", F.lit(False)).alias("found"), "document"))
