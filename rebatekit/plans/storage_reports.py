"""Jobs over the storage layer itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_table_columns

REQUEST_LISTING_COLUMNS = ["request_id", "customer_name", "created_at"]


def fund_request_columns(spark: SparkSession, root: str) -> DataFrame:
    """Request id, customer and creation time of every stored fund request."""
    return read_table_columns(spark, root, "fund_requests", REQUEST_LISTING_COLUMNS)
