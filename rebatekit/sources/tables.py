"""Stored tables: schemas, readers and writers.

Every table is a folder (or single file) of Parquet under a root path that the
caller passes in. Readers always apply the declared schema, so a job never
depends on schema inference and column pruning reaches the scan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_B = T.BooleanType()
_L = T.LongType()
_I = T.IntegerType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CUSTOMER_TEXT_FIELDS = [
    "customer_name", "company_name", "trading_as", "physical_address", "postal_address",
    "telephone_number", "fax_number", "finance_contact", "finance_email", "buyer_name",
    "buyer_email", "company_cc", "vat_number", "payment_method", "bank_name", "branch_name",
    "branch_code", "bank_account", "internal_account", "rep_name",
]
CUSTOMER_FLAGS = ["target_based", "tier_based", "adhoc_based", "is_group"]

LEDGER_COLUMNS = [
    "transaction_number", "delivered_qty", "sep", "transaction_date", "transaction_type",
    "invoice_number", "customer_name", "product", "ssd_sra", "supplier", "line_total",
]

SCHEMAS: dict[str, T.StructType] = {
    "delivery_ledger": _schema(
        ("transaction_number", _I), ("delivered_qty", _I), ("sep", T.DecimalType(10, 2)),
        ("transaction_date", T.DateType()), ("transaction_type", _S), ("invoice_number", _S),
        ("customer_name", _S), ("product", _S), ("ssd_sra", _S), ("supplier", _S),
        ("line_total", T.DecimalType(10, 2)),
    ),
    "upload_cells": _schema(
        ("received_at", _TS), ("file_path", _S), ("feed", _S), ("parent_customer_id", _L),
        ("row_no", _I), ("col_no", _I), ("header", _S), ("kind", _S), ("text_value", _S),
        ("number_value", T.DoubleType()), ("bool_value", _B),
    ),
    "upload_deliveries": _schema(
        ("file_path", _S), ("received_at", _TS), ("feed", _S), ("row_count", _I),
    ),
    "workbook_files": _schema(
        ("file_path", _S), ("received_at", _TS), ("content", T.BinaryType()),
    ),
    "accounts": _schema(
        ("customer_id", _L), *[(c, _S) for c in CUSTOMER_TEXT_FIELDS],
        *[(c, _B) for c in CUSTOMER_FLAGS],
    ),
    "store_links": _schema(("parent_customer_id", _L), ("member_name", _S)),
    "wholesalers": _schema(("wholesaler_id", _L), ("wholesaler_name", _S), ("fees_status", _S)),
    "fee_targets": _schema(
        ("id", _L), ("customer_name", _S), ("target", T.DecimalType(18, 2)),
        ("data_fee", T.DecimalType(5, 2)),
    ),
    "fee_tiers": _schema(
        ("id", _L), ("tier_name", _S), ("minimum_purchase", T.DecimalType(10, 2)),
        ("tier_percentage", T.DecimalType(5, 2)), ("created_at", _TS), ("updated_at", _TS),
    ),
    "adhoc_rules": _schema(
        ("id", _L), ("product", _S), ("quantity_to_qualify", _I),
        ("data_fee", T.DecimalType(5, 2)), ("created_at", _TS), ("updated_at", _TS),
    ),
    "catalogue": _schema(
        ("product_id", _L), ("product_name", _S), ("nappi_code", _S),
        ("price_excl_vat", T.DecimalType(10, 2)), ("is_brand_a", _B), ("is_brand_b", _B),
        ("basket", _S),
    ),
    "company_profiles": _schema(
        ("company_id", _L), ("registered_company_name", _S), ("trading_as", _S),
        ("physical_address", _S), ("telephone_number", _S), ("finance_contact_person", _S),
        ("finance_email_address", _S), ("vat_number", _S),
    ),
    "fund_requests": _schema(
        ("request_id", _L), ("psr_manager_name", _S), ("brand_manager", _S), ("brands", _S),
        ("customer_information", _S), ("customer_name", _S), ("request_date", T.DateType()),
        ("amount_requested", _S), ("details_of_request", _S), ("card_information", _S),
        ("manager_status", _S), ("brand_manager_status", _S), ("marketing_head_status", _S),
        ("head_of_sales_status", _S), ("document", T.BinaryType()), ("created_at", _TS),
    ),
    "approval_decisions": _schema(
        ("decision_id", _L), ("decided_at", _TS), ("request_id", _L), ("role", _S),
        ("action", _S),
    ),
    "invoices": _schema(
        ("invoice_id", _L), ("invoice_number", _S), ("customer_name", _S),
        ("invoice_date", _TS), ("total_amount", T.DecimalType(18, 2)), ("rep_name", _S),
        ("document", T.BinaryType()),
    ),
}

# The nine fields a fund request is submitted with, and its four approval statuses.
FUND_REQUEST_FIELDS = [
    "psr_manager_name", "brand_manager", "brands", "customer_information", "customer_name",
    "request_date", "amount_requested", "details_of_request", "card_information",
]
STATUS_COLUMNS = [
    "manager_status", "brand_manager_status", "marketing_head_status", "head_of_sales_status",
]


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``name`` if only that exists, else ``name.parquet``."""
    folder = f"{root.rstrip('/')}/{name}"
    single = f"{folder}.parquet"
    return folder if table_exists(spark, folder) and not table_exists(spark, single) else single


def read_table(spark: SparkSession, root: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Scan a stored table with its declared schema; ``columns`` prunes the read."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(spark, root, name))
    return df.select(*columns) if columns else df


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, root).accounts``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for tables a job writes, under the session's checkpoint folder.

    The checkpoint folder is the shared location the cluster names for lineage
    cuts and job output; a machine-local temporary folder would not survive the
    loss of an executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext._jsc.sc().getCheckpointDir()
        base = base.get() if base.isDefined() else None
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs "
                           "that write tables")
    return f"{base.rstrip('/')}/rebatekit/{name}-{uuid.uuid4().hex[:12]}"


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty Parquet table at ``path`` if nothing is stored there yet."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm_path))


def read_table_columns(spark: SparkSession, root: str, name: str, columns: list[str]) -> DataFrame:
    """Scan ``columns`` of a stored table, creating it empty with its schema if missing.

    An existing table is never altered. Only the declared tables can be created.
    """
    path = table_path(spark, root, name)
    if not table_exists(spark, path):
        if name not in SCHEMAS:
            raise ValueError(f"no schema is declared for table {name!r}")
        ensure_table(spark, path, SCHEMAS[name])
    return read_table(spark, root, name, columns)


def append_rows(df: DataFrame, path: str) -> None:
    """Append ``df`` to the Parquet table at ``path`` (created on first append)."""
    df.write.mode("append").parquet(path)


def append_new_rows(df: DataFrame, path: str, key: list[str]) -> None:
    """Append the rows whose ``key`` the table at ``path`` lacks, so that a repeated run adds none."""
    spark = df.sparkSession
    if table_exists(spark, path):
        stored = spark.read.schema(df.schema).parquet(path).select(*key).distinct()
        df = df.join(stored, key, "left_anti").select(*df.columns)
    append_rows(df, path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to ``path`` and return the stored copy.

    Later steps read the stored copy, so nothing upstream is recomputed and the
    lineage is cut at a shared, durable location.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def durable_checkpoint(df: DataFrame, name: str = "checkpoint") -> DataFrame:
    """Compute ``df`` once, store it as Parquet in the shared checkpoint folder, read it back.

    Later plans that use the result several times read the stored copy instead
    of recomputing (and rescanning) its inputs, with column pruning on the
    columnar copy; the lineage is cut at a durable location, so a lost executor
    does not send work back to the source tables. Unlike ``Dataset.checkpoint``
    the data is computed by a single job.
    """
    return materialize(df, work_path(df.sparkSession, name))
