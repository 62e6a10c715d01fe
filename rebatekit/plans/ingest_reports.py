"""Upload jobs: sheet rows, the seven feed loaders and their reject summary.

Each loader reads ``upload_cells`` from the tables folder, returns one row per
sheet row with its outcome, appends accepted rows to the target table and
writes rejected rows to a quarantine table. Target and quarantine locations
default to fresh folders under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ingest
from ..operators.changes import check_new_products
from ..sources.sheets import read_sheet_rows
from ..sources.tables import LEDGER_COLUMNS, Tables, append_rows, materialize, work_path
from ..sources.workbooks import decode_workbooks


def _run_time(as_of: dt.datetime | None) -> dt.datetime:
    """The run's stamp: the given time, else now (UTC, without zone), fixed once."""
    if as_of is not None:
        return as_of
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def _finish(spark: SparkSession, result: DataFrame, name: str, accepted_columns: list[str],
            target_path: str | None, quarantine_path: str | None,
            accepted: F.Column | None = None) -> DataFrame:
    stored = materialize(result, work_path(spark, f"{name}-outcome"))
    ok = F.col("reason").isNull() if accepted is None else accepted
    append_rows(stored.filter(ok).select(*accepted_columns),
                target_path or work_path(spark, name))
    append_rows(stored.filter(~ok), quarantine_path or work_path(spark, f"{name}-rejects"))
    return stored


# The table that each feed's accepted rows join.
FEED_TABLES = {"sales": "delivery_ledger", "customers": "accounts", "group_members": "store_links",
               "wholesalers": "wholesalers", "adhoc_rules": "adhoc_rules", "targets": "fee_targets",
               "products": "catalogue"}


def clean_feed(feed: str, rows: DataFrame, t: Tables, as_of: dt.datetime,
               with_ids: bool = True) -> DataFrame:
    """The sheet rows of one feed as rows of its table, with a ``reason`` where rejected."""
    if feed == "sales":
        return ingest.clean_sales(rows)
    if feed == "group_members":
        return ingest.clean_group_members(rows)
    if feed == "adhoc_rules":
        return ingest.clean_adhoc_rules(rows, t.adhoc_rules, as_of, with_ids=with_ids)
    clean = {"customers": ingest.clean_customers, "wholesalers": ingest.clean_wholesalers,
             "targets": ingest.clean_targets, "products": ingest.clean_products}[feed]
    return clean(rows, getattr(t, FEED_TABLES[feed]), with_ids=with_ids)


def sheet_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every uploaded sheet row as a header-to-cell map."""
    return read_sheet_rows(Tables(spark, root).upload_cells)


def load_sales_workbooks(spark: SparkSession, root: str, ledger_path: str | None = None,
                         quarantine_path: str | None = None) -> DataFrame:
    """Clean every sales delivery; append accepted lines to the ledger."""
    rows = read_sheet_rows(Tables(spark, root).upload_cells, "sales")
    return _finish(spark, ingest.clean_sales(rows), "delivery_ledger", LEDGER_COLUMNS,
                   ledger_path, quarantine_path)


def load_sales_files(spark: SparkSession, root: str, ledger_path: str | None = None,
                     quarantine_path: str | None = None) -> DataFrame:
    """Read stored sales workbooks, clean their rows and append accepted lines to the ledger.

    A file that is no readable workbook gives one rejected row; the others load.
    """
    cells = decode_workbooks(Tables(spark, root).workbook_files, "sales")
    return _finish(spark, ingest.clean_sales(read_sheet_rows(cells)), "delivery_ledger",
                   LEDGER_COLUMNS, ledger_path, quarantine_path)


def load_customer_workbooks(spark: SparkSession, root: str, accounts_path: str | None = None,
                            quarantine_path: str | None = None) -> DataFrame:
    """Clean customer deliveries into new accounts; reject rows without phone or account."""
    t = Tables(spark, root)
    result = ingest.clean_customers(read_sheet_rows(t.upload_cells, "customers"), t.accounts)
    stored = _finish(spark, result, "accounts", t.accounts.columns, accounts_path,
                     quarantine_path)
    return stored.select("file_path", "received_at", "row_no", "reason", "customer_id",
                         "customer_name", "telephone_number", "fax_number", "branch_code",
                         "bank_account", "vat_number", "rep_name", "target_based",
                         "tier_based", "adhoc_based", "is_group")


def load_group_member_workbooks(spark: SparkSession, root: str,
                                links_path: str | None = None) -> DataFrame:
    """Attach uploaded store names to the group each file was uploaded for."""
    rows = read_sheet_rows(Tables(spark, root).upload_cells, "group_members")
    result = ingest.clean_group_members(rows)
    stored = _finish(spark, result, "store_links", ["parent_customer_id", "member_name"],
                     links_path, None)
    return stored.filter(F.col("reason").isNull()).select(
        "parent_customer_id", "member_name", "file_path", "received_at", "row_no")


def load_wholesaler_workbooks(spark: SparkSession, root: str,
                              wholesalers_path: str | None = None) -> DataFrame:
    """Load wholesaler rows that name both a supplier and a fee status."""
    t = Tables(spark, root)
    result = ingest.clean_wholesalers(read_sheet_rows(t.upload_cells, "wholesalers"),
                                      t.wholesalers)
    stored = _finish(spark, result, "wholesalers",
                     ["wholesaler_id", "wholesaler_name", "fees_status"], wholesalers_path, None)
    return stored.filter(F.col("reason").isNull()).select(
        "wholesaler_id", "wholesaler_name", "fees_status", "file_path", "received_at", "row_no")


def load_adhoc_rule_workbooks(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                              rules_path: str | None = None,
                              quarantine_path: str | None = None) -> DataFrame:
    """Load ad-hoc rule rows; reject rows missing product, quantity or fee.

    A delivery that brought no cells gives one row with the reason 'empty file'.
    """
    t = Tables(spark, root)
    result = ingest.clean_adhoc_rules(read_sheet_rows(t.upload_cells, "adhoc_rules"),
                                      t.adhoc_rules, _run_time(as_of))
    own = F.col("feed") == "adhoc_rules"
    result = result.unionByName(ingest.empty_deliveries(
        t.upload_deliveries.where(own), t.upload_cells.where(own)), allowMissingColumns=True)
    stored = _finish(spark, result, "adhoc_rules", t.adhoc_rules.columns, rules_path,
                     quarantine_path)
    return stored.select("file_path", "received_at", "row_no", "reason", "id", "product",
                         "quantity_to_qualify", "data_fee", "created_at")


def load_target_workbooks(spark: SparkSession, root: str,
                          targets_path: str | None = None) -> DataFrame:
    """Append uploaded targets as they are (a second upload duplicates them)."""
    t = Tables(spark, root)
    result = ingest.clean_targets(read_sheet_rows(t.upload_cells, "targets"), t.fee_targets)
    stored = _finish(spark, result, "fee_targets", t.fee_targets.columns, targets_path, None)
    return stored.select("id", "customer_name", "target", "data_fee", "file_path",
                         "received_at", "row_no")


def load_product_workbooks(spark: SparkSession, root: str, catalogue_path: str | None = None,
                           quarantine_path: str | None = None) -> DataFrame:
    """Add only products whose code is not yet catalogued; report every sheet row."""
    t = Tables(spark, root)
    result = ingest.clean_products(read_sheet_rows(t.upload_cells, "products"), t.catalogue)
    stored = _finish(spark, result, "catalogue", t.catalogue.columns, catalogue_path,
                     quarantine_path)
    return stored.select("file_path", "received_at", "row_no", "reason", "product_id",
                         "product_name", "nappi_code", "price_excl_vat", "is_brand_a",
                         "is_brand_b", "basket")


def insert_new_products(spark: SparkSession, root: str, out_path: str | None = None
                        ) -> DataFrame:
    """The catalogue merged with uploaded products: stored rows win, then the earliest upload."""
    t = Tables(spark, root)
    result = ingest.clean_products(read_sheet_rows(t.upload_cells, "products"), t.catalogue)
    added = result.filter(F.col("reason").isNull()).select(*t.catalogue.columns)
    return materialize(t.catalogue.unionByName(added),
                       out_path or work_path(spark, "catalogue"))


def add_products(spark: SparkSession, root: str, catalogue_path: str | None = None
                 ) -> DataFrame:
    """Add uploaded products through the add form's checks: NULLs, lengths, used codes."""
    t = Tables(spark, root)
    cands = ingest.product_candidates(read_sheet_rows(t.upload_cells, "products")).drop(
        "reason")
    checked = check_new_products(t.catalogue, cands, ["received_at", "file_path", "row_no"])
    stored = _finish(spark, checked, "catalogue", t.catalogue.columns, catalogue_path, None)
    return stored.select("file_path", "received_at", "row_no", "reason", "product_id",
                         "nappi_code")


def ingest_reject_summary(spark: SparkSession, root: str, as_of: dt.datetime | None = None
                          ) -> DataFrame:
    """Accepted and rejected sheet rows per feed, delivery and reason, over all uploads."""
    t = Tables(spark, root)
    combined = None
    for feed in FEED_TABLES:
        rows = read_sheet_rows(t.upload_cells, feed)
        part = clean_feed(feed, rows, t, _run_time(as_of), with_ids=False).select(
            F.lit(feed).alias("feed"), "file_path", "received_at", "reason")
        combined = part if combined is None else combined.unionByName(part)
    return combined.groupBy("feed", "file_path", "received_at", "reason").agg(
        F.count(F.lit(1)).alias("rows"))
