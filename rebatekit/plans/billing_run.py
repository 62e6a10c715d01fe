"""One repeatable run that loads all uploads and bills the enlarged tables.

The stored tables are never changed. What uploads add lies in a store of its
own: each attempt writes a fresh folder with one part for every table, and a
single record then makes all parts count at once. An attempt that stops before
its record leaves nothing that is ever read, so a repeated run loads each
delivery once. Invoice numbers follow from the run time, which does the same for bills.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ingest
from ..operators import invoices as inv
from ..sources.sheets import DELIVERY, read_sheet_rows
from ..sources.tables import (SCHEMAS, Tables, append_rows, durable_checkpoint, materialize,
                              table_exists)
from .ingest_reports import FEED_TABLES, clean_feed
from .invoice_jobs import generate_invoices, read_ledger


class EnlargedTables(Tables):
    """The tables of a folder together with the rows that runs loaded into a store."""

    def __init__(self, spark: SparkSession, root: str, store: str):
        super().__init__(spark, root)
        self.store = store.rstrip("/")

    @property
    def records(self) -> str:
        return f"{self.store}/loads"

    def loaded(self, name: str) -> DataFrame | None:
        """What completed loads wrote under ``name``."""
        if not table_exists(self.spark, self.records):
            return None
        # One record for each load that added something.
        folders = [row.folder for row in self.spark.read.parquet(self.records).collect()]
        return self.spark.read.parquet(*[f"{folder}/{name}" for folder in folders])

    def __getattr__(self, name: str) -> DataFrame:
        stored = super().__getattr__(name)
        added = self.loaded(name) if name in FEED_TABLES.values() else None
        return stored if added is None else stored.unionByName(added)


def load_uploads(tables: EnlargedTables, as_of: dt.datetime) -> None:
    """Load every delivery that no earlier load took; all feeds count together or not at all."""
    spark, key = tables.spark, ["feed", *DELIVERY]
    arrived = tables.upload_deliveries.select(*key).union(tables.upload_cells.select(*key)).distinct()
    before = tables.loaded("deliveries")
    if before is not None:
        arrived = arrived.join(before, key, "left_anti")
    folder = f"{tables.store}/uploads/{uuid.uuid4().hex}"
    fresh = materialize(arrived, f"{folder}/deliveries")
    if fresh.isEmpty():
        return
    for feed, name in FEED_TABLES.items():
        own = fresh.where(F.col("feed") == feed)
        cells = tables.upload_cells.where(F.col("feed") == feed).join(own, key, "left_semi")
        outcome = clean_feed(feed, read_sheet_rows(cells), tables, as_of)
        if feed == "adhoc_rules":
            outcome = outcome.unionByName(ingest.empty_deliveries(own, cells),
                                          allowMissingColumns=True)
        outcome = durable_checkpoint(outcome, f"{feed}-outcome")
        outcome.where("reason is null").select(*SCHEMAS[name].fieldNames()).write.parquet(
            f"{folder}/{name}")
        append_rows(outcome.where("reason is not null").select(
            F.lit(feed).alias("feed"), *ingest.ROW_ID, "reason"), f"{folder}/rejects")
    record = spark.createDataFrame([(as_of.replace(tzinfo=None), folder)],
                                   "loaded_at timestamp_ntz, folder string")
    append_rows(record.coalesce(1), tables.records)


def load_and_bill(spark: SparkSession, root: str, store: str, start, end, as_of: dt.datetime,
                  company_id: int | None = 1) -> DataFrame:
    """Load all new uploads, then invoice every customer for the period; returns the run's invoices.

    ``store`` keeps the loaded rows, the rejected sheet rows with their reasons
    (:meth:`EnlargedTables.loaded` of ``rejects``) and the invoice ledger. Each delivery counts,
    so a file sent twice loads twice, but a repeated run loads and bills nothing again.
    """
    load_uploads(EnlargedTables(spark, root, store), as_of)
    ledger = f"{store.rstrip('/')}/invoices"
    generate_invoices(spark, root, ledger, start, end, as_of, company_id,
                      tables=EnlargedTables(spark, root, store))
    return read_ledger(spark, ledger).where(F.col("invoice_date") == inv.invoice_date(as_of)).select(
        "invoice_number", "customer_name", "invoice_date", "total_amount", "rep_name")
