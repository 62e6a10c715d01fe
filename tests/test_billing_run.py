"""Loading and billing in one run: repeated and broken-off runs count every upload once."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rebatekit.plans import billing_run, ingest_reports, invoice_jobs
from rebatekit.sources.tables import SCHEMAS, Tables

PERIOD = (dt.date(2024, 10, 1), dt.date(2024, 12, 31))
RUN = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)


def counts(tables):
    return {name: getattr(tables, name).count() for name in ingest_reports.FEED_TABLES.values()}


def test_a_broken_off_and_a_repeated_run_load_and_bill_once(spark, small_dir, scratch_dir, monkeypatch):
    store = os.path.join(scratch_dir, "store")
    tables = billing_run.EnlargedTables(spark, small_dir, store)
    before = counts(tables)

    def broken(*_):
        raise RuntimeError("stopped before the record")

    with monkeypatch.context() as patch:
        patch.setattr(billing_run, "clean_feed", lambda feed, *rest: broken() if feed == "products"
                      else ingest_reports.clean_feed(feed, *rest))
        with pytest.raises(RuntimeError):
            billing_run.load_uploads(tables, RUN)
    assert counts(tables) == before

    first = billing_run.load_and_bill(spark, small_dir, store, *PERIOD, RUN).collect()
    after = counts(tables)
    summary = {(r.feed, r.reason): r.n for r in ingest_reports.ingest_reject_summary(
        spark, small_dir).groupBy("feed", "reason").agg(F.sum("rows").alias("n")).collect()}
    assert after == {name: before[name] + summary.get((feed, None), 0)
                     for feed, name in ingest_reports.FEED_TABLES.items()}
    rejects = {(r.feed, r.reason): r["count"] for r in
               tables.loaded("rejects").groupBy("feed", "reason").count().collect()}
    empty = rejects.pop(("adhoc_rules", "empty file"))
    assert empty == spark.read.parquet(os.path.join(small_dir, "upload_deliveries.parquet")).where(
        "feed = 'adhoc_rules'").join(Tables(spark, small_dir).upload_cells,
                                     ["file_path", "received_at"], "left_anti").count() > 0
    assert rejects == {k: n for k, n in summary.items() if k[1]}
    again = billing_run.load_and_bill(spark, small_dir, store, *PERIOD, RUN).collect()
    assert sorted(again) == sorted(first) and len(first) > 1 and counts(tables) == after


def test_without_uploads_the_stored_tables_are_billed(spark, small_dir, scratch_dir):
    root = os.path.join(scratch_dir, "tables")
    os.makedirs(root)
    for name in os.listdir(small_dir):
        if name.startswith("upload_"):
            table = name.removesuffix(".parquet")
            spark.createDataFrame([], SCHEMAS[table]).write.parquet(os.path.join(root, table))
        else:
            os.symlink(os.path.join(small_dir, name), os.path.join(root, name))
    got = billing_run.load_and_bill(spark, root, os.path.join(scratch_dir, "store"), *PERIOD, RUN)
    want, _ = invoice_jobs.generate_invoices(spark, small_dir, os.path.join(scratch_dir, "invoices"),
                                             *PERIOD, RUN)
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())
