"""Streaming fee totals and sales uploads equal their batch forms across restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rebatekit.operators import ingest
from rebatekit.plans import fee_reports
from rebatekit.sources.sheets import read_sheet_rows
from rebatekit.sources.tables import SCHEMAS, Tables
from rebatekit.streaming import jobs, state

from .compare import assert_same_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_fee_stream_equals_batch_with_late_parts_and_restart(spark, data_dir, folder,
                                                             scratch_dir):
    small_dir = os.path.join(data_dir, folder)
    ledger = Tables(spark, small_dir).delivery_ledger
    source = os.path.join(scratch_dir, "ledger")
    quarter = F.concat(F.year("transaction_date"), F.lit("-"), F.quarter("transaction_date"))
    parts = [r.q for r in ledger.select(quarter.alias("q")).distinct()
             .orderBy(F.desc("q")).collect()]
    inputs = fee_reports.load_fee_inputs(spark, small_dir)
    base = os.path.join(scratch_dir, "run")
    # Newest lines arrive first, one quarter per batch; older (late) lines arrive
    # after restarts, and every batch after the first updates totals incrementally.
    for i, part in enumerate(parts):
        ledger.filter(quarter == part).write.parquet(f"{source}/part={i}")
        writer = jobs.start_fee_totals(spark, source + "/*", inputs, base + "/cp",
                                       base + "/summary", base + "/totals", compact_every=3)
        state.run_until_caught_up(writer)
    streamed = jobs.current_fee_totals(spark, base + "/totals")
    batch = fee_reports.fee_totals(spark, small_dir)
    assert_same_rows(spark_rows(streamed), spark_rows(batch, streamed.columns), "fees")


def _cells(spark, path, received, rows):
    out = [(received, path, "sales", None, row_no, col, header, "s", text, None, None)
           for row_no, col, header, text in rows]
    return spark.createDataFrame(out, SCHEMAS["upload_cells"])


def test_sales_upload_stream_takes_each_path_once(spark, scratch_dir):
    first = dt.datetime(2024, 3, 1, 8, 0)
    again = dt.datetime(2024, 3, 9, 8, 0)
    rows = [(2, 1, "Transaction_Date", "2024-02-28"), (2, 2, "Customer_Name", "Alpha"),
            (3, 1, "Transaction_Date", "soon"), (3, 2, "Customer_Name", "Bravo")]
    source = os.path.join(scratch_dir, "cells")
    base = os.path.join(scratch_dir, "run")
    _cells(spark, "up/a.xlsx", first, rows).write.parquet(source + "/1")
    _cells(spark, "up/b.xlsx", first, rows[:2]).write.parquet(source + "/2")

    def run():
        writer = jobs.start_sales_uploads(spark, source + "/*", base + "/cp",
                                          base + "/outcomes", base + "/ledger",
                                          base + "/quarantine")
        state.run_until_caught_up(writer)

    run()
    # The same path delivered again later, picked up after a restart: ignored.
    _cells(spark, "up/a.xlsx", again, rows).write.parquet(source + "/3")
    run()
    run()
    outcomes = state.read_batches(spark, base + "/outcomes").drop(state.BATCH)
    got = sorted((r.file_path, r.received_at, r.row_no, r.reason) for r in outcomes.collect())
    assert got == [("up/a.xlsx", first, 2, None), ("up/a.xlsx", first, 3, "bad date"),
                   ("up/b.xlsx", first, 2, None)]
    batch = ingest.clean_sales(read_sheet_rows(
        _cells(spark, "up/a.xlsx", first, rows).unionByName(
            _cells(spark, "up/b.xlsx", first, rows[:2]))))
    assert_same_rows(spark_rows(outcomes), spark_rows(batch, outcomes.columns), "uploads")
    ledger = state.read_batches(spark, base + "/ledger")
    assert ledger.count() == 2


def test_delivery_split_over_batches_loses_no_row(spark, scratch_dir):
    received = dt.datetime(2024, 3, 1, 8, 0)
    rows = [(2, 1, "Transaction_Date", "2024-02-28"), (2, 2, "Customer_Name", "Alpha"),
            (3, 1, "Transaction_Date", "2024-02-27"), (3, 2, "Customer_Name", "Bravo")]
    source, base = os.path.join(scratch_dir, "cells"), os.path.join(scratch_dir, "run")
    for i, part in enumerate((rows[:3], rows[3:])):  # the cut is within row 3
        _cells(spark, "up/a.xlsx", received, part).write.parquet(f"{source}/{i}")
        state.run_until_caught_up(jobs.start_sales_uploads(
            spark, source + "/*", base + "/cp", base + "/outcomes", base + "/ledger",
            base + "/quarantine"))
    streamed = jobs.current_outcomes(spark, base + "/outcomes")
    batch = ingest.clean_sales(read_sheet_rows(_cells(spark, "up/a.xlsx", received, rows)))
    assert_same_rows(spark_rows(streamed), spark_rows(batch, streamed.columns), "uploads")


def test_a_row_cleaned_again_is_in_the_ledger_once(spark, scratch_dir, monkeypatch):
    received = dt.datetime(2024, 3, 1, 8, 0)
    rows = [(2, 1, "Transaction_Date", "2024-02-28"), (2, 2, "Customer_Name", "Alpha"),
            (3, 1, "Transaction_Date", "2024-02-27"), (3, 2, "Customer_Name", "Bravo"),
            (3, 3, "Product", "P1"), (4, 2, "Customer_Name", "Carl"),
            (4, 1, "Transaction_Date", "2024-02-26")]
    other = [(2, 1, "Transaction_Date", "2024-01-01")]
    # Row 3 comes in three batches, row 4 is rejected until its date arrives.
    batches = [("a", rows[:3]), ("other", other), ("a", rows[3:4]), ("a", rows[5:6]), ("a", rows[4:5] + rows[6:])]
    source, base = os.path.join(scratch_dir, "cells"), os.path.join(scratch_dir, "run")
    read, original = [], state.read_chosen
    monkeypatch.setattr(state, "read_chosen", lambda spark, path, ids: (
        read.extend(ids if path.endswith("-cells") else []), original(spark, path, ids))[1])
    for i, (name, part) in enumerate(batches):
        _cells(spark, f"up/{name}.xlsx", received, part).write.parquet(f"{source}/{i}")
        state.run_until_caught_up(jobs.start_sales_uploads(
            spark, source + "/*", base + "/cp", base + "/outcomes", base + "/ledger",
            base + "/quarantine"))
        if i == 3:
            assert state.read_batches(spark, base + "/quarantine").count() == 1
    ledger = state.read_batches(spark, base + "/ledger").collect()
    assert sorted((r.customer_name, r.product) for r in ledger) == [
        ("", ""), ("Alpha", ""), ("Bravo", "P1"), ("Carl", "")]
    assert state.read_batches(spark, base + "/quarantine").count() == 0
    assert 1 not in read and {0, 2, 3} == set(read)
