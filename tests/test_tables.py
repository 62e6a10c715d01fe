"""Stored tables: reading a column list, creating a missing table, never altering one."""

from __future__ import annotations

import os

from rebatekit.sources.tables import SCHEMAS, read_table_columns, table_path


def test_missing_table_is_created_empty(spark, scratch_dir):
    root = os.path.join(scratch_dir, "tables")
    os.makedirs(root)
    columns = ["request_id", "customer_name", "created_at"]
    df = read_table_columns(spark, root, "fund_requests", columns)
    assert df.columns == columns and df.count() == 0
    stored = spark.read.parquet(table_path(spark, root, "fund_requests"))
    assert stored.schema.fieldNames() == SCHEMAS["fund_requests"].fieldNames()


def test_existing_table_is_read_unchanged(spark, small_dir):
    before = os.path.getmtime(os.path.join(small_dir, "fund_requests.parquet"))
    df = read_table_columns(spark, small_dir, "fund_requests", ["request_id", "created_at"])
    assert df.count() == spark.read.parquet(
        os.path.join(small_dir, "fund_requests.parquet")).count()
    assert os.path.getmtime(os.path.join(small_dir, "fund_requests.parquet")) == before
