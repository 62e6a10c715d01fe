"""Row numbering, id assignment and the four change shapes, on rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from rebatekit.operators import changes
from rebatekit.sources.numbering import number_rows


def test_number_rows_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("v")).repartition(5)
    out = number_rows(df, [F.col("v")], start=11, partitions=5).collect()
    assert sorted(r.position for r in out) == list(range(11, 1011))
    assert all(r.position == r.v + 11 for r in out)


def test_number_rows_with_ties_and_nulls(spark):
    df = spark.createDataFrame([(1,), (None,), (1,), (0,)], "v int")
    out = sorted((r.position, r.v) for r in
                 number_rows(df, [F.col("v").asc_nulls_first()], partitions=3).collect())
    assert [p for p, _ in out] == [1, 2, 3, 4]
    assert [v for _, v in out] == [None, 0, 1, 1]


def test_number_rows_spreads_a_run_of_identical_rows(spark):
    df = spark.createDataFrame([(7,)] * 600 + [(1,), (9,)], "v int")
    out = number_rows(df, [F.col("v")], partitions=4).collect()
    assert sorted(r.position for r in out) == list(range(1, 603))
    by_value = {}
    for r in out:
        by_value.setdefault(r.v, []).append(r.position)
    assert by_value[1] == [1] and by_value[9] == [602]
    assert sorted(by_value[7]) == list(range(2, 602))
    # The tie-breaker is what spreads the run: with it, the identical keys
    # fall into several range partitions; without it, into one.
    tied = df.select("v", F.monotonically_increasing_id().alias("t"))
    spread = (tied.repartitionByRange(4, "v", "t").filter("v = 7")
              .select(F.spark_partition_id().alias("p")).distinct().count())
    lumped = (tied.repartitionByRange(4, "v").filter("v = 7")
              .select(F.spark_partition_id().alias("p")).distinct().count())
    assert spread > 1 and lumped == 1


def test_update_last_change_wins_and_null_overwrites(spark):
    table = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (3, "c", "z")],
                                  "id bigint, name string, note string")
    edits = spark.createDataFrame([(1, "A", 1), (1, None, 2), (2, "B", 1), (9, "Q", 1)],
                                  "id bigint, name string, seq int")
    out = {r.id: r for r in changes.apply_update(table, edits, ["id"], ["name"]).collect()}
    assert out[1].name is None and out[2].name == "B" and out[3].name == "c"
    assert out[1].note == "x" and len(out) == 3


def test_delete_and_insert(spark):
    table = spark.createDataFrame([(1, "a"), (2, "b"), (5, "c")], "id bigint, name string")
    ids = spark.createDataFrame([(2,), (2,), (7,)], "id bigint")
    assert sorted(r.id for r in changes.delete_by_id(table, ids, "id").collect()) == [1, 5]
    rows = spark.createDataFrame([("z",), ("y",)], "name string")
    out = changes.insert_rows(table, rows, "id", [F.col("name")]).collect()
    assert sorted((r.id, r.name) for r in out)[-2:] == [(6, "y"), (7, "z")]


def test_upsert_is_idempotent(spark):
    from rebatekit.sources.tables import SCHEMAS
    companies = spark.createDataFrame([(1, "One", None, None, None, None, None, "V1")],
                                      SCHEMAS["company_profiles"])
    fields = changes.COMPANY_FIELDS
    batch = spark.createDataFrame(
        [(1, "One Ltd", "One", None, None, None, None, None, 1),
         (2, "Two", None, None, None, None, None, None, 1)],
        "company_id bigint, " + ", ".join(f"{f} string" for f in fields) + ", seq int")
    once = changes.upsert_companies(companies, batch)
    twice = changes.upsert_companies(once, batch)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    got = {r.company_id: r for r in once.collect()}
    assert got[1].registered_company_name == "One Ltd" and got[1].vat_number is None
    assert got[2].registered_company_name == "Two"


def test_flags_only_known_fields(spark):
    accounts = spark.createDataFrame(
        [(1, "A", True, False, None, False)],
        "customer_id bigint, customer_name string, target_based boolean, tier_based boolean, "
        "adhoc_based boolean, is_group boolean")
    batch = spark.createDataFrame(
        [(1, "tier_based", True, 1), (1, "is_group", None, 2), (1, "customer_name; drop", True, 1)],
        "customer_id bigint, field string, value boolean, seq int")
    updated, rejected = changes.set_customer_flags(accounts, batch)
    row = updated.collect()[0]
    assert row.tier_based is True and row.is_group is None and row.target_based is True
    assert rejected.count() == 1


def test_adhoc_rule_forms(spark):
    from rebatekit.sources.tables import SCHEMAS
    stamp = dt.datetime(2023, 1, 1)
    rules = spark.createDataFrame(
        [(1, " P1 ", 10, Decimal("1.00"), stamp, None), (2, "P2", 20, Decimal("2.00"), stamp,
                                                         None)], SCHEMAS["adhoc_rules"])
    edits = spark.createDataFrame(
        [(1, "A", "P1", None, Decimal("1.50"), 1), (2, "B", "P2b", 40, None, 2)],
        "id bigint, form string, product string, quantity_to_qualify int, "
        "data_fee decimal(5,2), seq int")
    as_of = dt.datetime(2025, 1, 15)
    out = {r.id: r for r in changes.update_adhoc_rules(rules, edits, as_of).collect()}
    assert (out[1].product, out[1].quantity_to_qualify, out[1].data_fee, out[1].updated_at) == \
        ("P1", 10, Decimal("1.50"), as_of)
    assert (out[2].product, out[2].quantity_to_qualify, out[2].data_fee, out[2].updated_at) == \
        ("P2b", 40, None, None)
