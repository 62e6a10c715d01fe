"""Master-data changes and fund requests on a few rows each, with repeated and missing values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from rebatekit.operators import approvals, changes
from rebatekit.sources.tables import FUND_REQUEST_FIELDS, SCHEMAS

AS_OF = dt.datetime(2025, 1, 15)
OLD = dt.datetime(2023, 1, 1)


def table(spark, name, *columns, rows):
    full = [tuple(dict(zip(columns, row)).get(f.name) for f in SCHEMAS[name]) for row in rows]
    return spark.createDataFrame(full, SCHEMAS[name])


def test_update_by_name_reaches_every_row_of_the_name(spark):
    accounts = table(spark, "accounts", "customer_id", "customer_name", "company_name", "rep_name",
                     rows=[(1, "Alpha", "Old", "R"), (2, "ALPHA  ", None, "R"), (3, " Alpha", "Old", "R"),
                           (4, None, "Old", "R")])
    edits = spark.createDataFrame(
        [("alpha", "First", "T1", "A1", 1), ("Alpha ", "Last", None, "A2", 2), (None, "X", "X", "X", 3)],
        "customer_name string, company_name string, trading_as string, physical_address string, seq int")
    got = {r.customer_id: (r.customer_name, r.company_name, r.trading_as, r.physical_address, r.rep_name)
           for r in changes.update_customers_by_name(accounts, edits).collect()}
    assert got == {1: ("Alpha", "Last", None, "A2", "R"), 2: ("ALPHA  ", "Last", None, "A2", "R"),
                   3: (" Alpha", "Old", None, None, "R"), 4: (None, "Old", None, None, "R")}


def test_rename_members(spark):
    links = table(spark, "store_links", "parent_customer_id", "member_name", rows=[
        (1, "Store"), (1, "Store"), (1, "store"), (2, "Store"), (1, None)])
    renames = spark.createDataFrame([(1, "Store", "Shop"), (2, "Store", None), (None, "Store", "X")],
                                    "parent_customer_id long, old_name string, new_name string")
    out, rejected = changes.rename_members(links, renames)
    assert sorted(map(tuple, out.collect()), key=str) == [
        (1, "Shop"), (1, "Shop"), (1, "store"), (1, None), (2, "Store")]
    assert {(r.parent_customer_id, r.reason) for r in rejected.collect()} == {
        (2, "missing value"), (None, "missing value")}


def test_tiers_are_stamped(spark):
    tiers = table(spark, "fee_tiers", *SCHEMAS["fee_tiers"].fieldNames(), rows=[
        (7, "T", Decimal(1), Decimal(2), OLD, OLD)])
    new = spark.createDataFrame([("B", Decimal(5), Decimal(1)), ("A", Decimal(9), None)],
                                "tier_name string, minimum_purchase decimal(10,2), "
                                "tier_percentage decimal(5,2)")
    added = changes.add_tiers(tiers, new, AS_OF, [F.col("tier_name")])
    assert {r.id: (r.tier_name, r.created_at, r.updated_at) for r in added.collect()} == {
        7: ("T", OLD, OLD), 8: ("A", AS_OF, AS_OF), 9: ("B", AS_OF, AS_OF)}
    edits = spark.createDataFrame([(7, "T2", None, Decimal(3), 1), (99, "no", None, None, 1)],
                                  "id long, tier_name string, minimum_purchase decimal(10,2), "
                                  "tier_percentage decimal(5,2), seq int")
    assert {r.id: tuple(r)[1:] for r in changes.update_tiers(added, edits, AS_OF).collect()}[7] == (
        "T2", None, Decimal(3), OLD, AS_OF)


def test_delete_targets_reports_unknown_ids(spark):
    targets = table(spark, "fee_targets", "id", "customer_name", rows=[(1, "A"), (2, "B"), (3, "C")])
    ids = spark.createDataFrame([(2,), (2,), (9,), (9,)], "id long")
    assert sorted((r.id, r.customer_name, r.deleted) for r in
                  changes.delete_targets(targets, ids).collect()) == [
        (1, "A", False), (3, "C", False), (9, None, None)]


def products(spark, rows):
    return table(spark, "catalogue", "product_id", "product_name", "nappi_code", "price_excl_vat",
                 "is_brand_a", "is_brand_b", "basket", rows=rows)


def test_new_products_are_checked(spark):
    price = Decimal("1.50")
    stored = products(spark, [(4, "P", "c1", price, True, False, "B1")])
    rows = [("new", "c2", price, True, False, "B1"), ("later", "c2", price, True, False, "B1"),
            ("known", "c1", price, True, False, "B1"), ("n" * 256, "c3", price, True, False, "B1"),
            (None, "c4", price, True, False, "B1"), ("wide", "c5", price, True, False, "B" * 11),
            ("after a faulty one", "c3", price, False, True, "B2")]
    offered = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], (
        "at int, product_name string, nappi_code string, price_excl_vat decimal(10,2), "
        "is_brand_a boolean, is_brand_b boolean, basket string"))
    got = {r.at: (r.product_id, r.reason) for r in
           changes.check_new_products(stored, offered, ["at"]).collect()}
    assert got == {0: (5, None), 1: (None, "duplicate"), 2: (None, "duplicate"), 3: (None, "too long"),
                   4: (None, "null"), 5: (None, "too long"), 6: (6, None)}


def test_classify_products_follows_truthiness(spark):
    stored = products(spark, [(1, "P", "c1", None, True, True, "B1"), (2, "Q", "c2", None, True, True, "B1")])
    cell = "struct<kind: string, value: string>"
    edits = spark.createDataFrame(
        [(1, ("s", "No"), None, "B7", 2), (1, None, None, "B3", 1)],
        f"product_id long, is_brand_a {cell}, is_brand_b {cell}, basket string, seq int")
    got = {r.product_id: (r.is_brand_a, r.is_brand_b, r.basket) for r in
           changes.classify_products(stored, edits).collect()}
    assert got == {1: (True, False, "B7"), 2: (True, True, "B1")}


def test_submitted_requests(spark):
    stored = table(spark, "fund_requests", "request_id", rows=[(41,)])
    rows = [(1, *["text"] * 5, dt.date(2025, 1, 2), "R 5", "why", "card"), (2, *[""] * 5, None, None, "", ""),
            (3, *[None] * 5, dt.date(2025, 1, 2), None, None, None)]
    kinds = ["date" if name == "request_date" else "string" for name in FUND_REQUEST_FIELDS]
    batch = spark.createDataFrame(rows, "at int, " + ", ".join(
        f"{name} {kind}" for name, kind in zip(FUND_REQUEST_FIELDS, kinds, strict=True)))
    added, rejected = approvals.submit_requests(stored, batch, AS_OF, [F.col("at").desc()])
    got = {r.request_id: r for r in added.collect()}
    assert sorted(got) == [42, 43] and got[43].details_of_request == "why"
    assert all(r.created_at == AS_OF and r.manager_status is None and r.document is None
               for r in got.values())
    assert [(r["at"], r.reason) for r in rejected.collect()] == [(2, "empty submission")]
