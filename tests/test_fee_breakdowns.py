"""Excluded wholesalers and baskets against full fee runs, and nearest names against all pairs."""

from __future__ import annotations

import dataclasses
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rebatekit.functions.names import match_key
from rebatekit.operators import buyers, fee_breakdowns
from rebatekit.operators.fees import FeeInputs, FeeModel, attribute_sales, eligible_sales
from rebatekit.sources.tables import SCHEMAS

ZERO = Decimal(0)


def table(spark, name, *columns, rows):
    full = [tuple(dict(zip(columns, row)).get(f.name) for f in SCHEMAS[name]) for row in rows]
    return spark.createDataFrame(full, SCHEMAS[name])


def key(text):
    return None if text is None else text.rstrip(" ").lower()


def fee_inputs(spark, statuses):
    """A few customers, one of them stored twice, who buy from the given wholesalers."""
    rng = random.Random(5)
    names = ["Alpha", "alpha ", "Bravo", "Group", "Lone", "Idle", None]
    ledger = [(rng.choice(names + ["Member"]), rng.choice(["P1", "p1 ", "P2", "P3", "Px", None]),
               rng.choice(["S1", "s1 ", "S2", "S3", None]), rng.choice([1, 5, 9, -2, None]),
               rng.choice([Decimal("10.50"), Decimal("200.10"), Decimal("-3.33"), None]))
              for _ in range(150)]
    return FeeInputs(
        ledger=table(spark, "delivery_ledger", "customer_name", "product", "supplier",
                     "delivered_qty", "line_total", rows=ledger),
        accounts=table(spark, "accounts", "customer_id", "customer_name", "target_based",
                       "tier_based", "adhoc_based", "is_group", rows=[
                           (3, "Alpha", True, True, True, False), (1, "ALPHA", True, False, True, None),
                           (2, "Bravo", True, True, None, False), (4, "Group", None, True, True, True),
                           (5, "Idle", False, False, None, True), (6, "Lone", False, False, True, False)]),
        links=table(spark, "store_links", "parent_customer_id", "member_name", rows=[
            (4, "member"), (4, "Bravo "), (4, "member"), (5, "Alpha")]),
        wholesalers=table(spark, "wholesalers", "wholesaler_id", "wholesaler_name", "fees_status",
                          rows=statuses),
        targets=table(spark, "fee_targets", "id", "customer_name", "target", "data_fee", rows=[
            (1, "Alpha", Decimal(2500), Decimal("2.25")), (2, "alpha", Decimal(10), Decimal("1.10")),
            (3, "Bravo", Decimal(1500), Decimal("3.00"))]),
        tiers=table(spark, "fee_tiers", "id", "minimum_purchase", "tier_percentage", rows=[
            (1, Decimal(0), Decimal("1.00")), (2, Decimal(1500), Decimal("2.50")),
            (3, Decimal(2000), Decimal("2.00"))]),
        rules=table(spark, "adhoc_rules", "id", "product", "quantity_to_qualify", "data_fee", rows=[
            (1, "P1", 60, Decimal("4.00")), (2, "P2", 60, Decimal("4.00")), (3, "P1", 5, Decimal("0.5")),
            (4, "P3", 1000, Decimal("9.00")), (5, "P3", 1, None)]))


def fee_sums(inputs):
    sums = defaultdict(lambda: [ZERO] * 5)
    for row in FeeModel(inputs).fee_totals().collect():
        sums[row.customer_name] = [a + (b or 0) for a, b in zip(sums[row.customer_name], (
            row.total_sales, row.target_fee, row.tier_fee, row.adhoc_fee, row.total_fees))]
    return sums


@pytest.mark.parametrize("statuses", [
    [(9, "S1", "Not Activated"), (2, "s1 ", "Activated"), (3, "S2", "not activated "), (4, "S3", None)],
    [(1, "S1", "Not Activated")],
    [(1, "S1", "Not Activated"), (2, None, "Not Activated")],
    [(1, "S1", "Activated")]])
def test_exclusion_impact_equals_a_run_with_the_wholesaler_activated(spark, statuses):
    inputs = fee_inputs(spark, statuses)
    got = {(r.customer_name, r.wholesaler_name): (r.lost_sales, r.lost_fees)
           for r in fee_breakdowns.exclusion_impact(inputs).collect()}
    off = {key(name) for _, name, status in statuses if key(status) == "not activated"} - {None}
    spelled = {k: min(s for s in statuses if key(s[1]) == k)[1] for k in off}
    shown = {"alpha": "ALPHA", "bravo": "Bravo", "group": "Group", "lone": "Lone"}
    lost = defaultdict(lambda: ZERO)
    for line in attribute_sales(inputs.ledger, inputs.accounts, inputs.links).collect():
        if key(line.supplier) in off and key(line.customer_name) in shown:
            lost[shown[key(line.customer_name)], key(line.supplier)] += line.line_total or 0
    now, want = fee_sums(inputs), {}
    for reinstated in off:
        then = fee_sums(dataclasses.replace(inputs, wholesalers=inputs.wholesalers.withColumn(
            "fees_status", F.when(match_key("wholesaler_name") == reinstated, "Activated")
            .otherwise(F.col("fees_status")))))
        want |= {(name, spelled[reinstated]): (sales, then[name][4] - now[name][4])
                 for (name, supplier), sales in lost.items() if supplier == reinstated}
    assert got == want and (len(want) > 3) == bool(off)


def test_baskets_add_up_to_the_fee_totals(spark):
    inputs = fee_inputs(spark, [(1, "S3", "Activated")])
    catalogue = table(spark, "catalogue", "product_id", "product_name", "basket", rows=[
        (5, "P1", "B2"), (2, "p1 ", "B1"), (3, "P2", "B1"), (4, "P3", "B3")])
    rows = fee_breakdowns.fees_by_basket(inputs, catalogue).collect()
    sums = defaultdict(lambda: [ZERO] * 5)
    for row in rows:
        sums[row.customer_name] = [a + b for a, b in zip(sums[row.customer_name], row[2:])]
    want = fee_sums(inputs)
    assert sums == want and len(want) >= 3
    assert len({row[:2] for row in rows}) == len(rows)
    basket = {"p1": "B1", "p2": "B1", "p3": "B3"}
    own = {(key(line.customer_name), basket.get(key(line.product))) for line in eligible_sales(
        attribute_sales(inputs.ledger, inputs.accounts, inputs.links), inputs.wholesalers).collect()}
    assert {(key(row.customer_name), row.basket) for row in rows} == {
        pair for pair in own if pair[0] in map(key, want)}
    # Lone is billed for ad-hoc pools alone, which no unknown product belongs to.
    assert {row.basket: row.adhoc_fee > 0 for row in rows if row.customer_name == "Lone"} == {
        "B1": True, "B3": False, None: False}


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_nearest_names_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(2)

    def edited(name, edits):
        letters = list(name)
        for _ in range(edits):
            at = rng.randrange(len(letters) + 1)
            letters[at:at + rng.randrange(2)] = rng.choice(["", "é", "x", "😀"])
        return "".join(letters)

    bases = ["", "a", "ab", "store 1", "störe 2", "café 😀 nord", "x" * 30, "ab" * 39 + "c", "ab" * 40,
             "q" * 10 + "ab" * 36] + ["".join(rng.choices("abcdé ", k=k)) for k in range(70, 90, 3)]
    known = {edited(base, rng.randrange(3)) for base in bases for _ in range(4)}
    names = {edited(base, rng.randrange(4)) for base in bases for _ in range(6)} - known
    got = {r.name: (r.edits, r.suggested_name) for r in buyers.nearest_names(
        *(spark.createDataFrame([(n,) for n in side] + [(None,)], "name string")
          for side in (names, known))).collect()}
    want = {name: min((edit_distance(name, k), k) for k in known) for name in names}
    assert got == {name: best for name, best in want.items() if best[0] <= 2}
    assert len(got) > 40


def test_name_index_is_dealt_out_and_never_broadcast(spark):
    """A small table of names makes an index hundreds of times its size."""
    count = 2 * buyers.NAMES_PER_TASK
    known = spark.range(0, count, 1, 1).select(F.concat(F.lit("s"), F.col("id") * 1000).alias("name"))
    names = known.select(F.concat("name", F.lit("x")).alias("name"))
    assert buyers._spread(known).rdd.getNumPartitions() == 3
    nearest = buyers.nearest_names(names, known)
    assert nearest.where("edits = 1 and name = concat(suggested_name, 'x')").count() == count
    plan = nearest._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_only_names_that_may_be_near_reach_the_index(spark, monkeypatch):
    indexed = []
    spread = buyers._spread
    monkeypatch.setattr(buyers, "_spread", lambda names: indexed.append(names) or spread(names))
    known = spark.createDataFrame([(f"{i:x} pharmacy {i * i} of town {i}",) for i in range(900, 1400)] +
                                  [("north street pharmacy",)], "name string")
    names = spark.createDataFrame([(f"clinic {i}",) for i in range(500)] +
                                  [("nort street pharmaci",)], "name string")
    rows = buyers.nearest_names(names, known).collect()
    assert [tuple(row) for row in rows] == [("nort street pharmaci", "north street pharmacy", 2)]
    assert [row.name for side in indexed[-2:] for row in side.collect()] == [
        "nort street pharmaci", "north street pharmacy"]
    assert buyers.nearest_names(names.where("name like 'clinic%'"), known).count() == 0
    assert buyers.nearest_names(names.limit(0), known.limit(0)).count() == 0


def test_name_rests_meet_for_every_two_edits(spark):
    """Names of all short lengths, each with every kind of edit at every pair of places."""
    def edited(name):
        return {name[:i] + new + name[i + cut:] for i in range(len(name) + 1)
                for new, cut in (("", 1), ("é", 0), ("é", 1))}

    pairs = {(name, other) for size in (0, 1, 2, 5, 6, 7, 13)
             for name in ["abcdefghijklm"[:size]] for one in edited(name) for other in edited(one)}
    table = spark.createDataFrame(sorted(pairs), "known string, name string")
    for parts in (3, 6):
        met = F.arrays_overlap(buyers._rests(F.col("known"), parts),
                               buyers._rests(F.col("name"), parts, buyers.MOST_EDITS))
        assert table.where(~met).count() == 0
    assert len(pairs) > 1000


def test_unmatched_buyers(spark):
    ledger = table(spark, "delivery_ledger", "customer_name", "line_total", rows=[
        ("Alpha ", Decimal(1)), (" Alpha", Decimal(2)), ("Alfa", None), ("ALFA  ", Decimal(3)),
        ("Stor", None), (None, Decimal(4)), (None, Decimal(5)), ("Nobody near", Decimal(6))])
    accounts = table(spark, "accounts", "customer_id", "customer_name", rows=[(1, "Alpha"), (2, None)])
    links = table(spark, "store_links", "parent_customer_id", "member_name", rows=[(8, "Store")])
    rows = buyers.unmatched_buyers(ledger, accounts, links).collect()
    assert {tuple(r) for r in rows} == {
        (" alpha", 1, Decimal(2), "alpha", 1), ("alfa", 2, Decimal(3), "alpha", 2),
        ("stor", 1, None, "store", 1), (None, 2, Decimal(9), None, None),
        ("nobody near", 1, Decimal(6), None, None)}
