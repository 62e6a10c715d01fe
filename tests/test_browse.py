"""Searches, pages and lists on rows built here."""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import Decimal

import pytest

from rebatekit.operators import browse
from rebatekit.sources.tables import SCHEMAS


@pytest.mark.parametrize("pattern,text,hit", [
    ("%care%mall%", "Kiepvale Care Pharmacy - Kendorp Mall", True),
    ("%care%mall%", "Kiepvale Care Pharmacy", False),
    ("%a_c%", "xabcx", True),
    ("%a_c%", "xacx", False),
    ("%[b-d]og%", "a cog", True),
    ("%[b-d]og%", "a fog", False),
    ("%[^b-d]og%", "a fog", True),
    ("%50[%]%", "save 50% now", True),
    ("%50[%]%", "save 50 now", False),
    ("%a.b%", "axb", False),
    ("%a.b%", "a.b", True),
    ("%[]%", "x[]y", True),
    ("%(x)%", "(x)", True),
    ("ab%", "abc", True),
    ("ab%", "cab", False),
    ("%ab", "cab", True),
    ("%ab", "abc", False),
    ("a%%b", "axxb", True),
    ("KIEP%MALL", "kiep mall", True),
])
def test_like_patterns(spark, pattern, text, hit):
    assert bool(re.search(browse.like_to_regex(pattern.lower()), text.lower())) == hit
    df = spark.createDataFrame([(text,)], "t string")
    assert df.filter(browse.like_match(df.t, pattern)).count() == int(hit)


def ledger(spark, rows):
    full = []
    for tn, name, product, total in rows:
        full.append((tn, 1, Decimal("1.00"), dt.date(2024, 1, 2), "Invoice", f"SI{tn}", name,
                     product, "SSD", "S1", None if total is None else Decimal(total)))
    return spark.createDataFrame(full, SCHEMAS["delivery_ledger"])


def test_search_sales_numbers_matches(spark):
    df = ledger(spark, [(3, "Kiepvale Care - Mall", "P", "1.00"),
                        (1, "KIEPVALE CARE MALL", "P", "2.00"),
                        (2, "Other", "Kiepvale care big mall", None),
                        (4, None, "X", "3.00")])
    out = browse.search_sales(df, "kiepvale care%mall").collect()
    assert sorted((r.position, r.transaction_number) for r in out) == [(1, 1), (2, 2), (3, 3)]
    with pytest.raises(ValueError):
        browse.search_sales(df, "")


def test_search_any_column_formats(spark):
    df = ledger(spark, [(10, "Alpha", "P", "12.5"), (11, "Beta", "P", None)])
    assert [r.transaction_number for r in browse.search_any_column(df, " 12.50 ").collect()] \
        == [10]
    assert browse.search_any_column(df, "2024-01-02").count() == 2
    assert browse.search_any_column(df, "  ").count() == 2
    assert browse.search_any_column(df, "alp").count() == 1


@pytest.mark.parametrize("page,expected", [(3, 3), ("2", 2), (0, 1), (-4, 1), ("x", 1),
                                           (None, 1)])
def test_page_number(page, expected):
    assert browse.page_number(page) == expected


def test_sales_page_tie_break(spark):
    df = ledger(spark, [(5, "B", "P", "1.00"), (5, "A", "P", "1.00"), (1, "Z", "P", None),
                        (5, "A", "P", "1.00")])
    page = browse.sales_page(df, page=1, size=3).collect()
    assert [(r.position, r.transaction_number, r.customer_name) for r in page] == [
        (1, 1, "Z"), (2, 5, "A"), (3, 5, "A")]
    second = browse.sales_page(df, page=2, size=3).collect()
    assert [(r.position, r.customer_name) for r in second] == [(4, "B")]


def test_customer_and_target_searches(spark):
    accounts = spark.createDataFrame(
        [(1, "Pharmacy - Kenvale", "X Ltd"), (2, "Other", "pharmacy - kenvale holdings"),
         (3, None, None), (4, " pharmacy - kenv", "Y")],
        "customer_id bigint, customer_name string, company_name string")
    assert sorted(r.customer_id for r in
                  browse.search_customers(accounts, "pharmacy - kenv").collect()) == [1, 2, 4]
    assert browse.search_customers(accounts, "").count() == 4
    assert browse.search_customers(accounts, " pharmacy - kenv").count() == 1
    targets = spark.createDataFrame([(1, "KIEPVALE x"), (2, None), (3, "kiep vale")],
                                    "id bigint, customer_name string")
    assert [r.id for r in browse.search_targets(targets, " Kiepvale ").collect()] == [1]


def test_deep_pages_are_found_by_counting(spark, monkeypatch):
    rng = random.Random(3)
    numbers = [None] * 30 + [7] * 60 + [rng.choice([-2**31, 2**31 - 1, 5, 6]) for _ in range(40)] + [
        rng.randrange(-2**31, 2**31) for _ in range(300)]
    rng.shuffle(numbers)
    rows = [(n, i) + (None,) * 9 for i, n in enumerate(numbers)]
    ledger = spark.createDataFrame(rows, SCHEMAS["delivery_ledger"])
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    monkeypatch.setattr(browse, "DEEP", 25)
    monkeypatch.setattr(browse, "RANGES", 64)
    for page in (1, 3, 4, 9, 20, 43, 44, 400):
        got = browse.sales_page(ledger, page, 10).collect()
        assert [tuple(r) for r in got] == [
            (i + 1, *ordered[i]) for i in range(10 * page - 10, min(10 * page, len(rows)))]
    part, before = browse.lines_around(ledger, 300, 10)
    assert part.count() <= 25 and before <= 300
