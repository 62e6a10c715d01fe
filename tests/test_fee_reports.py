"""Fee reports by month, rep and chosen customer against the plain fee totals of the same lines."""

from __future__ import annotations

import calendar
import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

from rebatekit.plans import fee_reports
from rebatekit.sources.tables import Tables


def key(name):
    return None if name is None else name.rstrip(" ").lower()


def test_chosen_customers_keep_their_whole_fees(spark, small_dir):
    accounts = Tables(spark, small_dir).accounts
    period = dt.date(2024, 1, 1), dt.date(2024, 6, 30)
    chosen = accounts.where("customer_id % 3 = 0").select("customer_id")
    names = {key(a.customer_name) for a in accounts.where("customer_id % 3 = 0").collect()}
    everyone = fee_reports.billing_scope(spark, small_dir, *period).collect()
    got = fee_reports.billing_scope(spark, small_dir, *period, chosen).collect()
    assert Counter(got) == Counter(r for r in everyone if key(r.customer_name) in names)
    assert 0 < len(got) < len(everyone)


def test_monthly_fees_and_their_sums_by_rep(spark, small_dir):
    monthly = fee_reports.monthly_fee_totals(spark, small_dir).collect()
    by_month = defaultdict(list)
    for month, *row in monthly:
        by_month[month].append(tuple(row))
    for month in (min(by_month), max(by_month)):
        last = month.replace(day=calendar.monthrange(month.year, month.month)[1])
        own = fee_reports.billing_scope(spark, small_dir, month, last).collect()
        assert Counter(map(tuple, own)) == Counter(by_month[month]) and own
    reps = {}
    for a in sorted(Tables(spark, small_dir).accounts.collect(), key=lambda a: a.customer_id):
        reps.setdefault(key(a.customer_name), a.rep_name or "UnknownRep")
    want = defaultdict(lambda: [set(), Decimal(0)])
    for r in monthly:
        held = want[r.month, reps[key(r.customer_name)]]
        held[0].add(key(r.customer_name))
        held[1] += r.total_fees
    assert {(r.month, r.rep_name): (r.customers, r.total_fees) for r in
            fee_reports.rep_fee_summary(spark, small_dir).collect()} == {
        at: (len(names), fees) for at, (names, fees) in want.items()}


def test_dropped_customers_are_those_that_a_missing_fee_hides(spark, small_dir):
    def rows(report, fees):
        return Counter((r.customer_name, r.total_sales, r[fees]) for r in report(
            spark, small_dir).collect() if r[fees] > 0)

    corrected = rows(fee_reports.fee_totals_null_as_zero, "total_fees")
    assert rows(fee_reports.dropped_fee_customers, "lost_fees") == corrected - rows(
        fee_reports.fee_totals, "total_fees")
