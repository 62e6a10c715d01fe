"""Issuing invoices into a ledger: numbering, reruns and documents."""

from __future__ import annotations

import datetime as dt
import html
import os
import re
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from rebatekit.operators.fees import attribute_sales, eligible_sales
from rebatekit.plans import fee_reports, invoice_jobs
from rebatekit.sources.tables import Tables

RUN = dt.datetime(2025, 1, 15, tzinfo=dt.timezone.utc)
PERIOD = (dt.date(2024, 1, 1), dt.date(2024, 6, 30))


def test_rerun_adds_nothing_and_numbers_follow_run_time(spark, small_dir, scratch_dir):
    ledger_path = os.path.join(scratch_dir, "invoices")
    first, rejected = invoice_jobs.generate_invoices(spark, small_dir, ledger_path, *PERIOD, RUN)
    issued = first.collect()
    stored_now = {r.invoice_number: r.invoice_id
                  for r in invoice_jobs.read_ledger(spark, ledger_path).collect()}
    assert {r.invoice_number: r.invoice_id for r in issued} == stored_now
    assert issued, "the period has billable customers"
    again, _ = invoice_jobs.generate_invoices(spark, small_dir, ledger_path, *PERIOD, RUN)
    assert again.count() == 0
    later = RUN + dt.timedelta(days=1)
    third, _ = invoice_jobs.generate_invoices(spark, small_dir, ledger_path, *PERIOD, later)
    stored = invoice_jobs.read_ledger(spark, ledger_path).collect()
    assert len(stored) == 2 * len(issued) == len(issued) + third.count()
    assert len({r.invoice_id for r in stored}) == len(stored)
    assert len({r.invoice_number for r in stored}) == len(stored)
    millis = int(RUN.timestamp() * 1000)
    for r in issued:
        assert re.fullmatch(rf"INV-\d+-{millis}", r.invoice_number)
        assert r.invoice_date == dt.datetime(2025, 1, 15)
    fees = {r.customer_name: r.total_fees for r in
            fee_reports.billing_scope(spark, small_dir, *PERIOD).collect()}
    several = {r.customer_name for r in rejected.collect()}
    for r in issued:
        assert r.customer_name not in several
        assert r.total_amount == fees[r.customer_name].quantize(Decimal("0.01"),
                                                                 rounding=ROUND_HALF_UP)
        page = bytes(r.document).decode("utf-8")
        assert r.invoice_number in page and "Invoiced to" in page and "Reconciliation" in page


def test_listing_and_fetch(spark, small_dir, scratch_dir):
    ledger_path = os.path.join(scratch_dir, "invoices")
    invoice_jobs.generate_invoices(spark, small_dir, ledger_path, *PERIOD, RUN)
    ledger = invoice_jobs.read_ledger(spark, ledger_path)
    listed = invoice_jobs.list_invoices(ledger, limit=2).collect()
    assert [r.invoice_id for r in listed] == sorted(r.invoice_id for r in ledger.collect())[:2]
    assert all(r.total_text == str(r.total_amount) for r in listed)
    top = ledger.agg(F.max("invoice_id")).first()[0]
    ids = spark.createDataFrame([(top,), (top,), (top + 1,)], "invoice_id bigint")
    got = {r.invoice_id: r for r in invoice_jobs.fetch_invoice_documents(ledger, ids).collect()}
    assert got[top].found and got[top].document is not None
    assert not got[top + 1].found and got[top + 1].document is None


def test_requests_are_billed_for_their_own_period(spark, small_dir, scratch_dir):
    periods = [PERIOD, (dt.date(2024, 3, 5), dt.date(2024, 8, 1)), (dt.date(2023, 1, 1),) * 2,
               (dt.date(2024, 5, 2), dt.date(2024, 5, 1))]
    accounts = Tables(spark, small_dir).accounts.collect()
    rows = [(a.customer_id, *periods[i % 11 % 4]) for i, a in enumerate(accounts)] + [(-1, *PERIOD)]
    requests = spark.createDataFrame(rows, "customer_id long, start_date date, end_date date")
    ledger_path = os.path.join(scratch_dir, "invoices")
    answers = {r.customer_id: r for r in invoice_jobs.invoice_on_request(
        spark, small_dir, ledger_path, requests, RUN).collect()}
    assert len(answers) == len(rows)
    fees = {}
    for period in periods:
        for r in fee_reports.billing_scope(spark, small_dir, *period).collect():
            fees.setdefault((period, r.customer_name.rstrip().lower()), []).append(r.total_fees)
    flags = {a.customer_id: (a.customer_name, a.target_based or a.tier_based or a.adhoc_based)
             for a in accounts} | {-1: (None, None)}
    for customer_id, *period in rows:
        name, enrolled = flags[customer_id]
        own = fees.get((tuple(period), (name or "").rstrip().lower()), [])
        want = ("not enrolled" if not enrolled else "no fees" if not own else
                "several fee rows" if len(own) > 1 else "invoiced")
        got = answers[customer_id]
        assert (got.outcome, got.start_date, got.end_date) == (want, *period)
        assert got.total_amount == (own[0].quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
                                    if want == "invoiced" else None)
        assert (got.invoice_number is None) == (want != "invoiced")
    issued = {r.invoice_number for r in invoice_jobs.read_ledger(spark, ledger_path).collect()}
    assert issued == {r.invoice_number for r in answers.values()} - {None} and len(issued) > 1
    invoice_jobs.invoice_on_request(spark, small_dir, ledger_path, requests, RUN)
    assert invoice_jobs.read_ledger(spark, ledger_path).count() == len(issued)


def test_reconciliation_lists_the_products_behind_each_invoice(spark, small_dir, scratch_dir):
    ledger_path = os.path.join(scratch_dir, "invoices")
    for _ in range(2):  # the second run adds neither products nor rejected customers
        invoice_jobs.generate_invoices(spark, small_dir, ledger_path, *PERIOD, RUN)
    rejected = spark.read.parquet(invoice_jobs.rejected_path(ledger_path)).collect()
    assert len({r.customer_key for r in rejected}) == len(rejected)
    t = Tables(spark, small_dir)
    prices = {}
    lines = eligible_sales(attribute_sales(t.delivery_ledger.where(
        F.col("transaction_date").between(*PERIOD)), t.accounts, t.store_links), t.wholesalers)
    for line in lines.collect():
        product = line.product and line.product.rstrip(" ").lower()
        prices.setdefault((line.customer_name.rstrip(" ").lower(), product), []).append(line)
    invoices = invoice_jobs.read_ledger(spark, ledger_path).collect()
    rows = invoice_jobs.read_reconciliation(spark, ledger_path).collect()
    got = {(r.invoice_number, r.product): (r.delivered_qty, r.sales) for r in rows}
    assert len(got) == len(rows)

    def total(values):
        present = [v for v in values if v is not None]
        return sum(present) if present else None

    assert got == {(i.invoice_number, product): (total(l.delivered_qty for l in own),
                                                 total(l.line_total for l in own))
                   for i in invoices for (name, product), own in prices.items()
                   if name == i.customer_name.rstrip(" ").lower()}
    pages = {i.invoice_number: bytes(i.document).decode().split("Reconciliation")[1] for i in invoices}
    for r in rows:
        assert f"<td>{html.escape(r.product or 'N/A')}</td>" in pages[r.invoice_number]
        assert r.lowest_price is None or f"<td>{r.lowest_price}</td><td>{r.highest_price}</td>" in pages[
            r.invoice_number]
