"""Rendered documents escape every data field and show the stated defaults."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from rebatekit.operators import approvals, invoices
from rebatekit.sources.tables import SCHEMAS

# Made-up field values with markup in them, for the test.
NASTY = '<script>alert("x")</script> & co'


def test_invoice_html_escapes_and_formats(spark):
    fields = {**{c: None for c in invoices.COMPANY_FIELDS.values()},
              **{c: None for c in invoices.CUSTOMER_FIELDS.values()}}
    fields["customer_name_invoiced_to"] = NASTY
    fields["supplier_name_invoiced_from"] = "Billing Co"
    fields["customer_trading_as"] = "Trades <as>"
    row = {"invoice_number": "INV-1-2", "invoice_date": dt.datetime(2025, 1, 15),
           "rep_name": None, "total_fees": Decimal("1234567.891")}
    row.update(fields)
    schema = ", ".join([f"{c} string" for c in fields] + [
        "invoice_number string", "invoice_date timestamp_ntz", "rep_name string",
        "total_fees decimal(38,6)"])
    df = spark.createDataFrame([tuple(row[c] for c in [*fields, "invoice_number",
                                                        "invoice_date", "rep_name",
                                                        "total_fees"])], schema)
    html = invoices.render_invoice_html(invoices.add_vat(df)).collect()[0].html
    assert "<script>" not in html and "&lt;script&gt;" in html and "&amp; co" in html
    assert "Trades &lt;as&gt;" in html and "2025-01-15" in html
    assert "1234567.89" in html and "185185.18" in html and "1419753.07" in html
    assert "," not in html.split("amounts")[1].split("</table>")[0]
    assert "Sales rep: N/A" in html and "Invoiced from" in html and "Reconciliation" in html


def test_request_html_escapes_and_defaults(spark):
    row = [7, NASTY, "", None, "x", "Shop", dt.date(2024, 2, 3), "R 1 000", "d", None,
           "Approved", None, "", None, None, dt.datetime(2024, 2, 4)]
    requests = spark.createDataFrame([tuple(row)], SCHEMAS["fund_requests"])
    companies = spark.createDataFrame(
        [(2, "Second <Co>", None, None, None, None, None, None),
         (1, "First & Co", None, None, None, None, None, None)],
        SCHEMAS["company_profiles"])
    html = approvals.render_requests(requests, companies).collect()[0].html
    assert "<script>" not in html and "&lt;script&gt;" in html
    assert "First &amp; Co" in html and "Second" not in html
    assert "2024-02-03" in html
    assert html.count("N/A") == 3
    assert html.count("Pending") == 2 and "Approved" in html


def test_parties_survive_missing_company_and_repeat_names(spark):
    fees = spark.createDataFrame([("Alpha", Decimal("10.000000"))],
                                 "customer_name string, total_fees decimal(38,6)")
    accounts = spark.createDataFrame(
        [(1, "alpha "), (2, "ALPHA"), (3, "Beta")],
        "customer_id bigint, customer_name string").select(
        "customer_id", "customer_name",
        *[F.lit(None).cast("string").alias(c)
          for c in ("trading_as", "physical_address", "telephone_number", "finance_contact",
                    "finance_email", "vat_number", "rep_name")])
    companies = spark.createDataFrame([(1, "One", None, None, None, None, None, "V1")],
                                      SCHEMAS["company_profiles"])
    missing = invoices.attach_parties(fees, accounts, companies, company_id=99).collect()
    assert sorted(r.customer_id for r in missing) == [1, 2]
    assert all(r.supplier_name_invoiced_from is None for r in missing)
    present = invoices.attach_parties(fees, accounts, companies, company_id=1).collect()
    assert {r.supplier_vat_number for r in present} == {"V1"}
    empty = spark.createDataFrame([], SCHEMAS["company_profiles"])
    fanout = invoices.attach_parties(fees, accounts, empty, company_id=None).collect()
    assert len(fanout) == 2 and all(r.company_id is None for r in fanout)
