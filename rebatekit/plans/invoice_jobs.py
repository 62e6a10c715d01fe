"""Invoicing jobs: issue invoices into a ledger, and read, list, fetch and export them.

The ledger is an append-only Parquet table. Issuing is rerunnable: invoice
numbers depend only on the customer and the run time, and numbers already in
the ledger are skipped, so a retry with the same run time adds nothing.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.names import is_true, match_key
from ..operators import invoices as inv
from ..operators.approvals import fetch_documents
from ..operators.fees import FeeModel, keep_eligible, restrict_customers, sum_purchases
from ..sources.archives import export_invoice_archives
from ..sources.numbering import next_id, number_rows
from ..sources.tables import (SCHEMAS, Tables, append_new_rows, append_rows, durable_checkpoint,
                              ensure_table)
from .fee_reports import fee_inputs


def details_path(ledger_path: str) -> str:
    """Table of the products behind each invoice, beside the invoice ledger."""
    return ledger_path.rstrip("/") + "-products"


def rejected_path(ledger_path: str) -> str:
    """Table of the customers that a run could not bill, beside the invoice ledger."""
    return ledger_path.rstrip("/") + "-rejected"


def issue_invoices(candidates: DataFrame, purchases: DataFrame, keys: list[str], tables: Tables,
                   ledger_path: str, company_id: int | None) -> DataFrame:
    """Render and append the candidates whose invoice number the ledger lacks; returns them.

    ``purchases`` is the attributed purchase summary, whose products fill the
    reconciliation page; ``keys`` join it to the candidates.
    """
    spark = tables.spark
    ensure_table(spark, ledger_path, SCHEMAS["invoices"])
    ledger = read_ledger(spark, ledger_path)
    fresh = candidates.join(ledger.select("invoice_number"), "invoice_number", "left_anti")
    # Numbered before rendering, so that sorting moves no documents.
    numbered = number_rows(fresh, [F.col("customer_id").asc_nulls_last()], name="invoice_id",
                           start=next_id(ledger, "invoice_id"))
    products = durable_checkpoint(inv.reconciliation_rows(purchases, numbered, keys),
                                  "invoice-products")
    billed = inv.with_company(numbered, tables.company_profiles, company_id).join(
        inv.customer_fields(tables.accounts).drop("rep_name"), "customer_id", "left").join(
        inv.reconciliation_pages(products), "invoice_number", "left")
    staged = durable_checkpoint(inv.render_invoice_html(inv.add_vat(billed)).select(
        "invoice_id", "invoice_number", "customer_name", "invoice_date",
        F.col("total_amount").cast("decimal(18,2)").alias("total_amount"), "rep_name",
        F.encode("html", "UTF-8").alias("document")), "invoices-batch")
    append_new_rows(products, details_path(ledger_path), ["invoice_number"])
    append_rows(staged, ledger_path)
    return staged


def generate_invoices(spark: SparkSession, root: str, ledger_path: str, start, end,
                      as_of: dt.datetime, company_id: int | None = 1,
                      customer_ids: DataFrame | None = None,
                      tables: Tables | None = None) -> tuple[DataFrame, DataFrame]:
    """Issue one invoice per customer with a positive fee for the period; append to the ledger.

    ``customer_ids`` (column ``customer_id``) restricts billing to chosen customers.
    ``tables`` replaces the tables stored under ``root``.
    Returns (invoices added by this run, customers rejected for several fee
    rows); the latter are also appended to the table ``<ledger_path>-rejected``, and
    the products behind each invoice to ``<ledger_path>-products``.
    The ledger is created if missing; each invoice stores its rendered document.
    """
    t = tables or Tables(spark, root)
    model = FeeModel(fee_inputs(t), start=start, end=end, every_product=True)
    fees = model.fee_totals()
    if customer_ids is not None:
        fees = restrict_customers(fees, t.accounts, customer_ids)
    candidates, rejected = inv.invoice_candidates(durable_checkpoint(fees, "fees"), t.accounts,
                                                  as_of)
    added = issue_invoices(candidates, model.attributed_summary(), ["customer_key"], t,
                           ledger_path, company_id)
    append_new_rows(rejected, rejected_path(ledger_path), ["customer_key", "invoice_date"])
    return added, rejected


def invoice_on_request(spark: SparkSession, root: str, ledger_path: str, requests: DataFrame,
                       as_of: dt.datetime, company_id: int | None = 1) -> DataFrame:
    """Invoice customers, each for the period asked for, and answer every request.

    ``requests`` has one row ``customer_id, start_date, end_date`` for each
    customer, both dates inclusive. Returned are its rows with an ``outcome``
    ('not enrolled', 'no fees', 'several fee rows' or 'invoiced') and, if invoiced,
    ``invoice_number`` and ``total_amount``. Targets, tiers and quantities apply to the
    sales of the period. A rerun with the same ``as_of`` adds no invoice.
    """
    t = Tables(spark, root)
    inputs = fee_inputs(t)
    asked = durable_checkpoint(
        requests.select("customer_id", "start_date", "end_date").join(
            t.accounts.select("customer_id", "customer_name", "rep_name", (
                is_true("target_based") | is_true("tier_based") | is_true("adhoc_based")
            ).alias("enrolled")), "customer_id", "left")
        .withColumn("customer_key", match_key("customer_name")), "invoice-requests")
    period = ["start_date", "end_date"]
    keys = [*period, "customer_key"]
    # One scan of the ledger serves all periods: it is summed between the dates at
    # which any of them begins or ends.
    spans = durable_checkpoint(days_between_bounds(asked), "request-days")
    lines = inputs.ledger.where(F.col("transaction_date").between(
        *[spans.agg(f("day")).scalar() for f in (F.min, F.max)])).join(
        spans, F.col("transaction_date") == F.col("day"))
    summary = durable_checkpoint(
        sum_purchases(keep_eligible(lines, inputs.wholesalers), [F.col("since")], inputs.rules,
                      every_product=True), "purchases-between-bounds")
    periods = asked.where("enrolled").select(*keys).distinct()
    bought = durable_checkpoint(
        FeeModel(dataclasses.replace(inputs, summary=summary)).attributed_summary()
        .join(periods, "customer_key").where("since between start_date and end_date"),
        "purchases-by-request")
    fees = FeeModel(dataclasses.replace(inputs, attributed=bought),
                    period_columns={name: F.col(name) for name in period}).fee_totals()
    found = asked.join(fees.groupBy(*keys).agg(F.count("*").alias("fee_rows"),
                                               F.first("total_fees").alias("total_fees")),
                       keys, "left")
    outcome = (F.when(~is_true("enrolled"), "not enrolled").when(F.col("fee_rows").isNull(), "no fees")
               .when(F.col("fee_rows") > 1, "several fee rows").otherwise("invoiced"))
    answers = durable_checkpoint(inv.with_invoice_number(found, as_of).withColumn(
        "outcome", outcome), "invoice-answers")
    invoiced = F.col("outcome") == "invoiced"
    issue_invoices(answers.where(invoiced), bought, keys, t, ledger_path, company_id)
    return answers.select("customer_id", *period, "outcome", *[
        F.when(invoiced, F.col(c)).alias(c) for c in ("invoice_number", "total_amount")])


def days_between_bounds(periods: DataFrame) -> DataFrame:
    """``day, since`` for each day of the periods: the last date up to it at which one begins or ends.

    There are at most as many rows as the calendar has days.
    """
    bounds = periods.where("start_date <= end_date").select(
        F.explode(F.array("start_date", F.date_add("end_date", 1))).alias("since")).distinct()
    following = F.lead("since").over(Window.orderBy("since"))
    return bounds.withColumn("until", following).where("until is not null").select(
        F.explode(F.sequence("since", F.date_sub("until", 1))).alias("day"), "since")


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["invoices"]).parquet(ledger_path)


def read_reconciliation(spark: SparkSession, ledger_path: str) -> DataFrame:
    """The products behind each invoice with quantities, unit prices and sales."""
    return spark.read.parquet(details_path(ledger_path)).select(
        "invoice_number", "product", "delivered_qty", "lowest_price", "highest_price", "sales")


def invoice_documents_html(ledger: DataFrame) -> DataFrame:
    """The stored HTML of each invoice."""
    return ledger.select("invoice_number", F.decode("document", "UTF-8").alias("html"))


def list_invoices(ledger: DataFrame, limit: int = 1000) -> DataFrame:
    """Up to ``limit`` invoices with the lowest ids, without documents."""
    return inv.invoice_listing(ledger, limit)


def fetch_invoice_documents(ledger: DataFrame, ids: DataFrame) -> DataFrame:
    """Stored documents for the requested invoice ids; unknown ids come back with found false."""
    return fetch_documents(ledger, ids, "invoice_id")


def export_archives(ledger: DataFrame, out_dir: str) -> DataFrame:
    """One zip per rep under ``out_dir`` and the manifest of its entries."""
    return export_invoice_archives(ledger, out_dir)
