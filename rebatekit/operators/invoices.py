"""Invoices: parties, VAT, numbering and documents.

An invoice bills one customer's positive fee total. It is numbered
``INV-<customer id>-<epoch milliseconds of the run time>``, so a rerun with the
same run time produces the same numbers and the ledger can skip them. The
stored amount excludes VAT; VAT is 15% of the unrounded fee, rounded half-up
to cents, and the gross is the unrounded fee plus that VAT, rounded to cents.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import FEE_TYPE, SALES_TYPE, VAT_RATE, money_text, round_cents
from ..functions.names import match_key
from ..functions.text import html_escape, html_text

COMPANY_FIELDS = {
    "registered_company_name": "supplier_name_invoiced_from",
    "trading_as": "supplier_trading_as",
    "physical_address": "supplier_address",
    "telephone_number": "supplier_telephone",
    "finance_contact_person": "supplier_finance_contact",
    "finance_email_address": "supplier_email",
    "vat_number": "supplier_vat_number",
}
CUSTOMER_FIELDS = {
    "customer_name": "customer_name_invoiced_to",
    "trading_as": "customer_trading_as",
    "physical_address": "customer_address",
    "telephone_number": "customer_telephone",
    "finance_contact": "customer_finance_contact",
    "finance_email": "customer_email",
    "vat_number": "customer_vat_number",
}


def _with_key(df: DataFrame) -> DataFrame:
    if "customer_key" in df.columns:
        return df
    return df.withColumn("customer_key", match_key("customer_name"))


def with_company(fees: DataFrame, companies: DataFrame, company_id: int | None = 1) -> DataFrame:
    """Add the billing company's seven fields ("invoiced from").

    With ``company_id`` the company is looked up as a scalar subquery (NULL
    fields when absent, so no fee row is lost). With ``None`` every fee row is
    paired with every stored company, of which there are a few.
    """
    if company_id is not None:
        one = companies.filter(F.col("company_id") == F.lit(company_id))
        company_cols = [one.select(F.col(src)).scalar().alias(dst)
                        for src, dst in COMPANY_FIELDS.items()]
        return fees.select("*", F.lit(company_id).cast("bigint").alias("company_id"),
                           *company_cols)
    comp = (companies.select(
        "company_id", *[F.col(s).alias(d) for s, d in COMPANY_FIELDS.items()]))
    return fees.join(comp, F.lit(True), "left")


def customer_fields(accounts: DataFrame) -> DataFrame:
    """Each account's id, rep and seven "invoiced to" fields."""
    return accounts.select("customer_id", "rep_name",
                           *[F.col(s).alias(d) for s, d in CUSTOMER_FIELDS.items()])


def attach_parties(fees: DataFrame, accounts: DataFrame, companies: DataFrame,
                   company_id: int | None = 1) -> DataFrame:
    """Add the company's fields and, for each account with the fee row's name, its fields.

    Names match ignoring case and trailing spaces; a repeated customer name
    repeats the fee row and no match leaves the customer fields NULL.
    """
    customers = customer_fields(accounts).withColumn(
        "customer_key", match_key(F.col("customer_name_invoiced_to")))
    return with_company(_with_key(fees), companies, company_id).join(
        customers, "customer_key", "left")


def add_vat(fees: DataFrame, rate: Decimal = VAT_RATE) -> DataFrame:
    """Net, VAT and gross in cents from the unrounded fee ``total_fees``."""
    fee = F.col("total_fees").cast("decimal(30,6)")
    vat = round_cents(fee * F.lit(rate))
    return (fees.withColumn("fee", F.col("total_fees").cast(FEE_TYPE))
            .withColumn("net", round_cents(fee))
            .withColumn("vat", vat)
            .withColumn("gross", round_cents(fee + vat)))


def epoch_millis(as_of: dt.datetime) -> int:
    """Milliseconds since 1970 of a UTC run time (naive values are taken as UTC)."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return int(as_of.timestamp() * 1000)


def invoice_candidates(fees: DataFrame, accounts: DataFrame,
                       as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """One invoice row per customer name with exactly one positive fee row.

    Returns ``(invoices, rejected)``. A name with several fee rows (repeated
    targets, or both tier flags) cannot be billed unambiguously and is rejected.
    The customer id and rep are those of the lowest account id with that name.
    """
    fees = _with_key(fees).filter(F.col("total_fees") > 0)
    counted = fees.withColumn(
        "fee_rows", F.count(F.lit(1)).over(Window.partitionBy("customer_key")))
    rejected = (counted.filter(F.col("fee_rows") > 1)
                .groupBy("customer_key").agg(F.min("customer_name").alias("customer_name"),
                                             F.first("fee_rows").alias("fee_rows"))
                .withColumn("reason", F.lit("several fee rows")))
    single = counted.filter(F.col("fee_rows") == 1)
    first_account = (accounts.groupBy(match_key("customer_name").alias("customer_key"))
                     .agg(F.min_by(F.struct("customer_id", "rep_name"),
                                   F.col("customer_id")).alias("acct"))
                     .select("customer_key", F.col("acct.customer_id").alias("customer_id"),
                             F.col("acct.rep_name").alias("rep_name")))
    invoices = with_invoice_number(single.join(first_account, "customer_key", "left"), as_of)
    return invoices, rejected.withColumn("invoice_date", invoice_date(as_of))


def invoice_date(as_of: dt.datetime) -> Column:
    """The run time in UTC, without zone."""
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(as_of).cast("timestamp_ntz")


def with_invoice_number(fees: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Add the invoice's number, date and amount to one fee row for each ``customer_id``."""
    number = F.concat(F.lit("INV-"), F.col("customer_id").cast("string"),
                      F.lit(f"-{epoch_millis(as_of)}"))
    return fees.withColumns({"invoice_number": number, "invoice_date": invoice_date(as_of),
                             "total_amount": round_cents(F.col("total_fees"))})


def reconciliation_rows(purchases: DataFrame, invoices: DataFrame, keys: list[str]) -> DataFrame:
    """The products behind each invoice, one row for each product.

    ``purchases`` is the attributed purchase summary with every product kept
    apart; ``keys`` are the columns by which it belongs to an invoice.
    """
    return (purchases.join(invoices.select(*keys, "invoice_number"), keys)
            .groupBy("invoice_number", F.col("product_key").alias("product"))
            .agg(F.sum("quantity").cast("bigint").alias("delivered_qty"),
                 F.min("lowest_price").alias("lowest_price"),
                 F.max("highest_price").alias("highest_price"),
                 F.sum("value").cast(SALES_TYPE).alias("sales")))


def reconciliation_pages(rows: DataFrame) -> DataFrame:
    """``invoice_number, page``: the reconciliation rows of each invoice as HTML table rows."""
    amounts = [html_text(F.col("delivered_qty")),
               *[money_text(F.col(c)) for c in ("lowest_price", "highest_price", "sales")]]
    row = F.format_string("<tr><td>%s</td>" + "<td>%s</td>" * 4 + "</tr>",
                          html_text(F.col("product")), *amounts)
    return rows.groupBy("invoice_number").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("product", row.alias("html")))),
        lambda r: r["html"]), "").alias("page"))


INVOICE_TEMPLATE = (
    "<!DOCTYPE html><html><head><meta charset=\"utf-8\"><title>Tax invoice %s</title></head>"
    "<body><h1>TAX INVOICE</h1>"
    "<p>Invoice number: <span class=\"invoice-number\">%s</span></p>"
    "<p>Date: %s</p>"
    "<section class=\"from\"><h2>Invoiced from</h2><p>%s</p><p>Trading as: %s</p>"
    "<p>%s</p><p>Tel: %s</p><p>Contact: %s</p><p>Email: %s</p><p>VAT number: %s</p></section>"
    "<section class=\"to\"><h2>Invoiced to</h2><p>%s</p><p>Trading as: %s</p>"
    "<p>%s</p><p>Tel: %s</p><p>Contact: %s</p><p>Email: %s</p><p>VAT number: %s</p></section>"
    "<p>Sales rep: %s</p>"
    "<table class=\"amounts\"><tr><th>Description</th><th>Amount</th></tr>"
    "<tr><td>Data fees</td><td class=\"net\">%s</td></tr>"
    "<tr><td>VAT 15%%</td><td class=\"vat\">%s</td></tr>"
    "<tr><td>Total</td><td class=\"gross\">%s</td></tr></table>"
    "<section class=\"banking\"><h2>Banking details</h2><p>Bank: %s</p><p>Branch: %s</p>"
    "<p>Branch code: %s</p><p>Account: %s</p></section>"
    "<section class=\"reconciliation\" style=\"page-break-before: always\">"
    "<h2>Reconciliation</h2><p>Invoice %s</p>"
    "<table class=\"products\"><tr><th>Product</th><th>Quantity</th><th>Lowest price</th>"
    "<th>Highest price</th><th>Sales</th></tr>%s</table></section>"
    "</body></html>"
)


def render_invoice_html(invoices: DataFrame, bank_fields: dict[str, str] | None = None
                        ) -> DataFrame:
    """One escaped HTML document per invoice.

    ``invoices`` carries the invoice, party and VAT columns (see
    :func:`attach_parties` and :func:`add_vat`). Missing fields print ``N/A``;
    bank fields print blank unless ``bank_fields`` maps them to columns. A column
    ``page``, if there is one, holds the rows of the reconciliation page.
    """
    bank = bank_fields or {}

    def bank_col(name: str):
        src = bank.get(name)
        return html_escape(F.col(src).cast("string")) if src else F.lit("")

    number = html_text(F.col("invoice_number"))
    html = F.format_string(
        INVOICE_TEMPLATE,
        number, number,
        F.coalesce(F.date_format("invoice_date", "yyyy-MM-dd"), F.lit("N/A")),
        *[html_text(F.col(c)) for c in COMPANY_FIELDS.values()],
        *[html_text(F.col(c)) for c in CUSTOMER_FIELDS.values()],
        html_text(F.col("rep_name")),
        money_text(F.col("net")), money_text(F.col("vat")), money_text(F.col("gross")),
        bank_col("bank_name"), bank_col("branch_name"), bank_col("branch_code"),
        bank_col("bank_account"),
        number, F.coalesce(F.col("page"), F.lit("")) if "page" in invoices.columns else F.lit(""),
    )
    return invoices.withColumn("html", html)


def invoice_listing(ledger: DataFrame, limit: int = 1000) -> DataFrame:
    """Up to ``limit`` ledger rows with the lowest ids, without documents."""
    return (ledger.select("invoice_id", "invoice_number", "customer_name", "invoice_date",
                          "total_amount", money_text(F.col("total_amount")).alias("total_text"),
                          "rep_name")
            .orderBy("invoice_id").limit(limit))

