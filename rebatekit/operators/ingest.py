"""Loading uploaded sheets into the stored tables.

Each loader takes sheet rows (see :mod:`rebatekit.sources.sheets`) of one feed
and returns one row per sheet row with a ``reason`` (NULL when accepted), so
that nothing is silently skipped; accepted rows carry new ids above the
stored maximum, rising with (received_at, file_path, row_no). Every delivery
loads, so a file that arrives twice loads twice.

Ids come from :func:`number_rows`: rows are range-partitioned on (received_at,
file_path, row_no) and numbered from per-partition offsets, so no step orders
all rows in one task, even when one file holds a large share of all rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import cells
from ..functions.text import strip_edges
from ..sources.numbering import next_id, number_rows
from ..sources.sheets import DELIVERY, ROW_ORDER, field
from ..sources.tables import CUSTOMER_TEXT_FIELDS, LEDGER_COLUMNS

ROW_ID = ["file_path", "received_at", "row_no"]


def _with_new_ids(rows: DataFrame, table: DataFrame, id_column: str,
                  with_ids: bool = True) -> DataFrame:
    """New ids for accepted rows (``reason`` NULL); NULL ids for the rest.

    With ``with_ids`` false every id is NULL, for callers that only need outcomes.
    """
    if not with_ids:
        return rows.withColumn(id_column, F.lit(None).cast("bigint"))
    accepted = rows.filter(F.col("reason").isNull())
    numbered = number_rows(accepted, [F.col(c).asc_nulls_first() for c in ROW_ORDER],
                           name=id_column, start=next_id(table, id_column))
    rejected = rows.filter(F.col("reason").isNotNull()).withColumn(
        id_column, F.lit(None).cast("bigint"))
    return numbered.unionByName(rejected)


def _present(cell: Column) -> Column:
    """The cell holds something other than blank text."""
    return cell.isNotNull() & ~((cells.kind(cell) == "s")
                                & (F.coalesce(strip_edges(cells.value(cell)), F.lit("")) == ""))


def _unreadable() -> Column:
    """'unreadable file' for the single row without number that stands for such a file."""
    return F.when(F.col("row_no").isNull(), "unreadable file")


def _number(cell: Column, dtype: str) -> tuple[Column, Column]:
    """(converted value, conversion failed) for a numeric field."""
    converted = cells.cell_int(cell) if dtype == "int" else cells.cell_decimal(cell, dtype)
    return (F.when(_present(cell), converted),
            _present(cell) & converted.isNull())


# --------------------------------------------------------------------------
# Sales


SALES_HEADERS = {
    "transaction_number": "Transaction_Number", "delivered_qty": "Delivered_Qty",
    "sep": "SEP", "transaction_date": "Transaction_Date",
    "transaction_type": "Transaction_Type", "invoice_number": "Invoice_Number",
    "customer_name": "Customer_Name", "product": "Product", "ssd_sra": "SSD_SRA",
    "supplier": "Supplier", "line_total": "Line_Total",
}
SALES_NUMBERS = {"transaction_number": "int", "delivered_qty": "int",
                 "sep": "decimal(10,2)", "line_total": "decimal(10,2)"}
SALES_TEXT = ["transaction_type", "customer_name", "product", "ssd_sra", "supplier"]


def clean_sales(rows: DataFrame) -> DataFrame:
    """Sales sheet rows as ledger lines with ``accepted`` and ``reason``.

    The date is checked first ('missing date', 'bad date'), then the numbers
    ('bad number'). Text fields are untrimmed, except the invoice number. An
    'unreadable file' has one row with all fields NULL.
    """
    out = {}
    failed = None
    for name, dtype in SALES_NUMBERS.items():
        value, bad = _number(field(SALES_HEADERS[name]), dtype)
        out[name] = value.alias(name)
        failed = bad if failed is None else failed | bad
    date_cell = field(SALES_HEADERS["transaction_date"])
    date = cells.cell_date(date_cell)
    out["transaction_date"] = F.when(cells.truthy(date_cell), date).alias("transaction_date")
    for name in SALES_TEXT:
        out[name] = cells.or_default(field(SALES_HEADERS[name])).alias(name)
    invoice = field(SALES_HEADERS["invoice_number"])
    out["invoice_number"] = F.when(cells.truthy(invoice), strip_edges(cells.value(invoice))
                                   ).otherwise(F.lit("")).alias("invoice_number")
    reason = (_unreadable().when(~cells.truthy(date_cell), "missing date")
              .when(date.isNull(), "bad date")
              .when(failed, "bad number"))
    fields = [F.when(F.col("row_no").isNotNull(), out[c]).alias(c) for c in LEDGER_COLUMNS]
    return rows.select(*ROW_ID, reason.alias("reason"), *fields).withColumn("accepted", F.col("reason").isNull()).select(
        *ROW_ID, "accepted", "reason", *LEDGER_COLUMNS)


# --------------------------------------------------------------------------
# Customers


CUSTOMER_HEADERS = {
    "customer_name": "Customer Name", "company_name": "Registered Company Name",
    "trading_as": "Trading As", "physical_address": "Physical Address",
    "postal_address": "Postal Address", "telephone_number": "TelephoneNumber",
    "fax_number": "FaxNumber", "finance_contact": "Finance Contact Person",
    "finance_email": "Finance Email Address", "buyer_name": "Buyer Name",
    "buyer_email": "Buyer Email Address", "company_cc": "Company CC/ Number",
    "vat_number": "VAT Number", "payment_method": "Payment Method",
    "bank_name": "Bank Name", "branch_name": "Branch Name", "branch_code": "Branch Code",
    "bank_account": "Bank Account Number", "internal_account": "Internal Account Number",
    "rep_name": "Rep Name",
}
CUSTOMER_FLAG_HEADERS = {"target_based": "Target Based", "tier_based": "Tier Based",
                         "adhoc_based": "Adhoc Based", "is_group": "Group Yes or No"}
DIGIT_FIELDS = ["telephone_number", "fax_number", "branch_code", "bank_account"]
NULL_WHEN_EMPTY = ["vat_number", "company_cc", "fax_number", "branch_code"]


def clean_customers(rows: DataFrame, accounts: DataFrame,
                    import_group_flag: bool = True, with_ids: bool = True) -> DataFrame:
    """Customer sheet rows as account rows with ``reason`` and a new ``customer_id``.

    Text is trimmed of all edge white space; phone, fax, branch code and bank
    account keep only the digits of a text cell (a number cell gives NULL). A
    row without a usable phone ('no phone') or account ('no account') is
    rejected. Flags are true exactly for the text ``Yes``.
    """
    cols = {}
    for name in CUSTOMER_TEXT_FIELDS:
        cell = field(CUSTOMER_HEADERS[name])
        if name in DIGIT_FIELDS:
            value = cells.digits_only(cell)
        else:
            value = cells.clean_text(cell)
        if name in NULL_WHEN_EMPTY:
            value = F.when(value != "", value)
        else:
            value = F.coalesce(value, F.lit("")) if name not in DIGIT_FIELDS else value
        cols[name] = value.alias(name)
    flags = {name: cells.yes_flag(field(h)).alias(name)
             for name, h in CUSTOMER_FLAG_HEADERS.items()}
    if not import_group_flag:
        flags["is_group"] = F.lit(False).alias("is_group")
    phone, account = F.col("telephone_number"), F.col("bank_account")
    reason = (_unreadable().when(F.coalesce(phone, F.lit("")) == "", "no phone")
              .when(F.coalesce(account, F.lit("")) == "", "no account"))
    shaped = rows.select(*ROW_ID, *cols.values(), *flags.values())
    return _with_new_ids(shaped.withColumn("reason", reason), accounts, "customer_id",
                         with_ids)


# --------------------------------------------------------------------------
# Group members, wholesalers, rules and targets


def clean_group_members(rows: DataFrame) -> DataFrame:
    """Membership sheet rows with ``member_name`` and ``reason`` ('dropped' when not truthy).

    The parent is the group the file was uploaded for. No trimming, no
    deduplication and no check that the parent or the store exists.
    """
    cell = field("Associate Customers")
    return rows.select(*ROW_ID, "parent_customer_id",
                       F.when(cells.truthy(cell), cells.value(cell)).alias("member_name"),
                       _unreadable().when(~cells.truthy(cell), "dropped").alias("reason"))


def clean_wholesalers(rows: DataFrame, wholesalers: DataFrame,
                      with_ids: bool = True) -> DataFrame:
    """Wholesaler sheet rows kept when both supplier and status are truthy; others 'dropped'."""
    name, status = field("Supplier"), field("Fees Status")
    keep = cells.truthy(name) & cells.truthy(status)
    shaped = rows.select(*ROW_ID, cells.value(name).alias("wholesaler_name"),
                         cells.value(status).alias("fees_status"),
                         _unreadable().when(~keep, "dropped").alias("reason"))
    return _with_new_ids(shaped, wholesalers, "wholesaler_id", with_ids)


def clean_adhoc_rules(rows: DataFrame, rules: DataFrame, as_of: dt.datetime,
                      with_ids: bool = True) -> DataFrame:
    """Rule sheet rows: product, quantity and fee must be truthy, then convert."""
    product, qty, fee = (field("Products Description"), field("Quantity to Qualify"),
                         field("Data Fee"))
    q, f = cells.cell_int(qty), cells.cell_decimal(fee, "decimal(5,2)")
    all_there = cells.truthy(product) & cells.truthy(qty) & cells.truthy(fee)
    reason = _unreadable().when(~all_there, "missing field").when(q.isNull() | f.isNull(), "bad number")
    stamp = F.lit(as_of.replace(tzinfo=None)).cast("timestamp_ntz")
    shaped = rows.select(*ROW_ID, reason.alias("reason"), cells.value(product).alias("product"),
                         q.alias("quantity_to_qualify"), f.alias("data_fee"))
    shaped = (shaped.withColumn("created_at", F.when(F.col("reason").isNull(), stamp))
              .withColumn("updated_at", F.lit(None).cast("timestamp_ntz")))
    return _with_new_ids(shaped, rules, "id", with_ids)


def empty_deliveries(deliveries: DataFrame, upload_cells: DataFrame) -> DataFrame:
    """One 'empty file' row, without row number, for each delivery that brought no cells."""
    return deliveries.select(*DELIVERY).distinct().join(
        upload_cells.select(*DELIVERY).distinct(), DELIVERY, "left_anti").select(
        "file_path", "received_at", F.lit(None).cast("int").alias("row_no"),
        F.lit("empty file").alias("reason"))


def clean_targets(rows: DataFrame, targets: DataFrame, with_ids: bool = True) -> DataFrame:
    """Target sheet rows, all kept if the file is readable; unconvertible numbers become NULL."""
    name = field("Customer_Name")
    shaped = rows.select(*ROW_ID, F.coalesce(cells.value(name), F.lit("")).alias("customer_name"),
                         cells.cell_decimal(field("Target"), "decimal(18,2)").alias("target"),
                         cells.cell_decimal(field("DataFee"), "decimal(5,2)").alias("data_fee"),
                         _unreadable().alias("reason"))
    return _with_new_ids(shaped, targets, "id", with_ids)


# --------------------------------------------------------------------------
# Products


PRODUCT_HEADERS = {"product_name": "ProductName", "nappi_code": "NappiCode",
                   "price_excl_vat": "PriceExclVAT", "basket": "Basket"}
BRAND_HEADERS = {"is_brand_a": "IsBrandAProduct", "is_brand_b": "IsBrandBProduct"}


def product_candidates(rows: DataFrame) -> DataFrame:
    """Product sheet rows as catalogue fields plus a field-check ``reason``.

    'missing field' unless name, code, a non-zero price and basket are truthy;
    'bad number' when the price does not convert.
    """
    name, code, price, basket = (field(h) for h in PRODUCT_HEADERS.values())
    p = cells.cell_decimal(price, "decimal(10,2)")
    all_there = cells.truthy(name) & cells.truthy(code) & cells.truthy(price) & cells.truthy(basket)
    reason = _unreadable().when(~all_there, "missing field").when(p.isNull(), "bad number")
    return rows.select(*ROW_ID, reason.alias("reason"),
                       cells.value(name).alias("product_name"),
                       cells.value(code).alias("nappi_code"), p.alias("price_excl_vat"),
                       *[cells.truthy(field(h)).alias(c) for c, h in BRAND_HEADERS.items()],
                       cells.value(basket).alias("basket"))


def clean_products(rows: DataFrame, catalogue: DataFrame,
                   with_ids: bool = True) -> DataFrame:
    """Product sheet rows with 'exists' for stored codes and 'duplicate' for later repeats.

    Stored products are never changed. Among valid rows a repeated code keeps
    its earliest row by (received_at, file_path, row_no).
    """
    cands = product_candidates(rows)
    stored = catalogue.select(F.col("nappi_code").alias("_stored")).distinct()
    joined = cands.join(stored,
                        F.col("nappi_code") == F.col("_stored"), "left")
    first = earliest_per_key(joined.filter(F.col("reason").isNull()), "nappi_code")
    marked = joined.join(first, "nappi_code", "left")
    reason = (F.when(F.col("reason").isNotNull(), F.col("reason"))
              .when(F.col("_stored").isNotNull(), "exists")
              .when(F.struct(*ROW_ORDER) != F.col("_first"), "duplicate"))
    decided = marked.withColumn("reason", reason).drop("_stored", "_first")
    return _with_new_ids(decided, catalogue, "product_id", with_ids)


def earliest_per_key(rows: DataFrame, key: str) -> DataFrame:
    """(key, _first): the earliest (received_at, file_path, row_no) of each key.

    A grouped minimum with partial aggregation, so a key repeated across a
    large share of all rows is reduced inside each task before any shuffle.
    """
    return rows.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.min(F.struct(*ROW_ORDER)).alias("_first"))

