"""Cell cleaning and the upload loaders, on small sheets built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from rebatekit.operators import ingest
from rebatekit.sources.sheets import read_sheet_rows
from rebatekit.sources.tables import SCHEMAS

ARRIVED = dt.datetime(2024, 5, 1, 9, 0, 0)

def cells_frame(spark, rows):
    """rows: (file, row_no, col_no, header, kind, value); value typed by kind."""
    out = []
    for path, row_no, col_no, header, kind, value in rows:
        out.append((ARRIVED, path, "sales", None, row_no, col_no, header, kind,
                    value if kind == "s" else None,
                    float(value) if kind == "n" else None,
                    value if kind == "b" else None))
    return spark.createDataFrame(out, SCHEMAS["upload_cells"])

def sales_rows(spark, date_cells, extra=None):
    rows = []
    for i, (kind, value) in enumerate(date_cells, start=2):
        if kind is not None:
            rows.append(("s.xlsx", i, 4, "Transaction_Date", kind, value))
        rows.append(("s.xlsx", i, 7, "Customer_Name", "s", "Alpha"))
        for r in (extra or {}).get(i, []):
            rows.append(("s.xlsx", i) + r)
    return ingest.clean_sales(read_sheet_rows(cells_frame(spark, rows)))

def by_row(df):
    return {r.row_no: r for r in df.collect()}

def test_dates(spark):
    out = by_row(sales_rows(spark, [
        ("n", 25569), ("n", 45292), ("n", 45292.99), ("s", "2024-03-05"), ("s", "03/05/2024"),
        (None, None), ("s", "soon"), ("s", "25/03/2024"), ("s", "5 Mar 2024"),
    ]))
    assert out[2].transaction_date == dt.date(1970, 1, 1)
    assert out[3].transaction_date == dt.date(2024, 1, 1)
    assert out[4].transaction_date == dt.date(2024, 1, 1)
    assert out[5].transaction_date == dt.date(2024, 3, 5)
    assert out[6].transaction_date == dt.date(2024, 3, 5)
    assert out[7].reason == "missing date"
    assert out[8].reason == "bad date"
    assert out[9].reason == "bad date"
    assert out[10].transaction_date == dt.date(2024, 3, 5) and out[10].accepted

def test_invoice_numbers_and_text(spark):
    extra = {
        2: [(6, "Invoice_Number", "n", 1234)],
        3: [(6, "Invoice_Number", "s", " A-1 ")],
        4: [(6, "Invoice_Number", "n", 0)],
        5: [],
        6: [(6, "Invoice_Number", "s", " B-2\t"), (8, "Product", "s", " P1 ")],
    }
    out = by_row(sales_rows(spark, [("s", "2024-01-01")] * 5, extra))
    assert out[2].invoice_number == "1234"
    assert out[3].invoice_number == "A-1"
    assert out[4].invoice_number == ""
    assert out[5].invoice_number == ""
    assert out[6].invoice_number == "B-2"
    assert out[6].product == " P1 "
    assert out[5].product == "" and out[5].supplier == ""

def test_numbers(spark):
    extra = {
        2: [(2, "Delivered_Qty", "n", 3), (11, "Line_Total", "n", 10.005)],
        3: [(2, "Delivered_Qty", "s", "n/a")],
        4: [(11, "Line_Total", "s", "1 234,50")],
        5: [(2, "Delivered_Qty", "s", "2.7"), (3, "SEP", "s", "12.345")],
    }
    out = by_row(sales_rows(spark, [("s", "2024-01-01")] * 4, extra))
    assert out[2].delivered_qty == 3 and out[2].line_total == Decimal("10.01")
    assert out[3].reason == "bad number"
    assert out[4].reason == "bad number"
    assert out[5].delivered_qty == 2 and out[5].sep == Decimal("12.35")
    assert out[2].transaction_number is None

def test_first_column_wins_for_repeated_header(spark):
    rows = [("f.xlsx", 2, 1, "Customer_Name", "s", "First"),
            ("f.xlsx", 2, 3, "Customer_Name", "s", "Second")]
    sheet = read_sheet_rows(cells_frame(spark, rows)).collect()[0]
    assert sheet.cells["Customer_Name"].value == "First"
    assert sheet.n_cells == 2

def customer_cells(spark, rows):
    out = []
    for row_no, header, kind, value in rows:
        out.append((ARRIVED, "c.xlsx", "customers", None, row_no, 1, header, kind,
                    value if kind == "s" else None, float(value) if kind == "n" else None,
                    value if kind == "b" else None))
    return read_sheet_rows(spark.createDataFrame(out, SCHEMAS["upload_cells"]))

def test_customers_phone_and_flags(spark):
    # Made-up contact details for the test.
    rows = []
    for row_no, phone, flag in [(2, ("s", "(011) 555-0100"), "Yes"),
                                (3, ("n", 115550100), "yes"),
                                (4, ("s", "n/a"), "Yes "),
                                (5, ("s", "011 555 0101"), "No")]:
        rows += [(row_no, "Customer Name", "s", f"  Shop {row_no}\t"),
                 (row_no, "TelephoneNumber", phone[0], phone[1]),
                 (row_no, "Bank Account Number", "s", "12-34"),
                 (row_no, "Target Based", "s", flag)]
    rows.append((5, "Bank Account Number", "s", ""))
    accounts = spark.createDataFrame([(10, "Existing")], "customer_id bigint, customer_name string")
    out = by_row(ingest.clean_customers(customer_cells(spark, rows), accounts))
    assert out[2].telephone_number == "0115550100" and out[2].reason is None
    assert out[2].customer_name == "Shop 2" and out[2].target_based is True
    assert out[2].customer_id == 11
    assert out[3].reason == "no phone"
    assert out[4].reason == "no phone"
    assert out[5].target_based is False
    assert out[5].fax_number is None and out[5].vat_number is None

def test_product_flags_and_codes(spark):
    def cell_rows(path, row_no, name, code, price, flag):
        return [(path, row_no, 1, "ProductName", "s", name),
                (path, row_no, 2, "NappiCode", "s", code),
                (path, row_no, 3, "PriceExclVAT", "n", price),
                (path, row_no, 4, "Basket", "s", "B1")] + (
            [(path, row_no, 5, "IsBrandAProduct", flag[0], flag[1])] if flag else [])
    raw = (cell_rows("p.xlsx", 2, "A", "111", 10.0, ("s", "No"))
           + cell_rows("p.xlsx", 3, "B", "111", 11.0, ("n", 0))
           + cell_rows("p.xlsx", 4, "C", "222", 12.0, None)
           + cell_rows("p.xlsx", 5, "D", "333", 0.0, None))
    out = []
    for path, row_no, col_no, header, kind, value in raw:
        out.append((ARRIVED, path, "products", None, row_no, col_no, header, kind,
                    value if kind == "s" else None, float(value) if kind == "n" else None,
                    value if kind == "b" else None))
    rows = read_sheet_rows(spark.createDataFrame(out, SCHEMAS["upload_cells"]))
    catalogue = spark.createDataFrame(
        [(7, "Old", "222", Decimal("1.00"), False, False, "B2")], SCHEMAS["catalogue"])
    got = by_row(ingest.clean_products(rows, catalogue))
    assert got[2].reason is None and got[2].is_brand_a is True and got[2].product_id == 8
    assert got[3].reason == "duplicate" and got[3].is_brand_a is False
    assert got[4].reason == "exists"
    assert got[5].reason == "missing field"


def test_product_merge_is_idempotent(spark, medium_dir, scratch_dir):
    import os

    from rebatekit.plans import ingest_reports
    from rebatekit.sources.tables import Tables

    merged = ingest_reports.insert_new_products(spark, medium_dir,
                                                os.path.join(scratch_dir, "catalogue"))
    stored = Tables(spark, medium_dir).catalogue
    assert merged.count() > stored.count()
    rows = read_sheet_rows(Tables(spark, medium_dir).upload_cells, "products")
    again = ingest.clean_products(rows, merged)
    assert again.filter("reason is null").count() == 0
    assert merged.select("nappi_code").distinct().count() == merged.count()


def feed_rows(spark, feed, cells, parent=None):
    """cells: (row_no, col_no, header, kind, value) of one delivery of ``feed``."""
    out = [(ARRIVED, f"{feed}.xlsx", feed, parent, row_no, col, header, kind,
            value if kind == "s" else None, float(value) if kind == "n" else None,
            value if kind == "b" else None) for row_no, col, header, kind, value in cells]
    return read_sheet_rows(spark.createDataFrame(out, SCHEMAS["upload_cells"]))


def test_member_wholesaler_rule_and_target_rules(spark):
    members = by_row(ingest.clean_group_members(feed_rows(spark, "group_members", [
        (2, 1, "Associate Customers", "s", " Store A "), (3, 1, "Associate Customers", "n", 0),
        (4, 1, "Associate Customers", "n", 12), (5, 1, "Associate Customers", "b", False),
        (6, 1, "Associate Customers", "s", "")], parent=5)))
    assert members[2].member_name == " Store A " and members[2].parent_customer_id == 5
    assert members[4].member_name == "12"
    assert {members[i].reason for i in (3, 5, 6)} == {"dropped"}

    existing = spark.createDataFrame([(40, "W", "Activated")], SCHEMAS["wholesalers"])
    sellers = by_row(ingest.clean_wholesalers(feed_rows(spark, "wholesalers", [
        (2, 1, "Supplier", "s", "Depot"), (2, 2, "Fees Status", "s", "whatever"),
        (3, 1, "Supplier", "s", "Depot"), (3, 2, "Fees Status", "n", 0),
        (4, 1, "Supplier", "n", 7), (4, 2, "Fees Status", "s", "Pending")]), existing))
    assert (sellers[2].wholesaler_id, sellers[2].fees_status) == (41, "whatever")
    assert sellers[3].reason == "dropped" and sellers[3].wholesaler_id is None
    assert (sellers[4].wholesaler_name, sellers[4].wholesaler_id) == ("7", 42)

    rules = spark.createDataFrame([], SCHEMAS["adhoc_rules"])
    as_of = dt.datetime(2025, 1, 15)
    got = by_row(ingest.clean_adhoc_rules(feed_rows(spark, "adhoc_rules", [
        (2, 1, "Products Description", "s", "P1"), (2, 2, "Quantity to Qualify", "s", "0"),
        (2, 3, "Data Fee", "n", 1.005),
        (3, 1, "Products Description", "s", "P2"), (3, 2, "Quantity to Qualify", "n", 0),
        (3, 3, "Data Fee", "n", 2),
        (4, 1, "Products Description", "s", "P3"), (4, 2, "Quantity to Qualify", "s", "ten"),
        (4, 3, "Data Fee", "n", 2)]), rules, as_of))
    assert (got[2].quantity_to_qualify, got[2].data_fee, got[2].created_at) == \
        (0, Decimal("1.01"), as_of)
    assert got[2].id == 1
    assert got[3].reason == "missing field" and got[4].reason == "bad number"

    targets = spark.createDataFrame([(9, "X", None, None)], SCHEMAS["fee_targets"])
    tg = by_row(ingest.clean_targets(feed_rows(spark, "targets", [
        (2, 1, "Customer_Name", "s", "Alpha"), (2, 2, "Target", "n", 1000.5),
        (2, 3, "DataFee", "s", "abc"), (3, 2, "Target", "s", "12")]), targets))
    assert (tg[2].target, tg[2].data_fee, tg[2].id) == (Decimal("1000.50"), None, 10)
    assert (tg[3].customer_name, tg[3].target, tg[3].id) == ("", Decimal("12.00"), 11)


def test_cells_out_of_range_and_long_fractions(spark):
    from pyspark.sql import functions as F

    from rebatekit.functions import cells
    rows = [("n", "115550100999"), ("n", "45000"), ("s", "12.344999999999999"),
            ("n", "12.344999999999999"), ("n", "12.345"), ("n", "12.99999999999")]
    cell = F.struct("kind", "value")
    got = spark.createDataFrame(rows, "kind string, value string").select(
        cells.cell_date(cell).cast("string").alias("date"),
        cells.cell_decimal(cell, "decimal(10,2)").cast("string").alias("money"),
        cells.cell_int(cell).alias("whole")).collect()
    assert [r.date for r in got[:2]] == [None, "2023-03-15"]
    assert [r.money for r in got[2:]] == ["12.34", "12.34", "12.35", "13.00"]
    assert [r.whole for r in got[1:]] == [45000, 12, 12, 12, 12]
