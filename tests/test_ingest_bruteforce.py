"""The sales loader against a plain-Python restatement of the same rules, on stored uploads."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd
import pytest

from rebatekit.plans import ingest_reports

# Edge white space: ASCII space and controls, Unicode space separators and the BOM.
_SPACE = r"[\s\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff]"
EDGE = re.compile(rf"^{_SPACE}+|{_SPACE}+$")
TEXT = {"transaction_type": "Transaction_Type", "customer_name": "Customer_Name",
        "product": "Product", "ssd_sra": "SSD_SRA", "supplier": "Supplier"}
NUMBERS = {"transaction_number": ("Transaction_Number", None),
           "delivered_qty": ("Delivered_Qty", None),
           "sep": ("SEP", Decimal("0.01")), "line_total": ("Line_Total", Decimal("0.01"))}
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def number_text(v: float) -> str:
    text = repr(float(v))
    if "e" in text or "E" in text:
        text = format(Decimal(text), "f")
    return text[:-2] if text.endswith(".0") else text


def cell(kind, text, number, flag):
    if kind == "s":
        return ("s", text)
    if kind == "n":
        return ("n", number_text(number))
    return ("b", "true" if flag else "false")


def truthy(c) -> bool:
    if c is None:
        return False
    kind, value = c
    if kind == "s":
        return value != ""
    if kind == "n":
        return float(value) != 0
    return value == "true"


def parse_text_date(text: str):
    text = EDGE.sub("", text)
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})", text)
    if m:
        y, mo, d = map(int, m.groups())
        return _date(y, mo, d)
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", text)
    if m:
        mo, d, y = map(int, m.groups())
        return _date(y, mo, d)
    m = re.fullmatch(r"(\d{4})/(\d{1,2})/(\d{1,2})", text)
    if m:
        y, mo, d = map(int, m.groups())
        return _date(y, mo, d)
    m = re.fullmatch(r"(\d{1,2}) ([A-Z][a-z]{2}) (\d{4})", text)
    if m and m.group(2) in MONTHS:
        return _date(int(m.group(3)), MONTHS.index(m.group(2)) + 1, int(m.group(1)))
    return None


def _date(y, mo, d):
    try:
        return dt.date(y, mo, d)
    except ValueError:
        return None


def to_number(c, quantum):
    """(value, failed) for a numeric field."""
    if c is None:
        return None, False
    kind, value = c
    if kind == "s" and EDGE.sub("", value) == "":
        return None, False
    if kind == "b":
        return None, True
    try:
        d = Decimal(EDGE.sub("", value))
        if not d.is_finite():
            return None, True
    except InvalidOperation:
        return None, True
    if quantum is None:
        whole = int(d)
        return (whole, False) if -2**31 <= whole < 2**31 else (None, True)
    q = d.quantize(quantum, rounding=ROUND_HALF_UP)
    return (q, False) if abs(q) < Decimal("1e8") else (None, True)


def clean(row_cells: dict) -> dict:
    out = {}
    failed = False
    for name, (header, quantum) in NUMBERS.items():
        out[name], bad = to_number(row_cells.get(header), quantum)
        failed = failed or bad
    for name, header in TEXT.items():
        c = row_cells.get(header)
        out[name] = c[1] if truthy(c) else ""
    inv = row_cells.get("Invoice_Number")
    out["invoice_number"] = EDGE.sub("", inv[1]) if truthy(inv) else ""
    date_cell = row_cells.get("Transaction_Date")
    date = None
    if truthy(date_cell):
        kind, value = date_cell
        if kind == "n":
            date = dt.date(1970, 1, 1) + dt.timedelta(days=math.floor(float(value) - 25569))
        elif kind == "s":
            date = parse_text_date(value)
    out["transaction_date"] = date
    if not truthy(date_cell):
        out["reason"] = "missing date"
    elif date is None:
        out["reason"] = "bad date"
    elif failed:
        out["reason"] = "bad number"
    else:
        out["reason"] = None
    return out


def brute_force(cells: pd.DataFrame) -> dict:
    rows: dict = {}
    cells = cells.sort_values("col_no")
    for r in cells.itertuples(index=False):
        key = (r.file_path, r.received_at.to_pydatetime(), int(r.row_no))
        entry = rows.setdefault(key, {})
        number = None if pd.isna(r.number_value) else r.number_value
        flag = None if pd.isna(r.bool_value) else r.bool_value
        value = {"s": r.text_value, "n": number, "b": flag}[r.kind]
        if value is not None and r.header not in entry:
            entry[r.header] = cell(r.kind, r.text_value, number, flag)
    return {k: clean(v) for k, v in rows.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sales_loader_matches_brute_force(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    cells = pd.read_parquet(os.path.join(root, "upload_cells.parquet"))
    expected = brute_force(cells[cells.feed == "sales"])
    got = {(r.file_path, r.received_at, r.row_no): r
           for r in ingest_reports.load_sales_workbooks(spark, root).collect()}
    assert set(got) == set(expected)
    columns = ["reason", "transaction_date", "invoice_number", *TEXT, *NUMBERS]
    for key, want in expected.items():
        row = got[key]
        for c in columns:
            assert row[c] == want[c], (key, c, row[c], want[c])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reject_summary_accounts_for_every_sheet_row(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    cells = pd.read_parquet(os.path.join(root, "upload_cells.parquet"))
    expected = (cells.groupby(["feed", "file_path", "received_at"])["row_no"].nunique()
                .to_dict())
    summary = ingest_reports.ingest_reject_summary(spark, root).collect()
    got: dict = {}
    for r in summary:
        key = (r.feed, r.file_path, pd.Timestamp(r.received_at))
        got[key] = got.get(key, 0) + r.rows
    assert got == {(f, p, pd.Timestamp(t)): n for (f, p, t), n in expected.items()}


CUSTOMER_TEXT = {"customer_name": "Customer Name", "company_name": "Registered Company Name",
                 "rep_name": "Rep Name", "vat_number": "VAT Number",
                 "company_cc": "Company CC/ Number"}
CUSTOMER_DIGITS = {"telephone_number": "TelephoneNumber", "fax_number": "FaxNumber",
                   "branch_code": "Branch Code", "bank_account": "Bank Account Number"}
CUSTOMER_FLAGS = {"target_based": "Target Based", "tier_based": "Tier Based",
                  "adhoc_based": "Adhoc Based", "is_group": "Group Yes or No"}
NULL_WHEN_EMPTY = {"vat_number", "company_cc", "fax_number", "branch_code"}


def clean_customer(row_cells: dict) -> dict:
    out = {}
    for name, header in CUSTOMER_TEXT.items():
        c = row_cells.get(header)
        text = EDGE.sub("", c[1]) if c is not None and c[0] == "s" else ""
        out[name] = (text or None) if name in NULL_WHEN_EMPTY else text
    for name, header in CUSTOMER_DIGITS.items():
        c = row_cells.get(header)
        digits = re.sub(r"[^0-9]", "", c[1]) if c is not None and c[0] == "s" else None
        out[name] = (digits or None) if name in NULL_WHEN_EMPTY else digits
    for name, header in CUSTOMER_FLAGS.items():
        c = row_cells.get(header)
        out[name] = c is not None and c[0] == "s" and c[1] == "Yes"
    out["reason"] = ("no phone" if not out["telephone_number"] else
                     "no account" if not out["bank_account"] else None)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customer_loader_matches_brute_force(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    cells = pd.read_parquet(os.path.join(root, "upload_cells.parquet"))
    rows: dict = {}
    for r in cells[cells.feed == "customers"].sort_values("col_no").itertuples(index=False):
        key = (r.file_path, r.received_at.to_pydatetime(), int(r.row_no))
        entry = rows.setdefault(key, {})
        number = None if pd.isna(r.number_value) else r.number_value
        flag = None if pd.isna(r.bool_value) else r.bool_value
        value = {"s": r.text_value, "n": number, "b": flag}[r.kind]
        if value is not None and r.header not in entry:
            entry[r.header] = cell(r.kind, r.text_value, number, flag)
    expected = {k: clean_customer(v) for k, v in rows.items()}
    got = {(r.file_path, r.received_at, r.row_no): r
           for r in ingest_reports.load_customer_workbooks(spark, root).collect()}
    assert set(got) == set(expected)
    for key, want in expected.items():
        for c, v in want.items():
            if c in got[key].asDict():
                assert got[key][c] == v, (key, c, got[key][c], v)
    accepted = sorted(r.customer_id for r in got.values() if r.reason is None)
    assert len(set(accepted)) == len(accepted)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_product_loader_matches_brute_force(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    cells = pd.read_parquet(os.path.join(root, "upload_cells.parquet"))
    stored_codes = set(pd.read_parquet(os.path.join(root, "catalogue.parquet"))["nappi_code"])
    rows: dict = {}
    for r in cells[cells.feed == "products"].sort_values("col_no").itertuples(index=False):
        key = (r.file_path, r.received_at.to_pydatetime(), int(r.row_no))
        entry = rows.setdefault(key, {})
        number = None if pd.isna(r.number_value) else r.number_value
        flag = None if pd.isna(r.bool_value) else r.bool_value
        value = {"s": r.text_value, "n": number, "b": flag}[r.kind]
        if value is not None and r.header not in entry:
            entry[r.header] = cell(r.kind, r.text_value, number, flag)
    expected, seen = {}, set()
    for key in sorted(rows, key=lambda k: (k[1], k[0], k[2])):
        c = rows[key]
        fields = [c.get(h) for h in ("ProductName", "NappiCode", "PriceExclVAT", "Basket")]
        price, bad = to_number(c.get("PriceExclVAT"), Decimal("0.01"))
        code = c["NappiCode"][1] if c.get("NappiCode") else None
        if not all(truthy(f) for f in fields):
            reason = "missing field"
        elif bad or price is None:
            reason = "bad number"
        elif code in stored_codes:
            reason = "exists"
        elif code in seen:
            reason = "duplicate"
        else:
            reason = None
        if reason in (None, "exists", "duplicate"):
            seen.add(code)
        expected[key] = (reason, truthy(c.get("IsBrandAProduct")),
                         truthy(c.get("IsBrandBProduct")))
    got = {(r.file_path, r.received_at, r.row_no): (r.reason, r.is_brand_a, r.is_brand_b)
           for r in ingest_reports.load_product_workbooks(spark, root).collect()}
    assert got == expected
