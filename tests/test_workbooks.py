"""Workbook files decode into cell records and load like stored uploads."""

from __future__ import annotations

import datetime as dt
import os
import zipfile
from decimal import Decimal

from rebatekit.operators import ingest
from rebatekit.plans.ingest_reports import load_sales_files
from rebatekit.sources.sheets import read_sheet_rows
from rebatekit.sources.workbooks import read_workbooks
from rebatekit.streaming import jobs, state

from .xlsx_writer import write_xlsx

HEADER = ["Transaction_Number", "Delivered_Qty", "SEP", "Transaction_Date", "Transaction_Type",
          "Invoice_Number", "Customer_Name", "Product", "SSD_SRA", "Supplier", "Line_Total"]
# Made-up delivery lines for the test.
ROWS = [
    [4000001, 3, 12.5, 45292, "Invoice", 1234, "Alpha Pharmacy", "P1 & co <x>", "SSD", "S1",
     37.5],
    [4000002, None, None, "03/05/2024", "Credit", " A-1 ", "Bravo", "P2", "SRA", "S2", -10.0],
    [4000003, 1, 1.0, "soon", "", None, "Carl", "P3", "", "S3", 1.0],
    [4000004, 2, 2.0, 45292.99, True, 0, "Dora", "P4", "SSD", "S4", 4.0],
]


def test_decode_first_sheet(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "in")
    os.makedirs(folder)
    write_xlsx(os.path.join(folder, "sales_1.xlsx"), [HEADER, *ROWS])
    write_xlsx(os.path.join(folder, "sales_2.xlsx"), [HEADER, ROWS[0]], inline=True)
    cells = read_workbooks(spark, folder, "sales")
    by_file = {}
    for r in cells.collect():
        by_file.setdefault(os.path.basename(r.file_path), []).append(r)
    assert {len(v) for v in by_file.values()} == {11, 39}
    first = {(r.row_no, r.header): r for r in by_file["sales_1.xlsx"]}
    assert first[(2, "Product")].text_value == "P1 & co <x>"
    assert first[(2, "Transaction_Date")].number_value == 45292.0
    assert first[(3, "Invoice_Number")].text_value == " A-1 "
    assert first[(5, "Transaction_Type")].bool_value is True
    assert (4, "Invoice_Number") not in first and (4, "SSD_SRA") not in first
    assert all(r.feed == "sales" and r.received_at is not None for r in cells.collect())
    out = {r.row_no: r for r in
           ingest.clean_sales(read_sheet_rows(cells.filter("file_path like '%sales_1%'")))
           .collect()}
    assert out[2].transaction_date == dt.date(2024, 1, 1) and out[2].invoice_number == "1234"
    assert out[2].line_total == Decimal("37.50")
    assert out[3].transaction_date == dt.date(2024, 3, 5) and out[3].invoice_number == "A-1"
    assert out[4].reason == "bad date"
    assert out[5].transaction_type == "true" and out[5].invoice_number == ""


def test_workbook_stream(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "landing")
    os.makedirs(folder)
    base = os.path.join(scratch_dir, "run")
    write_xlsx(os.path.join(folder, "a.xlsx"), [HEADER, *ROWS])

    def run():
        writer = jobs.start_sales_workbooks(spark, folder, base + "/cp", base + "/outcomes",
                                            base + "/ledger", base + "/quarantine", 1)
        state.run_until_caught_up(writer)

    run()
    write_xlsx(os.path.join(folder, "b.xlsx"), [HEADER, ROWS[1]])
    run()
    outcomes = state.read_batches(spark, base + "/outcomes")
    assert outcomes.count() == 5
    assert state.read_batches(spark, base + "/ledger").count() == 4
    assert state.read_batches(spark, base + "/quarantine").count() == 1


def test_decode_rich_text_formulas_and_wide_columns(spark, scratch_dir):
    import zipfile

    from .xlsx_writer import MAIN, PKG, REL

    folder = os.path.join(scratch_dir, "odd")
    os.makedirs(folder)
    strings = ('<si><t>Customer_Name</t></si><si><r><t>Rich </t></r><r><t>Name</t></r></si>'
               '<si><t>Product</t></si>')
    sheet = (f'<worksheet xmlns="{MAIN}"><sheetData>'
             '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="AA1" t="s"><v>2</v></c>'
             '<c r="AB1" t="inlineStr"><is><t>Flag</t></is></c></row>'
             '<row r="2"><c r="A2" t="s"><v>1</v></c><c r="AA2" t="str"><f>X</f><v>P7</v></c>'
             '<c r="AB2" t="b"><v>0</v></c></row>'
             '<row r="3"><c r="A3" t="e"><v>#N/A</v></c><c r="AA3"><f>1+1</f><v>2</v></c>'
             '<c r="AB3" t="s"/></row>'
             '</sheetData></worksheet>')
    with zipfile.ZipFile(os.path.join(folder, "w.xlsx"), "w") as z:
        z.writestr("xl/workbook.xml",
                   f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                   f'<sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="{PKG}"><Relationship Id="rId1" '
                   f'Target="/xl/worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{strings}</sst>')
    got = {(r.row_no, r.col_no): (r.header, r.kind, r.text_value, r.number_value, r.bool_value)
           for r in read_workbooks(spark, folder, "sales").collect()}
    assert got == {
        (2, 1): ("Customer_Name", "s", "Rich Name", None, None),
        (2, 27): ("Product", "s", "P7", None, None),
        (2, 28): ("Flag", "b", None, None, False),
        (3, 1): ("Customer_Name", "s", "#N/A", None, None),
        (3, 27): ("Product", "n", None, 2.0, None),
    }


def test_unreadable_files_do_not_stop_others(spark, scratch_dir):
    import io
    import re
    import zipfile

    path = os.path.join(scratch_dir, "whole.xlsx")
    write_xlsx(path, [HEADER, *ROWS], inline=True)
    with open(path, "rb") as file:
        whole = file.read()
    # The same sheet without row and cell references, made up for the test; only whole rows fit.
    write_xlsx(path, [HEADER, ROWS[0]])
    bare = io.BytesIO()
    with zipfile.ZipFile(path) as source, zipfile.ZipFile(bare, "w") as target:
        for name in source.namelist():
            target.writestr(name, re.sub(rb'(<row|<c) r="[A-Z0-9]+"', rb"\1", source.read(name)))
    other = io.BytesIO()
    with zipfile.ZipFile(other, "w") as archive:
        archive.writestr("notes.txt", "no workbook")
    files = {"whole": whole, "bare": bare.getvalue(), "cut": whole[:len(whole) // 2], "empty": b"",
             "other": other.getvalue()}
    root = os.path.join(scratch_dir, "tables")
    spark.createDataFrame([(name, dt.datetime(2024, 5, 1), content) for name, content in files.items()],
                          "file_path string, received_at timestamp_ntz, content binary"
                          ).write.parquet(root + "/workbook_files.parquet")
    ledger = os.path.join(scratch_dir, "ledger")
    rows = load_sales_files(spark, root, ledger_path=ledger).collect()
    lines = {(r.file_path, r.row_no): r for r in rows}
    assert len(rows) == 4 + 1 + 3
    for name in ("cut", "empty", "other"):
        bad = lines[name, None]
        assert (bad.accepted, bad.reason) == (False, "unreadable file")
        assert set(bad[5:]) == {None}
    assert lines["bare", 2][3:] == lines["whole", 2][3:] and lines["bare", 2].accepted
    assert spark.read.parquet(ledger).count() == 4


def test_parts_are_found_by_their_links(spark, scratch_dir):
    plain, renamed = (os.path.join(scratch_dir, name) for name in ("plain.xlsx", "renamed.xlsx"))
    write_xlsx(plain, [["Product", "SEP"], ["P1 & more", 2.5], ["P2", None]])
    kind = "http://schemas.openxmlformats.org/officeDocument/2006/relationships/"
    names = {"xl/workbook.xml": "book/main.xml", "xl/sharedStrings.xml": "texts/t.xml",
             "xl/worksheets/sheet2.xml": "book/first.xml", "xl/worksheets/sheet1.xml": "book/second.xml"}
    links = '<?xml version="1.0"?><Relationships>%s</Relationships>'
    with zipfile.ZipFile(plain) as old, zipfile.ZipFile(renamed, "w") as new:
        for name, other in names.items():
            new.writestr(other, old.read(name))
        new.writestr("_rels/.rels", links % (
            f'<Relationship Id="r1" Type="{kind}officeDocument" Target="book/main.xml"/>'))
        new.writestr("book/_rels/main.xml.rels", links % (
            f'<Relationship Id="rId7" Type="{kind}worksheet" Target="first.xml"/>'
            f'<Relationship Id="rId8" Type="{kind}worksheet" Target="/book/second.xml"/>'
            f'<Relationship Id="rId9" Type="{kind}sharedStrings" Target="../texts/t.xml"/>'))
    cells = {}
    for r in read_workbooks(spark, scratch_dir, "sales").collect():
        cells.setdefault(os.path.basename(r.file_path), set()).add(
            (r.row_no, r.header, r.text_value, r.number_value))
    assert cells["plain.xlsx"] == cells["renamed.xlsx"] == {
        (2, "Product", "P1 & more", None), (2, "SEP", None, 2.5), (3, "Product", "P2", None)}
