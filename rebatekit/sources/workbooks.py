"""Uploaded ``.xlsx`` workbooks as cell records.

Each workbook is decoded on an executor, one file per call, into the records of
``upload_cells``: one per non-blank cell of the first sheet below the header row,
with the header typed above it, the cell's kind (text, number or boolean) and its
value. Files are decoded in parallel; a workbook cannot be split.

A file that is no readable workbook gives one record without row and cell, which
the loaders report as 'unreadable file'; other files are not affected.

Dates stay spreadsheet serial numbers, as upload forms received them; the
loaders convert them. Formula cells contribute their stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import SCHEMAS

CELL_COLUMNS = [f.name for f in SCHEMAS["upload_cells"].fields]
# Columns of Spark's binaryFile source, declared for streaming reads.
BINARY_FILE_SCHEMA = ("path string, modificationTime timestamp, length bigint, "
                      "content binary")
_CELLS = ("array<struct<row_no: int, col_no: int, header: string, kind: string, "
          "text_value: string, number_value: double, bool_value: boolean>>")


def _decoder():
    """The per-file decoder, built as a closure so that executors receive it by
    value: it refers only to the standard library."""
    import datetime as dt
    import io
    import posixpath
    import re
    import xml.etree.ElementTree as ET
    import zipfile
    import zlib

    # What reading raises for files that are broken off, locked or lack an expected part.
    broken = (zipfile.BadZipFile, zlib.error, ET.ParseError, LookupError, ValueError, EOFError,
              OSError, RuntimeError, StopIteration, AttributeError)

    def column_number(ref: str) -> int:
        n = 0
        for ch in re.match(r"[A-Z]+", ref).group(0):
            n = n * 26 + (ord(ch) - 64)
        return n

    def plain(text: str | None) -> str:
        """Text with the format's ``_x000D_`` escapes undone."""
        return re.sub("_x([0-9A-Fa-f]{4})_", lambda m: chr(int(m.group(1), 16)), text or "")

    def text_of(node) -> str:
        """The text of all formatted runs, without reading aids."""
        return "".join(plain(t.text) for t in (*node.findall("{*}t"), *node.findall("{*}r/{*}t")))

    def links_of(z: zipfile.ZipFile, name: str) -> list[tuple[str, str, str]]:
        """Id, kind and part name of each part that the part ``name`` ('' for the file) refers to."""
        folder, own = posixpath.split(name)
        listed = posixpath.join(folder, "_rels", f"{own}.rels")
        if listed not in z.namelist():
            return []
        return [(link.get("Id"), link.get("Type", "").rpartition("/")[2],
                 posixpath.normpath(posixpath.join("/", folder, link.get("Target"))).lstrip("/"))
                for link in ET.fromstring(z.read(listed)).findall("{*}Relationship")]

    def linked(links: list[tuple[str, str, str]], kind: str, usual: str) -> str:
        """Name of the part of a kind; files may omit the kind if the name is the usual one."""
        return next((target for _, own, target in links if own == kind), usual)

    def value_of(cell, shared: list[str]):
        """The cell's text, number or truth value; None if it is blank."""
        kind, value = cell.get("t", "n"), cell.find("{*}v")
        if kind == "inlineStr":
            node = cell.find("{*}is")
            return None if node is None else text_of(node) or None
        if value is None or not value.text:
            return None
        if kind == "s":
            return shared[int(value.text)] or None
        if kind in ("str", "e"):
            return plain(value.text)
        if kind == "b":
            return value.text.strip() in ("1", "true")
        if kind == "d":
            moment = dt.datetime.fromisoformat(value.text.strip()).replace(tzinfo=None)
            return (moment - dt.datetime(1899, 12, 30)) / dt.timedelta(days=1)
        return float(value.text)

    def read(content: bytes) -> list[tuple]:
        z = zipfile.ZipFile(io.BytesIO(content))
        book = linked(links_of(z, ""), "officeDocument", "xl/workbook.xml")
        links = links_of(z, book)
        sheet = ET.fromstring(z.read(book)).find("{*}sheets/{*}sheet")
        chosen = next(value for name, value in sheet.items() if name.endswith("}id"))
        rows = ET.fromstring(z.read(next(target for own, _, target in links if own == chosen))
                             ).findall("{*}sheetData/{*}row")
        texts = linked(links, "sharedStrings", "xl/sharedStrings.xml")
        shared = ([text_of(s) for s in ET.fromstring(z.read(texts)).findall("{*}si")]
                  if texts in z.namelist() else [])
        headers, found, row_no = {}, [], 0
        for row in rows:
            # References are optional: without one, a row or cell follows the one before it.
            row_no, col = int(row.get("r", row_no + 1)), 0
            for cell in row.findall("{*}c"):
                col = column_number(cell.get("r")) if cell.get("r") else col + 1
                value = value_of(cell, shared)
                if value is None:
                    continue
                if row_no == 1:
                    headers[col] = str(value)
                    continue
                kind = {str: "s", bool: "b", float: "n"}[type(value)]
                found.append((row_no, col, headers.get(col, ""), kind,
                              *(value if kind == k else None for k in "snb")))
        return found

    def decode(content):
        try:
            return read(bytes(content or b""))
        except broken:
            return [(None,) * 7]

    return decode


def decode_workbooks(files: DataFrame, feed: str, parent_customer_id: int | None = None
                     ) -> DataFrame:
    """Cell records from workbook files ``file_path, received_at, content`` (batch or stream).

    ``parent_customer_id`` is the group a membership file was uploaded for.
    """
    decode = F.udf(_decoder(), _CELLS)
    return (files.select("file_path", F.col("received_at").cast("timestamp_ntz"),
                         F.explode(decode("content")).alias("cell"))
            .select("file_path", "received_at", "cell.*", F.lit(feed).alias("feed"),
                    F.lit(parent_customer_id).cast("bigint").alias("parent_customer_id"))
            .select(*CELL_COLUMNS))


def arrived_files(files: DataFrame) -> DataFrame:
    """Files of Spark's binaryFile source as uploads; they arrived when last modified."""
    return files.select(F.col("path").alias("file_path"),
                        F.col("modificationTime").alias("received_at"), "content")


def read_workbooks(spark: SparkSession, path: str, feed: str,
                   parent_customer_id: int | None = None) -> DataFrame:
    """Decode every ``.xlsx`` file under ``path`` (a folder or glob) into cell records."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(path))
    return decode_workbooks(arrived_files(files), feed, parent_customer_id)
