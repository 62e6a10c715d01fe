"""Uploaded workbooks as sheet rows.

Uploads arrive as one record per non-blank cell of a workbook's first sheet
(``upload_cells``). A *delivery* is one arrival of a file: (received_at,
file_path). A *sheet row* gathers the cells of one delivery and row into a map
from header (exactly as typed) to cell, keeping each cell's kind, so that the
loaders can look fields up by header the way the upload forms did.

Assembly is one aggregation keyed by (delivery, row): every group is a single
spreadsheet row, so groups stay small whatever the size of the upload table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import cells

DELIVERY = ["received_at", "file_path"]
SHEET_ROW = ["received_at", "file_path", "row_no"]
ROW_ORDER = ["received_at", "file_path", "row_no"]


def read_sheet_rows(upload_cells: DataFrame, feed: str | None = None) -> DataFrame:
    """One row per (received_at, file_path, row_no) with ``cells``: header -> cell.

    If a header occurs twice in a row, the cell with the lower column wins.
    ``n_cells`` counts the row's cells. A record with a kind but no value is
    blank: it is left out of the map and not counted. ``feed`` restricts to one
    feed (the filter reaches the Parquet scan).
    """
    src = upload_cells if feed is None else upload_cells.filter(F.col("feed") == feed)
    cell = cells.make_cell(F.col("kind"), F.col("text_value"), F.col("number_value"),
                           F.col("bool_value"))
    # A record whose value field is empty is a blank cell: not in the map, not counted.
    filled = F.when(cells.value(cell).isNotNull(), cell)
    entry = F.when(filled.isNotNull(),
                   F.struct(F.col("col_no"), F.col("header"), filled.alias("cell")))
    grouped = src.groupBy(*SHEET_ROW).agg(
        F.first("feed", ignorenulls=True).alias("feed"),
        F.first("parent_customer_id", ignorenulls=True).alias("parent_customer_id"),
        F.count(filled).cast("int").alias("n_cells"),
        F.array_sort(F.collect_list(entry)).alias("_entries"))
    # Keep the first (lowest column) entry of each header, then build the map.
    first_of_header = F.filter(
        "_entries",
        lambda e, i: ~F.exists(F.slice("_entries", F.lit(1), i),
                               lambda p: p["header"] == e["header"]))
    as_map = F.map_from_entries(F.transform(
        first_of_header, lambda e: F.struct(e["header"].alias("key"), e["cell"].alias("value"))))
    return grouped.select(*SHEET_ROW, "feed", "parent_customer_id", "n_cells",
                          as_map.alias("cells"))


def field(header: str) -> Column:
    """The cell under ``header`` in a sheet row (NULL when the row has none)."""
    return F.col("cells").getItem(header)
