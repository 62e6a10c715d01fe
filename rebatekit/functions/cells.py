"""Spreadsheet cells as column expressions.

A cell is ``STRUCT<kind STRING, value STRING>``: kind ``s`` (text), ``n``
(number) or ``b`` (boolean), and the value as text - the text itself, the
shortest decimal text of the number (``1234``, not ``1234.0``), or ``true`` /
``false``. Cleaning branches on the kind, as the uploads did: a phone typed as
a number is not the same as a phone typed as text.

Truthiness follows the upload forms: a missing cell, ``''``, a numeric 0 and
``false`` are absent; any other text - even ``No`` - is present.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_edges

CELL_TYPE = "struct<kind:string,value:string>"
# Days between the spreadsheet epoch (1899-12-30) and 1970-01-01.
SERIAL_EPOCH_OFFSET = 25569
# 9999-12-31, the last date of a spreadsheet.
LAST_SERIAL = 2958465
# Text date layouts accepted on upload, tried in this order.
DATE_FORMATS = ["yyyy-MM-dd", "M/d/yyyy", "yyyy/M/d", "d MMM yyyy"]


def number_text(number: Column) -> Column:
    """Shortest plain decimal text of a double: 45292.0 -> '45292', 1.0E7 -> '10000000'.

    Spark writes doubles in Java's shortest form, switching to exponent
    notation for large and small magnitudes; going through a wide decimal makes
    it plain, and trailing zeros are then dropped. Magnitudes beyond the
    decimal's range keep Spark's own text.
    """
    as_text = number.cast("string")
    plain = as_text.try_cast("decimal(38,18)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(plain, r"0+$", ""), r"\.$", "")
    return F.when(number.isNotNull(), F.coalesce(trimmed, as_text))


def make_cell(kind: Column, text: Column, number: Column, flag: Column) -> Column:
    """Build a cell from a raw (kind, text, number, boolean) record."""
    value = (F.when(kind == "s", text)
             .when(kind == "n", number_text(number))
             .when(kind == "b", F.when(flag, F.lit("true")).when(~flag, F.lit("false"))))
    return F.when(kind.isNotNull(), F.struct(kind.alias("kind"), value.alias("value")))




def kind(cell: Column) -> Column:
    return cell.getField("kind")


def value(cell: Column) -> Column:
    return cell.getField("value")


def truthy(cell: Column) -> Column:
    """Present, not '', not a numeric 0 and not false."""
    v = value(cell)
    return (F.when(cell.isNull(), F.lit(False))
            .when(kind(cell) == "s", F.coalesce(v != "", F.lit(False)))
            .when(kind(cell) == "n", F.coalesce(v.try_cast("double") != 0, F.lit(False)))
            .when(kind(cell) == "b", F.coalesce(v == "true", F.lit(False)))
            .otherwise(F.lit(False)))


def or_default(cell: Column, default: str = "") -> Column:
    """The cell's text when truthy, else ``default``."""
    return F.when(truthy(cell), value(cell)).otherwise(F.lit(default))


def yes_flag(cell: Column) -> Column:
    """True exactly for the text ``Yes`` (case and spaces matter)."""
    return F.coalesce((kind(cell) == "s") & (value(cell) == "Yes"), F.lit(False))


def clean_text(cell: Column) -> Column:
    """Text trimmed of all edge white space; empty or non-text gives NULL."""
    trimmed = strip_edges(value(cell))
    return F.when((kind(cell) == "s") & (trimmed != ""), trimmed)


def digits_only(cell: Column) -> Column:
    """Digits of a text cell; any other kind gives NULL."""
    return F.when(kind(cell) == "s", F.regexp_replace(value(cell), "[^0-9]", ""))


def cell_decimal(cell: Column, dtype: str) -> Column:
    """A number cell or numeric text as a decimal, rounded half-up; NULL if it does not convert."""
    return F.when(kind(cell).isin("n", "s"), strip_edges(value(cell))).try_cast(dtype)


def cell_int(cell: Column) -> Column:
    """A number cell or numeric text as an INT, fractions truncated; NULL if not convertible."""
    return cell_decimal(cell, "decimal(38,18)").try_cast("int")




def serial_date(number: Column) -> Column:
    """Spreadsheet serial day number to a date, dropping any time fraction.

    Numbers past the last day a spreadsheet can show are no dates and give NULL.
    """
    days = F.when(F.abs(number) <= LAST_SERIAL, F.floor(number - SERIAL_EPOCH_OFFSET))
    return F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))


def cell_date(cell: Column) -> Column:
    """A number cell as a serial date, or text in one of :data:`DATE_FORMATS`; else NULL."""
    text = strip_edges(value(cell))
    parsed = F.coalesce(*[F.try_to_date(text, fmt) for fmt in DATE_FORMATS])
    return (F.when(kind(cell) == "n", serial_date(value(cell).try_cast("double")))
            .when(kind(cell) == "s", parsed))
