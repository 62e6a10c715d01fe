"""Text helpers for documents and cleaning, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that must not appear raw in HTML text or attribute values, with
# their entity; '&' has to be replaced first.
HTML_ENTITIES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")]

# Edge white space as spreadsheets deliver it: ASCII space and controls,
# Unicode separators (no-break spaces included) and the byte-order mark.
EDGE_SPACE = r"^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$"


def html_escape(col: Column) -> Column:
    """HTML-escape a text column (NULL stays NULL)."""
    out = col
    for raw, entity in HTML_ENTITIES:
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def html_text(col: Column, missing: str = "N/A") -> Column:
    """Escaped text, with ``missing`` for NULL."""
    return F.coalesce(html_escape(col.cast("string")), F.lit(missing))


def strip_edges(col: Column) -> Column:
    """Remove all edge white space, including tabs, no-break spaces and BOMs."""
    return F.regexp_replace(col, EDGE_SPACE, "")

