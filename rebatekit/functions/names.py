"""Name matching.

Names, products, suppliers and statuses compare ignoring case and trailing
spaces; leading spaces still count.
Every join on such text goes through :func:`match_key`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def match_key(col: Column | str) -> Column:
    """Case-folded text without trailing spaces; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))


def is_true(col: Column | str) -> Column:
    """A flag that is NULL counts as not set."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(False))
