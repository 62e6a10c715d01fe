"""Dense row numbers and new ids without funnelling rows through one task.

A window with an ORDER BY and no PARTITION BY moves every row to a single
partition. Instead rows are range-partitioned on the order, sorted within each
partition and stored with their partition and position in it (so the
numbering does not depend on a recomputation), and each
partition's rows are numbered from an offset: the row count of all earlier
partitions. Only the per-partition counts (one row per partition) are
combined centrally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import durable_checkpoint

_PID = "_part"
_LOCAL = "_local"


def number_rows(df: DataFrame, order: list[Column | str], name: str = "position",
                start: int | Column = 1, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order`` (ties in any order).

    ``order`` columns may carry ``asc_nulls_first()`` and similar. ``start`` may
    be a column expression of one value per DataFrame (for example a literal).
    """
    # Rows equal on every order column may be numbered in any order; the input
    # position breaks such ties, so a run of identical rows (however large) is
    # spread over several range partitions instead of landing in one.
    # The input is stored once, tie-breaker included, so that range sampling
    # and the sort read the stored rows rather than evaluating the input (and
    # rescanning its sources) twice, and so that its size is known.
    tie = F.monotonically_increasing_id().alias("_tie")
    keyed = durable_checkpoint(df.select("*", tie), "numbering-input")
    n = partitions or _partitions_for(keyed)
    full_order = [*order, F.col("_tie")]
    ranged = keyed.repartitionByRange(n, *full_order).sortWithinPartitions(*full_order)
    fixed = durable_checkpoint(ranged.withColumn(_PID, F.spark_partition_id())
                               .withColumn(_LOCAL, F.monotonically_increasing_id()),
                               "numbered")
    per_part = fixed.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"),
                                       F.min(_LOCAL).alias("_first"))
    base = per_part.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy(_PID).rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))).select(_PID, "_offset", "_first")
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (fixed.join(F.broadcast(base), _PID)
            .withColumn(name, (start_col + F.col("_offset")
                               + (F.col(_LOCAL) - F.col("_first"))).cast("bigint"))
            .drop(_PID, _LOCAL, "_offset", "_first", "_tie"))


# Target size of one range partition of stored rows.
PARTITION_BYTES = 128 * 1024 * 1024


def _partitions_for(stored: DataFrame) -> int:
    """Range partitions for rows stored in one folder: one for each 128 MB."""
    files = stored.inputFiles()
    if not files:
        return 1
    spark = stored.sparkSession
    folder = spark._jvm.org.apache.hadoop.fs.Path(files[0]).getParent()
    store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return max(1, -(-store.getContentSummary(folder).getLength() // PARTITION_BYTES))


def next_id(table: DataFrame, column: str) -> Column:
    """A scalar column: one above the table's largest ``column`` (1 when empty)."""
    return table.select(F.coalesce(F.max(column), F.lit(0)).cast("bigint") + 1).scalar()
