"""Helpers for operators on tables of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Numbers held by one block of vectors.
BLOCK_NUMBERS = 1 << 22


def is_finite(vector: str) -> Column:
    """The vector is not null and holds finite numbers only."""
    return F.col(vector).isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))


def matrix(rows: pa.Table, column: str = "embedding") -> np.ndarray:
    """Vectors of one length as the rows of a matrix of doubles."""
    flat = rows.column(column).combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(float).reshape(rows.num_rows, -1)


def block_count(vectors: DataFrame, column: str = "embedding") -> int:
    """How many blocks of ``BLOCK_NUMBERS`` numbers the vectors fill."""
    numbers = vectors.agg(F.sum(F.size(column).cast("long"))).first()[0] or 0
    return numbers // BLOCK_NUMBERS + 1


def meet_in_blocks(queries: DataFrame, vectors: DataFrame, kernel, schema: str) -> DataFrame:
    """Run ``kernel(queries, vectors)`` on Arrow tables so that every query meets every vector.

    Both sides have ``vec_id`` and ``embedding`` and are dealt into blocks of
    bounded size by a hash of the id; one task handles one block of each. Vectors
    of different length do not meet. Nothing passes through the driver but the
    two numbers of blocks.
    """
    counts = [block_count(queries), block_count(vectors)]
    sides = []
    for own, df in enumerate((queries, vectors)):
        block = F.pmod(F.xxhash64("vec_id"), F.lit(counts[own])).cast("int")
        others = F.explode(F.sequence(F.lit(0), F.lit(counts[1 - own] - 1)))
        columns = {"_own": block, "_other": others} if own == 0 else {
            "_other": block, "_own": others}
        dealt = df.select("*", F.size("embedding").alias("_length"),
                          *[c.alias(name) for name, c in columns.items()])
        # New column names tell the sides apart if both come from one table.
        renamed = dealt.toDF(*[f"{name}{own}" for name in dealt.columns])
        sides.append(renamed.groupBy(f"_length{own}", f"_own{own}", f"_other{own}"))

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        return kernel(*[side.rename_columns([name[:-1] for name in side.column_names])
                        for side in (left, right)])

    return sides[0].cogroup(sides[1]).applyInArrow(run, schema)
