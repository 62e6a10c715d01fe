"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Two unit vectors with a cosine of c are ``sqrt(2 - 2c)`` apart, so their
projections onto a random direction seldom lie far from each other. Within a
cell of vectors each of many projections is sorted. A query's window around its own value
is then a range of ranks, and every vector inside collides with it. Pairs that collide often enough are
compared in full. How often follows from the window's width, so that a pair at
the threshold passes with a set chance.

Cells come from the sides that a vector takes of a few random planes through
the vectors' mean. A pair that some plane parts in one table of cells meets in another; the
number of tables follows from the chance of that. Larger cells are cut into
parts that meet two by two. Equal vectors are one vector with a count, and links are
counted, not listed, so a crowd of near copies gives as many rows as it has members.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebatekit.sources.tables import durable_checkpoint

from . import tasks, vectors
from .components import connected_components

#: Vectors that a cell holds on average, and at most before it is cut into parts.
CELL, CELL_LIMIT = 2048, 8192
#: Cells are made larger rather than dealing every vector into more tables than this.
MOST_TABLES = 64
PROJECTIONS = 24
#: Half a window's width, in distances of a pair at the threshold.
WINDOW = 2.0
#: Chance that such a pair collides often enough.
COUNT_RECALL = 0.999
#: Numbers handled at once when pairs are compared.
NUMBERS = 1 << 21


def needed_collisions(projections: int, window: float, recall: float) -> int:
    """The most collisions that a pair at the threshold still reaches with chance ``recall``."""
    hit = math.erf(window / math.sqrt(2))
    reached = 0.0
    for count in range(projections, 0, -1):
        reached += math.comb(projections, count) * hit ** count * (1 - hit) ** (projections - count)
        if reached >= recall:
            return count
    return 0


@dataclass(frozen=True)
class Cells:
    """How vectors of one length are dealt into cells."""

    mean: np.ndarray
    bits: int
    tables: int

    @classmethod
    def plan(cls, mean: np.ndarray, count: int, threshold: float, recall: float) -> Cells:
        """The smallest cells that find a pair at the threshold with chance ``recall``."""
        spread = math.sqrt(max(1 - float(mean @ mean), 1e-12))
        angle = 2 * math.asin(min(1.0, math.sqrt(2 - 2 * threshold) / 2 / spread))
        bits = max(0, math.ceil(math.log2(count / CELL)))
        while bits:
            together = (1 - angle / math.pi) ** bits
            if together > 0 and (tables := math.ceil(
                    math.log(1 - recall) / math.log1p(-together))) <= MOST_TABLES:
                return cls(mean, bits, tables)
            bits -= 1
        return cls(mean, 0, 1)

    def codes(self, unit: np.ndarray) -> np.ndarray:
        """Each vector's cell in every table."""
        planes = np.random.default_rng(1).normal(size=(unit.shape[1], self.tables * self.bits))
        sides = ((unit - self.mean) @ planes > 0).reshape(len(unit), self.tables, self.bits)
        return sides @ (1 << np.arange(self.bits, dtype=np.int64))


def unit_vectors(rows: pa.Table) -> np.ndarray:
    made = vectors.matrix(rows)
    made /= np.abs(made).max(axis=1, keepdims=True)  # so that no square overflows or vanishes
    return made / np.linalg.norm(made, axis=1, keepdims=True)


def _of_each_length(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.Table]]:
    rows = pa.Table.from_batches([batch])
    sizes = pc.list_value_length(rows.column("embedding"))
    for size in pc.unique(sizes).to_pylist():
        yield size, rows.filter(pc.equal(sizes, size))


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, tuple[int, np.ndarray]] = {}
    for batch in batches:
        for size, rows in _of_each_length(batch):
            count, total = totals.get(size, (0, np.zeros(size)))
            totals[size] = count + rows.num_rows, total + unit_vectors(rows).sum(axis=0)
    for size, (count, total) in totals.items():
        yield pa.RecordBatch.from_pydict({
            "size": pa.array([size] * size, pa.int32()), "at": pa.array(range(size), pa.int32()),
            "total": total, "count": pa.array([count] * size, pa.int64())})


def plan_cells(nodes: DataFrame, threshold: float, recall: float) -> dict[int, Cells]:
    """For each length of vector how to deal it; the driver sees one mean vector for each."""
    sums = nodes.select("embedding").mapInArrow(_sums, "size int, at int, total double, count long")
    rows = sums.groupBy("size", "at").agg(F.sum("total").alias("total"),
                                          F.sum("count").alias("count")).toPandas()
    return {int(size): Cells.plan((own := part.sort_values("at")).total.to_numpy()
                                  / own["count"].iloc[0], int(own["count"].iloc[0]),
                                  threshold, recall)
            for size, part in rows.groupby("size")}


def deal(nodes: DataFrame, plans: dict[int, Cells]) -> DataFrame:
    """Every vector once for each of its cells, and for each pair of parts it belongs to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, rows in _of_each_length(batch):
                codes = plans[size].codes(unit_vectors(rows))
                yield from rows.append_column("codes", pa.array(list(codes), pa.list_(
                    pa.int64()))).combine_chunks().to_batches()

    kind = nodes.schema["embedding"].dataType.simpleString()
    coded = nodes.select("node", "copies", "embedding").mapInArrow(
        run, f"node long, copies long, embedding {kind}, codes array<long>")
    cell = ["size", "table", "code"]
    dealt = durable_checkpoint(coded, "vector-cells").select(
        "*", F.size("embedding").alias("size"), F.posexplode("codes").alias("table", "code"))
    large = dealt.groupBy(*cell).count().where(F.col("count") > CELL_LIMIT).select(
        *cell, F.ceil(F.col("count") / (CELL_LIMIT // 2)).cast("int").alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    placed = dealt.join(large, cell, "left").withColumn(
        "part", F.pmod(F.xxhash64("node", "table"), parts).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), parts - 1)))
    return placed.withColumn("low", F.least("part", "other")).withColumn(
        "high", F.greatest("part", "other"))


def unite(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of each linked pair; a tree's root is its smallest member."""
    while True:
        a, b = roots[a], roots[b]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((above := roots[roots]) != roots).any():
            roots[:] = above


class Windows:
    """Sorted projections of a set of vectors."""

    def __init__(self, projected: np.ndarray):
        self.sorted = np.sort(projected, axis=0)
        self.ranks = np.argsort(np.argsort(projected, axis=0), axis=0).astype(np.uint16)

    def collisions(self, queries: np.ndarray, half: float) -> np.ndarray:
        """For each query and vector: in how many projections the vector is in the query's window."""
        counts = np.zeros((len(queries), len(self.ranks)), np.uint8)
        for values, ranks, own in zip(self.sorted.T, self.ranks.T, queries.T, strict=True):
            begin = np.searchsorted(values, own - half)
            width = np.searchsorted(values, own + half, side="right") - begin
            # Ranks below the window wrap around to large numbers.
            counts += (ranks - begin.astype(np.uint16)[:, None]) < width.astype(np.uint16)[:, None]
        return counts


def _compare(threshold: float):
    """Kernel for the vectors of one cell or pair of parts: each one's links and a fellow."""
    distance = math.sqrt(2 - 2 * threshold)
    needed = needed_collisions(PROJECTIONS, WINDOW, COUNT_RECALL)

    def run(rows: pa.Table) -> pa.Table:
        unit = unit_vectors(rows)
        ids, copies, part, low, high = (rows.column(c).to_numpy() for c in (
            "node", "copies", "part", "low", "high"))
        # Pairs that met in an earlier table were counted there.
        earlier = np.stack(rows.column("codes").to_numpy())[:, :rows.column("table")[0].as_py()]
        left, right = np.flatnonzero(part == low), np.flatnonzero(part == high)
        directions = np.random.default_rng(2).normal(size=(unit.shape[1], PROJECTIONS))
        projected = unit @ directions
        windows = Windows(projected[right])
        links, roots = np.zeros(len(ids)), np.arange(len(ids))
        step = max(1, NUMBERS // max(len(right), 1))
        pairs = max(1, NUMBERS // (unit.shape[1] + earlier.shape[1]))
        for begin in range(0, len(left), step):
            own = left[begin:begin + step]
            near = windows.collisions(projected[own], WINDOW * distance) >= needed
            if low[0] == high[0]:
                near &= own[:, None] < right
            at, other = np.nonzero(near)
            for first in range(0, len(at), pairs):
                a, b = own[at[first:first + pairs]], right[other[first:first + pairs]]
                new = (earlier[a] != earlier[b]).all(axis=1)
                a, b = a[new], b[new]
                alike = np.einsum("ij,ij->i", unit[a], unit[b]) >= threshold
                a, b = a[alike], b[alike]
                links += np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
                unite(roots, a, b)
        linked = links > 0
        return pa.table({"node": ids[linked], "fellow": ids[roots[linked]],
                         "links": links[linked].astype(np.int64)})

    return run


def near_duplicate_vectors(table: DataFrame, threshold: float = 0.9, recall: float = 0.99
                           ) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vec_id, embedding``.

    Two vectors are linked if their cosine is ``threshold`` or more. ``n_links``
    counts a vector's links, ``component_id`` is the smallest id that links
    reach, and the vector with that id is ``kept``. A pair at the threshold is found with
    a chance of about ``recall``, a closer one more surely; none below it is linked.

    Vectors that are null, zero or hold components that are null or not finite
    link with nothing, nor do rows without an id; vectors of different length are
    not compared. Equal vectors are linked. Rows that share an id keep a row each and
    count as one vector of the graph. Other columns are left out.
    """
    tasks.ship_package(table.sparkSession)
    own = [F.xxhash64("embedding").alias("key1"), F.xxhash64(F.lit(1), "embedding").alias("key2")]
    counts = F.col("vec_id").isNotNull() & vectors.is_finite("embedding") & F.exists(
        "embedding", lambda x: x != 0)
    rows = table.select(F.col("vec_id").cast("long"), "embedding")
    # 128 bits of hash stand for a vector, so that only one of its copies moves.
    nodes = durable_checkpoint(
        rows.where(counts).groupBy(*own).agg(
            F.min("vec_id").alias("node"), F.count("*").alias("copies"),
            F.first("embedding").alias("embedding")), "distinct-vectors")
    dealt = deal(nodes, plan_cells(nodes, threshold, recall))
    found = durable_checkpoint(
        dealt.groupBy("size", "table", "code", "low", "high").applyInArrow(
            _compare(threshold), "node long, fellow long, links long"), "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("fellow").alias("b")))
    known = nodes.select("key1", "key2", "node", "copies").join(links, "node", "left").join(
        groups, "node", "left").select(
        "key1", "key2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    keyed = rows.select("vec_id", *[F.when(counts, key).alias(name)
                                    for key, name in zip(own, ("key1", "key2"), strict=True)])
    component = F.coalesce("component_id", "vec_id")
    return keyed.join(known, ["key1", "key2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of near-duplicates among all stored vectors."""
    return near_duplicate_vectors(tasks.read_documents(spark, tables_dir, "embeddings"))
