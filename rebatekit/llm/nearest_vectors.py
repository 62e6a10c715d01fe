"""Exact top-k search by inner product with two trees.

Queries and data are indexed by the same kind of cover tree: each node has a
centre that is one of its vectors and a radius that covers the rest, and its children
cover it with half the radius. Pairs of a query node and a data node are
followed from the best bound down; a pair is dropped when no data vector below it
can reach the worst k-th score so far within the query group. Pairs of small
nodes are scored in full.

Vectors become integers, so scores are exact. Data is split over Spark tasks;
each returns its best k for every query, and those few are ranked together.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import tasks

SCALE = 1024
#: Vectors scored together rather than split further.
LEAF = 64
#: Vectors without clusters that are scored together.
BLOCK = 512
#: Query components sent to the tasks at once; a larger query set takes more passes.
PASS_NUMBERS = 4 << 20
#: Data vectors indexed at once within a task.
DATA_VECTORS = 1 << 16


@dataclass
class Node:
    """Vectors ``rows`` of a table, within ``radius`` of ``centre``."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, rows: np.ndarray | None = None,
               centre: int | None = None) -> Node:
    """Cover tree over the given rows; children cover their parent with half its radius."""
    rows = np.arange(len(vectors)) if rows is None else rows
    centre = int(rows[0]) if centre is None else centre
    away = np.linalg.norm(vectors[rows] - vectors[centre], axis=1)
    node = Node(rows, vectors[centre], float(away.max(initial=0)))
    if len(rows) <= LEAF or node.radius == 0:
        return node
    left, chosen, near, before = rows, centre, away, len(rows)
    while len(left):
        inside = near <= node.radius / 2
        node.children.append(cover_tree(vectors, left[inside], chosen))
        left = left[~inside]
        if len(node.children) % 8 == 0:
            if len(left) > before * 7 / 8:
                # The rest has no clusters of this size: blocks that are scored in full.
                for part in np.array_split(left, -(-len(left) // BLOCK)):
                    away = np.linalg.norm(vectors[part] - vectors[part[0]], axis=1)
                    node.children.append(Node(part, vectors[part[0]], float(away.max())))
                break
            before = len(left)
        if len(left):
            chosen = int(left[0])
            near = np.linalg.norm(vectors[left] - vectors[chosen], axis=1)
    return node


class Best:
    """The k best scores of every query so far; ties go to the smaller id."""

    NONE = np.iinfo(np.int64).min

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = np.full((queries, k), self.NONE)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def offer(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Candidates with their scores, a row of both for each query of ``rows``."""
        useful = (scores >= self.scores[rows, -1:]).any(axis=0)
        scores, ids = scores[:, useful], ids[:, useful]
        scores = np.hstack((self.scores[rows], scores))
        ids = np.hstack((self.ids[rows], ids))
        order = np.lexsort((ids, ~scores), axis=1)[:, :self.k]
        self.scores[rows] = np.take_along_axis(scores, order, 1)
        self.ids[rows] = np.take_along_axis(ids, order, 1)


def bound(a: Node, b: Node) -> float:
    """No vector below ``b`` has a greater product with any below ``a``."""
    most = a.centre @ b.centre + a.radius * np.linalg.norm(b.centre) + b.radius * (
        np.linalg.norm(a.centre) + a.radius)
    return float(most + 1e-9 * abs(most) + 1)


def search(queries: np.ndarray, query_ids: np.ndarray, tree: Node, vectors: np.ndarray,
           ids: np.ndarray, best: Best) -> None:
    """Add the vectors' scores to ``best``; ``tree`` indexes the queries.

    A query does not find its own id.
    """
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0))
    # Products of such integers and their sums are exact in floating point too, and much faster.
    kind = float if largest * queries.shape[1] < 2 ** 53 else np.int64
    left, right = queries.astype(kind), vectors.astype(kind)
    data = cover_tree(vectors.astype(float))
    queue, count = [(-bound(tree, data), 0, tree, data)], 0
    while queue:
        below, _, a, b = heapq.heappop(queue)
        if -below < best.scores[a.rows, -1].min():
            continue
        if not a.children and not b.children:
            scores = (left[a.rows] @ right[b.rows].T).astype(np.int64)
            found = np.broadcast_to(ids[b.rows], scores.shape)
            own = query_ids[a.rows][:, None] == found
            best.offer(a.rows, np.where(own, Best.NONE, scores),
                       np.where(own, np.iinfo(np.int64).max, found))
            continue
        split_data = b.children and (not a.children or b.radius >= a.radius)
        for pair in ([(a, c) for c in b.children] if split_data else [(c, b) for c in a.children]):
            count += 1
            heapq.heappush(queue, (-bound(*pair), count, *pair))


def by_length(rows: pa.Table | pa.RecordBatch) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and integer vectors of the rows, for each length of vector."""
    ids, vectors = rows.column("vec_id").to_numpy(zero_copy_only=False), rows.column("embedding")
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(float))
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    begins = np.cumsum(sizes) - sizes
    return {int(size): (ids[at := np.flatnonzero(sizes == size)],
                        flat[begins[at][:, None] + np.arange(size)].astype(np.int64))
            for size in np.unique(sizes)}


def usable(vectors: DataFrame) -> DataFrame:
    """Rows that take part: with an id, and a vector of finite numbers only."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < F.lit(float("inf"))))
    return vectors.select(F.col("vec_id").cast("long"), "embedding").where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(finite)


def _search_partition(queries: pa.Table, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = {size: (ids, vectors, cover_tree(vectors.astype(float)), Best(len(ids), k))
                 for size, (ids, vectors) in by_length(queries).items()}
        held: list[pa.RecordBatch] = []

        def look() -> None:
            for size, (ids, vectors) in by_length(pa.Table.from_batches(held)).items():
                if size in asked:
                    query_ids, wanted, tree, best = asked[size]
                    search(wanted, query_ids, tree, vectors, ids, best)
            held.clear()

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= DATA_VECTORS:
                look()
        if held:
            look()
        for ids, _, _, best in asked.values():
            found = best.scores != Best.NONE
            yield pa.RecordBatch.from_pydict({
                "query_id": np.repeat(ids, found.sum(axis=1)), "vec_id": best.ids[found],
                "score": best.scores[found]})

    return run


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's k vectors of greatest inner product.

    Both sides have ``vec_id`` and ``embedding``; components count as
    ``floor(1024 * x)``. Ties go to the smaller id, and a query's own id is not
    found. Rows with a null id or vector, or with components that are null or not
    finite, take no part; vectors of different length are not compared. Repeated
    rows are candidates one by one. An empty side gives an empty result.
    """
    tasks.ship_package(vectors.sparkSession)
    queries, vectors = usable(queries), usable(vectors)
    numbers = queries.agg(F.sum(F.size("embedding"))).first()[0] or 0
    parts = numbers // PASS_NUMBERS + 1
    found = None
    for part in range(parts):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part).toArrow()
        rows = vectors.mapInArrow(_search_partition(own, k),
                                  "query_id long, vec_id long, score long")
        found = rows if found is None else found.union(rows)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches among all stored vectors for every vector whose id is a multiple of 100."""
    vectors = tasks.read_documents(spark, tables_dir, "embeddings")
    return top_k(vectors.where("vec_id % 100 = 0"), vectors)
