"""Hard negatives: for each anchor and positive, other labels' vectors that score nearly as high.

A negative suits a positive if its score lies in a window below the positive's.
The windows of one anchor overlap. Their upper limits cut the scores into
slots that don't, so one look at a vector settles its slot. Each block of
vectors keeps its best few of every slot, and so does their union. Whatever
lies below a limit is the union of that slot and all lower ones; its best few
are among those kept, and the window's lower limit then cuts them off.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebatekit.sources.tables import durable_checkpoint

from . import tasks, vectors

SCALE = 256
#: Scores computed at once.
SCORES = 1 << 22


def strongest(scores: np.ndarray, allowed: np.ndarray, count: int
              ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and columns of each row's ``count`` greatest allowed scores; ties go to the left."""
    none = -np.inf if scores.dtype.kind == "f" else np.iinfo(scores.dtype).min
    left, rows = np.where(allowed, scores, none), np.arange(len(scores))
    for _ in range(count):
        at = left.argmax(axis=1)
        found = left[rows, at] > none
        if not found.any():
            return
        yield rows[found], at[found]
        left[rows, at] = none


def _integers(rows: pa.Table) -> np.ndarray:
    return np.floor(SCALE * vectors.matrix(rows))


def _selector(count: int, slots: bool):
    """Kernel that keeps each anchor's best ``count`` vectors: of every slot, or of its own label."""
    def select(anchors: pa.Table, others: pa.Table) -> pa.Table:
        held = [np.zeros((4, 0), np.int64)]
        if anchors.num_rows and others.num_rows:
            others = others.sort_by("vec_id")
            left, right = _integers(anchors), _integers(others)
            largest = np.abs(left).max(initial=0) * np.abs(right).max(initial=0)
            if largest * left.shape[1] >= 2 ** 53:  # beyond this, doubles are not exact
                left, right = left.astype(np.int64), right.astype(np.int64)
            ids, labels = (others.column(c).to_numpy() for c in ("vec_id", "label"))
            own_ids, own_labels = (anchors.column(c).to_numpy() for c in ("vec_id", "label"))
            limits = anchors.column("limits").to_pylist() if slots else [[]] * len(left)
            step = max(1, SCORES // len(right))
            for begin in range(0, len(left), step):
                part = slice(begin, begin + step)
                scores = left[part] @ right.T
                same = own_labels[part, None] == labels
                if slots:
                    most = max(map(len, limits[part]))
                    table = np.full((len(scores), most + 1), -np.inf)
                    for row, own in enumerate(limits[part]):
                        table[row, :len(own)] = own
                    wanted = [(slot, ~same & (scores <= table[:, slot, None])
                               & (scores > table[:, slot + 1, None])) for slot in range(most)]
                else:
                    wanted = [(0, same & (own_ids[part, None] != ids))]
                for slot, allowed in wanted:
                    for rows, at in strongest(scores, allowed, count):
                        held.append(np.stack((own_ids[part][rows], np.full(len(rows), slot),
                                              ids[at], scores[rows, at].astype(np.int64))))
        return pa.table(dict(zip(("anchor_id", "slot", "vec_id", "score"),
                                 np.concatenate(held, axis=1).astype(np.int64), strict=True)))

    return select


_SELECTED = "anchor_id long, slot long, vec_id long, score long"


def _best(selected: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return selected.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(anchors: DataFrame, candidates: DataFrame, positives: int = 5,
                        negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Both sides have ``vec_id, label, embedding``. A component counts as
    ``floor(256 * x)`` and a score is the integer inner product with the anchor,
    which has to fit 64 bits. An anchor's positives are its ``positives`` best
    others of the same label. For each, the first ``negatives`` vectors of other
    labels that score from ``low`` to ``high`` percent of the positive follow. Ties go to
    the smaller id.

    Rows with a null id, label or vector, or with components that are null or not
    finite, take no part; vectors of different length are not compared. Of rows
    that repeat an anchor's id one is the anchor; repeated candidates count one by
    one. Other columns are left out. An anchor without positives, and a positive without
    suitable negatives, give no row.
    """
    tasks.ship_package(candidates.sparkSession)
    anchors, candidates = (
        df.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull()
                 & vectors.is_finite("embedding"))
        .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
        for df in (anchors, candidates))
    anchors = anchors.dropDuplicates(["vec_id"])
    near = vectors.meet_in_blocks(anchors, candidates, _selector(positives, slots=False), _SELECTED)
    # A negative score has no percentage below it.
    found = durable_checkpoint(
        _best(near, positives).where("score >= 0").select(
            "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"),
            F.expr(f"{high} * score div 100").alias("limit")), "positives")
    limits = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_set("limit"), asc=False).alias("limits"))
    hard = vectors.meet_in_blocks(anchors.join(limits, "vec_id"), candidates,
                                  _selector(negatives, slots=True), _SELECTED)
    kept = _best(hard, negatives).groupBy("anchor_id").agg(F.array_sort(F.collect_list(
        F.struct((-F.col("score")).alias("minus"), "vec_id"))).alias("below"))
    window = F.slice(F.filter("below", lambda x: (-x["minus"] <= F.col("limit")) & (
        -100 * x["minus"] >= low * F.col("positive_score"))), 1, negatives)
    return found.join(kept, "anchor_id").select(
        "anchor_id", "positive_id", "positive_score", F.posexplode(window).alias("at", "negative")
    ).select("anchor_id", "positive_id", (F.col("at") + 1).alias("rank"),
             F.col("negative.vec_id").alias("negative_id"), "positive_score",
             (-F.col("negative.minus")).alias("negative_score"))
