"""Groups of near-duplicate texts by weighted MinHash.

A text is a bag of five-word shingles; two texts are linked when their bags'
weighted Jaccard similarity (shared shingles over all, repeats counted) is at
least 0.8. Signatures come from BagMinHash: a shingle of weight w owns the
arrival times of Poisson processes over the weight levels up to w, the levels
of one octave share a process whose points are dealt to single levels, and each
signature slot keeps the earliest point that fell into it. Two bags agree in a
slot with a probability equal to their similarity.

Signatures are cut into bands. Texts sharing a band are candidates, in two
steps that never list all pairs of a band: first each against the band's most
connected text, then, for texts still in different groups, blocks of signatures
against each other. Every link is verified on the full bags.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebatekit.sources.tables import durable_checkpoint

from . import segments, tasks
from .components import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: 40 bands of 8 slots: texts of similarity 0.8 share a band with probability 0.9993.
BANDS, BAND_SLOTS = 40, 8
#: Slots of a signature; those beyond the bands sharpen the estimate of similarity.
SLOTS = 640
#: Signatures of a linked pair agree in at least this share of slots (0.8 less 4.4 deviations).
LIKELY = 0.73
#: Texts of one band compared with each other at once.
CELL_TEXTS = 512

_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Multiples of it set places, octaves and slots apart.
_APART = np.arange(1024, dtype=np.uint64) * _STEP


def bags(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, their counts, where each text's begin, and text identities.

    A text of one to four words is a single shingle. Texts with the same words in
    the same order have the same identity; a text without words is identified
    by its characters.
    """
    hashes, bounds = segments.words(texts)
    sizes = np.diff(bounds)
    shingles = np.zeros(len(hashes), np.uint64)
    for k in range(SHINGLE_WORDS):
        shingles[:len(hashes) - k] += segments.mix(hashes[k:] + _APART[k + 1])
    owner = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(len(hashes)) - np.repeat(bounds[:-1], sizes)
    keep = place <= np.repeat(sizes - SHINGLE_WORDS, sizes)
    for i in np.flatnonzero((sizes > 0) & (sizes < SHINGLE_WORDS)):
        a, b = bounds[i], bounds[i + 1]
        shingles[a] = segments.mix(hashes[a:b] + _APART[1:b - a + 1]).sum(dtype=np.uint64)
        keep[a] = True
    shingles, owner = segments.mix(shingles[keep]), owner[keep]
    ends = np.searchsorted(owner, np.arange(len(texts) + 1))
    for a, b in zip(ends[:-1], ends[1:], strict=True):
        shingles[a:b].sort()
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    counts = np.diff(np.append(first, len(shingles)))

    ordered = segments.mix(hashes + place.astype(np.uint64) * _STEP)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(ordered, dtype=np.uint64)))
    block = segments.Block(texts)
    identity = np.where(sizes > 0, segments.mix(sums[bounds[1:]] - sums[bounds[:-1]]),
                        block.hashes(block.begins, block.ends))
    return shingles[first], counts, np.searchsorted(owner[first], np.arange(len(texts) + 1)), identity


def signatures(shingles: np.ndarray, counts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """BagMinHash signature of each bag, one row of ``SLOTS`` values for each."""
    texts = len(bounds) - 1
    owner = np.repeat(np.arange(texts), np.diff(bounds))
    keys, widths, floors, weights, owners = [], [], [], [], []
    floor, octave = 0, 0
    while len(above := np.flatnonzero(counts > floor)):
        keys.append(segments.mix(shingles[above] + _APART[octave + 1]))
        widths.append(np.full(len(above), max(floor, 1), np.uint64))
        floors.append(np.full(len(above), floor, np.uint64))
        weights.append(counts[above].astype(np.uint64))
        owners.append(owner[above])
        floor, octave = max(2 * floor, 1), octave + 1
    key, width, low, weight, own = map(np.concatenate, (keys, widths, floors, weights, owners)) \
        if keys else (np.zeros(0, np.uint64),) * 5
    own = own.astype(np.int64)

    earliest = np.full(texts * SLOTS, np.inf)
    signature = np.zeros(texts * SLOTS, np.uint64)
    time, drawn = np.zeros(len(key)), 0
    while len(key):
        points = max(1, 8192 // len(key))  # of each process in this round
        steps = np.arange(drawn + 1, drawn + points + 1, dtype=np.uint64) * _STEP
        drawn += points
        draw = segments.mix(key[:, None] + steps)
        gaps = -np.log1p((draw >> np.uint64(11)) * -(2.0 ** -53)) / width[:, None]
        times = time[:, None] + np.cumsum(gaps, axis=1)
        place = segments.mix(draw + np.uint64(1))
        slot = ((place >> np.uint64(32)) * np.uint64(SLOTS) >> np.uint64(32)).astype(np.int64)
        level = low[:, None] + ((place & np.uint64(0xFFFFFFFF)) * width[:, None] >> np.uint64(32))
        counted = level < weight[:, None]
        at, when = (own[:, None] * SLOTS + slot)[counted], times[counted]
        np.minimum.at(earliest, at, when)
        won = when == earliest[at]
        signature[at[won]] = draw[counted][won]
        latest = earliest.reshape(texts, SLOTS).max(axis=1)
        going = times[:, -1] < latest[own]
        key, width, low, weight, own = (x[going] for x in (key, width, low, weight, own))
        time = times[going, -1]
    return signature.reshape(texts, SLOTS)


def _sign(texts: list[str | None]) -> pa.Array:
    shingles, counts, bounds, identity = bags([text or "" for text in texts])
    signed = signatures(shingles, counts, bounds)
    banded = signed[:, :BANDS * BAND_SLOTS]
    bands = segments.mix(banded + _APART[1:banded.shape[1] + 1]).reshape(len(texts), BANDS, BAND_SLOTS).sum(2, np.uint64)
    worded = np.diff(bounds) > 0
    return tasks.fields(
        content=pa.array(identity.view(np.int64), mask=np.array([t is None for t in texts], bool)),
        bands=pa.array([row if ok else [] for row, ok in zip(bands.view(np.int64), worded,
                                                            strict=True)], pa.list_(pa.int64())),
        codes=pa.array([row.tobytes() for row in signed.astype(np.uint8)], pa.binary()))


def _similarity(first: pa.Array, second: pa.Array) -> pa.Array:
    """Weighted Jaccard similarity of the two texts' bags, row by row."""
    both = pa.RecordBatch.from_arrays([pc.binary_join_element_wise(first, second, ""),
                                       first, second], ["text", "a", "b"])
    found = [np.zeros(0)]
    for block in tasks.text_blocks(both):
        one, two = (bags(block.column(c).to_pylist()) for c in "ab")
        for i in range(block.num_rows):
            (x, cx), (y, cy) = ((s[b[i]:b[i + 1]], c[b[i]:b[i + 1]]) for s, c, b, _ in (one, two))
            _, at, to = np.intersect1d(x, y, assume_unique=True, return_indices=True)
            shared = np.minimum(cx[at], cy[to]).sum()
            found.append(shared / (cx.sum() + cy.sum() - shared))
    return pa.array(np.hstack(found).astype(float), pa.float64())


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs of contents ``a, b`` whose texts are similar enough."""
    similarity = F.arrow_udf(_similarity, "double")
    joined = (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
              .withColumn("similarity", similarity("text_a", "text_b")))
    return durable_checkpoint(
        joined.where(F.col("similarity") >= SIMILARITY).select("a", "b"), "links")


def _likely_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of one cell's two sides, in different groups, whose signatures mostly agree.

    Texts may share several bands; the first of them reports the pair.
    """
    for batch in batches:
        found = [np.zeros((0, 2), np.int64)]
        for row in range(batch.num_rows):
            members = batch.column("members")[row].values
            node, group, side = (members.field(k).to_numpy() for k in ("content", "group", "side"))
            codes = np.frombuffer(b"".join(members.field("codes").to_pylist()),
                                  np.uint8).reshape(-1, SLOTS)
            bands = members.field("bands").values.to_numpy().reshape(-1, BANDS)
            key = batch.column("key")[row].as_py()
            right = np.flatnonzero(side == 1) if side.any() else np.arange(len(node))
            left = np.flatnonzero(side == 0)
            for i in left:
                other = right[(group[right] != group[i]) & (node[right] != node[i])]
                near = other[(codes[other] == codes[i]).mean(axis=1) >= LIKELY]
                near = near[bands[i][(bands[near] == bands[i]).argmax(axis=1)] == key]
                found.append(np.column_stack((np.minimum(node[near], node[i]),
                                              np.maximum(node[near], node[i]))))
        pairs = np.unique(np.concatenate(found), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _pairs_between_groups(shared: DataFrame, signed: DataFrame, groups: DataFrame) -> DataFrame:
    """Likely pairs of texts that share a band but are in different groups so far."""
    placed = shared.join(groups.toDF("content", "group"), "content", "left").withColumn(
        "group", F.coalesce("group", "content"))
    mixed = placed.groupBy("key", "group").agg(F.count("*").alias("texts")).groupBy("key").agg(
        F.max(F.struct("texts", "group")).alias("main"), F.sum("texts").alias("all"),
        F.count("*").alias("groups")).where("groups > 1").select(
        "key", F.col("main.group").alias("main"),
        F.ceil(F.col("main.texts") / CELL_TEXTS).cast("int").alias("main_parts"),
        F.ceil((F.col("all") - F.col("main.texts")) / CELL_TEXTS).cast("int").alias("parts"))
    # A band's texts are cut into parts, and parts meet two by two in a cell of their own. Those
    # of the largest group come last and meet only the others, so a huge group costs little.
    in_main = F.col("group") == F.col("main")
    number = F.xxhash64("content")
    part = F.when(in_main, F.col("parts") + F.pmod(number, F.col("main_parts"))).otherwise(
        F.pmod(number, F.col("parts"))).cast("int")
    last = F.when(in_main, F.col("parts")).otherwise(F.col("parts") + F.col("main_parts")) - 1
    dealt = (placed.join(mixed, "key")
             .select("key", "content", "group", part.alias("part"),
                     F.explode(F.sequence(F.lit(0), last)).alias("other"))
             .select("key", "content", "group", F.least("part", "other").alias("x"),
                     F.greatest("part", "other").alias("y"),
                     (F.col("part") > F.col("other")).cast("int").alias("side")))
    # Only the texts that meet others need their signatures; stored, their number is known.
    met = durable_checkpoint(dealt.select("content").distinct(), "texts-to-compare")
    signatures_met = signed.select("content", "bands", "codes").join(
        met, "content", "left_semi").groupBy("content").agg(
        F.first(F.struct("bands", "codes")).alias("s")).select("content", "s.*")
    cells = dealt.join(signatures_met, "content").groupBy("key", "x", "y").agg(
        F.collect_list(F.struct("content", "group", "side", "codes", "bands")).alias("members"))
    return cells.select("key", "members").mapInArrow(_likely_pairs, "a long, b long").distinct()


def group_documents(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as struct ``doc``, with ``content`` and its group ``node``.

    Groups are the connected components of links between texts. Equal texts
    (word for word, ignoring case and punctuation) are copies; texts without any
    word are copies only when identical, the empty text included. A null text
    has a null group. Ids may be null or repeated; rows count one by one.
    """
    tasks.ship_package(docs.sparkSession)
    sign = tasks.text_function("content long, bands array<long>, codes binary", _sign)
    signed = durable_checkpoint(
        docs.select(F.struct("*").alias("doc"), sign(F.col("text").cast("string")).alias("s"))
        .select("doc", "s.*"), "signatures")
    nodes = durable_checkpoint(
        signed.where(F.size("bands") > 0).groupBy("content").agg(
            F.first("bands").alias("bands")), "nodes")
    keyed = nodes.select("content", F.explode("bands").alias("key"))
    sizes = keyed.groupBy("key").agg(F.count("*").alias("texts")).where("texts > 1")
    shared = durable_checkpoint(keyed.join(sizes, "key"), "shared-bands")

    weight = durable_checkpoint(
        shared.groupBy("content").agg(F.sum("texts").alias("weight")), "candidate-weights")
    # One text for each candidate; copies collapse before they are shuffled.
    texts = durable_checkpoint(
        signed.select("content", F.col("doc.text").cast("string").alias("text"))
        .join(weight, "content", "left_semi").groupBy("content")
        .agg(F.first("text").alias("text")), "candidate-texts")
    centres = shared.join(weight, "content").groupBy("key").agg(
        F.max(F.struct("weight", "content")).getField("content").alias("centre"))
    star = durable_checkpoint(
        shared.join(centres, "key").where("content <> centre")
        .select(F.least("content", "centre").alias("a"), F.greatest("content", "centre").alias("b"))
        .distinct(), "candidates")
    links = _verified(star, texts)
    groups = durable_checkpoint(connected_components(links), "groups")

    between = durable_checkpoint(
        _pairs_between_groups(shared, signed, groups).join(star, ["a", "b"], "left_anti"),
        "candidates")
    more = _verified(between, texts)
    groups = durable_checkpoint(connected_components(links.union(more)), "groups")
    return signed.select("doc", "content").join(
        groups.select(F.col("node").alias("content"), "component"), "content", "left").select(
        "doc", "content", F.coalesce("component", "content").alias("group"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: the one with the smallest id.

    Rows with a null text all stay. Columns are those of ``docs``.
    """
    rows = durable_checkpoint(
        group_documents(docs).withColumn("row", F.monotonically_increasing_id()), "grouped")
    order = F.struct(F.col("doc.doc_id").isNull(), F.col("doc.doc_id"), F.col("row"))
    first = rows.where("group is not null").groupBy("group").agg(F.min_by("row", order).alias("row"))
    kept = rows.join(first.select("row"), "row", "left_semi").select("doc").union(
        rows.where("group is null").select("doc"))
    return kept.select("doc.*")


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, class_id`` of every stored document.

    ``class_id`` is the smallest doc_id of the document's group, its own if it is alone.
    """
    docs = tasks.read_documents(spark, tables_dir).select(F.col("doc_id").cast("long"), "text")
    rows = durable_checkpoint(group_documents(docs).select("doc.doc_id", "group"), "grouped")
    classes = rows.groupBy("group").agg(F.min("doc_id").alias("class_id"))
    return rows.join(classes, "group", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
