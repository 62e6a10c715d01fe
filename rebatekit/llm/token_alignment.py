"""Alignment of two tokenizers over the same texts, and how often their tokens meet.

Every token is an interval of a text's bytes. The intervals of both tokenizers
are sorted by start together, and a running maximum holds how far they reach so
far. A token that starts at or beyond that reach begins a new group, for both
tokenizers end there. Within a group each token of one side overlaps the whole
run of the other, so all its pairs are linked.

The groups of a text are cut without looking at any other text. What needs the
whole corpus is an id pair's count: in how many texts it is linked. Pairs are
counted once for each text, and the counts go back to the texts that hold them.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebatekit.sources.tables import durable_checkpoint

from . import segments, tasks
from .token_files import ByteBpe

BLANK = "▁"


class TokenBytes:
    """The bytes that each id of a vocabulary stands for."""

    def __init__(self, entries: list[bytes]):
        self.lengths = np.fromiter(map(len, entries), np.int64, len(entries))
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.flat = np.frombuffer(b"".join(entries), np.uint8)

    def join(self, ids: np.ndarray) -> bytes:
        return self.flat[segments.spread(self.offsets[ids], self.lengths[ids])].tobytes()


class Aligner:
    """Encodes texts with a byte-level and a sentencepiece vocabulary and groups their tokens."""

    def __init__(self, byte_vocabulary: str, piece_vocabulary: str):
        self.first = ByteBpe(byte_vocabulary)
        self.first.special = []  # their strings are plain text here
        tokenizer = self.first.tokenizer
        letters = {letter: byte for byte, letter in enumerate(self.first.letters)}
        entries = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
        self.first_bytes = TokenBytes([
            bytes(letters[c] for c in entry) if all(c in letters for c in entry)
            else entry.encode() for entry in entries])
        self.second = model = sentencepiece.SentencePieceProcessor(model_file=piece_vocabulary)
        self.second_bytes = TokenBytes([
            bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
            else model.id_to_piece(i).replace(BLANK, " ").encode()
            for i in range(model.get_piece_size())])
        self.size = model.get_piece_size()
        self.names = [np.array([f"{i}{mark}" for mark in ",|;" for i in range(n)], object)
                      for n in (len(entries), self.size)]

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of both tokenizers; none for a text that its tokens do not spell out."""
        lefts = self.first.encode([f" {text}" if text else "" for text in texts])
        rights = [np.array(ids, np.int64) for ids in self.second.encode(texts, num_threads=1)]
        for i, text in enumerate(texts):
            whole = f" {text}".encode() if text else b""
            if (self.first_bytes.join(lefts[i]) != whole
                    or self.second_bytes.join(rights[i]) != whole):
                lefts[i] = rights[i] = np.zeros(0, np.int64)
        return lefts, rights

    def align(self, texts: list[str]) -> Alignment:
        return Alignment(self, *self.encode(texts))


def groups_of(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each interval the number of its group; groups are the runs that overlap."""
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    opens = np.zeros(len(order), np.int64)
    opens[1:] = starts[order][1:] >= reach[:-1]
    groups = np.empty(len(order), np.int64)
    groups[order] = np.cumsum(opens)
    return groups


def tally(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and how often each occurs or its summed weight."""
    if weights is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys)
    keys = keys[order]
    firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[firsts], np.add.reduceat(weights[order], firsts) if len(firsts) else weights


class Alignment:
    """Groups and links of a block of texts."""

    def __init__(self, aligner: Aligner, lefts: list[np.ndarray], rights: list[np.ndarray]):
        self.aligner, self.texts = aligner, len(lefts)
        self.ids = [np.concatenate([*side, np.zeros(0, np.int64)]).astype(np.int64)
                    for side in (lefts, rights)]
        self.counts = [np.fromiter(map(len, side), np.int64, len(side))
                       for side in (lefts, rights)]
        # The texts lie end to end, so that one text's last token ends where the next one begins.
        lengths = [aligner.first_bytes.lengths[self.ids[0]],
                   aligner.second_bytes.lengths[self.ids[1]]]
        ends = [np.cumsum(n) for n in lengths]
        groups = groups_of(np.concatenate([e - n for e, n in zip(ends, lengths, strict=True)]),
                           np.concatenate(ends))
        self.groups = np.split(groups, [len(self.ids[0])])
        total = int(groups.max(initial=-1)) + 1
        self.sizes = [np.bincount(g, minlength=total) for g in self.groups]
        self.owner = np.zeros(total, np.int64)
        self.owner[self.groups[0]] = np.repeat(np.arange(self.texts), self.counts[0])

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum of the groups' values for each text."""
        bounds = np.searchsorted(self.owner, np.arange(self.texts + 1))
        return segments.sums_of(values, bounds)

    def digests(self) -> list[str]:
        """SHA-256 of each text's groups as ``a1,a2|b1;a3|b2,b3``; '' without tokens."""
        before = [np.cumsum(n) for n in self.sizes]
        parts = np.empty(len(self.ids[0]) + len(self.ids[1]), object)
        for side, (ids, groups) in enumerate(zip(self.ids, self.groups, strict=True)):
            other = before[1 - side][groups] - (self.sizes[1][groups] if side == 0 else 0)
            marks = np.zeros(len(ids), np.int64)
            marks[before[side] - 1] = side + 1
            parts[np.arange(len(ids)) + other] = self.aligner.names[side][
                ids + marks * (len(self.aligner.names[side]) // 3)]
        stops = np.cumsum(self.counts[0] + self.counts[1])
        return [hashlib.sha256("".join(part.tolist())[:-1].encode()).hexdigest() if len(part)
                else "" for part in np.split(parts, stops)[:self.texts]]

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct id pairs of each text, their links, and where each text's pairs begin.

        A pair is ``a * size of the second vocabulary + b``. Equal ids of a group
        are taken together first, so long runs of one character stay cheap.
        """
        held = []
        for ids, groups in zip(self.ids, self.groups, strict=True):
            keys, times = tally(groups << 20 | ids)
            held.append((keys >> 20, keys & (1 << 20) - 1, times))
        (left_groups, left, left_times), (right_groups, right, right_times) = held
        sizes = np.bincount(right_groups, minlength=len(self.owner))
        firsts = np.cumsum(sizes) - sizes
        wide = sizes[left_groups]
        partner = segments.spread(firsts[left_groups], wide)
        keys = (np.repeat(self.owner[left_groups] << 32 | left * self.aligner.size, wide)
                + right[partner])
        keys, times = tally(keys, np.repeat(left_times, wide) * right_times[partner])
        return keys & (1 << 32) - 1, times, np.searchsorted(keys >> 32, np.arange(self.texts + 1))


@functools.cache
def load(byte_vocabulary: str, piece_vocabulary: str) -> Aligner:
    return Aligner(byte_vocabulary, piece_vocabulary)


def _lists(flat: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(flat).cast(kind))


def aligned_texts(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str) -> DataFrame:
    """Each text's tokens with their groups, and its distinct linked id pairs.

    Columns: ``doc_id, n_a, n_b, n_groups, n_links, groups_sha256``; ``a_ids,
    a_groups, b_ids, b_groups`` with every token's id and the number of its group
    in the text; ``pairs`` (``a * size of b's vocabulary + b``) and their ``times``.
    A null or empty text, and one that its tokens do not spell out, has no
    tokens. Other columns are left out; rows with equal or null ids stay apart.
    """
    def kernel(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = load(byte_vocabulary, piece_vocabulary).align(tasks.texts_of(batch))
        pairs, times, bounds = found.pairs()
        groups = found.per_text(np.ones(len(found.owner), np.int64))
        columns = {
            "doc_id": batch.column("doc_id"),
            "n_a": pa.array(found.counts[0]), "n_b": pa.array(found.counts[1]),
            "n_groups": pa.array(groups),
            "n_links": pa.array(found.per_text(found.sizes[0] * found.sizes[1])),
            "groups_sha256": pa.array(found.digests(), pa.string())}
        before = np.cumsum(groups) - groups
        for name, ids, numbers, counts in zip("ab", found.ids, found.groups, found.counts,
                                              strict=True):
            ends = np.append(0, np.cumsum(counts))
            columns[f"{name}_ids"] = _lists(ids, ends, pa.int32())
            columns[f"{name}_groups"] = _lists(numbers - np.repeat(before, counts), ends, pa.int32())
        columns["pairs"] = _lists(pairs, bounds, pa.int64())
        columns["times"] = _lists(times, bounds, pa.int64())
        yield pa.RecordBatch.from_pydict(columns)

    numbers = ", ".join(f"{n} long" for n in ("doc_id", "n_a", "n_b", "n_groups", "n_links"))
    lists = ", ".join(f"{n} array<int>" for n in ("a_ids", "a_groups", "b_ids", "b_groups"))
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return tasks.map_batches(rows, f"{numbers}, groups_sha256 string, {lists}, "
                                   "pairs array<long>, times array<long>", kernel)


def pair_counts(aligned: DataFrame, piece_vocabulary: str) -> DataFrame:
    """``pair, a, b, n_docs, best``: in how many texts each id pair is linked.

    ``best`` marks the pairs whose count is the highest of their ``a``, ties included.
    """
    size = sentencepiece.SentencePieceProcessor(model_file=piece_vocabulary).get_piece_size()
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(
        F.count("*").alias("n_docs")).withColumn("a", F.expr(f"pair div {size}"))
    # One row for each id of the first vocabulary.
    highest = counts.groupBy("a").agg(F.max("n_docs").alias("highest"))
    return counts.join(highest, "a").select(
        "pair", "a", (F.col("pair") % size).alias("b"), "n_docs",
        (F.col("n_docs") == F.col("highest")).alias("best"))


def align_documents(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str) -> DataFrame:
    """Token groups and links of each text, weighed by what the whole corpus links.

    Columns: ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256``. ``count_sum`` adds up the links' corpus counts, and ``n_best``
    counts the links that are their first token's most frequent ones. Texts
    without tokens (see :func:`aligned_texts`) have zeros. Both vocabulary files
    must be readable on every executor.
    """
    aligned = aligned_texts(docs, byte_vocabulary, piece_vocabulary).drop(
        "a_ids", "a_groups", "b_ids", "b_groups")
    # The ids may repeat, so the stored rows get numbers of their own.
    stored = durable_checkpoint(aligned.withColumn("row", F.monotonically_increasing_id()),
                                "aligned-texts")
    # Stored too, so that Spark knows its size and joins it accordingly.
    counts = durable_checkpoint(pair_counts(stored, piece_vocabulary), "token-pairs")
    links = stored.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", "link.*").withColumnRenamed("pairs", "pair")
    sums = links.join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"))
    return stored.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_best", "count_sum")],
        "groups_sha256")


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alignment of the byte-level and the sentencepiece vocabulary over all stored documents."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_documents(tasks.read_documents(spark, tables_dir),
                           os.path.join(folder, "byte_bpe_50k.json"),
                           os.path.join(folder, "piece_bpe_32k.model"))
