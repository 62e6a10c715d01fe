"""Byte-pair encoding of whole texts with a word-level vocabulary, and decoding.

A word's symbols form a doubly linked list; a priority queue holds the merges
that its neighbours allow, lowest rank first. A merge whose symbols have
changed since it was queued is stale and skipped. Decoding puts the
vocabulary's strings together again. Ids and decoded texts equal those of the
``tokenizers`` library for the same file. Every distinct word is encoded once
per worker and then looked up.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import segments, tasks

#: Letters that may follow an apostrophe as a contraction of its own.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


def contraction_stops(block: segments.Block, heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The apostrophes among ``heads`` that begin a contraction, and where each one stops."""
    codes = block.codes
    heads = heads[codes[heads] == ord("'")]
    after = [codes[np.minimum(heads + k, len(codes) - 1)] for k in (1, 2)]
    stops = np.zeros(len(heads), np.int64)
    for ending in CONTRACTIONS:
        fits = after[0] == ord(ending[0])
        if len(ending) == 2:
            fits &= after[1] == ord(ending[1])
        stops[fits] = heads[fits] + 1 + len(ending)
    return heads[stops > 0], stops[stops > 0]


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for one vocabulary file in the ``tokenizers`` JSON format."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        model = stored["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"]
        self.merges = {(self.ids[a], self.ids[b]): (rank, self.ids[a + b])
                       for rank, (a, b) in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special)) or "(?!)")
        self.letters = byte_letters()
        strings = {i: s for s, i in [*self.ids.items(), *self.special.items()]}
        self.strings = np.array([strings.get(i, "") for i in range(max(strings) + 1)], object)
        self.pieces = segments.PieceTable(self.encode_word, np.int32)

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word."""
        letters = [self.letters[b] for b in word.encode()]
        letters[-1] += self.suffix
        symbols = [self.ids[x] for x in letters]
        if len(symbols) == 1:
            return symbols
        last = len(symbols) - 1
        left, right = list(range(-1, last)), [*range(1, last + 1), -1]
        merges, queue = self.merges, []
        for at in range(last):
            if merge := merges.get((symbols[at], symbols[at + 1])):
                queue.append((merge[0], at, symbols[at], symbols[at + 1], merge[1]))
        heapq.heapify(queue)
        while queue:
            _, at, first, second, merged = heapq.heappop(queue)
            after = right[at]
            if symbols[at] != first or after < 0 or symbols[after] != second:
                continue  # stale
            symbols[at], symbols[after] = merged, -1
            right[at] = beyond = right[after]
            if beyond >= 0:
                left[beyond] = at
                if merge := merges.get((merged, symbols[beyond])):
                    heapq.heappush(queue, (merge[0], at, merged, symbols[beyond], merge[1]))
            before = left[at]
            if before >= 0 and (merge := merges.get((symbols[before], merged))):
                heapq.heappush(queue, (merge[0], before, symbols[before], merged, merge[1]))
        return [s for s in symbols if s >= 0]

    @staticmethod
    def normalise(text: str) -> str:
        # Each capital is lowered by itself, whatever follows it.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def cut(self, block: segments.Block) -> tuple[np.ndarray, np.ndarray]:
        """Words of normalised texts: contractions, letters, single digits, other signs."""
        kinds = block.classes()
        change = np.ones(len(kinds), bool)
        change[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == segments.NUMBER)
        heads = np.flatnonzero(change & (kinds == segments.OTHER))
        begun, stopped = contraction_stops(block, heads)
        for offset in (1, 2):  # what follows the apostrophe belongs to the contraction
            inside = begun + offset
            change[inside[inside < stopped]] = False
        change[stopped] = True
        starts = np.flatnonzero(change)
        stops = np.append(starts[1:], len(kinds))
        full = (kinds[starts] != segments.SPACE) & (kinds[starts] != segments.END)
        return starts[full], stops[full]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; the strings of special tokens in a text become their ids."""
        parts, marks, firsts = [], [], [0]
        for text in texts:
            begin = 0
            if "<" in text:
                for found in self.special_pattern.finditer(text):
                    parts.append(text[begin:found.start()])
                    marks.append((len(parts), self.special[found.group()]))
                    begin = found.end()
            parts.append(text[begin:])
            firsts.append(len(parts))
        block = segments.Block([self.normalise(part) for part in parts])
        starts, stops = self.cut(block)
        rows = self.pieces.rows(block, starts, stops)
        ids = self.pieces.gather(rows)
        bounds = np.concatenate(([0], np.cumsum(
            segments.sums_of(self.pieces.lengths(rows), block.owners(starts)))))
        special_at = np.array([at for at, _ in marks], np.int64)
        ids = np.insert(ids, bounds[special_at], [i for _, i in marks])
        bounds = bounds[firsts] + np.searchsorted(special_at, firsts, side="right")
        return [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]

    def decode(self, ids: np.ndarray) -> str:
        """The ids' vocabulary strings, with the blank between tokens that the file's format sets."""
        return " ".join(self.strings[ids].tolist())


@functools.cache
def load(path: str) -> WordBpe:
    return WordBpe(path)


def encode_documents(docs: DataFrame, vocabulary: str, keep_ids: bool = False) -> DataFrame:
    """Encode each text and decode it again: ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    ``ids_sha256`` is over the ids as little-endian 32-bit integers and
    ``decoded_sha256`` over the decoded text in UTF-8. With ``keep_ids`` the
    column ``ids`` follows. ``vocabulary`` must be readable on
    every executor. A null or empty text has no tokens; other columns of
    ``docs`` are left out; rows with equal or null ids are encoded one by one.
    """
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    if keep_ids:
        schema += ", ids array<int>"

    def kernel(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        coder = load(vocabulary)
        encoded = coder.encode(tasks.texts_of(batch))
        decoded = [coder.decode(ids) for ids in encoded]
        columns = {
            "doc_id": batch.column("doc_id"),
            "n_tokens": pa.array([len(ids) for ids in encoded], pa.int64()),
            "ids_sha256": [hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest()
                           for ids in encoded],
            "decoded_sha256": [hashlib.sha256(text.encode()).hexdigest() for text in decoded],
        }
        if keep_ids:
            columns["ids"] = pa.array(encoded, pa.list_(pa.int32()))
        yield pa.RecordBatch.from_pydict(columns)

    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return tasks.map_batches(source, schema, kernel)


def vocabulary_path(folder: str | None = None) -> str:
    """The word-level vocabulary in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every stored document."""
    return encode_documents(tasks.read_documents(spark, tables_dir), vocabulary_path())
