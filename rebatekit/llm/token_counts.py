"""Exact token counts at every prefix of a text, for a sentencepiece BPE vocabulary.

A text cut after any character has one valid encoding, and its last token
joins one shorter prefix: the one whose own last token can stand next to it
(the two, merged afresh, stay two). So a table over prefixes gives the count at
every position in one pass, and truncation or budget questions are lookups in
that table instead of encodings.

No token holds certain neighbouring characters, such as a letter and the space
after it. Texts are cut there first; each distinct piece gets its table once per
worker.
"""

from __future__ import annotations

import functools
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import segments, tasks

#: The vocabulary writes a space as this character.
BLANK = "▁"


class PrefixCounter:
    """Prefix tables for one sentencepiece BPE model with byte fallback."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.get_piece_size())
               if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.scores = {model.id_to_piece(i).replace(BLANK, " "): model.get_score(i) for i in ids}
        self.longest = max(map(len, self.scores))
        # Pairs of ASCII characters, and of an ASCII and any other one, that some token holds.
        self.joined = np.zeros((129, 129), bool)
        for token in self.scores:
            codes = [min(ord(c), 128) for c in token]
            self.joined[codes[:-1], codes[1:]] = True
        self.pairs: dict[tuple[str, str], bool] = {}
        self.pieces = segments.PieceTable(self.prefix_counts, np.int32)

    def merged(self, text: str) -> list[str]:
        """Tokens of a short text by merging: best score first, then leftmost."""
        parts: list[str | None] = list(text)
        right = [*range(1, len(parts)), -1]
        left = list(range(-1, len(parts) - 1))
        queue: list[tuple[float, int, str, int]] = []

        def offer(a: int, b: int) -> None:
            both = parts[a] + parts[b]
            if both in self.scores:
                heapq.heappush(queue, (-self.scores[both], a, both, b))

        for at in range(len(parts) - 1):
            offer(at, at + 1)
        while queue:
            _, a, both, b = heapq.heappop(queue)
            if parts[a] is None or parts[b] is None or parts[a] + parts[b] != both or right[a] != b:
                continue  # stale
            parts[a], parts[b], right[a] = both, None, right[b]
            if right[b] >= 0:
                left[right[b]] = a
                offer(a, right[b])
            if left[a] >= 0:
                offer(left[a], a)
        return [part for part in parts if part is not None]

    def side_by_side(self, first: str, second: str) -> bool:
        """Whether the two tokens stay as they are when they meet."""
        known = self.pairs.get((first, second))
        if known is None:
            if len(self.pairs) > 1_000_000:
                self.pairs.clear()
            known = self.pairs[first, second] = self.merged(first + second) == [first, second]
        return known

    def prefix_counts(self, piece: str) -> list[int]:
        """Tokens of the piece's first 1, 2, ... characters."""
        lasts, counts = [""], [0]
        for stop in range(1, len(piece) + 1):
            for start in range(max(0, stop - self.longest), stop):
                token = piece[start:stop]
                if token in self.scores and (
                        not lasts[start] or self.side_by_side(lasts[start], token)):
                    lasts.append(token)
                    counts.append(counts[start] + 1)
                    break
            else:  # outside the vocabulary: one token for each byte, which nothing merges with
                lasts.append("")
                counts.append(counts[-1] + len(piece[stop - 1].encode()))
        return counts[1:]

    def cut(self, block: segments.Block) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of texts between characters that no token joins."""
        codes = np.minimum(block.codes, 128)
        change = np.ones(len(codes), bool)
        change[1:] = ~self.joined[codes[:-1], codes[1:]]
        change[block.ends] = True
        change[block.ends[:-1] + 1] = True
        starts = np.flatnonzero(change)
        stops = np.append(starts[1:], len(codes))
        full = ~np.isin(starts, block.ends, assume_unique=True)
        return starts[full], stops[full]

    def count(self, texts: list[str], limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of each text, and characters of its longest prefix of at most ``limit`` tokens."""
        block, rows, bounds = self._tables(texts)
        last = self.pieces.flat[self.pieces.offsets[rows + 1] - 1]
        totals = segments.sums_of(last, bounds)
        fitting = np.fromiter(map(len, texts), np.int64, len(texts))
        for i in np.flatnonzero(totals > limit):
            own = rows[bounds[i]:bounds[i + 1]]
            before = np.cumsum(np.append(0, last[bounds[i]:bounds[i + 1]]))
            crossed = np.searchsorted(before, limit, side="right") - 1
            inside = before[crossed] + self.pieces.gather(own[crossed:crossed + 1])
            within = np.flatnonzero(inside <= limit)
            chars = self.pieces.lengths(own[:crossed]).sum() + (within[-1] + 1 if len(within) else 0)
            fitting[i] = max(chars - 1, 0)  # without the blank that precedes every text
        return totals, fitting

    def prefixes(self, texts: list[str]) -> list[np.ndarray]:
        """For each text the exact token count of its first 1, 2, ... characters."""
        block, rows, bounds = self._tables(texts)
        lengths, counts = self.pieces.lengths(rows), self.pieces.gather(rows)
        last = self.pieces.flat[self.pieces.offsets[rows + 1] - 1]
        before = np.cumsum(last) - last
        counts = counts + np.repeat(before, lengths)
        at, made = 0, []
        for i, size in enumerate(segments.sums_of(lengths, bounds).tolist()):
            first = before[bounds[i]] if size else 0
            made.append(counts[at + 1:at + size] - first)
            at += size
        return made

    def _tables(self, texts: list[str]) -> tuple[segments.Block, np.ndarray, np.ndarray]:
        # A text begins with a blank, and the blank's own character reads as one.
        block = segments.Block([f" {text}".replace(BLANK, " ") if text else "" for text in texts])
        starts, stops = self.cut(block)
        return block, self.pieces.rows(block, starts, stops), block.owners(starts)


@functools.cache
def load(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 4096) -> DataFrame:
    """Token counts of whole texts: ``doc_id, n_bytes, n_tokens, over_limit, fitting_chars``.

    ``n_bytes`` is the text's size in UTF-8, and ``fitting_chars`` the length
    of its longest prefix of at most ``limit`` tokens, where to cut it. A null
    text reads as empty and has no tokens. Other columns are left out; each row
    is counted for itself, also with a null or repeated id.
    """
    def kernel(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts = tasks.texts_of(batch)
        totals, fitting = load(vocabulary).count(texts, limit)
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"),
            "n_bytes": pa.array([len(text.encode()) for text in texts], pa.int64()),
            "n_tokens": pa.array(totals.astype(np.int64)), "over_limit": pa.array(totals > limit),
            "fitting_chars": pa.array(fitting)})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return tasks.map_batches(rows, "doc_id long, n_bytes long, n_tokens long, over_limit boolean, "
                                   "fitting_chars long", kernel)


def prefix_token_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, prefix_tokens``: the token count of each text's first 1, 2, ... characters."""
    def kernel(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        tables = load(vocabulary).prefixes(tasks.texts_of(batch))
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"),
            "prefix_tokens": pa.array([t.astype(np.int32) for t in tables], pa.list_(pa.int32()))})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return tasks.map_batches(rows, "doc_id long, prefix_tokens array<int>", kernel)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every stored document, with the context limit of 4,096 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(tasks.read_documents(spark, tables_dir), vocabulary)
