"""Benchmark passages in training texts, also when words in them were changed.

An item occurs in a text when some stretch of words is within a word-level edit
distance of a fifth of the item's length. Long items are cut into pieces, one of
which must then be as close to its part of the stretch. Candidates are piece-sized
windows that share as many runs of three words with the piece as every such part must. A
random walk over the words (CGK embedding) turns edit distance into Hamming
distance: equal symbols move the two walks alike, so they meet again after an
edit. Sampled positions of the embeddings are hashed, and a window stays if any
of the repeated samples equals the piece's. An exact alignment of the whole item decides.
Items of a few words have to occur as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebatekit.sources.tables import durable_checkpoint

from . import segments, tasks

#: Share of an item's words that may be edited.
EDITS = 0.2
#: Shorter items allow no edits.
LEAST_WORDS = 8
#: Words of a piece at most.
PIECE_WORDS = 48
#: Repeated walks, and sampled positions of each: a piece with all edits used passes with 0.99.
WALKS, SAMPLES = 24, 2
#: Characters of benchmark text that are sent to the tasks at once; more items take more passes.
ITEM_CHARS = 16 << 20

_RUN = 3
_STEP = np.uint64(0x9E3779B97F4A7C15)
_APART = np.arange(4096, dtype=np.uint64) * _STEP
#: Scripts that put no blanks between words: Thai and Lao, Burmese, Khmer, Japanese kana, Chinese.
UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x4DBF),
            (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF))


def allowed_edits(words: np.ndarray) -> np.ndarray:
    """Edits allowed for items of so many words; they leave three words in a row unchanged."""
    return np.where(words < LEAST_WORDS, 0, (words * EDITS).astype(np.int64))


def split_words(block: segments.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's hash, start and stop: runs of letters and digits with A to Z in lower case.

    In scripts without blanks between words every character counts as one.
    """
    kinds = block.classes()
    segments.lower_ascii(block)
    inside = (kinds == segments.LETTER) | (kinds == segments.NUMBER)
    if block.codes.max(initial=0) < UNSPACED[0][0]:
        starts, stops = segments.runs(inside)
    else:
        alone = np.zeros(len(inside), bool)
        for first, last in UNSPACED:
            alone |= (block.codes >= first) & (block.codes <= last)
        parted = ~inside | alone
        starts = np.flatnonzero(inside & (alone | np.append(True, parted[:-1])))
        stops = np.flatnonzero(inside & (alone | np.append(parted[1:], True))) + 1
    return block.hashes(starts, stops), starts, stops


def sequences(words: np.ndarray, length: int) -> np.ndarray:
    """A nonzero hash of each ``length`` words in a row."""
    count = max(len(words) - length + 1, 0)
    mixed = np.full(count, np.uint64(length))
    for i in range(length):
        mixed = segments.mix(mixed + _APART[1]) + segments.mix(words[i:i + count] + _APART[i + 2])
    return np.maximum(segments.mix(mixed), np.uint64(1))


def word_runs(words: np.ndarray) -> np.ndarray:
    """A hash of each three words in a row."""
    return segments.mix(words[:-2] + segments.mix(words[1:-1] + _APART[1])
                        + segments.mix(words[2:] + _APART[2]))


@dataclass
class Items:
    """Benchmark items as word hashes, with an index from word runs to their places."""

    ids: list[int | None]
    words: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def build(ids: list[int | None], texts: list[str]) -> Items:
        block = segments.Block(texts)
        words, starts, _ = split_words(block)
        return Items(ids, words, block.owners(starts).astype(np.int64))

    def index(self) -> None:
        sizes = np.diff(self.bounds)
        self.edits = allowed_edits(sizes)
        self.short: dict[int, tuple[segments.HashIndex, list[list[int]]]] = {}
        for length in set(sizes[(sizes > 0) & (sizes < LEAST_WORDS)].tolist()):
            items: dict[int, list[int]] = {}
            for item in np.flatnonzero(sizes == length).tolist():
                own = sequences(self.words[self.bounds[item]:self.bounds[item + 1]], length)
                items.setdefault(int(own[0]), []).append(item)
            self.short[length] = segments.HashIndex(np.array(list(items), np.uint64)), [*items.values()]

        # Pieces of an item differ by one word at most; short items have none.
        pieces = np.where(sizes < LEAST_WORDS, 0, -(-sizes // PIECE_WORDS))
        self.owner = np.repeat(np.arange(len(sizes)), pieces)
        number = segments.spread(np.zeros(len(sizes), np.int64), pieces)
        whole, parts = sizes[self.owner], pieces[self.owner]
        self.offsets = number * whole // np.maximum(parts, 1)
        self.begins = self.bounds[self.owner] + self.offsets
        self.sizes = (number + 1) * whole // np.maximum(parts, 1) - self.offsets
        sizes = self.sizes
        self.piece_edits = allowed_edits(sizes)
        place = segments.spread(self.begins, sizes - _RUN + 1)
        runs = word_runs(self.words)[place] if len(place) else np.zeros(0, np.uint64)
        order = np.argsort(runs, kind="stable")
        self.places = place[order]
        distinct, self.first, self.times = np.unique(runs[order], return_index=True,
                                                     return_counts=True)
        self.runs = segments.HashIndex(distinct)
        rng = np.random.default_rng(7)
        self.seeds = rng.integers(1, 2 ** 63, WALKS, dtype=np.uint64)
        # The walk covers a piece in about twice its length of steps.
        self.samples = (rng.random((1, WALKS, SAMPLES)) * 2 * sizes[:, None, None]).astype(np.int64)
        every = np.arange(len(sizes))
        self.keys = self.embed(self.words, self.begins, self.begins + sizes, every)

    def embed(self, words: np.ndarray, starts: np.ndarray, stops: np.ndarray,
              pieces: np.ndarray) -> np.ndarray:
        """Sampled positions of the CGK embeddings of word windows, one hash for each walk.

        Past its last word a window reads as blank; ``pieces`` sets the positions.
        """
        words = np.append(words, np.uint64(0))
        wanted, last = self.samples[pieces], stops[:, None]
        at = np.repeat(starts[:, None], WALKS, axis=1)
        hashes = np.zeros(at.shape, np.uint64)
        for step in range(int(wanted.max(initial=-1)) + 1):
            symbols = np.where(at < last, words[np.minimum(at, len(words) - 1)], np.uint64(0))
            for k in range(SAMPLES):
                taken = wanted[:, :, k] == step
                if taken.any():
                    hashes[taken] += segments.mix(symbols[taken] + _APART[k + 1])
            at += (segments.mix(symbols ^ (self.seeds + _APART[step % 4096]))
                   & np.uint64(1)).astype(np.int64)
        return hashes

    def candidates(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Rows of text, piece and window start that share enough word runs with the piece.

        An edit breaks three runs at most and moves later words by one place, so
        an occurrence keeps a known number of runs within ``piece_edits`` places.
        """
        hit = self.runs.find(word_runs(words))
        spots = np.flatnonzero(hit >= 0)
        texts = np.searchsorted(bounds, spots, side="right") - 1
        inside = spots + _RUN <= bounds[texts + 1]  # not across two texts
        spots, texts = spots[inside], texts[inside]
        times = self.times[hit[spots]]
        places = self.places[segments.spread(self.first[hit[spots]], times)]
        pieces = np.searchsorted(self.begins, places, side="right") - 1
        starts = np.repeat(spots, times) - (places - self.begins[pieces])
        edits, sizes = self.piece_edits[pieces], self.sizes[pieces]
        longest = int(self.sizes.max())
        width = len(words) + 3 * longest
        pair = np.repeat(texts, times) * len(self.sizes) + pieces
        key = pair * width + starts + longest  # starts may lie before the first word
        held = np.sort(key)
        near = np.searchsorted(held, key + edits, side="right") - np.searchsorted(held, key - edits)
        enough = near >= np.maximum(sizes - _RUN + 1 - _RUN * edits, 1)
        rows = np.column_stack((np.repeat(texts, times), pieces, starts))[enough]
        return np.unique(rows, axis=0)

    def find(self, words: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int, int, int]]:
        """Occurrences: text, item, first word, word after the last, and edit distance.

        ``bounds`` tells where each text's words begin; the places count from the block's first word.
        """
        found: list[tuple[int, int, int, int, int]] = []
        for length, (index, items) in self.short.items():
            hit = index.find(sequences(words, length))
            for at in np.flatnonzero(hit >= 0).tolist():
                text = int(np.searchsorted(bounds, at, side="right")) - 1
                if at + length <= bounds[text + 1]:
                    found += [(text, item, at, at + length, 0) for item in items[hit[at]]]
        if len(words) < _RUN or not self.runs.size:
            return found
        texts, pieces, starts = self.candidates(words, bounds).T
        begins = np.maximum(starts, bounds[texts])
        stops = np.minimum(starts + self.sizes[pieces], bounds[texts + 1])
        alike = (self.embed(words, begins, stops, pieces) == self.keys[pieces]).any(axis=1)
        rows = np.column_stack((texts, self.owner[pieces], starts - self.offsets[pieces]))[alike]
        for text, item, start in np.unique(rows, axis=0).tolist():
            if found and found[-1][:2] == (text, item) and start < found[-1][3] - self.edits[item]:
                continue  # the same occurrence again
            own = words[bounds[text]:bounds[text + 1]]
            if match := self.align(item, own, start - int(bounds[text])):
                first, after, edits = match
                found.append((text, item, int(bounds[text]) + first, int(bounds[text]) + after, edits))
        return found

    def align(self, item: int, words: np.ndarray, start: int) -> tuple[int, int, int] | None:
        """The best stretch of words near ``start``, if it is close enough to the item."""
        wanted, edits = self.words[self.bounds[item]:self.bounds[item + 1]], int(self.edits[item])
        begin = max(start - edits, 0)
        near = words[begin:max(start + len(wanted) + edits, 0)]
        row = distances(wanted, near, free_start=True)
        stop = int(row.argmin())
        if row[stop] > edits:
            return None
        back = distances(wanted[::-1], near[:stop][::-1], free_start=False)
        return begin + stop - int(back.argmin()), begin + stop, int(row[stop])


def distances(wanted: np.ndarray, text: np.ndarray, free_start: bool) -> np.ndarray:
    """Edit distance of ``wanted`` to the text's stretches that end after 0, 1, ... words.

    They begin anywhere, or at the text's beginning.
    """
    steps = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64) if free_start else steps.copy()
    for word in wanted:
        new = row + 1
        new[1:] = np.minimum(new[1:], row[:-1] + (text != word))
        row = np.minimum.accumulate(new - steps) + steps
    return row


def _finder(items: Items):
    """Function from texts to each one's occurrences, with places in characters."""
    ready: list[Items] = []

    def find(texts: list[str]) -> list[list[dict]]:
        if not ready:
            items.index()
            ready.append(items)
        block = segments.Block(texts)
        words, starts, stops = split_words(block)
        bounds = block.owners(starts)
        made: list[list[dict]] = [[] for _ in texts]
        for text, item, a, b, edits in items.find(words, bounds):
            begin = block.begins[text]
            made[text].append({"item_id": items.ids[item], "start": int(starts[a] - begin),
                               "stop": int(stops[b - 1] - begin), "edits": edits})
        return made

    return find


_FOUND = "array<struct<item_id: long, start: long, stop: long, edits: long>>"


def _passes(benchmark: DataFrame) -> Iterator[Items]:
    """The items in parts of bounded size, by hash of the text; each is fetched when its turn comes."""
    rows = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text")
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = total // ITEM_CHARS + 1
    for part in range(parts):
        own = rows.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        yield Items.build([r.item_id for r in own], [r.text for r in own])


def _occurrences(items: Items):
    find = _finder(items)
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("item_id", "start", "stop", "edits")]))
    return tasks.text_function(
        _FOUND, lambda texts: pa.array(find([text or "" for text in texts]), kind))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, start, stop, edits``: each occurrence of an item in a text.

    ``start`` and ``stop`` are places in the text in characters, ``edits`` the
    words changed, added or missing. Words compare without punctuation and
    without regard to A-Z case; items under ``LEAST_WORDS`` words allow no edits. Null
    and empty texts hold nothing, and items without words occur nowhere. Repeated
    rows or items are reported each for itself.
    """
    tasks.ship_package(docs.sparkSession)
    whole = None
    for items in _passes(benchmark):
        found = docs.select("doc_id", F.explode(_occurrences(items)(F.col("text").cast("string")))
                            .alias("o")).select("doc_id", "o.*")
        # Stored before the next part is fetched, so that the driver holds one part at a time.
        whole = found if whole is None else durable_checkpoint(whole, "passages").union(found)
    return whole


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item; all columns stay."""
    tasks.ship_package(docs.sparkSession)
    for number, items in enumerate(_passes(benchmark)):
        if number:
            docs = durable_checkpoint(docs, "uncontaminated")
        docs = docs.where(F.size(_occurrences(items)(F.col("text").cast("string"))) == 0)
    return docs


def document_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every occurrence of a stored benchmark item in a stored document."""
    return find_benchmark_passages(tasks.read_documents(spark, tables_dir),
                                   tasks.read_documents(spark, tables_dir, "benchmark"))
