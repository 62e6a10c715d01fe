"""Vectorised cutting and hashing of texts, and hash tables held in numpy arrays.

A block of texts becomes one array of code points. Spans of it (words, pieces,
n-grams) get 64-bit hashes from prefix sums of a polynomial, so a span's hash
costs the same whatever its length. Two different spans share a hash with a
chance of about one in 2**60.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

import numpy as np
import regex

SPACE, LETTER, NUMBER, OTHER, END = 0, 1, 2, 3, 4

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


@functools.cache
def char_classes() -> np.ndarray:
    """Class of each code point: white space, letter, number or other."""
    every = "".join(map(chr, range(0x110000)))
    table = np.full(0x110000, OTHER, np.uint8)
    for pattern, kind in ((r"\s+", SPACE), (r"\p{L}+", LETTER), (r"\p{N}+", NUMBER)):
        for found in regex.finditer(pattern, every):
            table[found.start():found.end()] = kind
    return table


def _power_table(base: int, length: int) -> np.ndarray:
    if len(_powers[base]) < length:
        steps = np.full(length, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits can serve as a hash."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


class Block:
    """Texts laid end to end as code points, with one end mark after each."""

    def __init__(self, texts: list[str]):
        self.joined = "\n".join(texts) + "\n"
        self.codes = np.frombuffer(self.joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.ends = np.cumsum(lengths + 1) - 1
        self.begins = self.ends - lengths
        self._sums: np.ndarray | None = None

    def classes(self) -> np.ndarray:
        kinds = char_classes()[self.codes]
        kinds[self.ends] = END
        return kinds

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """A nonzero 64-bit hash of each span, which depends on its characters only."""
        if self._sums is None:
            n = len(self.codes)
            values = self.codes.astype(np.uint64) + np.uint64(1)
            values *= _power_table(_BASE, n)[:n]
            self._sums = np.zeros(n + 1, np.uint64)
            np.cumsum(values, out=self._sums[1:])
        spans = self._sums[stops] - self._sums[starts]
        spans *= _power_table(_INVERSE, len(self.codes))[starts]
        spans = mix(spans)
        spans[spans == 0] = 1
        return spans

    def owners(self, starts: np.ndarray) -> np.ndarray:
        """For sorted span starts: where each text's spans begin, and where the last one's end."""
        return np.append(np.searchsorted(starts, self.begins), len(starts))


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and stops of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], mask.view(np.uint8), [0])).astype(np.int8)))
    return edges[::2], edges[1::2]


def lower_ascii(block: Block) -> None:
    """Lower-case A to Z in place of the block's code points."""
    codes = block.codes
    upper = (codes >= 65) & (codes <= 90)
    block.codes = codes + (upper.view(np.uint8) << np.uint8(5)).astype(np.uint32)


def words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words, and where each text's words begin and end.

    A word is a run of letters and digits, with A to Z read as lower case.
    """
    block = Block(texts)
    kinds = block.classes()
    lower_ascii(block)
    starts, stops = runs((kinds == LETTER) | (kinds == NUMBER))
    return block.hashes(starts, stops), block.owners(starts)


def sums_of(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of each text's values, for bounds as ``Block.owners`` gives them."""
    totals = np.concatenate(([0], np.cumsum(values)))
    return totals[bounds[1:]] - totals[bounds[:-1]]


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start+1, ... of each span, one span after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


class HashIndex:
    """Map from nonzero 64-bit hashes to positions, looked up for whole arrays at once."""

    def __init__(self, hashes: np.ndarray | None = None):
        self.size = 0
        self._room(16)
        if hashes is not None and len(hashes):
            self.add(hashes)

    def _room(self, bits: int) -> None:
        self.bits = bits
        self.keys = np.zeros(1 << bits, np.uint64)
        self.values = np.zeros(1 << bits, np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Position of each hash, or -1."""
        slots = (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        held = self.keys[slots]
        found = np.where(held == hashes, self.values[slots], np.int32(-1))
        open_ = np.flatnonzero((held != hashes) & (held != 0))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & ((1 << self.bits) - 1)
            held = self.keys[slots[open_]]
            hit = held == hashes[open_]
            found[open_[hit]] = self.values[slots[open_[hit]]]
            open_ = open_[~hit & (held != 0)]
        return found

    def add(self, hashes: np.ndarray) -> None:
        """Append distinct new hashes; they take the next positions in order."""
        values = np.arange(self.size, self.size + len(hashes), dtype=np.int32)
        self.size += len(hashes)
        if self.size * 2 > len(self.keys):
            used = self.keys != 0
            hashes = np.concatenate((self.keys[used], hashes))
            values = np.concatenate((self.values[used], values))
            self._room(int(self.size * 3).bit_length())
        slots = (hashes >> np.uint64(64 - self.bits)).astype(np.int64)
        while len(hashes):
            free = self.keys[slots] == 0
            self.keys[slots[free]] = hashes[free]
            placed = self.keys[slots] == hashes
            self.values[slots[placed]] = values[placed]
            hashes, values = hashes[~placed], values[~placed]
            slots = (slots[~placed] + 1) & ((1 << self.bits) - 1)


class PieceTable:
    """What ``work`` makes of each distinct piece of text, kept between blocks and tasks.

    ``work`` turns a piece into a list of numbers. The table starts anew once it
    holds ``capacity`` pieces, so a worker's memory stays bounded.
    """

    def __init__(self, work: Callable[[str], list[int]], kind: type = np.int32,
                 capacity: int = 1_000_000):
        self.work, self.kind, self.capacity = work, kind, capacity
        self._clear()

    def _clear(self) -> None:
        self.index = HashIndex()
        self.flat = np.zeros(1 << 16, self.kind)
        self.offsets = np.zeros(1 << 14, np.int64)

    def rows(self, block: Block, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Position in the table of each span of the block."""
        if self.index.size > self.capacity:
            self._clear()
        hashes = block.hashes(starts, stops)
        found = self.index.find(hashes)
        missing = np.flatnonzero(found < 0)
        if len(missing):
            fresh, first = np.unique(hashes[missing], return_index=True)
            at = missing[first]
            spans = zip(starts[at].tolist(), stops[at].tolist(), strict=True)
            self._append([self.work(block.joined[a:b]) for a, b in spans])
            self.index.add(fresh)
            found[missing] = self.index.find(hashes[missing])
        return found

    def _append(self, made: list[list[int]]) -> None:
        size = self.index.size
        ends = self.offsets[size] + np.cumsum(np.fromiter(map(len, made), np.int64, len(made)))
        if size + len(made) >= len(self.offsets):
            self.offsets = np.resize(self.offsets, 2 * (size + len(made)))
        if ends[-1] > len(self.flat):
            self.flat = np.resize(self.flat, 2 * ends[-1])
        new = [x for row in made for x in row]
        self.flat[self.offsets[size]:ends[-1]] = new
        self.offsets[size + 1:size + 1 + len(made)] = ends

    def lengths(self, rows: np.ndarray) -> np.ndarray:
        return self.offsets[rows + 1] - self.offsets[rows]

    def gather(self, rows: np.ndarray) -> np.ndarray:
        """The numbers of all given pieces, one after the other."""
        return self.flat[spread(self.offsets[rows], self.lengths(rows))]
