"""Token-id files: whole texts as ids in a compact binary format, in ascending document order.

A file is a run of blocks. Each block ranks its distinct ids by frequency and
stores every id as its rank in one, two or three bytes; the byte counts lie
apart in control bytes, four ids to a byte. Reading looks the control bytes up
in a table and gathers all ranks of a block at once with numpy.

Block layout, little-endian: magic ``TIDS``; four 32-bit counts (documents,
ids, distinct ids, data bytes); per document its id (64-bit) and length
(32-bit); distinct ids by falling frequency (32-bit); control bytes; data.
"""

from __future__ import annotations

import functools
import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rebatekit.sources.tables import durable_checkpoint, work_path

from . import segments, tasks
from .word_bpe import byte_letters, contraction_stops

MAGIC = b"TIDS"
#: Ids held back before a block is written; one document stays in one block.
BLOCK_IDS = 1 << 20

_LENGTHS = np.array([[(control >> shift & 3) + 1 for shift in (0, 2, 4, 6)]
                     for control in range(256)], np.uint8)


def pack(doc_ids: list[int], documents: list[np.ndarray]) -> bytes:
    """One block of the format."""
    ids = np.concatenate([*documents, np.zeros(0, np.int64)]).astype(np.uint32)
    counts = np.bincount(ids)
    distinct = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    rank = np.empty(len(counts), np.uint32)
    rank[distinct] = np.arange(len(distinct), dtype=np.uint32)
    ranks = rank[ids]
    extra = (ranks > 0xFF).view(np.uint8) + (ranks > 0xFFFF).view(np.uint8)
    four = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    four[:len(ids)] = extra
    control = (four.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    used = np.arange(4) <= extra[:, None]
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[used]
    return b"".join((
        MAGIC, struct.pack("<4I", len(doc_ids), len(ids), len(distinct), len(data)),
        np.array(doc_ids, "<i8").tobytes(),
        np.array([len(d) for d in documents], "<u4").tobytes(),
        distinct.astype("<u4").tobytes(), control.tobytes(), data.tobytes()))


def unpack(file) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Each block's document ids, document lengths and token ids."""
    while head := file.read(20):
        if head[:4] != MAGIC:
            raise ValueError("not a token-id file, or a broken one")
        n_docs, n_ids, n_distinct, n_data = struct.unpack("<4I", head[4:])
        doc_ids = np.frombuffer(file.read(8 * n_docs), "<i8")
        lengths = np.frombuffer(file.read(4 * n_docs), "<u4")
        distinct = np.frombuffer(file.read(4 * n_distinct), "<u4")
        control = np.frombuffer(file.read(-(-n_ids // 4)), np.uint8)
        data = np.frombuffer(file.read(n_data) + bytes(2), np.uint8)
        sizes = _LENGTHS[control].reshape(-1)[:n_ids]
        at = np.cumsum(sizes, dtype=np.int64) - sizes
        ranks = data[at].astype(np.uint32)
        for byte in (1, 2):
            longer = np.flatnonzero(sizes > byte)
            ranks[longer] |= data[at[longer] + byte].astype(np.uint32) << np.uint32(8 * byte)
        yield doc_ids, lengths, distinct[ranks]


class ByteBpe:
    """A byte-level vocabulary of the ``tokenizers`` library, asked once for each distinct piece."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = byte_letters()
        self.pieces = segments.PieceTable(self.encode_piece, np.int32)

    def encode_piece(self, piece: str) -> list[int]:
        letters = self.letters
        return [token.id for token in
                self.model.tokenize("".join([letters[b] for b in piece.encode()]))]

    @staticmethod
    def cut(block: segments.Block) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of texts: contractions and runs of letters, numbers, signs or blanks.

        One space before a run belongs to it; of a run of white space before
        other text the last character stands apart or is that space.
        """
        kinds, codes = block.classes(), block.codes
        change = np.ones(len(kinds), bool)
        change[1:] = kinds[1:] != kinds[:-1]
        blank = kinds == segments.SPACE
        joins = np.zeros(len(kinds), bool)
        joins[1:] = blank[:-1] & (codes[:-1] == ord(" ")) & ~blank[1:] & (kinds[1:] != segments.END)
        last = np.zeros(len(kinds), bool)
        last[:-1] = blank[:-1] & ~blank[1:] & (kinds[1:] != segments.END)
        change = (change | last) & ~joins
        begun, stopped = contraction_stops(
            block, np.flatnonzero(change & (kinds == segments.OTHER)))
        for offset in (1, 2):
            inside = begun + offset
            change[inside[inside < stopped]] = False
        change[stopped] = True
        starts = np.flatnonzero(change)
        stops = np.append(starts[1:], len(kinds))
        full = kinds[starts] != segments.END
        return starts[full], stops[full]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        whole = {i: self.tokenizer.encode(text, add_special_tokens=False).ids
                 for i, text in enumerate(texts) if any(s in text for s in self.special)}
        block = segments.Block(["" if i in whole else text for i, text in enumerate(texts)])
        starts, stops = self.cut(block)
        rows = self.pieces.rows(block, starts, stops)
        ids = self.pieces.gather(rows)
        ends = np.cumsum(segments.sums_of(self.pieces.lengths(rows), block.owners(starts)))
        documents = np.split(ids, ends[:-1]) if len(texts) else []
        for i, found in whole.items():
            documents[i] = np.array(found, np.int32)
        return documents


@functools.cache
def load(path: str) -> ByteBpe:
    return ByteBpe(path)


def write_token_files(docs: DataFrame, vocabulary: str, end_id: int, folder: str) -> DataFrame:
    """Write each text's ids and ``end_id`` to files under ``folder``; returns the list of files.

    Columns: ``part`` (files in this order hold ascending doc_ids), ``path``,
    ``n_ids``. Each attempt of a task writes a file of its own, and only the
    finished one is listed, so lost executors and repeated tasks do no harm. A null
    text reads as empty and gives just ``end_id``; rows without a doc_id come
    first and are stored as id -1; equal ids stay rows of their own.
    """
    tasks.ship_package(docs.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part = load(vocabulary), TaskContext.get().partitionId()
        store, base = pyarrow.fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        path, total = f"{base}/part-{part:06d}-{uuid.uuid4().hex}.tids", 0
        doc_ids: list[int] = []
        documents: list[np.ndarray] = []
        held = 0
        with store.open_output_stream(path, compression=None) as file:
            for batch in batches:
                for block in tasks.text_blocks(batch):
                    doc_ids += [-1 if i is None else i for i in block.column("doc_id").to_pylist()]
                    new = [np.append(ids, end_id) for ids in coder.encode(tasks.texts_of(block))]
                    documents += new
                    held += sum(map(len, new))
                    if held >= BLOCK_IDS:
                        file.write(pack(doc_ids, documents))
                        total, held, doc_ids, documents = total + held, 0, [], []
            if doc_ids:
                file.write(pack(doc_ids, documents))
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([part], pa.int32()), "path": [path],
            "n_ids": pa.array([total + held], pa.int64())})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return durable_checkpoint(ordered.mapInArrow(write, "part int, path string, n_ids long"),
                              "token-file-list")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Read listed files back: ``doc_id, start, n_tokens, ids_crc32`` for each document.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is over
    its ids as little-endian 32-bit integers.
    """
    tasks.ship_package(files.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = pyarrow.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                start = row["before"]
                with store.open_input_stream(row["path"], compression=None) as file:
                    for doc_ids, lengths, ids in unpack(file):
                        ends = np.cumsum(lengths, dtype=np.int64)
                        begins = ends - lengths
                        data = memoryview(ids.astype("<u4").tobytes())
                        yield pa.RecordBatch.from_pydict({
                            "doc_id": pa.array(doc_ids), "start": pa.array(begins + start),
                            "n_tokens": pa.array(lengths.astype(np.int64)),
                            "ids_crc32": pa.array([zlib.crc32(data[4 * a:4 * b]) for a, b in
                                                   zip(begins, ends, strict=True)], pa.int64())})
                        start += int(ends[-1])

    # One row per file: the running sum is over a short list.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("before", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))
    dealt = placed.repartitionByRange(max(1, files.count()), "part")
    return dealt.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_index(spark: SparkSession, tables_dir: str,
                         vocabulary: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all stored documents to token-id files and report each from what the files hold."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = work_path(spark, "token-files")
    if "://" not in folder and not folder.startswith("file:"):
        folder = f"file://{folder}"
    docs = tasks.read_documents(spark, tables_dir)
    return read_token_files(write_token_files(docs, vocabulary, end_id, folder), folder)
