"""Invoice archives: one zip file per sales rep.

A rep's documents are dealt into parts of bounded size, so several tasks pack a
large archive. Each task streams its documents into zip files in the checkpoint
folder, and its rows name the files that it finished, so files of lost or
repeated attempts are never used. The parts of an archive are then joined under one
directory, which copies packed bytes only, and renamed into place. ``out_dir``
is a path or URI (``file:``, ``hdfs:``, ``s3a:``, ``gs:``) of a folder that every
executor can write to.
"""

from __future__ import annotations

import re
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import durable_checkpoint, work_path

#: Documents of about so many bytes make a part.
PART_BYTES = 256 << 20
UNKNOWN_REP = "UnknownRep"
PACKED = "folder string, entry_name string, invoice_number string, bytes bigint, part string"


def archive_folder(rep: F.Column) -> F.Column:
    """The rep's name, or ``UnknownRep`` when it is NULL or empty."""
    return F.when(F.coalesce(rep, F.lit("")) == "", F.lit(UNKNOWN_REP)).otherwise(rep)


def open_folder(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system that holds a folder, and the folder's path in it."""
    return pyarrow.fs.FileSystem.from_uri(
        re.sub("^file:/+", "/", re.sub("^s3[an]:", "s3:", uri.rstrip("/"))))


def pack_parts(documents: DataFrame, parts_dir: str) -> DataFrame:
    """Pack ``folder, part, invoice_number, document`` into one zip file per folder and part."""
    store, parts_path = open_folder(parts_dir)
    store.create_dir(parts_path, recursive=True)

    # The writers refer only to installed libraries, so executors need nothing from this package.
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = archive = stream = name = None
        for batch in batches:
            rows = []
            for folder, part, number, doc in batch.itertuples(index=False):
                if (folder, part) != current:
                    if archive is not None:
                        archive.close()
                        stream.close()
                    current, name = (folder, part), f"{uuid.uuid4().hex}.zip"
                    stream = store.open_output_stream(f"{parts_path}/{name}")
                    archive = zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED)
                data = bytes(doc) if doc is not None else b""
                entry = f"{folder}/{number}.pdf"
                archive.writestr(entry, data)
                rows.append((folder, entry, number, len(data), name))
            yield pd.DataFrame(rows, columns=["folder", "entry_name", "invoice_number", "bytes",
                                              "part"])
        if archive is not None:
            archive.close()
            stream.close()

    return (documents.select("folder", "part", "invoice_number", "document")
            .repartition("folder", "part")
            .sortWithinPartitions("folder", "part", "invoice_number").mapInPandas(pack, PACKED))


def join_parts(packed: DataFrame, parts_dir: str, out_dir: str) -> DataFrame:
    """Join each folder's parts to one archive under ``out_dir``; returns ``folder, archive``."""
    parts_store, parts_path = open_folder(parts_dir)
    store, out_path = open_folder(out_dir)
    store.create_dir(out_path, recursive=True)

    def join(parts: pd.DataFrame) -> pd.DataFrame:
        folder = parts["folder"].iloc[0]
        safe = re.sub(r"[^A-Za-z0-9._ -]", "_", folder).strip() or "_"
        name = f"{safe}-{zlib.crc32(folder.encode('utf-8')):08x}.zip"
        partial = f"{name}.{uuid.uuid4().hex}"
        with store.open_output_stream(f"{out_path}/{partial}") as stream:
            with zipfile.ZipFile(stream, "w") as archive:
                for part in sorted(parts["part"]):
                    begin = archive.fp.tell()
                    with parts_store.open_input_file(f"{parts_path}/{part}") as source:
                        entries = zipfile.ZipFile(source)
                        size = entries.start_dir  # packed documents end where the directory begins
                        source.seek(0)
                        while size:
                            block = source.read(min(size, 1 << 20))
                            archive.fp.write(block)
                            size -= len(block)
                    for entry in entries.infolist():
                        entry.header_offset += begin
                        archive.filelist.append(entry)
                archive.start_dir = archive.fp.tell()
        store.move(f"{out_path}/{partial}", f"{out_path}/{name}")
        return pd.DataFrame({"folder": [folder], "archive": [f"{out_dir.rstrip('/')}/{name}"]})

    return packed.select("folder", "part").distinct().groupBy("folder").applyInPandas(
        join, "folder string, archive string")


def export_invoice_archives(invoices: DataFrame, out_dir: str, part_bytes: int = PART_BYTES
                            ) -> DataFrame:
    """Write one zip per rep folder under ``out_dir``; return the manifest of entries."""
    rows = invoices.select(archive_folder(F.col("rep_name")).alias("folder"),
                           "invoice_number", "document")
    sizes = rows.groupBy("folder").agg(
        F.ceil(F.sum(F.length("document")) / part_bytes).cast("int").alias("parts"))
    dealt = rows.join(sizes, "folder").withColumn("part", F.pmod(
        F.xxhash64("invoice_number"), F.greatest("parts", F.lit(1))).cast("int"))
    parts_dir = work_path(invoices.sparkSession, "archive-parts")
    packed = durable_checkpoint(pack_parts(dealt, parts_dir), "archive-entries")
    archives = durable_checkpoint(join_parts(packed, parts_dir, out_dir), "archives")
    return packed.drop("part").join(archives, "folder")
