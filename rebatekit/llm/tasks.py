"""Running numpy kernels over the rows of a DataFrame in Spark tasks."""

from __future__ import annotations

import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters handled at once by a numpy kernel; a longer text forms a block of its own.
BLOCK_CHARS = 1 << 20
_PACKAGE_FILE = "rebatekit-package.zip"


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once a session, so that tasks can import it."""
    context = spark.sparkContext
    if any(_PACKAGE_FILE in path for path in context.listFiles):
        return
    root = Path(__file__).resolve().parents[1]
    # The session serves the file from its own temporary folder until it ends.
    path = Path(context._temp_dir) / _PACKAGE_FILE
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(root.rglob("*.py")):
            archive.write(source, source.relative_to(root.parent))
    context.addPyFile(str(path))


def read_documents(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    """A stored table, by a path that only Spark has to understand."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def map_batches(df: DataFrame, schema: str,
                kernel: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]) -> DataFrame:
    """Apply ``kernel`` to the Arrow batches of each partition, a block of bounded size at a time.

    ``df`` must have a string column ``text``; blocks hold about
    ``BLOCK_CHARS`` characters of it, or one longer text.
    """
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                yield from kernel(block)

    return df.mapInArrow(run, schema)


def text_blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts have about ``BLOCK_CHARS`` bytes together."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_pylist()
    begin = held = 0
    for i, size in enumerate(sizes):
        if held and held + size > BLOCK_CHARS:
            yield batch.slice(begin, i - begin)
            begin, held = i, 0
        held += size
    if begin < len(sizes):
        yield batch.slice(begin)


def texts_of(batch: pa.RecordBatch) -> list[str]:
    """The block's texts; a null text reads as empty."""
    return [text or "" for text in batch.column("text").to_pylist()]


def fold_bucket(doc_id: str, buckets: int):
    """Column: crc32 of the id's decimal text modulo ``buckets``, which deals rows into folds."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % buckets


def text_function(schema: str, kernel: Callable[[list[str | None]], pa.Array]):
    """A column function of one text column; ``kernel`` sees blocks of bounded size.

    It leaves the DataFrame's other columns alone, whatever their names.
    """
    @F.arrow_udf(schema)
    def column(text: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([text], ["text"])
        parts = [kernel(block.column("text").to_pylist()) for block in text_blocks(batch)]
        return pa.concat_arrays(parts) if parts else kernel([])

    return column


def fields(**columns: pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(columns.values()), names=list(columns))
