"""Building blocks shared by the streaming jobs.

Streams run as micro-batches into ``foreachBatch``. Everything a batch writes
goes to a folder named after its batch id, written in overwrite mode, so a
batch that is replayed after a failure replaces its own output instead of
adding to it; together with the query checkpoint this gives exactly-once
results across stops and restarts.

Keyed state is kept either as a full snapshot per batch (batch N reads the
snapshot before it, found by listing folders, replaces the keys it changed and
writes snapshot N) or, for large state, as per-batch deltas compacted into a
snapshot every few batches (:class:`CompactedState`). Either way the work of a
batch never grows with the number of batches already run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_exists, table_path

BATCH = "batch_id"


def stream_path(spark: SparkSession, root: str, name: str) -> str:
    """A path the file stream source accepts for a stored table.

    A table stored as one ``name.parquet`` file is addressed through a glob
    (the source lists folders, not single files); a folder is used as is.
    """
    path = table_path(spark, root, name)
    return path[:-1] + "[t]" if path.endswith(".parquet") else path


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/{BATCH}={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's rows to their own folder, replacing a previous attempt."""
    df.write.mode("overwrite").parquet(batch_folder(path, batch_id))


def read_batches(spark: SparkSession, path: str, before: int | None = None
                 ) -> DataFrame | None:
    """All batches written under ``path`` (optionally only those before ``before``)."""
    if not table_exists(spark, path):
        return None
    df = spark.read.parquet(path)
    if before is not None:
        df = df.filter(F.col(BATCH) < before)
    return df


def batch_ids(spark: SparkSession, path: str) -> list[int]:
    """Ids of the batches written under ``path`` (folder names, no data read)."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return []
    ids = []
    for status in fs.listStatus(jvm_path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{BATCH}="):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def read_snapshot(spark: SparkSession, path: str, before: int | None = None
                  ) -> DataFrame | None:
    """The newest batch folder under ``path`` (optionally the newest before ``before``)."""
    ids = [i for i in batch_ids(spark, path) if before is None or i < before]
    if not ids:
        return None
    return spark.read.parquet(batch_folder(path, ids[-1]))


def read_chosen(spark: SparkSession, path: str, ids: list[int]) -> DataFrame:
    """The batches ``ids`` under ``path``, with their ``batch_id``."""
    return spark.read.option("basePath", path).parquet(*[batch_folder(path, i) for i in ids])


def merge_snapshot(previous: DataFrame | None, changed: DataFrame, key: list[str]
                   ) -> DataFrame:
    """The previous snapshot with every changed key replaced by its new row.

    Keys compare NULL-safely: a NULL key part is a key value of its own.
    """
    if previous is None:
        return changed
    keys = changed.select(*[F.col(k).alias(f"_k_{k}") for k in key])
    cond = None
    for k in key:
        c = previous[k].eqNullSafe(keys[f"_k_{k}"])
        cond = c if cond is None else cond & c
    kept = previous.join(keys, cond, "left_anti")
    return kept.unionByName(changed.select(*previous.columns))


def latest_by_key(log: DataFrame, key: list[str]) -> DataFrame:
    """For each key (NULL a value of its own), the row written by the latest batch."""
    payload = [c for c in log.columns if c not in key and c != BATCH]
    return (log.groupBy(*key).agg(F.max_by(F.struct(*payload), F.col(BATCH)).alias("_row"))
            .select(*key, "_row.*"))


class CompactedState:
    """Keyed state kept as per-batch deltas plus a full snapshot every few batches.

    Batch N writes only the rows it changed (``deltas``) and, every
    ``compact_every`` batches, a full snapshot (``snapshots``). The current
    state is the latest snapshot before N merged with the newest row per key
    among the deltas after it, so a batch writes work proportional to its
    change, plus the state once per compaction.
    """

    def __init__(self, spark: SparkSession, path: str, key: list[str],
                 compact_every: int = 20):
        self.spark = spark
        self.deltas = f"{path.rstrip('/')}/deltas"
        self.snapshots = f"{path.rstrip('/')}/snapshots"
        self.key = key
        self.compact_every = compact_every

    def record(self, changed: DataFrame, batch_id: int) -> DataFrame:
        """Store batch ``batch_id``'s changed rows and return the stored copy."""
        write_batch(changed, self.deltas, batch_id)
        if batch_id % self.compact_every == 0:
            write_batch(self.current(batch_id), self.snapshots, batch_id)
        return self.spark.read.schema(changed.schema).parquet(batch_folder(self.deltas, batch_id))

    def current(self, upto: int | None = None) -> DataFrame | None:
        """The state after batch ``upto`` (the last one by default); None before the first."""
        deltas = [i for i in batch_ids(self.spark, self.deltas) if upto is None or i <= upto]
        if not deltas:
            return None
        # A snapshot may be missing or half written if its batch broke off, so the
        # last batch never rests on its own.
        bases = [i for i in batch_ids(self.spark, self.snapshots) if i < deltas[-1]]
        since = bases[-1] if bases else -1
        changes = latest_by_key(read_chosen(self.spark, self.deltas, [i for i in deltas if i > since]),
                                self.key)
        base = self.spark.read.parquet(batch_folder(self.snapshots, since)) if bases else None
        return merge_snapshot(base, changes, self.key)


def run_until_caught_up(writer) -> None:
    """Start a stream that processes everything available now, then stops."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
