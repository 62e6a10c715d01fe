"""Streaming jobs: fee totals, sales uploads and approval state.

Each job reads one table as a stream (the others are static), keeps its state
in the query checkpoint and publishes results per micro-batch. None of them
uses a watermark: late rows (old delivery dates, old decisions) must still
count, and the state is one row per key, bounded by the number of keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.money import SALES_TYPE
from ..functions.names import match_key
from ..operators import approvals, ingest
from ..operators.fees import (FEE_COLUMNS, FeeInputs, FeeModel, attribution_map,
                              keep_eligible)
from ..sources.sheets import DELIVERY, SHEET_ROW, read_sheet_rows
from ..sources.tables import LEDGER_COLUMNS, SCHEMAS, STATUS_COLUMNS, Tables, work_path
from ..sources.workbooks import BINARY_FILE_SCHEMA, arrived_files, decode_workbooks
from . import state


# --------------------------------------------------------------------------
# Fee totals


def purchase_summary_stream(ledger_stream: DataFrame, wholesalers: DataFrame) -> DataFrame:
    """Eligible lines summed by (buyer key, product key): the stream's state."""
    return (keep_eligible(ledger_stream, wholesalers)
            .filter(F.col("customer_name").isNotNull())
            .groupBy(match_key("customer_name").alias("buyer_key"),
                     match_key("product").alias("product_key"))
            .agg(F.sum("delivered_qty").alias("quantity"),
                 F.sum("line_total").cast(SALES_TYPE).alias("value")))


def start_fee_totals(spark: SparkSession, ledger_source: str, tables: FeeInputs,
                     checkpoint: str, summary_log: str, totals_path: str,
                     compact_every: int = 20):
    """Start the fee-totals stream; returns the stream writer.

    Each batch records the changed summary keys as a delta (with a full summary
    snapshot every ``compact_every`` batches). Fees are then recomputed only
    for the customers the batch touched - every label a changed buyer counts
    for, from all summary rows of the buyers behind those labels - and merged
    into the previous totals snapshot, so fee work per batch follows the
    change, not the state.
    """
    stream = spark.readStream.schema(SCHEMAS["delivery_ledger"]).parquet(ledger_source)
    summary = purchase_summary_stream(stream, tables.wholesalers)
    labels = attribution_map(tables.accounts, tables.links, tables.active).select(
        "buyer_key", "customer_key").distinct()

    def totals_for(current: DataFrame) -> DataFrame:
        inputs = FeeInputs(ledger=tables.ledger, accounts=tables.accounts, links=tables.links,
                           wholesalers=tables.wholesalers, targets=tables.targets,
                           tiers=tables.tiers, rules=tables.rules, active=tables.active,
                           summary=current)
        return FeeModel(inputs).fee_totals().select("customer_key", *FEE_COLUMNS)

    summary_state = state.CompactedState(spark, summary_log, ["buyer_key", "product_key"],
                                         compact_every)

    def publish(batch: DataFrame, batch_id: int) -> None:
        # From here on the stored copy is used, so that the stream's sums are computed once.
        batch = summary_state.record(batch, batch_id)
        current = summary_state.current(batch_id)
        earlier = state.read_snapshot(spark, totals_path, before=batch_id)
        if earlier is None:
            state.write_batch(totals_for(current), totals_path, batch_id)
            return
        touched = labels.join(batch.select("buyer_key").distinct(), "buyer_key") \
            .select("customer_key").distinct()
        buyers = labels.join(touched, "customer_key").select("buyer_key").distinct()
        fresh = totals_for(current.join(buyers, "buyer_key", "left_semi")) \
            .join(touched, "customer_key", "left_semi")
        kept = earlier.join(touched, "customer_key", "left_anti")
        state.write_batch(kept.unionByName(fresh), totals_path, batch_id)

    return (summary.writeStream.outputMode("update").foreachBatch(publish)
            .option("checkpointLocation", checkpoint))


def current_fee_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """The totals published by the latest batch."""
    return state.read_snapshot(spark, totals_path).select(*FEE_COLUMNS)


def stream_fee_totals(spark: SparkSession, root: str) -> DataFrame:
    """Stream the whole delivery ledger into fee totals and return the published result."""
    t = Tables(spark, root)
    inputs = FeeInputs(ledger=t.delivery_ledger, accounts=t.accounts, links=t.store_links,
                       wholesalers=t.wholesalers, targets=t.fee_targets, tiers=t.fee_tiers,
                       rules=t.adhoc_rules)
    base = work_path(spark, "stream-fee-totals")
    writer = start_fee_totals(spark, state.stream_path(spark, root, "delivery_ledger"), inputs,
                              f"{base}/checkpoint", f"{base}/summary", f"{base}/totals")
    state.run_until_caught_up(writer)
    return current_fee_totals(spark, f"{base}/totals")


# --------------------------------------------------------------------------
# Sales uploads


def start_sales_loader(spark: SparkSession, cells_stream: DataFrame, checkpoint: str,
                       outcomes_path: str, ledger_path: str, quarantine_path: str,
                       taken_path: str | None = None):
    """Load a stream of sales cell records into the ledger; returns the stream writer.

    Deliveries arrive in received_at order. A file path is taken once, at its
    earliest delivery. ``taken_path`` keeps an index: each taken delivery and the
    batches that hold its cells. A sheet row whose cells come in several batches is
    cleaned again from exactly those batches. Its newest outcome then replaces the
    earlier one in the ledger and the quarantine, which hold every sheet row once.
    """
    stream = cells_stream.filter(F.col("feed") == "sales")
    cells_path = outcomes_path.rstrip("/") + "-cells"
    index = state.CompactedState(spark, taken_path or outcomes_path.rstrip("/") + "-taken",
                                 ["file_path"])

    def load(arrived: DataFrame, batch_id: int) -> None:
        # Stored first, so that the source is read and decoded once.
        state.write_batch(arrived, cells_path, batch_id)
        batch = spark.read.schema(arrived.schema).parquet(state.batch_folder(cells_path, batch_id))
        files = batch.groupBy("file_path").agg(F.min("received_at").alias("first_at"),
                                               F.collect_set("received_at").alias("arrivals"))
        before = index.current(batch_id - 1)
        if before is None:
            before = spark.createDataFrame(
                [], "file_path string, received_at timestamp_ntz, batches array<bigint>")
        taken = index.record(
            files.join(before, "file_path", "left")
            .withColumn("received_at", F.coalesce("received_at", "first_at"))
            .where(F.array_contains("arrivals", F.col("received_at")))
            .select("file_path", "received_at", F.array_append(
                F.coalesce("batches", F.array().cast("array<bigint>")),
                F.lit(batch_id).cast("bigint")).alias("batches")), batch_id)
        cells = batch.join(taken, DELIVERY, "left_semi")
        earlier = _batches(taken, F.col("batches") < batch_id)
        if earlier:
            rows = cells.select(*SHEET_ROW).distinct()
            cells = cells.unionByName(state.read_chosen(spark, cells_path, earlier).join(
                rows, SHEET_ROW, "left_semi").select(*cells.columns))
        state.write_batch(ingest.clean_sales(read_sheet_rows(cells)), outcomes_path, batch_id)
        replaced = []
        if earlier:
            newest = state.read_chosen(spark, outcomes_path, [batch_id]).select(*SHEET_ROW)
            replaced = [row[0] for row in state.read_chosen(spark, outcomes_path, earlier).join(
                newest, SHEET_ROW, "left_semi").select(state.BATCH).distinct().collect()]
        # Replaced rows go first, so that no reader finds a sale twice.
        for changed in [*replaced, batch_id]:
            publish(changed, batch_id)

    def publish(changed: int, upto: int) -> None:
        """Write a batch's ledger and quarantine rows, without those cleaned again up to ``upto``."""
        rows = state.read_chosen(spark, outcomes_path, [changed]).drop(state.BATCH)
        later = []
        if changed < upto:
            later = _batches(index.current(upto).join(rows, DELIVERY, "left_semi"),
                             F.col("batches") > changed)
        if later:
            again = state.read_chosen(spark, outcomes_path, later).select(*SHEET_ROW)
            rows = rows.join(again, SHEET_ROW, "left_anti").select(*rows.columns)
        state.write_batch(rows.filter("accepted").select(*LEDGER_COLUMNS), ledger_path, changed)
        state.write_batch(rows.filter(~F.col("accepted")), quarantine_path, changed)

    return stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)


def _batches(deliveries: DataFrame, wanted) -> list[int]:
    """The distinct ids of the wanted batches that hold cells of the deliveries."""
    return [row[0] for row in deliveries.select(F.explode("batches").alias("batches")).where(
        wanted).distinct().collect()]


def start_sales_uploads(spark: SparkSession, cells_source: str, checkpoint: str,
                        outcomes_path: str, ledger_path: str, quarantine_path: str):
    """Load sales cells arriving in a stored cell-record table (``upload_cells`` layout)."""
    stream = spark.readStream.schema(SCHEMAS["upload_cells"]).parquet(cells_source)
    return start_sales_loader(spark, stream, checkpoint, outcomes_path, ledger_path,
                              quarantine_path)


def start_sales_workbooks(spark: SparkSession, folder: str, checkpoint: str,
                          outcomes_path: str, ledger_path: str, quarantine_path: str,
                          files_per_batch: int | None = None):
    """Load sales workbooks (``.xlsx``) as they land in ``folder``; each file is one delivery."""
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    cells = decode_workbooks(arrived_files(reader.load(folder)), "sales")
    return start_sales_loader(spark, cells, checkpoint, outcomes_path, ledger_path,
                              quarantine_path)


def current_outcomes(spark: SparkSession, outcomes_path: str) -> DataFrame:
    """The newest outcome of every sheet row taken so far."""
    log = state.read_batches(spark, outcomes_path)
    return state.latest_by_key(log, SHEET_ROW).select(
        *[c for c in log.columns if c != state.BATCH])


def stream_sales_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Stream all uploaded sales cells into the ledger; return every taken sheet row's outcome."""
    base = work_path(spark, "stream-sales-uploads")
    writer = start_sales_uploads(spark, state.stream_path(spark, root, "upload_cells"),
                                 f"{base}/checkpoint", f"{base}/outcomes", f"{base}/ledger",
                                 f"{base}/quarantine")
    state.run_until_caught_up(writer)
    return current_outcomes(spark, f"{base}/outcomes")


# --------------------------------------------------------------------------
# Approval state


def start_approval_state(spark: SparkSession, decisions_source: str, checkpoint: str,
                         state_log: str):
    """Start the approval stream: each request's latest valid decision per role."""
    stream = spark.readStream.schema(SCHEMAS["approval_decisions"]).parquet(decisions_source)
    latest = approvals.latest_statuses(stream)

    statuses = state.CompactedState(spark, state_log, ["request_id"])

    def publish(batch: DataFrame, batch_id: int) -> None:
        statuses.record(batch, batch_id)

    return (latest.writeStream.outputMode("update").foreachBatch(publish)
            .option("checkpointLocation", checkpoint))


def current_approval_state(spark: SparkSession, requests: DataFrame, state_log: str
                           ) -> DataFrame:
    """Every request with its statuses as of the latest batch."""
    latest = state.CompactedState(spark, state_log, ["request_id"]).current()
    if latest is None:
        return requests.select("request_id", *STATUS_COLUMNS)
    return approvals.apply_statuses(requests, latest).select("request_id", *STATUS_COLUMNS)


def stream_approval_state(spark: SparkSession, root: str) -> DataFrame:
    """Stream the decision log into request statuses and return the current state."""
    base = work_path(spark, "stream-approvals")
    writer = start_approval_state(spark, state.stream_path(spark, root, "approval_decisions"),
                                  f"{base}/checkpoint", f"{base}/state")
    state.run_until_caught_up(writer)
    return current_approval_state(spark, Tables(spark, root).fund_requests, f"{base}/state")
