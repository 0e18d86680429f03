"""Structured Streaming ingest of order records into the keyed order table.

The stream reads consumer records (a broker topic or a file topic), turns each into an
order row, sets rejected records aside with their reason, and upserts every micro-batch
into a merge-on-read order table partitioned by ``day``. Versions are resolved by event
time when the table is read, so the table does not depend on micro-batch boundaries,
arrival order or records delivered twice.

Exactly-once across restarts: Spark's checkpoint records source offsets, and every table
commit stores the stream's identity and micro-batch id. The identity is Spark's query id, which
the checkpoint keeps, so several streams can fill one table. A micro-batch that Spark delivers
again after a failure (its table commit completed but the checkpoint did not record it) is
recognised and skipped, so the commit list never holds a batch twice.

Row-level deduplication (``row_number`` over a key) is not allowed on a streaming
DataFrame, so each micro-batch is reduced inside ``foreachBatch`` by the table commit.
"""

from __future__ import annotations

import datetime
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelake.operators.keyed_table import KeyedTable
from ridelake.operators.messages import (
    ORDER_ROW_SCHEMA,
    ORDER_TABLE_SPEC,
    classify,
    decode,
    money,
)


class StopAfterBatches(Exception):
    """Raised inside ``foreachBatch`` to end a run after a set number of micro-batches."""


def next_instant(last: str | None) -> str:
    """A 17-digit commit instant for now (UTC), strictly after ``last``."""
    now = datetime.datetime.now(datetime.timezone.utc)
    if last is not None:
        after = datetime.datetime.strptime(last + "000+0000", "%Y%m%d%H%M%S%f%z")
        now = max(now, after + datetime.timedelta(milliseconds=1))
    return now.strftime("%Y%m%d%H%M%S%f")[:17]


class OrderTableWriter:
    """``foreachBatch`` target that upserts each micro-batch into the order table.

    Spark's query id and batch id identify a micro-batch across restarts; ``stream_id`` stands
    in for the query id where batches do not come from a running query. ``stop_after`` ends
    the run after that many micro-batches of this run have been committed. ``batch_sizes``
    holds the records of each micro-batch.
    """

    def __init__(self, table: KeyedTable, stream_id: str, stop_after: int | None = None):
        self.table = table
        self.stream_id = stream_id
        self.stop_after = stop_after
        self.applied: int | None = None
        self.last_instant = table.latest_instant()
        self.committed = 0
        self.skipped = 0
        self.batch_sizes: list[int] = []

    def _find_applied(self, batch: DataFrame) -> int:
        """The greatest batch id of this stream that the table holds, or -1."""
        query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        self.stream_id = query_id or self.stream_id
        greatest = (self.table.completed().where(F.col("stream_id") == F.lit(self.stream_id))
                    .agg(F.max("batch_id")).first()[0])
        return -1 if greatest is None else greatest

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.applied is None:
            self.applied = self._find_applied(batch)
        if batch_id <= self.applied:
            self.skipped += 1
            return
        instant = next_instant(self.last_instant)
        rows = classify(batch).persist()  # parsed once for the count, the rejected and the accepted rows
        try:
            self.batch_sizes.append(rows.count())
            rejected = rows.where(F.col("_reason").isNotNull()).select(
                "partition", "offset", F.col("_reason").alias("reason"),
                F.col("_raw_value").alias("raw_value"))
            rejected.write.mode("append").parquet(f"{self.table.quarantine_path}/commit={instant}")
            accepted = rows.where(F.col("_reason").isNull()).select(*ORDER_ROW_SCHEMA.fieldNames())
            self.table.commit(accepted, instant, "upsert", stream_id=self.stream_id,
                              batch_id=batch_id, quarantine=False, latest=self.last_instant or "")
        finally:
            rows.unpersist()
        self.last_instant = instant
        self.applied = batch_id
        self.committed += 1
        if self.stop_after is not None and self.committed >= self.stop_after:
            raise StopAfterBatches(f"stopped after {self.committed} micro-batches")


def start_order_stream(records: DataFrame, table: KeyedTable, checkpoint: str,
                       query_name: str = "order_ingest", available_now: bool = True,
                       processing_time: str | None = None,
                       stop_after: int | None = None) -> tuple[StreamingQuery, OrderTableWriter]:
    """Start the named ingest query of ``records`` (a streaming DataFrame) into ``table``.

    ``available_now`` processes what the source holds when it starts and then stops;
    otherwise the query runs until stopped, triggering every ``processing_time``.
    """
    writer = OrderTableWriter(table, query_name, stop_after)
    stream = (records.writeStream.queryName(query_name).outputMode("append")
              .option("checkpointLocation", checkpoint).foreachBatch(writer))
    if available_now:
        stream = stream.trigger(availableNow=True)
    elif processing_time:
        stream = stream.trigger(processingTime=processing_time)
    return stream.start(), writer


def run_order_stream(records: DataFrame, table: KeyedTable, checkpoint: str,
                     query_name: str = "order_ingest", stop_after: int | None = None) -> OrderTableWriter:
    """Run the ingest until the source is caught up (or ``stop_after`` batches) and return
    its writer, whose counters describe the run."""
    query, writer = start_order_stream(records, table, checkpoint, query_name, True, None,
                                       stop_after)
    try:
        query.awaitTermination()
    except Exception as exc:
        if not _stopped_on_purpose(exc):
            raise
    return writer


def _stopped_on_purpose(exc: Exception) -> bool:
    return StopAfterBatches.__name__ in str(exc)


def order_table(spark: SparkSession, path: str) -> KeyedTable:
    """The keyed order table at ``path``."""
    return KeyedTable(spark, path, ORDER_TABLE_SPEC)


def status_counts_stream(records: DataFrame) -> DataFrame:
    """Streaming count and money of accepted records per day and order status."""
    rows = classify(records).where(F.col("_reason").isNull())
    return rows.groupBy("day", "order_status").agg(
        F.count(F.lit(1)).alias("records"), F.sum(money(F.col("order_money"))).alias("_money"))


class CompleteResultWriter:
    """``foreachBatch`` target of a complete-mode aggregate: every trigger's whole result is
    written to a new folder of its own; ``last_path`` is the current result."""

    def __init__(self, path: str):
        self.path = path
        self.last_batch: int | None = None
        self.last_path: str | None = None

    def __call__(self, result: DataFrame, batch_id: int) -> None:
        path = f"{self.path}/trigger={batch_id}-{uuid.uuid4().hex}"
        result.write.mode("errorifexists").parquet(path)
        self.last_batch, self.last_path = batch_id, path


class PreviewAndKeep:
    """``foreachBatch`` target of a replay: prints up to ``rows`` records of each micro-batch
    untruncated, and stores all of them under ``path``.

    Each delivery of a micro-batch gets a folder of its own, of which ``kept_records`` reads the
    latest, so a micro-batch that is delivered again after a failure counts once."""

    def __init__(self, path: str, rows: int = 10):
        self.path = path
        self.rows = rows

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            print(f"-- micro-batch {batch_id}")
            batch.show(self.rows, truncate=False)
            batch.write.parquet(f"{self.path}/batch={batch_id}/delivery={time.time_ns()}")
        finally:
            batch.unpersist()


def kept_records(spark: SparkSession, path: str) -> DataFrame:
    """The records that ``PreviewAndKeep`` stored, from the latest delivery of each micro-batch."""
    rows = spark.read.option("basePath", path).parquet(path)
    latest = rows.groupBy("batch").agg(F.max("delivery").alias("delivery"))
    return rows.join(latest, ["batch", "delivery"], "left_semi").drop("batch", "delivery")


def console_preview(records: DataFrame, rows: int = 10, checkpoint: str | None = None,
                    available_now: bool = True) -> StreamingQuery:
    """Print decoded records to the console, ``rows`` per micro-batch, untruncated (append mode)."""
    writer = (decode(records).writeStream.format("console").outputMode("append")
              .option("numRows", str(rows)).option("truncate", "false"))
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def replay_decoded(records: DataFrame, out_path: str, checkpoint: str, preview_rows: int = 10) -> None:
    """Replay a stream of records up to the offsets present at start, previewing and keeping
    every record decoded as text."""
    query = (decode(records).writeStream.outputMode("append").queryName(f"order_replay_{uuid.uuid4().hex[:12]}")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True)
             .foreachBatch(PreviewAndKeep(out_path, preview_rows)).start())
    query.awaitTermination()
