"""Order-message jobs: decode, parse and quarantine records, build and report on the order table.

The order table holds one row per ``(day, order_id)``: the accepted record with the
greatest event time ``ts``, ties to the later create ``timestamp``, then the greater topic
partition and offset. Streamed micro-batch by micro-batch (see
:mod:`ridelake.streaming.orders`) or built in one batch run, it is the same table; reports
"over the order table" resolve it from the records with one aggregation per key.

Every public function takes ``(spark, data_dir)`` where ``data_dir`` holds
``order_messages.parquet`` (the fetched records of the order topic), and returns a DataFrame.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators import messages as M
from ridelake.operators.keyed_table import COMMIT_TIME
from ridelake.operators.versions import latest_per_key
from ridelake.session import new_work_dir, unique_name
from ridelake.sources.tables import load_table
from ridelake.sources.topic import RECORD_CAP, FileTopic
from ridelake.streaming import orders as S

ORDER_KEY = ["day", "order_id"]
ORDER_RANK = ["ts", "timestamp", "partition", "offset"]
ORDER_COLUMNS = M.ORDER_ROW_SCHEMA.fieldNames()

#: Sizes of a day's sketches: 2**14 places for users (error about 0.8%), and values kept for money ranks (about 0.3%).
USER_SKETCH, MONEY_SKETCH = 14, 1000


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "order_messages")


def order_table_rows(records: DataFrame, columns: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """``columns`` of the order table resolved from records: one row per ``(day, order_id)``."""
    return latest_per_key(M.accepted_rows(records), ORDER_KEY, ORDER_RANK, columns).select(*columns)


def _current(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return order_table_rows(_records(spark, data_dir), columns or ORDER_COLUMNS)


# ---------------------------------------------------------------- record-level jobs

def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record's key and value as UTF-8 text with its position."""
    return M.decode(_records(spark, data_dir))


def message_key_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded records whose key has visible content."""
    return M.keep_visible_keys(M.decode(_records(spark, data_dir)))


def order_payload_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed payloads of records with a value, flagging values that are not JSON objects."""
    return M.parse_payload(_records(spark, data_dir))


def order_message_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record as a typed order row."""
    return M.order_rows(_records(spark, data_dir))


def order_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records the order table rejects, with the reason."""
    return M.quarantined(_records(spark, data_dir))


# ---------------------------------------------------------------- the order table

def order_batch_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order table from the whole topic in one batch commit; read it back."""
    records = _records(spark, data_dir)
    table = S.order_table(spark, new_work_dir(spark, "order-table"))
    rows = M.classify(records)
    instant = S.next_instant(None)
    rows.where(F.col("_reason").isNotNull()).select(
        "partition", "offset", F.col("_reason").alias("reason"), F.col("_raw_value").alias("raw_value")
    ).write.mode("append").parquet(f"{table.quarantine_path}/commit={instant}")
    accepted = rows.where(F.col("_reason").isNull()).select(*ORDER_COLUMNS)
    table.commit(accepted, instant, "upsert", quarantine=False, latest="")
    return table.snapshot().select(*ORDER_COLUMNS)


def order_table_partitions(spark: SparkSession, data_dir: str, late_seconds: int = 600) -> DataFrame:
    """Rows per stored ``day`` folder of the order table, and how many arrived late."""
    records = _records(spark, data_dir)
    table = S.order_table(spark, new_work_dir(spark, "order-table"))
    table.commit(M.accepted_rows(records), S.next_instant(None), "upsert", quarantine=False, latest="")
    late = (F.unix_micros("timestamp") - F.unix_micros("ts")) > F.lit(late_seconds * 1_000_000)
    return table.snapshot().groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(late, F.lit(1))).alias("late_rows"))


def order_stream_daily_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and money per day and current status of the order table."""
    return _current(spark, data_dir, "day", "order_status", "order_money").groupBy("day", "order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(M.money(F.col("order_money"))).cast("double").alias("money_total"))


def order_stream_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, spend, closed orders and last event time per user of the order table.

    One user holds a large share of orders; the aggregation combines map-side, so that
    user reaches the reducer as one partial row per map task.
    """
    return _current(spark, data_dir, "user_id", "order_money", "order_status", "ts").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(M.money(F.col("order_money"))).cast("double").alias("money_total"),
        F.count(F.when(F.col("order_status") == F.lit("2"), F.lit(1))).alias("closed"),
        F.max("ts").alias("last_ts"))


def message_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order table as keyed JSON messages to a file topic; read them back.

    The value carries ``orderId``, ``userId``, ``orderTime`` and ``ip`` as strings,
    ``orderMoney`` as a number and ``orderStatus`` as an integer; NULL columns are JSON
    nulls.
    """
    rows = _current(spark, data_dir)
    value = F.to_json(F.struct(
        F.col("order_id").alias("orderId"), F.col("user_id").alias("userId"),
        F.col("order_time").alias("orderTime"), F.col("ip").alias("ip"),
        M.decimal_number(F.col("order_money")).alias("orderMoney"),
        F.col("order_status").try_cast("int").alias("orderStatus")),
        {"ignoreNullFields": "false"})
    messages = rows.select(F.col("order_id").alias("key"), value.alias("value"))
    path = new_work_dir(spark, "published")
    messages.write.mode("append").parquet(path)
    return spark.read.parquet(path).select("key", "value")


# ---------------------------------------------------------------- record statistics

def order_stream_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: records, records fetched twice, producer retries, offset range.

    One scan, then aggregations that shrink the data step by step: per fetched position
    (copies of one position are identical records), per distinct key and value, per
    partition. Each step combines map-side, so a record fetched very often, or one payload
    retried very often, never reaches a reducer whole.
    """
    records = _records(spark, data_dir)
    positions = records.groupBy("partition", "offset").agg(
        F.count(F.lit(1)).alias("_copies"), F.max("key").alias("key"), F.max("value").alias("value"))
    payloads = positions.groupBy("partition", "key", "value").agg(
        F.sum("_copies").alias("_records"), F.count(F.lit(1)).alias("_offsets"),
        F.min("offset").alias("_first"), F.max("offset").alias("_last"))
    per_partition = payloads.groupBy("partition").agg(
        F.sum("_records").alias("records"), F.sum("_offsets").alias("_offsets"),
        F.count(F.lit(1)).alias("_payloads"), F.min("_first").alias("first_offset"),
        F.max("_last").alias("last_offset"))
    return per_partition.select(
        "partition", F.col("records").cast("bigint").alias("records"),
        (F.col("records") - F.col("_offsets")).cast("bigint").alias("replayed"),
        (F.col("_offsets") - F.col("_payloads")).cast("bigint").alias("retried"),
        "first_offset", "last_offset")


def order_late_arrivals(spark: SparkSession, data_dir: str, late_seconds: int = 600) -> DataFrame:
    """Per event day: accepted records, those created more than ``late_seconds`` after their
    event time, and the greatest delay in seconds."""
    rows = M.accepted_rows(_records(spark, data_dir))
    delay_us = F.unix_micros("timestamp") - F.unix_micros("ts")
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(delay_us > F.lit(late_seconds * 1_000_000), F.lit(1))).alias("late"),
        (F.max(delay_us) / F.lit(1_000_000.0)).alias("max_delay_seconds"))


def order_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order from opening to end over all its accepted records, whatever day they fall on.

    Statuses '1', '2' and '3' end an order; more than one of them contradict each other, which
    ``endings`` shows. Repeated records count once.
    """
    events = M.accepted_rows(_records(spark, data_dir)).select("order_id", "ts", "order_status").distinct()
    status = F.col("order_status")
    orders = events.groupBy("order_id").agg(
        F.min(F.when(status == "0", F.col("ts"))).alias("opened_at"),
        F.max(F.struct("ts", "order_status")).alias("last"),
        F.count(F.lit(1)).alias("events"),
        *[F.max(F.when(status == code, 1).otherwise(0)).alias(f"_{code}") for code in ("1", "2", "3")])
    ended = F.when(F.col("last.order_status").isin("1", "2", "3"), F.col("last.ts"))
    return orders.select(
        "order_id", "opened_at", F.col("last.order_status").alias("final_status"), ended.alias("ended_at"),
        ((F.unix_micros(ended) - F.unix_micros("opened_at")) / F.lit(1_000_000.0)).alias("duration_seconds"),
        "events", (F.col("_1") + F.col("_2") + F.col("_3")).cast("bigint").alias("endings"))


def order_distinct_users_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per event day (HyperLogLog++, relative standard deviation
    ``rsd``) and the exact number of accepted records."""
    rows = M.accepted_rows(_records(spark, data_dir))
    return rows.groupBy("day").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate"),
        F.count(F.lit(1)).alias("records"))


def store_daily_summaries(orders: DataFrame, path: str) -> None:
    """Write one row per ``day`` of the order table: its orders, and sketches of its users and money.

    Sketches of several days merge into the sketch of all their orders, so any range of days can be
    answered from these few rows.
    """
    money = M.money(F.col("order_money")).cast("double")
    orders.groupBy("day").agg(
        F.count(F.lit(1)).alias("orders"), F.hll_sketch_agg("user_id", USER_SKETCH).alias("users"),
        F.kll_sketch_agg_double(money, MONEY_SKETCH).alias("money")).write.parquet(path)


def trailing_summaries(summaries: DataFrame, days: int) -> DataFrame:
    """Orders, distinct users and money quantiles of the ``days`` calendar days up to each stored day."""
    date = F.try_to_date("day", "yyyy-MM-dd")
    following = F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda n: F.date_add(date, n).cast("string"))
    ranges = summaries.withColumn("day", F.explode(F.coalesce(following, F.array("day"))))
    merged = ranges.join(summaries.select("day"), "day", "left_semi").groupBy("day").agg(
        F.sum("orders").alias("orders"), F.hll_union_agg("users").alias("users"),
        F.kll_merge_agg_double("money", MONEY_SKETCH).alias("money"))
    rank = lambda share: F.when(F.kll_sketch_get_n_double("money") > 0, F.kll_sketch_get_quantile_double("money", F.lit(share)))
    return merged.select("day", "orders", F.hll_sketch_estimate("users").cast("double").alias("users_estimate"),
                         rank(0.5).alias("money_p50"), rank(0.95).alias("money_p95"))


def order_rolling_week(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Active users and typical order value of the ``days`` days up to each day of the order table.

    Every day's orders are summarised once and stored; the ranges are merged from the summaries. Counts
    of orders are exact, users are within about 2%, and money values lie within 1% of their rank.
    """
    path = new_work_dir(spark, "order-days")
    store_daily_summaries(_current(spark, data_dir, "day", "user_id", "order_money"), path)
    return trailing_summaries(spark.read.parquet(path), days)


# ---------------------------------------------------------------- streaming jobs

#: Records in a micro-batch of an ingest that catches up with a topic; each batch has fixed costs.
CATCH_UP_CAP = 2_000_000
#: Records in a file of a topic, and files that are enough for the tasks of a micro-batch.
FILE_RECORDS, BATCH_FILES = 20_000, 48


def batch_layout(records: int, batches: int) -> tuple[int, int]:
    """Records per topic file, and per micro-batch, that give about ``batches`` micro-batches.

    A large micro-batch takes several files, which tasks read side by side.
    """
    cap = max(1, math.ceil(records / batches))
    files = min(BATCH_FILES, math.ceil(cap / FILE_RECORDS))
    per_file = math.ceil(cap / files)
    return per_file, per_file * files


def _topic(spark: SparkSession, data_dir: str, records_per_file: int = FILE_RECORDS) -> FileTopic:
    topic = FileTopic(new_work_dir(spark, "order-topic"), records_per_file)
    topic.publish_records(_records(spark, data_dir))
    return topic


def _stream_into_table(spark: SparkSession, topic: FileTopic, cap: int | None = RECORD_CAP,
                       stop_after: int | None = None, table=None, checkpoint: str | None = None):
    table = table or S.order_table(spark, new_work_dir(spark, "order-table"))
    checkpoint = checkpoint or new_work_dir(spark, "order-stream-checkpoint")
    stream = topic.read_stream(spark, "earliest", cap)
    writer = S.run_order_stream(stream, table, checkpoint, unique_name("order_ingest"), stop_after)
    return table, checkpoint, writer


def order_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the order table until caught up; return the table."""
    table, _, _ = _stream_into_table(spark, _topic(spark, data_dir), CATCH_UP_CAP)
    return table.snapshot().select(*ORDER_COLUMNS)


def order_stream_rate_limited(spark: SparkSession, data_dir: str, cap: int = RECORD_CAP) -> DataFrame:
    """The ingest with at most ``cap`` records per micro-batch."""
    topic = _topic(spark, data_dir, records_per_file=max(1, cap // 5))
    table, _, writer = _stream_into_table(spark, topic, cap)
    if any(n > cap for n in writer.batch_sizes):
        raise RuntimeError(f"a micro-batch exceeded the cap of {cap} records: {writer.batch_sizes}")
    return table.snapshot().select(*ORDER_COLUMNS)


def order_stream_restart(spark: SparkSession, data_dir: str, batches: int = 6,
                         stop_after: int = 2) -> DataFrame:
    """Ingest in about ``batches`` micro-batches, stop after ``stop_after`` of them (after the
    table commit, before the checkpoint records it), restart from the checkpoint and finish.

    The restarted query receives the interrupted micro-batch again and skips it.
    """
    records = _records(spark, data_dir)
    per_file, cap = batch_layout(records.count(), batches)
    topic = FileTopic(new_work_dir(spark, "order-topic"), per_file)
    topic.publish_records(records)
    table, checkpoint, first = _stream_into_table(spark, topic, cap, stop_after)
    _, _, second = _stream_into_table(spark, topic, cap, None, table, checkpoint)
    commits = table.completed().where("stream_id is not null").groupBy("stream_id", "batch_id").count()
    if commits.where(F.col("count") > 1).count():
        raise RuntimeError("a micro-batch was committed twice")
    return table.snapshot().select(*ORDER_COLUMNS)


def order_stream_incremental(spark: SparkSession, data_dir: str, begin: str | None = None,
                             batches: int = 3) -> DataFrame:
    """Order-table rows changed after commit ``begin`` of the stream (default its first).

    The topic is ingested in about ``batches`` micro-batches, each its own commit.
    """
    records = _records(spark, data_dir)
    per_file, cap = batch_layout(records.count(), batches)
    topic = FileTopic(new_work_dir(spark, "order-topic"), per_file)
    topic.publish_records(records)
    table, _, _ = _stream_into_table(spark, topic, cap)
    if begin is None:
        first = table.completed().agg(F.min("instant")).first()[0]
        if first is None:
            return table.snapshot().limit(0)
        begin = first
    return table.incremental(begin).select(*ORDER_COLUMNS, COMMIT_TIME)


def order_stream_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming count of accepted records per day and status, complete output mode.

    Every trigger writes the whole current result; the newest one is returned.
    """
    topic = _topic(spark, data_dir)
    out = new_work_dir(spark, "status-counts")
    writer = S.CompleteResultWriter(out)
    query = (S.status_counts_stream(topic.read_stream(spark, "earliest")).writeStream
             .outputMode("complete").queryName(unique_name("order_status_counts"))
             .option("checkpointLocation", new_work_dir(spark, "status-counts-checkpoint"))
             .trigger(availableNow=True).foreachBatch(writer).start())
    query.awaitTermination()
    if writer.last_batch is None:
        return spark.createDataFrame([], "day string, order_status string, records bigint, money_total double")
    result = spark.read.parquet(writer.last_path)
    return result.select("day", "order_status", "records", F.col("_money").cast("double").alias("money_total"))


def order_stream_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic from its earliest to its latest offsets, previewing each micro-batch."""
    topic = _topic(spark, data_dir)
    out = new_work_dir(spark, "replay")
    S.replay_decoded(topic.read_stream(spark, "earliest", RECORD_CAP), out, new_work_dir(spark, "replay-checkpoint"))
    try:
        kept = S.kept_records(spark, out)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":  # an empty topic writes nothing
            raise
        return M.decode(spark.createDataFrame([], M.ENVELOPE_SCHEMA))
    return kept.select("order_id", "message", "topic", "partition", "offset", "timestamp")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each statement states a query's result over the table ``order_messages`` in DuckDB's
# dialect; the tests compare the Spark jobs with them.

_RECORDS_SQL = r"""
rec AS (SELECT decode(key) AS k, decode(value) AS v, topic, "partition", "offset",
               timezone('UTC', "timestamp") AS "timestamp" FROM order_messages),
parsed AS (SELECT *, v IS NOT NULL AND NOT (CASE WHEN json_valid(v) THEN json_type(v::JSON) = 'OBJECT'
                                                 ELSE false END) AS malformed FROM rec),
fields AS (SELECT *,
  CASE WHEN v IS NOT NULL AND NOT malformed THEN v::JSON->>'$.orderId' END AS f_order_id,
  CASE WHEN v IS NOT NULL AND NOT malformed THEN v::JSON->>'$.userId' END AS user_id,
  CASE WHEN v IS NOT NULL AND NOT malformed THEN v::JSON->>'$.orderTime' END AS order_time,
  CASE WHEN v IS NOT NULL AND NOT malformed THEN v::JSON->>'$.ip' END AS ip,
  CASE WHEN v IS NOT NULL AND NOT malformed THEN v::JSON->>'$.orderMoney' END AS order_money,
  CASE WHEN v IS NOT NULL AND NOT malformed THEN v::JSON->>'$.orderStatus' END AS order_status,
  CASE WHEN v IS NOT NULL AND NOT malformed THEN v::JSON->>'$.note' END AS note
  FROM parsed),
etl AS (SELECT coalesce(k, f_order_id) AS order_id, topic, "partition", "offset", "timestamp",
               user_id, order_time, ip, order_money, order_status,
               CASE WHEN regexp_full_match(order_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')
                    THEN try_strptime(order_time, '%Y-%m-%d %H:%M:%S.%g') END AS ts,
               substring(order_time, 1, 10) AS day,
               v IS NULL AS no_value, malformed, v
        FROM fields),
accepted AS (SELECT * EXCLUDE (no_value, malformed, v) FROM etl
             WHERE coalesce(regexp_matches(order_id, '[^\x{00}-\x{20}]'), false) AND ts IS NOT NULL),
order_table AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY day, order_id
            ORDER BY ts DESC, "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM accepted) WHERE rn = 1)"""


def _orders_with(body: str) -> str:
    return "WITH " + _RECORDS_SQL + " " + body


_ORDER_COLUMNS_SQL = ('order_id, topic, "partition", "offset", "timestamp", user_id, order_time, ip, '
                      'order_money, order_status, ts, day')

MESSAGE_DECODE_REFERENCE_SQL = _orders_with(
    'SELECT k AS order_id, v AS message, topic, "partition", "offset", "timestamp" FROM rec')

MESSAGE_KEY_FILTER_REFERENCE_SQL = _orders_with(
    'SELECT k AS order_id, v AS message, topic, "partition", "offset", "timestamp" FROM rec '
    r"WHERE coalesce(regexp_matches(k, '[^\x{00}-\x{20}]'), false)")

ORDER_PAYLOAD_PARSE_REFERENCE_SQL = _orders_with(
    'SELECT "partition", "offset", malformed, f_order_id AS order_id, user_id, order_time, ip, '
    "try_cast(order_money AS DOUBLE) AS order_money, try_cast(order_status AS INTEGER) AS order_status, "
    "note FROM fields WHERE v IS NOT NULL")

ORDER_MESSAGE_ETL_REFERENCE_SQL = _orders_with(f"SELECT {_ORDER_COLUMNS_SQL} FROM etl")

ORDER_MESSAGE_QUARANTINE_REFERENCE_SQL = _orders_with(r"""
SELECT "partition", "offset",
       CASE WHEN no_value THEN 'no_value' WHEN malformed THEN 'bad_json'
            WHEN NOT coalesce(regexp_matches(order_id, '[^\x{00}-\x{20}]'), false) THEN 'no_key'
            WHEN ts IS NULL THEN 'bad_order_time' END AS reason,
       v AS raw_value
FROM etl
WHERE no_value OR malformed OR NOT coalesce(regexp_matches(order_id, '[^\x{00}-\x{20}]'), false)
      OR ts IS NULL""")

ORDER_TABLE_REFERENCE_SQL = _orders_with(f"SELECT {_ORDER_COLUMNS_SQL} FROM order_table")

ORDER_TABLE_PARTITIONS_REFERENCE_SQL = _orders_with("""
SELECT day, count(*) AS rows,
       count(*) FILTER (WHERE epoch_us("timestamp") - epoch_us(ts) > 600000000) AS late_rows
FROM order_table GROUP BY day""")

ORDER_STREAM_DAILY_STATUS_REFERENCE_SQL = _orders_with("""
SELECT day, order_status, count(*) AS orders,
       sum(try_cast(order_money AS DECIMAL(38, 10)))::DOUBLE AS money_total
FROM order_table GROUP BY day, order_status""")

ORDER_STREAM_USER_TOTALS_REFERENCE_SQL = _orders_with("""
SELECT user_id, count(*) AS orders, sum(try_cast(order_money AS DECIMAL(38, 10)))::DOUBLE AS money_total,
       count(*) FILTER (WHERE order_status = '2') AS closed, max(ts) AS last_ts
FROM order_table GROUP BY user_id""")

ORDER_STREAM_STATUS_COUNTS_REFERENCE_SQL = _orders_with("""
SELECT day, order_status, count(*) AS records,
       sum(try_cast(order_money AS DECIMAL(38, 10)))::DOUBLE AS money_total
FROM accepted GROUP BY day, order_status""")

ORDER_LIFECYCLE_REFERENCE_SQL = _orders_with("""
, events AS (SELECT DISTINCT order_id, ts, order_status FROM accepted),
ends AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ts DESC, order_status DESC NULLS LAST) AS rn
         FROM events),
orders AS (
  SELECT e.order_id, min(e.ts) FILTER (WHERE e.order_status = '0') AS opened_at, l.order_status AS final_status,
         CASE WHEN l.order_status IN ('1', '2', '3') THEN l.ts END AS ended_at, count(*) AS events,
         count(DISTINCT e.order_status) FILTER (WHERE e.order_status IN ('1', '2', '3')) AS endings
  FROM events e JOIN ends l ON l.order_id = e.order_id AND l.rn = 1 GROUP BY e.order_id, l.order_status, l.ts)
SELECT order_id, opened_at, final_status, ended_at,
       (epoch_us(ended_at) - epoch_us(opened_at)) / 1000000.0 AS duration_seconds, events, endings
FROM orders""")

ORDER_STREAM_RETRY_REPORT_REFERENCE_SQL = """
SELECT m."partition", count(*) AS records, count(*) - count(DISTINCT m."offset") AS replayed,
       count(DISTINCT m."offset") - (SELECT count(*) FROM (SELECT DISTINCT key, value FROM order_messages x
                                                          WHERE x."partition" = m."partition")) AS retried,
       min(m."offset") AS first_offset, max(m."offset") AS last_offset
FROM order_messages m GROUP BY m."partition"
"""

ORDER_LATE_ARRIVALS_REFERENCE_SQL = _orders_with("""
SELECT day, count(*) AS records,
       count(*) FILTER (WHERE epoch_us("timestamp") - epoch_us(ts) > 600000000) AS late,
       max(epoch_us("timestamp") - epoch_us(ts)) / 1000000.0 AS max_delay_seconds
FROM accepted GROUP BY day""")
