"""Order-message jobs and the order stream against reference SQL and brute force."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ridelake.operators import messages as M
from ridelake.plans import orders as O
from ridelake.session import new_work_dir
from ridelake.sources.json import parse_json_column
from ridelake.streaming import orders as S
from tests.reference import assert_matches, duck_rows

BATCH = [
    (O.message_decode, O.MESSAGE_DECODE_REFERENCE_SQL),
    (O.message_key_filter, O.MESSAGE_KEY_FILTER_REFERENCE_SQL),
    (O.order_payload_parse, O.ORDER_PAYLOAD_PARSE_REFERENCE_SQL),
    (O.order_message_etl, O.ORDER_MESSAGE_ETL_REFERENCE_SQL),
    (O.order_message_quarantine, O.ORDER_MESSAGE_QUARANTINE_REFERENCE_SQL),
    (O.order_stream_daily_status, O.ORDER_STREAM_DAILY_STATUS_REFERENCE_SQL),
    (O.order_stream_user_totals, O.ORDER_STREAM_USER_TOTALS_REFERENCE_SQL),
    (O.order_stream_retry_report, O.ORDER_STREAM_RETRY_REPORT_REFERENCE_SQL),
    (O.order_late_arrivals, O.ORDER_LATE_ARRIVALS_REFERENCE_SQL),
    (O.order_lifecycle, O.ORDER_LIFECYCLE_REFERENCE_SQL),
]

STORED = [
    (O.order_batch_backfill, O.ORDER_TABLE_REFERENCE_SQL),
    (O.order_table_partitions, O.ORDER_TABLE_PARTITIONS_REFERENCE_SQL),
    (O.order_stream_ingest, O.ORDER_TABLE_REFERENCE_SQL),
    (O.order_stream_rate_limited, O.ORDER_TABLE_REFERENCE_SQL),
    (O.order_stream_restart, O.ORDER_TABLE_REFERENCE_SQL),
    (O.order_stream_replay, O.MESSAGE_DECODE_REFERENCE_SQL),
    (O.order_stream_status_counts, O.ORDER_STREAM_STATUS_COUNTS_REFERENCE_SQL),
]


@pytest.mark.parametrize("job,sql", BATCH, ids=[j.__name__ for j, _ in BATCH])
@pytest.mark.parametrize("where", ["small", "odd"])
def test_batch_job_matches_reference(spark, request, where, job, sql):
    data_dir = request.getfixturevalue(where)
    assert_matches(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("job,sql", STORED, ids=[j.__name__ for j, _ in STORED])
def test_stored_and_streamed_match_reference(spark, odd, job, sql):
    assert_matches(job(spark, odd), odd, sql)


def _records(spark, rows):
    return spark.createDataFrame(rows, M.ENVELOPE_SCHEMA)


def _payload(order_id, minute, status, money='12.50'):
    # Made-up producer payload for the test.
    return (f'{{"orderId":"{order_id}","userId":"100000001","orderTime":"2024-03-01 00:{minute:02d}:00.000",'
            f'"ip":"10.0.0.1","orderMoney":{money},"orderStatus":{status}}}').encode()


def test_message_edge_cases(spark):
    import datetime
    t = datetime.datetime(2024, 3, 1)
    rows = [
        (None, _payload("o1", 1, 0), "t", 0, 0, t, 0),                      # key falls back to orderId
        (b"", _payload("o2", 1, 0), "t", 0, 1, t, 0),                      # empty key: rejected
        (b"\t", _payload("o3", 1, 0), "t", 0, 2, t, 0),                    # tab key: rejected
        (b" o4", _payload("o4", 1, 0, "30.00"), "t", 0, 3, t, 0),          # kept as ' o4'
        (b"o5", b'{"orderId":"o5","userId', "t", 0, 4, t, 0),              # truncated JSON
        (b"o6", b'{"orderId":"o6"} tail', "t", 0, 5, t, 0),                # text after the object
        (None, None, "t", 0, 6, t, 0),                                     # no value
        (b"o7", _payload("o7", 1, 0).replace(b"2024-03-01 00:01:00.000", b"2024/03/01 00:01:00"),
         "t", 0, 7, t, 0),
    ]
    df = _records(spark, rows)
    etl = {r.offset: r for r in M.order_rows(df).collect()}
    assert etl[0].order_id == "o1" and etl[3].order_id == " o4" and etl[3].order_money == "30.0"
    assert etl[4].user_id is None and etl[5].user_id is None
    reasons = {r.offset: r.reason for r in M.quarantined(df).collect()}
    assert reasons == {1: "no_key", 2: "no_key", 4: "bad_json", 5: "bad_json", 6: "no_value", 7: "bad_order_time"}
    kept = {r.offset for r in M.keep_visible_keys(M.decode(df)).collect()}
    assert kept == {3, 4, 5, 7}


def test_publish_round_trips_through_parsing(spark, small):
    published = O.message_publish(spark, small)
    table = {(r.order_id): r for r in O._current(spark, small).collect()}
    as_records = published.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestamp_type"))
    back = M.order_rows(as_records).collect()
    assert len(back) == len(table)
    for r in back:
        src = table[r.order_id]
        assert (r.user_id, r.order_time, r.ip, r.order_status, r.ts, r.day) == \
               (src.user_id, src.order_time, src.ip, src.order_status, src.ts, src.day)
    assert all(json.loads(p.value)["orderId"] == p.key for p in published.collect())


def test_distinct_users_within_five_percent(spark, odd):
    got = {r.day: r for r in O.order_distinct_users_approx(spark, odd).collect()}
    exact = dict(duck_rows(odd, O._orders_with(
        "SELECT day, count(DISTINCT user_id) FROM accepted GROUP BY day")))
    records = dict(duck_rows(odd, O._orders_with("SELECT day, count(*) FROM accepted GROUP BY day")))
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day].users_estimate - n) <= 0.05 * n
        assert got[day].records == records[day]


def test_replay_keeps_a_batch_delivered_twice_once(spark, small):
    records = O._records(spark, small)
    path = new_work_dir(spark, "kept")
    for batch_id in (0, 1, 1):
        S.PreviewAndKeep(path, rows=1)(records.where(F.pmod("offset", F.lit(2)) == batch_id), batch_id)
    assert S.kept_records(spark, path).count() == records.count()
    assert S.kept_records(spark, path).columns == records.columns


def test_micro_batch_delivered_twice_changes_nothing(spark, small):
    records = O._records(spark, small)
    table = S.order_table(spark, new_work_dir(spark, "orders-twice"))
    writer = S.OrderTableWriter(table, "twice")
    writer(records, 0)
    before = sorted(map(tuple, table.snapshot().collect()))
    commits = table.completed().count()
    again = S.OrderTableWriter(table, "twice")
    again(records, 0)
    assert again.skipped == 1
    assert sorted(map(tuple, table.snapshot().collect())) == before
    assert table.completed().count() == commits


def test_only_one_complete_json_object_is_a_payload(spark):
    # Payloads that are deliberately not a single JSON object.
    bad = ['{"a":"1"}{"a":"2"}', '{"a":"1"} junk}', '{"a":"1"},{"a":"2"}', '[{"a":"1"}]', "{'a':'1'}", "", "1", '{"a":',
           '"{}"', "null"]
    good = ['{"a":"1"}', ' {"a":"1","b":[{"c":2}]}\n', "{}"]
    rows = spark.createDataFrame([(t,) for t in [*bad, *good, None]], "t string")
    record, malformed = parse_json_column(F.col("t"), StructType([StructField("a", StringType())]))
    found = {r.t: (r.m, r.a) for r in rows.select("t", malformed.alias("m"), record["a"].alias("a")).collect()}
    assert {t: found[t] for t in bad} == dict.fromkeys(bad, (True, None))
    assert [found[t] for t in [*good, None]] == [(False, "1"), (False, "1"), (False, None), (False, None)]


def test_streamed_table_shows_rejected_records(spark, odd):
    table, _, _ = O._stream_into_table(spark, O._topic(spark, odd))
    columns = ["partition", "offset", "reason", "raw_value"]
    expected = O.order_message_quarantine(spark, odd).select(*columns).distinct()
    stored = table.quarantine().select(*columns).distinct()
    assert expected.count() > 0
    assert stored.exceptAll(expected).isEmpty() and expected.exceptAll(stored).isEmpty()


def test_payloads_are_parsed_once(spark, small):
    rows = M.classify(spark.read.parquet(f"{small}/order_messages.parquet"))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 2  # the record, and the check for text after it


def test_large_micro_batches_take_many_files():
    for records, batches in [(0, 6), (5, 6), (120_000, 6), (30_000_001, 6), (30_000_001, 3)]:
        per_file, cap = O.batch_layout(records, batches)
        assert records <= cap * batches and cap <= max(1, 1.01 * records / batches + 1) and cap % per_file == 0
    assert O.batch_layout(30_000_000, 6) == (104_167, 48 * 104_167) and O.batch_layout(600, 6) == (100, 100)
