"""Trip-table jobs against reference SQL, and the keyed table against a dictionary model."""

import random

import pytest
from pyspark.sql import functions as F

from ridelake.operators.keyed_table import COPY_ON_WRITE, EVENT_TIME, MERGE_ON_READ, KeyedTable, TableSpec
from ridelake.plans import trips as T
from ridelake.session import new_work_dir
from ridelake.sources.schema import ddl_schema
from tests.reference import assert_matches

FROM_LOG = [
    (T.trip_precombine, T.TRIP_PRECOMBINE_REFERENCE_SQL),
    (T.trip_fare_range, T.TRIP_FARE_RANGE_REFERENCE_SQL),
    (T.trip_top_fares, T.TRIP_TOP_FARES_REFERENCE_SQL),
    (T.trip_pick_keys, T.TRIP_PICK_KEYS_REFERENCE_SQL),
    (T.trip_driver_totals, T.TRIP_DRIVER_TOTALS_REFERENCE_SQL),
    (T.trip_partition_summary, T.TRIP_PARTITION_SUMMARY_REFERENCE_SQL),
    (T.trip_key_history, T.TRIP_KEY_HISTORY_REFERENCE_SQL),
    (T.trip_version_history, T.TRIP_VERSION_HISTORY_REFERENCE_SQL),
    (T.trip_live_counts_as_of, T.TRIP_LIVE_COUNTS_AS_OF_REFERENCE_SQL),
    (T.trip_commit_changes, T.TRIP_COMMIT_CHANGES_REFERENCE_SQL),
    (T.trip_snapshot_diff, T.TRIP_SNAPSHOT_DIFF_REFERENCE_SQL),
]

STORED = [
    (T.trip_insert, T.TRIP_INSERT_REFERENCE_SQL),
    (T.trip_upsert, T.TRIP_UPSERT_REFERENCE_SQL),
    (T.trip_overwrite, T.TRIP_OVERWRITE_REFERENCE_SQL),
    (T.trip_delete, T.TRIP_DELETE_REFERENCE_SQL),
    (T.trip_delete_picked, T.TRIP_DELETE_PICKED_REFERENCE_SQL),
    (T.trip_change_apply, T.TRIP_CHANGE_APPLY_REFERENCE_SQL),
    (T.trip_snapshot, T.TRIP_SNAPSHOT_REFERENCE_SQL),
    (T.trip_copy_on_write_snapshot, T.TRIP_SNAPSHOT_REFERENCE_SQL),
    (T.trip_merge_on_read_snapshot, T.TRIP_SNAPSHOT_REFERENCE_SQL),
    (T.trip_event_time_snapshot, T.TRIP_EVENT_TIME_SNAPSHOT_REFERENCE_SQL),
    (T.trip_time_travel, T.TRIP_TIME_TRAVEL_REFERENCE_SQL),
    (T.trip_recent_rows, T.TRIP_RECENT_ROWS_REFERENCE_SQL),
    (T.trip_commits, T.TRIP_COMMITS_REFERENCE_SQL),
    (T.trip_incremental, T.TRIP_INCREMENTAL_REFERENCE_SQL),
    (T.trip_incremental_fares, T.TRIP_INCREMENTAL_FARES_REFERENCE_SQL),
    (T.trip_compacted_snapshot, T.TRIP_COMPACTED_SNAPSHOT_REFERENCE_SQL),
    (T.trip_incremental_event_time, T.TRIP_INCREMENTAL_EVENT_TIME_REFERENCE_SQL),
]


@pytest.mark.parametrize("job,sql", FROM_LOG, ids=[j.__name__ for j, _ in FROM_LOG])
@pytest.mark.parametrize("where", ["small", "odd"])
def test_log_report_matches_reference(spark, request, where, job, sql):
    data_dir = request.getfixturevalue(where)
    assert_matches(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("job,sql", STORED, ids=[j.__name__ for j, _ in STORED])
def test_stored_table_matches_reference(spark, odd, job, sql):
    assert_matches(job(spark, odd), odd, sql)


def test_time_travel_rejects_bad_instant_and_is_empty_before_first_commit(spark, small):
    with pytest.raises(ValueError):
        T.trip_time_travel(spark, small, "2024-02-05 11:13:56")
    assert T.trip_time_travel(spark, small, "2000-01-01 00:00:00.000").count() == 0
    assert T.trip_time_travel(spark, small, "20000101000000000").columns == T.TABLE_COLUMNS


def test_incremental_after_newest_commit_is_empty(spark, small):
    assert T.trip_incremental(spark, small, "29991231235959999").count() == 0


# ---------------------------------------------------------------- model-based check

SCHEMA = ddl_schema("k string, ts bigint, v double, p string")


def _spec(table_type, ordering="commit"):
    return TableSpec(record_key="k", partition_field="p", schema=SCHEMA, precombine=("ts", "v"),
                     table_type=table_type, ordering=ordering,
                     event_order=("ts", "_commit_time", "v") if ordering == EVENT_TIME else ())


def _random_history(seed, commits=7):
    rng = random.Random(seed)
    history = []
    for i in range(commits):
        instant = f"20240201000{i:04d}00"
        op = "insert" if i == 0 else rng.choice(["upsert", "upsert", "delete", "overwrite"])
        rows = []
        for _ in range(rng.randint(0, 6)):
            k, p = f"k{rng.randint(0, 5)}", rng.choice(["a", "b", "c"])
            rows.append((k, rng.choice([None, rng.randint(0, 9)]), float(rng.randint(0, 3)), p))
        history.append((instant, op, rows))
    return history


def _model(history, event_time=False):
    """Dictionary model of the table: identity -> (row, commit)."""
    live: dict = {}
    for instant, op, rows in history:
        batch: dict = {}
        for k, ts, v, p in rows:
            key = (p, k)
            rank = (ts is not None, ts or 0, v)
            if key not in batch or rank > batch[key][0]:
                batch[key] = (rank, (k, ts, v, p))
        if op == "overwrite":
            live = {}
        for key, (rank, row) in batch.items():
            if op == "delete":
                live.pop(key, None)
            elif event_time and key in live:
                old_row, old_commit = live[key]
                old = (old_row[1] is not None, old_row[1] or 0, old_commit, old_row[2])
                new = (row[1] is not None, row[1] or 0, instant, row[2])
                if new > old:
                    live[key] = (row, instant)
            else:
                live[key] = (row, instant)
    return {key: (row, commit) for key, (row, commit) in live.items()}


def _as_dict(df):
    return {(r.p, r.k): ((r.k, r.ts, r.v, r.p), r._commit_time) for r in df.collect()}


@pytest.mark.parametrize("seed", [1, 2])
def test_commits_match_dictionary_model(spark, seed):
    history = _random_history(seed)
    tables = {t: KeyedTable(spark, new_work_dir(spark, f"model-{t}"), _spec(t))
              for t in (COPY_ON_WRITE, MERGE_ON_READ)}
    for instant, op, rows in history:
        batch = spark.createDataFrame(rows, SCHEMA)
        for table in tables.values():
            table.commit(batch, instant, op)
    expected = _model(history)
    for table in tables.values():
        assert _as_dict(table.snapshot()) == expected
    middle = history[3][0]
    assert _as_dict(tables[COPY_ON_WRITE].as_of(middle)) == _model(history[:4])
    assert _as_dict(tables[MERGE_ON_READ].as_of(middle)) == _model(history[:4])
    newest = history[-1][0]
    for table in tables.values():
        assert _as_dict(table.as_of(newest)) == expected


@pytest.mark.parametrize("seed", [4])
def test_log_replay_equals_commit_by_commit(spark, seed):
    history = _random_history(seed)
    log = spark.createDataFrame(
        [(instant, op, *row) for instant, op, rows in history for row in rows],
        "commit_time string, op string, k string, ts bigint, v double, p string")
    expected = _model(history)
    for table_type in (COPY_ON_WRITE, MERGE_ON_READ):
        table = KeyedTable(spark, new_work_dir(spark, "replay"), _spec(table_type))
        table.apply_log(log)
        # Commits with no rows leave no trace in the log; the model ignores them too.
        assert _as_dict(table.snapshot()) == expected


def test_event_time_keeps_newer_row(spark):
    spec = _spec(MERGE_ON_READ, EVENT_TIME)
    table = KeyedTable(spark, new_work_dir(spark, "event-time"), spec)
    table.commit(spark.createDataFrame([("x", 9, 1.0, "a")], SCHEMA), "20240201000000001", "insert")
    table.commit(spark.createDataFrame([("x", 5, 2.0, "a")], SCHEMA), "20240201000000002", "upsert")
    assert [r.ts for r in table.snapshot().collect()] == [9]
    plain = KeyedTable(spark, new_work_dir(spark, "commit-order"), _spec(COPY_ON_WRITE))
    plain.commit(spark.createDataFrame([("x", 9, 1.0, "a")], SCHEMA), "20240201000000001", "insert")
    plain.commit(spark.createDataFrame([("x", 5, 2.0, "a")], SCHEMA), "20240201000000002", "upsert")
    assert [r.ts for r in plain.snapshot().collect()] == [5]


def test_commit_instants_must_increase(spark):
    table = KeyedTable(spark, new_work_dir(spark, "order"), _spec(MERGE_ON_READ))
    table.commit(spark.createDataFrame([("x", 1, 1.0, "a")], SCHEMA), "20240201000000002", "insert")
    with pytest.raises(ValueError):
        table.commit(spark.createDataFrame([("y", 1, 1.0, "a")], SCHEMA), "20240201000000001", "upsert")


def test_rejected_rows_are_quarantined(spark):
    table = KeyedTable(spark, new_work_dir(spark, "reject"), _spec(COPY_ON_WRITE))
    rows = [("x", 1, 1.0, "a"), (None, 1, 1.0, "a"), ("y", 1, 1.0, None)]
    table.commit(spark.createDataFrame(rows, SCHEMA), "20240201000000001", "insert")
    assert table.snapshot().count() == 1
    assert table.quarantine().count() == 2
    assert table.quarantine().select(F.max("commit")).first()[0] == "20240201000000001"


@pytest.mark.parametrize("ordering", ["commit", EVENT_TIME])
def test_compaction_keeps_rows_history_and_increments(spark, ordering):
    history = _random_history(7, commits=8)
    table = KeyedTable(spark, new_work_dir(spark, "compact"), _spec(MERGE_ON_READ, ordering))
    for i, (instant, op, rows) in enumerate(history):
        table.commit(spark.createDataFrame(rows, SCHEMA), instant, op)
        if i == 4:
            table.compact(f"{int(instant) + 50:017d}")
    event = ordering == EVENT_TIME
    assert _as_dict(table.snapshot()) == _model(history, event)
    assert _as_dict(table.as_of(history[3][0])) == _model(history[:4], event)
    begin = history[2][0]
    expected = {k: v for k, v in _model(history, event).items() if v[1] > begin}
    assert _as_dict(table.incremental(begin)) == expected
    assert table.completed().where(F.col("operation") == "compact").count() == 1


def test_copy_on_write_commit_rewrites_only_touched_partitions(spark):
    table = KeyedTable(spark, new_work_dir(spark, "touched"), _spec(COPY_ON_WRITE))
    rows = [("x", 1, 1.0, "a"), ("y", 1, 1.0, "b"), ("z", 1, 1.0, "c")]
    table.commit(spark.createDataFrame(rows, SCHEMA), "20240201000000100", "insert")
    table.commit(spark.createDataFrame([("x", 2, 2.0, "a")], SCHEMA), "20240201000000200", "upsert")
    second = table.completed().where(F.col("instant") == "20240201000000200").first()
    assert second.partitions == ["a"]
    written = table.stored_rows().where(F.col("commit") == "20240201000000200")
    assert {r.p for r in written.collect()} == {"a"}
    assert _as_dict(table.snapshot()) == {
        ("a", "x"): (("x", 2, 2.0, "a"), "20240201000000200"),
        ("b", "y"): (("y", 1, 1.0, "b"), "20240201000000100"),
        ("c", "z"): (("z", 1, 1.0, "c"), "20240201000000100"),
    }


def test_deleting_a_partitions_last_row_empties_it(spark):
    table = KeyedTable(spark, new_work_dir(spark, "emptied"), _spec(COPY_ON_WRITE))
    table.commit(spark.createDataFrame([("x", 1, 1.0, "a"), ("y", 1, 1.0, "b")], SCHEMA),
                 "20240201000000100", "insert")
    table.commit(spark.createDataFrame([("x", None, None, "a"), ("q", None, None, "a")], SCHEMA),
                 "20240201000000200", "delete")
    assert set(_as_dict(table.snapshot())) == {("b", "y")}
    assert set(_as_dict(table.as_of("20240201000000100"))) == {("a", "x"), ("b", "y")}


def test_event_time_copy_on_write_replay_matches_merge_on_read(spark):
    history = _random_history(9, commits=5)
    log = spark.createDataFrame(
        [(instant, op, *row) for instant, op, rows in history for row in rows],
        "commit_time string, op string, k string, ts bigint, v double, p string")
    results = []
    for table_type in (COPY_ON_WRITE, MERGE_ON_READ):
        table = KeyedTable(spark, new_work_dir(spark, "event-replay"), _spec(table_type, EVENT_TIME))
        table.apply_log(log)
        results.append(_as_dict(table.snapshot()))
        with pytest.raises(ValueError):
            table.apply_log(log)
    assert results[0] == results[1] == _model(history, event_time=True)
