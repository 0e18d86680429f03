"""Upkeep of the trips table against the change log applied batch by batch in dictionaries."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridelake.functions.times import instant_digits
from ridelake.operators.keyed_table import COMMIT_TIME, KeyedTable
from ridelake.plans import trip_upkeep as U
from ridelake.plans import trips as T
from ridelake.session import new_work_dir, remove_work_dir


@pytest.fixture(scope="module", params=["small", "odd"])
def log(request, spark):
    """A folder of tables, and the table as of each commit: identity to (commit, row)."""
    folder = request.getfixturevalue(request.param)
    batches = {}
    for row in T.trip_precombine(spark, folder).collect():
        batches.setdefault(row.commit_time, []).append(row)
    changes = spark.read.parquet(f"{folder}/trip_changes.parquet")
    live, history = {}, {}
    for commit, op in sorted(map(tuple, changes.groupBy("commit_time").agg(F.max("op")).collect())):
        live = {} if op == "overwrite" else dict(live)
        for row in batches.get(commit, []):
            key = (row.partitionpath, row.uuid)
            live.pop(key, None)
            if row.op != "delete":
                live[key] = (commit, row)
        history[commit] = live
    return folder, history, batches


def test_erased_driver_leaves_no_trace(spark, log):
    folder, history, _ = log
    current = Counter(r.driver for _, r in list(history.values())[-1].values() if r.driver is not None)
    driver = min(current, key=lambda d: (-current[d], d.encode()))
    found = {r.commit_time: tuple(r)[1:] for r in U.trip_erase_driver(spark, folder).collect()}
    assert found == {c: (len(t), n := sum(r.driver == driver for _, r in t.values()), len(t) - n)
                     for c, t in history.items()}
    assert all(r.erased == 0 for r in U.trip_erase_driver(spark, folder, "nobody").collect())


def test_erased_copy_keeps_all_else_at_every_instant(spark, odd):
    changes = spark.read.parquet(f"{odd}/trip_changes.parquet")
    table = T.replay(spark, changes, T.TRIP_MOR_SPEC)
    driver = U.busiest_driver(table)
    clean = table.erased_copy(new_work_dir(spark, "erased"), F.col("driver") == driver)
    middle = sorted(r[0] for r in table.completed().select("instant").collect())[12]
    for instant in (middle, None):
        kept = table.as_of(instant).where(~F.col("driver").eqNullSafe(F.lit(driver)))
        assert kept.exceptAll(clean.as_of(instant)).isEmpty() and clean.as_of(instant).exceptAll(kept).isEmpty()
    remove_work_dir(spark, table.path)
    for folder in (clean.data_path, clean.quarantine_path):
        assert spark.read.option("mergeSchema", "true").parquet(folder).where(F.col("driver") == driver).isEmpty()
    with pytest.raises(ValueError):
        remove_work_dir(spark, odd)


def test_pulls_and_what_they_miss(spark, log):
    folder, history, _ = log
    copy, expected = set(), {}
    for commit, table in history.items():
        pulled = {key for key, (written, _) in table.items() if written == commit}
        copy |= pulled
        expected[commit] = (len(pulled), len(copy), len(table), len(copy - table.keys()))
    assert {r.commit_time: tuple(r)[1:] for r in U.trip_incremental_sync(spark, folder).collect()} == expected


def test_copy_equals_the_table_after_stale_rows_are_dropped(spark, odd):
    source, copy = U.synced_tables(spark, spark.read.parquet(f"{odd}/trip_changes.parquet"))
    U.pull_changes(source, copy)  # nothing new to pull
    U.drop_stale(source, copy)
    assert source.snapshot().exceptAll(copy.snapshot()).isEmpty() and copy.snapshot().exceptAll(source.snapshot()).isEmpty()


def test_json_lines_load_and_bad_ones_are_set_aside(spark, tmp_path):
    good = {"commit_time": "20240201000000001", "op": "upsert", "uuid": " Ü\n\"q\" ", "ts": 2**53 + 1, "rider": None,
            "driver": "d", "fare": 0.1, "partitionpath": "a/b"}
    line = json.dumps(good)
    # Deliberately broken lines.
    bad = [line[:-3], line + line, line + "][" + line, f"[{line}]", "text", line + ' ,"x":1']
    (tmp_path / "changes.json").write_text("\n".join([line, *bad, ""]))
    table, set_aside = U.load_json_changes(spark, str(tmp_path))
    row = table.snapshot().first()
    assert (row.uuid, row.ts, row.rider, row.fare, row[COMMIT_TIME]) == (" Ü\n\"q\" ", 2**53 + 1, None, 0.1, good["commit_time"])
    assert table.snapshot().count() == 1 and sorted(r.value for r in set_aside.collect()) == sorted(bad)


def test_what_the_table_showed_when_a_change_happened(spark, log):
    import datetime

    folder, history, batches = log
    commits, expected = sorted(history), {}
    stamp = lambda ms: (datetime.datetime(1970, 1, 1) + datetime.timedelta(milliseconds=ms)).strftime("%Y%m%d%H%M%S%f")[:17]
    for commit, rows in batches.items():
        for row in rows:
            if row.op != "delete" and row.ts is not None:
                shown = [c for c in commits if c <= instant_digits(stamp(row.ts))]
                seen = history[shown[-1]].get((row.partitionpath, row.uuid)) if shown else None
                expected[commit, row.partitionpath, row.uuid] = (seen and seen[0], seen and seen[1].fare)
    found = {(r.commit_time, r.partitionpath, r.uuid): (r.seen_commit, r.seen_fare)
             for r in U.trip_seen_at_event(spark, folder).collect()}
    assert found == expected


def test_copy_that_missed_batches_is_found_and_mended(spark, odd):
    changes = spark.read.parquet(f"{odd}/trip_changes.parquet")
    original, copy = T.replay(spark, changes, T.TRIP_MOR_SPEC).snapshot(), U.damaged_copy(spark, changes)
    rows = lambda table: {(r.partitionpath, r.uuid): tuple(r) for r in table.collect()}
    own, other = rows(original), rows(copy.snapshot())
    expected = {p: (
        sum(k[0] == p for k in own), sum(k[0] == p for k in other), sum(k[0] == p and k not in other for k in own),
        sum(k[0] == p and k not in own for k in other), sum(k[0] == p and own[k] != other.get(k, own[k]) for k in own))
        for p in {k[0] for k in own | other}}
    report = U.differences(original, copy.snapshot()).checkpoint()
    assert {r.partitionpath: tuple(r)[1:] for r in report.collect()} == expected and any(sum(v[2:]) for v in expected.values())
    U.mend_copy(original, copy, report)
    assert rows(copy.snapshot()) == own


def test_driver_report_follows_every_commit(spark, log):
    folder, history, _ = log
    before, expected = {}, {}
    for commit, table in history.items():
        touched = {r.driver for k, (c, r) in table.items() if before.get(k, (None,))[0] != c}
        touched |= {r.driver for k, (c, r) in before.items() if table.get(k, (None,))[0] != c}
        for driver in touched:
            own = [r.fare for _, r in table.values() if r.driver == driver]
            fares = [f for f in own if f is not None]
            expected[commit, driver] = (len(own), pytest.approx(sum(fares)) if fares else None)
        before = table
    found = {(r.commit_time, r.driver): (r.trips, r.fare_total) for r in U.trip_driver_report_refresh(spark, folder).collect()}
    assert found == expected


@pytest.mark.parametrize("kind", ["overwrite", "delete", "upsert", "insert", None])
def test_undone_commit_leaves_every_other(spark, odd, kind):
    changes = spark.read.parquet(f"{odd}/trip_changes.parquet")
    commits = sorted(map(tuple, changes.select("commit_time", "op").distinct().collect()))
    undo = next((c for c, op in commits if op == kind), "20240101000000000")
    without = T.replay(spark, changes.where(F.col("commit_time") != undo), T.TRIP_MOR_SPEC)
    table = U.undone_table(spark, odd, undo)
    before = max((c for c, _ in commits if c < undo), default=None)
    for instant in {before, undo, None} - {"20240101000000000"}:
        found, wanted = table.as_of(instant), without.as_of(instant)
        assert found.exceptAll(wanted).isEmpty() and wanted.exceptAll(found).isEmpty()
    assert not table.undo(undo)


def test_undoing_takes_out_later_compactions(spark, odd):
    changes = spark.read.parquet(f"{odd}/trip_changes.parquet")
    first, second = sorted(r[0] for r in changes.select("commit_time").distinct().collect())[:2]
    table = T.replay(spark, changes, T.TRIP_MOR_SPEC, upto=second)
    wanted = T.replay(spark, changes, T.TRIP_MOR_SPEC, upto=first).snapshot()
    table.compact("20990101000000000")
    assert table.undo(second) and table.snapshot().exceptAll(wanted).isEmpty() and wanted.exceptAll(table.snapshot()).isEmpty()
    with pytest.raises(ValueError):
        T.replay(spark, changes.limit(0), T.TRIP_SPEC).undo(first)
