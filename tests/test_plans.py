"""Physical plans: no Python evaluation, commit bounds prune folders, scans read few columns."""

import contextlib
import io

import pytest

from ridelake.operators.keyed_table import KeyedTable
from ridelake.plans import orders as O
from ridelake.plans import rides as R
from ridelake.plans import trips as T
from ridelake.session import new_work_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [R.report_product, R.ride_report_suite, T.trip_live_counts_as_of,
                                 T.trip_commit_changes, O.order_stream_user_totals, O.order_message_etl,
                                 O.order_payload_parse])
def test_no_python_evaluation(spark, small, job):
    plan = _plan(job(spark, small))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_time_travel_prunes_commit_folders(spark, small):
    changes = T._changes(spark, small)
    table = T.replay(spark, changes, T.TRIP_MOR_SPEC)
    instant = T._commits(changes)[3][0]
    text = _plan(table.as_of(instant))
    assert "PartitionFilters" in text and "commit#" in text and instant in text


def test_stored_table_scan_reads_only_used_columns(spark, small):
    table = KeyedTable(spark, new_work_dir(spark, "rides"), R.RIDE_TABLE_SPEC)
    table.commit(R.ride_etl(R._orders(spark, small)), R.DEFAULT_RIDE_COMMIT, "overwrite", quarantine=False)
    plan = _plan(table.snapshot().select("product_id"))
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read and all("city_id" not in line for line in read)


def test_incremental_reads_only_later_commits(spark, small):
    changes = T._changes(spark, small)
    table = T.replay(spark, changes, T.TRIP_MOR_SPEC)
    begin = T._commits(changes)[-3][0]
    text = _plan(table.incremental(begin))
    assert begin in text and "PartitionFilters" in text


@pytest.mark.parametrize("job,used,unused", [
    (R.report_product, "product_id", "city_id"), (T.trip_driver_totals, "driver", "begin_lat"),
    (O.order_stream_daily_status, "order_status", "user_id")])
def test_report_shuffles_only_what_it_uses(spark, small, job, used, unused):
    packed = [part.split("_ranked")[0] for part in _plan(job(spark, small)).split("_v0, ")[1:]]
    assert packed and used in packed[0]
    assert all(unused not in part for part in packed)


def test_copy_on_write_increment_skips_older_slices(spark, small):
    changes = T._changes(spark, small)
    table = T.replay(spark, changes, T.TRIP_SPEC)
    commits = [instant for instant, _ in T._commits(changes)]
    begin = commits[-3]
    scan = next(line for line in _plan(table.incremental(begin)).splitlines() if line.startswith("PartitionFilters"))
    assert not [instant for instant in commits if instant < begin and instant in scan]
    expected = table.snapshot().where(f"_commit_time > '{begin}'")
    assert sorted(map(str, table.incremental(begin).collect())) == sorted(map(str, expected.collect()))
