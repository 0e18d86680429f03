"""Trip-table jobs: apply the trip change log to a keyed table and read it back.

The change log holds batches of requested record versions; rows sharing ``commit_time``
form one batch and batches apply in ``commit_time`` order. The table's record key is
``uuid``, its ordering field ``ts`` (then ``fare``) and its partition ``partitionpath``;
a record's identity is ``(partitionpath, uuid)``. Rows without a key or partition value
are rejected.

Jobs that exercise storage (insert, upsert, overwrite, delete, snapshots, time travel,
incremental reads) write a keyed table under the session's checkpoint folder and read it
back. Reports over "the current table" resolve it straight from the log with the same
operators the merge-on-read reader uses: one aggregation per identity. Reports that need
the table as of every commit derive each version's live span once and sweep over the
small commit list, instead of materialising the table once per commit.

Every public function takes ``(spark, data_dir)`` (``trip_changes.parquet``) plus optional
parameters and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridelake.functions.times import instant_digits
from ridelake.operators import versions as V
from ridelake.operators.keyed_table import (
    COMMIT_TIME,
    EVENT_TIME,
    MERGE_ON_READ,
    KeyedTable,
    TableSpec,
)
from ridelake.session import new_work_dir, unique_name
from ridelake.sources.schema import ddl_schema
from ridelake.sources.tables import load_table
from ridelake.streaming.orders import next_instant

TRIP_SCHEMA = ddl_schema(
    "uuid string, ts bigint, rider string, driver string, begin_lat double, begin_lon double, "
    "end_lat double, end_lon double, fare double, partitionpath string")

# The trips table as the batch jobs keep it: merged at write time, latest commit wins.
TRIP_SPEC = TableSpec(record_key="uuid", partition_field="partitionpath", schema=TRIP_SCHEMA,
                      precombine=("ts", "fare"))

# The same table kept as appended change files, resolved when read.
TRIP_MOR_SPEC = TableSpec(record_key="uuid", partition_field="partitionpath", schema=TRIP_SCHEMA,
                          precombine=("ts", "fare"), table_type=MERGE_ON_READ)

# Event-time ordering: the greatest ts (then the later commit, then the greater fare) wins.
TRIP_EVENT_TIME_SPEC = TableSpec(record_key="uuid", partition_field="partitionpath",
                                 schema=TRIP_SCHEMA, precombine=("ts", "fare"),
                                 table_type=MERGE_ON_READ, ordering=EVENT_TIME,
                                 event_order=("ts", COMMIT_TIME, "fare"))

IDENTITY = ["partitionpath", "uuid"]
COMMIT = "commit_time"
OP = "op"
TABLE_COLUMNS = [COMMIT_TIME, *TRIP_SCHEMA.fieldNames()]


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "trip_changes")


def _valid(changes: DataFrame) -> DataFrame:
    return changes.where(F.col("uuid").isNotNull() & F.col("partitionpath").isNotNull())


def _commits(changes: DataFrame) -> list[tuple[str, str]]:
    """The log's ``(commit_time, op)`` pairs in order: table metadata, one row per batch."""
    return [(r[COMMIT], r[OP]) for r in
            V.commit_list(changes, COMMIT, OP).orderBy(COMMIT).collect()]


def _out(df: DataFrame) -> DataFrame:
    return df.select(*TABLE_COLUMNS)


# ---------------------------------------------------------------- resolution from the log

def precombined(changes: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Every batch reduced to one row per identity: greatest ts, then fare, NULL lowest.
    ``keep`` names the columns wanted besides commit and identity (default: all)."""
    return V.precombine(_valid(changes), COMMIT, IDENTITY, ["ts", "fare"], keep)


def trips_as_of(changes: DataFrame, as_of: str | None = None,
                columns: Sequence[str] = TABLE_COLUMNS) -> DataFrame:
    """``columns`` of the trip table as of ``as_of`` (inclusive; None for all batches), under
    commit order.

    One aggregation per identity: the greatest (commit, ts, fare) row is the version of the
    latest commit naming it, already precombined within that commit.
    """
    log = _valid(changes)
    commits = V.commit_list(changes, COMMIT, OP)
    if as_of is not None:
        log = log.where(F.col(COMMIT) <= F.lit(as_of))
    latest = V.latest_per_key(log, IDENTITY, [COMMIT, "ts", "fare"], [COMMIT, OP, *columns])
    live = latest.where((F.col(OP) != F.lit(V.DELETE))
                        & (F.col(COMMIT) >= V.overwrite_floor(commits, COMMIT, OP, as_of)))
    return live.withColumnRenamed(COMMIT, COMMIT_TIME).select(*columns)


def current_trips(changes: DataFrame, *columns: str) -> DataFrame:
    """The current trip table, every batch applied, with ``columns`` (default: all)."""
    return trips_as_of(changes, None, columns or TABLE_COLUMNS)


def _spans(versions: DataFrame, commits: DataFrame) -> DataFrame:
    return V.version_intervals(versions, commits, IDENTITY, COMMIT, OP)


def commit_transitions(versions: DataFrame, commits: DataFrame) -> DataFrame:
    """Per commit: identities inserted, updated, deleted and live after it.

    ``versions`` holds one row per (commit, identity) with ``commit_time`` and ``op``;
    ``commits`` lists every commit with its ``op``. Built from each version's live span: a
    span starting at commit c is an update when the identity's previous span ends exactly
    at c, else an insert; a span ending at c is a delete unless the identity's next
    version, written by c, continues it.
    """
    by_identity = Window.partitionBy(*IDENTITY).orderBy(F.col(COMMIT))
    spans = (_spans(versions, commits)
             .withColumn("_prev_op", F.lag(OP).over(by_identity))
             .withColumn("_prev_end", F.lag("_end").over(by_identity))
             .withColumn("_next_commit", F.lead(COMMIT).over(by_identity))
             .withColumn("_next_op", F.lead(OP).over(by_identity)))
    live = spans.where(F.col(OP) != F.lit(V.DELETE))
    continued = F.coalesce((F.col("_prev_op") != F.lit(V.DELETE)) & (F.col("_prev_end") == F.col(COMMIT)),
                           F.lit(False))
    replaced = F.coalesce((F.col("_next_commit") == F.col("_end")) & (F.col("_next_op") != F.lit(V.DELETE)),
                          F.lit(False))
    # One pass over the spans: each emits its start event and, if it ends, its end event.
    events = live.select(F.explode(F.array(
        F.struct(F.col(COMMIT).alias("_c"), F.when(continued, 0).otherwise(1).alias("_ins"),
                 F.when(continued, 1).otherwise(0).alias("_upd"), F.lit(0).alias("_del")),
        F.struct(F.col("_end").alias("_c"), F.lit(0).alias("_ins"), F.lit(0).alias("_upd"),
                 F.when(replaced, 0).otherwise(1).alias("_del")))).alias("_e")).select("_e.*")
    counts = events.where(F.col("_c").isNotNull()).groupBy("_c").agg(
        F.sum("_ins").alias("inserted"), F.sum("_upd").alias("updated"), F.sum("_del").alias("deleted"))
    per_commit = (commits.withColumnRenamed(COMMIT, "_c").join(counts, "_c", "left")
                  .fillna(0, ["inserted", "updated", "deleted"]))
    # A running sum over the commit list (one row per commit, table metadata).
    running = Window.orderBy("_c").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = F.sum(F.col("inserted") - F.col("deleted")).over(running)
    return per_commit.select(
        F.col("_c").alias(COMMIT), OP,
        F.col("inserted").cast("bigint").alias("inserted"),
        F.col("updated").cast("bigint").alias("updated"),
        F.col("deleted").cast("bigint").alias("deleted"),
        after.cast("bigint").alias("live_after"))


# ---------------------------------------------------------------- storage jobs

def _table(spark: SparkSession, spec: TableSpec = TRIP_SPEC, name: str = "trips") -> KeyedTable:
    return KeyedTable(spark, new_work_dir(spark, name), spec)


def replay(spark: SparkSession, changes: DataFrame, spec: TableSpec = TRIP_SPEC,
           upto: str | None = None, before: str | None = None) -> KeyedTable:
    """A new keyed table holding the batches up to ``upto`` (inclusive) or ``before``
    (exclusive) of the change log, each batch its own commit."""
    log = changes
    if upto is not None:
        log = log.where(F.col(COMMIT) <= F.lit(upto))
    if before is not None:
        log = log.where(F.col(COMMIT) < F.lit(before))
    table = _table(spark, spec)
    table.apply_log(log, COMMIT, OP)
    return table


def trip_precombine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change batch reduced to one version per trip identity."""
    return precombined(_changes(spark, data_dir)).select(COMMIT, OP, *TRIP_SCHEMA.fieldNames())


def trip_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the trips table from the first batch of the log; return it as stored."""
    changes = _changes(spark, data_dir)
    first, _ = _commits(changes)[0]
    table = _table(spark)
    table.commit(changes.where(F.col(COMMIT) == F.lit(first)), first, "insert")
    return _out(table.snapshot())


def _batch(changes: DataFrame, instant: str) -> DataFrame:
    return changes.where(F.col(COMMIT) == F.lit(instant))


def trip_upsert(spark: SparkSession, data_dir: str, upto: str | None = None) -> DataFrame:
    """Upsert batch ``upto`` (default the second) into the stored table as of the commit before.

    The commit rewrites only the partition values its batch names.
    """
    changes = _changes(spark, data_dir)
    commits = _commits(changes)
    upto = upto or commits[1][0]
    table = replay(spark, changes, before=upto)
    table.commit(_batch(changes, upto), upto, "upsert")
    return _out(table.snapshot())


def trip_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored table with the overwrite batch; every other partition is emptied."""
    changes = _changes(spark, data_dir)
    instant = next(c for c, op in _commits(changes) if op == V.OVERWRITE)
    table = replay(spark, changes, TRIP_MOR_SPEC, before=instant)
    table.commit(_batch(changes, instant), instant, V.OVERWRITE)
    return _out(table.snapshot())


def trip_delete(spark: SparkSession, data_dir: str, delete_commit: str | None = None) -> DataFrame:
    """Apply delete batch ``delete_commit`` (default the first) and report row counts.

    ``rows_before`` and ``rows_after`` read the stored table as of the commit before and
    after the delete; ``missing`` counts requested identities that were not live.
    """
    changes = _changes(spark, data_dir)
    commits = _commits(changes)
    instant = delete_commit or next(c for c, op in commits if op == V.DELETE)
    previous = max((c for c, _ in commits if c < instant), default=None)
    table = replay(spark, changes, TRIP_MOR_SPEC, before=instant)
    table.commit(_batch(changes, instant), instant, V.DELETE)
    before = table.as_of(previous) if previous else table.snapshot().limit(0)
    requested = _valid(_batch(changes, instant)).select(*IDENTITY).distinct()
    missing = requested.join(before.select(*IDENTITY), IDENTITY, "left_anti")
    count = F.count(F.lit(1))
    return requested.agg(count.alias("requested")).select(
        F.lit(instant).alias(COMMIT),
        before.agg(count).scalar().alias("rows_before"),
        table.snapshot().agg(count).scalar().alias("rows_after"),
        F.col("requested").cast("bigint").alias("requested"),
        missing.agg(count).scalar().alias("missing"))


def trip_change_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the whole log to a merge-on-read trips table and report each commit.

    ``received`` and ``rejected`` count the batch's input rows; ``written`` counts the
    identities the commit stored; ``live_after`` the table's rows as of the commit.
    """
    changes = _changes(spark, data_dir)
    table = replay(spark, changes, TRIP_MOR_SPEC)
    rejected = F.col("uuid").isNull() | F.col("partitionpath").isNull()
    received = changes.groupBy(COMMIT).agg(
        F.max(OP).alias(OP), F.count(F.lit(1)).alias("received"),
        F.count(F.when(rejected, F.lit(1))).alias("rejected"))
    stored = (table.versions().groupBy(F.col("commit").alias(COMMIT))
              .agg(F.count(F.lit(1)).alias("written")))
    versions = table.versions().select(
        F.col("commit").alias(COMMIT), F.col("_op").alias(OP), *TRIP_SCHEMA.fieldNames())
    commits = table.completed().select(F.col("instant").alias(COMMIT), F.col("operation").alias(OP))
    live = commit_transitions(versions, commits)
    return (received.join(stored, COMMIT, "left").join(live.select(COMMIT, "live_after"), COMMIT, "left")
            .select(COMMIT, OP, "received", "rejected",
                    F.coalesce("written", F.lit(0)).cast("bigint").alias("written"),
                    F.coalesce("live_after", F.lit(0)).cast("bigint").alias("live_after")))


def trip_commit_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per commit: identities inserted, updated, deleted and left unchanged."""
    changes = _changes(spark, data_dir)
    t = commit_transitions(precombined(changes, [OP]), V.commit_list(changes, COMMIT, OP))
    before = F.coalesce(F.lag("live_after").over(Window.orderBy(COMMIT)), F.lit(0))
    return t.select(COMMIT, OP, "inserted", "updated", "deleted",
                    (before - F.col("updated") - F.col("deleted")).cast("bigint").alias("unchanged"))


def trip_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current trips table read back from storage (merge-on-read, commit order)."""
    return _out(replay(spark, _changes(spark, data_dir), TRIP_MOR_SPEC).snapshot())


def trip_copy_on_write_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current trips table kept merged at write time: reads are plain slice scans."""
    return _out(replay(spark, _changes(spark, data_dir), TRIP_SPEC).snapshot())


def trip_merge_on_read_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current trips table kept as appended change files, resolved when read."""
    return _out(replay(spark, _changes(spark, data_dir), TRIP_MOR_SPEC).snapshot())


def trip_event_time_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current trips table when the greatest event time decides between versions."""
    return _out(replay(spark, _changes(spark, data_dir), TRIP_EVENT_TIME_SPEC).snapshot())


def trip_compacted_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merge-on-read trips table compacted half-way through the log, read at the end.

    The first half of the batches is applied, the table is compacted (its resolved rows
    become a new base commit), then the rest is applied; reads resolve only the base and
    the later change files, and give the same rows as the uncompacted table.
    """
    changes = _changes(spark, data_dir)
    commits = _commits(changes)
    middle = commits[len(commits) // 2][0]
    table = replay(spark, changes, TRIP_MOR_SPEC, upto=middle)
    table.compact(f"{int(middle) + 1:017d}")
    table.apply_log(changes.where(F.col(COMMIT) > F.lit(middle)), COMMIT, OP)
    return _out(table.snapshot())


def trip_incremental_event_time(spark: SparkSession, data_dir: str, begin: str | None = None) -> DataFrame:
    """Rows of the event-time trips table whose chosen version was written after ``begin``
    (default: the oldest of the table's listed live commits, as for the commit-order
    table). A newer commit can lose to an older row, so the whole table is resolved before
    filtering on ``_commit_time``."""
    table = replay(spark, _changes(spark, data_dir), TRIP_EVENT_TIME_SPEC)
    if begin is None:
        listed = [r[0] for r in table.commits(50).collect()]
        if not listed:
            return _out(table.snapshot()).limit(0)
        begin = listed[-1]
    return _out(table.incremental(begin))


def _middle_commit_text(changes: DataFrame) -> str:
    commits = _commits(changes)
    c = commits[len(commits) // 2][0]
    return f"{c[0:4]}-{c[4:6]}-{c[6:8]} {c[8:10]}:{c[10:12]}:{c[12:14]}.{c[14:17]}"


def trip_time_travel(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """The stored trips table as of ``as_of`` (17 digits or ``yyyy-MM-dd HH:mm:ss.SSS``).

    The default is the middle commit of the log, written in the second form. The instant
    is validated before anything is read.
    """
    changes = _changes(spark, data_dir)
    as_of = as_of or _middle_commit_text(changes)
    instant_digits(as_of)
    return _out(replay(spark, changes, TRIP_MOR_SPEC).as_of(as_of))


def trip_commits(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """Distinct commit instants that still own live rows, newest first, at most ``limit``."""
    return replay(spark, _changes(spark, data_dir), TRIP_MOR_SPEC).commits(limit)


def _incremental(spark: SparkSession, data_dir: str, begin: str | None) -> DataFrame:
    table = replay(spark, _changes(spark, data_dir), TRIP_MOR_SPEC)
    if begin is None:
        listed = [r[0] for r in table.commits(50).collect()]
        if not listed:
            return _out(table.snapshot()).limit(0)
        begin = listed[-1]
    return _out(table.incremental(begin))


def trip_incremental(spark: SparkSession, data_dir: str, begin: str | None = None) -> DataFrame:
    """Current rows changed after ``begin`` (default: the oldest of the listed live commits).

    On the merge-on-read table only commits after ``begin`` are read.
    """
    return _incremental(spark, data_dir, begin)


def trip_incremental_fares(spark: SparkSession, data_dir: str, begin: str | None = None) -> DataFrame:
    """Incremental rows with fare above 20, five columns, selected with SQL."""
    view = unique_name("trips_incremental")
    _incremental(spark, data_dir, begin).createOrReplaceTempView(view)
    result = spark.sql(f"SELECT _commit_time, fare, begin_lon, begin_lat, ts FROM {view} WHERE fare > 20.0")
    spark.catalog.dropTempView(view)
    return result


FARE_COLUMNS = ("driver", "rider", "fare", "begin_lat", "begin_lon", "partitionpath", COMMIT_TIME)


def fare_range(trips: DataFrame, low: float = 20.0, high: float = 50.0) -> DataFrame:
    return trips.where(F.col("fare").between(F.lit(low), F.lit(high))).select(*FARE_COLUMNS)


def trip_fare_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current trips with 20 <= fare <= 50."""
    return fare_range(current_trips(_changes(spark, data_dir), *FARE_COLUMNS))


def _ranked(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *df.columns)


def trip_top_fares(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` highest fares in the 20-50 range; ties by newer commit, then identity."""
    ranged = current_trips(_changes(spark, data_dir), *FARE_COLUMNS, "uuid").where(
        F.col("fare").between(F.lit(20.0), F.lit(50.0)))
    order = [F.col("fare").desc(), F.col(COMMIT_TIME).desc(), F.col("partitionpath").asc(),
             F.col("uuid").asc()]
    top = ranged.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      *FARE_COLUMNS)


def trip_recent_rows(spark: SparkSession, data_dir: str, as_of: str | None = None, n: int = 5) -> DataFrame:
    """The ``n`` most recently committed rows of the stored table as of ``as_of``."""
    changes = _changes(spark, data_dir)
    as_of = as_of or _middle_commit_text(changes)
    rows = replay(spark, changes, TRIP_MOR_SPEC).as_of(as_of)
    order = [F.col(COMMIT_TIME).desc(), F.col("partitionpath").asc(), F.col("uuid").asc()]
    return _ranked(_out(rows), order, n)


def pick_keys(trips: DataFrame, n: int) -> DataFrame:
    """The first ``n`` ``(uuid, partitionpath)`` pairs by code point."""
    return trips.select("uuid", "partitionpath").orderBy("uuid", "partitionpath").limit(n)


def trip_pick_keys(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The first ``n`` live ``(uuid, partitionpath)`` pairs by code point, to feed a delete."""
    return pick_keys(current_trips(_changes(spark, data_dir), "uuid", "partitionpath"), n)


def trip_delete_picked(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Delete the first ``n`` live trips from the stored table; count its rows before and after.

    The delete is one further commit whose request names only key and partition. ``left_over``
    counts picked trips that the table still holds when read back.
    """
    table = replay(spark, _changes(spark, data_dir), TRIP_MOR_SPEC)
    before = table.snapshot()
    picked = pick_keys(before, n)
    request = picked.select(*[F.col(f.name) if f.name in IDENTITY else F.lit(None).cast(f.dataType).alias(f.name)
                              for f in TRIP_SCHEMA.fields])
    table.commit(request, next_instant(table.latest_instant()), V.DELETE)
    after = table.snapshot()
    count = F.count(F.lit(1))
    return picked.agg(count.alias("picked")).select(
        before.agg(count).scalar().alias("rows_before"), "picked",
        after.agg(count).scalar().alias("rows_after"),
        after.join(picked, IDENTITY, "left_semi").agg(count).scalar().alias("left_over"))


def trip_driver_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, fare earned, distinct riders and partitions per driver of the current table."""
    return current_trips(_changes(spark, data_dir), "driver", "fare", "rider", "partitionpath").groupBy("driver").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("fare").alias("fare_total"),
        F.countDistinct("rider").alias("riders"), F.countDistinct("partitionpath").alias("partitions"))


def trip_partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live trips, fare totals, newest commit and distinct drivers per partition path."""
    return current_trips(_changes(spark, data_dir), "partitionpath", "fare", "driver", COMMIT_TIME).groupBy(
        "partitionpath").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("fare").alias("fare_total"),
        F.avg("fare").alias("fare_avg"), F.max(COMMIT_TIME).alias("last_commit"),
        F.countDistinct("driver").alias("drivers"))


def trip_key_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per identity: versions written, deletes, first and last commit, and whether live now.

    Both sides are aggregated by identity, so the join reuses their partitioning.
    """
    changes = _changes(spark, data_dir)
    pre = precombined(changes, [OP])
    is_delete = F.col(OP) == F.lit(V.DELETE)
    history = pre.groupBy(*IDENTITY).agg(
        F.count(F.when(~is_delete, F.lit(1))).alias("versions"),
        F.count(F.when(is_delete, F.lit(1))).alias("deletes"),
        F.min(COMMIT).alias("first_commit"), F.max(COMMIT).alias("last_commit"))
    live = current_trips(changes, *IDENTITY).select(*IDENTITY, F.lit(True).alias("_live"))
    return history.join(live, IDENTITY, "left").select(
        *IDENTITY, "versions", "deletes", "first_commit", "last_commit",
        F.coalesce("_live", F.lit(False)).alias("live"))


def trip_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every trip with the commits between which it was the live row.

    ``valid_to`` is the commit that ended a version and ``ended_by`` says how: a new version
    replaced it, a delete removed it, or an overwrite left it out. Both are NULL while it is live.
    """
    changes = _changes(spark, data_dir)
    by_identity = Window.partitionBy(*IDENTITY).orderBy(COMMIT)
    spans = (_spans(precombined(changes), V.commit_list(changes, COMMIT, OP))
             .withColumn("_next", F.lead(COMMIT).over(by_identity))
             .withColumn("_next_op", F.lead(OP).over(by_identity)))
    ended_by = (F.when(F.col("_end").isNull(), F.lit(None))
                .when(~F.col("_next").eqNullSafe(F.col("_end")), F.lit("overwritten"))
                .when(F.col("_next_op") == F.lit(V.DELETE), F.lit("deleted"))
                .otherwise(F.lit("replaced")))
    values = [c for c in TRIP_SCHEMA.fieldNames() if c not in IDENTITY]
    return spans.where(F.col(OP) != F.lit(V.DELETE)).select(
        *IDENTITY, F.col(COMMIT).alias("valid_from"), F.col("_end").alias("valid_to"), ended_by.alias("ended_by"), *values)


def trip_live_counts_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, partition values and fare total of the table as of every commit.

    Each live span adds its row and fare at its first commit and removes them at its end;
    per partition value the running row count tells when it becomes non-empty or empty.
    Sums run over the small per-commit (and per commit and partition) delta tables. Fares
    are summed as decimals so that adding and removing them is exact.
    """
    changes = _changes(spark, data_dir)
    fare = F.col("fare").cast("decimal(38,10)")
    live = _spans(precombined(changes, [OP, "fare"]), V.commit_list(changes, COMMIT, OP)).where(
        F.col(OP) != F.lit(V.DELETE))
    # One pass over the spans: each adds its row and fare at its first commit and, if it
    # ends, removes them at its end.
    events = live.select("partitionpath", F.explode(F.array(
        F.struct(F.col(COMMIT).alias("_c"), F.lit(1).alias("_n"), fare.alias("_f"),
                 F.when(fare.isNotNull(), 1).otherwise(0).alias("_fn")),
        F.struct(F.col("_end").alias("_c"), F.lit(-1).alias("_n"), (-fare).alias("_f"),
                 F.when(fare.isNotNull(), -1).otherwise(0).alias("_fn")))).alias("_e"))
    deltas = (events.select("partitionpath", "_e.*").where(F.col("_c").isNotNull())
              .groupBy("_c", "partitionpath").agg(F.sum("_n").alias("_n"), F.sum("_f").alias("_f"),
                                                  F.sum("_fn").alias("_fn")))
    by_partition = Window.partitionBy("partitionpath").orderBy("_c")
    running_rows = F.sum("_n").over(by_partition.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    occupancy = (deltas.withColumn("_rows", running_rows)
                 .withColumn("_was", F.coalesce(F.lag("_rows").over(by_partition), F.lit(0)))
                 .withColumn("_dp", (F.col("_rows") > 0).cast("int") - (F.col("_was") > 0).cast("int")))
    per_commit = occupancy.groupBy("_c").agg(
        F.sum("_n").alias("_n"), F.sum("_f").alias("_f"), F.sum("_fn").alias("_fn"), F.sum("_dp").alias("_dp"))
    commits = V.commit_list(changes, COMMIT, OP).select(F.col(COMMIT).alias("_c"))
    running = Window.orderBy("_c").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = commits.join(per_commit, "_c", "left").select(
        "_c",
        F.sum(F.coalesce("_n", F.lit(0))).over(running).alias("live"),
        F.sum(F.coalesce("_dp", F.lit(0))).over(running).alias("partitions"),
        F.sum(F.coalesce("_f", F.lit(0))).over(running).alias("_fare"),
        F.sum(F.coalesce("_fn", F.lit(0))).over(running).alias("_fare_n"))
    return totals.select(
        F.col("_c").alias(COMMIT), F.col("live").cast("bigint").alias("live"),
        F.col("partitions").cast("bigint").alias("partitions"),
        F.when(F.col("_fare_n") > 0, F.col("_fare").cast("double")).alias("fare_total"))


def trip_snapshot_diff(spark: SparkSession, data_dir: str, from_instant: str | None = None,
                       to_instant: str | None = None) -> DataFrame:
    """Identities whose row differs between the table as of two instants.

    Defaults: the middle commit and the newest commit.
    """
    changes = _changes(spark, data_dir)
    commits = _commits(changes)
    a = instant_digits(from_instant or commits[len(commits) // 2][0])
    b = instant_digits(to_instant or commits[-1][0])
    left = trips_as_of(changes, a, [*IDENTITY, COMMIT_TIME]).select(*IDENTITY, F.col(COMMIT_TIME).alias("commit_from"))
    right = trips_as_of(changes, b, [*IDENTITY, COMMIT_TIME]).select(*IDENTITY, F.col(COMMIT_TIME).alias("commit_to"))
    both = left.join(right, IDENTITY, "full_outer")
    change = (F.when(F.col("commit_from").isNull(), F.lit("added"))
              .when(F.col("commit_to").isNull(), F.lit("removed"))
              .otherwise(F.lit("changed")))
    return (both.where(~F.col("commit_from").eqNullSafe(F.col("commit_to")))
                .select(*IDENTITY, change.alias("change"), "commit_from", "commit_to"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each statement states a query's result over the table ``trip_changes`` in DuckDB's
# dialect, by brute force where that is clearer (the per-commit reports time-travel to
# every commit); the tests compare the Spark jobs with them.

_PRECOMBINED_SQL = """
valid AS (SELECT * FROM trip_changes WHERE uuid IS NOT NULL AND partitionpath IS NOT NULL),
pre AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY commit_time, partitionpath, uuid
    ORDER BY ts DESC NULLS LAST, fare DESC NULLS LAST, op DESC NULLS LAST, rider DESC NULLS LAST,
             driver DESC NULLS LAST, begin_lat DESC NULLS LAST, begin_lon DESC NULLS LAST,
             end_lat DESC NULLS LAST, end_lon DESC NULLS LAST) AS rn
  FROM valid) WHERE rn = 1),
commits AS (SELECT commit_time AS t, max(op) AS op FROM trip_changes GROUP BY commit_time),
middle AS (SELECT t FROM commits ORDER BY t LIMIT 1 OFFSET (SELECT count(*) // 2 FROM commits)),
newest AS (SELECT max(t) AS t FROM commits)"""

_TABLE_COLUMNS_SQL = ("_commit_time, uuid, ts, rider, driver, begin_lat, begin_lon, end_lat, end_lon, "
                      "fare, partitionpath")


def _state_sql(name: str, instant_sql: str) -> str:
    """CTE ``name``: the trip table as of the instant given by scalar SQL ``instant_sql``."""
    return f"""
{name}_fl AS (SELECT coalesce(max(commit_time), '') AS f FROM trip_changes
              WHERE op = 'overwrite' AND commit_time <= ({instant_sql})),
{name}_lat AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY partitionpath, uuid ORDER BY commit_time DESC) AS rn
  FROM pre WHERE commit_time <= ({instant_sql})) WHERE rn = 1),
{name} AS (SELECT commit_time AS _commit_time, uuid, ts, rider, driver, begin_lat, begin_lon,
                  end_lat, end_lon, fare, partitionpath
           FROM {name}_lat, {name}_fl WHERE op <> 'delete' AND commit_time >= {name}_fl.f)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join([_PRECOMBINED_SQL, *ctes])


_CURRENT = _state_sql("cur", "'99999999999999999'")

# States as of every commit: the table after each batch, by time travel.
_ALL_STATES_SQL = """
asof_rows AS (SELECT c.t, p.* FROM commits c JOIN pre p ON p.commit_time <= c.t),
asof_lat AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY t, partitionpath, uuid ORDER BY commit_time DESC) AS rn
  FROM asof_rows) WHERE rn = 1),
asof_fl AS (SELECT c.t, coalesce(max(o.t), '') AS f FROM commits c
            LEFT JOIN commits o ON o.op = 'overwrite' AND o.t <= c.t GROUP BY c.t),
states AS (SELECT l.t, l.partitionpath, l.uuid, l.commit_time AS ct, l.fare
           FROM asof_lat l JOIN asof_fl USING (t) WHERE l.op <> 'delete' AND l.commit_time >= asof_fl.f)"""

TRIP_PRECOMBINE_REFERENCE_SQL = _with() + """
SELECT commit_time, op, uuid, ts, rider, driver, begin_lat, begin_lon, end_lat, end_lon, fare, partitionpath
FROM pre"""

TRIP_SNAPSHOT_REFERENCE_SQL = _with(_CURRENT) + f" SELECT {_TABLE_COLUMNS_SQL} FROM cur"

TRIP_INSERT_REFERENCE_SQL = _with(_state_sql("s", "SELECT min(t) FROM commits")) + \
    f" SELECT {_TABLE_COLUMNS_SQL} FROM s"

TRIP_UPSERT_REFERENCE_SQL = _with(_state_sql("s", "SELECT t FROM commits ORDER BY t LIMIT 1 OFFSET 1")) + \
    f" SELECT {_TABLE_COLUMNS_SQL} FROM s"

TRIP_OVERWRITE_REFERENCE_SQL = _with(_state_sql("s", "SELECT min(t) FROM commits WHERE op = 'overwrite'")) + \
    f" SELECT {_TABLE_COLUMNS_SQL} FROM s"

TRIP_TIME_TRAVEL_REFERENCE_SQL = _with(_state_sql("s", "SELECT t FROM middle")) + \
    f" SELECT {_TABLE_COLUMNS_SQL} FROM s"

TRIP_RECENT_ROWS_REFERENCE_SQL = _with(_state_sql("s", "SELECT t FROM middle")) + f"""
SELECT * FROM (SELECT row_number() OVER (ORDER BY _commit_time DESC, partitionpath, uuid)::INTEGER AS rank,
                      {_TABLE_COLUMNS_SQL} FROM s) WHERE rank <= 5"""

TRIP_DELETE_REFERENCE_SQL = _with(
    _state_sql("bef", "SELECT coalesce(max(t), '') FROM commits WHERE t < "
                      "(SELECT min(t) FROM commits WHERE op = 'delete')"),
    _state_sql("aft", "SELECT min(t) FROM commits WHERE op = 'delete'")) + """,
del AS (SELECT DISTINCT partitionpath, uuid FROM valid
        WHERE commit_time = (SELECT min(t) FROM commits WHERE op = 'delete'))
SELECT (SELECT min(t) FROM commits WHERE op = 'delete') AS commit_time,
       (SELECT count(*) FROM bef) AS rows_before, (SELECT count(*) FROM aft) AS rows_after,
       (SELECT count(*) FROM del) AS requested,
       (SELECT count(*) FROM del ANTI JOIN bef USING (partitionpath, uuid)) AS missing"""

TRIP_COMMITS_REFERENCE_SQL = _with(_CURRENT) + """
SELECT DISTINCT _commit_time AS commit_time FROM cur ORDER BY commit_time DESC LIMIT 50"""

_BEGIN = "(SELECT min(commit_time) FROM (SELECT DISTINCT _commit_time AS commit_time FROM cur " \
         "ORDER BY commit_time DESC LIMIT 50))"

TRIP_INCREMENTAL_REFERENCE_SQL = _with(_CURRENT) + f"""
SELECT {_TABLE_COLUMNS_SQL} FROM cur WHERE _commit_time > {_BEGIN}"""

TRIP_INCREMENTAL_FARES_REFERENCE_SQL = _with(_CURRENT) + f"""
SELECT _commit_time, fare, begin_lon, begin_lat, ts FROM cur WHERE _commit_time > {_BEGIN} AND fare > 20.0"""

TRIP_FARE_RANGE_REFERENCE_SQL = _with(_CURRENT) + """
SELECT driver, rider, fare, begin_lat, begin_lon, partitionpath, _commit_time FROM cur
WHERE fare BETWEEN 20 AND 50"""

TRIP_TOP_FARES_REFERENCE_SQL = _with(_CURRENT) + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY fare DESC, _commit_time DESC, partitionpath, uuid)::INTEGER AS rank,
         driver, rider, fare, begin_lat, begin_lon, partitionpath, _commit_time
  FROM cur WHERE fare BETWEEN 20 AND 50) WHERE rank <= 20"""

TRIP_PICK_KEYS_REFERENCE_SQL = _with(_CURRENT) + """
SELECT uuid, partitionpath FROM cur ORDER BY uuid, partitionpath LIMIT 2"""

TRIP_DELETE_PICKED_REFERENCE_SQL = _with(_CURRENT) + """
SELECT count(*) AS rows_before, least(2, count(*)) AS picked, count(*) - least(2, count(*)) AS rows_after,
       0 AS left_over FROM cur"""

TRIP_DRIVER_TOTALS_REFERENCE_SQL = _with(_CURRENT) + """
SELECT driver, count(*) AS trips, sum(fare) AS fare_total, count(DISTINCT rider) AS riders,
       count(DISTINCT partitionpath) AS partitions FROM cur GROUP BY driver"""

TRIP_PARTITION_SUMMARY_REFERENCE_SQL = _with(_CURRENT) + """
SELECT partitionpath, count(*) AS trips, sum(fare) AS fare_total, avg(fare) AS fare_avg,
       max(_commit_time) AS last_commit, count(DISTINCT driver) AS drivers FROM cur GROUP BY partitionpath"""

TRIP_KEY_HISTORY_REFERENCE_SQL = _with(_CURRENT) + """
SELECT p.partitionpath, p.uuid, count(*) FILTER (WHERE p.op <> 'delete') AS versions,
       count(*) FILTER (WHERE p.op = 'delete') AS deletes, min(p.commit_time) AS first_commit,
       max(p.commit_time) AS last_commit, bool_or(c.uuid IS NOT NULL) AS live
FROM pre p LEFT JOIN cur c ON c.partitionpath = p.partitionpath AND c.uuid = p.uuid
GROUP BY p.partitionpath, p.uuid"""

TRIP_VERSION_HISTORY_REFERENCE_SQL = _with() + """,
named AS (SELECT *, lead(commit_time) OVER w AS next_commit, lead(op) OVER w AS next_op FROM pre
          WINDOW w AS (PARTITION BY partitionpath, uuid ORDER BY commit_time)),
floors AS (SELECT c.t, min(o.t) AS next_overwrite FROM commits c
           LEFT JOIN commits o ON o.op = 'overwrite' AND o.t > c.t GROUP BY c.t),
ended AS (SELECT n.*, CASE WHEN next_commit IS NULL OR next_overwrite < next_commit THEN next_overwrite
                           ELSE next_commit END AS valid_to
          FROM named n JOIN floors f ON f.t = n.commit_time WHERE op <> 'delete')
SELECT partitionpath, uuid, commit_time AS valid_from, valid_to,
       CASE WHEN valid_to IS NULL THEN NULL WHEN next_commit IS DISTINCT FROM valid_to THEN 'overwritten'
            WHEN next_op = 'delete' THEN 'deleted' ELSE 'replaced' END AS ended_by,
       ts, rider, driver, begin_lat, begin_lon, end_lat, end_lon, fare
FROM ended"""

TRIP_LIVE_COUNTS_AS_OF_REFERENCE_SQL =_with(_ALL_STATES_SQL) + """
SELECT c.t AS commit_time, count(s.uuid) AS live, count(DISTINCT s.partitionpath) AS partitions,
       sum(s.fare) AS fare_total
FROM commits c LEFT JOIN states s ON s.t = c.t GROUP BY c.t"""

TRIP_CHANGE_APPLY_REFERENCE_SQL = _with(_ALL_STATES_SQL) + """
SELECT c.t AS commit_time, c.op,
       (SELECT count(*) FROM trip_changes x WHERE x.commit_time = c.t) AS received,
       (SELECT count(*) FROM trip_changes x WHERE x.commit_time = c.t
          AND (x.uuid IS NULL OR x.partitionpath IS NULL)) AS rejected,
       (SELECT count(*) FROM pre p WHERE p.commit_time = c.t) AS written,
       (SELECT count(*) FROM states s WHERE s.t = c.t) AS live_after
FROM commits c"""

TRIP_COMMIT_CHANGES_REFERENCE_SQL = _with(_ALL_STATES_SQL) + """,
ordered AS (SELECT t, op, lag(t) OVER (ORDER BY t) AS prev FROM commits),
aft AS (SELECT o.t, s.partitionpath, s.uuid, s.ct FROM ordered o JOIN states s ON s.t = o.t),
bef AS (SELECT o.t, s.partitionpath, s.uuid FROM ordered o JOIN states s ON s.t = o.prev),
cmp AS (SELECT coalesce(a.t, b.t) AS t, a.uuid IS NOT NULL AS in_after, b.uuid IS NOT NULL AS in_before, a.ct
        FROM aft a FULL JOIN bef b ON a.t = b.t AND a.partitionpath = b.partitionpath AND a.uuid = b.uuid)
SELECT o.t AS commit_time, o.op,
       count(*) FILTER (WHERE in_after AND NOT in_before) AS inserted,
       count(*) FILTER (WHERE in_after AND in_before AND ct = o.t) AS updated,
       count(*) FILTER (WHERE in_before AND NOT in_after) AS deleted,
       count(*) FILTER (WHERE in_after AND in_before AND ct <> o.t) AS unchanged
FROM ordered o LEFT JOIN cmp ON cmp.t = o.t GROUP BY o.t, o.op"""

TRIP_EVENT_TIME_SNAPSHOT_REFERENCE_SQL = _with() + f""",
fl AS (SELECT coalesce(max(t), '') AS f FROM commits WHERE op = 'overwrite'),
d AS (SELECT pre.*, max(CASE WHEN op = 'delete' THEN commit_time END)
                      OVER (PARTITION BY partitionpath, uuid) AS ld
      FROM pre, fl WHERE commit_time >= fl.f),
k AS (SELECT * FROM d WHERE op <> 'delete' AND commit_time > coalesce(ld, '')),
r AS (SELECT *, row_number() OVER (PARTITION BY partitionpath, uuid
                ORDER BY ts DESC NULLS LAST, commit_time DESC, fare DESC NULLS LAST) AS rn FROM k)
SELECT commit_time AS _commit_time, uuid, ts, rider, driver, begin_lat, begin_lon, end_lat, end_lon,
       fare, partitionpath FROM r WHERE rn = 1"""

TRIP_SNAPSHOT_DIFF_REFERENCE_SQL = _with(_state_sql("a", "SELECT t FROM middle"),
                                         _state_sql("b", "SELECT t FROM newest")) + """
SELECT coalesce(a.partitionpath, b.partitionpath) AS partitionpath, coalesce(a.uuid, b.uuid) AS uuid,
       CASE WHEN a.uuid IS NULL THEN 'added' WHEN b.uuid IS NULL THEN 'removed' ELSE 'changed' END AS change,
       a._commit_time AS commit_from, b._commit_time AS commit_to
FROM a FULL JOIN b ON a.partitionpath = b.partitionpath AND a.uuid = b.uuid
WHERE a._commit_time IS DISTINCT FROM b._commit_time"""

TRIP_COMPACTED_SNAPSHOT_REFERENCE_SQL = TRIP_SNAPSHOT_REFERENCE_SQL

TRIP_INCREMENTAL_EVENT_TIME_REFERENCE_SQL = (
    TRIP_EVENT_TIME_SNAPSHOT_REFERENCE_SQL + " AND commit_time > (SELECT min(c) FROM (SELECT DISTINCT "
    "commit_time AS c FROM r WHERE rn = 1 ORDER BY c DESC LIMIT 50))")
