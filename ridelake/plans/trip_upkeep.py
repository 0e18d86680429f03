"""Jobs that keep a trips table and what depends on it in order.

Erase a person from all of a table's history, feed a downstream copy from changes alone, find and
mend where a copy differs, keep a report up to date from changed rows, load JSON files, and measure
what readers saw while changes were still on their way. Each job takes
``(spark, data_dir)`` with ``trip_changes.parquet``, writes real tables under the session's
checkpoint folder and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridelake.functions.times import commit_millis
from ridelake.operators import versions as V
from ridelake.operators.keyed_table import COMMIT_TIME, MERGE_ON_READ, OP as ROW_OP, SLICE, KeyedTable, TableSpec
from ridelake.plans.trips import (
    COMMIT,
    IDENTITY,
    OP,
    TABLE_COLUMNS,
    TRIP_MOR_SPEC,
    TRIP_SCHEMA,
    TRIP_SPEC,
    commit_transitions,
    precombined,
    replay,
)
from ridelake.session import new_work_dir, remove_work_dir
from ridelake.sources.json import parse_json_column
from ridelake.sources.schema import ddl_schema
from ridelake.sources.tables import load_table
from ridelake.streaming.orders import next_instant

CHANGE_SCHEMA = ddl_schema("commit_time string, op string, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in TRIP_SCHEMA.fields))


def live_counts(table: KeyedTable) -> DataFrame:
    """Rows of a merge-on-read trips table as of each of its commits: ``commit_time``, ``live_after``."""
    versions = table.versions().select(F.col(SLICE).alias(COMMIT), F.col(ROW_OP).alias(OP), *IDENTITY)
    commits = table.completed().select(F.col("instant").alias(COMMIT), F.col("operation").alias(OP))
    return commit_transitions(versions, commits).select(COMMIT, "live_after")


# ---------------------------------------------------------------- erasing a driver

def busiest_driver(table: KeyedTable) -> str | None:
    """The driver with the most current trips, the least name among equals; None without drivers."""
    row = (table.snapshot().where("driver is not null").groupBy("driver").count()
           .orderBy(F.desc("count"), "driver").first())
    return row and row["driver"]


def trip_erase_driver(spark: SparkSession, data_dir: str, driver: str | None = None) -> DataFrame:
    """Erase every trip version of ``driver`` from the stored table and its history.

    The default is the driver with the most current trips. The table is copied without those
    versions and the old folder is removed, rejected rows included. No time travel brings a trip of
    the driver back, and no older version of such a trip takes its place. Per commit: the table's
    rows as of it before and after, and how many the erasure took.
    """
    table = replay(spark, load_table(spark, data_dir, "trip_changes"), TRIP_MOR_SPEC)
    driver = driver if driver is not None else busiest_driver(table)
    before = live_counts(table).withColumnRenamed("live_after", "rows_before").checkpoint()
    clean = table.erased_copy(new_work_dir(spark, "trips-erased"), F.col("driver") == F.lit(driver))
    remove_work_dir(spark, table.path)
    after = live_counts(clean).withColumnRenamed("live_after", "rows_after")
    return before.join(after, COMMIT).select(
        COMMIT, "rows_before", (F.col("rows_before") - F.col("rows_after")).alias("erased"), "rows_after")


# ---------------------------------------------------------------- undoing a commit

def undone_table(spark: SparkSession, data_dir: str, undo: str | None = None) -> KeyedTable:
    """The stored trips table of the whole change log, without the commit ``undo``."""
    table = replay(spark, load_table(spark, data_dir, "trip_changes"), TRIP_MOR_SPEC)
    if undo is None:
        undo = table.completed().where(F.col("operation") == F.lit(V.OVERWRITE)).agg(F.min("instant")).first()[0]
    if undo is not None:
        table.undo(undo)
    return table


def trip_commit_undo(spark: SparkSession, data_dir: str, undo: str | None = None) -> DataFrame:
    """Take one bad commit out of the stored trips table, keep every later change, and read the table.

    The default is the first overwrite. Rows that the commit replaced or removed come back with their
    earlier values and ``_commit_time``, unless a later commit changed them. An instant without a commit
    changes nothing.
    """
    return undone_table(spark, data_dir, undo).snapshot().select(COMMIT_TIME, *TRIP_SCHEMA.fieldNames())


# ---------------------------------------------------------------- a downstream copy

def pull_changes(source: KeyedTable, copy: KeyedTable) -> None:
    """Bring ``copy`` up to date with what ``source`` wrote since the last pull.

    The copy's newest commit is its bookmark. Each commit of the source since then becomes one commit
    of the copy, so a copy that fell behind has the history of one that pulled every time. Only data
    written after the bookmark is read.
    """
    rows = source.written_rows(copy.latest_instant() or "")
    copy.apply_log(rows.withColumn(OP, F.lit("upsert")), COMMIT_TIME, OP)


def drop_stale(source: KeyedTable, copy: KeyedTable) -> None:
    """Delete the rows of ``copy`` whose identity ``source`` no longer has, which pulls cannot report."""
    stale = copy.snapshot().join(source.snapshot().select(*IDENTITY), IDENTITY, "left_anti")
    copy.commit(stale, next_instant(max(filter(None, [copy.latest_instant(), source.latest_instant()]), default=None)),
                V.DELETE)


def synced_tables(spark: SparkSession, changes: DataFrame) -> tuple[KeyedTable, KeyedTable]:
    """A trips table merged at write time, and a copy that pulled its changes after every commit."""
    source = replay(spark, changes, TRIP_SPEC)
    copy = KeyedTable(spark, new_work_dir(spark, "trips-copy"), TRIP_MOR_SPEC)
    pull_changes(source, copy)
    return source, copy


def sync_report(source: KeyedTable, copy: KeyedTable) -> DataFrame:
    """Per commit of ``source``: rows pulled, rows of the copy and the table after it, and stale ones.

    A pulled row never leaves the copy, so the copy has grown by the identities it met for the first
    time, and whatever the table no longer has is stale. The sums run over the small list of commits.
    """
    pulls = copy.versions().select(SLICE, *IDENTITY)
    pulled = pulls.groupBy(SLICE).agg(F.count(F.lit(1)).alias("pulled"))
    first = pulls.groupBy(*IDENTITY).agg(F.min(SLICE).alias(SLICE))
    new = first.groupBy(SLICE).agg(F.count(F.lit(1)).alias("new"))
    by_partition = Window.partitionBy("partitionpath").orderBy(SLICE)
    growth = source.slice_sizes().select(
        SLICE, (F.col("rows") - F.coalesce(F.lag("rows").over(by_partition), F.lit(0))).alias("growth"))
    commits = (source.completed().select(F.col("instant").alias(SLICE))
               .join(pulled, SLICE, "left").join(new, SLICE, "left")
               .join(growth.groupBy(SLICE).agg(F.sum("growth").alias("growth")), SLICE, "left").fillna(0))
    so_far = Window.orderBy(SLICE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return commits.select(
        F.col(SLICE).alias(COMMIT), "pulled", F.sum("new").over(so_far).alias("copy_rows"),
        F.sum("growth").over(so_far).alias("table_rows")).withColumn("stale", F.col("copy_rows") - F.col("table_rows"))


def trip_incremental_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a copy of the trips table by pulls of changed rows; report each pull and what it missed.

    Pulls carry no deletes. At the end the stale rows are removed, and the copy equals the table.
    """
    source, copy = synced_tables(spark, load_table(spark, data_dir, "trip_changes"))
    report = sync_report(source, copy).checkpoint()
    drop_stale(source, copy)
    return report


# ---------------------------------------------------------------- differences between copies

def partition_checksums(trips: DataFrame) -> DataFrame:
    """Per partition path the number of rows and two sums of row hashes, whatever the rows' order."""
    nulls = F.concat(*(F.col(c).isNull().cast("string") for c in TABLE_COLUMNS))
    sums = [F.sum(F.xxhash64(F.lit(seed), nulls, *TABLE_COLUMNS).cast("decimal(38,0)")).alias(f"sum{seed}") for seed in (1, 2)]
    return trips.groupBy("partitionpath").agg(F.count(F.lit(1)).alias("rows"), *sums)


def differences(original: DataFrame, copy: DataFrame) -> DataFrame:
    """Per partition path, how many rows only one of two trip tables has and how many differ.

    Checksums come first; rows are compared only in partitions where those disagree.
    """
    left, right = (partition_checksums(t).select("partitionpath", F.struct("rows", "sum1", "sum2").alias(name))
                   for t, name in ((original, "own"), (copy, "other")))
    sums = left.join(right, "partitionpath", "full_outer").checkpoint()
    suspects = sums.where(~F.col("own").eqNullSafe(F.col("other"))).select("partitionpath")
    own, other = (t.join(suspects, "partitionpath", "left_semi").select(*IDENTITY, F.struct(*TABLE_COLUMNS).alias(name))
                  for t, name in ((original, "own"), (copy, "other")))
    count = lambda condition: F.count(F.when(condition, F.lit(1)))
    found = own.join(other, IDENTITY, "full_outer").groupBy("partitionpath").agg(
        count(F.col("other").isNull()).alias("missing"), count(F.col("own").isNull()).alias("extra"),
        count(F.col("own") != F.col("other")).alias("changed"))
    rows = [F.coalesce(f"{side}.rows", F.lit(0)).alias(name) for side, name in (("own", "table_rows"), ("other", "copy_rows"))]
    return sums.select("partitionpath", *rows).join(found, "partitionpath", "left").fillna(0)


def mend_copy(original: DataFrame, copy: KeyedTable, report: DataFrame) -> None:
    """Replace the partitions of ``copy`` that ``report`` finds different by those of ``original``."""
    different = [r[0] for r in report.where("missing + extra + changed > 0").select("partitionpath").collect()]
    if different:
        copy.replace_partitions(original, different, next_instant(copy.latest_instant()))


def lost_commits(changes: DataFrame) -> list[str]:
    """The newest upsert and the newest delete of a change log."""
    newest = changes.where(F.col(OP).isin("upsert", V.DELETE)).groupBy(OP).agg(F.max(COMMIT).alias(COMMIT))
    return [r[COMMIT] for r in newest.collect()]


def damaged_copy(spark: SparkSession, changes: DataFrame, lost: list[str] | None = None) -> KeyedTable:
    """A stored trips table that never got the batches ``lost`` (default: ``lost_commits``)."""
    lost = lost_commits(changes) if lost is None else lost
    return replay(spark, changes.where(~F.col(COMMIT).isin(lost)), TRIP_SPEC)


def trip_copy_repair(spark: SparkSession, data_dir: str, lost: list[str] | None = None) -> DataFrame:
    """Report where a copy of the trips table that missed two batches differs, and mend it.

    Partitions that are equal are left untouched.
    """
    changes = load_table(spark, data_dir, "trip_changes")
    original, copy = replay(spark, changes, TRIP_MOR_SPEC).snapshot(), damaged_copy(spark, changes, lost)
    report = differences(original, copy.snapshot()).checkpoint()
    mend_copy(original, copy, report)
    return report


# ---------------------------------------------------------------- a report kept up to date

#: One row per driver; trips without a driver have the key ''.
DRIVER_REPORT_SPEC = TableSpec(
    record_key="driver_key", partition_field="bucket", precombine=("trips",), table_type=MERGE_ON_READ,
    schema=ddl_schema("driver_key string, driver string, trips bigint, fare_total double, bucket string"))


def driver_report_updates(table: KeyedTable) -> DataFrame:
    """Per commit of a merge-on-read trips table, the new totals of the drivers whose rows it changed.

    A row adds to its driver's totals when a commit writes it, and is taken off again by the commit that
    replaces or removes it. Fares are summed as decimals, so nothing is left over.
    """
    versions = table.versions().select(F.col(SLICE).alias(COMMIT), F.col(ROW_OP).alias(OP), *IDENTITY, "driver", "fare")
    commits = table.completed().select(F.col("instant").alias(COMMIT), F.col("operation").alias(OP))
    live = V.version_intervals(versions, commits, IDENTITY, COMMIT, OP).where(F.col(OP) != F.lit(V.DELETE))
    steps = live.select("driver", F.col("fare").try_cast("decimal(28,10)").alias("fare"), F.explode(F.array(
        F.struct(F.col(COMMIT).alias("at"), F.lit(1).alias("sign")),
        F.struct(F.col("_end").alias("at"), F.lit(-1).alias("sign")))).alias("step")).where("step.at is not null")
    sign = F.col("step.sign")
    changes = steps.groupBy(F.col("step.at").alias(COMMIT), "driver").agg(
        F.sum(sign).alias("trips"), F.sum(F.when(sign > 0, F.col("fare")).otherwise(-F.col("fare"))).alias("fare"),
        F.sum(F.when(F.col("fare").isNotNull(), sign)).alias("fares"))
    so_far = Window.partitionBy("driver").orderBy(COMMIT).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.when(F.sum("fares").over(so_far) > 0, F.sum("fare").over(so_far))
    return changes.select(COMMIT, "driver", F.sum("trips").over(so_far).alias("trips"), total.cast("double").alias("fare_total"))


def stored_driver_report(spark: SparkSession, trips: KeyedTable) -> KeyedTable:
    """A stored report of trips and fares per driver; each commit writes only the drivers it touched."""
    report = KeyedTable(spark, new_work_dir(spark, "driver-report"), DRIVER_REPORT_SPEC)
    key = F.when(F.col("driver").isNull(), F.lit("")).otherwise(F.concat(F.lit("="), "driver"))
    rows = driver_report_updates(trips).withColumns({
        "driver_key": key, "bucket": F.pmod(F.xxhash64("driver"), F.lit(8)).cast("string"), OP: F.lit("upsert")})
    report.apply_log(rows, COMMIT, OP)
    return report


def trip_driver_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every update of the stored driver report: the commit, and the new totals of each driver it touched."""
    report = stored_driver_report(spark, replay(spark, load_table(spark, data_dir, "trip_changes"), TRIP_MOR_SPEC))
    return report.versions().select(F.col(SLICE).alias(COMMIT), "driver", "trips", "fare_total")


# ---------------------------------------------------------------- JSON files

def load_json_changes(spark: SparkSession, path: str) -> tuple[KeyedTable, DataFrame]:
    """Apply files of JSON lines, one change request each, to a new trips table.

    Returns the table and the lines set aside, stored beside it: those that are not one complete
    JSON object.
    """
    table = KeyedTable(spark, new_work_dir(spark, "trips-json"), TRIP_MOR_SPEC)
    lines = spark.read.text(path).where(F.trim("value") != "")
    record, malformed = parse_json_column(F.col("value"), CHANGE_SCHEMA)
    parsed = lines.select("value", record.alias("record"), malformed.alias("malformed"))
    set_aside = f"{table.path}/set-aside"
    parsed.where("malformed").select("value").write.text(set_aside)
    table.apply_log(parsed.where("not malformed").select("record.*"), COMMIT, OP)
    return table, spark.read.text(set_aside)


# ---------------------------------------------------------------- what readers saw

def trip_seen_at_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each trip change, what the table showed for the trip at the moment the change happened.

    Changes and versions of one trip are put in one line by time, and each change takes the last
    version before it, so nothing is joined by ranges. A version counts while it is live: until the
    trip is written or deleted again, or the table overwritten.
    """
    changes = load_table(spark, data_dir, "trip_changes")
    versions = precombined(changes, [OP, "ts", "fare"])
    spans = V.version_intervals(versions, V.commit_list(changes, COMMIT, OP), IDENTITY, COMMIT, OP)
    version = F.struct(F.col(COMMIT).alias("seen"), F.col("fare").alias("seen_fare"),
                       (F.col(OP) == F.lit(V.DELETE)).alias("deleted"), commit_millis(F.col("_end")).alias("end"))
    change = F.struct(COMMIT, "ts", "fare")
    happened = (F.col(OP) != F.lit(V.DELETE)) & F.col("ts").isNotNull()
    line = spans.select(*IDENTITY, F.explode(F.array(
        F.struct(commit_millis(F.col(COMMIT)).alias("at"), F.lit(0).alias("kind"), version.alias("version"), F.when(F.lit(False), change).alias("change")),
        F.struct(F.when(happened, F.col("ts")).alias("at"), F.lit(1).alias("kind"), F.when(F.lit(False), version).alias("version"), change.alias("change"))
    )).alias("e")).select(*IDENTITY, "e.*").where("at is not null")
    before = Window.partitionBy(*IDENTITY).orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = line.withColumn("last", F.last("version", ignorenulls=True).over(before)).where("kind = 1")
    live = F.col("last").isNotNull() & ~F.col("last.deleted") & (F.col("last.end").isNull() | (F.col("last.end") > F.col("at")))
    return seen.select(
        F.col("change.commit_time"), *IDENTITY, F.col("change.ts"), F.col("change.fare"),
        ((commit_millis(F.col("change.commit_time")) - F.col("change.ts")) / F.lit(1000.0)).alias("lag_seconds"),
        F.when(live, F.col("last.seen")).alias("seen_commit"), F.when(live, F.col("last.seen_fare")).alias("seen_fare"))
