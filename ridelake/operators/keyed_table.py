"""A keyed, versioned table on plain Parquet.

The table keeps every commit in its own folder and a small timeline next to the data::

    <path>/data/commit=<instant>/<partition field>=<value>/part-*.parquet
    <path>/timeline/*.json          one JSON line per commit state change
    <path>/quarantine/commit=<instant>/part-*.parquet   rows a commit rejected

Instants are 17-digit ``yyyyMMddHHmmssSSS`` strings, so text order is time order, and
they must strictly increase. A commit writes a ``requested`` timeline record (instant,
operation, the partition values it writes) before any data, then its data, then a
``completed`` record. Readers only see completed commits, so a commit that fails half-way
is invisible, and no step ever overwrites files it reads: new data always goes to a new
commit folder.

Rows carry ``_commit_time`` (the commit that wrote the row's version) and ``_op``.

Two table types:

* merge-on-read: a commit appends only its reduced batch (deletes as marker rows); reads
  resolve the versions. Writes are cheap, reads aggregate.
* copy-on-write: a commit writes, for each partition value it touches, the complete new
  content of that partition (a "slice"); partitions it does not touch are not rewritten.
  Reads take each partition's newest slice and are plain scans.

Two orderings decide between versions of one record: commit order (the latest commit wins,
the default) and event time (the greatest ordering fields win, so a stale upsert cannot
replace a newer row).

The table spec (record key, partition field, precombine fields, type, ordering) is given
by the caller on every open, as with any Spark data source's options.

One writer at a time is assumed (one batch job or one streaming query per table); readers
may run at any time. A writer that dies mid-commit leaves a requested but never completed
commit, whose folder readers ignore; the next commit simply takes a later instant.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.window import Window

from ridelake.functions.times import instant_digits
from ridelake.operators import versions as V
from ridelake.sources.schema import ddl_schema

COPY_ON_WRITE = "copy_on_write"
MERGE_ON_READ = "merge_on_read"
COMMIT_ORDER = "commit"
EVENT_TIME = "event_time"

COMMIT_TIME = "_commit_time"
OP = "_op"
SLICE = "commit"

OPERATIONS = ("insert", "upsert", "delete", "overwrite")

# Operations after which earlier commit folders no longer count for reads.
BASE_OPERATIONS = ("overwrite", "compact")

TIMELINE_SCHEMA = ddl_schema(
    "instant string, state string, operation string, table_type string, "
    "partitions array<string>, stream_id string, batch_id bigint")

REQUESTED = "requested"
COMPLETED = "completed"
UNDONE = "undone"


@dataclass(frozen=True)
class TableSpec:
    """How a keyed table identifies, partitions and orders its rows.

    ``schema`` lists the stored payload columns, record key and partition field included.
    ``precombine`` orders the rows of one batch that share an identity: the greatest wins,
    NULL lowest. ``event_order`` is the ordering used across commits under event-time
    ordering; it may name ``_commit_time``.
    """

    record_key: str
    partition_field: str
    schema: StructType
    precombine: tuple[str, ...]
    table_type: str = COPY_ON_WRITE
    ordering: str = COMMIT_ORDER
    event_order: tuple[str, ...] = field(default=())

    def __post_init__(self):
        if self.table_type not in (COPY_ON_WRITE, MERGE_ON_READ):
            raise ValueError(f"unknown table type {self.table_type!r}")
        if self.ordering not in (COMMIT_ORDER, EVENT_TIME):
            raise ValueError(f"unknown ordering {self.ordering!r}")
        names = self.schema.fieldNames()
        for col in (self.record_key, self.partition_field, *self.precombine):
            if col not in names:
                raise ValueError(f"column {col!r} is not in the table schema")

    @property
    def identity(self) -> list[str]:
        return [self.partition_field, self.record_key]

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def resolve_order(self) -> tuple[str | Column, ...]:
        """Ordering across commits. A row stored again by a later commit counts as unchanged, so
        the earlier commit wins a tie."""
        return (*(self.event_order or (*self.precombine, COMMIT_TIME)), -F.col(COMMIT_TIME).cast("bigint"))


def _validate_instant(instant: str) -> str:
    if not re.fullmatch(r"\d{17}", instant or ""):
        raise ValueError(f"commit instant must be 17 digits yyyyMMddHHmmssSSS: {instant!r}")
    return instant


def _only_missing(error: AnalysisException) -> None:
    """Pass over a path that no commit has written yet; raise any other error."""
    if error.getCondition() != "PATH_NOT_FOUND":
        raise error


class KeyedTable:
    """A keyed, partitioned, versioned Parquet table at ``path``."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path.rstrip("/")
        self.spec = spec
        self.data_path = f"{self.path}/data"
        self.timeline_path = f"{self.path}/timeline"
        self.quarantine_path = f"{self.path}/quarantine"

    # ------------------------------------------------------------------ reading

    def _stored_schema(self) -> StructType:
        fields = [f for f in self.spec.schema.fields if f.name != self.spec.partition_field]
        return StructType(fields + [
            StructField(COMMIT_TIME, StringType()),
            StructField(OP, StringType()),
            StructField(SLICE, StringType()),
            StructField(self.spec.partition_field, StringType()),
        ])

    def _empty(self, schema: StructType) -> DataFrame:
        return self.spark.createDataFrame([], schema)

    def stored_rows(self) -> DataFrame:
        """Every stored row of every commit folder, completed or not, with ``commit``.

        Read with the stored schema, so partition values stay text ('' is restored from
        Spark's default partition name) and instants stay 17-digit strings.
        """
        schema = self._stored_schema()
        try:
            df = (self.spark.read.schema(schema).option("basePath", self.data_path)
                  .parquet(self.data_path))
        except AnalysisException as exc:
            _only_missing(exc)
            df = self._empty(schema)
        p = self.spec.partition_field
        return df.withColumn(p, F.coalesce(F.col(p), F.lit("")))

    def timeline(self) -> DataFrame:
        """All timeline records (one per commit state change)."""
        try:
            return self.spark.read.schema(TIMELINE_SCHEMA).json(self.timeline_path)
        except AnalysisException as exc:
            _only_missing(exc)
            return self._empty(TIMELINE_SCHEMA)

    def completed(self, as_of: str | None = None) -> DataFrame:
        """Completed commits (at or before ``as_of``) that were not undone, one row each."""
        done = self.timeline().where(F.col("state").isin(COMPLETED, UNDONE))
        if as_of is not None:
            done = done.where(F.col("instant") <= F.lit(as_of))
        last = F.max_by(F.struct(*[f for f in TIMELINE_SCHEMA.fieldNames() if f != "instant"]),
                        F.col("state") == F.lit(UNDONE)).alias("last")
        return (done.groupBy("instant").agg(last).select("instant", "last.*")
                .where(F.col("state") == F.lit(COMPLETED)))

    def versions(self, as_of: str | None = None, after: str | None = None) -> DataFrame:
        """Stored rows of completed commits (at or before ``as_of``, after ``after``), with
        ``commit``, the folder that holds them; the input of version resolution."""
        rows = self.stored_rows()
        if as_of is not None:
            rows = rows.where(F.col(SLICE) <= F.lit(as_of))
        if after is not None:
            rows = rows.where(F.col(SLICE) > F.lit(after))
        done = self.completed(as_of).select(F.col("instant").alias(SLICE))
        return rows.join(done, SLICE, "left_semi")

    def _read_plan(self, as_of: str | None = None) -> tuple[str, bool, list[str]]:
        """From the timeline (table metadata, one small read): the newest completed overwrite
        or compaction at or before ``as_of`` ('' if none), whether a delete commit follows
        it, and the completed instants from that base on."""
        rows = self.completed(as_of).select("instant", "operation").collect()
        bases = [r["instant"] for r in rows if r["operation"] in BASE_OPERATIONS]
        base = max(bases) if bases else ""
        live = sorted(r["instant"] for r in rows if r["instant"] >= base)
        deletes = any(r["operation"] == V.DELETE and r["instant"] > base for r in rows)
        return base, deletes, live

    def base_instant(self, as_of: str | None = None) -> str:
        """The newest completed overwrite or compaction at or before ``as_of``, else ''.

        Commit folders before it no longer count, so reads start there. Read from the
        timeline and used as a literal, so the scan prunes older folders.
        """
        return self._read_plan(as_of)[0]

    def _output(self, df: DataFrame) -> DataFrame:
        return df.select(*self.spec.columns, COMMIT_TIME)

    def as_of(self, instant: str | None = None) -> DataFrame:
        """The table as of ``instant`` (inclusive), or now; one row per live identity.

        ``instant`` may be 17 digits or ``yyyy-MM-dd HH:mm:ss.SSS``; other text raises
        ``ValueError`` before anything is read.
        """
        t = instant_digits(instant) if instant is not None else None
        spec = self.spec
        if spec.table_type == COPY_ON_WRITE:
            return self._output(self._newest_slices(t))
        base, deletes, instants = self._read_plan(t)
        # The completed commits from the base on, as literals: the scan prunes every other
        # commit folder before reading, and no second pass over the timeline is needed.
        versions = self.stored_rows().where(F.col(SLICE).isin(instants))
        if spec.ordering == EVENT_TIME and not deletes:
            # Without deletes every version counts: one aggregation, combined map-side.
            live = V.latest_per_key(versions, spec.identity, spec.resolve_order())
        elif spec.ordering == EVENT_TIME:
            live = V.resolve_event_time(versions, spec.identity, COMMIT_TIME, OP, spec.resolve_order())
        else:
            live = V.resolve_commit_order(versions.drop(SLICE), spec.identity, COMMIT_TIME, OP)
        return self._output(live)

    def _newest_slices(self, as_of: str | None = None, after: str = "") -> DataFrame:
        """Rows of each partition's newest slice, where commit ``after`` is older than it.

        The slices' commits are table metadata (at most one for each partition value). As
        literals they keep the scan from listing or reading any other commit folder.
        """
        p = self.spec.partition_field
        newest = (self.completed(as_of).select("instant", F.explode("partitions").alias(p))
                  .groupBy(p).agg(F.max("instant").alias(SLICE)).where(F.col(SLICE) > F.lit(after)))
        instants = [r[0] for r in newest.select(SLICE).distinct().orderBy(SLICE).collect()]
        return (self.stored_rows().where(F.col(SLICE).isin(instants))
                .join(newest, [SLICE, p], "left_semi"))

    def snapshot(self) -> DataFrame:
        """The current table: one row per live identity with its latest version."""
        return self.as_of(None)

    def incremental(self, begin: str) -> DataFrame:
        """Current rows whose ``_commit_time`` is strictly after ``begin``.

        Under commit order on a merge-on-read table only the commit folders after ``begin``
        are read: a record's current version comes from the latest commit naming it, so
        every changed record is named there. On a copy-on-write table only slices written
        after ``begin`` are read, as older ones hold no newer rows. Otherwise the snapshot is
        filtered.
        """
        b = instant_digits(begin)
        spec = self.spec
        if spec.table_type == MERGE_ON_READ and spec.ordering == COMMIT_ORDER:
            # Rows of a later overwrite or compaction hold every live record; older folders
            # no longer count. Unchanged records keep their earlier _commit_time there and
            # are filtered out below.
            _, _, instants = self._read_plan(None)
            versions = self.stored_rows().where(F.col(SLICE).isin([i for i in instants if i > b]))
            live = V.resolve_commit_order(versions.drop(SLICE), spec.identity, COMMIT_TIME, OP)
            return self._output(live).where(F.col(COMMIT_TIME) > F.lit(b))
        if spec.table_type == COPY_ON_WRITE:
            return self._output(self._newest_slices(after=b)).where(F.col(COMMIT_TIME) > F.lit(b))
        return self.snapshot().where(F.col(COMMIT_TIME) > F.lit(b))

    def written_rows(self, after: str = "") -> DataFrame:
        """The rows that each commit after ``after`` put into a copy-on-write table, with ``_commit_time``.

        Only data written after ``after`` is read. Deletes write no rows, so a downstream copy that
        takes these changes does not learn of them.
        """
        if self.spec.table_type != COPY_ON_WRITE:
            raise ValueError("only copy-on-write tables keep the rows of every commit merged")
        done = [r["instant"] for r in self.completed().where(F.col("instant") > F.lit(after)).select("instant").collect()]
        rows = self.stored_rows().where(F.col(SLICE).isin(done) & (F.col(SLICE) == F.col(COMMIT_TIME)))
        return self._output(rows)

    def slice_sizes(self) -> DataFrame:
        """``commit``, partition value and ``rows`` of every slice of a copy-on-write table, empty ones too."""
        p = self.spec.partition_field
        slices = self.completed().select(F.col("instant").alias(SLICE), F.explode("partitions").alias(p))
        counts = self.stored_rows().groupBy(SLICE, p).agg(F.count(F.lit(1)).alias("rows"))
        return slices.join(counts, [SLICE, p], "left").fillna(0, ["rows"])

    def erased_copy(self, path: str, erased: Column) -> KeyedTable:
        """A copy of a merge-on-read table at the new ``path`` without the versions that meet ``erased``.

        The copy has the same commits. An erased version leaves a bare delete mark of its identity, so
        that no older version takes its place, whatever instant is read. Rejected rows that meet
        ``erased`` are left out. Once the old folder is removed, no stored file holds the erased rows.
        """
        if self.spec.table_type != MERGE_ON_READ or self.spec.ordering != COMMIT_ORDER:
            raise ValueError("only merge-on-read tables in commit order can be copied without versions")
        copy, gone = KeyedTable(self.spark, path, self.spec), F.coalesce(erased, F.lit(False))
        kept = {f.name: F.when(~gone, F.col(f.name)) for f in self.spec.schema.fields if f.name not in self.spec.identity}
        op = F.when(gone, F.lit(V.DELETE)).otherwise(F.col(OP))
        rows = self.versions().withColumns({OP: op} | kept)
        commits = self.completed()
        copy._timeline_rows(commits, REQUESTED)
        rejected = self.quarantine().where(~gone)
        if not rejected.isEmpty():
            rejected.write.mode("append").partitionBy(SLICE).parquet(copy.quarantine_path)
        copy._write_rows(rows, copy.data_path, [SLICE, self.spec.partition_field])
        copy._timeline_rows(commits, COMPLETED)
        return copy

    def commits(self, limit: int = 50, view: str | None = None) -> DataFrame:
        """Distinct ``_commit_time`` values of live rows, newest first, at most ``limit``."""
        name = view or f"keyed_table_{uuid.uuid4().hex[:12]}"
        self.snapshot().createOrReplaceTempView(name)
        result = self.spark.sql(
            f"SELECT DISTINCT {COMMIT_TIME} AS commit_time FROM {name} "
            f"ORDER BY commit_time DESC LIMIT {int(limit)}")
        if view is None:
            self.spark.catalog.dropTempView(name)
        return result

    def quarantine(self) -> DataFrame:
        """Rows that completed commits rejected, with the columns they were stored with (an order
        table keeps the reason and the raw value) and the ``commit`` that received them."""
        try:
            rows = (self.spark.read.option("mergeSchema", "true").option("basePath", self.quarantine_path)
                    .parquet(self.quarantine_path))
        except AnalysisException as exc:
            # A folder without files has no schema: nothing was rejected.
            if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return self._empty(StructType([*self.spec.schema.fields, StructField(SLICE, StringType())]))
        done = self.completed().select(F.col("instant").alias(SLICE))
        return (rows.withColumn(SLICE, F.col(SLICE).cast("string"))
                .join(done, SLICE, "left_semi").select(*rows.columns))

    # ------------------------------------------------------------------ writing

    def _split(self, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        ok = F.col(self.spec.record_key).isNotNull() & F.col(self.spec.partition_field).isNotNull()
        return batch.where(ok), batch.where(~ok)

    def _timeline_rows(self, rows: DataFrame, state: str) -> None:
        (rows.select("instant", F.lit(state).alias("state"), "operation",
                     F.lit(self.spec.table_type).alias("table_type"), "partitions",
                     F.col("stream_id").cast("string"), F.col("batch_id").cast("bigint"))
             .coalesce(1).write.mode("append").json(self.timeline_path))

    def _timeline_record(self, instant: str, operation: str, partitions: list[str], state: str,
                         stream_id: str | None = None, batch_id: int | None = None) -> None:
        """Append one timeline record made of literals (one commit's metadata), which needs no Python worker."""
        names = F.array(*map(F.lit, sorted(partitions))).cast("array<string>")
        self._timeline_rows(self.spark.range(0, 1, 1, 1).select(
            F.lit(instant).alias("instant"), F.lit(operation).alias("operation"), names.alias("partitions"),
            F.lit(stream_id).alias("stream_id"), F.lit(batch_id).alias("batch_id")), state)

    def _complete(self, instants: list[str]) -> None:
        req = (self.timeline().where(F.col("state") == F.lit(REQUESTED))
               .where(F.col("instant").isin(instants)))
        self._timeline_rows(req.dropDuplicates(["instant"]), COMPLETED)

    def latest_instant(self) -> str | None:
        """The greatest instant in the timeline, requested or completed."""
        row = self.timeline().agg(F.max("instant").alias("m")).first()
        return row["m"] if row else None

    def applied_batch(self, stream_id: str, batch_id: int) -> bool:
        """True when a completed commit already holds micro-batch ``batch_id`` of ``stream_id``."""
        return not (self.completed()
                    .where((F.col("stream_id") == F.lit(stream_id)) & (F.col("batch_id") == F.lit(batch_id)))
                    .isEmpty())

    def commit(self, batch: DataFrame, instant: str, operation: str = "upsert",
               stream_id: str | None = None, batch_id: int | None = None,
               quarantine: bool = True, latest: str | None = None) -> str:
        """Apply one batch as commit ``instant``.

        ``operation``: ``insert`` and ``upsert`` replace or add the batch's records,
        ``delete`` removes the named records (missing ones are a no-op, ordering fields
        are ignored), ``overwrite`` makes the table exactly the batch. Rows with a NULL
        record key or partition value are rejected into the quarantine. The batch is
        first reduced to one row per identity by the precombine fields.
        """
        _validate_instant(instant)
        if operation not in OPERATIONS:
            raise ValueError(f"unknown operation {operation!r}")
        latest = latest if latest is not None else self.latest_instant()
        if latest is not None and instant <= latest:
            raise ValueError(f"commit instant {instant} is not after the latest commit {latest}")
        spec = self.spec
        p = spec.partition_field
        batch = batch.select(*spec.columns)
        valid, rejected = self._split(batch)
        reduced = V.latest_per_key(valid, spec.identity, spec.precombine)

        if spec.table_type == COPY_ON_WRITE:
            # Partition values this commit rewrites: those its batch names, and for an
            # overwrite also every partition holding a slice, so that all are emptied. The
            # list is one commit's metadata (at most the table's partition values).
            touched = valid.select(p).distinct()
            if operation == "overwrite":
                existing = self.completed().select(F.explode("partitions").alias(p))
                touched = touched.union(existing).distinct()
            partitions = [r[0] for r in touched.collect()]
            touched = self.spark.createDataFrame([(v,) for v in partitions],
                                                 StructType([StructField(p, StringType())]))
            rows = self._merged_slices(self.snapshot(), reduced, touched, instant, operation)
        else:
            # Merge-on-read readers never choose slices, so the record names no partitions
            # and writing it needs no pass over the batch.
            rows = reduced.withColumn(COMMIT_TIME, F.lit(instant)).withColumn(OP, F.lit(operation))
            partitions = []

        # Both records are built from the same values, so completing a commit never reads
        # the timeline back (whose files grow with the number of commits).
        self._timeline_record(instant, operation, partitions, REQUESTED, stream_id, batch_id)
        if quarantine:
            rejected.write.mode("append").parquet(f"{self.quarantine_path}/{SLICE}={instant}")
        self._write_rows(rows, f"{self.data_path}/{SLICE}={instant}", [p])
        self._timeline_record(instant, operation, partitions, COMPLETED, stream_id, batch_id)
        return instant

    def undo(self, instant: str) -> bool:
        """Take the commit of ``instant`` out of a merge-on-read table; later commits stay.

        From then on every read, time travel included, is as if the commit had never been applied: the
        versions it replaced, removed or hid count again. Its files stay, but nothing reads them. Only the
        timeline is written, in one step, whatever the table's size. Later compactions hold what the
        commit gave, so they are taken out too; they only repeat earlier rows. Returns False, and
        changes nothing, if there is no such commit.
        """
        if self.spec.table_type != MERGE_ON_READ:
            raise ValueError("slices of a copy-on-write table hold the rows of earlier commits; none can be undone")
        done = self.completed().where(F.col("instant") >= F.lit(instant)).checkpoint()
        if done.where(F.col("instant") == F.lit(instant)).isEmpty():
            return False
        self._timeline_rows(done.where((F.col("instant") == F.lit(instant)) | (F.col("operation") == F.lit(V.COMPACT))), UNDONE)
        return True

    def compact(self, instant: str) -> str:
        """Write the resolved rows of a merge-on-read table as a new base commit.

        Rows keep the ``_commit_time`` of the version they hold. Later reads start at this
        commit instead of resolving every earlier change file; reads as of an earlier
        instant still use the earlier commits, which stay in place.
        """
        _validate_instant(instant)
        if self.spec.table_type != MERGE_ON_READ:
            raise ValueError("only merge-on-read tables are compacted; copy-on-write slices are already merged")
        latest = self.latest_instant()
        if latest is not None and instant <= latest:
            raise ValueError(f"commit instant {instant} is not after the latest commit {latest}")
        rows = self.snapshot().withColumn(OP, F.lit("upsert"))
        self._timeline_record(instant, V.COMPACT, [], REQUESTED)
        self._write_rows(rows, f"{self.data_path}/{SLICE}={instant}", [self.spec.partition_field])
        self._timeline_record(instant, V.COMPACT, [], COMPLETED)
        return instant

    def replace_partitions(self, rows: DataFrame, partitions: list[str], instant: str) -> str:
        """Make the listed partitions of a copy-on-write table exactly ``rows``, as one new commit.

        Rows keep their ``_commit_time``. Other partitions are neither read nor written.
        """
        _validate_instant(instant)
        if self.spec.table_type != COPY_ON_WRITE:
            raise ValueError("only copy-on-write tables hold whole partitions to replace")
        p = self.spec.partition_field
        self._timeline_record(instant, "upsert", partitions, REQUESTED)
        self._write_rows(rows.where(F.col(p).isin(partitions)).withColumn(OP, F.lit("upsert")),
                         f"{self.data_path}/{SLICE}={instant}", [p])
        self._timeline_record(instant, "upsert", partitions, COMPLETED)
        return instant

    def _merged_slices(self, current: DataFrame, reduced: DataFrame, touched: DataFrame,
                       instant: str, operation: str) -> DataFrame:
        spec = self.spec
        p = spec.partition_field
        stamped = reduced.withColumn(COMMIT_TIME, F.lit(instant)).withColumn(OP, F.lit(operation))
        in_touched = current.join(touched, p, "left_semi").withColumn(OP, F.lit("upsert"))
        if operation == "overwrite":
            return stamped
        keys = reduced.select(*spec.identity)
        if operation == "delete":
            return in_touched.join(keys, spec.identity, "left_anti")
        if spec.ordering == EVENT_TIME:
            both = in_touched.unionByName(stamped)
            return V.latest_per_key(both, spec.identity, spec.resolve_order())
        return in_touched.join(keys, spec.identity, "left_anti").unionByName(stamped)

    def _write_rows(self, rows: DataFrame, path: str, partition_by: list[str]) -> None:
        # Rebalance on the partition columns: each task writes few folders, and adaptive
        # execution splits a hot partition value over several tasks instead of one.
        cols = [*self.spec.columns, COMMIT_TIME, OP]
        extra = [c for c in partition_by if c not in cols]
        (rows.select(*cols, *extra).hint("rebalance", *partition_by)
             .write.mode("append").partitionBy(*partition_by).parquet(path))

    def apply_log(self, changes: DataFrame, commit_col: str = "commit_time",
                  op_col: str = "op") -> None:
        """Apply a whole change log, one commit per distinct ``commit_col``, in instant order.

        ``changes`` holds the batches of many commits, each row tagged with its commit
        instant and operation. The result equals calling :meth:`commit` for each batch in
        turn, but every commit's data is written by one Spark job: a merge-on-read commit
        is its reduced batch, and the copy-on-write slices of all commits are derived from
        the version spans of every record. Instants must be after the table's latest.
        A copy-on-write table ordered by event time is replayed one commit at a time.
        """
        spec = self.spec
        p = spec.partition_field
        log = changes.select(F.col(commit_col).alias(SLICE), F.col(op_col).alias(OP), *spec.columns)
        commits = V.commit_list(log, SLICE, OP)
        # The log's commit list is table metadata (one row per batch); check it on the driver.
        listed = [(r[SLICE], r[OP]) for r in commits.orderBy(SLICE).collect()]
        if not listed:
            return
        for instant, operation in listed:
            _validate_instant(instant)
            if operation not in OPERATIONS:
                raise ValueError(f"unknown operation {operation!r} in commit {instant}")
        latest = self.latest_instant()
        if latest is not None and listed[0][0] <= latest:
            raise ValueError(f"log commit {listed[0][0]} is not after the latest commit {latest}")
        if spec.table_type == COPY_ON_WRITE and spec.ordering == EVENT_TIME:
            # Slices under event-time ordering depend on the stored rows, so replay in turn.
            for instant, operation in listed:
                batch = log.where(F.col(SLICE) == F.lit(instant)).select(*spec.columns)
                latest = self.commit(batch, instant, operation, latest=latest or "")
            return
        valid, rejected = self._split(log)
        versions = V.precombine(valid, SLICE, spec.identity, spec.precombine)

        # The request records come from the commit list already on the driver.
        listed_df = self.spark.createDataFrame(
            listed, StructType([StructField(SLICE, StringType()), StructField(OP, StringType())]))
        if spec.table_type == MERGE_ON_READ:
            rows = versions.withColumn(COMMIT_TIME, F.col(SLICE))
            requested = listed_df.withColumn("partitions", F.array().cast("array<string>"))
        else:
            rows, slices = self._replayed_slices(versions, commits)
            partitions = slices.groupBy(SLICE).agg(F.collect_set(p).alias("partitions"))
            requested = listed_df.join(partitions, SLICE, "left").withColumn(
                "partitions", F.coalesce("partitions", F.array().cast("array<string>")))
        requested = requested.select(
            F.col(SLICE).alias("instant"), F.col(OP).alias("operation"), "partitions",
            F.lit(None).cast("string").alias("stream_id"), F.lit(None).cast("bigint").alias("batch_id"))
        self._timeline_rows(requested, REQUESTED)
        rejected.drop(OP).write.mode("append").partitionBy(SLICE).parquet(self.quarantine_path)
        self._write_rows(rows, self.data_path, [SLICE, p])
        if spec.table_type == MERGE_ON_READ:
            self._timeline_rows(requested, COMPLETED)
        else:
            self._complete(instants=[instant for instant, _ in listed])

    def _replayed_slices(self, versions: DataFrame, commits: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Copy-on-write slices of every commit of a log, from the records' version spans.

        A commit's slices are the partition values it names, plus, for an overwrite, every
        partition value that held a live row just before it (emptied by the overwrite). A
        slice holds the versions of its partition live as of its commit.

        A span starts at a commit that names its record, so at a slice of its partition,
        and ends (if it does) at the next commit naming the record or at an overwrite that
        empties the partition, again a slice of it. Numbering each partition's slices in
        commit order, a span belongs exactly to the slices numbered from its start up to
        before its end: equi-joins find those numbers and ``sequence`` lists them, so no
        span is paired with a slice it does not belong to.
        """
        spec = self.spec
        p = spec.partition_field
        spans = V.version_intervals(versions, commits, spec.identity, SLICE, OP)
        named = versions.select(SLICE, p).distinct()
        ended_by_overwrite = (spans.join(commits.where(F.col(OP) == F.lit(V.OVERWRITE))
                                         .select(F.col(SLICE).alias("_end")), "_end", "left_semi")
                                   .select(F.col("_end").alias(SLICE), p))
        slices = named.union(ended_by_overwrite).distinct()
        # The slice list is table metadata: one row per (commit, partition value) written.
        numbered = slices.withColumn("_k", F.row_number().over(Window.partitionBy(p).orderBy(SLICE)))
        last = numbered.groupBy(p).agg(F.max("_k").alias("_last"))
        live = spans.where(F.col(OP) != F.lit(V.DELETE)).withColumnRenamed(SLICE, COMMIT_TIME)
        first_k = numbered.select(p, F.col(SLICE).alias(COMMIT_TIME), F.col("_k").alias("_i"))
        end_k = numbered.select(p, F.col(SLICE).alias("_end"), F.col("_k").alias("_j"))
        located = (live.join(first_k, [p, COMMIT_TIME], "inner")
                       .join(end_k, [p, "_end"], "left")
                       .join(last, p, "inner"))
        member = located.withColumn(
            "_k", F.explode(F.sequence(F.col("_i"), F.coalesce(F.col("_j") - 1, F.col("_last")))))
        rows = member.join(numbered, [p, "_k"], "inner").select(
            *spec.columns, COMMIT_TIME, F.lit("upsert").alias(OP), SLICE)
        return rows, slices
