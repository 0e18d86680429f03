"""Choosing one version per key: the pure logic behind the keyed tables.

All functions take and return DataFrames and are built from aggregations and windows, so
Spark shuffles once per step on the record identity and reduces map-side where it can.

Terms used throughout:

* identity - the columns that name one record, e.g. ``(partitionpath, uuid)``. The same key
  under another partition value is another record.
* version  - one row written for an identity by one commit, after the commit's batch has
  been reduced to one row per identity ("precombine").
* commit order - the version of the latest commit wins; a delete commit removes the record.
* event-time order - the version that is greatest in its ordering fields wins, whichever
  commit wrote it; a delete removes the versions written up to it.
* overwrite - a commit whose batch replaces the whole table: versions of earlier commits
  no longer count.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DELETE = "delete"
OVERWRITE = "overwrite"
COMPACT = "compact"


def _ordering_struct(order: Sequence[str | Column]) -> list[Column]:
    return [(F.col(c) if isinstance(c, str) else c).alias(f"_k{i}") for i, c in enumerate(order)]


def _tie_break(columns: Sequence[str]) -> list[Column]:
    """Ranks equally ranked rows: the one that fills the first column where only one of them has
    a value, then the greater hash of all values. Filled columns are bits, 62 to a number."""
    groups = [columns[i:i + 62] for i in range(0, len(columns), 62)]
    filled = [reduce(lambda bits, c: bits * 2 + F.col(c).isNotNull().cast("bigint"), group, F.lit(0))
              for group in groups]
    return [*[bits.alias(f"_filled{i}") for i, bits in enumerate(filled)],
            *([F.xxhash64(*columns).alias("_hash")] if columns else [])]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   keep: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct ``keys``: the row greatest in ``order``, NULL lowest.

    ``keep`` names the columns wanted besides the keys (default: all). Rows still tied on
    ``order`` are told apart by which columns they fill, then by a hash of all of them, so the
    same row is chosen whichever columns are kept, and only those are shuffled. NULL key values form their own
    group. Implemented as one ``max`` over a struct, which Spark aggregates partially before
    the shuffle, so a key with very many rows is reduced on the map side instead of landing
    whole in one task.
    """
    rest = [c for c in df.columns if c not in keys]
    ranks = {c: f"_k{i}" for i, c in enumerate(order) if isinstance(c, str)}
    kept = [c for c in rest if keep is None or c in keep]
    carried = [c for c in kept if c not in ranks]
    packed = F.struct(*_ordering_struct(order), *_tie_break(rest),
                      *[F.col(c).alias(f"_v{i}") for i, c in enumerate(carried)])
    best = df.select(*keys, packed.alias("_ranked")).groupBy(*keys).agg(F.max("_ranked").alias("_best"))
    fields = ranks | {c: f"_v{i}" for i, c in enumerate(carried)}
    return best.select(*[F.col(c) if c in keys else F.col(f"_best.{fields[c]}").alias(c)
                         for c in df.columns if c in keys or c in kept])


def precombine(changes: DataFrame, commit_col: str, identity: Sequence[str],
               order: Sequence[str], keep: Sequence[str] | None = None) -> DataFrame:
    """Reduce every commit's batch to one row per identity: greatest ``order``, NULL lowest."""
    return latest_per_key(changes, [commit_col, *identity], order, keep)


def overwrite_floor(commits: DataFrame, commit_col: str, op_col: str,
                    as_of: str | None = None) -> Column:
    """Scalar subquery: the latest overwrite commit (at or before ``as_of``), else ''.

    Versions of commits before it are hidden. ``commits`` is the small commit list.
    """
    cond = F.col(op_col) == F.lit(OVERWRITE)
    if as_of is not None:
        cond = cond & (F.col(commit_col) <= F.lit(as_of))
    return F.coalesce(commits.where(cond).select(F.max(commit_col)).scalar(), F.lit(""))


def resolve_commit_order(versions: DataFrame, identity: Sequence[str], commit_col: str,
                         op_col: str, floor: Column | None = None) -> DataFrame:
    """Live rows under commit order: per identity, the version of its latest commit.

    ``versions`` holds at most one row per (commit, identity). The identity is live unless
    that version is a delete, or it predates ``floor`` (the latest overwrite).
    """
    latest = latest_per_key(versions, identity, [commit_col])
    live = latest.where(F.col(op_col) != F.lit(DELETE))
    if floor is not None:
        live = live.where(F.col(commit_col) >= floor)
    return live


def resolve_event_time(versions: DataFrame, identity: Sequence[str], commit_col: str,
                       op_col: str, order: Sequence[str], floor: Column | None = None) -> DataFrame:
    """Live rows under event-time order.

    Per identity, only versions written after its last delete (and at or after ``floor``,
    the latest overwrite) count; the identity is live if any remain, and the one greatest
    in ``order`` (NULL lowest) is its row. ``order`` may name ``commit_col``.
    """
    scoped = versions if floor is None else versions.where(F.col(commit_col) >= floor)
    by_identity = Window.partitionBy(*identity)
    last_delete = F.max(F.when(F.col(op_col) == F.lit(DELETE), F.col(commit_col))).over(by_identity)
    kept = (scoped.withColumn("_last_delete", last_delete)
                  .where((F.col(op_col) != F.lit(DELETE))
                         & (F.col(commit_col) > F.coalesce(F.col("_last_delete"), F.lit(""))))
                  .drop("_last_delete"))
    return latest_per_key(kept, identity, order)


def commit_list(changes: DataFrame, commit_col: str, op_col: str) -> DataFrame:
    """The distinct commits of a change log with their operation, one row per commit."""
    return changes.groupBy(commit_col).agg(F.max(op_col).alias(op_col))


def version_intervals(versions: DataFrame, commits: DataFrame, identity: Sequence[str],
                      commit_col: str, op_col: str) -> DataFrame:
    """Under commit order, the span of commits during which each version is the live row.

    Adds ``_end``: the first later commit that names the same identity or overwrites the
    table, NULL if none. A non-delete version is live as of instant T exactly when
    ``commit <= T < _end``. Delete versions are kept (they end the previous span) but are
    never live. ``commits`` is the small commit list with its operation.
    """
    by_identity = Window.partitionBy(*identity).orderBy(F.col(commit_col))
    next_naming = F.lead(F.col(commit_col)).over(by_identity)
    # For each commit, the next overwrite strictly after it. The commit list has one row per
    # commit (table metadata, not data), so ordering it in one window partition is cheap.
    later = Window.orderBy(F.col(commit_col)).rowsBetween(1, Window.unboundedFollowing)
    next_overwrite = commits.select(
        F.col(commit_col).alias("_c"),
        F.min(F.when(F.col(op_col) == F.lit(OVERWRITE), F.col(commit_col))).over(later).alias("_next_ow"))
    with_next = versions.withColumn("_next_naming", next_naming)
    joined = with_next.join(next_overwrite, with_next[commit_col] == next_overwrite["_c"], "left")
    return (joined.withColumn("_end", F.least(F.col("_next_naming"), F.col("_next_ow")))
                  .drop("_next_naming", "_next_ow", "_c"))


def live_as_of(intervals: DataFrame, commit_col: str, op_col: str, instant: Column | str) -> DataFrame:
    """Rows of ``version_intervals`` that are live as of ``instant``."""
    t = F.lit(instant) if isinstance(instant, str) else instant
    return intervals.where((F.col(op_col) != F.lit(DELETE)) & (F.col(commit_col) <= t)
                           & (F.col("_end").isNull() | (F.col("_end") > t)))
