"""Leave out or repeat whole rows, told apart by all their columns instead of an id.

Ids may thus be null, repeated or shared by different rows. Fully equal rows stand for each other.
Columns may have any names: whole rows travel as one struct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def whole_row(rows: DataFrame) -> Column:
    """All columns as a struct."""
    return F.struct(*(F.col(f"`{c.replace('`', '``')}`") for c in rows.columns))


def with_row_key(rows: DataFrame, *used: str) -> DataFrame:
    """``_row``, 128 bits hashed from all columns and from which of them are null; ``_columns``, the
    whole row; and the columns ``used``."""
    columns = [F.col(f"`{c.replace('`', '``')}`") for c in rows.columns]
    nulls = F.concat(*(c.isNull().cast("string") for c in columns))
    halves = [F.hex(F.xxhash64(F.lit(seed), nulls, *columns)) for seed in (1, 2)]
    return rows.select(F.concat_ws("-", *halves).alias("_row"), whole_row(rows).alias("_columns"), *used)


def repeat_rows(keyed: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``with_row_key`` as often as they are wanted, with the columns they had.

    ``wanted`` has a row for each ``_row``: how many rows are equal (``_equal``), and how often
    they are wanted together (``_times``).
    """
    keyed = keyed.select("_row", "_columns")
    changed = wanted.where("_equal != _times").select("_row", "_equal", "_times").checkpoint()
    single = keyed.join(changed, "_row", "left").where("_equal is null or _equal = 1")
    several = keyed.join(changed.where("_equal > 1 and _times > 0"), "_row").dropDuplicates(["_row"])
    times = F.array_repeat(F.lit(0), F.coalesce("_times", F.lit(1)).cast("int"))
    return single.unionByName(several).select("_columns", F.explode(times)).select("_columns.*")
