"""Counts of a corpus's words, and the most frequent ones of them for use in every task."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Parts that words of about equal counts are hashed into, to fill up a bounded table.
PARTS = 4096
#: Distinct values that a task counts before it hands their counts on.
HELD = 500_000


def counted(values: Iterator[pa.Array], name: str = "word", most: int = HELD) -> Iterator[pa.RecordBatch]:
    """Counts of the values of many arrays, as ``name`` and ``n``; a value may come more than once.

    About ``most`` distinct values are held at a time, twice as many before they are merged.
    """
    held, size = [], 0

    def merged() -> pa.Table:
        table = pa.concat_tables(held).group_by(name).aggregate([("n", "sum")])
        return table.select([name, "n_sum"]).rename_columns([name, "n"])

    for array in values:
        counts = array.value_counts()
        held.append(pa.table({name: counts.field(0), "n": counts.field(1)}))
        size += len(counts)
        if size > 2 * most:
            held = [merged()]
            size = held[0].num_rows
            if size > most:
                yield from held[0].to_batches()
                held, size = [], 0
    if held:
        yield from merged().to_batches()


def most_frequent(counts: DataFrame, most: int, column: str = "word") -> DataFrame:
    """The ``most`` most frequent words of ``counts`` (``column``, ``n``) at most, and nearly as many.

    Counts are compared by their first three digits. Where words of equal counts do not all fit,
    the hashes of the words decide. Only the numbers of words per count come to the driver.
    """
    scale = F.pow(F.lit(10), F.greatest(F.lit(0), F.length(F.col("n").cast("string")) - 3)).cast("long")
    ranked = counts.withColumn("_step", F.floor(F.col("n") / scale) * scale)
    part = F.pmod(F.xxhash64(column), F.lit(PARTS))
    total, least, parts = 0, None, 0
    for step in ranked.groupBy("_step").count().orderBy(F.desc("_step")).toLocalIterator():
        least = step["_step"]
        if total + step["count"] > most:
            for row in ranked.where(F.col("_step") == least).groupBy(part.alias("part")).count().orderBy("part").collect():
                total += row["count"]
                if total > most:
                    break
                parts = row.part + 1
            break
        total, parts = total + step["count"], PARTS
    if least is None:
        return counts.limit(0)
    return ranked.where((F.col("_step") > least) | ((F.col("_step") == least) & (part < parts))).drop("_step")
