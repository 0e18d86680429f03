"""Binary files written and read by Spark, so that any store Spark can reach holds them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def write_files(contents: DataFrame, path: str, last_byte: str = "\n") -> None:
    """Write each row's binary ``content`` as one file of a new folder.

    Every file ends with ``last_byte``, which is added to the content. File names sort in the
    order of the partitions and of the rows within them.
    """
    (contents.select(F.col("content").cast("string").alias("value"))
     .write.option("lineSep", last_byte).option("maxRecordsPerFile", 1).text(path))


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per non-empty file: ``path``, ``length`` and binary ``content``."""
    return (spark.read.format("binaryFile").load(path)
            .where("length > 0").select("path", "length", "content"))
