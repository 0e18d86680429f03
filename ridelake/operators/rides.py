"""Ride-order ETL: derive the partition path and ordering field, keep one row per order and day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelake.functions.times import epoch_seconds, partition_path
from ridelake.operators.keyed_table import COPY_ON_WRITE, TableSpec
from ridelake.operators.versions import latest_per_key
from ridelake.sources.csv import RIDE_ORDER_SCHEMA
from ridelake.sources.schema import ddl_schema

DATE_PARTS = ("year", "month", "day")

# Within one export, versions of an order in one day partition are ranked by these, greatest
# first, NULL lowest: the order time, then the fee, then the order and arrival texts.
RIDE_PRECOMBINE = ("ts", "pre_total_fee", "departure_time", "arrive_time")

RIDE_TABLE_SCHEMA = StructType(
    [f for f in RIDE_ORDER_SCHEMA.fields if f.name not in DATE_PARTS]
    + ddl_schema("partitionpath string, ts bigint").fields)

RIDE_TABLE_SPEC = TableSpec(
    record_key="order_id",
    partition_field="partitionpath",
    schema=RIDE_TABLE_SCHEMA,
    precombine=RIDE_PRECOMBINE,
    table_type=COPY_ON_WRITE,
)

# The six columns the ride reports read.
REPORT_COLUMNS = ("product_id", "type", "traffic_type", "pre_total_fee", "start_dest_distance",
                  "departure_time")


def ride_etl(orders: DataFrame) -> DataFrame:
    """Add ``partitionpath`` (date parts joined with '-', unpadded) and ``ts`` (epoch seconds
    of ``departure_time`` read exactly as ``yyyy-MM-dd HH:mm:ss`` UTC, else NULL), and drop
    the date parts. One row per input row."""
    kept = [c for c in orders.columns if c not in DATE_PARTS]
    return orders.select(
        *kept,
        partition_path(*[F.col(c) for c in DATE_PARTS]).alias("partitionpath"),
        epoch_seconds(F.col("departure_time")).alias("ts"),
    )


def ride_table(orders: DataFrame, commit: str, keep: Sequence[str] | None = None) -> DataFrame:
    """The ride table as one commit would store it: ETL, then one row per
    ``(partitionpath, order_id)`` by :data:`RIDE_PRECOMBINE`, stamped with ``commit``.
    ``keep`` names the columns wanted besides those two (default: all)."""
    etl = ride_etl(orders).select(*RIDE_TABLE_SCHEMA.fieldNames())
    reduced = latest_per_key(etl, ["partitionpath", "order_id"], RIDE_PRECOMBINE, keep)
    return reduced.withColumn("_commit_time", F.lit(commit))
