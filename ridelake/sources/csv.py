"""Headered, comma-separated text: the ride-order export format.

The export is read with an explicit schema (the order bean's types). Inferring types from
the text is only a fallback: it costs an extra pass over the data and turns ``05`` into 5
and date-times into timestamps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from ridelake.sources.schema import ddl_schema

# Columns and types of one ride-order line, in export order.
RIDE_ORDER_SCHEMA = ddl_schema(
    "order_id bigint, product_id int, city_id string, district string, county string, "
    "type int, combo_type int, traffic_type int, passenger_count int, driver_product_id int, "
    "start_dest_distance double, arrive_time string, departure_time string, "
    "pre_total_fee double, normal_time string, product_level int, dest_lng double, "
    "dest_lat double, starting_lng double, starting_lat double, year int, month int, day int"
)

_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = RIDE_ORDER_SCHEMA,
             infer: bool = False, line_breaks: bool = True) -> DataFrame:
    """Read headered CSV files at ``path``.

    With a schema (the default is the ride-order schema) values are typed as declared and
    the header only names columns. With ``schema=None`` types are inferred, which needs a
    full extra pass. Quoted fields may hold commas, quotes (doubled) and line breaks.

    A file whose fields may hold line breaks is read by one task from start to end, so such exports
    should come as many files of at most a few GB each. With ``line_breaks=False``, for exports
    without them, Spark splits files of any size over many tasks.
    """
    reader = spark.read.options(**_CSV_OPTIONS).option("mode", "PERMISSIVE").option("multiLine", line_breaks)
    if schema is None or infer:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema).option("enforceSchema", "false")
    return reader.csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headered CSV with the same quoting rules that ``read_csv`` expects."""
    (df.write.mode("errorifexists").options(**_CSV_OPTIONS)
       .option("quoteAll", "false").csv(path))
