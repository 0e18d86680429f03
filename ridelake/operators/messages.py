"""Order messages: decode the record envelope, parse the JSON payload, derive order rows.

A record has the envelope of a message-topic consumer: ``key`` and ``value`` bytes plus
``topic``, ``partition``, ``offset``, ``timestamp`` and ``timestamp_type``. The value is a
JSON object written by the order producer. Every function here is a column projection or
filter, usable unchanged on a batch DataFrame and on a streaming one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.text import has_visible_text
from ridelake.functions.times import day_prefix, parse_millis_utc
from ridelake.operators.keyed_table import MERGE_ON_READ, EVENT_TIME, TableSpec
from ridelake.sources.json import with_parsed_json
from ridelake.sources.schema import ddl_schema

# Envelope of one fetched record.
ENVELOPE_SCHEMA = ddl_schema(
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    "timestamp_type int")

# Producer payload fields, all read as text; a JSON number gives its shortest decimal text.
PAYLOAD_TEXT_SCHEMA = ddl_schema(
    "orderId string, userId string, orderTime string, ip string, orderMoney string, "
    "orderStatus string, note string")

POSITION_COLUMNS = ("topic", "partition", "offset", "timestamp")

# One typed order row per record, in output order.
ORDER_ROW_SCHEMA = ddl_schema(
    "order_id string, topic string, partition int, offset bigint, timestamp timestamp, "
    "user_id string, order_time string, ip string, order_money string, order_status string, "
    "ts timestamp, day string")

# Keyed order table: one row per (day, order_id); the greatest event time wins, then the
# later create time, then the greater topic partition and offset.
ORDER_TABLE_SPEC = TableSpec(
    record_key="order_id",
    partition_field="day",
    schema=ORDER_ROW_SCHEMA,
    precombine=("ts", "timestamp", "partition", "offset"),
    table_type=MERGE_ON_READ,
    ordering=EVENT_TIME,
    event_order=("ts", "timestamp", "partition", "offset"),
)

QUARANTINE_SCHEMA = ddl_schema("partition int, offset bigint, reason string, raw_value string")


def decode(records: DataFrame) -> DataFrame:
    """Key and value decoded as UTF-8 text, byte for byte, with the record's position."""
    return records.select(
        F.col("key").cast("string").alias("order_id"),
        F.col("value").cast("string").alias("message"),
        *POSITION_COLUMNS,
    )


def keep_visible_keys(decoded: DataFrame) -> DataFrame:
    """Records whose key holds a character above U+0020; NULL and blank keys are dropped."""
    return decoded.where(has_visible_text(F.col("order_id")))


def _with_payload(records: DataFrame) -> DataFrame:
    return with_parsed_json(records, F.col("value").cast("string"), PAYLOAD_TEXT_SCHEMA)


def parse_payload(records: DataFrame) -> DataFrame:
    """Typed payload of every record with a value; ``malformed`` flags non-object values."""
    payload = F.col("_record")
    return _with_payload(records.where(F.col("value").isNotNull())).select(
        "partition", "offset",
        F.col("_malformed").alias("malformed"),
        payload["orderId"].alias("order_id"),
        payload["userId"].alias("user_id"),
        payload["orderTime"].alias("order_time"),
        payload["ip"].alias("ip"),
        decimal_number(payload["orderMoney"]).alias("order_money"),
        payload["orderStatus"].try_cast("int").alias("order_status"),
        payload["note"].alias("note"),
    )


def _order_columns(records: DataFrame) -> DataFrame:
    key_text = F.col("key").cast("string")
    payload = F.col("_record")
    order_time = payload["orderTime"]
    return _with_payload(records).select(
        F.coalesce(key_text, payload["orderId"]).alias("order_id"),
        *POSITION_COLUMNS,
        payload["userId"].alias("user_id"),
        order_time.alias("order_time"),
        payload["ip"].alias("ip"),
        payload["orderMoney"].alias("order_money"),
        payload["orderStatus"].alias("order_status"),
        parse_millis_utc(order_time).alias("ts"),
        day_prefix(order_time).alias("day"),
        payload["orderId"].alias("_payload_id"),
        F.col("value").isNull().alias("_no_value"),
        "_malformed",
        F.col("value").cast("string").alias("_raw_value"),
    )


def order_rows(records: DataFrame) -> DataFrame:
    """One typed order row per record.

    ``order_id`` is the key text, or the payload's ``orderId`` when the key is NULL. The
    five payload fields stay text (NULL when the value is not one JSON object); ``ts`` is
    ``orderTime`` read exactly as ``yyyy-MM-dd HH:mm:ss.SSS`` UTC and ``day`` its first 10
    characters.
    """
    return _order_columns(records).select(*ORDER_ROW_SCHEMA.fieldNames())


def rejection_reason() -> Column:
    """Why the order table cannot take a row of :func:`_order_columns`, NULL if it can."""
    return (F.when(F.col("_no_value"), F.lit("no_value"))
            .when(F.col("_malformed"), F.lit("bad_json"))
            .when(~has_visible_text(F.col("order_id")), F.lit("no_key"))
            .when(F.col("ts").isNull(), F.lit("bad_order_time")))


def classify(records: DataFrame) -> DataFrame:
    """Order rows plus ``_reason`` (NULL when accepted) and ``_raw_value``."""
    return _order_columns(records).withColumn("_reason", rejection_reason())


def accepted_rows(records: DataFrame) -> DataFrame:
    """Order rows the order table takes: visible order id and a parsable order time."""
    return order_rows(records).where(has_visible_text(F.col("order_id")) & F.col("ts").isNotNull())


def quarantined(records: DataFrame) -> DataFrame:
    """Records the order table rejects, with the first reason that applies."""
    c = classify(records)
    return c.where(F.col("_reason").isNotNull()).select(
        "partition", "offset", F.col("_reason").alias("reason"), F.col("_raw_value").alias("raw_value"))


def decimal_number(text: Column) -> Column:
    """Text holding a decimal number, with or without an exponent, as a double; NULL for any other text."""
    return F.when(text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), text.try_cast("double"))


def money(text: Column) -> Column:
    """Order money text read as a decimal number (NULL if it is not one)."""
    return text.try_cast("decimal(38,10)")
