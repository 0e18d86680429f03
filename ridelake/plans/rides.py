"""Ride-order jobs: load the export into the ride table and report on it.

The ride table is the export after ETL, reduced to one row per ``(partitionpath,
order_id)`` and stamped with its commit (see :func:`ridelake.operators.rides.ride_table`).
``ride_ingest`` stores it as a keyed copy-on-write table; the reports compute over the
same table definition, reading the export directly, so a report is one Spark job with
partial aggregation before its single shuffle.

Every public function here takes ``(spark, data_dir)`` where ``data_dir`` holds
``ride_orders.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.bands import DISTANCE_BANDS, FEE_BANDS, band_counts, outside_bands
from ridelake.functions.labels import (
    PRODUCT_LABELS,
    SQL_TRAFFIC_LABELS,
    TIMELINESS_LABELS,
    TRAFFIC_LABELS,
    TRAFFIC_UNKNOWN,
    label_product,
    label_timeliness,
    label_traffic,
    label_weekday,
)
from ridelake.functions.times import epoch_hour, epoch_weekday, parse_seconds_utc
from ridelake.operators.keyed_table import KeyedTable
from ridelake.operators.rides import REPORT_COLUMNS, RIDE_TABLE_SPEC, ride_etl, ride_table
from ridelake.session import new_work_dir, unique_name
from ridelake.sources.csv import RIDE_ORDER_SCHEMA, read_csv
from ridelake.sources.tables import load_table
from ridelake.streaming.orders import next_instant

# Commit instant of the ride table when the caller gives none.
DEFAULT_RIDE_COMMIT = "20240101000000000"

RIDE_VIEW = "ride_table"  # prefix of the per-run view name


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "ride_orders")


def _table(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The ride table with its key and ``columns``: a report shuffles only what it counts."""
    return ride_table(_orders(spark, data_dir), DEFAULT_RIDE_COMMIT, columns)


def current_rides(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """``order_id``, ``partitionpath`` and ``columns`` of the ride table that the export gives."""
    return _table(spark, data_dir, *columns)


# ---------------------------------------------------------------- ETL, ingest, table reads

def ride_etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export line with ``partitionpath`` and ``ts`` derived and the date parts dropped."""
    return ride_etl(_orders(spark, data_dir))


def ingest_rides(spark: SparkSession, orders: DataFrame, table_path: str,
                 commit: str | None = None) -> KeyedTable:
    """Store ride orders as a keyed ride table, replacing any earlier contents.

    Lines without a readable order id are kept in the table's quarantine. Without ``commit``, a
    new table starts at a fixed instant and a stored one gets an instant after its latest.

    One overwrite commit: ETL, one row per ``(partitionpath, order_id)``, one folder per
    ``partitionpath`` value. Returns the table; read it with ``snapshot()``.
    """
    table = KeyedTable(orders.sparkSession, table_path, RIDE_TABLE_SPEC)
    latest = table.latest_instant()
    commit = commit or (DEFAULT_RIDE_COMMIT if latest is None else next_instant(latest))
    table.commit(ride_etl(orders), commit, "overwrite", latest=latest or "")
    return table


def stored_rides(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows of a stored ride table. Every ``*_report`` function takes them, and then reads
    only the columns it counts instead of the raw export."""
    return KeyedTable(spark, table_path, RIDE_TABLE_SPEC).snapshot()


def ride_ingest(spark: SparkSession, data_dir: str, commit: str | None = None) -> DataFrame:
    """Load the export into a new ride table and return the table as read back from storage."""
    table = ingest_rides(spark, _orders(spark, data_dir), new_work_dir(spark, "ride-table"), commit)
    return table.snapshot()


def ride_ingest_csv(spark: SparkSession, csv_path: str, table_path: str,
                    commit: str | None = None) -> KeyedTable:
    """The whole batch load: headered CSV export (read with the order schema) -> ETL ->
    keyed ride table replacing earlier contents."""
    return ingest_rides(spark, read_csv(spark, csv_path, RIDE_ORDER_SCHEMA), table_path, commit)


def ride_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six report columns of every ride-table row."""
    return _table(spark, data_dir, *REPORT_COLUMNS).select(*REPORT_COLUMNS)


def ride_table_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the number of ride-table rows (0 when empty)."""
    return _table(spark, data_dir).agg(F.count(F.lit(1)).alias("rows"))


def ride_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per stored ``partitionpath`` folder of a freshly ingested ride table."""
    table = ingest_rides(spark, _orders(spark, data_dir), new_work_dir(spark, "ride-table"))
    return table.snapshot().groupBy("partitionpath").agg(F.count(F.lit(1)).alias("rows"))


def ride_order_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product, timeliness, traffic and weekday labels of every ride-table row."""
    t = _table(spark, data_dir, "product_id", "type", "traffic_type", "ts")
    return t.select(
        "order_id", "partitionpath",
        label_product(F.col("product_id")).alias("product_label"),
        label_timeliness(F.col("type")).alias("timeliness_label"),
        label_traffic(F.col("traffic_type")).alias("traffic_label"),
        label_weekday(epoch_weekday(F.col("ts"))).alias("weekday"),
    )


# ---------------------------------------------------------------- the six reports

def _weekday_of_departure(rides: DataFrame) -> DataFrame:
    seconds = F.unix_seconds(parse_seconds_utc(F.col("departure_time")))
    return rides.withColumn("_weekday", epoch_weekday(seconds))


def product_report(rides: DataFrame, strict: bool = False) -> DataFrame:
    """Orders per product code, labelled after grouping (so each unmapped code is its own row)."""
    counts = rides.groupBy("product_id").agg(F.count(F.lit(1)).alias("total"))
    return counts.select(label_product(F.col("product_id"), strict).alias("order_type"), "total")


def timeliness_report(rides: DataFrame, strict: bool = False) -> DataFrame:
    """Orders per timeliness code, labelled after grouping."""
    counts = rides.groupBy("type").agg(F.count(F.lit(1)).alias("total"))
    return counts.select(label_timeliness(F.col("type"), strict).alias("order_realtime"), "total")


def traffic_report(rides: DataFrame) -> DataFrame:
    """Orders per traffic code, labelled after grouping: each unknown code is its own row."""
    counts = rides.groupBy("traffic_type").agg(F.count(F.lit(1)).alias("total"))
    return counts.select(label_traffic(F.col("traffic_type")).alias("traffic_type"), "total")


def weekday_report(rides: DataFrame) -> DataFrame:
    """Orders per weekday of departure; unparsable times form the NULL weekday."""
    counts = _weekday_of_departure(rides).groupBy("_weekday").agg(F.count(F.lit(1)).alias("total"))
    return counts.select(label_weekday(F.col("_weekday")).alias("week"), "total")


def price_report(rides: DataFrame) -> DataFrame:
    """One row of order counts per fee band; gaps, negatives and NULL count nowhere."""
    return rides.agg(*band_counts(F.col("pre_total_fee"), FEE_BANDS))


def distance_report(rides: DataFrame) -> DataFrame:
    """One row of order counts per distance band in metres."""
    return rides.agg(*band_counts(F.col("start_dest_distance"), DISTANCE_BANDS))


def report_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_report(_table(spark, data_dir, "product_id"))


def report_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeliness_report(_table(spark, data_dir, "type"))


def report_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic_report(_table(spark, data_dir, "traffic_type"))


def report_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekday_report(_table(spark, data_dir, "departure_time"))


def report_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_report(_table(spark, data_dir, "pre_total_fee"))


def report_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return distance_report(_table(spark, data_dir, "start_dest_distance"))


def stacked_reports(projection: DataFrame) -> DataFrame:
    """The six reports as ``(report, label, total)`` rows over one projection."""

    def labelled(name: str, df: DataFrame, label: str) -> DataFrame:
        return df.select(F.lit(name).alias("report"), F.col(label).alias("label"),
                         F.col("total").cast("bigint").alias("total"))

    def banded(name: str, df: DataFrame, bands) -> DataFrame:
        pairs = ", ".join(f"'{b[0]}', `{b[0]}`" for b in bands)
        return df.selectExpr(f"'{name}' AS report",
                             f"stack({len(bands)}, {pairs}) AS (label, total)") \
                 .select("report", "label", F.col("total").cast("bigint").alias("total"))

    return (labelled("product", product_report(projection), "order_type")
            .unionByName(labelled("timeliness", timeliness_report(projection), "order_realtime"))
            .unionByName(labelled("traffic", traffic_report(projection), "traffic_type"))
            .unionByName(labelled("weekday", weekday_report(projection), "week"))
            .unionByName(banded("price", price_report(projection), FEE_BANDS))
            .unionByName(banded("distance", distance_report(projection), DISTANCE_BANDS)))


def ride_report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, then run the six reports over one cached read of the stored ride table.

    The six-column projection is cached (memory, spilling to disk) for the six reports;
    the small stacked result is checkpointed to the shared checkpoint folder, and the
    cache is released before returning.
    """
    table = ingest_rides(spark, _orders(spark, data_dir), new_work_dir(spark, "ride-table"))
    projection = table.snapshot().select(*REPORT_COLUMNS).persist()
    try:
        result = stacked_reports(projection).checkpoint(eager=True)
    finally:
        projection.unpersist()
    return result


# ---------------------------------------------------------------- reports written in SQL

def _case_sql(column: str, labels: dict[int, str], default: str | None) -> str:
    whens = " ".join(f"WHEN {code} THEN '{label}'" for code, label in labels.items())
    tail = f" ELSE '{default}'" if default is not None else ""
    return f"CASE {column} {whens}{tail} END"


def _label_report_sql(code: str, label: str, labels: dict[int, str], default: str | None) -> str:
    """Orders per value of ``code``, with its label in column ``label``."""
    return (f"SELECT {_case_sql(code, labels, default)} AS {label}, count(*) AS total "
            f"FROM {{table}} GROUP BY {code}")


PRODUCT_REPORT_SQL = _label_report_sql("product_id", "order_type", PRODUCT_LABELS, None)
TIMELINESS_REPORT_SQL = _label_report_sql("type", "order_type", TIMELINESS_LABELS, None)
TRAFFIC_REPORT_SQL = _label_report_sql("traffic_type", "traffic_type", SQL_TRAFFIC_LABELS, TRAFFIC_UNKNOWN)


def _band_sql(column: str, name: str, low: float, high: float | None) -> str:
    inside = f"{column} > {low}" if high is None else f"{column} BETWEEN {low} AND {high}"
    return f"sum(if({inside}, 1, 0)) AS `{name.replace('+', '_')}`"


# One row of order counts per fee band; SQL names the open band with an underscore.
PRICE_REPORT_SQL = f"SELECT {', '.join(_band_sql('pre_total_fee', *band) for band in FEE_BANDS)} FROM {{table}}"


def _sql_over_table(spark: SparkSession, data_dir: str, sql: str, *columns: str) -> DataFrame:
    view = unique_name(RIDE_VIEW)
    _table(spark, data_dir, *columns).createOrReplaceTempView(view)
    result = spark.sql(sql.format(table=view))
    spark.catalog.dropTempView(view)  # the query is analysed; the name is no longer needed
    return result


def sql_report_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sql_over_table(spark, data_dir, PRODUCT_REPORT_SQL, "product_id")


def sql_report_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sql_over_table(spark, data_dir, TIMELINESS_REPORT_SQL, "type")


def sql_report_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sql_over_table(spark, data_dir, TRAFFIC_REPORT_SQL, "traffic_type")


def sql_report_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sql_over_table(spark, data_dir, PRICE_REPORT_SQL, "pre_total_fee")


# ---------------------------------------------------------------- further ride reports

def ride_city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, fee total and mean, and the premium share per city.

    One city holds a large share of rows; the aggregation is partial before the shuffle,
    so that city reaches the reducer as one partial row per map task.
    """
    t = _table(spark, data_dir, "city_id", "product_id", "pre_total_fee")
    premium = F.when(F.col("product_id").isin(1, 2), F.lit(1.0)).otherwise(F.lit(0.0))
    return t.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("pre_total_fee").alias("fee_total"),
        F.avg("pre_total_fee").alias("fee_avg"),
        F.avg(premium).alias("premium_share"),
    )


def ride_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, fee total, mean distance and reserved orders per day partition."""
    t = _table(spark, data_dir, "pre_total_fee", "start_dest_distance", "type")
    return t.groupBy("partitionpath").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("pre_total_fee").alias("fee_total"),
        F.avg("start_dest_distance").alias("distance_avg"),
        F.count(F.when(F.col("type") == 1, F.lit(1))).alias("reserved"),
    )


def ride_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and mean fee per UTC hour of departure and timeliness."""
    t = _table(spark, data_dir, "ts", "type", "pre_total_fee")
    return t.groupBy(epoch_hour(F.col("ts")).alias("hour"), F.col("type")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("pre_total_fee").alias("fee_avg"),
    )


def ride_weekday_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per weekday of departure and product code."""
    t = _weekday_of_departure(_table(spark, data_dir, "departure_time", "product_id"))
    counts = t.groupBy("_weekday", "product_id").agg(F.count(F.lit(1)).alias("total"))
    return counts.select(label_weekday(F.col("_weekday")).alias("week"), "product_id", "total")


def ride_supply_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups against drop-offs per UTC hour of day and map cell of a tenth of a degree.

    A negative balance shows where drivers run short. A ride ends ``normal_time`` minutes after
    its departure; ends without a time or a position (NULL, NaN or 0, 0) are left out.
    """
    rides = _table(spark, data_dir, "ts", "starting_lng", "starting_lat", "dest_lng", "dest_lat", "normal_time")
    minutes = F.when(F.col("normal_time").rlike(r"\A[0-9]+(\.[0-9]+)?\z"),
                     F.col("normal_time").try_cast("decimal(30,18)"))
    arrival = F.col("ts") + F.floor(minutes * F.lit(60).cast("decimal(2,0)")).cast("bigint")

    def end(time: Column, lng: str, lat: str, pickup: int) -> Column:
        return F.struct(time.alias("time"), F.col(lng).alias("lng"), F.col(lat).alias("lat"),
                        F.lit(pickup).alias("pickup"))

    ends = rides.select(F.explode(F.array(end(F.col("ts"), "starting_lng", "starting_lat", 1),
                                          end(arrival, "dest_lng", "dest_lat", 0))).alias("end")).select("end.*")
    placed = ends.where("time is not null and lng is not null and lat is not null and not isnan(lng) "
                        "and not isnan(lat) and not (lng = 0 and lat = 0)")
    pickups, rows = F.sum("pickup"), F.count(F.lit(1))
    return placed.groupBy(
        epoch_hour(F.col("time")).cast("int").alias("hour"), F.floor(F.col("lng") * 10).cast("int").alias("cell_lng"),
        F.floor(F.col("lat") * 10).cast("int").alias("cell_lat")).agg(
        pickups.alias("pickups"), (rows - pickups).alias("dropoffs"), (rows - 2 * pickups).alias("balance"))


def ride_fee_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate fee median, 90th and 99th percentile per product code.

    ``percentile_approx`` keeps a mergeable sketch per group, so it aggregates partially
    before the shuffle; its rank error is at most ``n / accuracy``.
    """
    t = _table(spark, data_dir, "product_id", "pre_total_fee").where(F.col("pre_total_fee").isNotNull())
    q = F.percentile_approx("pre_total_fee", [0.5, 0.9, 0.99], accuracy)
    return t.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "product_id", "n",
        F.col("_q")[0].alias("fee_p50"), F.col("_q")[1].alias("fee_p90"), F.col("_q")[2].alias("fee_p99"))


def quality_checks(raw: DataFrame) -> DataFrame:
    """Defect counts of a raw ride-order export, one row per check, always all eight.

    One scan: the export is grouped into distinct lines with their repeat count (copies
    combine map-side, however many there are), every row-level check is counted on the
    distinct lines weighted by that count, and distinct order ids come from the lines.
    """
    dep_bad = parse_seconds_utc(F.col("departure_time")).isNull()
    product_bad = ~F.coalesce(F.col("product_id").isin(1, 2, 3, 4), F.lit(False))
    type_bad = ~F.coalesce(F.col("type").isin(0, 1), F.lit(False))
    traffic_bad = ~F.coalesce(F.col("traffic_type").isin(0, 1, 2, 3, 4, 5, 6, 302), F.lit(False))
    checks = {
        "bad_departure_time": dep_bad,
        "unmapped_product": product_bad,
        "unmapped_type": type_bad,
        "unmapped_traffic": traffic_bad,
        "fee_outside_buckets": outside_bands(F.col("pre_total_fee"), FEE_BANDS),
        "distance_outside_buckets": outside_bands(F.col("start_dest_distance"), DISTANCE_BANDS),
    }
    lines = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_order = lines.groupBy("order_id").agg(
        F.sum("_n").alias("_n"),
        F.count(F.lit(1)).alias("_lines"),
        *[F.sum(F.when(cond, F.col("_n")).otherwise(F.lit(0))).alias(name) for name, cond in checks.items()])
    totals = per_order.agg(
        F.sum("_n").alias("_rows"), F.sum("_lines").alias("_lines"), F.count(F.lit(1)).alias("_orders"),
        *[F.sum(name).alias(name) for name in checks])
    names = ["repeated_line", "repeated_order", *checks]
    counted = totals.select(
        (F.col("_rows") - F.col("_lines")).alias("repeated_line"),
        (F.col("_rows") - F.col("_orders")).alias("repeated_order"),
        *checks)
    pairs = ", ".join(f"'{c}', CAST(coalesce({c}, 0) AS BIGINT)" for c in names)
    return counted.selectExpr(f"stack({len(names)}, {pairs}) AS (check, rows)")


def ride_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defects of the raw export by kind, before loading."""
    return quality_checks(_orders(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each statement below states a query's result over the table ``ride_orders`` in DuckDB's
# dialect; the tests compare the Spark jobs with them.

RIDE_TABLE_REFERENCE_SQL = r"""
WITH etl AS (
  SELECT * EXCLUDE (year, month, day),
         concat_ws('-', year, month, day) AS partitionpath,
         CASE WHEN regexp_full_match(departure_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN epoch(try_strptime(departure_time, '%Y-%m-%d %H:%M:%S'))::BIGINT END AS ts
  FROM ride_orders),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY partitionpath, order_id
            ORDER BY ts DESC NULLS LAST, pre_total_fee DESC NULLS LAST,
                     departure_time DESC NULLS LAST, arrive_time DESC NULLS LAST,
                     product_id DESC NULLS LAST, city_id DESC NULLS LAST, district DESC NULLS LAST,
                     county DESC NULLS LAST, type DESC NULLS LAST, combo_type DESC NULLS LAST,
                     traffic_type DESC NULLS LAST, passenger_count DESC NULLS LAST,
                     driver_product_id DESC NULLS LAST, start_dest_distance DESC NULLS LAST,
                     normal_time DESC NULLS LAST, product_level DESC NULLS LAST,
                     dest_lng DESC NULLS LAST, dest_lat DESC NULLS LAST,
                     starting_lng DESC NULLS LAST, starting_lat DESC NULLS LAST) AS rn
  FROM etl)
SELECT * EXCLUDE (rn), '20240101000000000' AS _commit_time FROM ranked WHERE rn = 1
"""


def _over_ride_table(body: str) -> str:
    return f"WITH ride AS ({RIDE_TABLE_REFERENCE_SQL}) {body}"


_WEEKDAY_SQL = ("CASE WHEN ts IS NULL THEN NULL ELSE "
                "['星期日','星期一','星期二','星期三','星期四','星期五','星期六']"
                "[dayofweek(make_timestamp(ts * 1000000)) + 1] END")

RIDE_ETL_REFERENCE_SQL = r"""
SELECT * EXCLUDE (year, month, day),
       concat_ws('-', year, month, day) AS partitionpath,
       CASE WHEN regexp_full_match(departure_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN epoch(try_strptime(departure_time, '%Y-%m-%d %H:%M:%S'))::BIGINT END AS ts
FROM ride_orders
"""

RIDE_INGEST_REFERENCE_SQL = RIDE_TABLE_REFERENCE_SQL

RIDE_PROJECTION_REFERENCE_SQL = _over_ride_table(
    "SELECT product_id, type, traffic_type, pre_total_fee, start_dest_distance, departure_time FROM ride")

RIDE_TABLE_COUNT_REFERENCE_SQL = _over_ride_table("SELECT count(*) AS rows FROM ride")

RIDE_PARTITION_COUNTS_REFERENCE_SQL = _over_ride_table(
    "SELECT partitionpath, count(*) AS rows FROM ride GROUP BY partitionpath")

RIDE_ORDER_LABELS_REFERENCE_SQL = _over_ride_table(
    "SELECT order_id, partitionpath, "
    f"{_case_sql('product_id', PRODUCT_LABELS, None)} AS product_label, "
    f"{_case_sql('type', TIMELINESS_LABELS, None)} AS timeliness_label, "
    "CASE WHEN traffic_type IS NULL THEN NULL ELSE "
    f"{_case_sql('traffic_type', TRAFFIC_LABELS, TRAFFIC_UNKNOWN)} END AS traffic_label, "
    f"{_WEEKDAY_SQL} AS weekday FROM ride")

PRODUCT_REPORT_REFERENCE_SQL = _over_ride_table(
    f"SELECT {_case_sql('product_id', PRODUCT_LABELS, None)} AS order_type, count(*)::BIGINT AS total "
    "FROM ride GROUP BY product_id")

TIMELINESS_REPORT_REFERENCE_SQL = _over_ride_table(
    f"SELECT {_case_sql('type', TIMELINESS_LABELS, None)} AS order_realtime, count(*)::BIGINT AS total "
    "FROM ride GROUP BY type")

SQL_TIMELINESS_REPORT_REFERENCE_SQL = _over_ride_table(
    f"SELECT {_case_sql('type', TIMELINESS_LABELS, None)} AS order_type, count(*)::BIGINT AS total "
    "FROM ride GROUP BY type")

TRAFFIC_REPORT_REFERENCE_SQL = _over_ride_table(
    "SELECT CASE WHEN traffic_type IS NULL THEN NULL ELSE "
    f"{_case_sql('traffic_type', TRAFFIC_LABELS, TRAFFIC_UNKNOWN)} END AS traffic_type, "
    "count(*)::BIGINT AS total FROM ride GROUP BY ride.traffic_type")

SQL_TRAFFIC_REPORT_REFERENCE_SQL = _over_ride_table(
    f"SELECT {_case_sql('traffic_type', SQL_TRAFFIC_LABELS, TRAFFIC_UNKNOWN)} AS traffic_type, "
    "count(*)::BIGINT AS total FROM ride GROUP BY ride.traffic_type")

WEEKDAY_REPORT_REFERENCE_SQL = _over_ride_table(
    f"SELECT {_WEEKDAY_SQL} AS week, count(*)::BIGINT AS total FROM ride GROUP BY 1")

PRICE_REPORT_REFERENCE_SQL = _over_ride_table(
    "SELECT sum(CASE WHEN pre_total_fee BETWEEN 0 AND 15 THEN 1 ELSE 0 END)::BIGINT AS \"0_15\", "
    "sum(CASE WHEN pre_total_fee BETWEEN 16 AND 30 THEN 1 ELSE 0 END)::BIGINT AS \"16_30\", "
    "sum(CASE WHEN pre_total_fee BETWEEN 31 AND 50 THEN 1 ELSE 0 END)::BIGINT AS \"31_50\", "
    "sum(CASE WHEN pre_total_fee BETWEEN 51 AND 100 THEN 1 ELSE 0 END)::BIGINT AS \"51_100\", "
    "sum(CASE WHEN pre_total_fee > 100 THEN 1 ELSE 0 END)::BIGINT AS \"100_\" FROM ride")

CITY_REPORT_REFERENCE_SQL = _over_ride_table(
    "SELECT city_id, count(*)::BIGINT AS orders, sum(pre_total_fee) AS fee_total, "
    "avg(pre_total_fee) AS fee_avg, "
    "avg(CASE WHEN product_id IN (1, 2) THEN 1.0 ELSE 0.0 END)::DOUBLE AS premium_share "
    "FROM ride GROUP BY city_id")

DAILY_SUMMARY_REFERENCE_SQL = _over_ride_table(
    "SELECT partitionpath, count(*)::BIGINT AS orders, sum(pre_total_fee) AS fee_total, "
    "avg(start_dest_distance) AS distance_avg, count(*) FILTER (WHERE type = 1)::BIGINT AS reserved "
    "FROM ride GROUP BY partitionpath")

HOURLY_DEMAND_REFERENCE_SQL = _over_ride_table(
    "SELECT CASE WHEN ts IS NULL THEN NULL ELSE hour(make_timestamp(ts * 1000000)) END::INTEGER AS hour, "
    "type, count(*)::BIGINT AS orders, avg(pre_total_fee) AS fee_avg FROM ride GROUP BY 1, 2")

WEEKDAY_PRODUCT_REFERENCE_SQL = _over_ride_table(
    f"SELECT {_WEEKDAY_SQL} AS week, product_id, count(*)::BIGINT AS total FROM ride GROUP BY 1, 2")

SUPPLY_BALANCE_REFERENCE_SQL = _over_ride_table(r"""
, ends AS (
  SELECT ts AS t, starting_lng AS lng, starting_lat AS lat, 1 AS pickup FROM ride
  UNION ALL
  SELECT ts + CASE WHEN regexp_full_match(normal_time, '[0-9]+(\.[0-9]+)?')
                   THEN floor(try_cast(normal_time AS DECIMAL(24, 12)) * 60::DECIMAL(2, 0)) END::BIGINT,
         dest_lng, dest_lat, 0 FROM ride)
SELECT (((t % 86400 + 86400) % 86400) // 3600)::INTEGER AS hour, floor(lng * 10)::INTEGER AS cell_lng,
       floor(lat * 10)::INTEGER AS cell_lat, sum(pickup)::BIGINT AS pickups, sum(1 - pickup)::BIGINT AS dropoffs,
       sum(1 - 2 * pickup)::BIGINT AS balance
FROM ends WHERE t IS NOT NULL AND lng IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lng) AND NOT isnan(lat)
          AND NOT (lng = 0 AND lat = 0) GROUP BY 1, 2, 3""")

QUALITY_REPORT_REFERENCE_SQL = r"""
WITH r AS (SELECT * FROM ride_orders),
c AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE NOT coalesce(regexp_full_match(departure_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                         AND try_strptime(departure_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)) AS dep,
    count(*) FILTER (WHERE NOT coalesce(product_id IN (1, 2, 3, 4), false)) AS prod,
    count(*) FILTER (WHERE NOT coalesce(type IN (0, 1), false)) AS typ,
    count(*) FILTER (WHERE NOT coalesce(traffic_type IN (0, 1, 2, 3, 4, 5, 6, 302), false)) AS traf,
    count(*) FILTER (WHERE NOT coalesce(pre_total_fee BETWEEN 0 AND 15 OR pre_total_fee BETWEEN 16 AND 30
        OR pre_total_fee BETWEEN 31 AND 50 OR pre_total_fee BETWEEN 51 AND 100 OR pre_total_fee > 100, false)) AS fee,
    count(*) FILTER (WHERE NOT coalesce(start_dest_distance BETWEEN 0 AND 10000
        OR start_dest_distance BETWEEN 10001 AND 20000 OR start_dest_distance BETWEEN 20001 AND 30000
        OR start_dest_distance BETWEEN 30001 AND 50000 OR start_dest_distance > 50001, false)) AS dist,
    count(DISTINCT order_id) AS orders
  FROM r),
d AS (SELECT count(*) AS lines FROM (SELECT DISTINCT * FROM r))
SELECT * FROM (VALUES
  ('repeated_line', (SELECT n FROM c) - (SELECT lines FROM d)),
  ('repeated_order', (SELECT n - orders FROM c)),
  ('bad_departure_time', (SELECT dep FROM c)),
  ('unmapped_product', (SELECT prod FROM c)),
  ('unmapped_type', (SELECT typ FROM c)),
  ('unmapped_traffic', (SELECT traf FROM c)),
  ('fee_outside_buckets', (SELECT fee FROM c)),
  ('distance_outside_buckets', (SELECT dist FROM c))) AS t("check", rows)
"""

_FEE_BANDS_SQL = (
    "sum(CASE WHEN pre_total_fee BETWEEN 0 AND 15 THEN 1 ELSE 0 END)::BIGINT AS \"0_15\", "
    "sum(CASE WHEN pre_total_fee BETWEEN 16 AND 30 THEN 1 ELSE 0 END)::BIGINT AS \"16_30\", "
    "sum(CASE WHEN pre_total_fee BETWEEN 31 AND 50 THEN 1 ELSE 0 END)::BIGINT AS \"31_50\", "
    "sum(CASE WHEN pre_total_fee BETWEEN 51 AND 100 THEN 1 ELSE 0 END)::BIGINT AS \"51_100\", "
    "sum(CASE WHEN pre_total_fee > 100 THEN 1 ELSE 0 END)::BIGINT AS \"100+\"")

_DISTANCE_BANDS_SQL = (
    "sum(CASE WHEN start_dest_distance BETWEEN 0 AND 10000 THEN 1 ELSE 0 END)::BIGINT AS \"0_10\", "
    "sum(CASE WHEN start_dest_distance BETWEEN 10001 AND 20000 THEN 1 ELSE 0 END)::BIGINT AS \"10_20\", "
    "sum(CASE WHEN start_dest_distance BETWEEN 20001 AND 30000 THEN 1 ELSE 0 END)::BIGINT AS \"20_30\", "
    "sum(CASE WHEN start_dest_distance BETWEEN 30001 AND 50000 THEN 1 ELSE 0 END)::BIGINT AS \"30_50\", "
    "sum(CASE WHEN start_dest_distance > 50001 THEN 1 ELSE 0 END)::BIGINT AS \"50+\"")

PRICE_BANDS_REFERENCE_SQL = _over_ride_table(f"SELECT {_FEE_BANDS_SQL} FROM ride")

DISTANCE_BANDS_REFERENCE_SQL = _over_ride_table(f"SELECT {_DISTANCE_BANDS_SQL} FROM ride")

REPORT_SUITE_REFERENCE_SQL = _over_ride_table(f"""
SELECT 'product' AS report, {_case_sql('product_id', PRODUCT_LABELS, None)} AS label, count(*)::BIGINT AS total
FROM ride GROUP BY product_id
UNION ALL
SELECT 'timeliness', {_case_sql('type', TIMELINESS_LABELS, None)}, count(*)::BIGINT FROM ride GROUP BY type
UNION ALL
SELECT 'traffic', CASE WHEN traffic_type IS NULL THEN NULL ELSE
       {_case_sql('traffic_type', TRAFFIC_LABELS, TRAFFIC_UNKNOWN)} END, count(*)::BIGINT
FROM ride GROUP BY traffic_type
UNION ALL
SELECT 'weekday', {_WEEKDAY_SQL}, count(*)::BIGINT FROM ride GROUP BY 2
UNION ALL
SELECT 'price', label, total FROM (SELECT {_FEE_BANDS_SQL} FROM ride)
  UNPIVOT (total FOR label IN ("0_15", "16_30", "31_50", "51_100", "100+"))
UNION ALL
SELECT 'distance', label, total FROM (SELECT {_DISTANCE_BANDS_SQL} FROM ride)
  UNPIVOT (total FOR label IN ("0_10", "10_20", "20_30", "30_50", "50+"))
""")
