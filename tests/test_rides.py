"""Ride jobs against their reference SQL, on the small tables and on the odd copy."""

import math

import pytest
from pyspark.sql import functions as F

from ridelake.plans import rides as R
from ridelake.sources.csv import RIDE_ORDER_SCHEMA, read_csv, write_csv
from ridelake.session import new_work_dir
from tests.reference import assert_matches, duck_rows

REPORTS = [
    (R.ride_etl_job, R.RIDE_ETL_REFERENCE_SQL),
    (R.ride_projection, R.RIDE_PROJECTION_REFERENCE_SQL),
    (R.ride_table_count, R.RIDE_TABLE_COUNT_REFERENCE_SQL),
    (R.ride_order_labels, R.RIDE_ORDER_LABELS_REFERENCE_SQL),
    (R.ride_quality_report, R.QUALITY_REPORT_REFERENCE_SQL),
    (R.report_product, R.PRODUCT_REPORT_REFERENCE_SQL),
    (R.report_timeliness, R.TIMELINESS_REPORT_REFERENCE_SQL),
    (R.report_traffic, R.TRAFFIC_REPORT_REFERENCE_SQL),
    (R.report_weekday, R.WEEKDAY_REPORT_REFERENCE_SQL),
    (R.report_price, R.PRICE_BANDS_REFERENCE_SQL),
    (R.report_distance, R.DISTANCE_BANDS_REFERENCE_SQL),
    (R.sql_report_product, R.PRODUCT_REPORT_REFERENCE_SQL),
    (R.sql_report_timeliness, R.SQL_TIMELINESS_REPORT_REFERENCE_SQL),
    (R.sql_report_traffic, R.SQL_TRAFFIC_REPORT_REFERENCE_SQL),
    (R.sql_report_price, R.PRICE_REPORT_REFERENCE_SQL),
    (R.ride_city_report, R.CITY_REPORT_REFERENCE_SQL),
    (R.ride_daily_summary, R.DAILY_SUMMARY_REFERENCE_SQL),
    (R.ride_hourly_demand, R.HOURLY_DEMAND_REFERENCE_SQL),
    (R.ride_weekday_product, R.WEEKDAY_PRODUCT_REFERENCE_SQL),
    (R.ride_supply_balance, R.SUPPLY_BALANCE_REFERENCE_SQL),
]

STORED = [
    (R.ride_ingest, R.RIDE_INGEST_REFERENCE_SQL),
    (R.ride_partition_counts, R.RIDE_PARTITION_COUNTS_REFERENCE_SQL),
    (R.ride_report_suite, R.REPORT_SUITE_REFERENCE_SQL),
]


@pytest.mark.parametrize("job,sql", REPORTS, ids=[j.__name__ for j, _ in REPORTS])
@pytest.mark.parametrize("where", ["small", "odd"])
def test_report_matches_reference(spark, request, where, job, sql):
    data_dir = request.getfixturevalue(where)
    assert_matches(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("job,sql", STORED, ids=[j.__name__ for j, _ in STORED])
def test_stored_table_matches_reference(spark, odd, job, sql):
    assert_matches(job(spark, odd), odd, sql)


def test_stored_table_keeps_empty_partition_value_and_text(spark):
    # Made-up export lines: all date parts NULL (partition ''), a corrected line, padded time.
    rows = [
        (1, 1, "c", "d", "", 0, 0, 0, 1, 1, 10.0, "a", "2023-05-09 10:00:00", 12.5, "", 1,
         0.0, 0.0, 0.0, 0.0, None, None, None),
        (2, 2, "c", "长长的区", None, 1, 0, 302, 1, 1, 50001.0, "a", "2023-05-09 10:00:00", 10.0, "", 1,
         0.0, 0.0, 0.0, 0.0, 2023, 5, 9),
        (2, 2, "c", "d", None, 1, 0, 302, 1, 1, 50001.0, "a", "2023-05-09 10:05:00", 11.0, "", 1,
         0.0, 0.0, 0.0, 0.0, 2023, 5, 9),
        (3, 3, "c", "d", None, 0, 0, 8, 1, 1, 5.0, "a", "2023-05-09 10:05:00 ", 11.0, "", 1,
         0.0, 0.0, 0.0, 0.0, 2023, 5, 9),
    ]
    orders = spark.createDataFrame(rows, RIDE_ORDER_SCHEMA)
    table = R.ingest_rides(spark, orders, new_work_dir(spark, "ride-test"))
    got = {(r.partitionpath, r.order_id): r for r in table.snapshot().collect()}
    assert set(got) == {("", 1), ("2023-5-9", 2), ("2023-5-9", 3)}
    assert got[("2023-5-9", 2)].departure_time == "2023-05-09 10:05:00"
    assert got[("2023-5-9", 3)].ts is None
    assert got[("", 1)]._commit_time == R.DEFAULT_RIDE_COMMIT


def test_csv_round_trip_keeps_text(spark):
    # Made-up lines holding commas, quotes, a line break, non-ASCII text and empty fields.
    base = [1, 1, "c,1", 'say "hi"', "two\nlines", 0, 0, 0, 1, 1, 1.5, "", "2023-05-09 10:00:00", 2.5,
            "  spaced  ", 1, 0.0, 0.0, 0.0, 0.0, 2023, 5, 9]
    rows = [tuple(base), tuple(base), tuple([2] + [None] * 22)]
    df = spark.createDataFrame(rows, RIDE_ORDER_SCHEMA)
    path = new_work_dir(spark, "csv-test")
    write_csv(df, path)
    back = read_csv(spark, path).collect()
    assert len(back) == 3
    first = [r for r in back if r.order_id == 1][0]
    assert first.city_id == "c,1" and first.district == 'say "hi"' and first.county == "two\nlines"
    assert first.normal_time == "  spaced  " and first.arrive_time is None
    assert [r for r in back if r.order_id == 2][0].product_id is None


def test_fee_quantiles_are_within_rank_tolerance(spark, odd):
    got = {r.product_id: r for r in R.ride_fee_quantiles_approx(spark, odd).collect()}
    table = R._table(spark, odd, "product_id", "pre_total_fee").where(F.col("pre_total_fee").isNotNull())
    fees = {}
    for r in table.select("product_id", "pre_total_fee").collect():
        fees.setdefault(r.product_id, []).append(r.pre_total_fee)
    assert set(got) == set(fees)
    for product, values in fees.items():
        values.sort()
        n = len(values)
        row = got[product]
        assert row.n == n
        assert row.fee_p50 <= row.fee_p90 <= row.fee_p99
        for q, v in [(0.5, row.fee_p50), (0.9, row.fee_p90), (0.99, row.fee_p99)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{v} is not a fee of product {product}"
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_suite_totals_equal_single_reports(spark, small):
    suite = {(r.report, r.label): r.total for r in R.ride_report_suite(spark, small).collect()
             if r.report == "price"}
    price = R.report_price(spark, small).first().asDict()
    assert suite == {("price", k): v for k, v in price.items()}
    assert duck_rows(small, R.RIDE_TABLE_COUNT_REFERENCE_SQL)[0][0] == R.ride_table_count(spark, small).first().rows


def test_csv_export_loads_into_the_ride_table(spark, small):
    orders = R._orders(spark, small)
    csv_path = new_work_dir(spark, "export-csv")
    write_csv(orders, csv_path)
    table = R.ride_ingest_csv(spark, csv_path, new_work_dir(spark, "rides-from-csv"))
    assert_matches(table.snapshot(), small, R.RIDE_TABLE_REFERENCE_SQL.replace(
        "FROM ride_orders", "FROM (SELECT * REPLACE (nullif(city_id, '') AS city_id, nullif(district, '') AS district, "
        "nullif(county, '') AS county, nullif(arrive_time, '') AS arrive_time, "
        "nullif(departure_time, '') AS departure_time, nullif(normal_time, '') AS normal_time) FROM ride_orders)"))


def test_command_line_lists_and_runs(spark, small, capsys):
    from ridelake.__main__ import main

    assert main(["list"]) == 0
    assert "report_product" in capsys.readouterr().out
    out = new_work_dir(spark, "cli-out")
    assert main(["run", "report_product", small, "--out", out]) == 0
    assert spark.read.parquet(out).count() == R.report_product(spark, small).count()


def test_reports_run_on_a_stored_table(spark, small):
    path = new_work_dir(spark, "ride-reports")
    R.ingest_rides(spark, R._orders(spark, small), path)
    assert_matches(R.product_report(R.stored_rides(spark, path)), small, R.PRODUCT_REPORT_REFERENCE_SQL)


def test_ride_table_loads_again(spark, small):
    path = new_work_dir(spark, "ride-reload")
    orders = R._orders(spark, small)
    first = R.ingest_rides(spark, orders, path).snapshot().count()
    table = R.ingest_rides(spark, orders.limit(50), path)
    assert 0 < table.snapshot().count() <= 50 < first
    assert table.commits().count() == 1
