"""Edge cases of the column functions, on rows built here."""

import pytest
from pyspark.sql import functions as F

from ridelake.functions.bands import DISTANCE_BANDS, FEE_BANDS, band_counts, outside_bands
from ridelake.functions.labels import (
    label_product,
    label_timeliness,
    label_traffic,
    label_traffic_sql,
    label_weekday,
)
from ridelake.functions.text import has_visible_text, strip_control
from ridelake.functions.times import (
    epoch_hour,
    epoch_seconds,
    epoch_weekday,
    instant_digits,
    parse_millis_utc,
    partition_path,
)


def _one_col(spark, values, kind):
    if kind == "double":
        values = [None if v is None else float(v) for v in values]
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_fee_bands_are_inclusive_and_gapped(spark):
    fees = [-1, 0, 15, 15.5, 16, 30, 30.5, 31, 50, 50.5, 51, 100, 100.5, None]
    row = _one_col(spark, fees, "double").agg(*band_counts(F.col("v"), FEE_BANDS)).first()
    assert list(row) == [2, 2, 2, 2, 1]


def test_distance_bands_leave_50001_out(spark):
    metres = [0, 10000, 10000.5, 10001, 20000, 20001, 30000, 30001, 50000, 50001, 50002, None]
    row = _one_col(spark, metres, "double").agg(*band_counts(F.col("v"), DISTANCE_BANDS)).first()
    assert list(row) == [2, 2, 2, 2, 1]


def test_bands_on_empty_input_are_null(spark):
    row = _one_col(spark, [], "double").agg(*band_counts(F.col("v"), FEE_BANDS)).first()
    assert list(row) == [None] * 5


def test_outside_bands(spark):
    rows = _one_col(spark, [15.5, 15.0, None, -3.0], "double").select(
        outside_bands(F.col("v"), FEE_BANDS).alias("o")).collect()
    assert [r.o for r in rows] == [True, False, True, True]


def test_traffic_labels_keep_null_and_mark_unknown(spark):
    rows = _one_col(spark, [3, 8, 9, 302, None], "int").select(
        label_traffic(F.col("v")).alias("a"), label_traffic_sql(F.col("v")).alias("b")).collect()
    assert [r.a for r in rows] == ["企业送机套餐", "未知", "未知", "跨城拼车", None]
    assert [r.b for r in rows] == ["企业接机套餐", "未知", "未知", "未知", "未知"]


def test_unmapped_product_and_type_give_null_or_fail_when_strict(spark):
    df = spark.createDataFrame([(0, 2)], "p int, t int")
    row = df.select(label_product(F.col("p")).alias("p"), label_timeliness(F.col("t")).alias("t")).first()
    assert row.p is None and row.t is None
    with pytest.raises(Exception):
        df.select(label_product(F.col("p"), strict=True)).collect()


def test_weekday_of_departure(spark):
    df = _one_col(spark, ["2024-01-07 00:00:00", "2024-01-06 23:59:59", "2024-01-07 00:00", None], "string")
    rows = df.select(label_weekday(epoch_weekday(epoch_seconds(F.col("v")))).alias("w")).collect()
    assert [r.w for r in rows] == ["星期日", "星期六", None, None]


def test_epoch_seconds_is_exact_and_zone_free(spark):
    values = ["2022-04-05 11:13:56", "2022-04-05 11:13", "0000-00-00 00:00:00", " 2022-04-05 11:13:56",
              "2022-04-05T11:13:56", "2022-02-30 10:00:00", None]
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        rows = _one_col(spark, values, "string").select(
            epoch_seconds(F.col("v")).alias("s"), epoch_hour(epoch_seconds(F.col("v"))).alias("h")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [r.s for r in rows] == [1649157236, None, None, None, None, None, None]
    assert rows[0].h == 11


def test_millisecond_times(spark):
    rows = _one_col(spark, ["2024-03-01 00:12:07.999", "2024-03-01 00:12:07", "2024/03/01 00:12:07.999"],
                    "string").select(F.unix_micros(parse_millis_utc(F.col("v"))).alias("us")).collect()
    assert [r.us for r in rows] == [1709251927999000, None, None]


def test_partition_path_is_unpadded_and_skips_nulls(spark):
    df = spark.createDataFrame([(2017, 5, 9), (2017, None, 9), (None, None, None)], "y int, m int, d int")
    rows = df.select(partition_path(F.col("y"), F.col("m"), F.col("d")).alias("p")).collect()
    assert [r.p for r in rows] == ["2017-5-9", "2017-9", ""]


def test_instant_forms_agree_and_bad_text_fails():
    assert instant_digits("20220405111356850") == instant_digits("2022-04-05 11:13:56.850")
    for bad in ["2022-04-05 11:13:56", "2022040511135685", "yesterday", "20221305111356850"]:
        with pytest.raises(ValueError):
            instant_digits(bad)


def test_visible_text(spark):
    # Made-up keys: NULL, empty, spaces, a tab, and keys with leading space and a control char.
    rows = _one_col(spark, [None, "", "   ", "\t", " a", "\x01b\x01"], "string").select(
        has_visible_text(F.col("v")).alias("k"), strip_control(F.col("v")).alias("s")).collect()
    assert [r.k for r in rows] == [False, False, False, False, True, True]
    assert rows[4].s == "a" and rows[5].s == "b"


def test_json_records_and_json_column(spark):
    from ridelake.sources.json import parse_json_column, read_json
    from ridelake.sources.schema import ddl_schema
    from ridelake.session import new_work_dir

    # Made-up trip records as JSON lines.
    path = new_work_dir(spark, "json")
    spark.createDataFrame([('{"uuid":"a","fare":12.5}',), ('{"uuid":"b","fare":30}',)], "value string") \
        .write.text(path)
    rows = sorted(read_json(spark, path).collect(), key=lambda r: r.uuid)
    assert [(r.uuid, r.fare) for r in rows] == [("a", 12.5), ("b", 30.0)]
    schema = ddl_schema("uuid string, fare string")
    df = spark.createDataFrame([('{"uuid":"a","fare":12.50}',), ('{"uuid":"a"',), (None,)], "v string")
    record, bad = parse_json_column(F.col("v"), schema)
    got = df.select(record.alias("r"), bad.alias("bad")).collect()
    assert got[0].r.fare == "12.5" and not got[0].bad
    assert got[1].r is None and got[1].bad
    assert got[2].r is None and not got[2].bad
