"""Code-to-label mappings of the ride reports, as native ``CASE`` expressions.

The labels are output data and must stay byte-for-byte as written here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Product line code -> label: premium, corporate premium, express, corporate express.
PRODUCT_LABELS = {1: "滴滴专车", 2: "滴滴企业专车", 3: "滴滴快车", 4: "滴滴企业快车"}

# Timeliness code -> label: real-time, reserved.
TIMELINESS_LABELS = {0: "实时", 1: "预约"}

# Traffic type code -> label: individual, corporate hourly, corporate airport pickup,
# corporate airport drop-off, pool, airport pickup, airport drop-off, intercity pool.
TRAFFIC_LABELS = {
    0: "普通散客",
    1: "企业时租",
    2: "企业接机套餐",
    3: "企业送机套餐",
    4: "拼车",
    5: "接机",
    6: "送机",
    302: "跨城拼车",
}

# Label of any traffic code without its own label ("unknown").
TRAFFIC_UNKNOWN = "未知"

# Traffic labels of the SQL report: code 3 repeats the label of code 2, and 302 has none.
SQL_TRAFFIC_LABELS = {
    0: "普通散客",
    1: "企业时租",
    2: "企业接机套餐",
    3: "企业接机套餐",
    4: "拼车",
    5: "接机",
    6: "送机",
}

# Weekday names for day-of-week numbers 1 (Sunday) to 7 (Saturday).
WEEKDAY_NAMES = ["星期日", "星期一", "星期二", "星期三", "星期四", "星期五", "星期六"]


def _case(code: Column, mapping: dict[int, str], default: Column) -> Column:
    expr = None
    for key, label in mapping.items():
        expr = (F.when(code == F.lit(key), F.lit(label)) if expr is None
                else expr.when(code == F.lit(key), F.lit(label)))
    return expr.otherwise(default)


def label_product(code: Column, strict: bool = False) -> Column:
    """Product label; unmapped codes and NULL give NULL, or fail the query when ``strict``."""
    default = (F.raise_error(F.concat(F.lit("unmapped product code: "), code.cast("string")))
               if strict else F.lit(None).cast("string"))
    return _case(code, PRODUCT_LABELS, default)


def label_timeliness(code: Column, strict: bool = False) -> Column:
    """Timeliness label; unmapped codes and NULL give NULL, or fail the query when ``strict``."""
    default = (F.raise_error(F.concat(F.lit("unmapped timeliness code: "), code.cast("string")))
               if strict else F.lit(None).cast("string"))
    return _case(code, TIMELINESS_LABELS, default)


def label_traffic(code: Column) -> Column:
    """Traffic label; unknown codes give the unknown label, a NULL code stays NULL."""
    return F.when(code.isNull(), F.lit(None).cast("string")).otherwise(
        _case(code, TRAFFIC_LABELS, F.lit(TRAFFIC_UNKNOWN)))


def label_traffic_sql(code: Column) -> Column:
    """Traffic label of the SQL report: every unmapped code, 302 and NULL give the unknown label."""
    return _case(code, SQL_TRAFFIC_LABELS, F.lit(TRAFFIC_UNKNOWN))


def label_weekday(day_number: Column) -> Column:
    """Weekday name for a day-of-week number 1 (Sunday) .. 7 (Saturday); NULL stays NULL.

    A ``CASE`` rather than indexing a literal array: Spark folds ``element_at`` over a
    literal array so that a NULL index yields the last element instead of NULL.
    """
    return _case(day_number, dict(enumerate(WEEKDAY_NAMES, start=1)), F.lit(None).cast("string"))
