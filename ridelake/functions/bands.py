"""Inclusive, gapped value bands of the price and distance reports.

A band is ``(name, low, high)`` with both bounds inclusive; ``high=None`` means
"strictly greater than ``low``". Values in a gap, below the first band or NULL fall in
no band. Counts use ``sum(CASE ...)`` so that an empty input gives NULL for every band.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

Band = tuple[str, float, float | None]

# Estimated fee bands of the price report: [0,15], [16,30], [31,50], [51,100], above 100.
FEE_BANDS: list[Band] = [
    ("0_15", 0, 15),
    ("16_30", 16, 30),
    ("31_50", 31, 50),
    ("51_100", 51, 100),
    ("100+", 100, None),
]

# Distance bands in metres of the distance report:
# [0,10000], [10001,20000], [20001,30000], [30001,50000], above 50001.
DISTANCE_BANDS: list[Band] = [
    ("0_10", 0, 10000),
    ("10_20", 10001, 20000),
    ("20_30", 20001, 30000),
    ("30_50", 30001, 50000),
    ("50+", 50001, None),
]


def in_band(value: Column, low: float, high: float | None) -> Column:
    return value > F.lit(low) if high is None else value.between(F.lit(low), F.lit(high))


def band_counts(value: Column, bands: list[Band]) -> list[Column]:
    """One aggregate column per band: rows whose value lies in it (NULL on empty input)."""
    return [
        F.sum(F.when(in_band(value, low, high), F.lit(1)).otherwise(F.lit(0))).alias(name)
        for name, low, high in bands
    ]


def outside_bands(value: Column, bands: list[Band]) -> Column:
    """True when ``value`` is NULL or lies in none of ``bands``."""
    inside = None
    for _, low, high in bands:
        cond = in_band(value, low, high)
        inside = cond if inside is None else inside | cond
    return value.isNull() | ~F.coalesce(inside, F.lit(False))
