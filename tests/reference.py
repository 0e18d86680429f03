"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = ("ride_orders", "order_messages", "trip_changes")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _sort_key(t):
    return tuple((x is None, f"{x:.6e}" if isinstance(x, float) else str(x)) for x in t)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=_sort_key)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, int):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def duck_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def assert_matches(df, data_dir: str, sql: str) -> None:
    got = normalized(tuple(r) for r in df.collect())
    expected = normalized(duck_rows(data_dir, sql))
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    mismatched = [(g, e) for g, e in zip(got, expected)
                  if len(g) != len(e) or not all(_same(x, y) for x, y in zip(g, e))]
    assert not mismatched, f"first differences: {mismatched[:3]}"
