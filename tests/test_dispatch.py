"""Dispatch planning and daily summaries against brute force over the same rows."""

import math
import re
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ridelake.plans import dispatch as D
from ridelake.plans import orders as O
from ridelake.plans.rides import current_rides


def metres(a, b):
    (lng, lat), (other_lng, other_lat) = (map(math.radians, p) for p in (a, b))
    half = (math.sin((other_lat - lat) / 2) ** 2
            + math.cos(lat) * math.cos(other_lat) * math.sin((other_lng - lng) / 2) ** 2)
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(half)))


def is_place(lng, lat):
    return None not in (lng, lat) and abs(lng) <= 180 and abs(lat) <= 90 and (lng, lat) != (0, 0)


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("wait", [30, 1440])
def test_nearest_car_is_the_nearest_of_all(spark, request, folder, wait):
    folder = request.getfixturevalue(folder)
    rides = [r for r in current_rides(spark, folder, "ts", "starting_lng", "starting_lat", "dest_lng", "dest_lat",
                                      "normal_time").collect() if r.ts is not None]
    cars = [(r.ts + 60 * Decimal(r.normal_time), r.order_id, (r.dest_lng, r.dest_lat)) for r in rides
            if r.normal_time and re.fullmatch(r"[0-9]+(\.[0-9]+)?", r.normal_time) and is_place(r.dest_lng, r.dest_lat)]
    found = {(r.partitionpath, r.order_id): r for r in D.ride_nearest_car(spark, folder, wait).collect()}
    pickups = [r for r in rides if is_place(r.starting_lng, r.starting_lat)]
    assert len(found) == len(pickups)
    for r in pickups:
        near = min(((metres((r.starting_lng, r.starting_lat), place), order) for free, order, place in cars
                    if free <= r.ts < free + 60 * wait and order != r.order_id), default=(None, None))
        row = found[r.partitionpath, r.order_id]
        assert row.car_order_id == near[1]
        assert row.distance_m == (near[0] and pytest.approx(near[0], rel=1e-6, abs=1e-3))


def test_cars_are_found_across_the_date_line_and_poles(spark):
    pickups = spark.createDataFrame([(1, "d", 100, 179.999, 10.0), (2, "d", 100, 0.0, 89.999), (3, "d", 100, 5.0, -60.0),
                                     (4, "e", 9000, 1.0, 1.0)],
                                    "order_id long, partitionpath string, ts long, lng double, lat double")
    cars = spark.createDataFrame([(10, 100, -179.999, 10.0), (9, 100, -179.999, 10.0), (11, 50, 180.0, 89.999), (4, 9000, 1.0, 1.0)],
                                 "order_id long, free_at long, lng double, lat double")
    found = {r.order_id: (r.car_order_id, r.distance_m) for r in D.nearest_cars(pickups, cars, 60).collect()}
    assert found[1][0] == 9 and found[1][1] < 250 and found[2][0] == 11 and found[2][1] < 250
    assert found[3][0] in (9, 11) and found[3][1] > 5_000_000 and found[4] == (None, None)
    assert D.nearest_cars(pickups.limit(0), cars, 60).isEmpty()


def test_crowded_time_slots_are_divided(spark, small, monkeypatch):
    whole = D.ride_nearest_car(spark, small, 1440).collect()
    monkeypatch.setattr(D, "CROWD", 3)
    monkeypatch.setattr(D, "TOGETHER", 100)
    assert sorted(D.ride_nearest_car(spark, small, 1440).collect(), key=str) == sorted(whole, key=str)


def test_compared_pairs_grow_no_faster_than_the_rides_of_a_city(monkeypatch):
    pairs, ranges = [], D._ranges

    def counted(first, sizes):
        pairs[-1] += int(sizes.sum())
        return ranges(first, sizes)

    monkeypatch.setattr(D, "_ranges", counted)
    random = np.random.default_rng(0)
    for n in (2_000, 32_000):
        pairs.append(0)
        ids, zeros = np.arange(n), np.zeros(n, np.int64)
        places = [{"lng": 100 + random.random(n) / 2, "lat": 30 + random.random(n) / 2, "slot": zeros, "task": zeros} for _ in "ab"]
        found = D._nearest(pa.table({"order_id": ids, "partitionpath": ["d"] * n, "ts": zeros} | places[0]),
                           pa.table({"car_order_id": ids, "since": zeros, "until": zeros + 1} | places[1]))
        assert found.num_rows == n and found.column("car_order_id").null_count == 0
    assert pairs[1] < 2 * 16 * pairs[0]


def test_forecast_learns_only_from_earlier_weeks_and_beats_plain_guesses(spark, test_data_dir):
    folder = f"{test_data_dir}/sf0.01"
    rows = D.ride_demand_forecast(spark, folder).collect()
    start = min(r.hour_start for r in rows)
    rides = current_rides(spark, folder, "ts", "city_id").where("ts is not null and city_id is not null")
    counts = defaultdict(int, {(r.city_id, r.hour): r["count"] for r in rides.groupBy(
        "city_id", F.date_trunc("hour", F.timestamp_seconds("ts")).alias("hour")).count().collect()})
    past = {k: n for k, n in counts.items() if k[1] < start}
    cities = {city for city, _ in past}
    assert len(rows) == len({(r.city_id, r.hour_start) for r in rows}) == 168 * len(cities)
    assert all(r.actual == counts[r.city_id, r.hour_start] and r.expected >= 0 for r in rows)
    hours = (start - min(hour for _, hour in past)) / timedelta(hours=1)
    mean = sum(past.values()) / hours / len(cities)
    loss = sum((r.expected - r.actual) ** 2 for r in rows)
    assert loss < sum((counts[r.city_id, r.hour_start - timedelta(days=7)] - r.actual) ** 2 for r in rows)
    assert loss < sum((mean - r.actual) ** 2 for r in rows)


@pytest.mark.parametrize("days", [1, 7])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_ranges_of_days_match_the_orders(spark, request, folder, days):
    folder = request.getfixturevalue(folder)
    by_day = defaultdict(list)
    for r in O.order_table_rows(O._records(spark, folder)).collect():
        by_day[r.day].append(r)
    found = {r.day: r for r in O.order_rolling_week(spark, folder, days).collect()}
    assert found.keys() == by_day.keys()
    for day, row in found.items():
        last = date.fromisoformat(day)
        rows = [r for n in range(days) for r in by_day.get(str(last - timedelta(n)), [])]
        users = len({r.user_id for r in rows} - {None})
        money = sorted(float(r.order_money) for r in rows if r.order_money is not None)
        assert row.orders == len(rows) and row.users_estimate == pytest.approx(users, rel=0.05)
        for value, share in ((row.money_p50, 0.5), (row.money_p95, 0.95)):
            rank, slack = math.ceil(share * len(money)), max(1, 0.01 * len(money))
            near = [m for i, m in enumerate(money, 1) if abs(i - rank) <= slack]
            assert value in near if money else value is None
