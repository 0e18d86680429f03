"""Jobs that plan where cars are needed: the nearest free car of each pickup, and expected demand.

Both work on the ride table (one row per order and day) and take ``(spark, data_dir)`` with
``ride_orders.parquet``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.plans.rides import current_rides

EARTH_METRES = 6_371_000.0
#: Distances within which cars are looked for, one after the other, in radii of the earth: 200 m to everywhere.
SEARCH_RADII = 2.0 / 4.0 ** np.arange(8, -1, -1)
#: Pickups and cars that are compared together, and those of a time slot from which on it is divided.
TOGETHER, CROWD = 20_000, 200_000
#: Pairs of a pickup and a car that are held at a time.
PAIRS = 1 << 20

HOUR, WEEK_HOURS = 3600, 168
#: What a week counts against the one after it, and how many rides the common profile of a week weighs.
WEEK_DECAY, PROFILE_RIDES = 0.9, 20.0


# ---------------------------------------------------------------- the nearest free car

def _is_place(lng: Column, lat: Column) -> Column:
    """Whether coordinates are a position on earth; both 0 stands for none. NaN exceeds every bound."""
    return F.coalesce(lng.between(-180, 180) & lat.between(-90, 90) & ~((lng == 0) & (lat == 0)), F.lit(False))


def great_circle_metres(lng: Column, lat: Column, other_lng: Column, other_lat: Column) -> Column:
    """The distance of two positions on a sphere of the earth's mean radius."""
    across, up = (F.pow(F.sin(F.radians(b - a) / 2), 2) for a, b in ((lng, other_lng), (lat, other_lat)))
    half = up + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * across
    return F.asin(F.sqrt(F.least(half, F.lit(1.0)))) * (2 * EARTH_METRES)


def _on_sphere(places: pa.Table) -> np.ndarray:
    """The positions as points of the unit sphere, where neither poles nor the date line cut neighbours apart."""
    a, b = (np.radians(places.column(c).to_numpy()) for c in ("lng", "lat"))
    return np.array([np.cos(b) * np.cos(a), np.cos(b) * np.sin(a), np.sin(b)])


def _cell_keys(slot: np.ndarray, x: np.ndarray, y: np.ndarray, z: np.ndarray) -> np.ndarray:
    """A number for each cube of a time slot. Cubes that share one are only searched in vain."""
    return (slot * 0x1E3779B97F4A7C15 + x.astype(np.int64) * 0x3F58476D1CE4E5B9 + y.astype(np.int64) * 0x14D049BB133111EB
            + z.astype(np.int64) * 0x2545F4914F6CDD1D)


def _ranges(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``first``, ``first + 1``, ... of each range, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)


def _nearest(pickups: pa.Table, cars: pa.Table) -> pa.Table:
    """``pickups`` with the nearest free one of ``cars`` in their time slots, or NULL.

    The search widens step by step. Each step looks into the 8 cubes that hold everything within its
    radius, so a car found within it is the nearest, and only pickups without one go on.
    """
    cars = cars.sort_by("car_order_id")  # the first of equally near cars is the one to take
    here, there = _on_sphere(pickups), _on_sphere(cars)
    slot, order_id, ts = (pickups.column(c).to_numpy() for c in ("slot", "order_id", "ts"))
    car_slot, car_id, since, until = (cars.column(c).to_numpy() for c in ("slot", "car_order_id", "since", "until"))
    nearest, waiting = np.full(len(ts), -1), np.arange(len(ts))
    around = _cell_keys(np.zeros(8, np.int64), *np.indices((2, 2, 2)).reshape(3, 8))
    for radius in SEARCH_RADII if len(cars) else ():
        side = 2.001 * radius  # the cubes hold a little more than the radius, for rounding
        keys = _cell_keys(car_slot, *np.floor(there / side))
        order = np.argsort(keys, kind="stable")
        cells, first, sizes = np.unique(keys[order], return_index=True, return_counts=True)
        wanted = _cell_keys(slot[waiting], *np.floor(here[:, waiting] / side - 0.5))[:, None] + around
        places = np.minimum(np.searchsorted(cells, wanted), len(cells) - 1)
        found = np.where(cells[places] == wanted, sizes[places], 0)
        cuts = np.flatnonzero(np.diff(np.cumsum(found.sum(1)) // PAIRS)) + 1
        for rows, start, size in zip(*(np.split(a, cuts) for a in (waiting, first[places], found))):
            pickup, car = np.repeat(rows, size.sum(1)), order[_ranges(start.ravel(), size.ravel())]
            free = (since[car] <= ts[pickup]) & (ts[pickup] < until[car]) & (car_id[car] != order_id[pickup])
            pickup, car = pickup[free], car[free]
            distance = ((here[:, pickup] - there[:, car]) ** 2).sum(0)
            near = distance <= (1.0001 * radius) ** 2
            pickup, car, distance = pickup[near], car[near], distance[near]
            if len(car):
                heads = np.flatnonzero(np.diff(pickup, prepend=-1))
                least = np.repeat(np.minimum.reduceat(distance, heads), np.diff(heads, append=len(car)))
                nearest[pickup[heads]] = np.minimum.reduceat(np.where(distance == least, car, len(cars)), heads)
        waiting = waiting[nearest[waiting] < 0]
        if not len(waiting):
            break
    taken = cars.select(["car_order_id", "lng", "lat"]).take(pa.array(nearest, mask=nearest < 0))
    for name, column in zip(("car_order_id", "car_lng", "car_lat"), taken.columns):
        pickups = pickups.append_column(name, column)
    return pickups.drop_columns(["slot", "ts", "task"])


def nearest_cars(pickups: DataFrame, cars: DataFrame, wait_seconds: int) -> DataFrame:
    """``pickups`` with ``car_order_id`` and ``distance_m`` of the nearest of ``cars`` that is free.

    Pickups have ``order_id``, ``partitionpath``, ``ts`` (whole seconds), ``lng`` and ``lat``; cars have
    ``order_id``, ``free_at``, ``lng`` and ``lat``. A car waits from ``free_at`` for less than
    ``wait_seconds``. Both are brought together by time slot. Slots with very many of them are divided,
    and every part of their pickups meets every part of their cars.
    """
    slot = lambda seconds: F.floor(seconds / F.lit(wait_seconds)).cast("long")
    since, until = (F.ceil(F.col("free_at") + F.lit(wait)).cast("long") for wait in (0, wait_seconds))
    cars = cars.select(F.col("order_id").alias("car_order_id"), since.alias("since"), until.alias("until"), "lng", "lat")
    cars = cars.withColumn("slot", F.explode(F.array(slot(F.col("since")), slot(F.col("since")) + 1)))
    pickups = pickups.select("order_id", "partitionpath", F.col("ts").cast("long").alias("ts"), "lng", "lat",
                             slot(F.col("ts")).alias("slot"))
    sizes = pickups.select("slot").unionAll(cars.select("slot")).groupBy("slot").agg(F.count("*").alias("n")).checkpoint()
    parts = F.ceil(F.col("n") / CROWD)
    tasks = (sizes.agg(F.sum(F.col("n") * parts)).first()[0] or 0) // TOGETHER + 1
    crowds = sizes.where(parts > 1).select("slot", parts.alias("parts"))
    crowded = not crowds.isEmpty()

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        if not crowded:
            return rows.withColumn("task", F.pmod(F.xxhash64("slot"), F.lit(tasks)))
        parts = F.coalesce("parts", F.lit(1).cast("long"))
        return (rows.join(F.broadcast(crowds), "slot", "left").withColumn(own, F.pmod(F.xxhash64(*rows.columns), parts))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
                .withColumn("task", F.pmod(F.xxhash64("slot", "pickup_part", "car_part"), F.lit(tasks)))
                .select(*rows.columns, "task"))

    near = dealt(pickups, "pickup_part", "car_part").groupBy("task").cogroup(
        dealt(cars, "car_part", "pickup_part").groupBy("task")).applyInArrow(
        _nearest, "order_id long, partitionpath string, lng double, lat double, car_order_id long, car_lng double, car_lat double")
    distance = great_circle_metres(*(F.col(c) for c in ("lng", "lat", "car_lng", "car_lat")))
    near = near.select("order_id", "partitionpath", F.when(F.col("car_order_id").isNotNull(), F.struct(
        distance.alias("distance_m"), "car_order_id")).alias("car"))
    if crowded:
        near = near.groupBy("order_id", "partitionpath").agg(F.min("car").alias("car"))
    return near.select("order_id", "partitionpath", "car.car_order_id", "car.distance_m")


def ride_nearest_car(spark: SparkSession, data_dir: str, wait_minutes: int = 30) -> DataFrame:
    """For every pickup, the nearest car that became free in the last ``wait_minutes``, and its distance.

    A car becomes free where its ride ends, ``normal_time`` minutes after the departure. Rides without a
    time, and ends without a position, are left out. Among equally near cars the least ``order_id`` is
    taken; without a free car both columns are NULL. A car may be the nearest of several pickups.
    """
    rides = current_rides(spark, data_dir, "ts", "starting_lng", "starting_lat", "dest_lng", "dest_lat",
                          "normal_time").where("ts is not null").checkpoint()
    pickups = rides.where(_is_place(F.col("starting_lng"), F.col("starting_lat"))).select(
        "order_id", "partitionpath", "ts", F.col("starting_lng").alias("lng"), F.col("starting_lat").alias("lat"))
    minutes = F.when(F.col("normal_time").rlike(r"\A[0-9]+(\.[0-9]+)?\z"), F.col("normal_time").try_cast("decimal(27,15)"))
    free_at = F.col("ts").cast("decimal(20,0)") + minutes * F.lit(60).cast("decimal(2,0)")
    cars = rides.where(_is_place(F.col("dest_lng"), F.col("dest_lat"))).select(
        "order_id", free_at.alias("free_at"), F.col("dest_lng").alias("lng"), F.col("dest_lat").alias("lat"))
    return nearest_cars(pickups, cars.where("free_at is not null"), wait_minutes * 60)


# ---------------------------------------------------------------- expected demand

def demand_forecast(hourly: DataFrame, start: int) -> DataFrame:
    """Expected rides per city and hour of the week from ``start`` (epoch seconds), from the weeks before.

    ``hourly`` has ``city_id``, ``hour`` (epoch hours) and ``n``. Every city's own counts of the same hour
    are averaged, recent weeks counting more. The fewer there are, the more the estimate leans on the
    city's usual number of rides, spread over the week as in all cities together.
    """
    first = start // HOUR
    age = F.floor((F.lit(first - 1) - F.col("hour")) / WEEK_HOURS)
    past = hourly.where(F.col("hour") < first).groupBy(
        "city_id", F.pmod(F.col("hour") - F.lit(first), F.lit(WEEK_HOURS)).alias("place")).agg(
        F.sum(F.col("n") * F.pow(F.lit(WEEK_DECAY), age)).alias("own"), F.max(age).alias("age")).checkpoint()
    weeks = past.agg(F.max("age")).first()[0]
    weight = (1 - WEEK_DECAY ** ((weeks or 0) + 1)) / (1 - WEEK_DECAY)
    places = past.sparkSession.range(WEEK_HOURS).select(F.col("id").alias("place"))
    profile = (places.join(past.groupBy("place").agg(F.sum("own").alias("all")), "place", "left")
               .select("place", (F.coalesce("all", F.lit(0.0)) + 1).alias("all")))
    total = profile.agg(F.sum("all")).first()[0]
    cities = past.groupBy("city_id").agg((F.sum("own") / weight).alias("rides"))
    rows = cities.withColumn("place", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(WEEK_HOURS - 1).cast("long"))))
    usual = F.col("rides") * F.col("all") / total
    return (rows.join(F.broadcast(profile), "place").join(past.drop("age"), ["city_id", "place"], "left").select(
        "city_id", (F.col("place") + first).alias("hour"),
        ((PROFILE_RIDES + F.coalesce("own", F.lit(0.0))) / (PROFILE_RIDES / usual + weight)).alias("expected")))


def ride_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the rides per city and hour of the last full week, and set the actual number beside them.

    The week is the seven UTC days before the day of the newest ride; only rides before it are learned
    from. One row for each of its 168 hours and each city seen before it. No rides give no rows.
    """
    hourly = (current_rides(spark, data_dir, "ts", "city_id").where("ts is not null and city_id is not null")
              .groupBy("city_id", F.floor(F.col("ts") / HOUR).alias("hour")).agg(F.count(F.lit(1)).alias("n")).checkpoint())
    newest = hourly.agg(F.max("hour")).first()[0] or 0
    forecast = demand_forecast(hourly, (newest // 24 - 7) * 24 * HOUR)
    return forecast.join(hourly, ["city_id", "hour"], "left").select(
        "city_id", F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start"), "expected",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("actual"))
