"""Next loads for trucks that would drive back empty.

Two loads can be chained if the second is picked up soon after the first is
dropped and close to that place.  Space and time are cut into tiles a few times
larger than this reach, and loads of the same tile are chained.  As the tiling shifts
from pass to pass, every possible pair shares a tile in one of them, so at the end
no two loads that are still free could be chained.
"""

from __future__ import annotations

import math
from collections import deque
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulpath.operators.shipments import KEY, responsible_carrier
from haulpath.sources import new_table_root

EARTH_MILES = 3958.8
HOUR = 3_600_000_000  # microseconds

#: A pair is at most one reach apart in x, y, z and time, so each of the four cuts it in
#: at most one of five shifts: one shift is left that keeps it whole.
SHIFTS = 5

#: Tiles are put together until they hold about this many stops.
GROUP_STOPS = 10_000

#: Stops that one task chains at a time; fuller groups are dealt into shares.
MOST_STOPS = 100_000

NEVER = np.iinfo(np.int64).max


def truckloads(headers: DataFrame, carriers: DataFrame) -> DataFrame:
    """Loads that are not cancelled and have a responsible carrier for a truckload."""
    carried = responsible_carrier(carriers).filter(F.col("mode") == "Truckload").select(KEY)
    return headers.filter(F.coalesce(F.col("status") != "Cancelled", F.lit(True))).join(carried, KEY, "left_semi")


def _places(loads: DataFrame, origins: DataFrame, destinations: DataFrame) -> DataFrame:
    """Where and when loads are picked up or dropped: microseconds, and miles from the
    centre of the earth, which know no date line and no poles."""
    lat, lng = F.radians("lat"), F.radians("lng")
    axes = {"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)}
    sides = [stops.select(KEY, F.lit(up).alias("picked_up"), "lat", "lng") for stops, up in ((origins, True), (destinations, False))]
    known = sides[0].unionByName(sides[1]).filter(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    time = F.when(F.col("picked_up"), F.col("pickup_earliest_ts")).otherwise(F.col("drop_earliest_ts"))
    timed = known.join(loads.select(KEY, "pickup_earliest_ts", "drop_earliest_ts"), KEY).withColumn("at", F.unix_micros(time.cast("timestamp")))
    return timed.filter(F.col("at").isNotNull()).select(KEY, "picked_up", "at", *((EARTH_MILES * axis).alias(name) for name, axis in axes.items())).distinct()


def _miles(chord):
    """Length on the ground of a straight line through the earth."""
    return 2 * EARTH_MILES * np.arcsin(np.minimum(chord / (2 * EARTH_MILES), 1))


def _chain(stops: pd.DataFrame, miles: float, window: int) -> pd.DataFrame:
    """Chain the loads of one group of tiles.

    Trucks are served in the order in which they get empty, each with the first load
    of the nearest place that has one in time.  What was picked up before a truck got
    empty is of no use to later trucks either, so each place's queue is walked once."""
    places, place = np.unique(stops[["x", "y", "z"]].to_numpy(), axis=0, return_inverse=True)
    ordered = stops.assign(place=place.ravel()).sort_values(["at", KEY, "place"])
    queues = [deque() for _ in places]
    for load, at, where in ordered.loc[ordered["picked_up"], [KEY, "at", "place"]].itertuples(index=False):
        queues[where].append((at, load))
    heads = np.array([queue[0][0] if queue else NEVER for queue in queues], np.int64)

    @lru_cache(maxsize=1000)
    def near(where: int) -> np.ndarray:
        away = _miles(np.sqrt(((places - places[where]) ** 2).sum(axis=1)))
        inside = np.flatnonzero(away <= miles)
        return inside[np.argsort(away[inside], kind="stable")]

    following: dict[int, int] = {}
    taken: set[int] = set()
    for load, at, where in ordered.loc[~ordered["picked_up"], [KEY, "at", "place"]].itertuples(index=False):
        if load in following:
            continue
        around = near(where)
        for other in around[heads[around] <= at + window]:
            queue = queues[other]
            while queue and (queue[0][0] < at or queue[0][1] in taken):
                queue.popleft()
            heads[other] = queue[0][0] if queue else NEVER
            # A load cannot follow itself, so the first of the queue is not always free for this one.
            start, found = next(((t, n) for t, n in queue if n != load and n not in taken), (NEVER, None))
            if start <= at + window:
                following[load] = found
                taken.add(found)
                break
    return pd.DataFrame({KEY: list(following), "next_bol_id": list(following.values())}, dtype=np.int64)


def _tile(shift: int, miles: float, hours: float) -> Column:
    """The tile of a stop in one of the shifted tilings."""
    # A little more than the reach, so that rounding cuts no pair twice.
    steps = {"x": miles * 1.001 + 0.01, "y": miles * 1.001 + 0.01, "z": miles * 1.001 + 0.01, "at": (hours * 1.001 + 0.01) * HOUR}
    return F.array(*(F.floor((F.col(axis) / step + shift) / SHIFTS) for axis, step in steps.items()))


def _one_each(pairs: DataFrame) -> DataFrame:
    """Pairs of which no two share a truck or a next load."""
    once = pairs.groupBy(KEY).agg(F.min("next_bol_id").alias("next_bol_id"))
    return once.groupBy("next_bol_id").agg(F.min(KEY).alias(KEY)).select(KEY, "next_bol_id")


def backhaul_plan(loads: DataFrame, origins: DataFrame, destinations: DataFrame, miles: float = 50.0, hours: float = 24.0) -> DataFrame:
    """A next load for as many trucks as the plan finds, no load being used twice.

    The next load is picked up at most `hours` after the first is dropped, and at
    most `miles` from there.  Loads without a time or coordinates take no part.  A
    load with several stops can be chained in several groups at once; then one pair
    stays and the pass is repeated for those that became free."""
    spark: SparkSession = loads.sparkSession

    def stored(frame: DataFrame, name: str) -> str:
        path = new_table_root(spark, name)
        frame.write.parquet(path)
        return path

    stops = spark.read.parquet(stored(_places(loads, origins, destinations), "backhaul_stops"))
    groups = math.ceil(stops.count() / GROUP_STOPS)
    group = [F.pmod(F.xxhash64(_tile(shift, miles, hours)), F.lit(groups)) for shift in range(SHIFTS)]
    fullest = stops.select(F.posexplode(F.array(*group))).groupBy("pos", "col").count().agg(F.max("count")).first()[0] or 0
    shares = math.ceil(fullest / MOST_STOPS)
    window = round(hours * HOUR)
    pair = f"{KEY} long, next_bol_id long"
    done: list[str] = []

    def chained() -> DataFrame:
        return spark.read.schema(pair).parquet(*done) if done else spark.createDataFrame([], pair)

    for shift in range(SHIFTS):
        # Every share of the drops meets every share of the pickups in one of the turns.
        for turn in range(shares):
            rejected = True
            while rejected:
                used = chained().select(F.explode(F.array(
                    F.struct(F.col(KEY), F.lit(False).alias("picked_up")), F.struct(F.col("next_bol_id").alias(KEY), F.lit(True).alias("picked_up"))
                ))).select("col.*")
                free = stops.join(used, [KEY, "picked_up"], "left_anti")
                share = F.pmod(F.xxhash64(KEY) % shares + F.when(F.col("picked_up"), turn).otherwise(0), F.lit(shares))
                grouped = free.groupBy(group[shift].alias("group"), share.alias("share"))
                path = stored(grouped.applyInPandas(lambda part: _chain(part, miles, window), pair), "backhaul_pairs")
                found = spark.read.schema(pair).parquet(path)
                rows, trucks, followers = found.agg(F.count(KEY), F.count_distinct(KEY), F.count_distinct("next_bol_id")).first()
                rejected = min(trucks, followers) < rows
                done.append(stored(_one_each(found), "backhaul_chained") if rejected else path)

    ends = {
        "dropped": stops.filter(~F.col("picked_up")).select(KEY, F.struct("at", "x", "y", "z").alias("dropped")),
        "next": stops.filter("picked_up").select(F.col(KEY).alias("next_bol_id"), F.struct("at", "x", "y", "z").alias("next")),
    }
    chord = F.sqrt(sum(F.pow(F.col(f"dropped.{axis}") - F.col(f"next.{axis}"), 2) for axis in "xyz"))
    away = 2 * EARTH_MILES * F.asin(F.least(chord / (2 * EARTH_MILES), F.lit(1.0)))
    return (
        chained().join(ends["dropped"], KEY).join(ends["next"], "next_bol_id")
        .groupBy(KEY, "next_bol_id")
        .agg(F.min((F.col("next.at") - F.col("dropped.at")) / HOUR).alias("wait_hours"), F.round(F.min(away), 1).alias("empty_miles"))
    )
