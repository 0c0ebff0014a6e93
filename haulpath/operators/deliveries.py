"""How shipments move: their timeline, expected delivery, compliance with what
was planned, and freight that is owed but not billed yet.

Everything that other shipments teach (transit hours by distance, cost per mile)
is summed over few groups before it meets the single shipment.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulpath.functions import to_double, to_timestamp_text
from haulpath.operators.shipments import KEY, first_per_key, responsible_carrier
from haulpath.operators.tracking import distinct_events
from haulpath.sources import new_table_root


def main_carrier(carriers: DataFrame) -> DataFrame:
    """One responsible carrier per shipment: the one with most miles, then the
    smallest carrier id and mode; NULLs last."""
    order = [F.col("distance_miles").desc_nulls_last(), F.col("carrier_id").asc_nulls_last(), F.col("mode").asc_nulls_last()]
    return first_per_key(responsible_carrier(carriers), KEY, order).select(KEY, "carrier_id", "mode", F.col("distance_miles").alias("miles"))


# --- timeline ------------------------------------------------------------------------------


def timeline_entries(headers: DataFrame, activities: DataFrame, events: DataFrame) -> DataFrame:
    """Everything with a time that happened to known shipments, as `event_ts`,
    `source` and `label`.  Repeated activities and status messages count once."""
    parts = [
        headers.select(KEY, F.col("created_ts").alias("event_ts"), F.lit("header").alias("source"), F.lit("Created").alias("label")),
        activities.distinct().select(KEY, to_timestamp_text("create_date").alias("event_ts"), F.lit("activity").alias("source"), F.col("type").alias("label")),
        distinct_events(events).select(KEY, F.col("actual_date").alias("event_ts"), F.lit("status").alias("source"), F.col("detail_code").alias("label")),
    ]
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2]).filter(F.col("event_ts").isNotNull())
    return stacked.join(headers.select(KEY), KEY, "left_semi")


def shipment_timeline(entries: DataFrame) -> DataFrame:
    """Number each shipment's entries by time, source and label, with the hours
    since the one before.

    Entries are dealt by ranges of shipment and time, so that a tracker left
    reporting spreads over many tasks.  Each range counts for itself; only
    shipments that reach over a border take up the count of the range before."""
    spark: SparkSession = entries.sparkSession
    order = ["event_ts", "source", "label"]
    path = new_table_root(spark, "timeline_ranges")
    spread = entries.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(KEY, *order, "_row")
    spread.withColumn("_range", F.spark_partition_id()).write.parquet(path)
    dealt = spark.read.parquet(path)
    earlier = Window.partitionBy(KEY).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        dealt.groupBy(KEY, "_range")
        .agg(F.count(F.lit(1)).alias("n"), F.max("event_ts").alias("last"))
        .select(KEY, "_range", F.sum("n").over(earlier).alias("_steps"), F.max("last").over(earlier).alias("_last"))
        .filter(F.col("_steps").isNotNull())
    )
    here = Window.partitionBy(KEY, "_range").orderBy(*order, "_row")
    numbered = dealt.withColumns({"step": F.row_number().over(here), "previous": F.lag("event_ts").over(here)})
    joined = numbered.join(before, [KEY, "_range"], "left")
    microseconds = F.timestamp_diff("MICROSECOND", F.coalesce("previous", "_last"), F.col("event_ts"))
    return joined.select(
        KEY,
        (F.col("step") + F.coalesce("_steps", F.lit(0))).cast("long").alias("step"),
        *order,
        (microseconds / F.lit(3_600_000_000.0)).alias("hours_since_previous"),
    )


# --- expected delivery ------------------------------------------------------------------------

#: Transit hours outside this range teach nothing.
LEARNED_HOURS = (0, 24 * 60)

#: Expected hours before anything was learned, and how many shipments this guess weighs.
FIRST_GUESS, GUESS_WEIGHT = 24.0, 2

EARTH_MILES = 3959.0
ROAD_FACTOR = 1.2


def _road_miles() -> Column:
    """Miles between both stops: the great circle, and a fifth more for roads."""
    lat0, lng0, lat1, lng1 = (F.radians(c) for c in ("lat_from", "lng_from", "lat_to", "lng_to"))
    half = F.pow(F.sin((lat1 - lat0) / 2), 2) + F.cos(lat0) * F.cos(lat1) * F.pow(F.sin((lng1 - lng0) / 2), 2)
    return 2 * EARTH_MILES * ROAD_FACTOR * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def planned_hours(bols: DataFrame) -> DataFrame:
    """Hours from pickup to drop as first planned for each shipment: later versions
    of a header may already know how it went."""
    first = first_per_key(bols, KEY, [F.col("last_updated_ts").asc()])
    spans = [F.timestamp_diff("SECOND", to_timestamp_text(f"pickup_{w}"), to_timestamp_text(f"drop_{w}")) / 3600 for w in ("planned", "earliest", "latest")]
    return first.select(KEY, F.coalesce(*(F.when(span > 0, span) for span in spans)).alias("planned"))


def load_features(bols: DataFrame, carriers: DataFrame, origins: DataFrame, destinations: DataFrame) -> DataFrame:
    """What is known of a shipment when it is loaded: mode, miles and planned hours."""
    ends = [
        stops.groupBy(KEY).agg(F.min("lat").alias(f"lat_{end}"), F.min("lng").alias(f"lng_{end}"))
        for stops, end in ((origins, "from"), (destinations, "to"))
    ]
    df = planned_hours(bols).join(main_carrier(carriers), KEY, "left").join(ends[0], KEY, "left").join(ends[1], KEY, "left")
    return df.select(KEY, "mode", F.coalesce(F.when(F.col("miles") > 0, F.col("miles")), _road_miles()).alias("miles"), "planned")


def shipment_eta(milestones: DataFrame, transit: DataFrame, features: DataFrame) -> DataFrame:
    """Expected hours from shipping to delivery of every shipped load.

    The estimate starts from the mean of all delivered shipments and is refined by
    those of the same mode, of similar distance and of similar planned time.  Each
    mean is weighed against the coarser one before it, so small or missing groups
    change little.  A shipment's own hours are taken out of every mean: they are
    summed as whole tenths, so nothing of them is left."""
    tenths = F.round(F.col("transit_hours") * 10).cast("long")
    learned = transit.filter(F.col("transit_hours").between(*LEARNED_HOURS)).select(KEY, tenths.alias("own"))
    bands = {
        "all": F.lit(0),
        "by_mode": F.col("mode"),
        "by_miles": F.round(F.col("miles") / 50).cast("long"),
        "by_plan": F.round(F.col("planned")).cast("long"),
    }
    loads = (
        milestones.filter(F.col("actual_shipped").isNotNull())
        .select(KEY, "actual_shipped", F.col("actual_delivery").isNotNull().alias("delivered"))
        .join(features, KEY, "left")
        .join(learned, KEY, "left")
        .withColumns(bands)
    )
    hours, df = F.lit(FIRST_GUESS), loads
    for band in bands:
        means = loads.filter(F.col("own").isNotNull()).groupBy(band).agg(F.sum("own").alias(f"{band}_sum"), F.count("own").alias(f"{band}_n"))
        df = df.join(means, band, "left")
        others = F.coalesce(f"{band}_n", F.lit(0)) - F.when(F.col("own").isNotNull() & F.col(band).isNotNull(), 1).otherwise(0)
        total = F.coalesce(f"{band}_sum", F.lit(0)) - F.when(F.col(band).isNotNull(), F.coalesce("own", F.lit(0))).otherwise(0)
        hours = (total / 10 + GUESS_WEIGHT * hours) / (others + GUESS_WEIGHT)
    df = df.withColumn("predicted_hours", F.round(hours, 2))
    seconds = F.round(F.col("predicted_hours") * 3600).cast("int")
    return df.select(
        KEY, "actual_shipped", "delivered", "predicted_hours",
        (F.date_trunc("second", "actual_shipped") + F.make_dt_interval(secs=seconds)).cast(milestones.schema["actual_shipped"].dataType).alias("eta"),
    )


# --- compliance ---------------------------------------------------------------------------------


def _against_window(time: str, earliest: str, latest: str) -> Column:
    known = F.col(time).isNotNull() & F.col(earliest).isNotNull() & F.col(latest).isNotNull()
    late = F.when(F.col(time) > F.col(latest), "Late").otherwise("OK")
    return F.when(known, F.when(F.col(time) < F.col(earliest), "Early").otherwise(late))


def shipment_compliance(headers: DataFrame, milestones: DataFrame, origins: DataFrame, destinations: DataFrame) -> DataFrame:
    """Pickup and delivery of each shipment against their planned windows (limits
    are inside), and whether both stops are there with state, ZIP and coordinates.
    An unknown time is no breach."""

    def stops(frame: DataFrame, name: str) -> DataFrame:
        blank = [F.coalesce(F.trim(F.regexp_replace(c, r"\s", " ")), F.lit("")) == "" for c in ("state", "postal_code")]
        lacking = blank[0] | blank[1] | F.col("lat").isNull() | F.col("lng").isNull()
        return frame.groupBy(KEY).agg(F.when(F.bool_or(lacking), "Incomplete").otherwise("OK").alias(name))

    df = headers.join(milestones.select(KEY, "actual_shipped", "actual_delivery"), KEY, "left")
    df = df.join(stops(origins, "origin"), KEY, "left").join(stops(destinations, "destination"), KEY, "left")
    checks = {
        "pickup_date": _against_window("actual_shipped", "pickup_earliest_ts", "pickup_latest_ts"),
        "delivery_date": _against_window("actual_delivery", "drop_earliest_ts", "drop_latest_ts"),
        "origin_location": F.coalesce("origin", F.lit("Missing")),
        "destination_location": F.coalesce("destination", F.lit("Missing")),
    }
    breach = [F.coalesce(F.col(name) != "OK", F.lit(False)) for name in checks]
    return df.select(KEY, *(check.alias(name) for name, check in checks.items())).withColumn(
        "compliant", ~(breach[0] | breach[1] | breach[2] | breach[3])
    )


# --- accrual ---------------------------------------------------------------------------------------


def freight_accrual(milestones: DataFrame, invoices: DataFrame, carriers: DataFrame, fiscal_days: DataFrame) -> DataFrame:
    """Delivered shipments without an invoice, valued at their miles times what a mile
    costs in their mode on invoiced shipments.  `invoices` is `latest_invoice`."""
    main = main_carrier(carriers).select(KEY, "mode", "miles")
    billed = invoices.select(KEY, to_double("total_amount").alias("total")).join(main, KEY)
    rates = (
        billed.filter((F.col("total") > 0) & (F.col("miles") > 0))
        .groupBy(F.col("mode").alias("rate_mode"))
        .agg((F.sum("total") / F.sum("miles")).alias("cost_per_mile"))
    )
    days = fiscal_days.select(F.col("date_date").alias("day"), "fiscal_per_id")
    owed = (
        milestones.filter(F.col("actual_delivery").isNotNull())
        .select(KEY, F.to_date("actual_delivery").alias("day"))
        .join(invoices.select(KEY), KEY, "left_anti")
        .join(main, KEY, "left")
        .join(days, "day", "left")
    )
    valued = owed.join(rates, F.col("mode").eqNullSafe(F.col("rate_mode")), "left")
    return valued.select(
        KEY, "fiscal_per_id", "mode", "miles", "cost_per_mile",
        F.when(F.col("miles") > 0, F.col("miles") * F.col("cost_per_mile")).alias("accrual"),
    )


# --- shared trailers ---------------------------------------------------------------------------------

TRAILER_POUNDS = 45_000.0
TRAILER_GROUP = ["origin", "destination", "pickup_date"]


def _load_trailers(frames: Iterator[pd.DataFrame], limit: float) -> Iterator[pd.DataFrame]:
    """Number the trailers of each group.  Groups follow one another, each with its
    heaviest shipments first.  A shipment goes where most room is left, and a new
    trailer is used only if it fits in none, so no two trailers could be joined."""
    group, used = None, 0
    emptiest: list[tuple[float, int]] = []  # (pounds over the limit, trailer): the lowest has most room
    for frame in frames:
        trailers = []
        for *at, weight in frame[[*TRAILER_GROUP, "weight"]].itertuples(index=False, name=None):
            if at != group:
                group, used, emptiest = at, 0, []
            if emptiest and emptiest[0][0] + weight <= 0:
                over, trailer = heappop(emptiest)
            else:
                used += 1
                over, trailer = -limit, used
            if over + weight <= 0:  # neither too heavy nor unknown
                heappush(emptiest, (over + weight, trailer))
            trailers.append(trailer)
        yield frame.assign(trailer=np.array(trailers, np.int32))


def coload_plan(headers: DataFrame, weights: DataFrame, origins: DataFrame, destinations: DataFrame, limit: float = TRAILER_POUNDS) -> DataFrame:
    """Shipments that can share a trailer: same origin, destination and pickup day, and
    at most `limit` pounds together.

    Cancelled shipments, those without a pickup time and those with several or no
    known origins or destinations are left out.  A shipment that is too heavy, or
    whose planned weight is unknown, rides alone.  Sorted groups stream through the
    tasks, which remember only the trailers of the group at hand."""

    def only_stop(stops: DataFrame, name: str) -> DataFrame:
        place = stops.groupBy(KEY).agg(F.min("location_code").alias(name), F.max("location_code").alias("last"))
        return place.filter(F.col(name) == F.col("last")).drop("last")

    planned = weights.groupBy(KEY).agg(F.sum("planned_weight").alias("weight"))
    loads = (
        headers.filter(F.coalesce(F.col("status") != "Cancelled", F.lit(True)) & F.col("pickup_earliest_ts").isNotNull())
        .select(KEY, F.to_date("pickup_earliest_ts").alias("pickup_date"))
        .join(only_stop(origins, "origin"), KEY)
        .join(only_stop(destinations, "destination"), KEY)
        .join(planned, KEY, "left")
        .select(KEY, "origin", "destination", "pickup_date", F.when(F.col("weight") > 0, F.col("weight")).alias("weight"))
    )
    schema = f"{KEY} long, origin string, destination string, pickup_date date, weight double, trailer int"
    ordered = loads.repartition(*TRAILER_GROUP).sortWithinPartitions(*TRAILER_GROUP, F.col("weight").desc_nulls_last(), KEY)
    return ordered.mapInPandas(lambda frames: _load_trailers(frames, limit), schema)
