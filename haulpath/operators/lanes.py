"""The lane by fiscal week fact.

Classified charges are tagged with the fiscal week they shipped in and
reduced to distinct shipment-lane-week tuples, summed per lane and week into
trailers and spend, and joined with goods volumes and the lane rollout
schedule.  Every join here is on a lane-week key after both sides have been
aggregated to one row per key, so a busy lane is one row by the time it is
shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulpath.functions import icontains
from haulpath.sources.schemas import FISCAL_KEYS

ROLLOUT_DATES = [
    "dly_sto_pln_go_live_dt", "dly_sto_act_go_live_dt", "coload_pln_go_live_dt",
    "coload_act_go_live_dt", "route_sort_pln_go_live_dt", "route_sort_act_go_live_dt",
]
VOLUME_MEASURES = ("cube", "cogs", "weight")


def fiscal_weeks(fiscal_days: DataFrame) -> DataFrame:
    """The calendar reduced to one row per fiscal week (eight keys), so that
    joining a week does not fan out to its days."""
    return fiscal_days.select(*FISCAL_KEYS).distinct()


def shipment_weeks(charges: DataFrame, fiscal_days: DataFrame) -> DataFrame:
    """Classified charges with the fiscal keys of the week they shipped in
    (NULL when the calendar has no such week), as distinct tuples of
    shipment, lane, week, mode, trailer flag and amount.  `charges` is the
    output of `classified_charges`."""
    weeks = fiscal_weeks(fiscal_days).withColumns({"_y": F.col("fiscal_yr_id"), "_w": F.col("fiscal_week")})
    tagged = charges.join(
        weeks, (F.col("ship_year") == F.col("_y")) & (F.col("ship_week") == F.col("_w")), "left"
    )
    return tagged.select(
        "bol", "ship_lane", "ship_year", "ship_week", "mode_group", *FISCAL_KEYS, "trl", "amount"
    ).distinct()


def _live_trl(mode: str | None = None) -> Column:
    live = F.col("bol").isNotNull() & ~icontains("bol", "cancel")
    if mode is not None:
        live = live & (F.col("mode_group") == mode)
    return F.coalesce(F.sum(F.when(live, F.col("trl"))), F.lit(0)).cast("long")


def _spend(mode: str | None = None) -> Column:
    amount = F.col("amount") if mode is None else F.when(F.col("mode_group") == mode, F.col("amount"))
    return F.sum(amount).cast("decimal(28,2)")


def spend_aggregates() -> list[Column]:
    """Trailer and spend sums of shipment-week tuples: trailers skip
    shipments whose BOL is NULL or cancelled, spend keeps them."""
    return [
        _live_trl().alias("total_trailers"),
        _live_trl("LH").alias("lh_trailers"),
        _live_trl("STO").alias("sto_trailers"),
        _spend().alias("total_spend"),
        _spend("LH").alias("lh_spend"),
        _spend("STO").alias("sto_spend"),
    ]


def lane_week_spend(weeks: DataFrame) -> DataFrame:
    """Trailers and spend per ship lane and fiscal week.  A NULL lane is a
    group of its own."""
    return weeks.groupBy("ship_lane", *FISCAL_KEYS).agg(*spend_aggregates())


def lane_week_volume(lane_volumes: DataFrame) -> DataFrame:
    """Cube, COGS and weight per lane, mode and fiscal week, summed and
    rounded to 4 decimals."""
    lane = F.concat(F.col("origin_plant_id"), F.lit("-"), F.col("dest_plant_id"))
    return lane_volumes.withColumn("lane", lane).groupBy("lane", "mode_group", *FISCAL_KEYS).agg(
        *[F.round(F.sum(m), 4).cast("decimal(18,4)").alias(m) for m in VOLUME_MEASURES]
    )


def go_live_status(lanes: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Rollout dates of each scheduled lane and whether co-loading went live
    on or before `as_of`.  The flag is a property of the lane, not of any
    week of its activity."""
    as_of_lit = F.lit(as_of).cast("date")
    return lanes.select(
        F.concat(F.col("ship_dc"), F.lit("-"), F.col("dest_dc")).alias("ship_lane"),
        *ROLLOUT_DATES,
        F.coalesce(F.col("coload_act_go_live_dt") <= as_of_lit, F.lit(False)).alias("go_live_flag"),
    )


def lane_go_live(lanes: DataFrame, as_of: dt.date | str) -> DataFrame:
    """One go-live flag per scheduled lane: true when any of its schedule
    rows has gone live."""
    return go_live_status(lanes, as_of).groupBy("ship_lane").agg(F.bool_or("go_live_flag").alias("go_live_flag"))


def _volume_side(volume: DataFrame, mode: str) -> DataFrame:
    prefix = mode.lower()
    return volume.filter(F.col("mode_group") == mode).select(
        F.col("lane").alias("ship_lane"), *FISCAL_KEYS, *[F.col(m).alias(f"{prefix}_{m}") for m in VOLUME_MEASURES]
    )


def lane_week_fact(spend: DataFrame, volume: DataFrame, lanes: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The lane-week fact: spend and trailers, linehaul and transfer volumes
    (0 when absent) with their totals, the six rollout dates and the go-live
    flag.  Volume in a week with no spend row is left out.  A lane with
    several different schedule rows appears once per row; the measures of
    such a lane are repeated, so sum them per lane and week after picking
    one schedule row."""
    fact = spend.join(_volume_side(volume, "LH"), ["ship_lane", *FISCAL_KEYS], "left").join(
        _volume_side(volume, "STO"), ["ship_lane", *FISCAL_KEYS], "left"
    )
    zero = F.lit(0).cast("decimal(18,4)")
    measures = {}
    for m in VOLUME_MEASURES:
        lh, sto = F.coalesce(F.col(f"lh_{m}"), zero), F.coalesce(F.col(f"sto_{m}"), zero)
        measures[f"total_{m}"] = (lh + sto).cast("decimal(19,4)")
        measures[f"lh_{m}"] = lh
        measures[f"sto_{m}"] = sto
    zero_spend = F.lit(0).cast("decimal(28,2)")
    fact = fact.select(
        "ship_lane",
        *FISCAL_KEYS,
        F.coalesce("total_trailers", F.lit(0).cast("long")).alias("total_trailers"),
        F.coalesce("lh_trailers", F.lit(0).cast("long")).alias("lh_trailers"),
        F.coalesce("sto_trailers", F.lit(0).cast("long")).alias("sto_trailers"),
        F.coalesce("total_spend", zero_spend).alias("total_spend"),
        F.coalesce("lh_spend", zero_spend).alias("lh_spend"),
        F.coalesce("sto_spend", zero_spend).alias("sto_spend"),
        *[v.alias(k) for k, v in measures.items()],
    )
    schedule = go_live_status(lanes, as_of)
    return fact.join(schedule, "ship_lane", "left").withColumn(
        "go_live_flag", F.coalesce("go_live_flag", F.lit(False))
    ).distinct()


def shipment_week_merge_gap(charges: DataFrame, weeks: DataFrame) -> DataFrame:
    """Spend that the lane-week fact merges away: per ship year and mode,
    classified charges and their spend against the distinct shipment-week
    tuples and theirs.  Two charges of one shipment, lane, week, trailer
    flag and amount count once in the fact but twice in period costs, so
    this gap is the difference between the two waterfalls' cost bases."""
    keys = ["ship_year", "mode_group"]
    raw = charges.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("charges"), F.sum("amount").cast("decimal(28,2)").alias("charge_spend")
    )
    merged = weeks.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("shipment_weeks"), F.sum("amount").cast("decimal(28,2)").alias("week_spend")
    )
    zero = F.lit(0).cast("decimal(28,2)")
    return raw.join(merged, keys, "full").select(
        *keys,
        F.coalesce("charges", F.lit(0).cast("long")).alias("charges"),
        F.coalesce("shipment_weeks", F.lit(0).cast("long")).alias("shipment_weeks"),
        F.coalesce("charge_spend", zero).alias("charge_spend"),
        F.coalesce("week_spend", zero).alias("week_spend"),
        (F.coalesce("charge_spend", zero) - F.coalesce("week_spend", zero)).cast("decimal(28,2)").alias("merged_spend"),
    )


#: Fiscal periods that a forecast looks back on: one year.
FORECAST_PERIODS = 12


def lane_spend_forecast(spend: DataFrame, fiscal_days: DataFrame, quarter: int) -> DataFrame:
    """Expected freight spend of each lane in every period of a fiscal quarter: its
    median over the twelve periods before, counting periods without spend as 0.

    Most lanes move little and irregularly.  The median misses them by less than
    the mean or the same period a year ago, which follow single large shipments."""
    periods = fiscal_days.select("fiscal_qtr_id", "fiscal_per_id").distinct()
    asked = [r.fiscal_per_id for r in periods.filter(F.col("fiscal_qtr_id") == quarter).orderBy("fiscal_per_id").collect()]
    recent = periods.filter(F.col("fiscal_qtr_id") < quarter).orderBy(F.col("fiscal_per_id").desc()).limit(FORECAST_PERIODS)
    seen = [r.fiscal_per_id for r in recent.collect()]
    per_period = (
        spend.filter(F.col("fiscal_qtr_id") < quarter)
        .groupBy("ship_lane", "fiscal_per_id")
        .agg(F.coalesce(F.sum("total_spend"), F.lit(0)).cast("double").alias("spend"))
    )
    # At most one value per period looked back on.
    values = F.collect_list(F.when(F.col("fiscal_per_id").isin(seen), F.col("spend")))
    whole = F.array_sort(F.concat("spends", F.array_repeat(F.lit(0.0), F.lit(len(seen)) - F.size("spends"))))
    half = len(seen) // 2
    median = (F.get(whole, F.lit(half)) + F.get(whole, F.lit(len(seen) - half - 1))) / 2
    return per_period.groupBy("ship_lane").agg(values.alias("spends")).select(
        "ship_lane", F.explode(F.array(*map(F.lit, asked)).cast("array<int>")).alias("fiscal_per_id"), F.coalesce(median, F.lit(0.0)).alias("forecast")
    )
