"""Reports on shipments.

Reports are built from the per-shipment parts rather than from the wide view,
so each shipment counts once per group however many child rows would
multiply it in the view.  Where a shipment belongs to several groups (two
stops, two responsible carriers), the distinct values of each child are
paired within the shipment; the number of distinct states, stop types and
modes is bounded by their domains, not by the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulpath.functions import icontains, to_double
from haulpath.operators import shipments as S

KEY = S.KEY


def _bol_cost(invoice: DataFrame, column: str = "total_amount") -> DataFrame:
    return invoice.select(KEY, to_double(column).alias("cost"))


def top_lanes(
    stops_from: DataFrame,
    stops_to: DataFrame,
    carriers: DataFrame,
    weights: DataFrame,
    invoice: DataFrame,
    tags: DataFrame,
    fiscal_year: int = 2025,
    k: int = 20,
) -> DataFrame:
    """Busiest state-to-state lanes by responsible-carrier mode in a fiscal
    year: distinct shipments, their total weight, mean latest-invoice total
    and mean miles of the group's carrier rows; top `k` by count, ties by
    lane then mode.  A shipment without a responsible carrier has mode NULL.

    Inputs: shipper and consignee stops (`stop_address`), responsible
    carriers, per-shipment actual weight, latest invoice and fiscal tags."""
    in_year = tags.filter(F.col("fiscal_yr_id") == fiscal_year).select(KEY)
    o = stops_from.filter(F.col("state").isNotNull()).select(KEY, F.col("state").alias("o_state")).distinct()
    d = stops_to.filter(F.col("state").isNotNull()).select(KEY, F.col("state").alias("d_state")).distinct()
    lanes = (
        o.join(in_year, KEY, "left_semi")
        .join(d, KEY)
        .select(KEY, F.concat("o_state", F.lit("-"), "d_state").alias("lane"))
        .distinct()
    )
    # Miles come from the carrier rows that put each shipment in the group.
    modes = carriers.groupBy(KEY, "mode").agg(F.sum("distance_miles").alias("miles"), F.count("distance_miles").alias("measured"))
    per_bol = lanes.join(modes, KEY, "left").join(weights, KEY, "left").join(_bol_cost(invoice), KEY, "left")
    result = per_bol.groupBy("lane", "mode").agg(
        F.count(F.lit(1)).alias("shipment_count"),
        F.sum("actual_weight").alias("total_weight"),
        F.avg("cost").alias("avg_cost"),
        F.try_divide(F.sum("miles"), F.sum("measured")).alias("avg_miles"),
    )
    return result.orderBy(
        F.col("shipment_count").desc(), F.col("lane").asc_nulls_last(), F.col("mode").asc_nulls_last()
    ).limit(k)


def carrier_scorecard(headers: DataFrame, carriers: DataFrame, weights: DataFrame, invoice: DataFrame, year: int = 2025) -> DataFrame:
    """Per responsible carrier (name and SCAC), for shipments created in
    `year` whose latest invoice total is above 0: shipments, mean cost per
    pound (over shipments with weight above 0), mean service days over the
    group's carrier rows, and spend with each shipment once."""
    ships = (
        headers.filter(F.year("created_ts") == year)
        .select(KEY)
        .join(_bol_cost(invoice), KEY)
        .filter(F.col("cost") > 0)
        .join(weights, KEY, "left")
    )
    pairs = carriers.select(KEY, "carrier_name", "scac").distinct().join(ships, KEY)
    per_group = pairs.groupBy("carrier_name", "scac").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.avg(F.when(F.col("actual_weight") > 0, F.col("cost") / F.col("actual_weight"))).alias("avg_cost_per_lb"),
        F.sum("cost").alias("spend"),
    )
    days = (
        carriers.join(ships.select(KEY), KEY, "left_semi")
        .groupBy("carrier_name", "scac")
        .agg(F.avg("service_days").alias("avg_service_days"))
    )
    return per_group.join(days, ["carrier_name", "scac"], "left").select(
        "carrier_name", "scac", "shipments", "avg_cost_per_lb", "avg_service_days", "spend"
    )


def monthly_spend(headers: DataFrame, weights: DataFrame, invoice: DataFrame, year: int = 2025) -> DataFrame:
    """Per month of creation in `year`: shipments, total and mean latest
    invoice amount, and total actual weight."""
    ships = headers.filter(F.year("created_ts") == year).select(
        KEY, F.trunc(F.to_date("created_ts"), "month").alias("month")
    )
    df = ships.join(_bol_cost(invoice), KEY, "left").join(weights, KEY, "left")
    return df.groupBy("month").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.sum("cost").alias("total_invoice"),
        F.avg("cost").alias("avg_invoice"),
        F.sum("actual_weight").alias("total_weight"),
    )


def _smallest_ids(df: DataFrame, k: int | None) -> DataFrame:
    out = df.orderBy(KEY)
    return out.limit(k) if k is not None else out


def find_by_bol_regex(refs_pivot: DataFrame, pattern: str, k: int = 100) -> DataFrame:
    """Shipments whose BOL number matches `pattern` in full; at most `k`,
    smallest ids first."""
    anchored = rf"\A(?:{pattern})\z"  # `$` would accept a line break at the end
    return _smallest_ids(refs_pivot.filter(F.col("bol_number").rlike(anchored)).select(KEY, "bol_number"), k)


def find_by_bol_like(refs_pivot: DataFrame, contains: str | None, prefix: str | None, equals: str | None, k: int = 100) -> DataFrame:
    """Shipments whose BOL number contains, starts with or equals the given
    texts (case-sensitive); at most `k`, smallest ids first."""
    b = F.col("bol_number")
    cond = F.lit(False)
    if contains is not None:
        cond = cond | b.contains(contains)
    if prefix is not None:
        cond = cond | b.startswith(prefix)
    if equals is not None:
        cond = cond | (b == equals)
    return _smallest_ids(refs_pivot.filter(cond).select(KEY, "bol_number"), k)


def find_by_reference(refs_pivot: DataFrame, text: str, k: int = 100) -> DataFrame:
    """Shipments where `text` appears, ignoring case, in the PRO, PO, SAP BOL
    or order number; at most `k`, smallest ids first."""
    cols = ["pro_number", "po_numbers", "sap_bol", "order_number"]
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(icontains(c, text), F.lit(False))
    return _smallest_ids(refs_pivot.filter(cond).select(KEY, *cols), k)


def find_shipments(direction: DataFrame, directions: list[str] | None = None, bol_id: int | None = None, k: int | None = 10) -> DataFrame:
    """Shipments in the given directions (first `k` by id), or the one
    shipment `bol_id`."""
    if bol_id is not None:
        return direction.filter(F.col(KEY) == bol_id)
    return _smallest_ids(direction.filter(F.col("direction").isin(*(directions or []))), k)


def dc_lane_search(origin_plants: DataFrame, dest_plants: DataFrame, tags: DataFrame, text: str, fiscal_year: int = 2025, k: int = 200) -> DataFrame:
    """Shipments of a fiscal year whose DC-to-DC label (origin plant id, dash,
    destination plant id) contains `text`, ignoring case; the `k` smallest
    by shipment and label."""
    o = origin_plants.select(KEY, F.col("plant_id").alias("o_id")).distinct()
    d = dest_plants.select(KEY, F.col("plant_id").alias("d_id")).distinct()
    in_year = tags.filter(F.col("fiscal_yr_id") == fiscal_year).select(KEY)
    pairs = (
        o.join(in_year, KEY, "left_semi")
        .join(d, KEY)
        .select(KEY, F.concat("o_id", F.lit("-"), "d_id").alias("dc_to_dc"))
        .filter(icontains("dc_to_dc", text))
        .distinct()
    )
    return pairs.orderBy(KEY, "dc_to_dc").limit(k)


def origin_search(addresses: DataFrame, text: str, columns: tuple[str, ...] = ("location_code", "name", "postal_code")) -> DataFrame:
    """Shipper stops whose chosen columns contain `text`, ignoring case."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.coalesce(icontains(c, text), F.lit(False))
    return (
        addresses.filter((F.col("shipment_addr_type") == "shipper") & cond)
        .select(KEY, "location_code", "name", "postal_code")
        .distinct()
    )


def lane_type_counts(headers: DataFrame, addresses: DataFrame, carriers: DataFrame) -> DataFrame:
    """Distinct shipments with an owner per origin and destination stop type,
    responsible mode, status and owner."""
    ships = headers.filter(F.col("owner").isNotNull()).select(KEY, "status", "owner")
    o = addresses.filter(F.col("shipment_addr_type") == "shipper").select(KEY, F.col("addr_type").alias("origin_type")).distinct()
    d = addresses.filter(F.col("shipment_addr_type") == "consignee").select(KEY, F.col("addr_type").alias("dest_type")).distinct()
    m = carriers.select(KEY, "mode").distinct()
    combos = ships.join(o, KEY).join(d, KEY).join(m, KEY)
    return combos.groupBy("origin_type", "dest_type", "mode", "status", "owner").agg(
        F.count_distinct(KEY).alias("shipments")
    )


def origin_monthly_counts(addresses: DataFrame, milestones: DataFrame, texts: list[str]) -> DataFrame:
    """Shipped shipments per month (yyyy/MM) and origin name, for shipper
    cities containing any of `texts`, ignoring case."""
    cond = F.lit(False)
    for t in texts:
        cond = cond | F.coalesce(icontains("city", t), F.lit(False))
    stops = addresses.filter((F.col("shipment_addr_type") == "shipper") & cond).select(
        KEY, F.col("name").alias("origin_name")
    )
    shipped = milestones.filter(F.col("actual_shipped").isNotNull()).select(
        KEY, F.date_format("actual_shipped", "yyyy/MM").alias("ship_month")
    )
    return stops.join(shipped, KEY).groupBy("ship_month", "origin_name").agg(F.count_distinct(KEY).alias("shipments"))


def linehaul_counts(refs_pivot: DataFrame, milestones: DataFrame, addresses: DataFrame, carriers: DataFrame, missing_mode_only: bool = True) -> DataFrame:
    """Shipped linehaul shipments (BOL number containing 'LH') per ship
    year, origin state and responsible mode; by default only pairs whose
    mode is missing."""
    lh = refs_pivot.filter(F.col("bol_number").contains("LH")).select(KEY)
    shipped = milestones.filter(F.col("actual_shipped").isNotNull()).select(
        KEY, F.date_format("actual_shipped", "yyyy").alias("ship_year")
    )
    states = addresses.filter(F.col("shipment_addr_type") == "shipper").select(
        KEY, F.col("state_province").alias("origin_state")
    ).distinct()
    modes = carriers.select(KEY, "mode").distinct()
    df = shipped.join(lh, KEY, "left_semi").join(states, KEY).join(modes, KEY)
    if missing_mode_only:
        df = df.filter(F.col("mode").isNull())
    return df.groupBy("ship_year", "origin_state", "mode").agg(F.count_distinct(KEY).alias("shipments"))


def _dollars(total: Column) -> Column:
    return F.when(total.isNotNull(), F.concat(F.lit("$"), total.cast("long").cast("string")))


def spot_usage(
    headers: DataFrame,
    refs_pivot: DataFrame,
    carriers: DataFrame,
    invoice: DataFrame,
    tags: DataFrame,
    since: dt.date | str = "2025-02-02",
) -> DataFrame:
    """Spot-quote use per fiscal year and period for delivered inbound
    truckloads that dropped on or after `since`: spot and total counts, spot
    share, and settlement totals as whole-dollar text.  `non_spot_total`
    counts only shipments whose spot flag is present but not set."""
    since_ts = F.lit(since).cast("date").cast("timestamp_ntz")
    truck = carriers.filter(F.col("mode") == "Truckload").select(KEY).distinct()
    ships = (
        headers.filter((F.col("status") == "Delivered") & (F.col("drop_latest_ts") >= since_ts))
        .select(KEY)
        .join(truck, KEY, "left_semi")
        .join(refs_pivot.filter(F.col("bol_number").contains("IB")).select(KEY, "spot_quote_carrier"), KEY)
        .join(invoice.select(KEY, to_double("settlement_total").cast("decimal(18,4)").alias("settlement")), KEY, "left")
        .join(tags.select(KEY, "fiscal_yr_id", "fiscal_period"), KEY, "left")
    )
    spot = F.col("spot_quote_carrier").isin("true", "TRUE")
    not_spot = F.col("spot_quote_carrier").isNotNull() & ~spot
    agg = ships.groupBy("fiscal_yr_id", "fiscal_period").agg(
        F.sum(F.when(spot, 1).otherwise(0)).cast("long").alias("spot_count"),
        F.count(F.lit(1)).alias("total_count"),
        F.sum(F.when(spot, F.col("settlement"))).alias("_spot_total"),
        F.sum("settlement").alias("_overall_total"),
        F.sum(F.when(not_spot, F.col("settlement"))).alias("_non_spot_total"),
    )
    return agg.select(
        "fiscal_yr_id",
        "fiscal_period",
        "spot_count",
        "total_count",
        F.round(F.col("spot_count") * 100.0 / F.col("total_count"), 2).alias("spot_pct"),
        _dollars(F.col("_spot_total")).alias("spot_total"),
        _dollars(F.col("_overall_total")).alias("overall_total"),
        _dollars(F.col("_non_spot_total")).alias("non_spot_total"),
    )


def data_freshness(bols: DataFrame) -> DataFrame:
    """The latest load time of the shipment headers."""
    return bols.agg(F.max("last_updated_ts").alias("last_loaded"))


def count_with_order(refs: DataFrame) -> DataFrame:
    """Number of shipments with an order-number reference."""
    return refs.filter((F.col("reference_type") == "Order Number") & F.col("reference_info").isNotNull()).agg(
        F.count_distinct(KEY).alias("shipments")
    )


def current_status_counts(headers: DataFrame) -> DataFrame:
    """Shipments per current status and owner."""
    return headers.groupBy("status", "owner").agg(F.count_distinct(KEY).alias("shipments"))


#: Header states in which a load is no longer under way.
SETTLED = ("Delivered", "Invoiced", "Cancelled")


def overdue_loads(bols: DataFrame, events: DataFrame, carriers: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Loads that were shipped, not delivered and past their delivery window at `as_of`,
    with the last time they were heard of and their carriers.

    Only what had been loaded by then counts: a later header version or status
    message changes nothing."""
    moment = F.lit(as_of.isoformat(sep=" ")).cast(bols.schema["last_updated_ts"].dataType)
    known, heard = (frame.filter(F.col("last_updated_ts") <= moment) for frame in (bols, events))
    late = S.shipment_headers(known).filter((F.col("drop_latest_ts") < moment) & F.coalesce(~F.col("status").isin(*SETTLED), F.lit(True)))
    under_way = S.tracking_milestones(heard, known).filter(F.col("actual_shipped").isNotNull() & F.col("actual_delivery").isNull())
    names = F.array_join(F.array_sort(F.collect_set("scac")), ", ")
    return (
        late.join(under_way.select(KEY), KEY, "left_semi")
        .join(heard.groupBy(KEY).agg(F.max("actual_date").alias("last_event_ts")), KEY, "left")
        .join(carriers.groupBy(KEY).agg(names.alias("carriers")), KEY, "left")
        .select(
            KEY, "status", "drop_latest_ts",
            (F.timestamp_diff("SECOND", F.col("drop_latest_ts"), moment) / F.lit(3600.0)).alias("hours_overdue"),
            "last_event_ts", F.coalesce("carriers", F.lit("")).alias("carriers"),
        )
    )


def vendor_scorecard(
    addresses: DataFrame, headers: DataFrame, weights: DataFrame, invoices: DataFrame, milestones: DataFrame
) -> DataFrame:
    """Shipments, weight, freight and late pickups of each vendor that loads are
    picked up from.  Case and white space of the name do not matter; shipments
    without a name form one vendor (NULL).  Each shipment counts once for a vendor."""
    name = F.trim(F.regexp_replace(F.lower("name"), r"\s+", " "))
    vendors = addresses.filter((F.col("shipment_addr_type") == "shipper") & (F.col("addr_type") == "Vendor"))
    loads = (
        vendors.select(KEY, F.when(name != "", name).alias("vendor")).distinct()
        .join(weights, KEY, "left")
        .join(invoices.select(KEY, to_double("total_amount").alias("total")), KEY, "left")
        .join(milestones.select(KEY, "actual_shipped"), KEY, "left")
        .join(headers.select(KEY, "pickup_latest_ts"), KEY, "left")
    )
    return loads.groupBy("vendor").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.sum("actual_weight").alias("weight"),
        F.sum("total").alias("freight"),
        F.count_if(F.col("actual_shipped").isNotNull() & F.col("pickup_latest_ts").isNotNull()).alias("timed_pickups"),
        F.count_if(F.col("actual_shipped") > F.col("pickup_latest_ts")).alias("late_pickups"),
    )
