"""The shipment view and its parts.

Every part is keyed by `master_bol_id` (the master bill of lading, "BOL") and
is reduced to at most a few rows per shipment before it is joined, so the wide
view is a chain of joins on one key: Spark hash-partitions the header once and
only the parts are shuffled to meet it.  Parts that are aggregates use
`groupBy`, whose map-side partial aggregation keeps a shipment with very many
rows (a tracker left reporting) from landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulpath.functions.parse import has_sql
from haulpath.functions import (
    icontains,
    to_date_text,
    to_double,
    to_int,
    to_timestamp_text,
)

KEY = "master_bol_id"

# Reference types that are pivoted to one column each, with their column name.
REFERENCE_COLUMNS = {
    "BOL": "bol_number",
    "PRO": "pro_number",
    "SAP BOL": "sap_bol",
    "Shipment Number": "shipment_number",
    "Order Number": "order_number",
    "Load Number": "load_number",
    "Spot Quote Carrier": "spot_quote_carrier",
}
PO_TYPE = "PO Number"
# Runs of these characters separate purchase-order numbers in PO text.
PO_SEPARATORS = r"[ /|,]+"


def newest_first(*cols: str) -> list[Column]:
    return [F.col(c).desc_nulls_first() for c in cols]


def first_per_key(df: DataFrame, key: str | list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first by `order`.  Spark plans `row_number() == 1`
    with a partial group limit before the shuffle, so each map task forwards
    at most one row per key and a hot key does not overload one task."""
    keys = [key] if isinstance(key, str) else key
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


# --- headers -----------------------------------------------------------------------


def current_headers(bols: DataFrame) -> DataFrame:
    """The newest version of each shipment header, by load time.  Versions
    that share a load time are identical reloads, so any of them serves."""
    return first_per_key(bols, KEY, [F.col("last_updated_ts").desc()])


def parse_headers(headers: DataFrame) -> DataFrame:
    """Adds typed header times: created, updated, pickup and drop windows,
    and the report date (the day of the earliest drop)."""
    return headers.withColumns(
        {
            "created_ts": to_timestamp_text("created_date_timestamp"),
            "updated_ts": to_timestamp_text("updated_date_timestamp"),
            "pickup_earliest_ts": to_timestamp_text("pickup_earliest"),
            "pickup_latest_ts": to_timestamp_text("pickup_latest"),
            "pickup_planned_ts": to_timestamp_text("pickup_planned"),
            "drop_earliest_ts": to_timestamp_text("drop_earliest"),
            "drop_latest_ts": to_timestamp_text("drop_latest"),
            "drop_planned_ts": to_timestamp_text("drop_planned"),
        }
    ).withColumn("report_dt", F.to_date("drop_earliest_ts"))


HEADER_COLUMNS = [
    KEY, "status", "owner", "created_ts", "updated_ts", "pickup_earliest_ts",
    "pickup_latest_ts", "drop_earliest_ts", "drop_latest_ts", "report_dt", "last_updated_ts",
]


def shipment_headers(bols: DataFrame) -> DataFrame:
    """Current header of each shipment with its text times parsed."""
    return parse_headers(current_headers(bols)).select(*HEADER_COLUMNS)


# --- lines, carriers, stops, packages ----------------------------------------------


def shipment_weights(shipments: DataFrame) -> DataFrame:
    """Each shipment row with its four weights as numbers."""
    return shipments.select(
        KEY,
        "shipment_id",
        F.col("type").alias("shipment_type"),
        F.col("status").alias("shipment_status"),
        *[to_double(c).alias(c) for c in ("actual_weight", "planned_weight", "ordered_weight", "delivered_weight")],
    )


def shipment_actual_weight(shipments: DataFrame) -> DataFrame:
    """Per shipment, the sum of the actual weights of its shipment rows."""
    return shipments.groupBy(KEY).agg(F.sum(to_double("actual_weight")).alias("actual_weight"))


def responsible_carrier(carriers: DataFrame) -> DataFrame:
    """Carrier rows marked exactly 'Responsible', with service days and miles typed."""
    return carriers.filter(F.col("carrier_type") == "Responsible").select(
        KEY,
        "carrier_id",
        "carrier_name",
        "scac",
        "mode",
        "service",
        to_int("service_days").alias("service_days"),
        to_double("distance").alias("distance_miles"),
        "mc_number",
        "us_dot",
    )


def _signed_degrees(degrees: str, direction: str, negative: str) -> Column:
    value = to_double(degrees) / F.lit(1_000_000.0)
    return F.when(F.col(direction) == negative, -value).otherwise(value)


def _stop_columns(prefix: str = "") -> list[Column]:
    """The columns of a stop, with signed decimal coordinates."""
    same = ("location_code", "name", "address_line_1", "address_line_2", "city", "postal_code", "country_code", "addr_type")
    columns = {name: F.col(name) for name in same} | {
        "state": F.col("state_province"),
        "lat": _signed_degrees("lat_degrees", "lat_direction", "S"),
        "lng": _signed_degrees("long_degrees", "long_direction", "W"),
    }
    return [columns[name].alias(f"{prefix}{name}") for name in (*STOP_COLUMNS, "addr_type")]


STOP_COLUMNS = [
    "location_code", "name", "address_line_1", "address_line_2", "city", "state", "postal_code", "country_code", "lat", "lng",
]


def stop_address(addresses: DataFrame, role: str) -> DataFrame:
    """Stops of one role ('shipper' or 'consignee', exact) with signed decimal
    coordinates: micro-degrees / 1e6, negated for south and west."""
    return addresses.filter(F.col("shipment_addr_type") == role).select(KEY, *_stop_columns()).select(KEY, *STOP_COLUMNS)


def package_summary(shipments: DataFrame) -> DataFrame:
    """Per shipment: count, weight sums, mean dimensions and total volume of
    its packages, skipping packages whose weight is NULL or the text '0'."""
    p = shipments.select(KEY, F.explode("packages").alias("p")).filter(
        F.col("p.actual_weight").isNotNull() & (F.col("p.actual_weight") != "0")
    )
    w, l, h = to_double("p.width"), to_double("p.length"), to_double("p.height")
    return p.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("package_count"),
        F.sum(to_double("p.actual_weight")).alias("total_actual_weight"),
        F.sum(to_double("p.planned_weight")).alias("total_planned_weight"),
        F.avg(w).alias("avg_width"),
        F.avg(l).alias("avg_length"),
        F.avg(h).alias("avg_height"),
        F.sum(w * l * h).alias("total_volume"),
    )


# --- tracking ------------------------------------------------------------------------

LATEST_CODES = {"pickup_appt": "AA", "actual_shipped": "AF", "delivery_appt": "AB"}
EARLIEST_CODES = {"drop_arrived": "X1", "pickup_arrived": "X3", "delivery_complete": "CD"}
MILESTONE_COLUMNS = [
    KEY, "pickup_appt", "actual_shipped", "delivery_appt", "drop_arrived",
    "pickup_arrived", "delivery_complete", "actual_delivery",
]


def milestone_aggregates(events: DataFrame) -> list[Column]:
    aggs = [F.max(F.when(F.col("detail_code") == c, F.col("actual_date"))).alias(n) for n, c in LATEST_CODES.items()]
    aggs += [F.min(F.when(F.col("detail_code") == c, F.col("actual_date"))).alias(n) for n, c in EARLIEST_CODES.items()]
    return aggs


def with_actual_delivery(df: DataFrame) -> DataFrame:
    # least() skips NULLs: the earlier of the two that are present.
    return df.withColumn("actual_delivery", F.least("drop_arrived", "delivery_complete")).select(*MILESTONE_COLUMNS)


def tracking_milestones(events: DataFrame, bols: DataFrame) -> DataFrame:
    """Key tracking times per known shipment from status messages, ignoring
    en-route ('X6') messages: latest appointments and shipped time, earliest
    arrivals and completion, and the actual delivery.

    Messages are aggregated per shipment before they meet the header table,
    so the join sees one row per shipment however many messages it has."""
    ev = events.filter(F.col("detail_code") != "X6")
    per_bol = ev.groupBy(KEY).agg(*milestone_aggregates(ev))
    known = bols.select(KEY).distinct()
    return with_actual_delivery(per_bol.join(known, KEY, "left_semi"))


def tracking_with_reasons(events: DataFrame) -> DataFrame:
    """Milestones and the sets of pickup and delivery late reasons of each
    shipment, in one aggregation over the status messages.  A reason set
    holds structs so that a NULL reason is kept as a value; its size is
    bounded by the number of distinct reason codes, however many messages a
    shipment has."""
    ev = events.filter(F.col("detail_code") != "X6")

    def reasons(code: str) -> Column:
        reason = F.struct(F.col("status_reason_code").alias("reason"))
        return F.collect_set(F.when(F.col("detail_code") == code, reason))

    per_bol = ev.groupBy(KEY).agg(
        *milestone_aggregates(ev), reasons("AF").alias("pickup_reasons"), reasons("X1").alias("delivery_reasons")
    )
    return per_bol.withColumn("actual_delivery", F.least("drop_arrived", "delivery_complete"))


def transit_times(milestones: DataFrame) -> DataFrame:
    """Hours from shipped to actual delivery, whole seconds, to 1 decimal."""
    secs = F.timestamp_diff(
        "SECOND", F.date_trunc("second", "actual_shipped"), F.date_trunc("second", "actual_delivery")
    )
    hours = F.round(secs.cast("decimal(20,0)") / F.lit(3600), 1).cast("double")
    return milestones.filter(F.col("actual_shipped").isNotNull() & F.col("actual_delivery").isNotNull()).select(
        KEY, "actual_shipped", "actual_delivery", hours.alias("transit_hours")
    )


def late_reasons(events: DataFrame) -> DataFrame:
    """Distinct reason codes on shipped ('AF', stage pickup) and arrived at
    drop ('X1', stage delivery) messages; a NULL code is a reason of its own."""
    stage = F.when(F.col("detail_code") == "AF", "pickup").when(F.col("detail_code") == "X1", "delivery")
    return (
        events.filter(F.col("detail_code").isin("AF", "X1"))
        .select(KEY, stage.alias("stage"), F.col("status_reason_code").alias("reason_code"))
        .distinct()
    )


# --- invoices --------------------------------------------------------------------------

INVOICE_KEYS = [
    KEY, "queue", "reason_code", "invoice_number", "invoice_date", "invoice_weight",
    "total_amount", "settlement_total",
]


def charge_buckets() -> dict[str, Column]:
    """Independent charge buckets: one charge line can count in several."""
    d = "charge_description"
    return {
        "line_haul": F.expr(f"charge_type IN ('LINE_HAUL', 'ITEM') OR {has_sql(d, 'linehaul')} OR {has_sql(d, 'fak')}"),
        "fuel": F.expr(f"contains(charge_type, 'FUEL') OR {has_sql(d, 'fuel')}"),
        "accessorial": F.expr("charge_type = 'ACCESSORIAL'"),
        "discount": F.expr("charge_type = 'DISCOUNT'"),
        "deficit": F.expr("charge_type = 'DEFICIT'"),
    }


def invoice_charges(pricesheets: DataFrame) -> DataFrame:
    """Charge lines of each invoice summed into line-haul, fuel, accessorial,
    discount and deficit buckets, with a yard-pull flag (TRUE or NULL)."""
    amount = to_double("charge_amount")
    aggs = [F.max("extract_date").alias("extract_date")]
    aggs += [F.coalesce(F.sum(F.when(cond, amount)), F.lit(0.0)).alias(name) for name, cond in charge_buckets().items()]
    aggs.append(F.max(F.when(icontains("charge_description", "yard"), F.lit(True))).alias("yard_pull"))
    return pricesheets.filter(F.col("total_amount").isNotNull()).groupBy(*INVOICE_KEYS).agg(*aggs)


def latest_invoice(charges: DataFrame) -> DataFrame:
    """The most recent invoice of each shipment.  A NULL or unreadable invoice
    date counts as the latest; ties go to the greater invoice number, then
    settlement total, queue, reason, weight and total, NULL first."""
    date = to_date_text("invoice_date")
    ordered = charges.withColumns({"_no_date": date.isNull(), "_date": date})
    order = newest_first(
        "_no_date", "_date", "invoice_number", "settlement_total", "queue", "reason_code",
        "invoice_weight", "total_amount", "invoice_date", "extract_date",
    )
    return first_per_key(ordered, KEY, order).drop("_no_date", "_date")


def gl_account(pricesheets: DataFrame, charge_feed: DataFrame) -> DataFrame:
    """The greatest ledger account posted for any of a shipment's invoices.

    Both sides are reduced before the join: the lookup to one account per
    invoice number, the invoices to distinct (shipment, invoice) pairs."""
    lookup = (
        charge_feed.filter(F.col("invoice_number").isNotNull() & F.col("invoice_gl").isNotNull())
        .groupBy("invoice_number")
        .agg(F.max("invoice_gl").alias("invoice_gl"))
    )
    invoices = pricesheets.filter(F.col("invoice_number").isNotNull()).select(KEY, "invoice_number").distinct()
    return invoices.join(lookup, "invoice_number", "left").groupBy(KEY).agg(F.max("invoice_gl").alias("invoice_gl"))


# --- references -------------------------------------------------------------------------


def normalized_po(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, PO_SEPARATORS, ",")


def _reference_aggregates() -> list[Column]:
    t, info = F.col("reference_type"), F.col("reference_info")
    aggs = [F.max(F.when(t == rt, info)).alias(name) for rt, name in REFERENCE_COLUMNS.items()]
    is_po = t == PO_TYPE
    aggs.append(
        F.coalesce(
            F.array_join(F.array_sort(F.collect_list(F.when(is_po, normalized_po(info)))), ", "),
            F.lit(""),
        ).alias("po_numbers")
    )
    aggs.append(F.max(F.when(is_po & icontains("reference_info", "overflow"), F.lit("true"))).alias("overflow"))
    return aggs


def reference_pivot(refs: DataFrame) -> DataFrame:
    """One row of reference numbers per shipment: the greatest value of each
    reference type, all PO texts (normalised, sorted, joined by ', ') and an
    overflow flag ('true' or NULL)."""
    return refs.groupBy(KEY).agg(*_reference_aggregates())


def _direction_tag() -> Column:
    info = F.col("reference_info")
    return F.when(info.contains("LH"), "LH").when(info.contains("IB"), "IB").when(info.contains("STO"), "STO")


def reference_summary(refs: DataFrame) -> DataFrame:
    """The reference pivot and the shipment direction (NULL without a BOL
    reference) in one aggregation over the references."""
    direction = F.max(F.when(F.col("reference_type") == "BOL", _direction_tag())).alias("direction")
    return refs.groupBy(KEY).agg(*_reference_aggregates(), direction)


def shipment_direction(refs: DataFrame) -> DataFrame:
    """Direction from 'BOL' references: the first of LH, IB, STO found in each
    reference, then the greatest per shipment (STO > LH > IB)."""
    return refs.filter(F.col("reference_type") == "BOL").groupBy(KEY).agg(F.max(_direction_tag()).alias("direction"))


def po_tokens(refs: DataFrame) -> DataFrame:
    """Single PO numbers: non-empty PO texts split on the PO separators."""
    po = refs.filter((F.col("reference_type") == PO_TYPE) & (F.col("reference_info") != ""))
    return po.select(KEY, F.explode(F.split(normalized_po("reference_info"), ",")).alias("po_token")).filter(
        F.col("po_token") != ""
    )


def max_po_token(refs: DataFrame) -> DataFrame:
    """The greatest PO token per shipment, in text order."""
    return po_tokens(refs).groupBy(KEY).agg(F.max("po_token").alias("max_po"))


# --- activity ----------------------------------------------------------------------------


def _us_time(c: str) -> Column:
    """Text such as `03/28/2025 16:05` as a time; NULL for any other."""
    return F.expr(f"try_to_timestamp(trim({c}), 'MM/dd/yyyy HH:mm')").cast("timestamp_ntz")


def latest_activity(activities: DataFrame) -> DataFrame:
    """Newest user activity per shipment by create date, with the remaining
    columns as tie-breakers.  Dates come in two layouts; an activity without
    a readable date counts only where its shipment has no dated one."""
    dated = activities.withColumn("create_date", F.coalesce(to_timestamp_text("create_date"), _us_time("create_date")))
    order = [F.col(c).desc_nulls_last() for c in ("create_date", "type", "status", "activity_info")]
    return first_per_key(dated, KEY, order).select(
        KEY,
        F.col("type").alias("latest_activity_type"),
        F.col("status").alias("latest_activity_status"),
        F.col("create_date").alias("latest_activity_date"),
        "activity_info",
    )


# --- site and calendar lookups ---------------------------------------------------------


def fiscal_tag(bols: DataFrame, fiscal_days: DataFrame) -> DataFrame:
    """Fiscal year, quarter, period and week of each shipment's earliest drop
    date, from its current header."""
    heads = current_headers(bols).select(KEY, F.to_date(to_timestamp_text("drop_earliest")).alias("drop_date"))
    cal = fiscal_days.select(
        F.col("date_date").alias("drop_date"), "fiscal_yr_id", "fiscal_quarter", "fiscal_period", "fiscal_week"
    )
    return heads.join(cal, "drop_date", "left").select(
        KEY, "drop_date", "fiscal_yr_id", "fiscal_quarter", "fiscal_period", "fiscal_week"
    )


def truckload_shipments(carriers: DataFrame) -> DataFrame:
    return carriers.filter(F.col("mode") == "Truckload").select(KEY).distinct()


PLANT_DEFAULTS = {
    "dc_name": ("c2", "No DC"),
    "market": ("c3", "No Mrkt"),
    "plant_id": ("c2_plant_id", "-"),
    "business": ("c2_org", "-"),
    "xd_flag": ("xd_flag", "-"),
}


def _plant_columns() -> list[Column]:
    return [F.coalesce(F.col(src), F.lit(d)).alias(n) for n, (src, d) in PLANT_DEFAULTS.items()]


def plant_lookup(addresses: DataFrame, carriers: DataFrame, sites: DataFrame, role: str = "consignee") -> DataFrame:
    """DC, market, plant id, business and cross-dock flag at one end of each
    truckload shipment, matched to sites by exact facility name."""
    stops = (
        addresses.filter(F.col("shipment_addr_type") == role)
        .select(KEY, "name")
        .join(truckload_shipments(carriers), KEY, "left_semi")
    )
    site = sites.select(F.col("c1").alias("name"), *[src for src, _ in PLANT_DEFAULTS.values()])
    return (
        stops.join(site, "name", "left")
        .select(KEY, *_plant_columns())
        .distinct()
    )


def region_lookup(addresses: DataFrame, sites: DataFrame) -> DataFrame:
    """Region and division of each consignee state."""
    states = sites.select("state", "region", "division").distinct()
    cons = addresses.filter(F.col("shipment_addr_type") == "consignee").select(
        KEY, F.col("state_province").alias("state")
    )
    return (
        cons.join(states, "state", "left")
        .select(
            KEY,
            "state",
            F.coalesce("region", F.lit("No Region")).alias("region"),
            F.coalesce("division", F.lit("No Division")).alias("division"),
        )
        .distinct()
    )


def cost_center(addresses: DataFrame, sites: DataFrame) -> DataFrame:
    """Reporting DC and cost centre of each consignee location code."""
    codes = sites.select(F.col("loc_code").alias("location_code"), "dc_report", "cc_report")
    cons = addresses.filter(
        (F.col("shipment_addr_type") == "consignee") & F.col("location_code").isNotNull()
    ).select(KEY, "location_code")
    return cons.join(codes, "location_code").select(KEY, "dc_report", "cc_report").distinct()


# --- the wide view -------------------------------------------------------------------------


def shipment_stops(addresses: DataFrame, carriers: DataFrame, sites: DataFrame) -> DataFrame:
    """Everything that the view takes from a shipment's stops, as one row of lists:
    both ends, their plants (of truckloads), and regions and cost centres of the
    destination.  Each list has what the operator of that name gives for a shipment.

    The stops are read once.  Facilities are few, so they meet the stops before
    these are shuffled to their shipments."""
    plants = sites.groupBy(F.col("c1").alias("name")).agg(F.collect_set(F.struct(*_plant_columns())).alias("plants"))
    regions = sites.groupBy(F.col("state").alias("state_province")).agg(F.collect_set(F.struct("region", "division")).alias("regions"))
    centers = sites.groupBy(F.col("loc_code").alias("location_code")).agg(F.collect_set(F.struct("dc_report", "cc_report")).alias("centers"))
    no_plant = F.array(F.struct(*(F.lit(default).alias(name) for name, (_, default) in PLANT_DEFAULTS.items())))
    no_region = F.array(F.struct(F.lit(None).cast("string").alias("region"), F.lit(None).cast("string").alias("division")))
    rows = addresses.join(plants, "name", "left").join(regions, "state_province", "left").join(centers, "location_code", "left")

    def listed(role: str, value: Column) -> Column:
        return F.collect_list(F.when(F.col("shipment_addr_type") == role, value))

    def distinct(role: str, values: Column) -> Column:
        return F.array_distinct(F.flatten(listed(role, values)))

    def plants_of(role: str, prefix: str) -> Column:
        return distinct(role, F.transform(F.coalesce("plants", no_plant), lambda p: F.struct(*(p[n].alias(f"{prefix}{n}") for n in PLANT_DEFAULTS))))

    def region(found: Column) -> Column:
        return F.struct(
            F.coalesce(found["region"], F.lit("No Region")).alias("dest_region"),
            F.coalesce(found["division"], F.lit("No Division")).alias("dest_division"),
            F.col("state_province").alias("region_state"),
        )

    lists = rows.filter(F.col("shipment_addr_type").isin("shipper", "consignee")).groupBy(KEY).agg(
        listed("shipper", F.struct(*_stop_columns("origin_"))).alias("origins"),
        listed("consignee", F.struct(*_stop_columns("dest_"))).alias("destinations"),
        plants_of("shipper", "o_").alias("origin_plants"),
        plants_of("consignee", "d_").alias("dest_plants"),
        distinct("consignee", F.transform(F.coalesce("regions", no_region), region)).alias("dest_regions"),
        distinct("consignee", F.col("centers")).alias("cost_centers"),
    )
    truckload = truckload_shipments(carriers).withColumn("truckload", F.lit(True))
    kept = {name: F.when(F.col("truckload"), F.col(name)) for name in ("origin_plants", "dest_plants")}
    return lists.join(truckload, KEY, "left").withColumns(kept).drop("truckload")


STOP_LISTS = ("origins", "destinations", "origin_plants", "dest_plants", "dest_regions", "cost_centers")


def _first_in_list(stops: DataFrame, name: str) -> Column:
    """A list cut to its first element by all fields in turn, NULLs last."""
    fields = stops.schema[name].dataType.elementType.names

    def keyed(element: Column) -> Column:
        keys = [part for i, f in enumerate(fields) for part in (element[f].isNull().alias(f"n{i}"), element[f].alias(f"k{i}"))]
        return F.struct(*keys, element.alias("element"))

    return F.when(F.size(name) > 0, F.array(F.array_min(F.transform(name, keyed))["element"]))


def shipment_parts(t) -> dict[str, DataFrame]:
    """The per-shipment parts of the wide view, computed from input tables
    `t` (anything with the table names as attributes)."""
    return {
        "weights": shipment_weights(t.shipments),
        "carrier": responsible_carrier(t.carriers),
        "stops": shipment_stops(t.addresses, t.carriers, t.sites),
        "packages": package_summary(t.shipments),
        "invoice": latest_invoice(invoice_charges(t.pricesheets)),
        "refs": reference_summary(t.bol_refs),
        "tracking": tracking_with_reasons(t.status_events),
        "gl": gl_account(t.pricesheets, t.charge_feed),
        "activity": latest_activity(t.activities),
    }


MASTER_COLUMNS = [
    # identifiers and references
    KEY, "shipment_id", "bol_number", "pro_number", "po_numbers", "sap_bol", "shipment_number",
    "order_number", "load_number", "spot_quote_carrier", "overflow", "direction",
    # header
    "raw_id", "created_by", "created_ts", "updated_by", "updated_ts", "handling_units", "comments",
    "pod_received", "proof_of_pickup", "master_bol_status", "owner",
    "pickup_earliest_ts", "pickup_latest_ts", "pickup_planned_ts",
    "drop_earliest_ts", "drop_latest_ts", "drop_planned_ts", "report_dt",
    # origin and destination
    "origin_addr_type", "origin_location_code", "origin_name", "origin_address_line_1",
    "origin_address_line_2", "origin_city", "origin_state", "origin_postal_code",
    "origin_country_code", "origin_lat", "origin_lng",
    "dest_addr_type", "dest_location_code", "dest_name", "dest_address_line_1",
    "dest_address_line_2", "dest_city", "dest_state", "dest_postal_code",
    "dest_country_code", "dest_lat", "dest_lng",
    "dest_region", "dest_division",
    # carrier
    "carrier_id", "carrier_name", "scac", "mode", "service", "service_days", "distance_miles",
    "mc_number", "us_dot",
    # shipment line and packages
    "shipment_type", "shipment_status", "actual_weight", "planned_weight", "ordered_weight",
    "delivered_weight", "package_count", "total_actual_weight", "total_planned_weight", "total_volume",
    # pricing
    "queue", "reason_code", "invoice_number", "invoice_date", "invoice_weight", "total_amount",
    "settlement_total", "extract_date", "line_haul", "fuel", "accessorial", "discount", "deficit",
    "yard_pull", "invoice_gl",
    # plants and cost centre
    "o_dc_name", "o_market", "o_plant_id", "o_business", "o_xd_flag",
    "d_dc_name", "d_market", "d_plant_id", "d_business", "d_xd_flag",
    "dc_report", "cc_report",
    # tracking
    "pickup_appt", "actual_shipped", "delivery_appt", "drop_arrived", "pickup_arrived",
    "delivery_complete", "actual_delivery", "pickup_late_reason", "delivery_late_reason",
    # activity
    "latest_activity_type", "latest_activity_status", "latest_activity_date", "activity_info",
    # fiscal
    "fiscal_yr_id", "fiscal_quarter", "fiscal_period", "fiscal_week",
    "last_updated_ts",
]


def _assemble(header: DataFrame, parts: dict[str, DataFrame], fiscal_days: DataFrame, one_per_bol: bool = False) -> DataFrame:
    df = header
    for part in parts.values():
        df = df.join(part, KEY, "left")
    # One row per combination of what the lists hold, as joins with them would give.
    for name in STOP_LISTS:
        df = df.select("*", F.inline_outer(name)).drop(name)
    if one_per_bol:
        smallest = "array_min(filter({0}, x -> x.reason IS NOT NULL)).reason"
        df = df.withColumns(
            {
                "pickup_late_reason": F.expr(smallest.format("pickup_reasons")),
                "delivery_late_reason": F.expr(smallest.format("delivery_reasons")),
            }
        )
    else:
        # One row per pickup reason and delivery reason, as the view's joins give.
        df = df.withColumn("_pickup", F.explode_outer("pickup_reasons")).withColumn(
            "_delivery", F.explode_outer("delivery_reasons")
        )
        df = df.withColumns(
            {"pickup_late_reason": F.col("_pickup.reason"), "delivery_late_reason": F.col("_delivery.reason")}
        )
    cal = fiscal_days.select(
        F.col("date_date").alias("report_dt"), "fiscal_yr_id", "fiscal_quarter", "fiscal_period", "fiscal_week"
    )
    df = df.join(cal, "report_dt", "left")
    view = df.filter(F.col("origin_state").isNotNull() | F.col("dest_state").isNotNull()).select(*MASTER_COLUMNS)
    return view.withColumns(_lane_measures())


def _lane_measures() -> dict[str, Column]:
    """State and city lane labels, cost per mile (when both are above 0) and
    hours from shipping to delivery."""
    total, miles = to_double("total_amount"), F.col("distance_miles")
    secs = F.timestamp_diff(
        "SECOND", F.date_trunc("second", "actual_shipped"), F.date_trunc("second", "actual_delivery")
    )
    return {
        "lane_state_to_state": F.concat(F.col("origin_state"), F.lit("-"), F.col("dest_state")),
        "lane_city_to_city": F.concat(
            F.col("origin_city"), F.lit(", "), F.col("origin_state"), F.lit(" to "),
            F.col("dest_city"), F.lit(", "), F.col("dest_state"),
        ),
        "cost_per_mile": F.when((miles > 0) & (total > 0), total / miles),
        "transit_hours": F.round(secs.cast("decimal(20,0)") / F.lit(3600), 1).cast("double"),
    }


def _header(bols: DataFrame) -> DataFrame:
    return (
        parse_headers(current_headers(bols))
        .filter(F.col(KEY).isNotNull())
        .withColumnRenamed("status", "master_bol_status")
        .drop(
            "created_date_timestamp", "updated_date_timestamp", "pickup_earliest", "pickup_latest",
            "pickup_planned", "drop_earliest", "drop_latest", "drop_planned",
        )
    )


def shipment_master(t, sort: bool = True) -> DataFrame:
    """The wide shipment view: each current header left-joined with its
    shipment lines, responsible carriers, stops, packages, latest invoice,
    references, tracking milestones, late reasons, direction, latest user
    activity, plants, ledger account, region, cost centre and fiscal tags,
    with lane labels, cost per mile and transit hours; newest created first.

    Like the view it models, a shipment with several lines, responsible
    carriers, stops, reasons or site matches appears once per combination;
    `shipment_master_per_bol` is the one-row-per-shipment form."""
    df = _assemble(_header(t.bols), shipment_parts(t), t.fiscal_days)
    return df.orderBy(F.col("created_ts").desc_nulls_last(), F.col(KEY)) if sort else df


def shipment_master_per_bol(t) -> DataFrame:
    """The wide view with exactly one row per shipment.  Each child that can
    multiply a shipment is first reduced to one row: the lowest shipment id,
    the responsible carrier with the lowest carrier id, the first stop of
    each role by location code and name, the smallest late reason, the
    first plant, region and cost centre match."""
    parts = shipment_parts(t)
    parts["weights"] = first_per_key(parts["weights"], KEY, [F.col("shipment_id").asc()])
    parts["carrier"] = first_per_key(
        parts["carrier"], KEY, [F.col(c).asc_nulls_last() for c in ("carrier_id", "scac", "mode", "distance_miles", "service_days")]
    )
    parts["stops"] = parts["stops"].withColumns({name: _first_in_list(parts["stops"], name) for name in STOP_LISTS})
    return _assemble(_header(t.bols), parts, t.fiscal_days, one_per_bol=True)


def shipment_kpis(master: DataFrame) -> DataFrame:
    """Adds measures to the wide view: cost per pound and pounds per mile (each
    only when both inputs are above 0), and created month, week and year."""
    total = to_double("total_amount")
    miles, weight = F.col("distance_miles"), F.col("actual_weight")
    return master.withColumns(
        {
            "cost_per_lb": F.when((weight > 0) & (total > 0), total / weight),
            "lbs_per_mile": F.when((weight > 0) & (miles > 0), weight / miles),
            "created_month": F.trunc(F.to_date("created_ts"), "month"),
            "created_week": F.weekofyear("created_ts"),
            "created_year": F.year("created_ts"),
        }
    )
