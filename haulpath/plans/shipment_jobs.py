"""Jobs on the shipment tables: the wide view, its parts and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from haulpath.operators import backhauls as B
from haulpath.operators import deliveries as D
from haulpath.operators import reports as R
from haulpath.operators import shipments as S
from haulpath.operators import tracking as K
from haulpath.plans import params as P
from haulpath.sources import FreightTables


def _t(spark: SparkSession, base_dir: str) -> FreightTables:
    return FreightTables(spark, base_dir)


def shipment_master(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.shipment_master(_t(spark, base_dir))


def shipment_master_per_bol(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.shipment_master_per_bol(_t(spark, base_dir))


def shipment_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.shipment_kpis(S.shipment_master(_t(spark, base_dir), sort=False))


def shipment_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.shipment_weights(_t(spark, base_dir).shipments)


def responsible_carrier(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.responsible_carrier(_t(spark, base_dir).carriers)


def stop_address(spark: SparkSession, base_dir: str, role: str = "consignee") -> DataFrame:
    return S.stop_address(_t(spark, base_dir).addresses, role)


def package_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.package_summary(_t(spark, base_dir).shipments)


def tracking_milestones(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return S.tracking_milestones(t.status_events, t.bols)


def transit_times(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return S.transit_times(S.tracking_milestones(t.status_events, t.bols))


def late_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.late_reasons(_t(spark, base_dir).status_events)


def invoice_charges(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.invoice_charges(_t(spark, base_dir).pricesheets)


def latest_invoice(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.latest_invoice(S.invoice_charges(_t(spark, base_dir).pricesheets))


def reference_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.reference_pivot(_t(spark, base_dir).bol_refs)


def latest_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.latest_activity(_t(spark, base_dir).activities)


def fiscal_tag(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return S.fiscal_tag(t.bols, t.fiscal_days)


def shipment_direction(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.shipment_direction(_t(spark, base_dir).bol_refs)


def max_po_token(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.max_po_token(_t(spark, base_dir).bol_refs)


def plant_lookup(spark: SparkSession, base_dir: str, role: str = "consignee") -> DataFrame:
    t = _t(spark, base_dir)
    return S.plant_lookup(t.addresses, t.carriers, t.sites, role)


def region_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return S.region_lookup(t.addresses, t.sites)


def cost_center(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return S.cost_center(t.addresses, t.sites)


def gl_account(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return S.gl_account(t.pricesheets, t.charge_feed)


def current_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.current_status_counts(S.shipment_headers(_t(spark, base_dir).bols))


def data_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.data_freshness(_t(spark, base_dir).bols)


def count_with_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.count_with_order(_t(spark, base_dir).bol_refs)


def top_lanes(spark: SparkSession, base_dir: str, fiscal_year: int = P.CURRENT_YEAR, k: int = P.TOP_LANES_K) -> DataFrame:
    t = _t(spark, base_dir)
    return R.top_lanes(
        S.stop_address(t.addresses, "shipper"),
        S.stop_address(t.addresses, "consignee"),
        S.responsible_carrier(t.carriers),
        S.shipment_actual_weight(t.shipments),
        S.latest_invoice(S.invoice_charges(t.pricesheets)),
        S.fiscal_tag(t.bols, t.fiscal_days),
        fiscal_year,
        k,
    )


def carrier_scorecard(spark: SparkSession, base_dir: str, year: int = P.CURRENT_YEAR) -> DataFrame:
    t = _t(spark, base_dir)
    return R.carrier_scorecard(
        S.shipment_headers(t.bols),
        S.responsible_carrier(t.carriers),
        S.shipment_actual_weight(t.shipments),
        S.latest_invoice(S.invoice_charges(t.pricesheets)),
        year,
    )


def monthly_spend(spark: SparkSession, base_dir: str, year: int = P.CURRENT_YEAR) -> DataFrame:
    t = _t(spark, base_dir)
    return R.monthly_spend(
        S.shipment_headers(t.bols),
        S.shipment_actual_weight(t.shipments),
        S.latest_invoice(S.invoice_charges(t.pricesheets)),
        year,
    )


def find_by_bol_regex(spark: SparkSession, base_dir: str, pattern: str = P.BOL_PATTERN, k: int = P.FIND_K) -> DataFrame:
    return R.find_by_bol_regex(S.reference_pivot(_t(spark, base_dir).bol_refs), pattern, k)


def find_by_bol_like(spark: SparkSession, base_dir: str) -> DataFrame:
    refs = S.reference_pivot(_t(spark, base_dir).bol_refs)
    return R.find_by_bol_like(refs, P.BOL_CONTAINS, P.BOL_PREFIX, P.BOL_EQUALS, P.FIND_K)


def find_by_reference(spark: SparkSession, base_dir: str, text: str = P.REFERENCE_TEXT, k: int = P.FIND_K) -> DataFrame:
    return R.find_by_reference(S.reference_pivot(_t(spark, base_dir).bol_refs), text, k)


def find_shipments(spark: SparkSession, base_dir: str, directions: list[str] | None = None, bol_id: int | None = None) -> DataFrame:
    direction = S.shipment_direction(_t(spark, base_dir).bol_refs)
    return R.find_shipments(direction, directions or P.DIRECTIONS, bol_id, P.DIRECTIONS_K)


def dc_lane_search(spark: SparkSession, base_dir: str, text: str = P.DC_LANE_TEXT, fiscal_year: int = P.CURRENT_YEAR) -> DataFrame:
    t = _t(spark, base_dir)
    return R.dc_lane_search(
        S.plant_lookup(t.addresses, t.carriers, t.sites, "shipper"),
        S.plant_lookup(t.addresses, t.carriers, t.sites, "consignee"),
        S.fiscal_tag(t.bols, t.fiscal_days),
        text,
        fiscal_year,
        P.DC_SEARCH_K,
    )


def origin_search(spark: SparkSession, base_dir: str, text: str = P.ORIGIN_TEXT) -> DataFrame:
    return R.origin_search(_t(spark, base_dir).addresses, text)


def lane_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return R.lane_type_counts(S.shipment_headers(t.bols), t.addresses, S.responsible_carrier(t.carriers))


def origin_monthly_counts(spark: SparkSession, base_dir: str, texts: list[str] | None = None) -> DataFrame:
    t = _t(spark, base_dir)
    return R.origin_monthly_counts(t.addresses, S.tracking_milestones(t.status_events, t.bols), texts or P.ORIGIN_CITIES)


def linehaul_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return R.linehaul_counts(
        S.reference_pivot(t.bol_refs),
        S.tracking_milestones(t.status_events, t.bols),
        t.addresses,
        S.responsible_carrier(t.carriers),
    )


def spot_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return R.spot_usage(
        S.shipment_headers(t.bols),
        S.reference_pivot(t.bol_refs),
        S.responsible_carrier(t.carriers),
        S.latest_invoice(S.invoice_charges(t.pricesheets)),
        S.fiscal_tag(t.bols, t.fiscal_days),
        P.SPOT_SINCE,
    )


def carrier_on_time(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return K.carrier_on_time(S.tracking_milestones(t.status_events, t.bols), S.responsible_carrier(t.carriers))


def carrier_transit_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    transit = S.transit_times(S.tracking_milestones(t.status_events, t.bols))
    return K.carrier_transit_quantiles(transit, S.responsible_carrier(t.carriers))


def event_arrival_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.event_arrival_lag(_t(spark, base_dir).status_events)


def hot_shipment_events(spark: SparkSession, base_dir: str, k: int = P.HOT_SHIPMENTS_K) -> DataFrame:
    return K.hot_shipment_events(_t(spark, base_dir).status_events, k)


def invoice_total_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.invoice_total_mismatch(_t(spark, base_dir).pricesheets)


def shipment_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return D.shipment_timeline(D.timeline_entries(S.shipment_headers(t.bols), t.activities, t.status_events))


def shipment_eta(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    milestones = S.tracking_milestones(t.status_events, t.bols)
    features = D.load_features(t.bols, t.carriers, S.stop_address(t.addresses, "shipper"), S.stop_address(t.addresses, "consignee"))
    return D.shipment_eta(milestones, S.transit_times(milestones), features)


def shipment_compliance(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return D.shipment_compliance(
        S.shipment_headers(t.bols),
        S.tracking_milestones(t.status_events, t.bols),
        S.stop_address(t.addresses, "shipper"),
        S.stop_address(t.addresses, "consignee"),
    )


def freight_accrual(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    invoices = S.latest_invoice(S.invoice_charges(t.pricesheets))
    return D.freight_accrual(S.tracking_milestones(t.status_events, t.bols), invoices, t.carriers, t.fiscal_days)


def coload_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    stops = [S.stop_address(t.addresses, role) for role in ("shipper", "consignee")]
    return D.coload_plan(S.shipment_headers(t.bols), S.shipment_weights(t.shipments), *stops)


def backhaul_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    stops = [S.stop_address(t.addresses, role) for role in ("shipper", "consignee")]
    return B.backhaul_plan(B.truckloads(S.shipment_headers(t.bols), t.carriers), *stops)


def overdue_loads(spark: SparkSession, base_dir: str, as_of: dt.datetime = P.OVERDUE_AS_OF) -> DataFrame:
    t = _t(spark, base_dir)
    return R.overdue_loads(t.bols, t.status_events, S.responsible_carrier(t.carriers), as_of)


def vendor_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return R.vendor_scorecard(
        t.addresses,
        S.shipment_headers(t.bols),
        S.shipment_actual_weight(t.shipments),
        S.latest_invoice(S.invoice_charges(t.pricesheets)),
        S.tracking_milestones(t.status_events, t.bols),
    )


def invoice_posting_check(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return K.invoice_posting_check(t.pricesheets, t.charge_feed)
