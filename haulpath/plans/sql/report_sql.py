"""DuckDB SQL stating the results of the wide shipment view, its KPI form and
the shipment reports that combine several parts (current header, latest
invoice, fiscal tag, weights).  Each `*_SQL` constant is the full statement
for the job of the same name."""

from __future__ import annotations

import re

from haulpath.plans.sql.freight_sql import num

TS_TEXT = r"'^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$'"


def ts(col: str) -> str:
    t = f"trim({col}, E' \\t\\n\\r')"
    return f"(CASE WHEN regexp_matches({t}, {TS_TEXT}) THEN TRY_CAST(replace({t}, 'T', ' ') AS TIMESTAMP) END)"


def whole(col: str) -> str:
    t = f"trim({col}, E' \\t\\n\\r')"
    return f"(CASE WHEN regexp_matches({t}, '^[+-]?\\d+$') THEN TRY_CAST({t} AS INTEGER) END)"


PARTS = f"""
h AS (
  SELECT master_bol_id, status, {ts('created_date_timestamp')} AS created_ts, {ts('drop_latest')} AS drop_latest_ts,
    CAST({ts('drop_earliest')} AS DATE) AS drop_date
  FROM bols QUALIFY row_number() OVER (PARTITION BY master_bol_id ORDER BY last_updated_ts DESC) = 1
),
ft AS (
  SELECT h.master_bol_id, f.fiscal_yr_id, f.fiscal_period FROM h LEFT JOIN fiscal_days f ON f.date_date = h.drop_date
),
inv AS (
  SELECT master_bol_id, queue, reason_code, invoice_number, invoice_date, invoice_weight, total_amount, settlement_total,
    max(extract_date) AS extract_date
  FROM pricesheets WHERE total_amount IS NOT NULL GROUP BY ALL
),
li AS (
  SELECT master_bol_id, {num('total_amount')} AS cost, CAST({num('settlement_total')} AS DECIMAL(18,4)) AS settlement FROM inv
  QUALIFY row_number() OVER (PARTITION BY master_bol_id ORDER BY
    CASE WHEN regexp_matches(trim(invoice_date, E' \\t\\n\\r'), '^\\d{{4}}-\\d{{2}}-\\d{{2}}$')
      THEN TRY_CAST(trim(invoice_date, E' \\t\\n\\r') AS DATE) END DESC NULLS FIRST,
    invoice_number DESC NULLS FIRST, settlement_total DESC NULLS FIRST, queue DESC NULLS FIRST,
    reason_code DESC NULLS FIRST, invoice_weight DESC NULLS FIRST, total_amount DESC NULLS FIRST,
    invoice_date DESC NULLS FIRST, extract_date DESC NULLS FIRST) = 1
),
w AS (SELECT master_bol_id, sum({num('actual_weight')}) AS wt FROM shipments GROUP BY master_bol_id),
rc AS (
  SELECT master_bol_id, carrier_name, scac, mode, {whole('service_days')} AS service_days, {num('distance')} AS miles
  FROM carriers WHERE carrier_type = 'Responsible'
),
p AS (
  SELECT master_bol_id, max(CASE WHEN reference_type = 'BOL' THEN reference_info END) AS bol_number,
    max(CASE WHEN reference_type = 'Spot Quote Carrier' THEN reference_info END) AS spot
  FROM bol_refs GROUP BY master_bol_id
)"""

TOP_LANES_SQL = f"""WITH {PARTS},
o AS (SELECT DISTINCT master_bol_id, state_province AS s FROM addresses
      WHERE shipment_addr_type = 'shipper' AND state_province IS NOT NULL),
d AS (SELECT DISTINCT master_bol_id, state_province AS s FROM addresses
      WHERE shipment_addr_type = 'consignee' AND state_province IS NOT NULL),
g AS (
  SELECT DISTINCT o.master_bol_id, o.s || '-' || d.s AS lane, m.mode
  FROM o JOIN d ON d.master_bol_id = o.master_bol_id
  JOIN ft ON ft.master_bol_id = o.master_bol_id AND ft.fiscal_yr_id = 2025
  LEFT JOIN (SELECT DISTINCT master_bol_id, mode FROM rc) m ON m.master_bol_id = o.master_bol_id
),
agg AS (
  SELECT g.lane, g.mode, count(*) AS shipment_count, sum(w.wt) AS total_weight, avg(li.cost) AS avg_cost
  FROM g LEFT JOIN w ON w.master_bol_id = g.master_bol_id LEFT JOIN li ON li.master_bol_id = g.master_bol_id
  GROUP BY g.lane, g.mode
),
mi AS (
  SELECT g.lane, g.mode, avg(rc.miles) AS avg_miles
  FROM g JOIN rc ON rc.master_bol_id = g.master_bol_id AND rc.mode IS NOT DISTINCT FROM g.mode
  GROUP BY g.lane, g.mode
)
SELECT agg.lane, agg.mode, shipment_count, total_weight, avg_cost, mi.avg_miles
FROM agg LEFT JOIN mi ON mi.lane = agg.lane AND mi.mode IS NOT DISTINCT FROM agg.mode
ORDER BY shipment_count DESC, agg.lane ASC NULLS LAST, agg.mode ASC NULLS LAST LIMIT 20"""

CARRIER_SCORECARD_SQL = f"""WITH {PARTS},
ships AS (
  SELECT h.master_bol_id, li.cost, w.wt FROM h JOIN li ON li.master_bol_id = h.master_bol_id
  LEFT JOIN w ON w.master_bol_id = h.master_bol_id
  WHERE year(h.created_ts) = 2025 AND li.cost > 0
),
pg AS (
  SELECT c.carrier_name, c.scac, count(*) AS shipments, avg(CASE WHEN s.wt > 0 THEN s.cost / s.wt END) AS avg_cost_per_lb,
    sum(s.cost) AS spend
  FROM (SELECT DISTINCT master_bol_id, carrier_name, scac FROM rc) c JOIN ships s ON s.master_bol_id = c.master_bol_id
  GROUP BY ALL
),
dg AS (
  SELECT carrier_name, scac, avg(service_days) AS avg_service_days FROM rc
  WHERE master_bol_id IN (SELECT master_bol_id FROM ships) GROUP BY ALL
)
SELECT pg.carrier_name, pg.scac, shipments, avg_cost_per_lb, avg_service_days, spend
FROM pg LEFT JOIN dg ON dg.carrier_name = pg.carrier_name AND dg.scac = pg.scac"""

MONTHLY_SPEND_SQL = f"""WITH {PARTS}
SELECT CAST(date_trunc('month', h.created_ts) AS DATE) AS month, count(*) AS shipments, sum(li.cost) AS total_invoice,
  avg(li.cost) AS avg_invoice, sum(w.wt) AS total_weight
FROM h LEFT JOIN li ON li.master_bol_id = h.master_bol_id LEFT JOIN w ON w.master_bol_id = h.master_bol_id
WHERE year(h.created_ts) = 2025 GROUP BY 1"""


def _dollars(expr: str) -> str:
    return f"'$' || CAST(CAST(trunc({expr}) AS BIGINT) AS VARCHAR)"


SPOT_USAGE_SQL = f"""WITH {PARTS},
s AS (
  SELECT h.master_bol_id, p.spot, li.settlement, ft.fiscal_yr_id, ft.fiscal_period
  FROM h JOIN p ON p.master_bol_id = h.master_bol_id
  LEFT JOIN li ON li.master_bol_id = h.master_bol_id LEFT JOIN ft ON ft.master_bol_id = h.master_bol_id
  WHERE h.status = 'Delivered' AND h.drop_latest_ts >= TIMESTAMP '2025-02-02 00:00:00' AND contains(p.bol_number, 'IB')
    AND h.master_bol_id IN (SELECT master_bol_id FROM rc WHERE mode = 'Truckload')
)
SELECT fiscal_yr_id, fiscal_period, count(*) FILTER (WHERE spot IN ('true', 'TRUE')) AS spot_count, count(*) AS total_count,
  round(100.0 * count(*) FILTER (WHERE spot IN ('true', 'TRUE')) / count(*), 2) AS spot_pct,
  {_dollars("sum(settlement) FILTER (WHERE spot IN ('true', 'TRUE'))")} AS spot_total,
  {_dollars("sum(settlement)")} AS overall_total,
  {_dollars("sum(settlement) FILTER (WHERE spot IS NOT NULL AND spot NOT IN ('true', 'TRUE'))")} AS non_spot_total
FROM s GROUP BY ALL"""

ORACLE_SQL = {
    "top_lanes": TOP_LANES_SQL,
    "carrier_scorecard": CARRIER_SCORECARD_SQL,
    "monthly_spend": MONTHLY_SPEND_SQL,
    "spot_usage": SPOT_USAGE_SQL,
}


def _timestamps(cols: list[str]) -> str:
    return ", ".join(f"{ts(c)} AS {c}_ts" for c in cols)


def _stop(role: str, prefix: str) -> str:
    lat = num("lat_degrees") + " / 1000000.0"
    lng = num("long_degrees") + " / 1000000.0"
    return f"""{prefix}a AS (
  SELECT master_bol_id, addr_type AS {prefix}_addr_type, location_code AS {prefix}_location_code, name AS {prefix}_name,
    address_line_1 AS {prefix}_address_line_1, address_line_2 AS {prefix}_address_line_2, city AS {prefix}_city,
    state_province AS {prefix}_state, postal_code AS {prefix}_postal_code, country_code AS {prefix}_country_code,
    CASE WHEN lat_direction = 'S' THEN -({lat}) ELSE {lat} END AS {prefix}_lat,
    CASE WHEN long_direction = 'W' THEN -({lng}) ELSE {lng} END AS {prefix}_lng
  FROM addresses WHERE shipment_addr_type = '{role}'
)"""


def _plants(role: str, prefix: str) -> str:
    return f"""{prefix}p AS (
  SELECT DISTINCT a.master_bol_id, coalesce(s.c2, 'No DC') AS {prefix}_dc_name, coalesce(s.c3, 'No Mrkt') AS {prefix}_market,
    coalesce(s.c2_plant_id, '-') AS {prefix}_plant_id, coalesce(s.c2_org, '-') AS {prefix}_business,
    coalesce(s.xd_flag, '-') AS {prefix}_xd_flag
  FROM addresses a LEFT JOIN sites s ON s.c1 = a.name
  WHERE a.shipment_addr_type = '{role}' AND a.master_bol_id IN (SELECT master_bol_id FROM carriers WHERE mode = 'Truckload')
)"""


_BUCKETS = """coalesce(sum(CASE WHEN charge_type IN ('LINE_HAUL', 'ITEM') OR contains(lower(charge_description), 'linehaul')
      OR contains(lower(charge_description), 'fak') THEN amt END), 0) AS line_haul,
    coalesce(sum(CASE WHEN contains(charge_type, 'FUEL') OR contains(lower(charge_description), 'fuel') THEN amt END), 0) AS fuel,
    coalesce(sum(CASE WHEN charge_type = 'ACCESSORIAL' THEN amt END), 0) AS accessorial,
    coalesce(sum(CASE WHEN charge_type = 'DISCOUNT' THEN amt END), 0) AS discount,
    coalesce(sum(CASE WHEN charge_type = 'DEFICIT' THEN amt END), 0) AS deficit,
    max(CASE WHEN contains(lower(charge_description), 'yard') THEN TRUE END) AS yard_pull"""

LATEST_ACTIVITY_SQL = f"""SELECT master_bol_id, type AS latest_activity_type, status AS latest_activity_status,
  coalesce({ts('create_date')}, try_strptime(trim(create_date), '%m/%d/%Y %H:%M')) AS latest_activity_date, activity_info
FROM activities
QUALIFY row_number() OVER (PARTITION BY master_bol_id ORDER BY latest_activity_date DESC NULLS LAST,
  type DESC NULLS LAST, status DESC NULLS LAST, activity_info DESC NULLS LAST) = 1"""

MASTER_CTE = f"""
hd AS (
  SELECT master_bol_id, raw_id, created_by, updated_by, handling_units, comments, pod_received, proof_of_pickup,
    status AS master_bol_status, owner, last_updated_ts,
    {ts('created_date_timestamp')} AS created_ts, {ts('updated_date_timestamp')} AS updated_ts,
    {_timestamps(['pickup_earliest', 'pickup_latest', 'pickup_planned', 'drop_earliest', 'drop_latest', 'drop_planned'])}
  FROM bols WHERE master_bol_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY master_bol_id ORDER BY last_updated_ts DESC) = 1
),
sd AS (
  SELECT master_bol_id, shipment_id, type AS shipment_type, status AS shipment_status,
    {num('actual_weight')} AS actual_weight, {num('planned_weight')} AS planned_weight,
    {num('ordered_weight')} AS ordered_weight, {num('delivered_weight')} AS delivered_weight
  FROM shipments
),
ci AS (
  SELECT master_bol_id, carrier_id, carrier_name, scac, mode, service, {whole('service_days')} AS service_days,
    {num('distance')} AS distance_miles, mc_number, us_dot
  FROM carriers WHERE carrier_type = 'Responsible'
),
{_stop('shipper', 'origin')},
{_stop('consignee', 'dest')},
pk AS (
  SELECT master_bol_id, count(*) AS package_count, sum({num('p.actual_weight')}) AS total_actual_weight,
    sum({num('p.planned_weight')}) AS total_planned_weight,
    sum({num('p.width')} * {num('p.length')} * {num('p.height')}) AS total_volume
  FROM (SELECT master_bol_id, unnest(packages) AS p FROM shipments)
  WHERE p IS NOT NULL AND p.actual_weight IS NOT NULL AND p.actual_weight <> '0'
  GROUP BY master_bol_id
),
ic AS (
  SELECT master_bol_id, queue, reason_code, invoice_number, invoice_date, invoice_weight, total_amount, settlement_total,
    max(extract_date) AS extract_date, {_BUCKETS}
  FROM (SELECT *, {num('charge_amount')} AS amt FROM pricesheets WHERE total_amount IS NOT NULL)
  GROUP BY master_bol_id, queue, reason_code, invoice_number, invoice_date, invoice_weight, total_amount, settlement_total
),
lv AS (
  SELECT * FROM ic
  QUALIFY row_number() OVER (PARTITION BY master_bol_id ORDER BY
    CASE WHEN regexp_matches(trim(invoice_date, E' \\t\\n\\r'), '^\\d{{4}}-\\d{{2}}-\\d{{2}}$')
      THEN TRY_CAST(trim(invoice_date, E' \\t\\n\\r') AS DATE) END DESC NULLS FIRST,
    invoice_number DESC NULLS FIRST, settlement_total DESC NULLS FIRST, queue DESC NULLS FIRST,
    reason_code DESC NULLS FIRST, invoice_weight DESC NULLS FIRST, total_amount DESC NULLS FIRST,
    invoice_date DESC NULLS FIRST, extract_date DESC NULLS FIRST) = 1
),
rp AS (
  SELECT master_bol_id,
    max(CASE WHEN reference_type = 'BOL' THEN reference_info END) AS bol_number,
    max(CASE WHEN reference_type = 'PRO' THEN reference_info END) AS pro_number,
    max(CASE WHEN reference_type = 'SAP BOL' THEN reference_info END) AS sap_bol,
    max(CASE WHEN reference_type = 'Shipment Number' THEN reference_info END) AS shipment_number,
    max(CASE WHEN reference_type = 'Order Number' THEN reference_info END) AS order_number,
    max(CASE WHEN reference_type = 'Load Number' THEN reference_info END) AS load_number,
    max(CASE WHEN reference_type = 'Spot Quote Carrier' THEN reference_info END) AS spot_quote_carrier,
    coalesce(string_agg(CASE WHEN reference_type = 'PO Number' THEN regexp_replace(reference_info, '[ /|,]+', ',', 'g') END, ', '
      ORDER BY CASE WHEN reference_type = 'PO Number' THEN regexp_replace(reference_info, '[ /|,]+', ',', 'g') END), '') AS po_numbers,
    max(CASE WHEN reference_type = 'PO Number' AND contains(lower(reference_info), 'overflow') THEN 'true' END) AS overflow,
    max(CASE WHEN reference_type = 'BOL' THEN (CASE WHEN contains(reference_info, 'LH') THEN 'LH'
      WHEN contains(reference_info, 'IB') THEN 'IB' WHEN contains(reference_info, 'STO') THEN 'STO' END) END) AS direction
  FROM bol_refs GROUP BY master_bol_id
),
la AS ({LATEST_ACTIVITY_SQL}),
tk AS (
  SELECT master_bol_id,
    max(CASE WHEN detail_code = 'AA' THEN actual_date END) AS pickup_appt,
    max(CASE WHEN detail_code = 'AF' THEN actual_date END) AS actual_shipped,
    max(CASE WHEN detail_code = 'AB' THEN actual_date END) AS delivery_appt,
    min(CASE WHEN detail_code = 'X1' THEN actual_date END) AS drop_arrived,
    min(CASE WHEN detail_code = 'X3' THEN actual_date END) AS pickup_arrived,
    min(CASE WHEN detail_code = 'CD' THEN actual_date END) AS delivery_complete
  FROM status_events WHERE detail_code <> 'X6' GROUP BY master_bol_id
),
pr AS (SELECT DISTINCT master_bol_id, status_reason_code AS pickup_late_reason FROM status_events WHERE detail_code = 'AF'),
dr AS (SELECT DISTINCT master_bol_id, status_reason_code AS delivery_late_reason FROM status_events WHERE detail_code = 'X1'),
{_plants('shipper', 'o')},
{_plants('consignee', 'd')},
gla AS (
  SELECT inv.master_bol_id, max(lk.invoice_gl) AS invoice_gl
  FROM (SELECT DISTINCT master_bol_id, invoice_number FROM pricesheets WHERE invoice_number IS NOT NULL) inv
  LEFT JOIN (SELECT invoice_number, invoice_gl FROM charge_feed WHERE invoice_number IS NOT NULL AND invoice_gl IS NOT NULL) lk
    ON lk.invoice_number = inv.invoice_number
  GROUP BY inv.master_bol_id
),
rg AS (
  SELECT master_bol_id, region AS dest_region, division AS dest_division FROM (
    SELECT DISTINCT a.master_bol_id, a.state_province, coalesce(st.region, 'No Region') AS region,
      coalesce(st.division, 'No Division') AS division
    FROM addresses a LEFT JOIN (SELECT DISTINCT state, region, division FROM sites) st ON st.state = a.state_province
    WHERE a.shipment_addr_type = 'consignee')
),
cc AS (
  SELECT DISTINCT a.master_bol_id, s.dc_report, s.cc_report FROM addresses a JOIN sites s ON s.loc_code = a.location_code
  WHERE a.shipment_addr_type = 'consignee' AND a.location_code IS NOT NULL
),
view AS (
  SELECT hd.master_bol_id, sd.shipment_id, rp.bol_number, rp.pro_number, rp.po_numbers, rp.sap_bol, rp.shipment_number,
    rp.order_number, rp.load_number, rp.spot_quote_carrier, rp.overflow, rp.direction,
    hd.raw_id, hd.created_by, hd.created_ts, hd.updated_by, hd.updated_ts, hd.handling_units, hd.comments,
    hd.pod_received, hd.proof_of_pickup, hd.master_bol_status, hd.owner,
    hd.pickup_earliest_ts, hd.pickup_latest_ts, hd.pickup_planned_ts, hd.drop_earliest_ts, hd.drop_latest_ts,
    hd.drop_planned_ts, CAST(hd.drop_earliest_ts AS DATE) AS report_dt,
    origina.origin_addr_type, origina.origin_location_code, origina.origin_name, origina.origin_address_line_1,
    origina.origin_address_line_2, origina.origin_city, origina.origin_state, origina.origin_postal_code,
    origina.origin_country_code, origina.origin_lat, origina.origin_lng,
    desta.dest_addr_type, desta.dest_location_code, desta.dest_name, desta.dest_address_line_1,
    desta.dest_address_line_2, desta.dest_city, desta.dest_state, desta.dest_postal_code,
    desta.dest_country_code, desta.dest_lat, desta.dest_lng, rg.dest_region, rg.dest_division,
    ci.carrier_id, ci.carrier_name, ci.scac, ci.mode, ci.service, ci.service_days, ci.distance_miles, ci.mc_number, ci.us_dot,
    sd.shipment_type, sd.shipment_status, sd.actual_weight, sd.planned_weight, sd.ordered_weight, sd.delivered_weight,
    pk.package_count, pk.total_actual_weight, pk.total_planned_weight, pk.total_volume,
    lv.queue, lv.reason_code, lv.invoice_number, lv.invoice_date, lv.invoice_weight, lv.total_amount,
    lv.settlement_total, lv.extract_date, lv.line_haul, lv.fuel, lv.accessorial, lv.discount, lv.deficit, lv.yard_pull,
    gla.invoice_gl,
    op.o_dc_name, op.o_market, op.o_plant_id, op.o_business, op.o_xd_flag,
    dp.d_dc_name, dp.d_market, dp.d_plant_id, dp.d_business, dp.d_xd_flag, cc.dc_report, cc.cc_report,
    tk.pickup_appt, tk.actual_shipped, tk.delivery_appt, tk.drop_arrived, tk.pickup_arrived, tk.delivery_complete,
    CASE WHEN tk.drop_arrived IS NULL THEN tk.delivery_complete WHEN tk.delivery_complete IS NULL THEN tk.drop_arrived
         ELSE least(tk.drop_arrived, tk.delivery_complete) END AS actual_delivery,
    pr.pickup_late_reason, dr.delivery_late_reason,
    la.latest_activity_type, la.latest_activity_status, la.latest_activity_date, la.activity_info,
    f.fiscal_yr_id, f.fiscal_quarter, f.fiscal_period, f.fiscal_week, hd.last_updated_ts
  FROM hd
  LEFT JOIN sd ON sd.master_bol_id = hd.master_bol_id
  LEFT JOIN ci ON ci.master_bol_id = hd.master_bol_id
  LEFT JOIN origina ON origina.master_bol_id = hd.master_bol_id
  LEFT JOIN desta ON desta.master_bol_id = hd.master_bol_id
  LEFT JOIN pk ON pk.master_bol_id = hd.master_bol_id
  LEFT JOIN lv ON lv.master_bol_id = hd.master_bol_id
  LEFT JOIN rp ON rp.master_bol_id = hd.master_bol_id
  LEFT JOIN la ON la.master_bol_id = hd.master_bol_id
  LEFT JOIN tk ON tk.master_bol_id = hd.master_bol_id
  LEFT JOIN pr ON pr.master_bol_id = hd.master_bol_id
  LEFT JOIN dr ON dr.master_bol_id = hd.master_bol_id
  LEFT JOIN op ON op.master_bol_id = hd.master_bol_id
  LEFT JOIN dp ON dp.master_bol_id = hd.master_bol_id
  LEFT JOIN gla ON gla.master_bol_id = hd.master_bol_id
  LEFT JOIN rg ON rg.master_bol_id = hd.master_bol_id
  LEFT JOIN cc ON cc.master_bol_id = hd.master_bol_id
  LEFT JOIN fiscal_days f ON f.date_date = CAST(hd.drop_earliest_ts AS DATE)
  WHERE origina.origin_state IS NOT NULL OR desta.dest_state IS NOT NULL
)"""

_TOTAL = num("total_amount")

LANE_MEASURES = f"""origin_state || '-' || dest_state AS lane_state_to_state,
  origin_city || ', ' || origin_state || ' to ' || dest_city || ', ' || dest_state AS lane_city_to_city,
  CASE WHEN distance_miles > 0 AND {_TOTAL} > 0 THEN {_TOTAL} / distance_miles END AS cost_per_mile,
  CAST(round(CAST(date_diff('second', date_trunc('second', actual_shipped), date_trunc('second', actual_delivery))
    AS DECIMAL(20, 0)) / 3600, 1) AS DOUBLE) AS transit_hours"""

SHIPMENT_MASTER_SQL = f"WITH {MASTER_CTE}\nSELECT *, {LANE_MEASURES} FROM view"

SHIPMENT_KPIS_SQL = f"""WITH {MASTER_CTE}
SELECT *, {LANE_MEASURES},
  CASE WHEN actual_weight > 0 AND {_TOTAL} > 0 THEN {_TOTAL} / actual_weight END AS cost_per_lb,
  CASE WHEN actual_weight > 0 AND distance_miles > 0 THEN actual_weight / distance_miles END AS lbs_per_mile,
  CAST(date_trunc('month', created_ts) AS DATE) AS created_month, weekofyear(created_ts) AS created_week,
  year(created_ts) AS created_year
FROM view"""

ORACLE_SQL["latest_activity"] = LATEST_ACTIVITY_SQL
ORACLE_SQL["shipment_master"] = SHIPMENT_MASTER_SQL
ORACLE_SQL["shipment_kpis"] = SHIPMENT_KPIS_SQL


def _first(name: str, src: str, order: list[str]) -> str:
    by = ", ".join(f"{c} ASC NULLS LAST" for c in order)
    return f"{name} AS (SELECT * FROM {src} QUALIFY row_number() OVER (PARTITION BY master_bol_id ORDER BY {by}) = 1)"


_STOP_ORDER = ["location_code", "name", "address_line_1", "address_line_2", "city", "state", "postal_code",
               "country_code", "lat", "lng", "addr_type"]
_PLANT_ORDER = ["dc_name", "market", "plant_id", "business", "xd_flag"]

PER_BOL_CTE = f"""{MASTER_CTE},
{_first("sd1", "sd", ["shipment_id"])},
{_first("ci1", "ci", ["carrier_id", "scac", "mode", "distance_miles", "service_days"])},
{_first("oa1", "origina", [f"origin_{c}" for c in _STOP_ORDER])},
{_first("da1", "desta", [f"dest_{c}" for c in _STOP_ORDER])},
{_first("op1", "op", [f"o_{c}" for c in _PLANT_ORDER])},
{_first("dp1", "dp", [f"d_{c}" for c in _PLANT_ORDER])},
{_first("rg1", "rg", ["dest_region", "dest_division"])},
{_first("cc1", "cc", ["dc_report", "cc_report"])},
pr1 AS (SELECT master_bol_id, min(pickup_late_reason) AS pickup_late_reason FROM pr GROUP BY master_bol_id),
dr1 AS (SELECT master_bol_id, min(delivery_late_reason) AS delivery_late_reason FROM dr GROUP BY master_bol_id)"""

# The wide view's select list, taken from the view CTE, with its joins swapped for the one-row parts.
_VIEW_SELECT = MASTER_CTE[MASTER_CTE.index("view AS (") + len("view AS (") : MASTER_CTE.index("  FROM hd\n")]
_SWAPS = {"sd.": "sd1.", "ci.": "ci1.", "origina.": "oa1.", "desta.": "da1.", "op.": "op1.", "dp.": "dp1.",
          "rg.": "rg1.", "cc.": "cc1.", "pr.": "pr1.", "dr.": "dr1."}


def _swap(text: str) -> str:
    return re.sub(r"\b(sd|ci|origina|desta|op|dp|rg|cc|pr|dr)\.", lambda m: _SWAPS[m.group(0)], text)


SHIPMENT_MASTER_PER_BOL_SQL = f"""WITH {PER_BOL_CTE}
SELECT *, {LANE_MEASURES} FROM (
{_swap(_VIEW_SELECT)}  FROM hd
  LEFT JOIN sd1 ON sd1.master_bol_id = hd.master_bol_id
  LEFT JOIN ci1 ON ci1.master_bol_id = hd.master_bol_id
  LEFT JOIN oa1 ON oa1.master_bol_id = hd.master_bol_id
  LEFT JOIN da1 ON da1.master_bol_id = hd.master_bol_id
  LEFT JOIN pk ON pk.master_bol_id = hd.master_bol_id
  LEFT JOIN lv ON lv.master_bol_id = hd.master_bol_id
  LEFT JOIN rp ON rp.master_bol_id = hd.master_bol_id
  LEFT JOIN la ON la.master_bol_id = hd.master_bol_id
  LEFT JOIN tk ON tk.master_bol_id = hd.master_bol_id
  LEFT JOIN pr1 ON pr1.master_bol_id = hd.master_bol_id
  LEFT JOIN dr1 ON dr1.master_bol_id = hd.master_bol_id
  LEFT JOIN op1 ON op1.master_bol_id = hd.master_bol_id
  LEFT JOIN dp1 ON dp1.master_bol_id = hd.master_bol_id
  LEFT JOIN gla ON gla.master_bol_id = hd.master_bol_id
  LEFT JOIN rg1 ON rg1.master_bol_id = hd.master_bol_id
  LEFT JOIN cc1 ON cc1.master_bol_id = hd.master_bol_id
  LEFT JOIN fiscal_days f ON f.date_date = CAST(hd.drop_earliest_ts AS DATE)
  WHERE oa1.origin_state IS NOT NULL OR da1.dest_state IS NOT NULL)"""

ORACLE_SQL["shipment_master_per_bol"] = SHIPMENT_MASTER_PER_BOL_SQL
