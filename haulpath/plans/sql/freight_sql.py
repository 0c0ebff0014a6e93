"""DuckDB SQL stating the results of the ledger, lane-week and variance jobs.

These jobs share long chains of steps (classification, lane resolution,
fiscal weeks), so their SQL is composed from common CTEs here rather than
repeated in separate files.  Each `*_SQL` constant is the full statement for
the job of the same name.
"""

from __future__ import annotations

FISCAL = "fiscal_yr_id, fiscal_half, fiscal_quarter, fiscal_qtr_id, fiscal_per_id, fiscal_period, fiscal_week, fiscal_week_id"


def num(col: str) -> str:
    """Text read as a double when it is a plain decimal number."""
    t = f"trim({col}, E' \\t\\n\\r')"
    return f"(CASE WHEN regexp_matches({t}, '^[+-]?(\\d+\\.?\\d*|\\.\\d+)$') THEN CAST({t} AS DOUBLE) END)"


def has(col: str, text: str) -> str:
    return f"contains(lower({col}), '{text}')"


def fallback(c2: str) -> str:
    return (
        f"(CASE WHEN starts_with({c2}, 'PRO') THEN (CASE WHEN strpos({c2}, '-') > 0 "
        f"THEN substr({c2}, 4, greatest(strpos({c2}, '-') - 4, 0)) ELSE '' END) ELSE split_part({c2}, '-', 1) END)"
    )


STO_INVOICE = f"""
  SELECT *, CASE
      WHEN bu IN ('HDS', 'HDP') AND gl_account_match = 'Transfer' AND NOT {has('po_number', 'rtn')}
           AND NOT {has('po_number', 'yard')} AND NOT {has('po_number', 'shuttle')} THEN bu || ' TRANSFER'
      WHEN gl_account_match = 'Transfer' AND ({has('po_number', 'yard')} OR {has('po_number', 'shuttle')}) THEN 'Yard/ Shuttle Moves'
      WHEN gl_account_match = 'Transfer' AND {has('po_number', 'rtn')} THEN 'Return Trailer' END AS sto_expense
  FROM {{src}} WHERE feed = 'sto_invoice'
    AND (ship_year = 2025 OR (ship_year = 2024 AND gl_account_match IN ('Transfer', 'Shuttle')))"""

STO_EDI = f"""
  SELECT *, CASE
      WHEN bu IN ('HDS', 'HDP') AND gl_account_match = 'Transfer' AND carrier_mode <> 'Small Package' THEN bu || ' TRANSFER'
      WHEN gl_account_match = 'Shuttle' AND invoice_scac NOT IN ('ACXM', 'NRLG') THEN 'Yard/ Shuttle Moves' END AS sto_expense
  FROM {{src}} WHERE feed = 'sto_edi'
    AND (ship_year = 2025 OR (ship_year = 2024 AND (gl_account_match = 'Transfer'
         OR (gl_account_match = 'Shuttle' AND invoice_scac NOT IN ('NRLG', 'CCGY', 'ACXM')))))"""

STO_ACTIVITY = f"""
  SELECT *, CASE
      WHEN bu IN ('HDS', 'HDP') AND match = 'No Match' AND NOT {has('po_number', 'rtn')} AND NOT {has('po_number', 'yard')} THEN bu || ' TRANSFER'
      WHEN match = 'No Match' AND {has('po_number', 'yard')} AND NOT {has('po_number', 'rtn')} THEN 'Yard/ Shuttle Moves'
      WHEN match = 'No Match' AND {has('po_number', 'rtn')} AND NOT {has('po_number', 'yard')} THEN 'Return Trailer' END AS sto_expense
  FROM {{src}} WHERE feed = 'sto_activity' AND ship_year = 2025"""

LH_CLASS = f"""
  SELECT *,
    (feed = 'lh_invoice' OR invoice_match = 'No Match') AS gate,
    NOT {has('bol', 'cancelled')} AS live,
    {has('po_number', 'overflow')} AS ov, {has('po_number', 'rtn')} AS rt
  FROM charge_feed WHERE feed IN ('lh_invoice', 'lh_activity') AND bu IN ('HDS', 'HDP')"""

LH_EXPENSE = """CASE WHEN gate AND live AND NOT ov AND NOT rt THEN 'Contract' WHEN gate AND live AND ov THEN 'Overflow'
      WHEN gate AND live AND rt THEN 'Return' END"""

# Classified charges of all five feeds with their ship lane.
CHARGES_CTE = f"""
sto_in AS (SELECT DISTINCT * FROM charge_feed WHERE feed IN ('sto_invoice', 'sto_edi', 'sto_activity')),
sto_all AS ({STO_INVOICE.format(src='sto_in')} UNION ALL {STO_EDI.format(src='sto_in')} UNION ALL {STO_ACTIVITY.format(src='sto_in')}),
lh_all AS ({LH_CLASS}),
ch AS (
  SELECT feed, bol, ship_year, ship_period, ship_week, 'STO' AS mode_group, 1 AS trl, amount, carrier_mode,
         origin_name, origin_zip, dest_name, dest_zip
  FROM sto_all WHERE sto_expense IS NOT NULL
  UNION ALL
  SELECT feed, bol, ship_year, ship_period, ship_week, 'LH' AS mode_group,
         CASE WHEN gate AND live AND po_number IS NOT NULL THEN 1 ELSE 0 END AS trl, amount, carrier_mode,
         origin_name, origin_zip, dest_name, dest_zip
  FROM lh_all WHERE ({LH_EXPENSE}) IS NOT NULL
),
charges AS (
  SELECT ch.*,
    coalesce(o.sto_transactional_id, {fallback('o.c2')}) || '-' ||
    coalesce(CASE WHEN ch.mode_group = 'LH' THEN d.lh_transactional_id ELSE d.sto_transactional_id END, {fallback('d.c2')}) AS ship_lane
  FROM ch
  LEFT JOIN sites o ON o.c1 = ch.origin_name AND o.zip_5 = split_part(ch.origin_zip, '-', 1)
  LEFT JOIN sites d ON d.c1 = ch.dest_name AND d.zip_5 = split_part(ch.dest_zip, '-', 1)
)"""

WEEKS_CTE = f"""{CHARGES_CTE},
wk AS (SELECT DISTINCT {FISCAL} FROM fiscal_days),
sw AS (
  SELECT DISTINCT c.bol, c.ship_lane, c.ship_year, c.ship_week, c.mode_group,
    w.fiscal_yr_id, w.fiscal_half, w.fiscal_quarter, w.fiscal_qtr_id, w.fiscal_per_id, w.fiscal_period, w.fiscal_week,
    w.fiscal_week_id, c.trl, c.amount
  FROM charges c LEFT JOIN wk w ON w.fiscal_yr_id = c.ship_year AND w.fiscal_week = c.ship_week
)"""

LIVE = f"bol IS NOT NULL AND NOT {has('bol', 'cancel')}"

SPEND_CTE = f"""{WEEKS_CTE},
lws AS (
  SELECT ship_lane, {FISCAL},
    CAST(coalesce(sum(CASE WHEN {LIVE} THEN trl END), 0) AS BIGINT) AS total_trailers,
    CAST(coalesce(sum(CASE WHEN {LIVE} AND mode_group = 'LH' THEN trl END), 0) AS BIGINT) AS lh_trailers,
    CAST(coalesce(sum(CASE WHEN {LIVE} AND mode_group = 'STO' THEN trl END), 0) AS BIGINT) AS sto_trailers,
    sum(amount) AS total_spend,
    sum(CASE WHEN mode_group = 'LH' THEN amount END) AS lh_spend,
    sum(CASE WHEN mode_group = 'STO' THEN amount END) AS sto_spend
  FROM sw GROUP BY ship_lane, {FISCAL}
)"""

VOLUME_CTE = f"""
lwv AS (
  SELECT origin_plant_id || '-' || dest_plant_id AS lane, mode_group, {FISCAL},
    CAST(round(sum(cube), 4) AS DECIMAL(18, 4)) AS cube,
    CAST(round(sum(cogs), 4) AS DECIMAL(18, 4)) AS cogs,
    CAST(round(sum(weight), 4) AS DECIMAL(18, 4)) AS weight
  FROM lane_volumes GROUP BY ALL
)"""

MEASURES_CTE = f"""{SPEND_CTE},{VOLUME_CTE},
vol AS (
  SELECT lane, {FISCAL}, sum(cogs) AS cogs, sum(CASE WHEN mode_group = 'LH' THEN cogs END) AS lh_cogs,
    sum(CASE WHEN mode_group = 'STO' THEN cogs END) AS sto_cogs, sum(cube) AS cube, sum(weight) AS weight
  FROM lwv GROUP BY lane, {FISCAL}
),
m AS (
  SELECT s.ship_lane, s.fiscal_yr_id, s.fiscal_half, s.fiscal_quarter, s.fiscal_qtr_id, s.fiscal_per_id,
    s.fiscal_period, s.fiscal_week, s.fiscal_week_id,
    coalesce(s.total_trailers, 0) AS trailers, coalesce(s.total_spend, 0) AS cost,
    coalesce(s.lh_spend, 0) AS lh_cost, coalesce(s.sto_spend, 0) AS sto_cost,
    coalesce(v.cogs, 0) AS cogs, coalesce(v.lh_cogs, 0) AS lh_cogs, coalesce(v.sto_cogs, 0) AS sto_cogs,
    coalesce(v.cube, 0) AS cube, coalesce(v.weight, 0) AS weight
  FROM lws s LEFT JOIN vol v ON v.lane = s.ship_lane AND v.fiscal_yr_id = s.fiscal_yr_id
    AND v.fiscal_half = s.fiscal_half AND v.fiscal_quarter = s.fiscal_quarter AND v.fiscal_qtr_id = s.fiscal_qtr_id
    AND v.fiscal_per_id = s.fiscal_per_id AND v.fiscal_period = s.fiscal_period AND v.fiscal_week = s.fiscal_week
    AND v.fiscal_week_id = s.fiscal_week_id
)"""

PERIOD_METRICS_CTE = f"""{MEASURES_CTE},
pm AS (
  SELECT ship_lane, fiscal_yr_id, fiscal_period, CAST(sum(trailers) AS BIGINT) AS trailers,
    CAST(sum(cost) AS DOUBLE) AS cost, CAST(sum(cogs) AS DOUBLE) AS cogs, CAST(sum(cube) AS DOUBLE) AS cube,
    CAST(sum(weight) AS DOUBLE) AS weight,
    CASE WHEN sum(cogs) = 0 THEN 0 ELSE CAST(sum(cost) AS DOUBLE) / CAST(sum(cogs) AS DOUBLE) END AS freight_share,
    CASE WHEN sum(trailers) = 0 THEN 0 ELSE CAST(sum(cost) AS DOUBLE) / CAST(sum(trailers) AS DOUBLE) END AS cost_per_trailer,
    CASE WHEN sum(trailers) = 0 THEN 0 ELSE CAST(sum(cube) AS DOUBLE) / CAST(sum(trailers) AS DOUBLE) END AS cube_per_trailer
  FROM m GROUP BY ship_lane, fiscal_yr_id, fiscal_period
)"""

PERIOD_OF = """CASE ship_period WHEN 'FEB' THEN 1 WHEN 'MAR' THEN 2 WHEN 'APR' THEN 3 WHEN 'MAY' THEN 4 WHEN 'JUN' THEN 5
  WHEN 'JUL' THEN 6 WHEN 'AUG' THEN 7 WHEN 'SEP' THEN 8 WHEN 'OCT' THEN 9 WHEN 'NOV' THEN 10 WHEN 'DEC' THEN 11
  WHEN 'JAN' THEN 12 END"""

COSTS_CTE = f"""
pc AS (
  SELECT ship_year, {PERIOD_OF} AS period, ship_lane,
    coalesce(sum(CASE WHEN mode_group = 'LH' THEN amount END), 0) AS lh_spend,
    coalesce(sum(CASE WHEN mode_group = 'STO' THEN amount END), 0) AS sto_spend,
    coalesce(sum(CASE WHEN mode_group = 'LH' THEN amount END), 0) + coalesce(sum(CASE WHEN mode_group = 'STO' THEN amount END), 0) AS total_spend,
    CAST(coalesce(sum(CASE WHEN mode_group = 'LH' THEN trl END), 0) AS BIGINT) AS lh_trailers,
    CAST(coalesce(sum(CASE WHEN mode_group = 'STO' THEN trl END), 0) AS BIGINT) AS sto_trailers,
    coalesce(sum(CASE WHEN mode_group = 'LH' AND carrier_mode IN ('Truckload', 'Intermodal') THEN amount END), 0) AS truckload_spend
  FROM charges GROUP BY ALL
)"""

PERIOD_VOLUMES_CTE = """
pv AS (
  SELECT ship_lane, fiscal_yr_id, fiscal_period, sum(cogs) AS cogs, sum(lh_cogs) AS lh_cogs, sum(sto_cogs) AS sto_cogs,
    sum(cube) AS cube, sum(weight) AS weight, CAST(sum(trailers) AS BIGINT) AS trailers
  FROM m GROUP BY ship_lane, fiscal_yr_id, fiscal_period
)"""

SHIPMENT_WEEKS_SQL = f"WITH {WEEKS_CTE}\nSELECT * FROM sw"

LANE_WEEK_SPEND_SQL = f"WITH {SPEND_CTE}\nSELECT * FROM lws"

LANE_WEEK_VOLUME_SQL = f"WITH {VOLUME_CTE}\nSELECT * FROM lwv"

WEEK_RANGE_TOTALS_SQL = f"""WITH {MEASURES_CTE}
SELECT ship_lane, fiscal_yr_id, CAST(sum(trailers) AS BIGINT) AS trailers, sum(cost) AS cost, sum(cogs) AS cogs,
  sum(cube) AS cube, sum(weight) AS weight
FROM m WHERE fiscal_yr_id IN (2024, 2025) AND fiscal_week_id % 100 BETWEEN 1 AND 13
GROUP BY ship_lane, fiscal_yr_id"""

PERIOD_METRICS_SQL = f"WITH {PERIOD_METRICS_CTE}\nSELECT * FROM pm"

PERIOD_VOLUMES_SQL = f"WITH {MEASURES_CTE},{PERIOD_VOLUMES_CTE}\nSELECT * FROM pv"

PERIOD_COSTS_SQL = f"WITH {CHARGES_CTE},{COSTS_CTE}\nSELECT * FROM pc"

LANE_MIX_SQL = f"""WITH {PERIOD_METRICS_CTE},
b AS (SELECT * FROM pm WHERE fiscal_yr_id = 2024 AND ship_lane IS NOT NULL),
c AS (SELECT * FROM pm WHERE fiscal_yr_id = 2025 AND ship_lane IS NOT NULL),
p AS (SELECT b.ship_lane, b.fiscal_period, b.cogs AS g0, c.cogs AS g1, b.cost AS c0, c.cost AS c1
      FROM b JOIN c ON b.ship_lane = c.ship_lane AND b.fiscal_period = c.fiscal_period),
t AS (SELECT fiscal_period, sum(g0) AS s0, sum(g1) AS s1 FROM p GROUP BY fiscal_period)
SELECT p.ship_lane, p.fiscal_period, g0 AS cogs_base, g1 AS cogs_current,
  CASE WHEN s0 = 0 THEN 0 ELSE g0 / s0 END AS mix_base,
  CASE WHEN s1 = 0 THEN 0 ELSE g1 / s1 END AS mix_current,
  CASE WHEN s0 = 0 THEN 0 - c0 ELSE (g0 / s0) * s1 * (CASE WHEN g1 = 0 THEN 0 ELSE c1 / g1 END) - c0 END AS lane_mix_effect
FROM p JOIN t ON p.fiscal_period = t.fiscal_period"""

LANE_COST_TRENDS_SQL = f"""WITH {PERIOD_METRICS_CTE},
b AS (SELECT * FROM pm WHERE fiscal_yr_id = 2024 AND ship_lane IS NOT NULL),
c AS (SELECT * FROM pm WHERE fiscal_yr_id = 2025 AND ship_lane IS NOT NULL),
p AS (
  SELECT coalesce(b.ship_lane, c.ship_lane) AS ship_lane, coalesce(b.fiscal_period, c.fiscal_period) AS fiscal_period,
    coalesce(b.cost, 0) AS cost_base, coalesce(c.cost, 0) AS cost_current,
    coalesce(b.freight_share, 0) AS fs0, coalesce(c.freight_share, 0) AS fs1
  FROM b FULL OUTER JOIN c ON b.ship_lane = c.ship_lane AND b.fiscal_period = c.fiscal_period
)
SELECT ship_lane, fiscal_period, cost_base, cost_current, cost_current - cost_base AS cost_diff,
  CASE WHEN cost_current - cost_base < 0 THEN 'Savings' WHEN cost_current - cost_base > 0 THEN 'Cost Increase' ELSE 'No Change' END AS cost_trend,
  CASE WHEN fs1 < fs0 THEN 'Improved Efficiency' WHEN fs1 > fs0 THEN 'Decreased Efficiency' ELSE 'No Change in Efficiency' END AS efficiency_trend
FROM p"""

RECONCILE_COST_VOLUME_SQL = f"""WITH {MEASURES_CTE},{PERIOD_VOLUMES_CTE},{COSTS_CTE},
j AS (
  SELECT coalesce(v.ship_lane, k.ship_lane) AS ship_lane, coalesce(v.fiscal_yr_id, k.ship_year) AS year,
    coalesce(v.fiscal_period, k.period) AS period,
    CASE WHEN v.ship_lane IS NULL THEN 'Cost Only' WHEN k.ship_lane IS NULL THEN 'Volume Only' ELSE 'Complete Data' END AS data_status,
    v.cogs, k.total_spend, v.trailers AS vt, k.lh_trailers, k.sto_trailers, k.lh_spend, k.truckload_spend
  FROM pv v FULL OUTER JOIN pc k ON v.ship_lane = k.ship_lane AND v.fiscal_yr_id = k.ship_year AND v.fiscal_period = k.period
)
SELECT ship_lane, year, period, data_status,
  CAST(sum(coalesce(cogs, 0)) AS DOUBLE) AS cogs, CAST(sum(coalesce(total_spend, 0)) AS DOUBLE) AS cost,
  CAST(sum(coalesce(vt, lh_trailers + sto_trailers, 0)) AS DOUBLE) AS trailers,
  CAST(sum(coalesce(lh_spend - truckload_spend, 0)) AS DOUBLE) AS ltl_cost
FROM j WHERE year IN (2024, 2025) GROUP BY ALL"""

ALIGN_PERIODS_SQL = f"""WITH {SPEND_CTE},
al AS (SELECT DISTINCT fiscal_yr_id, fiscal_week, align_prd FROM fiscal_days)
SELECT s.ship_lane, s.fiscal_yr_id, a.align_prd, sum(s.total_spend) AS spend, CAST(sum(s.total_trailers) AS BIGINT) AS trailers
FROM lws s LEFT JOIN al a ON a.fiscal_yr_id = s.fiscal_yr_id AND a.fiscal_week = s.fiscal_week
GROUP BY ALL"""

GO_LIVE_STATUS_SQL = """SELECT ship_dc || '-' || dest_dc AS ship_lane, dly_sto_pln_go_live_dt, dly_sto_act_go_live_dt,
  coload_pln_go_live_dt, coload_act_go_live_dt, route_sort_pln_go_live_dt, route_sort_act_go_live_dt,
  coalesce(coload_act_go_live_dt <= DATE '2025-08-01', FALSE) AS go_live_flag
FROM lanes"""

RESOLVE_LANE_SQL = f"""WITH r AS (
  SELECT cf.feed, cf.bol, cf.amount,
    o.c2 AS origin_plant_name, o.xd_flag AS origin_xd_flag,
    coalesce(o.sto_transactional_id, {fallback('o.c2')}) AS origin_plant_id,
    d.c2 AS dest_plant_name, d.xd_flag AS dest_xd_flag, d.c2_org AS dest_source_business,
    coalesce(CASE WHEN starts_with(cf.feed, 'lh') THEN d.lh_transactional_id ELSE d.sto_transactional_id END, {fallback('d.c2')}) AS dest_plant_id
  FROM charge_feed cf
  LEFT JOIN sites o ON o.c1 = cf.origin_name AND o.zip_5 = split_part(cf.origin_zip, '-', 1)
  LEFT JOIN sites d ON d.c1 = cf.dest_name AND d.zip_5 = split_part(cf.dest_zip, '-', 1)
)
SELECT *, origin_plant_id || '-' || dest_plant_id AS ship_lane FROM r"""

STO_FLAG_COLUMNS = "feed, bol, po_number, pro_number, bu, ship_year, ship_week, amount, sto_expense"


def _sto_flags(body: str, hds: str, hdp: str, yard: str, ret: str) -> str:
    return f"""WITH x AS ({body})
SELECT {STO_FLAG_COLUMNS},
  CASE WHEN {hds} THEN 1 ELSE 0 END AS hds_transfer_trl,
  CASE WHEN {hdp} THEN 1 ELSE 0 END AS hdp_transfer_trl,
  CASE WHEN {yard} THEN 1 ELSE 0 END AS yard_shuttle_moves_trl,
  CASE WHEN {ret} THEN 1 ELSE 0 END AS return_trl,
  CASE WHEN sto_expense IS NOT NULL THEN 1 ELSE 0 END AS sto_trl,
  CASE WHEN sto_expense IS NOT NULL THEN 'STO' END AS mode_group
FROM x"""


_T = "gl_account_match = 'Transfer'"
_PLAIN = f"NOT {has('po_number', 'rtn')} AND NOT {has('po_number', 'yard')} AND NOT {has('po_number', 'shuttle')}"
_NO_BD_SCAC = f"NOT {has('invoice_scac', 'bd')}"
_NO_BD_PRO = f"NOT {has('pro_number', 'bd')}"

CLASSIFY_STO_INVOICES_SQL = _sto_flags(
    STO_INVOICE.format(src="charge_feed"),
    f"bu = 'HDS' AND {_T} AND {_PLAIN} AND ((ship_year = 2025 AND {_NO_BD_SCAC}) OR (ship_year = 2024 AND {_NO_BD_PRO}))",
    f"bu = 'HDP' AND {_T} AND {_PLAIN} AND ((ship_year = 2025 AND {_NO_BD_SCAC}) OR (ship_year = 2024 AND {_NO_BD_PRO}))",
    f"{_T} AND ({has('po_number', 'yard')} OR {has('po_number', 'shuttle')}) AND (ship_year = 2025 OR (ship_year = 2024 AND {_NO_BD_PRO}))",
    f"{_T} AND {has('po_number', 'rtn')} AND (ship_year = 2025 OR (ship_year = 2024 AND {_NO_BD_PRO}))",
)

_EDI_T = f"{_T} AND carrier_mode <> 'Small Package' AND {_NO_BD_SCAC} AND (ship_year <> 2024 OR {_NO_BD_PRO})"
CLASSIFY_STO_EDI_SQL = _sto_flags(
    STO_EDI.format(src="charge_feed"),
    f"bu = 'HDS' AND {_EDI_T}",
    f"bu = 'HDP' AND {_EDI_T}",
    f"gl_account_match = 'Shuttle' AND invoice_scac NOT IN ('ACXM', 'NRLG') AND (ship_year <> 2024 OR {_NO_BD_PRO})",
    "FALSE",
)

_U = "match = 'No Match'"
CLASSIFY_STO_ACTIVITY_SQL = _sto_flags(
    STO_ACTIVITY.format(src="charge_feed"),
    f"bu = 'HDS' AND {_U} AND NOT {has('po_number', 'rtn')} AND NOT {has('po_number', 'yard')}",
    f"bu = 'HDP' AND {_U} AND NOT {has('po_number', 'rtn')} AND NOT {has('po_number', 'yard')}",
    f"{_U} AND {has('po_number', 'yard')} AND NOT {has('po_number', 'rtn')}",
    f"{_U} AND {has('po_number', 'rtn')} AND NOT {has('po_number', 'yard')}",
)


def _lh_flags(feed: str, flag_gate: str) -> str:
    return f"""WITH x AS ({LH_CLASS} AND feed = '{feed}')
SELECT feed, bol, po_number, pro_number, bu, ship_year, ship_week, amount, {LH_EXPENSE} AS lh_expense,
  CASE WHEN gate AND live AND NOT ov AND NOT rt AND {flag_gate} THEN 1 ELSE 0 END AS contract_trl,
  CASE WHEN gate AND live AND ov AND {flag_gate} THEN 1 ELSE 0 END AS overflow_trl,
  CASE WHEN gate AND live AND rt AND {flag_gate} THEN 1 ELSE 0 END AS return_trl,
  CASE WHEN gate AND live AND po_number IS NOT NULL THEN 1 ELSE 0 END AS lh_trl,
  CASE WHEN ({LH_EXPENSE}) IS NOT NULL THEN 'LH' END AS mode_group
FROM x"""


CLASSIFY_LH_INVOICES_SQL = _lh_flags("lh_invoice", f"ship_year = 2025 AND {_NO_BD_PRO}")
CLASSIFY_LH_ACTIVITY_SQL = _lh_flags("lh_activity", "TRUE")

CHARGE_FEED_CHECKS_SQL = """WITH o AS (SELECT DISTINCT c1, zip_5 FROM sites),
r AS (
  SELECT cf.feed, cf.amount, cf.bol,
    EXISTS (SELECT 1 FROM o WHERE o.c1 = cf.origin_name AND o.zip_5 = split_part(cf.origin_zip, '-', 1)) AS om,
    EXISTS (SELECT 1 FROM o WHERE o.c1 = cf.dest_name AND o.zip_5 = split_part(cf.dest_zip, '-', 1)) AS dm
  FROM charge_feed cf
),
d AS (SELECT feed, count(*) AS n FROM (SELECT DISTINCT * FROM charge_feed) GROUP BY feed)
SELECT r.feed, count(*) AS rows, count(*) - any_value(d.n) AS repeat_rows,
  count(*) FILTER (WHERE amount IS NULL) AS null_amount, count(*) FILTER (WHERE bol IS NULL) AS null_bol,
  count(*) FILTER (WHERE contains(lower(bol), 'cancel')) AS cancelled,
  count(*) FILTER (WHERE NOT om) AS unmatched_origin, count(*) FILTER (WHERE NOT dm) AS unmatched_dest
FROM r JOIN d ON d.feed = r.feed GROUP BY r.feed"""

NETWORK_CENTER_SQL = f"""WITH p AS (
  SELECT {num('from_lat')} AS lat, {num('from_lng')} AS lng FROM lanes
  UNION ALL
  SELECT {num('to_lat')} AS lat, {num('to_lng')} AS lng FROM lanes
)
SELECT avg(lat) AS center_lat, avg(lng) AS center_lng FROM p"""

_TRL = "(CASE WHEN regexp_matches(trim(total_trl, E' \\t\\n\\r'), '^[+-]?\\d+$') THEN TRY_CAST(trim(total_trl, E' \\t\\n\\r') AS BIGINT) END)"


def _fill(col: str) -> str:
    t = f"trim({col}, E' \\t\\n\\r')"
    return f"CASE WHEN {t} = 'HDS' THEN 'yellow' WHEN {t} = 'HDP' THEN 'orange' ELSE 'black' END"


LANE_MAP_FEATURES_SQL = f"""WITH p AS (
  SELECT *, {num('from_lat')} AS fla, {num('from_lng')} AS flo, {num('to_lat')} AS tla, {num('to_lng')} AS tlo, {_TRL} AS t
  FROM lanes
),
r AS (SELECT min(t) AS lo, max(t) AS hi FROM p),
u AS (
  SELECT p.* FROM p
  WHERE fla IS NOT NULL AND flo IS NOT NULL
    AND NOT (to_lat IS NOT NULL AND trim(to_lat, E' \\t\\n\\r') <> '' AND tla IS NULL)
    AND NOT (to_lng IS NOT NULL AND trim(to_lng, E' \\t\\n\\r') <> '' AND tlo IS NULL)
)
SELECT 'start' AS kind, lane, fla AS lat, flo AS lng, CAST(NULL AS DOUBLE) AS to_lat, CAST(NULL AS DOUBLE) AS to_lng,
  'black' AS color, {_fill('o_bus')} AS fill, CAST(NULL AS DOUBLE) AS width, 'Start: ' || o_bus AS tooltip FROM u
UNION ALL
SELECT 'end', lane, tla, tlo, NULL, NULL, 'black', {_fill('d_bus')}, NULL, 'End: ' || d_bus FROM u
WHERE tla IS NOT NULL AND tlo IS NOT NULL
UNION ALL
SELECT 'line', lane, fla, flo, tla, tlo,
  CASE WHEN lower(trim(colr, E' \\t\\n\\r')) IN ('blue', 'red') THEN lower(trim(colr, E' \\t\\n\\r')) ELSE 'gray' END, NULL,
  CASE WHEN t IS NULL OR r.hi = r.lo THEN 1.0 ELSE 1.0 + 9.0 * CAST(t - r.lo AS DOUBLE) / CAST(r.hi - r.lo AS DOUBLE) END,
  lane || ' (' || total_trl || ')'
FROM u, r WHERE tla IS NOT NULL AND tlo IS NOT NULL"""

CHARGE_CLASS_TOTALS_SQL = f"""WITH s AS (
  SELECT feed, ship_year, sto_expense AS expense_class, CASE WHEN sto_expense IS NOT NULL THEN 1 ELSE 0 END AS trl, amount
  FROM ({STO_INVOICE.format(src='charge_feed')} UNION ALL {STO_EDI.format(src='charge_feed')}
        UNION ALL {STO_ACTIVITY.format(src='charge_feed')})
),
h AS (
  SELECT feed, ship_year, {LH_EXPENSE} AS expense_class,
    CASE WHEN gate AND live AND po_number IS NOT NULL THEN 1 ELSE 0 END AS trl, amount
  FROM ({LH_CLASS})
)
SELECT feed, ship_year, expense_class, count(*) AS charges, CAST(sum(trl) AS BIGINT) AS trailers, sum(amount) AS spend
FROM (SELECT * FROM s UNION ALL SELECT * FROM h) GROUP BY ALL"""

SHIPMENT_WEEK_MERGE_GAP_SQL = f"""WITH {WEEKS_CTE},
r AS (SELECT ship_year, mode_group, count(*) AS charges, sum(amount) AS charge_spend FROM charges GROUP BY ALL),
w AS (SELECT ship_year, mode_group, count(*) AS shipment_weeks, sum(amount) AS week_spend FROM sw GROUP BY ALL)
SELECT coalesce(r.ship_year, w.ship_year) AS ship_year, coalesce(r.mode_group, w.mode_group) AS mode_group,
  coalesce(charges, 0) AS charges, coalesce(shipment_weeks, 0) AS shipment_weeks,
  coalesce(charge_spend, 0) AS charge_spend, coalesce(week_spend, 0) AS week_spend,
  coalesce(charge_spend, 0) - coalesce(week_spend, 0) AS merged_spend
FROM r FULL OUTER JOIN w ON r.ship_year = w.ship_year AND r.mode_group = w.mode_group"""

def _flag_columns(hds: str, hdp: str, yard: str, ret: str) -> str:
    return (
        f"CASE WHEN {hds} THEN 1 ELSE 0 END AS hds_transfer_trl, CASE WHEN {hdp} THEN 1 ELSE 0 END AS hdp_transfer_trl, "
        f"CASE WHEN {yard} THEN 1 ELSE 0 END AS yard_shuttle_moves_trl, CASE WHEN {ret} THEN 1 ELSE 0 END AS return_trl"
    )


_INV_FLAGS = (
    f"bu = 'HDS' AND {_T} AND {_PLAIN} AND ((ship_year = 2025 AND {_NO_BD_SCAC}) OR (ship_year = 2024 AND {_NO_BD_PRO}))",
    f"bu = 'HDP' AND {_T} AND {_PLAIN} AND ((ship_year = 2025 AND {_NO_BD_SCAC}) OR (ship_year = 2024 AND {_NO_BD_PRO}))",
    f"{_T} AND ({has('po_number', 'yard')} OR {has('po_number', 'shuttle')}) AND (ship_year = 2025 OR (ship_year = 2024 AND {_NO_BD_PRO}))",
    f"{_T} AND {has('po_number', 'rtn')} AND (ship_year = 2025 OR (ship_year = 2024 AND {_NO_BD_PRO}))",
)
_EDI_FLAGS = (
    f"bu = 'HDS' AND {_EDI_T}",
    f"bu = 'HDP' AND {_EDI_T}",
    f"gl_account_match = 'Shuttle' AND invoice_scac NOT IN ('ACXM', 'NRLG') AND (ship_year <> 2024 OR {_NO_BD_PRO})",
    "FALSE",
)
_ACT_FLAGS = (
    f"bu = 'HDS' AND {_U} AND NOT {has('po_number', 'rtn')} AND NOT {has('po_number', 'yard')}",
    f"bu = 'HDP' AND {_U} AND NOT {has('po_number', 'rtn')} AND NOT {has('po_number', 'yard')}",
    f"{_U} AND {has('po_number', 'yard')} AND NOT {has('po_number', 'rtn')}",
    f"{_U} AND {has('po_number', 'rtn')} AND NOT {has('po_number', 'yard')}",
)


def _lane_joins(mode: str) -> str:
    return f"""
    o.c2 AS origin_plant_name, o.xd_flag AS origin_xd_flag, coalesce(o.sto_transactional_id, {fallback('o.c2')}) AS origin_plant_id,
    d.c2 AS dest_plant_name, d.xd_flag AS dest_xd_flag, d.c2_org AS dest_source_business,
    coalesce(CASE WHEN {mode} = 'LH' THEN d.lh_transactional_id ELSE d.sto_transactional_id END, {fallback('d.c2')}) AS dest_plant_id
  FROM x
  LEFT JOIN sites o ON o.c1 = x.origin_name AND o.zip_5 = split_part(x.origin_zip, '-', 1)
  LEFT JOIN sites d ON d.c1 = x.dest_name AND d.zip_5 = split_part(x.dest_zip, '-', 1)"""


STO_LEDGER_SQL = f"""WITH x AS (
  SELECT *, {_flag_columns(*_INV_FLAGS)} FROM ({STO_INVOICE.format(src='charge_feed')})
  UNION ALL SELECT *, {_flag_columns(*_EDI_FLAGS)} FROM ({STO_EDI.format(src='charge_feed')})
  UNION ALL SELECT *, {_flag_columns(*_ACT_FLAGS)} FROM ({STO_ACTIVITY.format(src='charge_feed')})
),
l AS (
  SELECT x.*, {_lane_joins("(CASE WHEN x.sto_expense IS NOT NULL THEN 'STO' END)")}
)
SELECT DISTINCT CAST(ship_year AS VARCHAR) || '_' || feed AS source_table, bol, po_number, pro_number, bu, ship_year,
  ship_period, ship_week, create_date, origin_name, origin_code, origin_zip, origin_cc, origin_reporting_dc_name,
  dest_name, dest_code, dest_zip, dest_cc, dest_dc_name, division, region, network, actual_ship, actual_ship_2,
  amount AS settlement_total, carrier_mode, sto_expense, hds_transfer_trl, hdp_transfer_trl, yard_shuttle_moves_trl,
  return_trl, CASE WHEN sto_expense IS NOT NULL THEN 1 ELSE 0 END AS sto_trl,
  CASE WHEN sto_expense IS NOT NULL THEN 'STO' END AS mode_group, origin_plant_name, origin_xd_flag, origin_plant_id,
  dest_plant_name, dest_xd_flag, dest_source_business, dest_plant_id, origin_plant_id || '-' || dest_plant_id AS ship_lane
FROM l"""

_LH_FLAG_GATE = f"(feed <> 'lh_invoice' OR (ship_year = 2025 AND {_NO_BD_PRO}))"

LH_LEDGER_SQL = f"""WITH x AS (
  SELECT *, {LH_EXPENSE} AS lh_expense,
    CASE WHEN gate AND live AND NOT ov AND NOT rt AND {_LH_FLAG_GATE} THEN 1 ELSE 0 END AS contract_trl,
    CASE WHEN gate AND live AND ov AND {_LH_FLAG_GATE} THEN 1 ELSE 0 END AS overflow_trl,
    CASE WHEN gate AND live AND rt AND {_LH_FLAG_GATE} THEN 1 ELSE 0 END AS return_trl,
    CASE WHEN gate AND live AND po_number IS NOT NULL THEN 1 ELSE 0 END AS lh_trl
  FROM ({LH_CLASS})
),
l AS (
  SELECT x.*, {_lane_joins("(CASE WHEN x.lh_expense IS NOT NULL THEN 'LH' END)")}
)
SELECT CAST(ship_year AS VARCHAR) || '_' || feed AS data_source, bol, po_number, pro_number, bu, ship_year, ship_period,
  ship_week, create_date, origin_name, origin_code, origin_zip, dest_name, dest_code, dest_zip, division, region,
  network, origin_cc, origin_reporting_dc_name, dest_cc, dest_dc_name, actual_ship, actual_ship_2, invoice_number,
  invoice_gl, invoice_date, extract_date, invoice_weight, owner, carrier_mode, gl_account_match, invoice_scac,
  carrier_scac, invoice_match, amount AS settlement_total, lh_expense, contract_trl, overflow_trl, return_trl, lh_trl,
  CASE WHEN lh_expense IS NOT NULL THEN 'LH' END AS mode_group, origin_plant_name, origin_xd_flag, origin_plant_id,
  dest_plant_name, dest_xd_flag, dest_source_business, dest_plant_id, origin_plant_id || '-' || dest_plant_id AS ship_lane
FROM l"""


def _side(mode: str) -> str:
    p = mode.lower()
    return f"""{p}v AS (SELECT lane AS ship_lane, {FISCAL}, cube AS {p}_cube, cogs AS {p}_cogs, weight AS {p}_weight
  FROM lwv WHERE mode_group = '{mode}')"""


_KEYS_EQ = " AND ".join(f"{{a}}.{k} = s.{k}" for k in ["ship_lane"] + FISCAL.split(", "))

LANE_WEEK_FACT_SQL = f"""WITH {SPEND_CTE},{VOLUME_CTE},{_side('LH')},{_side('STO')},
f AS (
  SELECT s.*, lhv.lh_cube, lhv.lh_cogs, lhv.lh_weight, stov.sto_cube, stov.sto_cogs, stov.sto_weight
  FROM lws s LEFT JOIN lhv ON {_KEYS_EQ.format(a='lhv')} LEFT JOIN stov ON {_KEYS_EQ.format(a='stov')}
),
sched AS (
  SELECT ship_dc || '-' || dest_dc AS ship_lane, dly_sto_pln_go_live_dt, dly_sto_act_go_live_dt, coload_pln_go_live_dt,
    coload_act_go_live_dt, route_sort_pln_go_live_dt, route_sort_act_go_live_dt,
    coalesce(coload_act_go_live_dt <= DATE '2025-08-01', FALSE) AS go_live_flag
  FROM lanes
)
SELECT DISTINCT f.ship_lane, f.fiscal_yr_id, f.fiscal_half, f.fiscal_quarter, f.fiscal_qtr_id, f.fiscal_per_id,
  f.fiscal_period, f.fiscal_week, f.fiscal_week_id,
  coalesce(total_trailers, 0) AS total_trailers, coalesce(lh_trailers, 0) AS lh_trailers,
  coalesce(sto_trailers, 0) AS sto_trailers, coalesce(total_spend, 0) AS total_spend, coalesce(lh_spend, 0) AS lh_spend,
  coalesce(sto_spend, 0) AS sto_spend,
  coalesce(lh_cube, 0) + coalesce(sto_cube, 0) AS total_cube, coalesce(lh_cube, 0) AS lh_cube, coalesce(sto_cube, 0) AS sto_cube,
  coalesce(lh_cogs, 0) + coalesce(sto_cogs, 0) AS total_cogs, coalesce(lh_cogs, 0) AS lh_cogs, coalesce(sto_cogs, 0) AS sto_cogs,
  coalesce(lh_weight, 0) + coalesce(sto_weight, 0) AS total_weight, coalesce(lh_weight, 0) AS lh_weight,
  coalesce(sto_weight, 0) AS sto_weight,
  dly_sto_pln_go_live_dt, dly_sto_act_go_live_dt, coload_pln_go_live_dt, coload_act_go_live_dt,
  route_sort_pln_go_live_dt, route_sort_act_go_live_dt, coalesce(sched.go_live_flag, FALSE) AS go_live_flag
FROM f LEFT JOIN sched ON sched.ship_lane = f.ship_lane"""

def r2(expr: str) -> str:
    """A double rounded half-up to 2 decimals on its shortest decimal form."""
    return f"CAST(round(CAST(CAST(({expr}) AS VARCHAR) AS DECIMAL(38, 10)), 2) AS DOUBLE)"


GO_LIVE_CTE = """gl AS (
  SELECT ship_dc || '-' || dest_dc AS ship_lane, bool_or(coalesce(coload_act_go_live_dt <= DATE '2025-08-01', FALSE)) AS flag
  FROM lanes GROUP BY 1
)"""

MIX_CTE = f"""{MEASURES_CTE},{GO_LIVE_CTE},
mm AS (SELECT * FROM m WHERE fiscal_yr_id IN (2024, 2025)),
pmx AS (
  SELECT ship_lane, fiscal_yr_id, fiscal_period, CAST(sum(trailers) AS BIGINT) AS trailers, CAST(sum(cost) AS DOUBLE) AS cost,
    CAST(sum(cogs) AS DOUBLE) AS cogs, CAST(sum(cube) AS DOUBLE) AS cube
  FROM mm GROUP BY 1, 2, 3
),
pm2 AS (
  SELECT pmx.*, coalesce(gl.flag, FALSE) AS go_live_flag,
    CASE WHEN cogs = 0 THEN 0 ELSE cost / cogs END AS fs,
    CASE WHEN trailers = 0 THEN 0 ELSE cost / trailers END AS cpt,
    CASE WHEN trailers = 0 THEN 0 ELSE cube / trailers END AS cbt
  FROM pmx LEFT JOIN gl ON gl.ship_lane = pmx.ship_lane
),
b AS (SELECT * FROM pm2 WHERE fiscal_yr_id = 2024 AND ship_lane IS NOT NULL),
c AS (SELECT * FROM pm2 WHERE fiscal_yr_id = 2025 AND ship_lane IS NOT NULL),
pr AS (
  SELECT b.ship_lane AS lane, b.fiscal_period, coalesce(c.go_live_flag, b.go_live_flag) AS go_live_flag,
    b.cogs AS g0, c.cogs AS g1, b.cost AS c0, c.cost AS c1, b.trailers AS n0, c.trailers AS n1, b.fs AS r0, c.fs AS r1,
    b.cpt AS p0, c.cpt AS p1, b.cbt AS q0, c.cbt AS q1
  FROM b JOIN c ON b.ship_lane = c.ship_lane AND b.fiscal_period = c.fiscal_period
),
tot AS (SELECT fiscal_period, sum(g0) AS s0, sum(g1) AS s1 FROM pr GROUP BY 1),
ef AS (
  SELECT pr.*, s0, s1,
    CASE WHEN (g0 < 10000 OR g1 < 10000) AND r0 > 0.5 THEN 0.5 ELSE r0 END AS r0c,
    CASE WHEN (g0 < 10000 OR g1 < 10000) AND r1 > 0.5 THEN 0.5 ELSE r1 END AS r1c
  FROM pr JOIN tot ON tot.fiscal_period = pr.fiscal_period
),
wf AS (
  SELECT lane, fiscal_period, go_live_flag,
    CASE WHEN g0 < 10000 OR g1 < 10000 THEN 'Low' WHEN g0 < 50000 OR g1 < 50000 THEN 'Medium' ELSE 'High' END AS volume_confidence,
    g0 AS cogs_base, g1 AS cogs_current, CASE WHEN g0 = 0 THEN NULL ELSE (g1 - g0) / g0 END AS cogs_pct_change,
    c0 AS cost_base, c1 AS cost_current, c1 - c0 AS total_cost_diff,
    CASE WHEN c0 = 0 THEN NULL ELSE (c1 - c0) / c0 END AS cost_pct_change,
    CASE WHEN s0 = 0 THEN 0 ELSE g0 / s0 END AS lane_mix_pct_base,
    CASE WHEN s1 = 0 THEN 0 ELSE g1 / s1 END AS lane_mix_pct_current,
    CASE WHEN s0 = 0 THEN -c0 ELSE (g0 / s0) * s1 * (CASE WHEN g1 = 0 THEN 0 ELSE c1 / g1 END) - c0 END AS lane_mix_effect,
    r0 AS freight_pct_cogs_base, r1 AS freight_pct_cogs_current,
    {r2('g1 * r0c - c0')} AS cogs_volume_effect, {r2('g1 * r1c - g1 * r0c')} AS freight_rate_effect,
    n0 AS trailers_base, n1 AS trailers_current,
    CASE WHEN n0 = 0 THEN NULL ELSE CAST(n1 - n0 AS DOUBLE) / n0 END AS trailers_pct_change,
    {r2('p0')} AS cost_per_trailer_base, {r2('p1')} AS cost_per_trailer_current,
    {r2('q0')} AS cube_per_trailer_base, {r2('q1')} AS cube_per_trailer_current,
    CASE WHEN c1 - c0 < 0 THEN 'Savings' WHEN c1 - c0 > 0 THEN 'Cost Increase' ELSE 'No Change' END AS cost_trend,
    CASE WHEN r1 < r0 THEN 'Improved Efficiency' WHEN r1 > r0 THEN 'Decreased Efficiency'
         ELSE 'No Change in Efficiency' END AS efficiency_trend
  FROM ef
)"""

MIX_WATERFALL_SQL = f"WITH {MIX_CTE}\nSELECT * FROM wf"


def _summary_columns() -> str:
    cols = []
    for g, cond in (("golive", "go_live_flag"), ("nongolive", "NOT go_live_flag")):
        for m in ("cogs_base", "cogs_current", "cost_base", "cost_current"):
            cols.append(f"sum(CASE WHEN {cond} THEN {m} ELSE 0 END) AS {g}_{m}")
        for src, name in (("cogs_volume_effect", "volume_effect"), ("freight_rate_effect", "rate_effect"),
                          ("lane_mix_effect", "lane_mix_effect")):
            cols.append(f"sum(CASE WHEN {cond} THEN {src} ELSE 0 END) AS {g}_{name}")
    return ",\n  ".join(cols)


def _summary_select() -> str:
    out = ["fiscal_period"]
    for g in ("golive", "nongolive"):
        out += [
            f"{g}_cogs_base", f"{g}_cogs_current", f"{g}_cogs_current - {g}_cogs_base AS {g}_cogs_change",
            f"{g}_cost_base", f"{g}_cost_current", f"{g}_cost_current - {g}_cost_base AS {g}_cost_change",
            f"CASE WHEN {g}_cogs_base = 0 THEN NULL ELSE {g}_cost_base / {g}_cogs_base END AS {g}_freight_pct_base",
            f"CASE WHEN {g}_cogs_current = 0 THEN NULL ELSE {g}_cost_current / {g}_cogs_current END AS {g}_freight_pct_current",
            f"{g}_volume_effect", f"{g}_rate_effect", f"{g}_lane_mix_effect",
        ]
    return ", ".join(out)


GO_LIVE_SUMMARY_SQL = f"""WITH {MIX_CTE},
ps AS (SELECT fiscal_period, {_summary_columns()} FROM wf GROUP BY fiscal_period)
SELECT {_summary_select()} FROM ps ORDER BY fiscal_period"""

COST_DETAIL_CTE = f"""
pcx AS (
  SELECT ship_year, {PERIOD_OF} AS period, ship_lane,
    coalesce(sum(CASE WHEN mode_group = 'LH' THEN amount END), 0) AS lh_spend,
    coalesce(sum(CASE WHEN mode_group = 'STO' THEN amount END), 0) AS sto_spend,
    CAST(coalesce(sum(CASE WHEN mode_group = 'LH' THEN trl END), 0) AS BIGINT) AS lh_trailers,
    CAST(coalesce(sum(CASE WHEN mode_group = 'STO' THEN trl END), 0) AS BIGINT) AS sto_trailers,
    coalesce(sum(CASE WHEN mode_group = 'LH' AND carrier_mode IN ('Truckload', 'Intermodal') THEN amount END), 0) AS tl_lh,
    coalesce(sum(CASE WHEN mode_group = 'STO' AND carrier_mode IN ('Truckload', 'Intermodal') THEN amount END), 0) AS tl_sto
  FROM charges GROUP BY ALL
)"""

_COST_SUMS = ("cogs", "lh_cogs", "sto_cogs", "cost", "lh_cost", "sto_cost", "truckload_lh_cost", "truckload_sto_cost",
              "ltl_cost", "trailers", "cube", "weight")
_COST_MEASURES = _COST_SUMS + ("total_truckload_cost", "freight_share", "cost_per_trailer", "cube_per_trailer")


def _pct(m: str) -> str:
    return f"CASE WHEN {m}_base = 0 THEN NULL ELSE CAST({m}_current - {m}_base AS DOUBLE) / {m}_base END AS {m}_pct_change"


COST_WATERFALL_SQL = f"""WITH {MEASURES_CTE},{PERIOD_VOLUMES_CTE},{COST_DETAIL_CTE},{GO_LIVE_CTE},
j AS (
  SELECT coalesce(v.ship_lane, k.ship_lane) AS ship_lane, coalesce(v.fiscal_yr_id, k.ship_year) AS year,
    coalesce(v.fiscal_period, k.period) AS period,
    CASE WHEN v.ship_lane IS NULL THEN 'Cost Only' WHEN k.ship_lane IS NULL THEN 'Volume Only' ELSE 'Complete Data' END AS data_status,
    v.cogs, v.lh_cogs, v.sto_cogs, v.cube, v.weight, v.trailers AS vt,
    k.lh_spend, k.sto_spend, k.lh_trailers, k.sto_trailers, k.tl_lh, k.tl_sto
  FROM pv v FULL OUTER JOIN pcx k ON v.ship_lane = k.ship_lane AND v.fiscal_yr_id = k.ship_year AND v.fiscal_period = k.period
),
rec AS (
  SELECT j.ship_lane, year, period, data_status,
    CASE WHEN data_status = 'Complete Data' THEN coalesce(gl.flag, FALSE) ELSE FALSE END AS go_live_flag,
    sum(CAST(coalesce(cogs, 0) AS DOUBLE)) AS cogs, sum(CAST(coalesce(lh_cogs, 0) AS DOUBLE)) AS lh_cogs,
    sum(CAST(coalesce(sto_cogs, 0) AS DOUBLE)) AS sto_cogs, sum(CAST(coalesce(cube, 0) AS DOUBLE)) AS cube,
    sum(CAST(coalesce(weight, 0) AS DOUBLE)) AS weight,
    sum(CAST(coalesce(lh_spend + sto_spend, 0) AS DOUBLE)) AS cost, sum(CAST(coalesce(lh_spend, 0) AS DOUBLE)) AS lh_cost,
    sum(CAST(coalesce(sto_spend, 0) AS DOUBLE)) AS sto_cost, sum(CAST(coalesce(tl_lh, 0) AS DOUBLE)) AS truckload_lh_cost,
    sum(CAST(coalesce(tl_sto, 0) AS DOUBLE)) AS truckload_sto_cost,
    sum(CAST(coalesce(vt, lh_trailers + sto_trailers, 0) AS DOUBLE)) AS trailers,
    sum(CAST(coalesce(lh_spend - tl_lh, 0) AS DOUBLE)) AS ltl_cost
  FROM j LEFT JOIN gl ON gl.ship_lane = j.ship_lane
  WHERE year IN (2024, 2025) GROUP BY ALL
),
ym AS (
  SELECT ship_lane, year, period, max(go_live_flag) AS go_live_flag, max(data_status) AS data_status,
    {", ".join(f"sum({m}) AS {m}" for m in _COST_SUMS)}
  FROM rec GROUP BY ship_lane, year, period
),
ym2 AS (
  SELECT *, truckload_lh_cost + truckload_sto_cost AS total_truckload_cost,
    CASE WHEN cogs = 0 THEN 0 ELSE cost / cogs END AS freight_share,
    CASE WHEN trailers = 0 THEN 0 ELSE cost / trailers END AS cost_per_trailer,
    CASE WHEN trailers = 0 THEN 0 ELSE cube / trailers END AS cube_per_trailer
  FROM ym
),
b AS (SELECT * FROM ym2 WHERE year = 2024), c AS (SELECT * FROM ym2 WHERE year = 2025),
pr AS (
  SELECT coalesce(b.ship_lane, c.ship_lane) AS lane, coalesce(b.period, c.period) AS fiscal_period,
    coalesce(c.go_live_flag, b.go_live_flag) AS go_live_flag,
    coalesce(b.data_status, 'Missing 2024') AS data_status_base, coalesce(c.data_status, 'Missing 2025') AS data_status_current,
    CASE WHEN b.data_status = 'Complete Data' AND c.data_status = 'Complete Data' THEN 'Complete'
         WHEN b.year IS NULL THEN '2025 Only' WHEN c.year IS NULL THEN '2024 Only' ELSE 'Partial Data' END AS data_completeness,
    {", ".join(f"coalesce(b.{m}, 0) AS {m}_base, coalesce(c.{m}, 0) AS {m}_current" for m in _COST_MEASURES)}
  FROM b FULL OUTER JOIN c ON b.ship_lane = c.ship_lane AND b.period = c.period
),
cap AS (
  SELECT *, (cogs_base < 10000 OR cogs_current < 10000) AS low FROM pr
),
ef AS (
  SELECT *, CASE WHEN low AND freight_share_base > 0.5 THEN 0.5 ELSE freight_share_base END AS r0c,
    CASE WHEN low AND freight_share_current > 0.5 THEN 0.5 ELSE freight_share_current END AS r1c
  FROM cap
),
fx AS (
  SELECT *, cost_current - cost_base AS total_cost_diff,
    (cogs_current - cogs_base) * r0c AS cogs_volume_effect,
    cogs_current * (r1c - r0c) AS fcogs_leverage,
    CASE WHEN trailers_current = 0 THEN 0 ELSE (cost_per_trailer_current - cost_per_trailer_base) * trailers_current END
      AS cost_per_trailer_rate_impact
  FROM ef
),
fy AS (SELECT *, fcogs_leverage - cost_per_trailer_rate_impact AS mvl_util_impact FROM fx)
SELECT lane, fiscal_period, go_live_flag, data_status_base, data_status_current, data_completeness,
  CASE WHEN cogs_base < 10000 OR cogs_current < 10000 THEN 'Low' WHEN cogs_base < 50000 OR cogs_current < 50000 THEN 'Medium'
       ELSE 'High' END AS volume_confidence,
  CASE WHEN cost_current - cost_base < 0 THEN 'Savings' WHEN cost_current - cost_base > 0 THEN 'Cost Increase'
       ELSE 'No Change' END AS cost_trend,
  CASE WHEN freight_share_current < freight_share_base THEN 'Improved Efficiency'
       WHEN freight_share_current > freight_share_base THEN 'Decreased Efficiency' ELSE 'No Change in Efficiency' END AS efficiency_trend,
  {", ".join(f"{m}_base, {m}_current, {m}_current - {m}_base AS {m}_change, {_pct(m)}" for m in _COST_MEASURES)},
  cogs_volume_effect, fcogs_leverage, cost_per_trailer_rate_impact, mvl_util_impact,
  total_cost_diff - (cogs_volume_effect + cost_per_trailer_rate_impact + mvl_util_impact) - fcogs_leverage AS waterfall_check,
  total_cost_diff - (cogs_volume_effect + cost_per_trailer_rate_impact + mvl_util_impact) AS waterfall_residual
FROM fy"""

_PAIR_MEASURES = ("trailers", "cost", "lh_cost", "sto_cost", "cogs", "lh_cogs", "sto_cogs", "cube", "weight",
                  "freight_share", "cost_per_trailer", "cube_per_trailer")

PAIR_YEARS_SQL = f"""WITH {MEASURES_CTE},{PERIOD_VOLUMES_CTE},{COSTS_CTE},{GO_LIVE_CTE},
pmf AS (
  SELECT ship_lane, fiscal_yr_id, fiscal_period, CAST(sum(trailers) AS BIGINT) AS trailers,
    {", ".join(f"CAST(sum({c}) AS DOUBLE) AS {c}" for c in ("cost", "lh_cost", "sto_cost", "cogs", "lh_cogs", "sto_cogs", "cube", "weight"))},
    CASE WHEN sum(cogs) = 0 THEN 0 ELSE CAST(sum(cost) AS DOUBLE) / CAST(sum(cogs) AS DOUBLE) END AS freight_share,
    CASE WHEN sum(trailers) = 0 THEN 0 ELSE CAST(sum(cost) AS DOUBLE) / CAST(sum(trailers) AS DOUBLE) END AS cost_per_trailer,
    CASE WHEN sum(trailers) = 0 THEN 0 ELSE CAST(sum(cube) AS DOUBLE) / CAST(sum(trailers) AS DOUBLE) END AS cube_per_trailer
  FROM m GROUP BY ship_lane, fiscal_yr_id, fiscal_period
),
j AS (
  SELECT coalesce(v.ship_lane, k.ship_lane) AS ship_lane, coalesce(v.fiscal_yr_id, k.ship_year) AS year,
    coalesce(v.fiscal_period, k.period) AS period,
    CASE WHEN v.ship_lane IS NULL THEN 'Cost Only' WHEN k.ship_lane IS NULL THEN 'Volume Only' ELSE 'Complete Data' END AS data_status
  FROM pv v FULL OUTER JOIN pc k ON v.ship_lane = k.ship_lane AND v.fiscal_yr_id = k.ship_year AND v.fiscal_period = k.period
),
rs AS (SELECT ship_lane, year, period, max(data_status) AS data_status FROM j WHERE year IN (2024, 2025) GROUP BY ALL),
mx AS (
  SELECT pmf.*, coalesce(gl.flag, FALSE) AS go_live_flag, rs.data_status
  FROM pmf LEFT JOIN gl ON gl.ship_lane = pmf.ship_lane
  LEFT JOIN rs ON rs.ship_lane = pmf.ship_lane AND rs.year = pmf.fiscal_yr_id AND rs.period = pmf.fiscal_period
),
b AS (SELECT * FROM mx WHERE fiscal_yr_id = 2024),
c AS (SELECT * FROM mx WHERE fiscal_yr_id = 2025)
SELECT coalesce(b.ship_lane, c.ship_lane) AS lane, coalesce(b.fiscal_period, c.fiscal_period) AS fiscal_period,
  {", ".join(f"coalesce(b.{m}, 0) AS {m}_base, coalesce(c.{m}, 0) AS {m}_current" for m in _PAIR_MEASURES)},
  b.go_live_flag AS go_live_flag_base, c.go_live_flag AS go_live_flag_current,
  coalesce(b.data_status, 'Missing 2024') AS data_status_base, coalesce(c.data_status, 'Missing 2025') AS data_status_current,
  coalesce(c.go_live_flag, b.go_live_flag) AS go_live_flag,
  CASE WHEN b.data_status = 'Complete Data' AND c.data_status = 'Complete Data' THEN 'Complete'
       WHEN b.fiscal_yr_id IS NULL THEN '2025 Only' WHEN c.fiscal_yr_id IS NULL THEN '2024 Only' ELSE 'Partial Data' END AS data_completeness
FROM b FULL OUTER JOIN c ON b.ship_lane = c.ship_lane AND b.fiscal_period = c.fiscal_period"""

# The refresh stores the fact partitioned by fiscal year, so that column is read back last.
FREIGHT_REFRESH_SQL = f"""WITH fact AS ({LANE_WEEK_FACT_SQL})
SELECT * EXCLUDE (fiscal_yr_id), fiscal_yr_id FROM fact"""

ORACLE_SQL = {
    "freight_refresh": FREIGHT_REFRESH_SQL,
    "pair_years": PAIR_YEARS_SQL,
    "cost_waterfall": COST_WATERFALL_SQL,
    "mix_waterfall": MIX_WATERFALL_SQL,
    "go_live_summary": GO_LIVE_SUMMARY_SQL,
    "sto_ledger": STO_LEDGER_SQL,
    "lh_ledger": LH_LEDGER_SQL,
    "lane_week_fact": LANE_WEEK_FACT_SQL,
    "charge_class_totals": CHARGE_CLASS_TOTALS_SQL,
    "shipment_week_merge_gap": SHIPMENT_WEEK_MERGE_GAP_SQL,
    "shipment_weeks": SHIPMENT_WEEKS_SQL,
    "lane_week_spend": LANE_WEEK_SPEND_SQL,
    "lane_week_spend_upsert": LANE_WEEK_SPEND_SQL,
    "lane_week_volume": LANE_WEEK_VOLUME_SQL,
    "week_range_totals": WEEK_RANGE_TOTALS_SQL,
    "period_metrics": PERIOD_METRICS_SQL,
    "period_volumes": PERIOD_VOLUMES_SQL,
    "period_costs": PERIOD_COSTS_SQL,
    "lane_mix": LANE_MIX_SQL,
    "lane_cost_trends": LANE_COST_TRENDS_SQL,
    "reconcile_cost_volume": RECONCILE_COST_VOLUME_SQL,
    "align_periods": ALIGN_PERIODS_SQL,
    "go_live_status": GO_LIVE_STATUS_SQL,
    "resolve_lane": RESOLVE_LANE_SQL,
    "classify_sto_invoices": CLASSIFY_STO_INVOICES_SQL,
    "classify_sto_edi": CLASSIFY_STO_EDI_SQL,
    "classify_sto_activity": CLASSIFY_STO_ACTIVITY_SQL,
    "classify_lh_invoices": CLASSIFY_LH_INVOICES_SQL,
    "classify_lh_activity": CLASSIFY_LH_ACTIVITY_SQL,
    "charge_feed_checks": CHARGE_FEED_CHECKS_SQL,
    "network_center": NETWORK_CENTER_SQL,
    "lane_map_features": LANE_MAP_FEATURES_SQL,
}
