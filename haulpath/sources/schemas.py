"""Declared schemas of the input tables.

Inputs are read with these schemas instead of inferring them, so a changed
upstream type fails loudly at the scan rather than deep inside a job.
Text fields stay strings here; operators parse them where they are used.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


def _ints(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.IntegerType(), True) for n in names]


BIGINT = T.LongType()
TS = T.TimestampNTZType()

FISCAL_KEYS = [
    "fiscal_yr_id",
    "fiscal_half",
    "fiscal_quarter",
    "fiscal_qtr_id",
    "fiscal_per_id",
    "fiscal_period",
    "fiscal_week",
    "fiscal_week_id",
]

PACKAGE = T.StructType(_strings("actual_weight", "planned_weight", "width", "length", "height"))

SCHEMAS: dict[str, T.StructType] = {
    "bols": T.StructType(
        [T.StructField("master_bol_id", BIGINT)]
        + _strings(
            "raw_id", "created_by", "created_date_timestamp", "updated_by",
            "updated_date_timestamp", "handling_units", "comments", "pod_received",
            "proof_of_pickup", "status", "owner", "pickup_earliest", "pickup_latest",
            "pickup_planned", "drop_earliest", "drop_latest", "drop_planned",
        )
        + [T.StructField("last_updated_ts", TS)]
    ),
    "shipments": T.StructType(
        [T.StructField("shipment_id", BIGINT), T.StructField("master_bol_id", BIGINT)]
        + _strings(
            "type", "status", "assigned_to", "quoted_to", "quoted_date", "quoted_by",
            "actual_weight", "planned_weight", "ordered_weight", "delivered_weight",
            "pickup_earliest", "pickup_latest", "drop_earliest", "drop_latest",
        )
        + [T.StructField("packages", T.ArrayType(PACKAGE))]
    ),
    "carriers": T.StructType(
        [T.StructField("master_bol_id", BIGINT), T.StructField("carrier_id", BIGINT)]
        + _strings(
            "carrier_name", "carrier_type", "scac", "mode", "service", "service_days",
            "distance", "mc_number", "us_dot",
        )
    ),
    "addresses": T.StructType(
        [T.StructField("master_bol_id", BIGINT)]
        + _strings(
            "shipment_addr_type", "addr_type", "location_code", "name", "address_line_1",
            "address_line_2", "city", "state_province", "postal_code", "country_code",
            "lat_degrees", "lat_direction", "long_degrees", "long_direction",
        )
    ),
    "status_events": T.StructType(
        [
            T.StructField("master_bol_id", BIGINT),
            T.StructField("event_id", BIGINT),
            T.StructField("detail_code", T.StringType()),
            T.StructField("shipment_status_id", BIGINT),
            T.StructField("create_date", TS),
            T.StructField("planned_date", TS),
            T.StructField("appointment_date", TS),
            T.StructField("actual_date", TS),
            T.StructField("status_reason", T.StringType()),
            T.StructField("status_reason_code", T.StringType()),
            T.StructField("last_updated_ts", TS),
        ]
    ),
    "pricesheets": T.StructType(
        [T.StructField("master_bol_id", BIGINT)]
        + _strings(
            "queue", "reason_code", "invoice_number", "invoice_date", "extract_date",
            "invoice_weight", "total_amount", "settlement_total", "charge_type",
            "charge_description", "charge_amount",
        )
    ),
    "bol_refs": T.StructType(
        [T.StructField("master_bol_id", BIGINT), T.StructField("shipment_id", BIGINT)]
        + _strings("reference_type", "reference_info")
    ),
    "activities": T.StructType(
        [T.StructField("master_bol_id", BIGINT)] + _strings("type", "status", "create_date", "activity_info")
    ),
    "charge_feed": T.StructType(
        _strings("feed", "bol", "po_number", "pro_number", "bu")
        + _ints("ship_year")
        + _strings("ship_period")
        + _ints("ship_week")
        + _strings(
            "create_date", "origin_name", "origin_code", "origin_zip", "dest_name",
            "dest_code", "dest_zip", "division", "region", "network", "origin_cc",
            "origin_reporting_dc_name", "dest_cc", "dest_dc_name", "actual_ship",
            "actual_ship_2",
        )
        + [T.StructField("amount", T.DecimalType(18, 2))]
        + _strings(
            "carrier_mode", "gl_account_match", "invoice_scac", "carrier_scac", "match",
            "invoice_match", "invoice_number", "invoice_gl", "invoice_date",
            "extract_date", "invoice_weight", "owner",
        )
    ),
    "lane_volumes": T.StructType(
        _strings("origin_plant_id", "dest_plant_id", "mode_group")
        + _ints(*FISCAL_KEYS)
        + [T.StructField(n, T.DecimalType(18, 4)) for n in ("cube", "cogs", "weight")]
    ),
    "sites": T.StructType(
        _strings(
            "c1", "zip_5", "c2", "c3", "c2_plant_id", "c2_org", "xd_flag",
            "sto_transactional_id", "lh_transactional_id", "loc_code", "dc_report",
            "cc_report", "state", "region", "division",
        )
    ),
    "fiscal_days": T.StructType(
        [T.StructField("date_date", T.DateType())]
        + _ints(*FISCAL_KEYS)
        + _strings("align_prd")
    ),
    "lanes": T.StructType(
        _strings(
            "lane", "from_lat", "from_lng", "to_lat", "to_lng", "colr", "total_trl",
            "o_bus", "d_bus", "ship_dc", "dest_dc",
        )
        + [
            T.StructField(n, T.DateType())
            for n in (
                "dly_sto_pln_go_live_dt", "dly_sto_act_go_live_dt",
                "coload_pln_go_live_dt", "coload_act_go_live_dt",
                "route_sort_pln_go_live_dt", "route_sort_act_go_live_dt",
            )
        ]
    ),
}

# Facility tables: only their fixed size lets them be broadcast.
DIMENSIONS = ("sites", "fiscal_days", "lanes")
