import datetime as dt

from pyspark.sql import functions as F

from haulpath.operators import shipments as S
from tests.rows import Tables, table

TS = dt.datetime


def test_stop_coordinates_are_signed_decimal_degrees(spark):
    addresses = table(spark, "addresses", [
        {"master_bol_id": 1, "shipment_addr_type": "consignee", "lat_degrees": "33749000", "lat_direction": "N",
         "long_degrees": "84367485", "long_direction": "W"},
        {"master_bol_id": 2, "shipment_addr_type": "consignee", "lat_degrees": "bad", "lat_direction": "S",
         "long_degrees": None, "long_direction": "E"},
        {"master_bol_id": 3, "shipment_addr_type": "Consignee", "lat_degrees": "1", "long_degrees": "1"},
    ])
    out = {r.master_bol_id: (r.lat, r.lng) for r in S.stop_address(addresses, "consignee").collect()}
    assert out == {1: (33.749, -84.367485), 2: (None, None)}


def test_package_weights_zero_text_is_dropped_but_zero_point_zero_stays(spark):
    pkg = lambda w: {"actual_weight": w, "planned_weight": "1", "width": "2", "length": "3", "height": "4"}
    shipments = table(spark, "shipments", [
        {"shipment_id": 1, "master_bol_id": 7, "packages": [pkg("0"), pkg("0.0"), pkg(None)]},
        {"shipment_id": 2, "master_bol_id": 7, "packages": [pkg("5")]},
        {"shipment_id": 3, "master_bol_id": 8, "packages": None},
        {"shipment_id": 4, "master_bol_id": 9, "packages": []},
    ])
    rows = S.package_summary(shipments).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.master_bol_id, r.package_count, r.total_actual_weight, r.total_volume) == (7, 2, 5.0, 48.0)


def test_tracking_and_transit_from_status_messages(spark):
    ev = lambda i, code, t, reason=None: {"master_bol_id": 5, "event_id": i, "detail_code": code, "actual_date": t,
                                          "status_reason_code": reason, "create_date": t, "last_updated_ts": t}
    events = table(spark, "status_events", [
        ev(1, "AF", TS(2025, 6, 15, 20, 30), "AJ"),
        ev(2, "X1", TS(2025, 6, 16, 10, 14)),
        ev(3, "CD", TS(2025, 6, 16, 10, 15)),
        ev(4, "X6", TS(2025, 6, 14, 1, 0)),
        ev(3, "CD", TS(2025, 6, 16, 10, 15)),
        {"master_bol_id": 6, "event_id": 9, "detail_code": "AF", "actual_date": TS(2025, 1, 1)},
    ])
    bols = table(spark, "bols", [{"master_bol_id": 5, "raw_id": "r", "status": "s", "last_updated_ts": TS(2025, 7, 1)}])
    m = S.tracking_milestones(events, bols).collect()
    assert len(m) == 1 and m[0].actual_delivery == TS(2025, 6, 16, 10, 14)
    t = S.transit_times(S.tracking_milestones(events, bols)).collect()
    assert t[0].transit_hours == 13.7
    reasons = {(r.master_bol_id, r.stage, r.reason_code) for r in S.late_reasons(events).collect()}
    assert reasons == {(5, "pickup", "AJ"), (5, "delivery", None), (6, "pickup", None)}


def test_charge_buckets_are_independent_and_latest_invoice_prefers_missing_date(spark):
    line = lambda inv, date, t, d, amt: {"master_bol_id": 1, "invoice_number": inv, "invoice_date": date,
                                         "total_amount": "100", "charge_type": t, "charge_description": d,
                                         "charge_amount": amt}
    ps = table(spark, "pricesheets", [
        line("A", "2025-01-05", "ACCESSORIAL", "Fuel stop", "10"),
        line("A", "2025-01-05", "LINE_HAUL", "Linehaul", "80"),
        line("A", "2025-01-05", "ACCESSORIAL", "YARD PULL", "x"),
        line("B", "2025-03-01", "ITEM", "FAK", "50"),
        line("C", None, "DISCOUNT", "disc", "-5"),
    ])
    charges = {r.invoice_number: r for r in S.invoice_charges(ps).collect()}
    a = charges["A"]
    assert (a.fuel, a.accessorial, a.line_haul, a.yard_pull) == (10.0, 10.0, 80.0, True)
    assert charges["B"].yard_pull is None and charges["C"].discount == -5.0
    latest = S.latest_invoice(S.invoice_charges(ps)).collect()
    assert [r.invoice_number for r in latest] == ["C"]


def test_references_direction_and_po_tokens(spark):
    ref = lambda b, t, i: {"master_bol_id": b, "reference_type": t, "reference_info": i}
    refs = table(spark, "bol_refs", [
        ref(1, "BOL", "IB1-LH2"), ref(2, "BOL", "LH1"), ref(2, "BOL", "STO2"), ref(3, "BOL", "X-1"),
        ref(1, "PO Number", "9/10 11"), ref(1, "PO Number", "Overflow | 7"), ref(1, "PO Number", "9/10 11"),
        ref(2, "PO Number", "   "), ref(3, "PRO", "p1"),
    ])
    direction = {r.master_bol_id: r.direction for r in S.shipment_direction(refs).collect()}
    assert direction == {1: "LH", 2: "STO", 3: None}
    tokens = {r.master_bol_id: r.max_po for r in S.max_po_token(refs).collect()}
    assert tokens == {1: "Overflow"}
    pivot = {r.master_bol_id: r for r in S.reference_pivot(refs).collect()}
    assert pivot[1].po_numbers == "9,10,11, 9,10,11, Overflow,7" and pivot[1].overflow == "true"
    assert pivot[2].po_numbers == "," and pivot[3].po_numbers == "" and pivot[3].overflow is None


def test_wide_view_multiplies_by_reasons_and_per_bol_form_does_not(spark):
    t0 = TS(2025, 5, 1)
    ev = lambda i, code, reason: {"master_bol_id": 1, "event_id": i, "detail_code": code, "actual_date": t0,
                                  "status_reason_code": reason, "create_date": t0, "last_updated_ts": t0}
    tables = Tables(
        spark,
        bols=[
            {"master_bol_id": 1, "raw_id": "a", "status": "Old", "last_updated_ts": TS(2025, 1, 1)},
            {"master_bol_id": 1, "raw_id": "a", "status": "Delivered", "last_updated_ts": TS(2025, 2, 1),
             "created_date_timestamp": "2025-04-01 08:00:00.000", "drop_earliest": "2025-04-03 08:00:00"},
            {"master_bol_id": 2, "raw_id": "b", "status": "Planned", "last_updated_ts": TS(2025, 2, 1)},
        ],
        addresses=[
            {"master_bol_id": 1, "shipment_addr_type": "shipper", "state_province": "GA"},
            {"master_bol_id": 1, "shipment_addr_type": "consignee", "state_province": "TX"},
            {"master_bol_id": 2, "shipment_addr_type": "shipper"},
        ],
        status_events=[ev(1, "AF", "P1"), ev(2, "AF", "P2"), ev(3, "X1", "D1"), ev(4, "X1", "D2")],
    )
    master = S.shipment_master(tables)
    rows = master.collect()
    assert len(rows) == 4 and {r.master_bol_status for r in rows} == {"Delivered"}
    assert len(master.columns) == len(set(master.columns))
    per_bol = S.shipment_master_per_bol(tables).collect()
    assert [(r.master_bol_id, r.pickup_late_reason, r.delivery_late_reason) for r in per_bol] == [(1, "P1", "D1")]


def test_latest_activity_reads_both_date_layouts(spark):
    rows = [
        (1, "Created", "2025-03-01 08:00:00.000"), (1, "Tendered", "03/02/2025 07:30"), (1, "Note Added", None),
        (2, "Note Added", " "), (2, "Created", None), (3, "Created", "2025-03-01 08:00:00"), (3, "Tendered", "2025-03-01 08:00:00"),
    ]
    log = table(spark, "activities", [{"master_bol_id": b, "type": t, "create_date": d} for b, t, d in rows])
    found = {r.master_bol_id: (r.latest_activity_type, str(r.latest_activity_date)) for r in S.latest_activity(log).collect()}
    assert found == {1: ("Tendered", "2025-03-02 07:30:00"), 2: ("Note Added", "None"), 3: ("Tendered", "2025-03-01 08:00:00")}
