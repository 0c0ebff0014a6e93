"""Reports on rows worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from haulpath.operators import reports as R
from haulpath.operators import shipments as S
from tests.rows import table
from tests.test_deliveries import headers


def test_top_lanes_count_a_shipment_once_per_lane_and_mode(spark):
    stops = [
        (1, "shipper", "GA"), (1, "consignee", "TX"), (1, "consignee", "TX"),
        (2, "shipper", "GA"), (2, "consignee", "TX"), (2, "consignee", "FL"),
        (3, "shipper", "GA"), (3, "consignee", None), (4, "shipper", "GA"), (4, "consignee", "TX"),
        (5, "shipper", "GA"), (5, "consignee", "TX"),
    ]
    addresses = table(spark, "addresses", [{"master_bol_id": bol, "shipment_addr_type": role, "state_province": state} for bol, role, state in stops])
    miles = [(1, "LTL", "100"), (1, "LTL", "300"), (2, "LTL", "500"), (2, None, None), (5, "LTL", "9999")]
    carriers = table(spark, "carriers", [{"master_bol_id": bol, "carrier_type": "Responsible", "mode": mode, "distance": far} for bol, mode, far in miles])
    weights = S.shipment_actual_weight(table(spark, "shipments", [{"master_bol_id": bol, "shipment_id": bol, "actual_weight": "10"} for bol in (1, 2, 3)]))
    invoice = {"invoice_number": "a", "invoice_date": "2025-03-01"}
    invoices = S.latest_invoice(S.invoice_charges(table(spark, "pricesheets", [{**invoice, "master_bol_id": 1, "total_amount": "50"}, {**invoice, "master_bol_id": 2, "total_amount": "x"}])))
    years = spark.createDataFrame([(bol, 2025 if bol < 5 else 2024) for bol in range(1, 6)], "master_bol_id long, fiscal_yr_id int")
    found = R.top_lanes(S.stop_address(addresses, "shipper"), S.stop_address(addresses, "consignee"), S.responsible_carrier(carriers), weights, invoices, years, 2025, 20)
    assert [tuple(r) for r in found.collect()] == [
        ("GA-TX", "LTL", 2, 20.0, 50.0, 300.0),
        ("GA-TX", None, 2, 10.0, None, None),
        ("GA-FL", "LTL", 1, 10.0, None, 500.0),
        ("GA-FL", None, 1, 10.0, None, None),
    ]


def test_bol_pattern_matches_the_whole_number(spark):
    refs = spark.createDataFrame([(1, "STO12"), (2, "STO12\n"), (3, "xSTO12"), (4, "IB1"), (5, None)], "master_bol_id long, bol_number string")
    assert [r.master_bol_id for r in R.find_by_bol_regex(refs, "STO[0-9]+|IB1").collect()] == [1, 4]


def test_gl_account_is_the_greatest_of_all_invoices(spark):
    invoices = table(spark, "pricesheets", [{"master_bol_id": bol, "invoice_number": number} for bol, number in ((1, "a"), (1, "b"), (1, "b"), (2, "c"), (3, "A"))])
    posted = (("a", "100"), ("b", "200"), ("b", "150"), ("c", None))
    feed = table(spark, "charge_feed", [{"invoice_number": number, "invoice_gl": account} for number, account in posted])
    assert {tuple(r) for r in S.gl_account(invoices, feed).collect()} == {(1, "200"), (2, None), (3, None)}


def test_spot_usage_counts_delivered_inbound_truckloads(spark):
    status = {3: "Invoiced"}
    dropped = {4: "2025-02-01 23:59:59", 5: "2025-02-02 00:00:00"}
    loaded = {"last_updated_ts": dt.datetime(2025, 3, 1)}
    bols = [{"master_bol_id": bol, "status": status.get(bol, "Delivered"), "drop_latest": dropped.get(bol, "2025-03-01 10:00:00"), **loaded} for bol in range(1, 9)]
    spot = {1: "true", 2: "false", 5: "TRUE", 8: "True"}
    refs = [{"master_bol_id": bol, "reference_type": "BOL", "reference_info": "ib1" if bol == 6 else "IB1"} for bol in range(1, 9)]
    refs += [{"master_bol_id": bol, "reference_type": "Spot Quote Carrier", "reference_info": flag} for bol, flag in spot.items()]
    carriers = [{"master_bol_id": bol, "carrier_type": "Responsible", "mode": "LTL" if bol == 7 else "Truckload"} for bol in (*range(1, 9), 1)]
    settled = {1: "10.60", 2: "5.50", 5: "0.50", 8: "x"}
    invoices = [{"master_bol_id": bol, "invoice_number": "a", "total_amount": "1", "settlement_total": total} for bol, total in settled.items()]
    tags = spark.createDataFrame([(bol, 2025, 2) for bol in range(1, 9)], "master_bol_id long, fiscal_yr_id int, fiscal_period int")
    found = R.spot_usage(
        S.shipment_headers(table(spark, "bols", bols)), S.reference_pivot(table(spark, "bol_refs", refs)),
        S.responsible_carrier(table(spark, "carriers", carriers)), S.latest_invoice(S.invoice_charges(table(spark, "pricesheets", invoices))), tags,
    )
    # 1, 2, 5 and 8 count: 3 is not delivered, 4 too early, 6 not inbound, 7 no truckload.
    assert [tuple(r) for r in found.collect()] == [(2025, 2, 2, 4, 50.0, "$11", "$16", "$5")]


def test_carriers_are_scored_on_invoiced_shipments(spark):
    made = "2025-03-01 10:00:00"
    known = headers(spark, *({"master_bol_id": bol, "created_date_timestamp": made} for bol in range(1, 5)), {"master_bol_id": 5, "created_date_timestamp": "2024-12-31 23:59:59"})
    runs = [(1, "A", "2"), (1, "A", "4"), (2, "A", None), (3, "A", "9"), (4, "B", "1"), (5, "B", "1")]
    carriers = table(spark, "carriers", [{"master_bol_id": bol, "carrier_type": "Responsible", "carrier_name": name, "scac": name, "service_days": days} for bol, name, days in runs])
    weights = S.shipment_actual_weight(table(spark, "shipments", [{"master_bol_id": bol, "shipment_id": bol, "actual_weight": pounds} for bol, pounds in ((1, "10"), (2, "0"), (5, "1"))]))
    invoices = S.latest_invoice(S.invoice_charges(table(spark, "pricesheets", [{"master_bol_id": bol, "invoice_number": "a", "total_amount": total} for bol, total in ((1, "50"), (2, "30"), (3, "0"), (5, "7"))])))
    # 3 costs nothing, 4 has no invoice and 5 is of another year; 2 weighs nothing.
    found = R.carrier_scorecard(known, S.responsible_carrier(carriers), weights, invoices, 2025)
    assert [tuple(r) for r in found.collect()] == [("A", "A", 2, 5.0, 3.0, 80.0)]
    months = R.monthly_spend(known, weights, invoices, 2025).collect()
    assert [tuple(r) for r in months] == [(dt.date(2025, 3, 1), 4, 80.0, pytest.approx(80 / 3), 10.0)]


def test_counts_take_each_shipment_once_per_group(spark):
    known = headers(spark, {"master_bol_id": 1, "status": "Open", "owner": "o"}, {"master_bol_id": 2, "status": "Open", "owner": "o"}, {"master_bol_id": 3, "status": "Open"})
    stops = [(1, "shipper", "DC", "Big ATLANTA"), (1, "shipper", "DC", "Atlanta"), (2, "shipper", "DC", "Macon"), (3, "shipper", "DC", None)]
    stops += [(bol, "consignee", "Store", "Atlanta") for bol in (1, 1, 2, 3)]
    addresses = table(spark, "addresses", [{"master_bol_id": bol, "shipment_addr_type": role, "addr_type": kind, "city": city, "name": "n", "state_province": "GA"} for bol, role, kind, city in stops])
    carriers = S.responsible_carrier(table(spark, "carriers", [{"master_bol_id": bol, "carrier_type": "Responsible", "mode": mode} for bol, mode in ((1, "LTL"), (1, "LTL"), (1, None), (2, "LTL"), (3, None))]))
    found = R.lane_type_counts(known, addresses, carriers).collect()
    assert {tuple(r) for r in found} == {("DC", "Store", "LTL", "Open", "o", 2), ("DC", "Store", None, "Open", "o", 1)}

    sent = [{"master_bol_id": bol, "event_id": bol, "detail_code": "AF", "actual_date": dt.datetime(2025, 3, bol)} for bol in (1, 2, 3)]
    milestones = S.tracking_milestones(table(spark, "status_events", sent), table(spark, "bols", [{"master_bol_id": bol} for bol in (1, 2, 3)]))
    assert [tuple(r) for r in R.origin_monthly_counts(addresses, milestones, ["atlanta"]).collect()] == [("2025/03", "n", 1)]

    refs = spark.createDataFrame([(1, "LH1"), (2, "LH2"), (3, "lh3")], "master_bol_id long, bol_number string")
    # 2 has a mode, and 3 is no linehaul: its letters are small.
    assert [tuple(r) for r in R.linehaul_counts(refs, milestones, addresses, carriers).collect()] == [("2025", "GA", None, 1)]
    every = R.linehaul_counts(refs, milestones, addresses, carriers, missing_mode_only=False).collect()
    assert {tuple(r) for r in every} == {("2025", "GA", None, 1), ("2025", "GA", "LTL", 2)}
