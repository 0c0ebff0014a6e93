"""Timelines, expected delivery, compliance and accruals on rows worked out by hand."""

import datetime as dt
import statistics
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from haulpath.operators import deliveries as D
from haulpath.operators import lanes as W
from haulpath.operators import reports as R
from haulpath.operators import shipments as S
from haulpath.plans import freight_jobs, shipment_jobs
from haulpath.sources import FreightTables
from tests.rows import table


def at(hour, minute=0, day=1):
    return dt.datetime(2025, 3, day, hour, minute)


def text(hour, minute=0, day=1):
    return f"2025-03-{day:02d} {hour:02d}:{minute:02d}:00"


def event(event_id, bol, code, time):
    return {"master_bol_id": bol, "event_id": event_id, "detail_code": code, "actual_date": time}


def headers(spark, *rows):
    return S.shipment_headers(table(spark, "bols", [{"last_updated_ts": at(0), **row} for row in rows]))


def test_timeline_orders_all_sources_and_keeps_ties(spark):
    known = headers(spark, {"master_bol_id": 1, "created_date_timestamp": text(8)}, {"master_bol_id": 2, "created_date_timestamp": "03/01/2025 08:00"})
    note = {"master_bol_id": 1, "type": "Note Added", "create_date": text(8)}
    activities = [note, note, {**note, "activity_info": "other"}, {**note, "type": "Created", "create_date": ""}, {**note, "master_bol_id": 9}]
    shipped = event(5, 1, "AF", at(10, 30))
    events = [shipped, shipped, event(6, 1, "X6", at(10, 30)), event(7, 1, "CD", None), event(8, 2, "X6", at(9))]
    entries = D.timeline_entries(known, table(spark, "activities", activities), table(spark, "status_events", events))
    found = D.shipment_timeline(entries).orderBy("master_bol_id", "step").collect()
    assert [tuple(r) for r in found] == [
        (1, 1, at(8), "activity", "Note Added", None),
        (1, 2, at(8), "activity", "Note Added", 0.0),
        (1, 3, at(8), "header", "Created", 0.0),
        (1, 4, at(10, 30), "status", "AF", 2.5),
        (1, 5, at(10, 30), "status", "X6", 0.0),
        (2, 1, at(9), "status", "X6", None),
    ]


def test_timeline_of_a_busy_shipment_spreads_over_ranges(spark):
    start = F.lit("2025-03-01 00:00:00").cast("timestamp_ntz")
    rows = spark.range(4000).select(
        F.when(F.col("id") < 3900, 1).otherwise(F.col("id")).alias("master_bol_id"),
        (start + F.make_dt_interval(mins=F.col("id").cast("int"))).alias("event_ts"),
        F.lit("status").alias("source"), F.lit("X6").alias("label"),
    )
    busy = D.shipment_timeline(rows).filter("master_bol_id = 1").orderBy("step").collect()
    assert [r.step for r in busy] == list(range(1, 3901))
    assert busy[0].hours_since_previous is None and all(r.hours_since_previous == pytest.approx(1 / 60) for r in busy[1:])


def _eta(spark, rows):
    """Predicted hours of made-up loads (bol, transit hours, miles), shipped at one time."""
    events = [e for bol, hours, _ in rows for e in (event(2 * bol, bol, "AF", at(0)), event(2 * bol + 1, bol, "X1", hours and at(0) + dt.timedelta(hours=hours)))]
    bols = table(spark, "bols", [{"master_bol_id": bol, "last_updated_ts": at(0)} for bol, _, _ in rows])
    carriers = table(spark, "carriers", [{"master_bol_id": bol, "carrier_type": "Responsible", "distance": miles} for bol, _, miles in rows])
    stops = S.stop_address(table(spark, "addresses", []), "shipper")
    milestones = S.tracking_milestones(table(spark, "status_events", events), bols)
    found = D.shipment_eta(milestones, S.transit_times(milestones), D.load_features(bols, carriers, stops, stops)).collect()
    assert all(r.eta == r.actual_shipped + dt.timedelta(seconds=round(r.predicted_hours * 3600)) for r in found)
    assert {r.master_bol_id for r in found if r.delivered} == {bol for bol, hours, _ in rows if hours}
    return {r.master_bol_id: r.predicted_hours for r in found}


def test_eta_learns_from_other_shipments_only(spark):
    loads = [(bol, 10 if bol % 2 else 40, "300" if bol % 2 else "1500") for bol in range(1, 41)]
    loads += [(50, None, "300"), (51, None, "1500"), (52, None, None), (53, None, "far")]
    before = _eta(spark, loads)
    assert before[50] < 14 and before[51] > 36 and 20 < before[52] == before[53] < 30
    later = _eta(spark, [(1, 400, "300"), *loads[1:]])
    assert later[1] == before[1] and later[3] > before[3]


def test_eta_without_any_delivery(spark):
    assert _eta(spark, [(1, None, None)]) == {1: D.FIRST_GUESS}


def test_eta_halves_the_error_of_the_median(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    actual = {r.master_bol_id: r.transit_hours for r in shipment_jobs.transit_times(spark, base).collect()}
    predicted = {r.master_bol_id: r.predicted_hours for r in shipment_jobs.shipment_eta(spark, base).collect()}
    middle = statistics.median(actual.values())
    error = statistics.median(abs(predicted[bol] - hours) for bol, hours in actual.items())
    assert 2 * error <= statistics.median(abs(middle - hours) for hours in actual.values())


def test_compliance_of_times_and_stops(spark):
    window = {"pickup_earliest": text(8), "pickup_latest": text(10), "drop_earliest": text(12), "drop_latest": text(14)}
    known = headers(spark, *({"master_bol_id": bol, **window} for bol in (1, 2, 3)), {"master_bol_id": 4, "pickup_earliest": text(8)})
    events = [event(1, 1, "AF", at(10)), event(2, 1, "X1", at(12)), event(3, 2, "AF", at(7, 59)), event(4, 2, "CD", at(14, 1)), event(5, 4, "AF", at(7))]
    whole = {"shipment_addr_type": "shipper", "state_province": "GA", "postal_code": "30301", "lat_degrees": "33000000", "long_degrees": "84000000"}
    drop = {**whole, "shipment_addr_type": "consignee"}
    stops = [
        {"master_bol_id": 1, **whole}, {"master_bol_id": 1, **drop},
        {"master_bol_id": 2, **whole}, {"master_bol_id": 2, **drop}, {"master_bol_id": 2, **drop, "state_province": " \t"},
        {"master_bol_id": 3, **whole, "long_degrees": None},
        {"master_bol_id": 4, **whole}, {"master_bol_id": 4, **drop},
    ]
    addresses = table(spark, "addresses", stops)
    bols = table(spark, "bols", [{"master_bol_id": bol} for bol in (1, 2, 3, 4)])
    milestones = S.tracking_milestones(table(spark, "status_events", events), bols)
    found = D.shipment_compliance(known, milestones, S.stop_address(addresses, "shipper"), S.stop_address(addresses, "consignee"))
    assert [tuple(r) for r in found.orderBy("master_bol_id").collect()] == [
        (1, "OK", "OK", "OK", "OK", True),
        (2, "Early", "Late", "OK", "Incomplete", False),
        (3, None, None, "Incomplete", "Missing", False),
        (4, None, None, "OK", "OK", True),
    ]


def test_accrual_values_unbilled_deliveries(spark):
    bols = table(spark, "bols", [{"master_bol_id": bol} for bol in range(1, 8)])
    events = table(spark, "status_events", [event(bol, bol, "CD", at(9, day=bol)) for bol in range(1, 7)])
    carrier = {"carrier_type": "Responsible", "mode": "LTL"}
    carriers = [
        {**carrier, "master_bol_id": 1, "carrier_id": 5, "distance": "100"},
        {**carrier, "master_bol_id": 2, "carrier_id": 5, "distance": "300"},
        {**carrier, "master_bol_id": 3, "carrier_id": 5, "distance": "0"},
        # Most miles win, then the smaller carrier.
        {**carrier, "master_bol_id": 4, "carrier_id": 7, "distance": "50"},
        {**carrier, "master_bol_id": 4, "carrier_id": 6, "distance": "50", "mode": None},
        {**carrier, "master_bol_id": 4, "carrier_id": 1, "distance": None},
        {**carrier, "master_bol_id": 5, "carrier_id": 1, "distance": "10"},
    ]
    invoices = [
        {"master_bol_id": bol, "invoice_number": "a", "invoice_date": "2025-03-09", "total_amount": total}
        for bol, total in ((1, "500"), (2, "300"), (3, "900"))
    ]
    billed = S.latest_invoice(S.invoice_charges(table(spark, "pricesheets", invoices)))
    days = table(spark, "fiscal_days", [{"date_date": dt.date(2025, 3, 5), "fiscal_per_id": 202502}])
    found = D.freight_accrual(S.tracking_milestones(events, bols), billed, table(spark, "carriers", carriers), days)
    assert [tuple(r) for r in found.orderBy("master_bol_id").collect()] == [
        (4, None, None, 50.0, None, None),
        (5, 202502, "LTL", 10.0, 2.0, 20.0),
        (6, None, None, None, None, None),
    ]


def test_trailers_are_shared_within_the_limit(spark):
    day = {"pickup_earliest": text(8)}
    known = headers(
        spark, *({"master_bol_id": bol, **day} for bol in range(1, 8)),
        {"master_bol_id": 8, **day, "status": "Cancelled"}, {"master_bol_id": 9}, {"master_bol_id": 10, "pickup_earliest": text(8, day=2)},
    )
    planned = {1: "60", 2: "50", 3: "40", 4: "30", 5: "0", 6: "101", 7: "10", 8: "10", 10: "10"}
    lines = [{"master_bol_id": bol, "shipment_id": bol, "planned_weight": pounds} for bol, pounds in planned.items()]
    stops = [{"master_bol_id": bol, "shipment_addr_type": role, "location_code": role[0]} for bol in range(1, 11) for role in ("shipper", "consignee")]
    stops += [stops[0], {**stops[0], "location_code": None}, {**stops[12], "location_code": "other"}]  # the last makes two origins for 7
    addresses = table(spark, "addresses", stops)
    found = D.coload_plan(known, S.shipment_weights(table(spark, "shipments", lines)), S.stop_address(addresses, "shipper"), S.stop_address(addresses, "consignee"), limit=100)
    trailers = {r.master_bol_id: r.trailer for r in found.collect()}
    assert set(trailers) == {1, 2, 3, 4, 5, 6, 10} and trailers[10] == 1
    groups = {}
    for bol in range(1, 7):
        groups.setdefault(trailers[bol], set()).add(bol)
    # 101 is too heavy and 5 has no weight; 60, 50, 40 and 30 need two trailers.
    assert sorted(groups) == [1, 2, 3, 4] and {5} in groups.values() and {6} in groups.values()
    loads = [sum(int(planned[bol]) for bol in group) for group in groups.values() if not group & {5, 6}]
    assert sum(loads) == 180 and max(loads) <= 100


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_no_two_trailers_of_a_group_could_be_joined(spark, data_dir, sample):
    trailers = {}
    for r in shipment_jobs.coload_plan(spark, f"{data_dir}/{sample}").collect():
        trailers.setdefault((r.origin, r.destination, r.pickup_date), {}).setdefault(r.trailer, []).append(r.weight)
    for group in trailers.values():
        assert sorted(group) == list(range(1, len(group) + 1))
        assert all(len(held) == 1 for held in group.values() if None in held or sum(held) > D.TRAILER_POUNDS)
        known = sorted(sum(held) for held in group.values() if None not in held)
        assert len(known) < 2 or known[0] + known[1] > D.TRAILER_POUNDS


def test_overdue_loads_as_known_at_the_time(spark):
    late = {"drop_latest": text(10), "status": "In Transit", "last_updated_ts": at(1)}
    bols = [{"master_bol_id": bol, **late} for bol in range(1, 7)]
    bols += [{**bols[1], "status": "Delivered", "last_updated_ts": at(11)}, {**bols[2], "status": "Delivered", "last_updated_ts": at(20)}]
    bols += [{**bols[3], "drop_latest": text(12), "last_updated_ts": at(2)}]
    events = [{**event(bol, bol, "AF", at(8)), "last_updated_ts": at(9)} for bol in range(1, 6)]
    events += [
        {**event(11, 1, "X6", at(11)), "last_updated_ts": at(11)}, {**event(12, 1, "X6", at(11, 30)), "last_updated_ts": at(13)},
        {**event(13, 3, "X1", at(11)), "last_updated_ts": at(13)}, {**event(15, 5, "CD", at(11)), "last_updated_ts": at(12)},
    ]
    carriers = [{"master_bol_id": 1, "carrier_type": "Responsible", "scac": scac} for scac in ("ZZ", "AA", "ZZ")]
    found = R.overdue_loads(table(spark, "bols", bols), table(spark, "status_events", events), S.responsible_carrier(table(spark, "carriers", carriers)), at(12))
    # 2 was delivered by then, 4 is due at noon, 5 arrived, and 6 never left.
    assert [tuple(r) for r in found.orderBy("master_bol_id").collect()] == [
        (1, "In Transit", at(10), 2.0, at(11), "AA, ZZ"),
        (3, "In Transit", at(10), 2.0, at(8), ""),
    ]


def test_vendors_are_told_apart_by_name_only(spark):
    names = {1: " Acme  Ltd", 2: "ACME\tLTD ", 3: "  ", 4: None}
    stops = [{"master_bol_id": bol, "shipment_addr_type": "shipper", "addr_type": "Vendor", "name": name} for bol, name in names.items()]
    stops += [stops[0], {**stops[0], "master_bol_id": 5, "addr_type": "DC"}]
    known = headers(spark, {"master_bol_id": 1, "pickup_latest": text(9)}, {"master_bol_id": 2, "pickup_latest": text(9)})
    bols = table(spark, "bols", [{"master_bol_id": bol} for bol in names])
    milestones = S.tracking_milestones(table(spark, "status_events", [event(1, 1, "AF", at(9)), event(2, 2, "AF", at(10)), event(3, 3, "AF", at(10))]), bols)
    weights = S.shipment_actual_weight(table(spark, "shipments", [{"master_bol_id": 1, "shipment_id": i, "actual_weight": "5"} for i in (1, 2)]))
    invoices = S.latest_invoice(S.invoice_charges(table(spark, "pricesheets", [{"master_bol_id": 2, "invoice_number": "i", "total_amount": "7.5"}])))
    found = R.vendor_scorecard(table(spark, "addresses", stops), known, weights, invoices, milestones)
    assert {tuple(r) for r in found.collect()} == {("acme ltd", 2, 10.0, 7.5, 2, 1), (None, 2, None, None, 0, 0)}


def test_forecast_beats_the_year_before_and_ignores_the_quarter(spark, data_dir):
    t = FreightTables(spark, f"{data_dir}/sf0.1")
    spend = freight_jobs.lane_week_spend(spark, f"{data_dir}/sf0.1")
    forecast = {(r.ship_lane, r.fiscal_per_id): r.forecast for r in W.lane_spend_forecast(spend, t.fiscal_days, 20254).collect()}
    earlier = W.lane_spend_forecast(spend.filter("fiscal_qtr_id < 20254"), t.fiscal_days, 20254)
    assert forecast == {(r.ship_lane, r.fiscal_per_id): r.forecast for r in earlier.collect()}
    actual = {(r.ship_lane, r.fiscal_per_id): float(r.spend or 0) for r in spend.groupBy("ship_lane", "fiscal_per_id").agg(F.sum("total_spend").alias("spend")).collect()}
    error = sum(abs(value - actual.get(key, 0)) for key, value in forecast.items())
    assert error < sum(abs(actual.get((lane, period - 100), 0) - actual.get((lane, period), 0)) for lane, period in forecast)


def test_forecast_is_the_median_of_a_year(spark):
    days = [{"date_date": dt.date(2024, 1, 1) + dt.timedelta(i), "fiscal_qtr_id": 20240 + i // 3, "fiscal_per_id": 202400 + i} for i in range(18)]
    spent = [("a", i, 10.0 * i) for i in range(15)] + [("b", 14, 5.0), ("c", 15, 9.0), (None, 3, None)]
    rows = [(lane, 20240 + i // 3, 202400 + i, amount) for lane, i, amount in spent]
    spend = spark.createDataFrame(rows, "ship_lane string, fiscal_qtr_id int, fiscal_per_id int, total_spend double")
    found = {tuple(r) for r in W.lane_spend_forecast(spend, table(spark, "fiscal_days", days), 20245).collect()}
    assert found == {(lane, 202415 + i, value) for lane, value in (("a", 85.0), ("b", 0.0), (None, 0.0)) for i in range(3)}
