"""The wide shipment view checked against a brute-force count of the rows its
left joins must produce for each shipment."""

import datetime as dt
from collections import Counter, defaultdict

import duckdb

from haulpath.operators import shipments as S
from haulpath.plans import shipment_jobs
from tests.rows import Tables


def _expected_rows(base: str) -> Counter:
    con = duckdb.connect()
    q = lambda sql: con.execute(sql.replace("T(", f"read_parquet('{base}/").replace(".pq)", ".parquet')")).fetchall()
    bols = {r[0] for r in q("SELECT DISTINCT master_bol_id FROM T(bols.pq) WHERE master_bol_id IS NOT NULL")}

    def count(sql):
        c = Counter()
        for row in q(sql):
            c[row[0]] += 1
        return c

    lines = count("SELECT master_bol_id FROM T(shipments.pq)")
    carriers = count("SELECT master_bol_id FROM T(carriers.pq) WHERE carrier_type = 'Responsible'")
    pickup = count("SELECT DISTINCT master_bol_id, status_reason_code FROM T(status_events.pq) WHERE detail_code = 'AF'")
    delivery = count("SELECT DISTINCT master_bol_id, status_reason_code FROM T(status_events.pq) WHERE detail_code = 'X1'")
    truck = {r[0] for r in q("SELECT DISTINCT master_bol_id FROM T(carriers.pq) WHERE mode = 'Truckload'")}
    plants = {}
    for role in ("shipper", "consignee"):
        plants[role] = count(
            "SELECT DISTINCT a.master_bol_id, s.c2, s.c3, s.c2_plant_id, s.c2_org, s.xd_flag FROM T(addresses.pq) a "
            f"LEFT JOIN T(sites.pq) s ON s.c1 = a.name WHERE a.shipment_addr_type = '{role}'"
        )
    region = count(
        "SELECT DISTINCT a.master_bol_id, a.state_province, r.region, r.division FROM T(addresses.pq) a LEFT JOIN "
        "(SELECT DISTINCT state, region, division FROM T(sites.pq)) r ON r.state = a.state_province "
        "WHERE a.shipment_addr_type = 'consignee'"
    )
    centre = count(
        "SELECT DISTINCT a.master_bol_id, s.dc_report, s.cc_report FROM T(addresses.pq) a JOIN T(sites.pq) s "
        "ON s.loc_code = a.location_code WHERE a.shipment_addr_type = 'consignee' AND a.location_code IS NOT NULL"
    )
    stops = defaultdict(lambda: defaultdict(list))
    for bol, role, state in q("SELECT master_bol_id, shipment_addr_type, state_province FROM T(addresses.pq)"):
        stops[bol][role].append(state)
    expected = Counter()
    for bol in bols:
        origins = stops[bol]["shipper"] or [None]
        dests = stops[bol]["consignee"] or [None]
        pairs = sum(1 for o in origins for d in dests if o is not None or d is not None)
        n = pairs * max(lines[bol], 1) * max(carriers[bol], 1) * max(pickup[bol], 1) * max(delivery[bol], 1)
        if bol in truck:
            n *= max(plants["shipper"][bol], 1) * max(plants["consignee"][bol], 1)
        n *= max(region[bol], 1) * max(centre[bol], 1)
        if n:
            expected[bol] = n
    return expected


def test_view_rows_per_shipment_match_join_multiplicities(spark, data_dir):
    for sample in ("sf0.001", "odd"):
        base = f"{data_dir}/{sample}"
        got = Counter(r.master_bol_id for r in shipment_jobs.shipment_master(spark, base).select("master_bol_id").collect())
        assert got == _expected_rows(base), sample


def test_per_bol_view_has_one_row_per_shipment_of_the_view(spark, data_dir):
    base = f"{data_dir}/odd"
    view = {r.master_bol_id for r in shipment_jobs.shipment_master(spark, base).select("master_bol_id").collect()}
    per_bol = [r.master_bol_id for r in shipment_jobs.shipment_master_per_bol(spark, base).select("master_bol_id").collect()]
    assert len(per_bol) == len(set(per_bol)) and set(per_bol) == view


def test_view_of_one_shipment_has_values_of_every_part(spark):
    t = Tables(
        spark,
        bols=[{"master_bol_id": 1, "status": "Delivered", "created_date_timestamp": "2025-03-01 08:00:00", "drop_earliest": "2025-03-04 06:00:00"}],
        shipments=[{"master_bol_id": 1, "shipment_id": 10, "actual_weight": "4000"}],
        carriers=[{"master_bol_id": 1, "carrier_id": 7, "carrier_type": "Responsible", "scac": "ABCD", "mode": "Truckload", "distance": "500"}],
        addresses=[
            {"master_bol_id": 1, "shipment_addr_type": "shipper", "name": "North DC", "city": "Reno", "state_province": "NV"},
            {"master_bol_id": 1, "shipment_addr_type": "consignee", "name": "South DC", "city": "Mesa", "state_province": "AZ"},
        ],
        sites=[{"c1": "South DC", "c2": "Mesa DC", "state": "AZ", "region": "West", "division": "Desert"}],
        bol_refs=[{"master_bol_id": 1, "reference_type": "BOL", "reference_info": "STO-55"}],
        pricesheets=[{"master_bol_id": 1, "invoice_number": "I1", "invoice_date": "2025-03-05", "total_amount": "1000", "charge_amount": "1000"}],
        status_events=[
            {"master_bol_id": 1, "event_id": 1, "detail_code": "AF", "actual_date": dt.datetime(2025, 3, 2, 6)},
            {"master_bol_id": 1, "event_id": 2, "detail_code": "X1", "actual_date": dt.datetime(2025, 3, 3, 12)},
        ],
        activities=[{"master_bol_id": 1, "type": "Tendered", "status": "Complete", "create_date": "2025-03-01 09:00:00", "activity_info": "by usr1"}],
        fiscal_days=[{"date_date": dt.date(2025, 3, 4), "fiscal_yr_id": 2025, "fiscal_week": 5}],
    )
    expected = {
        "master_bol_status": "Delivered", "shipment_id": 10, "actual_weight": 4000.0, "scac": "ABCD", "distance_miles": 500.0,
        "origin_city": "Reno", "dest_state": "AZ", "d_dc_name": "Mesa DC", "o_dc_name": "No DC", "dest_region": "West",
        "direction": "STO", "invoice_number": "I1", "actual_delivery": dt.datetime(2025, 3, 3, 12), "fiscal_week": 5,
        "latest_activity_type": "Tendered", "latest_activity_date": dt.datetime(2025, 3, 1, 9), "activity_info": "by usr1",
        "lane_state_to_state": "NV-AZ", "lane_city_to_city": "Reno, NV to Mesa, AZ", "cost_per_mile": 2.0, "transit_hours": 30.0,
    }
    for view in (S.shipment_master(t), S.shipment_master_per_bol(t)):
        (row,) = view.collect()
        assert {c: row[c] for c in expected} == expected
