"""Next loads against every pair of loads, on rows made for the tests and on the samples."""

import math
import random
from collections import defaultdict

import pytest

from haulpath.operators import backhauls as B
from haulpath.operators import shipments as S
from haulpath.plans import shipment_jobs
from haulpath.sources import FreightTables
from tests.rows import table
from tests.test_deliveries import headers, text


def ground_miles(a, b):
    (lat0, lng0), (lat1, lng1) = (map(math.radians, place) for place in (a, b))
    half = math.sin((lat1 - lat0) / 2) ** 2 + math.cos(lat0) * math.cos(lat1) * math.sin((lng1 - lng0) / 2) ** 2
    return 2 * 3958.8 * math.asin(math.sqrt(min(1, half)))


def check_plan(loads, origins, destinations, plan):
    """The plan's pairs are possible, and no other pair is possible among free loads."""
    picked, dropped = defaultdict(set), defaultdict(set)
    for stops, at in ((origins, picked), (destinations, dropped)):
        for r in stops.collect():
            if r.lat is not None and r.lng is not None:
                at[r.master_bol_id].add((r.lat, r.lng))
    times = {r.master_bol_id: (r.pickup_earliest_ts, r.drop_earliest_ts) for r in loads.collect()}

    def link(first, then):
        """Hours and miles between two loads, or None if they cannot be chained."""
        start, end = times[then][0], times[first][1]
        if first == then or start is None or end is None or not 0 <= (start - end).total_seconds() <= 86_400:
            return None
        miles = min((ground_miles(a, b) for a in dropped[first] for b in picked[then]), default=math.inf)
        return ((start - end).total_seconds() / 3600, miles) if miles <= 50 else None

    chained = {r.master_bol_id: r for r in plan}
    following = {r.next_bol_id for r in plan}
    assert len(chained) == len(following) == len(plan)
    for r in plan:
        hours, miles = link(r.master_bol_id, r.next_bol_id)
        assert r.wait_hours == pytest.approx(hours) and abs(r.empty_miles - miles) < 0.0501
    left = sorted((t[0], load) for load, t in times.items() if load not in following and t[0] is not None)
    for first in times.keys() - chained.keys():
        assert not any(link(first, then) for _, then in left)


def stop(bol, role, lat, lng):
    sides = {"lat_degrees": lat, "lat_direction": "N", "long_degrees": lng, "long_direction": "W"}
    return {"master_bol_id": bol, "shipment_addr_type": role, **sides}


@pytest.mark.parametrize("group_stops, most_stops", [(10_000, 100_000), (50, 150)])
def test_no_free_loads_could_be_chained(spark, monkeypatch, group_stops, most_stops):
    monkeypatch.setattr(B, "GROUP_STOPS", group_stops)
    monkeypatch.setattr(B, "MOST_STOPS", most_stops)
    pick = random.Random(most_stops)
    bols, stops = [], []
    for bol in range(300):
        # A third start and end at one place; some have several stops, or lack a time or coordinates.
        day = pick.randint(1, 9)
        bols.append({"master_bol_id": bol, "pickup_earliest": text(pick.randint(0, 23), day=day), "drop_earliest": text(pick.randint(0, 23), day=day + 1) if bol % 17 else None})
        for role in ("shipper", "consignee"):
            for _ in range(1 + (bol % 5 == 0)):
                at = (40_000_000, 90_000_000) if bol % 3 == 0 else (pick.randint(38_000_000, 42_000_000), pick.randint(88_000_000, 92_000_000))
                stops.append(stop(bol, role, *(at if bol % 19 else (None, None))))
    loads, addresses = headers(spark, *bols), table(spark, "addresses", stops)
    ends = [S.stop_address(addresses, role) for role in ("shipper", "consignee")]
    plan = B.backhaul_plan(loads, *ends).collect()
    assert len(plan) > 100
    check_plan(loads, *ends, plan)


def test_limits_count_and_a_load_does_not_follow_itself(spark):
    day = {"pickup_earliest": text(8), "drop_earliest": text(8)}
    loads = headers(
        spark, {"master_bol_id": 1, **day}, {"master_bol_id": 2, "pickup_earliest": text(8, day=2)}, {"master_bol_id": 3, "pickup_earliest": text(8, 1, day=2)},
        {"master_bol_id": 4, **day, "status": "Cancelled"}, {"master_bol_id": 5, **day},
    )
    carriers = [{"master_bol_id": bol, "carrier_type": "Responsible", "mode": "Truckload" if bol < 5 else "truckload"} for bol in (1, 1, 2, 3, 4, 5)]
    addresses = table(spark, "addresses", [stop(bol, role, 40_000_000, 90_000_000) for bol in range(1, 6) for role in ("shipper", "consignee")])
    ends = [S.stop_address(addresses, role) for role in ("shipper", "consignee")]
    known = B.truckloads(loads, table(spark, "carriers", carriers))
    assert [tuple(r) for r in B.backhaul_plan(known, *ends).collect()] == [(1, 2, 24.0, 0.0)]
    assert B.backhaul_plan(known.limit(0), *ends).count() == 0


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_plan_of_the_samples(spark, data_dir, sample):
    t = FreightTables(spark, f"{data_dir}/{sample}")
    ends = [S.stop_address(t.addresses, role) for role in ("shipper", "consignee")]
    plan = shipment_jobs.backhaul_plan(spark, f"{data_dir}/{sample}").collect()
    check_plan(B.truckloads(S.shipment_headers(t.bols), t.carriers), *ends, plan)
