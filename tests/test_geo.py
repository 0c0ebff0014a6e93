"""Map features checked against a plain Python computation of the same rules."""

import math

import pytest

from haulpath.operators import geo as G
from tests.rows import table

LANES = [
    {"lane": "A1-B2", "from_lat": "30.5", "from_lng": "-90.0", "to_lat": "31.0", "to_lng": "-91.0", "colr": " Blue ",
     "total_trl": "10", "o_bus": "HDS ", "d_bus": "HDP", "ship_dc": "1", "dest_dc": "2"},
    {"lane": "A1-B2", "from_lat": "30.5", "from_lng": "-90.0", "to_lat": "31.0", "to_lng": "-91.0", "colr": "green",
     "total_trl": "110", "o_bus": "-", "d_bus": None, "ship_dc": "1", "dest_dc": "2"},
    {"lane": "41", "from_lat": "35", "from_lng": "-95", "to_lat": " ", "to_lng": None, "colr": "red",
     "total_trl": "x", "o_bus": "HDP", "d_bus": "HDS", "ship_dc": "3", "dest_dc": "4"},
    {"lane": "---", "from_lat": "35", "from_lng": "-95", "to_lat": "abc", "to_lng": "-96", "colr": "red",
     "total_trl": "60", "o_bus": "HDP", "d_bus": "HDS", "ship_dc": "3", "dest_dc": "4"},
    {"lane": "C3-D4", "from_lat": "NaN", "from_lng": "-95", "to_lat": "36", "to_lng": "-96", "colr": "red",
     "total_trl": "5", "o_bus": "HDP", "d_bus": "HDS", "ship_dc": "5", "dest_dc": "6"},
]


def _num(text):
    try:
        v = float(text.strip()) if text is not None and text.strip() else None
    except ValueError:
        return None
    return None if v is None or math.isnan(v) else v


def test_network_center_pools_both_ends(spark):
    lats = [_num(r[k]) for r in LANES for k in ("from_lat", "to_lat")]
    lngs = [_num(r[k]) for r in LANES for k in ("from_lng", "to_lng")]
    lats, lngs = [x for x in lats if x is not None], [x for x in lngs if x is not None]
    row = G.network_center(table(spark, "lanes", LANES)).collect()[0]
    assert row.center_lat == pytest.approx(sum(lats) / len(lats))
    assert row.center_lng == pytest.approx(sum(lngs) / len(lngs))


def test_features_match_a_row_by_row_computation(spark):
    trl = [int(r["total_trl"]) for r in LANES if r["total_trl"].isdigit()]
    lo, hi = min(trl), max(trl)
    expected = []
    for r in LANES:
        fla, flo, tla, tlo = (_num(r[k]) for k in ("from_lat", "from_lng", "to_lat", "to_lng"))
        bad = any(r[k] is not None and r[k].strip() and _num(r[k]) is None for k in ("to_lat", "to_lng"))
        if fla is None or flo is None or bad:
            continue
        fill = lambda b: {"HDS": "yellow", "HDP": "orange"}.get((b or "").strip(), "black")
        expected.append(("start", fla, flo, fill(r["o_bus"]), None))
        if tla is not None and tlo is not None:
            expected.append(("end", tla, tlo, fill(r["d_bus"]), None))
            t = int(r["total_trl"]) if r["total_trl"].isdigit() else None
            width = 1.0 if t is None or hi == lo else 1 + 9 * (t - lo) / (hi - lo)
            expected.append(("line", fla, flo, None, width))
    rows = G.lane_features(table(spark, "lanes", LANES)).collect()
    got = [(r.kind, r.lat, r.lng, r.fill, r.width) for r in rows]
    assert sorted(got, key=str) == sorted(expected, key=str)
    colours = sorted(r.color for r in rows if r.kind == "line")
    assert colours == ["blue", "gray"]
    assert all(1.0 <= r.width <= 10.0 for r in rows if r.kind == "line")
