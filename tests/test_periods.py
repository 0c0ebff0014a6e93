"""Weekly and period totals of lanes on rows worked out by hand."""

import datetime as dt
from decimal import Decimal

from haulpath.operators import lanes as W
from tests.rows import table

MEASURES = ("trailers", "cost", "lh_cost", "sto_cost", "cogs", "lh_cogs", "sto_cogs", "cube", "weight")


def measures(spark, *rows):
    """Rows of (lane, year, period, week id, trailers, cost, COGS, cube); other measures are 0."""
    schema = "ship_lane string, fiscal_yr_id int, fiscal_period int, fiscal_week_id int, " + ", ".join(f"{m} decimal(18,2)" for m in MEASURES)
    filled = [(lane, year, period, week, *map(Decimal, (trailers, cost, 0, 0, cogs, 0, 0, cube, 0))) for lane, year, period, week, trailers, cost, cogs, cube in rows]
    return spark.createDataFrame(filled, schema)


def test_volumes_add_up_per_lane_mode_and_week(spark):
    keys = {key: 1 for key in W.FISCAL_KEYS}
    rows = [("1", "2", "LH", 1.5), ("1", "2", "LH", 2.00004), ("1", "2", "STO", 4.0), ("1", None, "LH", 8.0), ("1", "2", "LH", None)]
    given = [{**keys, "origin_plant_id": start, "dest_plant_id": end, "mode_group": mode, "cogs": cogs} for start, end, mode, cogs in rows]
    kinds = {f.name: f.dataType.typeName() for f in table(spark, "lane_volumes", []).schema}
    if kinds["cogs"] == "decimal":
        given = [{**row, "cogs": row["cogs"] and Decimal(str(row["cogs"]))} for row in given]
    found = W.lane_week_volume(table(spark, "lane_volumes", given)).select("lane", "mode_group", "cogs").collect()
    assert {tuple(r) for r in found} == {("1-2", "LH", Decimal("3.5000")), ("1-2", "STO", Decimal("4.0000")), (None, "LH", Decimal("8.0000"))}


def test_a_lane_is_live_from_its_date_on(spark):
    dates = {"b": dt.date(2025, 3, 1), "c": dt.date(2025, 3, 2), "d": None}
    lanes = table(spark, "lanes", [{"ship_dc": "a", "dest_dc": end, "coload_act_go_live_dt": date} for end, date in dates.items()] + [{"ship_dc": "a", "dest_dc": "c", "coload_act_go_live_dt": dates["b"]}])
    status = W.go_live_status(lanes, "2025-03-01").select("ship_lane", "go_live_flag").collect()
    assert sorted(map(tuple, status)) == [("a-b", True), ("a-c", False), ("a-c", True), ("a-d", False)]
    assert {tuple(r) for r in W.lane_go_live(lanes, "2025-03-01").collect()} == {("a-b", True), ("a-c", True), ("a-d", False)}
