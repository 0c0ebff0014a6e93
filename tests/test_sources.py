import os

from pyspark.sql import types as T

from haulpath.operators import geo as G
from haulpath.sources import SCHEMAS, publish_view, read_csv, read_stored, replace_table, reset_staging
from tests.rows import table

LANE_CSV_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in (
    "lane", "from_lat", "from_lng", "to_lat", "to_lng", "colr", "total_trl", "o_bus", "d_bus")])


def test_csv_with_byte_order_mark_and_crlf(spark, scratch):
    path = os.path.join(scratch, "lanes.csv")
    # Made-up lane rows in the layout of an exported lane sheet.
    text = "﻿LANE,From Lat,From Lng,To Lat,To Lng,Colr,Total_trl,O_BUS,D_BUS\r\n"
    text += "AB01-CD02,30.1,-90.2,31.5,-91.0,blue,12,HDS,HDP\r\n41,35,-95,,,red,x,HDP,-\r\n"
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    df = read_csv(spark, path, LANE_CSV_SCHEMA)
    rows = df.collect()
    assert [r.lane for r in rows] == ["AB01-CD02", "41"]
    assert rows[0].d_bus == "HDP" and rows[1].to_lat is None
    kinds = sorted(r.kind for r in G.lane_features(df.selectExpr("*", "'1' AS ship_dc", "'2' AS dest_dc")).collect())
    assert kinds == ["end", "line", "start", "start"]


def test_sinks_round_trip(spark, scratch):
    sites = table(spark, "sites", [{"c1": "A", "zip_5": "1", "c2": "X1-Y", "c2_plant_id": "X1", "state": "GA"}])
    path = os.path.join(scratch, "sites_copy")
    replace_table(sites, path)
    replace_table(sites.union(sites), path)
    assert read_stored(spark, path).count() == 2
    publish_view(read_stored(spark, path), "sites_copy_view")
    assert spark.sql("SELECT count(*) FROM sites_copy_view").first()[0] == 2
    staging = os.path.join(scratch, "staging")
    replace_table(table(spark, "charge_feed", [{"feed": "sto_edi", "ship_year": 2025}]), staging)
    reset_staging(spark, {staging: SCHEMAS["charge_feed"]})
    emptied = read_stored(spark, staging, SCHEMAS["charge_feed"])
    assert emptied.count() == 0 and emptied.schema == SCHEMAS["charge_feed"]
