"""Stored tables: reruns, restarts, batch splits and re-deliveries give the
same table as one batch run over all input."""

import datetime as dt
import os

from pyspark.sql import functions as F

from haulpath.operators import lanes as W
from haulpath.operators import ledgers as L
from haulpath.operators import shipments as S
from haulpath.sources import SCHEMAS, StoredTable, read_table
from haulpath.streaming import ingest as I
from tests.oracle_compare import spark_rows


def _same(a, b):
    return sorted(spark_rows(a)[1], key=str) == sorted(spark_rows(b)[1], key=str)


def test_header_upsert_is_order_and_rerun_independent(spark, data_dir, scratch):
    bols = read_table(spark, f"{data_dir}/sf0.001", "bols")
    expected = S.shipment_headers(bols)
    early = bols.filter(F.col("last_updated_ts") < "2025-03-01")
    late = bols.filter(F.col("last_updated_ts") >= "2025-03-01")
    table = StoredTable(spark, f"{scratch}/headers")
    I.upsert_headers(table, late)
    I.upsert_headers(table, early)
    I.upsert_headers(table, early)
    assert _same(I.stored_headers(table), expected)
    other = StoredTable(spark, f"{scratch}/headers2")
    I.upsert_headers(other, bols)
    # A stop after writing data but before committing it leaves a folder that readers ignore.
    S.shipment_headers(bols.limit(3)).write.parquet(f"{scratch}/headers2/data/0000000002-stopped")
    assert _same(I.stored_headers(other), expected)
    I.upsert_headers(other, bols)
    assert _same(I.stored_headers(other), expected)
    assert len(other.entries()) == 2


def test_header_upsert_writes_its_own_shipments_until_a_merge(spark, data_dir, scratch):
    bols = read_table(spark, f"{data_dir}/sf0.001", "bols")
    table = StoredTable(spark, f"{scratch}/headers")
    I.upsert_headers(table, bols, merge_every=3)
    few = bols.filter(F.col("master_bol_id") % 50 == 0)
    I.upsert_headers(table, few, merge_every=3)
    assert table.read().count() == few.select("master_bol_id").distinct().count()
    I.upsert_headers(table, few, merge_every=3)
    assert len(table.entries()) == 1
    assert _same(I.stored_headers(table), S.shipment_headers(bols))


def test_merged_weeks_and_milestones_stay_the_same(spark, data_dir, scratch, monkeypatch):
    monkeypatch.setattr(I, "MERGE_EVERY", 2)
    feed, sites, cal, events, bols = (
        read_table(spark, f"{data_dir}/sf0.001", n) for n in ("charge_feed", "sites", "fiscal_days", "status_events", "bols")
    )
    store = I.MilestoneStore(spark, f"{scratch}/ms")
    for part in range(3):
        weeks = feed.filter(F.col("ship_week") % 3 == part)
        I.upsert_lane_week_spend(f"{scratch}/lws", weeks, sites, cal)
        store.apply(events.filter(F.col("event_id") % 3 == part), part)
    assert len(store.table.entries()) == len(StoredTable(spark, f"{scratch}/lws").entries()) == 1
    dated = feed.filter(F.col("ship_week").isNotNull())
    expected = W.lane_week_spend(W.shipment_weeks(L.classified_charges(dated, sites), cal))
    assert _same(I.stored_lane_week_spend(spark, f"{scratch}/lws"), expected)
    assert _same(store.milestones(bols), S.tracking_milestones(events, bols))


def _split_events(spark, data_dir, folder):
    events = read_table(spark, f"{data_dir}/sf0.001", "status_events")
    os.makedirs(folder)
    # Several files, arriving in any order, with repeated rows across files.
    parts = [events.filter(F.col("event_id") % 3 == i) for i in range(3)] + [events.limit(50)]
    for i, part in enumerate(parts):
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")
    return events


def _run_stream(spark, store, src_glob, checkpoint):
    stream = spark.readStream.schema(SCHEMAS["status_events"]).option("maxFilesPerTrigger", 1).parquet(src_glob)
    q = stream.writeStream.foreachBatch(store.apply).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start()
    q.awaitTermination()


def test_event_ingest_drops_repeats_across_restarts(spark, data_dir, scratch):
    src = f"{scratch}/source"
    events = _split_events(spark, data_dir, src)
    store = I.EventStore(spark, f"{scratch}/events")
    _run_stream(spark, store, f"{src}/*", f"{scratch}/ck")
    assert store.read().select("batch_id").distinct().count() >= 2
    # Restart from the checkpoint with nothing new, then with a late file of repeats.
    _run_stream(spark, store, f"{src}/*", f"{scratch}/ck")
    events.filter(F.col("event_id") % 5 == 0).write.parquet(f"{src}/late")
    _run_stream(spark, store, f"{src}/*", f"{scratch}/ck")
    stored = store.events()
    n = events.select("event_id").distinct().count()
    assert stored.count() == stored.select("event_id").distinct().count() == n


def test_a_new_checkpoint_adds_to_what_is_stored(spark, data_dir, scratch):
    events = read_table(spark, f"{data_dir}/sf0.001", "status_events")
    bols = read_table(spark, f"{data_dir}/sf0.001", "bols")
    store, milestones = I.EventStore(spark, f"{scratch}/events"), I.MilestoneStore(spark, f"{scratch}/ms")
    for half in (0, 1):
        events.filter(F.col("event_id") % 2 == half).write.parquet(f"{scratch}/source{half}/part")
        _run_stream(spark, store, f"{scratch}/source{half}/*", f"{scratch}/events-checkpoint{half}")
        _run_stream(spark, milestones, f"{scratch}/source{half}/*", f"{scratch}/ms-checkpoint{half}")
    assert _same(store.events(), events.dropDuplicates(["event_id"]).select(*I.EVENT_COLUMNS))
    assert _same(milestones.milestones(bols), S.tracking_milestones(events, bols))


def test_events_of_one_month_are_written_by_several_tasks(spark, data_dir, scratch):
    events = read_table(spark, f"{data_dir}/sf0.001", "status_events").withColumn(
        "create_date", F.lit("2025-03-05 10:00:00").cast("timestamp_ntz")
    )
    total = events.select("event_id").distinct().count()
    store = I.EventStore(spark, f"{scratch}/events", events_per_file=total // 4)
    store.apply(events, 0)
    files = store.read().groupBy(F.input_file_name()).agg(F.count("*").alias("n")).collect()
    assert len(files) >= 4 and max(f.n for f in files) < total / 2


def test_replayed_event_batch_is_applied_once(spark, data_dir, scratch):
    events = read_table(spark, f"{data_dir}/sf0.001", "status_events")
    first, second = events.filter(F.col("event_id") % 2 == 0), events.filter(F.col("event_id") % 2 == 1)
    store = I.EventStore(spark, f"{scratch}/events")
    store.apply(first, 0)
    store.apply(second.unionByName(first.limit(20)), 1)
    store.apply(second.unionByName(first.limit(20)), 1)
    assert _same(store.events(), events.dropDuplicates(["event_id"]).select(*I.EVENT_COLUMNS))


def test_milestone_stream_equals_batch_result(spark, data_dir, scratch):
    src = f"{scratch}/source"
    events = _split_events(spark, data_dir, src)
    bols = read_table(spark, f"{data_dir}/sf0.001", "bols")
    store = I.MilestoneStore(spark, f"{scratch}/ms")
    _run_stream(spark, store, f"{src}/*", f"{scratch}/ck")
    # Late repeats in a later batch change nothing.
    store.apply(events.limit(50), 99)
    assert _same(store.milestones(bols), S.tracking_milestones(events, bols))


def test_lane_week_spend_upsert_replaces_redelivered_weeks(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.001"
    feed, sites, cal = (read_table(spark, base, n) for n in ("charge_feed", "sites", "fiscal_days"))
    expected = W.lane_week_spend(W.shipment_weeks(L.classified_charges(feed, sites), cal))
    root = f"{scratch}/lws"
    first = feed.filter(F.col("ship_week") <= 20)
    rest = feed.filter(F.col("ship_week") > 20)
    I.upsert_lane_week_spend(root, rest, sites, cal)
    # A wrong first delivery of some weeks, later re-sent in full.
    I.upsert_lane_week_spend(root, first.withColumn("amount", F.col("amount") * 2), sites, cal)
    I.upsert_lane_week_spend(root, first, sites, cal)
    I.upsert_lane_week_spend(root, first, sites, cal)
    assert _same(I.stored_lane_week_spend(spark, root), expected)
