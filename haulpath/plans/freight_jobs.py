"""Jobs on the finance feeds and lanes: ledgers, the lane-week fact, the
year-over-year waterfalls, map features, and the stored-table loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulpath.operators import geo as G
from haulpath.operators import lanes as W
from haulpath.operators import ledgers as L
from haulpath.operators import tracking as K
from haulpath.operators import variance as V
from haulpath.plans import params as P
from haulpath.sources import FreightTables, SCHEMAS, StoredTable, new_table_root, publish_view, read_stored, replace_table, reset_staging
from haulpath.streaming import ingest as I


def _t(spark: SparkSession, base_dir: str) -> FreightTables:
    return FreightTables(spark, base_dir)


# --- ledgers -------------------------------------------------------------------------------


def resolve_lane(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return L.resolve_lane(t.charge_feed, t.sites)


def classify_sto_invoices(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.classify_sto_invoices(_t(spark, base_dir).charge_feed).select(*L.STO_CLASS_COLUMNS)


def classify_sto_edi(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.classify_sto_edi(_t(spark, base_dir).charge_feed).select(*L.STO_CLASS_COLUMNS)


def classify_sto_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.classify_sto_activity(_t(spark, base_dir).charge_feed).select(*L.STO_CLASS_COLUMNS)


def classify_lh_invoices(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.classify_lh_invoices(_t(spark, base_dir).charge_feed).select(*L.LH_CLASS_COLUMNS)


def classify_lh_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.classify_lh_activity(_t(spark, base_dir).charge_feed).select(*L.LH_CLASS_COLUMNS)


def sto_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return L.sto_ledger(t.charge_feed, t.sites)


def lh_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return L.lh_ledger(t.charge_feed, t.sites)


def charge_class_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.charge_class_totals(_t(spark, base_dir).charge_feed)


def charge_feed_checks(spark: SparkSession, base_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Per-feed data-quality counts.  Rows failing a check are written to a
    quarantine table (one row per failed check) under the shared folder."""
    t = _t(spark, base_dir)
    quarantine = L.charge_feed_quarantine(L.charge_feed_failures(t.charge_feed, t.sites))
    root = quarantine_path or new_table_root(spark, "charge_feed_quarantine")
    _, path = StoredTable(spark, root).write(quarantine, partition_by=["feed"])
    return L.charge_feed_checks(t.charge_feed, spark.read.schema(quarantine.schema).parquet(path))


def lane_distinct_bols_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return K.lane_distinct_bols(L.resolve_lane(t.charge_feed, t.sites))


# --- lane-week fact ---------------------------------------------------------------------------


def _weeks(t: FreightTables) -> DataFrame:
    return W.shipment_weeks(L.classified_charges(t.charge_feed, t.sites, drop_resent=False), t.fiscal_days)


def shipment_weeks(spark: SparkSession, base_dir: str) -> DataFrame:
    return _weeks(_t(spark, base_dir))


def shipment_week_merge_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    charges = L.classified_charges(t.charge_feed, t.sites)
    return W.shipment_week_merge_gap(charges, W.shipment_weeks(charges, t.fiscal_days))


def lane_week_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.lane_week_spend(_weeks(_t(spark, base_dir)))


def lane_week_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.lane_week_volume(_t(spark, base_dir).lane_volumes)


def go_live_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return W.go_live_status(_t(spark, base_dir).lanes, P.AS_OF)


def lane_week_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return W.lane_week_fact(W.lane_week_spend(_weeks(t)), W.lane_week_volume(t.lane_volumes), t.lanes, P.AS_OF)


def lane_spend_forecast(spark: SparkSession, base_dir: str, quarter: int = P.FORECAST_QUARTER) -> DataFrame:
    t = _t(spark, base_dir)
    return W.lane_spend_forecast(W.lane_week_spend(_weeks(t)), t.fiscal_days, quarter)


# --- variance ----------------------------------------------------------------------------------


def _measures(t: FreightTables) -> DataFrame:
    return V.lane_week_measures(W.lane_week_spend(_weeks(t)), W.lane_week_volume(t.lane_volumes))


def week_range_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.week_range_totals(_measures(_t(spark, base_dir)), (P.BASE_YEAR, P.CURRENT_YEAR), P.WEEK_RANGE)


def period_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.period_metrics(_measures(_t(spark, base_dir))).select(*V.PERIOD_METRIC_COLUMNS)


def lane_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    metrics = V.period_metrics(_measures(_t(spark, base_dir)))
    pairs = V.pair_years(metrics, P.BASE_YEAR, P.CURRENT_YEAR, "inner", ["cogs", "cost"])
    return V.lane_mix(pairs).select(
        F.col("lane").alias("ship_lane"),
        "fiscal_period",
        "cogs_base",
        "cogs_current",
        F.col("lane_mix_pct_base").alias("mix_base"),
        F.col("lane_mix_pct_current").alias("mix_current"),
        "lane_mix_effect",
    )


def _mix_metrics(t: FreightTables, stored: dict[str, str] | None = None) -> DataFrame:
    """Period metrics of the compared years, from the feeds or from the stored fact."""
    measures = V.fact_measures(read_stored(t.spark, stored["lane_week_fact"])) if stored else _measures(t)
    measures = measures.filter(F.col("fiscal_yr_id").isin(P.BASE_YEAR, P.CURRENT_YEAR))
    return V.period_metrics(measures, W.lane_go_live(t.lanes, P.AS_OF))


def mix_waterfall(
    spark: SparkSession, base_dir: str, stored: dict[str, str] | None = None, rate_cap: float | None = V.RATE_CAP, sort: bool = True
) -> DataFrame:
    """The mix waterfall.  `stored` are the paths that `run_freight_refresh` gives;
    with them the report reads the stored fact instead of the feeds."""
    return V.mix_waterfall(_mix_metrics(_t(spark, base_dir), stored), P.BASE_YEAR, P.CURRENT_YEAR, sort, rate_cap)


def go_live_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.go_live_summary(mix_waterfall(spark, base_dir, sort=False))


def pair_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both years of every lane and period side by side (full outer), with
    completeness labels; the mix waterfall uses the inner form."""
    t = _t(spark, base_dir)
    parts = _charges_and_measures(t)
    metrics = V.period_metrics(parts[1], W.lane_go_live(t.lanes, P.AS_OF))
    rec_status = _reconciled(t, parts=parts).select(
        "ship_lane", F.col("year").alias("fiscal_yr_id"), F.col("period").alias("fiscal_period"), "data_status"
    ).groupBy("ship_lane", "fiscal_yr_id", "fiscal_period").agg(F.max("data_status").alias("data_status"))
    metrics = metrics.join(rec_status, ["ship_lane", "fiscal_yr_id", "fiscal_period"], "left")
    return V.pair_years(metrics, P.BASE_YEAR, P.CURRENT_YEAR, "full")


def period_costs(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return V.period_cost_detail(L.classified_charges(t.charge_feed, t.sites)).select(*V.PERIOD_COST_COLUMNS)


def period_volumes(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.period_volumes(_measures(_t(spark, base_dir)))


def _charges_and_measures(t: FreightTables) -> tuple[DataFrame, DataFrame]:
    """Classified charges and lane-week measures, built once per job so the
    branches that use both share the same plan."""
    charges = L.classified_charges(t.charge_feed, t.sites)
    spend = W.lane_week_spend(W.shipment_weeks(charges, t.fiscal_days))
    return charges, V.lane_week_measures(spend, W.lane_week_volume(t.lane_volumes))


def _reconciled(t: FreightTables, with_go_live: bool = False, parts: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    charges, measures = parts or _charges_and_measures(t)
    go_live = W.lane_go_live(t.lanes, P.AS_OF) if with_go_live else None
    return V.reconcile(V.period_volumes(measures), V.period_cost_detail(charges), (P.BASE_YEAR, P.CURRENT_YEAR), go_live)


def reconcile_cost_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return _reconciled(_t(spark, base_dir)).select(*V.RECONCILE_COLUMNS)


def stored_charges(spark: SparkSession, stored: dict[str, str]) -> DataFrame:
    """Classified charges of the two stored ledgers."""
    return L.ledger_charges(read_stored(spark, stored["sto_ledger"]), read_stored(spark, stored["lh_ledger"]))


def cost_waterfall(
    spark: SparkSession, base_dir: str, stored: dict[str, str] | None = None, rate_cap: float | None = V.RATE_CAP, sort: bool = True
) -> DataFrame:
    """The cost waterfall.  `stored` are the paths that `run_freight_refresh` gives;
    with them the report reads the stored ledgers and fact instead of the feeds."""
    t = _t(spark, base_dir)
    parts = (stored_charges(spark, stored), V.fact_measures(read_stored(spark, stored["lane_week_fact"]))) if stored else None
    return V.cost_waterfall(_reconciled(t, with_go_live=True, parts=parts), P.BASE_YEAR, P.CURRENT_YEAR, sort, rate_cap)


def lane_go_live_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return V.go_live_effect(V.period_metrics(_measures(t)), t.lanes, t.fiscal_days, P.BASE_YEAR, P.CURRENT_YEAR)


def lane_cost_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.lane_cost_trends(V.period_metrics(_measures(_t(spark, base_dir))), P.BASE_YEAR, P.CURRENT_YEAR)


def align_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return V.align_periods(W.lane_week_spend(_weeks(t)), t.fiscal_days)


# --- map ------------------------------------------------------------------------------------------


def network_center(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.network_center(_t(spark, base_dir).lanes)


def lane_map_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.lane_features(_t(spark, base_dir).lanes)


# --- refresh and stored tables -----------------------------------------------------------------


def run_freight_refresh(spark: SparkSession, base_dir: str, root: str) -> dict[str, str]:
    """The refresh, in order: empty the current-year staging feeds and
    reload them from the extract, rebuild the transfer ledger and the
    linehaul ledger, then the lane-week fact from the two stored ledgers.
    Each table is replaced whole, partitioned by year, under `root`."""
    t = _t(spark, base_dir)
    staging = f"{root}/staging_current_feeds"
    reset_staging(spark, {staging: SCHEMAS["charge_feed"]})
    replace_table(t.charge_feed.filter(F.col("ship_year") == P.CURRENT_YEAR), staging)
    feeds = read_stored(spark, staging, SCHEMAS["charge_feed"]).unionByName(
        t.charge_feed.filter(F.col("ship_year") != P.CURRENT_YEAR)
    )
    paths = {name: f"{root}/{name}" for name in ("sto_ledger", "lh_ledger", "lane_week_fact")}
    replace_table(L.sto_ledger(feeds, t.sites, merge_alike=False), paths["sto_ledger"], ["ship_year"])
    replace_table(L.lh_ledger(feeds, t.sites), paths["lh_ledger"], ["ship_year"])
    charges = L.ledger_charges(read_stored(spark, paths["sto_ledger"]), read_stored(spark, paths["lh_ledger"]))
    spend = W.lane_week_spend(W.shipment_weeks(charges, t.fiscal_days))
    fact = W.lane_week_fact(spend, W.lane_week_volume(t.lane_volumes), t.lanes, P.AS_OF)
    replace_table(fact, paths["lane_week_fact"], ["fiscal_yr_id"])
    return paths


def freight_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs the refresh into a fresh folder and returns the stored fact."""
    paths = run_freight_refresh(spark, base_dir, new_table_root(spark, "freight_refresh"))
    return read_stored(spark, paths["lane_week_fact"])


def publish_year_over_year(spark: SparkSession, base_dir: str, stored: dict[str, str], root: str) -> dict[str, DataFrame]:
    """Build the three yearly reports from the stored ledgers and fact, store each
    under `root`, and publish it as a view of its own name."""
    reports = {}
    builders = {
        "cost_waterfall": lambda: cost_waterfall(spark, base_dir, stored, sort=False),
        "mix_waterfall": lambda: mix_waterfall(spark, base_dir, stored, sort=False),
        "go_live_summary": lambda: V.go_live_summary(reports["mix_waterfall"]),
    }
    for name, build in builders.items():
        replace_table(build(), f"{root}/{name}")
        reports[name] = read_stored(spark, f"{root}/{name}")
        publish_view(reports[name], name)
    return reports


def year_over_year_refresh(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Refresh the ledgers and the fact, publish the yearly reports from them, and
    return what each fiscal period of the reports covers."""
    root = root or new_table_root(spark, "year_over_year_refresh")
    reports = publish_year_over_year(spark, base_dir, run_freight_refresh(spark, base_dir, root), root)
    return V.waterfall_periods(reports["cost_waterfall"], reports["mix_waterfall"])


def ledger_spend_reconciliation(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Refresh the ledgers, and compare their spend with the published cost waterfall."""
    root = root or new_table_root(spark, "ledger_spend_reconciliation")
    stored = run_freight_refresh(spark, base_dir, root)
    reports = publish_year_over_year(spark, base_dir, stored, root)
    return V.ledger_gaps(stored_charges(spark, stored), reports["cost_waterfall"], P.BASE_YEAR, P.CURRENT_YEAR)


def unresolved_facilities(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return L.unresolved_facilities(t.charge_feed, t.sites)


def current_shipment_headers(spark: SparkSession, base_dir: str, table_root: str | None = None) -> DataFrame:
    """Upserts the header extract into a stored header table and returns it."""
    table = StoredTable(spark, table_root or new_table_root(spark, "current_shipment_headers"))
    I.upsert_headers(table, _t(spark, base_dir).bols)
    return I.stored_headers(table)


def status_event_ingest(spark: SparkSession, base_dir: str, table_root: str | None = None) -> DataFrame:
    """Streams the status messages into a stored event table and returns it."""
    root = table_root or new_table_root(spark, "status_event_ingest")
    I.ingest_status_events(spark, base_dir, f"{root}/table", f"{root}/_checkpoint").awaitTermination()
    return I.EventStore(spark, f"{root}/table").events()


def tracking_milestones_stream(spark: SparkSession, base_dir: str, table_root: str | None = None) -> DataFrame:
    """Streams the status messages into the stored milestone table and
    returns the current milestones of known shipments."""
    root = table_root or new_table_root(spark, "tracking_milestones_stream")
    I.stream_tracking_milestones(spark, base_dir, f"{root}/table", f"{root}/_checkpoint").awaitTermination()
    return I.MilestoneStore(spark, f"{root}/table").milestones(_t(spark, base_dir).bols)


def lane_week_spend_upsert(spark: SparkSession, base_dir: str, table_root: str | None = None) -> DataFrame:
    """Applies the charge extract as a delivery of every week it holds to a
    stored lane-week spend table, and returns the table."""
    t = _t(spark, base_dir)
    root = table_root or new_table_root(spark, "lane_week_spend_upsert")
    I.upsert_lane_week_spend(root, t.charge_feed, t.sites, t.fiscal_days)
    return I.stored_lane_week_spend(spark, root)


