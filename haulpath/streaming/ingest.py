"""Incremental loads into stored tables.

Status messages and headers arrive continuously, late and out of order, and
feeds are re-sent.  Each job here reads its input as a Structured Streaming
source (or takes a batch DataFrame), and every micro-batch is applied with
`foreachBatch` as a write committed under its stream and batch id: a batch that
is replayed after a failure commits a newer write under the same key, which
supersedes the earlier one, while a stream with a new checkpoint adds to what
earlier streams stored.  Together with the stream checkpoint this gives
exactly-once results without a transactional table format, and without ever
deleting a file.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulpath.operators import lanes as W
from haulpath.operators import ledgers as L
from haulpath.operators import shipments as S
from haulpath.sources.schemas import FISCAL_KEYS, SCHEMAS
from haulpath.sources.stored import StoredTable
from haulpath.sources.tables import table_path

#: Writes of a stored table of current values, until they are merged into one.
MERGE_EVERY = 50

EVENT_COLUMNS = [
    "event_id", "master_bol_id", "detail_code", "shipment_status_id", "create_date", "planned_date",
    "appointment_date", "actual_date", "status_reason", "status_reason_code", "last_updated_ts",
]


def stream_path(base_dir: str, name: str) -> str:
    """A path for the stream source that matches table `name` whether it is a
    single Parquet file or a folder of files."""
    return table_path(base_dir, name)[:-1] + "[t]"


def read_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(base_dir, name))


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _write_key(batch: DataFrame, batch_id: int) -> str:
    """Names a batch across streams: batch ids start at 0 with every new
    checkpoint, while a stream's id lives as long as its checkpoint."""
    stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{stream or 'batch'}/{batch_id}"


def _merge_if_due(table: StoredTable, merge: Callable[[DataFrame], DataFrame], every: int) -> None:
    """After `every` writes, commit their merged rows as one whole write."""
    paths = [path for _, _, path in table.entries()]
    if len(paths) >= every:
        table.write(merge(table.read_paths(paths)), whole=True)


def _run(stream: DataFrame, fn, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# --- status messages ---------------------------------------------------------------------


#: Events in one file of the event store, about: some 50 MB.
EVENTS_PER_FILE = 1_000_000


class EventStore:
    """The stored event table: one committed write per applied batch.  Rows
    carry the month each event was created, and a batch is written in order of
    month and event id, so that a later duplicate check skips the files of
    other months by their statistics.  Copies of an event share its creation
    time, so they always fall in the same month."""

    def __init__(self, spark: SparkSession, root: str, events_per_file: int = EVENTS_PER_FILE):
        self.spark = spark
        self.table = StoredTable(spark, root)
        self.events_per_file = events_per_file

    def read(self, exclude_key: str | None = None) -> DataFrame | None:
        return self.table.read_paths(self.table.latest_per_key(exclude_key))

    def events(self) -> DataFrame:
        df = self.read()
        if df is None:
            return self.spark.createDataFrame([], SCHEMAS["status_events"]).select(*EVENT_COLUMNS)
        return df.select(*EVENT_COLUMNS)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Store the batch's events that are not stored yet.  Copies within
        the batch collapse to one; events stored by earlier batches are
        skipped with an anti join on (month, event id) restricted to the
        months present in the batch.

        The write is split by ranges of month and event id, so a month with
        many events goes to many tasks."""
        key = _write_key(batch, batch_id)
        month = F.coalesce(F.date_format("create_date", "yyyy-MM"), F.lit("none"))
        new = batch.dropDuplicates(["event_id"]).withColumn("event_month", month).persist()
        try:
            # The months of one batch are few (bounded by the calendar).
            months = {r["event_month"]: r["count"] for r in new.groupBy("event_month").count().collect()}
            files = max(len(months), math.ceil(sum(months.values()) / self.events_per_file), 1)
            stored, out = self.read(exclude_key=key), new
            if stored is not None:
                earlier = stored.filter(F.col("event_month").isin(list(months))).select("event_month", "event_id")
                out = new.join(earlier, ["event_month", "event_id"], "left_anti")
            out = out.withColumn("batch_id", F.lit(batch_id).cast("long"))
            ranges = out.repartitionByRange(files, "event_month", "event_id")
            self.table.write(ranges.sortWithinPartitions("event_month", "event_id"), key=key)
        finally:
            new.unpersist()


def ingest_status_events(
    spark: SparkSession,
    base_dir: str,
    table_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream status messages from `base_dir` into the event store at
    `table_root`, without duplicates; late events are always kept."""
    store = EventStore(spark, table_root)
    stream = read_stream(spark, base_dir, "status_events", max_files_per_trigger)
    return _run(stream, store.apply, checkpoint, available_now)


# --- tracking milestones --------------------------------------------------------------------


class MilestoneStore:
    """Stored per-shipment milestone aggregates.  Each batch writes the
    milestones of the shipments it touched, computed from its own events;
    readers keep, per shipment, the latest and earliest times over all
    batches.  Max and min are idempotent, so replaying a batch or applying an
    event twice cannot change a result, and no event is ever too late to
    count."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table = StoredTable(spark, root)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write the per-shipment milestones of this batch's events."""
        ev = batch.filter(F.col("detail_code") != "X6")
        self.table.write(ev.groupBy(S.KEY).agg(*S.milestone_aggregates(ev)), key=_write_key(batch, batch_id))
        _merge_if_due(self.table, self._merged, MERGE_EVERY)

    @staticmethod
    def _merged(stored: DataFrame) -> DataFrame:
        latest = [F.max(c).alias(c) for c in S.LATEST_CODES]
        return stored.groupBy(S.KEY).agg(*latest, *[F.min(c).alias(c) for c in S.EARLIEST_CODES])

    def milestones(self, bols: DataFrame) -> DataFrame:
        """Current milestones of shipments known in `bols`."""
        df = self.table.read_paths(self.table.latest_per_key())
        if df is None:
            cols = ", ".join(f"{c} timestamp_ntz" for c in S.MILESTONE_COLUMNS[1:])
            return self.spark.createDataFrame([], f"master_bol_id bigint, {cols}")
        known = bols.select(S.KEY).distinct()
        return S.with_actual_delivery(self._merged(df).join(known, S.KEY, "left_semi"))


def stream_tracking_milestones(
    spark: SparkSession,
    base_dir: str,
    table_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep per-shipment milestones current while status messages stream in."""
    store = MilestoneStore(spark, table_root)
    stream = read_stream(spark, base_dir, "status_events", max_files_per_trigger)
    return _run(stream, store.apply, checkpoint, available_now)


# --- shipment headers -------------------------------------------------------------------------


def _newest_headers(stored: DataFrame) -> DataFrame:
    return S.first_per_key(stored.select(*S.HEADER_COLUMNS), S.KEY, [F.col("last_updated_ts").desc()])


def upsert_headers(table: StoredTable, bols_batch: DataFrame, merge_every: int = MERGE_EVERY) -> None:
    """Add a batch of raw header versions to the stored header table.

    Only the batch's own shipments are written; `stored_headers` picks the
    newest load of each.  Running a batch again, or resuming after a stop,
    gives the same headers."""
    table.write(S.shipment_headers(bols_batch))
    _merge_if_due(table, _newest_headers, merge_every)


def stored_headers(table: StoredTable) -> DataFrame:
    """The current header of every shipment stored so far."""
    return _newest_headers(table.read_paths([path for _, _, path in table.entries()]))


# --- lane-week spend ---------------------------------------------------------------------------


def upsert_lane_week_spend(table_root: str, charges: DataFrame, sites: DataFrame, fiscal_days: DataFrame) -> None:
    """Apply a delivery of charges: every (ship year, ship week) in `charges`
    replaces that week's stored lane-week spend.

    Each delivery is committed as its own write holding its weeks' partial
    sums, tagged with the delivery's sequence number, plus one marker row per
    delivered week, so a re-delivery with no classified charges still
    replaces the week.  Readers keep, for each week, the rows of its latest
    delivery.  Shipment tuples include their week, so partial sums of
    different weeks add up exactly."""
    table = StoredTable(charges.sparkSession, table_root)
    weeks = W.shipment_weeks(L.classified_charges(charges, sites, drop_resent=False), fiscal_days)
    partial = weeks.groupBy("ship_year", "ship_week", "ship_lane", *FISCAL_KEYS).agg(
        *W.spend_aggregates()
    ).withColumn("_marker", F.lit(False))
    markers = (
        charges.select("ship_year", "ship_week")
        .distinct()
        .select("ship_year", "ship_week", *[F.lit(None).cast(t).alias(c) for c, t in _PARTIAL_TYPES])
        .withColumn("_marker", F.lit(True))
    )
    entries = table.entries()
    seq = entries[-1][0] + 1 if entries else 1
    table.write(partial.unionByName(markers).withColumn("_delivery", F.lit(seq).cast("long")))
    _merge_if_due(table, _latest_deliveries, MERGE_EVERY)


def _latest_deliveries(stored: DataFrame) -> DataFrame:
    """Rows and markers of the latest delivery of each week."""
    weeks = stored.filter(F.col("_marker")).groupBy("ship_year", "ship_week").agg(F.max("_delivery").alias("_latest"))
    same = F.col("ship_year").eqNullSafe(F.col("_year")) & F.col("ship_week").eqNullSafe(F.col("_week"))
    latest = weeks.withColumnsRenamed({"ship_year": "_year", "ship_week": "_week"})
    return stored.join(latest, same & (F.col("_delivery") == F.col("_latest")), "left_semi")


_PARTIAL_TYPES = (
    [("ship_lane", "string")]
    + [(k, "int") for k in FISCAL_KEYS]
    + [(c, "bigint") for c in ("total_trailers", "lh_trailers", "sto_trailers")]
    + [(c, "decimal(28,2)") for c in ("total_spend", "lh_spend", "sto_spend")]
)


def stored_lane_week_spend(spark: SparkSession, table_root: str) -> DataFrame:
    """The stored lane-week spend as of the latest delivery of each week."""
    table = StoredTable(spark, table_root)
    df = table.read_paths([path for _, _, path in table.entries()])
    current = _latest_deliveries(df).filter(~F.col("_marker"))
    return current.groupBy("ship_lane", *FISCAL_KEYS).agg(
        *[F.sum(c).cast("long").alias(c) for c in ("total_trailers", "lh_trailers", "sto_trailers")],
        *[F.sum(c).cast("decimal(28,2)").alias(c) for c in ("total_spend", "lh_spend", "sto_spend")],
    )
