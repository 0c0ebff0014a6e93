"""Stored tables that jobs replace, merge into or append to.

A stored table is a folder holding data folders and a commit log:

    <root>/data/<seq>-<id>/   the files of one write, in a folder of its own
    <root>/_log/              one Parquet row per committed write: seq, key, path, whole

A write puts its files in a new folder and then appends its row to the log;
readers only see folders named in the log.  A job that stops part way leaves
at most an unlogged folder that nobody reads.  Nothing is ever deleted or
overwritten: replacing a table logs a newer version, and a replayed batch
logs a newer write under the same key, which supersedes the earlier one.  A
write marked as whole holds all that earlier ones did, so readers start there.
Every merge in this library is idempotent (newest version wins, set union,
max and min), so running a job again after a stop produces the same table.
Only Spark reads and writes are used, so the root can be on any file system
the cluster shares.  Each table has one writer at a time.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("key", T.StringType(), True),
        T.StructField("path", T.StringType(), False),
        T.StructField("whole", T.BooleanType(), True),
    ]
)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and streaming checkpoints.

    It is the cluster's `spark.checkpoint.dir`.  Only a local session without
    that setting gets a fresh temporary folder, which is then also set as the
    session's checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="haulpath-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_table_root(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of job `name`."""
    return f"{shared_root(spark)}/haulpath/{name}/{uuid.uuid4().hex}"


class StoredTable:
    """An append-only stored table with a commit log; see the module docstring."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(f"{self.root}/_log")
        except AnalysisException:
            return None

    def entries(self) -> list[tuple[int, str | None, str]]:
        """The committed writes from the last whole one on, as (seq, key, path),
        oldest first."""
        log = self._log()
        if log is None:
            return []
        start = log.where("whole").agg(F.max("seq")).first()[0] or 0
        log = log.where(F.col("seq") >= start)
        return sorted(((r.seq, r.key, r.path) for r in log.collect()), key=lambda entry: entry[0])

    def write(
        self, df: DataFrame, key: str | None = None, partition_by: list[str] | None = None, whole: bool = False
    ) -> tuple[int, str]:
        """Write `df` into a new folder and commit it; returns (seq, path)."""
        entries = self.entries()
        seq = entries[-1][0] + 1 if entries else 1
        path = f"{self.root}/data/{seq:010d}-{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.spark.createDataFrame([(seq, key, path, whole)], _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.root}/_log"
        )
        return seq, path

    def latest_path(self) -> str | None:
        entries = self.entries()
        return entries[-1][2] if entries else None

    def read(self, schema: T.StructType | None = None) -> DataFrame | None:
        """The latest committed write, or None when nothing is committed."""
        path = self.latest_path()
        if path is None:
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(path)

    def latest_per_key(self, exclude_key: str | None = None) -> list[str]:
        """Paths of the latest write of every key (a replayed batch's newer
        write supersedes the older one)."""
        latest: dict[str | None, str] = {}
        for _, key, path in self.entries():
            if key != exclude_key or exclude_key is None:
                latest[key] = path
        return list(latest.values())

    def read_paths(self, paths: list[str], schema: T.StructType | None = None) -> DataFrame | None:
        if not paths:
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*paths)


def read_stored(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The current version of a stored table written with `replace_table`."""
    return StoredTable(spark, root).read(schema)
