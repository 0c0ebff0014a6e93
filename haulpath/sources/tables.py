"""Scans of the input tables.

Each table is a Parquet dataset named `<name>.parquet` under a base folder, and
is read with its declared schema.  Catalyst prunes columns and pushes filters
into the scan, so reading a whole table here costs nothing until a job asks
for specific columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulpath.sources.schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan table `name` under `base_dir` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class FreightTables:
    """Lazy access to the input tables of one base folder by attribute,
    e.g. `FreightTables(spark, base).bols`."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.base_dir, name)
        return self._frames[name]
