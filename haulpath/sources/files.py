"""Delimited-file sources and table sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from haulpath.sources.stored import StoredTable


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV file or folder with a header row, keeping the declared
    leading columns.  A byte-order mark and CRLF line ends are handled by the
    CSV reader; header names are not used, the schema is positional."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Rebuild a stored table from a query: the result becomes the table's
    current version (read it with `read_stored`).  Earlier versions are kept,
    not deleted, and a stopped rebuild leaves the previous version current."""
    StoredTable(df.sparkSession, path).write(df, partition_by=partition_by)


def publish_view(df: DataFrame, name: str) -> None:
    """Create or replace a named lazy view in the session catalog."""
    df.createOrReplaceTempView(name)


def reset_staging(spark: SparkSession, paths: dict[str, T.StructType]) -> None:
    """Empty staging tables before a reload, keeping their schemas: each
    table's current version becomes an empty frame of its declared schema."""
    for path, schema in paths.items():
        StoredTable(spark, path).write(spark.createDataFrame([], schema))
