"""Helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulpath.sources.stored import new_table_root


def written(frame: DataFrame, name: str) -> DataFrame:
    """Write `frame` to the cluster's shared folder and read it back.

    Cuts the lineage: work that follows does not repeat what made the rows, and
    the rows outlive the executors that made them."""
    session: SparkSession = frame.sparkSession
    path = new_table_root(session, name)
    frame.write.parquet(path)
    return session.read.schema(frame.schema).parquet(path)
