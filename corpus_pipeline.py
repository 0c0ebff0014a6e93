"""From raw documents to training sequences.

Each stage takes what the one before kept: toxic documents go, then documents
of low quality and failed lines of the others, then all but one document of each
group of near duplicates.  The rest is packed into sequences of 2048 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulpath.llm import jobs, near_duplicates, quality_rules, toxicity
from haulpath.llm.storage import written


def without_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with a toxicity below one half.  Null and empty texts have nothing
    toxic and stay; repeated rows are judged each."""
    model = jobs.toxicity_model(spark, docs, base_dir)
    return docs.where(toxicity.scores(F.col("text"), model) < 0.5)


def of_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality rules keep, without their failed lines.  Null and
    empty texts have too few words and go; repeated rows are judged each."""
    return quality_rules.clean(docs)


def without_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles are 80 % alike.  Of rows
    with one id one stays; null and empty texts are like nothing and stay."""
    return near_duplicates.deduplicate(docs)


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """A place in a sequence for every piece of every document.  Null and empty texts
    take one token, their end; repeated rows are packed each."""
    return jobs.pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("quality rules", of_quality),
    ("near duplicates", without_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents under `base_dir`."""
    docs = jobs.read(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
