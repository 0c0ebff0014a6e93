"""Text quality by an n-gram model of characters, trained on trusted documents.

The model is interpolated modified Kneser-Ney of order four.  Four characters
fit one 64-bit integer, so the counts are a table of integers that Spark shards
by hash; the model's probabilities come from joining that table with those of
its shorter n-grams and contexts.  A fifth of the trusted documents is not
learned from: a document is kept if its perplexity is no higher than that of
nearly all of these in its language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulpath.llm.storage import written

ORDER, BITS = 4, 16

#: Share of a language's trusted documents that its threshold lets through.
QUANTILE = 0.99

#: Rows of a table that is sent whole to every executor (some 100 MB); larger ones are joined by a shuffle.
MAX_BROADCAST = 3_000_000


def character_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of four characters, the last of each being one of the text's,
    packed into integers, and how often each occurs.

    White space counts as one space; a character beyond the first 65,536 shares
    its last 16 bits with others."""
    codes = np.frombuffer(("\x02" * (ORDER - 1) + " ".join(text.split())).encode("utf-32-le"), np.uint32).astype(np.uint64) & np.uint64(0xFFFF)
    packed = np.zeros(max(0, len(codes) - ORDER + 1), np.uint64)
    for i in range(ORDER):
        packed = (packed << np.uint64(BITS)) | codes[i : len(codes) - ORDER + 1 + i]
    grams, counts = np.unique(packed, return_counts=True)
    return grams.view(np.int64), counts


def _grams(docs: DataFrame, key: str) -> DataFrame:
    """Rows of `key`, `gram` and `n` for the distinct character runs of each text;
    for one without characters a row with `gram` and `n` 0."""
    nothing = np.zeros(1, np.int64), np.zeros(1, np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                found = [character_grams(text) if text and not text.isspace() else nothing for text in part.column(1).to_pylist()]
                rows = pa.array(np.repeat(np.arange(len(found)), [len(g) for g, _ in found]))
                grams, counts = (pa.array(np.concatenate(side).astype(np.int64)) for side in zip(*found))
                yield pa.RecordBatch.from_arrays([part.column(0).take(rows), grams, counts], [key, "gram", "n"])

    rows = docs.select(key, "text")
    return rows.mapInArrow(run, f"{key} {rows.schema[key].dataType.simpleString()}, gram long, n long")


def _tail(gram: Column, length: int) -> Column:
    return gram.bitwiseAND(F.lit((1 << BITS * length) - 1)) if length < ORDER else gram


def _context(gram: Column, length: int) -> Column:
    """The characters before the last, of a run of `length`."""
    return F.shiftrightunsigned(gram, BITS)


def _discounts(counts: DataFrame) -> list[float]:
    """What to take off counts of one, two, and three or more (Chen and Goodman)."""
    n = counts.agg(*(F.count_if(F.col("n") == i) for i in range(1, 5))).first()
    share = n[0] / max(1, n[0] + 2 * n[1])
    return [min(i, max(0.0, i - (i + 1) * share * n[i] / n[i - 1])) if n[i - 1] else 0.0 for i in (1, 2, 3)]


def log_probabilities(universe: DataFrame) -> DataFrame:
    """`gram` and `log_p` for every run in `universe` (`gram`, and `n`, its count in
    trusted text, or 0): the logarithm of the last character's probability."""
    counts, orders = universe.where("n > 0").select("gram", "n"), []
    for length in range(ORDER, 0, -1):
        orders.append((length, counts))
        # Shorter runs count the different characters that stand before them.
        counts = written(counts.groupBy(_tail(F.col("gram"), length - 1).alias("gram")).agg(F.count("*").alias("n")), "gram-counts") if length > 1 else counts
    found = universe.select("gram", F.lit(1 / (1 << BITS)).alias("p"))
    for length, counted in reversed(orders):
        one, two, more = _discounts(counted)
        discount = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        less = counted.select(F.col("gram").alias("run"), (F.col("n") - discount).alias("left"), "n", discount.alias("off"))
        contexts = less.groupBy(_context(F.col("run"), length).alias("context")).agg(F.sum("n").alias("total"), F.sum("off").alias("freed"))
        found = (
            found.withColumn("run", _tail(F.col("gram"), length))
            .withColumn("context", _context(F.col("run"), length))
            .join(less.select("run", "left"), "run", "left")
            .join(contexts, "context", "left")
            .select("gram", F.when(F.col("total").isNull(), F.col("p")).otherwise((F.coalesce("left", F.lit(0.0)) + F.col("freed") * F.col("p")) / F.col("total")).alias("p"))
        )
    return found.select("gram", F.log("p").alias("log_p"))


def _small(frame: DataFrame) -> DataFrame:
    """Marked for broadcast if it has at most `MAX_BROADCAST` rows."""
    return F.broadcast(frame) if frame.count() <= MAX_BROADCAST else frame


def judge(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Perplexity and verdict of every row of `docs` (`doc_id`, `text`, `lang`).

    `trusted` holds the `doc_id` of the documents to learn from.  Gives `doc_id,
    lang, n_chars, perplexity, threshold, kept`.  A language without trusted
    documents takes the threshold of all.  A null or blank text has no perplexity
    and is not kept; without any trusted text nothing is known, and all others are."""
    known = _small(written(trusted.select("doc_id").where("doc_id is not null").distinct().withColumn("learned", F.pmod(F.xxhash64("doc_id"), F.lit(5)) != 0), "trusted"))
    rows = docs.select("doc_id", "text", "lang").withColumn("row", F.monotonically_increasing_id())
    marked = rows.join(known, "doc_id", "left").withColumn("learned", F.coalesce("learned", F.lit(False)))
    learned = _grams(marked.select("learned", "text"), "learned").groupBy("gram").agg(F.sum(F.when(F.col("learned"), F.col("n")).otherwise(0)).alias("n"))
    table = written(log_probabilities(written(learned, "grams")), "gram-probabilities")
    keyed = rows.select(F.struct("row", "doc_id", "lang").alias("document"), "text")
    scored = (
        _grams(keyed, "document")
        .join(_small(table), "gram")
        .groupBy("document")
        .agg(F.sum("n").alias("n_chars"), F.sum(F.col("n") * F.col("log_p")).alias("log_p"))
        .select("document.doc_id", "document.lang", "n_chars", F.exp(-F.try_divide("log_p", "n_chars")).alias("perplexity"))
    )
    judged = written(scored.join(known, "doc_id", "left"), "perplexities")
    limit = F.percentile_approx("perplexity", F.lit(QUANTILE), F.lit(10_000))
    known_rows = judged.where("not learned")
    overall = known_rows.agg(limit).first()[0]
    limits = known_rows.groupBy("lang").agg(limit.alias("threshold"))
    threshold = F.coalesce("threshold", F.lit(overall).cast("double"))
    return judged.join(limits, "lang", "left").select(
        "doc_id",
        "lang",
        "n_chars",
        "perplexity",
        threshold.alias("threshold"),
        (F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= threshold, F.lit(True))).alias("kept"),
    )
