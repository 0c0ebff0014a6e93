"""The tree of everything that conversations have in common from their start.

A node stands for a sequence of turns with which at least one conversation
starts.  It is known by a fingerprint of that sequence, so equal beginnings meet
in one aggregation and no conversation is held in memory as a whole.

Totals over subtrees come from parallel tree contraction.  Each round rakes all
leaves into their parents and splices about every second node out of chains
without branches, so a conversation of a million turns takes some twenty rounds.
The contracted nodes are then put back, last ones first, with their totals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulpath.llm.storage import written

WORD = r"[^\x20\x09-\x0D]+"

#: Rows that a Python worker hands back at a time.
ROWS = 10_000


def _running(stored: DataFrame, order: list[str], values: dict[str, Column]) -> DataFrame:
    """Add the sum of each value over the rows of a conversation so far.

    Each range of rows (`part`) sums for itself; what a conversation had in
    earlier ranges is added after that."""
    here = Window.partitionBy("conv_id", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = stored.groupBy("conv_id", "part").agg(*(F.sum(value).alias(name) for name, value in values.items()))
    before = totals.select("conv_id", "part", *(F.sum(name).over(earlier).alias(f"{name}_before") for name in values))
    # Only conversations cut by a border between ranges keep a row here, so there are fewer than ranges.
    before = before.where(F.coalesce(*(F.col(f"{name}_before") for name in values)).isNotNull())
    summed = stored.withColumns({name: F.sum(value).over(here) for name, value in values.items()})
    whole = {name: F.col(name) + F.coalesce(F.col(f"{name}_before"), F.lit(0)) for name in values}
    return summed.join(before, ["conv_id", "part"], "left").withColumns(whole).drop(*(f"{name}_before" for name in values))


def numbered(turns: DataFrame, *ties: str) -> DataFrame:
    """Add `position`, from 1, in the order of `turn` (null first) and then `ties`.

    Rows are dealt by ranges (`part`), so that one very long conversation spreads
    over many tasks."""
    order = ["turn", *ties, "row"]
    dealt = turns.withColumn("row", F.monotonically_increasing_id()).repartitionByRange("conv_id", *order)
    stored = written(dealt.withColumn("part", F.spark_partition_id()), "turns")
    return _running(stored, order, {"position": F.lit(1).cast("long")}).drop("row")


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every beginning of every conversation, the empty one included: `conv_id`,
    `depth`, `node`, `parent` and `words` (those of its last turn)."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    said = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    words = F.regexp_count(text, F.lit(WORD)).cast("long")
    placed = written(numbered(turns.select("conv_id", "turn", said.alias("said"), words.alias("words")), "said"), "positions")
    # A sequence is known by the sums of two hashes of each turn with its position.
    hashes = {
        "first": F.xxhash64("position", "said").cast("decimal(20,0)"),
        "second": F.xxhash64("said", "position", F.lit("second")).cast("decimal(20,0)"),
    }
    summed = _running(placed, ["position"], hashes)

    def name(*parts: Column) -> Column:
        return F.concat_ws("/", *(part.cast("decimal(38,0)").cast("string") for part in parts))

    begun = summed.select(
        "conv_id",
        F.col("position").alias("depth"),
        name(F.col("first"), F.col("second")).alias("node"),
        name(F.col("first") - hashes["first"], F.col("second") - hashes["second"]).alias("parent"),
        "words",
    )
    none = F.lit(None).cast("string")
    empty = conversations.select("conv_id", F.lit(0).cast("long"), name(F.lit(0), F.lit(0)), none, F.lit(0).cast("long"))
    return written(begun.union(empty), "prefixes")


def _low_bit(depth: Column) -> Column:
    """The largest power of two that divides a depth; the root's counts as larger than any."""
    return F.when(depth == 0, F.lit(2**62)).otherwise(depth.bitwiseAND(-depth))


def subtree_totals(nodes: DataFrame, measures: list[str]) -> DataFrame:
    """`node` and each measure summed over the node and all below it.

    `nodes` is a forest of `node`, `parent` (null for a root), `depth`, `n_children` and
    whole-number `measures`.  A chain is spliced at nodes whose depth is divisible
    by a smaller power of two than those of both neighbours."""
    over = [f"over_{m}" for m in measures]  # what spliced nodes between a node and its parent held
    alive = nodes.select(
        "node", "parent", "depth", (F.col("depth") - 1).alias("parent_depth"), F.col("n_children").alias("children"),
        *measures, *(F.lit(0).cast("long").alias(o) for o in over),
    )
    leaves, spliced = [], []
    while True:
        is_leaf = F.col("children") == 0
        leaves.append(alive.where(is_leaf).select("node", *measures))
        below = alive.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            *(F.sum(F.when(is_leaf, F.col(m) + F.col(o)).otherwise(0)).alias(f"raked_{m}") for m, o in zip(measures, over)),
            F.count_if(~is_leaf).alias("left"),
            F.min(F.when(~is_leaf, F.struct("node", "depth", *over))).alias("child"),
        )
        chained = (F.col("left") == 1) & F.col("parent").isNotNull()
        lowest = (_low_bit(F.col("depth")) < _low_bit(F.col("parent_depth"))) & (_low_bit(F.col("depth")) < _low_bit(F.col("child.depth")))
        raked = written(
            alive.where(~is_leaf).join(below, "node").select(
                "node", "parent", "depth", "parent_depth", F.col("left").alias("children"),
                *((F.col(m) + F.col(f"raked_{m}")).alias(m) for m in measures), *over,
                "child", F.coalesce(chained & lowest, F.lit(False)).alias("spliced"),
            ),
            "contraction",
        )
        if raked.isEmpty():
            break
        out = raked.where("spliced")
        spliced.append(out.select(F.col("child.node").alias("node"), F.col("node").alias("upper"), *((F.col(m) + F.col(f"child.{o}")).alias(f"upper_{m}") for m, o in zip(measures, over))))
        # The only child takes the place of the node above it, and what that held lies on its way up.
        link = out.select(
            F.col("child.node").alias("node"), F.col("parent").alias("new_parent"), F.col("parent_depth").alias("new_depth"),
            *((F.col(m) + F.col(o)).alias(f"new_{m}") for m, o in zip(measures, over)),
        )
        moved = F.col("new_parent").isNotNull()
        alive = raked.where("not spliced").drop("child", "spliced").join(link, "node", "left").select(
            "node", F.coalesce("new_parent", "parent").alias("parent"), "depth",
            F.when(moved, F.col("new_depth")).otherwise(F.col("parent_depth")).alias("parent_depth"), "children", *measures,
            *((F.col(o) + F.coalesce(F.col(f"new_{m}"), F.lit(0))).alias(o) for m, o in zip(measures, over)),
        )
    totals = leaves.pop()
    while spliced:
        own = F.struct("node", *measures)
        upper = F.struct(F.col("upper").alias("node"), *((F.col(m) + F.col(f"upper_{m}")).alias(m) for m in measures))
        both = F.when(F.col("upper").isNull(), F.array(own)).otherwise(F.array(own, upper))
        totals = totals.join(spliced.pop(), "node", "left").select(F.inline(both)).unionByName(leaves.pop())
    return totals


def _digests_of_ends(ends: DataFrame) -> DataFrame:
    """For each `node`, the SHA-256 of its `conv_id`s, ascending and joined by commas.

    Tasks first join the ids of a range into longer texts.  A frequent node then has
    few rows, which one task takes up one after another, not all at once."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch.columns))
            found = [(node, [conv_id for _, conv_id in group]) for node, group in groupby(rows, lambda row: row[0])]
            yield pa.RecordBatch.from_pydict(
                {"node": [node for node, _ in found], "least": [ids[0] for _, ids in found], "ids": [",".join(map(str, ids)) for _, ids in found]}
            )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made: dict[str, list[str]] = {"node": [], "ends_sha256": []}
        rows = chain.from_iterable(zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()) for batch in batches)
        for node, texts in groupby(rows, lambda row: row[0]):
            sha = hashlib.sha256(next(texts)[1].encode())
            for _, text in texts:
                sha.update(b"," + text.encode())
            made["node"].append(node)
            made["ends_sha256"].append(sha.hexdigest())
            if len(made["node"]) == ROWS:
                yield pa.RecordBatch.from_pydict(made)
                made = {"node": [], "ends_sha256": []}
        if made["node"]:
            yield pa.RecordBatch.from_pydict(made)

    sorted_ends = ends.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    texts = sorted_ends.mapInArrow(join, "node string, least long, ids string")
    return texts.repartition("node").sortWithinPartitions("node", "least").mapInArrow(digest, "node string, ends_sha256 string")


def build(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the prefix tree.

    `turns` has `conv_id` (a whole number), `turn`, `role` and `text`; turns follow by
    `turn`, null first, ties in a fixed order by their content.  Null roles and
    texts count as empty, repeated rows as turns of their own; rows without a
    `conv_id` take no part.  `conversations` names in `conv_id` those to count, if
    some have no turns.  Without any conversation there are no rows.

    Gives `conv_id` (the smallest that starts so), `depth`, `parent_conv_id` (that of
    the parent), `n_convs`, `n_children`, `n_leaves` (nodes without children in the
    subtree), `saved_tokens` (words of each turn in the subtree times the conversations
    that share it, less one) and `ends_sha256` (of the conversations that end here)."""
    turns = turns.select(F.col("conv_id").cast("long"), "turn", "role", "text").where("conv_id is not null")
    every = turns.select("conv_id")
    if conversations is not None:
        every = every.union(conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null"))
    begun = prefixes(turns, every.distinct())
    nodes = begun.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
        F.min("words").alias("words"), F.count("*").alias("n_convs"),
    )
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = written(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "nodes")
    weighed = nodes.withColumns({"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("words")})
    totals = subtree_totals(weighed, ["n_leaves", "saved_tokens"])
    ends = _digests_of_ends(begun.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node")))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(totals, "node").join(ends, "node", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
