"""Near-duplicate documents by MinHash with tensored banding.

A document's set of word shingles is summed up in a few collections of
minhashes.  Each pair of collections makes one table key, so 14 collections of
3 hashes give 91 tables of 6 hashes: 42 minhashes do the work of 546.
Documents that share a key are compared on their full sets.

Documents with equal sets are one class.  Within a table's group not all pairs
are listed: first every class meets a pivot of its group, and only where a group
still falls into several components, its classes are compared across them.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulpath.llm.storage import written
from haulpath.llm.workers import in_parts, kept

#: At a similarity of 0.8 a pair shares no key in 7 of 10,000 cases; above, more rarely.
COLLECTIONS, ROWS = 14, 3

#: Rounds in which the classes of a large group that are still apart from the rest
#: meet those most like them, before all others.
BEST_ROUNDS, BEST = 1, 2

#: Up to so many classes of a group are simply paired.
SMALL = 12

#: Classes of a larger group on either side of one comparison task.
BLOCK = 1_000

#: Equal minhashes (of 42) that two sets have at a similarity of 0.8 in 9,998 of 10,000 cases.
MIN_EQUAL = 24

#: Words whose hashes a worker keeps: some 100 MB.
CACHED_WORDS = 500_000


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def shingle_hashes(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of `width` words; of the whole sequence,
    if it is shorter.  Words are split at ASCII white space, A-Z lower-cased."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(kept("word hashes", _WordHashes).__getitem__, words), np.uint64, len(words))
    size = min(width, len(words))
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ hashes[i : len(words) - size + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


_FACTORS = np.random.default_rng(7).integers(0, 2**63, COLLECTIONS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)


def minhashes(shingles: np.ndarray) -> np.ndarray:
    return np.array([(shingles * factor).min() >> np.uint64(33) for factor in _FACTORS]).astype(np.int32)


def _sketch(docs: DataFrame, width: int) -> DataFrame:
    """`doc_id`, `n_shingles`, a digest of the set and its minhashes; the last two
    are null for a text without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            sets = [shingle_hashes(text, width) for text in batch.column(1).to_pylist()]
            made = [
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.array([minhashes(s) if len(s) else None for s in sets], pa.list_(pa.int32())),
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], ["doc_id", "n_shingles", "digest", "hashes"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_shingles long, digest binary, hashes array<int>")


def _collections() -> Column:
    return F.array(*(F.xxhash64(F.slice("hashes", 1 + ROWS * i, ROWS)) for i in range(COLLECTIONS)))


def _keys() -> Column:
    """A key for each pair of collections, in the order of `combinations`."""
    with_later = F.transform(
        F.sequence(F.lit(0), F.lit(COLLECTIONS - 2)),
        lambda i: F.transform(
            F.slice("collections", i + 2, F.lit(COLLECTIONS)), lambda later, j: F.xxhash64(i, j, F.get("collections", i), later)
        ),
    )
    return F.flatten(with_later)


def components(links: DataFrame) -> DataFrame:
    """`node` and `component`, its smallest reachable node, from links `a`, `b`.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to the smallest it knows.  The links
    become stars around the smallest node of each component."""

    def handed_over(edges: DataFrame) -> DataFrame:
        """Each `b` is linked with the smallest neighbour of `a` (or `a` itself)."""
        least = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        return edges.join(least, "a")

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = handed_over(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = handed_over(large).select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        edges = written(small, "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now


def _labelled(members: DataFrame, links: DataFrame) -> DataFrame:
    """Add the component that each class is in so far."""
    found = components(links).withColumnRenamed("node", "class")
    return members.join(found, "class", "left").withColumn("component", F.coalesce("component", "class"))


def _across(rows: pd.DataFrame, best: int | None) -> pd.DataFrame:
    """Pairs of one tile, from different components, that may be similar enough:
    for each class the `best` most alike, or all, each only in the first of the
    tables that the two share."""
    asked, known = rows[rows["asked"]], rows[~rows["asked"]]
    a, b = (np.stack(side["hashes"].to_list()) if len(side) else np.empty((0, COLLECTIONS * ROWS), np.int32) for side in (asked, known))
    table, found = tuple(rows["table"].iloc[0:1]), []
    pairs = list(combinations(range(COLLECTIONS), 2))
    for i in range(len(a)):
        equal = b == a[i]
        near = (equal.sum(1) >= MIN_EQUAL) & (known["component"].to_numpy() != asked["component"].iat[i])
        if best:
            likest = np.flatnonzero(near)[np.argsort(-equal[near].sum(1), kind="stable")[:best]]
            found += [(min(asked["class"].iat[i], o), max(asked["class"].iat[i], o)) for o in known["class"].to_numpy()[likest]]
            continue
        shared = equal[near].reshape(-1, COLLECTIONS, ROWS).all(2)
        first = np.array([next(n for n, (x, y) in enumerate(pairs) if s[x] and s[y]) for s in shared], int)
        others = known["class"].to_numpy()[near][first == table[0]]
        found += [(min(asked["class"].iat[i], o), max(asked["class"].iat[i], o)) for o in others]
    return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64).drop_duplicates()


def _leftovers(members: DataFrame, best: int | None = None) -> DataFrame:
    """Pairs across the components that a group still has.

    In a large group the classes outside its largest component are compared with
    each other, in tiles of `BLOCK` by `BLOCK`; `_with_main` compares them with
    that component.  With `best`, only large groups take part, with those pairs of
    any components that are most alike."""
    sizes = members.groupBy("key", "component").count()
    groups = sizes.groupBy("key").agg(F.count("*").alias("parts"), F.sum("count").alias("all"), F.max(F.struct("count", "component")).alias("main"))
    mixed = members.join(groups.where("parts > 1"), "key")
    few = mixed.where(F.col("all") <= SMALL).select("key", "class", "component")
    other = few.select("key", F.col("class").alias("b"), F.col("component").alias("of_b"))
    paired = few.withColumnRenamed("class", "a").join(other, "key").where("a < b and component <> of_b").select("a", "b")
    split = mixed.where(F.col("all") > SMALL).withColumn("asks", F.col("component") != F.col("main.component"))
    known = split if best else split.where("asks")
    known_blocks = F.ceil(F.col("all") / BLOCK).cast("int")
    asked_blocks = F.ceil((F.col("all") - F.col("main.count")) / BLOCK).cast("int")

    def side(rows: DataFrame, asked: bool) -> DataFrame:
        own, other = ("x", "y") if asked else ("y", "x")
        own_blocks, other_blocks = (asked_blocks, known_blocks) if asked else (known_blocks, asked_blocks)
        return rows.select(
            "key", "table", "class", "component", "hashes", F.lit(asked).alias("asked"),
            F.pmod(F.xxhash64("class"), own_blocks).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), other_blocks - 1)).alias(other),
        )

    tiles = side(split.where("asks"), True).unionByName(side(known, False))
    found = tiles.groupBy("key", "x", "y").applyInPandas(lambda rows: _across(rows, best), "a long, b long")
    return (found if best else paired.unionByName(found)).distinct()


def _common(asked: pd.DataFrame, known: pd.DataFrame, percent: int) -> pd.DataFrame:
    """For each class asked for, one of the known ones that is similar enough."""
    sizes = known["shingles"].map(len).to_numpy()
    shingles, owner = np.concatenate(known["shingles"].to_list()), np.repeat(np.arange(len(known)), sizes)
    order = np.argsort(shingles, kind="stable")
    shingles, owner, found = shingles[order], owner[order], []
    for name, own in zip(asked["class"], asked["shingles"]):
        first, last = np.searchsorted(shingles, own), np.searchsorted(shingles, own, side="right")
        runs = last - first
        at = np.repeat(last - np.cumsum(runs), runs) + np.arange(runs.sum())
        common = np.bincount(owner[at], minlength=len(known))
        similar = np.flatnonzero(100 * common >= percent * (sizes + len(own) - common))
        found += [(name, known["class"].iat[i]) for i in similar[:1]]
    return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)


def _with_main(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links of classes with the largest component of a large group of theirs.

    One link joins a class to a component, so full sets are compared where they
    meet and only that link is passed on."""
    sizes = members.groupBy("key", "component").count()
    groups = sizes.groupBy("key").agg(F.sum("count").alias("all"), F.max(F.struct("count", "component")).alias("main"))
    large = groups.where(F.col("all") > SMALL).select("key", F.col("main.component").alias("main"))
    asks = members.join(large, "key").where("component <> main").select("class", "main").distinct()
    known = members.select("class", F.col("component").alias("main")).distinct().join(asks.select("main").distinct(), "main", "left_semi")
    counts = [side.groupBy("main").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name)) for side, name in ((asks, "of_x"), (known, "of_y"))]
    blocks = counts[0].join(counts[1], "main")

    def side(rows: DataFrame, asked: bool) -> DataFrame:
        own, other = ("x", "y") if asked else ("y", "x")
        return rows.join(blocks, "main").join(sets, "class").select(
            "main", "class", "shingles", F.lit(asked).alias("asked"),
            F.pmod(F.xxhash64("class"), F.col(f"of_{own}")).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(f"of_{other}") - 1)).alias(other),
        )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        asked, others = rows[rows["asked"]], rows[~rows["asked"]]
        return _common(asked, others, percent) if len(asked) and len(others) else pd.DataFrame({"a": [], "b": []}, dtype=np.int64)

    return side(asks, True).unionByName(side(known, False)).groupBy("main", "x", "y").applyInPandas(compare, "a long, b long")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs whose full sets are at least `percent` similar."""
    a, b = (sets.select(F.col("class").alias(n), F.col("shingles").alias(f"set_{n}")) for n in "ab")
    common = F.size(F.array_intersect("set_a", "set_b"))
    either = F.size("set_a") + F.size("set_b") - common
    return pairs.join(a, "a").join(b, "b").where(100 * common >= percent * either).select("a", "b")


def link(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The group of near duplicates of every row of `docs` (`doc_id`, `text`).

    Links documents whose sets of `width`-word shingles have a Jaccard similarity
    of `percent` or more (80 at least), and gives per row `doc_id`, `n_shingles`,
    `component_id` (the smallest id reachable by links) and `kept` (whether that
    is its own).  A null text, or one without words, has an empty set and stands
    alone.  Of rows with one id and different texts each is linked by its own
    text; a null id is never linked."""
    if percent < 80:
        raise ValueError("the tables are laid out for a similarity of 80 % or more")
    sketches = written(_sketch(docs, width), "sketches")
    classes = sketches.where("digest is not null and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("class"), F.first("hashes").alias("hashes"))
    classes = written(classes.withColumn("collections", _collections()), "shingle-classes")
    keyed = classes.select("class", F.posexplode(_keys()).alias("table", "key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1").select("key")
    members = written(keyed.join(shared, "key").join(classes.select("class", "hashes"), "class").dropDuplicates(["class", "key"]), "table-members")

    candidates = members.select("class").distinct()
    chosen = docs.select(F.col("doc_id").cast("long").alias("class"), "text").join(candidates, "class", "left_semi")

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            sets = [shingle_hashes(text, width).view(np.int64) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["class", "shingles"])

    sets = written(chosen.mapInArrow(full, "class long, shingles array<long>"), "shingle-sets")
    found: list[DataFrame] = []
    # One order for all groups, so that a class meets few different pivots.
    pivots = members.groupBy("key").agg(F.min(F.struct(F.xxhash64("class"), F.col("class"))).alias("pivot"))
    met = members.join(pivots, "key").where(F.col("class") != F.col("pivot.class"))
    pairs = met.select(F.least("class", "pivot.class").alias("a"), F.greatest("class", "pivot.class").alias("b")).distinct()
    found.append(written(_similar(pairs, sets, percent), "links"))
    for best in [BEST] * BEST_ROUNDS + [None]:
        labelled = written(_labelled(members, reduce(DataFrame.unionByName, found)), "labelled-members")
        found.append(written(_similar(_leftovers(labelled, best), sets, percent), "links"))
    found.append(written(_with_main(labelled, sets, percent), "links"))
    grouped = components(reduce(DataFrame.unionByName, found)).withColumnRenamed("node", "class")
    roots = classes.select("digest", "class").join(grouped, "class", "left").select("digest", F.coalesce("component", "class").alias("component"))
    return sketches.join(roots, "digest", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        (F.coalesce("component", "doc_id") == F.col("doc_id")).alias("kept"),
    )


def deduplicate(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, with all its columns: that
    with the smallest id.  Of rows with one id one stays; rows without an id all do."""
    kept = link(docs, width, percent).where("kept").select("doc_id").distinct()
    unique = docs.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return unique.unionByName(docs.where("doc_id is null"))
