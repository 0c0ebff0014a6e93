"""Licence names and quoted licence texts, found by votes on diagonals.

Known notices and whole licence texts are cut into passages.  Every run of four
words of a text is joined with the places where a passage has the same run.
Runs from one quotation agree on the difference between place in the text and
place in the passage: its diagonal.  Words put in or left out move the quotation
to a diagonal nearby, so close ones count together.  Where enough runs agree, the
words found there are compared with the passage.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from functools import cache
from importlib.resources import files

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Phrases that name a licence wherever their words stand together.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices, which may be quoted with changes.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit",
    "you may not use this file except in compliance with the license": "apache",
    "you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "you can redistribute it and or modify it under the terms of the gnu lesser general public license": "lgpl",
    "you can redistribute it and or modify it under the terms of the gnu library general public license": "lgpl",
    "you can redistribute it and or modify it under the terms of the gnu affero general public license": "agpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
}

#: Names that a quotation must leave whole, as one word tells licences apart.
NAMES = (
    "gnu general public license",
    "gnu lesser general public license",
    "gnu library general public license",
    "gnu affero general public license",
    "mozilla public license",
    "cc by nc",
    "cc by sa",
)

#: Share of a passage's words that must be found in their order ...
MIN_COVERED = 0.8
#: ... on diagonals at most this far from the next.
NEAR = 3

#: Words in a run.  If a fifth of a passage is changed, at least one run of four is left.
RUN = 4
#: Words in a passage; up to SHORT more where a rest is too short to stand alone.
PASSAGE, SHORT = 48, 16

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: str) -> list[str]:
    return [w for w in re.split(_SEPARATORS, text.lower()) if w]


def passages(text: str) -> list[list[str]]:
    """Passages of a notice or licence text, by its paragraphs."""
    found, rest = [], []
    for paragraph in re.split(r"\n\s*\n", text):
        rest = rest + _words(paragraph)
        if len(rest) >= SHORT:
            parts = -(-len(rest) // PASSAGE)
            found += [rest[len(rest) * i // parts : len(rest) * (i + 1) // parts] for i in range(parts)]
            rest = []
    if found and rest:
        found[-1] = found[-1] + rest
    return found or [rest]


@cache
def licence_texts() -> tuple[tuple[str, str], ...]:
    """Label and text of the licences known in full."""
    folder = files("haulpath.llm") / "licence_texts"
    return tuple((f.name.removesuffix(".txt").split("-")[0], f.read_text("utf-8")) for f in sorted(folder.iterdir(), key=lambda f: f.name))


def covered(passage: list[str], span: list[str]) -> float:
    """Share of the words of `passage` that `span` has in the same order; 0 if it
    lacks a licence name that stands in the passage."""
    wanted, given = (f" {' '.join(words)} " for words in (passage, span))
    if any(f" {name} " in wanted and f" {name} " not in given for name in NAMES):
        return 0.0
    # Longest common subsequence, with a bit for each word of the passage.
    places: dict[str, int] = defaultdict(int)
    for i, word in enumerate(passage):
        places[word] |= 1 << i
    every = left = (1 << len(passage)) - 1
    for word in span:
        same = left & places.get(word, 0)
        left = ((left + same) | (left - same)) & every
    return 1 - left.bit_count() / len(passage)


@cache
def _known_passages() -> tuple[tuple[tuple[str, ...], tuple[str, ...]], ...]:
    """Passages of the licence texts, each with the labels of all licences that have it."""
    texts = [(label, _words(text)) for label, text in licence_texts()]
    runs = defaultdict(list)
    for t, (_, words) in enumerate(texts):
        for at in range(len(words) - RUN + 1):
            runs[tuple(words[at : at + RUN])].append((t, at))
    found = defaultdict(set)
    for label, text in licence_texts():
        for passage in passages(text):
            votes = Counter((t, at - i) for i in range(len(passage) - RUN + 1) for t, at in runs[tuple(passage[i : i + RUN])])
            labels = {label}
            drift = len(passage) // 5 + NEAR
            for (t, start), _ in votes.most_common():
                other, words = texts[t]
                if other not in labels and covered(passage, words[max(0, start - drift) : start + len(passage) + drift]) >= MIN_COVERED:
                    labels.add(other)
            found[tuple(passage)] |= labels
    return tuple((passage, tuple(sorted(labels))) for passage, labels in found.items())


def _keys(words: Column) -> Column:
    """Hashes of the pair of words at each place, then of the run at each place."""
    pairs = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1)))
    return F.get(F.transform(F.array(pairs), lambda p: F.concat(p, F.transform(p, lambda h, i: F.xxhash64(h, F.get(p, i + 2))))), F.lit(0))


def _templates(spark: SparkSession, known: list[tuple[list[str], list[str], bool]]) -> DataFrame:
    """Word pairs of every phrase and runs of every passage, by place."""
    rows = [(i, words, labels, exact, len(words)) for i, (words, labels, exact) in enumerate(known)]
    frame = spark.createDataFrame(rows, "template int, wanted array<string>, labels array<string>, exact boolean, size int")
    placed = frame.select("*", F.posexplode(_keys(F.col("wanted"))).alias("place", "hash"))
    used = F.when(F.col("exact"), F.col("place") <= F.col("size") - 2).otherwise(F.col("place").between(F.col("size"), 2 * F.col("size") - RUN))
    return placed.where(used).select(
        "template", F.when(F.col("exact"), F.col("wanted")).alias("wanted"), "labels", "exact", "size", F.pmod("place", "size").alias("place"), "hash"
    )


def scan(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """One row per row of `docs` (`doc_id`, `text`).

    - `n_words`; words are runs of letters and digits, A-Z lower-cased;
    - `n_base`, `first_word`, `last_word`: places where a phrase stands, and the
      smallest and largest (from 0; null without any);
    - `base_labels`, and `labels` with those of quoted notices and licence texts
      too: sorted, joined by commas, empty without any;
    - `score`: the largest share found of any phrase or passage that counts.

    A passage that several licences share gives the labels of all of them, unless
    the text has something that only one of them has.  A null or empty text has no
    words and no labels."""
    spark = docs.sparkSession
    quotable = [(p, [label]) for text, label in notices.items() for p in passages(text)] + [(list(p), list(labels)) for p, labels in _known_passages()]
    known = [(text.split(), [label], True) for text, label in phrases.items()] + [(p, labels, False) for p, labels in quotable]
    wanted_words = [words for words, _, _ in known]
    found = _templates(spark, known)
    # The first entry of each row stands for the text itself, so that none is lost in the join.
    itself = spark.range(1).select(*(F.lit({"template": -1, "exact": False, "size": 0, "place": 0}.get(f.name)).cast(f.dataType).alias(f.name) for f in found.schema.fields))
    templates = F.broadcast(found.unionByName(itself))  # as many rows as the templates have words
    split = docs.select(
        "doc_id",
        F.monotonically_increasing_id().alias("row"),
        F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), _SEPARATORS), lambda w: w != "").alias("words"),
    )
    hashed = split.withColumn("keys", _keys(F.col("words")))
    entries = hashed.select("doc_id", "row", "words", F.posexplode(F.concat(F.array(F.lit(None).cast("long")), "keys")).alias("at", "key"))
    diagonal = F.pmod(F.col("at") - 1, F.greatest(F.size("words"), F.lit(1))) - F.col("place")
    drift = F.floor(F.col("size") / 5).cast("int") + NEAR
    quotes = ~F.col("exact") & (F.col("template") >= 0)
    votes = entries.join(templates, F.col("key").eqNullSafe(F.col("hash"))).select(
        "doc_id",
        "row",
        "template",
        "labels",
        diagonal.alias("diagonal"),
        F.when(F.col("template") < 0, F.size("words")).alias("n_words"),
        F.when(quotes, F.expr("shiftleft(1L, place)")).otherwise(0).alias("found"),
        "size",
        (F.col("exact") & (diagonal >= 0) & (F.slice("words", F.greatest(diagonal, F.lit(0)) + 1, F.size("wanted")) == F.col("wanted"))).alias("stands"),
        F.when(quotes, F.slice("words", F.greatest(diagonal - drift, F.lit(0)) + 1, F.col("size") + 2 * drift)).alias("span"),
    )
    keys = ["row", "doc_id", "template", "labels", "size"]
    by_diagonal = votes.groupBy(*keys, "diagonal").agg(
        F.max("n_words").alias("n_words"), F.bit_or("found").alias("found"), F.max("stands").alias("stands"), F.first("span").alias("span")
    )
    in_order = Window.partitionBy("row", "template").orderBy("diagonal")
    far = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(in_order) > NEAR, F.lit(False))
    clusters = by_diagonal.withColumn("far", far.cast("int")).withColumn("cluster", F.sum("far").over(in_order))
    start = F.when(F.col("stands"), F.col("diagonal"))
    # Each changed word takes at most four runs away.
    enough = F.bit_count(F.bit_or("found")) >= F.greatest(F.col("size") - RUN + 1 - RUN * F.floor(F.col("size") / 5), F.lit(1))

    @F.pandas_udf("double")
    def compared(template: pd.Series, span: pd.Series) -> pd.Series:
        return pd.Series([0.0 if s is None else covered(wanted_words[t], list(s)) for t, s in zip(template, span)], dtype="float64")

    quoted = clusters.groupBy(*keys, "cluster").agg(
        F.max("n_words").alias("n_words"),
        F.count(start).alias("places"),
        F.min(start).alias("first"),
        F.max(start).alias("last"),
        F.when(enough, F.max_by("span", F.bit_count("found"))).alias("span"),
    ).withColumn("covered", compared("template", "span"))
    base = F.col("places") > 0
    counts = base | (F.col("covered") >= MIN_COVERED)
    summed = quoted.groupBy("row", "doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"),
        F.sum("places").alias("n_base"),
        F.min("first").cast("long").alias("first_word"),
        F.max("last").cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(base, F.get("labels", F.lit(0))))), ",").alias("base_labels"),
        F.collect_set(F.when(counts, F.col("labels"))).alias("sets"),
        F.coalesce(F.max(F.when(base, F.lit(1.0)).when(counts, F.col("covered"))), F.lit(0.0)).alias("score"),
    )
    own = F.flatten(F.filter("sets", lambda s: F.size(s) == 1))
    shared = F.flatten(F.filter("sets", lambda s: (F.size(s) > 1) & ~F.arrays_overlap(s, F.col("own"))))
    labels = F.array_join(F.array_sort(F.array_distinct(F.concat("own", shared))), ",")
    return summed.withColumn("own", own).select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", labels.alias("labels"), "score")
