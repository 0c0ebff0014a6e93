"""Block and allow rules for web addresses, held in a cascade of Bloom filters.

A Bloom filter never misses a listed key but also accepts some others.  If the
keys that can be asked for are all known, those others are known too: the next
level holds them, the level after it the listed keys that this one wrongly
accepts, and so on until nothing is left.  The first level that refuses a key
gives its exact answer, so looking up a rule needs no join with the rules.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulpath.llm.storage import written

#: Listed keys that one cascade may hold: their filters take 1 to 6 MB for each million.
MAX_LISTED = 20_000_000

HASHES = 8

#: Most of the other keys that a level may accept wrongly.
WRONG_SHARE = 0.01


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host and path: after the first `://` up to `/`, `?`, `#` or the end, A-Z
    lower-cased; then up to `?`, `#` or the end.  Both empty without `://`."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*(/[^?#]*)?", 1)
    capitals, small = (bytes(range(first, first + 26)).decode() for first in (65, 97))
    return F.coalesce(F.translate(host, capitals, small), F.lit("")), F.coalesce(path, F.lit(""))


def candidate_keys(host: Column, path: Column, labels: list[int], lengths: list[int]) -> Column:
    """Every rule that could fit an address, the longest first: ends of the host
    joined with the path's first characters.  `labels` are the numbers of labels in
    the rules' hosts and `lengths` those of their paths, so a host of very many
    labels has no more keys than others."""
    dots = F.length(host) - F.length(F.translate(host, ".", ""))
    parts = F.filter(F.array(*map(F.lit, labels)), lambda n: n <= dots + 1)
    ends = F.transform(parts, lambda n: F.call_function("substring_index", host, F.lit("."), -n))
    cuts = F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length(path))
    keys = F.flatten(F.transform(ends, lambda h: F.transform(cuts, lambda n: F.concat(h, F.substring(path, F.lit(1), n)))))
    return F.when(host == "", F.array().cast("array<string>")).otherwise(
        F.array_sort(keys, lambda a, b: F.length(b) - F.length(a))
    )


class Cascade:
    """Levels of Bloom filters over pairs of 64-bit hashes."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels

    @staticmethod
    def _bits(first: np.ndarray, second: np.ndarray, level: int, size: int) -> np.ndarray:
        steps = np.arange(1, HASHES + 1, dtype=np.uint64) + np.uint64(level * HASHES)
        mixed = first.view(np.uint64)[:, None] + steps * (second.view(np.uint64)[:, None] | np.uint64(1))
        return ((mixed >> np.uint64(20)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def level(cls, keys: np.ndarray, number: int, wrong_share: float = WRONG_SHARE) -> np.ndarray:
        """A filter that accepts `keys`, an array of hash pairs, and about `wrong_share`
        of all other keys."""
        bits_per_key = -HASHES / math.log1p(-(wrong_share ** (1 / HASHES)))
        size = 8 * max(8, math.ceil(len(keys) * bits_per_key / 8))
        bits = np.zeros(size, bool)
        bits[cls._bits(keys[:, 0], keys[:, 1], number, size)] = True
        return np.packbits(bits)

    @classmethod
    def accepts(cls, level: np.ndarray, number: int, keys: np.ndarray) -> np.ndarray:
        at = cls._bits(keys[:, 0], keys[:, 1], number, 8 * len(level))
        return ((level[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1).all(axis=1)

    def __contains__(self, key: tuple[int, int]) -> bool:
        return bool(self.contains(np.array([key], np.int64))[0])

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key is listed; right for every key of the universe."""
        listed, open_ = np.zeros(len(keys), bool), np.arange(len(keys))
        for number, level in enumerate(self.levels):
            accepted = self.accepts(level, number, keys[open_])
            # Even levels hold listed keys, odd ones others.
            listed[open_[~accepted]] = number % 2 == 1
            open_ = open_[accepted]
        listed[open_] = len(self.levels) % 2 == 1
        return listed


def _pairs(frame: pd.DataFrame) -> np.ndarray:
    return np.ascontiguousarray(frame.to_numpy(np.int64)).reshape(-1, 2)


def _hashed(key: str) -> list[Column]:
    return [F.xxhash64(key).alias("h1"), F.xxhash64(F.lit("second"), key).alias("h2")]


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade that tells the keys of `listed` from all others of `universe`.

    Both have a string column `key`; keys outside `universe` may be answered
    wrongly.  The universe is only scanned where it lies.  The first level is made
    the more exact the larger the universe is, so that it wrongly accepts about as
    many keys as are listed: what the driver gets grows with the list alone."""
    keys = _pairs(listed.where("key is not null").select(*_hashed("key")).distinct().limit(MAX_LISTED + 1).toPandas())
    if len(keys) > MAX_LISTED:
        raise ValueError(f"more than {MAX_LISTED} listed keys; split the list")
    spark = universe.sparkSession
    wrong_share = min(WRONG_SHARE, max(1, len(keys)) / max(1, universe.count()))
    held = spark.sparkContext.broadcast((Cascade.level(keys, 0, wrong_share), np.sort(keys.view("i8,i8").ravel())))

    def wrongly_accepted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        level, known = held.value
        for frame in frames:
            asked = _pairs(frame)
            asked = asked[Cascade.accepts(level, 0, asked)]
            yield pd.DataFrame(asked[~np.isin(asked.view("i8,i8").ravel(), known)], columns=["h1", "h2"])

    others = universe.select(*_hashed("key")).mapInPandas(wrongly_accepted, "h1 long, h2 long").distinct()
    levels, inside, outside = [held.value[0]], keys, _pairs(others.toPandas())
    while len(outside):
        levels.append(Cascade.level(outside, len(levels)))
        inside, outside = outside, inside[Cascade.accepts(levels[-1], len(levels) - 1, inside)]
    return Cascade(levels)


def judge(pages: DataFrame, rules: Mapping[str, str], default: str = "allow") -> DataFrame:
    """`page_id, host, path, rule, verdict` of every page by its `url`.

    `rules` maps a host joined with the start of a path, such as `example.com/en/`,
    to `allow` or `block`.  A rule fits its host and all hosts below it; the
    longest that fits decides, and `default` where none does.  A null url, or one
    without `://`, has an empty host and path and fits no rule."""
    lengths = sorted({len(rule) - rule.index("/") for rule in rules})
    labels = sorted({rule[: rule.index("/")].count(".") + 1 for rule in rules})
    host, path = address_parts(F.col("url"))
    addresses = pages.select("page_id", host.alias("host"), path.alias("path"))
    if not rules:
        return addresses.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    keyed = addresses.withColumn("keys", candidate_keys(F.col("host"), F.col("path"), labels, lengths))
    universe = written(keyed.select(F.explode("keys").alias("key")).distinct(), "url-keys")
    spark = pages.sparkSession
    cascades = spark.sparkContext.broadcast(
        {
            verdict: build_cascade(spark.createDataFrame([(r,) for r, v in rules.items() if v == verdict], "key string"), universe)
            for verdict in sorted(set(rules.values()))
        }
    )

    @F.pandas_udf("at int, verdict string")
    def decide(first: pd.Series, second: pd.Series) -> pd.DataFrame:
        """Place of the first listed key of each row, from 0, and its verdict."""
        sizes = first.map(len).to_numpy()
        row = np.repeat(np.arange(len(first)), sizes)
        inside = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        at, verdict = np.full(len(first), np.iinfo(np.int32).max), np.full(len(first), None, object)
        if len(row):
            keys = np.column_stack([np.concatenate(first.to_list()), np.concatenate(second.to_list())]).astype(np.int64)
            for name, cascade in cascades.value.items():
                hit = np.flatnonzero(cascade.contains(keys))[::-1]
                best = np.full(len(first), np.iinfo(np.int32).max)
                best[row[hit]] = inside[hit]
                verdict[best < at] = name
                at = np.minimum(at, best)
        return pd.DataFrame({"at": at.astype(np.int32), "verdict": verdict})

    hashes = [F.transform("keys", lambda k: F.xxhash64(k)), F.transform("keys", lambda k: F.xxhash64(F.lit("second"), k))]
    return keyed.withColumn("found", decide(*hashes)).select(
        "page_id",
        "host",
        "path",
        F.get("keys", F.col("found.at")).alias("rule"),
        F.coalesce("found.verdict", F.lit(default)).alias("verdict"),
    )
