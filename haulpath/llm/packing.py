"""Packing of documents into training sequences of a fixed number of tokens.

Which documents share a sequence depends on their lengths only, so the plan is
made from the number of pieces of each length: at most `capacity` numbers,
whatever the size of the corpus.  The pieces then look up their places.
"""

from __future__ import annotations

import math
import struct
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulpath.llm.storage import written
from haulpath.llm.tokenizing import token_ids

CAPACITY = 2048

#: Pieces of one length are numbered in so many independent shares, more where a share would exceed the second number.
SHARES, SHARE_SIZE = 64, 1_000_000

#: (number of sequences, lengths in each of them)
Pattern = tuple[int, tuple[int, ...]]


def dominant_patterns(left: np.ndarray, capacity: int) -> list[Pattern]:
    """Take from `left` (pieces by length) the sets that no alternative can beat.

    Martello and Toth's criterion, from the longest piece down: a piece stays
    alone if nothing fits beside it.  With its longest possible partner it is
    at least as good as with anything else if the two fill the sequence, or if
    no two pieces fit beside it."""
    found: list[Pattern] = []
    for length in range(capacity, 0, -1):
        while left[length]:
            left[length] -= 1
            fitting = np.flatnonzero(left[: capacity - length + 1])
            left[length] += 1
            if not len(fitting):
                found.append((int(left[length]), (length,)))
                left[length] = 0
                break
            partner, least = int(fitting[-1]), int(fitting[0])
            others = left[least] - (least == length)
            two = 2 * least if others > 1 else least + (int(fitting[1]) if len(fitting) > 1 else capacity)
            if partner + length < capacity and two <= capacity - length:
                break
            bins = int(left[length] // 2 if partner == length else min(left[length], left[partner]))
            found.append((bins, (length, partner)))
            left[length] -= bins
            left[partner] -= bins
    return found


def best_fit_patterns(left: np.ndarray, capacity: int) -> list[Pattern]:
    """Best fit by falling length: each piece goes where the least room remains.
    Sequences filled alike are handled together."""
    by_room: dict[int, list[Pattern]] = defaultdict(list)
    for length in range(capacity, 0, -1):
        pieces = int(left[length])
        while pieces:
            room = min((r for r, held in by_room.items() if r >= length and held), default=capacity)
            bins, lengths = by_room[room].pop() if by_room[room] else (pieces, ())
            each = min(room // length, pieces)
            used = min(bins, pieces // each)
            if lengths and bins > used:
                by_room[room].append((bins - used, lengths))
            by_room[room - each * length].append((used, lengths + (length,) * each))
            pieces -= used * each
        left[length] = 0
    return [pattern for held in by_room.values() for pattern in held]


def plan(counts: Mapping[int, int], capacity: int = CAPACITY) -> list[Pattern]:
    """Patterns that hold every piece; `counts` gives the pieces of each length."""
    left = np.zeros(capacity + 1, np.int64)
    for length, pieces in counts.items():
        left[length] = pieces
    return dominant_patterns(left, capacity) + best_fit_patterns(left, capacity)


def _places(patterns: list[Pattern]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset), sorted: pieces of that
    length from that rank on go to consecutive sequences."""
    rows, taken, sequence = [], defaultdict(int), 0
    for bins, lengths in patterns:
        offset = 0
        for length in lengths:
            rows.append((length, taken[length], sequence, offset))
            taken[length] += bins
            offset += length
        sequence += bins
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pieces(docs: DataFrame, tokenizer_file: str, end_id: int = 0, capacity: int = CAPACITY) -> DataFrame:
    """Cut each document's ids, followed by `end_id`, into pieces of `capacity`:
    `doc_id, piece, start, length, ids`, `ids` as little-endian unsigned 32-bit."""
    tokens = token_ids(docs, tokenizer_file, struct.pack("<I", end_id))
    size = (F.octet_length("ids") / 4).cast("int")
    numbered = tokens.select(
        "doc_id", "ids", F.explode(F.sequence(F.lit(0), F.floor((size - 1) / capacity).cast("int"))).alias("piece")
    )
    return numbered.select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        F.expr(f"substring(ids, piece * {4 * capacity} + 1, {4 * capacity})").alias("ids"),
    ).withColumn("length", (F.octet_length("ids") / 4).cast("long"))


def pack(cut: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with `doc_id`, `piece` and `length`.

    Each sequence holds at most `capacity` tokens without gaps.  Every row gets
    a place, repeated rows one each; an empty input gives no rows."""
    stored = written(cut.withColumn("row", F.monotonically_increasing_id()), "packing")
    by_length = dict(stored.groupBy("length").count().collect())  # capacity rows at most
    shares, share_count = np.full(capacity + 1, SHARES), F.lit(SHARES)
    for length, rows in by_length.items():
        if rows > SHARES * SHARE_SIZE:
            shares[length] = math.ceil(rows / SHARE_SIZE)
            share_count = F.when(F.col("length") == length, int(shares[length])).otherwise(share_count)
    stored = stored.withColumn("share", F.pmod(F.xxhash64("row"), share_count).cast("int"))
    own = np.cumsum(shares) - shares  # where the shares of each length begin
    before = np.zeros(shares.sum(), np.int64)
    for length, number, rows in stored.groupBy("length", "share").count().collect():
        before[own[length] + number] = rows
    ends = np.cumsum(before)
    before = ends - before - np.repeat((ends - before)[own], shares)
    spark = cut.sparkSession
    places = spark.sparkContext.broadcast((own, before, _places(plan(by_length, capacity))))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, before, table = places.value
        keys = (table[:, 0] << 48) + table[:, 1]
        for batch in batches:
            columns = {n: batch.column(n) for n in batch.schema.names}
            length, number, row = (columns.pop(n).to_numpy() for n in ("length", "share", "rank"))
            rank = before[own[length] + number] + row
            at = np.searchsorted(keys, (length << 48) + rank, side="right") - 1
            sequence = table[at, 2] + rank - table[at, 1]
            made = {"length": length, "sequence_id": sequence, "offset": table[at, 3]}
            yield pa.RecordBatch.from_pydict(columns | {k: pa.array(v, pa.int64()) for k, v in made.items()})

    order = Window.partitionBy("length", "share").orderBy("row")
    ranked = stored.withColumn("rank", F.row_number().over(order).cast("long") - 1)
    kept = [f for f in stored.schema.fields if f.name not in ("length", "share", "row")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return ranked.drop("row").mapInArrow(place, f"{schema}, length long, sequence_id long, offset long")
