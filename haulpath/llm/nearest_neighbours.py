"""Nearest neighbours of a set of query vectors, as a block matrix join.

Queries and candidates are dealt into blocks, and each pair of blocks meets in
one task.  There every vector becomes 8-bit codes, and a product of the codes
gives all distances up to what rounding to codes can change.  Only pairs that
could be among the nearest within these bounds are measured on the original
vectors, a portion at a time.  A heap per query holds the nearest so far, so
only they leave the task, however many vectors are equal or almost equal.
"""

from __future__ import annotations

import math
from heapq import heappush, heappushpop

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from haulpath.llm.storage import written

QUERY_BLOCK = 16_000
CANDIDATE_BLOCK = 40_000

#: Components in a block of candidates, which makes blocks of long vectors smaller.
COMPONENTS = 10_000_000

#: Products, or components of measured pairs, held at a time.
TILE = 2_000_000


def _usable(vector: Column) -> Column:
    """Not null, not all zero, and only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def _side(table: pa.Table, query: bool) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of the queries or of the candidates, by id."""
    rows = table.filter(pc.equal(table["is_query"], query)).sort_by("vec_id").combine_chunks()
    parts = [chunk.flatten().to_numpy() for chunk in rows["embedding"].chunks]
    return rows["vec_id"].to_numpy(), np.concatenate(parts or [np.zeros(0)]).reshape(len(rows), table["size"][0].as_py())


class Codes:
    """Vectors rounded to whole multiples, from -127 to 127, of a step of their own."""

    def __init__(self, vectors: np.ndarray):
        step = np.maximum(np.abs(vectors).max(1, initial=0), np.finfo(float).tiny) / 127
        codes = np.rint(vectors / step[:, None])
        rounded = codes * step[:, None]
        self.step, self.square = step, (rounded**2).sum(1)
        #: How far each vector lies from its rounded form.
        self.off = np.sqrt(((vectors - rounded) ** 2).sum(1))
        # Single precision holds every product of codes exactly as long as it stays below 2**24.
        self.codes = codes.astype(np.float32 if vectors.shape[1] * 127**2 < 2**24 else np.float64)

    def bounds(self, part: slice, others: Codes) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest distance that each pair can have."""
        squares = self.square[part, None] + others.square
        product = (self.codes[part] @ others.codes.T).astype(np.float64)
        between = squares - 2 * self.step[part, None] * others.step * product
        slack, off = 1e-14 * squares, (self.off[part, None] + others.off) * (1 + 1e-9)
        return np.sqrt(np.maximum(between - slack, 0)) - off, np.sqrt(np.maximum(between, 0) + slack) + off


def _nearest_in_tile(table: pa.Table, k: int) -> pa.Table:
    """The `k` nearest candidates of each query of one tile."""
    (query_id, q), (vec_id, c) = _side(table, True), _side(table, False)
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_id]
    if len(query_id) and len(vec_id):
        # Ties go to the smaller id: of equal vectors only the first k can count, and one more as the query may be among them.
        copies = pd.Series([v.tobytes() for v in c])
        first = copies.groupby(copies).cumcount().to_numpy() <= k
        vec_id, q, c = vec_id[first], q.astype(np.float64), c[first].astype(np.float64)
        q_codes, c_codes = Codes(q), Codes(c)
        nth, rows, portion = min(k, len(vec_id)) - 1, max(1, TILE // len(vec_id)), max(1, TILE // q.shape[1])
        for at in range(0, len(q), rows):
            part = slice(at, at + rows)
            least, most = q_codes.bounds(part, c_codes)
            other = query_id[part, None] != vec_id
            limit = np.partition(np.where(other, most, np.inf), nth, axis=1)[:, nth]
            row, column = np.nonzero(other & ~(least > limit[:, None]))
            for start in range(0, len(row), portion):
                query, near = at + row[start : start + portion], column[start : start + portion]
                found = pd.DataFrame({"query": query, "score": np.sqrt(((q[query] - c[near]) ** 2).sum(1)), "vec_id": vec_id[near]})
                found = found.sort_values(["query", "score", "vec_id"]).groupby("query").head(k)
                for index, score, candidate in zip(*(found[name].tolist() for name in found)):
                    # The farthest is on top, and of equally far ones the greatest id.
                    add = heappush if len(heaps[index]) < k else heappushpop
                    add(heaps[index], (-score, -candidate))
    near = [(query, -candidate, -score) for query, heap in zip(query_id.tolist(), heaps) for score, candidate in heap]
    columns = zip(*near) if near else ([], [], [])
    return pa.table([pa.array(values, kind) for values, kind in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The `k` nearest rows of each query row, by Euclidean distance.

    `vectors` has `vec_id` and `embedding`; `is_query` picks the queries.  Gives
    `query_id, rank, vec_id, score`, nearest first, ties to the smaller id; fewer
    rows if there are fewer candidates.  Vectors that are null, zero, or hold a
    null or non-finite component take no part, and vectors of different length
    do not meet.  Repeated rows with one id count once; if their vectors differ, the
    smallest in order of components does."""
    single = isinstance(vectors.schema["embedding"].dataType.elementType, FloatType)
    embedding = F.col("embedding").cast("array<float>" if single else "array<double>")
    usable = vectors.select(F.col("vec_id").cast("long"), embedding.alias("embedding"), is_query.alias("is_query"))
    usable = usable.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
    usable = written(usable.groupBy("vec_id").agg(F.min("embedding").alias("embedding"), F.bool_or("is_query").alias("is_query")), "vectors")
    rows, queries, longest = usable.agg(F.count("*"), F.count_if("is_query"), F.max(F.size("embedding"))).first()
    candidate_block = max(1, min(CANDIDATE_BLOCK, COMPONENTS // (longest or 1)))
    c_blocks, q_blocks = max(1, math.ceil(rows / candidate_block)), max(1, math.ceil(queries / QUERY_BLOCK))

    def deal(frame: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int, query: bool) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        return frame.select(
            F.lit(query).alias("is_query"),
            F.size("embedding").alias("size"),
            F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other),
            "vec_id", "embedding",
        )

    tiles = deal(usable, "c", c_blocks, "q", q_blocks, False).unionByName(deal(usable.where("is_query"), "q", q_blocks, "c", c_blocks, True))
    near = tiles.groupBy("size", "q", "c").applyInArrow(lambda t: _nearest_in_tile(t, k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
