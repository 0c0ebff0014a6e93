"""Clustering of vectors around centroids, in whole numbers.

Each vector finds its nearest centroid by the threshold algorithm.  For every
dimension the centroids lie in a list sorted by their value there, and a walk
goes outward in all lists at once from the vector's own values.  A centroid that
a walk meets is measured exactly.  One that no walk has met yet is at least as
far away as the frontiers of all lists together, so the search ends as soon as
they lie beyond the best distance found.

Whole numbers make the result independent of the order in which Spark adds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulpath.llm.storage import written

#: Components are smaller than this number of steps, so that squared distances fit 64 bits.
LARGEST = 2**27

#: Vectors searched together.
ROWS = 4096

_FAR = 2**40
_UNKNOWN = np.iinfo(np.int64).max


class SortedLists:
    """Centroids as one sorted list per dimension."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.numbers = np.argsort(centroids, axis=0, kind="stable").T
        inner = np.take_along_axis(centroids.T, self.numbers, 1)
        self.values = np.pad(inner, ((0, 0), (1, 1)), constant_values=((0, 0), (-_FAR, _FAR)))

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's nearest centroid; ties go to the smaller number."""
        rows, dims = vectors.shape
        dim, count = np.arange(dims), len(self.centroids)
        above = np.stack([np.searchsorted(self.values[d], vectors[:, d]) for d in dim], 1)
        below, met = above - 1, np.zeros((rows, count), bool)
        number, best = np.zeros(rows, np.int64), np.full(rows, _UNKNOWN)
        open_rows = np.arange(rows)
        while len(open_rows):
            vector, up, down = vectors[open_rows], above[open_rows], below[open_rows]
            rise, fall = self.values[dim, up] - vector, vector - self.values[dim, down]
            upward = rise < fall
            reached = np.zeros((len(open_rows), count), bool)
            reached[np.arange(len(open_rows))[:, None], self.numbers[dim, np.where(upward, up, down) - 1]] = True
            row, centroid = np.nonzero(reached & ~met[open_rows])
            exact = np.full(reached.shape, _UNKNOWN)
            exact[row, centroid] = ((vector[row] - self.centroids[centroid]) ** 2).sum(1)
            first = exact.argmin(1)
            least = exact[np.arange(len(exact)), first]
            closer = (least < best[open_rows]) | ((least == best[open_rows]) & (first < number[open_rows]))
            best[open_rows[closer]], number[open_rows[closer]] = least[closer], first[closer]
            met[open_rows] |= reached
            above[open_rows], below[open_rows] = up + upward, down - ~upward
            frontier = (np.minimum(rise, fall) ** 2).sum(1)
            open_rows = open_rows[(frontier <= best[open_rows]) & ~met[open_rows].all(1)]
        return number, best


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    column = batch.column(batch.schema.get_field_index("vector"))
    return column.flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)


def _searched(batch: pa.RecordBatch, lists: SortedLists) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    for at in range(0, batch.num_rows, ROWS):
        part = batch.slice(at, ROWS)
        vectors = _vectors(part)
        yield part, vectors, *lists.nearest(vectors)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floored mean of its vectors; one without vectors stays."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists, rows, sums = SortedLists(centroids), np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for batch in batches:
            for _, part, number, _ in _searched(batch, lists):
                rows += np.bincount(number, minlength=len(rows))
                for own in np.unique(number):
                    sums[own] += part[number == own].sum(0)
        cluster, dim = np.indices(sums.shape).reshape(2, -1)
        yield pa.RecordBatch.from_pydict({"cluster": cluster, "dim": dim, "rows": rows[cluster], "total": sums.ravel()})

    parts = vectors.select("vector").mapInArrow(add, "cluster long, dim long, rows long, total long")
    sums = parts.groupBy("cluster", "dim").agg(*(F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("rows", "total")))
    moved = centroids.copy()
    for cluster, dim, rows, total in sums.where("rows > 0").collect():  # one row per component of a centroid
        moved[cluster, dim] = int(total) // int(rows)
    return moved


def _whole(embedding: Column, dims: int, scale: int) -> Column:
    """Floored multiples of the components; null where the vector takes no part."""
    doubles = embedding.cast("array<double>")
    fits = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & ((F.abs(x) * scale < LARGEST)))
    return F.when((F.size(embedding) == dims) & F.coalesce(fits, F.lit(False)), F.transform(doubles, lambda x: F.floor(x * scale).cast("int")))


def cluster(vectors: DataFrame, k: int = 8, rounds: int = 10, dims: int = 64, scale: int = 1024, seed: str = "3") -> DataFrame:
    """Assign each vector to one of `k` centroids after `rounds` rounds of moving them.

    Reads `vec_id` and `embedding` and counts in steps of 1 / `scale`.  The first
    centroids are the vectors with the smallest SHA-256 of `seed:vec_id`.  Gives
    `vec_id, cluster, distance` (squared), `cluster_inertia` and `inertia` (the
    distances of the cluster and of all, summed) and `centroid_sha256`.

    Vectors that are null, have other than `dims` components, or hold one that is
    null, not finite or of 2**27 steps or more take no part.  Repeated rows count each time.
    With fewer vectors than `k` there are as many centroids; without any, no rows."""
    whole = vectors.select("vec_id", _whole(F.col("embedding"), dims, scale).alias("vector"))
    stored = written(whole.where(F.col("vector").isNotNull()), "whole-vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = stored.orderBy(order, "vector").limit(k).select("vector").collect()
    centroids = np.array([row.vector for row in first], np.int64).reshape(-1, dims)
    for _ in range(rounds):
        before, centroids = centroids, _moved(stored, centroids)
        if (before == centroids).all():
            break  # further rounds would change nothing

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = SortedLists(centroids)
        for batch in batches:
            for part, _, number, distance in _searched(batch, lists):
                columns = [part.column(part.schema.get_field_index("vec_id")), pa.array(number, pa.int32()), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    vec_id = stored.schema["vec_id"].dataType.simpleString()
    assigned = written(stored.mapInArrow(assign, f"vec_id {vec_id}, cluster int, distance long"), "clusters")
    sums = dict(assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())
    about = [
        (number, int(inertia), int(sum(sums.values())), hashlib.sha256(",".join(map(str, centroids[number])).encode()).hexdigest())
        for number, inertia in sums.items()
    ]
    summary = vectors.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
