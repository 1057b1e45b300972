"""Exact k-means over integer vectors that skips most distances by bounds (Borgelt's Shallot).

Every vector remembers its nearest and second-nearest centroid, an upper bound of the distance to the
first and a lower bound of the distance to all others. When centroids move, the bounds move with
them; a vector whose bounds still part keeps its centroid unseen. Otherwise the search starts from
the closer of the two remembered centroids and visits that one's neighbours in order of distance. It
ends where a neighbour is too far to be among the two nearest, and this radius shrinks with every
closer centroid found. Bounds are floating-point with a safety margin; whatever they leave is compared
in integers, so results are exact while squared distances fit 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm.storage import saved
from hirescope.llm.topk_search import integer_weights

MARGIN = 1e-9
STATE = "vec_id long, weights array<long>, cluster int, second int, upper double, lower double"


def squared(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The squared distance of each vector to the centroid in the same row."""
    apart = vectors - centroids
    return np.einsum("ij,ij->i", apart, apart)


class Centroids:
    """The centroids of one round, their neighbours, and how far each moved since the last round."""

    def __init__(self, points: np.ndarray, before: np.ndarray | None = None):
        self.points = points
        apart = np.sqrt(np.array([squared(points, point) for point in points], np.float64))
        np.fill_diagonal(apart, -1.0)  # each is its own first neighbour, also where centroids are equal
        self.order = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.order, 1)
        self.moved = np.zeros(len(points)) if before is None else np.sqrt(squared(points, before).astype(np.float64))
        # The largest move among all centroids but this one.
        self.others_moved = np.array([max(np.delete(self.moved, i), default=0.0) for i in range(len(points))])

    def search(self, vectors: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, ...]:
        """(nearest, second-nearest, both squared distances) of each vector; ties go to smaller numbers."""
        count = len(self.points)
        first, first_square = start.copy(), squared(vectors, self.points[start])
        from_start = np.sqrt(first_square.astype(np.float64))
        second, second_square = np.full(len(start), -1), np.full(len(start), np.iinfo(np.int64).max)
        todo = np.arange(len(start))
        for step in range(1, count):
            reach = from_start[todo] + np.sqrt(second_square[todo].astype(np.float64))
            todo = todo[self.apart[start[todo], step] <= reach * (1 + MARGIN)]
            if not len(todo):
                break
            other = self.order[start[todo], step]
            square = squared(vectors[todo], self.points[other])
            nearest = (square < first_square[todo]) | (square == first_square[todo]) & (other < first[todo])
            at = todo[nearest]
            second[at], second_square[at] = first[at], first_square[at]
            first[at], first_square[at] = other[nearest], square[nearest]
            between = ~nearest & ((square < second_square[todo]) | (square == second_square[todo]) & (other < second[todo]))
            second[todo[between]], second_square[todo[between]] = other[between], square[between]
        return first, second, first_square, second_square

    def assign(self, vectors: np.ndarray, first: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> None:
        """Bring the assignment of each vector and its bounds up to date, in place."""
        upper += self.moved[first]
        lower -= self.others_moved[first]
        near = self.apart[:, 1] / 2 if len(self.points) > 1 else np.full(1, np.inf)
        safe = np.maximum(lower, near[first]) * (1 - MARGIN)
        open_ = np.flatnonzero(upper >= safe)
        square = squared(vectors[open_], self.points[first[open_]])
        upper[open_] = np.sqrt(square.astype(np.float64)) * (1 + MARGIN)
        still = upper[open_] >= safe[open_]
        open_, square = open_[still], square[still]
        if not len(open_):
            return
        other = second[open_]
        closer = (other >= 0) & (squared(vectors[open_], self.points[other]) < square)
        found = self.search(vectors[open_], np.where(closer, other, first[open_]))
        first[open_], second[open_] = found[:2]
        upper[open_], lower[open_] = np.sqrt(found[2].astype(np.float64)) * (1 + MARGIN), np.sqrt(found[3].astype(np.float64)) * (1 - MARGIN)


def _vectors(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size)


def _assigned(table: DataFrame, centroids: Centroids, size: int) -> DataFrame:
    """The table with every vector assigned anew. The first round has no bounds and searches from centroid 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            state = [column.to_numpy(zero_copy_only=False).copy() for column in batch.columns[2:]]
            centroids.assign(_vectors(batch.column(1), size), *state)
            columns = [pa.array(values, kind) for values, kind in zip(state, (pa.int32(), pa.int32(), pa.float64(), pa.float64()), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], batch.schema.names)

    return table.mapInArrow(run, STATE)


def _means(table: DataFrame, points: np.ndarray) -> np.ndarray:
    """floor(sum / count) of every component per cluster; a cluster without vectors keeps its centroid."""
    size = points.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clusters = batch.column(0).to_numpy()
            order = np.argsort(clusters, kind="stable")
            present, firsts = np.unique(clusters[order], return_index=True)
            sums = np.add.reduceat(_vectors(batch.column(1), size)[order], firsts) if len(present) else np.zeros((0, size), np.int64)
            counts = np.diff(firsts, append=len(order))
            totals = pa.ListArray.from_arrays(pa.array(np.arange(len(present) + 1) * size, pa.int32()), pa.array(sums.ravel(), pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(present, pa.int32()), pa.array(counts, pa.int64()), totals], ["cluster", "n", "totals"])

    partial = table.select("cluster", "weights").mapInArrow(run, "cluster int, n long, totals array<long>")
    sums = partial.select("cluster", "n", F.posexplode("totals")).groupBy("cluster", "pos").agg(F.sum("n"), F.sum(F.col("col").cast("decimal(38,0)")))
    points = points.copy()
    for cluster, component, n, total in sums.collect():  # one row per component of each centroid
        points[cluster, component] = int(total) // n
    return points


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, seed: int = 2, scale: int = 256) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) of every usable vector.

    A component x counts as floor(scale * x). The first centroids are the vectors with the smallest
    hashes of seed and id, so a run can be repeated. Vectors of another size, null, or with a null or
    non-finite component are left out. Fewer vectors than clusters make fewer clusters; an empty
    table gives no rows. Squared distances are summed per cluster and over all.
    """
    usable = vectors.select(F.col("vec_id").cast("long"), integer_weights(F.col("embedding"), scale).alias("weights"))
    usable = usable.where(F.col("weights").isNotNull() & (F.size("weights") == size))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = usable.orderBy(order.asc_nulls_last(), "weights").limit(clusters).collect()
    points = np.array([row["weights"] for row in chosen], np.int64).reshape(-1, size)
    unseen = [F.lit(0).alias("cluster"), F.lit(-1).alias("second"), F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower")]
    table, before = usable.select("*", *unseen), None
    if len(points):
        for _ in range(rounds):
            table = saved(_assigned(table, Centroids(points, before), size), "assigned")
            before, points = points, _means(table, points)
        table = _assigned(table, Centroids(points, before), size)

    def distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = squared(_vectors(batch.column(1), size), points[batch.column(2).to_numpy()])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(apart, pa.int64())], ["vec_id", "cluster", "distance"])

    result = saved(table.mapInArrow(distances, "vec_id long, cluster int, distance long"), "distances")
    sums = dict(map(tuple, result.groupBy("cluster").agg(F.sum("distance")).collect()))  # one row per cluster
    digests = [sha256(",".join(map(str, point)).encode()).hexdigest() for point in points.tolist()]
    rows = [(i, n, sum(sums.values()), digests[i]) for i, n in sums.items()]
    facts = table.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return result.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
