"""Clusters against plain k-means in exact integers."""

from __future__ import annotations

from hashlib import sha256
from math import floor, inf, isfinite, nan

import numpy as np
import pytest

from hirescope.llm.clustering import Centroids, cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_k_means(rows, clusters, rounds, size):
    vectors = {i: [floor(256 * x) for x in v] for i, v, *_ in rows if v and len(v) == size and all(x is not None and isfinite(x) for x in v)}
    points = [vectors[i] for i in sorted(vectors, key=lambda i: sha256(f"2:{i}".encode()).hexdigest())[:clusters]]

    def assign():
        apart = {i: [sum((a - b) ** 2 for a, b in zip(v, p, strict=True)) for p in points] for i, v in vectors.items()}
        return {i: (d.index(min(d)), min(d)) for i, d in apart.items()}

    for _ in range(rounds):
        found = assign()
        for c in range(len(points)):
            if members := [vectors[i] for i, (k, _) in found.items() if k == c]:
                points[c] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    found, digests = assign(), [sha256(",".join(map(str, p)).encode()).hexdigest() for p in points]
    inertia = [sum(d for k, d in found.values() if k == c) for c in range(len(points))]
    return {(i, k, d, inertia[k], sum(inertia), digests[k]) for i, (k, d) in found.items()}


@pytest.mark.parametrize(("rows", "clusters"), [(300, 12), (300, 1), (7, 12)])
def test_clusters_equal_plain_k_means(spark, rows, clusters):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 8))
    table = [(i, [float(np.float32(x)) for x in centres[i % 6] + draw.normal(size=8) * 0.3], None) for i in range(rows)]
    table += [(1000 + i, table[3][1], "same") for i in range(40)]  # equal vectors, also among the first centroids
    table += [(2000, None, None), (2001, [], None), (2002, [1.0] * 7, None), (2003, [None, *[1.0] * 7], None), (2004, [nan, *[1.0] * 7], None), (2005, [inf, *[1.0] * 7], None)]
    found = cluster_vectors(spark.createDataFrame(table, SCHEMA), clusters, size=8)
    assert {tuple(r) for r in found.collect()} == plain_k_means(table, clusters, 5, 8)


def test_no_vectors(spark):
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_bounds_never_change_the_nearest_centroid():
    """Small whole numbers make many ties and equal centroids."""
    draw = np.random.default_rng(1)
    vectors, before = draw.integers(0, 4, (2000, 3)), None
    state = np.zeros(2000, np.int32), np.full(2000, -1, np.int32), np.full(2000, inf), np.zeros(2000)
    for _ in range(12):
        points = draw.integers(0, 4, (15, 3)) if before is None else np.clip(before + draw.integers(-1, 2, (15, 3)), 0, 4)
        Centroids(points, before).assign(vectors, *state)
        apart = ((vectors[:, None] - points) ** 2).sum(2)
        assert (state[0] == apart.argmin(1)).all()
        before = points
