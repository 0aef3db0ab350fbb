"""Centroid clustering against a plain version that measures every distance."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from pyspark.sql import functions as F
from reelscope.llm.clusters import cluster_vectors, nearest_centroids

SCHEMA = "vec_id long, embedding array<float>"


def _plain_clusters(rows, k, rounds, size):
    """vec_id -> (cluster, distance, cluster inertia, inertia, digest), in Python integers."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    centroids = [list(v) for _, v in order[:k]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))
    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(nearest(v)[1], []).append(v)
        for j, vs in members.items():
            centroids[j] = [sum(x) // len(vs) for x in zip(*vs)]
    found = [(i, *nearest(v)) for i, v in kept]
    inertia = {j: sum(d for _, d, c in found if c == j) for _, _, j in found}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, j, d, inertia[j], sum(inertia.values()), digest[j]) for i, d, j in found)


@pytest.mark.parametrize("n", [3, 400])
def test_clusters_match_all_distances(spark, n):
    rng = random.Random(n)
    vectors = [[rng.choice((-1.0, 0.0, 0.25)) + rng.random() / 8 for _ in range(4)] for _ in range(n)]
    rows = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, []), (1002, [1.0] * 3), (1003, [0.5, None, 0.5, 0.5]), (1004, [float("nan")] * 4),
           (1005, [float("-inf"), 0.0, 0.0, 0.0]), (1006, rows[0][1]), (1007, [0.0] * 4)]
    frame = spark.createDataFrame(rows + odd, SCHEMA).repartition(5).withColumn("cluster", F.lit("clash"))
    found = cluster_vectors(frame, k=7, rounds=3, size=4)
    assert sorted(map(tuple, found.collect())) == _plain_clusters(rows + odd, 7, 3, 4)


def test_ties_go_to_the_smaller_centroid():
    rng = np.random.default_rng(2)
    for _ in range(50):
        centroids, vectors = rng.integers(-2, 3, (9, 3)), rng.integers(-3, 4, (200, 3))
        distances = ((vectors[:, None] - centroids[None]) ** 2).sum(2)
        found, distance = nearest_centroids(vectors, centroids)
        assert (found == distances.argmin(1)).all() and (distance == distances.min(1)).all()


def test_no_usable_vectors_and_huge_components(spark):
    frame = spark.createDataFrame([(1, None), (None, [1.0] * 4)], SCHEMA)
    assert cluster_vectors(frame.where("vec_id = 1"), size=4).collect() == []
    assert cluster_vectors(frame.limit(0), size=4).count() == 0
    assert [r.vec_id for r in cluster_vectors(frame.union(frame), size=4).collect()] == [None, None]
    huge = spark.createDataFrame([(1, [3e38] * 4), (2, [-3e38] * 4)], SCHEMA)
    assert [r.distance for r in cluster_vectors(huge, k=1, rounds=0, size=4).orderBy("distance").collect()] == [0, 4 << 42]
