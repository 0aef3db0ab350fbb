"""Clusters of embedding vectors around moving centroids, with Orchard's search.

Every centroid has a list of all centroids, nearest first.  A vector starts at one
centroid and walks along its list; at a closer centroid it goes on with that one's list,
past those it has visited.  By the triangle inequality the search is over once the list is
strictly beyond twice the current distance.  All vectors of an Arrow batch walk together.

Only centroids and sums per centroid pass through the driver.  Components are whole
numbers, so the result doesn't depend on how the vectors are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.session import reliable_checkpoint

#: Components are cut off at this size, so that squared distances fit into 64 bits.
LARGEST = 1 << 20


def _whole_vectors(batch: pa.RecordBatch, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and integer components of the usable vectors of a batch."""
    column = batch.column("embedding")
    rows = np.flatnonzero(column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == size)
    values = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
    usable = np.isfinite(values).all(1)
    return rows[usable], np.clip(np.floor(values[usable] * scale), -LARGEST, LARGEST).astype(np.int64)


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number, squared distance) of each vector's nearest centroid; ties go to the smaller number."""
    between = ((centroids[:, None] - centroids[None]) ** 2).sum(2)
    lists = np.argsort(between, axis=1, kind="stable")
    rows = np.arange(len(vectors))
    current, place = np.zeros(len(vectors), np.int64), np.zeros(len(vectors), np.int64)
    distance = ((vectors - centroids[0]) ** 2).sum(1)
    visited = np.zeros((len(vectors), len(centroids)), bool)
    visited[:, 0] = True
    while len(rows):
        other = lists[current[rows], place[rows]]
        near = between[current[rows], other] <= 4 * distance[rows]
        rows, other = rows[near], other[near]
        place[rows] += 1
        new = ~visited[rows, other]
        at, other = rows[new], other[new]
        visited[at, other] = True
        found = ((vectors[at] - centroids[other]) ** 2).sum(1)
        closer = (found < distance[at]) | ((found == distance[at]) & (other < current[at]))
        at, other = at[closer], other[closer]
        current[at], distance[at], place[at] = other, found[closer], 0
        rows = rows[place[rows] < len(centroids)]
    return current, distance


def _sum_rows(centroids: np.ndarray, scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, size = centroids.shape
        sums, members = np.zeros((k, size), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            _, vectors = _whole_vectors(batch, size, scale)
            cluster, _ = nearest_centroids(vectors, centroids)
            np.add.at(sums, cluster, vectors)
            members += np.bincount(cluster, minlength=k)
        cluster, component = np.divmod(np.arange(k * size), size)
        yield pa.RecordBatch.from_pydict({"cluster": cluster, "component": component, "total": sums.ravel(),
                                          "members": members[cluster]})
    return run


def _assigned_rows(centroids: np.ndarray, scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, vectors = _whole_vectors(batch, centroids.shape[1], scale)
            cluster, distance = nearest_centroids(vectors, centroids)
            yield pa.RecordBatch.from_pydict({"vec_id": batch.column("vec_id").take(pa.array(rows)),
                                              "cluster": cluster.astype(np.int32), "distance": distance})
    return run


def _first_centroids(vectors: DataFrame, k: int, size: int, scale: int, seed: int) -> np.ndarray:
    """The k usable vectors with the least hashes of their ids."""
    usable = (F.size("embedding") == size) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    chosen = vectors.where(usable).orderBy(order, "embedding").limit(k).select("embedding").toArrow().combine_chunks()
    return np.concatenate([np.zeros((0, size), np.int64)] + [_whole_vectors(b, size, scale)[1] for b in chosen.to_batches()])


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, scale: int = 64,
                    seed: int = 1) -> DataFrame:
    """Assign each vector to the nearest of ``k`` centroids after ``rounds`` moves of the centroids.

    ``vectors`` has vec_id and embedding.  Vectors with another number of components than
    ``size``, or with a null or non-finite one, are left out.  Components become
    floor(scale * x), at most a million in size.  A centroid moves to the floor of its
    vectors' mean and stays if it has none.  With fewer than ``k`` vectors each one starts a
    centroid.  Repeated rows count each, null ids are kept, other input columns are ignored.

    Returns (vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256): squared
    distances, their sums over the cluster and over all (null beyond 64 bits), and a digest of
    the centroid's components.
    """
    vectors = vectors.select("vec_id", "embedding")
    centroids = _first_centroids(vectors, k, size, scale, seed)
    for _ in range(rounds if len(centroids) else 0):
        moved = (vectors.mapInArrow(_sum_rows(centroids, scale), "cluster long, component long, total long, members long")
                 .groupBy("cluster", "component").agg(F.sum("total").alias("total"), F.sum("members").alias("members"))
                 .where("members > 0").toPandas())
        centroids[moved.cluster, moved.component] = moved.total // moved.members
    if not len(centroids):
        centroids, vectors = np.zeros((1, size), np.int64), vectors.limit(0)
    placed = reliable_checkpoint(vectors.mapInArrow(_assigned_rows(centroids, scale), "vec_id long, cluster int, distance long"))
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    clusters = (placed.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
                .join(F.broadcast(vectors.sparkSession.createDataFrame(digests, "cluster int, centroid_sha256 string")), "cluster"))
    whole = placed.agg(F.try_sum("distance").alias("inertia"))
    return (placed.join(F.broadcast(clusters), "cluster").join(F.broadcast(whole))
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
