"""Centroid clustering of vectors in exact integer arithmetic.

The nearest centroid is found by walking lists: every centroid has the others
sorted by their distance to it.  A vector starts at one centroid, goes down its
list, moves to the list of any closer centroid that it meets, and stops where the
next centroid is more than twice as far from the current one as the vector is: by
the triangle inequality none beyond that place can be closer.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.frames import checkpointed

# Integer components stay under this, so that four times the squared distance of 64 of them fits in 64 bits.
LARGEST = 1 << 26


def integer_vectors(column: pa.Array, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows are whole vectors of ``size`` finite components, and these rows' components
    times ``scale``, rounded down to integers."""
    lengths = np.diff(column.offsets.to_numpy())
    good = (lengths == size) & column.is_valid().to_numpy(zero_copy_only=False)
    values = column.filter(pa.array(good)).flatten().cast(pa.float64())
    x = values.to_numpy(zero_copy_only=False).reshape(-1, size)  # NULL becomes NaN
    with np.errstate(over="ignore", invalid="ignore"):
        x = np.floor(x * scale)
        usable = (np.abs(x) < LARGEST).all(axis=1)
    good[good] = usable
    return good, x[usable].astype(np.int64)


def neighbour_lists(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every centroid the others by distance, and these squared distances."""
    apart = ((centroids[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
    np.fill_diagonal(apart, -1)
    order = np.argsort(apart, axis=1, kind="stable")[:, 1:]
    return order, np.take_along_axis(apart, order, axis=1)


def nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of every vector (the smaller number of equally near ones) and
    the squared distance to it."""
    order, apart = neighbour_lists(centroids)
    rows, last = np.arange(len(x)), order.shape[1]
    best = np.zeros(len(x), np.int64)
    distance = ((x - centroids[0]) ** 2).sum(axis=1)
    visited = np.zeros((len(x), len(centroids)), bool)
    visited[:, 0] = True
    place = np.zeros(len(x), np.int64)
    while len(rows := rows[place[rows] < last]):
        at, here = best[rows], place[rows]
        rows = rows[apart[at, here] <= 4 * distance[rows]]
        other = order[best[rows], place[rows]]
        place[rows] += 1
        new = ~visited[rows, other]
        seen, other = rows[new], other[new]
        visited[seen, other] = True
        found = ((x[seen] - centroids[other]) ** 2).sum(axis=1)
        closer = (found < distance[seen]) | (found == distance[seen]) & (other < best[seen])
        moved = seen[closer]
        best[moved], distance[moved], place[moved] = other[closer], found[closer], 0
    return best, distance


def _assigned(batches, size, scale, centroids):
    for batch in (b for b in batches if b.num_rows):
        good, x = integer_vectors(batch.column("vector"), size, scale)
        yield batch.column("vec_id").filter(pa.array(good)), *nearest(x, centroids), x


def first_centroids(vectors: DataFrame, clusters: int, size: int, scale: int, seed: int) -> np.ndarray:
    """The whole vectors with the smallest hashes of seed and id, by hash."""
    def whole(batches):
        for batch in batches:
            good, x = integer_vectors(batch.column("vector"), size, scale)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").filter(pa.array(good)), pa.array(list(x), pa.list_(pa.int64()))],
                                             names=["vec_id", "x"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    chosen = vectors.mapInArrow(whole, f"vec_id {id_type}, x array<long>").orderBy(key, "x").limit(clusters).collect()
    return np.array([r.x for r in chosen], np.int64).reshape(-1, size)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """Every centroid's mean, rounded down; centroids without vectors stay.

    Tasks send one sum and count per centroid and component, however many vectors they hold.
    """
    clusters, size = centroids.shape

    def sums(batches):
        total, count = np.zeros((clusters, size), np.int64), np.zeros(clusters, np.int64)
        for _, best, _, x in _assigned(batches, size, scale, centroids):
            np.add.at(total, best, x)
            count += np.bincount(best, minlength=clusters)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, size)), pa.array(np.tile(np.arange(size), len(used))),
             pa.array(total[used].ravel()), pa.array(np.repeat(count[used], size))],
            names=["cluster", "place", "total", "n"])

    found = (vectors.mapInArrow(sums, "cluster long, place long, total long, n long").groupBy("cluster", "place")
             .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).collect())
    moved = centroids.copy()
    for r in found:
        moved[r.cluster, r.place] = int(r.total) // r.n
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64,
                    seed: int = 1, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Nearest of ``clusters`` centroids for every vector after ``rounds`` moves of the centroids.

    One row per whole vector: ``vec_id``, ``cluster``, squared ``distance``, the distances
    summed over its cluster (``cluster_inertia``) and over all (``inertia``), and a digest of
    the centroid's components.  Components are multiplied by ``scale`` and rounded down, so
    results are the same on every cluster.  Vectors that are NULL, of another size or hold
    NULL or non-finite components have no row, nor have those with a component of
    2 ** 26 or more after scaling, whose distance might not fit the column.  With fewer vectors
    than ``clusters`` each starts as a centroid; without any the result is empty.  Repeated
    ids keep a row each.
    """
    vectors = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    centroids = first_centroids(vectors, clusters, size, scale, seed)
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {id_type}, cluster int, distance long"
    if not len(centroids):
        vectors, rounds = vectors.limit(0), 0
    for _ in range(rounds):
        centroids = moved_centroids(vectors, centroids, scale)

    def assign(batches):
        for ids, best, distance, _ in _assigned(batches, size, scale, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(best, pa.int32()), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    found = checkpointed(vectors.mapInArrow(assign, schema))
    sums = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    about = found.sparkSession.createDataFrame(
        [(k, n, sum(sums.values()), digests[k]) for k, n in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                                                            "centroid_sha256")
