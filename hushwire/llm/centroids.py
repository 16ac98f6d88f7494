"""Exact k-means over vectors split by columns.

Vectors are stored as integer matrices of a bounded number of rows, cut into
*shards* of neighbouring columns.  In each round the tasks of a shard compute
the squared distances of their columns to their slice of the centroids, a
``reduceByKey`` adds the shards' parts and takes the nearest centroid, and each
shard then adds up its own columns by cluster and replaces its own slice.  A
task holds one matrix at a time; only centroids pass through the driver.  All
arithmetic is on integers, so the order in which parts arrive has no effect.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hushwire.llm.tables import map_batches, saved

DIMENSIONS, CLUSTERS, ROUNDS = 64, 8, 10
WIDTH = 16  # columns of a shard
ROWS = 8192  # vectors of a matrix, at most
SCALE = 1024  # a component x counts as floor(SCALE * x)
SEED = 3  # the first centroids are the vectors with the smallest hashes of "SEED:id"
EXACT = 1 << 26  # components up to here keep sums of squares within 64 bits

MATRICES = "chunk long, shard int, ids array<long>, matrix binary"


def integers(vectors: np.ndarray) -> np.ndarray:
    """floor(SCALE * x) of every component; Python's integers where 64 bits could overflow."""
    floors = np.floor(vectors.astype(np.float64) * SCALE)
    largest = np.abs(floors).max(initial=0)
    if largest >= EXACT:
        return np.vectorize(int, otypes=[object])(floors)
    return floors.astype(np.int16 if largest < 1 << 15 else np.int32)


def wide(matrix: np.ndarray) -> np.ndarray:
    return matrix if matrix.dtype == object else matrix.astype(np.int64)


def usable(vectors: DataFrame, vec_id: str, embedding: str, dimensions: int) -> DataFrame:
    """id and v of the vectors with exactly ``dimensions`` components, all of them finite numbers."""
    v = F.col(embedding)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where((F.size(v) == dimensions) & finite).select(F.col(vec_id).alias("id"), v.alias("v"))


def matrices(kept: DataFrame, width: int) -> DataFrame:
    """Shards of integer matrices; the first shard of each chunk also lists its ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        chunks = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                whole = integers(part["v"].flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1))
                columns = range(0, whole.shape[1], width)
                yield {"chunk": [next(chunks)] * len(columns), "shard": list(range(len(columns))),
                       "ids": [part["id"].to_pylist(), *[None] * (len(columns) - 1)],
                       "matrix": [pickle.dumps(whole[:, c:c + width]) for c in columns]}

    return map_batches(kept, run, MATRICES)


def distances(matrix: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of the rows to every centroid, as narrow as they fit for the shuffle."""
    apart = np.stack([((wide(matrix) - c) ** 2).sum(axis=1) for c in centroids], axis=1)
    return apart.astype(np.uint32) if apart.dtype != object and apart.max(initial=0) < 1 << 32 else apart


def nearest(parts: RDD, slices: list[np.ndarray], shuffles: int) -> RDD:
    """(chunk, (cluster, distance) of each row), from ((shard, chunk), matrix)."""
    def together(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return wide(a) + wide(b)

    def closest(apart: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        best = wide(apart).argmin(axis=1)  # the first of equal ones
        return best, apart[np.arange(len(best)), best]

    return parts.map(lambda p: (p[0][1], distances(p[1], slices[p[0][0]]))).reduceByKey(together, shuffles).mapValues(closest)


def moved(parts: RDD, assigned: RDD, slices: list[np.ndarray]) -> list[np.ndarray]:
    """Every shard's slice with each centroid at the floored mean of its rows; those without rows stay."""
    shards, k = len(slices), len(slices[0])

    def sums(pair: tuple) -> tuple[int, list]:
        (shard, _), (matrix, best) = pair
        totals = [[int(x) for x in wide(matrix)[best == c].sum(axis=0)] for c in range(k)]
        return shard, (np.array(totals, object), np.bincount(best, minlength=k).astype(object))

    to_shards = assigned.flatMap(lambda a: [((shard, a[0]), a[1][0].astype(np.min_scalar_type(k))) for shard in range(shards)])
    joined = parts.join(to_shards, parts.getNumPartitions())
    totals = joined.map(sums).reduceByKey(lambda a, b: (a[0] + b[0], a[1] + b[1]), shards)

    def replaced(shard: int, total: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return np.array([[x // n for x in t] if n else list(old) for t, n, old in zip(total, rows, slices[shard], strict=True)])

    new = dict(totals.map(lambda t: (t[0], replaced(t[0], *t[1]))).collect())  # k numbers for each column
    return [new[shard] for shard in range(shards)]


CLUSTERED = "vec_id long, cluster int, distance decimal(38,0), centroid array<string>"


def clustered(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS,
              width: int = WIDTH, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """One row per usable vector: vec_id, cluster, squared distance, and the centroid's components as texts.

    Vectors that are null, of another dimension, or with a null, infinite or
    missing component are left out.  Repeated rows count each time.  With fewer
    vectors than ``clusters`` each starts a cluster of its own; without any, the
    result is empty.  Of equally near centroids the first is taken.  A distance
    of over 38 digits is null.
    """
    spark = vectors.sparkSession
    kept = usable(vectors, vec_id, embedding, dimensions)
    order = F.sha2(F.concat(F.lit(f"{SEED}:"), F.col("id").cast("string")), 256)
    first = [r["v"] for r in kept.orderBy(order, "v").select("v").limit(clusters).collect()]
    if not first:
        return spark.createDataFrame([], CLUSTERED)
    start = wide(integers(np.array(first)))
    slices = [start[:, c:c + width] for c in range(0, dimensions, width)]

    stored = saved(matrices(kept, width), "vectors")
    shuffles = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = stored.select("shard", "chunk", "matrix").rdd.map(
        lambda r: ((r["shard"], r["chunk"]), pickle.loads(r["matrix"]))).partitionBy(shuffles)
    for _ in range(rounds):
        slices = moved(parts, nearest(parts, slices, shuffles), slices)
    last = nearest(parts, slices, shuffles).map(lambda a: (a[0], a[1][0].tolist(), [str(x) for x in a[1][1]]))
    rows = spark.createDataFrame(last, "chunk long, cluster array<int>, distance array<string>")
    pairs = stored.where("shard = 0").select("chunk", "ids").join(rows, "chunk").select(
        F.explode(F.arrays_zip(F.col("ids").alias("vec_id"), "cluster", "distance")).alias("r"))
    centroids = spark.createDataFrame(
        [(c, [str(x) for s in slices for x in s[c]]) for c in range(len(first))], "cluster int, centroid array<string>")
    return pairs.select("r.vec_id", "r.cluster", F.col("r.distance").try_cast("decimal(38,0)").alias("distance")).join(
        F.broadcast(centroids), "cluster").select("vec_id", "cluster", "distance", "centroid")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All usable vectors of ``embeddings`` with their cluster, its inertia and a digest of its centroid."""
    rows = saved(clustered(spark.read.parquet(f"{folder}/embeddings.parquet")), "clusters")
    inertia = rows.groupBy("cluster").agg(F.sum("distance").cast("long").alias("cluster_inertia"))
    total = inertia.agg(F.sum("cluster_inertia")).scalar()
    return rows.join(inertia, "cluster").select(
        "vec_id", "cluster", F.col("distance").cast("long").alias("distance"), "cluster_inertia", total.alias("inertia"),
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
