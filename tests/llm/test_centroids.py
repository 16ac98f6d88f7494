import hashlib
import math

import numpy as np

from hushwire.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string, chunk string"


def brute(rows, k=8, rounds=10, dimensions=64):
    kept = [(i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())
    centres = [v for _, v in first[:k]]

    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c)), n) for n, c in enumerate(centres))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        centres = [[sum(x) // len(groups[n]) for x in zip(*groups[n])] if n in groups else c for n, c in enumerate(centres)]
    return sorted((i, n, d, ",".join(map(str, centres[n]))) for i, (d, n) in ((i, nearest(v)) for i, v in kept))


def shown(df):
    return sorted((r.vec_id, r.cluster, int(r.distance), ",".join(r.centroid)) for r in df.collect())


def test_table_against_plain_rounds(spark, sf001):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    want = brute(rows)
    got = sorted(centroids.embedding_clusters(spark, sf001).collect())
    assert [(r.vec_id, r.cluster, r.distance, r.centroid_sha256) for r in got] == [
        (i, n, d, hashlib.sha256(c.encode()).hexdigest()) for i, n, d, c in want]
    for r in got:
        assert r.inertia == sum(d for _, _, d, _ in want)
        assert r.cluster_inertia == sum(d for _, n, d, _ in want if n == r.cluster)


def test_odd_vectors(spark):
    """Repeated, null, short, unfinished and huge vectors; further columns with clashing names."""
    rows = [(i, [float(i % 5), i / 7, -1.5]) for i in range(40)] + [(3, [3.0, 3 / 7, -1.5])]
    rows += [(50, None), (51, [1.0]), (52, [1.0, None, 2.0]), (53, [1.0, float("nan"), 2.0]), (54, [float("inf"), 0.0, 0.0])]
    for extra in ([], [(60, [1e30, 2.0, 3.0]), (61, [-1e30, 0.5, 1.0])]):
        df = spark.createDataFrame([(i, v, "x", "y") for i, v in rows + extra], SCHEMA)
        got = centroids.clustered(df, clusters=4, rounds=3, dimensions=3, width=2)
        if extra:
            assert len({r.cluster for r in got.where("vec_id in (60, 61)").collect()}) == 2
        else:
            assert shown(got) == brute(rows, 4, 3, 3)


def test_few_vectors_and_none(spark):
    few = spark.createDataFrame([(1, [0.5] * 64, "", ""), (2, [0.25] * 64, "", "")], SCHEMA)
    assert shown(centroids.clustered(few)) == brute([(1, [0.5] * 64), (2, [0.25] * 64)])
    assert centroids.clustered(few.limit(0)).collect() == []
