"""Clusters against a plain k-means over integers, and the nearest centroid against all distances."""

import hashlib
import math
import random

import numpy as np
import pytest

from tidemark.llm.centroid_clusters import cluster_vectors, embedding_clusters, nearest


@pytest.mark.parametrize(("k", "size", "spread"), [(1, 3, 9), (8, 64, 2000), (50, 2, 12), (40, 5, 3)])
def test_nearest_measures_enough_centroids(k, size, spread):
    rng = np.random.default_rng(k)
    centroids, vectors = (rng.integers(-spread, spread, (n, size)) for n in (k, 500))
    distances = np.square(vectors[:, None] - centroids).sum(axis=2)
    number, distance = nearest(vectors, centroids)
    assert (number == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def plain(rows, k, rounds):
    """k-means as defined: a list of (id, integer vector), the assignment and the centroids."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:k]
    centroids = [v for _, v in first]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(near(v)[1], []).append(v)
        for n, mine in groups.items():
            centroids[n] = [sum(x) // len(mine) for x in zip(*mine, strict=True)]
    return [(i, near(v)[1], near(v)[0]) for i, v in kept], centroids


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    base = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(5)]
    near = lambda v: [float(np.float32(x + rng.gauss(0, 0.3))) for x in v]
    made = [(i, near(rng.choice(base))) for i in range(150)]
    odd = [None, [], [1.0] * 63, [1.0] * 65, [math.nan] + [0.0] * 63, [None] + [0.0] * 63, [math.inf] + [0.0] * 63]
    return made + [(200 + i, v) for i, v in enumerate(odd)] + [(3, made[3][1]), (3, made[4][1]), (None, made[5][1])]


def test_clusters_equal_plain_k_means(spark, rows, tmp_path):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4).write.parquet(f"{tmp_path}/embeddings.parquet")
    want, centroids = plain(rows, 8, 10)
    got = embedding_clusters(spark, str(tmp_path)).collect()
    assert sorted(((r.vec_id, r.cluster, r.distance) for r in got), key=lambda r: (r[0] is None, r[0] or 0, r[2])) == sorted(want, key=lambda r: (r[0] is None, r[0] or 0, r[2]))
    for r in got:
        assert r.inertia == sum(d for _, _, d in want)
        assert r.cluster_inertia == sum(d for _, c, d in want if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_few_and_no_vectors(spark):
    two = spark.createDataFrame([(1, [0.5, 1.0]), (2, [1e30, -1e30])], "id long, v array<double>")
    clusters = cluster_vectors(two, size=2, id_col="id", vector_col="v")
    assert sorted((r.id, r.distance) for r in clusters.assign().collect()) == [(1, 0), (2, 0)]
    assert cluster_vectors(two.where("id = 0"), size=2, id_col="id", vector_col="v").assign().collect() == []
