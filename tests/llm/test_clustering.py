"""Clustering against plain rounds over all distances, with odd vectors."""

import hashlib
import math

import numpy as np
import pytest

from rowcall.llm.clustering import DIMENSIONS, SCALE, cluster_vectors, embedding_clusters, fit_outline, nearest_centroids, whole_vectors

SCHEMA = "vec_id long, embedding array<double>, cluster string, distance string, v int"


def vector_rows():
    random = np.random.default_rng(5)
    middles = random.normal(size=(12, DIMENSIONS))
    made = [(i, (middles[i % 12] + random.normal(scale=0.3, size=DIMENSIONS)).tolist()) for i in range(400)]
    made += [(400 + i, made[7][1]) for i in range(200)]  # many equal vectors
    odd = [None, [], [1.0] * 63, [1.0] * 65, [None] + [1.0] * 63, [math.nan] * 64, [math.inf] + [0.0] * 63, [1e300] * 64]
    made += [(700 + i, v) for i, v in enumerate(odd)] + [(720, [0.0] * 64), (721, [-1e-9] * 64), (3, made[3][1]), (None, made[9][1])]
    return [(i, v, "c", "d", 1) for i, v in made]


def plain_clusters(rows, clusters=8, rounds=10):
    def usable(v):
        return v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v) and max(map(abs, v)) < 1e6

    kept = [(i, [math.floor(SCALE * x) for x in v]) for i, v, *_ in rows if usable(v)]
    kept.sort(key=lambda r: (r[0] is None, hashlib.sha256(f"3:{r[0]}".encode()).hexdigest()))
    centroids = [v for _, v in kept[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for n, group in groups.items():
            centroids[n] = [sum(column) // len(group) for column in zip(*group, strict=True)]
    return sorted((i is None, i, *nearest(v)[::-1]) for i, v in kept), centroids


def test_clusters_equal_plain_rounds(spark):
    rows = vector_rows()
    found, centroids = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), "vec_id", "embedding")
    want, middles = plain_clusters(rows)
    assert sorted((r.id is None, r.id, r.cluster, r.distance) for r in found.collect()) == want
    assert centroids.tolist() == middles


def test_most_distances_are_ruled_out(spark):
    vectors = whole_vectors(spark.createDataFrame(vector_rows(), SCHEMA), "vec_id", "embedding")
    outline = fit_outline(vectors)
    v = np.array([r.v for r in vectors.collect()], np.int32)
    centroids = v[:12].astype(np.int64)
    nearest, distance, measured = nearest_centroids(v, outline.of(v.astype(float)), centroids, outline.of(centroids.astype(float)))
    plain = ((v[:, None].astype(np.int64) - centroids) ** 2).sum(axis=2)
    assert (distance == plain.min(axis=1)).all() and (nearest == plain.argmin(axis=1)).all()
    assert measured < plain.size / 3


@pytest.mark.parametrize("count", [0, 1, 5])
def test_few_vectors(spark, count):
    found, centroids = cluster_vectors(spark.createDataFrame(vector_rows()[:count], SCHEMA), "vec_id", "embedding")
    assert sorted(r.distance for r in found.collect()) == [0] * count and len(centroids) == count


def test_embedding_clusters_add_up(spark, sf001):
    rows = embedding_clusters(spark, sf001).collect()
    inertia = {}
    for r in rows:
        inertia[r.cluster] = inertia.get(r.cluster, 0) + r.distance
    assert all(r.cluster_inertia == inertia[r.cluster] and r.inertia == sum(inertia.values()) for r in rows)
    assert len({r.centroid_sha256 for r in rows}) == len(inertia)
