"""Clusters equal plain k-means in whole numbers."""

import hashlib
import math

import numpy as np

from healthmart.llm import centroids


def plain(rows, k, rounds):
    kept = [(i, [math.floor(1024 * c) for c in v]) for i, v in rows]
    order = sorted((r for r in kept if r[0] is not None), key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())
    centres = [v for _, v in order[:k]]

    def nearest(v):
        return min((sum((a - b)**2 for a, b in zip(v, c, strict=True)), j) for j, c in enumerate(centres))

    for _ in range(rounds):
        own = [[] for _ in centres]
        for _, v in kept:
            own[nearest(v)[1]].append(v)
        centres = [[sum(x) // len(vs) for x in zip(*vs, strict=True)] if vs else c for vs, c in zip(own, centres, strict=True)]
    return [(i, *nearest(v)[::-1]) for i, v in kept], centres


def test_clusters_equal_plain_k_means(spark):
    x = np.random.default_rng(3).normal(size=(300, 6)).round(2)
    x[:100, :3] += 2
    x[200:220] = x[5]
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(x)] + [(None, [0.5] * 6), (5000, [9e4] * 6)]
    odd = [(900, None), (901, []), (902, [1.0] * 5), (903, [float("nan")] * 6), (904, [None] + [1.0] * 5), (905, [float("inf")] * 6)]
    table = spark.createDataFrame([(*r, 0, 0) for r in rows + odd], "vec_id long, embedding array<double>, x int, cluster int").repartition(3)
    assigned, clusters = centroids.cluster_vectors(table, k=5, rounds=4, dimensions=6)
    expected, centres = plain(rows, 5, 4)
    assert sorted(map(str, map(tuple, assigned.collect()))) == sorted(map(str, expected))
    found = {r.cluster: (r.centroid, r.inertia) for r in clusters.collect()}
    assert found == {c: (v, sum(d for _, own, d in expected if own == c)) for c, v in enumerate(centres)}


def test_few_and_enormous_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    assigned, clusters = centroids.cluster_vectors(spark.createDataFrame([], schema))
    assert assigned.count() == clusters.count() == 0
    rows = [(1, [1e300, -1e300]), (2, [-1e300, 1e300]), (3, [0.0, 0.0])]
    assigned, _ = centroids.cluster_vectors(spark.createDataFrame(rows, schema), k=2, dimensions=2)
    assert assigned.count() == 3 and assigned.where("distance < 0").count() == 0
