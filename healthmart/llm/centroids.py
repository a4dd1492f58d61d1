"""Exact k-means over whole-number vectors, with most distances ruled out.

Vectors are rotated to their principal axes once and stored with their leading
coordinates and the length of the rest.  The distance of the leading ones plus
the squared difference of the lengths never exceeds the true squared distance,
so most centroids are ruled out without reading the vector.  The others are
measured in whole numbers, and no result depends on rounding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthmart.llm.storage import stored

DIMENSIONS = 64
SCALE = 1024
CENTROIDS = 8
ROUNDS = 10
SEED = 3
LEADING = 16
# Components stop here, so that squared distances fit a long.
LARGEST = 2**27
# Stored coordinates have 24 binary digits; bounds may be off by this share.
ROUNDING = 4e-6
LONG_MAX = 2**63 - 1


def whole(x: pd.Series) -> np.ndarray:
    """Components as ``floor(SCALE * x)``."""
    limit = LARGEST / SCALE
    return np.floor(np.clip(np.stack(x.to_list()), -limit, limit) * SCALE)


def principal_axes(rows: DataFrame, dimensions: int) -> np.ndarray:
    """Axes of the vectors ``x`` as columns, that of the largest spread first."""
    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((dimensions + 1, dimensions + 1))
        for batch in batches:
            x = np.hstack([whole(batch["x"]), np.ones((len(batch), 1))])
            total += x.T @ x
        yield pd.DataFrame({"place": np.arange(total.size), "total": total.ravel()})

    summed = rows.select("x").mapInPandas(moments, "place int, total double").groupBy("place").agg(F.sum("total").alias("total"))
    found = np.zeros((dimensions + 1) ** 2)
    for r in summed.collect():
        found[r["place"]] = r["total"]
    found = found.reshape(dimensions + 1, -1)
    mean = found[:-1, -1] / max(1.0, found[-1, -1])
    _, axes = np.linalg.eigh(found[:-1, :-1] / max(1.0, found[-1, -1]) - np.outer(mean, mean))
    return axes[:, ::-1]


def rotating(axes: np.ndarray, leading: int):
    """Vectors with their leading coordinates and the length of the others."""
    def rotate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = whole(batch["x"])
            turned = x @ axes
            yield pd.DataFrame({"vec_id": batch["vec_id"], "x": [v.tobytes() for v in x.astype("<i4")],
                                "lead": [v.tobytes() for v in turned[:, :leading].astype("<f4")],
                                "rest": np.linalg.norm(turned[:, leading:], axis=1)})

    return rotate


def nearest(batch: pd.DataFrame, centroids: np.ndarray, axes: np.ndarray, leading: int) -> tuple[np.ndarray, ...]:
    """The vectors of ``batch``, their nearest centroids (the first of equally
    near ones) and their squared distances."""
    x = np.frombuffer(b"".join(batch["x"]), "<i4").reshape(len(batch), -1).astype("i8")
    lead = np.frombuffer(b"".join(batch["lead"]), "<f4").reshape(len(batch), -1).astype("f8")
    rest = batch["rest"].to_numpy()
    turned = centroids @ axes
    far = np.linalg.norm(turned[:, leading:], axis=1)
    bounds = ((lead[:, None] - turned[:, :leading])**2).sum(2) + (rest[:, None] - far)**2
    bounds -= ROUNDING * (((lead**2).sum(1) + rest**2)[:, None] + (turned**2).sum(1)) + 1
    cluster = bounds.argmin(1)
    first, distance = cluster.copy(), ((x - centroids[cluster])**2).sum(1)
    for c, centroid in enumerate(centroids):
        left = np.nonzero((bounds[:, c] <= distance) & (first != c))[0]
        measured = ((x[left] - centroid)**2).sum(1)
        closer = (measured < distance[left]) | ((measured == distance[left]) & (c < cluster[left]))
        cluster[left[closer]], distance[left[closer]] = c, measured[closer]
    return x, cluster, distance


def cluster_vectors(vectors: DataFrame, k: int = CENTROIDS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS,
                    seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Vectors with their clusters, and the clusters.

    The first table has ``vec_id``, ``cluster`` and ``distance`` (squared) for
    every usable row of ``vectors`` (``vec_id``, ``embedding``); the second has
    ``cluster``, ``centroid`` and ``inertia``, the sum of its distances.
    Centroids start as the ``k`` vectors whose ids have the smallest hashes and
    move to the floor of their vectors' mean ``rounds`` times; empty ones stay.

    Vectors of another length, and those that are null or hold null or
    non-finite components, are left out.  Rows without an id are clustered but
    start no centroid; equal vectors count as often as they occur.  With fewer
    than ``k`` starting vectors there are fewer clusters, and without any both
    tables are empty.  Components beyond 131072 count as that.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("x")).where(
        f"size(x) = {dimensions} AND NOT exists(x, c -> c IS NULL OR isnan(c) OR abs(c) = double('Infinity'))")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    start = rows.where("vec_id IS NOT NULL").orderBy(order, "x").limit(k).toPandas()
    members, centres = "vec_id long, cluster int, distance long", "cluster int, centroid array<long>, inertia long"
    if start.empty:
        return spark.createDataFrame([], members), spark.createDataFrame([], centres)
    centroids = whole(start["x"]).astype("i8")
    axes = principal_axes(rows, dimensions)
    leading = min(LEADING, dimensions)
    table = stored(rows.mapInPandas(rotating(axes, leading), "vec_id long, x binary, lead binary, rest double"))

    def summing(centroids: np.ndarray):
        def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            totals = np.zeros((len(centroids), dimensions + 1), "i8")
            for batch in batches:
                x, cluster, _ = nearest(batch, centroids, axes, leading)
                for c in range(len(centroids)):
                    own = x[cluster == c]
                    totals[c] += [*own.sum(0), len(own)]
            yield pd.DataFrame({"place": np.arange(totals.size), "total": totals.ravel()})

        return add_up

    for _ in range(rounds):
        summed = table.mapInPandas(summing(centroids), "place int, total long").groupBy("place").agg(F.sum("total").alias("total"))
        totals = np.zeros(len(centroids) * (dimensions + 1), "i8")
        for r in summed.collect():
            totals[r["place"]] = r["total"]
        totals = totals.reshape(len(centroids), -1)
        counts = totals[:, -1:]
        moved = np.where(counts > 0, totals[:, :-1] // np.maximum(counts, 1), centroids)
        if (moved == centroids).all():
            break
        centroids = moved

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            _, cluster, distance = nearest(batch, centroids, axes, leading)
            yield pd.DataFrame({"vec_id": batch["vec_id"], "cluster": cluster, "distance": distance})

    assigned = stored(table.mapInPandas(assign, members))
    sums = {r["cluster"]: int(r["inertia"]) for r in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}
    clusters = [(c, centroid.tolist(), min(sums.get(c, 0), LONG_MAX)) for c, centroid in enumerate(centroids)]
    return assigned, spark.createDataFrame(clusters, centres)


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """All embeddings in eight clusters, with how tight these are."""
    assigned, clusters = cluster_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
    total = min(int(clusters.agg(F.sum(F.col("inertia").cast("decimal(38,0)"))).first()[0] or 0), LONG_MAX)
    named = clusters.select("cluster", F.col("inertia").alias("cluster_inertia"), F.lit(total).cast("long").alias("inertia"),
                            F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
    return assigned.join(named, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
