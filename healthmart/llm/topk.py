"""Exact top-k search by inner product over whole-number vectors.

Queries and candidates are packed in blocks and every pair of blocks is scored
with one matrix product.  Each block of candidates has a task of its own, to
which all blocks of queries come.  The first passes only count scores in histograms:
each narrows the range that holds a query's k-th best score, until it is known
exactly.  A last pass keeps what reaches it, and ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from healthmart.operators.keys import number_in_order
from healthmart.session import checkpointed

SCALE = 64
K = 20
BINS = 128
QUERY_BLOCK = 2048
ROW_BLOCK = 4096

LONG_MAX = 2**63 - 1


def packed(rows: DataFrame, size: int, count: int, scale: int, also: tuple[str, ...] = ()) -> DataFrame:
    """``(id, x, ...)`` in blocks of up to ``size`` vectors of one length, with
    components ``floor(scale * x)``, and the columns ``also`` as longs."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[int, list[tuple]] = {}

        def block(dim: int) -> pd.DataFrame:
            columns = list(zip(*waiting.pop(dim), strict=True))
            vectors = np.floor(np.stack(columns[1]) * float(scale)) if dim else np.zeros((len(columns[0]), 0))
            longs = {c: [np.array(v, "i8").tobytes()] for c, v in zip(("ids", *also), (columns[0], *columns[2:]), strict=True)}
            return pd.DataFrame({"dim": [dim], "vectors": [vectors.tobytes()], "top": [float(np.abs(vectors).max(initial=0))]}
                                | longs)

        for batch in batches:
            for row in batch.itertuples(index=False):
                found = waiting.setdefault(len(row.x), [])
                found.append(tuple(row))
                if len(found) == size:
                    yield block(len(row.x))
        for dim in list(waiting):
            yield block(dim)

    schema = "dim int, vectors binary, top double, " + ", ".join(f"{c} binary" for c in ("ids", *also))
    return rows.select("id", "x", *also).coalesce(max(1, -(-count // size))).mapInPandas(pack, schema)


def inner_products(queries: np.ndarray, rows: np.ndarray, bound: float) -> np.ndarray:
    """Exact products: doubles hold them up to 2**53; beyond that Python's
    integers do, and what does not fit a long is its nearest long."""
    if bound < 2.0**53:
        return (queries @ rows.T).astype("i8")
    whole = [np.array([int(x) for x in m.ravel()], object).reshape(m.shape) for m in (queries, rows)]
    return np.clip(whole[0] @ whole[1].T, -LONG_MAX - 1, LONG_MAX).astype("i8")


def scored(cells: Iterator[pd.DataFrame], also: tuple[str, ...]) -> Iterator[tuple[np.ndarray, ...]]:
    """For every pair of blocks: query ids, row ids, scores, which of them
    count (a row is not compared with itself) and the queries' columns."""
    for batch in cells:
        for c in batch.itertuples(index=False):
            q_ids, ids = np.frombuffer(c.q_ids, "i8"), np.frombuffer(c.ids, "i8")
            q = np.frombuffer(c.q_vectors, "f8").reshape(len(q_ids), -1)
            v = np.frombuffer(c.vectors, "f8").reshape(len(ids), -1)
            scores = inner_products(q, v, float(c.q_top) * float(c.top) * max(1, q.shape[1]))
            yield q_ids, ids, scores, q_ids[:, None] != ids, *(np.frombuffer(getattr(c, "q_" + x), "i8") for x in also)


def histograms(span: int, width: int, k: int):
    """Counts of the ``span`` scores from a query's ``low`` on, in bins of ``width``.
    Bins below a block's own k-th best score can't hold the overall one."""
    def count(cells: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for q_ids, _, scores, valid, low, _ in scored(cells, ("low", "above")):
            counts = np.zeros((len(q_ids), BINS), "i8")
            for i, row in enumerate(scores):
                inside = row[valid[i] & (row >= low[i]) & (row - low[i] < span)]
                counts[i] = np.bincount((inside - low[i]) // width, minlength=BINS)
            better = counts[:, ::-1].cumsum(1)[:, ::-1] - counts
            at, which = np.nonzero((counts > 0) & (better < k))
            yield pd.DataFrame({"query_id": q_ids[at], "bin": which, "n": counts[at, which]})

    return count


def reaching(k: int):
    """Scores above a query's ``low``, and of those equal to it the smallest
    ids that can still be among the ``k`` best."""
    def keep(cells: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for q_ids, ids, scores, valid, low, above in scored(cells, ("low", "above")):
            order, found = np.argsort(ids, kind="stable"), []
            for i, row in enumerate(scores):
                tied = order[(valid[i] & (row == low[i]))[order]][:k - above[i]]
                at = np.concatenate([np.nonzero(valid[i] & (row > low[i]))[0], tied])
                found.append((np.full(len(at), q_ids[i]), ids[at], row[at]))
            query_id, vec_id, score = map(np.concatenate, zip(*found, strict=True))
            yield pd.DataFrame({"query_id": query_id, "vec_id": vec_id, "score": score})

    return keep


def top_k(vectors: DataFrame, is_query: str, k: int = K, scale: int = SCALE) -> DataFrame:
    """The ``k`` best other rows of every row for which ``is_query`` holds, all
    if there are fewer: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``vectors`` holds ``vec_id`` and ``embedding``.  Rows whose id or vector is
    null, or whose vector holds a null or non-finite component, take no part.
    Vectors of different lengths are not compared.  A repeated id is one query,
    and as often a candidate as it occurs.  An empty table gives no rows.
    """
    finite = "x IS NOT NULL AND id IS NOT NULL AND NOT exists(x, c -> c IS NULL OR isnan(c) OR abs(c) = double('Infinity'))"
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("x"),
        F.expr(is_query).alias("is_query")).where(finite)
    count = vectors.count()
    queries = checkpointed(rows.where("is_query").dropDuplicates(["id"]).select("id", "x"))
    blocks = number_in_order(packed(rows, ROW_BLOCK, count, scale), ["ids"], "block", out_type="int")
    asked, tasks = queries.count(), blocks.count()
    top, dim = blocks.agg(F.max("top"), F.max("dim")).first()
    reach = min(int((top or 0.0) ** 2) * max(1, dim or 0) + 1, LONG_MAX // 2)

    def cells(state: DataFrame) -> DataFrame:
        near = packed(queries.join(state, "id"), QUERY_BLOCK, asked, scale, ("low", "above"))
        near = near.select(F.explode(F.sequence(F.lit(1), F.lit(tasks))).alias("block"), *[F.col(c).alias(f"q_{c}") for c in near.columns])
        # Binary columns look smaller to Spark than they are, so it must not choose to broadcast them.
        own, asking = (t.repartition(max(1, tasks), "block") for t in (blocks, near))
        return own.join(asking.hint("merge"), "block").where("dim = q_dim")

    state = queries.select("id", F.lit(-reach).cast("long").alias("low"), F.lit(0).cast("long").alias("above"))
    span = 2 * reach + 1
    while span > 1:
        width = -(-span // BINS)
        counted = cells(state).mapInPandas(histograms(span, width, k), "query_id long, bin long, n long")
        downwards = Window.partitionBy("query_id").orderBy(F.desc("bin"))
        found = (counted.groupBy("query_id", "bin").agg(F.sum("n").alias("n"))
                 .withColumn("reached", F.sum("n").over(downwards)).alias("h").join(state.alias("s"), F.expr("query_id = id"))
                 .where("reached - n < {0} - above AND reached >= {0} - above".format(k))
                 .select("id", (F.col("low") + F.col("bin") * width).alias("found"), (F.col("above") + F.col("reached") - F.col("n")).alias("better")))
        state = checkpointed(state.join(found, "id", "left").select(
            "id", F.coalesce("found", "low").alias("low"), F.coalesce("better", "above").alias("above")))
        span = width
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (cells(state).mapInPandas(reaching(k), "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best matches of every vector whose id is divisible by 20."""
    return top_k(spark.read.parquet(f"{base_dir}/embeddings.parquet"), "vec_id % 20 = 0")
