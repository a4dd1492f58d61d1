"""Near duplicates among embeddings, by product quantisation.

Unit vectors are filed in coarse inverted lists.  What separates a vector from
its list's centre is coded in subspaces, so that its cosine with any query is
approximated by a few table lookups.  The length of the coding error bounds
how far off that can be, so no pair within the probed lists is lost; pairs that
may be close enough are measured exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthmart.llm.components import connected_components
from healthmart.session import checkpointed

MIN_COSINE = 0.93
TRAINING_ROWS = 20_000
LEAST_LISTS = 64
PROBES = 6
SUBSPACES = 8
CODES = 64
CELL_ROWS = 2048
CLOSE = 1e-9
TABLE_CELLS = 5_000_000


def k_means(x: np.ndarray, k: int, rounds: int = 8, apart: float = 0.0) -> np.ndarray:
    """Centres of ``x``, starting from rows more than ``apart`` from each other;
    fewer than ``k`` where there are fewer such rows."""
    rows = np.random.default_rng(7).permutation(np.unique(x, axis=0))
    chosen, far, squares = [], np.full(len(rows), np.inf), (rows**2).sum(1)
    while len(chosen) < k and (left := far > apart**2 + CLOSE).any():
        chosen.append(rows[left.argmax()])
        far = np.minimum(far, squares + squares[left.argmax()] - 2 * rows @ chosen[-1])
    centres = np.array(chosen)
    for _ in range(rounds):
        near = nearest(x, centres)
        counts = np.bincount(near, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, near, x)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def nearest_few(x: np.ndarray, centres: np.ndarray, few: int) -> np.ndarray:
    """The ``few`` nearest centres of each vector, nearest first, found in
    blocks of vectors, so that memory is bounded however many centres there are."""
    few, size = min(few, len(centres)), max(1, TABLE_CELLS // len(centres))
    out, squares = np.zeros((len(x), few), int), (centres**2).sum(1)
    for at in range(0, len(x), size):
        far = squares - 2 * x[at:at + size] @ centres.T
        best = np.argpartition(far, few - 1, axis=1)[:, :few]
        out[at:at + size] = np.take_along_axis(best, np.take_along_axis(far, best, 1).argsort(1), 1)
    return out


def nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return nearest_few(x, centres, 1)[:, 0]


def list_count(rows: int) -> int:
    """Lists for a table: with half the square root of its rows, a vector is
    compared with few others and the centres still fit in every task."""
    return max(LEAST_LISTS, math.isqrt(rows) // 2)


class Quantiser:
    """Coarse centres and subspace codebooks for vectors of one length."""

    def __init__(self, sample: np.ndarray, lists: int = LEAST_LISTS):
        # Centres stay apart, so that a dense group of near copies is in one list.
        self.centres = k_means(sample, lists, apart=2 * np.sqrt(2 - 2 * MIN_COSINE))
        rest = sample - self.centres[nearest(sample, self.centres)]
        self.parts = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        self.books = [k_means(rest[:, p], CODES) for p in self.parts]

    def lists(self, x: np.ndarray) -> np.ndarray:
        """The nearest lists of each vector, its own first."""
        return nearest_few(x, self.centres, PROBES)

    def codes(self, x: np.ndarray, own: int) -> np.ndarray:
        rest = x - self.centres[own]
        return np.stack([nearest(rest[:, p], b) for p, b in zip(self.parts, self.books, strict=True)], axis=1)

    def approximate(self, queries: np.ndarray, codes: np.ndarray, own: int) -> np.ndarray:
        """Cosines of queries with coded vectors of one list, from tables."""
        total = np.repeat((queries @ self.centres[own])[:, None], len(codes), axis=1)
        for i, (part, book) in enumerate(zip(self.parts, self.books, strict=True)):
            total += (queries[:, part] @ book.T)[:, codes[:, i]]
        return total

    def decoded(self, codes: np.ndarray, own: int) -> np.ndarray:
        return self.centres[own] + np.concatenate([b[codes[:, i]] for i, b in enumerate(self.books)], axis=1)


FILED = "label string, dim int, list int, is_query boolean, id long, copies long, home int, probes binary, x binary"


def unit(vectors: list[np.ndarray], width: int) -> np.ndarray:
    """Unit vectors in double precision, padded with zeros to ``width``."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors, strict=True):
        row[:len(v)] = v
    out /= np.abs(out).max(axis=1, initial=0, keepdims=True)
    return out / np.sqrt((out**2).sum(1, keepdims=True))


def filing(quantiser: Quantiser, width: int):
    """Each vector once as a member of its own list and once as a query of
    every list it probes."""
    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = unit(list(batch["x"]), width)
            probes = quantiser.lists(x)
            rows = pd.DataFrame({"label": batch["label"], "dim": [len(v) for v in batch["x"]], "list": probes[:, 0],
                                 "is_query": False, "id": batch["id"], "copies": batch["copies"], "home": probes[:, 0],
                                 "probes": [p.astype("i4").tobytes() for p in probes], "x": [v.tobytes() for v in x]})
            yield rows
            for i in range(probes.shape[1]):
                yield rows.assign(list=probes[:, i], is_query=True)

    return file


def rooted(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest node that each of ``n`` nodes reaches by links ``a``-``b``."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        np.minimum.at(new, b, label[a])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def comparing(quantiser: Quantiser, min_cosine: float):
    """Links between the queries and the members of one list: per vector, how
    many it found and the smallest vector that these links lead to.

    A pair that both vectors would find, each in the other's list, counts once
    for each; one that only the query finds counts for both here.
    """
    def compare(key: tuple, cell: pd.DataFrame) -> pd.DataFrame:
        queries, members = (cell[cell["is_query"] == side].sort_values("id", ignore_index=True) for side in (True, False))
        empty = pd.DataFrame({"id": np.zeros(0, "i8"), "n": np.zeros(0, "i8"), "root": np.zeros(0, "i8")})
        if queries.empty or members.empty:
            return empty
        q, x = (np.frombuffer(b"".join(t["x"]), "f8").reshape(len(t), -1) for t in (queries, members))
        own = int(key[2])
        codes = quantiser.codes(x, own)
        error = np.sqrt(((x - quantiser.decoded(codes, own))**2).sum(1))
        i, j = np.nonzero(quantiser.approximate(q, codes, own) + error >= min_cosine - CLOSE)
        q_ids, ids = queries["id"].to_numpy(), members["id"].to_numpy()
        linked = np.concatenate([np.einsum("ij,ij->i", q[i[s:s + 100_000]], x[j[s:s + 100_000]]) >= min_cosine
                                 for s in range(0, len(i) or 1, 100_000)])
        linked &= q_ids[i] != ids[j]
        i, j = i[linked], j[linked]
        if not len(i):
            return empty
        probes = np.frombuffer(b"".join(members["probes"]), "i4").reshape(len(members), -1)
        back = (probes[j] == queries["home"].to_numpy()[i][:, None]).any(1)
        nodes, at = np.unique(np.concatenate([q_ids[i], ids[j]]), return_inverse=True)
        a, b = at[:len(i)], at[len(i):]
        n = np.bincount(a, members["copies"].to_numpy()[j], len(nodes))
        n += np.bincount(b[~back], queries["copies"].to_numpy()[i[~back]], len(nodes))
        return pd.DataFrame({"id": nodes, "n": n.astype("i8"), "root": nodes[rooted(a, b, len(nodes))]})

    return compare


def near_duplicates(vectors: DataFrame, min_cosine: float = MIN_COSINE, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Links between vectors of one label whose cosine is ``min_cosine`` or more.

    One row per row of ``vectors`` (``vec_id``, ``embedding``, ``label``):
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest id reachable) and ``kept`` (``vec_id`` is that id).  Codebooks are
    trained on at most ``training_rows`` distinct vectors, or eight for each
    list if that is more; every vector is filed.  The number of lists grows with
    the square root of the rows.  A neighbour is missed only where neither vector probes the other's
    list.

    Rows whose label, id or vector is null, and vectors that are zero, empty or
    hold null or non-finite components, link with nothing; so do vectors of
    different lengths.  Equal vectors of one label are compared once and counted
    as often as they occur.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                          F.col("embedding").cast("array<double>").alias("x"))
    usable = rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND exists(x, c -> c <> 0) AND "
                        "NOT exists(x, c -> c IS NULL OR isnan(c) OR abs(c) = double('Infinity'))")
    distinct = checkpointed(usable.groupBy("label", "x").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    total, width = distinct.agg(F.count("*"), F.coalesce(F.max(F.size("x")), F.lit(1))).first()
    lists = list_count(total)
    sample = distinct.select("id", "x").orderBy(F.xxhash64("id")).limit(max(training_rows, 8 * lists)).toPandas()
    if sample.empty:
        found = spark.createDataFrame([], "id long, n long, component long")
    else:
        quantiser = Quantiser(unit(list(sample["x"]), width), lists)
        filed = checkpointed(distinct.mapInPandas(filing(quantiser, width), FILED))
        place = ["label", "dim", "list"]
        blocks = (filed.groupBy(*place).agg(F.count_if("is_query").alias("q"), F.count_if(~F.col("is_query")).alias("m"))
                  .where("m > 0").select(*place, *[F.ceil(F.col(c) / CELL_ROWS).cast("int").alias(c) for c in "qm"]))
        own = F.pmod(F.xxhash64("id"), F.when(F.col("is_query"), F.col("q")).otherwise(F.col("m")))
        every = F.explode(F.sequence(F.lit(0), F.when(F.col("is_query"), F.col("m")).otherwise(F.col("q")) - 1))
        cells = (filed.join(blocks, place).withColumn("own", own).withColumn("other", every)
                 .withColumn("i", F.when(F.col("is_query"), F.col("own")).otherwise(F.col("other")))
                 .withColumn("j", F.when(F.col("is_query"), F.col("other")).otherwise(F.col("own"))))
        links = checkpointed(cells.select(*place, "i", "j", "is_query", "id", "copies", "home", "probes", "x")
                             .groupBy(*place, "i", "j").applyInPandas(comparing(quantiser, min_cosine), "id long, n long, root long"))
        components = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
        found = (links.groupBy("id").agg(F.sum("n").alias("n"))
                 .join(components, F.col("id") == F.col("node")).select("id", "n", "component"))
    classes = checkpointed(distinct.join(found, "id", "left").select(
        F.col("label").alias("l"), F.col("x").alias("v"), (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n"),
        F.coalesce("component", "id").alias("component")))
    out = rows.join(classes, F.expr("label = l AND x = v AND vec_id IS NOT NULL"), "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                      (component == F.col("vec_id")).alias("kept"))


def linked_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near duplicates among all vectors."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
