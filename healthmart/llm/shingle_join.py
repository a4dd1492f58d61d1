"""Exact Jaccard join of documents on word shingles, in a metric space.

One minus the Jaccard index is a metric.  Documents are first put in regions
around the smallest possible pivots, sets of a single shingle: a document is
near such a pivot if it has the shingle.  The triangle inequality says in how
many regions a document must be repeated so that each pair within the wanted
distance meets in one: those of its rarest shingles.  Frequent shingles, as of
passages that many documents share, come last in the order, so their regions
are rarely entered.

Within a region the most central document is the pivot.  Whoever is close to it
is linked to it, and then members of one group need no comparison with each
other; only pairs from different groups are left.  Distances to a further set
of pivots, blocks of the universe of shingles, rule out most of these, and the
rest are measured exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthmart.llm.components import connected_components
from healthmart.llm.storage import small_batches, stored

WORDS = 4
MIN_PERCENT = 85
COUNTERS = 1 << 18
BLOCKS = 256
CELL_ROWS = 1000
ROWS_PER_TASK = 50_000
CHUNK_SHINGLES = 1_000_000
FILTER_BITS = 1 << 24
TEXTS_AT_ONCE = 1000


def shingles(text: str, length: int = WORDS) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes.  Words are what
    ASCII white space separates, with A-Z in lower case; fewer than ``length``
    words make one shingle together."""
    words = text.encode().lower().split()
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), "u8", len(words))
    if 0 < len(h) < length:
        h = np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=len(words))], "u8")
    elif len(h):
        rows, h = len(h) - length + 1, h * np.uint64(0x9E3779B97F4A7C15)
        mixed = h[:rows]
        for i in range(1, length):
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + h[i:i + rows]
        h = np.unique((mixed ^ mixed >> np.uint64(32)) * np.uint64(0x94D049BB133111EB))
    return h


def least_shared(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Shingles that a set of ``n`` must share with any set close to it."""
    return -(-percent * n // 100)


def distinct_sets(batches: Iterator[pd.DataFrame], length: int) -> Iterator[np.ndarray]:
    """The shingle sets of a task's texts, each once, with its node number."""
    seen = set()
    for batch in batches:
        for text in batch["text"]:
            found = shingles(text or "", length)
            node = node_of(found)
            if len(found) and node not in seen:
                seen.add(node)
                yield node, found


def node_of(found: np.ndarray) -> int:
    """A number that equal sets share."""
    return xxhash.xxh3_64_intdigest(found.tobytes()) >> 1


def profiles(length: int):
    """Per document its set's size, a number that equal sets share, and how many
    shingles lie in each block of the universe: distances to common pivots."""
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingles(t or "", length) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n": [len(s) for s in found],
                "node": [node_of(s) for s in found],
                "profile": [np.minimum(np.bincount(s & np.uint64(BLOCKS - 1), minlength=BLOCKS), 255).astype("u1").tobytes() for s in found]})

    return measure


def frequencies(texts: DataFrame, length: int) -> np.ndarray:
    """Occurrences of shingles over the corpus, in ``COUNTERS`` hashed counters."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, waiting, size = np.zeros(COUNTERS, "i8"), [], 0
        for _, found in distinct_sets(batches, length):
            waiting.append(found >> np.uint64(46))
            size += len(found)
            if size >= CHUNK_SHINGLES:
                total += np.bincount(np.concatenate(waiting).astype("i8"), minlength=COUNTERS)
                waiting, size = [], 0
        if waiting:
            total += np.bincount(np.concatenate(waiting).astype("i8"), minlength=COUNTERS)
        used = np.nonzero(total)[0]
        yield pd.DataFrame({"counter": used, "n": total[used]})

    rows = texts.mapInPandas(count, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(COUNTERS, "i8")
    out[rows["counter"]] = rows["n"]
    return out


def entering(often: np.ndarray, percent: int, length: int):
    """The regions that each document enters: those of its rarest shingles, as
    many as a close document could lack, and one more."""
    def enter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        regions, nodes, size = [], [], 0
        for node, found in distinct_sets(batches, length):
            first = np.lexsort((found, often[found >> np.uint64(46)]))[:len(found) - least_shared(len(found), percent) + 1]
            regions.append(found[first])
            nodes.append(np.full(len(first), node, "i8"))
            size += len(first)
            if size >= ROWS_PER_TASK:
                yield pd.DataFrame({"region": np.concatenate(regions).view("i8"), "node": np.concatenate(nodes)})
                regions, nodes, size = [], [], 0
        if regions:
            yield pd.DataFrame({"region": np.concatenate(regions).view("i8"), "node": np.concatenate(nodes)})

    return enter


def may_be_close(n1: np.ndarray, n2: np.ndarray, p1: np.ndarray, p2: np.ndarray, percent: int) -> np.ndarray:
    """Whether sizes and distances to the common pivots allow a link."""
    apart = np.abs(p1.astype("i2") - p2).sum(1, dtype="i8")
    return (100 * np.minimum(n1, n2) >= percent * np.maximum(n1, n2)) & ((100 + percent) * apart <= (100 - percent) * (n1 + n2))


def across_groups(percent: int):
    """Pairs of a region's members from different groups that may be close."""
    def pairs(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values(["region", "i", "j", "node"], ignore_index=True)
        key = cell.groupby(["region", "i", "j"], sort=False).ngroup().to_numpy()
        node, group, n, own = (cell[c].to_numpy() for c in ("node", "component", "n", "own"))
        profile = np.frombuffer(b"".join(cell["profile"]), "u1").reshape(len(cell), BLOCKS)
        across = (cell["i"] != cell["j"]).to_numpy()
        found, at = [], np.arange(len(cell))
        for step in range(1, len(cell)):
            at = at[at + step < len(cell)]
            at = at[key[at] == key[at + step]]
            if not len(at):
                break
            a, b = at, at + step
            use = (group[a] != group[b]) & ~(across[a] & (own[a] == own[b]))
            a, b = a[use], b[use]
            close = may_be_close(n[a], n[b], profile[a], profile[b], percent)
            found.append(np.stack([node[a[close]], node[b[close]]], 1))
        found = np.unique(np.concatenate([np.zeros((0, 2), "i8"), *found]), axis=0)
        return pd.DataFrame({"a": found[:, 0], "b": found[:, 1]})

    return pairs


def plausible_pairs(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) that their distances to common pivots allow."""
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            p, q = (np.frombuffer(b"".join(batch[c]), "u1").reshape(-1, BLOCKS) for c in "pq")
            yield batch.loc[may_be_close(batch["n"].to_numpy(), batch["m"].to_numpy(), p, q, percent), ["a", "b"]]

    first = nodes.select(F.col("node").alias("a"), "n", F.col("profile").alias("p"))
    second = nodes.select(F.col("node").alias("b"), F.col("n").alias("m"), F.col("profile").alias("q"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "n", "m", "p", "q").mapInPandas(check, "a long, b long")


def sets_of(wanted: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """The shingle sets, as bytes, of ``wanted`` documents (node, doc_id).

    A bitmap of fixed size, hashed from their ids, spares most other texts the
    way through the cluster; a join then leaves out the rest.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    words = wanted.select(bit.alias("bit")).groupBy(F.expr("bit div 32").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(bit % 32 as int)))").alias("bits")).toPandas()
    bitmap = np.zeros(FILTER_BITS // 32, "u4")
    bitmap[words["word"]] = words["bits"]

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = batch["bit"].to_numpy()
            batch = batch[(bitmap[at // 32] >> (at % 32).astype("u4") & 1).astype(bool)]
            found = [shingles(t or "", length) for t in batch["text"]]
            rows = pd.DataFrame({"doc_id": batch["doc_id"].to_numpy(), "node": [node_of(s) for s in found], "items": [s.tobytes() for s in found]})
            yield rows.drop_duplicates(["doc_id", "node"])

    # An id may stand for several texts, so the node must be the same too.
    found = texts.select("doc_id", "text", bit.alias("bit")).mapInPandas(find, "doc_id long, node long, items binary")
    return found.join(wanted, ["doc_id", "node"]).select("node", "items")


def close_pairs(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, percent: int, length: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose shingle sets are close, measured exactly."""
    ends = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    sets = stored(sets_of(stored(ends.join(nodes.select("node", "doc_id"), "node")), texts, length))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            close = []
            for x, y in zip(batch["x"], batch["y"], strict=True):
                x, y = np.frombuffer(x, "u8"), np.frombuffer(y, "u8")
                shared = len(x) + len(y) - len(np.union1d(x, y))
                close.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.loc[close, ["a", "b"]]

    first = sets.select(F.col("node").alias("a"), F.col("items").alias("x"))
    second = sets.select(F.col("node").alias("b"), F.col("items").alias("y"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "x", "y").mapInPandas(measure, "a long, b long")


def placed_rows(docs: DataFrame, percent: int, length: int) -> DataFrame:
    """``doc_id``, size ``n`` and ``node`` of the shingle set of every row, with
    ``component_id`` and ``kept``, the first node of those with that id in the
    row's group.  Both are null for rows without an id or without words."""
    with small_batches(docs.sparkSession, TEXTS_AT_ONCE):
        return _placed_rows(docs, percent, length)


def _placed_rows(docs: DataFrame, percent: int, length: int) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = texts.where("doc_id IS NOT NULL")
    rows = stored(texts.mapInPandas(profiles(length), "doc_id long, n long, node long, profile binary"))
    nodes = stored(rows.where("n > 0 AND doc_id IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("profile").alias("profile")))
    often = frequencies(known.select("text"), length)
    # Dealt out by region once, for both the search for shared regions and the join with them.
    entered = known.select("text").mapInPandas(entering(often, percent, length), "region long, node long").repartition("region")
    shared = entered.groupBy("region").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    members = stored(entered.join(shared.select("region"), "region"))

    central = members.groupBy("node").agg(F.count("*").alias("central"))
    pivots = members.join(central, "node").groupBy("region").agg(
        F.max_by("node", F.struct("central", "node")).alias("pivot"), F.count("*").alias("size"))
    around = stored(members.join(pivots, "region"))
    stars = around.where("node <> pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct()
    near_pivot = stored(close_pairs(stored(plausible_pairs(stars, nodes, percent)), nodes, known, percent, length))

    groups = connected_components(near_pivot)
    # A region of two is settled by comparing one with the other.
    grouped = around.where("size > 2").select("region", "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    unsettled = (grouped.groupBy("region").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("m"))
                 .where("low < high").select("region", F.ceil(F.col("m") / CELL_ROWS).cast("int").alias("parts")))
    left = stored(grouped.join(unsettled, "region").withColumn("own", F.pmod(F.xxhash64("node"), "parts").cast("int"))
                        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                        .select("region", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "node", "component"))
    tasks = max(1, -(-left.count() // ROWS_PER_TASK))
    compared = (left.join(nodes.select("node", "n", "profile"), "node")
                .groupBy(F.pmod(F.xxhash64("region", "i", "j"), F.lit(tasks))).applyInPandas(across_groups(percent), "a long, b long").distinct())
    links = near_pivot.union(close_pairs(stored(compared), nodes, known, percent, length))

    components = connected_components(links)
    placed = nodes.select("node", "doc_id").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = placed.groupBy("component").agg(F.min(F.struct("doc_id", "node")).alias("first"))
    classes = stored(placed.join(smallest, "component").select("node", F.col("first.doc_id").alias("component_id"), F.col("first.node").alias("kept")))
    usable = F.expr("n > 0 AND doc_id IS NOT NULL")
    return (rows.select("doc_id", "n", "node").join(classes.withColumnRenamed("node", "at"), (F.col("node") == F.col("at")) & usable, "left")
            .drop("at"))


def similar_documents(docs: DataFrame, percent: int = MIN_PERCENT, length: int = WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Documents link when they share at least ``percent`` of all distinct
    shingles, of ``length`` words, that either has; ``component_id`` is the
    smallest id that links lead to.  No pair is missed.  Documents with equal sets are one node of the
    graph.  Null, empty and blank texts have no shingles and link with nothing;
    nor do rows with a null id, whose component is null.
    """
    return placed_rows(docs, percent, length).select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame, percent: int = MIN_PERCENT, length: int = WORDS) -> DataFrame:
    """``docs`` with one row of each group of similar ones, of those with the
    smallest id.  Rows without an id or without words stay.  Where several rows
    have one id, each is judged by its own text."""
    @F.pandas_udf("long")
    def node(texts: pd.Series) -> pd.Series:
        return pd.Series([node_of(shingles(t, length)) for t in texts], dtype="i8")

    rows = stored(placed_rows(docs, percent, length).where("component_id IS NOT NULL")
                  .select("doc_id", "node", F.expr("doc_id = component_id AND node = kept").alias("stays")))
    ids = rows.groupBy("doc_id").agg(F.count("*").alias("times"), F.bool_or("stays").alias("stays"))
    # Few ids are repeated, so only their rows are read again for their sets.
    repeated = stored(rows.where("stays").join(ids.where("times > 1 AND stays").select("doc_id"), "doc_id")
                      .select(F.col("doc_id").alias("__id"), F.col("node").alias("__node")).distinct())
    leaving = ids.where("times > 1 OR NOT stays").select(F.col("doc_id").alias("__id"))
    same_id, text = F.col("doc_id").cast("long") == F.col("__id"), F.col("text").cast("string")
    has_words = F.coalesce(text.rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    single = docs.join(leaving, same_id & has_words, "left_anti")
    again = docs.where(has_words).join(repeated, same_id).where(node(text) == F.col("__node"))
    return single.union(again.dropDuplicates(["__id", "__node"]).select(*docs.columns))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of similar documents among all documents."""
    return similar_documents(spark.read.parquet(f"{base_dir}/documents.parquet"))
