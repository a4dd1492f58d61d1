"""How quality filters overlap, from a sparse document-term matrix.

Documents are cut into words once.  Each block of documents becomes a shard of
the matrix in compressed rows, with the words it uses; one dictionary numbers
the words of all shards.  Row sums and counts of non-zero cells say how long and
how repetitive a document is.  With three flags on characters and copies they
tell which filters it fails, and a small table of the ways in which filters can
be ordered turns the number of documents of each kind into the audit.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from healthmart.llm.storage import stored

SHARD_ROWS = 4096
FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"

ROW = "doc_id: bigint, part: string, content: binary, capitals: boolean, symbols: boolean"


def one_list(values: pa.Array) -> pa.Array:
    """``values`` as a single list."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def packed(numbers: list[int]) -> pa.Array:
    """Whole numbers as one compressed value."""
    return pa.array([pa.compress(np.array(numbers, "<i4").tobytes(), codec="zstd", asbytes=True)], pa.binary())


def unpacked(value: pa.Scalar, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(value.as_py(), 4 * n, codec="zstd", asbytes=True), "<i4")


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One shard of the matrix for every ``SHARD_ROWS`` documents.  Its words are
    numbered in order of appearance in ``vocabulary``; ``shard`` plus that
    number is different for every word of every shard."""
    shard = TaskContext.get().partitionId() << 33
    for batch in (whole.slice(at, SHARD_ROWS) for whole in batches for at in range(0, whole.num_rows, SHARD_ROWS)):
        vocabulary: dict[bytes, int] = {}
        starts, words, counts, capitals, symbols = [0], [], [], [], []
        for text, length in zip(batch["text"].cast(pa.binary()), batch["length"].to_pylist(), strict=True):
            text = text.as_py()
            # Bytes are cut at ASCII white space only.
            found = Counter(text.split())
            words += [vocabulary.setdefault(w, len(vocabulary)) for w in found]
            counts += found.values()
            starts.append(len(words))
            capitals.append(100 * (len(text) - len(text.translate(None, CAPITALS))) > MAX_CAPITALS_PERCENT * length)
            symbols.append(len(text.translate(None, SYMBOLS)) < len(text))
        rows = pa.StructArray.from_arrays(
            [batch["doc_id"], batch["part"], batch["content"], pa.array(capitals), pa.array(symbols)],
            ["doc_id", "part", "content", "capitals", "symbols"])
        yield pa.RecordBatch.from_arrays(
            [pa.array([shard]), one_list(rows), one_list(pa.array(starts, pa.int64())), packed(words), packed(counts),
             one_list(pa.array(list(vocabulary), pa.binary()))],
            ["shard", "rows", "starts", "words", "counts", "vocabulary"])
        shard += len(vocabulary) + 1


def number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shards with the numbers of the common dictionary instead of their own."""
    for batch in batches:
        for i in range(batch.num_rows):
            own = batch.slice(i, 1)
            cells = own["starts"].flatten()[-1].as_py()
            places = np.asarray(own["places"].flatten())
            common = np.zeros(len(places), "i8")
            common[places] = np.asarray(own["numbers"].flatten())
            yield pa.RecordBatch.from_arrays(
                [own["rows"], own["starts"], one_list(pa.array(common[unpacked(own["words"][0], cells)])),
                 one_list(pa.array(unpacked(own["counts"][0], cells)))], ["rows", "starts", "words", "counts"])


def term_shards(docs: DataFrame) -> DataFrame:
    """Shards of the document-term matrix beside the common numbers of their
    words.  A word's number is that of its first use in any shard."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("content"), F.length(text).alias("length"), text.alias("text"))
    shards = stored(texts.mapInArrow(
        count_words, f"shard long, rows array<struct<{ROW}>>, starts array<bigint>, words binary, counts binary, vocabulary array<binary>"))
    first_use = F.min(F.col("shard") + F.col("place")).over(Window.partitionBy("word"))
    codes = (shards.select("shard", F.posexplode("vocabulary").alias("place", "word")).select("shard", "place", first_use.alias("number"))
             .groupBy("shard").agg(F.collect_list("place").alias("places"), F.collect_list("number").alias("numbers")))
    return shards.drop("vocabulary").join(codes, "shard", "left")


def document_terms(docs: DataFrame) -> DataFrame:
    """The document-term matrix of ``docs`` in shards of compressed rows.

    ``rows`` describes the documents of a shard.  The cells of row i are
    ``words`` and ``counts`` from ``starts[i]`` up to ``starts[i + 1]``.  A word
    has the same number in all shards.  Null texts are empty rows.
    """
    return term_shards(docs).mapInArrow(
        number_words, f"rows array<struct<{ROW}>>, starts array<bigint>, words array<bigint>, counts array<int>")


def row_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document with its row sum and its number of non-zero cells."""
    for batch in batches:
        for i in range(batch.num_rows):
            own = batch.slice(i, 1)
            starts = np.asarray(own["starts"].flatten())
            running = np.concatenate([[0], np.cumsum(np.asarray(own["counts"].flatten()), dtype="i8")])
            rows = own["rows"].flatten()
            yield pa.RecordBatch.from_arrays(
                [*rows.flatten(), pa.array(np.diff(running[starts])), pa.array(np.diff(starts))],
                ["doc_id", "part", "content", "capitals", "symbols", "n_words", "n_distinct"])


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` and ``failed`` for every document: bit 0 is filter A
    (few words), 1 is B (few distinct ones), 2 is C (many capitals), 3 is D (odd
    symbols) and 4 is E (the text of a smaller id).

    Rows without an id repeat nothing, and neither do rows of one id.
    """
    rows = stored(term_shards(docs).mapInArrow(
        lambda shards: row_totals(number_words(shards)), ROW.replace(":", "") + ", n_words long, n_distinct long"))
    first = rows.groupBy("content").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    flags = [F.col("n_words") < MIN_WORDS, 100 * F.col("n_distinct") < MIN_DISTINCT_PERCENT * F.col("n_words"),
             F.col("capitals"), F.col("symbols"), F.col("doc_id").isNotNull() & F.col("first").isNull()]
    failed = sum((F.when(flag, 1 << bit).otherwise(0) for bit, flag in enumerate(flags)), F.lit(0))
    return rows.join(first, ["doc_id", "content"], "left").select("doc_id", "part", failed.alias("failed"))


def outcomes() -> Iterator[tuple]:
    """What each step of each order does to a document, for every set of failed
    filters: kept, removed, redundant, fails this one alone, and in how many
    orders this filter removes it."""
    for failed in range(1 << len(FILTERS)):
        for order in permutations(FILTERS):
            gone = False
            for step, name in enumerate(order, 1):
                bit = 1 << FILTERS.index(name)
                fails = bool(failed & bit)
                yield (failed, "".join(order), step, int(not gone and not fails), int(fails and not gone), int(fails and gone),
                       int(failed == bit), 120 // failed.bit_count() if fails else 0)
                gone |= fails


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter removes, at every step of every order, per language.

    One row per ``part`` (a language, the empty string for none),
    ``filter_order`` and ``step``, with counts of documents: ``kept`` after the
    step, ``removed`` by it, ``redundant`` (failing, but removed earlier),
    ``unique_fails`` (failing no other filter), ``good_lost`` and ``toxic_lost``
    (removed here although labelled good, or labelled toxic) and ``shapley``
    (removed by this filter over all orders).

    ``labels`` holds ``doc_id``, ``quality`` and ``toxic``; an id labelled
    repeatedly counts once, by its larger labels.  An empty table gives no rows.
    """
    marks = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        (F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("bad"))
    kinds = (failed_filters(docs).join(marks, "doc_id", "left").groupBy("part", "failed")
             .agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("bad").alias("bad")))
    steps = docs.sparkSession.createDataFrame(
        list(outcomes()), "failed int, filter_order string, step int, kept int, removed int, redundant int, alone int, orders int")
    sums = {"kept": ("n", "kept"), "removed": ("n", "removed"), "redundant": ("n", "redundant"), "unique_fails": ("n", "alone"),
            "good_lost": ("good", "removed"), "toxic_lost": ("bad", "removed"), "shapley": ("n", "orders")}
    return kinds.join(steps, "failed").groupBy("part", "filter_order", "step").agg(
        *[F.sum(F.col(n) * F.col(weight)).alias(name) for name, (n, weight) in sums.items()])


def filter_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit of five filters over all documents."""
    return audit_filters(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/labels.parquet"))
