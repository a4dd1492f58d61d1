"""Selection of good text by importance resampling.

Two models give the probability of a text's hashed byte n-grams: one learnt
from texts of the quality wanted, one from the whole raw corpus.  A document's
importance is the ratio of the two.  Adding Gumbel noise to its logarithm and
keeping the largest sums draws documents without replacement, each with a
chance in proportion to its importance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthmart.llm.selection import kth_largest
from healthmart.session import checkpointed

BUCKETS = 1 << 16
TARGET_DOCS = 20_000
RAW_SHARE = 0.02
SHARPNESS = 4.0
CHUNK_CHARS = 2_000_000

ADDED = ["importance", "draw", "kept"]


def chunks(texts: pd.Series) -> Iterator[list[str]]:
    """Runs of texts of a few million characters; a longer text is alone."""
    chunk, size = [], 0
    for text in texts:
        chunk.append(text or "")
        size += len(chunk[-1])
        if size >= CHUNK_CHARS:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all runs of four bytes, with blanks around each text, and the
    place where each text's runs begin and, last, where they all end."""
    parts = [f" {t}  ".encode() for t in texts]
    starts = np.cumsum([0, *map(len, parts)])
    data = np.frombuffer(b"".join(parts) + b"   ", "u1").astype("u4")
    runs = data[:-3] | data[1:-2] << np.uint32(8) | data[2:-1] << np.uint32(16) | data[3:] << np.uint32(24)
    return (runs * np.uint32(2654435761)) >> np.uint32(16), starts


def gram_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in the whole ``text`` column.  The counts
    that reach the driver are as many as there are buckets."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, "i8")
        for batch in batches:
            for chunk in chunks(batch["text"]):
                total += np.bincount(grams(chunk)[0], minlength=BUCKETS)
        found = np.nonzero(total)[0]
        yield pd.DataFrame({"bucket": found, "n": total[found]})

    rows = (texts.select(F.col("text").cast("string")).mapInPandas(count, "bucket int, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(BUCKETS)
    counts[rows["bucket"]] = rows["n"]
    return counts


def log_ratio(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Logarithm of each bucket's chance in the target texts over that in the
    raw ones.  The target model is mixed with the raw one, so that what the target
    texts happen to lack does not rule a document out."""
    chance = (raw + 1) / (raw.sum() + len(raw))
    return np.log((1 - RAW_SHARE) * target / target.sum() + RAW_SHARE * chance) - np.log(chance)


def resample(docs: DataFrame, target: DataFrame, keep: int | None = None, sharpness: float = SHARPNESS) -> DataFrame:
    """``docs`` with the outcome of drawing ``keep`` of them like ``target``.

    Adds ``importance``, the log ratio of the two models over the whole text;
    ``draw``, ``sharpness`` times it plus Gumbel noise; and ``kept``, true for
    the ``keep`` largest draws.  ``keep`` is by default the number of documents
    likelier under the target model than under the raw one.  The noise is a
    hash of id and text, so reruns agree and repeated rows share their fate.

    Null and blank texts are never kept.  Columns named like the added ones
    are replaced.  If ``target`` has no text, all other documents are kept.
    """
    wanted = gram_counts(target)
    ratio = log_ratio(wanted, gram_counts(docs)) if wanted.any() else np.full(BUCKETS, 1e-3)

    @F.pandas_udf("double")
    def importance(texts: pd.Series) -> pd.Series:
        out = []
        for chunk in chunks(texts):
            buckets, starts = grams(chunk)
            sums = np.concatenate([[0.0], np.cumsum(ratio[buckets])])
            out.append(sums[starts[1:] - 3] - sums[starts[:-1]])
        return pd.Series(np.concatenate(out) if out else [], dtype="f8")

    share = (F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 12) + 0.5) / F.lit(float(1 << 52))
    drawn = (docs.select(*[c for c in docs.columns if c not in ADDED])
             .withColumn("importance", F.when(F.col("text").rlike(r"[^\s\p{Z}]"), importance(F.col("text").cast("string"))))
             .withColumn("draw", F.col("importance") * sharpness - F.log(-F.log(share))))
    scores = checkpointed(drawn.select("importance", "draw"))
    keep = scores.where("importance > 0").count() if keep is None else keep
    least = kth_largest(scores, "draw", keep) if keep else float("inf")
    return drawn.withColumn("kept", F.coalesce(F.col("draw") >= F.lit(float("-inf") if least is None else least), F.lit(False)))


def good_texts(spark: SparkSession, base_dir: str, most: int = TARGET_DOCS) -> DataFrame:
    """Texts labelled as good, at most ``most`` of them by a hash of their id."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where("quality = 1").select("doc_id")
    chosen = labels.orderBy(F.xxhash64("doc_id")).limit(most)
    return spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Importance of every document and whether the selection keeps it."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return resample(docs, good_texts(spark, base_dir)).drop("text")
