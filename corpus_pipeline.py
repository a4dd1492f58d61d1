"""From raw documents to packed training sequences.

Each stage takes what the one before it kept, stored as Parquet, and its
decisions take effect: rejected and repeated documents go, personal data is
replaced, sources are mixed to their target weights and the result is packed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthmart.llm.mixing import mixed_corpus
from healthmart.llm.packing import pack
from healthmart.llm.personal_data import without_personal_data
from healthmart.llm.quality import good_texts, resample
from healthmart.llm.shingle_join import one_of_each_group
from healthmart.session import scratch_folder


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that importance resampling towards the texts labelled as good
    keeps."""
    return resample(docs, good_texts(spark, sf_dir)).where("kept").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones, which share at least 80 % of
    their runs of five words."""
    return one_of_each_group(docs, percent=80, length=5)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind and
    their lengths brought up to date."""
    return without_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the source weights ask for, as often as they ask, in
    training order."""
    return mixed_corpus(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents with their places in training sequences.

    Sequences are numbered in the order of the tasks' documents, and stored
    files are not read in the order they were written, so documents are first
    put back in training order."""
    return pack(docs.orderBy("position", "doc_id"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces."""
    folder = scratch_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
