"""Intermediate tables of corpus jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from healthmart.session import scratch_folder

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet in the session's shared folder and read again:
    compact, safe from the loss of an executor, and of a size that is known."""
    folder = scratch_folder(df.sparkSession, "corpus")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def small_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Hand Python functions at most ``rows`` rows at once meanwhile.  A batch is
    in memory several times over, in the executor and in its Python worker, which
    counts where rows hold whole texts."""
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)
