"""Stream ingestion of landed enrolment and ledger files.

Files dropped into a landing folder are read by Spark's file source, a
bounded number per micro-batch.  Each micro-batch is cleaned and resolved
against the stored dimensions exactly as the batch loads do, and added to the
same facts.  Progress lives in the query's checkpoint, so a restart resumes
with the next unprocessed file.  A micro-batch replayed after a failure is
recognised by its number: every input row is stored exactly once.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from healthmart.operators.cleaning import clean_enrollment_rows
from healthmart.plans import loads
from healthmart.plans.storage import Warehouse
from healthmart.schemas import ENROLLMENT_COUNTS, FACT_SOURCE, SourceSpec

MONTHLY_LIVES = "relatorios/monthly_lives_stream"

# Input of one micro-batch, so that a backlog is worked off in few large ones.
BATCH_BYTES = 64 * 2**30


def landed_schema(spec: SourceSpec) -> T.StructType:
    """Schema of landed files: source file, landing time, business text."""
    return T.StructType(
        [T.StructField("src_file", T.StringType()), T.StructField("received_at", T.TimestampType())]
        + [T.StructField(c, T.StringType()) for c in spec.columns])


def read_landing(spark: SparkSession, landing_dir: str, spec: SourceSpec,
                 files_per_batch: int | None = None) -> DataFrame:
    """A stream over the Parquet files landed in ``landing_dir``, oldest first.

    A micro-batch takes files up to ``BATCH_BYTES`` together, or
    ``files_per_batch`` of them if that is given."""
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return (spark.readStream.schema(landed_schema(spec))
            .option(*limit).option("latestFirst", "false")
            .parquet(landing_dir))


def ingest(spark: SparkSession, landing_dir: str, wh: Warehouse, fact: str, checkpoint_dir: str,
           files_per_batch: int | None = None):
    """Ingest every file landed so far for ``fact``, then stop.

    The checkpoint folder is the stream's identity: the fact notes the last
    micro-batch it took in from it, in the same step that adds the rows.
    """
    stream = hashlib.sha256(checkpoint_dir.rstrip("/").encode()).hexdigest()[:16]

    def write(batch: DataFrame, batch_id: int) -> None:
        wh.facts(fact).append(loads.RESOLVE[fact](wh, batch), loads.load_time(), stream, batch_id)

    query = (read_landing(spark, landing_dir, FACT_SOURCE[fact], files_per_batch).writeStream.foreachBatch(write)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def ingest_enrollment(spark: SparkSession, landing_dir: str, wh: Warehouse,
                      checkpoint_dir: str, files_per_batch: int | None = None):
    """Ingest every enrolment file landed so far, then stop."""
    return ingest(spark, landing_dir, wh, "fact_beneficiarios", checkpoint_dir, files_per_batch)


def ingest_ledger(spark: SparkSession, landing_dir: str, wh: Warehouse, checkpoint_dir: str,
                  files_per_batch: int | None = None):
    """Ingest every ledger file landed so far, then stop."""
    return ingest(spark, landing_dir, wh, "fact_financeiro", checkpoint_dir, files_per_batch)


def monthly_lives_stream(spark: SparkSession, landing_dir: str, dim_insurer: DataFrame,
                         wh: Warehouse, checkpoint_dir: str, files_per_batch: int | None = None):
    """Keep lives and rows per month and member state up to date as
    enrolment files land.

    A running aggregate with no watermark: a late row updates its own
    month however late it lands.  The state holds one row per month and
    state.  Each micro-batch stores the complete, current totals as the next
    version of the table ``MONTHLY_LIVES``.
    """
    stream = read_landing(spark, landing_dir, ENROLLMENT_COUNTS, files_per_batch)
    rows = clean_enrollment_rows(stream).where(F.col("sk_data").isNotNull())
    # A running aggregate's plan is fixed before it starts: in a shuffled join, one task would read all rows of a large insurer.
    accepted = rows.join(F.broadcast(dim_insurer.select("registro_ans")), "registro_ans", "left_semi")
    totals = accepted.groupBy(
        F.year("sk_data").cast("int").alias("ano"), F.month("sk_data").cast("int").alias("mes"),
        "uf").agg(F.sum("qtd_beneficiarios").cast("long").alias("total_vidas"),
                  F.count(F.lit(1)).cast("long").alias("linhas"))

    def write(batch: DataFrame, batch_id: int) -> None:
        wh.write_dimension(MONTHLY_LIVES, batch)

    query = (totals.writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query
