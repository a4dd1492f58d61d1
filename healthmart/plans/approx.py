"""Approximate dashboard cards for very large facts.

Distinct insurers are counted with mergeable HLL sketches and insurer-size
percentiles with Spark's approximate percentile, so neither needs an exact
distinct or a full sort per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthmart.plans.model import Star

# HLL sketch size (log2 of buckets): about 0.4% relative standard error, and
# small sets are held as exact coupon lists.
SKETCH_LG_K = 16
PERCENTILE_ACCURACY = 10_000


def approx_active_insurers_by_state(star: Star) -> DataFrame:
    """Estimated distinct insurers per month and member state."""
    accepted = star.accepted_enrollment()
    return accepted.groupBy(F.year("sk_data").cast("int").alias("ano"),
                            F.month("sk_data").cast("int").alias("mes"), "uf").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("registro_ans", SKETCH_LG_K))
        .cast("long").alias("operadoras"))


def approx_lives_quantiles(star: Star) -> DataFrame:
    """Median, 90th and 99th percentile of insurer size in lives per month."""
    per = star.accept(star.enrollment.groupBy("sk_data", "registro_ans").agg(
        F.sum("qtd_beneficiarios").cast("long").alias("v")))
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    g = per.groupBy(F.year("sk_data").cast("int").alias("ano"),
                    F.month("sk_data").cast("int").alias("mes")).agg(
        F.count(F.lit(1)).cast("long").alias("operadoras"), q.alias("q"))
    return g.select("ano", "mes", "operadoras", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
