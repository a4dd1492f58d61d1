"""Stream ingestion: files landed in two waves with a restart in between,
then a run with nothing new, equal one batch load with no duplicates."""

import datetime as dt
import os

from pyspark.sql import functions as F

from healthmart.plans import loads
from healthmart.plans.maintenance import same_rows
from healthmart.plans.storage import Warehouse
from healthmart.sources.raw import read_source
from healthmart.streaming import ingest

CUT = dt.datetime(2025, 3, 1)


def _land(df, folder):
    df.repartition(3).write.mode("append").parquet(folder)


def test_enrollment_stream_resumes_exactly_once(spark, small, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    loads.load_dim_insurer(wh, read_source(spark, small, "insurer_registry"))
    loads.load_dim_plan(wh, read_source(spark, small, "plan_catalog"))
    enr = read_source(spark, small, "enrollment_counts")
    landing, ckpt = os.path.join(scratch, "landing"), os.path.join(scratch, "ckpt")
    _land(enr.where(F.col("received_at") < F.lit(CUT)), landing)
    ingest.ingest_enrollment(spark, landing, wh, ckpt, files_per_batch=1)
    _land(enr.where(F.col("received_at") >= F.lit(CUT)), landing)
    ingest.ingest_enrollment(spark, landing, wh, ckpt, files_per_batch=1)
    ingest.ingest_enrollment(spark, landing, wh, ckpt, files_per_batch=1)
    streamed = wh.read_fact("fact_beneficiarios")

    batch_wh = Warehouse(spark, os.path.join(scratch, "batch"))
    loads.load_dim_insurer(batch_wh, read_source(spark, small, "insurer_registry"))
    loads.load_dim_plan(batch_wh, read_source(spark, small, "plan_catalog"))
    batch = loads.load_fact_enrollment(batch_wh, enr)
    assert same_rows(streamed.select(*batch.columns), batch)
    ids = streamed.select("sk_beneficiarios")
    assert ids.distinct().count() == ids.count()
    assert same_rows(wh.read_rejects("fact_beneficiarios"), batch_wh.read_rejects("fact_beneficiarios"))
    assert streamed.count() + wh.read_rejects("fact_beneficiarios").count() == enr.count()


def test_monthly_lives_stream_counts_late_rows(spark, small, scratch):
    dim = read_source(spark, small, "insurer_registry")
    from healthmart.operators.cleaning import clean_insurer_registry
    codes = clean_insurer_registry(dim)
    enr = read_source(spark, small, "enrollment_counts")
    landing, ckpt = os.path.join(scratch, "landing"), os.path.join(scratch, "ckpt")
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    _land(enr.where(F.col("received_at") < F.lit(CUT)), landing)
    ingest.monthly_lives_stream(spark, landing, codes, wh, ckpt)
    _land(enr.where(F.col("received_at") >= F.lit(CUT)), landing)
    ingest.monthly_lives_stream(spark, landing, codes, wh, ckpt)
    ingest.monthly_lives_stream(spark, landing, codes, wh, ckpt)
    got = spark.read.parquet(wh.path(ingest.MONTHLY_LIVES))
    from healthmart.plans.model import Star
    from healthmart.sources.raw import read_sources
    star = Star.from_sources(read_sources(spark, small))
    want = star.accepted_enrollment().groupBy(
        F.year("sk_data").cast("int").alias("ano"), F.month("sk_data").cast("int").alias("mes"),
        "uf").agg(F.sum("qtd_beneficiarios").cast("long").alias("total_vidas"),
                  F.count(F.lit(1)).cast("long").alias("linhas"))
    assert same_rows(got.select(*want.columns), want)


def test_monthly_lives_stream_keeps_a_large_insurers_rows_apart(spark, scratch, capsys):
    landing = os.path.join(scratch, "landing")
    spark.range(1000).select(
        F.lit("a.csv").alias("src_file"), F.lit(CUT).alias("received_at"), F.lit("2025-01").alias("id_cmpt_movel"),
        F.when(F.col("id") < 990, "1").otherwise("2").alias("cd_operadora"), F.lit("CE").alias("sg_uf"),
        F.lit("2").alias("qt_beneficiario_ativo")).write.parquet(landing)
    insurers = spark.createDataFrame([("000001",), ("000003",)], "registro_ans string")
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        query = ingest.monthly_lives_stream(spark, landing, insurers, wh, os.path.join(scratch, "ckpt"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert [tuple(r) for r in wh.read_dimension(ingest.MONTHLY_LIVES).select("ano", "mes", "uf", "total_vidas", "linhas").collect()] == [
        (2025, 1, "CE", 1980, 990)]
    query.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_replayed_micro_batch_is_stored_once(spark, small, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    loads.load_dim_insurer(wh, read_source(spark, small, "insurer_registry"))
    resolved = loads.resolved_ledger(wh, read_source(spark, small, "ledger_lines"))
    store, now = wh.facts("fact_financeiro"), loads.load_time()
    assert store.append(resolved, now, "a", 0)
    first = store.read().count()
    # The same batch again, as after a failure before the stream noted its progress.
    assert not store.append(resolved, now, "a", 0)
    assert store.read().count() == first
    store.append(resolved.limit(10), now, "a", 1)
    store.append(resolved.limit(10), now, "another", 0)
    assert store.read().count() + store.rejects().count() == resolved.count() + 20
