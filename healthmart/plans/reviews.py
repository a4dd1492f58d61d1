"""Reviews of what was delivered: figures restated after publication, filings
that are missing, and why an insurer's lives changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from healthmart.functions.accounts import EXPENSE_GROUP, REVENUE_GROUP
from healthmart.functions.dates import parse_month_key, quarter_label
from healthmart.functions.numbers import parse_count, percent_rounded
from healthmart.functions.text import pad_registry_code
from healthmart.operators.cleaning import clean_ledger_rows
from healthmart.plans.maintenance import landed_before
from healthmart.plans.model import Star
from healthmart.plans.reports import MONEY


def restated_loss_ratios(ledger: DataFrame, dim_insurer: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Insurer-quarters whose revenue or expense changed because ledger rows
    landed at or after ``cutoff``, when their quarter had been published.

    ``ledger`` holds delivered rows.  Both versions of each sum come from one
    pass: the earlier one leaves out what landed later.  A quarter was published
    if any insurer's row for it had landed.
    """
    rows = clean_ledger_rows(ledger, landing=True).where("sk_data IS NOT NULL").withColumn("cedo", landed_before(cutoff))

    def total(group: str, early: bool) -> F.Column:
        counts = (F.col("grupo_conta") == group) & (F.col("cedo") | F.lit(not early))
        return F.sum(F.when(counts, F.col("vl_saldo_final")).otherwise(0)).cast(MONEY)

    sums = rows.groupBy("registro_ans", "trimestre_ref").agg(
        F.count_if("cedo").alias("linhas_antes"),
        *[total(group, early).alias(f"{name}_{when}") for group, name in ((REVENUE_GROUP, "receita"), (EXPENSE_GROUP, "despesa"))
          for when, early in (("antes", True), ("depois", False))])
    named = sums.join(dim_insurer.select("registro_ans", "nome_fantasia"), "registro_ans")
    # One row per insurer and quarter by now.
    published = F.max("linhas_antes").over(Window.partitionBy("trimestre_ref")) > 0
    known = F.col("linhas_antes") > 0
    changed = ~known | (F.col("receita_antes") != F.col("receita_depois")) | (F.col("despesa_antes") != F.col("despesa_depois"))
    ratios = named.withColumn("publicado", published).where(F.col("publicado") & changed).withColumns({
        "sinistralidade_antes": percent_rounded("despesa_antes", "receita_antes"),
        "sinistralidade_depois": percent_rounded("despesa_depois", "receita_depois")})
    before = {c: F.when(known, F.col(c)) for c in ("receita_antes", "despesa_antes", "sinistralidade_antes")}
    return ratios.withColumns(before).select(
        "registro_ans", "nome_fantasia", "trimestre_ref", "receita_antes", "receita_depois", "despesa_antes", "despesa_depois",
        "sinistralidade_antes", "sinistralidade_depois")


def missing_filings(star: Star) -> DataFrame:
    """Insurers with enrolled lives in a quarter for which others filed accounts
    and they did not, with their lives in its last month and the quarter they
    last filed for before it."""
    quarter = F.trunc("sk_data", "quarter").alias("inicio")
    filed = star.accept(star.ledger.groupBy("registro_ans", quarter).agg(F.lit(True).alias("entregue")))
    monthly = star.accept(star.enrollment.groupBy("registro_ans", "sk_data").agg(F.sum("qtd_beneficiarios").alias("v")))
    lives = monthly.groupBy("registro_ans", quarter).agg(
        F.sum("v").alias("total"), F.max_by("v", "sk_data").cast("long").alias("vidas"))
    # One row per insurer and quarter with lives or a filing.
    earlier = Window.partitionBy("registro_ans").orderBy("inicio").rowsBetween(Window.unboundedPreceding, -1)
    last_filed = F.max(F.when(F.col("entregue"), F.col("inicio"))).over(earlier)
    both = lives.join(filed, ["registro_ans", "inicio"], "full").withColumn("ultimo", last_filed)
    missing = both.where("entregue IS NULL AND total > 0").join(filed.select("inicio").distinct(), "inicio", "left_semi")
    return missing.join(star.dim_insurer.select("registro_ans", "nome_fantasia", "modalidade"), "registro_ans").select(
        "registro_ans", quarter_label("inicio").alias("trimestre_ref"), "nome_fantasia", "modalidade", "vidas",
        quarter_label("ultimo").alias("ultimo_trimestre"))


def member_turnover(enrollment: DataFrame, dim_insurer: DataFrame) -> DataFrame:
    """Joiners and leavers per insurer and month beside its lives, and the part
    of the change since the month before that they don't explain.

    ``enrollment`` holds delivered rows.
    """
    rows = enrollment.select(
        pad_registry_code("cd_operadora").alias("registro_ans"), parse_month_key("id_cmpt_movel").alias("sk_data"),
        *[parse_count(c).alias(name) for c, name in (
            ("qt_beneficiario_ativo", "vidas"), ("qt_beneficiario_aderido", "entradas"), ("qt_beneficiario_cancelado", "saidas"))])
    sums = rows.where("sk_data IS NOT NULL").groupBy("registro_ans", "sk_data").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("vidas", "entradas", "saidas")])
    by_month = Window.partitionBy("registro_ans").orderBy("sk_data")
    follows = F.lag("sk_data").over(by_month) == F.add_months("sk_data", -1)
    named = sums.join(dim_insurer.select("registro_ans", "nome_fantasia"), "registro_ans")
    return named.withColumn("vidas_anterior", F.when(follows, F.lag("vidas").over(by_month))).select(
        "registro_ans", "sk_data", "nome_fantasia", "vidas", "entradas", "saidas", "vidas_anterior",
        F.expr("vidas - vidas_anterior - entradas + saidas").alias("sem_explicacao"),
        percent_rounded("saidas", "vidas_anterior").alias("taxa_saida_pct"))
