"""The warehouse's two views and six dashboard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from healthmart import FOCUS_INSURER
from healthmart.functions.accounts import EXPENSE_GROUP, REVENUE_GROUP
from healthmart.functions.labels import FOCUS_LABEL, MARKET_LABEL, brand_group, display_name, focus_tag
from healthmart.functions.numbers import percent_rounded
from healthmart.plans.model import Star
from healthmart.sources.calendar import month_name
from healthmart.session import checkpointed

MONEY = "decimal(38,2)"


def revenue_expense(zero_when_none: bool = True) -> list[F.Column]:
    """Assistance revenue and expense sums of ledger rows.

    With ``zero_when_none`` a group without such rows sums to 0 (the SQL
    views' rule); otherwise to NULL (the dashboard measures' rule).
    """
    def total(group: str) -> F.Column:
        v = F.when(F.col("grupo_conta") == group, F.col("vl_saldo_final"))
        return F.sum(v.otherwise(0) if zero_when_none else v)
    return [total(REVENUE_GROUP).alias("receita"), total(EXPENSE_GROUP).alias("despesa")]


def insurer_quarter_totals(star: Star, ledger: DataFrame | None = None) -> DataFrame:
    """Revenue and expense per accepted insurer and quarter, 0 when none."""
    ledger = star.ledger if ledger is None else ledger
    sums = ledger.groupBy("registro_ans", F.year("sk_data").alias("ano"),
                          F.quarter("sk_data").alias("trimestre")).agg(*revenue_expense())
    label = F.concat(F.col("trimestre").cast("string"), F.lit("T"),
                     F.lpad(F.col("ano").cast("string"), 4, "0"))
    return star.accept(sums).withColumn("trimestre_ref", label)


def _insurer_attributes(star: Star) -> DataFrame:
    return star.dim_insurer.select(
        "registro_ans", "nome_fantasia", "razao_social", "modalidade",
        F.col("uf").alias("uf_operadora"))


def loss_ratio_view(star: Star) -> DataFrame:
    """Revenue, expense and loss ratio (rounded once) per insurer and quarter."""
    t = insurer_quarter_totals(star).join(_insurer_attributes(star), "registro_ans")
    return t.select(
        "registro_ans", "nome_fantasia", "modalidade", "uf_operadora",
        F.col("ano").cast("int"), F.col("trimestre").cast("int"), "trimestre_ref",
        F.col("receita").cast(MONEY).alias("receita_eventos"),
        F.col("despesa").cast(MONEY).alias("despesa_assistencial"),
        percent_rounded("despesa", "receita").alias("sinistralidade_pct"))


def market_share_view(star: Star) -> DataFrame:
    """Each insurer's share of lives within its year, month and member state
    (a NULL state is its own market)."""
    lives = star.enrollment.groupBy(
        F.year("sk_data").alias("ano"), F.month("sk_data").alias("mes"), "uf",
        "registro_ans").agg(F.sum("qtd_beneficiarios").cast("long").alias("total_vidas"))
    named = lives.join(star.dim_insurer.select("registro_ans", "modalidade", "nome_fantasia"),
                       "registro_ans")
    market = F.sum("total_vidas").over(Window.partitionBy("ano", "mes", "uf"))
    out = named.withColumn("total_vidas_mercado", market.cast("long"))
    return out.select(
        F.col("ano").cast("int"), F.col("mes").cast("int"), "uf", "modalidade",
        "nome_fantasia", "registro_ans", "total_vidas", "total_vidas_mercado",
        percent_rounded("total_vidas", "total_vidas_mercado").alias("market_share_pct"))


def lives_by_state(star: Star, focus: str = FOCUS_INSURER) -> DataFrame:
    """Lives and focus lives per member state and month; the share's
    denominator is all lives of every state and month.  Lives descending."""
    lives = star.accept(star.enrollment.where(F.col("uf").isNotNull()).groupBy(
        "uf", F.year("sk_data").alias("ano"), F.month("sk_data").alias("mes"),
        "registro_ans").agg(F.sum("qtd_beneficiarios").alias("v")))
    by_state = lives.groupBy("uf", "ano", "mes").agg(
        F.sum("v").cast("long").alias("total_vidas"),
        F.sum(F.when(F.col("registro_ans") == focus, F.col("v")).otherwise(0))
        .cast("long").alias("vidas_destaque"))
    # The grand total spans every state-month row; the input here is one
    # row per state and month, so an unpartitioned window is small.
    total = F.sum("total_vidas").over(Window.partitionBy()).cast("long")
    out = by_state.withColumn("total_mercado", total)
    return out.select(
        "uf", "total_vidas", "total_mercado",
        percent_rounded("total_vidas", "total_mercado").alias("pct_mercado"),
        "vidas_destaque", F.col("ano").cast("int"), F.col("mes").cast("int"),
    ).orderBy(F.desc("total_vidas"), "uf", "ano", "mes")


def share_by_brand_group(star: Star, brand: str = "sanacoop",
                         brand_label: str = "Sanacoop") -> DataFrame:
    """Share of lives by insurer type and brand group within year and state."""
    lives = star.enrollment.where(F.col("uf").isNotNull()).groupBy(
        F.year("sk_data").alias("ano"), "uf", "registro_ans").agg(
        F.sum("qtd_beneficiarios").alias("v"))
    named = lives.join(star.dim_insurer.select("registro_ans", "modalidade", "nome_fantasia"),
                       "registro_ans")
    grouped = named.groupBy(
        "modalidade",
        brand_group("nome_fantasia", "modalidade", brand, brand_label).alias("grupo_modalidade"),
        "ano", "uf").agg(F.sum("v").cast("long").alias("total_vidas"))
    market = F.sum("total_vidas").over(Window.partitionBy("ano", "uf")).cast("long")
    return grouped.withColumn("_mercado", market).select(
        "modalidade", "grupo_modalidade", F.col("ano").cast("int"), "uf", "total_vidas",
        percent_rounded("total_vidas", "_mercado").alias("market_share_pct"),
    ).orderBy(F.desc("total_vidas"), "ano", "uf", "modalidade", "grupo_modalidade")


def enrollment_base(star: Star, focus: str = FOCUS_INSURER,
                    focus_label: str = FOCUS_LABEL) -> DataFrame:
    """Lives per month, member state, contract type and insurer, tagging the
    focus insurer; by year, month, then lives descending."""
    lives = star.enrollment.where(F.col("uf").isNotNull()).groupBy(
        F.year("sk_data").alias("ano"), F.month("sk_data").alias("mes"), "uf",
        "tipo_contratacao", "registro_ans").agg(
        F.sum("qtd_beneficiarios").cast("long").alias("total_vidas"))
    named = lives.join(star.dim_insurer.select("registro_ans", "nome_fantasia", "modalidade"),
                       "registro_ans")
    return named.select(
        F.col("ano").cast("int"), F.col("mes").cast("int"),
        month_name(F.col("mes")).alias("nome_mes"), "uf", "tipo_contratacao",
        "nome_fantasia", "modalidade", "registro_ans",
        focus_tag("registro_ans", focus, focus_label, MARKET_LABEL).alias("destaque"),
        "total_vidas",
    ).orderBy("ano", "mes", F.desc("total_vidas"), "uf", "registro_ans",
              F.asc_nulls_first("tipo_contratacao"))


def revenue_vs_expense(star: Star, focus: str = FOCUS_INSURER,
                       focus_label: str = FOCUS_LABEL) -> DataFrame:
    """Revenue, expense, loss ratio and result per insurer and quarter;
    revenue descending."""
    t = insurer_quarter_totals(star).join(_insurer_attributes(star), "registro_ans")
    return t.select(
        "registro_ans", display_name("nome_fantasia", "razao_social").alias("nome_operadora"),
        "modalidade", "uf_operadora", "trimestre_ref", F.col("ano").cast("int"),
        F.col("trimestre").cast("int"),
        focus_tag("registro_ans", focus, focus_label, MARKET_LABEL).alias("destaque"),
        F.col("receita").cast(MONEY).alias("receita_assistencial"),
        F.col("despesa").cast(MONEY).alias("despesa_assistencial"),
        percent_rounded("despesa", "receita").alias("sinistralidade_pct"),
        (F.col("receita") - F.col("despesa")).cast(MONEY).alias("resultado_assistencial"),
    ).orderBy(F.desc("receita_assistencial"), "registro_ans", "trimestre_ref")


BEST_LABEL, WORST_LABEL, OTHER_LABEL = "Top 10 Lucrativas", "Top 10 Prejuízo", "Outras"


def best_and_worst(star: Star, focus: str = FOCUS_INSURER, focus_label: str = FOCUS_LABEL,
                   n: int = 10) -> DataFrame:
    """The n best and n worst insurers by assistance result over all
    quarters, among insurers with revenue.

    Each list is a top-n (a partial top-n per partition, then a merge), not
    a global ranking.  An insurer's rank from the other end is the number
    of ranked insurers + 1 minus its rank, since the orders are exact
    reverses (ties by code).
    """
    sums = star.accept(star.ledger.groupBy("registro_ans").agg(*revenue_expense()))
    # One row per insurer, read four times below: materialise it once.
    ranked = checkpointed(sums.where(F.col("receita") > 0)
                          .withColumn("resultado", F.col("receita") - F.col("despesa")))
    total = ranked.count()
    best_order = [F.desc("resultado"), F.asc("registro_ans")]
    worst_order = [F.asc("resultado"), F.desc("registro_ans")]
    best = ranked.orderBy(*best_order).limit(n).withColumn(
        "rank_lucrativo", F.row_number().over(Window.orderBy(*best_order)))
    worst = ranked.orderBy(*worst_order).limit(n).withColumn(
        "rank_prejuizo", F.row_number().over(Window.orderBy(*worst_order)))
    both = best.select("registro_ans", "rank_lucrativo").join(
        worst.select("registro_ans", "rank_prejuizo"), "registro_ans", "full")
    picked = both.join(ranked, "registro_ans").withColumns({
        "rank_lucrativo": F.coalesce("rank_lucrativo", F.lit(total + 1) - F.col("rank_prejuizo")),
        "rank_prejuizo": F.coalesce("rank_prejuizo", F.lit(total + 1) - F.col("rank_lucrativo")),
    })
    out = picked.join(_insurer_attributes(star), "registro_ans").select(
        "registro_ans", display_name("nome_fantasia", "razao_social").alias("nome_operadora"),
        "modalidade", "uf_operadora",
        F.col("receita").cast(MONEY).alias("receita"),
        F.col("despesa").cast(MONEY).alias("despesa"),
        F.col("resultado").cast(MONEY).alias("resultado"),
        F.col("rank_lucrativo").cast("int"), F.col("rank_prejuizo").cast("int"),
        F.when(F.col("rank_lucrativo") <= n, BEST_LABEL).otherwise(WORST_LABEL)
        .alias("categoria"),
        focus_tag("registro_ans", focus, focus_label, OTHER_LABEL).alias("destaque"),
    ).orderBy(F.desc("resultado"), "registro_ans")
    return out


def focus_loss_ratio_card(star: Star, focus: str = FOCUS_INSURER) -> DataFrame:
    """The focus insurer's revenue, expense, loss ratio and health flag per
    quarter, by year and quarter."""
    ledger = star.ledger.where(F.col("registro_ans") == focus)
    t = insurer_quarter_totals(star, ledger).join(
        star.dim_insurer.where(F.col("registro_ans") == focus).select(
            "registro_ans", "nome_fantasia", "razao_social", "uf"), "registro_ans")
    r, d = F.col("receita"), F.col("despesa")
    # ratio = 100 * d / r <= 90, compared exactly: 100 d <= 90 r when r > 0,
    # and the reverse when r < 0.
    healthy = F.when(r > 0, d * 100 <= r * 90).when(r < 0, d * 100 >= r * 90)
    return t.select(
        "registro_ans", display_name("nome_fantasia", "razao_social").alias("nome_operadora"),
        "uf", "trimestre_ref", F.col("ano").cast("int"), F.col("trimestre").cast("int"),
        r.cast(MONEY).alias("receita"), d.cast(MONEY).alias("despesa"),
        percent_rounded("despesa", "receita").alias("sinistralidade_pct"),
        F.when(F.coalesce(healthy, F.lit(False)), 1).otherwise(0).cast("int")
        .alias("flag_saudavel"),
    ).orderBy("ano", "trimestre")
