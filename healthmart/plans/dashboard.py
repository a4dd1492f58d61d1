"""Dashboard measures and breakdowns: cards under slicers, rankings and
market breakdowns, each an aggregate over the star."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from healthmart import FOCUS_INSURER
from healthmart.functions.labels import (
    FOCUS_LABEL,
    GAUGE_MAX,
    GAUGE_MIN,
    GAUGE_TARGET,
    MARKET_LABEL,
    ratio_status,
)
from healthmart.functions.numbers import percent_rounded, percent_unrounded
from healthmart.plans.model import Star
from healthmart.plans.reports import MONEY, insurer_quarter_totals, market_share_view, revenue_expense
from healthmart.session import checkpointed


def _lives(df: DataFrame, *by) -> DataFrame:
    return df.groupBy(*by).agg(F.sum("qtd_beneficiarios").alias("v"),
                               F.count(F.lit(1)).alias("n"))


def _positions(df: DataFrame, order: list, n: int) -> DataFrame:
    """Top n rows in ``order`` numbered 1..n (a partial top-n per partition,
    then a merge; the numbering window sees at most n rows)."""
    return df.orderBy(*order).limit(n).withColumn(
        "posicao", F.row_number().over(Window.orderBy(*order)).cast("int"))


def market_kpis(star: Star, ano: int | None = None, mes: int | None = None,
                uf: str | None = None, tipo_contratacao: str | None = None,
                modalidade: str | None = None, focus: str = FOCUS_INSURER,
                fallback: float | None = None) -> DataFrame:
    """Total lives, focus lives, focus share and active insurers under
    optional slicers; exactly one row."""
    e = star.enrollment
    for col, value in (("uf", uf), ("tipo_contratacao", tipo_contratacao)):
        if value is not None:
            e = e.where(F.col(col) == value)
    if ano is not None:
        e = e.where(F.year("sk_data") == ano)
    if mes is not None:
        e = e.where(F.month("sk_data") == mes)
    per_insurer = _lives(e, "registro_ans").join(
        star.dim_insurer.select("registro_ans", "modalidade"), "registro_ans")
    if modalidade is not None:
        per_insurer = per_insurer.where(F.col("modalidade") == modalidade)
    card = per_insurer.agg(
        F.sum("v").cast("long").alias("total_vidas"),
        F.sum(F.when(F.col("registro_ans") == focus, F.col("v"))).cast("long")
        .alias("vidas_destaque"),
        F.count(F.lit(1)).cast("long").alias("operadoras_ativas"))
    share = F.coalesce(percent_unrounded("vidas_destaque", "total_vidas"),
                       F.lit(fallback).cast("double"))
    return card.select("total_vidas", "vidas_destaque", share.alias("share_destaque_pct"),
                       "operadoras_ativas")


def financial_kpis(star: Star, ano: int | None = None, trimestre: int | None = None,
                   modalidade: str | None = None, focus: str = FOCUS_INSURER) -> DataFrame:
    """Revenue, expense, ratio, result and status for the market and the
    focus insurer (two rows), with the gauge's target and scale."""
    led = star.ledger
    if ano is not None:
        led = led.where(F.year("sk_data") == ano)
    if trimestre is not None:
        led = led.where(F.quarter("sk_data") == trimestre)
    per_insurer = led.groupBy("registro_ans").agg(*revenue_expense(zero_when_none=False)).join(
        star.dim_insurer.select("registro_ans", "modalidade"), "registro_ans")
    if modalidade is not None:
        per_insurer = per_insurer.where(F.col("modalidade") == modalidade)
    is_focus = F.col("registro_ans") == focus
    sums = per_insurer.agg(
        F.sum("receita").alias("r_m"), F.sum("despesa").alias("d_m"),
        F.sum(F.when(is_focus, F.col("receita"))).alias("r_f"),
        F.sum(F.when(is_focus, F.col("despesa"))).alias("d_f"))
    rows = sums.select(F.explode(F.array(
        F.struct(F.lit(MARKET_LABEL).alias("escopo"), F.col("r_m").alias("receita"),
                 F.col("d_m").alias("despesa")),
        F.struct(F.lit(FOCUS_LABEL).alias("escopo"), F.col("r_f").alias("receita"),
                 F.col("d_f").alias("despesa")))).alias("s")).select("s.*")
    ratio = percent_unrounded("despesa", "receita")
    status, colour = ratio_status(ratio)
    r, d = F.col("receita"), F.col("despesa")
    result = F.when(r.isNull() & d.isNull(), F.lit(None)).otherwise(
        F.coalesce(r, F.lit(0)) - F.coalesce(d, F.lit(0)))
    return rows.select(
        "escopo", r.cast(MONEY).alias("receita"), d.cast(MONEY).alias("despesa"),
        ratio.alias("sinistralidade_pct"), result.cast(MONEY).alias("resultado"),
        status.alias("status"), colour.alias("cor"),
        F.lit(GAUGE_TARGET).alias("meta"), F.lit(GAUGE_MIN).alias("escala_min"),
        F.lit(GAUGE_MAX).alias("escala_max"))


def lives_breakdown(star: Star) -> DataFrame:
    """Lives by insurer type, by member state and by the insurer's own
    state, computed in one pass: each row is fanned out to its three
    (dimension, value) pairs and aggregated once."""
    per = _lives(star.enrollment, "registro_ans", "uf").join(
        star.dim_insurer.select("registro_ans", "modalidade",
                                F.col("uf").alias("uf_operadora")), "registro_ans")
    fanned = per.select("v", F.explode(F.array(
        F.struct(F.lit("modalidade").alias("dimensao"), F.col("modalidade").alias("valor")),
        F.struct(F.lit("uf_membro").alias("dimensao"), F.col("uf").alias("valor")),
        F.struct(F.lit("uf_operadora").alias("dimensao"),
                 F.col("uf_operadora").alias("valor")))).alias("d"))
    return fanned.groupBy("d.dimensao", "d.valor").agg(
        F.sum("v").cast("long").alias("total_vidas"))


def _lives_by_trade_name(star: Star) -> DataFrame:
    return (_lives(star.enrollment, "registro_ans")
            .join(star.dim_insurer.where(F.col("nome_fantasia").isNotNull())
                  .select("registro_ans", "nome_fantasia"), "registro_ans")
            .groupBy("nome_fantasia").agg(F.sum("v").cast("long").alias("total_vidas")))


def top_insurers_by_lives(star: Star, n: int = 10) -> DataFrame:
    """The n trade names with the most lives (ties by name)."""
    top = _positions(_lives_by_trade_name(star), [F.desc("total_vidas"), "nome_fantasia"], n)
    return top.select("posicao", "nome_fantasia", "total_vidas")


def peer_comparison(star: Star, modalidade: str = "Cooperativa Médica") -> DataFrame:
    """Insurers of one type side by side by lives."""
    peers = star.dim_insurer.where(F.col("modalidade") == modalidade).select(
        "registro_ans", "nome_fantasia")
    return _lives(star.enrollment, "registro_ans").join(peers, "registro_ans").select(
        "registro_ans", "nome_fantasia", F.col("v").cast("long").alias("total_vidas"))


def monthly_lives(star: Star) -> DataFrame:
    """Total lives per year and month."""
    per = star.accept(_lives(star.enrollment, "sk_data", "registro_ans"))
    return per.groupBy(F.year("sk_data").cast("int").alias("ano"),
                       F.month("sk_data").cast("int").alias("mes")).agg(
        F.sum("v").cast("long").alias("total_vidas")).orderBy("ano", "mes")


def lives_lost(star: Star, antes: dt.date = dt.date(2025, 11, 1),
               depois: dt.date = dt.date(2025, 12, 1), n: int = 10) -> DataFrame:
    """The n insurers whose lives fell most between two months."""
    e = star.enrollment.where(F.col("sk_data").isin(antes, depois))
    v = F.col("qtd_beneficiarios")
    per = e.groupBy("registro_ans").agg(
        F.sum(F.when(F.col("sk_data") == F.lit(antes), v).otherwise(0)).cast("long")
        .alias("vidas_antes"),
        F.sum(F.when(F.col("sk_data") == F.lit(depois), v).otherwise(0)).cast("long")
        .alias("vidas_depois"))
    fell = (per.join(star.dim_insurer.select("registro_ans", "nome_fantasia"), "registro_ans")
            .withColumn("variacao", F.col("vidas_depois") - F.col("vidas_antes"))
            .where(F.col("variacao") < 0))
    top = _positions(fell, [F.asc("variacao"), F.asc("registro_ans")], n)
    return top.select("posicao", "registro_ans", "nome_fantasia", "vidas_antes",
                      "vidas_depois", "variacao")


def financial_leaderboards(star: Star, n: int = 10) -> DataFrame:
    """By trade name: top n by revenue, top n and bottom n by result."""
    per = (star.ledger.groupBy("registro_ans").agg(*revenue_expense(zero_when_none=False))
           .join(star.dim_insurer.where(F.col("nome_fantasia").isNotNull())
                 .select("registro_ans", "nome_fantasia"), "registro_ans")
           .groupBy("nome_fantasia").agg(F.sum("receita").alias("receita"),
                                         F.sum("despesa").alias("despesa")))
    r, d = F.col("receita"), F.col("despesa")
    per = checkpointed(per.select(
        "nome_fantasia", r.cast(MONEY).alias("receita"), d.cast(MONEY).alias("despesa"),
        percent_unrounded("despesa", "receita").alias("sinistralidade_pct"),
        F.when(r.isNull() & d.isNull(), F.lit(None))
        .otherwise(F.coalesce(r, F.lit(0)) - F.coalesce(d, F.lit(0))).cast(MONEY)
        .alias("resultado")))
    lists = [
        ("receita", per.where(r.isNotNull()), [F.desc("receita"), "nome_fantasia"]),
        ("lucro", per.where(F.col("resultado").isNotNull()),
         [F.desc("resultado"), "nome_fantasia"]),
        ("prejuizo", per.where(F.col("resultado").isNotNull()),
         [F.asc("resultado"), "nome_fantasia"]),
    ]
    out = None
    for name, df, order in lists:
        part = _positions(df, order, n).select(
            F.lit(name).alias("lista"), "posicao", "nome_fantasia", "receita", "despesa",
            "sinistralidade_pct", "resultado")
        out = part if out is None else out.unionByName(part)
    return out


def lives_by_plan_attributes(star: Star) -> DataFrame:
    """Lives and rows by the plan's segment, contract type and co-payment
    flag; rows whose plan is unknown form the all-NULL group."""
    per_plan = star.accept(_lives(star.enrollment, "registro_ans", "cd_produto"))
    plans = star.dim_plan.select("registro_ans", "cd_produto", "segmentacao",
                                 F.col("tipo_contratacao").alias("tipo_contratacao_plano"),
                                 "coparticipacao")
    joined = per_plan.join(plans, ["registro_ans", "cd_produto"], "left")
    return joined.groupBy("segmentacao", "tipo_contratacao_plano", "coparticipacao").agg(
        F.sum("v").cast("long").alias("total_vidas"), F.sum("n").cast("long").alias("linhas"))


def lives_by_age_band_sex(star: Star) -> DataFrame:
    """Lives per month, member state, age band and sex."""
    keys = [F.year("sk_data").alias("ano"), F.month("sk_data").alias("mes"), "uf",
            "faixa_etaria", "sexo"]
    per = star.accept(star.enrollment.groupBy(*keys, "registro_ans").agg(
        F.sum("qtd_beneficiarios").alias("v")))
    return per.groupBy(F.col("ano").cast("int").alias("ano"),
                       F.col("mes").cast("int").alias("mes"), "uf", "faixa_etaria",
                       "sexo").agg(F.sum("v").cast("long").alias("total_vidas"))


def state_market_leaders(star: Star) -> DataFrame:
    """The insurer with the most lives per member state and month (ties by
    code), with its share.  An aggregate (``min_by``) picks the leader, so a
    state-month with many insurers is reduced map-side."""
    shares = market_share_view(star).where(F.col("uf").isNotNull())
    best = F.min_by(F.struct("registro_ans", "nome_fantasia", "total_vidas",
                             "total_vidas_mercado", "market_share_pct"),
                    F.struct(-F.col("total_vidas"), F.col("registro_ans")))
    return shares.groupBy("ano", "mes", "uf").agg(best.alias("l")).select(
        "ano", "mes", "uf", "l.registro_ans", "l.nome_fantasia", "l.total_vidas",
        "l.total_vidas_mercado", "l.market_share_pct")


def loss_ratio_by_type(star: Star) -> DataFrame:
    """Revenue, expense and loss ratio per insurer type and quarter."""
    t = insurer_quarter_totals(star).join(
        star.dim_insurer.select("registro_ans", "modalidade"), "registro_ans")
    g = t.groupBy("modalidade", "trimestre_ref").agg(
        F.sum("receita").alias("receita"), F.sum("despesa").alias("despesa"),
        F.count(F.lit(1)).cast("long").alias("operadoras"))
    return g.select("modalidade", "trimestre_ref", F.col("receita").cast(MONEY),
                    F.col("despesa").cast(MONEY),
                    percent_rounded("despesa", "receita").alias("sinistralidade_pct"),
                    "operadoras")


def ledger_group_totals(star: Star) -> DataFrame:
    """Rows, opening and closing balances and insurers per account group
    and quarter."""
    per = star.accept(star.ledger.groupBy("trimestre_ref", "grupo_conta", "registro_ans").agg(
        F.count(F.lit(1)).alias("n"), F.sum("vl_saldo_inicial").alias("si"),
        F.sum("vl_saldo_final").alias("sf")))
    return per.groupBy("trimestre_ref", "grupo_conta").agg(
        F.sum("n").cast("long").alias("linhas"),
        F.sum("si").cast(MONEY).alias("saldo_inicial"),
        F.sum("sf").cast(MONEY).alias("saldo_final"),
        F.count(F.lit(1)).cast("long").alias("operadoras"))


def focus_share_by_month(star: Star, focus: str = FOCUS_INSURER) -> DataFrame:
    """The focus insurer's lives and share of all lives per month."""
    per = star.accept(_lives(star.enrollment, "sk_data", "registro_ans"))
    g = per.groupBy(F.year("sk_data").cast("int").alias("ano"),
                    F.month("sk_data").cast("int").alias("mes")).agg(
        F.sum("v").cast("long").alias("total_vidas"),
        F.sum(F.when(F.col("registro_ans") == focus, F.col("v")).otherwise(0)).cast("long")
        .alias("vidas_destaque"))
    return g.select("ano", "mes", "total_vidas", "vidas_destaque",
                    percent_rounded("vidas_destaque", "total_vidas").alias("share_pct")
                    ).orderBy("ano", "mes")


def insurer_scorecard(star: Star, mes: dt.date = dt.date(2025, 12, 1),
                      trimestre: str = "4T2025") -> DataFrame:
    """One row per insurer: lives in a month beside revenue, expense and
    loss ratio in a quarter (NULL where it has none)."""
    lives = star.enrollment.where(F.col("sk_data") == F.lit(mes)).groupBy("registro_ans").agg(
        F.sum("qtd_beneficiarios").cast("long").alias("vidas"))
    quarter = star.ledger.where(F.col("trimestre_ref") == trimestre)
    money = insurer_quarter_totals(star, quarter).select(
        "registro_ans", F.col("receita").cast(MONEY).alias("receita"),
        F.col("despesa").cast(MONEY).alias("despesa"),
        percent_rounded("despesa", "receita").alias("sinistralidade_pct"))
    dim = star.dim_insurer.select("registro_ans", "nome_fantasia", "modalidade",
                                  F.col("uf").alias("uf_operadora"))
    return (dim.join(lives, "registro_ans", "left").join(money, "registro_ans", "left")
            .select("registro_ans", "nome_fantasia", "modalidade", "uf_operadora", "vidas",
                    "receita", "despesa", "sinistralidade_pct"))


def loss_ratio_trend(star: Star) -> DataFrame:
    """Each insurer's loss ratio per quarter beside its ratio in the
    calendar quarter before (NULL when that quarter has no accepted rows),
    and the change in percentage points.

    The window runs over one row per insurer and quarter, partitioned by
    insurer, so each window partition holds only that insurer's quarters.
    """
    t = insurer_quarter_totals(star).withColumn(
        "sinistralidade_pct", percent_rounded("despesa", "receita"))
    q = F.col("ano") * 4 + F.col("trimestre")
    by_insurer = Window.partitionBy("registro_ans").orderBy(q)
    prev_q = F.lag(q).over(by_insurer)
    prev_ratio = F.when(prev_q == q - 1, F.lag("sinistralidade_pct").over(by_insurer))
    out = t.withColumn("sinistralidade_anterior_pct", prev_ratio).join(
        star.dim_insurer.select("registro_ans", "nome_fantasia"), "registro_ans")
    return out.select(
        "registro_ans", "nome_fantasia", "trimestre_ref", F.col("ano").cast("int"),
        F.col("trimestre").cast("int"), "sinistralidade_pct", "sinistralidade_anterior_pct",
        (F.col("sinistralidade_pct") - F.col("sinistralidade_anterior_pct")).cast(MONEY)
        .alias("variacao_pp"))


def lives_by_contract_type(star: Star) -> DataFrame:
    """Lives per month and the fact's own contract-type text (compared
    exactly; NULL is a value)."""
    per = star.accept(star.enrollment.groupBy(
        F.year("sk_data").alias("ano"), F.month("sk_data").alias("mes"), "tipo_contratacao",
        "registro_ans").agg(F.sum("qtd_beneficiarios").alias("v")))
    return per.groupBy(F.col("ano").cast("int").alias("ano"),
                       F.col("mes").cast("int").alias("mes"), "tipo_contratacao").agg(
        F.sum("v").cast("long").alias("total_vidas"))
