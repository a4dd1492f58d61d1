"""Report ordering and dashboard slicers, checked against brute-force
computations over the accepted rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from healthmart.plans import dashboard, reports
from healthmart.plans.model import Star
from healthmart.sources.raw import read_sources


@pytest.fixture(scope="module")
def star(spark, small):
    return Star.from_sources(read_sources(spark, small))


def test_reports_are_ordered(star):
    by_state = [r["total_vidas"] for r in reports.lives_by_state(star).collect()]
    assert by_state == sorted(by_state, reverse=True)
    base = [(r["ano"], r["mes"], -r["total_vidas"]) for r in reports.enrollment_base(star).collect()]
    assert base == sorted(base)
    revenue = [r["receita_assistencial"] for r in reports.revenue_vs_expense(star).collect()]
    assert revenue == sorted(revenue, reverse=True)
    card = [(r["ano"], r["trimestre"]) for r in reports.focus_loss_ratio_card(star).collect()]
    assert card == sorted(card)
    best = [r["resultado"] for r in reports.best_and_worst(star).collect()]
    assert best == sorted(best, reverse=True)


def test_market_kpis_slicers(star):
    rows = star.accepted_enrollment().join(
        star.dim_insurer.select("registro_ans", "modalidade"), "registro_ans")
    kept = rows.where((F.year("sk_data") == 2025) & (F.month("sk_data") == 6)
                      & (F.col("uf") == "CE") & (F.col("modalidade") == "Cooperativa Médica"))
    total = kept.agg(F.sum("qtd_beneficiarios")).first()[0]
    focus = kept.where(F.col("registro_ans") == "000300").agg(
        F.sum("qtd_beneficiarios")).first()[0]
    insurers = kept.select("registro_ans").distinct().count()
    card = dashboard.market_kpis(star, ano=2025, mes=6, uf="CE",
                                 modalidade="Cooperativa Médica").first()
    assert (card["total_vidas"], card["vidas_destaque"], card["operadoras_ativas"]) == (
        total, focus, insurers)
    if total and focus is not None:
        assert card["share_destaque_pct"] == pytest.approx(100.0 * focus / total)
    else:
        assert card["share_destaque_pct"] is None


def test_market_kpis_empty_slice_uses_fallback(star):
    card = dashboard.market_kpis(star, uf="ZZ", fallback=0.0).first()
    assert (card["total_vidas"], card["vidas_destaque"], card["share_destaque_pct"],
            card["operadoras_ativas"]) == (None, None, 0.0, 0)


def test_financial_kpis_slicers(star):
    ledger = star.accepted_ledger().join(
        star.dim_insurer.select("registro_ans", "modalidade"), "registro_ans").where(
        (F.year("sk_data") == 2025) & (F.quarter("sk_data") == 3))
    rev = ledger.where(F.col("grupo_conta") == "RECEITA_EVENTOS").agg(
        F.sum("vl_saldo_final")).first()[0]
    exp = ledger.where(F.col("grupo_conta") == "DESPESA_ASSISTENCIAL").agg(
        F.sum("vl_saldo_final")).first()[0]
    rows = {r["escopo"]: r for r in dashboard.financial_kpis(star, ano=2025, trimestre=3).collect()}
    market = rows["Mercado"]
    assert (market["receita"], market["despesa"]) == (rev, exp)
    assert market["resultado"] == rev - exp
    ratio = float(exp) * 100 / float(rev)
    assert market["sinistralidade_pct"] == pytest.approx(ratio)
    expected = "CRÍTICO" if ratio > 90 else "ATENÇÃO" if ratio > 75 else "OK"
    assert market["status"] == expected
    assert (market["meta"], market["escala_min"], market["escala_max"]) == (90, 0, 150)


def test_lives_lost_counts_absent_month_as_zero(star):
    rows = dashboard.lives_lost(star, dt.date(2025, 11, 1), dt.date(2025, 12, 1)).collect()
    assert all(r["variacao"] == r["vidas_depois"] - r["vidas_antes"] < 0 for r in rows)
    assert [r["posicao"] for r in rows] == list(range(1, len(rows) + 1))
