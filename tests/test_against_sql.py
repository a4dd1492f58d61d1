"""Every job with a DuckDB statement returns that statement's rows
(compared as multisets), on the small tables and on the odd ones."""

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from healthmart import jobs
from healthmart.operators import checks_sql, cleaning_sql
from healthmart.plans import loads_sql, reports_sql, reviews_sql

CASES = {
    "clean_insurer_registry": (jobs.clean_insurer_registry, cleaning_sql.CLEAN_INSURER_REGISTRY_SQL),
    "clean_plan_catalog": (jobs.clean_plan_catalog, cleaning_sql.CLEAN_PLAN_CATALOG_SQL),
    "clean_enrollment_rows": (jobs.clean_enrollment_rows, cleaning_sql.CLEAN_ENROLLMENT_ROWS_SQL),
    "clean_ledger_rows": (jobs.clean_ledger_rows, cleaning_sql.CLEAN_LEDGER_ROWS_SQL),
    "classify_accounts": (jobs.classify_accounts, cleaning_sql.CLASSIFY_ACCOUNTS_SQL),
    "parse_money": (jobs.parse_money_values, cleaning_sql.PARSE_MONEY_SQL),
    "parse_counts": (jobs.parse_count_values, cleaning_sql.PARSE_COUNTS_SQL),
    "parse_dates": (jobs.parse_date_values, cleaning_sql.PARSE_DATES_SQL),
    "parse_month_key": (jobs.parse_month_values, cleaning_sql.PARSE_MONTH_KEY_SQL),
    "upsert_insurer_delivery": (jobs.upsert_insurer_delivery,
                                cleaning_sql.UPSERT_INSURER_DELIVERY_SQL),
    "insert_new_insurers": (jobs.insert_new_insurers, cleaning_sql.INSERT_NEW_INSURERS_SQL),
    "assign_surrogate_keys": (jobs.assign_surrogate_keys, cleaning_sql.ASSIGN_SURROGATE_KEYS_SQL),
    "loss_ratio_view": (jobs.loss_ratio_view, reports_sql.LOSS_RATIO_VIEW_SQL),
    "market_share_view": (jobs.market_share_view, reports_sql.MARKET_SHARE_VIEW_SQL),
    "lives_by_state": (jobs.lives_by_state, reports_sql.LIVES_BY_STATE_SQL),
    "share_by_brand_group": (jobs.share_by_brand_group, reports_sql.SHARE_BY_BRAND_GROUP_SQL),
    "enrollment_base": (jobs.enrollment_base, reports_sql.ENROLLMENT_BASE_SQL),
    "revenue_vs_expense": (jobs.revenue_vs_expense, reports_sql.REVENUE_VS_EXPENSE_SQL),
    "best_and_worst": (jobs.best_and_worst, reports_sql.BEST_AND_WORST_SQL),
    "focus_loss_ratio_card": (jobs.focus_loss_ratio_card, reports_sql.FOCUS_LOSS_RATIO_CARD_SQL),
    "market_kpis": (jobs.market_kpis, reports_sql.MARKET_KPIS_SQL),
    "financial_kpis": (jobs.financial_kpis, reports_sql.FINANCIAL_KPIS_SQL),
    "lives_breakdown": (jobs.lives_breakdown, reports_sql.LIVES_BREAKDOWN_SQL),
    "top_insurers_by_lives": (jobs.top_insurers_by_lives, reports_sql.TOP_INSURERS_BY_LIVES_SQL),
    "peer_comparison": (jobs.peer_comparison, reports_sql.PEER_COMPARISON_SQL),
    "monthly_lives": (jobs.monthly_lives, reports_sql.MONTHLY_LIVES_SQL),
    "lives_lost": (jobs.lives_lost, reports_sql.LIVES_LOST_SQL),
    "financial_leaderboards": (jobs.financial_leaderboards,
                               reports_sql.FINANCIAL_LEADERBOARDS_SQL),
    "lives_by_plan_attributes": (jobs.lives_by_plan_attributes,
                                 reports_sql.LIVES_BY_PLAN_ATTRIBUTES_SQL),
    "lives_by_age_band_sex": (jobs.lives_by_age_band_sex, reports_sql.LIVES_BY_AGE_BAND_SEX_SQL),
    "state_market_leaders": (jobs.state_market_leaders, reports_sql.STATE_MARKET_LEADERS_SQL),
    "loss_ratio_by_type": (jobs.loss_ratio_by_type, reports_sql.LOSS_RATIO_BY_TYPE_SQL),
    "ledger_group_totals": (jobs.ledger_group_totals, reports_sql.LEDGER_GROUP_TOTALS_SQL),
    "focus_share_by_month": (jobs.focus_share_by_month, reports_sql.FOCUS_SHARE_BY_MONTH_SQL),
    "insurer_scorecard": (jobs.insurer_scorecard, reports_sql.INSURER_SCORECARD_SQL),
    "unmatched_insurer_codes": (jobs.unmatched_insurer_codes,
                                reports_sql.UNMATCHED_INSURER_CODES_SQL),
    "unmatched_plan_codes": (jobs.unmatched_plan_codes, reports_sql.UNMATCHED_PLAN_CODES_SQL),
    "fact_reject_report": (jobs.fact_reject_report, reports_sql.FACT_REJECT_REPORT_SQL),
    "repeated_source_rows": (jobs.repeated_source_rows, reports_sql.REPEATED_SOURCE_ROWS_SQL),
    "ledger_subtotal_overlap": (jobs.ledger_subtotal_overlap,
                                reports_sql.LEDGER_SUBTOTAL_OVERLAP_SQL),
    "check_loss_ratio": (jobs.check_loss_ratio, checks_sql.CHECK_LOSS_RATIO_SQL),
    "check_focus_present": (jobs.check_focus_present, checks_sql.CHECK_FOCUS_PRESENT_SQL),
    "build_calendar": (jobs.build_calendar, loads_sql.BUILD_CALENDAR_SQL),
    "loss_ratio_trend": (jobs.loss_ratio_trend, reports_sql.LOSS_RATIO_TREND_SQL),
    "lives_by_contract_type": (jobs.lives_by_contract_type,
                               reports_sql.LIVES_BY_CONTRACT_TYPE_SQL),
    "restated_loss_ratios": (jobs.restated_loss_ratios, reviews_sql.RESTATED_LOSS_RATIOS_SQL),
    "missing_filings": (jobs.missing_filings, reviews_sql.MISSING_FILINGS_SQL),
    "load_insurer_history": (jobs.load_insurer_history, loads_sql.LOAD_INSURER_HISTORY_SQL),
    "member_turnover": (jobs.member_turnover, reviews_sql.MEMBER_TURNOVER_SQL),
}
# Jobs that write a warehouse first; slower, so run on the small tables only.
LOAD_CASES = {
    "stage_sources": (jobs.stage_sources, loads_sql.STAGE_SOURCES_SQL),
    "refresh_warehouse": (jobs.refresh_warehouse, loads_sql.REFRESH_WAREHOUSE_SQL),
    "incremental_period_refresh": (jobs.incremental_period_refresh,
                                   loads_sql.INCREMENTAL_PERIOD_REFRESH_SQL),
    "quality_report": (jobs.quality_report, checks_sql.QUALITY_REPORT_SQL),
    "check_constraints": (jobs.check_constraints, checks_sql.CHECK_CONSTRAINTS_SQL),
    "load_state_deliveries": (jobs.load_state_deliveries, reviews_sql.LOAD_STATE_DELIVERIES_SQL),
    "retry_rejected_rows": (jobs.retry_rejected_rows, reviews_sql.RETRY_REJECTED_ROWS_SQL),
    "fill_missing_plan_keys": (jobs.fill_missing_plan_keys, reviews_sql.FILL_MISSING_PLAN_KEYS_SQL),
}
TABLES = ("insurer_registry", "plan_catalog", "enrollment_counts", "ledger_lines")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _compare(spark, folder, job, sql):
    con = _duck(folder)
    want = con.sql(sql)
    expected_cols, expected = want.columns, _rows(want.fetchall())
    got = job(spark, folder)
    assert got.columns == list(expected_cols)
    assert _rows(got.collect()) == expected


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, small, name):
    _compare(spark, small, *CASES[name])


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    _compare(spark, odd, *CASES[name])


@pytest.mark.parametrize("name", sorted(LOAD_CASES))
def test_loads_small_tables(spark, small, name):
    _compare(spark, small, *LOAD_CASES[name])


@pytest.mark.parametrize("name", ["refresh_warehouse", "check_constraints", "incremental_period_refresh",
                                  "retry_rejected_rows", "fill_missing_plan_keys"])
def test_loads_odd_tables(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    _compare(spark, odd, *LOAD_CASES[name])
