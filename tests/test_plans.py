"""Plan shape: no Python in the hot path, and filters reach the scans."""

import datetime as dt

from healthmart import jobs
from healthmart.plans import dashboard, loads, reports
from healthmart.plans.model import Star
from healthmart.plans.storage import Warehouse
from healthmart.sources.raw import read_source


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_have_no_python_evaluation(spark, small):
    for job in (jobs.market_share_view, jobs.loss_ratio_view, jobs.lives_by_state,
                jobs.best_and_worst, jobs.ledger_subtotal_overlap, jobs.clean_ledger_rows,
                jobs.approx_active_insurers_by_state):
        plan = _plan(job(spark, small))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_stored_fact_filters_prune_partitions(spark, small, scratch):
    wh = Warehouse(spark, scratch)
    loads.load_dim_insurer(wh, read_source(spark, small, "insurer_registry"))
    loads.load_dim_plan(wh, read_source(spark, small, "plan_catalog"))
    loads.load_fact_enrollment(wh, read_source(spark, small, "enrollment_counts"))
    loads.load_fact_ledger(wh, read_source(spark, small, "ledger_lines"))
    star = Star.from_warehouse(wh)
    card = reports.focus_loss_ratio_card(star)
    plan = _plan(card)
    assert "PushedFilters: [IsNotNull(registro_ans), EqualTo(registro_ans,000300)]" in plan
    scorecard = _plan(dashboard.insurer_scorecard(star, dt.date(2025, 12, 1), "4T2025"))
    assert "PartitionFilters: [isnotnull(trimestre_ref" in scorecard
    assert "PartitionFilters: [isnotnull(sk_data" in scorecard
    # Reports over the stored star match the same reports computed in flight.
    from healthmart.plans.maintenance import same_rows
    sources_star = jobs._star(spark, small)
    for build in (reports.market_share_view, reports.loss_ratio_view,
                  dashboard.lives_by_plan_attributes):
        assert same_rows(build(star), build(sources_star)), build.__name__
