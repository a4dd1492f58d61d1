"""Ready-to-run jobs: each takes a session and the folder holding the four
landed source tables, and returns its result as a DataFrame.

Jobs that only read compute the star in flight from the sources; jobs that
load write a fresh warehouse under the session's checkpoint folder and
return what they stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthmart import FOCUS_INSURER
from healthmart.functions.accounts import classify_account
from healthmart.functions.dates import parse_date, parse_month_key
from healthmart.functions.numbers import parse_count, parse_money
from healthmart.functions.text import normalize_state
from healthmart.operators import checks
from healthmart.operators.cleaning import (
    INSURER_COLUMNS,
    clean_enrollment_rows as _clean_enrollment_rows,
    clean_insurer_registry as _clean_insurer_registry,
    clean_ledger_rows as _clean_ledger_rows,
    clean_plan_catalog as _clean_plan_catalog,
)
from healthmart.operators.keys import assign_keys
from healthmart.operators.upsert import insert_if_absent, upsert
from healthmart.plans import approx, dashboard, diagnostics, loads, pages, reports, reviews
from healthmart.plans.model import Star
from healthmart.plans.storage import Warehouse
from healthmart.session import scratch_folder
from healthmart.sources.raw import read_source, read_sources

ENROLLMENT_FACT_COLUMNS = ("sk_beneficiarios", "sk_data", "sk_operadora", "sk_produto",
                           "registro_ans", "cd_produto", "uf", "municipio", "faixa_etaria",
                           "sexo", "tipo_contratacao", "qtd_beneficiarios", "dt_carga")
LEDGER_FACT_COLUMNS = ("sk_financeiro", "sk_data", "sk_operadora", "registro_ans",
                       "cd_conta_contabil", "descricao_conta", "grupo_conta",
                       "vl_saldo_inicial", "vl_saldo_final", "trimestre_ref", "dt_carga")
# The two registry deliveries that the delivery jobs merge: the earlier one
# is the stored dimension, the later one the incoming batch.
EARLIER_DELIVERY, LATER_DELIVERY = "cadop_2025_06.csv", "cadop_2025_12.csv"
# Minimum rows per table used by the monthly refresh's checks.
REFRESH_ROW_MINIMUMS = {"dim_operadora": 10}


def _star(spark: SparkSession, base_dir: str) -> Star:
    return Star.from_sources(read_sources(spark, base_dir))


def _new_warehouse(spark: SparkSession, purpose: str = "warehouse") -> Warehouse:
    return Warehouse(spark, scratch_folder(spark, purpose))


# -- cleaning and parsing ----------------------------------------------------

def clean_insurer_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    return _clean_insurer_registry(read_source(spark, base_dir, "insurer_registry"))


def clean_plan_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return _clean_plan_catalog(read_source(spark, base_dir, "plan_catalog"))


def clean_enrollment_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return _clean_enrollment_rows(read_source(spark, base_dir, "enrollment_counts"))


def clean_ledger_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return _clean_ledger_rows(read_source(spark, base_dir, "ledger_lines"))


def classify_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_source(spark, base_dir, "ledger_lines").select("descricao").distinct()
    return raw.select("descricao", classify_account("descricao").alias("grupo_conta"))


def parse_money_values(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_source(spark, base_dir, "ledger_lines")
    values = (raw.select(F.col("vl_saldo_inicial").alias("raw"))
              .unionByName(raw.select(F.col("vl_saldo_final").alias("raw"))).distinct())
    return values.select("raw", parse_money("raw").alias("valor"))


def parse_count_values(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_source(spark, base_dir, "enrollment_counts")
    values = raw.select(F.col("qt_beneficiario_ativo").alias("raw")).distinct()
    return values.select("raw", parse_count("raw").alias("qtd"))


def parse_date_values(spark: SparkSession, base_dir: str) -> DataFrame:
    reg = read_source(spark, base_dir, "insurer_registry")
    cat = read_source(spark, base_dir, "plan_catalog")
    led = read_source(spark, base_dir, "ledger_lines")
    values = (reg.select(F.col("data_registro_ans").alias("raw"))
              .unionByName(cat.select(F.col("dt_registro_plano").alias("raw")))
              .unionByName(led.select(F.col("data").alias("raw"))).distinct())
    return values.select("raw", parse_date("raw").alias("dia"))


def parse_month_values(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_source(spark, base_dir, "enrollment_counts")
    values = raw.select(F.col("id_cmpt_movel").alias("raw")).distinct()
    return values.select("raw", parse_month_key("raw").alias("sk_data"))


# -- dimension maintenance -------------------------------------------------------

def _delivery(spark: SparkSession, base_dir: str, src_file: str) -> DataFrame:
    reg = read_source(spark, base_dir, "insurer_registry")
    return _clean_insurer_registry(reg.where(F.col("src_file") == src_file))


def upsert_insurer_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    target = _delivery(spark, base_dir, EARLIER_DELIVERY)
    batch = _delivery(spark, base_dir, LATER_DELIVERY)
    return upsert(target, batch, ["registro_ans"], origin_col="origem").select(
        *INSURER_COLUMNS, "origem")


def insert_new_insurers(spark: SparkSession, base_dir: str) -> DataFrame:
    target = _delivery(spark, base_dir, EARLIER_DELIVERY)
    batch = _delivery(spark, base_dir, LATER_DELIVERY).select("registro_ans")
    return insert_if_absent(target, batch, ["registro_ans"]).select(*INSURER_COLUMNS)


def assign_surrogate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    earlier = _delivery(spark, base_dir, EARLIER_DELIVERY).select("registro_ans")
    existing = assign_keys(None, earlier, ["registro_ans"], "sk_operadora").drop("nova")
    batch = clean_insurer_registry(spark, base_dir).select("registro_ans")
    return assign_keys(existing, batch, ["registro_ans"], "sk_operadora")


# -- loads ---------------------------------------------------------------------------

def stage_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    from healthmart.sources.staging import stage_sources as stage

    wh = _new_warehouse(spark, "staging")
    return stage(spark, base_dir, f"{wh.root}/staging")


def load_dim_insurer(spark: SparkSession, base_dir: str) -> DataFrame:
    return loads.load_dim_insurer(_new_warehouse(spark),
                                  read_source(spark, base_dir, "insurer_registry"))


def load_dim_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    return loads.load_dim_plan(_new_warehouse(spark),
                               read_source(spark, base_dir, "plan_catalog"))


def _loaded_dimensions(spark: SparkSession, base_dir: str) -> Warehouse:
    wh = _new_warehouse(spark)
    loads.load_dim_insurer(wh, read_source(spark, base_dir, "insurer_registry"))
    loads.load_dim_plan(wh, read_source(spark, base_dir, "plan_catalog"))
    return wh


def load_fact_enrollment(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = _loaded_dimensions(spark, base_dir)
    fact = loads.load_fact_enrollment(wh, read_source(spark, base_dir, "enrollment_counts"))
    return fact.select(*ENROLLMENT_FACT_COLUMNS)


def load_fact_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = _loaded_dimensions(spark, base_dir)
    fact = loads.load_fact_ledger(wh, read_source(spark, base_dir, "ledger_lines"))
    return fact.select(*LEDGER_FACT_COLUMNS)


def _refreshed(spark: SparkSession, base_dir: str) -> Warehouse:
    wh = _new_warehouse(spark)
    loads.refresh_warehouse(spark, base_dir, wh, REFRESH_ROW_MINIMUMS, check=False)
    return wh


def refresh_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    wh = _new_warehouse(spark)
    return loads.refresh_warehouse(spark, base_dir, wh, REFRESH_ROW_MINIMUMS)


# -- quality checks --------------------------------------------------------------------

def _tables(wh: Warehouse) -> dict[str, DataFrame]:
    from healthmart.schemas import WAREHOUSE_TABLES

    return {t: wh.table(t) for t in WAREHOUSE_TABLES}


def check_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.check_row_counts(_tables(_refreshed(spark, base_dir)))


def check_focus_present(spark: SparkSession, base_dir: str) -> DataFrame:
    dim = _clean_insurer_registry(read_source(spark, base_dir, "insurer_registry"))
    return checks.check_focus_present(dim, FOCUS_INSURER)


def check_null_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(_refreshed(spark, base_dir))
    return checks.check_null_keys({"fact_beneficiarios": t["fact_beneficiarios"],
                                   "fact_financeiro": t["fact_financeiro"]})


def check_loss_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.check_loss_ratio(_star(spark, base_dir).accepted_ledger())


def check_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.check_constraints(_tables(_refreshed(spark, base_dir)))


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return checks.quality_report(_refreshed(spark, base_dir), None, FOCUS_INSURER)


# -- views and reports -------------------------------------------------------------------

def loss_ratio_view(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.loss_ratio_view(_star(spark, base_dir))


def market_share_view(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.market_share_view(_star(spark, base_dir))


def lives_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.lives_by_state(_star(spark, base_dir))


def share_by_brand_group(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.share_by_brand_group(_star(spark, base_dir))


def enrollment_base(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.enrollment_base(_star(spark, base_dir))


def revenue_vs_expense(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.revenue_vs_expense(_star(spark, base_dir))


def best_and_worst(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.best_and_worst(_star(spark, base_dir))


def focus_loss_ratio_card(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.focus_loss_ratio_card(_star(spark, base_dir))


def market_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.market_kpis(_star(spark, base_dir))


def financial_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.financial_kpis(_star(spark, base_dir))


def lives_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.lives_breakdown(_star(spark, base_dir))


def top_insurers_by_lives(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.top_insurers_by_lives(_star(spark, base_dir))


def peer_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.peer_comparison(_star(spark, base_dir))


def monthly_lives(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.monthly_lives(_star(spark, base_dir))


def lives_lost(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.lives_lost(_star(spark, base_dir))


def financial_leaderboards(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.financial_leaderboards(_star(spark, base_dir))


def lives_by_plan_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.lives_by_plan_attributes(_star(spark, base_dir))


def lives_by_age_band_sex(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.lives_by_age_band_sex(_star(spark, base_dir))


def state_market_leaders(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.state_market_leaders(_star(spark, base_dir))


def loss_ratio_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.loss_ratio_by_type(_star(spark, base_dir))


def ledger_group_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.ledger_group_totals(_star(spark, base_dir))


def focus_share_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.focus_share_by_month(_star(spark, base_dir))


def insurer_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.insurer_scorecard(_star(spark, base_dir))


# -- diagnostics ----------------------------------------------------------------------------

def unmatched_insurer_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    sources = read_sources(spark, base_dir)
    dim = _clean_insurer_registry(sources["insurer_registry"])
    return diagnostics.unmatched_insurer_codes(sources, dim)


def unmatched_plan_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnostics.unmatched_plan_codes(_star(spark, base_dir))


def fact_reject_report(spark: SparkSession, base_dir: str) -> DataFrame:
    sources = read_sources(spark, base_dir)
    dim = _clean_insurer_registry(sources["insurer_registry"])
    return diagnostics.fact_reject_report(sources, dim)


def repeated_source_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = {n: spark.read.parquet(f"{base_dir.rstrip('/')}/{n}.parquet")
              for n in ("enrollment_counts", "ledger_lines")}
    return diagnostics.repeated_source_rows(tables)


def ledger_subtotal_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnostics.ledger_subtotal_overlap(_star(spark, base_dir))


# -- approximate cards ---------------------------------------------------------------------

def approx_active_insurers_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_active_insurers_by_state(_star(spark, base_dir))


def approx_lives_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_lives_quantiles(_star(spark, base_dir))


# -- operations ------------------------------------------------------------------------------

def materialize_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    from healthmart.plans.maintenance import materialize_reports as materialize

    return materialize(_refreshed(spark, base_dir))


INCREMENTAL_CUTOFF = dt.datetime(2025, 10, 1)


def incremental_period_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows landed before the cutoff are loaded first, then the later ones."""
    from healthmart.plans.maintenance import incremental_period_refresh as refresh, landed_before

    wh, sources = _loaded_dimensions(spark, base_dir), read_sources(spark, base_dir)
    loads.load_fact_enrollment(wh, sources["enrollment_counts"].where(landed_before(INCREMENTAL_CUTOFF)))
    loads.load_fact_ledger(wh, sources["ledger_lines"].where(landed_before(INCREMENTAL_CUTOFF)))
    return refresh(wh, sources, INCREMENTAL_CUTOFF)


def retry_rejected_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts loaded while only the later registry delivery was known; the
    rejected rows are judged again once the whole registry is."""
    wh, sources = _new_warehouse(spark), read_sources(spark, base_dir)
    loads.load_dim_insurer(wh, sources["insurer_registry"].where(F.col("src_file") == LATER_DELIVERY))
    loads.load_dim_plan(wh, sources["plan_catalog"])
    loads.load_fact_enrollment(wh, sources["enrollment_counts"])
    loads.load_fact_ledger(wh, sources["ledger_lines"])
    loads.load_dim_insurer(wh, sources["insurer_registry"])
    found = [loads.retry_rejects(wh, fact).select(
        F.lit(fact).alias("fato"), "motivo", (F.col("recuperadas") + F.col("restantes")).alias("rejeitadas"), "recuperadas",
        "restantes") for fact in ("fact_beneficiarios", "fact_financeiro")]
    return found[0].unionByName(found[1])


def load_insurer_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """All versions of every insurer, with the later registry deliveries added
    to the stored history of the earlier ones."""
    from healthmart.plans.history import HISTORY_COLUMNS, load_insurer_history as load

    wh, registry = _new_warehouse(spark), read_source(spark, base_dir, "insurer_registry")
    load(wh, registry.where(F.col("src_file") <= EARLIER_DELIVERY))
    return load(wh, registry.where(F.col("src_file") > EARLIER_DELIVERY)).select(*HISTORY_COLUMNS)


def _state_deliveries(spark: SparkSession, enrollment: DataFrame) -> DataFrame:
    """Enrolment rows stored in a folder for each state (``_uf``), so that a
    state's load reads its own rows only."""
    folder = scratch_folder(spark, "state-deliveries")
    rows = enrollment.withColumn("_uf", normalize_state("sg_uf"))
    rows.write.option("partitionOverwriteMode", "static").partitionBy("_uf").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def load_state_deliveries(spark: SparkSession, base_dir: str, uf: str | None = "CE") -> DataFrame:
    """Enrolment loaded one member state at a time, and one state once more."""
    wh = _loaded_dimensions(spark, base_dir)
    deliveries = _state_deliveries(spark, read_source(spark, base_dir, "enrollment_counts"))
    states = [r["_uf"] for r in deliveries.select("_uf").distinct().orderBy("_uf").collect()]
    for one in [*states, uf]:
        loads.load_state_enrollment(wh, deliveries.where(F.col("_uf").eqNullSafe(F.lit(one))).drop("_uf"), one)
    stored = wh.read_fact("fact_beneficiarios").groupBy("sk_data", "uf").agg(
        F.count(F.lit(1)).alias("linhas"), F.sum("qtd_beneficiarios").cast("long").alias("total_vidas"))
    rejected = wh.read_rejects("fact_beneficiarios").agg(F.count(F.lit(1)).alias("linhas"))
    return stored.unionByName(rejected, allowMissingColumns=True)


EARLIER_CATALOG = "planos_2025_06.csv"


def fill_missing_plan_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enrolment loaded while only the earlier plan catalogue was known, and
    given the missing plan keys once the whole one is."""
    from healthmart.plans.maintenance import fill_plan_keys

    wh, sources = _new_warehouse(spark), read_sources(spark, base_dir)
    loads.load_dim_insurer(wh, sources["insurer_registry"])
    loads.load_dim_plan(wh, sources["plan_catalog"].where(F.col("src_file") == EARLIER_CATALOG))
    before = loads.load_fact_enrollment(wh, sources["enrollment_counts"])
    loads.load_dim_plan(wh, sources["plan_catalog"])
    fill_plan_keys(wh)
    missing = F.count_if(F.col("sk_produto").isNull())
    after = wh.read_fact("fact_beneficiarios").groupBy("sk_data").agg(
        F.count(F.lit(1)).alias("linhas"), missing.alias("sem_plano_depois"))
    return before.groupBy("sk_data").agg(missing.alias("sem_plano_antes")).join(after, "sk_data").select(
        "sk_data", "linhas", "sem_plano_antes", (F.col("sem_plano_antes") - F.col("sem_plano_depois")).alias("preenchidas"),
        "sem_plano_depois")


def load_keyed_ledger_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger rows that arrive with their keys but without some columns, loaded
    into an empty fact, which fills in its defaults."""
    batch = load_fact_ledger(spark, base_dir).select("sk_data", "sk_operadora", "grupo_conta", "vl_saldo_final", "trimestre_ref")
    wh = _new_warehouse(spark)
    loads.load_dim_insurer(wh, read_source(spark, base_dir, "insurer_registry"))
    wh.facts("fact_financeiro").load_keyed(batch, loads.load_time())
    return wh.read_fact("fact_financeiro").select(*LEDGER_FACT_COLUMNS)


def release_checked_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three refreshes, of which the second asks for more rows than there are,
    with the rows that readers see after each."""
    from healthmart.plans.maintenance import landed_before
    from healthmart.plans.releases import refresh_and_release, released
    from healthmart.schemas import WAREHOUSE_TABLES

    sources = read_sources(spark, base_dir)
    early = {n: df.where(landed_before(INCREMENTAL_CUTOFF)) if "received_at" in df.columns else df for n, df in sources.items()}
    wh = Warehouse(spark, scratch_folder(spark, "warehouse"), publishes=False)
    seen = []
    for run, (tables, minimums) in enumerate(((early, {}), (sources, {"fact_beneficiarios": 10**12}), (sources, {})), 1):
        done, readers = refresh_and_release(wh, tables, REFRESH_ROW_MINIMUMS | minimums), released(wh)
        seen += [(run, t, readers.table(t).count() if readers else 0, done) for t in WAREHOUSE_TABLES]
    return spark.createDataFrame(seen, "execucao int, tabela string, linhas long, publicada boolean")


def rerun_after_stop(spark: SparkSession, base_dir: str) -> DataFrame:
    from healthmart.plans.maintenance import rerun_after_stop as rerun

    return rerun(spark, base_dir, scratch_folder(spark, "clean-run"),
                 scratch_folder(spark, "resumed-run"), row_minimums=REFRESH_ROW_MINIMUMS)


def build_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """The calendar the refresh would build for these sources: default
    bounds, widened to whole years around any fact date outside them."""
    from healthmart.plans.loads import accepted_dates
    from healthmart.sources.calendar import build_calendar as calendar, calendar_bounds

    sources = read_sources(spark, base_dir)
    return calendar(spark, *calendar_bounds(accepted_dates(sources)))


def loss_ratio_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.loss_ratio_trend(_star(spark, base_dir))


def lives_by_contract_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.lives_by_contract_type(_star(spark, base_dir))


# -- dashboard pages and reviews ---------------------------------------------------------------

def market_page(spark: SparkSession, base_dir: str) -> DataFrame:
    return pages.market_page(_star(spark, base_dir))


def financial_page(spark: SparkSession, base_dir: str) -> DataFrame:
    return pages.financial_page(_star(spark, base_dir))


def restated_loss_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    return reviews.restated_loss_ratios(read_source(spark, base_dir, "ledger_lines"), clean_insurer_registry(spark, base_dir),
                                        INCREMENTAL_CUTOFF)


def missing_filings(spark: SparkSession, base_dir: str) -> DataFrame:
    return reviews.missing_filings(_star(spark, base_dir))


def member_turnover(spark: SparkSession, base_dir: str) -> DataFrame:
    return reviews.member_turnover(read_source(spark, base_dir, "enrollment_counts"), clean_insurer_registry(spark, base_dir))
