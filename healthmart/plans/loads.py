"""Warehouse loads: dimensions with stable keys, facts by period, and the
monthly refresh that runs them in order and checks the result."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthmart import FOCUS_INSURER
from healthmart.operators.checks import quality_report, raise_on_failure
from healthmart.operators.cleaning import (
    DELIVERY_ORDER,
    INSURER_COLUMNS,
    PLAN_COLUMNS,
    clean_enrollment_rows,
    clean_ledger_rows,
    insurer_rows,
    plan_rows,
)
from healthmart.operators.dedup import keep_last
from healthmart.operators.facts import resolve_enrollment, resolve_ledger
from healthmart.operators.keys import assign_keys
from healthmart.operators.upsert import upsert
from healthmart.functions.text import clean_text, nullify_sentinel, pad_registry_code
from healthmart.plans.storage import Warehouse
from healthmart.schemas import SOURCES, WAREHOUSE_TABLES
from healthmart.sources.calendar import build_calendar, calendar_bounds
from healthmart.sources.staging import read_staged, stage_sources

log = logging.getLogger(__name__)


def load_time() -> dt.datetime:
    """One load timestamp per run.  It names its time zone, since Spark takes
    a time without one as the host's."""
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def _merge_dimension(wh: Warehouse, table: str, rows: DataFrame, natural_key: list[str],
                     columns: tuple[str, ...], key_col: str, run_ts: dt.datetime,
                     fixed_nulls: dict[str, str]) -> DataFrame:
    """Apply every delivery in ``rows`` (typed rows with delivery order) as
    upserts, in delivery order, in a single pass.

    Sequential upserts where each delivery overwrites whole rows end with
    the last delivered row of every key, so the batch is the keep-last of
    all deliveries.  New keys are numbered in order of the delivery that
    first brought them, then by natural key, after the largest stored key.
    """
    batch = keep_last(rows, natural_key, DELIVERY_ORDER).select(*columns)
    first = rows.groupBy(*natural_key).agg(F.min("src_file").alias("_first_delivery"))
    stored = wh.read_dimension(table)
    keys = assign_keys(
        None if stored is None else stored.select(*natural_key, key_col),
        batch.join(first, natural_key),
        natural_key, key_col, order=["_first_delivery", *natural_key],
    )
    batch = batch.withColumn("dt_carga", F.lit(run_ts).cast("timestamp"))
    if stored is None:
        merged = batch
    else:
        merged = upsert(stored.drop(key_col, *fixed_nulls), batch, natural_key,
                        update_cols=[c for c in columns if c not in natural_key])
    merged = merged.join(keys.drop("nova"), natural_key)
    for c, t in fixed_nulls.items():
        merged = merged.withColumn(c, F.lit(None).cast(t))
    if "nome_fantasia" in merged.columns:
        merged = merged.withColumn("nome_fantasia", nullify_sentinel("nome_fantasia"))
    return wh.write_dimension(table, merged)


def _set_aside_keyless(wh: Warehouse, table: str, raw: DataFrame, key: F.Column) -> None:
    """Keep the raw delivery rows whose natural key is empty, replacing the
    rows set aside by an earlier load of the same table."""
    (raw.where(key.isNull()).write.mode("overwrite")
     .parquet(f"{wh.root}/rejeitados/{table}"))


def load_dim_insurer(wh: Warehouse, registry: DataFrame,
                     run_ts: dt.datetime | None = None) -> DataFrame:
    """Upsert registry deliveries into ``dim_operadora``; returns the stored
    table.  Keys never change once given; rows with an empty code are set
    aside under ``rejeitados/dim_operadora``."""
    _set_aside_keyless(wh, "dim_operadora", registry, pad_registry_code("registro_operadora"))
    return _merge_dimension(wh, "dim_operadora", insurer_rows(registry), ["registro_ans"],
                            INSURER_COLUMNS, "sk_operadora", run_ts or load_time(),
                            {"situacao": "string"})


def load_dim_plan(wh: Warehouse, catalog: DataFrame,
                  run_ts: dt.datetime | None = None) -> DataFrame:
    """Upsert catalogue deliveries into ``dim_produto``; returns the stored
    table.  Rows without an insurer or plan code are set aside under
    ``rejeitados/dim_produto``."""
    key = F.when(clean_text("cd_plano").isNotNull(), pad_registry_code("registro_operadora"))
    _set_aside_keyless(wh, "dim_produto", catalog, key)
    return _merge_dimension(wh, "dim_produto", plan_rows(catalog),
                            ["registro_ans", "cd_produto"], PLAN_COLUMNS, "sk_produto",
                            run_ts or load_time(), {"cobertura_acidente": "string"})


def load_calendar(wh: Warehouse, start: dt.date, end: dt.date) -> DataFrame:
    return wh.write_dimension("dim_calendario", build_calendar(wh.spark, start, end))


def _stored_dimension(wh: Warehouse, table: str) -> DataFrame:
    dim = wh.read_dimension(table)
    if dim is None:
        raise RuntimeError(f"{table} must be loaded before the facts")
    return dim


def resolved_enrollment(wh: Warehouse, enrollment: DataFrame) -> DataFrame:
    """Delivered enrolment rows, cleaned, keyed and judged by the stored
    dimensions."""
    return resolve_enrollment(clean_enrollment_rows(enrollment, landing=True), _stored_dimension(wh, "dim_operadora"),
                              _stored_dimension(wh, "dim_produto"))


def resolved_ledger(wh: Warehouse, ledger: DataFrame) -> DataFrame:
    """The same for ledger rows."""
    return resolve_ledger(clean_ledger_rows(ledger, landing=True), _stored_dimension(wh, "dim_operadora"))


RESOLVE = {"fact_beneficiarios": resolved_enrollment, "fact_financeiro": resolved_ledger}


def load_fact_enrollment(wh: Warehouse, enrollment: DataFrame,
                         run_ts: dt.datetime | None = None) -> DataFrame:
    """Load enrolment rows: months of the accepted rows are replaced, rows
    with a bad month or an unknown insurer are set aside with ``motivo``.
    Returns the stored fact."""
    return _load_fact(wh, "fact_beneficiarios", enrollment, run_ts)


def load_fact_ledger(wh: Warehouse, ledger: DataFrame,
                     run_ts: dt.datetime | None = None) -> DataFrame:
    """Load ledger rows: quarters of the accepted rows are replaced, rows
    with a bad date or an unknown insurer are set aside with ``motivo``.
    Returns the stored fact."""
    return _load_fact(wh, "fact_financeiro", ledger, run_ts)


def _load_fact(wh: Warehouse, table: str, raw: DataFrame, run_ts: dt.datetime | None) -> DataFrame:
    wh.facts(table).replace_periods(RESOLVE[table](wh, raw), run_ts or load_time())
    log.info("%s: %s", table, wh.metrics[table])
    return wh.read_fact(table)


def load_state_enrollment(wh: Warehouse, delivery: DataFrame, uf: str | None, run_ts: dt.datetime | None = None) -> None:
    """Load one member state's enrolment rows.  They replace this state in the
    months among the accepted ones, and its earlier rejects; other states stay."""
    wh.facts("fact_beneficiarios").replace_state(resolved_enrollment(wh, delivery), uf, run_ts or load_time())


def retry_rejects(wh: Warehouse, table: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Judge a fact's rejected rows again, by the dimensions as they are now.
    Returns (motivo, recuperadas, restantes)."""
    return wh.facts(table).retry_rejects(lambda raw: RESOLVE[table](wh, raw), run_ts or load_time())


def accepted_dates(sources: dict[str, DataFrame], stored_insurers: DataFrame | None = None) -> DataFrame:
    """First and last fact date (``sk_data``) of each insurer that the registry
    or an earlier load knows.  Rows of other insurers are no facts."""
    known = insurer_rows(sources["insurer_registry"]).select("registro_ans")
    if stored_insurers is not None:
        known = known.union(stored_insurers.select("registro_ans"))
    dates = (clean_enrollment_rows(sources["enrollment_counts"]).select("registro_ans", "sk_data")
             .unionByName(clean_ledger_rows(sources["ledger_lines"]).select("registro_ans", "sk_data")))
    spans = dates.groupBy("registro_ans").agg(F.array(F.min("sk_data"), F.max("sk_data")).alias("ends"))
    return spans.join(known.distinct(), "registro_ans", "left_semi").select(F.explode("ends").alias("sk_data"))


class RefreshStopped(RuntimeError):
    """Raised by a refresh asked to stop after a given table."""


REFRESH_ORDER = ("staging", "dim_calendario", "dim_operadora", "dim_produto",
                 "fact_beneficiarios", "fact_financeiro")


def refresh_warehouse(spark: SparkSession, base_dir: str, wh: Warehouse,
                      row_minimums: dict[str, int] | None = None,
                      focus: str | None = None, stop_after: str | None = None,
                      check: bool = True) -> DataFrame:
    """The monthly refresh: stage the four sources, then load and check the
    tables from them as :func:`refresh_tables` does.

    ``stop_after`` names a step after which the run stops, to exercise
    restarts.  Returns (tabela, linhas) per warehouse table.
    """
    if stop_after is not None and stop_after not in REFRESH_ORDER:
        raise ValueError(f"unknown step {stop_after!r}; steps are {REFRESH_ORDER}")
    staging = f"{wh.root}/staging"
    stage_sources(spark, base_dir, staging)
    if stop_after == "staging":
        raise RefreshStopped(stop_after)
    return refresh_tables(wh, {n: read_staged(spark, staging, n) for n in SOURCES}, row_minimums, focus, stop_after, check)


def refresh_tables(wh: Warehouse, sources: dict[str, DataFrame], row_minimums: dict[str, int] | None = None,
                   focus: str | None = None, stop_after: str | None = None, check: bool = True) -> DataFrame:
    """Load the calendar and the dimensions, then the facts, then run the
    quality report.

    The calendar keeps its default bounds unless a fact date falls outside
    them.  The report is stored as ``relatorios/quality_report``; then
    :class:`QualityCheckFailed` is raised if a check failed.
    """
    run_ts = load_time()

    def done(step: str) -> None:
        if stop_after == step:
            raise RefreshStopped(step)

    load_calendar(wh, *calendar_bounds(accepted_dates(sources, wh.read_dimension("dim_operadora"))))
    done("dim_calendario")
    load_dim_insurer(wh, sources["insurer_registry"], run_ts)
    done("dim_operadora")
    load_dim_plan(wh, sources["plan_catalog"], run_ts)
    done("dim_produto")
    load_fact_enrollment(wh, sources["enrollment_counts"], run_ts)
    done("fact_beneficiarios")
    load_fact_ledger(wh, sources["ledger_lines"], run_ts)
    done("fact_financeiro")
    counts = table_row_counts(wh)
    if check:
        minimums = {"dim_operadora": 10, "dim_produto": 10, "fact_beneficiarios": 1,
                    "fact_financeiro": 1}
        minimums.update(row_minimums or {})
        report = quality_report(wh, minimums, focus or FOCUS_INSURER)
        wh.write_dimension("relatorios/quality_report", report)
        raise_on_failure(report)
    return counts


def table_row_counts(wh: Warehouse) -> DataFrame:
    """(tabela, linhas) for the five warehouse tables, counted now: the
    five numbers are kept, not a lazy read of files a later load may
    replace."""
    counts = [(t, wh.table(t).count()) for t in WAREHOUSE_TABLES]
    return wh.spark.createDataFrame(counts, "tabela string, linhas long")
