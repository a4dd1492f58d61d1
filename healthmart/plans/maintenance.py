"""Operating the warehouse: publishing reports as tables, incremental
period reloads, and restarting a refresh that stopped midway."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from healthmart.functions.dates import period_label
from healthmart.plans import loads, reports
from healthmart.plans.facts import ACCEPTED
from healthmart.plans.model import Star
from healthmart.plans.storage import Warehouse
from healthmart.schemas import WAREHOUSE_TABLES
from healthmart.session import checkpointed

# Name under which the facts note late rows already taken in.
LATE_ROWS = "linhas_atrasadas"

REPORTS = {
    "loss_ratio_view": reports.loss_ratio_view,
    "market_share_view": reports.market_share_view,
    "lives_by_state": reports.lives_by_state,
    "share_by_brand_group": reports.share_by_brand_group,
    "enrollment_base": reports.enrollment_base,
    "revenue_vs_expense": reports.revenue_vs_expense,
    "best_and_worst": reports.best_and_worst,
    "focus_loss_ratio_card": reports.focus_loss_ratio_card,
}


def materialize_reports(wh: Warehouse, star: Star | None = None) -> DataFrame:
    """Store every report as a table named after it under ``relatorios/``,
    replacing the earlier version whole.
    Returns (relatorio, linhas) with the stored row counts."""
    star = star or Star.from_warehouse(wh)
    counts = []
    for name, build in REPORTS.items():
        obs = Observation(f"report_{name}")
        wh.write_dimension(f"relatorios/{name}",
                           build(star).observe(obs, F.count(F.lit(1)).alias("n")))
        counts.append((name, int(obs.get["n"])))
    return wh.spark.createDataFrame(counts, "relatorio string, linhas long")


def landed_before(cutoff: dt.datetime) -> F.Column:
    return F.col("received_at") < F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")


def incremental_period_refresh(wh: Warehouse, sources: dict[str, DataFrame], cutoff: dt.datetime) -> DataFrame:
    """Add the rows landed at or after ``cutoff`` to facts that hold all
    earlier ones.

    Late rows join what their months and quarters already hold, and each such
    period is stored anew as a whole; earlier rows are not read from the sources
    again.  The facts note the cutoff, so that a second run adds nothing.
    Returns (fato, periodo, linhas) per rebuilt period.
    """
    found = []
    for table, raw in (("fact_beneficiarios", sources["enrollment_counts"]), ("fact_financeiro", sources["ledger_lines"])):
        store = wh.facts(table)
        late = store.append(loads.RESOLVE[table](wh, raw.where(~landed_before(cutoff))), loads.load_time(),
                            LATE_ROWS, int(cutoff.replace(tzinfo=dt.timezone.utc).timestamp()))
        store.rewrite(lambda part, late=late: part.situacao == ACCEPTED and part.periodo in late, lambda rows: rows)
        rebuilt = store.rows(p for p in store.parts()[0] if p.situacao == ACCEPTED and p.periodo in late)
        found.append(rebuilt.groupBy(period_name(table).alias("periodo")).agg(F.count(F.lit(1)).alias("linhas")).select(
            F.lit(table).alias("fato"), "periodo", "linhas"))
    return found[0].unionByName(found[1])


def fill_plan_keys(wh: Warehouse) -> None:
    """Give stored enrolment rows the plan keys they lack, where the plan is
    known by now.  Only months with such rows are written again; row ids and
    load times stay."""
    store = wh.facts("fact_beneficiarios")
    plans = wh.read_dimension("dim_produto").select("registro_ans", "cd_produto", F.col("sk_produto").alias("_plano"))
    keys = ["registro_ans", "cd_produto"]
    months = {str(r["sk_data"]) for r in store.read().where("sk_produto IS NULL").join(plans, keys, "left_semi")
              .select("sk_data").distinct().collect()}

    def fill(rows: DataFrame) -> DataFrame:
        return rows.join(plans, keys, "left").withColumn("sk_produto", F.coalesce("sk_produto", "_plano")).select(*rows.columns)

    store.rewrite(lambda part: part.situacao == ACCEPTED and part.periodo in months, fill)


def period_name(table: str) -> F.Column:
    """A fact row's month as 'yyyy-MM', or its quarter label."""
    return period_label("sk_data") if table == "fact_beneficiarios" else F.col("trimestre_ref")


def stored_periods(wh: Warehouse) -> DataFrame:
    """(fato, periodo, linhas, total) for every period of both facts, where
    total sums their lives or closing balances, and for each fact's rejected
    rows, with no period and no total."""
    parts = []
    for table, measure in (("fact_beneficiarios", "qtd_beneficiarios"), ("fact_financeiro", "vl_saldo_final")):
        count = F.count(F.lit(1)).alias("linhas")
        parts.append(wh.read_fact(table).groupBy(period_name(table).alias("periodo")).agg(
            count, F.sum(measure).cast("decimal(38,2)").alias("total")).select(F.lit(table).alias("fato"), "periodo", "linhas", "total"))
        parts.append(wh.read_rejects(table).agg(count).select(
            F.lit(table), F.lit(None).cast("string"), "linhas", F.lit(None).cast("decimal(38,2)")))
    return reduce(DataFrame.union, parts)


# Columns that legitimately differ between two loads of the same input.
VOLATILE = {"dt_carga", "sk_beneficiarios", "sk_financeiro"}


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two tables hold the same multiset of rows, ignoring load
    times and fact row ids.  Decided by one aggregate over both: every row
    occurs as often in one as in the other."""
    cols = [c for c in a.columns if c not in VOLATILE]
    signed = a.select(*cols, F.lit(1).alias("_n")).union(b.select(*cols, F.lit(-1)))
    return signed.groupBy(*cols).agg(F.sum("_n").alias("_n")).where("_n <> 0").isEmpty()


def rerun_after_stop(spark: SparkSession, base_dir: str, clean_root: str, resumed_root: str,
                     stop_after: str = "dim_produto",
                     row_minimums: dict[str, int] | None = None) -> DataFrame:
    """Stop a refresh after ``stop_after``, run it again to completion, run
    it once more, and compare every table with one uninterrupted run.

    Returns (tabela, linhas, igual).  ``igual`` also requires that the
    natural-to-surrogate key pairs written by the first completed dimension
    load survive unchanged.
    """
    clean = Warehouse(spark, clean_root)
    loads.refresh_warehouse(spark, base_dir, clean, row_minimums)
    resumed = Warehouse(spark, resumed_root)
    first_keys: dict[str, DataFrame] = {}
    try:
        loads.refresh_warehouse(spark, base_dir, resumed, row_minimums, stop_after=stop_after)
    except loads.RefreshStopped:
        pass
    for dim, cols in (("dim_operadora", ["registro_ans", "sk_operadora"]),
                      ("dim_produto", ["registro_ans", "cd_produto", "sk_produto"])):
        stored = resumed.read_dimension(dim)
        if stored is not None:
            first_keys[dim] = checkpointed(stored.select(*cols))
    loads.refresh_warehouse(spark, base_dir, resumed, row_minimums)
    loads.refresh_warehouse(spark, base_dir, resumed, row_minimums)
    rows = []
    for table in WAREHOUSE_TABLES:
        final = resumed.table(table)
        equal = same_rows(final, clean.table(table))
        if table in first_keys:
            keys = first_keys[table]
            equal = equal and keys.exceptAll(final.select(*keys.columns)).isEmpty()
        rows.append((table, final.count(), equal))
    return spark.createDataFrame(rows, "tabela string, linhas long, igual boolean")
