"""Load diagnostics: unmatched codes, rejected rows, repeated source rows
and ledger subtotals that overlap their detail accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthmart.operators.cleaning import clean_enrollment_rows, clean_ledger_rows
from healthmart.operators.facts import BAD_DATE, BAD_MONTH, UNKNOWN_INSURER
from healthmart.plans.model import Star
from healthmart.plans.reports import MONEY


def _unmatched(clean: DataFrame, codes: DataFrame, source: str, lives: bool) -> DataFrame:
    per_code = clean.groupBy("registro_ans").agg(
        F.count(F.lit(1)).alias("linhas"),
        (F.sum("qtd_beneficiarios") if lives else F.lit(None)).cast("long").alias("vidas"))
    # The total is a single row, so it is safe to send to every task.
    total = per_code.agg(F.sum("linhas").alias("_total"))
    missing = per_code.join(codes, "registro_ans", "left_anti").crossJoin(F.broadcast(total))
    return missing.select(F.lit(source).alias("fonte"), "registro_ans",
                          F.col("linhas").cast("long"), "vidas",
                          (F.col("linhas") / F.col("_total")).cast("double").alias("taxa"))


def unmatched_insurer_codes(sources: dict[str, DataFrame], dim_insurer: DataFrame) -> DataFrame:
    """Insurer codes of enrolment or ledger rows (any date) that the
    registry does not know, with rows, lives and share of the source."""
    codes = dim_insurer.select("registro_ans")
    enr = clean_enrollment_rows(sources["enrollment_counts"])
    led = clean_ledger_rows(sources["ledger_lines"])
    return (_unmatched(enr, codes, "enrollment_counts", True)
            .unionByName(_unmatched(led, codes, "ledger_lines", False)))


def unmatched_plan_codes(star: Star) -> DataFrame:
    """Per insurer: accepted enrolment rows whose plan the catalogue lacks."""
    per_plan = star.accept(star.enrollment.groupBy("registro_ans", "cd_produto").agg(
        F.count(F.lit(1)).alias("n"), F.sum("qtd_beneficiarios").alias("v")))
    known = star.dim_plan.select("registro_ans", "cd_produto", F.lit(True).alias("_known"))
    joined = per_plan.join(known, ["registro_ans", "cd_produto"], "left")
    missing = F.col("_known").isNull()
    g = joined.groupBy("registro_ans").agg(
        F.sum("n").cast("long").alias("linhas"),
        F.sum(F.when(missing, F.col("n")).otherwise(0)).cast("long").alias("sem_plano"),
        F.sum(F.when(missing, F.col("v")).otherwise(0)).cast("long").alias("vidas_sem_plano"))
    return g.withColumn("taxa", (F.col("sem_plano") / F.col("linhas")).cast("double"))


def _rejects(clean: DataFrame, codes: DataFrame, fact: str, bad_period: str) -> DataFrame:
    # Count by file, code and period validity first, then resolve the codes.
    per = clean.groupBy("src_file", "registro_ans",
                        F.col("sk_data").isNull().alias("_bad")).agg(
        F.count(F.lit(1)).alias("n"))
    known = codes.select("registro_ans", F.lit(True).alias("_known"))
    resolved = per.join(known, "registro_ans", "left").withColumn(
        "motivo", F.when(F.col("_bad"), F.lit(bad_period))
        .when(F.col("_known").isNull(), F.lit(UNKNOWN_INSURER)))
    return resolved.where(F.col("motivo").isNotNull()).groupBy("src_file", "motivo").agg(
        F.sum("n").cast("long").alias("linhas")).select(
        F.lit(fact).alias("fato"), "src_file", "motivo", "linhas")


def fact_reject_report(sources: dict[str, DataFrame], dim_insurer: DataFrame) -> DataFrame:
    """Rows the fact loads set aside, per fact, source file and reason."""
    codes = dim_insurer.select("registro_ans")
    enr = clean_enrollment_rows(sources["enrollment_counts"], landing=True)
    led = clean_ledger_rows(sources["ledger_lines"], landing=True)
    return (_rejects(enr, codes, "fact_beneficiarios", BAD_MONTH)
            .unionByName(_rejects(led, codes, "fact_financeiro", BAD_DATE)))


def stored_reject_report(wh) -> DataFrame:
    """The same counts read from a warehouse's stored rejects."""
    parts = []
    for fact in ("fact_beneficiarios", "fact_financeiro"):
        parts.append(wh.read_rejects(fact).groupBy("src_file", "motivo").agg(
            F.count(F.lit(1)).cast("long").alias("linhas")).select(
            F.lit(fact).alias("fato"), "src_file", "motivo", "linhas"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_fingerprint(df: DataFrame) -> F.Column:
    """SHA-256 of a row's JSON encoding: every column, NULLs included, text
    exact.  Equal rows give equal fingerprints; distinct rows colliding is
    practically impossible."""
    row = F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                    {"ignoreNullFields": "false",
                     "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
                     "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"})
    return F.sha2(row, 256)


def repeated_source_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows (all columns, NULL equal to NULL) and surplus
    copies per table, in one aggregation each.

    Rows are grouped by their fingerprint rather than by all their columns,
    so the shuffle carries 32 bytes per row instead of the whole row, and
    repeated rows still collapse map-side.
    """
    out = None
    for name, df in tables.items():
        groups = df.groupBy(row_fingerprint(df).alias("_row")).agg(F.count(F.lit(1)).alias("c"))
        part = groups.agg(F.sum("c").cast("long").alias("linhas"),
                          F.count(F.lit(1)).cast("long").alias("linhas_distintas")).select(
            F.lit(name).alias("tabela"), F.coalesce("linhas", F.lit(0)).alias("linhas"),
            "linhas_distintas",
            (F.coalesce("linhas", F.lit(0)) - F.col("linhas_distintas")).alias("excedentes"))
        out = part if out is None else out.unionByName(part)
    return out


def ledger_subtotal_overlap(star: Star) -> DataFrame:
    """Subtotal accounts summed alongside their own detail accounts.

    Within an insurer's quarter, code A is a subtotal when a longer code
    present there starts with A.  Each code is expanded to its proper
    prefixes (at most its length), and the prefixes are joined to the codes
    present, so the work grows with code length, never with the number of
    code pairs in a group.
    """
    ledger = star.accept(star.ledger.where(F.col("cd_conta_contabil").isNotNull()))
    keys = ["registro_ans", "trimestre_ref"]
    codes = ledger.groupBy(*keys, "cd_conta_contabil").agg(
        F.sum("vl_saldo_final").alias("saldo_final"),
        F.min("grupo_conta").alias("_g_min"), F.max("grupo_conta").alias("_g_max"))
    length = F.length("cd_conta_contabil")
    prefix_lengths = F.when(length > 0, F.sequence(F.lit(0), length - 1)).otherwise(
        F.array().cast("array<int>"))
    prefixes = codes.select(*keys, "cd_conta_contabil",
                            F.explode(prefix_lengths).alias("_k")).select(
        *keys, F.expr("substring(cd_conta_contabil, 1, _k)").alias("_prefix"))
    children = prefixes.groupBy(*keys, "_prefix").agg(
        F.count(F.lit(1)).cast("long").alias("contas_filhas"))
    joined = codes.join(children.withColumnRenamed("_prefix", "cd_conta_contabil"),
                        [*keys, "cd_conta_contabil"])
    return joined.select(
        *keys, "cd_conta_contabil", "contas_filhas",
        F.when(F.col("_g_min") == F.col("_g_max"), F.col("_g_min")).alias("grupo_conta"),
        F.col("saldo_final").cast(MONEY).alias("saldo_final"))
