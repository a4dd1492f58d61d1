"""Resolving cleaned fact rows against the dimensions.

A row is accepted when its period parsed and its insurer is known; every
other row is set aside with a reason, so accepted plus rejected rows always
equal the input rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BAD_MONTH = "mes_invalido"
BAD_DATE = "data_invalida"
UNKNOWN_INSURER = "operadora_desconhecida"
# The delivered text of rejected rows alone.
REJECTED_LINE = "linha_rejeitada"


def _insurer_keys(dim_insurer: DataFrame) -> DataFrame:
    cols = ["registro_ans"] + (["sk_operadora"] if "sk_operadora" in dim_insurer.columns else [])
    return dim_insurer.select(*cols, F.lit(True).alias("_known"))


def resolve(clean: DataFrame, dim_insurer: DataFrame, bad_period: str) -> DataFrame:
    """Clean rows with the insurer key attached and ``motivo`` set for rows
    that cannot be loaded (NULL for accepted rows).

    The insurers are always broadcast, a code and a key each.  A shuffled join
    would move every row with its delivered text, and gather the rows of a
    large insurer.
    """
    joined = clean.join(F.broadcast(_insurer_keys(dim_insurer)), "registro_ans", "left")
    motivo = (F.when(F.col("sk_data").isNull(), F.lit(bad_period))
              .when(F.col("_known").isNull(), F.lit(UNKNOWN_INSURER)))
    judged = joined.withColumn("motivo", motivo).drop("_known")
    if "linha" in judged.columns:
        # Taken here so that accepted rows go on without their text.
        judged = judged.withColumn(REJECTED_LINE, F.when(F.col("motivo").isNotNull(), F.col("linha")))
    return judged


def resolve_enrollment(clean: DataFrame, dim_insurer: DataFrame,
                       dim_plan: DataFrame | None = None) -> DataFrame:
    """Enrolment rows with insurer and plan keys and a rejection reason.

    A plan missing from the catalogue leaves ``sk_produto`` NULL and the row
    stays accepted.
    """
    out = resolve(clean, dim_insurer, BAD_MONTH)
    if dim_plan is not None and "sk_produto" in dim_plan.columns:
        plans = dim_plan.select("registro_ans", "cd_produto", "sk_produto")
        out = out.join(plans, ["registro_ans", "cd_produto"], "left")
    return out


def resolve_ledger(clean: DataFrame, dim_insurer: DataFrame) -> DataFrame:
    """Ledger rows with the insurer key and a rejection reason."""
    return resolve(clean, dim_insurer, BAD_DATE)
