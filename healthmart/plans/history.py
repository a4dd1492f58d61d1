"""Every version of an insurer that the registry has delivered.

The stored history notes which deliveries carried each version.  That is enough
to work out the versions anew when a delivery arrives late or again, so the
order in which deliveries are loaded makes no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from healthmart.operators.cleaning import insurer_rows
from healthmart.operators.dedup import keep_last
from healthmart.plans.storage import Warehouse

TABLE = "hist_operadora"
TRACKED = ("razao_social", "nome_fantasia", "modalidade", "uf")
HISTORY_COLUMNS = ("registro_ans", "versao", "desde", "ate", *TRACKED)


def insurer_versions(seen: DataFrame) -> DataFrame:
    """Versions of each insurer from what each delivery says of it (one row per
    ``registro_ans`` and ``src_file``).

    A version starts with the delivery ``desde`` that changes a tracked column,
    and ends where the next one starts (``ate``).  Deliveries that lack the
    insurer end nothing.  ``entregas`` lists those that carried the version.
    """
    # One row per insurer and delivery by now, so that windows stay small.
    by_delivery = Window.partitionBy("registro_ans").orderBy("src_file")
    values = F.struct(*TRACKED)
    starts = ~values.eqNullSafe(F.lag(values).over(by_delivery))
    numbered = seen.withColumn("comeca", starts).withColumn("versao", F.count_if("comeca").over(by_delivery).cast("int"))
    versions = numbered.groupBy("registro_ans", "versao", *TRACKED).agg(
        F.min("src_file").alias("desde"), F.array_sort(F.collect_list("src_file")).alias("entregas"))
    following = F.lead("desde").over(Window.partitionBy("registro_ans").orderBy("versao"))
    return versions.withColumn("ate", following).select(*HISTORY_COLUMNS, "entregas")


def load_insurer_history(wh: Warehouse, registry: DataFrame) -> DataFrame:
    """Add registry deliveries to the stored history and return it.

    Each delivery counts whole: one loaded before is replaced, which changes
    nothing if it is the same.  Rows without an insurer code are left out.
    """
    new = keep_last(insurer_rows(registry), ["registro_ans", "src_file"], ["src_line"]).select(
        "registro_ans", "src_file", *TRACKED)
    stored = wh.read_dimension(TABLE)
    if stored is not None:
        earlier = stored.select("registro_ans", F.explode("entregas").alias("src_file"), *TRACKED)
        new = earlier.join(registry.select("src_file").distinct(), "src_file", "left_anti").unionByName(new)
    return wh.write_dimension(TABLE, insurer_versions(new))


def insurers_at(history: DataFrame, delivery: str) -> DataFrame:
    """Each insurer as it was known once ``delivery`` had arrived."""
    return history.where((F.col("desde") <= delivery) & (F.col("ate").isNull() | (F.col("ate") > delivery)))
