"""Upserts of a batch into a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEPT, INSERTED, UPDATED = "mantida", "inserida", "atualizada"


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str],
           update_cols: Sequence[str] | None = None, origin_col: str | None = None) -> DataFrame:
    """Merge ``batch`` into ``target`` by ``keys``.

    New keys take their batch row; keys in both take every column in
    ``update_cols`` (default: all batch columns) from the batch, NULLs
    included; keys only in the target keep their row, and columns outside
    ``update_cols`` keep their target value.  The choice is made by a
    presence marker, never by ``coalesce``, so a value set to NULL becomes
    NULL.  Keys must be unique on both sides.
    """
    keys = list(keys)
    cols = [c for c in target.columns if c not in keys]
    update = set(c for c in (update_cols or batch.columns) if c not in keys)
    t = target.withColumn("_in_target", F.lit(True)).alias("t")
    b = batch.withColumn("_in_batch", F.lit(True)).alias("b")
    cond = [F.col(f"t.{k}") == F.col(f"b.{k}") for k in keys]
    joined = t.join(b, cond, "full")
    in_batch = F.col("b._in_batch").isNotNull()
    in_target = F.col("t._in_target").isNotNull()
    out = [F.when(in_batch, F.col(f"b.{k}")).otherwise(F.col(f"t.{k}")).alias(k) for k in keys]
    for c in cols:
        if c in update and c in batch.columns:
            out.append(F.when(in_batch, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        elif c in batch.columns:
            out.append(F.when(in_target, F.col(f"t.{c}")).otherwise(F.col(f"b.{c}")).alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    if origin_col:
        out.append(F.when(in_batch & in_target, F.lit(UPDATED))
                   .when(in_batch, F.lit(INSERTED)).otherwise(F.lit(KEPT)).alias(origin_col))
    return joined.select(*out)


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add only rows whose key is not in ``target``; existing rows stay as
    they are.  Batch columns missing from the target are dropped and target
    columns missing from the batch are NULL."""
    keys = list(keys)
    new = batch.dropDuplicates(keys).join(target.select(*keys), keys, "left_anti")
    return target.unionByName(new.select(*[c for c in batch.columns if c in target.columns]),
                              allowMissingColumns=True)
