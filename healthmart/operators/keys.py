"""Surrogate keys that never change once given.

New natural keys are numbered densely after the largest key in use, in a
chosen order, without funnelling rows through a single task: the rows are
range-partitioned on the order, each partition numbers its rows, and a tiny
table of per-partition row counts supplies the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from healthmart.session import checkpointed


def number_in_order(df: DataFrame, order: Sequence[str], out_col: str, start: int = 0,
                    partitions: int | None = None, out_type: str = "int") -> DataFrame:
    """Add ``out_col`` = start + 1, start + 2, ... following ``order``.

    The order must be total (unique) for the numbering to be repeatable.
    The range-partitioned rows are checkpointed, so the counting pass and
    the numbering pass see the same rows in the same partitions even when
    executors are lost and tasks rerun.
    """
    cols = [F.col(c) for c in order]
    # Without an explicit count, adaptive execution sizes the range
    # partitions from the data instead of using every shuffle partition.
    ranges = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    ranged = checkpointed(ranges.sortWithinPartitions(*cols)
                          .withColumn("_part", F.spark_partition_id())
                          .withColumn("_pos", F.monotonically_increasing_id()))
    # One row per partition: bounded by the partition count, so it is safe to
    # order globally and to broadcast.
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"),
                                        F.min("_pos").alias("_first"))
    before = F.sum("_n").over(Window.orderBy("_part")
                              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_part", "_first", F.coalesce(before, F.lit(0)).alias("_before"))
    numbered = ranged.join(F.broadcast(offsets), "_part")
    key = F.lit(start) + F.col("_before") + (F.col("_pos") - F.col("_first")) + F.lit(1)
    return numbered.withColumn(out_col, key.cast(out_type)).drop("_part", "_pos", "_first",
                                                                 "_before")


def assign_keys(existing: DataFrame | None, batch: DataFrame, natural_key: Sequence[str],
                key_col: str, order: Sequence[str] | None = None) -> DataFrame:
    """Keys for every natural key in ``existing`` or ``batch``.

    ``existing`` holds (natural key..., key_col) pairs already given.  Natural
    keys new in ``batch`` get the largest existing key + 1, + 2, ... following
    ``order`` (default: the natural key).  Returns natural key, key_col and
    ``nova`` (true for newly numbered keys).
    """
    natural_key = list(natural_key)
    order = list(order or natural_key)
    batch_keys = batch.select(*dict.fromkeys(natural_key + order)).dropDuplicates(natural_key)
    if existing is None:
        start = 0
        new = batch_keys
        kept = None
    else:
        start = existing.agg(F.max(key_col)).first()[0] or 0
        new = batch_keys.join(existing.select(*natural_key), natural_key, "left_anti")
        kept = existing.select(*natural_key, key_col).withColumn("nova", F.lit(False))
    numbered = (number_in_order(new, order, key_col, start)
                .select(*natural_key, key_col).withColumn("nova", F.lit(True)))
    return numbered if kept is None else kept.unionByName(numbered)
