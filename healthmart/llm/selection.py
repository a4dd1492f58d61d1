"""Distributed selection of the k-th largest value of a column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 4096


def kth_largest(df: DataFrame, column: str, k: int) -> float | None:
    """The ``k``-th largest non-null value of a double column, or None if it
    has fewer.

    Each pass counts values in equal bins and goes on with the one that holds
    the value sought, so at most ``BINS`` counts reach the driver at a time.
    """
    values = df.select(F.col(column).cast("double").alias("v")).where("v IS NOT NULL")
    low, high, count = values.agg(F.min("v"), F.max("v"), F.count("v")).first()
    if k < 1 or count < k:
        return None
    while low < high:
        width = (high - low) / BINS
        if low + width <= low:
            break
        place = F.least(F.floor((F.col("v") - F.lit(low)) / F.lit(width)), F.lit(BINS - 1))
        bins = (values.where(F.col("v").between(low, high)).groupBy(place.alias("b"))
                .agg(F.count("*").alias("n"), F.min("v").alias("least"), F.max("v").alias("most")).collect())
        for b in sorted(bins, key=lambda r: -r["b"]):
            if b["n"] >= k:
                low, high = b["least"], b["most"]
                break
            k -= b["n"]
    return high if k == 1 else low
