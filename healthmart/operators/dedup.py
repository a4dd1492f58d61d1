"""Keep the last row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the whole row that is last in ``order``.

    Written as an aggregate (``max_by`` over a struct of the row) rather than
    a window, so a partial aggregate collapses every key to one row per input
    partition before the shuffle.  A key holding a large share of the rows
    therefore never lands whole in one task.  Rows NULL in a key column form
    their own group; filter them first when they are not wanted.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    last = F.max_by(F.struct(*[F.col(c) for c in payload]),
                    F.struct(*[F.col(c) for c in order]))
    return (df.groupBy(*keys).agg(last.alias("_last"))
            .select(*keys, *[F.col("_last")[c].alias(c) for c in payload]))
