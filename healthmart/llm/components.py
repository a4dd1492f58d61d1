"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from healthmart.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for every
    node of ``links`` (columns ``a`` and ``b``, longs, in either order).

    Every round each node takes the smallest label among its neighbours and
    then that label's own label, so distances shrink by jumps.  Links stay in
    the cluster; only the number of changed labels comes to the driver.
    """
    both = checkpointed(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    labels = checkpointed(both.groupBy("a").agg(F.min("b").alias("b")).select(
        F.col("a").alias("node"), F.least("a", "b").alias("component")))
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near")))
        step = labels.join(near, labels.node == near.a).select("node", "component", F.least("component", "near").alias("new"))
        known = labels.select(F.col("node").alias("at"), F.col("component").alias("there"))
        jumped = checkpointed(step.join(known, step.new == known.at).select(
            "node", F.least("new", "there").alias("component"), (F.least("new", "there") < F.col("component")).alias("changed")))
        labels = jumped.select("node", "component")
        if not jumped.where("changed").limit(1).count():
            return labels
