"""Shards of near equal size that keep equal texts together.

Documents with equal texts form a group that is never divided.  Groups are
placed by best-fit decreasing: the largest first, each in the shard with the
least room that still takes it, found in a balanced tree of open shards.  Equal
sizes are placed in runs, so that the plan needs only how many groups have each
size; Spark numbers the groups by size and looks their shards up in the plan.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from healthmart.llm.storage import stored
from healthmart.operators.keys import number_in_order

SHARDS = 16


class Node(NamedTuple):
    """An open shard in the tree, ordered by room and then by shard."""

    key: tuple[int, int]
    priority: float
    left: Node | None
    right: Node | None


class OpenShards:
    """Open shards by the room they have left: a search tree that random
    priorities keep balanced."""

    def __init__(self):
        self.root: Node | None = None
        self.random = random.Random(1)

    def split(self, node: Node | None, key: tuple[int, int]) -> tuple[Node | None, Node | None]:
        """The shards below ``key`` and the others."""
        if node is None:
            return None, None
        if node.key < key:
            low, high = self.split(node.right, key)
            return node._replace(right=low), high
        low, high = self.split(node.left, key)
        return low, node._replace(left=high)

    def merge(self, low: Node | None, high: Node | None) -> Node | None:
        if low is None or high is None:
            return low or high
        if low.priority > high.priority:
            return low._replace(right=self.merge(low.right, high))
        return high._replace(left=self.merge(low, high.left))

    def add(self, room: int, shard: int) -> None:
        low, high = self.split(self.root, (room, shard))
        self.root = self.merge(self.merge(low, Node((room, shard), self.random.random(), None, None)), high)

    def take(self, size: int) -> tuple[int, int] | None:
        """Room and number of the tightest shard that holds ``size``, removed
        from the tree."""
        low, high = self.split(self.root, (size, -1))
        if high is None:
            return None
        first = high
        while first.left:
            first = first.left
        _, rest = self.split(high, (first.key[0], first.key[1] + 1))
        self.root = self.merge(low, rest)
        return first.key


Run = tuple[int, int, int, int]


def best_fit_decreasing(sizes: Sequence[tuple[int, int]], capacity: int) -> list[Run]:
    """Runs ``(size, first, last, shard)`` of groups numbered from 1, largest first.

    ``sizes`` holds each size and how many groups have it, largest first.  A
    shard that takes one group of a size stays the tightest for the next, so a
    run fills it as far as it goes.  A group above ``capacity`` has a shard to
    itself.
    """
    runs, tree, used, at = [], OpenShards(), 0, 1
    for size, groups in sizes:
        while groups:
            room, shard = tree.take(size) or (max(capacity, size), used)
            used = max(used, shard + 1)
            taken = min(groups, room // size)
            runs.append((size, at, at + taken - 1, shard))
            at, groups, room = at + taken, groups - taken, room - taken * size
            if room:
                tree.add(room, shard)
    return runs


def equal_share(sizes: Sequence[tuple[int, int]], shards: int) -> int:
    """What each shard holds when all are equally full, apart from those that
    a single larger group fills."""
    total = sum(size * groups for size, groups in sizes)
    for size, groups in sizes:
        while groups and size * shards > total:
            total, shards, groups = total - size, shards - 1, groups - 1
        if groups:
            break
    return -(-total // max(1, shards))


def plan_shards(sizes: Sequence[tuple[int, int]], shards: int | None, capacity: int | None) -> list[Run]:
    """Runs for shards of ``capacity``, or for at most ``shards`` of the least
    capacity that best fit manages with."""
    if capacity:
        return best_fit_decreasing(sizes, capacity)
    share, more = equal_share(sizes, shards), 0
    while True:
        runs = best_fit_decreasing(sizes, share + more)
        if max((shard for *_, shard in runs), default=0) < shards:
            return runs
        more = 2 * more or 1


def shard_documents(docs: DataFrame, shards: int = SHARDS, capacity: int | None = None) -> DataFrame:
    """A shard and a place in it for every document.

    With ``capacity`` (bytes) as few shards as best fit needs are filled; else
    everything goes into ``shards`` near equal ones.  Returns one row per row of
    ``docs``: ``doc_id``, ``size`` (bytes of the text and 1), ``text_crc32``,
    ``shard`` and ``slot``, which counts from 0 within the shard in order of
    ``doc_id``.

    Equal texts share a shard, also when together they exceed it; the other
    shards then share the rest.  Null and empty texts count as equal.  Null and
    repeated ids are placed like any other.  An empty table gives no rows.

    The driver sees one number for each different group size.  Sizes are whole
    bytes, so n different ones take at least n * n / 2 bytes of text.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = stored(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("content")))
    groups = stored(rows.groupBy("content").agg(F.sum("size").alias("group_size")))
    sizes = sorted(((r["group_size"], r["count"]) for r in groups.groupBy("group_size").count().collect()), reverse=True)
    plan = docs.sparkSession.createDataFrame(plan_shards(sizes, shards, capacity), "group_size long, first long, last long, shard int")
    ordered = number_in_order(groups.withColumn("turn", -F.col("group_size")), ["turn", "content"], "place", out_type="long")
    placed = ordered.join(plan, "group_size").where("place BETWEEN first AND last").select("content", "shard")
    numbered = number_in_order(rows.join(placed, "content"), ["shard", "doc_id", "content"], "place", out_type="long")
    begins = numbered.groupBy("shard").agg(F.min("place").alias("begin"))
    return numbered.join(begins, "shard").select("doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("begin")).alias("slot"))


def even_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 16 shards of near equal size."""
    found = shard_documents(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
