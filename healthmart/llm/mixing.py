"""Mixing of text sources to target weights along a training curriculum.

Each source owns a share of the training run and a schedule that says when its
words are wanted.  A source's documents form a stream in hashed order, repeated
as often as its target asks.  Inverting the integral of the schedule gives the
training position of every document, and the mix is sorted by it.  Everything
is DataFrame operations; running sums are taken within small buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from healthmart.session import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3
BUCKET_DOCS = 1000
RAMP = 0.5

PLAN_COLUMNS = ["size", "source_size", "target", "taken", "position"]


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words wanted from each source, given ``(source, source_size)``.

    In order of their names by code point, a null name last, sources weigh 1,
    2, 3, 1, 2, 3 and so on, and share all words by weight.  A target stops at
    ``max_repeats`` times its source's size and the excess is shared out again.
    With sources in order of the level at which they fill up, those before the
    first one left unfilled get their caps; the others split the remainder.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("level", F.col("source").asc_nulls_last())
    before, after = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    weighed = (sizes.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
               .withColumn("cap", F.col("source_size").cast("double") * max_repeats)
               .withColumn("level", F.col("cap") / F.col("weight")))
    shared = (weighed.withColumn("rest", F.sum("source_size").over(everything)
                                 - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
              .withColumn("share", F.col("rest") / F.sum("weight").over(after))
              .withColumn("share", F.max(F.when(F.col("share") <= F.col("level"), F.col("share"))).over(everything)))
    return shared.select("source", "source_size", "weight",
                         F.least("cap", F.col("share") * F.col("weight")).alias("target"))


def position_of(demand: Column, ramp: Column) -> Column:
    """When, from 0 to 1, a source has been asked for a share ``demand`` of its
    words, if its weight runs linearly from ``1 - ramp`` to ``1 + ramp``."""
    start = F.lit(1.0) - ramp
    return F.when(ramp == 0, demand).otherwise(
        (F.sqrt(start * start + F.lit(4.0) * ramp * demand) - start) / (F.lit(2.0) * ramp))


def _placed(docs: DataFrame, max_repeats: int) -> DataFrame:
    """``docs`` with sizes, targets, taken words and ``__start``, the words of
    the source's stream before the document."""
    kept = [c for c in docs.columns if c not in PLAN_COLUMNS]
    buckets = max(1, -(-docs.count() // BUCKET_DOCS))
    order = F.xxhash64(F.col("doc_id"), F.col("text"))
    sized = (docs.select(*kept).withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
             .withColumn("__order", order).withColumn("__bucket", F.pmod(F.shiftright("__order", 20), F.lit(buckets)))
             # Keys without nulls let the join and the running sum share one shuffle of the texts.
             .withColumn("__name", F.coalesce("source", F.lit(""))).withColumn("__unnamed", F.col("source").isNull()))
    sums = checkpointed(sized.groupBy("source", "__bucket").agg(F.sum("size").alias("__sum")))
    targets = source_targets(sums.groupBy("source").agg(F.sum("__sum").alias("source_size")), max_repeats)
    earlier = Window.partitionBy("source").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sums.withColumn("__start", F.coalesce(F.sum("__sum").over(earlier), F.lit(0))).alias("s")
              .join(targets.alias("t"), F.expr("s.source <=> t.source"))
              .select(F.coalesce("s.source", F.lit("")).alias("__name"), F.col("s.source").isNull().alias("__unnamed"),
                      "__bucket", "__start", "source_size", F.col("weight").alias("__weight"), "target"))
    within = Window.partitionBy("__name", "__unnamed", "__bucket").orderBy("__order", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (sized.join(starts, ["__name", "__unnamed", "__bucket"])
              .withColumn("__start", F.col("__start") + F.coalesce(F.sum("size").over(within), F.lit(0))))
    wanted = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.expr("cast(round(target) as bigint) div source_size")).otherwise(0)
    rest = wanted - whole * F.col("source_size")
    taken = F.col("size") * whole + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("__start")))
    return placed.select(*kept, "size", "source_size", "target", taken.cast("long").alias("taken"), "__start", "__weight")


def _position(copy: Column | int, ramp: float) -> Column:
    demand = F.try_divide(F.col("__start") + F.lit(copy) * F.col("source_size"), F.col("target"))
    return position_of(F.least(demand, F.lit(1.0)), (F.col("__weight") - 2) * F.lit(float(ramp)))


def mix_sources(docs: DataFrame, max_repeats: int = MAX_REPEATS, ramp: float = RAMP) -> DataFrame:
    """``docs`` with the words the mix takes of each and its training position.

    Adds ``size`` (words), ``source_size``, ``target``, ``taken`` and
    ``position`` (null if nothing is taken), replacing columns of these names.
    A document is taken whole as often as its source's stream repeats; where
    the target ends within a document, only the words up to there count.
    Sources of weight 1 fade out over the run and those of weight 3 fade in.

    Null and empty texts have size 0 and are never taken.  A null source is a
    source.  Repeated rows are documents of their own.  The result does not
    depend on partitioning.
    """
    taken = _placed(docs, max_repeats)
    return taken.select(*[c for c in docs.columns if c not in PLAN_COLUMNS], "size", "source_size", "target", "taken",
                        F.when(F.col("taken") > 0, _position(0, ramp)).alias("position"))


def mixed_corpus(docs: DataFrame, max_repeats: int = MAX_REPEATS, ramp: float = RAMP) -> DataFrame:
    """The documents of the mix in training order, repeats included.

    A document comes as often as its taken words make it up, rounded to whole
    copies, so that no text is cut; later copies follow a whole pass of their
    source later.  Columns are those of ``docs`` and ``position``, by which the
    order can be restored after storage, replacing a column of this name.
    """
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    plan = _placed(docs, max_repeats).where("taken > 0").withColumn("__copies", copies).where("__copies > 0")
    each = plan.withColumn("__copy", F.explode(F.sequence(F.lit(0), F.col("__copies") - 1)))
    return (each.withColumn("position", _position(F.col("__copy"), ramp)).orderBy("position", "doc_id")
            .select(*[c for c in docs.columns if c != "position"], "position"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its source's target and the words the mix takes,
    in training order."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "position").orderBy("position", "doc_id")
