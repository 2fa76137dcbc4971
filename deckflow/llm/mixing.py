"""Mixing sources to target weights with hash-threshold histograms.

A mix takes every source's documents a whole number of times and some of them once more, so
that each source gives the words its target asks for. Which documents go in once more is
decided by a hash of their id and text: those whose hash lies below the source's threshold. The
threshold is found without sorting. A histogram sums the words by source and hash bucket; the
bucket in which the running sum passes the budget is the boundary; the next histogram splits
only that bucket. Three histograms of 4,096 buckets tell 2**36 hash ranges apart.

Histograms combine on the map side, so a source with a third of all documents sends at most
4,096 rows from each task. The plan has one row for each source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.iterative import Rounds

WORD = r"[^\x20\x09-\x0D]+"
HASH_BITS = 60
BUCKET_BITS = 12
LEVELS = 3


def word_count(text: Column) -> Column:
    """Words of ``text`` as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def draw(*identity: Column) -> Column:
    """A document's place between 0 and 2**60, the same in every run. Equal rows share it."""
    return F.shiftrightunsigned(F.xxhash64(*identity), 64 - HASH_BITS)


def repeating_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``(source, weight)``: ``weights`` dealt in turn to the sources in code point order, null last.

    ``sources`` has one row for each source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return sources.select("source", F.get(cycle, place % len(weights)).alias("weight"))


def targets(totals: DataFrame, weights: DataFrame, most: float = 3.0) -> DataFrame:
    """``(source, source_size, target)``: each source's share of all words by weight.

    No target exceeds ``most`` times its source's size; what a capped source leaves is shared
    among the others by weight. With a common level ``x`` every target is ``min(cap, weight * x)``.
    Taking sources as capped in order of ``cap / weight``, what remains for each unit of weight
    rises up to the true level and falls after it, so the level is the largest value met.
    A source without a weight gets no words.
    """
    weighed = totals.join(weights.withColumnRenamed("source", "weighed"), F.col("source").eqNullSafe(F.col("weighed")), "left").select(
        "source", "source_size", (F.col("source_size") * most).alias("cap"), F.coalesce("weight", F.lit(0.0)).alias("weight")
    )
    everything = Window.partitionBy()
    before = Window.orderBy(F.try_divide("cap", "weight").asc_nulls_last(), F.col("source").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    left_words = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    left_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (
        weighed.withColumn("each", F.when(F.col("weight") > 0, F.try_divide(left_words, left_weight)))
        .withColumn("level", F.coalesce(F.max("each").over(everything), F.lit(0.0)))
        .select("source", "source_size", F.least("cap", F.col("weight") * F.col("level")).alias("target"))
    )


def mix_plan(sizes: DataFrame, weights: tuple[float, ...] | DataFrame, most: float = 3.0) -> DataFrame:
    """``(source, source_size, target, times, below)``: how the mix treats each source.

    ``sizes`` has ``source``, ``size`` and ``draw`` of every document; it is read once for each
    histogram, so pass a written table. ``weights`` are a ``(source, weight)`` table, or numbers
    dealt in turn. A document is taken ``times`` times, and once more if its draw is under
    ``below``. An empty table gives an empty plan.
    """
    kept = Rounds(sizes.sparkSession, "mix-plan")
    totals = kept.keep(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    if isinstance(weights, tuple):
        weights = repeating_weights(totals, weights)
    plan = targets(totals, weights, most).withColumn(
        "times", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int")
    )
    state = kept.keep(
        plan.select(
            "*",
            (F.col("target") - F.col("times") * F.col("source_size")).alias("budget"),
            F.lit(0).cast("long").alias("prefix"),
        )
    )
    for level in range(1, LEVELS + 1):
        shift = HASH_BITS - BUCKET_BITS * level
        edge = state.select(F.col("source").alias("edge_source"), F.col("prefix").alias("edge"))
        inside = F.shiftright("draw", shift + BUCKET_BITS) == F.col("edge")
        histogram = (
            sizes.where("size > 0")
            .join(edge, F.col("source").eqNullSafe(F.col("edge_source")) & inside)
            .groupBy("source", F.shiftright("draw", shift).alias("bucket"))
            .agg(F.sum("size").alias("words"))
        )
        running = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        sums = histogram.withColumn("upto", running).withColumnRenamed("source", "sum_source")
        budgets = state.select(F.col("source").alias("budget_source"), "budget")
        boundary = (
            sums.join(budgets, F.col("sum_source").eqNullSafe(F.col("budget_source")))
            .where("upto > budget")
            .groupBy("sum_source")
            .agg(F.min(F.struct("bucket", "upto", "words")).alias("b"))
        )
        nearer = F.col("b.upto") - F.col("budget") < F.col("budget") - (F.col("b.upto") - F.col("b.words"))
        bucket = F.col("b.bucket") + (F.when(nearer, 1).otherwise(0) if level == LEVELS else 0)
        last = F.lit(1 << (BUCKET_BITS * level)).cast("long")  # no boundary: the budget covers every document
        refined = state.join(boundary, F.col("source").eqNullSafe(F.col("sum_source")), "left").select(
            "source", "source_size", "target", "times",
            (F.col("budget") - F.coalesce(F.col("b.upto") - F.col("b.words"), F.lit(0))).alias("budget"),
            F.coalesce(bucket, F.when(F.col("budget") > 0, last).otherwise(0)).alias("prefix"),
        )
        done, state = state, kept.keep(refined)
        kept.release(done)
    kept.release(totals)
    return state.select(
        "source", "source_size", "target", "times", F.shiftleft("prefix", HASH_BITS - BUCKET_BITS * LEVELS).alias("below")
    )


def copies() -> Column:
    """How often the mix takes a document, from its ``draw`` and its source's plan."""
    return F.col("times") + F.when(F.col("draw") < F.col("below"), 1).otherwise(0)


def measured(docs: DataFrame) -> DataFrame:
    """``(doc_id, source, size, draw)`` of every document. A null text has size 0."""
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), draw(F.col("doc_id"), F.col("text")).alias("draw"))


def mix(docs: DataFrame, weights: tuple[float, ...] | DataFrame, most: float = 3.0) -> DataFrame:
    """The mixed corpus: ``docs`` with each row left out or repeated as its source's target asks.

    ``docs`` has ``doc_id``, ``text`` and ``source``; all its columns are returned, whatever
    their names. Rows equal in id and text are taken or left together.
    """
    sizes = Rounds(docs.sparkSession, "mix-sizes").keep(measured(docs))
    plan = mix_plan(sizes, weights, most).withColumnRenamed("source", "plan_source")
    rows = docs.select(F.struct("*").alias("row"), draw(F.col("doc_id"), F.col("text")).alias("draw"))
    chosen = rows.join(plan, F.col("row.source").eqNullSafe(F.col("plan_source")))
    return chosen.select("row", F.explode(F.array_repeat(F.lit(0), copies()))).select("row.*")
