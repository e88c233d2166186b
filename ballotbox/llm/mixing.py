"""Mixing sources to target weights by Pareto order sampling.

A source's target is a multiple of its size.  Every document is taken as
often as that multiple's whole part says; its fraction is the probability of
one more copy.  For the fraction, each document gets a random number u from a
hash of the row, and documents are taken in the order of the odds of u
divided by the odds of inclusion until the source has its target.  The sample
so has a fixed size, whatever the chances.  One closing document, the best fit
to the gap that is left, brings the source nearer to its target.

The order is never sorted as a whole: sums over intervals of the order find
the interval in which a source reaches its target, and only that is sorted.
Documents are then chosen by comparison with their source's bound.

Null and blank texts have size 0 and are never taken.  A null source is a
source of its own and comes last.  Repeated rows get the same decision.
Given the same rows, the choice is the same in every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ballotbox.functions.sizing import broadcast_if_small
from ballotbox.llm.tables import read_documents, stored
from ballotbox.llm.words import WORD_PATTERN

# Weights of the sources in the order of their names, repeated as often as needed.
WEIGHTS = (5.0, 2.0, 1.0)

# No source supplies more than this many times its own size.
MAX_REPEATS = 3

# Intervals into which the random order of a source is summed.
INTERVALS = 65_536


def n_words(text: Column) -> Column:
    """Words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Targets of the sources in ``sizes`` (source, source_size): one row per source.

    Targets are proportional to the weights and add up to all sizes.  A
    source whose share passes ``max_repeats`` times its size stops there and
    the rest is shared again by weight.  Sources fill up in the order of size
    per weight, so running sums over the sources give the final shares.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    weighted = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(max_repeats))
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everyone = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    share = left * F.col("weight") / F.sum("weight").over(later)
    # The first source that can supply its whole share sets what each unit of weight gets.
    open_share = F.when(F.col("share") < F.col("most"), F.col("share") / F.col("weight"))
    level = F.first(open_share, ignorenulls=True).over(everyone)
    shared = weighted.withColumn("share", share).withColumn("level", level)
    return shared.select("source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target"))


def _sampling_order(seed: int) -> Column:
    """Odds of a random number from the row's hash, divided by the odds of inclusion."""
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) + 0.5) / float(1 << 53)
    chance = F.col("chance")
    return (u / (1 - u)) / (chance / (1 - chance))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 1) -> DataFrame:
    """``docs`` (doc_id, text, source, ...) with size, source_size, target and copies.

    ``copies`` says how often the mix takes the document.  Columns of those
    names are replaced.
    """
    sized = docs.drop("size", "source_size", "target", "copies").withColumn("size", n_words(F.col("text")))
    sizes = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    multiple = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = source_targets(sizes, weights, max_repeats).withColumn("multiple", multiple)
    plans = stored(targets.select(
        F.col("source").alias("of"), "source_size", "target", F.floor("multiple").alias("whole"),
        (F.col("multiple") - F.floor("multiple")).alias("chance")), "mix-targets")

    def planned(rows: DataFrame, plan: DataFrame) -> DataFrame:
        return rows.join(broadcast_if_small(plan), rows["source"].eqNullSafe(plan["of"]), "left").drop("of")

    drawn = stored(
        planned(sized, plans).where("size > 0 and chance > 0").select(
            "source", "size", _sampling_order(seed).alias("rank"),
            (F.col("target") - F.col("whole") * F.col("source_size")).alias("wanted"), "chance"), "mix-order")
    # The interval comes from the random number itself, so intervals hold about equal numbers of documents.
    odds = F.col("rank") * F.col("chance") / (1 - F.col("chance"))
    drawn = drawn.withColumn("interval", F.floor(odds / (1 + odds) * INTERVALS))
    so_far = Window.partitionBy("source").orderBy("interval").rowsBetween(Window.unboundedPreceding, -1)
    sums = drawn.groupBy("source", "interval").agg(F.sum("size").alias("words"), F.first("wanted").alias("wanted"))
    turning = (
        sums.withColumn("before", F.coalesce(F.sum("words").over(so_far), F.lit(0)))
        .where("before <= wanted and before + words > wanted")
        .select(F.col("source").alias("of"), F.col("interval").alias("turn"), "before")
    )
    at_turn = drawn.join(broadcast_if_small(turning), F.expr("source <=> of and interval = turn")).drop("of")
    reached = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("rank"))
    bounds = at_turn.withColumn("reached", reached).groupBy("source").agg(
        F.first("wanted").alias("wanted"), F.first("before").alias("before"),
        F.max(F.when(F.col("reached") <= F.col("wanted"), F.struct("reached", "rank"))).alias("last"),
        F.min("rank").alias("next"))
    bounds = stored(bounds.select(
        F.col("source").alias("of"), F.coalesce("last.rank", F.col("next") * (1 - 1e-12)).alias("bound"),
        (F.col("wanted") - F.coalesce("last.reached", "before")).alias("gap")), "mix-bounds")
    fit = F.abs(F.col("size") - F.col("gap"))
    closing = planned(drawn, bounds).where((F.col("rank") > F.col("bound")) & (fit < F.col("gap"))).groupBy("source").agg(
        F.min(F.struct(fit.alias("fit"), "rank")).alias("best"))
    closing = closing.select(F.col("source").alias("with_closing"), F.col("best.rank").alias("closing"))
    final = plans.join(bounds.select(F.col("of").alias("bound_of"), "bound"), F.expr("of <=> bound_of"), "left").join(
        closing, F.expr("of <=> with_closing"), "left")
    final = stored(final.select("of", "source_size", "target", "whole", "chance", "bound", "closing"), "mix-plan")

    # A source that never passes its target has no bound and is taken whole.
    rank = _sampling_order(seed)
    extra = (F.col("chance") > 0) & (F.col("bound").isNull() | (rank <= F.col("bound")) | F.coalesce(rank == F.col("closing"), F.lit(False)))
    copies = F.when(F.col("size") > 0, F.col("whole") + extra.cast("long")).otherwise(F.lit(0)).cast("long")
    return planned(sized, final).withColumn("copies", copies).select(
        *[docs[c] for c in docs.columns if c not in ("size", "source_size", "target", "copies")],
        "size", "source_size", F.col("target").cast("double").alias("target"), "copies")


def mixed_documents(docs: DataFrame, seed: int = 1) -> DataFrame:
    """The mix itself: each document of ``docs`` as often as it is taken, with the columns of ``docs``."""
    # Whole rows travel in one column, so those of ``docs`` may have any name.
    rows = docs.select("doc_id", "text", "source", F.struct(*[docs[f"`{name}`"] for name in docs.columns]).alias("row"))
    taken = mix_sources(rows, seed=seed).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document, in words."""
    mixed = mix_sources(read_documents(spark, data_dir))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
