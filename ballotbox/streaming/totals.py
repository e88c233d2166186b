"""Running totals kept as one small snapshot per micro-batch.

Each micro-batch brings signed change rows.  The new snapshot of a totals
table is the previous batch's snapshot plus this batch's changes, summed per
group in one aggregation (null group values are groups of their own).  The
snapshot and the changelog of changed groups are written into the batch's
own ``batch_id`` partition, so a replayed batch rewrites the same rows and a
restart resumes from the last snapshot.  Totals tables hold one row per
candidate, state or hour, so they stay small however many votes arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ballotbox.sources import store

# Per-group measures kept in a snapshot.
MEASURES = [
    ("counted", T.LongType()),   # counted votes in the group (row exists while > 0)
    ("vote_sum", T.LongType()),  # sum of their non-null vote values
    ("vote_known", T.LongType()),  # how many of them have a non-null vote
]


def snapshot_schema(group_schema: T.StructType) -> T.StructType:
    """Schema of a totals snapshot: the group columns plus the kept measures."""
    return T.StructType(list(group_schema.fields) + [T.StructField(n, t, True) for n, t in MEASURES])


def deltas(changes: DataFrame, groups: list[Column]) -> DataFrame:
    """Signed change rows summed per group."""
    sign = F.col("change").cast("long")
    return changes.groupBy(*groups).agg(
        F.sum(sign).alias("counted"),
        F.sum(sign * F.coalesce(F.col("vote").cast("long"), F.lit(0))).alias("vote_sum"),
        F.sum(F.when(F.col("vote").isNotNull(), sign).otherwise(0)).alias("vote_known"),
    )


def previous_snapshot(spark: SparkSession, path: str, schema: T.StructType, batch_id: int,
                      probes: int = 8) -> DataFrame:
    """The latest snapshot written before ``batch_id``, or an empty one.

    Batches that changed nothing write no snapshot, so the nearest earlier
    batch ids are tried first; past a few of them the table's partitions are
    searched for the newest one below ``batch_id``.
    """
    for earlier in range(batch_id - 1, max(-1, batch_id - 1 - probes), -1):
        try:
            return spark.read.schema(schema).parquet(f"{path}/batch_id={earlier}")
        except AnalysisException:
            continue
    if batch_id - 1 - probes < 0:
        return spark.createDataFrame([], schema)
    try:
        older = spark.read.schema(store.with_batch_id(schema)).parquet(path).where(F.col("batch_id") < batch_id)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    newest = older.agg(F.max("batch_id").alias("b"))
    return older.join(newest, older["batch_id"] == newest["b"], "left_semi").select(*schema.fieldNames())


def fold(previous: DataFrame, batch_deltas: DataFrame, group_names: list[str]) -> DataFrame:
    """New totals with a ``changed`` flag: previous snapshot plus this batch's deltas."""
    measure_names = [n for n, _ in MEASURES]
    before = previous.select(*group_names, *measure_names, F.lit(False).alias("changed"))
    moved = batch_deltas.select(
        *group_names, *measure_names,
        ((F.col("counted") != 0) | (F.col("vote_sum") != 0) | (F.col("vote_known") != 0)).alias("changed"),
    )
    return before.unionByName(moved).groupBy(*group_names).agg(
        *[F.sum(n).cast("long").alias(n) for n in measure_names], F.max("changed").alias("changed")
    )


def total_of() -> Column:
    """Summed vote: null when no counted vote in the group has a vote value."""
    return F.when(F.col("vote_known") > 0, F.col("vote_sum"))


def counted() -> Column:
    """The number of counted votes, whatever their value."""
    return F.col("counted")


def write_fold(folded: DataFrame, group_names: list[str], snapshot_path: str, batch_id: int) -> None:
    """Persist the folded totals that still hold counted votes as this batch's snapshot."""
    keep = folded.where(F.col("counted") > 0).select(*group_names, *[n for n, _ in MEASURES])
    store.write_batch(keep.coalesce(1), snapshot_path, batch_id)


def latest_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The newest snapshot under ``path`` (the highest ``batch_id``), or an empty frame."""
    try:
        all_batches = spark.read.schema(store.with_batch_id(schema)).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    newest = all_batches.agg(F.max("batch_id").alias("b"))
    return all_batches.join(newest, all_batches["batch_id"] == newest["b"], "left_semi").select(*schema.fieldNames())
