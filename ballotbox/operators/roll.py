"""Roll maintenance: clerks' updates and removals, history and past states.

Changes are cleaned first: copies of a change id count once, changes without
an ``op`` or for ids not on the roll are ignored.  Per voter they apply in
order of ``changed_at``, then ``change_id``.  An update sets each changeable
column it gives non-null; a delete removes the voter and ends its history.

The current roll needs no ordering pass: per voter and column the value that
stands is the latest non-null update before the first delete, which is an
ordered ``max`` aggregation (map-side combined, so a voter with very many
changes is no hotter than one with few).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotbox.functions.time import utc_instant
from ballotbox.schemas import CHANGEABLE_VOTER_COLUMNS, VOTER_COLUMNS

UPDATE = "update"
DELETE = "delete"


def clean_changes(roll: DataFrame, changes: DataFrame, as_of=None) -> DataFrame:
    """Distinct changes with an op, for voters on the roll, optionally up to ``as_of``."""
    kept = changes.where(F.col("op").isin(UPDATE, DELETE))
    if as_of is not None:
        kept = kept.where(F.col("changed_at") <= utc_instant(as_of))
    kept = kept.dropDuplicates(["change_id"])
    return kept.join(roll.select("voter_id"), "voter_id", "left_semi")


def _first_deletes(changes: DataFrame) -> DataFrame:
    return changes.where(F.col("op") == DELETE).groupBy("voter_id").agg(
        F.min(F.struct("changed_at", "change_id")).alias("deleted_by")
    )


def _effective_updates(changes: DataFrame, deletes: DataFrame) -> DataFrame:
    """Updates that happen before the voter's first delete (if any)."""
    return changes.where(F.col("op") == UPDATE).join(deletes, "voter_id", "left").where(
        F.col("deleted_by").isNull() | (F.struct("changed_at", "change_id") < F.col("deleted_by"))
    )


def apply_roll_changes(roll: DataFrame, changes: DataFrame, as_of=None) -> DataFrame:
    """The roll after the cleaned changes (up to ``as_of`` when given)."""
    cleaned = clean_changes(roll, changes, as_of)
    deletes = _first_deletes(cleaned)
    updates = _effective_updates(cleaned, deletes)
    latest = updates.groupBy("voter_id").agg(
        *[
            F.max(F.when(F.col(c).isNotNull(), F.struct("changed_at", "change_id", F.col(c).alias("v")))).alias(c)
            for c in CHANGEABLE_VOTER_COLUMNS
        ]
    )
    kept = roll.join(deletes.select("voter_id"), "voter_id", "left_anti")
    merged = kept.join(latest.select("voter_id", *[F.col(c).alias(f"new_{c}") for c in CHANGEABLE_VOTER_COLUMNS]),
                       "voter_id", "left")
    return merged.select(
        *[
            F.coalesce(F.col(f"new_{c}.v"), F.col(c)).alias(c) if c in CHANGEABLE_VOTER_COLUMNS else F.col(c)
            for c in VOTER_COLUMNS
        ]
    )


def removed_voters(roll: DataFrame, changes: DataFrame) -> DataFrame:
    """Voters a delete removed, with the time of that delete."""
    deletes = _first_deletes(clean_changes(roll, changes))
    return deletes.select("voter_id", F.col("deleted_by.changed_at").alias("removed_at"))


def votes_from_removed_voters(ledger: DataFrame, roll: DataFrame, changes: DataFrame) -> DataFrame:
    """Admitted votes of voters that roll maintenance removed, before or after voting."""
    return ledger.join(removed_voters(roll, changes), "voter_id", "inner").select(
        "voter_id", "candidate_id", "voting_time", "removed_at"
    )


def roll_history(roll: DataFrame, changes: DataFrame) -> DataFrame:
    """Dated versions of every roll entry.

    Version 0 is the roll row.  Each applied update opens the next version;
    a delete closes the last one and marks it deleted.  The running value of
    each column is the last non-null one so far in change order.

    A voter with a great many changes is not handled by one task.  All steps
    are sorted globally, which range-partitions them into contiguous blocks
    (a busy voter spans several), and the sorted steps are checkpointed so
    the blocks stay fixed.  Each (voter, block) segment is summarized (row
    count, last non-null value per column, first change time); a window over
    a voter's few segments turns those into what each block carries in from
    earlier ones.  The running values are then computed per (voter, block),
    so no window partition holds more than one block.
    """
    from ballotbox.session import checkpoint_root

    cleaned = clean_changes(roll, changes)
    deletes = _first_deletes(cleaned)
    updates = _effective_updates(cleaned, deletes).join(roll.select("voter_id"), "voter_id", "left_semi")
    base = roll.select(
        "voter_id", F.lit(0).alias("is_base"), F.lit(None).cast("timestamp").alias("changed_at"),
        F.lit(None).cast("long").alias("change_id"), *CHANGEABLE_VOTER_COLUMNS,
    )
    steps = base.unionByName(updates.select(
        "voter_id", F.lit(1).alias("is_base"), "changed_at", "change_id", *CHANGEABLE_VOTER_COLUMNS
    ))
    checkpoint_root(roll.sparkSession)
    ordered = (
        steps.orderBy("voter_id", "is_base", "changed_at", "change_id")
        .select("*", F.monotonically_increasing_id().alias("seq"), F.spark_partition_id().alias("block"))
        .checkpoint(eager=True)
    )

    latest = {c: F.max(F.when(F.col(c).isNotNull(), F.struct(F.col("seq"), F.col(c).alias("v")))) for c in
              CHANGEABLE_VOTER_COLUMNS}
    segments = ordered.groupBy("voter_id", "block").agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by("changed_at", "seq").alias("first_from"),
        *[agg.alias(f"last_{c}") for c, agg in latest.items()],
    )
    by_block = Window.partitionBy("voter_id").orderBy("block")
    before = by_block.rowsBetween(Window.unboundedPreceding, -1)
    carry = segments.join(deletes, "voter_id", "left").select(
        "voter_id",
        "block",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"),
        F.lead("first_from").over(by_block).alias("next_block_from"),
        F.col("deleted_by.changed_at").alias("removed_at"),
        *[F.last(f"last_{c}", ignorenulls=True).over(before)["v"].alias(f"carried_{c}")
          for c in CHANGEABLE_VOTER_COLUMNS],
    )

    in_block = Window.partitionBy("voter_id", "block").orderBy("seq")
    upto = in_block.rowsBetween(Window.unboundedPreceding, 0)
    versions = ordered.join(carry, ["voter_id", "block"]).select(
        "voter_id",
        (F.col("rows_before") + F.row_number().over(in_block) - 1).cast("int").alias("version"),
        F.col("changed_at").alias("valid_from"),
        F.coalesce(F.lead("changed_at").over(in_block), F.col("next_block_from")).alias("next_from"),
        "removed_at",
        *[F.coalesce(F.last(c, ignorenulls=True).over(upto), F.col(f"carried_{c}")).alias(c)
          for c in CHANGEABLE_VOTER_COLUMNS],
    )
    is_last = F.col("next_from").isNull()
    deleted = is_last & F.col("removed_at").isNotNull()
    return versions.select(
        "voter_id",
        "version",
        "valid_from",
        F.when(~is_last, F.col("next_from")).when(deleted, F.col("removed_at")).alias("valid_to"),
        deleted.alias("deleted"),
        *CHANGEABLE_VOTER_COLUMNS,
    )
