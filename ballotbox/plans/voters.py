"""Voter-topic and roll-maintenance queries (batch)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballotbox.operators import roll as roll_ops, voter_feed
from ballotbox.plans import inputs
from ballotbox.sources.tables import read_table

# Default audit instant of ``roll_as_of``: the opening of the polls on
# election day, 2026-11-03 07:00 UTC.
POLLS_OPEN = "2026-11-03 07:00:00"


def decode_voter_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every voter message that is a JSON object with a voter id."""
    return voter_feed.decode_voter_feed(read_table(spark, data_dir, "voter_feed"))


def roll_feed_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll entries never announced and announced voters missing from the roll."""
    decoded = voter_feed.decode_voter_feed(read_table(spark, data_dir, "voter_feed"))
    return voter_feed.roll_feed_reconcile(inputs.roll(spark, data_dir), decoded)


def roll_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated versions of every roll entry."""
    return roll_ops.roll_history(inputs.roll(spark, data_dir), read_table(spark, data_dir, "roll_changes"))


def roll_as_of(spark: SparkSession, data_dir: str, as_of: str = POLLS_OPEN) -> DataFrame:
    """The roll as it stood at ``as_of`` (by default when the polls opened)."""
    return roll_ops.apply_roll_changes(inputs.roll(spark, data_dir), read_table(spark, data_dir, "roll_changes"),
                                       as_of=as_of)
