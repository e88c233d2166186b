"""Shared derived inputs: the roll, the roster, stamped ballots, counted votes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballotbox.functions.sizing import broadcast_if_small
from ballotbox.operators import ballots, registry, vote_feed
from ballotbox.sources.tables import read_table


def roll(spark: SparkSession, data_dir: str) -> DataFrame:
    """The voter roll computed from the voter profiles."""
    return registry.voter_roll(read_table(spark, data_dir, "voter_profiles"))


def roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """The candidate roster computed from the nominee profiles."""
    return registry.candidate_roster(read_table(spark, data_dir, "candidate_profiles"))


def roster_for_joins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The roster, broadcast to joins once a bounded count proves it small."""
    return broadcast_if_small(roster(spark, data_dir))


def stamped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ballot casts stamped once per ballot id."""
    return ballots.stamp_ballots(read_table(spark, data_dir, "ballot_casts"))


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vote ledger computed in one batch: each voter's first valid ballot."""
    return ballots.admit_first_votes(stamped(spark, data_dir), roll(spark, data_dir), roster_for_joins(spark, data_dir))


def decoded_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vote message that is a JSON object, typed."""
    return vote_feed.decode_vote_feed(read_table(spark, data_dir, "vote_feed"))


def countable_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded vote messages with both ids present."""
    return vote_feed.countable_votes(decoded_votes(spark, data_dir))


def counted_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one counted vote message per voter."""
    return vote_feed.counted_votes(countable_votes(spark, data_dir))


def candidate_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed counted votes per candidate group (id, name, party, photo)."""
    return vote_feed.votes_per_candidate(counted_votes(spark, data_dir))
