"""Ballot queries: stamping, validation, the ledger and its audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballotbox.operators import ballots, registry, results, roll as roll_ops
from ballotbox.plans import inputs
from ballotbox.sources.tables import read_table


def stamp_ballots(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stamped row per ballot id."""
    return inputs.stamped(spark, data_dir)


def enrich_ballots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ballots of registered voters for registered candidates, with both records."""
    return ballots.enrich_ballots(inputs.stamped(spark, data_dir), inputs.roll(spark, data_dir),
                                  inputs.roster_for_joins(spark, data_dir))


def orphan_ballots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ballots naming an unregistered voter or candidate, with the reason."""
    return ballots.orphan_ballots(inputs.stamped(spark, data_dir), inputs.roll(spark, data_dir),
                                  inputs.roster_for_joins(spark, data_dir))


def vote_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vote ledger computed in one batch (the intake job's result)."""
    return inputs.ledger(spark, data_dir)


def ballot_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per voter id: ballots, valid ballots, time range and the admitted candidate."""
    stamped, roll = inputs.stamped(spark, data_dir), inputs.roll(spark, data_dir)
    roster = inputs.roster_for_joins(spark, data_dir)
    return ballots.ballot_attempts(stamped, roll, roster, ballots.admit_first_votes(stamped, roll, roster))


def intake_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ballots in, votes admitted and rejections by cause, in one row."""
    return ballots.intake_audit(inputs.stamped(spark, data_dir), inputs.roll(spark, data_dir),
                                inputs.roster_for_joins(spark, data_dir))


def ledger_recount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger votes per candidate with the roster's name, party and photo."""
    roster = inputs.roster_for_joins(spark, data_dir)
    ledger = ballots.admit_first_votes(inputs.stamped(spark, data_dir), inputs.roll(spark, data_dir), roster)
    return ballots.ledger_recount(ledger, roster)


def turnout_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per roll state: registered, voted and their ratio."""
    return ballots.turnout_rate_by_state(inputs.roll(spark, data_dir), inputs.ledger(spark, data_dir))


def ledger_feed_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voters whose ledger vote and counted vote message disagree."""
    return results.ledger_feed_reconcile(inputs.ledger(spark, data_dir), inputs.counted_votes(spark, data_dir))


def votes_from_removed_voters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admitted votes of voters that roll maintenance removed."""
    return roll_ops.votes_from_removed_voters(inputs.ledger(spark, data_dir), inputs.roll(spark, data_dir),
                                              read_table(spark, data_dir, "roll_changes"))


def vote_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which groups of voters chose whom: admitted votes by state, gender and decade of birth, with all subtotals."""
    return results.vote_breakdown(inputs.ledger(spark, data_dir), inputs.roll(spark, data_dir))


def double_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admitted votes of people who voted more than once, under different voter ids."""
    registrations = registry.duplicate_registration_groups(inputs.roll(spark, data_dir))
    return results.double_votes(inputs.ledger(spark, data_dir), registrations)
