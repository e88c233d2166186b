"""Registry queries: roll, roster, rejects, conflicts, counts and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotbox.operators import registry
from ballotbox.plans import inputs
from ballotbox.sources.tables import read_table


def flatten_voter_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every successful voter profile as roll columns, with its response and position."""
    return registry.flatten_voter_profiles(read_table(spark, data_dir, "voter_profiles"))


def flatten_candidate_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every successful nominee profile as roster columns, with its response and position."""
    return registry.flatten_candidate_profiles(read_table(spark, data_dir, "candidate_profiles"))


def voter_roll(spark: SparkSession, data_dir: str) -> DataFrame:
    """The voter roll computed from the profiles (no tables written)."""
    return inputs.roll(spark, data_dir)


def candidate_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """The candidate roster computed from the nominee profiles (no tables written)."""
    return inputs.roster(spark, data_dir)


def profile_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voter profiles registration refuses, with the reason."""
    return registry.profile_rejects(read_table(spark, data_dir, "voter_profiles"))


def profile_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voter ids fetched more than once and whether the profiles disagree."""
    return registry.profile_conflicts(read_table(spark, data_dir, "voter_profiles"))


def registry_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered voters and registered candidates, in one row."""
    return registry.registry_counts(inputs.roll(spark, data_dir), inputs.roster(spark, data_dir))


def distinct_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count of distinct nominee ids among successful fetches."""
    return registry.distinct_candidates(read_table(spark, data_dir, "candidate_profiles"))


def require_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster size and whether it is large enough (2 or more) to open voting."""
    return registry.roster_readiness(inputs.roster(spark, data_dir))


def lookup_voter(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """The roll entry with exactly ``name`` and the lowest voter id.

    Without a name, the clerk's first correction is looked up: the name on
    the roll entry of the earliest roll change's voter.
    """
    roll = inputs.roll(spark, data_dir)
    if name is None:
        first_change = (
            read_table(spark, data_dir, "roll_changes")
            .select("voter_id", "changed_at", "change_id")
            .join(roll.select("voter_id", "voter_name"), "voter_id")
            .where(F.col("voter_name").isNotNull())
            .orderBy("changed_at", "change_id")
            .select("voter_name")
            .limit(1)
            .collect()
        )
        name = first_change[0][0] if first_change else None
    return registry.lookup_voter(roll, name)


def duplicate_registration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll entries sharing a normalized name, birth date and postcode with another voter id."""
    return registry.duplicate_registration_groups(inputs.roll(spark, data_dir))
