"""Ballot intake: stamp, validate against roll and roster, admit one vote per voter.

A ballot is valid when its voter id is on the roll and its candidate id on
the roster, compared exactly.  Per voter, the valid ballot with the earliest
stamped time, then the lowest ballot id, is admitted; validation comes first
so that an invalid ballot never uses up a vote.

Ballots are pre-aggregated per ``(voter_id, candidate_id)`` before they meet
the roll, so a kiosk resubmitting one ballot millions of times shrinks to a
single row per partition before any shuffle or join; validity depends only
on the two ids, so nothing is lost.

The roster is small and joined everywhere; callers size it once with
:func:`ballotbox.functions.sizing.broadcast_if_small` and the broadcast hint
carries through every projection of it here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotbox.functions.skew import spread_join
from ballotbox.functions.time import whole_second
from ballotbox.schemas import CANDIDATE_COLUMNS, VOTER_COLUMNS

UNKNOWN_VOTER = "unknown_voter"
UNKNOWN_CANDIDATE = "unknown_candidate"
REPEAT = "repeat"


def stamp_ballots(casts: DataFrame) -> DataFrame:
    """One row per ballot id: ids as given, whole-second time, a unit vote.

    The time is ``voting_time`` truncated to the second, or ``received_at``
    when the ballot carries no time.  Rows repeating a ballot id are copies
    and count once.
    """
    return casts.dropDuplicates(["ballot_id"]).select(
        "ballot_id",
        "voter_id",
        "candidate_id",
        whole_second(F.coalesce(F.col("voting_time"), F.col("received_at"))).alias("voting_time"),
        F.lit(1).alias("vote"),
    )


def _roster_ids(roster: DataFrame) -> DataFrame:
    return roster.select("candidate_id", F.lit(True).alias("candidate_known"))


def validate_ballots(stamped: DataFrame, roll: DataFrame, roster: DataFrame) -> DataFrame:
    """Stamped ballots with ``reason`` null when valid, else why they are refused."""
    voters = roll.select("voter_id", F.lit(True).alias("voter_known"))
    joined = spread_join(stamped, voters, "voter_id", "ballot_id", "left").join(_roster_ids(roster), "candidate_id", "left")
    reason = F.when(F.col("voter_known").isNull(), F.lit(UNKNOWN_VOTER)).when(
        F.col("candidate_known").isNull(), F.lit(UNKNOWN_CANDIDATE)
    )
    return joined.select(*stamped.columns, reason.alias("reason"))


def enrich_ballots(stamped: DataFrame, roll: DataFrame, roster: DataFrame) -> DataFrame:
    """Every ballot of a registered voter for a registered candidate, with both records."""
    joined = spread_join(stamped, roll, "voter_id", "ballot_id").join(roster.select(*CANDIDATE_COLUMNS), "candidate_id", "inner")
    return joined.select(
        "ballot_id", *VOTER_COLUMNS, *CANDIDATE_COLUMNS, "voting_time", F.lit(1).alias("vote")
    )


def orphan_ballots(stamped: DataFrame, roll: DataFrame, roster: DataFrame) -> DataFrame:
    """Ballots naming an unregistered voter or candidate, with the reason."""
    return validate_ballots(stamped, roll, roster).where(F.col("reason").isNotNull()).select(
        "ballot_id", "voter_id", "candidate_id", "reason"
    )


def first_valid_ballots(checked: DataFrame) -> DataFrame:
    """Per voter, the earliest of the ballots that :func:`validate_ballots` found valid: voter_id and ballot_id."""
    first = F.min(F.struct("voting_time", "ballot_id"))
    return checked.where("reason IS NULL").groupBy("voter_id").agg(first["ballot_id"].alias("ballot_id"))


def _pairs(stamped: DataFrame) -> DataFrame:
    """Ballots reduced per (voter, candidate): count, first ballot, time range."""
    return stamped.groupBy("voter_id", "candidate_id").agg(
        F.count(F.lit(1)).alias("ballots"),
        F.min(F.struct("voting_time", "ballot_id")).alias("first"),
        F.min("voting_time").alias("first_time"),
        F.max("voting_time").alias("last_time"),
    )


def _valid_pairs(pairs: DataFrame, roll: DataFrame, roster: DataFrame) -> DataFrame:
    voters = roll.select("voter_id", F.lit(True).alias("voter_known"))
    return pairs.join(voters, "voter_id", "left").join(_roster_ids(roster), "candidate_id", "left").withColumn(
        "valid", F.col("voter_known").isNotNull() & F.col("candidate_known").isNotNull()
    )


def admitted_ballots(stamped: DataFrame, roll: DataFrame, roster: DataFrame) -> DataFrame:
    """Per voter, the earliest valid ballot: voter_id, candidate_id, voting_time, vote and ballot_id."""
    valid = _valid_pairs(_pairs(stamped), roll, roster).where("valid")
    first = valid.groupBy("voter_id").agg(
        F.min(F.struct(F.col("first.voting_time").alias("t"), F.col("first.ballot_id").alias("b"), "candidate_id")).alias("w")
    )
    return first.select("voter_id", F.col("w.candidate_id").alias("candidate_id"), F.col("w.t").alias("voting_time"),
                        F.lit(1).alias("vote"), F.col("w.b").alias("ballot_id"))


def admit_first_votes(stamped: DataFrame, roll: DataFrame, roster: DataFrame) -> DataFrame:
    """The vote ledger: per voter, the earliest valid ballot (voter_id, candidate_id, voting_time, vote)."""
    return admitted_ballots(stamped, roll, roster).drop("ballot_id")


def rejected_ballots(stamped: DataFrame, roll: DataFrame, roster: DataFrame, ledger_ballots: DataFrame) -> DataFrame:
    """Every stamped ballot that was not admitted, with its reason.

    ``ledger_ballots`` holds the ``ballot_id`` of admitted ballots; valid
    ballots not among them are repeats.  The anti-join is on the ballot id,
    which has no hot keys.
    """
    checked = validate_ballots(stamped, roll, roster)
    not_admitted = checked.join(ledger_ballots.select("ballot_id"), "ballot_id", "left_anti")
    return not_admitted.select(
        "ballot_id", "voter_id", "candidate_id", "voting_time", F.coalesce("reason", F.lit(REPEAT)).alias("reason")
    )


def ballot_attempts(stamped: DataFrame, roll: DataFrame, roster: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per voter id: ballots, valid ballots, time range and the admitted candidate."""
    pairs = _valid_pairs(_pairs(stamped).where(F.col("voter_id").isNotNull()), roll, roster)
    per_voter = pairs.groupBy("voter_id").agg(
        F.sum("ballots").cast("long").alias("ballots"),
        F.sum(F.when(F.col("valid"), F.col("ballots")).otherwise(0)).cast("long").alias("valid_ballots"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )
    admitted = ledger.select("voter_id", F.col("candidate_id").alias("admitted_candidate_id"))
    return per_voter.join(admitted, "voter_id", "left")


def intake_audit(stamped: DataFrame, roll: DataFrame, roster: DataFrame) -> DataFrame:
    """One row balancing the intake: ballots in, admitted, and rejections by cause."""
    pairs = _valid_pairs(_pairs(stamped), roll, roster)
    reason = F.when(F.col("voter_known").isNull(), F.lit(UNKNOWN_VOTER)).when(
        F.col("candidate_known").isNull(), F.lit(UNKNOWN_CANDIDATE)
    )
    labelled = pairs.select("voter_id", "ballots", reason.alias("reason"))
    per_voter = labelled.groupBy("voter_id").agg(
        F.sum("ballots").alias("ballots"),
        F.sum(F.when(F.col("reason") == UNKNOWN_VOTER, F.col("ballots")).otherwise(0)).alias("unknown_voter"),
        F.sum(F.when(F.col("reason") == UNKNOWN_CANDIDATE, F.col("ballots")).otherwise(0)).alias("unknown_candidate"),
        F.sum(F.when(F.col("reason").isNull(), F.col("ballots")).otherwise(0)).alias("valid"),
    )
    totals = per_voter.agg(
        F.sum("ballots").alias("ballots"),
        F.sum(F.when(F.col("valid") > 0, 1).otherwise(0)).alias("admitted"),
        F.sum("unknown_voter").alias("unknown_voter"),
        F.sum("unknown_candidate").alias("unknown_candidate"),
        F.sum(F.when(F.col("valid") > 0, F.col("valid") - 1).otherwise(0)).alias("repeat"),
    )
    return totals.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                           for c in ["ballots", "admitted", "unknown_voter", "unknown_candidate", "repeat"]])


def ledger_recount(ledger: DataFrame, roster: DataFrame) -> DataFrame:
    """Per candidate with ledger rows: roster name, party, photo and the summed vote."""
    per_candidate = ledger.groupBy("candidate_id").agg(F.sum("vote").cast("long").alias("total_votes"))
    roster_side = roster.select("candidate_id", "candidate_name", "party_affiliation", "photo_url")
    return per_candidate.join(roster_side, "candidate_id", "left").select(
        "candidate_id", "candidate_name", "party_affiliation", "photo_url", "total_votes"
    )


def turnout_rate_by_state(roll: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per roll state: registered voters, those with an admitted vote, and the ratio."""
    voted = ledger.select("voter_id", F.lit(1).alias("has_vote"))
    per_state = roll.select("voter_id", "address_state").join(voted, "voter_id", "left").groupBy("address_state").agg(
        F.count(F.lit(1)).alias("registered"), F.count("has_vote").alias("voted")
    )
    return per_state.select(
        "address_state", "registered", "voted", (F.col("voted") / F.col("registered")).cast("double").alias("rate")
    )
