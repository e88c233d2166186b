"""Standings and reports over counted votes, candidate totals and the ledger."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotbox.functions.ranking import leader_order
from ballotbox.functions.time import hour_start
from ballotbox.schemas import CANDIDATE_GROUP, CANDIDATE_TOTAL


def scoreboard(roster: DataFrame, counted: DataFrame) -> DataFrame:
    """Every roster candidate with total, share of the roster's votes and position.

    Only distinct totals are ranked as a whole; candidates are numbered among
    those with the same total.
    """
    per_candidate = counted.groupBy("candidate_id").agg(F.sum("vote").cast("long").alias("votes"))
    board = roster.select("candidate_id", "candidate_name", "party_affiliation").join(
        per_candidate, "candidate_id", "left"
    ).withColumn("total_votes", F.coalesce("votes", F.lit(0)).cast("long"))
    higher = Window.orderBy(F.desc("total_votes")).rowsBetween(Window.unboundedPreceding, -1)
    levels = board.groupBy("total_votes").agg(F.count("*").alias("n")).select(
        "total_votes",
        F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("ahead"),
        F.sum(F.col("total_votes") * F.col("n")).over(Window.partitionBy()).alias("all_votes"),
    )
    among_equals = F.row_number().over(Window.partitionBy("total_votes").orderBy("candidate_id"))
    share = F.when(F.col("all_votes") == 0, F.lit(0.0)).otherwise(F.col("total_votes") / F.col("all_votes"))
    return board.withColumn("place", among_equals).join(levels, "total_votes").select(
        "candidate_id",
        "candidate_name",
        "party_affiliation",
        "total_votes",
        share.cast("double").alias("share"),
        (F.col("ahead") + F.col("place")).cast("int").alias("position"),
    )


def leader_by_hour(counted: DataFrame) -> DataFrame:
    """The cumulative leader at the end of every hour from the first vote's hour to the last's.

    Votes are first summed per (candidate, hour); each candidate's running
    total is then valid from its hour until its next hour with votes.  Those
    validity spans are expanded to the hours they cover, and the leader of
    every hour is one ordered ``min``.  The work is bounded by candidates
    times hours, not by votes.
    """
    timed = counted.where(F.col("voting_time").isNotNull()).withColumn("hour", hour_start(F.col("voting_time")))
    per_hour = timed.groupBy("candidate_id", "hour").agg(F.sum("vote").cast("long").alias("votes"))
    by_candidate = Window.partitionBy("candidate_id").orderBy("hour")
    last_hour = timed.select(F.max("hour")).scalar()
    spans = per_hour.select(
        "candidate_id",
        "hour",
        F.sum("votes").over(by_candidate.rowsBetween(Window.unboundedPreceding, 0)).alias("running"),
        F.coalesce(F.lead("hour").over(by_candidate) - F.expr("INTERVAL 1 HOUR"), last_hour).alias("until"),
    )
    expanded = spans.select(
        "candidate_id", "running", F.explode(F.sequence("hour", "until", F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    )
    per_hour_leader = expanded.groupBy("hour_start").agg(
        F.min_by(F.struct("candidate_id", "running"), leader_order("running")).alias("w"),
        F.sum("running").cast("long").alias("votes_so_far"),
    )
    return per_hour_leader.select(
        "hour_start", F.col("w.candidate_id").alias("leader_id"), F.col("w.running").alias("leader_votes"), "votes_so_far"
    )


def latest_totals(changelog: DataFrame) -> DataFrame:
    """One current row per candidate id from a changelog with repeats and reordering.

    A candidate may have several groups, such as two party values.  Of each
    group the row of the latest batch counts, where the changelog carries
    ``batch_id``: a late message can move a voter's vote to another candidate,
    and a total sent as null marks a group left without counted votes.  The
    candidate's current row is then the group with the highest total.
    """
    rows = changelog.where(F.col("candidate_id").isNotNull())
    fields = CANDIDATE_TOTAL.fieldNames()
    if "batch_id" in changelog.columns:
        newest = F.struct(F.col("batch_id"), F.col("total_votes").isNotNull(), F.col("total_votes"))
        rows = rows.groupBy(*CANDIDATE_GROUP).agg(F.max_by(F.struct("total_votes"), newest).alias("r")).select(
            *CANDIDATE_GROUP, "r.total_votes")
    best = rows.where(F.col("total_votes").isNotNull()).groupBy("candidate_id").agg(
        F.max_by(F.struct(*fields), "total_votes").alias("r"))
    return best.select(*[F.col("r")[c].alias(c) for c in fields])


def results_board(roll: DataFrame, roster: DataFrame, totals: DataFrame) -> DataFrame:
    """One row: voter and candidate counts with the leading candidate and total.

    The three inputs are unioned into one narrow frame and reduced by a
    single global aggregation, so no join of single-row results is needed.
    """
    leader = F.struct(*[F.col(c) for c in CANDIDATE_GROUP], F.col("total_votes"))
    empty_leader = F.lit(None).cast(_leader_type(totals))
    parts = (
        roll.select(F.lit(1).alias("v"), F.lit(0).alias("c"), empty_leader.alias("leader"))
        .unionByName(roster.select(F.lit(0).alias("v"), F.lit(1).alias("c"), empty_leader.alias("leader")))
        .unionByName(totals.where(F.col("total_votes").isNotNull()).select(
            F.lit(0).alias("v"), F.lit(0).alias("c"), leader.alias("leader")))
    )
    key = F.struct(F.col("leader").isNull().alias("none"), (-F.col("leader.total_votes")).alias("neg"),
                   F.col("leader.candidate_id").alias("cid"))
    row = parts.agg(
        F.coalesce(F.sum("v"), F.lit(0)).cast("long").alias("voter_count"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("candidate_count"),
        F.min_by("leader", key).alias("w"),
    )
    return row.select(
        "voter_count",
        "candidate_count",
        F.col("w.candidate_id").alias("leader_id"),
        F.col("w.candidate_name").alias("leader_name"),
        F.col("w.party_affiliation").alias("leader_party"),
        F.col("w.photo_url").alias("leader_photo_url"),
        F.col("w.total_votes").alias("leader_votes"),
    )


def _leader_type(totals: DataFrame):
    """Type of the leader struct built from a totals frame."""
    return totals.select(F.struct(*[F.col(c) for c in CANDIDATE_GROUP], F.col("total_votes")).alias("s")).schema["s"].dataType


def ledger_feed_reconcile(ledger: DataFrame, counted: DataFrame) -> DataFrame:
    """Voters where the ledger and the counted vote messages disagree."""
    a = ledger.select("voter_id", F.col("candidate_id").alias("ledger_candidate_id"), F.lit(True).alias("in_ledger"))
    b = counted.select("voter_id", F.col("candidate_id").alias("feed_candidate_id"), F.lit(True).alias("in_feed"))
    both = a.join(b, "voter_id", "full_outer")
    status = (
        F.when(F.col("in_feed").isNull(), F.lit("missing_in_feed"))
        .when(F.col("in_ledger").isNull(), F.lit("missing_in_ledger"))
        .when(~F.col("ledger_candidate_id").eqNullSafe(F.col("feed_candidate_id")), F.lit("different_candidate"))
    )
    return both.select("voter_id", "ledger_candidate_id", "feed_candidate_id", status.alias("status")).where(
        F.col("status").isNotNull()
    )


def vote_breakdown(ledger: DataFrame, roll: DataFrame) -> DataFrame:
    """Votes per candidate by state, gender and decade of birth, and by every selection of these traits.

    ``by_state``, ``by_gender`` and ``by_decade`` say which traits a row is
    split by; the others are null.  ``share`` is the candidate's part of the
    votes with the same traits.
    """
    traits = {"by_state": "address_state", "by_gender": "gender", "by_decade": "birth_decade"}
    decade = F.floor(F.year("date_of_birth") / 10).cast("int") * 10
    voters = roll.select("voter_id", "address_state", "gender", decade.alias("birth_decade"))
    chosen = [subset for size in range(len(traits) + 1) for subset in combinations(traits.values(), size)]
    votes = ledger.select("voter_id", "candidate_id").join(voters, "voter_id").groupingSets(
        [[*subset, "candidate_id"] for subset in chosen], *traits.values(), "candidate_id"
    ).agg(*[(F.grouping(trait) == 0).alias(name) for name, trait in traits.items()], F.count("*").alias("votes"))
    same_traits = Window.partitionBy(*traits, *traits.values())
    return votes.select(*traits, *traits.values(), "candidate_id", "votes",
                        (F.col("votes") / F.sum("votes").over(same_traits)).alias("share"))


def double_votes(ledger: DataFrame, registrations: DataFrame) -> DataFrame:
    """Ledger votes of people who voted under two or more voter ids.

    ``registrations`` are the roll entries that look like one person's
    (:func:`ballotbox.operators.registry.duplicate_registration_groups`).
    ``person_id`` is the lowest voter id that the person voted under.
    """
    person = ["name", "date_of_birth", "address_postcode"]
    cast = ledger.select("voter_id", "candidate_id", "voting_time").join(registrations.select("voter_id", *person), "voter_id")
    people = cast.groupBy(*person).agg(F.min("voter_id").alias("person_id"), F.count("*").alias("votes")).where("votes > 1")
    return cast.join(people, person).select("voter_id", "person_id", "candidate_id", "voting_time", "votes")
