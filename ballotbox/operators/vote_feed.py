"""The vote topic: decoding, quarantine and the one counted message per voter.

Vote messages come in two address shapes: flat ``address_*`` fields, and a
nested ``address`` object (sometimes both).  The decoded ``state`` is the
nested object's state when present and non-null, else ``address_state``.
``voting_time`` is read in either "yyyy-MM-dd HH:mm:ss" or ISO form with a
final Z, both UTC; ``vote`` is a whole number (a string holding one counts),
1 when missing or null.

Counted votes: per voter id one message counts, the one with the earliest
voting time (null last), then earliest log time, then lowest partition and
offset.  This is an ordered ``min`` aggregation, so a voter id that fills a
tenth of the topic is combined map-side like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotbox.functions.codec import message_text, to_json_value, utc_time, whole_number, with_message
from ballotbox.functions.ranking import leader_order
from ballotbox.functions.time import seconds_between
from ballotbox.schemas import CANDIDATE_GROUP, DECODED_VOTE, LOG_POSITION

NULL_VALUE = "null_value"
EMPTY = "empty"
BAD_JSON = "bad_json"
MISSING_ID = "missing_id"

# Order of preference among a voter's messages: earliest voting time with
# missing times last, then earliest log time, then log position.
COUNTED_ORDER = ["vt_missing", "voting_time", "log_time", "topic_partition", "log_offset"]


# The message fields that a count needs; ``address`` is the text of a nested object.
_READ_FIELDS = ["voter_id", "candidate_id", "candidate_name", "party_affiliation", "photo_url", "address_state", "address",
                "voting_time", "vote"]


def parse_vote_messages(feed: DataFrame) -> DataFrame:
    """Topic rows with the parsed message ``m``, null unless it is a JSON object."""
    return with_message(feed.select(*LOG_POSITION, "msg_value"), message_text(F.col("msg_value")), _READ_FIELDS)


def _decoded_columns(m):
    nested_state = F.get_json_object(m["address"], "$.state")
    raw_vote = m["vote"]
    return [
        m["voter_id"].alias("voter_id"),
        m["candidate_id"].alias("candidate_id"),
        m["candidate_name"].alias("candidate_name"),
        m["party_affiliation"].alias("party_affiliation"),
        m["photo_url"].alias("photo_url"),
        F.coalesce(nested_state, m["address_state"]).alias("state"),
        utc_time(m["voting_time"]).alias("voting_time"),
        F.when(raw_vote.isNull(), F.lit(1)).otherwise(whole_number(raw_vote)).alias("vote"),
    ]


def decode_vote_feed(feed: DataFrame) -> DataFrame:
    """One typed row per vote message that is a JSON object (redeliveries included)."""
    parsed = parse_vote_messages(feed).where("m IS NOT NULL")
    return parsed.select(*LOG_POSITION, *_decoded_columns(F.col("m")))


def corrupt_vote_messages(feed: DataFrame) -> DataFrame:
    """Messages the tally sets aside, with the reason."""
    parsed = parse_vote_messages(feed)
    reason = (
        F.when(F.col("msg_value").isNull(), F.lit(NULL_VALUE))
        .when(F.length("msg_value") == 0, F.lit(EMPTY))
        .when(F.col("m").isNull(), F.lit(BAD_JSON))
        .when(F.col("m.voter_id").isNull() | F.col("m.candidate_id").isNull(), F.lit(MISSING_ID))
    )
    return parsed.select(*LOG_POSITION, reason.alias("reason")).where(F.col("reason").isNotNull())


def countable_votes(decoded: DataFrame) -> DataFrame:
    """Decoded messages the tally can count: both ids present."""
    return decoded.where(F.col("voter_id").isNotNull() & F.col("candidate_id").isNotNull())


def _ordered(decoded: DataFrame) -> DataFrame:
    return decoded.withColumn("vt_missing", F.col("voting_time").isNull())


def counted_votes(countable: DataFrame) -> DataFrame:
    """Per voter id, the one message the tally counts (all decoded fields)."""
    fields = [c for c in DECODED_VOTE.fieldNames() if c != "voter_id"]
    keyed = F.struct(*[F.col(c) for c in COUNTED_ORDER], *[F.col(c) for c in fields if c not in COUNTED_ORDER])
    best = _ordered(countable).groupBy("voter_id").agg(F.min(keyed).alias("b"))
    return best.select("voter_id", *[F.col("b")[c].alias(c) for c in DECODED_VOTE.fieldNames() if c != "voter_id"])


def repeat_vote_messages(countable: DataFrame) -> DataFrame:
    """Voters with more than one countable message, and the candidate counted."""
    keyed = F.struct(*[F.col(c) for c in COUNTED_ORDER], F.col("candidate_id"))
    per_voter = _ordered(countable).groupBy("voter_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("candidate_id").alias("distinct_candidates"),
        F.min(keyed)["candidate_id"].alias("counted_candidate_id"),
    )
    return per_voter.where(F.col("messages") > 1)


def late_votes(decoded: DataFrame, delay_seconds: float = 60.0) -> DataFrame:
    """Messages appended more than ``delay_seconds`` after their voting time."""
    delay = seconds_between(F.col("log_time"), F.col("voting_time"))
    return decoded.where(F.col("voting_time").isNotNull()).select(
        "topic_partition", "log_offset", "voter_id", "candidate_id", "voting_time", "log_time",
        delay.alias("delay_seconds"),
    ).where(F.col("delay_seconds") > delay_seconds)


def lateness_quantiles(decoded: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Delivery delay: exact count and maximum, approximate p50, p90 and p99."""
    delay = seconds_between(F.col("log_time"), F.col("voting_time"))
    timed = decoded.where(F.col("voting_time").isNotNull()).select(delay.alias("delay"))
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return timed.agg(F.count(F.lit(1)).alias("messages"), q.alias("q"), F.max("delay").alias("max_delay")).select(
        "messages",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
        F.col("max_delay").cast("double").alias("max_delay"),
    )


def approx_distinct_voters_by_state(countable: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per decoded state, an estimate of distinct voter ids (HyperLogLog++)."""
    return countable.groupBy("state").agg(F.approx_count_distinct("voter_id", relative_sd).alias("voters"))


# ---------------------------------------------------------------- results

def votes_per_candidate(counted: DataFrame) -> DataFrame:
    """Summed vote per candidate as the messages name it (id, name, party, photo)."""
    return counted.groupBy(*CANDIDATE_GROUP).agg(F.sum("vote").cast("long").alias("total_votes"))


def turnout_by_state(counted: DataFrame) -> DataFrame:
    """Counted votes per decoded state, whatever their vote value."""
    return counted.groupBy("state").agg(F.count(F.lit(1)).alias("total_votes"))


def party_totals(counted: DataFrame) -> DataFrame:
    """Per party: summed vote and the number of its candidates with counted votes."""
    return counted.groupBy("party_affiliation").agg(
        F.sum("vote").cast("long").alias("total_votes"), F.count_distinct("candidate_id").alias("candidates")
    )


def state_leaders(counted: DataFrame) -> DataFrame:
    """Per state: the leading candidate, its total and the state's total vote."""
    per_pair = counted.groupBy("state", "candidate_id").agg(F.sum("vote").cast("long").alias("total_votes"))
    return per_pair.groupBy("state").agg(
        F.min_by(F.struct("candidate_id", "total_votes"), leader_order("total_votes")).alias("w"),
        F.sum("total_votes").cast("long").alias("state_votes"),
    ).select("state", F.col("w.candidate_id").alias("candidate_id"), F.col("w.total_votes").alias("total_votes"),
             "state_votes")


def leading_candidate(totals: DataFrame) -> DataFrame:
    """The total row with the most votes, ties to the lowest candidate id; none if empty."""
    return totals.where(F.col("total_votes").isNotNull()).orderBy(F.desc("total_votes"), F.asc("candidate_id")).limit(1)


def leader_margin(counted: DataFrame) -> DataFrame:
    """Leader and runner-up by total per candidate id, and the margin between them."""
    per_candidate = counted.groupBy("candidate_id").agg(F.sum("vote").cast("long").alias("total_votes"))
    top_two = per_candidate.orderBy(F.desc("total_votes"), F.asc("candidate_id")).limit(2)
    pair = top_two.agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by(F.struct("candidate_id", "total_votes"), leader_order("total_votes")).alias("lead"),
        F.max_by(F.struct("candidate_id", "total_votes"), leader_order("total_votes")).alias("runner"),
    ).where(F.col("n") == 2)
    return pair.select(
        F.col("lead.candidate_id").alias("leader_id"),
        F.col("runner.candidate_id").alias("runner_up_id"),
        F.col("lead.total_votes").alias("leader_votes"),
        F.col("runner.total_votes").alias("runner_up_votes"),
        (F.col("lead.total_votes") - F.col("runner.total_votes")).alias("margin"),
    )


def encode_tally_messages(totals: DataFrame) -> DataFrame:
    """Candidate totals as changelog messages: the id plus a JSON value with nulls kept."""
    return totals.select(
        "candidate_id",
        to_json_value(F.struct(*[F.col(c) for c in CANDIDATE_GROUP], F.col("total_votes"))).alias("msg_value"),
    )
