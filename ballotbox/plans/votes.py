"""Vote-topic queries: decoding, quarantine, counted votes and standings (batch)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballotbox.operators import results, vote_feed
from ballotbox.plans import inputs
from ballotbox.sources.tables import read_table


def decode_vote_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vote message that is a JSON object, typed and with its log position."""
    return inputs.decoded_votes(spark, data_dir)


def corrupt_vote_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote messages the tally cannot count, with the reason."""
    return vote_feed.corrupt_vote_messages(read_table(spark, data_dir, "vote_feed"))


def counted_votes_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one counted message per voter, computed in one batch."""
    return inputs.counted_votes(spark, data_dir)


def repeat_vote_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voters with several countable messages and the candidate counted."""
    return vote_feed.repeat_vote_messages(inputs.countable_votes(spark, data_dir))


def votes_per_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch recount of the vote topic per candidate."""
    return inputs.candidate_totals(spark, data_dir)


def turnout_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch count of counted votes per voter state."""
    return vote_feed.turnout_by_state(inputs.counted_votes(spark, data_dir))


def party_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted votes and candidates per party."""
    return vote_feed.party_totals(inputs.counted_votes(spark, data_dir))


def state_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading candidate in each state."""
    return vote_feed.state_leaders(inputs.counted_votes(spark, data_dir))


def leader_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the leader is ahead of the runner-up."""
    return vote_feed.leader_margin(inputs.counted_votes(spark, data_dir))


def leading_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The candidate currently leading the count."""
    return vote_feed.leading_candidate(inputs.candidate_totals(spark, data_dir))


def scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every roster candidate with votes, share and position."""
    return results.scoreboard(inputs.roster(spark, data_dir), inputs.counted_votes(spark, data_dir))


def leader_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cumulative leader at the end of each hour."""
    return results.leader_by_hour(inputs.counted_votes(spark, data_dir))


def late_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages appended more than the one-minute watermark delay after their time."""
    return vote_feed.late_votes(inputs.decoded_votes(spark, data_dir))


def lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distribution of delivery delay."""
    return vote_feed.lateness_quantiles(inputs.decoded_votes(spark, data_dir))


def approx_distinct_voters_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct voters per state seen on the vote topic."""
    return vote_feed.approx_distinct_voters_by_state(inputs.countable_votes(spark, data_dir))


def encode_tally_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate totals encoded as changelog messages."""
    return vote_feed.encode_tally_messages(inputs.candidate_totals(spark, data_dir))


def results_board_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard row from the batch recount (equal to the tally's final totals)."""
    return results.results_board(inputs.roll(spark, data_dir), inputs.roster(spark, data_dir),
                                 inputs.candidate_totals(spark, data_dir))
