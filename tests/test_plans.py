"""Physical plans: broadcasts, pruning, pushdown, map-side combining, no Python."""

from __future__ import annotations

import pytest

from ballotbox.operators import registry
from ballotbox.plans import ballots, jobs, registry as registry_plans, runs, voters, votes
from ballotbox.session import new_run_folder


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_roster_is_broadcast_and_roll_is_not(spark, sf_small):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(ballots.enrich_ballots(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert text.count("BroadcastExchange") == 1
    assert "candidate_profiles" in text.split("BroadcastExchange")[1]
    assert "SortMergeJoin" in text


def test_vote_decoding_reads_only_needed_columns(spark, sf_small):
    df = votes.decode_vote_feed(spark, sf_small)
    scan = [line for line in plan_text(df).splitlines() if "FileScan parquet" in line]
    assert scan and "msg_key" not in scan[0] and "msg_value" in scan[0]


def test_profile_fields_that_registration_ignores_are_not_read(spark, sf_small):
    stored = spark.read.parquet(f"{sf_small}/voter_profiles.parquet").schema.simpleString()
    read = registry_plans.read_table(spark, sf_small, "voter_profiles").schema.simpleString()
    for field in ("thumbnail", "offset", "sha256", "title"):
        assert field in stored and field not in read


def test_messages_are_parsed_once(spark, sf_small):
    for query in (votes.decode_vote_feed, votes.votes_per_candidate, votes.corrupt_vote_messages, voters.decode_voter_feed):
        assert plan_text(query(spark, sf_small)).count("from_json(") == 1, query.__name__


def test_lookup_on_a_stored_roll_pushes_the_filter(spark, sf_small):
    wh = jobs.Warehouse(new_run_folder(spark, "plan-test"))
    jobs.register_voters(spark, registry_plans.read_table(spark, sf_small, "voter_profiles"), wh)
    df = registry.lookup_voter(jobs.stored_roll(spark, wh), "Ann Lee")
    assert "PushedFilters: [IsNotNull(voter_name), EqualTo(voter_name,Ann Lee)]" in plan_text(df)


def test_counted_votes_combine_before_the_shuffle(spark, sf_small):
    text = plan_text(votes.counted_votes_batch(spark, sf_small))
    below_shuffle = text.split("Exchange hashpartitioning(voter_id")[1]
    assert "partial_min" in below_shuffle


def test_leader_is_a_top_one(spark, sf_small):
    assert "TakeOrderedAndProject" in plan_text(votes.leading_candidate(spark, sf_small))


BATCH = [registry_plans.flatten_voter_profiles, registry_plans.profile_rejects, registry_plans.profile_conflicts,
         ballots.enrich_ballots, ballots.ballot_attempts, ballots.intake_audit, ballots.turnout_rate_by_state,
         votes.decode_vote_feed, votes.votes_per_candidate, votes.scoreboard, votes.leader_by_hour,
         votes.state_leaders, voters.roll_history, voters.roll_as_of, voters.decode_voter_feed]


@pytest.mark.parametrize("query", BATCH, ids=lambda q: q.__name__)
def test_batch_plans_stay_in_the_jvm(spark, sf_small, query):
    text = plan_text(query(spark, sf_small))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_job_queries_return_written_tables(spark, sf_small):
    text = plan_text(runs.register_voters(spark, sf_small))
    assert "FileScan parquet" in text and "voter_profiles" not in text


def test_as_of_bound_reaches_the_changes_scan(spark, sf_small):
    text = plan_text(voters.roll_as_of(spark, sf_small))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "roll_changes" in line]
    assert scans and "LessThanOrEqual(changed_at" in scans[0] and "In(op" in scans[0]
