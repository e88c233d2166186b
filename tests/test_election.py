"""The whole election, stopped and resumed; registration over several runs; repair of the vote topic."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ballotbox import schemas
from ballotbox.operators import ballots as ballot_ops, registry, results, roll as roll_ops, vote_feed
from ballotbox.plans import ballots, inputs, jobs, registry as registry_plans, runs
from ballotbox.plans.election import Election
from ballotbox.session import streaming_session
from ballotbox.sources import topics
from ballotbox.sources.tables import read_table, read_table_stream
from ballotbox.streaming import intake, tally
from tests import streams
from tests.builders import at, profile, voter_responses, vote_value


def _set(df, *columns):
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def _recount(spark, data_dir):
    """The result in one batch: ballots against the updated roll, counted per state and candidate."""
    roll = roll_ops.apply_roll_changes(inputs.roll(spark, data_dir), read_table(spark, data_dir, "roll_changes"))
    roster = inputs.roster(spark, data_dir)
    ledger = ballot_ops.admit_first_votes(inputs.stamped(spark, data_dir), roll, roster)
    return ledger.join(roll, "voter_id").join(roster, "candidate_id").groupBy(
        F.col("address_state").alias("state"), "candidate_id", "candidate_name", "party_affiliation"
    ).agg(F.sum("vote").alias("total_votes"))


class RepeatingBroker:
    """Stands in for a message broker: keeps messages in arrival order and delivers each of them twice."""

    def __init__(self, folder: str):
        self.folder, self.sent = folder, 0

    def __call__(self, topic, messages, batch_id):
        for _ in range(2):
            log = topics.as_topic_log(messages.select("msg_key", "msg_value"), self.sent, F.current_timestamp())
            log.write.mode("append").parquet(f"{self.folder}/{topic}")
            self.sent += 1


def _run(election, spark, data_dir, stages):
    """Run the first ``stages`` stages, then drop everything that was held in memory."""
    steps = [
        lambda: election.register(read_table(spark, data_dir, "voter_profiles"), read_table(spark, data_dir, "candidate_profiles")),
        lambda: election.update_roll(read_table(spark, data_dir, "roll_changes")),
        lambda: election.take_in(read_table_stream(spark, data_dir, "ballot_casts")),
        lambda: election.count(),
    ]
    for step in steps[:stages]:
        step()


@pytest.mark.parametrize("broker", [False, True])
def test_an_election_stopped_after_any_stage_gives_the_batch_result(spark, sf_small, tmp_path, broker):
    stream_spark, root = streaming_session(spark), str(tmp_path / "election")
    sink = RepeatingBroker(str(tmp_path / "broker")) if broker else None

    def read_votes():
        return stream_spark.readStream.schema(schemas.TOPIC_MESSAGE).parquet(f"{sink.folder}/votes_topic")

    for stages in [4] if broker else [1, 2, 3, 4, 4]:
        election = Election(stream_spark, root, sink, read_votes if broker else None)
        _run(election, stream_spark, sf_small, stages)
    assert _set(election.results()) == _set(_recount(spark, sf_small))
    total = election.results().agg(F.sum("total_votes")).first()[0]
    assert total == intake.ledger(spark, election.intake).count() > 0
    if broker:
        announced = spark.read.parquet(f"{sink.folder}/voter_topic")
        assert announced.count() == 2 * jobs.stored_roll(spark, election.warehouse).count()


def test_every_profile_is_stored_or_refused_once_over_several_runs(spark, tmp_path):
    wh = jobs.Warehouse(str(tmp_path / "wh"))
    first = [(1, at(8), 200, [profile("a"), profile("b"), profile(None)]), (2, at(9), 200, [profile("a")])]
    second = [(3, at(7), 200, [profile("a"), profile("c"), profile("c", last="x" * 300)]), (4, at(7), 503, None)]
    for rows in (first, first, second, first + second):
        jobs.register_voters(spark, voter_responses(spark, rows), wh)
    outcomes = {(r.response_id, r.result_index): (r.voter_id, r.outcome) for r in jobs.registration_outcomes(spark, wh).collect()}
    assert outcomes == {(1, 0): ("a", "registered"), (1, 1): ("b", "registered"), (1, 2): (None, "null_id"), (2, 0): ("a", "repeat"),
                        (3, 0): ("a", "repeat"), (3, 1): ("c", "registered"), (3, 2): ("c", "too_long")}
    assert jobs.registration_outcomes(spark, wh).count() == len(outcomes)
    assert sorted(r.msg_key.decode() for r in jobs.published(spark, wh, "voter_topic").collect()) == ["a", "b", "c"]


def test_a_run_that_stopped_between_its_writes_is_completed(spark, tmp_path):
    wh = jobs.Warehouse(str(tmp_path / "wh"))
    rows = voter_responses(spark, [(1, at(8), 200, [profile("a"), profile("a")])])
    stored = registry.first_per_id(registry.classified_voter_profiles(rows), "voter_id", schemas.VOTER_COLUMNS)
    stored.select(*jobs.VOTERS.stored.fieldNames()).write.parquet(wh.table("voters"))
    jobs.register_voters(spark, rows, wh)
    assert _set(jobs.registration_outcomes(spark, wh), "result_index", "outcome") == {(0, "registered"), (1, "repeat")}


def test_streamed_registration_gives_the_outcomes_of_the_batch(spark, odd):
    outcomes = runs.ongoing_registration(spark, odd)
    refused = registry_plans.profile_rejects(spark, odd)
    assert _set(outcomes.where("outcome != 'registered'")) == _set(refused)
    assert _set(outcomes.where("outcome = 'registered'"), "voter_id") == _set(inputs.roll(spark, odd), "voter_id")
    assert outcomes.count() == registry_plans.flatten_voter_profiles(spark, odd).count()


def test_repaired_topic_lacks_no_ledger_vote_and_needs_no_second_repair(spark, sf_small, tmp_path):
    wh, feed = jobs.Warehouse(str(tmp_path / "wh")), read_table(spark, sf_small, "vote_feed")
    ledger, roll, roster = (part(spark, sf_small) for part in (inputs.ledger, inputs.roll, inputs.roster))
    before = inputs.counted_votes(spark, sf_small)
    missing = results.ledger_feed_reconcile(ledger, before).where("status = 'missing_in_feed'")
    for _ in range(2):
        jobs.repair_vote_topic(spark, feed, ledger, roll, roster, wh)
        sent = jobs.published(spark, wh, "votes_topic")
        assert _set(sent, F.col("msg_key").cast("string")) == _set(missing, "voter_id") != set()
    repaired = feed.unionByName(topics.read_folder_topic(spark, wh.topic("votes_topic")))
    counted = vote_feed.counted_votes(vote_feed.countable_votes(vote_feed.decode_vote_feed(repaired)))
    assert results.ledger_feed_reconcile(ledger, counted).where("status = 'missing_in_feed'").isEmpty()
    assert _set(before) <= _set(counted)


def test_refused_ballots_balance_the_intake(spark, odd):
    refused = runs.intake_rejects(spark, odd)
    audit = ballots.intake_audit(spark, odd).first()
    reasons = {r.reason: r["count"] for r in refused.groupBy("reason").count().collect()}
    assert reasons == {name: audit[name] for name in ("unknown_voter", "unknown_candidate", "repeat")}
    admitted = ballot_ops.admitted_ballots(inputs.stamped(spark, odd), inputs.roll(spark, odd), inputs.roster(spark, odd))
    expected = inputs.stamped(spark, odd).join(admitted, "ballot_id", "left_anti")
    columns = ["ballot_id", "voter_id", "candidate_id", "voting_time"]
    assert refused.columns == [*columns, "reason"] and _set(refused, *columns) == _set(expected, *columns)


def test_changes_of_one_batch_are_the_counted_votes(spark, odd):
    changes = runs.counted_vote_changes(spark, odd)
    fields = ["voter_id", "candidate_id", "candidate_name", "party_affiliation", "photo_url", "state", "voting_time", "vote"]
    assert _set(changes, "batch_id", "change", *fields) == {(0, 1, *row) for row in _set(inputs.counted_votes(spark, odd), *fields)}
    log = runs.running_turnout_changelog(spark, odd)
    assert _set(log) == {(0, *row) for row in _set(vote_feed.turnout_by_state(inputs.counted_votes(spark, odd)))}


def test_only_a_different_vote_is_a_change(spark, tmp_path):
    source, paths = str(tmp_path / "topic"), tally.TallyPaths(str(tmp_path / "run"))
    batches = [
        [(0, 0, at(12), "a", vote_value("a", "c2", "2026-11-03 11:00:00")), (0, 1, at(12), "b", vote_value("b", "c1", state="East"))],
        [(1, 0, at(11), "a", vote_value("a", "c2", "2026-11-03 11:00:00")), (1, 1, at(13), "b", vote_value("b", "c9", "2026-11-03 12:00:00"))],
        [(0, 2, at(14), "b", vote_value("b", "c2", "2026-11-03 09:00:00", state="West"))],
    ]
    for index, rows in enumerate(batches):
        streams.write_batch_file(source, index, rows, streams.TOPIC)
    stream = spark.readStream.schema(schemas.TOPIC_MESSAGE).option("maxFilesPerTrigger", 1).parquet(source)
    tally.run_to_end(spark, tally.start_tally(stream, paths, outputs=[tally.BY_STATE], quarantine=False))
    changes = tally.counted_vote_changes(spark, paths)
    assert _set(changes, "batch_id", "voter_id", "change", "candidate_id") == {
        (0, "a", 1, "c2"), (0, "b", 1, "c1"), (2, "b", -1, "c1"), (2, "b", 1, "c2")}
    assert {r.voter_id: r.topic_partition for r in tally.counted_votes(spark, paths).collect()} == {"a": 1, "b": 0}
    assert _set(tally.changelog(spark, paths, tally.BY_STATE), "batch_id", "state", "total_votes") == {
        (0, "North Vale", 1), (0, "East", 1), (2, "East", None), (2, "West", 1)}
