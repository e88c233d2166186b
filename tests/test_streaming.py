"""Streaming jobs: stream equals batch, restarts, replays and late data."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ballotbox import schemas
from ballotbox.operators import ballots, results, vote_feed, voter_feed
from ballotbox.sources import topics
from ballotbox.streaming import compaction, intake, tally
from tests import streams
from tests.builders import at, casts, roll, roster, vote_value


ALL = [tally.BY_CANDIDATE, tally.BY_STATE, tally.BY_HOUR, tally.BY_STATE_AND_CANDIDATE]


def _topic_stream(spark, folder, per_trigger=1):
    return spark.readStream.schema(schemas.TOPIC_MESSAGE).option("maxFilesPerTrigger", per_trigger).parquet(folder)


def _batch_totals(spark, folder):
    feed = spark.read.schema(schemas.TOPIC_MESSAGE).parquet(folder)
    return vote_feed.votes_per_candidate(vote_feed.counted_votes(vote_feed.countable_votes(vote_feed.decode_vote_feed(feed))))


def _rows(df, *cols):
    rows = [tuple(r[c] for c in cols) for r in df.collect()]
    return sorted(rows, key=lambda row: [(value is None, str(value)) for value in row])


# Batches of made-up vote messages: (partition, offset, log_time, key, value).
BATCH_1 = [
    (0, 0, at(11, 0, 5), "a", vote_value("a", "c2", "2026-11-03 11:00:00")),
    (0, 1, at(11, 1), "b", vote_value("b", "c1", "2026-11-03 11:01:00", state="East")),
    (0, 2, at(11, 2), "k", vote_value("k", "c1", "2026-11-03 11:02:00")),
]
BATCH_2 = [
    (1, 0, at(13, 0), "a", vote_value("a", "c1", "2026-11-03 10:00:00")),
    (0, 1, at(13, 1), "b", vote_value("b", "c1", "2026-11-03 11:01:00", state="East")),
    (1, 1, at(13, 2), "x", b'{"voter_id": "x", "candid'),
    (1, 2, at(13, 3), "y", None),
] + [(2, i, at(13, 4), "k", vote_value("k", "c2", "2026-11-03 12:00:00")) for i in range(50)]
BATCH_3 = [
    (2, 100, at(15), "d", vote_value("d", "c2", "2026-11-03T14:00:00Z", nested={"state": "North"})),
    (2, 101, at(15, 1), "e", vote_value("e", "c2", "", vote="1")),
]


def test_tally_equals_batch_across_batches_and_a_restart(spark, tmp_path):
    source = str(tmp_path / "vote_topic")
    paths = tally.TallyPaths(str(tmp_path / "run"))
    streams.write_batch_file(source, 0, BATCH_1, streams.TOPIC)
    streams.write_batch_file(source, 1, BATCH_2, streams.TOPIC)
    tally.run_to_end(spark, tally.start_tally(_topic_stream(spark, source), paths, outputs=ALL))

    streams.write_batch_file(source, 2, BATCH_3, streams.TOPIC)
    tally.run_to_end(spark, tally.start_tally(_topic_stream(spark, source), paths, outputs=ALL))

    cols = ["candidate_id", "candidate_name", "party_affiliation", "photo_url", "total_votes"]
    expected = _rows(_batch_totals(spark, source), *cols)
    assert _rows(tally.current_totals(spark, paths, tally.BY_CANDIDATE), *cols) == expected
    assert dict((c, t) for c, *_, t in expected) == {"c1": 3, "c2": 2}

    changelog = tally.changelog(spark, paths, tally.BY_CANDIDATE)
    assert changelog.select("batch_id").distinct().count() == 3
    assert _rows(results.latest_totals(changelog), *cols) == expected

    turnout = dict(_rows(tally.current_totals(spark, paths, tally.BY_STATE), "state", "total_votes"))
    assert turnout == {"North Vale": 3, "East": 1, "North": 1}
    hourly = dict(((w.hour, c), v) for w, c, v in _rows(tally.current_totals(spark, paths, tally.BY_HOUR, "votes"), "window_start", "candidate_id", "votes"))
    assert hourly == {(10, "c1"): 1, (11, "c1"): 2, (14, "c2"): 1}

    counted = {r.voter_id: r.candidate_id for r in tally.counted_votes(spark, paths).collect()}
    assert counted == {"a": "c1", "b": "c1", "k": "c1", "d": "c2", "e": "c2"}
    quarantined = spark.read.parquet(paths.quarantine).collect()
    assert sorted(r.reason for r in quarantined) == ["bad_json", "null_value"]


def test_a_late_first_vote_moves_the_count(spark, tmp_path):
    source = str(tmp_path / "vote_topic")
    paths = tally.TallyPaths(str(tmp_path / "run"))
    streams.write_batch_file(source, 0, [(0, 0, at(12), "a", vote_value("a", "c2", "2026-11-03 12:00:00"))],
                             streams.TOPIC)
    streams.write_batch_file(source, 1, [(0, 1, at(14), "a", vote_value("a", "c1", "2026-11-03 09:00:00"))],
                             streams.TOPIC)
    tally.run_to_end(spark, tally.start_tally(_topic_stream(spark, source), paths, outputs=[tally.BY_CANDIDATE]))
    assert _rows(tally.current_totals(spark, paths, tally.BY_CANDIDATE), "candidate_id", "total_votes") == [("c1", 1)]
    log = _rows(tally.changelog(spark, paths, tally.BY_CANDIDATE), "batch_id", "candidate_id", "total_votes")
    assert log == [(0, "c2", 1), (1, "c1", 1), (1, "c2", None)]


def test_replayed_batch_changes_nothing(spark, tmp_path):
    from ballotbox.streaming import counting

    paths = tally.TallyPaths(str(tmp_path / "run"))
    updated = spark.createDataFrame(
        [("a", 0, 0, at(9), "c1", "N", "P", "ph", "S", at(9), 1), ("b", 0, 1, at(9), "c2", "N2", None, "ph2", None, at(9), 1)],
        counting.COUNTED_ROW,
    )
    handler = tally._count_and_fold(paths, [tally.BY_CANDIDATE], topics.FolderSink(paths.topic))
    handler(updated, 0)
    first = _rows(tally.current_totals(spark, paths, tally.BY_CANDIDATE), "candidate_id", "total_votes")
    handler(updated, 0)
    assert _rows(tally.current_totals(spark, paths, tally.BY_CANDIDATE), "candidate_id", "total_votes") == first == [("c1", 1), ("c2", 1)]
    assert tally.changelog(spark, paths, tally.BY_CANDIDATE).count() == 2
    assert tally.counted_votes(spark, paths).count() == 2
    handler(updated, 1)
    assert _rows(tally.current_totals(spark, paths, tally.BY_CANDIDATE), "candidate_id", "total_votes") == first
    assert tally.changelog(spark, paths, tally.BY_CANDIDATE).count() == 2


def test_intake_stream_matches_batch_ledger_and_survives_replay(spark, tmp_path):
    source = str(tmp_path / "casts")
    paths = intake.IntakePaths(str(tmp_path / "run"))
    voters, candidates = roll(spark, ["v1", "v2", "v3"]), roster(spark, ["c1", "c2"])
    b1 = [(1, "v1", "c1", at(9), at(9)), (2, "v1", "c2", at(9, 30), at(9, 30)), (3, "zz", "c1", at(9), at(9)),
          (4, "v2", "bad", at(9), at(9))]
    b2 = [(5, "v2", "c2", at(10), at(10)), (5, "v2", "c2", at(10), at(10)), (6, "v1", "c2", at(10), at(10)),
          (7, "v3", None, None, at(11, 0, 1, 700))]
    streams.write_batch_file(source, 0, b1, streams.CASTS)
    streams.write_batch_file(source, 1, b2, streams.CASTS)
    stream = spark.readStream.schema(schemas.BALLOT_CAST).option("maxFilesPerTrigger", 1).parquet(source)
    tally.run_to_end(spark, [intake.start_intake(stream, voters, candidates, paths)])

    ledger = _rows(intake.ledger(spark, paths), "voter_id", "candidate_id")
    batch = _rows(ballots.admit_first_votes(ballots.stamp_ballots(casts(spark, b1 + b2)), voters, candidates),
                  "voter_id", "candidate_id")
    assert ledger == batch == [("v1", "c1"), ("v2", "c2")]
    reasons = sorted(r.reason for r in intake.rejects(spark, paths).collect())
    assert reasons == ["repeat", "repeat", "unknown_candidate", "unknown_candidate", "unknown_voter"]
    published = [r.msg_key.decode() for r in intake.published_votes(spark, paths).collect()]
    assert sorted(published) == ["v1", "v2"]

    replay = spark.read.schema(schemas.BALLOT_CAST).parquet(os.path.join(source, "part-00001.parquet"))
    intake._handle_batch(paths, voters, candidates, topics.FolderSink(paths.topic))(replay, 1)
    assert _rows(intake.ledger(spark, paths), "voter_id", "candidate_id") == ledger
    assert intake.published_votes(spark, paths).count() == 2
    decoded = vote_feed.decode_vote_feed(intake.published_votes(spark, paths).select(
        F.lit(0).alias("topic_partition"), F.lit(0).cast("long").alias("log_offset"),
        F.current_timestamp().alias("log_time"), "msg_key", "msg_value"))
    assert _rows(decoded, "voter_id", "candidate_id", "vote") == [("v1", "c1", 1), ("v2", "c2", 1)]


def test_intake_refuses_to_start_with_one_candidate(spark, tmp_path):
    source = str(tmp_path / "casts")
    streams.write_batch_file(source, 0, [(1, "v1", "c1", at(9), at(9))], streams.CASTS)
    stream = spark.readStream.schema(schemas.BALLOT_CAST).parquet(source)
    paths = intake.IntakePaths(str(tmp_path / "run"))
    with pytest.raises(RuntimeError):
        intake.start_intake(stream, roll(spark, ["v1"]), roster(spark, ["c1"]), paths)
    assert not os.path.exists(paths.ledger)


def test_compaction_honours_tombstones_against_older_messages(spark, tmp_path):
    source = str(tmp_path / "voter_topic")
    paths = compaction.CompactionPaths(str(tmp_path / "run"))

    def msg(voter_id, city):
        return f'{{"voter_id": "{voter_id}", "address_city": "{city}", "registered_age": 3}}'.encode()

    streams.write_batch_file(source, 0, [(0, 0, at(8), "x", msg("x", "Old")), (0, 1, at(8), "y", msg("y", "A"))],
                             streams.TOPIC)
    streams.write_batch_file(source, 1, [(0, 2, at(9), "x", None), (0, 3, at(9), "y", msg("y", "B")),
                                         (0, 4, at(9), None, msg("z", "nokey")), (0, 5, at(9), "w", b"{bad")],
                             streams.TOPIC)
    streams.write_batch_file(source, 2, [(1, 0, at(7), "x", msg("x", "Older"))], streams.TOPIC)
    stream = _topic_stream(spark, source)
    tally.run_to_end(spark, [compaction.start_compaction(stream, paths)])
    got = {r.voter_id: r.address_city for r in compaction.compacted_voters(spark, paths).collect()}
    assert got == {"y": "B"}
    feed = spark.read.schema(schemas.TOPIC_MESSAGE).parquet(source)
    batch = voter_feed.compacted_voters(voter_feed.latest_per_key(voter_feed.voter_upserts(feed)))
    assert {r.voter_id: r.address_city for r in batch.collect()} == got


def test_intake_publishes_a_topic_the_tally_reads(spark, tmp_path):
    source = str(tmp_path / "casts")
    voters, candidates = roll(spark, ["v1", "v2", "v3", "v4"]), roster(spark, ["c1", "c2", "c3"])
    rows = [(1, "v1", "c1", at(9), at(9)), (2, "v2", "c2", at(9), at(9)), (3, "v3", "c2", at(10), at(10)),
            (4, "v1", "c3", at(11), at(11)), (5, "v4", "zz", at(11), at(11))]
    streams.write_batch_file(source, 0, rows[:2], streams.CASTS)
    streams.write_batch_file(source, 1, rows[2:], streams.CASTS)
    intake_paths = intake.IntakePaths(str(tmp_path / "intake"))
    stream = spark.readStream.schema(schemas.BALLOT_CAST).option("maxFilesPerTrigger", 1).parquet(source)
    tally.run_to_end(spark, [intake.start_intake(stream, voters, candidates, intake_paths)])

    tally_paths = tally.TallyPaths(str(tmp_path / "tally"))
    topic = intake.vote_topic(spark, intake_paths, streaming=True)
    tally.run_to_end(spark, tally.start_tally(topic, tally_paths))
    recount = ballots.ledger_recount(intake.ledger(spark, intake_paths), candidates)
    assert _rows(tally.current_totals(spark, tally_paths, tally.BY_CANDIDATE), "candidate_id", "total_votes") == \
        _rows(recount, "candidate_id", "total_votes") == [("c1", 1), ("c2", 2)]
    positions = intake.vote_topic(spark, intake_paths).select("topic_partition", "log_offset").distinct().count()
    assert positions == 3


def test_first_failure_is_surfaced_and_others_stopped(spark, tmp_path):
    from ballotbox.streaming.runner import await_all

    source = str(tmp_path / "vote_topic")
    streams.write_batch_file(source, 0, BATCH_1, streams.TOPIC)

    def broken(batch, batch_id):
        raise ValueError("made-up failure for the test")

    slow = (_topic_stream(spark, source).writeStream.format("noop")
            .option("checkpointLocation", str(tmp_path / "ck-slow")).trigger(processingTime="1 second").start())
    bad = (_topic_stream(spark, source).writeStream.foreachBatch(broken)
           .option("checkpointLocation", str(tmp_path / "ck-bad")).start())
    with pytest.raises(RuntimeError):
        await_all(spark, [slow, bad])
    assert not slow.isActive and not bad.isActive


@pytest.mark.parametrize("seed", [1, 2])
def test_shuffled_arrival_of_the_real_feed_gives_the_batch_result(spark, sf_small, tmp_path, seed):
    import random

    import pyarrow.parquet as pq

    table = pq.read_table(os.path.join(sf_small, "vote_feed.parquet")).cast(streams.TOPIC)
    rows = list(zip(*[table.column(name).to_pylist() for name in streams.TOPIC.names]))
    random.Random(seed).shuffle(rows)
    source = str(tmp_path / "vote_topic")
    for index in range(5):
        streams.write_batch_file(source, index, rows[index::5], streams.TOPIC)
    paths = tally.TallyPaths(str(tmp_path / "run"))
    tally.run_to_end(spark, tally.start_tally(_topic_stream(spark, source), paths, outputs=ALL, quarantine=False))

    feed = spark.read.schema(schemas.TOPIC_MESSAGE).parquet(source)
    counted = vote_feed.counted_votes(vote_feed.countable_votes(vote_feed.decode_vote_feed(feed)))
    cols = ["candidate_id", "candidate_name", "party_affiliation", "photo_url", "total_votes"]
    assert _rows(tally.current_totals(spark, paths, tally.BY_CANDIDATE), *cols) == _rows(vote_feed.votes_per_candidate(counted), *cols)
    assert _rows(tally.current_totals(spark, paths, tally.BY_STATE), "state", "total_votes") == \
        _rows(vote_feed.turnout_by_state(counted), "state", "total_votes")
    assert _rows(tally.current_totals(spark, paths, tally.BY_HOUR, "votes"), "window_start", "candidate_id", "votes") == _rows(
        counted.where("voting_time IS NOT NULL").groupBy(F.window("voting_time", "1 hour")["start"].alias("w"),
                                                         "candidate_id").agg(F.sum("vote").alias("v")),
        "w", "candidate_id", "v")
    assert _rows(tally.counted_votes(spark, paths), "voter_id", "candidate_id", "log_offset") == \
        _rows(counted, "voter_id", "candidate_id", "log_offset")
    assert _rows(results.latest_totals(tally.changelog(spark, paths, tally.BY_CANDIDATE)), *cols) == \
        _rows(vote_feed.votes_per_candidate(counted), *cols)


def test_shuffled_arrival_of_the_real_voter_feed_compacts_like_batch(spark, sf_small, tmp_path):
    import random

    import pyarrow.parquet as pq

    table = pq.read_table(os.path.join(sf_small, "voter_feed.parquet")).cast(streams.TOPIC)
    rows = list(zip(*[table.column(name).to_pylist() for name in streams.TOPIC.names]))
    random.Random(3).shuffle(rows)
    source = str(tmp_path / "voter_topic")
    for index in range(4):
        streams.write_batch_file(source, index, rows[index::4], streams.TOPIC)
    paths = compaction.CompactionPaths(str(tmp_path / "run"))
    tally.run_to_end(spark, [compaction.start_compaction(_topic_stream(spark, source), paths)])
    feed = spark.read.schema(schemas.TOPIC_MESSAGE).parquet(source)
    batch = voter_feed.compacted_voters(voter_feed.latest_per_key(voter_feed.voter_upserts(feed)))
    cols = batch.columns
    assert _rows(compaction.compacted_voters(spark, paths), *cols) == _rows(batch, *cols)


def test_streaming_count_combines_before_the_shuffle(spark, tmp_path, capsys):
    source = str(tmp_path / "vote_topic")
    streams.write_batch_file(source, 0, BATCH_1 + BATCH_2, streams.TOPIC)
    paths = tally.TallyPaths(str(tmp_path / "run"))
    (query,) = tally.start_tally(_topic_stream(spark, source), paths, outputs=[tally.BY_CANDIDATE], quarantine=False)
    tally.run_to_end(spark, [query])
    capsys.readouterr()
    query.explain()
    text = capsys.readouterr().out
    assert "StateStoreSave" in text
    assert "partial_min" in text.split("Exchange hashpartitioning(voter_id")[1]
