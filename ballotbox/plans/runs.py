"""Job queries: run a job on the input tables in a fresh folder and return what it wrote.

Each run gets its own folder under the session's checkpoint root, so runs
never share checkpoints or tables.  Streaming jobs run with an available-now
trigger: they drain everything the input holds, then stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballotbox.operators import results
from ballotbox.plans import election, inputs, jobs
from ballotbox.session import new_run_folder, streaming_session
from ballotbox.sources.tables import read_table, read_table_stream
from ballotbox.streaming import compaction, intake, tally
from ballotbox.streaming.runner import await_all


def register_voters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration job: store the roll, quarantine refused profiles, announce voters; returns the roll."""
    wh = jobs.Warehouse(new_run_folder(spark, "register-voters"))
    jobs.register_voters(spark, read_table(spark, data_dir, "voter_profiles"), wh)
    return jobs.stored_roll(spark, wh)


def register_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate registration job; returns the stored roster."""
    wh = jobs.Warehouse(new_run_folder(spark, "register-candidates"))
    jobs.register_candidates(spark, read_table(spark, data_dir, "candidate_profiles"), wh)
    return jobs.stored_roster(spark, wh)


def top_up_roster(spark: SparkSession, data_dir: str, target: int = 3) -> DataFrame:
    """Fill an empty roster to ``target`` nominees in fetch order; returns those added."""
    wh = jobs.Warehouse(new_run_folder(spark, "top-up-roster"))
    jobs.top_up_roster(spark, read_table(spark, data_dir, "candidate_profiles"), wh, target)
    return jobs.stored_roster(spark, wh)


def publish_voter_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Announce every roll entry on the voter topic; returns the published messages."""
    wh = jobs.Warehouse(new_run_folder(spark, "publish-voters"))
    jobs.publish_voters(spark, inputs.roll(spark, data_dir), wh)
    return jobs.published(spark, wh, "voter_topic")


def apply_roll_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll maintenance job: register the roll, apply the clerks' changes, write a new snapshot."""
    wh = jobs.Warehouse(new_run_folder(spark, "roll-maintenance"))
    jobs.register_voters(spark, read_table(spark, data_dir, "voter_profiles"), wh, announce=False)
    snapshot = wh.table("voters_snapshots/after_changes")
    jobs.apply_roll_changes(spark, wh.table("voters"), read_table(spark, data_dir, "roll_changes"), snapshot)
    return spark.read.schema(jobs.VOTER).parquet(snapshot)


def _intake_run(spark: SparkSession, data_dir: str) -> intake.IntakePaths:
    """Run the intake over the ballot stream against the roll and roster of the profiles.

    The roll is kept in memory (spilling to disk) while the stream runs, so
    every micro-batch joins against it without recomputing registration.
    """
    paths = intake.IntakePaths(new_run_folder(spark, "ballot-intake"))
    stream_spark = streaming_session(spark)
    roll = inputs.roll(stream_spark, data_dir).persist()
    try:
        casts = read_table_stream(stream_spark, data_dir, "ballot_casts")
        await_all(stream_spark, [intake.start_intake(casts, roll, inputs.roster(stream_spark, data_dir), paths)])
    finally:
        roll.unpersist()
    return paths


def ballot_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming intake over the ballot casts; returns the vote ledger."""
    return intake.ledger(spark, _intake_run(spark, data_dir))


def vote_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming intake; returns the enriched vote messages it published."""
    return intake.published_votes(spark, _intake_run(spark, data_dir))


def intake_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming intake; returns every ballot that it refused, with the reason."""
    return intake.rejects(spark, _intake_run(spark, data_dir))


def repair_vote_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find admitted votes that never reached the vote topic and publish them; returns their messages."""
    wh = jobs.Warehouse(new_run_folder(spark, "repair-vote-feed"))
    feed = read_table(spark, data_dir, "vote_feed")
    jobs.repair_vote_topic(spark, feed, inputs.ledger(spark, data_dir), inputs.roll(spark, data_dir),
                           inputs.roster_for_joins(spark, data_dir), wh)
    return jobs.published(spark, wh, jobs.VOTE_TOPIC)


def ongoing_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration as a stream of fetched profiles; returns what became of every profile."""
    root = new_run_folder(spark, "ongoing-registration")
    wh, stream_spark = jobs.Warehouse(root), streaming_session(spark)
    profiles = read_table_stream(stream_spark, data_dir, "voter_profiles")
    await_all(stream_spark, [jobs.start_registration(profiles, wh, f"{root}/checkpoints/registration")])
    return jobs.registration_outcomes(spark, wh)


def run_election(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register, update the roll, take in ballots, tally the published votes; returns votes per state and candidate."""
    stream_spark = streaming_session(spark)
    run = election.Election(stream_spark, new_run_folder(spark, "election"))
    run.register(read_table(stream_spark, data_dir, "voter_profiles"), read_table(stream_spark, data_dir, "candidate_profiles"))
    run.update_roll(read_table(stream_spark, data_dir, "roll_changes"))
    run.take_in(read_table_stream(stream_spark, data_dir, "ballot_casts"))
    run.count()
    return run.results()


def _tally_run(spark: SparkSession, data_dir: str, outputs: list[tally.Totals], quarantine: bool = False) -> tally.TallyPaths:
    """Tally the vote topic to its end, keeping the given totals."""
    paths = tally.TallyPaths(new_run_folder(spark, "live-tally"))
    stream_spark = streaming_session(spark)
    topic = read_table_stream(stream_spark, data_dir, "vote_feed")
    tally.run_to_end(stream_spark, tally.start_tally(topic, paths, outputs=outputs, quarantine=quarantine))
    return paths


def live_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming tally with turnout and quarantine alongside; returns the final candidate totals."""
    paths = _tally_run(spark, data_dir, [tally.BY_CANDIDATE, tally.BY_STATE], quarantine=True)
    return tally.current_totals(spark, paths, tally.BY_CANDIDATE)


def running_turnout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming turnout per voter state; returns the final counts."""
    return tally.current_totals(spark, _tally_run(spark, data_dir, [tally.BY_STATE]), tally.BY_STATE)


def running_turnout_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The update-mode changelog of votes per state, one row per changed count per batch."""
    changes = tally.changelog(spark, _tally_run(spark, data_dir, [tally.BY_STATE]), tally.BY_STATE)
    return changes.select("batch_id", "state", "total_votes")


def hourly_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming votes per candidate and UTC hour of voting time; returns the final counts."""
    return tally.current_totals(spark, _tally_run(spark, data_dir, [tally.BY_HOUR]), tally.BY_HOUR, "votes")


def counted_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming deduplication of the vote topic; returns the counted message per voter."""
    return tally.counted_votes(spark, _tally_run(spark, data_dir, []))


def counted_vote_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes that came into the count or left it, per micro-batch of the vote topic."""
    return tally.counted_vote_changes(spark, _tally_run(spark, data_dir, []))


def tally_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The update-mode changelog of candidate totals, one row per changed total per batch."""
    return tally.changelog(spark, _tally_run(spark, data_dir, [tally.BY_CANDIDATE]), tally.BY_CANDIDATE)


def latest_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tally's changelog reduced to one current total per candidate id."""
    return results.latest_totals(tally_changelog(spark, data_dir))


def results_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard row: roll and roster counts with the leader from the tally's changelog."""
    totals = results.latest_totals(tally_changelog(spark, data_dir)).drop("batch_id")
    return results.results_board(inputs.roll(spark, data_dir), inputs.roster(spark, data_dir), totals)


def compact_voter_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming upsert of the voter topic into the keyed voter table; returns the table."""
    paths = compaction.CompactionPaths(new_run_folder(spark, "compact-voter-feed"))
    stream_spark = streaming_session(spark)
    topic = read_table_stream(stream_spark, data_dir, "voter_feed")
    await_all(stream_spark, [compaction.start_compaction(topic, paths)])
    return compaction.compacted_voters(spark, paths)
