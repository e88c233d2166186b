"""The whole election as one job that can stop anywhere and go on.

1. Register voters and nominees, and announce the voters.
2. Bring the roll up to date with the clerks' changes.
3. Take in ballots as a stream: record the ledger, publish the admitted votes.
4. Tally the published votes as a stream, per state and candidate.

A finished batch stage leaves a mark and is passed over by later runs; one that
was stopped is done again, which changes nothing it had stored.  The streams go
on from their checkpoints, so a later run also takes in ballots that arrived
since.  The roll and the roster stay as they were when the ballots were opened.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ballotbox.operators import roll as roll_ops
from ballotbox.plans import jobs
from ballotbox.schemas import VOTER
from ballotbox.sources import store, topics
from ballotbox.streaming import intake, tally
from ballotbox.streaming.runner import await_all

_MARK = T.StructType([T.StructField("stage", T.StringType())])


class Election:
    """One election under ``root``.

    ``publish`` takes all messages, and ``read_votes`` gives the vote topic
    back as a stream; by default both use folders under ``root``.
    """

    def __init__(self, spark: SparkSession, root: str, publish: topics.Sink | None = None,
                 read_votes: Callable[[], DataFrame] | None = None):
        self.spark, self.publish = spark, publish
        self.warehouse = jobs.Warehouse(f"{root}/registry")
        self.intake = intake.IntakePaths(f"{root}/intake")
        self.tally = tally.TallyPaths(f"{root}/tally")
        self.read_votes = read_votes or (lambda: intake.vote_topic(spark, self.intake, streaming=True))

    def _once(self, name: str, stage: Callable[[], None]) -> None:
        """Run a stage unless an earlier run has finished it."""
        mark = self.warehouse.table(f"finished_stages/{name}")
        if not store.exists(self.spark, mark, _MARK):
            stage()
            store.create_table(self.spark, mark, _MARK)

    def register(self, profiles: DataFrame, nominees: DataFrame) -> None:
        """Stage 1: the roll, the roster and the voter topic."""
        self._once("voters", lambda: jobs.register_voters(self.spark, profiles, self.warehouse, publish=self.publish))
        self._once("candidates", lambda: jobs.register_candidates(self.spark, nominees, self.warehouse))

    def update_roll(self, changes: DataFrame) -> None:
        """Stage 2: the roll that ballots are checked against."""
        def stage() -> None:
            roll = roll_ops.apply_roll_changes(jobs.stored_roll(self.spark, self.warehouse), changes)
            store.write_batch(roll, self.warehouse.table("updated_voters"), 0)

        self._once("roll", stage)

    def take_in(self, casts: DataFrame) -> None:
        """Stage 3: admit the ballots that have arrived; fails with fewer than two candidates."""
        roll = store.read_batch(self.spark, self.warehouse.table("updated_voters"), VOTER, 0)
        roster = jobs.stored_roster(self.spark, self.warehouse)
        await_all(self.spark, [intake.start_intake(casts, roll, roster, self.intake, publish=self.publish)])

    def count(self) -> None:
        """Stage 4: tally the votes that have been published."""
        outputs = [tally.BY_STATE_AND_CANDIDATE, tally.BY_CANDIDATE]
        await_all(self.spark, tally.start_tally(self.read_votes(), self.tally, outputs=outputs, publish=self.publish))

    def results(self) -> DataFrame:
        """Votes per voter state and candidate."""
        return tally.current_totals(self.spark, self.tally, tally.BY_STATE_AND_CANDIDATE)
