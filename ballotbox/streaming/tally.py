"""The live tally: decode the vote topic, count each voter once, keep running totals.

Queries started from one stream definition, each with its own checkpoint:

* ``tally`` - decodes the topic once and keeps every voter's counted vote.  The
  changes of each micro-batch go to the changes table, and from there into all
  running totals: per candidate, per voter state, per candidate and UTC hour of
  voting time, and per state and candidate.  Changed totals of candidates and
  states are sent to their changelog topics as they are after the batch; a
  group left without counted votes is sent with a null total.
* ``quarantine`` - messages that cannot be counted, with the reason.

Late messages always count: the one-minute watermark is declared on the
voting time for the record but no grouping uses event time, so no state is
ever dropped and nothing is late enough to be ignored.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ballotbox.functions.codec import to_json_value, utf8_key
from ballotbox.functions.time import hour_start
from ballotbox.operators import vote_feed
from ballotbox.schemas import CANDIDATE_GROUP, CANDIDATE_TOTAL, DECODED_VOTE
from ballotbox.sources import store, topics
from ballotbox.streaming import counting, totals
from ballotbox.streaming.runner import await_all, trigger_options

WATERMARK_DELAY = "1 minute"


@dataclass(frozen=True)
class Totals:
    """Running totals of one grouping of counted votes."""

    name: str
    groups: list[str]
    value: Callable[[], Column]  # what is reported of a group, from the measures of a snapshot
    topic: str | None = None  # the changelog topic; messages are keyed by the first group column
    by_hour: bool = False  # ``window_start``, the hour of the voting time, is a group column; votes without a time are left out

    def schema(self) -> T.StructType:
        known = {f.name: f for f in DECODED_VOTE.fields}
        return totals.snapshot_schema(T.StructType([known.get(g, T.StructField(g, T.TimestampType())) for g in self.groups]))


BY_CANDIDATE = Totals("candidate_totals", CANDIDATE_GROUP, totals.total_of, "aggregated_votes_per_candidates")
BY_STATE = Totals("state_totals", ["state"], totals.counted, "aggregated_turnout_by_location")
BY_HOUR = Totals("hourly_totals", ["window_start", "candidate_id"], totals.total_of, by_hour=True)
BY_STATE_AND_CANDIDATE = Totals("state_candidate_totals",
                                ["state", "candidate_id", "candidate_name", "party_affiliation"], totals.total_of)


@dataclass(frozen=True)
class TallyPaths:
    """Where one tally deployment keeps its checkpoints, tables and topics."""

    root: str

    def checkpoint(self, query: str) -> str:
        return f"{self.root}/checkpoints/{query}"

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def topic(self, name: str) -> str:
        return f"{self.root}/topics/{name}"

    @property
    def counted(self) -> str:
        """Every voter's counted vote."""
        return self.table("counted_votes")

    @property
    def changes(self) -> str:
        """Signed changes of counted votes, one partition per micro-batch."""
        return self.table("counted_vote_changes")

    @property
    def quarantine(self) -> str:
        return self.table("vote_quarantine")


def countable_stream(topic: DataFrame) -> DataFrame:
    """Decoded, countable vote messages with the tally's declared watermark."""
    decoded = vote_feed.countable_votes(vote_feed.decode_vote_feed(topic))
    return decoded.withWatermark("voting_time", WATERMARK_DELAY)


def counted_vote_stream(topic: DataFrame) -> DataFrame:
    """The current counted message of every voter, as a stateful streaming aggregation."""
    return vote_feed.counted_votes(countable_stream(topic))


def changelog_messages(changed: DataFrame, key: str) -> DataFrame:
    """Changed totals as topic messages keyed by their group (JSON values with every field, nulls kept).

    A batch changes at most one row per candidate or state, so the messages
    are written as one file rather than one per state partition.
    """
    value = to_json_value(F.struct(*[F.col(c) for c in changed.columns]))
    return changed.select(utf8_key(F.col(key)).alias("msg_key"), value.alias("msg_value")).coalesce(1)


def _fold(kept: Totals, paths: TallyPaths, publish: topics.Sink, changes: DataFrame, batch_id: int) -> None:
    """Bring one set of totals up to date with a batch, and publish the totals that changed."""
    spark = changes.sparkSession
    if kept.by_hour:
        changes = changes.where("voting_time IS NOT NULL").withColumn("window_start", hour_start(F.col("voting_time")))
    previous = totals.previous_snapshot(spark, paths.table(kept.name), kept.schema(), batch_id)
    folded = totals.fold(previous, totals.deltas(changes, [F.col(c) for c in kept.groups]), kept.groups).persist()
    try:
        totals.write_fold(folded, kept.groups, paths.table(kept.name), batch_id)
        if kept.topic:
            total = F.when(F.col("counted") > 0, kept.value()).cast("long").alias("total_votes")
            changed = folded.where("changed").select(*kept.groups, total)
            publish(kept.topic, changelog_messages(changed, kept.groups[0]), batch_id)
    finally:
        folded.unpersist()


def _count_and_fold(paths: TallyPaths, outputs: list[Totals], publish: topics.Sink):
    """The ``foreachBatch`` handler of the tally.

    Changes are stored before any totals are folded, which cuts their lineage:
    later writes cannot alter them.  A batch that changed no counted vote
    writes nothing more.
    """
    table = counting.counted_table(paths.counted)

    def run(updated: DataFrame, batch_id: int) -> None:
        store.write_batch(counting.count_batch(table, updated, batch_id), paths.changes, batch_id)
        changes = store.read_batch(updated.sparkSession, paths.changes, counting.CHANGE_ROW, batch_id)
        if not changes.isEmpty():
            for kept in outputs:
                _fold(kept, paths, publish, changes, batch_id)

    return run


def start_tally(topic: DataFrame, paths: TallyPaths, trigger: dict | None = None,
                outputs: list[Totals] | None = None, quarantine: bool = True,
                publish: topics.Sink | None = None) -> list[StreamingQuery]:
    """Start the tally's queries over a streaming vote topic.

    ``outputs`` are the totals to keep (per candidate and per state unless
    given); they stay the same when the tally is started again.  ``publish``
    takes the changelog messages (into folders under ``paths`` unless given).
    """
    trigger = trigger or trigger_options()
    outputs = [BY_CANDIDATE, BY_STATE] if outputs is None else outputs
    started = [
        counted_vote_stream(topic).writeStream.queryName("tally")
        .outputMode("update")
        .option("checkpointLocation", paths.checkpoint("tally"))
        .foreachBatch(_count_and_fold(paths, outputs, publish or topics.FolderSink(paths.topic)))
        .trigger(**trigger)
        .start()
    ]
    try:
        if quarantine:
            started.append(
                vote_feed.corrupt_vote_messages(topic).writeStream.queryName("quarantine")
                .option("checkpointLocation", paths.checkpoint("quarantine"))
                .format("parquet")
                .option("path", paths.quarantine)
                .trigger(**trigger)
                .start()
            )
    except Exception:
        started[0].stop()
        raise
    return started


def run_to_end(spark: SparkSession, queries: list[StreamingQuery]) -> None:
    """Wait for available-now queries to drain their input; surface the first failure."""
    await_all(spark, queries)


# ------------------------------------------------------------ reading back

def current_totals(spark: SparkSession, paths: TallyPaths, kept: Totals, name: str = "total_votes") -> DataFrame:
    """The totals as they are now: the group columns and the value as ``name``."""
    snapshot = totals.latest_snapshot(spark, paths.table(kept.name), kept.schema())
    return snapshot.select(*kept.groups, kept.value().cast("long").alias(name))


def counted_votes(spark: SparkSession, paths: TallyPaths) -> DataFrame:
    """Per voter, the message counted now."""
    return counting.counted_table(paths.counted).current(spark).select(*counting.COUNTED_ROW.fieldNames())


def counted_vote_changes(spark: SparkSession, paths: TallyPaths) -> DataFrame:
    """Every signed change of a counted vote, with its batch id."""
    return counting.changes(spark, paths.changes).select("batch_id", *counting.CHANGE_ROW.fieldNames())


def changelog(spark: SparkSession, paths: TallyPaths, kept: Totals) -> DataFrame:
    """Every changelog message of one set of totals, decoded, with its batch id."""
    schema = store.with_batch_id(T.StructType([T.StructField("msg_key", T.BinaryType()), T.StructField("msg_value", T.BinaryType())]))
    # A topic without countable votes has no changelog yet.
    written = store.exists(spark, paths.topic(kept.topic), schema)
    raw = store.read(spark, paths.topic(kept.topic), schema) if written else spark.createDataFrame([], schema)
    fields = [*[f for f in kept.schema().fields if f.name in kept.groups], CANDIDATE_TOTAL["total_votes"]]
    parsed = F.from_json(F.col("msg_value").cast("string"), T.StructType(fields))
    return raw.select(parsed.alias("m"), "batch_id").select("m.*", "batch_id")
