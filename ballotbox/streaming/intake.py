"""The ballot intake job: admit each voter's first valid ballot, record it, publish it.

Ballots arrive as a stream.  Every micro-batch is handled in ``foreachBatch``
with the batch operators of :mod:`ballotbox.operators.ballots`:

1. drop ballot ids seen before (a streaming deduplication whose state is
   kept in the state store, so copies of a resubmitted ballot count once
   without rereading earlier output) and stamp the new ballots;
2. validate them against the roll and the roster (roster broadcast after a
   size check), so an invalid ballot never uses up a vote;
3. admit per voter the earliest valid ballot, skipping voters admitted by an
   earlier batch (an earlier batch wins, then the earlier time and ballot id);
4. write every handled ballot with its reason (null when admitted) to the
   outcomes table, then the admitted votes to the ledger and one enriched
   vote message per admitted ballot to the vote topic.

The ledger is divided into buckets by voter id, so a batch looks its voters up
in their buckets alone.  All three writes go to the batch's own ``batch_id``
partition and read only lower batch ids, so a replayed batch rewrites exactly
what it wrote before and the job resumes from its checkpoint after a stop
without loss or repeats.  The job refuses to start with fewer than two
candidates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from ballotbox.functions.codec import to_json_value, utf8_key
from ballotbox.operators import ballots
from ballotbox.schemas import CANDIDATE_COLUMNS, VOTER_COLUMNS
from ballotbox.sources import store, topics
from ballotbox.streaming.runner import trigger_options

LEDGER_ROW = T.StructType([
    T.StructField("voter_id", T.StringType(), True),
    T.StructField("candidate_id", T.StringType(), True),
    T.StructField("voting_time", T.TimestampType(), True),
    T.StructField("vote", T.IntegerType(), True),
    T.StructField("ballot_id", T.LongType(), True),
])
REJECT_ROW = T.StructType([
    T.StructField("ballot_id", T.LongType(), True),
    T.StructField("voter_id", T.StringType(), True),
    T.StructField("candidate_id", T.StringType(), True),
    T.StructField("voting_time", T.TimestampType(), True),
    T.StructField("reason", T.StringType(), True),
])


# Voting opens only with at least this many candidates.
MIN_CANDIDATES = 2
# The roster is broadcast to every micro-batch when it has at most this many rows.
MAX_BROADCAST_ROSTER = 100_000
# Parts of the ledger; the number must stay as it is once votes are recorded.
LEDGER_BUCKETS = 32

VOTE_TOPIC = "votes_topic"


@dataclass(frozen=True)
class IntakePaths:
    """Where one intake deployment keeps its checkpoint, tables and topic."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoints/intake"

    @property
    def ledger(self) -> str:
        return f"{self.root}/tables/votes"

    @property
    def outcomes(self) -> str:
        """Every handled ballot with its reason; a null reason means admitted."""
        return f"{self.root}/tables/ballot_outcomes"

    def topic(self, name: str) -> str:
        return f"{self.root}/topics/{name}"

    @property
    def vote_topic(self) -> str:
        return self.topic(VOTE_TOPIC)


def _earlier(spark: SparkSession, path: str, schema: T.StructType, batch_id: int) -> DataFrame:
    schema = store.with_batch_id(schema).add("bucket", T.IntegerType())
    try:
        return spark.read.schema(schema).parquet(path).where(F.col("batch_id") < batch_id)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def vote_messages(ledger: DataFrame, roll: DataFrame, roster: DataFrame, keep_time: bool = False) -> DataFrame:
    """Enriched vote messages for ledger rows: 15 voter fields, 6 candidate fields, time and vote."""
    roster_side = roster.select(*CANDIDATE_COLUMNS)
    enriched = ledger.select("voter_id", "candidate_id", "voting_time", "vote").join(roll, "voter_id").join(
        roster_side, "candidate_id"
    )
    value = F.struct(*[F.col(c) for c in VOTER_COLUMNS], *[F.col(c) for c in CANDIDATE_COLUMNS],
                     F.col("voting_time"), F.col("vote"))
    extra = ["voting_time"] if keep_time else []
    return enriched.select(utf8_key(F.col("voter_id")).alias("msg_key"), to_json_value(value).alias("msg_value"),
                           *extra)


def _handle_batch(paths: IntakePaths, roll: DataFrame, roster: DataFrame, publish: topics.Sink):
    bucket = F.pmod(F.xxhash64("voter_id"), F.lit(LEDGER_BUCKETS)).cast("int")

    def run(casts: DataFrame, batch_id: int) -> None:
        spark = casts.sparkSession
        checked = ballots.validate_ballots(ballots.stamp_ballots(casts), roll, roster).persist()
        first = ballots.first_valid_ballots(checked).persist()
        try:
            touched = [row.bucket for row in first.select(bucket.alias("bucket")).distinct().collect()]
            already = _earlier(spark, paths.ledger, LEDGER_ROW, batch_id).where(F.col("bucket").isin(touched)).select("voter_id")
            admitted = first.join(already, "voter_id", "left_anti").select("ballot_id", F.lit(True).alias("admitted"))
            reason = F.coalesce("reason", F.when(F.col("admitted").isNull(), F.lit(ballots.REPEAT)))
            # The batch's outcome is written once; everything else is derived
            # from what was written, so later writes cannot change it.
            store.write_batch(checked.join(admitted, "ballot_id", "left").select(
                "ballot_id", "voter_id", "candidate_id", "voting_time", reason.alias("reason")), paths.outcomes, batch_id)
        finally:
            first.unpersist()
            checked.unpersist()
        ledger = store.read_batch(spark, paths.outcomes, REJECT_ROW, batch_id).where("reason IS NULL").select(
            "voter_id", "candidate_id", "voting_time", F.lit(1).alias("vote"), "ballot_id"
        )
        store.write_batch(ledger.withColumn("bucket", bucket), paths.ledger, batch_id, within=["bucket"])
        publish(VOTE_TOPIC, topics.as_topic_log(vote_messages(ledger, roll, roster, keep_time=True), batch_id,
                                                F.col("voting_time")), batch_id)

    return run


def start_intake(casts: DataFrame, roll: DataFrame, roster: DataFrame, paths: IntakePaths,
                 trigger: dict | None = None, publish: topics.Sink | None = None) -> StreamingQuery:
    """Start the intake over a streaming frame of ballot casts; refuses a roster under 2.

    ``publish`` takes the vote messages (into a folder under ``paths`` unless given).

    The roster is fixed when the job starts (as the candidates are loaded
    once) and is broadcast to every micro-batch after a size check.
    """
    have = roster.limit(MAX_BROADCAST_ROSTER + 1).count()
    if have < MIN_CANDIDATES:
        raise RuntimeError(f"not enough candidates to open voting: {have} < {MIN_CANDIDATES}")
    if have <= MAX_BROADCAST_ROSTER:
        roster = F.broadcast(roster)
    return (
        casts.dropDuplicates(["ballot_id"]).writeStream.queryName("intake")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(_handle_batch(paths, roll, roster, publish or topics.FolderSink(paths.topic)))
        .trigger(**(trigger or trigger_options()))
        .start()
    )


def ledger(spark: SparkSession, paths: IntakePaths) -> DataFrame:
    """The vote ledger written so far (voter_id, candidate_id, voting_time, vote)."""
    columns = ["voter_id", "candidate_id", "voting_time", "vote"]
    # Without an admitted vote there is no ledger yet.
    written = store.exists(spark, paths.ledger, LEDGER_ROW)
    return (store.read(spark, paths.ledger, LEDGER_ROW) if written else spark.createDataFrame([], LEDGER_ROW)).select(*columns)


def rejects(spark: SparkSession, paths: IntakePaths) -> DataFrame:
    """Refused ballots with their reason."""
    return store.read(spark, paths.outcomes, REJECT_ROW).where("reason IS NOT NULL").select(*REJECT_ROW.fieldNames())


def published_votes(spark: SparkSession, paths: IntakePaths) -> DataFrame:
    """The keyed vote messages published so far."""
    return vote_topic(spark, paths).select("msg_key", "msg_value")


def vote_topic(spark: SparkSession, paths: IntakePaths, streaming: bool = False) -> DataFrame:
    """The published vote topic with its log columns, for the tally to read."""
    return topics.read_folder_topic(spark, paths.vote_topic, streaming)
