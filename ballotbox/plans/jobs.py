"""Batch jobs that store and publish: registration, roster top-up, roll maintenance.

Each job takes its inputs as DataFrames and a folder it owns, and is safe to
run again: rows already stored (by key) are not stored or published twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ballotbox.operators import registry, roll as roll_ops, vote_feed, voter_feed
from ballotbox.schemas import CANDIDATE, TOPIC_MESSAGE, VOTE, VOTER
from ballotbox.sources import store, topics
from ballotbox.streaming.intake import VOTE_TOPIC, vote_messages
from ballotbox.streaming.runner import trigger_options

VOTER_TOPIC = "voter_topic"

# Where a stored row or a refusal came from: one profile of one response.
PROFILE_POSITION = T.StructType([T.StructField("response_id", T.LongType()), T.StructField("result_index", T.IntegerType())])


@dataclass(frozen=True)
class Registry:
    """What registration stores of one kind of people."""

    table: str
    rejects: str
    key: str
    schema: T.StructType

    @property
    def stored(self) -> T.StructType:
        """A stored entry remembers the profile it was taken from."""
        return T.StructType([*self.schema.fields, *PROFILE_POSITION.fields])

    @property
    def rejected(self) -> T.StructType:
        return T.StructType([*PROFILE_POSITION.fields, T.StructField(self.key, T.StringType()), T.StructField("reason", T.StringType())])


VOTERS = Registry("voters", "voter_rejects", "voter_id", VOTER)
CANDIDATES = Registry("candidates", "candidate_rejects", "candidate_id", CANDIDATE)


@dataclass(frozen=True)
class Warehouse:
    """The folder layout of the election's stored tables and topics."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def topic(self, name: str) -> str:
        return f"{self.root}/topics/{name}"


ELECTION_TABLES = {"voters": VOTERS.stored, "candidates": CANDIDATES.stored, "votes": VOTE}


def create_election_tables(spark: SparkSession, wh: Warehouse, database: str | None = None) -> None:
    """Create the voters, candidates and votes tables where absent (optionally in a catalog database)."""
    for name, schema in ELECTION_TABLES.items():
        store.create_table(spark, wh.table(name), schema, catalog_name=f"{database}.{name}" if database else None)


def drop_election_tables(spark: SparkSession, database: str) -> None:
    """Forget the election tables in the catalog; their files stay where they are."""
    for name in ELECTION_TABLES:
        store.drop_table(spark, f"{database}.{name}")


def _without_stored(spark: SparkSession, rows: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """``rows`` whose keys are not yet stored at ``path`` (all of them for a new table)."""
    schema = rows.select(*keys).schema
    if not store.exists(spark, path, schema):
        return rows
    return rows.join(store.read(spark, path, schema), keys, "left_anti")


def _register(spark: SparkSession, classified: DataFrame, wh: Warehouse, kind: Registry) -> None:
    """Store one entry per new id and a refusal for every other profile not handled before.

    A profile is known by its position in its response, which stored entries
    and refusals keep.  So each profile is handled once, whichever run brings
    it: a profile seen before is passed over, and a new one for an id that is
    already stored is a repeat.  Refusals are what the stored entries leave, so
    a run that stopped between the two writes is completed by the next one.
    """
    position, table, rejects = PROFILE_POSITION.fieldNames(), wh.table(kind.table), wh.table(kind.rejects)
    classified = classified.persist()
    try:
        fresh = _without_stored(spark, _without_stored(spark, classified, table, position), rejects, position)
        storable = _without_stored(spark, fresh.where("reason IS NULL"), table, [kind.key])
        store.append(registry.first_per_id(storable, kind.key, kind.schema.fieldNames()).select(*kind.stored.fieldNames()), table)
        refused = _without_stored(spark, _without_stored(spark, classified, table, position), rejects, position)
        store.append(refused.select(*position, kind.key, F.coalesce("reason", F.lit("repeat")).alias("reason")), rejects)
    finally:
        classified.unpersist()


def register_voters(spark: SparkSession, responses: DataFrame, wh: Warehouse, announce: bool = True,
                    publish: topics.Sink | None = None) -> None:
    """Store new roll entries, quarantine refused profiles, announce voters not yet announced.

    Announcing reads the stored roll back and publishes every entry that was
    not announced before, so a run that stopped between storing and announcing
    is completed by the next one.
    """
    _register(spark, registry.classified_voter_profiles(responses), wh, VOTERS)
    if announce:
        publish_voters(spark, stored_roll(spark, wh), wh, publish)


def start_registration(responses: DataFrame, wh: Warehouse, checkpoint: str, trigger: dict | None = None,
                       publish: topics.Sink | None = None) -> StreamingQuery:
    """Register voters as their profiles arrive, by the rules of :func:`register_voters`."""
    def run(batch: DataFrame, batch_id: int) -> None:
        register_voters(batch.sparkSession, batch, wh, publish=publish)

    return (responses.writeStream.queryName("registration").option("checkpointLocation", checkpoint)
            .foreachBatch(run).trigger(**(trigger or trigger_options())).start())


def registration_outcomes(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """What became of every voter profile: 'registered' or the reason of its refusal."""
    columns = [*PROFILE_POSITION.fieldNames(), "voter_id"]
    registered = store.read(spark, wh.table(VOTERS.table), VOTERS.stored).select(*columns, F.lit("registered").alias("outcome"))
    return registered.unionByName(quarantine(spark, wh, "voter").select(*columns, F.col("reason").alias("outcome")))


def register_candidates(spark: SparkSession, responses: DataFrame, wh: Warehouse) -> None:
    """Store new roster entries and quarantine refused nominees."""
    _register(spark, registry.classified_candidate_profiles(responses), wh, CANDIDATES)


def top_up_roster(spark: SparkSession, responses: DataFrame, wh: Warehouse, target: int = 3) -> None:
    """Append nominees in fetch order until the roster holds ``target``; a full roster gains none."""
    path = wh.table("candidates")
    store.create_table(spark, path, CANDIDATES.stored)
    current = store.read(spark, path, CANDIDATE)
    store.append(registry.top_up_roster(registry.roster_in_fetch_order(responses), current, target,
                                        CANDIDATES.stored.fieldNames()), path)


def _publish(spark: SparkSession, messages: DataFrame, topic: str) -> None:
    """Append keyed messages to a folder topic as its next publication."""
    publication = store.next_batch_id(spark, topic)
    store.write_batch(topics.as_topic_log(messages, publication, F.current_timestamp()), topic, publication)


def publish_voters(spark: SparkSession, roll: DataFrame, wh: Warehouse, publish: topics.Sink | None = None) -> None:
    """Announce roll entries not yet announced.

    Without ``publish`` they go to a folder topic, which also tells who was
    announced.  A broker's topic is not read back: the ids sent to it are kept
    in a table, and those of a run that stopped before noting them are sent again.
    """
    if publish is None:
        topic = wh.topic(VOTER_TOPIC)
        _publish(spark, _without_stored(spark, voter_feed.encode_voter_messages(roll), topic, ["msg_key"]), topic)
        return
    sent = wh.table("announced_voters")
    batch = store.next_batch_id(spark, sent)
    new = _without_stored(spark, roll, sent, ["voter_id"]).persist()
    try:
        publish(VOTER_TOPIC, voter_feed.encode_voter_messages(new), batch)
        store.write_batch(new.select("voter_id"), sent, batch)
    finally:
        new.unpersist()


def repair_vote_topic(spark: SparkSession, feed: DataFrame, ledger: DataFrame, roll: DataFrame, roster: DataFrame,
                      wh: Warehouse) -> None:
    """Publish ledger votes of voters for whom the vote topic holds no countable message.

    ``feed`` is what the topic holds so far.  The repairs are appended to the
    warehouse's vote topic and count as part of the feed, so another run finds
    nothing to send.
    """
    topic = wh.topic(VOTE_TOPIC)
    if store.exists(spark, topic, TOPIC_MESSAGE):
        feed = feed.unionByName(topics.read_folder_topic(spark, topic))
    published = vote_feed.countable_votes(vote_feed.decode_vote_feed(feed)).select("voter_id")
    _publish(spark, vote_messages(ledger.join(published, "voter_id", "left_anti"), roll, roster), topic)


def apply_roll_changes(spark: SparkSession, roll_path: str, changes: DataFrame, snapshot_path: str) -> None:
    """Write the roll after the changes as a new snapshot; the roll being read is untouched."""
    if snapshot_path.rstrip("/") == roll_path.rstrip("/"):
        raise ValueError("the new roll snapshot must not overwrite the roll it is computed from")
    roll = store.read(spark, roll_path, VOTER)
    roll_ops.apply_roll_changes(roll, changes).write.mode("errorifexists").parquet(snapshot_path)


def stored_roll(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The voter roll as stored by registration."""
    return store.read(spark, wh.table("voters"), VOTER)


def stored_roster(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The candidate roster as stored by registration or top-up."""
    return store.read(spark, wh.table("candidates"), CANDIDATE)


def published(spark: SparkSession, wh: Warehouse, topic: str) -> DataFrame:
    """Keyed messages published to one of the warehouse's topics."""
    return topics.read_folder_topic(spark, wh.topic(topic)).select("msg_key", "msg_value")


def quarantine(spark: SparkSession, wh: Warehouse, kind: str) -> DataFrame:
    """Refused profiles of one kind ('voter' or 'candidate') with their reason."""
    of = VOTERS if kind == "voter" else CANDIDATES
    return store.read(spark, wh.table(of.rejects), of.rejected)

