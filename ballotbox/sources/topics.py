"""Topics: Kafka when configured, otherwise a folder of Parquet message files.

Jobs publish through a :data:`Sink`, a function of a topic's name, keyed
messages and the batch that they belong to.  After a stop a batch may be
published again: a folder keeps its first attempt, a broker keeps both, and
every reader here counts a repeated message once.

Both forms expose the same columns (``topic_partition``, ``log_offset``,
``log_time``, ``msg_key``, ``msg_value``), so decoders and jobs do not care
which one they read.  A folder topic is what tests and offline replays use;
each published micro-batch lands in its own ``batch_id=N`` partition and a
replay of that batch replaces only its own partition.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotbox.schemas import TOPIC_MESSAGE
from ballotbox.sources import store

Sink = Callable[[str, DataFrame, int], None]

# Messages and files that one micro-batch takes at most, so that a job's first
# start on a long topic proceeds in steps.
MESSAGES_A_BATCH = 50_000_000
FILES_A_BATCH = 1_000


def from_kafka_columns(df: DataFrame) -> DataFrame:
    """Rename the Kafka source columns to the log-style names used here."""
    return df.select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("log_time"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def read_kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str, streaming: bool = True) -> DataFrame:
    """Read a Kafka topic from its earliest offset (needs the Kafka connector)."""
    reader = spark.readStream if streaming else spark.read
    raw = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("maxOffsetsPerTrigger", str(MESSAGES_A_BATCH))
        .load()
    )
    return from_kafka_columns(raw)


def read_folder_topic(spark: SparkSession, folder: str, streaming: bool = False) -> DataFrame:
    """Read every message published to a folder topic (its ``batch_id`` partitions included)."""
    reader = spark.readStream.option("maxFilesPerTrigger", str(FILES_A_BATCH)) if streaming else spark.read
    return reader.schema(TOPIC_MESSAGE).option("recursiveFileLookup", "true").parquet(folder).select(
        *TOPIC_MESSAGE.fieldNames()
    )


# Offsets of a folder topic, from the high bits down: batch id (20 bits), write
# task (17 bits) and position among the task's rows (26 bits).
OFFSET_TASK_BITS = 17
OFFSET_ROW_BITS = 26

# Spark's row id holds the task above this many bits of position.
ROW_ID_POSITION_BITS = 33


def as_topic_log(messages: DataFrame, batch_id: int, log_time: Column, partitions: int = 12) -> DataFrame:
    """Give keyed messages the columns a topic assigns: partition by key, offset and append time.

    ``log_time`` should be deterministic (a column of the data) so that a
    replayed batch writes the same rows again.
    """
    task = F.shiftright("row_id", ROW_ID_POSITION_BITS)
    position = F.col("row_id").bitwiseAND(F.lit((1 << ROW_ID_POSITION_BITS) - 1))
    first = F.lit(batch_id).cast("long") * F.lit(1 << (OFFSET_TASK_BITS + OFFSET_ROW_BITS))
    return messages.withColumn("row_id", F.monotonically_increasing_id()).select(
        F.pmod(F.xxhash64("msg_key"), F.lit(partitions)).cast("int").alias("topic_partition"),
        (first + task * F.lit(1 << OFFSET_ROW_BITS).cast("long") + position).alias("log_offset"),
        log_time.alias("log_time"),
        "msg_key",
        "msg_value",
    )


def write_kafka_batch(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish keyed messages (``msg_key``, ``msg_value``) to Kafka."""
    (
        messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )


class FolderSink:
    """Publishes into folder topics; ``folder_of`` gives the folder of a topic."""

    def __init__(self, folder_of: Callable[[str], str]):
        self.folder_of = folder_of

    def __call__(self, topic: str, messages: DataFrame, batch_id: int) -> None:
        store.publish_batch(messages, self.folder_of(topic), batch_id)


class KafkaSink:
    """Publishes to a Kafka broker (needs the Kafka connector)."""

    def __init__(self, bootstrap_servers: str):
        self.bootstrap_servers = bootstrap_servers

    def __call__(self, topic: str, messages: DataFrame, batch_id: int) -> None:
        write_kafka_batch(messages, self.bootstrap_servers, topic)
