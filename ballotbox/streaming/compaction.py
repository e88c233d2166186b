"""Compaction of the voter topic into a keyed voter table.

The latest message per key (by log time, then offset) is a streaming
``max`` aggregation, so Spark's state store keeps one row per voter and the
aggregation is combined map-side before the shuffle.  In update mode every
micro-batch hands the keys it changed to ``foreachBatch``, which upserts them
into a :class:`ballotbox.sources.keyed.KeyedTable`: one row per key, of which
only the touched buckets are written.  A deletion (a null value) keeps its row
as a tombstone, so an older message arriving later cannot bring the voter back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ballotbox.operators import voter_feed
from ballotbox.schemas import VOTER
from ballotbox.sources.keyed import KeyedTable
from ballotbox.streaming.runner import trigger_options

UPSERT_ROW = T.StructType(
    [
        T.StructField("msg_key", T.BinaryType(), True),
        T.StructField("log_time", T.TimestampType(), True),
        T.StructField("log_offset", T.LongType(), True),
        T.StructField("deleted", T.BooleanType(), True),
    ]
    + [f for f in VOTER.fields if f.name != "voter_id"]
)


@dataclass(frozen=True)
class CompactionPaths:
    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoints/compaction"

    @property
    def upserts(self) -> str:
        return f"{self.root}/tables/voters_by_key"


def voters_by_key(paths: CompactionPaths) -> KeyedTable:
    """The table of the latest message per key, deletions included."""
    return KeyedTable(paths.upserts, UPSERT_ROW, "msg_key")


def _upsert(paths: CompactionPaths):
    table = voters_by_key(paths)
    fields = [name for name in UPSERT_ROW.fieldNames() if name != "msg_key"]

    def newest(new, old):
        return [F.when(new.isNotNull(), new[name]).otherwise(old[name]).alias(name) for name in fields]

    def run(changed: DataFrame, batch_id: int) -> None:
        table.upsert(changed.select(*UPSERT_ROW.fieldNames()), batch_id, newest)

    return run


def start_compaction(topic: DataFrame, paths: CompactionPaths, trigger: dict | None = None) -> StreamingQuery:
    """Start compacting a streaming voter topic into the keyed voter table."""
    latest = voter_feed.latest_per_key(voter_feed.voter_upserts(topic))
    return (
        latest.writeStream.queryName("compaction")
        .outputMode("update")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(_upsert(paths))
        .trigger(**(trigger or trigger_options()))
        .start()
    )


def compacted_voters(spark: SparkSession, paths: CompactionPaths) -> DataFrame:
    """The keyed voter table: one row per key, without deleted keys."""
    return voter_feed.compacted_voters(voters_by_key(paths).current(spark))
