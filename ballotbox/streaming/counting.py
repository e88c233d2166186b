"""The counted vote of every voter, and the signed changes of counted votes.

Per voter id one message counts: the earliest voting time (missing times
last), then the earliest log time, then the lowest partition and offset.
That choice is the same ordered ``min`` aggregation the batch recount uses
(:func:`ballotbox.operators.vote_feed.counted_votes`); on a stream it runs
as a native stateful aggregation in update mode, combined map-side before
the shuffle and kept in the state store, so a voter id that fills a tenth of
the topic costs one state row.

In a stream a message with an earlier voting time can arrive after another
message of the same voter has been counted, so a voter's vote can change.
Counted votes are kept in a table with one current row per voter
(:class:`ballotbox.sources.keyed.KeyedTable`).  Each micro-batch replaces the
rows of the voters that it updated and keeps their former vote beside the new
one.  A vote that differs gives change rows: ``change = -1`` for the vote no
longer counted and ``change = 1`` for the one counted now.  Adding up
``change`` over any group (candidate, state, hour) gives exact running totals
whatever the batch boundaries, redeliveries or lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ballotbox.schemas import DECODED_VOTE, LOG_POSITION
from ballotbox.sources import store
from ballotbox.sources.keyed import KeyedTable

# What a vote says; where its message lies in the topic is not part of it.
VOTE_FIELDS = [f.name for f in DECODED_VOTE.fields if f.name not in ("voter_id", *LOG_POSITION)]

# A counted vote as stored: the voter id, the decoded message, the vote counted
# before the last update and whether that update gave changes.
_MESSAGE = [f for f in DECODED_VOTE.fields if f.name != "voter_id"]
COUNTED_ROW = T.StructType([DECODED_VOTE["voter_id"], *_MESSAGE])
_STORED_ROW = T.StructType([
    *COUNTED_ROW.fields,
    T.StructField("former", T.StructType([DECODED_VOTE[name] for name in VOTE_FIELDS])),
    T.StructField("changed_in", T.LongType()),
])

# A signed change of a voter's counted vote.
CHANGE_ROW = T.StructType([
    DECODED_VOTE["voter_id"], T.StructField("change", T.IntegerType()), *[DECODED_VOTE[name] for name in VOTE_FIELDS]
])


def counted_table(path: str) -> KeyedTable:
    """The table of counted votes at ``path``."""
    return KeyedTable(path, _STORED_ROW, "voter_id")


def count_batch(table: KeyedTable, updated: DataFrame, batch_id: int) -> DataFrame:
    """Store the counted votes that a micro-batch updated; returns the changes they make.

    ``updated`` holds the current counted row of every voter with messages in
    the batch.  A redelivery, a later message and a message with the same vote
    give no change.
    """
    def merge(new, old):
        now, was = (F.struct(*[side[name].alias(name) for name in VOTE_FIELDS]) for side in (new, old))
        differs = new.isNotNull() & (old.isNull() | ~now.eqNullSafe(was))
        return [
            *[F.when(new.isNotNull(), new[f.name]).otherwise(old[f.name]).alias(f.name) for f in _MESSAGE],
            F.when(old.isNotNull() & differs, was).alias("former"),
            F.when(differs, F.lit(batch_id)).cast("long").alias("changed_in"),
        ]

    changed = table.upsert(updated.select(*COUNTED_ROW.fieldNames()), batch_id, merge).where(F.col("changed_in") == batch_id)
    vote = F.struct(F.lit(1).alias("change"), *VOTE_FIELDS)
    former = F.struct(F.lit(-1).alias("change"), *[F.col("former")[name].alias(name) for name in VOTE_FIELDS])
    both = F.when(F.col("former").isNull(), F.array(vote)).otherwise(F.array(former, vote))
    return changed.select("voter_id", F.explode(both).alias("c")).select("voter_id", "c.*")


def changes(spark: SparkSession, path: str) -> DataFrame:
    """All change rows written so far, with their ``batch_id``."""
    schema = store.with_batch_id(CHANGE_ROW)
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
