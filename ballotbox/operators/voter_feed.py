"""The voter topic: announcing roll entries and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotbox.functions.codec import iso_date, message_text, to_json_value, utf8_key, whole_number, with_message
from ballotbox.schemas import LOG_POSITION, VOTER_COLUMNS


def encode_voter_messages(roll: DataFrame) -> DataFrame:
    """One keyed JSON message per roll entry, every field present (nulls as JSON null)."""
    return roll.select(
        utf8_key(F.col("voter_id")).alias("msg_key"),
        to_json_value(F.struct(*[F.col(c) for c in VOTER_COLUMNS])).alias("msg_value"),
    )


def _typed_voter_fields(m) -> list:
    typed = []
    for name in VOTER_COLUMNS:
        if name == "date_of_birth":
            typed.append(iso_date(m[name]).alias(name))
        elif name == "registered_age":
            typed.append(whole_number(m[name]).alias(name))
        else:
            typed.append(m[name].alias(name))
    return typed


def parse_voter_messages(feed: DataFrame) -> DataFrame:
    """Topic rows with the parsed message ``m``, null unless it is a JSON object."""
    return with_message(feed.select(*LOG_POSITION, "msg_key", "msg_value"), message_text(F.col("msg_value")), VOTER_COLUMNS)


def decode_voter_feed(feed: DataFrame) -> DataFrame:
    """One row per voter message that is a JSON object with a voter id."""
    parsed = parse_voter_messages(feed).where("m.voter_id IS NOT NULL")
    return parsed.select(*LOG_POSITION, *_typed_voter_fields(F.col("m")))


def voter_upserts(feed: DataFrame) -> DataFrame:
    """Messages that change the keyed voter table: deletions and decodable upserts.

    A null value is a deletion (``deleted`` true); a value that decodes as a
    voter message is an upsert.  Null keys and undecodable values are skipped.
    """
    parsed = parse_voter_messages(feed).where(F.col("msg_key").isNotNull())
    deleted = F.col("msg_value").isNull()
    usable = deleted | F.col("m.voter_id").isNotNull()
    fields = [c for c in _typed_voter_fields(F.col("m"))][1:]
    return parsed.where(usable).select(
        "msg_key", "log_time", "log_offset", deleted.alias("deleted"), *fields
    )


def latest_per_key(upserts: DataFrame) -> DataFrame:
    """Per message key, the latest upsert or deletion by (log_time, log_offset)."""
    payload = [c for c in upserts.columns if c not in ("msg_key", "log_time", "log_offset")]
    best = upserts.groupBy("msg_key").agg(
        F.max(F.struct("log_time", "log_offset", *payload)).alias("b")
    )
    return best.select("msg_key", *[F.col("b")[c].alias(c) for c in ["log_time", "log_offset", *payload]])


def compacted_voters(latest: DataFrame) -> DataFrame:
    """The keyed voter table from the latest message per key; deleted keys have no row."""
    return latest.where(~F.col("deleted")).select(
        F.col("msg_key").cast("string").alias("voter_id"),
        F.col("log_time").alias("last_log_time"),
        *[c for c in VOTER_COLUMNS if c != "voter_id"],
    )


def roll_feed_reconcile(roll: DataFrame, decoded: DataFrame) -> DataFrame:
    """Voter ids on the roll but never announced, and announced but not on the roll."""
    on_roll = roll.select("voter_id", F.lit(True).alias("on_roll"))
    announced = decoded.groupBy("voter_id").agg(F.lit(True).alias("announced"))
    both = on_roll.join(announced, "voter_id", "full_outer")
    status = F.when(F.col("announced").isNull(), F.lit("not_published")).when(
        F.col("on_roll").isNull(), F.lit("not_on_roll")
    )
    return both.select("voter_id", status.alias("status")).where(F.col("status").isNotNull())
