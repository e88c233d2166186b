"""Decoding of vote and voter messages: address shapes, bad values, typed fields."""

from __future__ import annotations

import datetime as dt
import json

from ballotbox.operators import vote_feed, voter_feed
from tests.builders import at, topic, vote_value


def _decoded(spark, values):
    rows = [(0, i, at(12), f"v{i}", v) for i, v in enumerate(values)]
    out = vote_feed.decode_vote_feed(topic(spark, rows)).orderBy("log_offset").collect()
    return {r.log_offset: r for r in out}


def test_state_prefers_nested_address_and_falls_back_to_flat(spark):
    got = _decoded(spark, [
        vote_value("a", "c", state="Flat"),
        vote_value("b", "c", flat=False, nested={"street": "1", "city": "T", "state": "Nested"}),
        vote_value("c", "c", state="Flat", nested={"street": "1", "state": "Nested"}),
        vote_value("d", "c", flat=False),
        vote_value("e", "c", state="Flat", nested={"street": "1", "city": "T"}),
        vote_value("f", "c", state="Flat", nested={"state": None}),
    ])
    assert [got[i].state for i in range(6)] == ["Flat", "Nested", "Nested", None, "Flat", "Flat"]


def test_bad_values_are_set_aside_with_reasons(spark):
    # Made-up malformed messages: truncated, empty, null, an array, missing ids, then text that is not
    # strict JSON (single quotes, NaN, trailing text) and a valid object with trailing white space.
    values = [b'{"voter_id": "x", "cand', b"", None, b"[1, 2]", vote_value(None, "c"), vote_value("v", None),
              vote_value("ok", "c"), b"{'voter_id': 'q', 'candidate_id': 'c'}",
              b'{"voter_id": "n", "candidate_id": "c", "vote": NaN}', vote_value("t", "c") + b" trailing",
              vote_value("w", "c") + b"\n "]
    feed = topic(spark, [(0, i, at(12), "k", v) for i, v in enumerate(values)])
    reasons = {r.log_offset: r.reason for r in vote_feed.corrupt_vote_messages(feed).collect()}
    assert reasons == {0: "bad_json", 1: "empty", 2: "null_value", 3: "bad_json", 4: "missing_id", 5: "missing_id",
                       7: "bad_json", 8: "bad_json", 9: "bad_json"}
    decoded = {r.log_offset for r in vote_feed.decode_vote_feed(feed).collect()}
    assert decoded == {4, 5, 6, 10}


def test_vote_and_time_typing(spark):
    got = _decoded(spark, [
        vote_value("a", "c", vote="1"),
        vote_value("b", "c", vote=...),
        vote_value("c", "c", vote=None),
        vote_value("d", "c", vote="abc"),
        vote_value("e", "c", vote=1.5),
        vote_value("f", "c", vote=3),
        vote_value("g", "c", voting_time="2026-11-03T10:00:05Z"),
        vote_value("h", "c", voting_time=""),
        vote_value("i", "c", voting_time="03/11/2026 10:00"),
        vote_value("j", "c", voting_time=...),
        vote_value("k", "c", vote=2.0),
        vote_value("l", "c", vote=" 4 "),
    ])
    assert [got[i].vote for i in range(6)] == [1, 1, 1, None, None, 3]
    assert (got[10].vote, got[11].vote) == (2, 4)
    assert got[0].voting_time.timestamp() == at(10).timestamp()
    assert got[6].voting_time.timestamp() == at(10, 0, 5).timestamp()
    assert [got[i].voting_time for i in range(7, 10)] == [None, None, None]


def test_times_are_utc_whatever_the_session_zone(spark):
    feed = topic(spark, [(0, 0, at(12), "k", vote_value("a", "c", voting_time="2026-11-03 10:00:00"))])
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        micros = vote_feed.decode_vote_feed(feed).selectExpr("unix_micros(voting_time) AS m").first().m
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert micros == int(dt.datetime(2026, 11, 3, 10, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def test_voter_messages_decode_numbers_escapes_and_dates(spark):
    made_up = {
        "voter_id": "v1", "voter_name": "Grélán Q", "date_of_birth": "1960-09-08T00:00:00.000Z",
        "address_postcode": 76862, "registered_age": 7,
    }
    values = [
        json.dumps(made_up).encode(),
        json.dumps({**made_up, "voter_id": "v2", "date_of_birth": "08/09/1960", "registered_age": 7.5}).encode(),
        json.dumps({"voter_name": "no id"}).encode(),
        b"{broken",
    ]
    feed = topic(spark, [(1, i, at(8), "k", v) for i, v in enumerate(values)])
    rows = {r.voter_id: r for r in voter_feed.decode_voter_feed(feed).collect()}
    assert set(rows) == {"v1", "v2"}
    assert rows["v1"].voter_name == "Grélán Q"
    assert rows["v1"].address_postcode == "76862"
    assert rows["v1"].date_of_birth == dt.date(1960, 9, 8)
    assert rows["v1"].registered_age == 7
    assert rows["v2"].date_of_birth is None and rows["v2"].registered_age is None


def test_voter_message_round_trip(spark):
    from tests.builders import roll

    source = roll(spark, ["a", "b"]).union(
        spark.createDataFrame([("c", None, None, None, None, None, None, None, None, None, None, None, None, None, None)],
                              roll(spark, ["x"]).schema)
    )
    messages = voter_feed.encode_voter_messages(source)
    parsed = [json.loads(r.msg_value.decode("utf-8")) for r in messages.collect()]
    assert all(len(p) == 15 for p in parsed)
    assert next(p for p in parsed if p["voter_id"] == "c")["voter_name"] is None
    feed = messages.selectExpr("0 AS topic_partition", "CAST(0 AS BIGINT) AS log_offset",
                               "current_timestamp() AS log_time", "msg_key", "msg_value")
    back = voter_feed.decode_voter_feed(feed).drop("topic_partition", "log_offset", "log_time")
    assert sorted(back.collect()) == sorted(source.collect())
