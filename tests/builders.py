"""Small hand-built inputs for the edge-case tests.

Every person, ballot and message built here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from ballotbox import schemas

UTC = dt.timezone.utc
DAY = dt.datetime(2026, 11, 3, tzinfo=UTC)


def at(hour: int, minute: int = 0, second: int = 0, micro: int = 0) -> dt.datetime:
    return DAY.replace(hour=hour, minute=minute, second=second, microsecond=micro)


def profile(uuid, first="Ann", last="Lee", dob="1980-01-02T03:04:05.000Z", state="North Vale", number=12,
            street="Mill Road", postcode="AB1 2CD", username="user", sha="abc", tz="Vale Time", picture="p.jpg",
            registered_age=5):
    return {
        "gender": "female",
        "name": {"title": "Ms", "first": first, "last": last},
        "location": {
            "street": {"number": number, "name": street},
            "city": "Town", "state": state, "country": "Norvale", "postcode": postcode,
            "timezone": {"offset": "+0", "description": tz},
        },
        "email": "a@example.org",
        "login": {"uuid": uuid, "username": username, "sha256": sha},
        "dob": {"date": dob, "age": 40},
        "registered": {"age": registered_age},
        "phone": "555",
        "picture": {"large": picture, "medium": None, "thumbnail": None},
        "nat": "XE",
    }


def voter_responses(spark, rows):
    """rows: (response_id, fetched_at, status_code, [profiles] or None)."""
    return spark.createDataFrame([tuple(r) for r in rows], schemas.VOTER_PROFILE_RESPONSE)


def candidate_responses(spark, rows):
    """rows: (response_id, fetched_at, status_code, party, [profiles] or None)."""
    return spark.createDataFrame(
        [(r[0], r[1], r[2], r[3], r[4]) for r in rows], schemas.CANDIDATE_PROFILE_RESPONSE
    )


def roll(spark, ids, state="North Vale"):
    rows = [(i, f"Voter {i}", dt.date(1980, 1, 1), "f", "XE", "r", "1 Road", "Town", state, "Norvale", "AB1",
             "e", "555", "p.jpg", 3) for i in ids]
    return spark.createDataFrame(rows, schemas.VOTER)


def roster(spark, ids):
    rows = [(i, f"Name {i}", f"Party {i}", "Place", "promise", f"photo-{i}") for i in ids]
    return spark.createDataFrame(rows, schemas.CANDIDATE)


def casts(spark, rows):
    """rows: (ballot_id, voter_id, candidate_id, voting_time, received_at)."""
    return spark.createDataFrame(rows, schemas.BALLOT_CAST)


def vote_value(voter_id, candidate_id, voting_time="2026-11-03 10:00:00", vote=1, state="North Vale",
               nested=None, flat=True, **extra) -> bytes:
    doc = {"voter_id": voter_id, "voter_name": "Ann Lee"}
    if flat:
        doc.update({"address_street": "1 Road", "address_city": "Town", "address_state": state,
                    "address_country": "Norvale", "address_postcode": "AB1"})
    if nested is not None:
        doc["address"] = nested
        doc["biography"] = None
    doc.update({"candidate_id": candidate_id, "candidate_name": f"Name {candidate_id}",
                "party_affiliation": f"Party {candidate_id}", "photo_url": f"photo-{candidate_id}"})
    if voting_time is not ...:
        doc["voting_time"] = voting_time
    if vote is not ...:
        doc["vote"] = vote
    doc.update(extra)
    return json.dumps(doc).encode("utf-8")


def topic(spark, rows):
    """rows: (partition, offset, log_time, key, value)."""
    return spark.createDataFrame(
        [(p, o, t, k.encode("utf-8") if isinstance(k, str) else k, v) for p, o, t, k, v in rows],
        schemas.TOPIC_MESSAGE,
    )
