"""Explicit schemas shared by the writers and readers of every record.

Raw inputs are read with these schemas rather than inferred ones, so a
missing or renamed field fails loudly at the scan and nested fields can be
pruned by the Parquet reader.
"""

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
TS = T.TimestampType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The fields that registration takes from a fetched person profile.  Profiles
# hold more; what is not listed here is not read.
VOTER_PROFILE = _struct(
    ("gender", S),
    ("name", _struct(("first", S), ("last", S))),
    (
        "location",
        _struct(
            ("street", _struct(("number", I), ("name", S))),
            ("city", S),
            ("state", S),
            ("country", S),
            ("postcode", S),
        ),
    ),
    ("email", S),
    ("login", _struct(("uuid", S), ("username", S))),
    ("dob", _struct(("date", S))),
    ("registered", _struct(("age", I))),
    ("phone", S),
    ("picture", _struct(("large", S))),
    ("nat", S),
)
NOMINEE_PROFILE = _struct(
    ("name", _struct(("first", S), ("last", S))),
    ("location", _struct(("timezone", _struct(("description", S))))),
    ("login", _struct(("uuid", S), ("sha256", S))),
    ("picture", _struct(("large", S))),
)

# One response of the profile service (voter fetches).
VOTER_PROFILE_RESPONSE = _struct(
    ("response_id", L),
    ("fetched_at", TS),
    ("status_code", I),
    ("results", T.ArrayType(VOTER_PROFILE, True)),
)

# One response for a nominee, with the party the nominee stands for.
CANDIDATE_PROFILE_RESPONSE = _struct(
    ("response_id", L),
    ("fetched_at", TS),
    ("status_code", I),
    ("party", S),
    ("results", T.ArrayType(NOMINEE_PROFILE, True)),
)

# The voter roll.
VOTER = _struct(
    ("voter_id", S),
    ("voter_name", S),
    ("date_of_birth", T.DateType()),
    ("gender", S),
    ("nationality", S),
    ("registration_number", S),
    ("address_street", S),
    ("address_city", S),
    ("address_state", S),
    ("address_country", S),
    ("address_postcode", S),
    ("email", S),
    ("phone_number", S),
    ("picture", S),
    ("registered_age", I),
)
VOTER_COLUMNS = VOTER.fieldNames()

# Columns a clerk may change on a roll entry.
CHANGEABLE_VOTER_COLUMNS = [
    "voter_name",
    "address_street",
    "address_city",
    "address_state",
    "address_postcode",
    "email",
    "phone_number",
]

# The candidate roster.
CANDIDATE = _struct(
    ("candidate_id", S),
    ("candidate_name", S),
    ("party_affiliation", S),
    ("place_of_birth", S),
    ("promises", S),
    ("photo_url", S),
)
CANDIDATE_COLUMNS = CANDIDATE.fieldNames()

# Ballots as received by the ballot service.
BALLOT_CAST = _struct(
    ("ballot_id", L),
    ("voter_id", S),
    ("candidate_id", S),
    ("voting_time", TS),
    ("received_at", TS),
)

# The vote ledger: one admitted vote per voter.
VOTE = _struct(("voter_id", S), ("candidate_id", S), ("voting_time", TS), ("vote", I))

# Clerks' changes to the roll.
ROLL_CHANGE = _struct(
    ("change_id", L),
    ("voter_id", S),
    ("op", S),
    ("changed_at", TS),
    ("voter_name", S),
    ("address_street", S),
    ("address_city", S),
    ("address_state", S),
    ("address_postcode", S),
    ("email", S),
    ("phone_number", S),
    ("reason", S),
)

# A topic kept as a log: one row per message, as the Kafka source exposes it
# (partition, offset, timestamp, key, value) under log-style names.
TOPIC_MESSAGE = _struct(
    ("topic_partition", I),
    ("log_offset", L),
    ("log_time", TS),
    ("msg_key", T.BinaryType()),
    ("msg_value", T.BinaryType()),
)

# Where a message sits in its topic.
LOG_POSITION = ["topic_partition", "log_offset", "log_time"]

# A vote message after decoding (what the tally counts).
DECODED_VOTE = _struct(
    ("topic_partition", I),
    ("log_offset", L),
    ("log_time", TS),
    ("voter_id", S),
    ("candidate_id", S),
    ("candidate_name", S),
    ("party_affiliation", S),
    ("photo_url", S),
    ("state", S),
    ("voting_time", TS),
    ("vote", I),
)

# Candidate totals as the tally emits them.
CANDIDATE_TOTAL = _struct(
    ("candidate_id", S),
    ("candidate_name", S),
    ("party_affiliation", S),
    ("photo_url", S),
    ("total_votes", L),
)
CANDIDATE_GROUP = ["candidate_id", "candidate_name", "party_affiliation", "photo_url"]
