"""Voter roll and candidate roster from fetched person profiles.

Only responses with HTTP status 200 carry profiles; each element of
``results`` is one profile, identified by ``(response_id, result_index)``.
Registration rejects profiles without an id or with text longer than a
column can store, and keeps one profile per id: the earliest fetch, then the
lowest response id, then the first position in the response.

The keep-one step is an aggregation (``min`` over an ordered struct), which
Spark combines map-side, so an id fetched very many times costs no more than
one fetched twice.  Rejected repeats are found by an anti-join on the
profile's own identity, which has no hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballotbox.functions.codec import iso_date
from ballotbox.functions.text import any_too_long, join_parts
from ballotbox.schemas import CANDIDATE_COLUMNS, VOTER_COLUMNS

HTTP_OK = 200

# Voter columns whose length is limited (all text columns but the portrait URL).
VOTER_LIMITED_COLUMNS = [
    "voter_id", "voter_name", "gender", "nationality", "registration_number", "address_street",
    "address_city", "address_state", "address_country", "address_postcode", "email", "phone_number",
]
# Candidate columns whose length is limited.
CANDIDATE_LIMITED_COLUMNS = ["candidate_id", "candidate_name", "party_affiliation", "place_of_birth"]

PROFILE_ORDER = ["fetched_at", "response_id", "result_index"]


def _profiles(responses: DataFrame, *extra: str) -> DataFrame:
    """One row per profile of every successful response, with its position."""
    return responses.where(F.col("status_code") == HTTP_OK).select(
        "response_id", "fetched_at", *extra, F.posexplode("results").alias("result_index", "p")
    )


def _voter_fields(p: Column) -> list[Column]:
    return [
        p["login"]["uuid"].alias("voter_id"),
        join_parts(p["name"]["first"], p["name"]["last"]).alias("voter_name"),
        iso_date(p["dob"]["date"]).alias("date_of_birth"),
        p["gender"].alias("gender"),
        p["nat"].alias("nationality"),
        p["login"]["username"].alias("registration_number"),
        join_parts(p["location"]["street"]["number"].cast("string"), p["location"]["street"]["name"]).alias(
            "address_street"
        ),
        p["location"]["city"].alias("address_city"),
        p["location"]["state"].alias("address_state"),
        p["location"]["country"].alias("address_country"),
        p["location"]["postcode"].alias("address_postcode"),
        p["email"].alias("email"),
        p["phone"].alias("phone_number"),
        p["picture"]["large"].alias("picture"),
        p["registered"]["age"].alias("registered_age"),
    ]


def _candidate_fields(p: Column, party: Column) -> list[Column]:
    return [
        p["login"]["uuid"].alias("candidate_id"),
        join_parts(p["name"]["first"], p["name"]["last"]).alias("candidate_name"),
        party.alias("party_affiliation"),
        p["location"]["timezone"]["description"].alias("place_of_birth"),
        p["login"]["sha256"].alias("promises"),
        p["picture"]["large"].alias("photo_url"),
    ]


def flatten_voter_profiles(responses: DataFrame, keep_fetched_at: bool = False) -> DataFrame:
    """Every fetched voter profile as the fifteen roll columns, unvalidated."""
    extra = ["fetched_at"] if keep_fetched_at else []
    return _profiles(responses).select(
        "response_id", "result_index", *_voter_fields(F.col("p")), *extra
    )


def flatten_candidate_profiles(responses: DataFrame, keep_fetched_at: bool = False) -> DataFrame:
    """Every fetched nominee profile with its response's party, unvalidated."""
    extra = ["fetched_at"] if keep_fetched_at else []
    return _profiles(responses, "party").select(
        "response_id", "result_index", *_candidate_fields(F.col("p"), F.col("party")), *extra
    )


def _classify(flat: DataFrame, id_col: str, limited: list[str]) -> DataFrame:
    """Add ``reason``: 'null_id', 'too_long' or null for a storable profile."""
    return flat.withColumn(
        "reason",
        F.when(F.col(id_col).isNull(), F.lit("null_id")).when(
            any_too_long(*[F.col(c) for c in limited]), F.lit("too_long")
        ),
    )


def first_per_id(storable: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """Keep the earliest-fetched profile per id (one aggregation, map-side combined)."""
    best = F.min(F.struct(*[F.col(c) for c in PROFILE_ORDER], *[F.col(c) for c in columns if c != id_col]))
    return storable.groupBy(id_col).agg(best.alias("b")).select(
        id_col, *[F.col("b")[c].alias(c) for c in PROFILE_ORDER], *[F.col("b")[c].alias(c) for c in columns if c != id_col]
    )


def classified_voter_profiles(responses: DataFrame) -> DataFrame:
    """Flattened voter profiles with ``reason`` ('null_id', 'too_long' or null)."""
    return _classify(flatten_voter_profiles(responses, keep_fetched_at=True), "voter_id", VOTER_LIMITED_COLUMNS)


def classified_candidate_profiles(responses: DataFrame) -> DataFrame:
    """Flattened nominee profiles with ``reason`` ('null_id', 'too_long' or null)."""
    return _classify(flatten_candidate_profiles(responses, keep_fetched_at=True), "candidate_id",
                     CANDIDATE_LIMITED_COLUMNS)


def split_registered(classified: DataFrame, id_col: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Accepted rows (one per id) and rejected profiles with their reason."""
    storable = classified.where(F.col("reason").isNull())
    winners = first_per_id(storable, id_col, columns)
    accepted = winners.select(*columns)
    repeats = storable.join(winners.select("response_id", "result_index"), ["response_id", "result_index"], "left_anti")
    rejected = classified.where(F.col("reason").isNotNull()).select(
        "response_id", "result_index", id_col, "reason"
    ).unionByName(repeats.select("response_id", "result_index", id_col, F.lit("repeat").alias("reason")))
    return accepted, rejected


def register_voters(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The voter roll and the rejected voter profiles (with ``reason``)."""
    return split_registered(classified_voter_profiles(responses), "voter_id", VOTER_COLUMNS)


def voter_roll(responses: DataFrame) -> DataFrame:
    """The voter roll: one storable profile per voter id."""
    return register_voters(responses)[0]


def profile_rejects(responses: DataFrame) -> DataFrame:
    """Voter profiles registration refuses: 'null_id', 'too_long' or 'repeat'."""
    return register_voters(responses)[1]


def register_candidates(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The candidate roster and the rejected nominee profiles (with ``reason``)."""
    return split_registered(classified_candidate_profiles(responses), "candidate_id", CANDIDATE_COLUMNS)


def candidate_roster(responses: DataFrame) -> DataFrame:
    """The candidate roster: one storable nominee per candidate id."""
    return register_candidates(responses)[0]


def roster_in_fetch_order(responses: DataFrame) -> DataFrame:
    """Accepted nominees with the fetch order they were accepted in."""
    flat = flatten_candidate_profiles(responses, keep_fetched_at=True)
    storable = _classify(flat, "candidate_id", CANDIDATE_LIMITED_COLUMNS).where(F.col("reason").isNull())
    return first_per_id(storable, "candidate_id", CANDIDATE_COLUMNS)


def top_up_roster(nominees: DataFrame, current_roster: DataFrame, target: int = 3,
                  columns: list[str] = CANDIDATE_COLUMNS) -> DataFrame:
    """Nominees to add so the roster holds ``target`` candidates; never removes any.

    ``nominees`` are accepted nominees with their fetch order
    (:func:`roster_in_fetch_order`); those already on ``current_roster`` are
    skipped.  The limit is the feature: at most ``target`` rows are taken, in
    fetch order, and none when the roster is already full.
    """
    have = current_roster.limit(target).count()
    missing = max(0, target - have)
    fresh = nominees.join(current_roster.select("candidate_id"), "candidate_id", "left_anti")
    return fresh.orderBy(*PROFILE_ORDER).limit(missing).select(*columns)


def roster_readiness(roster: DataFrame, minimum: int = 2) -> DataFrame:
    """One row: the roster size and whether voting may open (at least ``minimum``)."""
    return roster.agg(F.count(F.lit(1)).alias("candidate_count")).select(
        "candidate_count", (F.col("candidate_count") >= minimum).alias("ready")
    )


def require_candidates(roster: DataFrame, minimum: int = 2) -> int:
    """Refuse to open voting with fewer than ``minimum`` candidates; returns the bounded count."""
    have = roster.limit(minimum).count()
    if have < minimum:
        raise RuntimeError(f"not enough candidates to open voting: {have} < {minimum}")
    return have


def registry_counts(roll: DataFrame, roster: DataFrame) -> DataFrame:
    """One row: registered voters and registered candidates (0 for empty inputs)."""
    kinds = roll.select(F.lit(1).alias("is_voter")).unionByName(roster.select(F.lit(0).alias("is_voter")))
    return kinds.agg(
        F.coalesce(F.sum("is_voter"), F.lit(0)).cast("long").alias("voter_count"),
        F.coalesce(F.sum(1 - F.col("is_voter")), F.lit(0)).cast("long").alias("candidate_count"),
    )


def distinct_candidates(responses: DataFrame) -> DataFrame:
    """One row: the exact number of distinct nominee ids among successful fetches."""
    flat = _profiles(responses).select(F.col("p")["login"]["uuid"].alias("candidate_id"))
    return flat.agg(F.count_distinct("candidate_id").alias("candidates"))


def profile_conflicts(responses: DataFrame) -> DataFrame:
    """Voter ids fetched more than once, and whether their profiles disagree.

    Two profiles differ when any of the other fourteen columns differs, a
    null equalling only a null.  The smallest and largest profile structs are
    equal exactly when all profiles agree, so one map-side combined
    aggregation answers it.
    """
    flat = flatten_voter_profiles(responses, keep_fetched_at=True).where(F.col("voter_id").isNotNull())
    body = F.struct(*[F.col(c) for c in VOTER_COLUMNS if c != "voter_id"])
    agg = flat.groupBy("voter_id").agg(
        F.count(F.lit(1)).alias("profiles"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.min(body).alias("lo"),
        F.max(body).alias("hi"),
    )
    return agg.where(F.col("profiles") > 1).select(
        "voter_id", "profiles", "first_fetched_at", "last_fetched_at", (~F.col("lo").eqNullSafe(F.col("hi"))).alias("differs")
    )


def lookup_voter(roll: DataFrame, name: str | None) -> DataFrame:
    """The roll entry with exactly ``name`` and the lowest voter id; no row if none."""
    if name is None:
        return roll.where(F.lit(False))
    return roll.where(F.col("voter_name") == F.lit(name)).orderBy("voter_id").limit(1)


def duplicate_registration_groups(roll: DataFrame) -> DataFrame:
    """Roll entries that look like one person registered under several voter ids.

    Entries match when their normalized names (NFC, lower case, white space
    collapsed) are equal and non-empty and their birth dates and postcodes
    are equal and non-null.  Each entry of a group of two or more ids gets
    one row with the group's size and its lowest voter id, so the output
    grows with the entries, never with the pairs among them.
    """
    from ballotbox.functions.unicode import normalized_name

    keyed = roll.select(
        "voter_id", normalized_name(F.col("voter_name")).alias("name"), "date_of_birth", "address_postcode"
    ).where(
        (F.col("name") != "") & F.col("date_of_birth").isNotNull() & F.col("address_postcode").isNotNull()
    )
    key = ["name", "date_of_birth", "address_postcode"]
    groups = keyed.groupBy(*key).agg(
        F.count(F.lit(1)).alias("group_size"), F.min("voter_id").alias("first_voter_id")
    ).where(F.col("group_size") > 1)
    return keyed.join(groups, key, "inner").select(
        "voter_id", "name", "date_of_birth", "address_postcode", "group_size", "first_voter_id"
    )
