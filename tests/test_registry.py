"""Registration rules: field map, rejects, repeats, top-up and counts."""

from __future__ import annotations

import datetime as dt

from ballotbox.operators import registry
from tests.builders import at, candidate_responses, profile, roster, voter_responses


def test_field_map_null_parts_and_dates(spark):
    resp = voter_responses(spark, [
        (1, at(1), 200, [profile("a", first=" Ann ", last=None, number=None, street="Mill"),
                         profile("b", first=None, last=None, dob="12/01/1980"),
                         profile("c", dob=""),
                         profile("d", dob="1980-02-30T00:00:00Z")]),
        (2, at(2), 503, None),
        (3, at(3), 200, []),
    ])
    flat = {r.voter_id: r for r in registry.flatten_voter_profiles(resp).collect()}
    assert set(flat) == {"a", "b", "c", "d"}
    assert flat["a"].voter_name == " Ann " and flat["a"].address_street == "Mill"
    assert flat["a"].date_of_birth == dt.date(1980, 1, 2)
    assert flat["b"].voter_name is None and flat["b"].date_of_birth is None
    assert flat["c"].date_of_birth is None and flat["d"].date_of_birth is None
    assert flat["a"].response_id == 1 and flat["d"].result_index == 3


def test_rejects_and_first_fetch_wins(spark):
    long_last = "x" * 252
    resp = voter_responses(spark, [
        (10, at(5), 200, [profile("dup", first="Later"), profile(None)]),
        (11, at(1), 200, [profile("dup", first="First"), profile("long", first="Ann", last=long_last)]),
        (12, at(1), 200, [profile("dup", first="SameTimeHigherId"), profile("ok", first="A", last="x" * 250)]),
    ])
    roll, rejected = registry.register_voters(resp)
    kept = {r.voter_id: r.voter_name for r in roll.collect()}
    assert kept == {"dup": "First Lee", "ok": "A " + "x" * 250}
    reasons = sorted((r.response_id, r.result_index, r.reason) for r in rejected.collect())
    assert reasons == [(10, 0, "repeat"), (10, 1, "null_id"), (11, 1, "too_long"), (12, 0, "repeat")]
    flat = registry.flatten_voter_profiles(resp).count()
    assert roll.count() + rejected.count() == flat


def test_candidate_party_kept_even_when_null(spark):
    resp = candidate_responses(spark, [
        (1, at(1), 200, None, [profile("c1")]),
        (2, at(2), 200, "Independent", [profile("c2")]),
        (3, at(3), 200, "Lynx", [profile("c1", picture="new.jpg")]),
    ])
    got = {r.candidate_id: (r.party_affiliation, r.photo_url) for r in registry.candidate_roster(resp).collect()}
    assert got == {"c1": (None, "p.jpg"), "c2": ("Independent", "p.jpg")}


def test_top_up_never_removes_and_fills_to_target(spark):
    resp = candidate_responses(spark, [(i, at(i), 200, "P", [profile(f"c{i}")]) for i in range(1, 6)])
    nominees = registry.roster_in_fetch_order(resp)
    for have, expect in [(0, 3), (1, 2), (3, 0), (4, 0)]:
        current = roster(spark, [f"x{i}" for i in range(have)])
        added = registry.top_up_roster(nominees, current, target=3).collect()
        assert len(added) == expect
        assert [r.candidate_id for r in added] == [f"c{i}" for i in range(1, expect + 1)]


def test_counts_are_zero_for_empty_inputs(spark):
    empty_roll = registry.voter_roll(voter_responses(spark, []))
    empty_roster = registry.candidate_roster(candidate_responses(spark, []))
    row = registry.registry_counts(empty_roll, empty_roster).first()
    assert (row.voter_count, row.candidate_count) == (0, 0)


def test_distinct_candidates_counts_long_names_and_repeats_once(spark):
    resp = candidate_responses(spark, [
        (1, at(1), 200, "P", [profile("c1"), profile("c1")]),
        (2, at(2), 200, "P", [profile("c2", last="y" * 300), profile(None)]),
        (3, at(3), 500, "P", [profile("c3")]),
    ])
    assert registry.distinct_candidates(resp).first().candidates == 2


def test_conflicts_compare_nulls_as_equal(spark):
    resp = voter_responses(spark, [
        (1, at(1), 200, [profile("same", postcode=None), profile("diff")]),
        (2, at(2), 200, [profile("same", postcode=None), profile("diff", street="Other")]),
    ])
    got = {r.voter_id: (r.profiles, r.differs) for r in registry.profile_conflicts(resp).collect()}
    assert got == {"same": (2, False), "diff": (2, True)}


def test_lookup_is_exact_and_takes_lowest_id(spark):
    resp = voter_responses(spark, [(1, at(1), 200, [profile("b"), profile("a"), profile("c", first="ann")])])
    roll = registry.voter_roll(resp)
    assert [r.voter_id for r in registry.lookup_voter(roll, "Ann Lee").collect()] == ["a"]
    assert registry.lookup_voter(roll, "ann lee").count() == 0
    assert registry.lookup_voter(roll, None).count() == 0


def test_duplicate_groups_use_normalized_names(spark):
    resp = voter_responses(spark, [(1, at(1), 200, [
        profile("a", first="Renée", last="Lee"),
        profile("b", first="  renée ", last=" LEE"),
        profile("c", first="Renee", last="Lee"),
        profile("d", first="Renée", last="Lee", postcode=None),
    ])])
    groups = registry.duplicate_registration_groups(registry.voter_roll(resp)).collect()
    assert sorted((g.voter_id, g.group_size, g.first_voter_id) for g in groups) == [("a", 2, "a"), ("b", 2, "a")]
    assert {g.name for g in groups} == {"renée lee"}


def test_top_up_job_twice_adds_nothing_the_second_time(spark, tmp_path):
    from ballotbox.plans import jobs

    resp = candidate_responses(spark, [(i, at(i), 200, "P", [profile(f"c{i}")]) for i in range(1, 6)])
    wh = jobs.Warehouse(str(tmp_path / "wh"))
    jobs.top_up_roster(spark, resp, wh, target=3)
    jobs.top_up_roster(spark, resp, wh, target=3)
    assert sorted(r.candidate_id for r in jobs.stored_roster(spark, wh).collect()) == ["c1", "c2", "c3"]


def test_registration_job_is_idempotent_and_announces_once(spark, tmp_path):
    from ballotbox.plans import jobs

    resp = voter_responses(spark, [(1, at(1), 200, [profile("a"), profile("b"), profile(None)])])
    wh = jobs.Warehouse(str(tmp_path / "wh"))
    jobs.register_voters(spark, resp, wh)
    jobs.register_voters(spark, resp, wh)
    assert sorted(r.voter_id for r in jobs.stored_roll(spark, wh).collect()) == ["a", "b"]
    assert sorted(r.msg_key for r in jobs.published(spark, wh, "voter_topic").collect()) == [b"a", b"b"]
    assert [r.reason for r in jobs.quarantine(spark, wh, "voter").collect()] == ["null_id"]


def test_top_up_skips_nominees_already_on_the_roster(spark):
    resp = candidate_responses(spark, [(i, at(i), 200, "P", [profile(f"c{i}")]) for i in range(1, 6)])
    nominees = registry.roster_in_fetch_order(resp)
    current = roster(spark, ["c1", "c3"])
    added = [r.candidate_id for r in registry.top_up_roster(nominees, current, target=4).collect()]
    assert added == ["c2", "c4"]
