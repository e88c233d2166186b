"""Breakdowns and double votes against plain counts."""

from __future__ import annotations

from collections import Counter
from itertools import product

from ballotbox import schemas
from ballotbox.operators import registry, results
from ballotbox.plans import ballots, inputs
from tests import builders


def test_votes_are_counted_for_every_selection_of_traits(spark, odd):
    roll = {r.voter_id: (r.address_state, r.gender, r.date_of_birth and r.date_of_birth.year // 10 * 10)
            for r in inputs.roll(spark, odd).collect()}
    votes, totals = Counter(), Counter()
    for vote in inputs.ledger(spark, odd).collect():
        for chosen in product([True, False], repeat=3):
            traits = tuple(value if used else None for value, used in zip(roll[vote.voter_id], chosen))
            votes[(*chosen, *traits, vote.candidate_id)] += 1
            totals[(*chosen, *traits)] += 1
    got = ballots.vote_breakdown(spark, odd)
    assert got.columns == ["by_state", "by_gender", "by_decade", "address_state", "gender", "birth_decade", "candidate_id", "votes", "share"]
    rows = got.collect()
    assert {tuple(r[:7]): r.votes for r in rows} == votes and len(rows) == len(votes)
    assert all(abs(r.share - r.votes / totals[tuple(r[:6])]) < 1e-12 for r in rows)


def test_people_who_voted_under_several_ids(spark):
    # Roll entries made up for this test: the name decides who is one person.
    names = {"v1": "Ann  Lee", "v2": "ann lee", "v3": "Ann Lee", "v4": "Bo Ray", "v5": "Bo Ray", "v6": "", "v7": "", "v8": "Cy Fox"}
    roll = builders.roll(spark, list(names)).drop("voter_name").join(
        spark.createDataFrame(list(names.items()), "voter_id string, voter_name string"), "voter_id")
    ledger = spark.createDataFrame([(v, "c1", builders.at(9), 1) for v in ("v2", "v3", "v4", "v6", "v7", "v8")], schemas.VOTE)
    found = results.double_votes(ledger, registry.duplicate_registration_groups(roll))
    assert found.columns == ["voter_id", "person_id", "candidate_id", "voting_time", "votes"]
    assert sorted((r.voter_id, r.person_id, r.votes) for r in found.collect()) == [("v2", "v2", 2), ("v3", "v2", 2)]
