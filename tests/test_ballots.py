"""Ballot validation and the one-vote-per-voter rule."""

from __future__ import annotations

import pytest

from ballotbox.operators import ballots, registry
from tests.builders import at, casts, roll, roster


def _ledger(spark, rows, voters=("v1", "v2"), candidates=("c1", "c2")):
    stamped = ballots.stamp_ballots(casts(spark, rows))
    out = ballots.admit_first_votes(stamped, roll(spark, voters), roster(spark, candidates)).collect()
    return {r.voter_id: (r.candidate_id, r.voting_time.timestamp()) for r in out}


def test_earlier_ballot_counts(spark):
    got = _ledger(spark, [(2, "v1", "c2", at(11), at(11)), (1, "v1", "c1", at(10, 0, 0, 500), at(10))])
    assert got["v1"][0] == "c1"


def test_same_second_goes_to_lower_ballot_id(spark):
    got = _ledger(spark, [(7, "v1", "c2", at(10, 0, 0, 900), at(10)), (8, "v1", "c1", at(10, 0, 0, 100), at(10))])
    assert got["v1"][0] == "c2"


def test_invalid_ballot_does_not_use_up_the_vote(spark):
    got = _ledger(spark, [(1, "v1", "nobody", at(9), at(9)), (2, "v1", "c2", at(10), at(10))])
    assert got == {"v1": ("c2", at(10).timestamp())}


def test_unknown_voter_and_case_or_space_mismatch_are_refused(spark):
    rows = [(1, "zz", "c1", at(9), at(9)), (2, "V1", "c1", at(9), at(9)), (3, "v1 ", "c1", at(9), at(9)),
            (4, None, "c1", at(9), at(9)), (5, "v1", None, at(9), at(9))]
    stamped = ballots.stamp_ballots(casts(spark, rows))
    orphans = {r.ballot_id: r.reason for r in ballots.orphan_ballots(stamped, roll(spark, ["v1"]),
                                                                     roster(spark, ["c1", "c2"])).collect()}
    assert orphans == {1: "unknown_voter", 2: "unknown_voter", 3: "unknown_voter", 4: "unknown_voter",
                       5: "unknown_candidate"}


def test_missing_time_uses_received_time_and_copies_count_once(spark):
    rows = [(1, "v1", "c1", None, at(10, 5, 7, 999)), (1, "v1", "c1", None, at(10, 5, 7, 999))]
    stamped = ballots.stamp_ballots(casts(spark, rows)).collect()
    assert len(stamped) == 1
    assert stamped[0].voting_time.second == 7 and stamped[0].voting_time.microsecond == 0


def test_audit_balances(spark):
    rows = [(1, "v1", "c1", at(9), at(9)), (2, "v1", "c2", at(10), at(10)), (3, "zz", "c1", at(9), at(9)),
            (4, "v2", "bad", at(9), at(9)), (4, "v2", "bad", at(9), at(9)), (5, "v2", "c1", at(11), at(11))]
    stamped = ballots.stamp_ballots(casts(spark, rows))
    audit = ballots.intake_audit(stamped, roll(spark, ["v1", "v2"]), roster(spark, ["c1", "c2"])).first()
    assert audit.asDict() == {"ballots": 5, "admitted": 2, "unknown_voter": 1, "unknown_candidate": 1, "repeat": 1}


def test_intake_refuses_a_small_roster(spark):
    with pytest.raises(RuntimeError):
        registry.require_candidates(roster(spark, ["c1"]))
    assert registry.require_candidates(roster(spark, ["c1", "c2", "c3"])) == 2
    ready = registry.roster_readiness(roster(spark, [])).first()
    assert ready.candidate_count == 0 and ready.ready is False


def test_hot_voter_is_reduced_before_the_join(spark):
    rows = [(i, "v1", "c1", at(10, i % 60), at(10)) for i in range(1, 400)] + [(1000, "v2", "c2", at(9), at(9))]
    stamped = ballots.stamp_ballots(casts(spark, rows))
    plan = ballots.admit_first_votes(stamped, roll(spark, ["v1", "v2"]), roster(spark, ["c1", "c2"]))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in text or "HashAggregate" in text
    got = {r.voter_id: r.candidate_id for r in plan.collect()}
    assert got == {"v1": "c1", "v2": "c2"}
