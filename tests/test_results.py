"""Standings: leaders and ties, empty counts, changelog reduction, hourly leaders."""

from __future__ import annotations

from ballotbox.operators import results, vote_feed
from ballotbox.schemas import CANDIDATE_TOTAL, DECODED_VOTE
from tests.builders import at, roster


def counted(spark, rows):
    """rows: (voter_id, candidate_id, state, voting_time, vote)."""
    full = [(0, i, at(20), v, c, f"Name {c}", f"Party {c}", f"photo-{c}", s, t, vote)
            for i, (v, c, s, t, vote) in enumerate(rows)]
    return spark.createDataFrame(full, DECODED_VOTE)


def totals(spark, rows):
    return spark.createDataFrame(rows, CANDIDATE_TOTAL)


def test_leader_ties_go_to_lowest_id_and_no_votes_no_row(spark):
    t = totals(spark, [("b", "B", None, "pb", 3), ("a", "A", "P", "pa", 3), ("c", "C", "P", "pc", 1)])
    assert [r.candidate_id for r in vote_feed.leading_candidate(t).collect()] == ["a"]
    assert vote_feed.leading_candidate(totals(spark, [])).count() == 0


def test_latest_totals_ignores_repeats_and_order(spark):
    log = totals(spark, [("a", "A", "P", "pa", 1), ("a", "A", "P", "pa", 3), ("a", "A", "P", "pa", 2),
                         ("a", "A", "P", "pa", 3), ("b", "B", None, "pb", None), (None, "X", None, None, 9)])
    got = [(r.candidate_id, r.total_votes) for r in results.latest_totals(log).collect()]
    assert got == [("a", 3)]


def test_results_board_without_votes_has_null_leader(spark):
    from tests.builders import roll

    row = results.results_board(roll(spark, ["v1", "v2"]), roster(spark, ["c1"]), totals(spark, [])).first()
    assert (row.voter_count, row.candidate_count, row.leader_id, row.leader_votes) == (2, 1, None, None)


def test_scoreboard_includes_candidates_without_votes(spark):
    c = counted(spark, [("v1", "c2", "S", at(9), 1), ("v2", "c2", "S", at(9), 1), ("v3", "zz", "S", at(9), 1)])
    board = {r.candidate_id: (r.total_votes, r.share, r.position)
             for r in results.scoreboard(roster(spark, ["c1", "c2", "c3"]), c).collect()}
    assert board == {"c2": (2, 1.0, 1), "c1": (0, 0.0, 2), "c3": (0, 0.0, 3)}
    empty = {r.candidate_id: r.share for r in results.scoreboard(roster(spark, ["c1"]), counted(spark, [])).collect()}
    assert empty == {"c1": 0.0}


def test_margin_needs_two_candidates(spark):
    one = counted(spark, [("v1", "c1", "S", at(9), 1)])
    assert vote_feed.leader_margin(one).count() == 0
    two = counted(spark, [("v1", "c1", "S", at(9), 1), ("v2", "c2", "S", at(9), 1), ("v3", "c2", "S", at(9), 1)])
    row = vote_feed.leader_margin(two).first()
    assert (row.leader_id, row.runner_up_id, row.margin) == ("c2", "c1", 1)


def test_leader_by_hour_fills_quiet_hours(spark):
    c = counted(spark, [("v1", "a", "S", at(8, 10), 1), ("v2", "b", "S", at(8, 20), 1), ("v3", "b", "S", at(11, 0), 1),
                        ("v4", "a", "S", None, 1)])
    got = [(r.hour_start.hour, r.leader_id, r.leader_votes, r.votes_so_far)
           for r in results.leader_by_hour(c).orderBy("hour_start").collect()]
    assert got == [(8, "a", 1, 2), (9, "a", 1, 2), (10, "a", 1, 2), (11, "b", 2, 3)]


def test_state_leaders_and_party_totals_keep_null_groups(spark):
    c = counted(spark, [("v1", "a", None, at(9), 1), ("v2", "b", None, at(9), 1), ("v3", "b", "S", at(9), 1)])
    leaders = {r.state: (r.candidate_id, r.total_votes, r.state_votes) for r in vote_feed.state_leaders(c).collect()}
    assert leaders == {None: ("a", 1, 2), "S": ("b", 1, 1)}
    turnout = {r.state: r.total_votes for r in vote_feed.turnout_by_state(c).collect()}
    assert turnout == {None: 2, "S": 1}
