"""Approximate results within their stated error, and encodings that round-trip."""

from __future__ import annotations

import json

import pandas as pd

from ballotbox.operators import vote_feed
from ballotbox.plans import votes
from ballotbox.sources.tables import read_table


def _decoded_pdf(spark, data_dir) -> pd.DataFrame:
    return vote_feed.decode_vote_feed(read_table(spark, data_dir, "vote_feed")).selectExpr(
        "voter_id", "candidate_id", "state",
        "(unix_micros(log_time) - unix_micros(voting_time)) / 1e6 AS delay").toPandas()


def test_lateness_quantiles_are_within_one_percent_of_rank(spark, sf_mid):
    row = votes.lateness_quantiles(spark, sf_mid).first()
    delays = _decoded_pdf(spark, sf_mid)["delay"].dropna().sort_values().to_numpy()
    n = len(delays)
    assert row.messages == n and row.max_delay == delays[-1]
    for q, value in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
        ranks = [i for i, d in enumerate(delays, start=1) if d == value]
        assert ranks, f"p{q} is not one of the delays"
        assert min(abs(r - q * n) for r in ranks) <= 0.01 * n


def test_distinct_voters_by_state_are_within_stated_error(spark, sf_mid, odd):
    for data_dir in (sf_mid, odd):
        pdf = _decoded_pdf(spark, data_dir)
        countable = pdf[pdf.voter_id.notna() & pdf.candidate_id.notna()]
        exact = countable.groupby("state", dropna=False)["voter_id"].nunique()
        got = {r.state: r.voters for r in votes.approx_distinct_voters_by_state(spark, data_dir).collect()}
        assert len(got) == len(exact)
        for state, n in exact.items():
            estimate = got[None if pd.isna(state) else state]
            assert abs(estimate - n) <= (2 if n < 40 else 0.05 * n)


def test_tally_messages_round_trip(spark, sf_small):
    totals = {tuple(r[:4]): r.total_votes for r in votes.votes_per_candidate(spark, sf_small).collect()}
    messages = votes.encode_tally_messages(spark, sf_small).collect()
    decoded = [json.loads(m.msg_value.decode("utf-8")) for m in messages]
    assert all(set(d) == {"candidate_id", "candidate_name", "party_affiliation", "photo_url", "total_votes"}
               for d in decoded)
    assert {(d["candidate_id"], d["candidate_name"], d["party_affiliation"], d["photo_url"]): d["total_votes"]
            for d in decoded} == totals
    assert [m.candidate_id for m in messages] == [d["candidate_id"] for d in decoded]
