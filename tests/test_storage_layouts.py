"""Streams give the same result however a table is stored; current totals and strict JSON."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ballotbox.functions.codec import with_message
from ballotbox.operators.results import latest_totals
from ballotbox.plans import runs
from ballotbox.schemas import CANDIDATE_TOTAL


def _folder_copy(spark, source: str, target: str, tables: list[str], empty: tuple[str, ...] = ()) -> str:
    for name in tables:
        rows = spark.read.parquet(f"{source}/{name}.parquet")
        (rows.limit(0) if name in empty else rows.repartition(3)).write.parquet(os.path.join(target, f"{name}.parquet"))
    return target


def test_stream_reads_a_folder_of_part_files(spark, sf_small, tmp_path):
    folder = _folder_copy(spark, sf_small, str(tmp_path), ["vote_feed"])
    want = sorted(map(tuple, runs.live_tally(spark, sf_small).collect()), key=repr)
    assert want and sorted(map(tuple, runs.live_tally(spark, folder).collect()), key=repr) == want


def test_board_without_votes_has_counts_and_no_leader(spark, sf_small, tmp_path):
    tables = ["vote_feed", "voter_profiles", "candidate_profiles"]
    row = runs.results_board(spark, _folder_copy(spark, sf_small, str(tmp_path), tables, empty=("vote_feed",))).first()
    assert row.voter_count > 0 and row.candidate_count > 0 and row.leader_id is None and row.leader_votes is None


def test_highest_current_group_is_the_candidates_total(spark):
    names = [f for f in CANDIDATE_TOTAL.fieldNames()]
    base = dict.fromkeys(names) | {"candidate_id": "c"}
    groups = [base | {"party_affiliation": "P", "total_votes": 500, "batch_id": 0}, base | {"total_votes": 2, "batch_id": 1},
              base | {"total_votes": None, "batch_id": 2}]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CANDIDATE_TOTAL) + ", batch_id long"
    changelog = spark.createDataFrame([tuple(g[n] for n in [*names, "batch_id"]) for g in groups], schema)
    assert [(r.party_affiliation, r.total_votes) for r in latest_totals(changelog).collect()] == [("P", 500)]


def test_only_one_json_object_is_an_object(spark):
    # Message texts made up for this test.
    texts = ['{"vote": 1}', '{"vote": 1}{"vote": 2}', '{"vote": 1}}', '{"vote": 1}, {"vote": 2}', ' {"vote": 1} ', "[]", "",
             '{"vote": 1}]', '{"vote": 1}] trash', '[{"vote": 1}]', "5", "null", '{"vote": 1},', None, '{"vote": [1, {"a": "]"}]}']
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    found = {r.t: r.vote for r in with_message(rows, F.col("t"), ["vote"]).select("t", "m.vote").collect()}
    assert {t for t, vote in found.items() if vote} == {'{"vote": 1}', ' {"vote": 1} ', '{"vote": [1, {"a": "]"}]}'}
    assert len(found) == len(texts)
