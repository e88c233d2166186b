"""Corpus operators against brute force and round trips, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from ballotbox.llm import byte_tokens, components, fingerprints
from ballotbox.llm import mixing, shingle_join, suffix_array, suffix_trees, warc

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"


def _text(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, a shared passage, null, empty, blank and long texts, a repeated row and a null id."""
    base, passage = _text(1, 120), _text(2, 60)
    texts = {1: base, 2: base, 3: base.replace(base.split()[60], "changed", 1), 4: _text(4, 70) + " " + passage,
             5: passage + "\n" + _text(5, 70), 6: None, 7: "", 8: " \n\t ", 9: "one two", 10: "One TWO", 11: _text(6, 9000),
             12: "é😀 <|endoftext|>  x"}
    rows = [(k, t, "en", f"s{k % 3}" if k != 4 else None, len(t or ""), "clash") for k, t in texts.items()]
    return spark.createDataFrame([*rows, rows[4], (None, base, None, None, 1, "clash")], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_tokens_equal_another_encoder_and_decode_to_the_text(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_tokens.RANK_FILE)
    ranks = {token: rank for rank, token in enumerate(byte_tokens.read_ranks(path))}
    other = tiktoken.Encoding("test", pat_str=byte_tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    tokens = byte_tokens.ByteTokens(spark, path)
    rows = docs.withColumn("ids", tokens.encode("text")).withColumn("back", tokens.decode("ids")).collect()
    for row in rows:
        assert row.ids == other.encode_ordinary(row.text or "")
        assert bytes(row.back).decode() == (row.text or "")


def test_similar_documents_form_components(docs, empty):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_components(docs, 4, 85).collect() if r.doc_id}
    assert [found[i][1] for i in range(1, 13)] == [1, 1, 1, 4, 5, 6, 7, 8, 9, 9, 11, 12]
    assert found[6][0] == found[7][0] == found[8][0] == 0 and found[9][0] == 1 and found[1][0] == 117
    assert shingle_join.similar_components(empty, 4, 85).isEmpty()
    left = shingle_join.first_of_each_group(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect() if r.doc_id) == [1, 4, 5, 6, 7, 8, 9, 11, 12]


def test_each_text_is_hashed_once_for_its_region(spark, capsys):
    key = shingle_join.set_key(shingle_join.shingle_set("a b c d", 3))
    texts = spark.createDataFrame([(7, key, "a b c d"), (7, key, "a b c")], "region long, expected long, text string")
    sets = shingle_join.region_sets(texts, 3)
    sets.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert [(r.region, r.node, len(r.shingles)) for r in sets.collect()] == [(7, key, 2)]


def test_shingles_are_shuffled_once(docs, capsys):
    shingle_join.rare_shingles(shingle_join.describe_sets(docs, 4, 85)).explain()
    assert capsys.readouterr().out.count("hashpartitioning(shingle") == 1


def test_later_copies_of_passages_are_removed(docs, empty):
    rows = {r.doc_id: r for r in suffix_trees.remove_repeats(docs, group_suffixes=500).collect() if r.doc_id}
    assert (rows[1].n_removed, rows[2].n_removed, rows[3].n_removed) == (0, 120, 119)
    assert (rows[4].n_removed, rows[5].n_removed, rows[6].n_words, rows[11].n_removed) == (0, 60, 0, 0)
    assert suffix_trees.remove_repeats(empty).isEmpty()


def test_shared_passages_are_found_on_both_sides(docs, empty):
    rows = {(r.doc_id, r.start_word, r.end_word) for r in suffix_array.repeated_passages(docs).collect()}
    assert {(4, 70, 130), (5, 0, 60), (1, 0, 120), (2, 0, 120)} <= rows
    assert {r[0] for r in rows} == {1, 2, 3, 4, 5}
    assert suffix_array.repeated_passages(empty).isEmpty()


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 120)] + [(5, 5), (None, 3)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 120)}


def test_sources_get_their_targets(spark, docs, empty):
    rows = [(i, "w " * (1 + i % 9), f"s{i % 4}") for i in range(2000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    for row in mixed.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target")).collect():
        assert abs(row.taken - row.target) <= 9
    assert mixed.agg(F.max("copies")).first()[0] <= 3
    once, again = (sorted(r.doc_id or 0 for r in mixing.mixed_documents(docs).collect()) for _ in range(2))
    assert once == again and mixing.mixed_documents(empty).isEmpty()


def test_archives_keep_payloads_with_version_lines(spark, tmp_path):
    trap = "x" * 80 + "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc" + "y" * 80
    pages = [(1, "http://a/", trap), (2, None, trap), (3, "http://b/", "short"), (4, "c", "short"), (5, "d", None), (None, "e", "z" * 200)]
    frame = spark.createDataFrame(pages, "id long, url string, payload string").coalesce(1)
    warc.write_archives(warc.with_revisits(frame), f"{tmp_path}/w")
    found = {r.record_id: (r.type, r.refers_to, r.url, r.payload) for r in warc.read_archives(spark, f"{tmp_path}/w").collect()}
    assert found["1"] == ("response", None, "http://a/", trap) and found["2"][:2] == ("revisit", "1")
    assert found["4"][3] == "short" and found["5"][3] == "" and found[None][3] == "z" * 200 and len(found) == 6


def test_fingerprints_tell_edits_from_other_texts(docs):
    ranks = fingerprints.entropy_ranks(docs)
    one, other = _text(20, 400), _text(21, 400)
    mark = lambda text: fingerprints.make_fingerprint(text, ranks)
    assert mark(one) == mark(one) and mark(None) == mark("") == ""
    assert fingerprints.compare_fingerprints(mark(one), mark(one[:1200] + other[1200:])) > 0.4
    assert fingerprints.compare_fingerprints(mark(one), mark(other)) < 0.1


def test_digest_of_kept_words(docs):
    row = suffix_trees.remove_repeats(docs.where("doc_id = 9")).first()
    assert hashlib.sha256(row.kept_text.encode()).hexdigest() == hashlib.sha256(b"one two").hexdigest()
