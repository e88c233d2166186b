"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from ballotbox.llm import lexical_search as module

DOCUMENTS = "doc_id long, text string, score string, rank string, query string"


def _terms(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)


def _plain(docs, items, top=20) -> list[tuple]:
    """Scores of all documents, one by one."""
    counts = [(doc_id, Counter(_terms(text))) for doc_id, text in docs if _terms(text)]
    total = sum(c.total() for _, c in counts)
    df = Counter(term for _, c in counts for term in c)
    out = []
    for item_id, text in items:
        scored = []
        for doc_id, c in counts:
            m = 75 + 25 * c.total() * len(counts) // total
            score = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * df[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t in _terms(text))
            if score > 0:
                scored.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def _found(spark, docs, items, **options):
    documents = spark.createDataFrame([(i, t, "extra", "extra", "extra") for i, t in docs], DOCUMENTS)
    queries = spark.createDataFrame(items, "item_id long, text string")
    return sorted(tuple(r) for r in module.ranked_documents(documents, queries, **options).collect())


def test_ranking_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(module, "QUERIES_AT_ONCE", 7)
    monkeypatch.setattr(module, "BLOCK_DOCUMENTS", 32)
    pick = random.Random(3)
    words = [f"w{i}" for i in range(300)] + ["Ärger", "ärger", "x-y", "A1", "日本"]
    odds = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(pick.choices(words, odds, k=pick.choice([1, 5, 40, 400])))) for i in range(500)]
    docs += [(600 + i, docs[7][1]) for i in range(30)] + [(7, docs[7][1]), (700, None), (701, ""), (702, "?! -")]
    docs += [(703, "w1 " * 50_000 + "w2")]
    items = [(i, " ".join(pick.choices(words, k=12))) for i in range(15)]
    items += [(20, docs[7][1]), (21, "w0 w0 w0 w299"), (22, None), (23, "nowhere"), (24, "W1")]
    assert _found(spark, docs, items) == _plain(docs, items)
    assert _found(spark, docs, items[:3], top=3) == _plain(docs, items[:3], 3)


def test_empty_tables_have_no_results(spark):
    assert _found(spark, [], [(1, "a b")]) == []
    assert _found(spark, [(1, None)], [(1, "a b")]) == []
    assert _found(spark, [(1, "a b")], []) == []


def test_bounds_are_never_below_the_score():
    texts = [b"a b a c", b"a " * 40, b"b c d e f", b"z"]
    docs = []
    for number, text in enumerate(texts):
        counts = Counter(module.terms_of(text))
        hashes = np.array([module.xxhash.xxh3_64_intdigest(t) for t in counts], np.uint64)
        docs.append((number, counts.total(), hashes, np.array(list(counts.values()))))
    terms = {b"a": 0, b"b": 1, b"d": 2}
    search = module.Search(terms, [np.array([0, 1, 2, 1])], np.array([300, 500, 900]), 4, 50)
    hashes = np.array([module.xxhash.xxh3_64_intdigest(t) for t in terms], np.uint64)
    (bounds,) = module._bounds(module._block(256, docs), search, hashes)
    for bound, text in zip(bounds, texts):
        c = Counter(module.terms_of(text))
        exact = sum(int(search.weights[terms[t]]) * (10**9 * c[t] // (1000 * c[t] + search.length_part(c.total())))
                    for t in (b"a", b"b", b"d", b"b"))
        assert bound >= exact
    assert bounds[3] == 0
