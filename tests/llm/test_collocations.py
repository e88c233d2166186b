"""Phrase mining against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from ballotbox.llm import collocations as module

SCHEMA = "doc_id long, text string, lang string, score string, phrase string"


def _plain(rows, least: int, top: int) -> list[tuple]:
    """Every phrase counted one by one."""
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for i in range(len(words)):
                for j in range(i + 1, min(i + 5, len(words)) + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i:j])] += 1
    out = []
    for lang, f in counts.items():
        scored = []
        for phrase, a in f.items():
            if len(phrase) < 2 or a < least:
                continue
            n = totals[lang]
            score, _, l, r = min((1000 * a * n // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]])
                                 for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), phrase, l, r, n))
        inner = {}
        for _, a, _, phrase, *_ in scored:
            for i in range(len(phrase)):
                for j in range(i + 2, len(phrase) + 1):
                    if j - i < len(phrase):
                        inner[phrase[i:j]] = max(inner.get(phrase[i:j], 0), -a)
        kept = sorted(row for row in scored if inner.get(row[3], 0) < -row[1])[:top]
        out += [(lang, place, name.decode(), -a, l, r, n, -score)
                for place, (score, a, name, _, l, r, n) in enumerate(kept, 1)]
    return sorted(out)


def _rows(spark, rows, least, top=50):
    docs = spark.createDataFrame([(1, text, lang, "extra", "extra") for text, lang in rows], SCHEMA)
    return sorted(tuple(r) for r in module.collocations(docs, least, top).collect())


def test_counts_and_scores_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(module, "SUFFIXES_A_TASK", 300)  # several ranges, so phrases lie across their borders
    pick = random.Random(5)
    words = ["New", "york", "\x01", "é", "Été", "the", "of", "a", "a b", "x\x1fy"]
    rows = [(" ".join(pick.choices(words, range(10, 0, -1), k=60)) + pick.choice([".", "\n", "", "\t,", "\x0b"]),
             pick.choice(["en", None, "fr", "und"])) for _ in range(60)]
    rows += [("one two three four five six", "en")] * 40 + [(None, "en"), ("", None), ("...", "fr"), ("a " * 3000, "de")]
    got = _rows(spark, rows, least=12)
    assert got == _plain(rows, 12, 50)
    assert {lang for lang, *_ in got} == {"en", "fr", "de", "und"}


def test_an_empty_table_and_rare_phrases_give_no_rows(spark):
    assert _rows(spark, [], least=2) == []
    assert _rows(spark, [("a b c", "en"), (None, None)], least=2) == []


def test_the_sort_abandons_light_parts():
    keys = np.array([[1, 2], [1, 3], [1, 2], [4, 2], [1, -1]], np.int32)
    weights = np.array([5, 1, 5, 3, 1])
    parts = {(tuple(keys[row, :depth].tolist()), weight) for row, depth, weight in module.equal_parts(keys, weights, 4)}
    assert parts == {((1,), 12), ((1, 2), 10)}
