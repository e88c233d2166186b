"""Packed sequences are put together again and compared with another tokenizer's ids."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ballotbox.llm import packing as module

FOLDER = os.environ["TOKENIZER_DIR"]


def _pack(spark, texts, size):
    docs = spark.createDataFrame([(i, text, "extra", "extra", 0) for i, text in texts],
                                 "doc_id long, text string, task string, ids string, length int")
    return module.packed(docs, os.path.join(FOLDER, module.RANK_FILE), size).collect()


def _check(rows, texts, size):
    """Every id lies in one piece, and every sequence is full from its start; returns the share of padding."""
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    ids = {i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for i, text in texts}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        part = ids[row.doc_id][row.start:row.start + row.length]
        assert row.length == len(part) > 0 and row.doc_tokens == len(ids[row.doc_id])
        assert row.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
        pieces[row.doc_id].append((row.start, row.length))
        sequences[row.sequence_id].append((row.offset, row.length))
    assert pieces.keys() == ids.keys()
    for spans, total in [*((p, len(ids[i])) for i, p in pieces.items()), *((s, None) for s in sequences.values())]:
        end = 0
        for start, length in sorted(spans):
            assert start == end
            end += length
        assert end == total if total else end <= size
    return 1 - sum(map(len, ids.values())) / (len(sequences) * size)


def test_pieces_make_up_documents_and_sequences(spark):
    pick = random.Random(1)
    texts = [(i, " ".join(pick.choices(["one", "Two", "<|endoftext|>", "été", "\n\n", "x1"], k=pick.randint(0, 90)))) for i in range(400)]
    texts += [(1000 + i, "same length " * 18) for i in range(300)]
    texts += [(2000, None), (2001, ""), (2002, "long " * 5000), (2003, "n" * 30_000), (2004, "a" + " b" * 62)]
    assert _check(_pack(spark, texts, 64), texts, 64) < 0.02


def test_an_empty_table_and_repeated_rows(spark):
    assert _pack(spark, [], 64) == []
    rows = _pack(spark, [(1, "a b c")] * 3, 64)
    assert sorted(row.offset for row in rows) == [0, 4, 8]
    assert {row.sequence_id for row in rows} == {0}


@pytest.mark.parametrize("counts", [
    {1100: 1000, 3: 10}, {1100: 100_000, 948: 30_000, 700: 50_000, 333: 7}, {1500: 10, 900: 700, 500: 3000, 400: 2000, 123: 4000},
    {length: 1 + length % 7 for length in range(1, 2048, 3)}, {}, {1: 5},
])
def test_patterns_use_each_document_once_with_little_padding(counts):
    patterns, left = module.patterns_for(counts, 2048)
    used = defaultdict(int, left)
    for pattern, times in patterns:
        filled = sum(length * each for length, each in pattern.items())
        assert times > 0 and 2048 * 0.98 <= filled <= 2048
        for length, each in pattern.items():
            used[length] += each * times
    assert used == counts
