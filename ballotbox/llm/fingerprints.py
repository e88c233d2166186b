"""Document fingerprints from improbable byte windows.

Every window of 64 bytes has an entropy.  Entropies that are rare among all
documents mark windows that say most about a text.  In each run of
neighbouring windows the rarest one scores, and windows that score often are
the text's features.  Features are inserted into Bloom filters; when one is
full, the next is begun.  Two chains of filters are compared by the bits that
they share beyond chance.

Equal texts have equal fingerprints, whatever the other documents are, as
long as the ranking is the same.  Null and empty texts have the empty
fingerprint, which is like itself (1) and like nothing else (0).  A text of
under four windows is too short to choose from: all its runs of 8 bytes are
features.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 64
NEIGHBOURS = 64
# Runs of neighbours that a window must win to be a feature.
MIN_WINS = 16

# Entropies are told apart in this many steps from 0 to the most that a window can have.
ENTROPY_STEPS = 1000

FILTER_BYTES = 256
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5

# Shorter texts use all runs of so many bytes.
SHORT_TEXT = 4 * WINDOW
SHORT_FEATURE = 8

# Count times its logarithm, in whole numbers so that running sums are exact.
_TERMS = np.rint(np.arange(WINDOW + 1) * np.log2(np.maximum(np.arange(WINDOW + 1), 1)) * 2**20).astype(np.int64)
_MOST = int(_TERMS[WINDOW])


def window_entropies(text: np.ndarray) -> np.ndarray:
    """The entropy step of every window of ``text`` (bytes); none if it is shorter than a window.

    Sliding on by one byte changes the counts of two byte values only.  How
    often a byte occurs within a window before and after its own place
    follows from the sorted places of its value.
    """
    if len(text) < WINDOW:
        return np.empty(0, np.int64)
    places = np.argsort(text, kind="stable")
    keys = text[places].astype(np.int64) * (len(text) + 2 * WINDOW) + places
    rank = np.arange(len(text))
    ahead, behind = np.empty(len(text), np.int64), np.empty(len(text), np.int64)
    ahead[places] = np.searchsorted(keys, keys + WINDOW) - rank
    behind[places] = rank - np.searchsorted(keys, keys - WINDOW, side="right") + 1
    leaving, joining = ahead[:-WINDOW], behind[WINDOW:]
    change = _TERMS[leaving - 1] - _TERMS[leaving] + _TERMS[joining] - _TERMS[joining - 1]
    first = _TERMS[np.bincount(text[:WINDOW])].sum()
    sums = np.concatenate(([first], first + np.cumsum(change)))
    return (_MOST - sums) * ENTROPY_STEPS // _MOST


def entropy_ranks(docs: DataFrame, column: str = "text") -> np.ndarray:
    """Rank of each entropy step, rarest first, by how often it occurs in all of ``column``.

    Tasks send counts, one row per step.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(ENTROPY_STEPS + 1, np.int64)
        for batch in batches:
            for text in batch["text"]:
                seen += np.bincount(window_entropies(np.frombuffer(text.encode("utf-8"), np.uint8)), minlength=ENTROPY_STEPS + 1)
        yield pd.DataFrame({"step": np.flatnonzero(seen), "n": seen[seen > 0]})

    texts = docs.select(F.col(column).alias("text")).where("text is not null")
    counts = np.zeros(ENTROPY_STEPS + 1, np.int64)
    for step, n in texts.mapInPandas(count, "step int, n long").groupBy("step").agg(F.sum("n")).collect():
        counts[step] = n
    ranks = np.empty(ENTROPY_STEPS + 1, np.int64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(ENTROPY_STEPS + 1)
    return ranks


def find_features(text: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Start offsets of the features of ``text``, which has at least one window; there is at least one."""
    entropies = window_entropies(text)
    # The place in the low bits makes the first of equally rare windows win.
    best = ranks[entropies] << 40 | np.arange(len(entropies))
    run = 1
    while run < NEIGHBOURS and run < len(best):
        best = np.minimum(best[:-run], best[run:])
        run *= 2
    wins = np.bincount(best & (1 << 40) - 1)
    features = np.flatnonzero(wins >= MIN_WINS)
    return features if len(features) else np.array([wins.argmax()])


def make_fingerprint(text: str | None, ranks: np.ndarray) -> str:
    """The chain of Bloom filters of ``text``, each as base64, joined by dots."""
    raw = (text or "").encode("utf-8")
    if len(raw) < SHORT_TEXT:
        size, starts = SHORT_FEATURE, range(max(len(raw) - SHORT_FEATURE + 1, min(len(raw), 1)))
    else:
        size, starts = WINDOW, find_features(np.frombuffer(raw, np.uint8), ranks).tolist()
    hashes = list(dict.fromkeys(xxhash.xxh3_64_intdigest(raw[start:start + size]) for start in starts))
    chain = []
    for at in range(0, len(hashes), FEATURES_PER_FILTER):
        # Eleven bits of the hash choose each of a feature's bits.
        members = np.array(hashes[at:at + FEATURES_PER_FILTER], np.uint64)
        bits = np.zeros(FILTER_BYTES * 8, np.uint8)
        for turn in range(BITS_PER_FEATURE):
            bits[(members >> np.uint64(11 * turn)) % np.uint64(FILTER_BYTES * 8)] = 1
        chain.append(base64.b64encode(np.packbits(bits).tobytes()).decode())
    return ".".join(chain)


def compare_fingerprints(one: str, other: str) -> float:
    """Likeness from 0 to 1: each filter of the shorter chain against its best match, weighted by its bits."""
    if one == other or not one or not other:
        return float(one == other)
    a, b = sorted(([np.frombuffer(base64.b64decode(part), np.uint64) for part in chain.split(".")] for chain in (one, other)), key=len)
    a, b = np.array(a), np.array(b)
    set_a, set_b = np.bitwise_count(a).sum(1, dtype=np.int64), np.bitwise_count(b).sum(1, dtype=np.int64)
    scores = np.zeros(len(a))
    for row, (bits, n) in enumerate(zip(a, set_a, strict=True)):
        shared = np.bitwise_count(b & bits).sum(1, dtype=np.int64)
        chance, most = n * set_b / (FILTER_BYTES * 8), np.minimum(n, set_b)
        scores[row] = np.clip((shared - chance) / np.maximum(most - chance, 1e-9), 0, 1).max()
    return float((scores * set_a).sum() / set_a.sum())


def fingerprint(text: Column, ranks: np.ndarray) -> Column:
    """The fingerprint of a text column under the given ranking of entropies."""
    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([make_fingerprint(text, ranks) for text in texts], dtype=object)

    return of(text)


def likeness(one: Column, other: Column) -> Column:
    """How alike two fingerprint columns are, from 0 to 1; nulls count as empty."""
    @F.pandas_udf("double")
    def of(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([compare_fingerprints(a or "", b or "") for a, b in zip(left, right, strict=True)], dtype="float64")

    return of(one, other)
