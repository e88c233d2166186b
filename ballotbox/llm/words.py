"""Words of a text and hashes of word sequences, as numpy arrays.

A word is a run of characters other than space and the control characters
U+0009 to U+000D, which is how ``bytes.split`` cuts UTF-8 text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Odd 64-bit multipliers of the rolling combination and of its final mixing.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


# Texts whose results a task holds before it hands them on.
TEXTS_AT_ONCE = 200


def in_slices(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Cut batches of texts into smaller ones, so that results need little memory."""
    for batch in batches:
        for start in range(0, len(batch), TEXTS_AT_ONCE):
            yield batch.iloc[start:start + TEXTS_AT_ONCE]


def split_words(text: str | None) -> list[bytes]:
    """The words of ``text`` as UTF-8; null and blank texts have none."""
    return text.encode("utf-8").split() if text else []


def hash_words(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX
    return values ^ (values >> np.uint64(31))


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One 64-bit hash per window of ``size`` consecutive words; none when there are fewer words."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:count].copy()
    for offset in range(1, size):
        total = total * _STEP + hashes[offset:offset + count]
    return mix(total)


def distinct_sorted(hashes: np.ndarray) -> np.ndarray:
    """The distinct ``hashes`` in order; for a few hundred much faster than ``np.unique``."""
    hashes = np.sort(hashes)
    return hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))] if len(hashes) else hashes


def shared_count(one: np.ndarray, other: np.ndarray) -> int:
    """How many hashes two arrays of distinct hashes have in common."""
    both = np.sort(np.concatenate((one, other)))
    return int(np.count_nonzero(both[1:] == both[:-1]))


def shared_counts(sets: list[np.ndarray]) -> Callable[[int], np.ndarray]:
    """A function that tells how many hashes one of ``sets`` (each distinct) has in common with every set."""
    values, owners = np.concatenate(sets), np.repeat(np.arange(len(sets), dtype=np.int32), [len(own) for own in sets])
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]

    def common(one: int) -> np.ndarray:
        low, high = np.searchsorted(values, sets[one]), np.searchsorted(values, sets[one], side="right")
        runs = high - low
        places = np.arange(runs.sum()) + np.repeat(low - np.cumsum(runs) + runs, runs)
        return np.bincount(owners[places], minlength=len(sets))

    return common


def covered_words(starts: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """True for each word inside a window of ``size`` words that begins at one of ``starts``."""
    steps = np.zeros(n_words + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + size, n_words), -1)
    return np.cumsum(steps[:-1]) > 0
