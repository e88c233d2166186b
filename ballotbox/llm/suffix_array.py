"""Suffix-array dedup on sparse suffixes: passages that several documents share.

Of all word positions only minimisers are kept: positions whose run of
``ANCHOR_WORDS`` words has the smallest hash among its neighbours.  The choice
depends on the words alone, so two copies of a passage of ``min_words`` words
keep the same position in it.  Suffixes at these positions are sorted by what
follows, each is compared with its neighbours in that order, and the match is
extended to the left and to the right.  The union of a document's matches are
its repeated passages.

Suffixes whose first words occur in one document only are dropped before the
sort.  A suffix meets its nearest neighbours only: where documents share many
different stretches around the same position, a match with a farther one can
be missed.  The sort is by range over all suffixes, so a passage in a third of all
documents is spread over many tasks; neighbours across the border of two
ranges meet in a second comparison of the borders alone.

Null texts have no words.  Documents without id are passed over, and so are
repeats within one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotbox.functions.sizing import broadcast_if_small
from ballotbox.llm.tables import read_documents, stored
from ballotbox.llm.words import hash_windows, hash_words, split_words

MIN_WORDS = 50
ANCHOR_WORDS = 12

# Suffixes before it in the sorted order that each one is compared with.
NEIGHBOURS = 8

MATCH = "doc_id long, start int, end int, other_id long"


def anchors(hashes: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Minimiser positions and the hashes of the words there; one at least in any ``min_words`` words."""
    runs = hash_windows(hashes, ANCHOR_WORDS)
    span = min_words - ANCHOR_WORDS + 1
    if len(runs) < span:
        return np.empty(0, np.int64), runs[:0]
    smallest = np.lib.stride_tricks.sliding_window_view(runs, span)
    places = np.unique(smallest.argmin(axis=1) + np.arange(len(smallest)))
    return places, runs[places]


def shared_anchors(docs: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, places): positions of the minimisers whose words also occur in another document."""
    @F.pandas_udf("array<struct<place: int, anchor: long>>")
    def find(texts: pd.Series) -> pd.Series:
        found = []
        for text in texts:
            places, runs = anchors(hash_words(split_words(text)), min_words)
            found.append([{"place": p, "anchor": a} for p, a in zip(places.tolist(), runs.view(np.int64).tolist(), strict=True)])
        return pd.Series(found, dtype=object)

    rows = stored(docs.select("doc_id", F.explode(find("text")).alias("at")).select("doc_id", "at.*"), "anchors")
    shared = rows.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    return rows.join(shared, "anchor").groupBy("doc_id").agg(F.collect_set("place").alias("places"))


def _common(one: np.ndarray, other: np.ndarray) -> int:
    """Length of the common start of two arrays."""
    n = min(len(one), len(other))
    differ = one[:n] != other[:n]
    return int(differ.argmax()) if differ.any() else n


def compare_neighbours(suffixes: list[tuple], done: int, min_words: int) -> list[tuple]:
    """Matches (doc_id, start, end, other_id) of sorted suffixes with their neighbours in other documents.

    The first ``done`` suffixes have already been compared with each other.
    """
    spans: dict[int, tuple] = {}

    def extend(at: int, left: int, right: int, other_id: int) -> None:
        # All matches of a suffix hold its own position, so together they are one span.
        start, end, smallest = spans.get(at, (left, right, other_id))
        spans[at] = (max(start, left), max(end, right), min(smallest, other_id))

    for at in range(max(done, 1), len(suffixes)):
        doc_id, _, follows, precedes = suffixes[at]
        for near in range(max(0, at - NEIGHBOURS), at):
            other_id, _, other_follows, other_precedes = suffixes[near]
            if doc_id != other_id:
                right, left = _common(follows, other_follows), _common(precedes, other_precedes)
                if left + right >= min_words:
                    extend(at, left, right, other_id)
                    extend(near, left, right, doc_id)
    return [(suffixes[at][0], suffixes[at][1] - left, suffixes[at][1] + right, other) for at, (left, right, other) in spans.items()]


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, start_word, end_word, n_words, other_id): runs of words that ``other_id`` has, too.

    One row per passage; overlapping matches of a document are one passage,
    and ``other_id`` is the smallest of the documents that they were found in.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, places in zip(batch["doc_id"], batch["text"], batch["places"], strict=True):
                # Bytes of a big-endian hash sort like the hash, so the order is one of word sequences.
                words = (hash_words(split_words(text)) >> np.uint64(32)).astype(">u4")
                for place in places:
                    rows.append((doc_id, place, words[place:place + min_words].tobytes(),
                                 words[max(0, place - min_words):place][::-1].tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "place", "follows", "precedes"])

    def neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Matches of one sorted range; its first and last suffixes are passed on for the borders."""
        last, first = [], []
        for batch in batches:
            rows = [(d, p, np.frombuffer(f, ">u4"), np.frombuffer(b, ">u4")) for d, p, f, b in
                    zip(batch["doc_id"], batch["place"], batch["follows"], batch["precedes"], strict=True)]
            if not rows:
                continue
            first = first + rows[:NEIGHBOURS - len(first)]
            matches = compare_neighbours(last + rows, len(last), min_words)
            last = (last + rows)[-NEIGHBOURS:]
            yield pd.DataFrame(matches, columns=["doc_id", "start", "end", "other_id"]).assign(follows=None, precedes=None)
        if first:
            yield pd.DataFrame([(d, p, None, None, f.tobytes(), b.tobytes()) for d, p, f, b in first + last],
                               columns=["doc_id", "start", "end", "other_id", "follows", "precedes"])

    docs = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    places = shared_anchors(docs, min_words)
    suffixes = docs.join(broadcast_if_small(places), "doc_id").mapInPandas(cut, "doc_id long, place int, follows binary, precedes binary")
    suffixes = stored(suffixes, "suffixes")

    def matches_in_order(*order: str) -> DataFrame:
        ranges = suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
        compared = stored(ranges.mapInPandas(neighbours, f"{MATCH}, follows binary, precedes binary"), "suffix-matches")
        # A few suffixes per range are left to compare.
        borders = compared.where("end is null").select("doc_id", F.col("start").alias("place"), "follows", "precedes")
        borders = borders.coalesce(1).sortWithinPartitions(*order)
        return compared.unionByName(borders.mapInPandas(neighbours, f"{MATCH}, follows binary, precedes binary")).where("end is not null")

    # The second order brings suffixes together that agree most in what precedes them.
    matches = matches_in_order("follows", "precedes", "doc_id").union(matches_in_order("precedes", "follows", "doc_id"))
    matches = matches.select("doc_id", F.struct("start", "end", "other_id").alias("match"))

    # Matches in the order of their starts; each either continues the passage before it or begins one.
    passages = F.aggregate(
        F.array_sort(F.collect_set("match")), F.expr("cast(array() as array<struct<start: int, end: int, other_id: bigint>>)"),
        lambda done, match: F.when(
            (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= match["start"]),
            F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(F.struct(
                F.try_element_at(done, F.lit(-1))["start"].alias("start"),
                F.greatest(F.try_element_at(done, F.lit(-1))["end"], match["end"]).alias("end"),
                F.least(F.try_element_at(done, F.lit(-1))["other_id"], match["other_id"]).alias("other_id")))),
        ).otherwise(F.concat(done, F.array(match))))
    found = matches.groupBy("doc_id").agg(passages.alias("passages")).select("doc_id", F.explode("passages").alias("passage"))
    return found.select(
        "doc_id", F.col("passage.start").alias("start_word"), F.col("passage.end").alias("end_word"),
        (F.col("passage.end") - F.col("passage.start")).alias("n_words"), F.col("passage.other_id").alias("other_id"))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of at least 50 words that a document shares with another one."""
    return repeated_passages(read_documents(spark, data_dir))
