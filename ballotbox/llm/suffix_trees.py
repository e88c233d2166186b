"""Substring dedup with prefix-partitioned suffix trees over words.

A suffix is a document's words from one place on.  Suffixes are divided by
their first word; where too many share it, by their first two words, and so
on, until each group fits into a task's memory.  How many words a prefix
needs follows from counts over all documents.

In its group each suffix is known by its next ``min_words`` words.  Sorted,
equal ones stand together: they are the leaves below one internal node of the
suffix tree at that depth, and their words are a repeat.  The document with
the smallest id keeps the repeated words; all others lose them.  Before
suffixes are sent to their group, each task keeps only one per node, so a
passage that fills a third of the corpus does not fill a group.

Whole copies of a text are found first by their digest; all their words are
repeats if there are enough for one window.  Null texts have no words.  A
document without id is left as it is.  Rows with the same id count as one
document: they don't take words from each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotbox.functions.sizing import broadcast_if_small
from ballotbox.llm.tables import read_documents
from ballotbox.llm.words import covered_words, hash_windows, hash_words, split_words

MIN_WORDS = 13

# Suffixes per group, about: 16 bytes each while a group is sorted.
GROUP_SUFFIXES = 1_000_000

# Prefixes of 1 to MAX_PREFIX words are counted in so many bins each.
MAX_PREFIX = 4
PREFIX_BINS = 4096

# Suffixes that a task looks through for repeats of its own before it sends them.
SUFFIXES_AT_ONCE = 1_000_000


def _bins(hashes: np.ndarray, length: int, count: int) -> np.ndarray:
    """The bin of the first ``length`` words of the first ``count`` suffixes."""
    return (hash_windows(hashes, length)[:count] >> np.uint64(52)).astype(np.int64)


def count_prefixes(docs: DataFrame, min_words: int) -> np.ndarray:
    """Suffixes per prefix length and bin, over all of ``docs``; tasks send at most one row per bin."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros((MAX_PREFIX, PREFIX_BINS), np.int64)
        for batch in batches:
            for text in batch["text"]:
                hashes = hash_words(split_words(text))
                n = len(hashes) - min_words + 1
                for length in range(1, MAX_PREFIX + 1) if n > 0 else ():
                    seen[length - 1] += np.bincount(_bins(hashes, length, n), minlength=PREFIX_BINS)
        cells = np.flatnonzero(seen)
        yield pd.DataFrame({"cell": cells, "n": seen.ravel()[cells]})

    counts = np.zeros(MAX_PREFIX * PREFIX_BINS, np.int64)
    for cell, n in docs.select("text").mapInPandas(count, "cell int, n long").groupBy("cell").agg(F.sum("n")).collect():
        counts[cell] = n
    return counts.reshape(MAX_PREFIX, PREFIX_BINS)


def plan_groups(counts: np.ndarray, group_suffixes: int = GROUP_SUFFIXES) -> np.ndarray:
    """The group of each prefix length and bin; -1 where the prefix must be longer.

    Neighbouring small bins share a group.
    """
    extend = counts > group_suffixes
    extend[-1] = False
    sizes = np.where(extend, 0, counts)
    groups = (np.cumsum(sizes.ravel()) // group_suffixes).reshape(counts.shape)
    return np.where(extend, -1, groups)


def _groups_of(hashes: np.ndarray, count: int, groups: np.ndarray) -> np.ndarray:
    """The group of each suffix: that of its shortest prefix that needs no more words."""
    found = groups[0][_bins(hashes, 1, count)]
    for length in range(2, MAX_PREFIX + 1):
        if not (found < 0).any():
            break
        found = np.where(found < 0, groups[length - 1][_bins(hashes, length, count)], found)
    return found


def _first_holders(nodes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort suffixes by node and id; also say which of them have a smaller id at their node."""
    order = np.lexsort((ids, nodes))
    nodes, ids = nodes[order], ids[order]
    starts = np.ones(len(nodes), bool)
    starts[1:] = nodes[1:] != nodes[:-1]
    smallest = ids[starts][np.cumsum(starts) - 1]
    return nodes, ids, ids > smallest


def find_repeats(docs: DataFrame, min_words: int = MIN_WORDS, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """(doc_id, node) for every window of ``min_words`` words that also starts in a document with a smaller id.

    ``node`` is the hash of the window's words.
    """
    docs = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    groups = plan_groups(count_prefixes(docs, min_words), group_suffixes)

    def send(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pd.DataFrame:
        nodes, ids, group = (np.concatenate(column) for column in zip(*parts, strict=True))
        order = np.lexsort((ids, nodes))
        group = group[order]
        nodes, ids, repeated = _first_holders(nodes, ids)
        again = np.zeros(len(nodes), bool)
        again[1:] = (nodes[1:] == nodes[:-1]) & (ids[1:] == ids[:-1])
        rows = []
        # Repeats within the task are settled; they travel along with any group.
        settled = repeated & ~again
        if settled.any():
            rows.append((int(ids[0]) % (int(groups.max()) + 1), True, nodes[settled].tobytes(), ids[settled].tobytes()))
        # Ordered by id, the ids of a group are long runs, which compress well.
        asked = np.flatnonzero(~repeated & ~again)
        asked = asked[np.lexsort((ids[asked], group[asked]))]
        for part in np.split(asked, np.flatnonzero(np.diff(group[asked])) + 1):
            if len(part):
                rows.append((int(group[part[0]]), False, nodes[part].tobytes(), ids[part].tobytes()))
        return pd.DataFrame(rows, columns=["group", "settled", "nodes", "ids"])

    def suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                hashes = hash_words(split_words(text))
                nodes = hash_windows(hashes, min_words)
                if len(nodes):
                    parts.append((nodes, np.full(len(nodes), doc_id, np.int64), _groups_of(hashes, len(nodes), groups)))
                    held += len(nodes)
                if held >= SUFFIXES_AT_ONCE:
                    yield send(parts)
                    parts, held = [], 0
        if parts:
            yield send(parts)

    def nodes_of_group(group: pd.DataFrame) -> pd.DataFrame:
        def joined(rows: pd.DataFrame, column: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(rows[column]), kind)

        settled, asked = group[group["settled"]], group[~group["settled"]]
        nodes, ids, repeated = _first_holders(joined(asked, "nodes", np.uint64), joined(asked, "ids", np.int64))
        return pd.DataFrame({
            "doc_id": np.concatenate((ids[repeated], joined(settled, "ids", np.int64))),
            "node": np.concatenate((nodes[repeated], joined(settled, "nodes", np.uint64))).view(np.int64)})

    sent = docs.mapInPandas(suffixes, "group int, settled boolean, nodes binary, ids binary")
    return sent.groupBy("group").applyInPandas(nodes_of_group, "doc_id long, node long")


def whole_copies(docs: DataFrame) -> DataFrame:
    """Ids of documents whose text a document with a smaller id has, too."""
    digests = docs.where("doc_id is not null and text is not null").select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return digests.join(broadcast_if_small(first), "digest").where("doc_id > first").select("doc_id").distinct()


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) for each row of ``docs`` (doc_id, text).

    ``kept_text`` has the words that are left, joined by single spaces.
    """
    @F.pandas_udf("n_words long, n_removed long, kept_text string")
    def cut(texts: pd.Series, repeats: pd.Series, copies: pd.Series) -> pd.DataFrame:
        rows = []
        for text, nodes, copy in zip(texts, repeats, copies, strict=True):
            words = split_words(text)
            gone = np.zeros(len(words), bool)
            if copy and len(words) >= min_words:
                gone[:] = True
            elif nodes is not None and len(nodes):
                windows = hash_windows(hash_words(words), min_words).view(np.int64)
                gone = covered_words(np.flatnonzero(np.isin(windows, nodes)), min_words, len(words))
            kept = [word for word, drop in zip(words, gone.tolist(), strict=True) if not drop]
            rows.append((len(words), int(gone.sum()), b" ".join(kept).decode("utf-8")))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"])

    docs = docs.select("doc_id", "text")
    copies = whole_copies(docs).withColumn("copy", F.lit(True))
    marked = docs.join(broadcast_if_small(copies), "doc_id", "left")
    repeats = find_repeats(marked.where("copy is null"), min_words, group_suffixes)
    repeats = repeats.groupBy("doc_id").agg(F.collect_list("node").alias("nodes"))
    joined = marked.join(repeats, "doc_id", "left")
    result = joined.withColumn("cut", cut("text", "nodes", F.coalesce("copy", F.lit(False))))
    return result.select("doc_id", "cut.*")


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once words repeated from earlier documents are gone."""
    left = remove_repeats(read_documents(spark, data_dir))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
