"""Exact Jaccard join of documents on word shingles, with pivots in metric regions.

A document is its set of word shingles, and Jaccard distance between sets is
a metric.  Two steps make the join exact without comparing all pairs:

1. Regions.  A similar pair can differ in few shingles only.  So each document
   must share one of its few rarest shingles with every similar document, and
   a document with too many shingles of its own has no similar one at all.
   Documents that share such a rare shingle are put in the same region.
   Rarity is counted in a fixed part of all shingles, chosen by hash, that is
   large enough for every document.
2. Pivots.  In a region, distances to a pivot bound all other distances by the
   triangle inequality.  Only documents whose distances to the pivot differ by
   no more than the limit are compared.  What a pivot has not reached is
   joined again from a new pivot.

Documents with equal sets are one node from the start, so thousands of copies
cost as much as one.  The result has components, not pairs.

Null, empty and blank texts have no shingles and are linked with nothing.  A
text with fewer words than a shingle has its whole word sequence as its only
shingle.  A null id is never a component's id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotbox.functions.sizing import broadcast_if_small
from ballotbox.llm.components import connected_components
from ballotbox.llm.tables import read_documents, stored
from ballotbox.llm.words import distinct_sorted, hash_windows, hash_words, in_slices, shared_counts, split_words

# Part of all shingles, by hash, in which rarity is counted; a few more are taken of short texts.
# It must be well above the part that a similar document may lack, or common shingles pass for rare ones.
COUNTED_PART = 0.5


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the shingles of ``text``, with A-Z in lower case."""
    hashes = hash_words([word.lower() for word in split_words(text)])
    return distinct_sorted(hash_windows(hashes, min(size, len(hashes)))) if len(hashes) else hashes


def set_key(shingles: np.ndarray) -> int:
    """A hash of a whole set, as a signed 64-bit number."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes())).view(np.int64))


def describe_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, node, misses, part) of each row of ``docs`` (doc_id, text).

    ``misses`` is how many of its shingles a similar document may lack.
    ``part`` holds the counted shingles; a task gives it once for equal sets.
    """
    @F.pandas_udf("n_shingles long, node long, misses int, part array<long>")
    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: set[int] = set()
        for texts in in_slices(batches):
            rows = []
            for text in texts:
                shingles = shingle_set(text, size)
                n = len(shingles)
                if not n:
                    rows.append((0, None, 0, None))
                    continue
                node, misses = set_key(shingles), n - -(-percent * n // 100)
                counted = int(np.searchsorted(shingles, np.uint64(int(COUNTED_PART * 2**64))))
                part = None if node in known else shingles[:max(counted, misses + 1)].view(np.int64)
                known.add(node)
                rows.append((n, node, misses, part))
            counts, nodes, misses, parts = zip(*rows, strict=True) if rows else ((),) * 4
            yield pd.DataFrame({"n_shingles": counts, "node": pd.array(nodes, "Int64"), "misses": misses, "part": parts})

    return docs.select("doc_id", describe("text").alias("set")).select("doc_id", "set.*")


def rare_shingles(sets: DataFrame) -> DataFrame:
    """(node, shingle) for the rarest shingles of each node, one of which any similar node must have too."""
    nodes = sets.where("part is not null")
    # A node that several tasks describe counts more than once; the order is then still the same for all documents.
    # Windows count the shingles and keep their nodes in one shuffle, by far the largest here; a join would need two.
    holders = Window.partitionBy("shingle")
    shared = nodes.select("node", F.explode("part").alias("shingle")).select(
        "node", "shingle", F.count("*").over(holders).alias("n"), F.min("node").over(holders).alias("low"), F.max("node").over(holders).alias("high"))
    by_node = shared.where("low < high").groupBy("node").agg(F.array_sort(F.collect_set(F.struct("n", "shingle"))).alias("shared"))
    limits = nodes.groupBy("node").agg(F.first("misses").alias("misses"), F.first(F.size("part")).alias("counted"))
    # Shingles of its own come first in the order of rarity; what is left of the rarest ones must meet a similar document.
    rarest = F.col("misses") + 1 - (F.col("counted") - F.size("shared"))
    keys = by_node.join(limits, "node").where(rarest > 0).select("node", F.explode(F.slice("shared", 1, rarest)).alias("key"))
    return keys.select("node", "key.shingle")


def find_regions(sets: DataFrame) -> DataFrame:
    """(node, region) for the nodes that may have a similar node; all similar nodes of a node are in its region."""
    keys = stored(rare_shingles(sets), "shingle-keys")
    centres = keys.groupBy("shingle").agg(F.min("node").alias("b"), F.max("node").alias("high")).where("b < high")
    edges = keys.join(centres, "shingle").select(F.col("node").alias("a"), "b")
    return connected_components(edges).withColumnRenamed("component", "region")


def link_region(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between similar sets that connect all that similarity connects, found from pivots."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    common = shared_counts(sets)
    limit = 1 - percent / 100 + 1e-9
    links, waiting = [], np.ones(len(sets), bool)
    while waiting.any():
        pivot = int(waiting.argmax())
        shared = common(pivot)
        distance = 1 - shared / (sizes[pivot] + sizes - shared)
        waiting[pivot], reached = False, [pivot]
        while reached:
            one = reached.pop()
            window = waiting & (np.abs(distance - distance[one]) <= limit)
            if window.any():
                shared = common(one)
                near = np.flatnonzero(window & (100 * shared >= percent * (sizes[one] + sizes - shared)))
                waiting[near] = False
                reached += near.tolist()
                links += [(one, other) for other in near.tolist()]
    return links


def region_sets(texts: DataFrame, size: int) -> DataFrame:
    """(region, node, shingles) of ``texts`` (region, expected, text) whose set is the ``expected`` node."""
    @F.pandas_udf("node long, shingles array<long>")
    def whole_set(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in in_slices(batches):
            sets = [shingle_set(text, size) for text in texts]
            yield pd.DataFrame({"node": [set_key(shingles) for shingles in sets], "shingles": [s.view(np.int64) for s in sets]})

    # A deterministic function would run twice, for the condition and for the result, each time in a Python worker of its own.
    sets = texts.select("region", "expected", whole_set.asNondeterministic()("text").alias("set"))
    return sets.where("set.node = expected").select("region", "set.*")


def similar_components(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs`` (doc_id, text).

    Documents are linked when their shingle sets overlap in at least
    ``percent`` per cent of their union; ``component_id`` is the smallest id
    that links lead to, the document's own included.
    """
    def link(region: pd.DataFrame) -> pd.DataFrame:
        nodes = region["node"].to_numpy()
        links = np.array(link_region([s.view(np.uint64) for s in region["shingles"]], percent), np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": nodes[links[:, 0]], "b": nodes[links[:, 1]]})

    docs = docs.select("doc_id", "text")
    sets = stored(describe_sets(docs, size, percent), "shingle-sets")
    regions = find_regions(sets)
    holders = sets.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    holders = stored(holders.join(regions, "node"), "shingle-regions")
    texts = docs.join(broadcast_if_small(holders.withColumnRenamed("node", "expected")), "doc_id")
    # Dealt by region first, the sets need no second shuffle to be linked.
    whole = region_sets(texts, size).repartition("region").dropDuplicates(["region", "node"])
    groups = connected_components(whole.groupBy("region").applyInPandas(link, "a long, b long"))

    members = sets.select("doc_id", "n_shingles", "node").join(broadcast_if_small(groups), "node", "left")
    members = members.withColumn("group", F.coalesce("component", "node"))
    first = members.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    first = broadcast_if_small(first.where("n > 1").select("group", "first"))
    return members.join(first, "group", "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))


def first_of_each_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the documents that are similar to one with a smaller id, directly or through others.

    Of rows with the same id, one of those that are not dropped stays; rows without id all stay.
    """
    components = similar_components(docs, size, percent)
    dropped = components.where("doc_id > component_id").select("doc_id").distinct()
    repeated = components.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id")
    dropped, repeated = stored(dropped, "similar-dropped"), stored(repeated, "similar-repeated")
    left = docs.join(broadcast_if_small(dropped), "doc_id", "left_anti").select(docs.columns)
    if repeated.isEmpty():
        return left
    again = left.join(broadcast_if_small(repeated), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return left.join(broadcast_if_small(repeated), "doc_id", "left_anti").unionByName(again).select(docs.columns)


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of the documents that share 85 per cent of their 4-word shingles."""
    return similar_components(read_documents(spark, data_dir), size=4, percent=85)
