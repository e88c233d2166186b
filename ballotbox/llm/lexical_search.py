"""Ranked search for the documents that share the most telling terms with a text.

Documents are indexed by bit-sliced Bloom signatures.  A block holds documents
of similar size; slice ``i`` of a block is a bitmap with bit ``i`` of every
document's signature.  A signature holds each term of the document, once for
every level of ``LEVELS`` that its number of occurrences reaches.  The slices
of a term, combined by AND, therefore show every document that holds it so
often, and a few that don't.  So the sum of the query's weights over these
bitmaps is an upper bound of each document's score.

A search reads the small index, not the texts.  The documents with the highest
bounds are scored exactly, and the score of the last place is a limit that
every result has to reach.  All documents whose bound reaches the limit are
then scored exactly; no other document can be among the results.

A term's weight is ``1000 * ln((2N + 2) / (2df + 1))``, rounded down, and a
document scores ``weight * (10^9 * tf div (1000 * tf + 12 * m))`` for it, where
``m`` is 75 plus 25 times the document's share of the average length.

Null and empty texts have no terms: they are never results and don't count as
documents.  Documents with the same id are found and ranked one by one.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotbox.llm.tables import read_documents, stored

TOP = 20

# Terms are runs of digits, ASCII letters (read as lower case) and all characters beyond ASCII.
_TERM_BYTES = bytes(range(48, 58)) + bytes(range(97, 123)) + bytes(range(128, 256))
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b in _TERM_BYTES else 32 for b in range(256))

# Occurrences from which a term is entered once more.
LEVELS = (1, 2, 3, 4, 6, 9, 15, 30)

# Signature bits per entry, bits set for each, and the most bits that a task builds at a time.
BITS_AN_ENTRY = 12
BITS_SET = 4
BLOCK_BITS = 1 << 23
BLOCK_DOCUMENTS = 1024

# Queries searched for in one pass over the index.
QUERIES_AT_ONCE = 2000

# Distinct terms whose hashes a task remembers.
REMEMBERED_TERMS = 300_000

INDEX_ROW = ("doc_ids array<long>, lengths array<long>, n_terms long, width long, slices binary,"
             " terms array<int>, documents array<long>")


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return text.translate(_PLAIN).split()


class _Hashes(dict):
    def __missing__(self, term: bytes) -> int:
        if len(self) > REMEMBERED_TERMS:
            self.clear()
        self[term] = value = xxhash.xxh3_64_intdigest(term)
        return value


def _positions(hashes: np.ndarray, level: int, width: int) -> np.ndarray:
    """The signature bits of hashed terms at a level, one column per bit (``width`` is a power of two)."""
    mixed = (hashes ^ np.uint64(level * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) * np.uint64(0xFF51AFD7ED558CCD)
    mixed ^= mixed >> np.uint64(32)
    first, step = mixed & np.uint64(0xFFFFFFFF), mixed >> np.uint64(32) | np.uint64(1)
    places = first[:, None] + np.arange(BITS_SET, dtype=np.uint64) * step[:, None]
    return (places & np.uint64(width - 1)).astype(np.int64)


def _block(width: int, docs: list[tuple]) -> dict:
    """The bitmaps of documents given as (doc_id, length, hashes, occurrences)."""
    bits = np.zeros((width, len(docs)), bool)
    hashes, counts = (np.concatenate([doc[part] for doc in docs]) for part in (2, 3))
    row = np.repeat(np.arange(len(docs)), [len(doc[2]) for doc in docs])
    for level, least in enumerate(LEVELS):
        enough = counts >= least
        bits[_positions(hashes[enough], level, width), row[enough, None]] = True
    lengths = [doc[1] for doc in docs]
    return {"doc_ids": [doc[0] for doc in docs], "lengths": lengths, "n_terms": sum(lengths), "width": width,
            "slices": np.packbits(bits, axis=1).tobytes()}


def _index_rows(batches: Iterator[pa.RecordBatch], query_terms) -> Iterator[pa.RecordBatch]:
    """Signature blocks of a task's documents, and in how many of them each query term occurs."""
    hashes, number = _Hashes(), query_terms.value
    schema = pa.schema([
        ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("n_terms", pa.int64()), ("width", pa.int64()),
        ("slices", pa.binary()), ("terms", pa.list_(pa.int32())), ("documents", pa.list_(pa.int64())),
    ])
    waiting: dict[int, list[tuple]] = defaultdict(list)
    holding: Counter = Counter()
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            counts = Counter(terms_of(text))
            if not counts:
                continue
            holding.update(counts.keys() & number.keys())
            occurrences = np.fromiter(counts.values(), np.int64, len(counts))
            entries = int(np.searchsorted(LEVELS, occurrences, "right").sum())
            width = max(256, 1 << (entries * BITS_AN_ENTRY - 1).bit_length())
            docs = waiting[width]
            docs.append((doc_id, int(occurrences.sum()),
                         np.fromiter(map(hashes.__getitem__, counts), np.uint64, len(counts)), occurrences))
            if len(docs) == BLOCK_DOCUMENTS or len(docs) * width >= BLOCK_BITS:
                yield pa.RecordBatch.from_pylist([_block(width, waiting.pop(width))], schema)
    for width, docs in waiting.items():
        yield pa.RecordBatch.from_pylist([_block(width, docs)], schema)
    if holding:
        yield pa.RecordBatch.from_pylist(
            [{"terms": [number[term] for term in holding], "documents": list(holding.values())}], schema)


@dataclass(frozen=True)
class Search:
    """Queries as term numbers, with what scoring needs to know of all documents."""

    term_numbers: dict[bytes, int]
    queries: list[np.ndarray]  # the term numbers of each query, repeats included
    weights: np.ndarray
    n_documents: int
    n_terms: int

    def length_part(self, lengths):
        """``12 * m`` for documents with so many terms."""
        return 12 * (75 + 25 * lengths * self.n_documents // self.n_terms)


def _bounds(row: dict, search: Search, hashes: np.ndarray) -> Iterator[np.ndarray]:
    """For each query, an upper bound of the score of every document in a block."""
    count, width = len(row["doc_ids"]), row["width"]
    slices = np.frombuffer(row["slices"], np.uint8).reshape(width, -1)
    length_part = search.length_part(np.array(row["lengths"], np.int64))
    most = np.array([0, *(after - 1 for after in LEVELS[1:])], np.int64)[:, None]
    gain = np.vstack([1_000_000_000 * most // np.maximum(1000 * most + length_part, 1), np.full(count, 1_000_000)])
    level_of = np.zeros((len(hashes), count), np.uint8)
    present = np.full((len(hashes), slices.shape[1]), 255, np.uint8)
    some = np.arange(len(hashes))
    for level in range(len(LEVELS)):
        for places in _positions(hashes[some], level, width).T:
            present[some] &= slices[places]
        some = some[present[some].any(axis=1)]
        level_of[some] += np.unpackbits(present[some], axis=1, count=count)
    columns = np.arange(count)
    for numbers in search.queries:
        yield (search.weights[numbers, None] * gain[level_of[numbers], columns]).sum(axis=0)


def _candidates(batches: Iterator[pa.RecordBatch], search, limits: np.ndarray | None, top: int) -> Iterator[pa.RecordBatch]:
    """Documents whose bound reaches the query's limit; without limits, the task's ``top`` bounds of each query."""
    search = search.value
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, search.term_numbers), np.uint64, len(search.term_numbers))
    best = [(np.empty(0, np.int64), np.empty(0, object)) for _ in search.queries]

    def rows(query: int, bounds: np.ndarray, doc_ids: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(bounds), query, np.int32)), pa.array(doc_ids.tolist(), pa.int64()), pa.array(bounds)],
            ["query", "doc_id", "bound"])

    for batch in batches:
        for row in batch.to_pylist():
            doc_ids = np.array(row["doc_ids"], object)
            for query, bounds in enumerate(_bounds(row, search, hashes)):
                if limits is not None:
                    enough = bounds >= limits[query]
                    if enough.any():
                        yield rows(query, bounds[enough], doc_ids[enough])
                    continue
                bounds = np.concatenate([best[query][0], bounds])
                ids = np.concatenate([best[query][1], doc_ids])
                kept = np.argpartition(-bounds, top - 1)[:top] if len(bounds) > top else slice(None)
                best[query] = bounds[kept], ids[kept]
    for query, (bounds, doc_ids) in enumerate(best):
        if (bounds > 0).any():
            yield rows(query, bounds[bounds > 0], doc_ids[bounds > 0])


def _scores(batches: Iterator[pa.RecordBatch], search) -> Iterator[pa.RecordBatch]:
    """Exact scores of texts for the queries that each is a candidate of."""
    search = search.value
    for batch in batches:
        found = []
        for doc_id, text, queries in zip(*(batch.column(name).to_pylist() for name in ("doc_id", "text", "queries"))):
            counts = Counter(terms_of(text))
            length_part = search.length_part(counts.total())
            gain = {search.term_numbers[term]: 1_000_000_000 * counts[term] // (1000 * counts[term] + length_part)
                    for term in counts.keys() & search.term_numbers.keys()}
            for query in queries:
                score = sum(int(search.weights[number]) * gain.get(number, 0) for number in search.queries[query].tolist())
                found.append((query, doc_id, score))
        columns = list(zip(*found)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64())],
            ["query", "doc_id", "score"])


def _best(scores: DataFrame, by: str, top: int) -> DataFrame:
    """The first ``top`` rows of each query, with their ``rank``."""
    order = Window.partitionBy("query").orderBy(F.desc(by), "doc_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _search(texts: DataFrame, queries: list[list[bytes]], top: int) -> DataFrame:
    """Rows (query, rank, doc_id, score); ``query`` is a position in ``queries``."""
    spark = texts.sparkSession
    numbers = {term: number for number, term in enumerate(dict.fromkeys(term for terms in queries for term in terms))}
    index = stored(texts.mapInArrow(partial(_index_rows, query_terms=spark.sparkContext.broadcast(numbers)), INDEX_ROW),
                   "search-index")
    blocks = index.where("slices IS NOT NULL")
    size = blocks.agg(F.sum(F.size("doc_ids")).alias("documents"), F.sum("n_terms").alias("terms")).first()
    n_documents, documents = size.documents or 0, np.zeros(len(numbers), np.int64)
    holding = index.where("terms IS NOT NULL").select(F.explode(F.arrays_zip("terms", "documents")).alias("t"))
    for row in holding.groupBy("t.terms").agg(F.sum("t.documents").alias("df")).collect():  # one row per query term
        documents[row.terms] = row.df
    weights = [math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1))) for df in documents.tolist()]
    search = spark.sparkContext.broadcast(Search(
        numbers, [np.array([numbers[term] for term in terms], np.int64) for terms in queries],
        np.array(weights, np.int64), n_documents, size.terms or 1))

    def candidates(limits: np.ndarray | None) -> DataFrame:
        return blocks.select("doc_ids", "lengths", "width", "slices").mapInArrow(
            partial(_candidates, search=search, limits=limits, top=top), "query int, doc_id long, bound long")

    def scored(found: DataFrame) -> DataFrame:
        wanted = stored(found.groupBy("doc_id").agg(F.collect_set("query").alias("queries")), "search-candidates")
        matched = texts.join(wanted.withColumnRenamed("doc_id", "id"), F.col("doc_id").eqNullSafe(F.col("id")))
        return matched.select("doc_id", "text", "queries").mapInArrow(
            partial(_scores, search=search), "query int, doc_id long, score long").where("score > 0")

    limits = np.ones(len(queries), np.int64)
    first = scored(_best(candidates(None), "bound", top))
    for row in _best(first, "score", top).where(F.col("rank") == top).collect():  # one row per query at most
        limits[row["query"]] = row.score
    return _best(scored(candidates(limits)), "score", top)


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents for each row of ``items`` (item_id, text): item_id, rank, doc_id and score.

    Equal scores go by ``doc_id``.  Items are searched for in groups of
    ``QUERIES_AT_ONCE``, which the session holds in memory one at a time.
    Items without terms have no results.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    rows = items.select("item_id", F.coalesce("text", F.lit("")).alias("text")).toLocalIterator()
    found = []
    while group := list(islice(rows, QUERIES_AT_ONCE)):
        results = _search(texts, [terms_of(row.text.encode()) for row in group], top)
        names = spark.createDataFrame([(number, row.item_id) for number, row in enumerate(group)],
                                      f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
        found.append(results.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    if not found:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"),
                            F.lit(0).cast("long").alias("score")).where("false")
    return reduce(DataFrame.unionByName, found)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of ``documents`` that rank highest for each item of ``benchmark``."""
    items = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return ranked_documents(read_documents(spark, data_dir), items)
