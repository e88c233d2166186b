"""Pack documents into training sequences of a fixed size, with little padding and few cuts.

A document longer than a sequence fills whole sequences first; what is left of
it is shorter than one.  How the leftovers share sequences is a cutting-stock
problem over the histogram of their lengths, which has at most as many entries
as a sequence has tokens, however large the corpus is.  It is solved by column
generation: a linear program says how often to use each known pattern of
lengths, and a knapsack over its prices finds patterns that would improve it.

The rounded numbers say how many sequences follow each pattern.  Documents of
one length are ranked, and the rank alone tells a document its sequence and
offset.  The few that rounding leaves over, and lengths that fit no pattern
well, are laid end to end and cut at the borders of sequences.  So padding is
at most about ``CUT_PRICE`` of all tokens, and part of one last sequence.

Null texts are empty ones: they hold the end token alone.  Documents with the
same id are packed one by one.
"""

from __future__ import annotations

import base64
import os
import sys
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballotbox.llm.byte_tokens import RANK_FILE, SPLIT_PATTERN
from ballotbox.llm.tables import read_documents, stored

SEQUENCE_TOKENS = 2048
END_TOKEN = 1

# What a token costs more when its document is laid end to end with others, where it may be cut.
CUT_PRICE = 0.01
# A solution this close to the best one is good enough; so is the one found after so many knapsacks.
TOLERANCE = 0.001
ROUNDS = 200
# Patterns tried for each knapsack.
PATTERNS_AT_ONCE = 20

# Texts whose tokens a task holds at the same time.
TEXTS_AT_ONCE = 200

PIECE_ROW = "doc_id long, start long, length long, doc_tokens long, ids_crc32 long, ids binary, nth long"


def _pieces(batches: Iterator[pa.RecordBatch], rank_lines, size: int) -> Iterator[pa.RecordBatch]:
    """Cut each document's ids into full sequences and a leftover; count the task's pieces of each length."""
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.value.splitlines())}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    seen: Counter = Counter()
    names = ["doc_id", "start", "length", "doc_tokens", "ids_crc32", "ids", "nth"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]
    for batch in batches:
        for first in range(0, len(batch), TEXTS_AT_ONCE):
            some, rows = batch.slice(first, TEXTS_AT_ONCE), []
            for doc_id, text in zip(some.column("doc_id").to_pylist(), some.column("text").to_pylist()):
                ids = np.append(encoding.encode_to_numpy(text or ""), END_TOKEN).astype("<u4")
                for start in range(0, len(ids), size):
                    piece = ids[start:start + size].tobytes()
                    length = len(piece) // 4
                    rows.append((doc_id, start, length, len(ids), zlib.crc32(piece), piece if length < size else None, seen[length]))
                    seen[length] += 1
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)


# ---------------------------------------------------------------- patterns

def _knapsack(lengths: np.ndarray, prices: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The best value of each capacity up to ``size``, and the item that completes it (-1: none)."""
    value, item = np.zeros(size + 1), np.full(size + 1, -1)
    for capacity in range(1, size + 1):
        value[capacity], item[capacity] = value[capacity - 1], -1
        fitting = np.searchsorted(lengths, capacity, "right")
        if fitting:
            values = prices[:fitting] + value[capacity - lengths[:fitting]]
            best = fitting - 1 - int(values[::-1].argmax())  # among equals the longest
            if values[best] > value[capacity] + 1e-12:
                value[capacity], item[capacity] = values[best], best
    return value, item


def _filled(first: int, lengths: np.ndarray, item: np.ndarray, size: int) -> Counter:
    """The best pattern that holds item ``first``."""
    pattern, room = Counter([first]), size - int(lengths[first])
    while room > 0:
        if item[room] < 0:
            room -= 1
        else:
            pattern[int(item[room])] += 1
            room -= int(lengths[item[room]])
    return pattern


def _linear_program(lengths: np.ndarray, need: np.ndarray, size: int) -> list[tuple[Counter, float]]:
    """How often to use which pattern, in fractions, at nearly the least cost.

    A pattern costs one sequence.  A document laid end to end with others costs
    its share of a sequence and a little more, the longer the more: so every
    solution has its price, and patterns with much padding are never worth it.
    """
    loose = (1 + CUT_PRICE * (0.5 + lengths / size)) * lengths / size
    basis = [(Counter([i]), price) for i, price in enumerate(loose.tolist())]  # patterns in use and their costs
    inverse, amount, prices = np.eye(len(lengths)), need.astype(float), loose.copy()

    def enter(pattern: Counter, cost: float) -> None:
        """Use a pattern as much as the others allow; the first of them to be used up leaves the basis."""
        items = list(pattern)
        gain = cost - sum(prices[i] * times for i, times in pattern.items())
        change = inverse[:, items] @ np.array([pattern[i] for i in items], float)
        steps = np.full(len(change), np.inf)
        np.divide(amount, change, out=steps, where=change > 1e-9)
        leaving = int(steps.argmin())
        np.maximum(amount - steps[leaving] * change, 0, out=amount)
        amount[leaving], basis[leaving] = steps[leaving], (pattern, cost)
        row = inverse[leaving] / change[leaving]
        touched, used = np.flatnonzero(np.abs(change) > 1e-12), np.flatnonzero(row)
        inverse[np.ix_(touched, used)] -= np.outer(change[touched], row[used])
        inverse[leaving] = row
        prices[:] += gain * row

    for _ in range(ROUNDS):
        value, item = _knapsack(lengths, prices, size)
        if value[size] <= 1 + TOLERANCE:
            break
        for first in np.argsort(-prices - value[size - lengths])[:PATTERNS_AT_ONCE].tolist():
            pattern = _filled(first, lengths, item, size)
            if sum(prices[i] * times for i, times in pattern.items()) > 1 + TOLERANCE / 10:
                enter(pattern, 1)
        for _ in range(PATTERNS_AT_ONCE):
            dear = int((prices - loose).argmax())
            if prices[dear] <= loose[dear] * (1 + TOLERANCE):
                break
            enter(Counter([dear]), loose[dear])
    return [(pattern, times) for (pattern, price), times in zip(basis, amount.tolist()) if price == 1]


def _longest_first(lengths: list[int], left: list[int], waiting: list[int], size: int) -> Counter:
    """Fill a sequence with the longest documents that fit, about as many of each as there are of the longest."""
    pattern, room, end = Counter(), size, len(waiting)
    while end := bisect_right(waiting, room, hi=end, key=lengths.__getitem__):
        end -= 1
        item = waiting[end]
        pattern[item] = min(room // lengths[item], max(1, left[item] // left[waiting[-1]]))
        room -= pattern[item] * lengths[item]
    return pattern


def patterns_for(counts: dict[int, int], size: int) -> tuple[list[tuple[dict[int, int], int]], dict[int, int]]:
    """Patterns of lengths with the number of sequences that follow each, and the lengths left over.

    ``counts`` has the number of documents of each length below ``size``.
    Lengths that fill sequences when simply taken longest first need no linear
    program; it settles the rest.
    """
    lengths = sorted(counts)
    left = [counts[length] for length in lengths]
    patterns: list[tuple[Counter, int]] = []

    def use(pattern: Counter, most: int) -> None:
        times = min(most, *(left[i] // each for i, each in pattern.items()))
        if times > 0:
            patterns.append((pattern, times))
            for i, each in pattern.items():
                left[i] -= each * times

    waiting = list(range(len(lengths)))
    while waiting:
        pattern = _longest_first(lengths, left, waiting, size)
        if sum(lengths[i] * each for i, each in pattern.items()) >= size * (1 - TOLERANCE):
            use(pattern, sys.maxsize)
            waiting = [i for i in waiting if left[i]]
        else:
            waiting.pop()
    rest = [i for i, n in enumerate(left) if n]
    solved = _linear_program(np.array([lengths[i] for i in rest]), np.array([left[i] for i in rest]), size) if rest else []
    solved = [(Counter({rest[i]: each for i, each in pattern.items()}), times) for pattern, times in solved]
    for pattern, times in solved:
        use(pattern, int(times + 1e-6))
    for pattern, times in sorted(solved, key=lambda one: one[1] % 1, reverse=True):
        use(pattern, 1)
    named = [({lengths[i]: each for i, each in pattern.items()}, times) for pattern, times in patterns]
    return named, {length: n for length, n in zip(lengths, left) if n}


class Plan:
    """Where the documents of each length go, by rank.

    Each row of ``table`` holds for a run of ranks: length, first rank, how
    many share a sequence (0: laid end to end), first sequence, and the offset
    there of the first one.
    """

    def __init__(self, counts: dict[int, int], size: int):
        patterns, left = patterns_for({length: n for length, n in counts.items() if length < size}, size)
        if size in counts:
            patterns.append(({size: 1}, counts[size]))
        self.size = size
        rows, ranked, sequence = [], Counter(), 0
        for pattern, times in patterns:
            offset = 0
            for length, each in pattern.items():
                rows.append((length, ranked[length], each, sequence, offset))
                ranked[length] += each * times
                offset += each * length
            sequence += times
        self.loose_from, position = sequence, 0
        for length, n in left.items():
            rows.append((length, ranked[length], 0, 0, position))
            position += length * n
        self.table = np.array(sorted(rows), np.int64).reshape(-1, 5)
        self.keys = self._key(self.table[:, 0], self.table[:, 1])

    @staticmethod
    def _key(length: np.ndarray, rank: np.ndarray) -> np.ndarray:
        return (length << 45) + rank

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of documents by length and rank; some laid end to end go on in the next sequence."""
        _, first, each, sequence, offset = self.table[np.searchsorted(self.keys, self._key(length, rank), "right") - 1].T
        nth, shared = rank - first, np.maximum(each, 1)
        position = offset + nth * length
        return (np.where(each > 0, sequence + nth // shared, self.loose_from + position // self.size),
                np.where(each > 0, offset + nth % shared * length, position % self.size))


def _placed(batches: Iterator[pa.RecordBatch], plan) -> Iterator[pa.RecordBatch]:
    """Give each piece, by its length and rank, a sequence and an offset there."""
    for batch in batches:
        length, rank = (batch.column(name).to_numpy().astype(np.int64) for name in ("length", "rank"))
        sequence, offset = plan.value.place(length, rank)
        yield batch.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))


def _cut_at_borders(placed: DataFrame, size: int) -> DataFrame:
    """Pieces that cross the border of a sequence become two, the second at the start of the next one."""
    room = F.least(F.col("length"), size - F.col("offset"))
    parts = F.array(
        F.struct(F.lit(0).cast("long").alias("skipped"), room.alias("taken"), "sequence_id", "offset"),
        F.struct(room.alias("skipped"), (F.col("length") - room).alias("taken"),
                 (F.col("sequence_id") + 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset")),
    )
    return placed.select(
        *[name for name in placed.columns if name not in ("sequence_id", "offset")],
        F.explode(F.filter(parts, lambda part: part["taken"] > 0)).alias("part"),
    ).select("*", "part.*").drop("part")


def packed(docs: DataFrame, rank_file: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in its sequence.

    ``docs`` needs ``doc_id`` and ``text``.  ``start`` counts the document's
    ids before the piece, ``doc_tokens`` all of them with the end token, and
    ``ids_crc32`` is taken of the piece's ids as little-endian 32-bit numbers.
    """
    spark = docs.sparkSession
    with open(rank_file, "rb") as lines:
        ranks = spark.sparkContext.broadcast(lines.read())
    cut = docs.select("doc_id", "text").mapInArrow(partial(_pieces, rank_lines=ranks, size=size), PIECE_ROW)
    pieces = stored(cut.withColumn("task", F.spark_partition_id()), "packing-pieces")

    # A piece's rank among all of its length: those of earlier tasks, then its number in its own.
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.drop("ids").join(before, ["length", "task"]).withColumn("rank", F.col("before") + F.col("nth")).drop("before")

    histogram = {row.length: row.n for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.sparkContext.broadcast(Plan(histogram, size))
    schema = T.StructType([*ranked.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    placed = _cut_at_borders(stored(ranked.mapInArrow(partial(_placed, plan=plan), schema), "packing-places"), size)

    ids = pieces.select("length", "task", "nth", "ids")
    part = F.substring("ids", (F.col("skipped") * 4 + 1).cast("int"), (F.col("taken") * 4).cast("int"))
    whole = placed.where("taken = length")
    cut = placed.where("taken < length").join(ids, ["length", "task", "nth"]).withColumn("ids_crc32", F.crc32(part)).drop("ids")
    return whole.unionByName(cut).select(
        "doc_id", (F.col("start") + F.col("skipped")).alias("start"), F.col("taken").alias("length"), "ids_crc32", "doc_tokens",
        "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Every document packed into sequences of ``SEQUENCE_TOKENS`` tokens.

    ``rank_file`` defaults to the 50k byte-level vocabulary in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    return packed(read_documents(spark, data_dir), rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
