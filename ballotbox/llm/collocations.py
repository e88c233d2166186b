"""Phrases whose words occur together far more often than apart, per language.

Every word starts a suffix of its piece of text, up to ``LONGEST`` words long.
The number of suffixes that begin with a phrase is the phrase's count.  The
suffixes are dealt to tasks in ranges of their leading words, and each task
sorts its range by multikey quicksort: rows are split into those below, equal
to and above a pivot word, and the equal ones are split again by the next
word.  The size of an equal part is a count.  A part with fewer rows than a
phrase needs is abandoned at once.

Most suffixes never travel.  A phrase cannot be frequent if a pair or triple of
words in it is rare, so suffixes end before the first rare one.  Pairs and
triples are counted in a table of fixed size, in which several may share a
slot: sharing keeps suffixes that are not needed, and never loses one that is.  Equal
suffixes of a task are sent as one row with their number, so a passage or a
word pair that fills much of the corpus is no larger than any other.

Null texts hold no words; a null language is ``und``.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotbox.llm.tables import read_documents, stored

LONGEST = 5
MIN_COUNT = 100
TOP = 2000
NO_LANGUAGE = "und"

# Characters that end a piece of text.  Each is read as a full stop, which no word contains.
_STOPS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(bytes(range(65, 91)) + _STOPS, bytes(range(97, 123)) + b"." * len(_STOPS))

# Slots of the table of pairs and triples, and the slots that travel in one row.
# A larger corpus wants more slots: with too few, more rows travel than need to.
GROUP_SLOTS = 1 << 24
SLOTS_A_ROW = 1 << 12

# Text that a task splits into words at a time, and distinct strings that it counts before it sends them on.
TEXT_AT_ONCE = 1 << 20
STRINGS_AT_ONCE = 300_000

# Suffixes that one task sorts.
SUFFIXES_A_TASK = 500_000

_ABSENT = -1


class _Hashes(dict):
    """The 64-bit hash of each word met so far."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > STRINGS_AT_ONCE:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Words of one language at a time, a full stop between pieces and between texts."""
    for batch in batches:
        waiting, size = defaultdict(list), Counter()
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            waiting[lang].append(text)
            size[lang] += len(text)
            if size[lang] > TEXT_AT_ONCE:
                yield lang, _words(waiting.pop(lang))
                del size[lang]
        for lang, texts in waiting.items():
            yield lang, _words(texts)


def _words(texts: list[bytes]) -> list[bytes]:
    return b".".join(texts).translate(_PLAIN).replace(b".", b" . ").split()


def _group_slots(lang: str, words: list[bytes], hashes: _Hashes) -> list[tuple[np.ndarray, np.ndarray]]:
    """For pairs, then for triples of words: the slot of the group at each word, and whether it lies in one piece."""
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    inside = one = codes != np.uint64(xxhash.xxh3_64_intdigest(b"."))
    mixed = codes + np.uint64(xxhash.xxh3_64_intdigest(lang.encode()))
    groups = []
    for further in (1, 2):
        mixed = (mixed[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[further:]) * np.uint64(0xFF51AFD7ED558CCD)
        mixed ^= mixed >> np.uint64(32)
        inside = inside[:-1] & one[further:]
        groups.append(((mixed & np.uint64(GROUP_SLOTS - 1)).astype(np.int64), inside))
    return groups


def _string_rows(lang: str, counts: Counter) -> pa.RecordBatch:
    """Rows (lang, string, count)."""
    return pa.RecordBatch.from_arrays(
        [pa.repeat(pa.scalar(lang), len(counts)), pa.array(list(counts), pa.binary()).cast(pa.string()),
         pa.array(list(counts.values()), pa.int64())],
        ["lang", "string", "count"],
    )


def _count_words_and_groups(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Word counts, and at the end the table of pairs and triples with counts up to ``least``."""
    words_of, hashes, groups = defaultdict(Counter), _Hashes(), np.zeros(GROUP_SLOTS, np.int32)

    def word_rows(lang: str) -> pa.RecordBatch:
        rows = _string_rows(lang, words_of.pop(lang))
        return rows.append_column("slots", pa.nulls(len(rows), pa.binary())).append_column(
            "first_slot", pa.nulls(len(rows), pa.int64()))

    for lang, words in _runs(batches):
        for slots, inside in _group_slots(lang, words, hashes):
            np.add.at(groups, slots[inside], 1)
        counts = words_of[lang]
        counts.update(words)
        counts.pop(b".", None)
        if len(counts) > STRINGS_AT_ONCE:
            yield word_rows(lang)
    for lang in list(words_of):
        yield word_rows(lang)
    table = np.minimum(groups, least).astype(np.min_scalar_type(least)).reshape(-1, SLOTS_A_ROW)
    used = np.flatnonzero(table.any(axis=1))
    for some in np.array_split(used, max(1, len(used) // 512)):
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(len(some), pa.string()), pa.nulls(len(some), pa.string()), pa.nulls(len(some), pa.int64()),
             pa.array([row.tobytes() for row in table[some]], pa.binary()), pa.array(some * SLOTS_A_ROW, pa.int64())],
            ["lang", "string", "count", "slots", "first_slot"],
        )


def _frequent_slots(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Add up the tables of all tasks; one bit per slot says whether it reaches ``least``."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for first, slots in zip(batch.column("first_slot").to_pylist(), batch.column("slots").to_pylist()):
            counts = np.frombuffer(slots, np.min_scalar_type(least)).astype(np.int64)
            sums[first] = np.minimum(sums.get(first, 0) + counts, least)
    if sums:
        bits = [np.packbits(total >= least).tobytes() for total in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array(bits, pa.binary())],
                                         ["first_slot", "bits"])


def _count_suffixes(batches: Iterator[pa.RecordBatch], frequent_bits) -> Iterator[pa.RecordBatch]:
    """Suffixes of two words and more, each cut off before its first rare pair or triple, with their number."""
    frequent = np.unpackbits(np.frombuffer(frequent_bits.value, np.uint8)).view(bool)
    suffixes, hashes = defaultdict(Counter), _Hashes()
    for lang, words in _runs(batches):
        pairs, triples = (frequent[slots] & inside for slots, inside in _group_slots(lang, words, hashes))
        triples = np.pad(triples, (0, LONGEST))
        length, unbroken = np.ones(len(pairs), np.int64), pairs
        for step in range(LONGEST - 1):
            length += unbroken
            unbroken = unbroken & triples[step:step + len(pairs)]
        starts = np.flatnonzero(length > 1)
        ends = starts + length[starts]
        counts = suffixes[lang]
        counts.update(b" ".join(words[i:j]) for i, j in zip(starts.tolist(), ends.tolist()))
        if len(counts) > STRINGS_AT_ONCE:
            yield _string_rows(lang, suffixes.pop(lang))
    for lang, counts in suffixes.items():
        yield _string_rows(lang, counts)


def equal_parts(keys: np.ndarray, weights: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Multikey quicksort of the rows of ``keys``: a row, a depth and the weight of all rows equal to it so far.

    Only parts that weigh ``least`` or more are sorted further.  Rows end with
    ``_ABSENT`` where they are shorter than the widest.
    """
    waiting = [(np.arange(len(keys)), 0)] if weights.sum() >= least else []
    while waiting:
        rows, depth = waiting.pop()
        column = keys[rows, depth]
        pivot = np.partition(column, len(column) // 2)[len(column) // 2]
        for part in (rows[column < pivot], rows[column > pivot]):
            if weights[part].sum() >= least:
                waiting.append((part, depth))
        equal = rows[column == pivot]
        weight = int(weights[equal].sum())
        if pivot != _ABSENT and weight >= least:
            yield int(equal[0]), depth + 1, weight
            if depth + 1 < keys.shape[1]:
                waiting.append((equal, depth + 1))


def _end_row(keys: np.ndarray, pick) -> np.ndarray:
    """The first or last row in sorted order (``pick`` is ``np.min`` or ``np.max``)."""
    rows = keys
    for depth in range(keys.shape[1]):
        rows = rows[rows[:, depth] == pick(rows[:, depth])]
    return rows[0]


def _phrase_counts(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases that begin the suffixes of one range.

    A phrase at either end of the range may go on in the next one, so its
    count here is given however small it is.
    """
    batches = [batch for batch in batches if len(batch)]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    lists = table.column("key").combine_chunks()
    coded = lists.flatten().dictionary_encode()
    names = coded.dictionary.cast(pa.binary()).to_pylist()
    rank = np.empty(len(names), np.int32)
    rank[np.array(sorted(range(len(names)), key=names.__getitem__))] = np.arange(len(names))
    names.sort()
    sizes = np.diff(lists.offsets.to_numpy())
    keys = np.full((len(lists), LONGEST + 1), _ABSENT, np.int32)
    keys[np.arange(LONGEST + 1) < sizes[:, None]] = rank[coded.indices.to_numpy()]
    weights = table.column("count").to_numpy()

    found: dict[tuple[int, ...], int] = {}
    for row, depth, weight in equal_parts(keys, weights, least):
        found[tuple(keys[row, :depth].tolist())] = weight
    for pick in (np.min, np.max):
        end, equal = _end_row(keys, pick), np.ones(len(keys), bool)
        for depth in range(int((end != _ABSENT).sum())):
            equal &= keys[:, depth] == end[depth]
            found[tuple(end[:depth + 1].tolist())] = int(weights[equal].sum())
    phrases = [key for key in found if len(key) > 2]
    yield pa.RecordBatch.from_arrays(
        [pa.array([names[key[0]] for key in phrases], pa.binary()).cast(pa.string()),
         pa.array([b" ".join(names[code] for code in key[1:]) for key in phrases], pa.binary()).cast(pa.string()),
         pa.array([found[key] for key in phrases], pa.int64())],
        ["lang", "phrase", "f"],
    )


def frequent_phrases(docs: DataFrame, least: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to ``LONGEST`` words that occur ``least`` times in their language, and all words per language.

    The first result has lang, phrase (words joined by a space) and f; the
    second has lang and n.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    counted = stored(texts.mapInArrow(
        partial(_count_words_and_groups, least=least),
        "lang string, string string, count long, slots binary, first_slot long",
    ), "collocations-words")
    words = counted.where("slots IS NULL").groupBy("lang", "string").agg(F.sum("count").alias("f"))
    totals = counted.where("slots IS NULL").groupBy("lang").agg(F.sum("count").alias("n"))

    tables = counted.where("slots IS NOT NULL").select("first_slot", "slots").repartition("first_slot")
    bits = bytearray(GROUP_SLOTS // 8)
    for row in tables.mapInArrow(partial(_frequent_slots, least=least), "first_slot long, bits binary").toLocalIterator():
        bits[row.first_slot // 8:row.first_slot // 8 + len(row.bits)] = row.bits
    frequent_bits = spark.sparkContext.broadcast(bytes(bits))

    suffixes = texts.mapInArrow(partial(_count_suffixes, frequent_bits=frequent_bits),
                                "lang string, string string, count long")
    suffixes = stored(suffixes.groupBy("lang", "string").agg(F.sum("count").alias("count")), "collocations-suffixes")
    ranges = suffixes.count() // SUFFIXES_A_TASK + 1
    keyed = suffixes.select(F.concat(F.array("lang"), F.split("string", " ")).alias("key"), "count")
    phrases = keyed.repartitionByRange(ranges, "key").mapInArrow(
        partial(_phrase_counts, least=least), "lang string, phrase string, f long")
    phrases = phrases.groupBy("lang", "phrase").agg(F.sum("f").alias("f"))
    frequent = words.withColumnRenamed("string", "phrase").unionByName(phrases).where(F.col("f") >= least)
    return stored(frequent, "collocations-phrases"), totals


def _with_weakest_cut(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Phrases of two words and more with the lowest score among their cuts in two, computed in whole numbers."""
    size = F.size("words")
    cuts = phrases.withColumn("words", F.split("phrase", " ")).where(size > 1).select(
        "lang", "phrase", F.col("f").alias("a"), "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"),
    ).select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("k") + 1, size), " ").alias("right"),
    )
    left = phrases.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l"))
    right = phrases.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r"))
    score = F.expr("(1000 * (CAST(a AS DECIMAL(16, 0)) * CAST(n AS DECIMAL(16, 0))))"
                   " DIV (CAST(l AS DECIMAL(16, 0)) * CAST(r AS DECIMAL(16, 0)))")
    scored = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals, "lang")
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def _inner_phrases(phrases: DataFrame) -> DataFrame:
    """Phrases inside a longer one, with the highest count of such a longer phrase."""
    size = F.size("words")
    longer = phrases.withColumn("words", F.split("phrase", " ")).where(size > 2)
    starts = longer.select("lang", "f", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("start"))
    inner = starts.select("lang", "f", "words", "start", F.explode(F.sequence(F.lit(2), size - F.col("start") + 1)).alias("length"))
    return inner.where(F.col("length") < size).groupBy(
        "lang", F.array_join(F.slice("words", F.col("start"), F.col("length")), " ").alias("phrase")
    ).agg(F.max("f").alias("longer_f"))


def collocations(docs: DataFrame, least: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their parts meet than chance has it.

    ``docs`` needs ``text`` and ``lang``.  A phrase of ``a`` occurrences that
    is cut into parts of ``l`` and ``r`` occurrences scores
    ``1000 * a * n / (l * r)``, rounded down, among ``n`` words; its lowest
    cut counts.  Phrases that always occur inside a longer one are left out.
    Equal scores go by ``a``, then by the phrase.
    """
    phrases, totals = frequent_phrases(docs, least)
    scored = _with_weakest_cut(phrases, totals).join(_inner_phrases(phrases), ["lang", "phrase"], "left")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.where("longer_f IS NULL OR longer_f < a").withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= top
    ).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language in ``documents``."""
    return collocations(read_documents(spark, data_dir))
