"""Quality rules: a conditional random field labels each line as content or boilerplate.

Lines are described by what their characters and words look like.  A linear
chain over the lines of a document, trained on documents labelled good or bad
(every line of a good document counts as content), gives each line the label
that fits it and its neighbours best.  A document is kept if enough of its
words stand in content lines, unless simple counts already rule it out.

Null and blank texts have no words: they fail the base rule and are not kept.
Lines without words are passed over.  If there are no labelled documents of
both kinds to learn from, every line counts as content.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotbox.llm.tables import read_documents
from ballotbox.llm.words import covered_words, hash_windows, hash_words

# Labelled documents that the model is trained on, at most.
MAX_TRAINING_DOCUMENTS = 2000

# Texts with fewer words, or with a larger percentage of words in repeated windows, fail.
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Share of a document's words that content lines must hold.
MIN_CONTENT_SHARE = 0.5

SYMBOLS = b"#*$%&|<>"

# Character kinds: white space, lower-case or non-ASCII letter, capital, digit, symbol, exclamation, other.
SPACE, LOWER, UPPER, DIGIT, SYMBOL, SHOUT, OTHER = range(7)

# Lines per training sequence; longer documents are cut into several.
SEQUENCE_LINES = 12

RULE_COLUMNS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, content_share double"


def _character_kinds() -> np.ndarray:
    kinds = np.full(256, OTHER, np.uint8)
    kinds[0x80:] = LOWER
    for kind, members in ((SPACE, b" \t\n\v\f\r"), (DIGIT, b"0123456789"), (SYMBOL, SYMBOLS), (SHOUT, b"!"),
                          (LOWER, bytes(range(97, 123))), (UPPER, bytes(range(65, 91)))):
        kinds[list(members)] = kind
    return kinds


KINDS = _character_kinds()


def describe_lines(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, word counts and repeat marks of the lines of ``text`` that have a word."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    if not lines:
        return np.empty((0, 10)), np.empty(0, np.int64), np.empty(0, bool)
    seen: set[bytes] = set()
    repeated = np.zeros(len(lines), bool)
    for place, line in enumerate(lines):
        repeated[place] = line in seen
        seen.add(line)
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    kinds = KINDS[np.frombuffer(b"".join(lines), np.uint8)]
    of_line = np.repeat(np.arange(len(lines)) * 7, sizes)
    counts = np.bincount(of_line + kinds, minlength=7 * len(lines)).reshape(-1, 7)
    cut = [line.split() for line in lines]
    words = np.fromiter(map(len, cut), np.int64, len(lines))
    distinct = np.fromiter((len(set(found)) for found in cut), np.int64, len(lines))
    letters = np.maximum(sizes - counts[:, SPACE], 1)
    features = np.column_stack([
        np.ones(len(lines)), counts[:, LOWER] / letters, counts[:, UPPER] / letters, counts[:, DIGIT] / letters,
        counts[:, SYMBOL] / letters, counts[:, SHOUT] / letters, np.log1p(words) / 5, letters / words / 10,
        distinct / words, repeated])
    return features, words, repeated


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


def train_chain(documents: list[tuple[np.ndarray, int]], steps: int = 200, rate: float = 0.5,
                penalty: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """Fit line weights (features x 2) and transitions (2 x 2) by gradient ascent on the likelihood.

    ``documents`` holds the line features of each document and its label.
    """
    sequences = [(lines[at:at + SEQUENCE_LINES], label) for lines, label in documents
                 for at in range(0, len(lines), SEQUENCE_LINES)]
    width = sequences[0][0].shape[1]
    x = np.zeros((len(sequences), SEQUENCE_LINES, width))
    used = np.zeros((len(sequences), SEQUENCE_LINES), bool)
    truth = np.zeros((len(sequences), SEQUENCE_LINES, 2))
    for row, (lines, label) in enumerate(sequences):
        x[row, :len(lines)], used[row, :len(lines)], truth[row, :len(lines), label] = lines, True, 1
    pairs_used = used[:, 1:]
    true_pairs = np.einsum("sti,stj->ij", truth[:, :-1] * pairs_used[..., None], truth[:, 1:])
    weights, moves = np.zeros((width, 2)), np.zeros((2, 2))
    momentum = [np.zeros_like(weights), np.zeros_like(moves)]
    scale = [np.zeros_like(weights), np.zeros_like(moves)]
    for step in range(1, steps + 1):
        fit = (x @ weights) * used[..., None]
        forward, backward = np.zeros_like(fit), np.zeros_like(fit)
        forward[:, 0] = fit[:, 0]
        for t in range(1, SEQUENCE_LINES):
            reached = _log_sum(forward[:, t - 1, :, None] + moves, 1) + fit[:, t]
            forward[:, t] = np.where(used[:, t, None], reached, forward[:, t - 1])
        total = _log_sum(forward[:, -1], 1)
        for t in range(SEQUENCE_LINES - 2, -1, -1):
            ahead = _log_sum(moves + (fit[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
            backward[:, t] = np.where(used[:, t + 1, None], ahead, 0)
        single = np.exp(forward + backward - total[:, None, None]) * used[..., None]
        double = np.exp(forward[:, :-1, :, None] + moves + (fit + backward)[:, 1:, None, :]
                        - total[:, None, None, None]) * pairs_used[..., None, None]
        slopes = [np.einsum("stk,sti->ki", x, truth - single) / used.sum() - penalty * weights,
                  (true_pairs - double.sum((0, 1))) / used.sum() - penalty * moves]
        for values, slope, first, second in zip((weights, moves), slopes, momentum, scale, strict=True):
            first += 0.1 * (slope - first)
            second += 0.01 * (slope ** 2 - second)
            values += rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return weights, moves


def best_labels(fit: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Viterbi decoding: the likeliest label (1: content) of each line, given line scores (lines x 2)."""
    if not len(fit):
        return np.empty(0, np.int64)
    (stay0, to1), (to0, stay1) = moves.tolist()
    scores = fit.tolist()
    zero, one = scores[0]
    back = []
    for fit0, fit1 in scores[1:]:
        from0, from1 = (zero + stay0 >= one + to0), (zero + to1 > one + stay1)
        back.append((0 if from0 else 1, 0 if from1 else 1))
        zero, one = (zero + stay0 if from0 else one + to0) + fit0, (zero + to1 if from1 else one + stay1) + fit1
    labels = [int(one >= zero)]
    for before in reversed(back):
        labels.append(before[labels[-1]])
    return np.array(labels[::-1])


def learn_line_model(docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS) -> tuple | None:
    """Train on at most ``max_documents`` rows of ``docs`` that ``labels`` (doc_id, quality 0/1) covers.

    The sample is picked by a hash of the id.  Returns None if it lacks good or bad documents.
    """
    @F.pandas_udf("array<array<double>>")
    def lines(texts: pd.Series) -> pd.Series:
        return pd.Series([describe_lines(text.encode("utf-8"))[0].tolist() for text in texts], dtype=object)

    chosen = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    sample = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
    rows = sample.orderBy("doc_id").select(lines("text").alias("lines"), "quality").collect()
    known = [(np.array(row.lines), row.quality) for row in rows if row.lines]
    return train_chain(known) if len({label for _, label in known}) == 2 else None


def line_rules(text: Column, model: tuple | None) -> Column:
    """The counts of a text and the share of its words that stand in content lines."""
    @F.pandas_udf(RULE_COLUMNS)
    def rules(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in RULE_COLUMNS.split(", ")]
        for texts in batches:
            yield pd.DataFrame([_judge((text or "").encode("utf-8"), model) for text in texts], columns=names)

    return rules(text)


def _judge(text: bytes, model: tuple | None) -> tuple:
    words = text.split()
    raw = np.frombuffer(text, np.uint8)
    kinds = KINDS[raw]
    first_bytes = (raw & 0xC0) != 0x80
    windows = hash_windows(hash_words(words), 3)
    _, group, copies = np.unique(windows, return_inverse=True, return_counts=True)
    repeats = covered_words(np.flatnonzero(copies[group] > 1), 3, len(words)).sum()
    features, line_words, repeated = describe_lines(text)
    content = best_labels(features @ model[0], model[1]) if model else np.ones(len(line_words))
    share = float((content * line_words).sum() / len(words)) if words else 0.0
    return (len(words), int((first_bytes & (kinds != SPACE)).sum()), int((kinds == SYMBOL).sum()), int(repeated.sum()),
            int(repeats), share)


def judge_documents(docs: DataFrame, model: tuple | None, min_content_share: float = MIN_CONTENT_SHARE) -> DataFrame:
    """``docs`` with the rule counts, ``base_failed`` and ``kept``; columns of those names are replaced."""
    names = [field.split()[0] for field in RULE_COLUMNS.split(", ")]
    judged = docs.drop(*names, "base_failed", "kept").withColumn("rules", line_rules(F.col("text"), model))
    judged = judged.select(*[c for c in judged.columns if c != "rules"], "rules.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("content_share") >= min_content_share))


def content_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every document, by a model trained on the ``labels`` table."""
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    return judge_documents(docs.select("doc_id", "text"), learn_line_model(docs, labels)).drop("text")
