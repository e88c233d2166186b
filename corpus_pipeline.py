"""From raw documents to token ids: the stages of a training corpus, each written before the next begins."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ballotbox.llm.byte_tokens import RANK_FILE, encode_documents
from ballotbox.llm.language_model import keep_trusted_language
from ballotbox.llm.line_dedup import drop_repeated_lines
from ballotbox.llm.mixing import mixed_documents
from ballotbox.llm.shingle_join import first_of_each_group
from ballotbox.llm.tables import read_documents, stored


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language surprises a model of trusted text."""
    return keep_trusted_language(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that nearly repeat an earlier line of the corpus."""
    return drop_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 per cent of its 5-word shingles."""
    return first_of_each_group(docs, size=5, percent=80)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents, some of them repeatedly, until each source has its share."""
    return mixed_documents(docs)


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text, by the rank file in the folder TOKENIZER_DIR."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


STAGES = [
    ("quality classifier", quality_classifier),
    ("line dedup", line_dedup),
    ("n-gram Jaccard join", near_duplicates),
    ("source mixing", source_mixing),
    ("byte-level BPE", tokenization),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each but the last is stored as Parquet and read back."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "corpus-stage")
    return STAGES[-1][1](spark, docs, sf_dir)
