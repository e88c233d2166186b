"""Shared folders and input tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballotbox.session import new_run_folder


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh folder under the session's checkpoint folder and read back.

    Later uses read the files instead of computing ``df`` again, and a lost
    executor takes nothing with it.
    """
    spark = df.sparkSession
    folder = f"{new_run_folder(spark, job)}/rows"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
