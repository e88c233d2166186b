"""Path-based Parquet tables for the jobs' outputs.

``create_table`` makes an empty table only when none exists (``mode
"ignore"``), ``append`` adds rows, and ``write_batch`` writes one
micro-batch's rows into their own ``batch_id`` partition with dynamic
partition overwrite, so a replayed batch replaces exactly what its first
attempt wrote and nothing else.  Optionally a table is also registered in
the session catalog under a name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def create_table(spark: SparkSession, path: str, schema: T.StructType, partition_by: list[str] | None = None,
                 catalog_name: str | None = None) -> None:
    """Create an empty Parquet table at ``path`` unless one is already there."""
    writer = spark.createDataFrame([], schema).write.mode("ignore")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if catalog_name and not spark.catalog.tableExists(catalog_name):
        spark.catalog.createTable(catalog_name, path=path, source="parquet", schema=schema)


def exists(spark: SparkSession, path: str, schema: T.StructType) -> bool:
    """True when a table has been written at ``path``."""
    try:
        spark.read.schema(schema).parquet(path)
        return True
    except AnalysisException:
        return False


def drop_table(spark: SparkSession, catalog_name: str) -> None:
    """Forget a catalog table; the files at its location are left in place."""
    spark.sql(f"DROP TABLE IF EXISTS {catalog_name}")


def append(df: DataFrame, path: str) -> None:
    """Append rows to the table at ``path``; cached readers of the path see them.

    A catalog table over the path also needs ``spark.catalog.refreshTable``.
    """
    df.write.mode("append").parquet(path)
    df.sparkSession.catalog.refreshByPath(path)


def write_batch(df: DataFrame, path: str, batch_id: int, within: list[str] | None = None) -> None:
    """Write one micro-batch's rows into partition ``batch_id`` of ``path``, idempotently.

    Columns in ``within`` divide the table first, so each of their values has
    its own ``batch_id`` partitions.
    """
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*(within or []), "batch_id")
        .parquet(path)
    )


def publish_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """``write_batch`` for readers that stream ``path``: a batch that is there already is left alone.

    Rewriting it would give its rows new files, which a stream reads as new
    rows.  A partition appears at ``path`` only once all of it is written,
    provided that the store renames folders in one step.
    """
    try:
        there = df.sparkSession.read.schema("batch_id long").parquet(path).where(F.col("batch_id") == batch_id)
        if not there.isEmpty():
            return
    except AnalysisException:
        pass  # nothing was published yet
    write_batch(df, path, batch_id)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself has written."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def next_batch_id(spark: SparkSession, path: str) -> int:
    """One more than the highest ``batch_id`` partition at ``path`` (0 for a new table)."""
    try:
        rows = spark.read.schema("batch_id long").parquet(path)
    except AnalysisException:
        return 0
    highest = rows.agg(F.max("batch_id")).first()[0]
    return 0 if highest is None else int(highest) + 1


def read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table written by these helpers with its known schema."""
    return spark.read.schema(schema).parquet(path)


def read_batch(spark: SparkSession, path: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """The rows that one micro-batch wrote; none if it wrote nothing."""
    try:
        return spark.read.schema(schema).parquet(f"{path}/batch_id={batch_id}")
    except AnalysisException:
        return spark.createDataFrame([], schema)


def with_batch_id(schema: T.StructType) -> T.StructType:
    """``schema`` plus the ``batch_id`` partition column."""
    return T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType(), True)])
