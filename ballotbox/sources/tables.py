"""Readers of the election's input tables, each with its explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ballotbox import schemas
from ballotbox.sources.topics import FILES_A_BATCH

# Input table name -> schema it is read with.
INPUT_SCHEMAS = {
    "voter_profiles": schemas.VOTER_PROFILE_RESPONSE,
    "candidate_profiles": schemas.CANDIDATE_PROFILE_RESPONSE,
    "ballot_casts": schemas.BALLOT_CAST,
    "roll_changes": schemas.ROLL_CHANGE,
    "voter_feed": schemas.TOPIC_MESSAGE,
    "vote_feed": schemas.TOPIC_MESSAGE,
}


# Tables whose rows are parsed from JSON text; a scan of
# them that yields fewer tasks than the cluster has cores is spread out first.
PARSE_HEAVY = {"vote_feed", "voter_feed"}


def table_path(data_dir: str, name: str) -> str:
    """Where input table ``name`` lives in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``data_dir`` as a batch DataFrame.

    A parse-heavy table stored in fewer splittable pieces than the session
    has cores (a single small file, say) is spread round-robin over the
    default parallelism, so decoding uses every core.  A large table already
    scans as many tasks and is left as it is.
    """
    df = spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))
    if name in PARSE_HEAVY:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores)
    return df


def read_table_stream(spark: SparkSession, data_dir: str, name: str, files_a_batch: int = FILES_A_BATCH) -> DataFrame:
    """Read input table ``name`` as a stream of the files in ``data_dir``.

    The table may be one file or a folder of part files.  A stream has to be
    given a folder or a pattern, so the path is written as a pattern that only
    the table itself matches.  A micro-batch takes up to ``files_a_batch`` new files.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option("maxFilesPerTrigger", str(files_a_batch))
    path = table_path(data_dir, name)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")
