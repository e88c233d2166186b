"""Session helpers: the streaming session and fresh run folders."""

from __future__ import annotations

import os

from ballotbox.session import checkpoint_root, new_run_folder, streaming_session


def test_streaming_session_leaves_the_caller_alone(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    stream_spark = streaming_session(spark, state_partitions=3)
    assert stream_spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert stream_spark.conf.get("spark.sql.streaming.noDataMicroBatches.enabled") == "false"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert stream_spark.sparkContext is spark.sparkContext


def test_run_folders_are_fresh_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    first, second = new_run_folder(spark, "job"), new_run_folder(spark, "job")
    assert first != second
    assert first.startswith(root) and second.startswith(root)
    assert os.path.isdir(first.removeprefix("file:"))


def test_single_file_json_feeds_are_spread_over_the_cores(spark, sf_small):
    from ballotbox.sources.tables import read_table

    cores = spark.sparkContext.defaultParallelism
    assert read_table(spark, sf_small, "vote_feed").rdd.getNumPartitions() >= min(cores, 2)
    assert read_table(spark, sf_small, "ballot_casts").rdd.getNumPartitions() == 1
