"""Spark session settings and the shared working folder of jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the library is tuned for: UTC session time, adaptive execution with
# partition coalescing and skew-join splitting, RocksDB for streaming state,
# removal of per-batch checkpoint files once unused, and Arrow transfer for
# the one pandas step.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ballotbox", shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def streaming_session(spark: SparkSession, state_partitions: int | None = None) -> SparkSession:
    """A session for streaming jobs, sharing ``spark``'s context but not its SQL settings.

    A stateful query fixes its number of state partitions when it first
    starts, from ``spark.sql.shuffle.partitions``; here it defaults to the
    cluster's cores rather than the session's setting.  State lives in
    RocksDB, and micro-batches run only when data arrives: no state here is
    evicted by event time, so an empty batch would have nothing to do.  The
    caller's own session is left untouched.
    """
    stream_spark = spark.newSession()
    partitions = state_partitions or spark.sparkContext.defaultParallelism
    stream_spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    stream_spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    stream_spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                          RECOMMENDED_CONF["spark.sql.streaming.stateStore.providerClass"])
    return stream_spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Only a local-mode session without one gets a private temporary
    folder; on a cluster a missing setting is an error, because executors
    must all see the folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="ballotbox-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark)
    folder = f"{root}/ballotbox-runs/{job}-{uuid.uuid4().hex[:12]}"
    if "://" not in folder or folder.startswith("file:"):
        os.makedirs(folder.removeprefix("file:"), exist_ok=True)
    return folder
