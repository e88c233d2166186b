"""Keyed tables replace only touched buckets; spread joins give the plain join's rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from ballotbox.functions import skew
from ballotbox.sources.keyed import KeyedTable

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])


def _add(new, old):
    return [(F.coalesce(new["v"], F.lit(0)) + F.coalesce(old["v"], F.lit(0))).alias("v")]


def _rows(df):
    return {r.k: r.v for r in df.collect()}


def test_a_batch_reads_and_writes_only_its_buckets_and_can_be_replayed(spark, tmp_path):
    table = KeyedTable(str(tmp_path / "t"), SCHEMA, "k", buckets=8)
    table.upsert(spark.createDataFrame([(f"k{i}", 1) for i in range(100)], SCHEMA), 0, _add)
    one = spark.createDataFrame([("k5", 10)], SCHEMA)
    bucket = one.select(table.bucket().alias("b")).first().b
    for _ in range(2):  # the second time is a replay
        written = table.upsert(one, 1, _add)
        assert all(f"/bucket={bucket}/" in file for file in written.inputFiles())
        assert _rows(table.current(spark)) == {f"k{i}": 1 for i in range(100)} | {"k5": 11}
    assert {file.split("/bucket=")[1][0] for file in table.before(spark, 1, {bucket}).inputFiles()} == {str(bucket)}
    assert [name for name in os.listdir(tmp_path / "t") if os.path.isdir(tmp_path / "t" / name / "batch_id=1")] == [f"bucket={bucket}"]


def test_superseded_versions_are_removed_but_for_the_one_a_replay_needs(spark, tmp_path):
    table = KeyedTable(str(tmp_path / "t"), SCHEMA, "k", buckets=1)
    for batch in range(5):
        table.upsert(spark.createDataFrame([("a", 1)], SCHEMA), batch, _add)
    versions = sorted(name for name in os.listdir(tmp_path / "t" / "bucket=0") if name.startswith("batch_id"))
    assert versions == ["batch_id=3", "batch_id=4"]
    # Another process, started later, takes up the table and leaves what it did not write.
    later = KeyedTable(str(tmp_path / "t"), SCHEMA, "k", buckets=1)
    later.upsert(spark.createDataFrame([("a", 1), ("b", 1)], SCHEMA), 4, _add)
    assert _rows(later.current(spark)) == {"a": 5, "b": 1}
    assert _rows(table.upsert(spark.createDataFrame([], SCHEMA), 5, _add)) == {}


def test_a_hot_key_is_dealt_to_several_tasks(spark):
    rows = spark.createDataFrame([(i, "hot" if i % 3 else None if i % 2 else f"k{i}") for i in range(3000)], "id long, k string")
    others = spark.createDataFrame([("hot", 1), ("k6", 2), ("none", 3), (None, 4)], SCHEMA)
    before = {name: spark.conf.get(name) for name in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for how in ("inner", "left"):
            joined = skew.spread_join(rows, others, "k", "id", how, hot_rows=100)
            plain = rows.join(others, "k", how)
            assert joined.columns == plain.columns
            assert sorted(map(str, joined.collect())) == sorted(map(str, plain.collect()))
            parts = [r["count"] for r in joined.where("k = 'hot'").groupBy(F.spark_partition_id()).count().collect()]
            assert len(parts) > 1 and max(parts) < 0.6 * sum(parts)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
