"""Job tables: create if absent, append, idempotent batch writes, drop from the catalog."""

from __future__ import annotations

from pyspark.sql import functions as F

from ballotbox.schemas import CANDIDATE
from ballotbox.sources import store, topics
from tests.builders import roster


def test_create_append_and_drop(spark, tmp_path):
    path = str(tmp_path / "candidates")
    store.create_table(spark, path, CANDIDATE, catalog_name="candidates_test")
    store.create_table(spark, path, CANDIDATE, catalog_name="candidates_test")
    assert store.read(spark, path, CANDIDATE).count() == 0
    store.append(roster(spark, ["c1", "c2"]), path)
    store.create_table(spark, path, CANDIDATE)
    spark.catalog.refreshTable("candidates_test")
    assert spark.table("candidates_test").count() == 2
    store.drop_table(spark, "candidates_test")
    assert not spark.catalog.tableExists("candidates_test")
    assert store.read(spark, path, CANDIDATE).count() == 2


def test_batch_writes_replace_only_their_own_partition(spark, tmp_path):
    path = str(tmp_path / "t")
    store.write_batch(spark.range(3), path, 0)
    store.write_batch(spark.range(5), path, 1)
    store.write_batch(spark.range(5), path, 1)
    counts = {r.batch_id: r["count"] for r in spark.read.parquet(path).groupBy("batch_id").count().collect()}
    assert counts == {0: 3, 1: 5}
    assert store.exists(spark, path, spark.read.parquet(path).schema)
    assert not store.exists(spark, str(tmp_path / "missing"), CANDIDATE)
    assert spark.read.parquet(path).where(F.col("batch_id") == 1).count() == 5


def test_election_tables_are_created_once(spark, tmp_path):
    from ballotbox.plans import jobs

    wh = jobs.Warehouse(str(tmp_path / "wh"))
    spark.sql("CREATE DATABASE IF NOT EXISTS election_test")
    jobs.create_election_tables(spark, wh, database="election_test")
    jobs.create_election_tables(spark, wh, database="election_test")
    assert {t.name for t in spark.catalog.listTables("election_test")} >= {"voters", "candidates", "votes"}
    assert spark.table("election_test.votes").columns == ["voter_id", "candidate_id", "voting_time", "vote"]
    jobs.drop_election_tables(spark, "election_test")
    assert not spark.catalog.tableExists("election_test.voters")


def test_offsets_differ_between_batches_of_many_tasks(spark):
    messages = spark.range(0, 600, 1, 200).selectExpr("CAST(id AS STRING) AS msg_key", "'{}' AS msg_value")
    logs = [topics.as_topic_log(messages, batch, F.current_timestamp()) for batch in (0, 1, 2)]
    assert logs[0].union(logs[1]).union(logs[2]).select("log_offset").distinct().count() == 1800


def test_stream_readers_get_a_replayed_batch_once(spark, tmp_path):
    path = str(tmp_path / "topic")

    def rows_read() -> int:
        stream = spark.readStream.schema("id long, batch_id long").parquet(path)
        query = stream.writeStream.option("checkpointLocation", str(tmp_path / "reader")).trigger(availableNow=True).format(
            "parquet").start(str(tmp_path / "read"))
        query.awaitTermination()
        return spark.read.parquet(str(tmp_path / "read")).count()

    store.publish_batch(spark.range(10), path, 0)
    assert rows_read() == 10
    store.publish_batch(spark.range(10), path, 0)
    store.publish_batch(spark.range(5), path, 1)
    assert rows_read() == 15
