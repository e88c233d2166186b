"""Tables with one current row per key, of which a micro-batch replaces only what it touches.

Keys are dealt into buckets by hash.  A batch that changes rows of a bucket
writes the whole bucket anew, in a folder of its own (``bucket=3/batch_id=7``),
and leaves the others alone.  A bucket's current rows are those of its highest
batch id.  A replayed batch reads what was there before its first attempt and
writes the same rows again.

So a batch costs what its buckets hold, however long the stream has been
running.  Keys are never taken out of a table: a deleted one keeps a row that
says so.
"""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ballotbox.sources import store

_FOLDER = re.compile(r"/bucket=(\d+)/batch_id=(\d+)/")


class KeyedTable:
    """A table at ``path`` whose rows have ``schema`` and are unique in ``key``.

    The number of buckets must stay as it is once rows are written.  A bucket
    should fit a task well: 256 suit some hundred million keys.
    """

    def __init__(self, path: str, schema: T.StructType, key: str, buckets: int = 64):
        self.path, self.schema, self.key, self.buckets = path, schema, key, buckets
        self._written: dict[int, list[int]] = defaultdict(list)

    def bucket(self) -> Column:
        """The bucket of a row's key."""
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def _versions(self, spark: SparkSession) -> dict[int, list[int]]:
        """The batches that wrote each bucket."""
        try:
            files = spark.read.schema(self.schema).parquet(self.path).inputFiles()
        except AnalysisException:
            return {}
        versions = defaultdict(set)
        for bucket, batch_id in (map(int, found.groups()) for found in map(_FOLDER.search, files) if found):
            versions[bucket].add(batch_id)
        return {bucket: sorted(batches) for bucket, batches in versions.items()}

    def before(self, spark: SparkSession, batch_id: int | None = None, buckets: set[int] | None = None) -> DataFrame:
        """The rows that were current before a batch (default: now), of some buckets (default: all)."""
        folders = []
        for bucket, batches in self._versions(spark).items():
            earlier = [b for b in batches if batch_id is None or b < batch_id]
            if earlier and (buckets is None or bucket in buckets):
                folders.append(f"{self.path}/bucket={bucket}/batch_id={earlier[-1]}")
        return spark.read.schema(self.schema).parquet(*folders) if folders else spark.createDataFrame([], self.schema)

    def current(self, spark: SparkSession) -> DataFrame:
        """All current rows."""
        return self.before(spark)

    def upsert(self, changed: DataFrame, batch_id: int, merge) -> DataFrame:
        """Replace the rows of the keys in ``changed`` and return the buckets written, all of their rows.

        ``merge`` is given struct columns ``new`` and ``old``, null for a key
        that only the other side has, and returns the columns of the row to
        keep, but for its key.
        """
        spark = changed.sparkSession
        changed = changed.withColumn("bucket", self.bucket()).persist()
        try:
            touched = {row.bucket for row in changed.select("bucket").distinct().collect()}
            if touched:
                self._write(changed.drop("bucket"), touched, batch_id, merge)
        finally:
            changed.unpersist()
        if not touched:
            return spark.createDataFrame([], self.schema)
        self._drop_superseded(spark, touched, batch_id)
        return spark.read.schema(self.schema).parquet(*[f"{self.path}/bucket={b}/batch_id={batch_id}" for b in sorted(touched)])

    def _write(self, changed: DataFrame, touched: set[int], batch_id: int, merge) -> None:
        """Write the touched buckets as they are after a batch."""
        spark = changed.sparkSession

        def side(rows: DataFrame, name: str) -> DataFrame:
            return rows.select(self.key, F.struct(*[c for c in rows.columns if c != self.key]).alias(name))

        both = side(changed, "new").join(side(self.before(spark, batch_id, touched), "old"), self.key, "full_outer")
        rows = both.select(self.key, *merge(F.col("new"), F.col("old"))).withColumn("bucket", self.bucket())
        store.write_batch(rows.repartition("bucket"), self.path, batch_id, within=["bucket"])

    def _drop_superseded(self, spark: SparkSession, touched: set[int], batch_id: int) -> None:
        """Remove what this object wrote and no batch needs any more: a replay needs one version before its own."""
        for bucket in touched:
            written = self._written[bucket]
            if batch_id not in written:
                written.append(batch_id)
            while len(written) > 2:
                store.remove_folder(spark, f"{self.path}/bucket={bucket}/batch_id={written.pop(0)}")
