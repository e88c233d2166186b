"""Joins that deal the rows of very frequent keys to several tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more rows than this is hot, and is dealt to so many tasks.
HOT_ROWS = 1_000_000
HOT_PARTS = 64


def hot_keys(rows: DataFrame, key: str, hot_rows: int | None = None) -> list:
    """The keys with more than ``hot_rows`` rows: at most one for so many rows of input."""
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).count()
    return [row[0] for row in counts.where(F.col("count") > (hot_rows or HOT_ROWS)).select(key).collect()]


def spread_join(rows: DataFrame, others: DataFrame, key: str, spread_by: str, how: str = "inner",
                hot_rows: int | None = None) -> DataFrame:
    """``rows.join(others, key, how)`` for an inner or left join, whatever share of ``rows`` one key has.

    Rows with a hot key are divided by the hash of ``spread_by``, and the rows
    of ``others`` with that key are copied to each part.  Without hot keys it
    is the plain join.
    """
    hot = hot_keys(rows, key, hot_rows)
    if not hot:
        return rows.join(others, key, how)
    part = F.pmod(F.xxhash64(spread_by), F.lit(HOT_PARTS)).cast("int")
    parts = F.sequence(F.lit(0), F.lit(HOT_PARTS - 1))
    is_hot = F.col(key).isin(hot)
    dealt = rows.withColumn("hot_part", F.when(is_hot | F.col(key).isNull(), part).otherwise(0))
    copied = others.withColumn("hot_part", F.explode(F.when(is_hot, parts).otherwise(F.array(F.lit(0)))))
    return dealt.join(copied, [key, "hot_part"], how).drop("hot_part")
