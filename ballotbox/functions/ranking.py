"""Ordering keys for picking leaders with aggregations instead of sorts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def leader_order(total: str, candidate: str = "candidate_id") -> Column:
    """A key whose smallest value is the leader: most votes first, missing totals last, then lowest id.

    Used with ``min_by`` it picks a leader in one map-side combined
    aggregation, without sorting the candidates.
    """
    return F.struct(
        F.col(total).isNull().alias("missing"), (-F.col(total)).alias("neg"), F.col(candidate).alias("cid")
    )
