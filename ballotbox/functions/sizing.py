"""Size-checked broadcasts.

A side is broadcast only after a bounded count proves it small; beyond the
bound the plain DataFrame is returned and Spark plans a shuffle join.  The
count reads at most ``max_rows + 1`` rows, so the check itself stays cheap
however large the side turns out to be.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is ever broadcast by these helpers.
DEFAULT_BROADCAST_ROWS = 100_000


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` holds no more than ``max_rows`` rows."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it is proven small, else ``df`` unchanged."""
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df
