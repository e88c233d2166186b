"""Running several streaming queries together and surfacing the first failure."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery


def await_all(spark: SparkSession, queries: list[StreamingQuery], timeout_s: float | None = None) -> None:
    """Wait until every query has stopped; raise the first failure as soon as it happens.

    When one query fails the others are stopped, so a broken tally never
    keeps running unseen beside a healthy one.
    """
    pending = list(queries)
    try:
        while pending:
            try:
                spark.streams.awaitAnyTermination(int(timeout_s * 1000) if timeout_s else None)
            except Exception:
                pass
            finally:
                spark.streams.resetTerminated()
            still = []
            for q in pending:
                if q.isActive:
                    still.append(q)
                    continue
                err = q.exception()
                if err is not None:
                    raise RuntimeError(f"streaming query {q.name or q.id} failed: {err}")
            if timeout_s and still and len(still) == len(pending):
                raise TimeoutError("streaming queries did not finish in time")
            pending = still
    finally:
        for q in pending:
            if q.isActive:
                q.stop()


def trigger_options(available_now: bool = True, processing_time: str | None = None) -> dict:
    """Keyword arguments for ``DataStreamWriter.trigger``."""
    if processing_time:
        return {"processingTime": processing_time}
    return {"availableNow": True} if available_now else {}
