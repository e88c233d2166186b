"""Time expressions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000


def whole_second(ts: Column) -> Column:
    """Truncate a timestamp to the whole second."""
    return F.date_trunc("second", ts)


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``, by epoch arithmetic."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1_000_000.0)


def utc_instant(value) -> Column:
    """A timestamp literal read as UTC: "yyyy-MM-dd HH:mm:ss", or an aware datetime."""
    if hasattr(value, "tzinfo"):
        if value.tzinfo is None:
            raise ValueError("give an aware datetime or a UTC string")
        return F.timestamp_micros(F.lit(int(value.timestamp() * 1_000_000)))
    return F.to_timestamp(F.lit(f"{value}Z"), "yyyy-MM-dd HH:mm:ssX")
