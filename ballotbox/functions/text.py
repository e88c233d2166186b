"""Text expressions: joining name parts and checking stored lengths."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Longest text a short roll or roster column may hold, in characters.
MAX_TEXT_LENGTH = 255


def join_parts(*parts: Column) -> Column:
    """Join parts with one space; a null part and its space are left out.

    The result is null only when every part is null.  Text is not trimmed or
    otherwise changed, so an empty (non-null) part still brings its space.
    """
    all_null = reduce(lambda a, b: a & b, [p.isNull() for p in parts])
    return F.when(~all_null, F.concat_ws(" ", *parts))


def any_too_long(*columns: Column, limit: int = MAX_TEXT_LENGTH) -> Column:
    """True when any of the string columns holds more than ``limit`` characters."""
    return reduce(lambda a, b: a | b, [F.coalesce(F.length(c) > limit, F.lit(False)) for c in columns])
