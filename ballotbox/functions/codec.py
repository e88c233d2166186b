"""Decoding and encoding of JSON message values.

Messages are UTF-8 JSON objects.  Decoding uses ``from_json`` with a schema of
strings, so one odd field never poisons the rest of a message; typed values
(dates, times, whole numbers) are then derived from the field text with
``try_*`` functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bad text becomes null, never an error, and only standard JSON is accepted: no
# single quotes, no NaN or Infinity.
_STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Field of the element that has to follow a message directly.
_END = "end_of_message"

# Text forms of a whole number: an optional sign, digits and an optional
# fraction of zeros (7, +7, 7.0).
_WHOLE_NUMBER = r"^\s*[+-]?[0-9]+(\.0*)?\s*$"
# A leading ISO calendar date.
_ISO_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
# The two vote-time layouts: "yyyy-MM-dd HH:mm:ss" and "yyyy-MM-ddTHH:mm:ssZ".
_SPACE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_ISO_UTC_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"


def message_text(value: Column) -> Column:
    """The message bytes as text, null when they are not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def with_message(rows: DataFrame, text: Column, fields: list[str]) -> DataFrame:
    """``rows`` with the message in ``text`` as struct ``m`` of string ``fields``, null unless it is one JSON object.

    A parser stops after the first value, whatever follows it.  So the text is
    read as the first element of an array in which a known element comes next:
    text that ends the array early, or holds more than one value, is refused.
    Each message is parsed once; the generator keeps later filters from
    repeating the parse.
    """
    element = T.StructType([T.StructField(name, T.StringType()) for name in [*fields, _END]])
    elements = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":"1"}}]')), T.ArrayType(element), _STRICT_JSON)
    one_object = F.filter(F.array(elements), lambda e: (F.size(e) == 2) & e[0].isNotNull() & e[1][_END].eqNullSafe("1"))
    return rows.select("*", F.explode_outer(one_object).alias("m")).withColumn("m", F.get("m", F.lit(0)))


def whole_number(text: Column) -> Column:
    """The int a number or numeric string holds; null for anything else."""
    digits = F.regexp_replace(F.trim(text), r"\.0*$", "")
    return F.when(text.rlike(_WHOLE_NUMBER), digits.try_cast("int"))


def iso_date(text: Column) -> Column:
    """The calendar date a string starts with (yyyy-MM-dd), else null."""
    return F.when(text.rlike(_ISO_DATE_PREFIX), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def utc_time(text: Column) -> Column:
    """A vote time string read as UTC: "yyyy-MM-dd HH:mm:ss" or ISO with a final Z."""
    return (
        F.when(text.rlike(_SPACE_TIME), F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")))
        .when(text.rlike(_ISO_UTC_TIME), F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssX")))
    )


def to_json_value(struct_col: Column) -> Column:
    """Encode a struct as UTF-8 JSON bytes, writing nulls as JSON null.

    Dates are written yyyy-MM-dd and timestamps yyyy-MM-dd HH:mm:ss in UTC,
    whatever the session time zone.
    """
    options = {
        "ignoreNullFields": "false",
        "dateFormat": "yyyy-MM-dd",
        "timestampFormat": "yyyy-MM-dd HH:mm:ss",
        "timeZone": "UTC",
    }
    return F.encode(F.to_json(struct_col, options), "UTF-8")


def utf8_key(text: Column) -> Column:
    """A message key: the text as UTF-8 bytes."""
    return F.encode(text, "UTF-8")
