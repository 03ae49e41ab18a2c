"""Column expressions for the JSON wire formats.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from occuflow.schemas import WIRE_TS_FORMAT, WIRE_TS_PATTERN

# A JSON scalar that is not an object or array (number, string, literal).
JSON_SCALAR_PATTERN = (
    r'^\s*(-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?|"([^"\\]|\\.)*+"|true|false|'
    r"NaN|-?Infinity)\s*$"
)


def parse_wire_ts(text: Column) -> Column:
    """Parse ``yyyy-MM-dd'T'HH:mm:ss`` text as a UTC instant; anything else is null.

    The pattern fixes the form, so a cast, which is several times faster than a
    format, does the rest. ``text`` stands here once, so it is computed once.
    """
    return F.concat(F.regexp_extract(text, WIRE_TS_PATTERN, 0), F.lit("Z")).try_cast("timestamp")


def format_wire_ts(ts: Column) -> Column:
    """Render a timestamp in the wire format (session time zone, UTC in jobs)."""
    return F.date_format(ts, WIRE_TS_FORMAT)


STRICT = {"allowSingleQuotes": "false"}


def json_values(text: Column, schema: str) -> Column:
    """The JSON values in ``text`` as an array; well-formed text holds exactly one.

    The text is read as the inside of an array, so that anything behind its
    value shows. Null if the text is not JSON or has another shape.
    """
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{schema}>", STRICT)


def only(values: Column) -> Column:
    """The element of an array that holds exactly one; null for any other array."""
    return F.when(F.size(values) == 1, F.try_element_at(values, F.lit(1)))


def json_object(text: Column) -> Column:
    """The top-level members of a JSON object as a map of raw texts (null if not an object).

    Key order and repeated keys are kept. Nested objects come back as JSON
    text, strings unquoted, numbers as written, ``NaN`` as ``"NaN"``. Where the
    type of a member matters, read it as a variant instead.
    """
    return only(json_values(text, "map<string,string>"))


def _kind(value: Column) -> Column:
    """The JSON type of a variant, cut to the seven letters of ``DECIMAL``, behind which its parameters stand."""
    return F.substring(F.schema_of_variant(value), 1, 7)


def is_object(value: Column) -> Column:
    return F.schema_of_variant(value).startswith("OBJECT")


def is_number_or_null(value: Column) -> Column:
    """The variant is a JSON number, ``NaN`` or ``null``; null if the member is missing."""
    return _kind(value).isin("BIGINT", "DECIMAL", "DOUBLE", "VOID")


def number(value: Column) -> Column:
    """A variant that is a JSON number as a double; null for any other type."""
    return F.when(is_number_or_null(value), F.try_variant_get(value, "$", "double"))


def string(value: Column) -> Column:
    """A variant that is a JSON string as text; null for any other type."""
    return F.when(_kind(value) == "STRING", F.try_variant_get(value, "$", "string"))


def is_json(text: Column) -> Column:
    """True when ``text`` is well-formed JSON of any kind, NaN numbers allowed."""
    return (
        json_object(text).isNotNull()
        | only(json_values(text, "array<string>")).isNotNull()
        | text.rlike(JSON_SCALAR_PATTERN)
    )


def is_missing(x: Column) -> Column:
    """Null or NaN: the measure is unusable."""
    return x.isNull() | F.isnan(x)


def is_usable(x: Column) -> Column:
    """Neither null nor NaN."""
    return x.isNotNull() & ~F.isnan(x)
