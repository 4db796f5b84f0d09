"""Accessors for the top-level JSON fields that ``operators.payloads`` parses from a log.

Fields are parsed as text. When the JSON type matters, a field is parsed as *typed* text, in which
strings that could be mistaken for another value are prefixed with ``STRING_PREFIX``.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    from_json,
    left,
    lit,
    substr,
    when,
)

IS_OBJECT = "is_object"
STRING_PREFIX = '"'


def column_name(key: str, kind: str = "field") -> str:
    """Return the column name for the field ``key``, or for its derived column of a given ``kind``.

    JSON keys are case-sensitive and Spark column names are not, so every character other than
    lowercase letters and digits is escaped as its hex code point.
    """
    return f"{kind}_" + re.sub(r"[^a-z0-9]", lambda match: f"_{ord(match[0]):x}_", key)


def is_object() -> Column:
    """Return whether the payload is exactly one JSON object."""
    return col(IS_OBJECT)


def text(key: str) -> Column:
    """Return a string field's content, or compact JSON for other types; null if missing or null."""
    return col(column_name(key))


def measure(key: str) -> Column:
    """Return a numeric field, quoted or not, truncated toward zero; null if missing or invalid."""
    return col(column_name(key, "measure"))


def exists(key: str) -> Column:
    """Return whether the tracked field ``key`` is present, even if its value is null."""
    return col(column_name(key, "has"))


def _parse_array(key: str) -> Column:
    """Parse the typed field ``key`` as an array of strings; null if it is not an array."""
    return from_json(when(text(key).startswith("["), text(key)), "array<string>")


def contains_element(key: str, element: str) -> Column:
    """Return whether the typed field ``key`` is an array containing ``element``."""
    return coalesce(array_contains(_parse_array(key), element), lit(False))


def contains(key: str, value: str) -> Column:
    """Return whether the typed field ``key`` contains ``value`` as a substring or array element."""
    typed_text = text(key)
    content = when(
        typed_text.startswith(STRING_PREFIX), substr(typed_text, lit(2))
    ).otherwise(typed_text)
    substring_match = when(json_type(typed_text) == "string", content.contains(value))
    return substring_match.otherwise(contains_element(key, value))


def string_array(key: str) -> Column:
    """Return the typed field ``key`` if it is an array of only strings, else an empty array."""
    is_string_array = text(key).rlike(r'\A\[(?:"(?:[^"\\]++|\\.)*+",?+)*+\]\z')
    return when(is_string_array, _parse_array(key)).otherwise(array())


def json_type(typed_text: Column) -> Column:
    """Return the JSON type name of ``typed_text``."""
    first_char = left(typed_text, lit(1))
    return (
        when(typed_text.isNull(), "null")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .when(first_char.isin(*"-0123456789"), "number")
        .otherwise("string")
    )
