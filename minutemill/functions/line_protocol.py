"""Formatting and parsing for the time-series line protocol: ``HEAD value=NUMBER NANOS``.

The head is the measurement and its tags. Commas, spaces and equals signs in tag values are
backslash-escaped; nothing else is escaped.
"""

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    concat,
    concat_ws,
    left,
    length,
    lit,
    map_values,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substring_index,
    try_element_at,
    unix_micros,
    when,
)

from minutemill.functions.numbers import JSON_NUMBER
from minutemill.functions.series import format_series_key

# Possessive quantifiers prevent a regex stack overflow on long tags.
_NAME_PATTERN = r"[A-Za-z0-9_-]++"
_TAG_VALUE_PATTERN = r"(?:[^,= \\]++|\\[,= ]?+)++"
_LINE_PATTERN = rf"\A{_NAME_PATTERN}(?:,{_NAME_PATTERN}={_TAG_VALUE_PATTERN})*+ value={JSON_NUMBER} [0-9]++\z"


def line_head(measurement: Column, tags: Column) -> Column:
    """Format the measurement and escaped tags, omitting empty tags, which the protocol forbids."""
    escaped_head = format_series_key(
        measurement,
        tags,
        lambda value: when(value != "", regexp_replace(value, "[,= ]", r"\\$0")),
    )
    # Few points need escaping, and one check across all tags is cheaper than a regex per tag.
    tag_values = map_values(tags)
    delimiter_checks = (
        concat_ws("", tag_values).contains(delimiter) for delimiter in ",= "
    )
    needs_escaping = reduce(or_, delimiter_checks, array_contains(tag_values, ""))
    return when(needs_escaping, escaped_head).otherwise(
        format_series_key(measurement, tags)
    )


def epoch_nanos(timestamp: Column) -> Column:
    """Convert ``timestamp`` to epoch nanoseconds, as a decimal because a long overflows in 2262."""
    return unix_micros(timestamp).cast("decimal(20, 0)") * 1000


def line_text(head: Column, value: Column, timestamp: Column | None = None) -> Column:
    """Format a complete line. Without a timestamp, the database uses the ingestion time."""
    timestamp_parts = (
        [] if timestamp is None else [lit(" "), epoch_nanos(timestamp).cast("string")]
    )
    return concat(head, lit(" value="), value, *timestamp_parts)


def escape_newlines(line: Column) -> Column:
    """Escape newlines in ``line`` so that a tag value cannot inject another line."""
    return replace(line, lit("\n"), lit(r"\n"))


def parse_line(line: Column) -> Column:
    """Parse a line into a struct of ``line_head``, ``number`` and ``time_ns``; null if malformed."""
    tail = substring_index(line, " value=", -1)
    time_ns = substring_index(line, " ", -1).try_cast("long")
    parsed = struct(
        left(line, length(line) - length(tail) - len(" value=")).alias("line_head"),
        substring_index(tail, " ", 1).alias("number"),
        time_ns.alias("time_ns"),
    )
    return when(line.rlike(_LINE_PATTERN) & time_ns.isNotNull(), parsed)


def extract_measurement(head: Column) -> Column:
    """Extract the measurement name from a well-formed head."""
    return substring_index(head, ",", 1)


def extract_tag(head: Column, name: str) -> Column:
    """Extract and unescape the last value of tag ``name`` in a well-formed head; null if absent."""
    matches = regexp_extract_all(
        head, lit(rf"(?<!\\),{re.escape(name)}=({_TAG_VALUE_PATTERN})")
    )
    return regexp_replace(try_element_at(matches, lit(-1)), r"\\([,= ])", "$1")
