"""Column expressions for a point's series key, document ID and search document.

Tags are a map of string keys to string values. Spark preserves the insertion order of map entries,
and that order affects both the series key and the document ID.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    create_map,
    lit,
    map_concat,
    map_entries,
    map_filter,
    map_from_arrays,
    replace,
    sha1,
    struct,
    substr,
    to_json,
    transform,
    unix_millis,
)

from minutemill.functions.clock import format_iso

# The non-tag fields of a search document.
DOCUMENT_FIELDS = ("measurement", "value", "@timestamp")


def tag_map(columns: Sequence[str]) -> Column:
    """Build a tag map from ``columns``, preserving their order and dropping null values."""
    tags = map_from_arrays(lit(list(columns)), array(*columns))
    return map_filter(tags, lambda _, value: value.isNotNull())


def format_series_key(
    measurement: Column,
    tags: Column,
    format_value: Callable[[Column], Column] = lambda value: value,
) -> Column:
    """Format ``measurement,key=value,...``, omitting tags for which ``format_value`` returns null."""
    pairs = transform(
        map_entries(tags),
        lambda tag: concat(tag["key"], lit("="), format_value(tag["value"])),
    )
    return concat_ws(",", measurement, pairs)


def document_id(series_key: Column, window_start: Column) -> Column:
    """Return a deterministic ID: the SHA-1 of the series key and window start in epoch milliseconds."""
    return sha1(concat(series_key, unix_millis(window_start).cast("string")))


def format_json_number(value_long: Column, value_double: Column) -> Column:
    """Format a point's value as a JSON number. Infinity becomes 1e999, which overflows a double."""
    double_str = replace(value_double.cast("string"), lit("Infinity"), lit("1e999"))
    return coalesce(value_long.cast("string"), double_str)


def document_json(
    measurement: Column, tags: Column, json_value: Column, timestamp: Column
) -> Column:
    """Serialize the measurement, tags, value and timestamp as a flat JSON object.

    NaN is not valid JSON, so it is written as null.
    """
    labels_json = to_json(map_concat(create_map(lit("measurement"), measurement), tags))
    return concat(
        lit('{"@timestamp":"'),
        format_iso(timestamp),
        lit('","value":'),
        replace(json_value, lit("NaN"), lit("null")),
        lit(","),
        substr(labels_json, lit(2)),
    )


def bulk_upsert(
    doc_id: Column, doc: Column, index: str, doc_type: str | None = None
) -> Column:
    """Build the action and document lines of a bulk API upsert."""
    metadata = struct(
        lit(index).alias("_index"),
        lit(doc_type).cast("string").alias("_type"),
        doc_id.alias("_id"),
    )
    action = to_json(struct(metadata.alias("update")), {"ignoreNullFields": "true"})
    return concat(action, lit('\n{"doc":'), doc, lit(',"doc_as_upsert":true}'))
