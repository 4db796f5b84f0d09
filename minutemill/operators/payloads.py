"""Strict JSON payload parsing, once per log and only for the fields a job requests.

``from_json`` has two limitations, so sentinel fields are injected into the object before parsing.
First, it ignores content after the first value: a trailing end sentinel is reached only if the
payload is exactly one object. Second, it cannot distinguish a null from a missing key: a leading
field with a sentinel value is retained only if the payload does not contain the same key. The
sentinels are random, so a sender cannot forge them.
"""

import json
import secrets
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    arrays_zip,
    col,
    concat,
    explode,
    from_json,
    inline,
    lit,
    map_contains_key,
    map_from_arrays,
    map_from_entries,
    map_keys,
    map_values,
    octet_length,
    regexp_extract,
    regexp_replace,
    reverse,
    sha2,
    size,
    substr,
    unhex,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from minutemill.functions import fields
from minutemill.functions.numbers import parse_truncated_long

_ABSENT, _END, _CORRUPT = (
    prefix + secrets.token_hex(8) for prefix in ("absent_", "end_", "corrupt_")
)
_WHITESPACE = r"[ \t\r\n]*+"
_MEMBERS = rf'(?s)\A{_WHITESPACE}\{{{_WHITESPACE}(".*)\}}{_WHITESPACE}\z'
_EMPTY_OBJECT = rf"\A{_WHITESPACE}\{{{_WHITESPACE}\}}{_WHITESPACE}\z"
# Captures the text before the next unquoted number, and the number itself.
_UP_TO_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)([0-9.eE+-]++)'
# Matches the opening quote of a string value that starts like another JSON type.
# A closing quote is never followed by these characters.
_AMBIGUOUS_OPENING = rf':{_WHITESPACE}"(?=[-0-9\[{{tf\\])'
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT,
}


def evaluate_once(df: DataFrame, name: str, column: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse it instead of recomputing it.

    Predicate pushdown inlines a regular column's expression into every filter, but Spark never
    pushes a filter below the generator that produces the column.
    """
    return df.withColumn(name, column).withColumn(name, explode(array(name)))


def payload_digest() -> Column:
    """Return the payload's SHA-256 as ``digest``, to shuffle and store instead of the full text."""
    return unhex(sha2("payload", 256)).alias("digest")


def project_fields(
    logs: DataFrame,
    text_fields: Sequence[str] = (),
    measures: Sequence[str] = (),
    tracked: Sequence[str] = (),
) -> DataFrame:
    """Add the columns read by ``functions.fields``. Non-object payloads yield null fields.

    Keys are case-sensitive and top-level; duplicate keys resolve to the last value. ``tracked``
    fields are text fields with a presence flag and the same numeric precision as measures.
    """
    return _project(logs, _with_sentinels(tracked), text_fields, measures, tracked)


def project_typed_fields(logs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like :func:`project_fields`, but each field's text also encodes its JSON type."""
    return _project(logs, _mark_string_values(_with_sentinels()), keys, (), ())


def discover_fields(logs: DataFrame, typed: bool = False) -> DataFrame:
    """Return the logs that are JSON objects, with all fields as strings in the ``entries`` map."""
    marked_json = _mark_string_values(_with_sentinels()) if typed else _with_sentinels()
    # Only a struct schema can report a corrupt record, so parse the map as a struct field.
    wrapped_json = concat(lit('{"entries":'), marked_json, lit("}"))
    parsed = _parse(
        logs,
        wrapped_json,
        {"entries": MapType(StringType(), StringType())},
        ["entries"],
    )
    objects = parsed.filter(col(_CORRUPT).isNull() & map_contains_key("entries", _END))
    return evaluate_once(
        objects.drop(_CORRUPT), "entries", _clean_entries(col("entries"))
    )


def _project(
    logs: DataFrame,
    marked_json: Column,
    text_fields: Sequence[str],
    measures: Sequence[str],
    tracked: Sequence[str],
) -> DataFrame:
    field_types = dict.fromkeys([*text_fields, *measures, *tracked], StringType())
    output_names = [*map(fields.column_name, field_types), _END]
    exact_keys = list(dict.fromkeys([*measures, *tracked]))
    parsed = _parse(
        logs, marked_json, field_types | {_END: BooleanType()}, output_names, exact_keys
    )

    is_object = col(_END).isNotNull() & col(_CORRUPT).isNull()
    columns = {fields.IS_OBJECT: is_object}
    for key in field_types:
        is_present = is_object
        if key in tracked:
            is_present = is_present & ~fields.text(key).eqNullSafe(_ABSENT)
            columns[fields.column_name(key, "has")] = is_present
        columns[fields.column_name(key)] = when(is_present, fields.text(key))
    measure_columns = {
        fields.column_name(key, "measure"): parse_truncated_long(fields.text(key))
        for key in measures
    }
    return parsed.withColumns(columns).withColumns(measure_columns).drop(_END, _CORRUPT)


def _parse(
    logs: DataFrame,
    json_text: Column,
    field_types: Mapping[str, DataType],
    output_names: Sequence[str],
    exact_keys: Sequence[str] = (),
) -> DataFrame:
    """Parse the fields in ``field_types`` from ``json_text`` into the columns ``output_names``."""
    schema = StructType([StructField(*field) for field in field_types.items()]).add(
        _CORRUPT, "string"
    )
    output_schema = StructType(
        list(map(StructField, output_names, field_types.values()))
    ).add(_CORRUPT, "string")
    parsed = logs.withColumn(
        "_parsed", from_json(json_text, schema, _STRICT_JSON).cast(output_schema)
    )
    parsed_struct = col("_parsed")
    for key in exact_keys:
        name = fields.column_name(key)
        parsed_struct = parsed_struct.withField(
            name, _exact_number_text(key, col("_parsed")[name])
        )
    # The generator stops pushed-down filters from re-parsing the JSON, as in evaluate_once.
    return parsed.withColumn("_parsed", parsed_struct).select(
        *logs.columns, inline(array("_parsed"))
    )


def _exact_number_text(key: str, text: Column) -> Column:
    """Return the parsed ``text``, or the original digits if rounding could alter its integer part.

    The parser reads an unquoted decimal as a double, which can change the integer part only by
    rounding to a whole number. Those few logs are re-parsed with their numbers quoted.
    """
    quoted = regexp_replace("payload", _UP_TO_NUMBER, '$1"$2"')
    reparsed = from_json(quoted, StructType().add(key, "string"))[key]
    return when(text.endswith(".0") | text.contains("E"), reparsed).otherwise(text)


def _mark_string_values(json_text: Column) -> Column:
    """Prefix ambiguous JSON strings to distinguish them from other types once parsed as text."""
    return regexp_replace(json_text, _AMBIGUOUS_OPENING, rf':"\\{fields.STRING_PREFIX}')


def _with_sentinels(tracked: Sequence[str] = ()) -> Column:
    """Return the payload with sentinel fields added, or null if it is not shaped like an object."""
    payload = col("payload")
    prefix = "{" + "".join(f'{json.dumps(key)}:"{_ABSENT}",' for key in tracked)
    suffix = f'"{_END}":true}}'

    def wrap_members(members: Column) -> Column:
        return concat(lit(prefix), members, lit("," + suffix))

    # Fast path for nearly all logs: slicing off the braces as bytes is much cheaper than a regex.
    inner_bytes = substr(payload.cast("binary"), lit(2), octet_length(payload) - 2)
    return (
        when(
            payload.startswith('{"') & payload.endswith("}"),
            wrap_members(inner_bytes.cast("string")),
        )
        .when(
            payload.rlike(_MEMBERS), wrap_members(regexp_extract(payload, _MEMBERS, 1))
        )
        .when(payload.rlike(_EMPTY_OBJECT), prefix + suffix)
    )


def _clean_entries(entries: Column) -> Column:
    """Drop the end sentinel from the parsed map and deduplicate keys, keeping the last entry."""
    keys, values = (
        F.slice(extract(entries), 1, size(entries) - 1)
        for extract in (map_keys, map_values)
    )
    deduplicated = F.filter(
        reverse(arrays_zip(keys.alias("key"), values.alias("value"))),
        lambda entry, index: array_position(reverse(keys), entry["key"]) == index + 1,
    )
    has_duplicates = size(array_distinct(keys)) < size(keys)
    return when(has_duplicates, map_from_entries(deduplicated)).otherwise(
        map_from_arrays(keys, values)
    )
