"""Pre-filter routing: decide which logs are forwarded downstream."""

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_append, col, lit, when

from minutemill.functions import fields
from minutemill.operators.payloads import evaluate_once, project_typed_fields

INCLUDE, EXCLUDE = "include", "exclude"
_LABELS_KEY = "tags"


def route_logs(logs: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
    """Assign a route to every log, including malformed ones.

    ``route`` is ``include`` if each field in ``conditions`` contains its expected value as a
    substring or array element. ``tags`` holds the log's existing routing labels followed by the
    route. ``forwarded`` is true for logs labelled ``include`` here or by an upstream stage.
    """
    parsed = project_typed_fields(logs, [*conditions, _LABELS_KEY])
    matches = (fields.contains(key, expected) for key, expected in conditions.items())
    route = when(reduce(and_, matches, fields.is_object()), INCLUDE).otherwise(EXCLUDE)
    is_forwarded = (col("route") == INCLUDE) | fields.contains_element(
        _LABELS_KEY, INCLUDE
    )
    return evaluate_once(parsed, "route", route).select(
        *logs.columns,
        "route",
        array_append(fields.string_array(_LABELS_KEY), col("route")).alias("tags"),
        is_forwarded.alias("forwarded"),
    )


def forwarding_decisions(logs: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
    """Like :func:`route_logs`, but drop ``tags`` and retain payloads only for forwarded logs.

    A payload without escape sequences can match only if it contains the expected values verbatim,
    so a substring check avoids parsing most non-matching logs.
    """
    payload = col("payload")
    has_substrings = reduce(and_, map(payload.contains, conditions.values()), lit(True))
    may_match = has_substrings | payload.contains(INCLUDE) | payload.contains("\\")
    routed = route_logs(
        evaluate_once(logs, "payload", when(may_match, payload)), conditions
    )
    return routed.drop("tags").withColumn("payload", when(col("forwarded"), payload))


def included_logs(logs: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
    """Return the logs that match ``conditions``, unchanged and regardless of upstream labels."""
    routed = forwarding_decisions(logs, conditions)
    return routed.filter(col("route") == INCLUDE).select(*logs.columns)


def meter_name(route_column: str = "route") -> Column:
    """Map each route to its ``meter`` name: ``processed`` if included, otherwise ``dropped``."""
    return (
        when(col(route_column) == INCLUDE, "processed")
        .otherwise("dropped")
        .alias("meter")
    )
