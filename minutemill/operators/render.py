"""Serialize points for the sinks and parse line protocol back into points."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan, lit

from minutemill.functions import line_protocol, series
from minutemill.operators.changelog import latest_by_key
from minutemill.operators.payloads import evaluate_once

LINE_KEY = ("line_head", "time_ns")


def point_id(tags: Column | None = None) -> Column:
    """Build a point's document ID using ``tags``, which defaults to the ``tags`` column."""
    series_key = series.format_series_key(
        col("measurement"), col("tags") if tags is None else tags
    )
    return series.document_id(series_key, col("window_start"))


def split_invalid_points(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into valid points and NaN points, which a database would reject, with a ``reason``."""
    invalid_points = points.filter(isnan("value_double")).withColumn(
        "reason", lit("not_a_number")
    )
    return points.filter(~isnan("value_double")), invalid_points


def render(points: DataFrame) -> DataFrame:
    """Add each point's line protocol text and search document.

    Adds ``line_head``, ``time_ns``, ``line``, ``series``, ``doc`` and, if not already present,
    ``doc_id``. Spark prunes unused columns, so only those that are read are computed.
    """
    measurement = col("measurement")
    tags = col("tags")
    timestamp = col("window_start")
    value_text = series.format_json_number(col("value_long"), col("value_double"))
    return points.withColumns(
        {
            "line_head": line_protocol.line_head(measurement, tags),
            "time_ns": line_protocol.epoch_nanos(timestamp).try_cast("long"),
            "series": series.format_series_key(measurement, tags),
            "doc": series.document_json(measurement, tags, value_text, timestamp),
            "doc_id": col("doc_id") if "doc_id" in points.columns else point_id(),
        }
    ).withColumn(
        "line", line_protocol.line_text(col("line_head"), value_text, timestamp)
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into ``line_head``, ``number`` and ``time_ns``, all null if malformed."""
    parsed = evaluate_once(lines, "parts", line_protocol.parse_line(col("line_text")))
    return parsed.select(*lines.columns, "parts.*")


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the rows whose ``line_text`` is not valid line protocol."""
    return lines.filter(line_protocol.parse_line(col("line_text")).isNull())


def current_lines(lines: DataFrame) -> DataFrame:
    """Keep the latest valid line per line head and timestamp, as a time-series database would."""
    return latest_by_key(
        parse_lines(lines).filter(col("line_head").isNotNull()), LINE_KEY
    )


def points_from_lines(lines: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Convert the deduplicated lines to a typed table with a column for each of ``tags``."""
    line_head = col("line_head")
    return current_lines(lines).select(
        "seq",
        line_protocol.extract_measurement(line_head).alias("measurement"),
        *(line_protocol.extract_tag(line_head, name).alias(name) for name in tags),
        "time_ns",
        col("number").cast("double").alias("point_value"),
    )
