"""Reconciliation checks between the metric store and its two sinks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    timestamp_micros,
    when,
)

from minutemill import cdn
from minutemill.functions.clock import HOUR, floor_div, floor_time
from minutemill.functions.line_protocol import (
    epoch_nanos,
    extract_measurement,
    line_head,
)
from minutemill.functions.numbers import parse_exact_long
from minutemill.functions.series import tag_map
from minutemill.operators.aggregate import VALUE_COLUMNS
from minutemill.operators.changelog import is_tombstone, masked_value_columns
from minutemill.operators.points import is_metric
from minutemill.operators.render import LINE_KEY, parse_lines
from minutemill.spec import Metric


def find_index_mismatches(revisions: DataFrame, documents: DataFrame) -> DataFrame:
    """Return points whose index entry is ``missing``, ``doubled``, ``outdated`` or an ``orphan``.

    Revisions and documents are unioned and grouped, which compacts the changelog and matches the
    two sides in a single shuffle.
    """
    indexed = documents.withColumns(masked_value_columns(cdn.STANDARD.metrics)).select(
        *cdn.POINT,
        lit(True).alias("is_document"),
        *(col(name).alias(f"indexed_{name}") for name in VALUE_COLUMNS),
    )
    points = (
        revisions.unionByName(indexed, allowMissingColumns=True)
        .groupBy(*cdn.POINT)
        .agg(
            count("is_document").alias("documents"),
            *(max_by(name, "seq").alias(name) for name in VALUE_COLUMNS),
            *(
                F.max(f"indexed_{name}").alias(f"indexed_{name}")
                for name in VALUE_COLUMNS
            ),
        )
    )
    doc_count = col("documents")
    long_matches, double_matches = (
        col(name).eqNullSafe(col(f"indexed_{name}")) for name in VALUE_COLUMNS
    )
    mismatch_type = (
        when(is_tombstone(), when(doc_count > 0, "orphan"))
        .when(doc_count == 0, "missing")
        .when(doc_count > 1, "doubled")
        .when(~(long_matches & double_matches), "outdated")
    )
    return points.select(
        *cdn.POINT, mismatch_type.alias("problem"), doc_count, *VALUE_COLUMNS
    ).dropna(subset="problem")


def sink_agreement(
    lines: DataFrame, documents: DataFrame, metrics: Sequence[Metric]
) -> DataFrame:
    """Count entries that match, differ or exist in only one sink, per hour and count or sum metric."""
    measurement = extract_measurement(col("line_head")).alias("measurement")
    line_entries = (
        parse_lines(lines)
        .select(
            measurement,
            *LINE_KEY,
            "seq",
            parse_exact_long(col("number")).alias("value_long"),
        )
        .filter(is_metric(*metrics))
    )
    document_entries = documents.filter(is_metric(*metrics)).select(
        "measurement",
        line_head(col("measurement"), tag_map(cdn.ENRICHED_TAGS)).alias("line_head"),
        epoch_nanos(col("window_start")).alias("time_ns"),
        struct("indexed_at", "doc_id").alias("recency"),
        "value_long",
    )
    entries = (
        line_entries.unionByName(document_entries, allowMissingColumns=True)
        .groupBy("measurement", *LINE_KEY)
        .agg(
            (count("seq") > 0).alias("in_lines"),
            (count("recency") > 0).alias("in_documents"),
            (max_by("value_long", "seq") == max_by("value_long", "recency")).alias(
                "equal"
            ),
        )
    )
    in_lines = col("in_lines")
    in_documents = col("in_documents")
    values_match = coalesce("equal", lit(False))
    timestamp = timestamp_micros(floor_div(col("time_ns"), 1000))
    return entries.groupBy(
        "measurement", floor_time(timestamp, HOUR).alias("hour_start")
    ).agg(
        count_if(values_match).alias("agreeing"),
        count_if(in_lines & in_documents & ~values_match).alias("differing"),
        count_if(~in_documents).alias("only_lines"),
        count_if(~in_lines).alias("only_documents"),
    )
