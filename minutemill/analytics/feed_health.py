"""Data quality reports on the raw feed: rates, lateness, fields, duplicates and spec coverage."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    posexplode_outer,
    struct,
    unix_millis,
    when,
    zeroifnull,
)

from minutemill.functions import fields
from minutemill.functions.clock import (
    DAY,
    MINUTE,
    floor_time,
    to_micros,
    tick_number,
    utc_date,
)
from minutemill.functions.literals import typed_literal
from minutemill.functions.numbers import sum_or_zero, sum_where
from minutemill.operators.aggregate import declared_series
from minutemill.operators.counters import METER_TICK, with_rate
from minutemill.operators.events import (
    filter_valid_events,
    parse_declared_fields,
    parse_logs,
)
from minutemill.operators.joins import null_safe_join
from minutemill.operators.payloads import discover_fields, payload_digest
from minutemill.operators.rejects import metric_reject_reason
from minutemill.operators.routing import forwarding_decisions, meter_name
from minutemill.spec import Metric, Spec, TimeRule
from minutemill.storage.workspace import materialize

# Inclusive upper bound of each delay bucket.
_DELAY_BUCKETS = {"within_1m": MINUTE, "within_10m": 10 * MINUTE, "within_24h": DAY}


def route_rates(logs: DataFrame, contains: Mapping[str, str]) -> DataFrame:
    """Compute exponentially weighted messages per second processed and dropped by the pre-filter.

    Returns one row per meter and non-empty tick; empty ticks only decay the rate.
    """
    tick_counts = (
        forwarding_decisions(logs, contains)
        .groupBy(meter_name(), floor_time("arrived_at", METER_TICK).alias("tick_start"))
        .agg(count("*").alias("messages"))
    )
    return with_rate(tick_counts, ["meter"], tick_number("tick_start", METER_TICK))


def lateness_profile(logs: DataFrame, rule: TimeRule = TimeRule()) -> DataFrame:
    """Return event counts by delay bucket, and the min and max delay, per shipper and day."""
    delay = col("delay_ms")
    bucket_counts = [count_if(delay < 0).alias("ahead")]
    lower_ms = 0
    for name, max_delay in _DELAY_BUCKETS.items():
        upper_ms = to_micros(max_delay) // 1000
        bucket_counts.append(count_if(delay.between(lower_ms, upper_ms)).alias(name))
        lower_ms = upper_ms + 1
    return (
        filter_valid_events(parse_logs(logs, rule=rule))
        .withColumn("delay_ms", unix_millis("arrived_at") - unix_millis("event_time"))
        .groupBy("shipper", utc_date("arrived_at").alias("arrival_date"))
        .agg(
            count("*").alias("event_count"),
            *bucket_counts,
            count_if(delay >= lower_ms).alias("beyond_24h"),
            F.min(delay).alias("min_delay_ms"),
            F.max(delay).alias("max_delay_ms"),
        )
    )


def field_profile(logs: DataFrame) -> DataFrame:
    """Return daily counts per field name and JSON type, and the share of objects containing each."""
    entries = discover_fields(logs, typed=True).select(
        utc_date("arrived_at").alias("arrival_date"),
        posexplode_outer("entries").alias("position", "field_name", "value"),
    )
    # Count each object once: on its first entry, or on the null row emitted for an empty object.
    is_first_entry = zeroifnull("position") == 0
    json_type = fields.json_type(col("value")).alias("json_type")
    counts = materialize(
        entries.groupBy("arrival_date", "field_name", json_type).agg(
            count("*").alias("occurrences"), count_if(is_first_entry).alias("objects")
        )
    )
    object_counts = counts.groupBy("arrival_date").agg(
        F.sum("objects").alias("objects")
    )
    field_counts = counts.filter(col("field_name").isNotNull()).drop("objects")
    return (
        null_safe_join(field_counts, object_counts, ["arrival_date"])
        .withColumn("share", col("occurrences") / col("objects"))
        .drop("objects")
    )


def resend_audit(
    logs: DataFrame, bytes_field: str = "b", rule: TimeRule = TimeRule()
) -> DataFrame:
    """Count events that duplicate an earlier payload, and their bytes, per shipper and day.

    Duplicates are pre-aggregated by shipper and day before the window finds the first occurrence,
    so even a heavily duplicated payload contributes only a few rows.
    """
    group_keys = ["shipper", "arrival_date"]
    payload_counts = (
        filter_valid_events(parse_logs(logs, measures=[bytes_field], rule=rule))
        .withColumns(
            {
                "arrival_date": utc_date("arrived_at"),
                "bytes": fields.measure(bytes_field),
            }
        )
        .groupBy(payload_digest(), "bytes", *group_keys)
        .agg(count("*").alias("copies"), F.min("seq").alias("seq"))
    )
    has_original = col("seq") == F.min("seq").over(Window.partitionBy("digest"))
    return (
        payload_counts.withColumn("resends", col("copies") - has_original.cast("int"))
        .groupBy(*group_keys)
        .agg(
            F.sum("copies").alias("event_count"),
            F.sum("resends").alias("resends"),
            sum_or_zero(col("resends") * col("bytes")).alias("surplus_bytes"),
        )
    )


def spec_coverage(logs: DataFrame, spec: Spec) -> DataFrame:
    """Report each declared metric's usability, rejected event counts and output cardinality."""
    declared_metrics = [
        {
            "metric_name": metric.name,
            "usable": metric.problem is None,
            "unknown_lookups": len(spec.unknown_lookups(metric)),
        }
        for metric in spec.metrics
    ]
    schema = "array<struct<metric_name string, usable boolean, unknown_lookups int>>"
    report = logs.sparkSession.range(1).select(
        inline(typed_literal(declared_metrics, schema))
    )
    counts = _metric_counts(logs, Spec(spec.usable_metrics, time_rule=spec.time_rule))
    return report.join(counts, "metric_name", "left").withColumns(
        {name: when(col("usable"), zeroifnull(name)) for name in counts.columns[1:]}
    )


def _metric_counts(logs: DataFrame, spec: Spec) -> DataFrame:
    def build_outcome(metric: Metric) -> Column:
        return struct(
            lit(metric.name).alias("metric_name"),
            metric_reject_reason(metric).alias("reason"),
            declared_series(metric).alias("series"),
        )

    outcomes = array(*map(build_outcome, spec.metrics)).cast(
        "array<struct<metric_name string, reason string, series string>>"
    )
    reason = col("reason")
    is_accepted = col("reason").isNull()
    return (
        filter_valid_events(parse_declared_fields(logs, spec))
        .select(
            inline(outcomes),
            floor_time("event_time", spec.timing.window).alias("window"),
        )
        .withColumns(
            {name: when(is_accepted, col(name)) for name in ("series", "window")}
        )
        .groupBy("metric_name", "reason", "series", "window")
        .agg(count("*").alias("events"))
        .groupBy("metric_name")
        .agg(
            sum_where(reason == "missing_tag", "events").alias("missing_tag"),
            sum_where(reason == "bad_measure", "events").alias("bad_measure"),
            sum_where(is_accepted, "events").alias("fed"),
            count_distinct("series").alias("series_count"),
            count_if(is_accepted).alias("points"),
        )
    )
