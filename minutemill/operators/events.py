"""Parse logs into events. A log is an event if it is a JSON object with a valid timestamp."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    map_from_arrays,
    timestamp_micros,
    to_json,
    try_multiply,
    unix_micros,
    when,
)

from minutemill.functions import fields
from minutemill.functions.clock import (
    EPOCH,
    format_interval,
    to_micros,
    micros_between,
    parse_iso,
)
from minutemill.functions.numbers import parse_scaled_long, parse_truncated_long
from minutemill.operators.payloads import evaluate_once, project_fields
from minutemill.spec import UNIT_MICROS, AcceptancePolicy, Spec, TimeRule

_MAX_EPOCH_MICROS = to_micros(datetime.max.replace(tzinfo=UTC) - EPOCH)


def event_time_micros(
    has_epoch: Column, epoch: Column, iso_text: Column, rule: TimeRule
) -> Column:
    """Parse epoch microseconds from ``epoch`` if the log has that field, else from ``iso_text``."""
    if rule.epoch_unit == "s":
        epoch_micros = parse_scaled_long(epoch, 6)
    else:
        epoch_micros = try_multiply(
            parse_truncated_long(epoch), lit(UNIT_MICROS[rule.epoch_unit])
        )
    return when(has_epoch, epoch_micros).otherwise(unix_micros(parse_iso(iso_text)))


def with_event_time(logs: DataFrame, epoch_micros: Column) -> DataFrame:
    """Add ``event_time`` from :func:`event_time_micros`; null outside the years 1970 to 9999."""
    is_valid = col("event_time").between(0, _MAX_EPOCH_MICROS)
    return evaluate_once(logs, "event_time", epoch_micros).withColumn(
        "event_time", when(is_valid, timestamp_micros("event_time"))
    )


def parse_logs(
    logs: DataFrame,
    text_fields: Sequence[str] = (),
    measures: Sequence[str] = (),
    rule: TimeRule = TimeRule(),
) -> DataFrame:
    """Parse each log's fields and ``event_time``, recording the time's source in ``time_field``."""
    epoch_key = rule.epoch_field
    iso_key = rule.text_field
    parsed = project_fields(logs, text_fields, measures, tracked=[epoch_key, iso_key])
    time_field = when(fields.exists(epoch_key), epoch_key).when(
        fields.exists(iso_key), iso_key
    )
    epoch_micros = event_time_micros(
        fields.exists(epoch_key), fields.text(epoch_key), fields.text(iso_key), rule
    )
    temp_cols = (
        fields.column_name(key)
        for key in (epoch_key, iso_key, *measures)
        if key not in text_fields
    )
    return (
        with_event_time(parsed, epoch_micros)
        .withColumn("time_field", time_field)
        .drop(*temp_cols)
    )


def _declared_fields(spec: Spec) -> tuple[list[str], list[str]]:
    metrics = spec.usable_metrics
    text_fields = [tag for metric in metrics for tag in metric.tags]
    text_fields += [
        key for lookup in spec.lookups for key in (lookup.key, lookup.value)
    ]
    return text_fields, [
        metric.measure for metric in metrics if metric.measure is not None
    ]


def parse_declared_fields(logs: DataFrame, spec: Spec) -> DataFrame:
    """Run :func:`parse_logs` for the fields used by the spec's metrics and lookups."""
    return parse_logs(logs, *_declared_fields(spec), spec.time_rule)


def minimal_payload(spec: Spec) -> Column:
    """Serialize only the declared fields and timestamp to JSON that parses to the same event."""
    rule, (text_fields, measures) = spec.time_rule, _declared_fields(spec)
    exponent = f"e-{len(str(UNIT_MICROS[rule.epoch_unit])) - 1}"
    payload = {rule.epoch_field: concat(unix_micros("event_time"), lit(exponent))}
    payload |= {key: fields.measure(key).cast("string") for key in measures}
    payload |= {key: fields.text(key) for key in text_fields}
    return to_json(map_from_arrays(lit(list(payload)), array(*payload.values())))


def filter_valid_events(parsed: DataFrame) -> DataFrame:
    """Keep the parsed logs that have a valid ``event_time``."""
    return parsed.filter(col("event_time").isNotNull())


def typed_columns(
    text_fields: Sequence[str], measures: Sequence[str] = ()
) -> list[Column]:
    """Return parsed fields as columns aliased to their field names."""
    return [
        *(fields.text(key).alias(key) for key in text_fields),
        *(fields.measure(key).alias(key) for key in measures),
    ]


def time_reject_reason(policy: AcceptancePolicy) -> Column:
    """Return ``too_late`` or ``too_early`` if the arrival delay is out of bounds, otherwise null."""
    delay = micros_between("event_time", "arrived_at")
    return when(delay > to_micros(policy.max_lateness), "too_late").when(
        delay < -to_micros(policy.max_lead), "too_early"
    )


def is_accepted(policy: AcceptancePolicy) -> Column:
    """Return whether a row has a valid ``event_time`` and an arrival delay within bounds."""
    return col("event_time").isNotNull() & time_reject_reason(policy).isNull()


def accepted_events(df: DataFrame, policy: AcceptancePolicy) -> DataFrame:
    """Keep accepted events, with a watermark that evicts state only once none can update it."""
    accepted = df.filter(is_accepted(policy))
    return accepted.withWatermark("event_time", format_interval(policy.watermark_delay))
