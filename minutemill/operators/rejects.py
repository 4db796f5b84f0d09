"""Validate logs and report reject reasons. Bad records become reject rows and never fail a job."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from minutemill.functions import fields
from minutemill.functions.clock import floor_time, shift_time
from minutemill.operators.aggregate import has_tags
from minutemill.operators.events import is_accepted, minimal_payload, time_reject_reason
from minutemill.spec import AcceptancePolicy, Lookup, Metric, Spec

LAGGING = "lagging"


def metric_reject_reason(metric: Metric) -> Column:
    """Return ``missing_tag`` or ``bad_measure``, or null if the event is valid for ``metric``."""
    reason = when(~has_tags(metric), "missing_tag")
    if metric.measure is None:
        return reason
    return reason.when(fields.measure(metric.measure).isNull(), "bad_measure")


def _lookup_reject_reason(lookup: Lookup) -> Column:
    return when(fields.text(lookup.key).isNull(), "missing_key").when(
        fields.text(lookup.value).isNull(), "missing_value"
    )


def _check_result(stage: str, name: str, reason: Column) -> Column:
    return struct(
        lit(stage).alias("stage"), lit(name).alias("check_name"), reason.alias("reason")
    )


def failed_log_check(acceptance: AcceptancePolicy | None = None) -> Column:
    """Return a log's first failed parse or time check as a struct, or null if all pass."""
    time_reason = when(col("time_field").isNull(), "missing_time").otherwise("bad_time")
    failed_check = when(
        ~fields.is_object(), _check_result("parse", "payload", lit("not_object"))
    ).when(col("event_time").isNull(), _check_result("time", "event_time", time_reason))
    if acceptance is None:
        return failed_check
    arrival_reason = time_reject_reason(acceptance)
    return failed_check.when(
        arrival_reason.isNotNull(), _check_result("time", "arrival", arrival_reason)
    )


def _event_checks(spec: Spec) -> list[Column]:
    metric_checks = [
        _check_result("metric", metric.name, metric_reject_reason(metric))
        for metric in spec.usable_metrics
    ]
    return metric_checks + [
        _check_result("lookup", lookup.name, _lookup_reject_reason(lookup))
        for lookup in spec.lookups
    ]


def find_rejects(
    parsed: DataFrame,
    spec: Spec,
    acceptance: AcceptancePolicy | None = None,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one row per parsed log and failed check, with the payload and ``extra_columns``.

    A log that is malformed, has no valid event time or violates the optional ``acceptance`` policy
    is rejected once. All other logs are validated separately against each metric and lookup.
    """
    log_failure = col("unusable")
    event_checks = array(*_event_checks(spec))
    checks = when(log_failure.isNotNull(), array(log_failure)).otherwise(event_checks)
    return (
        parsed.withColumn("unusable", failed_log_check(acceptance))
        .select("seq", inline(checks), "payload", *extra_columns)
        .filter(col("reason").isNotNull())
    )


def find_lagging_rejects(
    parsed: DataFrame, spec: Spec, watermark: Column, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`find_rejects`, for on-time events whose window the stream had already closed.

    These logs passed validation, so their payloads were dropped and are reconstructed here.
    """
    window_end = shift_time(
        floor_time("event_time", spec.timing.window), spec.timing.window
    )
    check = inline(array(_check_result("time", "delivery", lit(LAGGING))))
    lagging = parsed.filter(is_accepted(spec.acceptance) & (window_end <= watermark))
    return lagging.select(
        "seq", check, minimal_payload(spec).alias("payload"), *extra_columns
    )


def drop_valid_payloads(
    parsed: DataFrame, spec: Spec, acceptance: AcceptancePolicy | None = None
) -> DataFrame:
    """Null out the payloads of valid logs to save space, retaining them only for rejects."""
    reasons = (
        check["reason"]
        for check in (failed_log_check(acceptance), *_event_checks(spec))
    )
    return parsed.withColumn(
        "payload", when(coalesce(*reasons).isNotNull(), col("payload"))
    )
