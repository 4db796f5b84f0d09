"""Decodes JSON logs into a typed table so that downstream jobs do not have to parse them again."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from minutemill.functions.clock import utc_date
from minutemill.operators.events import parse_logs, typed_columns
from minutemill.operators.rejects import failed_log_check
from minutemill.spec import TimeRule
from minutemill.storage.workspace import write_table


class DecodedLogs(NamedTuple):
    """Valid events, and quarantined logs with their rejection reason and raw payload."""

    events: DataFrame
    quarantined: DataFrame


def decode_logs(
    logs: DataFrame,
    output_dir: str,
    text_fields: Sequence[str],
    measures: Sequence[str],
    time_rule: TimeRule = TimeRule(),
) -> DecodedLogs:
    """Write events by date to ``kind=event`` and invalid logs to ``kind=quarantined``.

    Both are partitions of one new table in ``output_dir``, so this takes one pass and no shuffle.
    """
    is_event = col("event_time").isNotNull()
    decoded = parse_logs(logs, text_fields, measures, time_rule).select(
        "seq",
        "event_time",
        "time_field",
        *typed_columns(text_fields, measures),
        failed_log_check()["reason"].alias("reason"),
        when(~is_event, col("payload")).alias("payload"),
        when(is_event, "event").otherwise("quarantined").alias("kind"),
        utc_date("event_time").alias("event_date"),
    )
    table = write_table(decoded, output_dir, ["kind", "event_date"])
    events, quarantined = (
        table.filter(col("kind") == kind) for kind in ("event", "quarantined")
    )
    return DecodedLogs(
        events.select("seq", "event_time", "time_field", *text_fields, *measures),
        quarantined.select("seq", "reason", "payload"),
    )
