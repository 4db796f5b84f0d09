"""Streaming metric aggregation with deduplication, for feeds with at-least-once delivery."""

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window
from pyspark.sql.streaming import StreamingQuery

from minutemill.functions.clock import MINUTE, format_interval
from minutemill.operators.aggregate import metric_input_rows, metric_value
from minutemill.operators.events import (
    is_accepted,
    filter_valid_events,
    parse_logs,
    typed_columns,
)
from minutemill.operators.payloads import payload_digest
from minutemill.spec import AcceptancePolicy, Metric, TimeRule
from minutemill.streaming import runner
from minutemill.streaming.publisher import WindowPublisher


class DeduplicatedMetric(WindowPublisher):
    """Publishes revisions of ``metric`` computed from logs deduplicated by payload.

    Duplicates share an event time, so deduplication state can be evicted along with the window:
    any duplicate arriving after that is rejected as too late.
    """

    def __init__(
        self,
        spark: SparkSession,
        home: str,
        metric: Metric,
        acceptance: AcceptancePolicy = AcceptancePolicy(),
        time_rule: TimeRule = TimeRule(),
    ):
        super().__init__(spark, home, metric.tags, acceptance)
        self._metric = metric
        self._time_rule = time_rule

    def start(self, logs: DataFrame, every: timedelta | None = None) -> StreamingQuery:
        """Start aggregating. The state store holds both deduplication keys and open windows."""
        metric = self._metric
        measures = [] if metric.measure is None else [metric.measure]
        arrival_cols = ["seq", "arrived_at"]
        metric_cols = typed_columns(metric.tags, measures)
        events = filter_valid_events(
            parse_logs(logs, metric.tags, measures, self._time_rule)
        )
        events = events.select(
            *arrival_cols, payload_digest(), "event_time", *metric_cols
        )
        inputs = runner.with_reusable_exchange(
            metric_input_rows(events, metric).drop("window_start"), "seq"
        )
        samples = inputs.filter(is_accepted(self._acceptance)).drop(
            *arrival_cols, *measures
        )
        windows = (
            _deduplicate_within_batches(samples)
            .withWatermark(
                "event_time", format_interval(self._acceptance.watermark_delay)
            )
            .dropDuplicates(["digest", "event_time"])
            .groupBy(window("event_time", format_interval(MINUTE)), *metric.tags)
            .agg(F.sum("amount").alias("total"), count("*").alias("events"))
            .select(
                *metric.tags,
                col("window.start").alias("window_start"),
                metric_value(metric)
            )
        )
        return self._start(windows, inputs, col("event_time"), every)


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, before any shuffle.

    Streaming ``dropDuplicates`` has no map-side partial aggregation, so a producer stuck resending
    one log would otherwise cause skew, with every duplicate shuffled to the same task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema.toNullable())
