"""The export job: enriches stored points and writes them to the configured sinks."""

import logging
import time
from collections.abc import Callable, Mapping
from datetime import datetime, timedelta
from functools import cached_property, partial
from math import ceil
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit
from pyspark.sql.streaming import StreamingQuery

from minutemill.functions.clock import (
    Clock,
    floor_div,
    floor_datetime,
    to_micros,
    micros_between,
    wall_clock,
)
from minutemill.operators.aggregate import VALUE_COLUMNS
from minutemill.operators.enrich import enrich_declared
from minutemill.operators.points import is_metric
from minutemill.operators.render import point_id, render, split_invalid_points
from minutemill.session import run_concurrently
from minutemill.sinks.remote import (
    DeliveryConfig,
    search_index_sink,
    series_database_sink,
)
from minutemill.sinks.tables import TableSink, document_table, line_table
from minutemill.sources.stores import POINT_KEY, MetricStore
from minutemill.spec import Spec, Timing
from minutemill.storage.files import SharedFolder
from minutemill.storage.keyed import KeyedTable
from minutemill.storage.versioned import TransactionId, VersionedTable
from minutemill.storage.workspace import cached
from minutemill.streaming import runner

log = logging.getLogger(__name__)

ChunkCounts = dict[tuple[str, int], int]

SINK_COLUMNS = (
    "measurement",
    "window_start",
    *VALUE_COLUMNS,
    "seq",
    "line_head",
    "line",
    "doc_id",
    "doc",
)
_FAILURE_SCHEMA = "tick timestamp, sink string, cause string"


class Sink(Protocol):
    """A destination for rows of ``SINK_COLUMNS`` plus ``chunk_id``, which is null outside a backfill.

    Points are upserted, so exports are idempotent.
    """

    def write(self, rendered: DataFrame) -> int:
        """Write the points and return the number written."""


def configured_sinks(
    spark: SparkSession, spec: Spec, delivery: DeliveryConfig = DeliveryConfig()
) -> dict[str, Sink]:
    """Build the sinks configured in ``spec``, keyed by name. The result may be empty."""
    sinks: dict[str, Sink] = {}
    if spec.series_database:
        sinks["series_database"] = series_database_sink(spec.series_database, delivery)
    if spec.search_index:
        sinks["search_index"] = search_index_sink(spec.search_index, delivery)
    if spec.line_table:
        sinks["line_table"] = line_table(spark, spec)
    if spec.document_table:
        sinks["document_table"] = document_table(spark, spec)
    return sinks


def chunk_count(timing: Timing) -> int:
    """Return the number of chunks in a backfill."""
    return ceil(timing.backfill_horizon / timing.backfill_chunk)


def chunk_id(now: datetime, timing: Timing) -> Column:
    """Return a point's backfill chunk (0 is newest). The oldest window is clamped to the last chunk."""
    age_micros = micros_between("window_start", lit(floor_datetime(now, timing.window)))
    chunk_index = floor_div(age_micros, to_micros(timing.backfill_chunk))
    return least(chunk_index, lit(chunk_count(timing) - 1)).cast("int")


class Exporter:
    """Exports the metrics of ``spec`` from ``store``, enriched with the current lookup values."""

    def __init__(
        self,
        spark: SparkSession,
        spec: Spec,
        store: MetricStore,
        sinks: Mapping[str, Sink] | None = None,
    ):
        self.sinks = configured_sinks(spark, spec) if sinks is None else sinks
        self._spark = spark
        self._spec = spec.validated()
        self._store = store

    @cached_property
    def failed_ticks(self) -> VersionedTable:
        """Table with the ``tick``, ``sink`` and ``cause`` of each failed periodic export."""
        return VersionedTable(
            self._spark, self._spec.state_folder("failures"), schema=_FAILURE_SCHEMA
        )

    @cached_property
    def set_aside(self) -> KeyedTable:
        """Dead-letter table of points that no database would accept, each with a ``reason``."""
        return KeyedTable(
            self._spark, self._spec.state_folder("unfit_points"), ["doc_id"]
        )

    def export(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> dict[str, int]:
        """Write the same snapshot of a window range to every sink; return point counts per sink."""
        return self._export(start, end, lambda sink, rendered: sink.write(rendered))

    def export_trailing(self, now: datetime) -> dict[str, int]:
        """Export the windows in the lookback period before ``now``, including the open window."""
        return self.export(
            *self._windows_before(now, self._spec.timing.export_lookback)
        )

    def tick(self, now: datetime) -> None:
        """Run one trailing export of the periodic job, tolerating sink failures.

        Failures are recorded, and later ticks retry the points that are still within the lookback.
        """
        window_bounds = self._windows_before(now, self._spec.timing.export_lookback)
        failures = [
            (now, name, f"{type(result).__name__}: {result}")
            for name, result in self._export(*window_bounds, _try_write).items()
            if isinstance(result, Exception)
        ]
        for failure in failures:
            log.warning("the export of %s did not reach %s: %s", *failure)
        if failures:
            self.failed_ticks.append(
                self._spark.createDataFrame(failures, _FAILURE_SCHEMA)
            )
            self.failed_ticks.tidy()

    def run(
        self,
        clock: Clock = wall_clock(),
        sleep: Callable[[float], None] = time.sleep,
        until: datetime | None = None,
    ) -> None:
        """Tick once per export period, even without new revisions, up to ``until`` or indefinitely."""
        period = self._spec.timing.export_period
        while until is None or clock() <= until:
            self.tick(now := clock())
            sleep(
                max((floor_datetime(now, period) + period - clock()).total_seconds(), 0)
            )

    def start(self, clock: Clock = wall_clock()) -> StreamingQuery:
        """Like :meth:`run`, but as a background streaming query that runs until stopped."""
        checkpoint = self._spec.state_folder("exporter")
        period = self._spec.timing.export_period
        return runner.run_periodically(
            self._spark, lambda: self.tick(clock()), checkpoint, period
        )

    def backfill(
        self,
        now: datetime,
        chunks_at_once: int | None = None,
        state_dir: str | None = None,
    ) -> ChunkCounts:
        """Export the backfill horizon before ``now``; return point counts per metric and chunk.

        A single scan stages the lines and documents of all chunks, which are then written newest
        first, ``chunks_at_once`` at a time. By default, database sinks get one chunk per write and
        table sinks, which commit atomically, get all chunks in one job. Completion markers are saved
        in ``state_dir`` (named after ``now`` by default), so a rerun resumes at each sink's first
        unfinished chunk.
        """
        timing = self._spec.timing
        start, end = self._windows_before(now, timing.backfill_horizon)
        state_dir = (
            state_dir or f"{self._spec.state_folder('backfill')}/{end:%Y%m%dT%H%M}"
        )
        snapshot = VersionedTable(self._spark, f"{state_dir}/snapshot", ["chunk_id"])
        points = self._enriched(start, end)
        chunks = render(points).select(
            *SINK_COLUMNS, chunk_id(now, timing).alias("chunk_id")
        )
        snapshot.append(chunks, TransactionId("snapshot"))

        staged = self._only_fit(snapshot.read())
        marker_dir = SharedFolder(self._spark, f"{state_dir}/finished")

        def backfill_sink(name: str, sink: Sink) -> None:
            markers = marker_dir.matching(f"{name}-chunks-*")
            num_chunks = chunk_count(timing)
            resume_at = max(
                (int(marker.rpartition("-")[2]) + 1 for marker in markers), default=0
            )
            step = chunks_at_once or (num_chunks if isinstance(sink, TableSink) else 1)
            for first in range(resume_at, num_chunks, step):
                last = first + step - 1
                num_written = sink.write(
                    staged.filter(col("chunk_id").between(first, last))
                )
                marker_dir.publish_text(
                    marker := f"{name}-chunks-{first}-to-{last}", str(num_written)
                )
                log.info("backfill wrote %d points: %s", num_written, marker)

        run_concurrently(
            self._spark, *(partial(backfill_sink, *item) for item in self.sinks.items())
        )
        count_rows = sorted(staged.groupBy("measurement", "chunk_id").count().collect())
        counts = {
            (measurement, chunk): count for measurement, chunk, count in count_rows
        }
        log.info("backfill points per metric and chunk: %s", counts)
        return counts

    def _export(
        self, start: datetime | None, end: datetime | None, write_fn: Callable
    ) -> dict:
        """Return each sink's ``write_fn`` result. Runs concurrently so a slow sink can't block others."""
        with cached(self._enriched(start, end)) as points:
            null_chunk_id = lit(None).cast("int").alias("chunk_id")
            rendered = self._only_fit(
                render(points).select(*SINK_COLUMNS, null_chunk_id)
            )
            writes = (partial(write_fn, sink, rendered) for sink in self.sinks.values())
            results = dict(zip(self.sinks, run_concurrently(self._spark, *writes)))
        log.info(
            "exported %s to %s: %s",
            start or "the first window",
            end or "the last",
            results,
        )
        return results

    def _only_fit(self, rendered: DataFrame) -> DataFrame:
        valid, invalid = split_invalid_points(rendered)
        if (
            any(metric.action == "mean" for metric in self._spec.metrics)
            and not invalid.isEmpty()
        ):
            self.set_aside.upsert(invalid)
        return valid

    def _windows_before(
        self, now: datetime, lookback: timedelta
    ) -> tuple[datetime, datetime]:
        window = self._spec.timing.window
        return floor_datetime(now - lookback, window), floor_datetime(now, window)

    def _enriched(self, start: datetime | None, end: datetime | None) -> DataFrame:
        points = self._store.points(start, end).filter(is_metric(*self._spec.metrics))
        points = points.select(*POINT_KEY, *VALUE_COLUMNS, "seq")
        if self._spec.stable_ids:
            points = points.withColumn("doc_id", point_id())
        return enrich_declared(points, self._store.mappings(), self._spec)


def _try_write(sink: Sink, rendered: DataFrame) -> int | Exception:
    try:
        return sink.write(rendered)
    except Exception as error:
        return error
