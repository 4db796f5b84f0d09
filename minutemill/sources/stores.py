"""Stores of published metrics and lookups, read by the exporter and the reports."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from minutemill import cdn
from minutemill.functions.clock import EPOCH, Clock, to_micros
from minutemill.operators import records
from minutemill.operators.changelog import current_points, masked_value_columns
from minutemill.operators.lookups import LOOKUP_KEY, current_mappings
from minutemill.operators.points import (
    in_time_range,
    is_metric,
    date_partition_filter,
    pack_tags,
)
from minutemill.sources.feed import SEQ_TYPE
from minutemill.sources.tables import read_table
from minutemill.spec import Metric, Spec
from minutemill.storage.keyed import KeyedTable
from minutemill.storage.versioned import VersionedTable

POINT_KEY = ("measurement", "tags", "window_start")
_REVISION_SCHEMA = """
    measurement string, tags map<string, string>, window_start timestamp, total bigint,
    events bigint, value_long bigint, value_double double, recovered bigint, date date, seq bigint,
    written_at timestamp"""
_PAIR_SCHEMA = f"""
    lookup_name string, lookup_key string, lookup_value string, written_at timestamp,
    seq {SEQ_TYPE}"""
_REJECT_SCHEMA = f"""
    seq {SEQ_TYPE}, stage string, check_name string, reason string, payload string,
    arrived_at timestamp, date date"""


class MetricStore(Protocol):
    """The read interface that exports depend on."""

    def points(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Return current points with ``tags`` and ``seq`` for windows from ``start`` to ``end``."""

    def mappings(self) -> DataFrame:
        """Return the current value for each key of every lookup."""


class JobStore:
    """The tables that an aggregator maintains under its home folder."""

    def __init__(self, spark: SparkSession, home: str):
        self.metric_changelog = KeyedTable(
            spark,
            f"{home}/changelogs/metrics",
            POINT_KEY,
            partition_by=["measurement", "date"],
            schema=_REVISION_SCHEMA,
            sort_by=["window_start"],
        )
        self.lookup_changelog = KeyedTable(
            spark,
            f"{home}/changelogs/lookups",
            LOOKUP_KEY,
            ["lookup_name"],
            _PAIR_SCHEMA,
        )
        self.rejects = VersionedTable(
            spark, f"{home}/rejects", ["stage", "date"], _REJECT_SCHEMA
        )

    def unused_paths(self) -> list[str]:
        """Return paths the tables no longer need; see :meth:`VersionedTable.unused_paths`."""
        tables = (self.metric_changelog, self.lookup_changelog, self.rejects)
        return [path for table in tables for path in table.unused_paths()]

    def revisions(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read the revisions for a range of windows. Compaction leaves only a few per point."""
        df = in_time_range(
            self.metric_changelog.read(date_partition_filter(start, end)), start, end
        )
        return df.drop("date")

    def points(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        return current_points(self.revisions(start, end), POINT_KEY, few_per_key=True)

    def mappings(self) -> DataFrame:
        return current_mappings(self.lookup_changelog.read())


@dataclass(frozen=True)
class TopicStore:
    """The changelog topics that an aggregator mirrors its tables to, one per metric and lookup."""

    spark: SparkSession
    spec: Spec

    def points(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        # Events arrive at most `max_lead` before their window, so earlier records can be skipped.
        options = (
            {}
            if start is None
            else _starting_timestamp_options(start - self.spec.acceptance.max_lead)
        )
        topics = [metric.name for metric in self.spec.metrics]
        revisions_df = records.revisions_from_records(self._read(topics, **options))
        return current_points(in_time_range(revisions_df, start, end), POINT_KEY)

    def mappings(self) -> DataFrame:
        df = records.pairs_from_records(
            self._read([lookup.name for lookup in self.spec.lookups])
        )
        return current_mappings(df)

    def _read(self, topics: Sequence[str], **options: str) -> DataFrame:
        self.spec.require("changelog_brokers")
        if not topics:
            return self.spark.createDataFrame([], records.RECORD_SCHEMA)
        reader = self.spark.read.format("kafka").options(
            **self.spec.changelog_brokers.connection
        )
        return reader.load(subscribe=",".join(topics), **options)


def _starting_timestamp_options(timestamp: datetime) -> dict[str, str]:
    millis = max(to_micros(timestamp - EPOCH) // 1000, 0)
    return {
        "startingTimestamp": str(millis),
        "startingOffsetsByTimestampStrategy": "latest",
    }


@dataclass(frozen=True)
class ArchiveStore:
    """The archived changelogs of the standard metrics, with one column per tag.

    If ``clock`` is set, reads return only the rows written as of its current time.
    """

    spark: SparkSession
    folder: str
    clock: Clock | None = None

    def revisions(self, *metrics: Metric) -> DataFrame:
        """Return every revision of ``metrics``, or of all metrics if none are given."""
        changelog_df = self._written("metric_changelog")
        filtered_df = (
            changelog_df.filter(is_metric(*metrics)) if metrics else changelog_df
        )
        return filtered_df.withColumns(masked_value_columns(cdn.STANDARD.metrics))

    def live(self, *metrics: Metric) -> DataFrame:
        """Return the current points of ``metrics``, with one column per tag."""
        return current_points(self.revisions(*metrics), cdn.POINT)

    def pairs(self) -> DataFrame:
        """Return every row of the lookup changelog."""
        return self._written("lookup_changelog")

    def points(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        return pack_tags(in_time_range(self.live(), start, end), cdn.TAGS)

    def mappings(self) -> DataFrame:
        return current_mappings(self.pairs())

    def _written(self, table_name: str) -> DataFrame:
        df = read_table(self.spark, self.folder, table_name)
        return (
            df if self.clock is None else df.filter(col("written_at") <= self.clock())
        )
