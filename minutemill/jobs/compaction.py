"""Compacts changelogs to the latest row per key to keep reads cheap."""

import logging
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from minutemill import cdn
from minutemill.functions.clock import HOUR
from minutemill.operators.changelog import (
    compact,
    is_tombstone,
    latest_by_key,
    masked_value_columns,
)
from minutemill.operators.lookups import LOOKUP_KEY
from minutemill.sources.stores import POINT_KEY, JobStore
from minutemill.storage.versioned import VersionedTable

log = logging.getLogger(__name__)

REMOVAL_RETENTION = 2 * HOUR


class RowCounts(NamedTuple):
    """Row counts of a changelog before and after compaction."""

    before: int
    after: int


def compact_archive(
    changelog: DataFrame,
    target: VersionedTable,
    now: datetime,
    tombstone_retention: timedelta = REMOVAL_RETENTION,
) -> RowCounts:
    """Compact a changelog of standard metrics and atomically overwrite ``target`` with the result."""
    is_deleted = is_tombstone(**masked_value_columns(cdn.STANDARD.metrics))
    target.replace(compact(changelog, cdn.POINT, is_deleted, now - tombstone_retention))
    return _report_compaction(target, changelog.count())


def compact_store(
    store: JobStore, now: datetime, tombstone_retention: timedelta = REMOVAL_RETENTION
) -> RowCounts:
    """Compact an aggregator's changelogs to one row per key. Safe while the aggregator is running.

    Logs the row counts of the metric and lookup changelogs, and returns those of the former.
    """
    metric_rows_before = store.metric_changelog.read().count()
    lookup_rows_before = store.lookup_changelog.read().count()
    tombstone_cutoff = now - tombstone_retention
    store.metric_changelog.consolidate(
        lambda df: compact(
            df, POINT_KEY, is_tombstone(), tombstone_cutoff, few_per_key=True
        )
    )
    store.lookup_changelog.consolidate(lambda df: latest_by_key(df, LOOKUP_KEY))
    store.rejects.consolidate()
    _report_compaction(store.lookup_changelog, lookup_rows_before)
    return _report_compaction(store.metric_changelog, metric_rows_before)


def _report_compaction(table: VersionedTable, rows_before: int) -> RowCounts:
    counts = RowCounts(rows_before, table.read().count())
    log.info("compacted %s from %d to %d rows", table.path, *counts)
    return counts
