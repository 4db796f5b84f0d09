"""Batch version of the full pipeline for archived logs, with no pre-filter or lateness limit."""

import logging
from collections.abc import Callable, Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from minutemill.operators.aggregate import aggregate_points
from minutemill.operators.enrich import enrich_declared
from minutemill.operators.events import filter_valid_events, parse_declared_fields
from minutemill.operators.lookups import learn_lookups
from minutemill.operators.points import with_date
from minutemill.operators.rejects import find_rejects, drop_valid_payloads
from minutemill.sources.feed import read_folder
from minutemill.spec import Folder, Spec
from minutemill.storage.versioned import VersionedTable
from minutemill.storage.workspace import write_table

log = logging.getLogger(__name__)


class PointsAndLookups(NamedTuple):
    """Points and lookup mappings computed from logs. The points are not yet enriched."""

    points: DataFrame
    mappings: DataFrame


def log_spec_problems(spec: Spec) -> None:
    """Log a warning for each invalid declaration that a batch job will skip."""
    for problem in spec.problems():
        log.warning("specification: %s", problem)


def store_points_and_lookups(
    parsed: DataFrame,
    spec: Spec,
    output_dir: str,
    aggregate_fn: Callable = aggregate_points,
) -> PointsAndLookups:
    """Compute the usable metrics and the lookups, and write two new tables under ``output_dir``."""
    events = filter_valid_events(parsed)
    points = aggregate_fn(events, spec.usable_metrics, spec.timing.window)
    return PointsAndLookups(
        write_table(points, f"{output_dir}/points"),
        write_table(learn_lookups(events, spec.lookups), f"{output_dir}/lookups"),
    )


def metric_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of enriched points that :func:`rebuild` maintains."""
    return VersionedTable(spark, path, ["measurement", "date"])


def rebuild(
    spark: SparkSession,
    spec: Spec,
    archive: Folder,
    table: VersionedTable,
    run_dir: str,
    dates: Collection[date] | None = None,
) -> None:
    """Recompute enriched metrics from ``archive`` and overwrite the matching dates in ``table``.

    An archive can contain late events from other dates, which would overwrite the points stored for
    those dates. To prevent this, pass the ``dates`` it covers in full. The parsed logs, rejects,
    learned lookups and unenriched points are written to ``run_dir``, which must be new.
    """
    log_spec_problems(spec)
    parsed = parse_declared_fields(read_folder(spark, archive), spec)
    parsed = write_table(drop_valid_payloads(parsed, spec), f"{run_dir}/parsed")
    write_table(find_rejects(parsed, spec), f"{run_dir}/rejects", ["stage"])
    outputs = store_points_and_lookups(parsed, spec, run_dir)
    points = with_date(outputs.points)
    if dates is not None:
        points = points.filter(col("date").isin(list(dates)))
    table.replace_matching(enrich_declared(points, outputs.mappings, spec), "date")
