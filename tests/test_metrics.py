"""Test aggregation, enrichment and the batch jobs that store metrics."""

from datetime import date

import pytest
from pyspark.errors import ArithmeticException

from minutemill import cdn
from minutemill.jobs.incremental import IncrementalMetric
from minutemill.jobs.rebuild import metric_table, rebuild
from minutemill.operators.aggregate import aggregate_points, aggregate_series
from minutemill.operators.enrich import enrich_declared
from minutemill.operators.events import filter_valid_events, parse_declared_fields
from minutemill.operators.lookups import learn_lookups
from minutemill.operators.render import render
from minutemill.sinks.files import write_log_archive
from minutemill.sources.tables import SCHEMAS
from minutemill.spec import Folder, Metric, Spec
from tests import golden
from tests.support import (
    make_timestamp,
    create_df,
    create_logs_df,
    make_payload,
    collect_sorted_rows,
)


def parse_payload_events(spark, payloads, spec):
    return filter_valid_events(
        parse_declared_fields(create_logs_df(spark, payloads), spec)
    )


def render_enriched_points(spark, payloads, spec):
    events_df = parse_payload_events(spark, payloads, spec)
    points_df = aggregate_points(events_df, spec.usable_metrics)
    return render(
        enrich_declared(points_df, learn_lookups(events_df, spec.lookups), spec)
    )


def test_golden_logs_produce_golden_points(spark):
    rendered_df = render_enriched_points(spark, golden.PAYLOADS, cdn.STANDARD)

    assert collect_sorted_rows(rendered_df, *golden.POINT_COLUMNS) == golden.POINTS
    assert (golden.FIRST_SUM_LINE, golden.FIRST_SUM_ID) in collect_sorted_rows(
        rendered_df, "line", "doc_id"
    )


def test_lookup_miss_preserves_point_and_missing_value_preserves_mapping(spark):
    payloads = [
        make_payload(make_timestamp(), phn="mapped", shn="o", b=1, cachegroup="g"),
        make_payload(make_timestamp(), phn="mapped", shn="o", b=1),
        make_payload(make_timestamp(), phn="unmapped", shn="o", b=1, cdn="c"),
    ]
    rendered_df = render_enriched_points(
        spark, payloads, Spec((cdn.BYTES_SUM,), cdn.HIERARCHY)
    )
    assert collect_sorted_rows(rendered_df, "series", "value_long") == [
        ("sum_b,phn=mapped,shn=o,cachegroup=g", 2),
        ("sum_b,phn=unmapped,shn=o", 1),
    ]


def test_empty_spec_produces_no_points(spark):
    assert render_enriched_points(spark, golden.PAYLOADS, Spec()).isEmpty()


def test_sums_are_exact_up_to_64_bits_and_raise_on_overflow(spark):
    spec = Spec((Metric("total", "sum", "b"),))

    def compute_sum(*values):
        events_df = parse_payload_events(
            spark, [make_payload(make_timestamp(), b=value) for value in values], spec
        )
        return aggregate_series(events_df, spec.metrics).first().value_long

    assert compute_sum(2**62, 2**62 - 1) == 2**63 - 1
    with pytest.raises(ArithmeticException):
        compute_sum(2**62, 2**62)


def test_rebuild_overwrites_only_recomputed_date_partitions(spark, home):
    table = metric_table(spark, f"{home}/table")

    def run_rebuild(name, payloads, dates=None):
        write_log_archive(create_logs_df(spark, payloads), f"{home}/{name}/logs")
        rebuild(
            spark,
            cdn.STANDARD,
            Folder(f"{home}/{name}/logs"),
            table,
            f"{home}/{name}",
            dates,
        )
        return collect_sorted_rows(
            table.read(), "window_start", "measurement", "value_long"
        )

    def make_log(day, **extra_fields):
        return make_payload(
            make_timestamp(hours=24 * day), phn="h", shn="o", **extra_fields
        )

    first = run_rebuild("first", [make_log(0, b=1), make_log(1, b=2, pssc=200), "junk"])
    second = run_rebuild("second", [make_log(1, b=5)])
    third = run_rebuild(
        "third", [make_log(0, b=99), make_log(1, b=6)], dates=[date(2024, 1, 2)]
    )

    day_two = make_timestamp(hours=24)
    assert first == [
        (make_timestamp(), "sum_b", 1),
        (day_two, "count_pssc", 1),
        (day_two, "sum_b", 2),
    ]
    assert second == [(make_timestamp(), "sum_b", 1), (day_two, "sum_b", 5)]
    assert third == [(make_timestamp(), "sum_b", 1), (day_two, "sum_b", 6)]
    parse_rejects_df = spark.read.parquet(f"{home}/first/rejects/stage=parse")
    assert collect_sorted_rows(parse_rejects_df, "payload") == [("junk",)]


def test_incremental_merge_is_idempotent_and_rewrites_only_affected_partitions(
    spark, home
):
    def make_batch(*times_and_values):
        rows = [
            {"event_time": event_time, "ttms": ttms, "phn": "h", "shn": "o"}
            for event_time, ttms in times_and_values
        ]
        return create_df(spark, SCHEMAS["edge_requests"], rows)

    def list_first_day_files():
        return [
            path
            for path in metric.table.read().inputFiles()
            if "date=2024-01-01" in path
        ]

    metric = IncrementalMetric(spark, home, cdn.SERVE_TIME_MEAN)
    metric.merge(
        "monday", make_batch((make_timestamp(), 4), (make_timestamp(hours=24), 10))
    )
    original_files = list_first_day_files()
    for _ in range(2):
        IncrementalMetric(spark, home, cdn.SERVE_TIME_MEAN).merge(
            "late", make_batch((make_timestamp(hours=24), 5))
        )

    assert collect_sorted_rows(
        metric.read(), "window_start", "value_double", "loads"
    ) == [
        (make_timestamp(), 4.0, 1),
        (make_timestamp(hours=24), 7.5, 2),
    ]
    assert original_files and list_first_day_files() == original_files
