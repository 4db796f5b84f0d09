"""Test trailing exports, backfills and table sinks."""

import itertools
import json
from dataclasses import dataclass, field, replace
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame

from minutemill import cdn
from minutemill.functions.clock import ReplayClock
from minutemill.jobs.exporter import Exporter
from minutemill.operators.points import in_time_range
from minutemill.plans import exports
from minutemill.plans.statements import cte_statement
from minutemill.sinks.tables import line_table, read_documents_with_lines
from minutemill.spec import Timing
from tests.support import (
    assert_same_rows,
    make_timestamp,
    create_df,
    collect_sorted_rows,
    count_written_rows,
    run_sql,
    running,
    wait_until,
)

POINT_SCHEMA = """
    measurement string, tags map<string, string>, window_start timestamp, value_long bigint,
    value_double double, seq bigint"""
MAPPING_SCHEMA = "lookup_name string, lookup_key string, lookup_value string"


class FakeMinuteStore:
    """In-memory store with a ``sum_b`` point per series for each of ``minutes`` (one host by default)."""

    def __init__(
        self, spark, minutes, value=1, group="g1", series=({"phn": "h"},), more=()
    ):
        points = [
            (
                "sum_b",
                list(tags.items()),
                make_timestamp(minute),
                value + seq,
                None,
                seq,
            )
            for minute in minutes
            for seq, tags in enumerate(series)
        ]
        self._points = create_df(spark, POINT_SCHEMA, [*points, *more])
        self._mappings = create_df(
            spark, MAPPING_SCHEMA, [(cdn.HOST_GROUP_LOOKUP.name, "h", group)]
        )

    def points(self, start=None, end=None) -> DataFrame:
        return in_time_range(self._points, start, end)

    def mappings(self) -> DataFrame:
        return self._mappings


@dataclass
class RecordingSink:
    """Records the windows and values of each write, failing once at write index ``fails_at``."""

    fails_at: int | None = None
    writes: list = field(default_factory=list)

    def write(self, rendered_df: DataFrame) -> int:
        if self.fails_at == len(self.writes):
            self.fails_at = None
            raise ConnectionError("sink is down")
        self.writes.append(
            collect_sorted_rows(rendered_df, "window_start", "value_long")
        )
        return len(self.writes[-1])


@pytest.fixture
def spec(home):
    return cdn.bundled_spec("regional_stack", home)


def test_trailing_export_covers_eleven_windows_and_is_idempotent(spark, spec):
    def export(**store_kwargs):
        exporter = Exporter(
            spark, spec, FakeMinuteStore(spark, range(-5, 15), **store_kwargs)
        )
        assert exporter.export_trailing(make_timestamp(10, 30)) == {
            "line_table": 11,
            "document_table": 11,
        }
        return collect_sorted_rows(
            read_documents_with_lines(spark, spec),
            "window_start",
            "value_long",
            "line",
            "doc",
        )

    first = export()
    repeated = export()
    revised = export(value=2)

    assert [row[:2] for row in first] == [
        (make_timestamp(minute), 1) for minute in range(11)
    ]
    assert repeated == first
    assert [row[:2] for row in revised] == [
        (make_timestamp(minute), 2) for minute in range(11)
    ]
    assert all(" value=2 " in line for _, _, line, _ in revised)


def test_export_rewrites_only_affected_hourly_partitions(spark, spec):
    spec = replace(spec, timing=Timing(), document_table=None)
    exporter = Exporter(spark, spec, FakeMinuteStore(spark, [0, 60, 120]))
    exporter.export()
    original_files = set(line_table(spark, spec).read().inputFiles())

    exporter.export_trailing(make_timestamp(125))

    updated_df = line_table(spark, spec).read()
    assert (
        updated_df.count() == 3
        and len(original_files & set(updated_df.inputFiles())) == 2
    )


def test_tick_rewrites_small_fraction_of_daily_rows(spark, spec):
    exporter = Exporter(spark, spec, FakeMinuteStore(spark, range(1440)))
    exporter.export()
    daily_row_count = count_written_rows(spec.home)

    exporter.tick(make_timestamp(1439))

    assert count_written_rows(spec.home) - daily_row_count < daily_row_count / 20


def test_points_with_colliding_ids_produce_one_document_and_two_lines(spark, spec):
    series = [{"phn": "a,shn=b", "shn": "c"}, {"phn": "a", "shn": "b,shn=c"}]

    for _ in range(4):
        Exporter(spark, spec, FakeMinuteStore(spark, [0], series=series)).export()

    last_line = r"sum_b,phn=a,shn=b\,shn\=c value=2 1704067200000000000"
    assert collect_sorted_rows(
        read_documents_with_lines(spark, spec), "value_long", "line"
    ) == [(2, last_line)]
    assert collect_sorted_rows(line_table(spark, spec).read(), "value_long") == [
        (1,),
        (2,),
    ]


def test_nan_mean_is_quarantined(spark, spec):
    nan_points = [
        ("mean_ttms", [("phn", "h")], make_timestamp(1), None, float("nan"), 7)
    ]
    spec = replace(spec, metrics=cdn.STANDARD.metrics)
    sink = RecordingSink()
    exporter = Exporter(
        spark, spec, FakeMinuteStore(spark, [0], more=nan_points), {"sink": sink}
    )

    exporter.export()

    assert sink.writes == [[(make_timestamp(0), 1)]]
    assert collect_sorted_rows(exporter.set_aside.current(), "seq", "reason") == [
        (7, "not_a_number")
    ]


def test_failed_sink_receives_missed_windows_on_next_tick(spark, spec):
    sinks = {"steady": RecordingSink(), "shaky": RecordingSink(fails_at=1)}
    clock = ReplayClock(make_timestamp())
    exporter = Exporter(spark, spec, FakeMinuteStore(spark, range(3)), sinks)

    exporter.run(clock, clock.sleep, until=make_timestamp(2))

    assert [list(map(len, sink.writes)) for sink in sinks.values()] == [
        [1, 2, 3],
        [1, 3],
    ]
    failure = (make_timestamp(1), "shaky", "ConnectionError: sink is down")
    assert collect_sorted_rows(exporter.failed_ticks.read()) == [failure]
    with pytest.raises(ConnectionError):
        Exporter(
            spark,
            spec,
            FakeMinuteStore(spark, [0]),
            {"down": RecordingSink(fails_at=0)},
        ).export()


def test_export_handles_single_sink_no_sinks_and_empty_range(spark, spec):
    store = FakeMinuteStore(spark, [0])
    lines_only_spec = replace(spec, document_table=None)

    assert (
        Exporter(spark, replace(lines_only_spec, line_table=None), store).export() == {}
    )
    assert Exporter(spark, lines_only_spec, store).export(
        make_timestamp(5), make_timestamp(9)
    ) == {"line_table": 0}
    assert Exporter(spark, lines_only_spec, store).export() == {"line_table": 1}


@pytest.mark.parametrize(
    ("stable_ids", "groups"), [(False, ["g1", "g2"]), (True, ["g2"])]
)
def test_cache_group_change_duplicates_document_unless_ids_are_stable(
    spark, spec, stable_ids, groups
):
    spec = replace(spec, stable_ids=stable_ids)
    for group in ("g1", "g2"):
        Exporter(spark, spec, FakeMinuteStore(spark, [0], group=group)).export()

    documents = [
        json.loads(doc)
        for (doc,) in collect_sorted_rows(read_documents_with_lines(spark, spec), "doc")
    ]
    assert [document["cachegroup"] for document in documents] == groups


def test_periodic_export_runs_without_new_input_and_after_restart(spark, spec):
    sink = RecordingSink(fails_at=2)
    minutes = itertools.count()
    fast_spec = replace(spec, timing=Timing(export_period=timedelta(milliseconds=100)))
    exporter = Exporter(
        spark, fast_spec, FakeMinuteStore(spark, [0, 1]), {"sink": sink}
    )

    for _ in range(2):
        min_writes = len(sink.writes) + 2
        with running(exporter.start(clock=lambda: make_timestamp(next(minutes)))):
            wait_until(lambda: len(sink.writes) >= min_writes)

    assert sink.writes[:2] == [
        [(make_timestamp(0), 1)],
        [(make_timestamp(0), 1), (make_timestamp(1), 1)],
    ]


def test_backfill_exports_each_window_in_range_once(spark, spec):
    sink = RecordingSink()
    exporter = Exporter(
        spark, spec, FakeMinuteStore(spark, range(-10, 1500)), {"sink": sink}
    )

    counts = exporter.backfill(make_timestamp(1440, 30), chunks_at_once=10)

    assert counts == {
        ("sum_b", chunk): 61 if chunk == 23 else 60 for chunk in range(24)
    }
    windows_oldest_first = [
        window for write in reversed(sink.writes) for window, _ in write
    ]
    assert windows_oldest_first == [make_timestamp(minute) for minute in range(1441)]


def test_interrupted_backfill_resumes_from_snapshot(spark, spec):
    sinks = {"steady": RecordingSink(), "shaky": RecordingSink(fails_at=1)}

    def backfill(value):
        store = FakeMinuteStore(spark, [0, 1440], value)
        Exporter(spark, spec, store, sinks).backfill(
            make_timestamp(1440), chunks_at_once=12
        )

    with pytest.raises(ConnectionError):
        backfill(value=1)
    backfill(value=2)

    assert (
        sinks["steady"].writes
        == sinks["shaky"].writes
        == [[(make_timestamp(1440), 1)], [(make_timestamp(0), 1)]]
    )


def test_backfill_resumes_at_first_incomplete_chunk_by_default(spark, spec):
    sink = RecordingSink(fails_at=5)
    exporter = Exporter(
        spark, spec, FakeMinuteStore(spark, range(60, 1441, 60)), {"sink": sink}
    )

    with pytest.raises(ConnectionError):
        exporter.backfill(make_timestamp(1440))
    assert len(sink.writes) == 5
    exporter.backfill(make_timestamp(1440))

    assert sink.writes == [
        [(make_timestamp(hours=24 - chunk), 1)] for chunk in range(24)
    ]


def test_full_export_writes_all_points_to_both_sinks(spark, awkward_dir):
    points = run_sql(awkward_dir, cte_statement("rendered")).to_pylist()

    actual = collect_sorted_rows(exports.export_multi_sink(spark, awkward_dir))

    expected = [
        point for point in points if point["measurement"] in ("count_pssc", "sum_b")
    ]
    assert_same_rows(
        [row[:2] for row in actual], [(p["doc_id"], p["line"]) for p in expected]
    )
    assert all(doc is not None for _, _, doc in actual)
