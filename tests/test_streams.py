"""Tests for streaming jobs other than the aggregator, restarted after every batch."""

import pytest
from pyspark.errors import StreamingQueryException

from minutemill import cdn
from minutemill.sources.tables import LOG_SCHEMA, SCHEMAS
from minutemill.streaming.deduplicated import DeduplicatedMetric
from minutemill.streaming.group_totals import GroupTotals
from minutemill.streaming.index_sync import IndexSync
from minutemill.streaming.runner import await_all
from minutemill.streaming.silences import SilenceWatchdog
from minutemill.streaming.value_changes import ValueChanges
from minutemill.streaming.windows import (
    FinalizedMinuteWindows,
    UpdatableMinuteWindows,
    SlidingErrorRate,
)
from tests.support import (
    make_timestamp,
    crash_after,
    append_and_read_stream,
    make_payload,
    collect_sorted_rows,
    count_written_rows,
)


@pytest.fixture
def requests(spark, home):
    def send(*timestamp_pairs):
        fields = {"phn": "h", "shn": "o", "b": 10, "cdn": "c", "pssc": "200"}
        rows = [
            {"arrived_at": arrived_at, "event_time": event_time, **fields}
            for arrived_at, event_time in timestamp_pairs
        ]
        return append_and_read_stream(
            spark, f"{home}/requests", SCHEMAS["edge_requests"], rows
        )

    return send


@pytest.fixture
def logs(spark, home):
    return lambda *rows: append_and_read_stream(spark, f"{home}/logs", LOG_SCHEMA, rows)


@pytest.fixture
def revisions(spark, home):
    def send(*revision_rows):
        columns = ("measurement", "shn", "seq", "phn", "window_start", "value_long")
        rows = [dict(zip(columns, ("sum_b", "o", *row))) for row in revision_rows]
        return append_and_read_stream(
            spark, f"{home}/revisions", SCHEMAS["metric_changelog"], rows
        )

    return send


def test_late_request_updates_window_and_out_of_range_requests_are_quarantined(
    spark, home, requests
):
    job = UpdatableMinuteWindows(spark, home)
    await_all(
        job.start(
            requests(
                (make_timestamp(), make_timestamp()),
                (make_timestamp(), make_timestamp(hours=9000)),
            )
        )
    )
    await_all(
        job.start(
            requests(
                (make_timestamp(hours=1), make_timestamp()),
                (make_timestamp(hours=48), make_timestamp()),
            )
        )
    )

    changelog_df = job.changelog.read()
    quarantined_df = job.set_aside.read()
    assert collect_sorted_rows(changelog_df, "seq", "requests", "late_requests") == [
        (1, 1, 0),
        (2, 2, 1),
    ]
    assert collect_sorted_rows(job.read()) == [
        ("h", "o", make_timestamp(), 2, 1, 20, make_timestamp(hours=1))
    ]
    assert collect_sorted_rows(quarantined_df, "reason") == [
        ("too_early",),
        ("too_late",),
    ]


@pytest.mark.parametrize(
    ("kind", "newest", "windows_each"),
    [
        (UpdatableMinuteWindows, make_timestamp(16, hours=24), 1),
        (SlidingErrorRate, make_timestamp(16, hours=24), 5),
        (FinalizedMinuteWindows, make_timestamp(11), 1),
    ],
)
def test_request_for_expired_window_is_quarantined(
    spark, home, requests, kind, newest, windows_each
):
    job = kind(spark, home)
    late_time = make_timestamp(0, 59.999)
    future_time = make_timestamp(hours=99)

    for batch in ([newest], [newest], [late_time, make_timestamp(1)], [future_time]):
        await_all(job.start(requests(*zip(batch, batch))))

    assert collect_sorted_rows(job.set_aside.read(), "event_time", "reason") == [
        (late_time, "lagging")
    ]
    request_counts = [
        n
        for start, n in collect_sorted_rows(job.read(), "window_start", "requests")
        if start <= make_timestamp(1)
    ]
    assert sum(request_counts) == 2 * windows_each - 1


def test_log_behind_deduplication_watermark_is_quarantined(spark, home, logs):
    job = DeduplicatedMetric(spark, home, cdn.BYTES_SUM)
    max_event_time = make_timestamp(16, hours=24)

    for batch in (
        [max_event_time],
        [max_event_time],
        [make_timestamp(1), make_timestamp(1, 0.001)],
    ):
        rows = [
            (0, event_time, "a", make_payload(event_time, phn="h", shn="o", b=5))
            for event_time in batch
        ]
        await_all(job.start(logs(*rows)))

    assert collect_sorted_rows(job.set_aside.read(), "event_time", "reason") == [
        (make_timestamp(1), "lagging")
    ]
    assert collect_sorted_rows(job.read(), "window_start", "value_long") == [
        (make_timestamp(1), 5),
        (max_event_time, 5),
    ]


def test_window_is_finalized_after_ten_minute_watermark_delay(spark, home, requests):
    job = FinalizedMinuteWindows(spark, home)

    def run_and_collect_windows(*timestamp_pairs):
        await_all(job.start(requests(*timestamp_pairs)))
        return collect_sorted_rows(job.read(), "window_start", "requests")

    before_cutoff = make_timestamp(10, 59.999)
    assert (
        run_and_collect_windows(
            (make_timestamp(), make_timestamp()), (before_cutoff, before_cutoff)
        )
        == []
    )
    assert run_and_collect_windows(
        (before_cutoff, make_timestamp(0, 59.999)),
        (make_timestamp(11), make_timestamp(11)),
    ) == [(make_timestamp(), 2)]
    assert run_and_collect_windows(
        (make_timestamp(11), make_timestamp(1)),
        (make_timestamp(12), make_timestamp(12)),
    ) == [(make_timestamp(), 2), (make_timestamp(1), 1)]


def test_deduplicates_logs_across_restarts_and_evicts_expired_state(spark, home, logs):
    job = DeduplicatedMetric(spark, home, cdn.BYTES_SUM)

    def make_log(event_time):
        return make_payload(event_time, phn="h", shn="o", b=5)

    batches = [
        [
            (1, make_timestamp(), "a", make_log(make_timestamp())),
            (2, make_timestamp(), "b", make_log(make_timestamp())),
        ],
        [
            (3, make_timestamp(9), "a", make_log(make_timestamp())),
            (4, make_timestamp(9), "a", make_log(make_timestamp()) + " "),
        ],
        [(5, make_timestamp(hours=30), "a", make_log(make_timestamp(hours=30)))],
        [(6, make_timestamp(hours=30), "a", make_log(make_timestamp()))],
    ]
    for batch in batches:
        await_all(query := job.start(logs(*batch)))

    assert collect_sorted_rows(job.read(), "window_start", "value_long") == [
        (make_timestamp(), 10),
        (make_timestamp(hours=30), 5),
    ]
    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [1, 1]


def test_reports_start_and_end_of_shipper_inactivity(spark, home, logs):
    job = SilenceWatchdog(spark, home)

    def run_and_collect_gaps(*heartbeats):
        await_all(
            job.start(
                logs(
                    *(
                        (0, arrived_at, shipper, None)
                        for shipper, arrived_at in heartbeats
                    )
                )
            )
        )
        return collect_sorted_rows(job.read())

    assert (
        run_and_collect_gaps(
            ("a", make_timestamp()), ("a", make_timestamp()), (None, make_timestamp(30))
        )
        == []
    )
    with crash_after(job.reports), pytest.raises(StreamingQueryException):
        run_and_collect_gaps((None, make_timestamp(31)))
    assert run_and_collect_gaps((None, make_timestamp(90))) == [
        ("a", make_timestamp(), None, 2)
    ]
    assert run_and_collect_gaps(("a", make_timestamp(95))) == [
        ("a", make_timestamp(), make_timestamp(95), 2)
    ]
    assert job.reports.read().count() == 2


def test_emits_only_value_changes_even_after_crash(spark, home, logs):
    job = ValueChanges(spark, home, cdn.HOST_GROUP_LOOKUP)

    def run_batch(*events):
        rows = [
            (
                seq,
                make_timestamp(),
                "s",
                make_payload(make_timestamp(minute), phn="h", cachegroup=group),
            )
            for seq, minute, group in events
        ]
        await_all(job.start(logs(*rows)))

    run_batch((1, 0, "g1"), (2, 9, "g1"), (3, 1, "g1"))
    with crash_after(job.changes), pytest.raises(StreamingQueryException):
        run_batch((4, 5, "g2"))
    run_batch((5, 9, "g2"), (6, 9, "g1"))

    assert collect_sorted_rows(
        job.changes.read(), "seq", "previous_value", "lookup_value", "out_of_date"
    ) == [
        (1, None, "g1", False),
        (4, "g1", "g2", True),
        (6, "g2", "g1", False),
    ]


def test_stale_revision_does_not_overwrite_or_restore_document(spark, home, revisions):
    job = IndexSync(spark, home)

    def run_and_collect_index(*revision_rows):
        await_all(job.start(revisions(*revision_rows)))
        return collect_sorted_rows(job.read(), "seq", "value_long")

    first_snapshot = run_and_collect_index(
        (5, "a", make_timestamp(), 50),
        (6, "b", make_timestamp(), None),
        (7, "c", make_timestamp(), 70),
    )
    second_snapshot = run_and_collect_index(
        (1, "a", make_timestamp(), 10),
        (2, "b", make_timestamp(), 20),
        (8, "c", make_timestamp(), None),
    )

    assert (first_snapshot, second_snapshot) == ([(5, 50), (7, 70)], [(5, 50)])


def test_single_revision_to_existing_day_writes_one_row_per_table(
    spark, home, revisions
):
    index_job = IndexSync(spark, f"{home}/index")
    totals_job = GroupTotals(spark, f"{home}/totals")
    lookup_rows = [
        (seq, make_timestamp(), cdn.HOST_GROUP_LOOKUP.name, host, host)
        for seq, host in enumerate("ab")
    ]
    lookup_stream = append_and_read_stream(
        spark, f"{home}/pairs", SCHEMAS["lookup_changelog"], lookup_rows
    )

    def run_and_count_written_rows(*revision_rows):
        revision_stream = revisions(*revision_rows)
        await_all(
            index_job.start(revision_stream),
            totals_job.start(revision_stream, lookup_stream),
        )
        return count_written_rows(f"{home}/index"), count_written_rows(f"{home}/totals")

    initial_counts = run_and_count_written_rows(
        *(
            (1, host, make_timestamp(minute), 1)
            for host in "ab"
            for minute in range(1440)
        )
    )

    assert run_and_count_written_rows((2, "a", make_timestamp(700), 5)) == (
        initial_counts[0] + 1,
        initial_counts[1] + 2,
    )
    assert collect_sorted_rows(totals_job.read().filter("total_bytes > 1")) == [
        ("a", make_timestamp(700), None, 5, 1)
    ]
    assert index_job.read().count() == totals_job.read().count() == 2880


def test_host_reassignment_updates_historical_totals_without_new_metrics(
    spark, home, revisions
):
    job = GroupTotals(spark, home)
    host_lookup, group_lookup = (lookup.name for lookup in cdn.HIERARCHY)

    def run_and_collect_totals(revision_rows, lookup_updates):
        lookup_rows = [
            (seq, make_timestamp(), *fields) for seq, *fields in lookup_updates
        ]
        lookup_stream = append_and_read_stream(
            spark, f"{home}/pairs", SCHEMAS["lookup_changelog"], lookup_rows
        )
        await_all(job.start(revisions(*revision_rows), lookup_stream))
        return collect_sorted_rows(job.read())

    day_two = make_timestamp(hours=24)
    assert run_and_collect_totals(
        [
            (1, "a", make_timestamp(), 1),
            (2, "b", make_timestamp(), 2),
            (3, "a", day_two, 4),
        ],
        [
            (1, host_lookup, "a", "g1"),
            (2, host_lookup, "b", "g1"),
            (3, group_lookup, "g2", "c2"),
        ],
    ) == [("g1", make_timestamp(), None, 3, 2), ("g1", day_two, None, 4, 1)]

    with crash_after(job.points), pytest.raises(StreamingQueryException):
        run_and_collect_totals(
            [], [(4, host_lookup, "a", "g2"), (5, host_lookup, "b", None)]
        )
    assert run_and_collect_totals([(4, "a", day_two, None)], []) == [
        (None, make_timestamp(), None, 2, 1),
        ("g2", make_timestamp(), "c2", 1, 1),
    ]
    assert collect_sorted_rows(job.mappings(), "lookup_key", "lookup_value") == [
        ("a", "g2"),
        ("g2", "c2"),
    ]
