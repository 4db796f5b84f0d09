"""Test the pre-filter, aggregator and full stack on micro-batches of synthetic logs."""

import gzip
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from minutemill import cdn
from minutemill.analytics.accounting import event_counts_by_point
from minutemill.jobs.compaction import compact_store
from minutemill.jobs.repair import Repair
from minutemill.jobs.stack import drain_stack, start_stack
from minutemill.operators.enrich import enrich_declared
from minutemill.operators.render import render
from minutemill.sinks.http import Response, RetryPolicy
from minutemill.sinks.remote import DeliveryConfig, dry_run, read_journal
from minutemill.sinks.tables import read_documents_with_lines
from minutemill.sources.stores import JobStore
from minutemill.spec import Brokers, Metric, SeriesDatabase, Timing
from minutemill.streaming import aggregator as aggregator_module
from minutemill.streaming.aggregator import Aggregator
from minutemill.streaming.prefilter import Forwarder, read_forwarded
from minutemill.streaming.runner import await_all, dropped_by_watermark
from tests import golden
from tests.support import (
    LogProducer,
    make_timestamp,
    crash_after,
    make_payload,
    collect_sorted_rows,
    running,
    wait_until,
)

MATCHING_FIELDS = {"type": "custom_ats_2", "cachegroup": "us-ga-atlanta-1"}


def request(event_time, b=1, **more):
    return make_payload(event_time, pssc=200, phn="h", shn="o", b=b, **more)


@pytest.fixture
def spec(home):
    return cdn.bundled_spec("all_traffic", home)


@pytest.fixture
def stack(home):
    return cdn.bundled_spec("regional_stack", home)


def test_batched_golden_logs_produce_golden_points(spark, spec, home):
    spec = replace(spec, series_database=SeriesDatabase("http://series.example", "ops"))
    producer = LogProducer(spark, spec.feed)
    delivery = dry_run(f"{home}/journal")
    for minute, batch in enumerate([golden.PAYLOADS[:3], golden.PAYLOADS[3:]], start=1):
        producer.send(make_timestamp(minute), *batch)
        Aggregator(spark, spec, delivery).catch_up()
    store = JobStore(spark, home)

    def collect_rendered_points():
        points_df = render(enrich_declared(store.points(), store.mappings(), spec))
        return collect_sorted_rows(points_df, *golden.POINT_COLUMNS)

    assert collect_rendered_points() == golden.POINTS
    sums_df = store.metric_changelog.read().filter(
        "measurement = 'sum_b' and value_long > 100"
    )
    assert collect_sorted_rows(sums_df, "seq", "value_long") == [(1, 150), (2, 151)]
    rejected_df = store.rejects.read().filter("stage in ('parse', 'time')")
    reasons = dict(collect_sorted_rows(rejected_df, "seq", "reason"))
    assert reasons == {5: "bad_time", 6: "missing_time", 7: "not_object"}
    assert collect_sorted_rows(read_journal(spark, delivery.journal), "text") == [
        ("messageCount,hostname=s value=3 1704067260000000000",),
        ("messageCount,hostname=s value=5 1704067320000000000",),
    ]

    assert compact_store(store, make_timestamp(10)) == (12, 9)
    assert collect_rendered_points() == golden.POINTS


def test_late_events_update_window_for_one_day_before_state_eviction(spark, spec):
    spec = replace(spec, metrics=(cdn.BYTES_SUM,))
    producer = LogProducer(spark, spec.feed)
    aggregator = Aggregator(spark, spec)
    batches = [
        (
            make_timestamp(),
            [request(make_timestamp()), request(make_timestamp(hours=9000), b=1000)],
        ),
        (make_timestamp(hours=24), [request(make_timestamp(5, hours=24), b=7)]),
        (make_timestamp(hours=24), [request(make_timestamp(), b=10)]),
        (
            make_timestamp(hours=30),
            [request(make_timestamp(), b=100), request(make_timestamp(hours=30))],
        ),
        (make_timestamp(hours=30), [request(make_timestamp(hours=30))]),
    ]
    for arrived_at, payloads in batches:
        producer.send(arrived_at, *payloads)
        await_all(query := aggregator.start())
        assert dropped_by_watermark(query.lastProgress) == 0

    points = collect_sorted_rows(
        aggregator.store.points(), "window_start", "value_long"
    )
    assert points == [
        (make_timestamp(), 11),
        (make_timestamp(5, hours=24), 7),
        (make_timestamp(hours=30), 2),
    ]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_lagging_partition_events_are_counted_or_quarantined(spark, spec, caplog):
    producer = LogProducer(spark, spec.feed)
    aggregator = Aggregator(spark, spec)
    latest_time = make_timestamp(16, hours=24)
    # From the third batch on, windows ending at or before minute 1 have been evicted from state.
    for _ in range(3):
        producer.send(latest_time, request(latest_time))
        producer.send(
            make_timestamp(1),
            request(make_timestamp(0, 59.999), b=5, cachegroup="g"),
            request(make_timestamp(1)),
        )
        aggregator.catch_up()

    def collect_event_counts():
        counts_df = event_counts_by_point(aggregator.store, spec, cdn.STATUS_COUNT)
        return collect_sorted_rows(counts_df, "window_start", "counted", "set_aside")

    assert collect_event_counts() == [
        (make_timestamp(), 2, 1),
        (make_timestamp(1), 3, 0),
        (latest_time, 3, 0),
    ]
    lagging_df = aggregator.store.rejects.read().filter("reason = 'lagging'")
    assert collect_sorted_rows(lagging_df, "seq", "date") == [
        (7, make_timestamp().date())
    ]
    assert "raise max_disorder" in caplog.text

    Repair(spark, spec).run()
    sums_df = aggregator.store.points(make_timestamp(), make_timestamp()).filter(
        "measurement = 'sum_b'"
    )
    assert collect_sorted_rows(sums_df, "value_long", "recovered") == [(15, 1)]


def test_repair_recovers_late_events_and_wrong_time_units_exactly_once(spark, spec):
    epoch_seconds = round(make_timestamp().timestamp())
    producer = LogProducer(spark, spec.feed)
    producer.send(
        make_timestamp(),
        request(make_timestamp(), ttms=1),
        request(None, ttms=2, cqtq=epoch_seconds),
    )
    producer.send(
        make_timestamp(),
        request(None, ttms=3, cqtq=epoch_seconds * 10**6),
        request(make_timestamp(6), ttms=99),
    )
    producer.send(
        make_timestamp(hours=168),
        request(make_timestamp(), ttms=10),
        request(make_timestamp(seconds=-0.001), ttms=99),
    )
    spec = replace(spec, metrics=(cdn.SERVE_TIME_MEAN,)).without_lookups()
    Aggregator(spark, spec).catch_up()
    repair = Repair(spark, spec)

    with crash_after(repair.recovered), pytest.raises(RuntimeError):
        repair.run()
    for _ in range(2):
        Repair(spark, spec).run()

    revisions_df = repair.store.metric_changelog.read()
    assert collect_sorted_rows(revisions_df, "seq", "recovered", "value_double") == [
        (1, 0, 1),
        (2, 3, 4),
    ]
    assert collect_sorted_rows(repair.quarantined(), "seq", "reason") == [
        (3, "too_early"),
        (5, "too_late"),
    ]


def test_batches_are_parsed_once_and_directory_count_stays_bounded(spark, spec):
    spec = replace(spec, metrics=(cdn.BYTES_SUM,))
    producer = LogProducer(spark, spec.feed)
    aggregator = Aggregator(spark, spec)
    store = aggregator.store
    producer.send(make_timestamp(), request(make_timestamp(-1)))

    with running(query := aggregator.start(timedelta(milliseconds=50))):
        for _ in range(17):
            producer.send(make_timestamp(), request(make_timestamp(), cachegroup="g"))
            query.processAllAvailable()
        plan = query._jsq.explainInternal(False)

    assert plan.count("FileScan") == plan.count("ReusedExchange") == 1
    assert collect_sorted_rows(store.points(), "value_long") == [(1,), (17,)]
    for table in (store.metric_changelog, store.lookup_changelog, store.rejects):
        assert len({Path(file).parent for file in table.read().inputFiles()}) <= 4
    assert all(
        "date=2024-01-01" in file
        for file in store.points(make_timestamp(), make_timestamp(10)).inputFiles()
    )


def test_aggregation_continues_when_message_count_delivery_fails(spark, spec, caplog):
    spec = replace(spec, series_database=SeriesDatabase("http://series.example", "ops"))
    LogProducer(spark, spec.feed).send(make_timestamp(), request(make_timestamp()))
    failing_delivery = DeliveryConfig(lambda _: Response(503), RetryPolicy(attempts=1))

    await_all(Aggregator(spark, spec, failing_delivery).start())

    assert "message counts were not delivered" in caplog.text


def test_batch_replayed_after_crash_is_published_exactly_once(spark, spec):
    producer = LogProducer(spark, spec.feed)
    aggregator = Aggregator(spark, spec)
    store = aggregator.store
    producer.send(
        make_timestamp(), request(make_timestamp(), b=5, cachegroup="g"), "junk"
    )
    with (
        crash_after(store.metric_changelog),
        crash_after(aggregator.messages.counts),
        pytest.raises(StreamingQueryException),
    ):
        aggregator.catch_up()

    producer.send(make_timestamp(), request(make_timestamp(), b=2))
    Aggregator(spark, spec).catch_up()

    sums_df = store.metric_changelog.read().filter("measurement = 'sum_b'")
    assert collect_sorted_rows(sums_df, "value_long") == [(5,), (7,)]
    assert store.lookup_changelog.read().count() == 1
    assert store.rejects.read().filter("stage = 'parse'").count() == 1
    assert collect_sorted_rows(aggregator.messages.totals(), "messages") == [(2,)]


def test_redefining_metric_resets_only_its_own_state(spark, spec):
    producer = LogProducer(spark, spec.feed)
    for measure in ("b", "ttms"):
        metrics = (cdn.STATUS_COUNT, Metric("total", "sum", measure, ("phn",)))
        producer.send(make_timestamp(), request(make_timestamp(), b=100, ttms=3))
        await_all(Aggregator(spark, replace(spec, metrics=metrics)).start())

    points_df = JobStore(spark, spec.home).points()
    assert collect_sorted_rows(points_df, "measurement", "value_long") == [
        ("count_pssc", 2),
        ("total", 3),
    ]


def test_changelogs_are_mirrored_to_topics_with_matching_names(
    spark, spec, monkeypatch
):
    published = []
    monkeypatch.setattr(
        aggregator_module,
        "publish_records",
        lambda records, brokers: published.extend(
            (brokers.servers, *row) for row in collect_sorted_rows(records, "topic")
        ),
    )
    LogProducer(spark, spec.feed).send(
        make_timestamp(), request(make_timestamp(), cachegroup="g")
    )

    Aggregator(spark, replace(spec, changelog_brokers=Brokers("broker"))).catch_up()

    topics = ["count_pssc", "phn_to_cachegroup", "sum_b"]
    assert sorted(published) == [("broker", topic) for topic in topics]


def test_prefilter_starts_from_latest_and_resumes_after_restart(spark, stack):
    raw_feed = replace(stack.prefilter.feed, start="latest")
    stack = replace(stack, prefilter=replace(stack.prefilter, feed=raw_feed))
    producer = LogProducer(spark, raw_feed)
    included_payload = f" {make_payload(**MATCHING_FIELDS, url='/é')}\n"
    counts = []
    for batch in (
        [included_payload],
        [included_payload, "junk", make_payload(tags=["include"])],
        [included_payload],
    ):
        producer.send(make_timestamp(seconds=0.000123), *batch)
        await_all((forwarder := Forwarder(spark, stack)).start())
        counts.append(forwarder.route_counts())

    assert [(count["include"], count["exclude"]) for count in counts] == [
        (0, 0),
        (1, 2),
        (2, 2),
    ]
    assert collect_sorted_rows(
        read_forwarded(spark, stack.feed), "seq", "arrived_at", "payload", "route"
    ) == [
        (1, make_timestamp(seconds=0.000123), included_payload, "include"),
        (
            3,
            make_timestamp(seconds=0.000123),
            make_payload(tags=["include"]),
            "exclude",
        ),
        (4, make_timestamp(seconds=0.000123), included_payload, "include"),
    ]
    files = list(Path(stack.feed.path).glob("part-*"))
    assert b'"route":"include"' in b"".join(
        gzip.decompress(file.read_bytes()) for file in files
    )


def test_drain_stack_is_idempotent(spark, stack):
    included_payload = request(make_timestamp(), b=5, **MATCHING_FIELDS)
    excluded_payload = request(make_timestamp(), b=90)
    LogProducer(spark, stack.prefilter.feed).send(
        make_timestamp(), included_payload, excluded_payload
    )

    def drain_and_collect():
        assert drain_stack(spark, stack) == {"line_table": 2, "document_table": 2}
        return collect_sorted_rows(read_documents_with_lines(spark, stack), "line")

    tags = "phn=h,shn=o,cachegroup=us-ga-atlanta-1"
    expected = [
        (f"count_pssc,pssc=200,{tags} value=1 1704067200000000000",),
        (f"sum_b,{tags} value=5 1704067200000000000",),
    ]
    assert drain_and_collect() == drain_and_collect() == expected


def test_running_stack_processes_new_logs(spark, stack):
    one_second = timedelta(seconds=1)
    stack = replace(
        stack, timing=Timing(publish_period=one_second, count_period=one_second)
    )
    store = JobStore(spark, stack.home)

    with running(*start_stack(spark, stack)):
        LogProducer(spark, stack.prefilter.feed).send(
            make_timestamp(), request(make_timestamp(), b=5, **MATCHING_FIELDS)
        )
        wait_until(lambda: not store.points().isEmpty())

    assert collect_sorted_rows(store.points(), "measurement", "value_long") == [
        ("count_pssc", 1),
        ("sum_b", 5),
    ]
