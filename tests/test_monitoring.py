"""Test the streaming watchdog and rate meters using synthetic logs and a manually set clock."""

from dataclasses import replace
from datetime import timedelta
from math import exp

import pytest
from pyspark.errors import StreamingQueryException

from minutemill import cdn
from minutemill.functions.clock import ReplayClock
from minutemill.operators.counters import find_stalls
from minutemill.session import temporary_settings
from minutemill.sinks.remote import dry_run, read_journal
from minutemill.spec import SeriesDatabase
from minutemill.streaming.aggregator import Aggregator
from minutemill.streaming.prefilter import Forwarder, read_forwarded
from minutemill.streaming.runner import await_all
from minutemill.streaming.watchdog import CounterWatchdog
from tests.support import (
    LogProducer,
    make_timestamp,
    crash_after,
    make_payload,
    collect_sorted_rows,
    running,
    wait_until,
)

MATCHING_PAYLOAD = make_payload(type="custom_ats_2", cachegroup="us-ga-atlanta-1")
SHORT_INTERVAL = timedelta(milliseconds=100)


def test_watchdog_reports_stall_while_feed_is_idle(spark, home, caplog):
    spec = cdn.bundled_spec("all_traffic", home)
    watchdog_spec = replace(
        spec, series_database=SeriesDatabase("http://series.example", "ops")
    )
    producer = LogProducer(spark, spec.feed)
    clock = ReplayClock()
    delivery = dry_run(f"{home}/sent")

    def catch_up_and_create_watchdog(seconds: int) -> CounterWatchdog:
        Aggregator(spark, spec).catch_up()
        clock.now = make_timestamp(seconds=seconds)
        return CounterWatchdog(spark, watchdog_spec, delivery, clock, "one")

    producer.send(make_timestamp(seconds=0), "junk")
    producer.send(
        make_timestamp(seconds=20),
        make_payload(make_timestamp()),
        make_payload(make_timestamp()),
    )
    catch_up_and_create_watchdog(39).take_readings()
    with running(catch_up_and_create_watchdog(50).start()):
        wait_until(
            lambda: "one has taken in nothing since 2024-01-01 00:00:30" in caplog.text
        )
    # This event is counted after its interval was sampled, so it appears in the next reading.
    producer.send(make_timestamp(seconds=45), make_payload(make_timestamp()))
    (watchdog := catch_up_and_create_watchdog(70)).take_readings()

    assert [row[1:] for row in collect_sorted_rows(watchdog.read())] == [
        (
            make_timestamp(seconds=10),
            0,
            False,
            None,
            "messageCount,hostname=one value=0",
        ),
        (
            make_timestamp(seconds=20),
            0,
            False,
            None,
            "messageCount,hostname=one value=0",
        ),
        (
            make_timestamp(seconds=30),
            2,
            False,
            None,
            "messageCount,hostname=one value=2",
        ),
        (make_timestamp(seconds=40), 2, True, make_timestamp(seconds=30), None),
        (make_timestamp(seconds=50), 2, True, make_timestamp(seconds=30), None),
        (
            make_timestamp(seconds=60),
            3,
            False,
            None,
            "messageCount,hostname=one value=3",
        ),
        (make_timestamp(seconds=70), 3, True, make_timestamp(seconds=60), None),
    ]
    assert find_stalls(watchdog.read()).count() == 3
    assert read_journal(spark, delivery.journal).count() == 4
    assert watchdog.tally.counts.read().count() == 1


def test_route_counts_survive_progress_buffer_eviction_crash_and_restart(spark, home):
    spec = cdn.bundled_spec("regional_stack", home)
    producer = LogProducer(spark, spec.prefilter.feed)
    forwarder = Forwarder(spark, spec)
    with temporary_settings(
        spark, {"spark.sql.streaming.numRecentProgressUpdates": "2"}
    ):
        with running(query := forwarder.start(SHORT_INTERVAL)):
            for _ in range(5):
                producer.send(make_timestamp(), MATCHING_PAYLOAD, "junk", None)
                query.processAllAvailable()
    producer.send(make_timestamp(), MATCHING_PAYLOAD)
    with crash_after(forwarder.tally.counts), pytest.raises(StreamingQueryException):
        await_all(forwarder.start())

    await_all((restarted := Forwarder(spark, spec)).start())

    assert restarted.route_counts() == {"include": 6, "exclude": 10}
    assert collect_sorted_rows(read_forwarded(spark, spec.feed), "seq") == [
        (3 * batch,) for batch in range(6)
    ]


def test_meters_decay_to_zero_while_idle_and_resume_after_restart(spark, home):
    spec = cdn.bundled_spec("regional_stack", home)
    clock = ReplayClock(make_timestamp(1))
    producer = LogProducer(spark, spec.prefilter.feed)
    single_event_rate = (1 - exp(-1 / 12)) / 5
    for arrived_at, payloads, clock.now in [
        (make_timestamp(), ["junk"] * 2, make_timestamp(1)),
        (make_timestamp(1), [MATCHING_PAYLOAD], make_timestamp(16)),
    ]:
        producer.send(arrived_at, *payloads)
        await_all((forwarder := Forwarder(spark, spec, clock)).start())
        with running(forwarder.start_meters(SHORT_INTERVAL)):
            wait_until(lambda: not forwarder.tally.due(clock()))

    readings = {row[:2]: row[2:] for row in collect_sorted_rows(forwarder.readings())}

    assert len(readings) == forwarder.readings().count() == 16 * 12 + 15 * 12
    assert readings["dropped", make_timestamp(0, 5)] == pytest.approx(
        (2, 2 * single_event_rate)
    )
    assert readings["dropped", make_timestamp(1, 5)] == pytest.approx(
        (2, 2 * single_event_rate * exp(-1))
    )
    assert readings["processed", make_timestamp(1, 5)] == pytest.approx(
        (1, single_event_rate)
    )
    assert (
        readings["dropped", make_timestamp(15)]
        > readings["dropped", make_timestamp(15, 5)]
        == (2, 0)
    )
