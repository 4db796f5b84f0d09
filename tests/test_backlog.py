"""Test backlog processing in a running aggregator, using synthetic logs."""

from dataclasses import replace
from pathlib import Path

from minutemill import cdn
from minutemill.sources.replay import POLL_PERIOD
from minutemill.streaming.aggregator import Aggregator
from minutemill.streaming.runner import backlog_settings, while_running
from tests.support import LogProducer, make_timestamp, make_payload, collect_sorted_rows


def test_backlog_run_skips_changelog_checkpointing_and_shares_state_with_live_runs(
    spark, home
):
    spec = replace(cdn.bundled_spec("all_traffic", home), metrics=(cdn.BYTES_SUM,))
    producer = LogProducer(spark, spec.feed)
    aggregator = Aggregator(spark, spec)

    def send_and_aggregate(num_bytes: int) -> None:
        producer.send(
            make_timestamp(),
            make_payload(make_timestamp(), phn="h", shn="o", b=num_bytes),
        )
        with while_running(aggregator.start(POLL_PERIOD)) as query:
            query.processAllAvailable()

    send_and_aggregate(1)
    with backlog_settings(spark):
        send_and_aggregate(10)
    send_and_aggregate(100)

    assert {file.stem for file in Path(home).rglob("*.changelog")} == {"1", "3"}
    assert collect_sorted_rows(aggregator.store.points(), "value_long") == [(111,)]
