"""Test arrival ordering for Kafka topics, text directories and replays, using synthetic logs."""

from pathlib import Path

from minutemill import cdn
from minutemill.operators.events import parse_declared_fields
from minutemill.operators.lookups import learn_lookups
from minutemill.session import temporary_settings
from minutemill.sources.feed import logs_from_records, read_folder
from minutemill.sources.replay import PART_SPAN, replay, size_boundaries
from minutemill.spec import Folder, Spec
from minutemill.streaming.aggregator import Aggregator
from tests.support import make_timestamp, create_df, make_payload, collect_sorted_rows

KAFKA_RECORD_SCHEMA = (
    "key string, value string, timestamp timestamp, partition int, offset bigint"
)


def test_records_sort_by_timestamp_partition_and_offset_with_large_values(spark):
    positions = [
        (0, 8191),
        (0, 8192),
        (0, 10**17 - 1),
        (255, 0),
        (256, 0),
        (99_999, 10**17 - 1),
    ]
    positions = [
        *((make_timestamp(), *position) for position in positions),
        (make_timestamp(seconds=1e-6), 0, 0),
    ]
    rows = [
        ("s", make_payload(make_timestamp(), phn="h", cachegroup=n), *position)
        for n, position in enumerate(positions)
    ]

    logs_df = logs_from_records(create_df(spark, KAFKA_RECORD_SCHEMA, rows))

    assert [
        payload for _, payload in collect_sorted_rows(logs_df, "seq", "payload")
    ] == [row[1] for row in rows]
    assert logs_df.select("seq").distinct().count() == len(rows)
    mappings_df = learn_lookups(
        parse_declared_fields(logs_df.limit(2), cdn.STANDARD), [cdn.HOST_GROUP_LOOKUP]
    )
    assert collect_sorted_rows(mappings_df, "lookup_value") == [("1",)]


def test_lookup_uses_last_line_per_key_across_file_splits(spark, home):
    feed = Folder(f"{home}/logs", "text")
    file = Path(home, "logs", "moves.log")
    file.parent.mkdir()
    now_ms = round(file.parent.stat().st_mtime * 1000)
    assignments = [(host, group) for group in ("old", "new") for host in range(200)]
    lines = [
        make_payload(cqtq=now_ms, phn=host, cachegroup=group)
        for host, group in assignments
    ]
    file.write_text("\n".join(lines))
    aggregator = Aggregator(
        spark, Spec(lookups=(cdn.HOST_GROUP_LOOKUP,), home=home, feed=feed)
    )
    small_split_settings = {
        "spark.sql.files.maxPartitionBytes": "5000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "30",
    }

    with temporary_settings(spark, small_split_settings):
        aggregator.catch_up()
        ordered_payloads = [
            payload
            for _, payload in collect_sorted_rows(
                read_folder(spark, feed), "seq", "payload"
            )
        ]

    assert ordered_payloads == lines
    assert (
        collect_sorted_rows(aggregator.store.mappings(), "lookup_value")
        == [("new",)] * 200
    )


def test_replay_batches_are_bounded_by_time_span_or_row_count(spark, home):
    timestamps = [make_timestamp(hours=hour) for hour in (*range(0, 150, 7), 9000)]
    df, seen = create_df(spark, "arrived_at timestamp", zip(timestamps)), []

    for _ in replay(df, "arrived_at", home):
        written_rows = collect_sorted_rows(
            spark.read.parquet(home, recursiveFileLookup=True)
        )
        batch = [timestamp for (timestamp,) in written_rows[len(seen) :]]
        assert batch and batch[-1] - batch[0] < PART_SPAN
        seen += batch

    assert seen == timestamps
    assert len(size_boundaries(spark.range(1000), "id", part_rows=100)) == 9
