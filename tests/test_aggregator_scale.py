"""Test that aggregator and reader task sizes stay bounded as input grows, using synthetic logs."""

from dataclasses import replace

from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from minutemill import cdn
from minutemill.operators import tasks
from minutemill.session import temporary_settings
from minutemill.sources import replay
from minutemill.streaming.aggregator import Aggregator
from tests.support import (
    LogProducer,
    make_timestamp,
    get_final_plan,
    create_df,
    make_payload,
    collect_sorted_rows,
)


def test_stored_points_are_aggregated_only_in_bounded_partitions(
    spark, home, monkeypatch
):
    spec = replace(cdn.bundled_spec("all_traffic", home), metrics=(cdn.BYTES_SUM,))
    payloads = [
        make_payload(make_timestamp(), phn=f"h{i}", shn="o", b=i) for i in range(1000)
    ]
    LogProducer(spark, spec.feed).send(make_timestamp(), *payloads)
    (aggregator := Aggregator(spark, spec)).catch_up()
    monkeypatch.setattr(tasks, "TASK_ROWS", 50)

    for points_df in (
        aggregator.store.points(),
        aggregator.store.metric_changelog.current(),
    ):
        assert collect_sorted_rows(points_df, "value_long") == list(zip(range(1000)))
        assert "Aggregate" not in get_final_plan(points_df).split("Exchange")[-1]
        partition_sizes_df = points_df.groupBy(spark_partition_id()).count()
        assert partition_sizes_df.agg(F.max("count")).first()[0] < 100


def test_high_volume_feed_is_replayed_in_more_batches(spark, monkeypatch):
    timestamps = [
        make_timestamp(minute, hours=hour) for hour in range(6) for minute in range(10)
    ]
    df = create_df(spark, "arrived_at timestamp", zip(timestamps))
    monkeypatch.setattr(replay, "PARTITION_ROWS", 5)

    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "4"}):
        assert replay.time_boundaries(df, "arrived_at") == [
            make_timestamp(hours=2),
            make_timestamp(hours=4),
        ]
