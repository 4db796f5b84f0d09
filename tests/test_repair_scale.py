"""Tests for the repair job with many stored points, using synthetic logs."""

from dataclasses import replace
from unittest import mock

from pyspark.sql.functions import lit

from minutemill import cdn
from minutemill.jobs.repair import Repair
from minutemill.operators import tasks
from minutemill.streaming.aggregator import Aggregator
from tests.support import (
    LogProducer,
    make_timestamp,
    get_final_plan,
    make_payload,
    collect_sorted_rows,
)


def test_repair_upserts_only_affected_points_with_bounded_task_size(
    spark, home, monkeypatch
):
    spec = replace(cdn.bundled_spec("all_traffic", home), metrics=(cdn.BYTES_SUM,))
    logs = [
        make_payload(make_timestamp(), phn=f"h{i}", shn="o", b=3) for i in range(199)
    ]
    producer = LogProducer(spark, spec.feed)
    repair = Repair(spark, spec)
    producer.send(make_timestamp(), *logs[1:])
    producer.send(make_timestamp(hours=48), *logs[:3])
    Aggregator(spark, spec).catch_up()
    changelog = repair.store.metric_changelog
    to_delete_df = changelog.read().filter("tags.phn = 'h2'")
    changelog.upsert(
        changelog.as_revisions(
            to_delete_df.withColumn("value_long", lit(None).cast("long"))
        )
    )
    monkeypatch.setattr(tasks, "TASK_ROWS", 20)

    with mock.patch.object(changelog, "upsert", wraps=changelog.upsert) as upsert_spy:
        repair.run()

    (revisions_df,) = upsert_spy.call_args.args
    assert collect_sorted_rows(revisions_df, "tags.phn", "value_long") == [
        ("h0", 3),
        ("h1", 6),
        ("h2", 3),
    ]
    assert revisions_df.rdd.getNumPartitions() == 11
    assert "Join" not in get_final_plan(revisions_df)
