"""Tests that replaying synthetic rows causes no recomputation across job restarts."""

from pathlib import Path

from pyspark.sql.functions import udf

from minutemill.sources.replay import replay
from minutemill.streaming import runner
from tests.support import collect_sorted_rows


def test_replay_computes_rows_once_and_leaves_no_state_changelogs(spark, home):
    udf_calls = spark.sparkContext.accumulator(0)
    batch_counts = []

    @udf("long")
    def tracked_parity(number):
        udf_calls.add(1)
        return number % 2

    def collect_batch(batch_df, _) -> None:
        batch_counts.append(collect_sorted_rows(batch_df))

    source_df = (
        spark.range(8, numPartitions=1)
        .withColumn("parity", tracked_parity("id"))
        .repartition(2, "id")
    )
    for stream in replay(source_df, "id", f"{home}/feed", [4], shuffled=True):
        counts_df = stream.groupBy("parity").count()
        runner.await_all(
            runner.for_each_batch(
                counts_df, collect_batch, f"{home}/state", None, "update"
            )
        )

    assert batch_counts == [[(0, 2), (1, 2)], [(0, 4), (1, 4)]]
    assert udf_calls.value == 8
    assert not list(Path(home).rglob("*.changelog"))
