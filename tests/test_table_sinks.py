"""Tests for exporting synthetic points to a table sink."""

from pathlib import Path
from unittest import mock

from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, timestamp_seconds

from minutemill.functions.clock import HOUR, from_epoch_micros
from minutemill.operators import tasks
from minutemill.operators.render import render
from minutemill.sinks.tables import TableSink
from tests.support import make_timestamp, get_final_plan, create_df, collect_sorted_rows


def test_write_shuffles_and_sorts_once_with_one_file_per_partition(
    spark, home, monkeypatch
):
    point_id = col("id") % 800
    rendered_df = spark.range(1600).select(
        point_id.cast("string").alias("line_head"),
        timestamp_seconds(int(make_timestamp().timestamp()) + point_id * 180).alias(
            "window_start"
        ),
        col("id").cast("string").alias("line"),
        col("id").alias("seq"),
    )
    sink = TableSink(spark, home, ["line_head", "window_start"], ["line"], HOUR)
    monkeypatch.setattr(tasks, "TASK_ROWS", 400)
    original_parquet = DataFrameWriter.parquet

    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=original_parquet
    ) as spy:
        assert sink.write(rendered_df) == 1600

    plan = get_final_plan(spy.call_args.args[0]._df)
    assert plan.count("Exchange") == plan.count("Sort ") == 1
    assert len(list(Path(home).rglob("*.parquet"))) == 40
    assert collect_sorted_rows(sink.read(), col("line").cast("int")) == list(
        zip(range(800, 1600))
    )


def test_deduplicates_colliding_document_ids_across_time_periods(spark, home):
    schema = """measurement string, tags map<string, string>, window_start timestamp,
        value_long bigint, value_double double, seq bigint"""
    points = [
        ("sum_b", [("shn", "o")], from_epoch_micros(3_660_000), 1, None, 1),
        ("sum_b", [("shn", "o3")], from_epoch_micros(660_000), 2, None, 2),
    ]
    sink = TableSink(spark, home, ["doc_id"], ["value_long"], HOUR)

    sink.write(render(create_df(spark, schema, points)))

    assert collect_sorted_rows(sink.read(), "value_long") == [(2,)]
