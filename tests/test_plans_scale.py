"""Test the physical plan properties that determine performance at scale."""

import pytest
from pyspark.sql.functions import col, lit, sha1, when

from minutemill import cdn
from minutemill.operators.counters import sample_counters
from minutemill.operators.enrich import enrich
from minutemill.operators.events import filter_valid_events, parse_logs
from minutemill.operators.lookups import current_mappings
from minutemill.plans import metrics, store, traffic
from minutemill.plans.catalog import all_queries
from minutemill.session import temporary_settings
from minutemill.sources.tables import read_table
from tests.support import get_final_plan


@pytest.fixture(autouse=True)
def whole_plan_text(spark):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


def count_payload_parses(plan: str) -> int:
    """Count parses per payload, excluding the fallback that quotes and reparses rounded numbers."""
    return plan.count("from_json(StructField") - plan.count("regexp_replace(payload")


def test_aggregating_all_metrics_over_many_files_uses_one_scan_and_one_shuffle(
    spark, awkward_dir, home
):
    logs_df = read_table(spark, awkward_dir, "raw_logs")
    parallelism = spark.sparkContext.defaultParallelism
    logs_df.repartition(parallelism).write.parquet(f"{home}/raw_logs.parquet")

    plan = get_final_plan(metrics.aggregate_metrics(spark, home))

    assert [plan.count(node) for node in ("FileScan", "Exchange", "HashAggregate")] == [
        1,
        1,
        2,
    ]


@pytest.mark.parametrize(
    "name",
    ["aggregate_metrics", "filter_include", "resend_audit", "approx_tag_cardinality"],
)
def test_payload_is_parsed_once_without_python_udfs(spark, awkward_dir, name):
    plan = get_final_plan(all_queries()[name](spark, awkward_dir))

    assert count_payload_parses(plan) == plan.count("regexp_extract(") == 1
    assert "Python" not in plan and "Arrow" not in plan


def test_running_total_reads_input_once(spark, awkward_dir):
    events_df = filter_valid_events(
        parse_logs(read_table(spark, awkward_dir, "raw_logs"))
    )

    plan = get_final_plan(sample_counters(events_df, cdn.STANDARD.timing.count_period))

    assert count_payload_parses(plan) == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    sum_plan = get_final_plan(metrics.windowed_sum(spark, awkward_dir))
    bandwidth_plan = get_final_plan(
        traffic.moving_bandwidth_by_host(spark, awkward_dir)
    )

    assert (
        "ReadSchema: struct<event_time:timestamp,phn:string,shn:string,b:bigint>"
        in sum_plan
    )
    assert "IsNotNull(b)" in sum_plan
    assert "EqualTo(measurement,sum_b)" in bandwidth_plan


def test_snapshot_is_partially_aggregated_before_shuffle_without_sorting(
    spark, awkward_dir
):
    plan = get_final_plan(store.read_metric_snapshot(spark, awkward_dir))

    assert "partial_max_by" in plan and "Sort" not in plan


def test_lookup_changelog_is_aggregated_before_sorting(spark, awkward_dir):
    changelog_df = read_table(spark, awkward_dir, "lookup_changelog")

    scan_stage = get_final_plan(current_mappings(changelog_df)).split("Exchange")[-1]

    assert "HashAggregate" in scan_stage and "Sort" not in scan_stage


def test_time_range_scan_prunes_partitions_by_metric_and_date(spark, awkward_dir):
    plan = get_final_plan(store.scan_time_range(spark, awkward_dir))

    partition_filters = plan.split("PartitionFilters: ")[1].split("PushedFilters")[0]
    assert all(
        predicate in partition_filters
        for predicate in ("= count_crc", ">= 2024-03-05", "<= 2024-03-06")
    )


def test_top_n_limit_is_applied_before_shuffle(spark, awkward_dir):
    plan = get_final_plan(traffic.top_origins_by_bytes(spark, awkward_dir))

    assert "row_number(), 5, Partial" in plan


def test_lookup_too_large_to_broadcast_uses_skew_join(spark):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000).cast("string")
    points_df = spark.range(60_000).select(
        skewed_key.alias("phn"), sha1(col("id").cast("string"))
    )
    changelog_df = spark.range(5000).select(
        col("id").alias("seq"),
        lit(cdn.HOST_GROUP_LOOKUP.name).alias("lookup_name"),
        col("id").try_cast("int").cast("string").alias("lookup_key"),
        lit("g").alias("lookup_value"),
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with temporary_settings(spark, skew_join_conf):
        plan = get_final_plan(
            enrich(points_df, current_mappings(changelog_df), [cdn.HOST_GROUP_LOOKUP])
        )

    assert "skew=true" in plan and "Broadcast" not in plan
