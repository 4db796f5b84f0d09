"""Approximate queries for cases where an exact result would require too large a shuffle."""

from pyspark.sql import DataFrame, SparkSession

from minutemill.analytics import sketches
from minutemill.sources.tables import read_logs, read_table
from minutemill.storage.workspace import new_folder, write_table


def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per origin and day, and estimate distinct clients from the sketches alone."""
    client_sketches = sketches.build_client_sketches(
        read_table(spark, data_dir, "edge_requests")
    )
    return sketches.estimate_distinct_clients(
        write_table(client_sketches, new_folder(spark, "client-summaries"))
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily latency percentiles per network."""
    return sketches.estimate_latency_percentiles(
        read_table(spark, data_dir, "edge_requests")
    )


def approx_tag_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each log field to determine which are safe to use as tags."""
    return sketches.field_cardinality(read_logs(spark, data_dir))


def approx_hot_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the paths that receive at least 1 in 500 requests."""
    return sketches.hot_paths(read_table(spark, data_dir, "edge_requests"))
