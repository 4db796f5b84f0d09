"""Data quality checks on the changelogs of the standard metrics and their lookups."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from minutemill import cdn
from minutemill.functions.clock import HOUR, floor_time, shift_time
from minutemill.functions.numbers import sum_or_zero
from minutemill.operators.changelog import latest_by_key
from minutemill.operators.joins import null_safe_join
from minutemill.operators.lookups import LOOKUP_KEY, lookup_table
from minutemill.operators.ordered import AdjacentValue, RunningAggregate, scan_hot_keys
from minutemill.operators.points import total_of


def series_cardinality(points: DataFrame) -> DataFrame:
    """Count points and active, new and cumulative series per metric and hour."""
    hourly_series = points.groupBy(
        *cdn.SERIES, floor_time("window_start", HOUR).alias("hour_start")
    ).agg(count("*").alias("points"))
    first_hour = F.min("hour_start").over(Window.partitionBy(*cdn.SERIES))
    cumulative_window = Window.partitionBy("measurement").orderBy("hour_start")
    return (
        hourly_series.withColumn("is_new", col("hour_start") == first_hour)
        .groupBy("measurement", "hour_start")
        .agg(
            F.sum("points").alias("points"),
            count("*").alias("active_series"),
            count_if("is_new").alias("new_series"),
        )
        .withColumn("series_so_far", F.sum("new_series").over(cumulative_window))
    )


def find_count_regressions(count_revisions: DataFrame) -> DataFrame:
    """Find revisions that lowered a count; ``recovered`` means it later regained its prior value."""
    value = col("value_long")
    counts = count_revisions.filter(value.isNotNull()).select("seq", *cdn.POINT, value)
    annotated_counts = scan_hot_keys(
        counts,
        cdn.POINT,
        "seq",
        earlier={
            "previous_seq": AdjacentValue(col("seq")),
            "previous_value": AdjacentValue(value),
        },
        later={"later_peak": RunningAggregate(F.max, value)},
    )
    previous_value = col("previous_value")
    return annotated_counts.filter(value < previous_value).select(
        *counts.columns,
        "previous_seq",
        previous_value,
        coalesce(col("later_peak") >= previous_value, lit(False)).alias("recovered"),
    )


def revised_after_export(revisions: DataFrame, lookback: timedelta) -> DataFrame:
    """Find counts and sums whose final value differs from the last exported value."""
    within_lookback = col("written_at") <= shift_time("window_start", lookback)
    exported_value = max_by("value_long", when(within_lookback, col("seq"))).alias(
        "exported_value"
    )
    return (
        latest_by_key(revisions, cdn.POINT, exported_value)
        .filter(~col("value_long").eqNullSafe(col("exported_value")))
        .select(
            *cdn.POINT,
            "exported_value",
            col("value_long").alias("final_value"),
            col("written_at").alias("final_written_at"),
        )
    )


def unmapped_keys(points: DataFrame, lookup_changelog: DataFrame) -> DataFrame:
    """Report hosts and cache groups that fail enrichment, with the reason and affected volume."""
    hosts = points.groupBy("phn").agg(
        count("*").alias("points"),
        F.min("window_start").alias("first_window"),
        F.max("window_start").alias("last_window"),
        total_of(cdn.BYTES_SUM).alias("total_bytes"),
    )
    latest_mappings = latest_by_key(lookup_changelog, LOOKUP_KEY)
    lookup_misses = []
    for lookup in cdn.HIERARCHY:
        seq_col = f"seq_in_{lookup.name}"
        lookup_df = lookup_table(latest_mappings, lookup, "seq").withColumnRenamed(
            "seq", seq_col
        )
        hosts = null_safe_join(hosts, lookup_df, [lookup.key])
        lookup_miss = struct(
            lit(lookup.name).alias("lookup_name"),
            col(lookup.key).alias("lookup_key"),
            when(col(seq_col).isNull(), "never_seen")
            .otherwise("removed")
            .alias("reason"),
        )
        lookup_misses.append(when(col(lookup.value).isNull(), lookup_miss))
    return (
        hosts.withColumn("miss", coalesce(*lookup_misses))
        .filter(col("miss").isNotNull())
        .groupBy("miss.lookup_name", "miss.lookup_key", "miss.reason")
        .agg(
            F.sum("points").alias("points"),
            F.min("first_window").alias("first_window"),
            F.max("last_window").alias("last_window"),
            sum_or_zero("total_bytes").alias("total_bytes"),
        )
    )
