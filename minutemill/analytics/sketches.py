"""Queries over bounded-size sketches, for fields whose cardinality is too high for tags."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_contains_key,
    percentile_approx,
    substring_index,
    xxhash64,
)

from minutemill.functions.clock import utc_date
from minutemill.operators.events import (
    filter_valid_events,
    event_time_micros,
    with_event_time,
)
from minutemill.operators.hot_keys import find_hot_keys
from minutemill.operators.payloads import discover_fields
from minutemill.spec import TimeRule

# 2**14 registers give a sketch of at most 16 kB with a standard error of 0.8 percent.
_HLL_PRECISION = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def _hll_sketch(col_name: str) -> Column:
    # Hash the input because the sketch skips empty strings, which are valid values here.
    return hll_sketch_agg(xxhash64(col_name), _HLL_PRECISION)


def build_client_sketches(requests: DataFrame) -> DataFrame:
    """Count requests and build a mergeable HLL sketch of clients (``summary``) per origin and day."""
    return (
        requests.dropna(subset=["shn", "chi"])
        .groupBy("shn", utc_date("event_time").alias("date"))
        .agg(count("*").alias("requests"), _hll_sketch("chi").alias("summary"))
    )


def estimate_distinct_clients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct clients per origin and ``period``: a single day, or ``all`` days."""
    periods = explode(array(col("date").cast("string"), lit("all")))
    return (
        sketches.withColumn("period", periods)
        .groupBy("shn", "period")
        .agg(
            F.sum("requests").alias("requests"),
            hll_sketch_estimate(hll_union_agg("summary")).alias("clients"),
        )
    )


def estimate_latency_percentiles(requests: DataFrame) -> DataFrame:
    """Estimate daily latency percentiles per network, with the exact count and maximum."""
    percentiles = (50, 95, 99)
    estimates = percentile_approx(
        "ttms", [p / 100 for p in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        requests.filter(col("ttms") >= 0)
        .groupBy("cdn", utc_date("event_time").alias("event_date"))
        .agg(
            count("*").alias("requests"),
            F.max("ttms").alias("max_ttms"),
            *(
                estimates[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def field_cardinality(logs: DataFrame, rule: TimeRule = TimeRule()) -> DataFrame:
    """Compute the non-null count and approximate distinct count of each field in valid events."""
    entries = col("entries")
    epoch_field = rule.epoch_field
    text_field = rule.text_field
    event_micros = event_time_micros(
        map_contains_key(entries, epoch_field),
        entries[epoch_field],
        entries[text_field],
        rule,
    )
    return (
        filter_valid_events(with_event_time(discover_fields(logs), event_micros))
        .select(explode(entries).alias("field_name", "text"))
        .filter(col("text").isNotNull())
        .groupBy("field_name")
        .agg(
            count("*").alias("occurrences"),
            hll_sketch_estimate(_hll_sketch("text")).alias("distinct_values"),
        )
    )


def hot_paths(requests: DataFrame, threshold_divisor: int = 500) -> DataFrame:
    """Find the URL paths that receive at least ``1 / threshold_divisor`` of requests.

    A first pass prunes nearly all other paths to avoid shuffling them. The second counts only the
    remaining candidates, so there are no false negatives and the counts are exact.
    """
    paths = requests.dropna(subset="url").select(
        substring_index("url", "?", 1).alias("url_path")
    )
    is_candidate, total = find_hot_keys(paths, ["url_path"], threshold_divisor)
    return (
        paths.filter(lit(False) if is_candidate is None else is_candidate)
        .groupBy("url_path")
        .agg(count("*").alias("estimated_requests"))
        .filter(col("estimated_requests") * threshold_divisor >= total)
        .withColumn("total_requests", lit(total).cast("long"))
    )
