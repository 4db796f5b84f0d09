"""Reports over the archive of decoded requests, deduplicated by request ID."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    get,
    lit,
    max_by,
    sort_array,
    stack,
    struct,
    try_divide,
    zeroifnull,
)

from minutemill.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    shift_time,
    utc_date,
)
from minutemill.functions.numbers import sum_or_zero
from minutemill.operators.ranks import percentile_at, rank_values

_BILLING_BUCKET = 5 * MINUTE
_BILLING_PERCENTILE = 95


def deduplicate_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` once per request. Rows sharing an ID are identical, so distinct suffices."""
    return requests.select("request_id", *columns).distinct()


def attribution_drift(requests: DataFrame) -> DataFrame:
    """Compute the daily traffic that is misattributed by using each host's latest cache group."""
    attributed_requests = requests.dropna(subset=["phn", "cachegroup"])
    daily_host_totals = (
        deduplicate_requests(
            attributed_requests, "arrived_at", "event_time", "phn", "cachegroup", "b"
        )
        .groupBy("phn", utc_date("event_time").alias("event_date"), "cachegroup")
        .agg(
            count("*").alias("requests"),
            sum_or_zero("b").alias("total_bytes"),
            F.max(struct("arrived_at", "request_id")).alias("last_request"),
        )
        .withColumnRenamed("cachegroup", "logged_group")
    )
    latest_group = max_by("logged_group", "last_request").over(
        Window.partitionBy("phn")
    )
    return (
        daily_host_totals.withColumn("latest_group", latest_group)
        .filter(col("logged_group") != col("latest_group"))
        .groupBy("event_date", "logged_group", "latest_group")
        .agg(
            count("*").alias("hosts"),
            F.sum("requests").alias("requests"),
            F.sum("total_bytes").alias("total_bytes"),
        )
    )


def daily_bandwidth(requests: DataFrame) -> DataFrame:
    """Compute each network's daily p95 and peak bits per second over five-minute buckets."""
    billable_requests = requests.filter(col("cdn").isNotNull() & (col("b") >= 0))
    buckets = (
        deduplicate_requests(billable_requests, "cdn", "event_time", "b")
        .groupBy("cdn", floor_time("event_time", _BILLING_BUCKET).alias("bucket"))
        .agg(F.sum("b").alias("bytes"))
    )
    # The list is bounded by the 288 buckets in a day. Empty buckets are absent and count as 0.
    bytes_desc = sort_array(collect_list("bytes"), asc=False)
    percentile_index = DAY // _BILLING_BUCKET * (100 - _BILLING_PERCENTILE) // 100
    billed_bytes = zeroifnull(get(bytes_desc, percentile_index))
    bucket_seconds = _BILLING_BUCKET.total_seconds()
    return buckets.groupBy("cdn", utc_date("bucket").alias("event_date")).agg(
        count("*").cast("int").alias("busy_buckets"),
        F.sum("bytes").alias("total_bytes"),
        (billed_bytes * 8.0 / bucket_seconds).alias("p95_bps"),
        (F.max("bytes") * 8.0 / bucket_seconds).alias("peak_bps"),
    )


def latency_percentiles(requests: DataFrame) -> DataFrame:
    """Compute exact hourly latency percentiles, minimum and maximum per cache group."""
    latencies = deduplicate_requests(
        requests.filter(col("ttms") >= 0), "cachegroup", "event_time", "ttms"
    )
    group_cols = ["cachegroup", "hour_start"]
    return (
        rank_values(
            latencies.withColumn("hour_start", floor_time("event_time", HOUR)),
            group_cols,
            "ttms",
        )
        .groupBy(*group_cols)
        .agg(
            F.max("size").alias("requests"),
            F.min("ttms").alias("min_ttms"),
            *(
                percentile_at("ttms", percentile).alias(f"p{percentile}")
                for percentile in (50, 95, 99)
            ),
            F.max("ttms").alias("max_ttms"),
        )
    )


def day_over_day(requests: DataFrame) -> DataFrame:
    """Compare hourly request counts per origin with the previous day, up to the latest arrival."""
    hourly_counts = (
        deduplicate_requests(requests.dropna(subset="shn"), "shn", "event_time")
        .groupBy("shn", floor_time("event_time", HOUR).alias("hour"))
        .count()
    )
    # Emit each count twice: for its own hour, and as the baseline for that hour the next day.
    stacked_counts = stack(
        lit(2), "hour", "count", lit(None), shift_time("hour", DAY), lit(None), "count"
    )
    current = col("requests")
    previous = col("requests_day_before")
    return (
        hourly_counts.select(
            "shn", stacked_counts.alias("hour_start", "own", "history")
        )
        .filter(col("hour_start") <= requests.agg(F.max("arrived_at")).scalar())
        .groupBy("shn", "hour_start")
        .agg(
            sum_or_zero("own").alias("requests"),
            sum_or_zero("history").alias("requests_day_before"),
        )
        .withColumn("relative_change", try_divide(current - previous, previous))
    )
