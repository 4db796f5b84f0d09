"""Reports that roll up stored points by host, cache group and CDN.

Each report pre-aggregates by host before joining the lookup tables, to keep the joins small.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    col,
    count,
    desc,
    get,
    grouping_id,
    lit,
    min_by,
    row_number,
    struct,
    try_divide,
    when,
)

from minutemill import cdn
from minutemill.functions.clock import HOUR, MINUTE, floor_time, utc_date
from minutemill.functions.numbers import is_finite, sum_or_zero, sum_where
from minutemill.functions.responses import in_status_class, is_hit
from minutemill.operators.enrich import enrich
from minutemill.operators.joins import null_safe_join
from minutemill.operators.lookups import lookup_table
from minutemill.operators.points import is_metric, total_of

# Rollup tiers from coarsest to finest; each adds one grouping column.
_TIERS = ("all", "cdn", "cachegroup", "host")
_TIER_COLUMNS = ("cdn", "cachegroup", "phn")
_STATUS_CLASSES = {"status_2xx": 2, "status_3xx": 3, "status_4xx": 4, "status_5xx": 5}


def _with_hour(points: DataFrame) -> DataFrame:
    return points.withColumn("hour_start", floor_time("window_start", HOUR))


def _sum_by(df: DataFrame, keys: list[str], value_columns: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in value_columns))


def traffic_rollup(points: DataFrame, mappings: DataFrame) -> DataFrame:
    """Roll up byte sums and status counts into hourly bytes, requests and hosts per ``tier``."""
    host_totals = (
        _with_hour(points.filter(is_metric(cdn.BYTES_SUM, cdn.STATUS_COUNT)))
        .groupBy("hour_start", "phn")
        .agg(
            total_of(cdn.BYTES_SUM).alias("bytes"),
            total_of(cdn.STATUS_COUNT).alias("count"),
        )
    )
    grouping_sets = [
        ["hour_start", *_TIER_COLUMNS[:depth]] for depth in range(len(_TIERS))
    ]
    depth = len(_TIER_COLUMNS) - bit_count(grouping_id())
    return (
        enrich(host_totals, mappings, cdn.HIERARCHY)
        .groupingSets(grouping_sets, *grouping_sets[-1])
        .agg(
            get(lit(list(_TIERS)), depth).alias("tier"),
            sum_or_zero("bytes").alias("total_bytes"),
            sum_or_zero("count").alias("requests"),
            count("*").alias("hosts"),
        )
        .select(
            "hour_start", "tier", *_TIER_COLUMNS, "total_bytes", "requests", "hosts"
        )
    )


def status_mix(points: DataFrame, mappings: DataFrame) -> DataFrame:
    """Return status class counts and server error rate per cache group and five-minute bucket."""
    host_totals = (
        points.filter(is_metric(cdn.STATUS_COUNT))
        .groupBy("phn", floor_time("window_start", 5 * MINUTE).alias("bucket_start"))
        .agg(
            F.sum("value_long").alias("requests"),
            *(
                sum_where(in_status_class(digit), "value_long").alias(name)
                for name, digit in _STATUS_CLASSES.items()
            ),
        )
    )
    enriched = enrich(host_totals, mappings, [cdn.HOST_GROUP_LOOKUP])
    group_totals = _sum_by(
        enriched, ["cachegroup", "bucket_start"], ["requests", *_STATUS_CLASSES]
    )
    return group_totals.withColumns(
        {
            "status_other": col("requests") - sum(map(col, _STATUS_CLASSES)),
            "error_rate": try_divide("status_5xx", "requests"),
        }
    )


def hit_ratio(points: DataFrame, mappings: DataFrame) -> DataFrame:
    """Return the hourly cache hit ratio per CDN and origin."""
    host_totals = (
        _with_hour(points.filter(is_metric(cdn.CACHE_RESULT_COUNT)))
        .groupBy("phn", "shn", "hour_start")
        .agg(
            F.sum("value_long").alias("requests"),
            sum_where(is_hit(), "value_long").alias("hits"),
        )
    )
    enriched = enrich(host_totals, mappings, cdn.HIERARCHY)
    origin_totals = _sum_by(
        enriched, ["cdn", "shn", "hour_start"], ["requests", "hits"]
    )
    return origin_totals.withColumn("hit_ratio", try_divide("hits", "requests"))


def weighted_latency(points: DataFrame, mappings: DataFrame) -> DataFrame:
    """Return hourly mean serving time per cache group, weighting stored means by request count."""
    mean = when(is_finite(col("value_double")), col("value_double"))
    minute_stats = (
        points.filter(is_metric(cdn.SERVE_TIME_MEAN, cdn.STATUS_COUNT))
        .groupBy("phn", "shn", "window_start")
        .agg(
            total_of(cdn.STATUS_COUNT).alias("weight"),
            count(mean).alias("means"),
            F.sum(mean).alias("mean_sum"),
            F.max(mean).alias("worst"),
        )
        .filter(col("means") > 0)
    )
    weight = when(col("weight") > 0, col("weight"))
    host_stats = (
        _with_hour(minute_stats)
        .groupBy("phn", "hour_start")
        .agg(
            F.sum("means").alias("points"),
            sum_where(weight.isNull(), "means").alias("unweighted_points"),
            sum_or_zero(weight * col("means")).alias("requests"),
            F.sum(weight * col("mean_sum")).alias("total_ttms"),
            F.max("worst").alias("worst"),
        )
    )
    return (
        enrich(host_stats, mappings, [cdn.HOST_GROUP_LOOKUP])
        .groupBy("cachegroup", "hour_start")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("points", "unweighted_points", "requests")
            ),
            try_divide(F.sum("total_ttms"), F.sum("requests")).alias("mean_ttms"),
            F.max("worst").alias("worst_ttms"),
        )
    )


def top_origins(points: DataFrame, mappings: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top origins by bytes per CDN and day, with each origin's share of the total."""
    group_keys = ["cdn", "event_date"]
    host_totals = (
        points.filter(is_metric(cdn.BYTES_SUM))
        .groupBy("phn", "shn", utc_date("window_start").alias("event_date"))
        .agg(F.sum("value_long").alias("total_bytes"))
    )
    enriched = enrich(host_totals, mappings, cdn.HIERARCHY)
    origin_totals = _sum_by(enriched, [*group_keys, "shn"], ["total_bytes"])
    # Spark pushes the row number limit down to each task before the shuffle.
    rank_window = Window.partitionBy(*group_keys).orderBy(desc("total_bytes"), "shn")
    top_ranked = origin_totals.withColumn(
        "place", row_number().over(rank_window)
    ).filter(col("place") <= top_n)
    cdn_totals = origin_totals.groupBy(*group_keys).agg(
        F.sum("total_bytes").alias("all_bytes")
    )
    return null_safe_join(top_ranked, cdn_totals, group_keys).select(
        *group_keys,
        "place",
        "shn",
        "total_bytes",
        try_divide("total_bytes", "all_bytes").alias("share"),
    )


def load_imbalance(points: DataFrame, mappings: DataFrame) -> DataFrame:
    """Return the busiest host's bytes divided by the mean of all members, per cache group and hour."""
    members = lookup_table(mappings, cdn.HOST_GROUP_LOOKUP)
    host_totals = (
        _with_hour(points.filter(is_metric(cdn.BYTES_SUM)))
        .groupBy("phn", "hour_start")
        .agg(F.sum("value_long").alias("bytes"))
    )
    busiest_first = struct(bitwise_not("bytes"), "phn")
    group_stats = (
        null_safe_join(host_totals, members, ["phn"], "inner")
        .groupBy("cachegroup", "hour_start")
        .agg(
            count("*").alias("active_hosts"),
            F.sum("bytes").alias("total_bytes"),
            min_by("phn", busiest_first).alias("busiest_host"),
            F.max("bytes").alias("busiest_bytes"),
        )
    )
    group_sizes = members.groupBy("cachegroup").agg(count("*").alias("member_hosts"))
    mean_bytes = col("total_bytes") / col("member_hosts")
    return null_safe_join(group_stats, group_sizes, ["cachegroup"]).select(
        "cachegroup",
        "hour_start",
        "member_hosts",
        *group_stats.columns[2:],
        try_divide("busiest_bytes", mean_bytes).alias("imbalance"),
    )
