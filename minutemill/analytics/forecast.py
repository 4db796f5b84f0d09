"""Forecast each CDN's hourly requests from its daily seasonality.

The baseline is the CDN's own mean for each hour of the day, which is noisy with only a few days of
data. The profile pooled across all CDNs, scaled to the CDN's volume, has lower variance but may be
biased. The forecast blends the two: the more of their difference is explained by day-to-day noise,
the more weight the pooled profile gets (James-Stein shrinkage).
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    pmod,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
)

from minutemill.analytics.requests import deduplicate_requests
from minutemill.functions.clock import DAY, HOUR, floor_div, to_micros, micros_between
from minutemill.functions.numbers import root_mean_square, sum_where
from minutemill.operators.joins import null_safe_join
from minutemill.storage.workspace import materialize

_HOURS_PER_DAY = DAY // HOUR
# Cap the shrinkage, because a few days of data give only a rough estimate of the noise.
_MAX_SHARED_WEIGHT = 0.6


class ForecastErrors(NamedTuple):
    """Root mean squared errors in requests per hour."""

    model: float | None
    baseline: float | None


def forecast_day(requests: DataFrame, day: datetime, training_days: int) -> DataFrame:
    """Return ``forecast``, ``baseline`` and ``actual`` requests per CDN for 24 hours from ``day``.

    The forecast is trained only on the preceding ``training_days``.
    """
    profiles = materialize(_hourly_profiles(requests, day, training_days))
    pooled_totals = profiles.groupBy("hour").agg(F.sum("trained").alias("all_networks"))
    cdn_window = Window.partitionBy("cdn")
    volume_share = F.sum("trained").over(cdn_window) / F.sum("all_networks").over(
        cdn_window
    )
    baseline = col("baseline")
    shared = col("shared")
    estimates = null_safe_join(profiles, pooled_totals, ["hour"]).withColumns(
        {
            "baseline": col("trained") / training_days,
            "shared": col("all_networks") / training_days * volume_share,
        }
    )
    noise_variance = (col("squares") / training_days - baseline**2) / max(
        training_days - 1, 1
    )
    noise_ratio = estimates.agg(
        try_divide(F.sum(noise_variance), F.sum((baseline - shared) ** 2))
    ).first()[0]
    # Round off floating-point error, which depends on the summation order.
    weight = round(min(noise_ratio or 0.0, _MAX_SHARED_WEIGHT), 3)
    return estimates.select(
        "cdn",
        timestamp_micros(unix_micros(lit(day)) + col("hour") * to_micros(HOUR)).alias(
            "hour_start"
        ),
        "actual",
        baseline,
        (baseline * (1 - weight) + shared * weight).alias("forecast"),
    )


def forecast_errors(forecasts: DataFrame) -> ForecastErrors:
    """Return the RMSE of the model and of the baseline against the actual request counts."""
    errors = (
        root_mean_square(col(name) - col("actual")) for name in ("forecast", "baseline")
    )
    return ForecastErrors(*forecasts.agg(*errors).first())


def _hourly_profiles(
    requests: DataFrame, day: datetime, training_days: int
) -> DataFrame:
    """Return the training counts' sum and sum of squares, and the actual count, per CDN and hour.

    Only CDNs with training data are included, each zero-filled to all 24 hours.
    """
    event_time = col("event_time")
    in_range = (event_time >= day - training_days * DAY) & (event_time < day + DAY)
    hours_ahead = floor_div(micros_between(lit(day), event_time), to_micros(HOUR))
    count = col("count")
    is_training = col("ahead") < 0
    hourly_stats = (
        deduplicate_requests(
            requests.filter(col("cdn").isNotNull() & in_range), "cdn", "event_time"
        )
        .groupBy("cdn", hours_ahead.alias("ahead"))
        .count()
        .groupBy("cdn", pmod("ahead", lit(_HOURS_PER_DAY)).alias("hour"))
        .agg(
            sum_where(is_training, count).alias("trained"),
            sum_where(is_training, count**2).alias("squares"),
            sum_where(~is_training, count).alias("actual"),
        )
    )
    by_hour = map_from_entries(
        collect_list(struct("hour", struct("trained", "squares", "actual")))
    )
    return (
        hourly_stats.groupBy("cdn")
        .agg(by_hour.alias("by_hour"), F.sum("trained").alias("trained"))
        .filter(col("trained") > 0)
        .select(
            "cdn", "by_hour", explode(lit(list(range(_HOURS_PER_DAY)))).alias("hour")
        )
        .select("cdn", "hour", col("by_hour")[col("hour")].alias("counts"))
        .select("cdn", "hour", "counts.*")
        .fillna(0)
    )
