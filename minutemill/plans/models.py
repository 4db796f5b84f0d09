"""Models trained on historical traffic and applied to later traffic."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from minutemill import cdn
from minutemill.analytics.anomalies import fit_baselines, score_points
from minutemill.analytics.forecast import forecast_day, forecast_errors
from minutemill.analytics.host_clusters import HostClusters, fit_clusters, host_profiles
from minutemill.analytics.requests import deduplicate_requests
from minutemill.analytics.serve_time import INPUTS, ServeTimeModel
from minutemill.functions.numbers import is_finite
from minutemill.sources.stores import ArchiveStore
from minutemill.sources.tables import read_table
from minutemill.storage.workspace import materialize, new_folder, write_table

log = logging.getLogger(__name__)

LAST_METRIC_DAY = datetime(2024, 3, 6, tzinfo=UTC)
LAST_REQUEST_DAY = datetime(2024, 3, 3, tzinfo=UTC)


def score_metric_anomalies(
    spark: SparkSession, data_dir: str, score_from: datetime = LAST_METRIC_DAY
) -> DataFrame:
    """Fit per-host serving-time baselines on windows before ``score_from`` and score the rest."""
    means = materialize(
        ArchiveStore(spark, data_dir)
        .live(cdn.SERVE_TIME_MEAN)
        .filter(is_finite(col("value_double")))
        .select("seq", "phn", "shn", "window_start", "value_double")
    )
    is_training = col("window_start") < score_from
    baselines = write_table(
        fit_baselines(means.filter(is_training)), new_folder(spark, "baselines")
    )
    scored = score_points(means.filter(~is_training), baselines)
    return scored.select(*means.columns, "baseline", "spread", "score", "anomalous")


def forecast_cdn_traffic(
    spark: SparkSession,
    data_dir: str,
    day: datetime = LAST_REQUEST_DAY,
    training_days: int = 6,
) -> DataFrame:
    """Forecast each CDN's hourly requests on ``day`` from the preceding days."""
    forecasts = forecast_day(
        read_table(spark, data_dir, "edge_requests"), day, training_days
    )
    saved_forecasts = write_table(forecasts, new_folder(spark, "forecasts"))
    log.info("traffic forecast: %s", forecast_errors(saved_forecasts))
    return saved_forecasts


def cluster_host_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hosts by cache hit ratio, error rate and serving time to identify unhealthy ones."""
    profiles = materialize(host_profiles(read_table(spark, data_dir, "edge_requests")))
    model_dir = new_folder(spark, "host-clusters")
    fit_clusters(profiles).save(spark, model_dir)
    return HostClusters.load(spark, model_dir).assign(profiles)


def predict_serve_time(
    spark: SparkSession, data_dir: str, score_from: datetime = LAST_REQUEST_DAY
) -> DataFrame:
    """Fit a serving-time model on requests arriving before ``score_from`` and score the rest."""
    valid_requests = read_table(spark, data_dir, "edge_requests").filter(
        col("ttms") >= 0
    )
    is_training = col("arrived_at") < score_from
    output_dir = new_folder(spark, "serve-time")
    ServeTimeModel(spark, f"{output_dir}/model").fit(
        deduplicate_requests(valid_requests.filter(is_training), *INPUTS, "ttms")
    )

    model = ServeTimeModel(spark, f"{output_dir}/model")
    holdout = deduplicate_requests(valid_requests.filter(~is_training), *INPUTS, "ttms")
    scored = write_table(model.score(holdout), f"{output_dir}/scored")
    log.info("serving-time model: %s", model.errors(scored))
    return scored.select("request_id", "ttms", "expected_ttms")
