"""Test models on held-out data and on synthetic data with known patterns."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    substring_index,
    timestamp_seconds,
    when,
    xxhash64,
)

from minutemill.analytics.forecast import forecast_day
from minutemill.analytics.host_clusters import FEATURES, HostClusters, fit_clusters
from minutemill.analytics.incidents import DIMENSIONS, explain_spikes
from minutemill.analytics.serve_time import ServeTimeModel
from minutemill.plans import models, traffic
from minutemill.sources.tables import SCHEMAS, read_table
from tests.support import make_timestamp, create_df, collect_sorted_rows

REQUEST_SCHEMA = SCHEMAS["edge_requests"]
PROFILE_SCHEMA = (
    "phn string, hit_share double, error_share double, mean_log_ttms double"
)


def load_archived_requests(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/edge_requests.parquet").drop_duplicates(
        "request_id"
    )


def compute_within_cluster_sse(clusters: list[np.ndarray]) -> float:
    return sum(len(cluster) * cluster.var(axis=0).sum() for cluster in clusters)


def test_forecast_is_no_worse_than_historical_mean(spark, sample_dir):
    requests_pdf = load_archived_requests(sample_dir)
    hourly_counts = requests_pdf.groupby(
        ["cdn", requests_pdf.event_time.dt.floor("h")]
    ).size()

    forecast_rows = collect_sorted_rows(models.forecast_cdn_traffic(spark, sample_dir))

    assert len(forecast_rows) == 24 * requests_pdf.cdn.nunique()
    for cdn, hour, actual, baseline, forecast in forecast_rows:
        history = [
            hourly_counts.get((cdn, hour - timedelta(days=lag)), 0) for lag in range(7)
        ]
        assert (actual, baseline) == (history[0], pytest.approx(np.mean(history[1:])))
        assert forecast >= 0
    actual, baseline, forecast = np.array([row[2:] for row in forecast_rows]).T
    assert np.sum((forecast - actual) ** 2) <= np.sum((baseline - actual) ** 2)


def test_forecast_has_no_leakage_from_target_day(spark, awkward_dir):
    requests_df = read_table(spark, awkward_dir, "edge_requests")
    target_day = models.LAST_REQUEST_DAY
    history_df = requests_df.where(col("event_time") < target_day).repartition(5)

    with_target_day, without_target_day = (
        collect_sorted_rows(
            forecast_day(df, target_day, 6), "cdn", "hour_start", "forecast"
        )
        for df in (requests_df, history_df)
    )

    assert with_target_day and with_target_day == without_target_day


def test_forecast_preserves_daily_seasonality_per_cdn(spark):
    rows = [
        {
            "request_id": day * 24 + hour,
            "event_time": make_timestamp(hours=day * 24 + hour),
            "cdn": cdn,
        }
        for day in range(3)
        for cdn, hour in (("day", 12), ("night", 0))
    ]
    forecasts_df = forecast_day(
        create_df(spark, REQUEST_SCHEMA, rows),
        make_timestamp(hours=72),
        training_days=3,
    )

    assert collect_sorted_rows(
        forecasts_df.where("forecast > 0"), "cdn", "hour_start", "forecast"
    ) == [
        ("day", make_timestamp(hours=84), 1.0),
        ("night", make_timestamp(hours=72), 1.0),
    ]


@pytest.mark.parametrize("archive", ["sample_dir", "awkward_dir"])
def test_host_clusters_converge_with_sse_no_worse_than_latency_quartiles(
    spark, request, archive
):
    data_dir = request.getfixturevalue(archive)
    valid_pdf = (
        load_archived_requests(data_dir)
        .dropna(subset=["phn", "pssc", "crc"])
        .query("ttms >= 0")
    )
    features_by_host = pd.DataFrame(
        {
            "hit_share": valid_pdf.crc.str.contains("HIT"),
            "error_share": valid_pdf.pssc.str.fullmatch("5[0-9][0-9]"),
            "mean_log_ttms": np.log1p(valid_pdf.ttms),
        }
    ).groupby(valid_pdf.phn)
    expected_pdf = features_by_host.mean()[features_by_host.size() >= 10]

    hosts_pdf = (
        models.cluster_host_profiles(spark, data_dir)
        .toPandas()
        .set_index("phn")
        .sort_index()
    )

    pd.testing.assert_frame_equal(hosts_pdf[list(FEATURES)], expected_pdf)
    points = (
        (expected_pdf - expected_pdf.mean()) / expected_pdf.std(ddof=0)
    ).to_numpy()
    clusters = [
        points[hosts_pdf.cluster_id == cluster_id]
        for cluster_id in sorted(set(hosts_pdf.cluster_id))
    ]
    latency_quartiles = np.array_split(
        points[np.argsort(points[:, 2], kind="stable")], 4
    )
    assert (
        compute_within_cluster_sse(clusters)
        <= compute_within_cluster_sse(latency_quartiles) + 1e-9
    )
    centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    assigned_to_nearest = [
        np.linalg.norm(centroids - point, axis=1).argmin() == i
        for i, cluster in enumerate(clusters)
        for point in cluster
    ]
    assert np.mean(assigned_to_nearest) >= 0.95


def test_saved_cluster_model_separates_synthetic_host_types(spark, home):
    rng = random.Random(2)
    host_types = {
        "healthy": (0.9, 0.01, 3),
        "cold": (0.3, 0.01, 3),
        "failing": (0.9, 0.3, 3),
        "slow": (0.9, 0.01, 6),
    }
    hosts = [
        (
            f"{host_type}-{i}",
            *(value * rng.uniform(0.95, 1.05) for value in host_types[host_type]),
        )
        for i, host_type in enumerate([*host_types] * 5 + ["healthy"] * 60)
    ]
    fit_clusters(create_df(spark, PROFILE_SCHEMA, hosts)).save(spark, home)

    unseen_df = create_df(
        spark,
        PROFILE_SCHEMA,
        [(f"{host_type}-new", *values) for host_type, values in host_types.items()],
    )
    assigned_df = HostClusters.load(spark, home).assign(
        unseen_df.union(create_df(spark, PROFILE_SCHEMA, hosts))
    )

    type_cluster_pairs = set(
        collect_sorted_rows(assigned_df, substring_index("phn", "-", 1), "cluster_id")
    )
    assert sorted(cluster_id for _, cluster_id in type_cluster_pairs) == [0, 1, 2, 3]


@pytest.mark.parametrize("count", [0, 1, 6])
def test_identical_host_profiles_form_one_cluster(spark, count):
    profiles_df = create_df(
        spark, PROFILE_SCHEMA, [(str(i), 0.1, 0.0, 3.3) for i in range(count)]
    )
    assert (
        collect_sorted_rows(fit_clusters(profiles_df).assign(profiles_df), "cluster_id")
        == [(0,)] * count
    )


def test_serve_time_model_outperforms_cache_result_baseline(spark, sample_dir):
    requests_pdf = (
        load_archived_requests(sample_dir).query("ttms >= 0").fillna({"crc": "none"})
    )
    requests_pdf = requests_pdf.assign(
        log_ttms=np.log1p(requests_pdf.ttms)
    ).sort_values("request_id")
    train_mask = requests_pdf.arrived_at < models.LAST_REQUEST_DAY
    holdout_pdf = requests_pdf[~train_mask]
    baseline = holdout_pdf.crc.map(
        requests_pdf[train_mask].groupby("crc").log_ttms.mean()
    )

    ids, ttms, predicted_ttms = zip(
        *collect_sorted_rows(models.predict_serve_time(spark, sample_dir))
    )

    assert (list(ids), list(ttms)) == (
        list(holdout_pdf.request_id),
        list(holdout_pdf.ttms),
    )
    model_rmsle, baseline_rmsle = (
        np.sqrt(np.mean((prediction - holdout_pdf.log_ttms) ** 2))
        for prediction in (np.log1p(predicted_ttms), baseline)
    )
    assert model_rmsle <= 0.6 * baseline_rmsle


def test_predictions_are_deterministic_and_finite_for_edge_cases(
    spark, awkward_dir, home
):
    train_df = read_table(spark, awkward_dir, "edge_requests").where("ttms >= 0")
    edge_cases = [{"request_id": -1}, {"request_id": -2, "phn": "new", "b": 2**63 - 1}]
    requests_df = train_df.union(create_df(spark, REQUEST_SCHEMA, edge_cases))
    predictions = []
    for num_partitions in (1, 7):
        model = ServeTimeModel(spark, f"{home}/{num_partitions}")
        model.fit(train_df.repartition(num_partitions))
        predictions.append(
            collect_sorted_rows(model.score(requests_df), "request_id", "expected_ttms")
        )

    assert predictions[0] == predictions[1]
    assert all(
        0 <= predicted_ttms < float("inf") for _, predicted_ttms in predictions[0]
    )
    errors = model.errors(model.score(train_df))
    assert errors.model < errors.baseline


def test_error_spikes_are_attributed_to_injected_outages(spark):
    rng, rows = random.Random(4), []
    for request_id in range(40_000):
        minute = rng.randrange(240)
        host = rng.randrange(12)
        origin = f"o{rng.randrange(6)}"
        cache_group = f"g{host // 2}"
        in_first_outage = 60 <= minute < 70 and (origin == "o1" or host == 7)
        in_second_outage = 180 <= minute < 185 and cache_group == "g0"
        is_error = rng.random() < (0.9 if in_first_outage or in_second_outage else 0.01)
        dimensions = {
            "cdn": f"c{host // 6}",
            "cachegroup": cache_group,
            "phn": f"h{host}",
            "shn": origin,
        }
        status = "503" if is_error else "200"
        rows.append(
            dimensions
            | {
                "request_id": request_id,
                "event_time": make_timestamp(minute),
                "pssc": status,
            }
        )

    causes_df = explain_spikes(create_df(spark, REQUEST_SCHEMA, rows))

    assert collect_sorted_rows(
        causes_df, "started_at", "ended_at", "place", *DIMENSIONS
    ) == [
        (make_timestamp(60), make_timestamp(70), 1, None, None, None, "o1"),
        (make_timestamp(60), make_timestamp(70), 2, None, None, "h7", None),
        (make_timestamp(180), make_timestamp(185), 1, None, "g0", None, None),
    ]
    shares_df = causes_df.groupBy("started_at").sum("explained_share")
    assert all(share > 0.9 for _, share in collect_sorted_rows(shares_df))


@pytest.mark.parametrize("has_outage", [True, False])
def test_spike_detection_uses_per_origin_baseline_across_400_origins(spark, has_outage):
    def hash_bucket(salt: int, num_buckets: int):
        return pmod(xxhash64("id", lit(salt)), lit(num_buckets))

    minute = hash_bucket(1, 60)
    host = hash_bucket(2, 60)
    origin = hash_bucket(3, 400)
    is_down = lit(has_outage) & (origin == 7) & minute.between(20, 29)
    # Origin 8 has a constant 33% error rate, which must not be reported as a spike.
    is_error = is_down | (hash_bucket(4, 100) < when(origin == 8, 33).otherwise(2))
    dimensions = {"cdn": host % 2, "cachegroup": host % 10, "phn": host, "shn": origin}
    requests_df = spark.range(1_200_000).select(
        col("id").alias("request_id"),
        timestamp_seconds(minute * 60 + make_timestamp().timestamp()).alias(
            "event_time"
        ),
        when(is_error, "503").otherwise("200").alias("pssc"),
        *(column.cast("string").alias(name) for name, column in dimensions.items()),
    )

    causes = collect_sorted_rows(
        explain_spikes(requests_df), "started_at", "ended_at", *DIMENSIONS
    )

    assert (
        causes
        == [(make_timestamp(20), make_timestamp(30), None, None, None, "7")]
        * has_outage
    )


def test_error_free_traffic_has_no_spikes(spark):
    rows = [
        {"request_id": i, "event_time": make_timestamp(i), "pssc": "200"}
        for i in range(50)
    ]
    assert explain_spikes(create_df(spark, REQUEST_SCHEMA, rows)).isEmpty()


def test_large_sample_incidents_are_attributed_to_their_origins(spark, sample_dir):
    incidents_df = traffic.error_incidents(spark, sample_dir).where("errors >= 20")
    incident_columns = ("shn", "started_at", "ended_at")
    large_incidents = collect_sorted_rows(incidents_df, *incident_columns)

    causes = collect_sorted_rows(
        traffic.explain_error_spikes(spark, sample_dir), *incident_columns
    )

    assert large_incidents
    for origin, start, end in large_incidents:
        assert any(
            shn == origin and spike_start < end and start < spike_end
            for shn, spike_start, spike_end in causes
        )
