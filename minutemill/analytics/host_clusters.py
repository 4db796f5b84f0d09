"""Cluster cache hosts by behaviour with k-means, initialized deterministically to be reproducible."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    floor,
    lit,
    log1p,
    stddev_pop,
    struct,
    transform,
    var_pop,
    zeroifnull,
)

from minutemill.analytics.requests import deduplicate_requests
from minutemill.functions.literals import typed_literal
from minutemill.functions.responses import is_hit, is_server_error
from minutemill.operators.ordered import RunningAggregate, scan
from minutemill.storage.files import SharedFolder
from minutemill.storage.workspace import cached

FEATURES = ("hit_share", "error_share", "mean_log_ttms")

Centroids = Sequence[Sequence[float]]

# Initial centroids as z-scores: a healthy, a cold-cache, a failing and a slow host.
_SEED_CENTROIDS = ((0.0, 0.0, 0.0), (-2.0, 0.0, 0.0), (0.0, 2.0, 0.0), (0.0, 0.0, 2.0))
# Stop when another iteration would reassign at most this fraction of the hosts.
_CONVERGENCE_TOLERANCE = 0.02
# A smaller standard deviation is floating-point noise from a constant feature.
_MIN_STDDEV = 1e-12
_MODEL_FILE = "host_clusters.json"


@dataclass(frozen=True)
class HostClusters:
    """K-means model: feature scaling parameters and centroids in the standardized space."""

    means: Sequence[float]
    deviations: Sequence[float]
    centres: Centroids = _SEED_CENTROIDS

    def standardized(self) -> Column:
        """Return the feature array scaled to zero mean and unit variance; constant features are 0."""
        return array(
            *(
                (col(name) - mean) / stddev if stddev > _MIN_STDDEV else lit(0.0)
                for name, mean, stddev in zip(
                    FEATURES, self.means, self.deviations, strict=True
                )
            )
        )

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add the ``cluster_id`` of the nearest centroid, including for hosts unseen in training."""
        return profiles.withColumn(
            "cluster_id", _nearest_centroid(self.standardized(), self.centres)
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to ``folder``, raising ``FileExistsError`` if it already contains one."""
        if not SharedFolder(spark, folder).publish_text(
            _MODEL_FILE, json.dumps(asdict(self))
        ):
            raise FileExistsError(f"{folder} already holds a model")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "HostClusters":
        """Load a model written by :meth:`save`."""
        return cls(**json.loads(SharedFolder(spark, folder).read_text(_MODEL_FILE)))


class _ClusterSummary(NamedTuple):
    """Cluster means, within-cluster sum of squares and reassigned host count for an assignment."""

    means: Centroids
    cost: float
    moved: int


def host_profiles(requests: DataFrame, min_requests: int = 10) -> DataFrame:
    """Compute features for each host with at least ``min_requests`` valid requests."""
    valid_requests = requests.dropna(subset=["phn", "pssc", "crc"]).filter(
        col("ttms") >= 0
    )
    return (
        deduplicate_requests(valid_requests, "phn", "pssc", "crc", "ttms")
        .groupBy("phn")
        .agg(
            count("*").alias("requests"),
            avg(is_hit().cast("int")).alias("hit_share"),
            avg(is_server_error().cast("int")).alias("error_share"),
            avg(log1p("ttms")).alias("mean_log_ttms"),
        )
        .filter(col("requests") >= min_requests)
    )


def fit_clusters(profiles: DataFrame) -> HostClusters:
    """Fit k-means from the seed centroids and from latency bands; return the lower-cost model."""
    moments = (agg_func(name) for agg_func in (avg, stddev_pop) for name in FEATURES)
    host_count, *stats = profiles.agg(count("*"), *map(zeroifnull, moments)).first()
    model = HostClusters(
        means=stats[: len(FEATURES)], deviations=stats[len(FEATURES) :]
    )
    if not host_count:
        return model
    with cached(profiles.withColumn("point", model.standardized())) as points:
        band_summary = _summarize_clusters(
            _with_latency_band(points, host_count), col("band"), col("band")
        )
        _, centroids = min(
            _run_kmeans(points, seeds, host_count)
            for seeds in (_SEED_CENTROIDS, band_summary.means)
        )
    return replace(model, centres=centroids)


def _nearest_centroid(point: Column, centroids: Centroids) -> Column:
    def squared_distance(centroid: Column) -> Column:
        return sum((point[i] - centroid[i]) ** 2 for i in range(len(FEATURES)))

    distances = transform(
        typed_literal(centroids, "array<array<double>>"), squared_distance
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _summarize_clusters(
    points: DataFrame, cluster: Column, previous_cluster: Column
) -> _ClusterSummary:
    """Summarize an assignment in a single pass, collecting one row per cluster to the driver."""
    coordinates = [col("point")[i] for i in range(len(FEATURES))]
    cluster_stats = points.groupBy(cluster.alias("cluster")).agg(
        array(*map(avg, coordinates)).alias("mean"),
        (sum(map(var_pop, coordinates)) * count("*")).alias("cost"),
        count_if(cluster != previous_cluster).alias("moved"),
    )
    rows = sorted(cluster_stats.collect())
    return _ClusterSummary(
        means=tuple(tuple(row.mean) for row in rows),
        # Round so that identical clusterings have equal cost regardless of summation order.
        cost=round(sum(row.cost for row in rows), 6),
        moved=sum(row.moved for row in rows),
    )


def _run_kmeans(
    points: DataFrame, centroids: Centroids, host_count: int
) -> tuple[float, Centroids]:
    """Run Lloyd's algorithm from ``centroids`` and return the final cost and centroids."""
    cluster = _nearest_centroid(col("point"), centroids)
    summary = _summarize_clusters(points, cluster, cluster)
    while True:
        next_cluster = _nearest_centroid(col("point"), summary.means)
        next_summary = _summarize_clusters(points, next_cluster, cluster)
        if (
            next_summary.moved <= _CONVERGENCE_TOLERANCE * host_count
            or next_summary.cost >= summary.cost
        ):
            return summary.cost, centroids
        centroids = summary.means
        cluster = next_cluster
        summary = next_summary


def _with_latency_band(points: DataFrame, host_count: int) -> DataFrame:
    """Add ``band``, splitting hosts into equal-sized latency quantiles, one per cluster."""
    ranked = scan(
        points.withColumn("position", struct("mean_log_ttms", "phn")),
        [],
        "position",
        floor("mean_log_ttms", 3),
        earlier={"faster": RunningAggregate(F.sum, lit(1))},
    )
    band_size, remainder = divmod(host_count, len(_SEED_CENTROIDS))
    band_starts = (
        band * band_size + min(band, remainder)
        for band in range(1, len(_SEED_CENTROIDS))
    )
    return ranked.withColumn(
        "band",
        sum((zeroifnull("faster") >= start).cast("int") for start in band_starts),
    )
