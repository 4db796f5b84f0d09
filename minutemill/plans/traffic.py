"""Traffic reports for dashboards, billing and capacity planning."""

from pyspark.sql import DataFrame, SparkSession

from minutemill.analytics import hierarchy, incidents, requests, smoothing
from minutemill.sources.stores import ArchiveStore
from minutemill.sources.tables import read_table


def traffic_rollup_by_cdn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up hourly bytes and requests from host to cache group, CDN and grand total."""
    store = ArchiveStore(spark, data_dir)
    return hierarchy.traffic_rollup(store.live(), store.mappings())


def status_mix_by_cachegroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each cache group's responses by status class, in five-minute windows."""
    store = ArchiveStore(spark, data_dir)
    return hierarchy.status_mix(store.live(), store.mappings())


def cache_hit_ratio_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly cache hit ratio per origin and CDN."""
    store = ArchiveStore(spark, data_dir)
    return hierarchy.hit_ratio(store.live(), store.mappings())


def weighted_latency_by_cachegroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cache group's hourly weighted mean serving time from stored per-minute means."""
    store = ArchiveStore(spark, data_dir)
    return hierarchy.weighted_latency(store.live(), store.mappings())


def top_origins_by_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five origins by bytes per CDN and day."""
    store = ArchiveStore(spark, data_dir)
    return hierarchy.top_origins(store.live(), store.mappings())


def host_load_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the imbalance of hourly bytes across the hosts of each cache group."""
    store = ArchiveStore(spark, data_dir)
    return hierarchy.load_imbalance(store.live(), store.mappings())


def fill_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-fill and forward-fill gaps of up to an hour in the stored byte series."""
    return smoothing.fill_gaps(ArchiveStore(spark, data_dir).live())


def moving_bandwidth_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing ten-minute moving average of each host's bandwidth."""
    return smoothing.moving_bandwidth(ArchiveStore(spark, data_dir).live())


def bandwidth_p95_by_cdn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each CDN's daily 95th-percentile and peak bandwidth for billing."""
    return requests.daily_bandwidth(read_table(spark, data_dir, "edge_requests"))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact hourly latency percentiles per cache group, which stored means cannot give."""
    return requests.latency_percentiles(read_table(spark, data_dir, "edge_requests"))


def day_over_day_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each origin's hourly requests with the same hour of the previous day."""
    return requests.day_over_day(read_table(spark, data_dir, "edge_requests"))


def error_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each origin's minutes with elevated server errors into incidents."""
    return incidents.detect_origin_incidents(
        read_table(spark, data_dir, "edge_requests")
    )


def explain_error_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each spike in server errors to CDNs, cache groups, hosts and origins."""
    return incidents.explain_spikes(read_table(spark, data_dir, "edge_requests"))
