"""Build lookup tables from the logs and use them to enrich metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from minutemill import cdn
from minutemill.analytics import requests, store_health
from minutemill.operators import enrich
from minutemill.operators.aggregate import VALUE_COLUMNS
from minutemill.operators.events import filter_valid_events, parse_declared_fields
from minutemill.operators.lookups import (
    PAIR_COLUMNS,
    learn_lookups,
    lookup_pairs,
    value_history,
)
from minutemill.sources.replay import replay
from minutemill.sources.stores import ArchiveStore
from minutemill.sources.tables import read_logs, read_lookups, read_table
from minutemill.spec import Spec
from minutemill.storage.workspace import materialize, new_folder, write_table
from minutemill.streaming.lookup_feed import LookupFeed
from minutemill.streaming.runner import await_all


def project_lookup_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each event's key-value pair for every declared lookup."""
    spec = Spec(lookups=read_lookups(spark, data_dir))
    events = filter_valid_events(
        parse_declared_fields(read_logs(spark, data_dir), spec)
    )
    return lookup_pairs(events, spec.lookups).select("seq", *PAIR_COLUMNS)


def learn_declared_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every lookup in ``lookup_specs``, keeping the latest value per key by arrival order."""
    spec = Spec(lookups=read_lookups(spark, data_dir))
    events = filter_valid_events(
        parse_declared_fields(read_logs(spark, data_dir), spec)
    )
    return write_table(
        learn_lookups(events, spec.lookups), new_folder(spark, "learned-lookups")
    )


def write_lookup_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the host and group pairs of the replayed feed, with a restart, and read them back."""
    base_dir = new_folder(spark, "lookup-feed")
    feed = LookupFeed(spark, base_dir, cdn.HIERARCHY)
    for logs in replay(
        read_table(spark, data_dir, "raw_logs"), "seq", f"{base_dir}/raw"
    ):
        await_all(feed.start(logs))
    return feed.read().select("lookup_name", "seq", "lookup_key", "lookup_value")


def lookup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lookup changelog to the current value of every key."""
    mappings = (
        ArchiveStore(spark, data_dir)
        .mappings()
        .select(*PAIR_COLUMNS, "seq", "written_at")
    )
    return write_table(mappings, new_folder(spark, "compacted-lookups"))


def lookup_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the lookup changelog to an SCD Type 2 table with each value's validity interval."""
    history = value_history(ArchiveStore(spark, data_dir).pairs())
    return write_table(history, new_folder(spark, "lookup-history"))


def enrich_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the stored status counts with each host's current cache group."""
    store = ArchiveStore(spark, data_dir)
    points = enrich.enrich(
        store.live(cdn.STATUS_COUNT), store.mappings(), [cdn.HOST_GROUP_LOOKUP]
    )
    return points.select(
        *cdn.STATUS_COUNT.tags, "window_start", "cachegroup", "value_long"
    )


def enrich_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every stored point with its current cache group, then with that group's network."""
    store = ArchiveStore(spark, data_dir)
    points = enrich.enrich(store.live(), store.mappings(), cdn.HIERARCHY)
    return points.select(*cdn.POINT, "cachegroup", "cdn", *VALUE_COLUMNS)


def enrich_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute stored bytes to a group and network with as-of joins, ignoring later changes."""
    store = ArchiveStore(spark, data_dir)
    point_keys = [*cdn.BYTES_SUM.tags, "window_start"]
    points = (
        store.live(cdn.BYTES_SUM)
        .groupBy(*point_keys)
        .agg(F.sum("value_long").alias("value_long"))
    )
    for lookup in cdn.HIERARCHY:
        points = enrich.enrich_as_of(materialize(points), store.pairs(), lookup)
    return points.select(*point_keys, "cachegroup", "cdn", "value_long")


def unmapped_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hosts and groups that the lookups cannot resolve, with the traffic for each."""
    store = ArchiveStore(spark, data_dir)
    return store_health.unmapped_keys(store.live(), store.pairs())


def attribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure traffic that latest-value enrichment attributes to a group that did not serve it."""
    return requests.attribution_drift(read_table(spark, data_dir, "edge_requests"))
