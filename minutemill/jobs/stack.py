"""Runs the full pipeline from a single spec: pre-filter, aggregator and exporter.

The stages communicate only through the filtered feed and the changelogs, and each has its own
checkpoint, so they can also run as separate applications and resume independently.
"""

import logging

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from minutemill.jobs.exporter import Exporter, configured_sinks
from minutemill.sinks.remote import DeliveryConfig
from minutemill.sources.stores import JobStore
from minutemill.spec import Spec
from minutemill.streaming.aggregator import Aggregator
from minutemill.streaming.prefilter import Forwarder
from minutemill.streaming.runner import await_all
from minutemill.streaming.watchdog import CounterWatchdog

log = logging.getLogger(__name__)


def start_prefilter(spark: SparkSession, spec: Spec) -> list[StreamingQuery]:
    """Start the pre-filter and its monitoring query. Both run until stopped."""
    forwarder = Forwarder(spark, spec)
    return [forwarder.start(spec.timing.count_period), forwarder.start_meters()]


def start_aggregator(
    spark: SparkSession, spec: Spec, delivery: DeliveryConfig = DeliveryConfig()
) -> list[StreamingQuery]:
    """Start the aggregator and its watchdog. Both run until stopped."""
    aggregator_query = Aggregator(spark, spec, delivery).start(
        spec.timing.publish_period
    )
    return [aggregator_query, CounterWatchdog(spark, spec, delivery).start()]


def start_stack(
    spark: SparkSession, spec: Spec, delivery: DeliveryConfig = DeliveryConfig()
) -> list[StreamingQuery]:
    """Start all stages as streaming queries that run until stopped."""
    exporter = _build_exporter(spark, spec, delivery)
    prefilter_queries = start_prefilter(spark, spec) if spec.prefilter else []
    return [
        *prefilter_queries,
        *start_aggregator(spark, spec, delivery),
        exporter.start(),
    ]


def catch_up(
    spark: SparkSession, spec: Spec, delivery: DeliveryConfig = DeliveryConfig()
) -> None:
    """Run the pre-filter and the aggregator over all data currently available in the feed."""
    aggregator = Aggregator(spark, spec, delivery)
    if spec.prefilter:
        forwarder = Forwarder(spark, spec)
        await_all(forwarder.start())
        log.info("pre-filter routes: %s", forwarder.route_counts())
    aggregator.catch_up()


def drain_stack(
    spark: SparkSession, spec: Spec, delivery: DeliveryConfig = DeliveryConfig()
) -> dict[str, int]:
    """Catch up with the feed, export all windows and return point counts per sink."""
    catch_up(spark, spec, delivery)
    return _build_exporter(spark, spec, delivery).export()


def _build_exporter(
    spark: SparkSession, spec: Spec, delivery: DeliveryConfig
) -> Exporter:
    spec.require("home")
    sinks = configured_sinks(spark, spec, delivery)
    return Exporter(spark, spec, JobStore(spark, spec.home), sinks)
