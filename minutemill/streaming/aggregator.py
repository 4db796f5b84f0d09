"""Streaming job that aggregates a feed of JSON logs into metric and lookup changelogs."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from minutemill.functions.clock import utc_date
from minutemill.operators import records
from minutemill.operators.aggregate import aggregate_points_with_totals
from minutemill.operators.counters import source_name
from minutemill.operators.events import (
    accepted_events,
    is_accepted,
    parse_declared_fields,
)
from minutemill.operators.lookups import current_mappings, lookup_pairs
from minutemill.operators.points import with_date
from minutemill.operators.rejects import (
    find_rejects,
    find_lagging_rejects,
    drop_valid_payloads,
)
from minutemill.session import run_concurrently
from minutemill.sinks.remote import DeliveryConfig
from minutemill.sinks.topics import publish_records
from minutemill.sources.feed import stream_feed
from minutemill.sources.stores import JobStore
from minutemill.spec import Spec
from minutemill.storage.versioned import TransactionId
from minutemill.streaming import runner
from minutemill.streaming.watchdog import create_message_counter, send_counters

log = logging.getLogger(__name__)


class Aggregator:
    """Aggregates a spec's feed and writes the results to the :class:`JobStore` at ``spec.home``.

    A single query parses each log once and keeps all metrics' open windows in the state store.
    Each micro-batch publishes revisions and lookup pairs, quarantines rejects and counts messages.
    Events from a lagging partition that arrive after their window's state has been evicted are
    also quarantined, so every event is either aggregated or quarantined.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: Spec,
        delivery: DeliveryConfig = DeliveryConfig(),
    ):
        spec.validated().require("home")
        self.store = JobStore(spark, spec.home)
        self.messages = create_message_counter(spark, spec)
        self._spark = spark
        self._spec = spec
        self._delivery = delivery
        self._state = spec.state_folder("aggregator")

    def start(
        self, every: timedelta | None = None, logs: DataFrame | None = None
    ) -> StreamingQuery:
        """Start aggregating the ``logs`` stream, which defaults to the spec's feed."""
        spec = self._spec
        if logs is None:
            spec.require("feed")
            logs = stream_feed(self._spark, spec.feed, self._state)
        parsed_df = drop_valid_payloads(
            parse_declared_fields(logs, spec), spec, spec.acceptance
        )
        parsed_df = runner.with_reusable_exchange(parsed_df, "seq")
        events = accepted_events(parsed_df, spec.acceptance)
        points = aggregate_points_with_totals(events, spec.metrics, spec.timing.window)
        return runner.for_each_result(
            points, parsed_df, self._publish, f"{self._state}/query", every
        )

    def catch_up(self) -> None:
        """Process all data currently available in the feed, then stop."""
        with runner.backlog_settings(self._spark):
            query = self.start()
        runner.await_all(query)

    def _publish(
        self, points: DataFrame, parsed_df: DataFrame, txn_id: TransactionId
    ) -> None:
        run_concurrently(
            parsed_df.sparkSession,
            lambda: self._publish_revisions(points, txn_id),
            lambda: self._publish_pairs(parsed_df, txn_id),
            lambda: self._quarantine(parsed_df, txn_id),
            lambda: self._count_messages(parsed_df, txn_id),
        )

    def _publish_revisions(self, points: DataFrame, txn_id: TransactionId) -> None:
        changelog = self.store.metric_changelog
        unrepaired_df = points.withColumn("recovered", lit(0).cast("long"))
        revisions = changelog.as_revisions(with_date(unrepaired_df))
        if self._spec.changelog_brokers and not changelog.has_applied(txn_id):
            publish_records(
                records.revisions_to_records(revisions), self._spec.changelog_brokers
            )
        changelog.upsert(revisions, txn_id)

    def _publish_pairs(self, parsed_df: DataFrame, txn_id: TransactionId) -> None:
        """Publish a batch's lookup pairs, deduplicated by key as most events repeat a known pair."""
        if not self._spec.lookups:
            return
        events = parsed_df.filter(is_accepted(self._spec.acceptance))
        pairs = current_mappings(lookup_pairs(events, self._spec.lookups))
        if self._spec.changelog_brokers:
            publish_records(
                records.pairs_to_records(pairs), self._spec.changelog_brokers
            )
        self.store.lookup_changelog.upsert(pairs, txn_id)

    def _quarantine(self, parsed_df: DataFrame, txn_id: TransactionId) -> None:
        spec, arrival_cols = self._spec, ["arrived_at"]
        lagging_df = find_lagging_rejects(
            parsed_df, spec, col(runner.RELEASED_UNTIL), arrival_cols
        )
        rejects = find_rejects(
            parsed_df, spec, spec.acceptance, arrival_cols
        ).unionByName(lagging_df)
        self.store.rejects.append(
            rejects.withColumn("date", utc_date("arrived_at")), txn_id
        )
        self.store.rejects.tidy()

    def _count_messages(self, parsed_df: DataFrame, txn_id: TransactionId) -> None:
        is_event = col("event_time").isNotNull().cast("long").alias("messages")
        self.messages.add(
            parsed_df.select(source_name().alias("name"), "arrived_at", is_event),
            txn_id,
        )
        counters = self.messages.totals().toDF(
            "hostname", "sampled_at", "message_total"
        )
        if log.isEnabledFor(logging.INFO):
            log.info(
                "messages so far: %s", counters.agg(F.sum("message_total")).first()[0]
            )
        send_counters(counters, self._spec, self._delivery)
