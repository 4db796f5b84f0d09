"""Publishes every lookup pair in a feed, for consumers that need the full history."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from minutemill.operators.events import filter_valid_events, parse_declared_fields
from minutemill.operators.lookups import lookup_pairs
from minutemill.sources.tables import SCHEMAS
from minutemill.spec import Lookup, Spec, TimeRule
from minutemill.streaming import runner


@dataclass(frozen=True)
class LookupFeed:
    """A changelog stored under ``home``, partitioned by lookup name."""

    spark: SparkSession
    home: str
    lookups: tuple[Lookup, ...]
    time_rule: TimeRule = TimeRule()

    def start(self, logs: DataFrame, every: timedelta | None = None) -> StreamingQuery:
        """Append lookup pairs from all valid events in ``logs``, even late or duplicate ones."""
        parsed_df = parse_declared_fields(
            logs, Spec(lookups=self.lookups, time_rule=self.time_rule)
        )
        writer = (
            lookup_pairs(filter_valid_events(parsed_df), self.lookups)
            .writeStream.format("parquet")
            .partitionBy("lookup_name")
            .option("path", f"{self.home}/pairs")
        )
        return runner.start(self.spark, writer, f"{self.home}/state", every)

    def read(self) -> DataFrame:
        """Return all lookup pairs published so far."""
        return self.spark.read.schema(SCHEMAS["lookup_changelog"]).parquet(
            f"{self.home}/pairs"
        )
