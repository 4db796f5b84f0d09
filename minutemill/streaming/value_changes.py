"""Streaming change detection: emits a record only when the value of a lookup key changes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from minutemill.functions import fields
from minutemill.operators.changelog import latest_by_key
from minutemill.operators.events import filter_valid_events, parse_logs
from minutemill.operators.ordered import AdjacentValue, RunningAggregate, scan_hot_keys
from minutemill.spec import Lookup, TimeRule
from minutemill.storage.versioned import TransactionId, VersionedTable
from minutemill.storage.workspace import cached
from minutemill.streaming import runner

_STATE_SCHEMA = (
    "seq bigint, lookup_key string, lookup_value string, event_time timestamp"
)
_CHANGE_SCHEMA = f"{_STATE_SCHEMA}, previous_value string, out_of_date boolean"


class ValueChanges:
    """Tracks changes to one lookup, such as a host's cache group, in a stream ordered by ``seq``.

    A state table holds each key's last value and maximum event time. It is unioned into every batch
    as the key's first row. The batch is scanned in blocks to spread hot keys across tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        home: str,
        lookup: Lookup,
        time_rule: TimeRule = TimeRule(),
    ):
        self.last_values = VersionedTable(
            spark, f"{home}/last_values", schema=_STATE_SCHEMA
        )
        self.changes = VersionedTable(spark, f"{home}/changes", schema=_CHANGE_SCHEMA)
        self._checkpoint = f"{home}/state"
        self._lookup = lookup
        self._time_rule = time_rule

    def start(self, logs: DataFrame, every: timedelta | None = None) -> StreamingQuery:
        """Start appending changes, flagging any that arrive after a newer event as ``out_of_date``."""
        key, value = self._lookup.key, self._lookup.value
        updates = filter_valid_events(
            parse_logs(logs, [key, value], rule=self._time_rule)
        ).select(
            "seq",
            fields.text(key).alias("lookup_key"),
            fields.text(value).alias("lookup_value"),
            "event_time",
        )
        return runner.for_each_batch(
            updates.dropna(), self._follow, self._checkpoint, every
        )

    def _follow(self, updates: DataFrame, txn_id: TransactionId) -> None:
        with cached(updates):
            combined = updates.withColumn("is_new", lit(True)).unionByName(
                self.last_values.read(), allowMissingColumns=True
            )
            # Commit the state last so that a replayed batch sees the same starting state.
            self.changes.append(_detect_changes(combined), txn_id)
            self.changes.tidy()
            max_event_time = F.max("event_time").alias("newest")
            updated_state = latest_by_key(
                combined, ["lookup_key"], max_event_time
            ).select(
                "seq", "lookup_key", "lookup_value", col("newest").alias("event_time")
            )
            self.last_values.replace(updated_state, txn_id)


def _detect_changes(df: DataFrame) -> DataFrame:
    value = col("lookup_value")
    event_time = col("event_time")
    scan_columns = {
        "previous_value": AdjacentValue(value),
        "newest": RunningAggregate(F.max, event_time),
    }
    out_of_date = coalesce(col("newest") > event_time, lit(False)).alias("out_of_date")
    return (
        scan_hot_keys(df, ["lookup_key"], "seq", scan_columns)
        .filter(col("is_new") & ~value.eqNullSafe(col("previous_value")))
        .select("seq", "lookup_key", value, event_time, "previous_value", out_of_date)
    )
