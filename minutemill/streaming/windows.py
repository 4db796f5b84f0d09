"""Windowed aggregates over a stream of decoded requests."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from minutemill.functions.clock import MINUTE, floor_time, format_interval, shift_time
from minutemill.functions.numbers import sum_or_zero
from minutemill.functions.responses import is_server_error
from minutemill.operators.events import accepted_events
from minutemill.spec import AcceptancePolicy
from minutemill.streaming.publisher import WindowPublisher


def _aggregate_by_window(
    df: DataFrame, window: Column, keys: list[str], **aggregates: Column
) -> DataFrame:
    return (
        df.groupBy(window, *keys)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .select(*keys, col("window.start").alias("window_start"), *aggregates)
    )


def _minute_end() -> Column:
    return shift_time(floor_time("event_time", MINUTE), MINUTE)


class UpdatableMinuteWindows(WindowPublisher):
    """Traffic per host, origin and minute, updated by late requests until the state is evicted."""

    _KEYS = ["phn", "shn"]
    _SCHEMA = """
        phn string, shn string, window_start timestamp, requests bigint, late_requests bigint,
        total_bytes bigint, last_arrival timestamp, date date, seq bigint, written_at timestamp"""

    def __init__(
        self,
        spark: SparkSession,
        home: str,
        acceptance: AcceptancePolicy = AcceptancePolicy(),
    ):
        super().__init__(spark, home, self._KEYS, acceptance, self._SCHEMA)

    def start(
        self, requests: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start publishing window updates and quarantining requests that are too early or late."""
        keyed_requests = requests.dropna(subset=self._KEYS)
        windows = _aggregate_by_window(
            accepted_events(keyed_requests, self._acceptance),
            F.window("event_time", format_interval(MINUTE)),
            self._KEYS,
            requests=count("*"),
            late_requests=count_if(col("arrived_at") >= _minute_end()),
            total_bytes=sum_or_zero("b"),
            last_arrival=F.max("arrived_at"),
        )
        return self._start(windows, keyed_requests, _minute_end(), every)


class FinalizedMinuteWindows(WindowPublisher):
    """Traffic per origin and minute, written once and never updated, for append-only sinks.

    A request is counted if it arrives within ``allowed_lateness`` of its event time. A window is
    finalized once the latest request is that far past the window's end.
    """

    _SCHEMA = "shn string, window_start timestamp, requests bigint, total_bytes bigint"

    def __init__(
        self,
        spark: SparkSession,
        home: str,
        allowed_lateness: timedelta = 10 * MINUTE,
        max_disorder: timedelta = timedelta(0),
    ):
        acceptance = AcceptancePolicy(allowed_lateness, timedelta(0), max_disorder)
        super().__init__(spark, home, ["shn"], acceptance, self._SCHEMA)

    def start(
        self, requests: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start appending finalized windows; open windows remain in the state store."""
        keyed_requests = requests.dropna(subset="shn")
        windows = _aggregate_by_window(
            accepted_events(keyed_requests, self._acceptance),
            F.window("event_time", format_interval(MINUTE)),
            ["shn"],
            requests=count("*"),
            total_bytes=sum_or_zero("b"),
        )
        return self._start(windows, keyed_requests, _minute_end(), every, "append")

    def read(self) -> DataFrame:
        """Return the windows finalized so far, as they were appended."""
        return self.changelog.read().drop("seq", "written_at", "date")


@dataclass(frozen=True)
class AlertRule:
    """Alert when errors in a window of ``length`` reach both ``min_errors`` and ``min_percent``."""

    length: timedelta = 5 * MINUTE
    min_errors: int = 5
    min_percent: int = 5


class SlidingErrorRate(WindowPublisher):
    """Server error rate per CDN over a sliding window that advances every minute.

    A late request is still counted in any of its windows that end after its ``released_until``.
    """

    _SCHEMA = """
        cdn string, window_start timestamp, requests bigint, errors bigint, error_rate double,
        alert boolean, date date, seq bigint, written_at timestamp"""

    def __init__(
        self,
        spark: SparkSession,
        home: str,
        rule: AlertRule = AlertRule(),
        acceptance: AcceptancePolicy = AcceptancePolicy(),
    ):
        super().__init__(spark, home, ["cdn"], acceptance, self._SCHEMA)
        self._rule = rule

    def start(
        self, requests: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start publishing an update whenever a request changes a window."""
        rule = self._rule
        total = col("requests")
        errors = col("errors")
        should_alert = (errors >= rule.min_errors) & (
            errors * 100 >= total * rule.min_percent
        )
        keyed_requests = requests.dropna(subset=["cdn", "pssc"])
        windows = _aggregate_by_window(
            accepted_events(keyed_requests, self._acceptance),
            F.window(
                "event_time", format_interval(rule.length), format_interval(MINUTE)
            ),
            ["cdn"],
            requests=count("*"),
            errors=count_if(is_server_error()),
        ).withColumns({"error_rate": errors / total, "alert": should_alert})
        return self._start(windows, keyed_requests, _minute_end(), every)
