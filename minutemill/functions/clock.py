"""UTC time arithmetic on epoch-aligned intervals, independent of the session time zone."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    struct,
    timestamp_micros,
    to_csv,
    unix_micros,
    when,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Timestamp format used in logs and search documents.
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
_ISO_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z\z"

Clock = Callable[[], datetime]


def wall_clock(delay: timedelta = timedelta(0)) -> Clock:
    """Return a clock that lags the system time by ``delay``."""
    return lambda: datetime.now(UTC) - delay


@dataclass
class ReplayClock:
    """A simulated clock for reprocessing history; it advances only when set or via ``sleep``."""

    now: datetime = EPOCH

    def __call__(self) -> datetime:
        return self.now

    def sleep(self, seconds: float) -> None:
        """Advance the clock by ``seconds`` without blocking."""
        self.now += timedelta(seconds=seconds)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def from_epoch_micros(epoch_micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + timedelta(microseconds=epoch_micros)


def format_interval(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for windows, watermarks and triggers."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def floor_datetime(timestamp: datetime, interval: timedelta) -> datetime:
    """Floor a timezone-aware ``timestamp`` to the start of its interval, in UTC."""
    return EPOCH + (timestamp - EPOCH) // interval * interval


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def tick_number(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the number of whole intervals from the epoch to ``timestamp``."""
    return floor_div(unix_micros(timestamp), to_micros(interval))


def floor_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Floor ``timestamp`` to the start of its interval."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(interval))))


def shift_time(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact ``duration`` to ``timestamp``, unaffected by daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(tick_number(timestamp, DAY).cast("int"))


def format_iso(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as ISO 8601 in UTC, e.g. ``2024-03-04T09:05:00.250Z``."""
    return to_csv(struct(timestamp), {"timeZone": "UTC", "timestampFormat": ISO_FORMAT})


def parse_iso(text: Column) -> Column:
    """Parse the output of :func:`format_iso`; null for any other format or an invalid date."""
    return when(text.rlike(_ISO_PATTERN), text.try_cast("timestamp"))
