"""The deployment specification: feed, metrics, lookups, timing and sinks."""

import re
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import timedelta

from minutemill.functions.clock import DAY, HOUR, MINUTE, SECOND
from minutemill.functions.series import DOCUMENT_FIELDS

ACTIONS = ("count", "sum", "mean")
UNIT_MICROS = {"s": 1_000_000, "ms": 1_000, "us": 1}


class SpecError(ValueError):
    """Raised when a specification is invalid or incomplete."""


def _require_choice(setting: str, value: str, choices: tuple[str, ...]) -> None:
    if value not in choices:
        raise SpecError(f"{setting} must be one of {', '.join(choices)}, not {value!r}")


@dataclass(frozen=True)
class Metric:
    """A count, sum or mean grouped by window and ``tags``.

    ``lookups`` lists the lookups that enrich the metric with additional tags, in order, at export
    time. They never change its grouping.
    """

    name: str
    action: str | None
    field: str | None = None
    tags: tuple[str, ...] | None = ()
    lookups: tuple[str, ...] = ()

    @property
    def measure(self) -> str | None:
        """The field to aggregate. Always None for a count, even if ``field`` is set."""
        return None if self.action == "count" else self.field

    @property
    def problem(self) -> str | None:
        """The validation error that prevents computing the metric, or None if it is valid."""
        if self.action not in ACTIONS:
            return f"unknown action {self.action!r}"
        if self.action != "count" and self.field is None:
            return f"a {self.action} needs an action_field"
        if self.tags is None or None in self.tags:
            return "its tags must be a list of field names"
        return None


@dataclass(frozen=True)
class Lookup:
    """A lookup table that maps the log field ``key`` to its latest ``value`` by arrival order."""

    name: str
    key: str
    value: str


@dataclass(frozen=True)
class TimeRule:
    """A log's event-time fields. ``epoch_field`` takes precedence if present, even when invalid."""

    epoch_field: str = "cqtq"
    epoch_unit: str = "ms"
    text_field: str = "@timestamp"

    def __post_init__(self) -> None:
        _require_choice("epoch_unit", self.epoch_unit, tuple(UNIT_MICROS))


@dataclass(frozen=True)
class AcceptancePolicy:
    """Limits on how far event time may lag or lead arrival time in a stream.

    Comparing each event with its own arrival time makes the result independent of batch boundaries
    and prevents one skewed clock from advancing the watermark past valid data. ``max_disorder`` is
    how far the feed may be out of arrival order (for example, when a topic partition lags) without
    losing accepted events. Events read after their window's state is evicted are rejected.
    """

    max_lateness: timedelta = DAY
    max_lead: timedelta = 5 * MINUTE
    max_disorder: timedelta = 10 * MINUTE

    @property
    def watermark_delay(self) -> timedelta:
        """The maximum time by which an accepted event can lag the latest event."""
        return self.max_lateness + self.max_lead + self.max_disorder


@dataclass(frozen=True)
class Timing:
    """The window size, plus the trigger intervals and time ranges of the periodic jobs."""

    window: timedelta = MINUTE
    publish_period: timedelta = 30 * SECOND
    count_period: timedelta = 10 * SECOND
    export_period: timedelta = MINUTE
    export_lookback: timedelta = 10 * MINUTE
    backfill_chunk: timedelta = HOUR
    backfill_horizon: timedelta = DAY
    table_partition: timedelta = HOUR


@dataclass(frozen=True)
class Brokers:
    """A Kafka cluster, with extra ``options`` for Spark's connector, such as credentials."""

    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def connection(self) -> dict[str, str]:
        """The connection options for a Kafka reader or writer."""
        return {"kafka.bootstrap.servers": self.servers, **self.options}


@dataclass(frozen=True)
class Topic:
    """A Kafka topic of JSON logs. ``start`` is ignored once the job has a checkpoint."""

    brokers: Brokers
    name: str
    start: str = "latest"

    def __post_init__(self) -> None:
        _require_choice("start", self.start, ("earliest", "latest"))


@dataclass(frozen=True)
class Folder:
    """A landing folder for log files: ``json`` or ``parquet`` rows, or raw ``text`` lines."""

    path: str
    format: str = "json"
    start: str = "earliest"
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        _require_choice("format", self.format, ("json", "parquet", "text"))
        _require_choice("start", self.start, ("earliest", "latest"))


Feed = Topic | Folder


@dataclass(frozen=True)
class Prefilter:
    """Forwards logs from ``feed`` in which every listed field contains its configured substring."""

    feed: Feed
    contains: Mapping[str, str]


@dataclass(frozen=True)
class SeriesDatabase:
    """An InfluxDB database that accepts line protocol over HTTP."""

    url: str
    database: str
    retention_policy: str | None = None
    batch_size: int = 2000
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)


@dataclass(frozen=True)
class SearchIndex:
    """An Elasticsearch index that accepts bulk requests. Only older versions need ``doc_type``."""

    url: str
    index: str
    batch_size: int = 25000
    doc_type: str | None = None
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)


@dataclass(frozen=True)
class Spec:
    """The full configuration of a deployment. Batch operators need only the metrics and lookups.

    ``home`` is the shared folder for changelogs and rejected records. ``name`` namespaces the
    streaming jobs' checkpoints and state within it. With ``stable_ids``, document IDs exclude
    lookup tags, so remapping a host updates its documents instead of duplicating them.
    """

    metrics: tuple[Metric, ...] = ()
    lookups: tuple[Lookup, ...] = ()
    time_rule: TimeRule = TimeRule()
    acceptance: AcceptancePolicy = AcceptancePolicy()
    timing: Timing = Timing()
    name: str = "minutemill"
    home: str | None = None
    feed: Feed | None = None
    prefilter: Prefilter | None = None
    changelog_brokers: Brokers | None = None
    series_database: SeriesDatabase | None = None
    search_index: SearchIndex | None = None
    line_table: str | None = None
    document_table: str | None = None
    stable_ids: bool = False

    @property
    def usable_metrics(self) -> tuple[Metric, ...]:
        """The metrics that can be computed."""
        return tuple(metric for metric in self.metrics if metric.problem is None)

    def without_lookups(self) -> "Spec":
        """Return a copy without lookups, for a job that neither updates nor applies them."""
        metrics = tuple(replace(metric, lookups=()) for metric in self.metrics)
        return replace(self, metrics=metrics, lookups=())

    def unknown_lookups(self, metric: Metric) -> list[str]:
        """Return the names of undeclared lookups that the metric references."""
        declared_names = {lookup.name for lookup in self.lookups}
        return [name for name in metric.lookups if name not in declared_names]

    def lookup_chain(self, metric: Metric) -> list[Lookup]:
        """Return the metric's applicable lookups, in order.

        A lookup applies if its key is a metric tag or an earlier lookup's value, and its own value
        is not a metric tag.
        """
        lookups_by_name = {lookup.name: lookup for lookup in self.lookups}
        available_tags = set(metric.tags)
        chain = []
        for lookup in (
            lookups_by_name[name] for name in metric.lookups if name in lookups_by_name
        ):
            if lookup.key in available_tags and lookup.value not in metric.tags:
                chain.append(lookup)
                available_tags.add(lookup.value)
        return chain

    def problems(self) -> list[str]:
        """Return all validation errors for the declared metrics and lookups."""
        counts = Counter(
            declaration.name for declaration in (*self.metrics, *self.lookups)
        )
        errors = [
            f"{name}: declared {count} times"
            for name, count in counts.items()
            if count > 1
        ]
        for metric in self.metrics:
            reasons = [
                f"unknown lookup {name!r}" for name in self.unknown_lookups(metric)
            ]
            reasons += (
                [metric.problem] if metric.problem else self._naming_problems(metric)
            )
            errors += [f"{metric.name}: {reason}" for reason in reasons]
        return errors

    def _naming_problems(self, metric: Metric) -> list[str]:
        tags = [*metric.tags, *(lookup.value for lookup in self.lookup_chain(metric))]
        errors = [
            f"tag name {tag!r} is reserved" for tag in tags if tag in DOCUMENT_FIELDS
        ]
        if self.series_database or self.line_table:
            invalid = (
                name
                for name in (metric.name, *tags)
                if not re.fullmatch(r"[^\s,=\\]+", name)
            )
            errors += [
                f"{name!r} cannot be a name in a time-series line" for name in invalid
            ]
        return errors

    def validated(self) -> "Spec":
        """Return this specification, or raise :class:`SpecError` listing all validation errors."""
        if errors := self.problems():
            raise SpecError("; ".join(errors))
        return self

    def require(self, *settings: str) -> None:
        """Raise :class:`SpecError` if any of the optional ``settings`` is unset."""
        if missing := [name for name in settings if getattr(self, name) is None]:
            raise SpecError(
                f"this job needs a specification with {' and '.join(missing)}"
            )

    def state_folder(self, stage: str) -> str:
        """Return the checkpoint and state folder for one stage of this deployment."""
        self.require("home")
        return f"{self.home}/state/{self.name}/{stage}"
