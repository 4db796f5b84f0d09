"""Reads a specification from YAML. The README describes the keys."""

import os
import re
from collections.abc import Mapping
from datetime import timedelta
from pathlib import Path
from typing import Any

import yaml

from minutemill.spec import (
    AcceptancePolicy,
    Brokers,
    Feed,
    Folder,
    Lookup,
    Metric,
    Prefilter,
    SearchIndex,
    SeriesDatabase,
    Spec,
    SpecError,
    TimeRule,
    Timing,
    Topic,
)

# Maps keys of the `interval` section (all in milliseconds) to `Timing` fields.
_TIMING_KEYS = {
    "window": "window",
    "publish_interval": "publish_period",
    "event_count_interval": "count_period",
    "query_interval0": "export_period",
    "query_interval0_from": "export_lookback",
    "chunk": "backfill_chunk",
    "snapshot_time": "backfill_horizon",
    "table_partition": "table_partition",
}
_ACCEPTANCE_KEYS = ("max_lateness", "max_lead", "max_disorder")
_TIME_RULE_KEYS = ("epoch_field", "epoch_unit", "text_field")


class _Section:
    """A YAML mapping that interpolates variables and reports its key path in errors."""

    def __init__(self, values: Any, place: str, variables: Mapping[str, str]):
        if not isinstance(values, Mapping | None):
            raise SpecError(f"{place or 'the specification'} must be a mapping")
        self._values = {
            key: value for key, value in (values or {}).items() if value is not None
        }
        self._place = place
        self._variables = variables

    def __bool__(self) -> bool:
        return bool(self._values)

    def __contains__(self, key: str) -> bool:
        return key in self._values

    def section(self, key: str) -> "_Section":
        return _Section(self._values.get(key), self._at(key), self._variables)

    def sections(self, key: str) -> list["_Section"]:
        return [
            _Section(values, f"{self._at(key)}[{index}]", self._variables)
            for index, values in enumerate(self._list(key))
        ]

    def text(self, key: str) -> str:
        if key not in self:
            raise SpecError(f"{self._at(key)} is missing")
        return self._filled(key, self._values[key])

    def optional(self, key: str, default: str | None = None) -> str | None:
        return self.text(key) if key in self else default

    def texts(self, key: str) -> tuple[str, ...]:
        return tuple(self._filled(key, value) for value in self._list(key))

    def mapping(self, key: str) -> dict[str, str]:
        section = self.section(key)
        return {
            str(name): (
                str(value).lower() if isinstance(value, bool) else section.text(name)
            )
            for name, value in section._values.items()
        }

    def number(self, key: str, default: int | None = None, least: int = 1) -> int:
        text = self.text(key) if default is None else self.optional(key, str(default))
        if not text.isdecimal() or int(text) < least:
            raise SpecError(
                f"{self._at(key)} must be a whole number of at least {least}"
            )
        return int(text)

    def flag(self, key: str) -> bool:
        value = self._values.get(key, False)
        if not isinstance(value, bool):
            raise SpecError(f"{self._at(key)} must be true or false")
        return value

    def span(self, key: str, least: int = 1) -> timedelta:
        return timedelta(milliseconds=self.number(key, least=least))

    def _at(self, key: str) -> str:
        return f"{self._place}.{key}" if self._place else key

    def _list(self, key: str) -> list:
        values = self._values.get(key, [])
        if not isinstance(values, list):
            raise SpecError(f"{self._at(key)} must be a list")
        return values

    def _filled(self, key: str, value: Any) -> str:
        if isinstance(value, bool) or not isinstance(value, str | int | float):
            raise SpecError(
                f"{self._at(key)} must be text or a number, not {value!r}; quote it"
            )
        try:
            return re.sub(
                r"\$\{(\w+)\}", lambda match: self._variables[match[1]], str(value)
            )
        except KeyError as error:
            raise SpecError(f"{self._at(key)} needs the variable {error}") from None


def load_spec(
    path: str | os.PathLike, variables: Mapping[str, str] | None = None
) -> Spec:
    """Read and validate a YAML file. ``${NAME}`` resolves from ``variables`` or the environment."""
    return parse_spec(Path(path).read_text(encoding="utf-8"), variables)


def parse_spec(text: str, variables: Mapping[str, str] | None = None) -> Spec:
    """Parse and validate a YAML string; see :func:`load_spec`."""
    try:
        root = _Section(yaml.safe_load(text), "", {**os.environ, **(variables or {})})
    except yaml.YAMLError as error:
        raise SpecError(f"the specification is not valid YAML: {error}") from None
    job = root.section("job")
    kafka = root.section("kafka")
    tables = root.section("tables")
    intervals = root.section("interval")
    event_time = root.section("event_time")
    return Spec(
        metrics=tuple(map(_metric, root.sections("agg"))),
        lookups=tuple(map(_lookup, root.sections("global_tables"))),
        time_rule=TimeRule(
            **{
                key: event_time.text(key)
                for key in _TIME_RULE_KEYS
                if key in event_time
            }
        ),
        acceptance=AcceptancePolicy(
            **{
                key: intervals.span(key, least=0)
                for key in _ACCEPTANCE_KEYS
                if key in intervals
            }
        ),
        timing=Timing(
            **{
                name: intervals.span(key)
                for key, name in _TIMING_KEYS.items()
                if key in intervals
            }
        ),
        name=job.optional("name")
        or kafka.section("input").optional("app_id", Spec.name),
        home=job.optional("home"),
        feed=_parse_feed(root.section("feed") or kafka.section("input")),
        prefilter=_parse_prefilter(root.section("prefilter")),
        changelog_brokers=(
            _parse_brokers(kafka.section("changelogs"))
            if "changelogs" in kafka
            else None
        ),
        series_database=_parse_series_database(root.section("influxdb")),
        search_index=_parse_search_index(root.section("elastic")),
        line_table=tables.optional("lines"),
        document_table=tables.optional("documents"),
        stable_ids=job.flag("stable_ids"),
    ).validated()


def _metric(section: _Section) -> Metric:
    return Metric(
        name=section.text("name"),
        action=section.text("action"),
        field=section.optional("action_field"),
        tags=section.texts("tags"),
        lookups=section.texts("group_by"),
    )


def _lookup(section: _Section) -> Lookup:
    return Lookup(section.text("name"), section.text("key"), section.text("value"))


def _parse_feed(section: _Section) -> Feed | None:
    if not section:
        return None
    if "folder" in section:
        return Folder(
            path=section.text("folder"),
            format=section.optional("format", Folder.format),
            start=section.optional("start", Folder.start),
            options=section.mapping("options"),
        )
    return Topic(
        brokers=_parse_brokers(section),
        name=section.text("input_topic"),
        start=section.optional("start", Topic.start),
    )


def _parse_brokers(section: _Section) -> Brokers:
    return Brokers(section.text("bootstrap_servers"), section.mapping("options"))


def _parse_prefilter(section: _Section) -> Prefilter | None:
    if not section:
        return None
    feed = _parse_feed(section.section("feed"))
    if feed is None:
        raise SpecError("prefilter.feed is missing")
    return Prefilter(feed, section.mapping("contains"))


def _parse_series_database(section: _Section) -> SeriesDatabase | None:
    if not section:
        return None
    return SeriesDatabase(
        url=section.text("connection"),
        database=section.text("db_name"),
        retention_policy=section.optional("rp_name"),
        batch_size=section.number("batchSize", SeriesDatabase.batch_size),
        headers=section.mapping("headers"),
    )


def _parse_search_index(section: _Section) -> SearchIndex | None:
    if not section:
        return None
    scheme = section.optional("scheme", "http")
    return SearchIndex(
        url=f"{scheme}://{section.text('hostname')}:{section.number('port')}",
        index=section.text("index"),
        batch_size=section.number("batchSize", SearchIndex.batch_size),
        doc_type=section.optional("doc_type"),
        headers=section.mapping("headers"),
    )
