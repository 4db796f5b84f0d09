"""Tests for spec parsing and validation. Hostnames and the token are dummy values."""

from datetime import timedelta

import pytest

from minutemill import cdn
from minutemill.spec import (
    Brokers,
    Folder,
    Lookup,
    Metric,
    SeriesDatabase,
    Spec,
    SpecError,
    Topic,
)
from minutemill.spec_file import parse_spec

KAFKA_DEPLOYMENT = """
kafka:
  input: {bootstrap_servers: "broker:9092", input_topic: logs, app_id: edge, group_id: unused}
  output: {output_topic: unused}
  changelogs: {bootstrap_servers: "other:9092", options: {failOnDataLoss: false}}
influxdb: {connection: "http://series:8086", db_name: traffic, rp_name: weekly}
elastic:
  {hostname: search, scheme: https, port: 9200, index: traffic, batchSize: 500,
   headers: {Authorization: "ApiKey ${TOKEN}"}}
interval: {query_interval0: 30000, query_interval0_from: 120000, query_interval1: 5}
global_tables: [{name: host_rack, key: phn, value: rack}]
agg: [{name: bytes, action: sum, action_field: b, tags: [phn], group_by: [host_rack]}]
"""


def test_parses_kafka_deployment_and_ignores_unknown_keys():
    spec = parse_spec(KAFKA_DEPLOYMENT, {"TOKEN": "made-up"})

    assert spec.name == "edge"
    assert spec.feed == Topic(Brokers("broker:9092"), "logs", start="latest")
    assert spec.changelog_brokers == Brokers("other:9092", {"failOnDataLoss": "false"})
    assert spec.metrics == (Metric("bytes", "sum", "b", ("phn",), ("host_rack",)),)
    assert spec.lookups == (Lookup("host_rack", "phn", "rack"),)
    assert spec.timing.export_period == timedelta(seconds=30)
    assert spec.timing.export_lookback == timedelta(minutes=2)
    assert spec.timing.backfill_horizon == timedelta(hours=24)
    assert spec.series_database == SeriesDatabase(
        "http://series:8086", "traffic", "weekly", 2000
    )
    assert (spec.search_index.url, spec.search_index.batch_size) == (
        "https://search:9200",
        500,
    )
    assert spec.search_index.headers == {"Authorization": "ApiKey made-up"}
    assert "made-up" not in repr(spec)


def test_sinks_are_optional():
    spec = parse_spec(
        "feed: {folder: /logs, format: text, options: {maxFilesPerTrigger: 50}}"
    )

    assert spec.feed == Folder("/logs", "text", options={"maxFilesPerTrigger": "50"})
    assert spec.series_database is None and spec.search_index is None


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("agg: [{name: m, action: max, action_field: b}]", "m: unknown action 'max'"),
        ("agg: [{name: m, action: sum}]", "m: a sum needs an action_field"),
        (
            "agg: [{name: m, action: count, group_by: [nope]}]",
            "m: unknown lookup 'nope'",
        ),
        (
            "agg: [{name: m, action: count}, {name: m, action: count}]",
            "m: declared 2 times",
        ),
        (
            "agg: [{name: m, action: count, tags: [value]}]",
            "tag name 'value' is reserved",
        ),
        ("agg: [{name: m, action: count, tags: phn}]", r"agg\[0\].tags must be a list"),
        (
            "{agg: [{name: a b, action: count}], tables: {lines: /out}}",
            "'a b' cannot be a name",
        ),
        ("agg: [{name: m, action: count, tags: [no]}]", "not False; quote it"),
        ("agg: [{action: count}]", r"agg\[0\].name is missing"),
        ("interval: {chunk: 0}", "interval.chunk must be a whole number of at least 1"),
        ("feed: {folder: /logs, format: xml}", "format must be one of"),
        ("prefilter: {contains: {type: a}}", "prefilter.feed is missing"),
        ('job: {home: "${NO_SUCH_VARIABLE}"}', "job.home needs the variable"),
        ("- a list", "must be a mapping"),
        ("agg: [", "not valid YAML"),
    ],
)
def test_invalid_spec_raises_descriptive_error(text, complaint):
    with pytest.raises(SpecError, match=complaint):
        parse_spec(text)


def test_require_reports_missing_settings():
    with pytest.raises(SpecError, match="home and feed"):
        Spec().require("home", "feed")


def test_lookup_chain_includes_only_applicable_lookups():
    lookup_names = (
        "cachegroup_to_cdn",
        "unknown",
        "phn_to_cachegroup",
        "cachegroup_to_cdn",
    )
    spec = Spec(lookups=cdn.HIERARCHY)

    def resolve_chain(*tags):
        return spec.lookup_chain(Metric("m", "count", tags=tags, lookups=lookup_names))

    assert resolve_chain("phn") == list(cdn.HIERARCHY)
    assert resolve_chain("phn", "cdn") == [cdn.HOST_GROUP_LOOKUP]
    assert resolve_chain("phn2") == []


@pytest.mark.parametrize("name", ["all_traffic", "regional_stack", "remote_sinks"])
def test_bundled_specs_declare_standard_metrics(name):
    spec = cdn.bundled_spec(name, "/shared")

    assert spec.home == "/shared"
    assert set(spec.metrics) <= set(cdn.STANDARD.metrics)
    assert spec.lookups == cdn.HIERARCHY
    assert spec.prefilter is None or spec.prefilter.contains == cdn.REGIONAL_FILTER
