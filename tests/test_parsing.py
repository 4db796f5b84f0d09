"""Test parsing, event time, routing and rejects on synthetic logs, many deliberately malformed."""

import json
import random
from datetime import UTC, datetime

import pytest

from minutemill import cdn
from minutemill.functions import fields
from minutemill.jobs.decode import decode_logs
from minutemill.operators.events import parse_declared_fields, parse_logs
from minutemill.operators.payloads import (
    discover_fields,
    project_fields,
    project_typed_fields,
)
from minutemill.operators.rejects import find_rejects, drop_valid_payloads
from minutemill.operators.routing import forwarding_decisions, route_logs
from minutemill.spec import AcceptancePolicy, TimeRule
from tests.support import (
    make_timestamp,
    create_logs_df,
    make_payload,
    collect_sorted_rows,
)


def collect_column_values(df, column) -> list:
    return [value for _, value in collect_sorted_rows(df, "seq", column)]


def is_strict_json_object(text: str) -> bool:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def generate_mutated_payloads(count: int) -> list[str]:
    rng = random.Random(7)
    nested_payload = (
        '{"a":"x y","v":[1,{"k":"z"}],"x":{"q":"w\\n"},"n":-1.5e3,"u":null}'
    )
    seed_payloads = [nested_payload, '{"a":1}', "{ }"]
    payloads = ["", "null", "[{}]", "{}{}", '{"a":1},{"a":2}', "{'a':1}", '{"a":NaN}']
    payloads += ["\f{}", " {}\r\n"]
    while len(payloads) < count:
        characters = list(rng.choice(seed_payloads))
        for _ in range(rng.choice([1, 1, 2])):
            position = rng.randrange(len(characters) + 1)
            characters[position : position + rng.randrange(2)] = rng.choice(
                '{}[]",:\\ \tx01.-e'
            )
        payloads.append("".join(characters))
    return payloads


def test_json_object_detection_matches_strict_parser(spark):
    payloads = generate_mutated_payloads(6000)
    logs_df = create_logs_df(spark, payloads)
    expected = [is_strict_json_object(payload) for payload in payloads]

    projected_df = project_fields(logs_df, ["a"], tracked=["u"])
    typed_df = project_typed_fields(logs_df, ["v"])
    discovered_seqs = {
        seq for (seq,) in collect_sorted_rows(discover_fields(logs_df), "seq")
    }

    assert collect_column_values(projected_df, fields.is_object()) == expected
    assert collect_column_values(typed_df, fields.is_object()) == expected
    assert [seq in discovered_seqs for seq in range(len(payloads))] == expected


def test_extracts_fields_as_text(spark):
    cases = {
        '{"phn": "a\\u00e9 "}': "aé ",
        '{"phn": 200}': "200",
        '{"phn": false}': "false",
        '{"phn": ""}': "",
        '{"phn": [ "a" , {"z": 1, "b": 2} ]}': '["a",{"z":1,"b":2}]',
        '{"phn": "first", "phn": "last"}': "last",
        '{"phn": "first", "phn": null}': None,
        '{"PHN": "other key"}': None,
        '{"via": {"phn": "nested"}}': None,
        '{"phn": "cut off", "b": ': None,
    }
    parsed_df = project_fields(
        create_logs_df(spark, cases), ["phn", "PHN", "odd.key `x`"]
    )
    assert collect_column_values(parsed_df, fields.text("phn")) == list(cases.values())


def test_large_payload_is_parsed_without_truncation(spark):
    payload = make_payload(url="/x" * 400_000, phn="after the url")
    assert collect_column_values(
        project_fields(create_logs_df(spark, [payload]), ["phn"]), fields.text("phn")
    ) == ["after the url"]


def test_measures_are_truncated_toward_zero(spark):
    cases = {
        **{
            "12": 12,
            '"12"': 12,
            "12.9": 12,
            '"12.9"': 12,
            "-12.9": -12,
            "-0.5": 0,
            '"1e3"': 1000,
        },
        **{str(2**63 - 1): 2**63 - 1, f'"{-(2**63)}.9"': -(2**63), "1e-999999999": 0},
        **dict.fromkeys([str(2**63), "1e19", "1e999"]),
        **dict.fromkeys(['"abc"', '""', '" 1"', '"01"', "true", "[1]"]),
    }
    logs_df = create_logs_df(spark, [f'{{"b": {number}}}' for number in cases])
    assert collect_column_values(
        project_fields(logs_df, measures=["b"]), fields.measure("b")
    ) == list(cases.values())


def test_measures_and_timestamps_avoid_floating_point_precision_loss(spark):
    cases = {
        "9223372036854775808.0": None,
        "9223372036854775807.9": 2**63 - 1,
        "-9.223372036854775808e18": -(2**63),
        "-9223372036854775809e0": None,
        "0.99999999999999999": 0,
        f"-1.{'9' * 60}": -1,
        "9007199254740993.0": 9007199254740993,
        "0.0009007199254740993E+19": 9007199254740993,
        "0e99999999999999999999": 0,
    }
    # Numbers inside strings and nested values must be preserved unchanged.
    other_fields = '"url": "\\" 1.0 \\\\", "via": {"b": 2}, "cqtq": 1704067259999.9999'
    literals = [literal for number in cases for literal in (number, f'"{number}"')]
    logs_df = create_logs_df(
        spark,
        [f'{{"b": 5.0, {other_fields}, "\\u0062": {literal}}}' for literal in literals],
    )

    parsed_df = parse_logs(logs_df, ["url", "via"], ["b"])

    assert collect_column_values(parsed_df, fields.measure("b")) == [
        n for n in cases.values() for _ in range(2)
    ]
    other_values = collect_sorted_rows(
        parsed_df, "event_time", fields.text("url"), fields.text("via")
    )
    assert set(other_values) == {(make_timestamp(0, 59.999), '" 1.0 \\', '{"b":2}')}


def test_payload_cannot_spoof_parser_sentinels(spark):
    cases = {
        '{"cqtq": 1704067200000, "__end__": true} junk }': (False, None),
        '{"cqtq": 1704067200000, "__end__": "x", "__corrupt__": "x"}': (
            True,
            make_timestamp(),
        ),
        '{"cqtq": "__absent__", "@timestamp": "2024-01-01T00:00:00.000Z"}': (
            True,
            None,
        ),
    }

    actual = collect_sorted_rows(
        parse_logs(create_logs_df(spark, cases)),
        "seq",
        fields.is_object(),
        "event_time",
    )

    assert [row[1:] for row in actual] == list(cases.values())


def test_epoch_field_takes_precedence_when_present(spark):
    iso_field = '"@timestamp": "2024-01-01T00:00:59.999Z"'
    cases = {
        f'{{"cqtq": 1704067260000, {iso_field}}}': ("cqtq", make_timestamp(1)),
        '{"cqtq": "1704067260000.9"}': ("cqtq", make_timestamp(1)),
        '{"cqtq": 0}': ("cqtq", datetime(1970, 1, 1, tzinfo=UTC)),
        f"{{{iso_field}}}": ("@timestamp", make_timestamp(seconds=59.999)),
        f'{{"cqtq": null, {iso_field}}}': ("cqtq", None),
        f'{{"cqtq": -1, {iso_field}}}': ("cqtq", None),
        '{"cqtq": 253402300800000}': ("cqtq", None),
        f'{{"cqtq": {2**63 - 1}}}': ("cqtq", None),
        '{"@timestamp": "2024-01-01T00:00:59Z"}': ("@timestamp", None),
        '{"@timestamp": "2023-02-29T00:00:00.000Z"}': ("@timestamp", None),
        '{"@timestamp": "2024-01-01T24:00:00.000Z"}': ("@timestamp", None),
        '{"@timestamp": "2024-01-01T23:59:60.000Z"}': ("@timestamp", None),
        '{"@timestamp": "1969-12-31T23:59:59.999Z"}': ("@timestamp", None),
        '{"@timestamp": null}': ("@timestamp", None),
        '{"via": {"cqtq": 1}}': (None, None),
    }
    actual = collect_sorted_rows(
        parse_logs(create_logs_df(spark, cases)), "seq", "time_field", "event_time"
    )
    assert [row[1:] for row in actual] == list(cases.values())


@pytest.mark.parametrize(
    ("unit", "number"), [("s", "1704067260.25"), ("us", "1704067260250000")]
)
def test_supports_custom_epoch_field_and_unit(spark, unit, number):
    logs_df = create_logs_df(spark, [f'{{"time": {number}}}'])
    parsed_df = parse_logs(logs_df, rule=TimeRule(epoch_field="time", epoch_unit=unit))
    assert collect_column_values(parsed_df, "event_time") == [make_timestamp(1, 0.25)]


def test_routing_sets_route_tags_and_forwarded_flag(spark):
    matching_group = {"cachegroup": "us-ga-atlanta-1"}
    cases = {
        make_payload(type="custom_ats_2x", tags=["a"], **matching_group): (
            "include",
            ["a", "include"],
            True,
        ),
        make_payload(type=["relay", "custom_ats_2"], **matching_group): (
            "include",
            ["include"],
            True,
        ),
        make_payload(type='["custom_ats_2_tls"]', **matching_group): (
            "include",
            ["include"],
            True,
        ),
        make_payload(type=["custom_ats_2_tls"], **matching_group): (
            "exclude",
            ["exclude"],
            False,
        ),
        make_payload(type={"custom_ats_2": 1}, **matching_group): (
            "exclude",
            ["exclude"],
            False,
        ),
        make_payload(type="custom_ats_2", tags=["include"]): (
            "exclude",
            ["include", "exclude"],
            True,
        ),
        make_payload(tags=["include", 1]): ("exclude", ["exclude"], True),
        make_payload(tags="include"): ("exclude", ["exclude"], False),
        '{"tags": [{"k": 1, "k": 2}, "include"]}': ("exclude", ["exclude"], True),
        '{"tags": ["\\u0069nclude", ":\\"]"]}': (
            "exclude",
            ["include", ':"]', "exclude"],
            True,
        ),
        make_payload(tags='["include"]'): ("exclude", ["exclude"], False),
        make_payload(tags=[["include"], None]): ("exclude", ["exclude"], False),
        None: ("exclude", ["exclude"], False),
    }
    routed_df = route_logs(create_logs_df(spark, cases), cdn.REGIONAL_FILTER)
    actual = collect_sorted_rows(routed_df, "seq", "route", "tags", "forwarded")
    assert [row[1:] for row in actual] == list(cases.values())
    decisions_df = forwarding_decisions(
        create_logs_df(spark, cases), cdn.REGIONAL_FILTER
    )
    assert collect_sorted_rows(decisions_df, "seq", "route", "forwarded") == [
        (*row[:2], row[3]) for row in actual
    ]


def test_routing_leaves_session_config_unchanged(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll

    route_logs(create_logs_df(session, ["{}"]), cdn.REGIONAL_FILTER).collect()

    assert session.conf.getAll == original_conf


def test_rejects_report_each_failed_check_and_retain_payload(spark):
    valid_fields = {"pssc": 200, "crc": "", "phn": "h", "shn": "o", "b": 1, "ttms": 1}
    valid_fields |= {"cachegroup": "g", "cdn": "c"}
    payloads = [
        make_payload(make_timestamp(), **valid_fields),
        "not json",
        make_payload(**valid_fields),
        make_payload(make_timestamp(hours=-25), **valid_fields),
        make_payload(make_timestamp(6), **valid_fields),
        make_payload(
            make_timestamp(), **valid_fields | {"b": "abc", "pssc": None, "cdn": None}
        ),
    ]
    parsed_df = parse_declared_fields(create_logs_df(spark, payloads), cdn.STANDARD)
    pruned_df = drop_valid_payloads(parsed_df, cdn.STANDARD, AcceptancePolicy())

    assert collect_sorted_rows(
        find_rejects(pruned_df, cdn.STANDARD, AcceptancePolicy())
    ) == [
        (1, "parse", "payload", "not_object", payloads[1]),
        (2, "time", "event_time", "missing_time", payloads[2]),
        (3, "time", "arrival", "too_late", payloads[3]),
        (4, "time", "arrival", "too_early", payloads[4]),
        (5, "lookup", "cachegroup_to_cdn", "missing_value", payloads[5]),
        (5, "metric", "count_pssc", "missing_tag", payloads[5]),
        (5, "metric", "sum_b", "bad_measure", payloads[5]),
    ]
    assert collect_column_values(pruned_df, "payload")[0] is None


def test_decode_partitions_events_by_date_and_quarantines_invalid_logs(spark, tmp_path):
    logs_df = create_logs_df(
        spark,
        [
            make_payload(make_timestamp(), phn="h", b="7.5"),
            make_payload(make_timestamp(hours=24)),
            "cut {",
        ],
    )

    decoded = decode_logs(logs_df, str(tmp_path / "out"), ["phn"], ["b"])

    assert collect_sorted_rows(decoded.events, "seq", "phn", "b") == [
        (0, "h", 7),
        (1, None, None),
    ]
    assert collect_sorted_rows(decoded.quarantined) == [(2, "not_object", "cut {")]
    partitions = sorted(
        path.name for path in (tmp_path / "out" / "kind=event").iterdir()
    )
    assert partitions == ["event_date=2024-01-01", "event_date=2024-01-02"]
