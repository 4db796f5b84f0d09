"""Generates a small synthetic archive of edge cases and deliberately malformed records."""

import hashlib
import json
import random
import re
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_HOSTS = [
    "h1",
    "h1",
    "h1",
    "H1",
    "h1 ",
    "",
    "a b,c=d",
    "back\\slash",
    "動画",
    "\U0001f600",
    "～",
]
_ORIGINS = ["o1", "o1", "o1", "", "é", "é", 'quo"te', "o2", "o3", "o4"]
_CACHE_GROUPS = [
    "us-ga-atlanta-1",
    "us-ga-atlanta-1",
    "x-us-ga-atlanta",
    "US-GA-ATLANTA",
    "",
    "h1",
]
_CDNS = ["c1", "c1", "c 2", ""]
_STATUSES = [
    "200",
    "200",
    "304",
    "404",
    "500",
    "503",
    "503",
    "5xx",
    "500\n",
    " 500",
    "５００",
    "",
]
_CACHE_RESULTS = ["TCP_HIT", "TCP_MISS", "tcp_hit", ""]
_MEASURE_VALUES = [0, 1, 7, 7, 120, 4500, -1, 2**33]
_MEASURE_JSON_LITERALS = [
    *(
        "12",
        "250",
        '"50"',
        "12.9",
        '"12.9"',
        "-3.75",
        "-0.5",
        "1e3",
        '"2E+2"',
        "null",
        "true",
    ),
    *(
        '"-"',
        '""',
        '" 1"',
        '"007"',
        '"+1"',
        '"1."',
        "[1]",
        "18446744073709551615",
        "1e30",
    ),
]
_DELAYS = [
    *(
        timedelta(seconds=seconds)
        for seconds in (0, 0, 1, 20, 60, 600, 3600, 86400, -300, 172800)
    ),
    *(
        timedelta(milliseconds=millis)
        for millis in (60_001, 600_001, 86_400_001, -300_001, -1)
    ),
]
_TAGS = ("pssc", "crc", "phn", "shn", "cachegroup", "cdn")
_REFERENCE_TIME = datetime(2024, 3, 6, 23, 50, tzinfo=UTC)
_WINDOW_AGES = [
    -1,
    0,
    1,
    2,
    9,
    10,
    11,
    60,
    72,
    134,
    1380,
    1439,
    1440,
    1441,
    1490,
    1491,
    3000,
]


def write_edge_case_archive(output_dir: Path, seed: int = 1) -> str:
    """Write every archive table to ``output_dir`` as Parquet and return the directory path."""
    rng = random.Random(seed)
    revisions = _generate_metric_changelog(rng)
    documents = _generate_search_documents(rng, revisions)
    tables = {
        "raw_logs": _generate_raw_logs(rng),
        "edge_requests": _generate_edge_requests(rng),
        "metric_changelog": revisions,
        "lookup_changelog": _generate_lookup_changelog(rng),
        "search_documents": documents,
        "series_lines": _generate_series_lines(rng, documents),
        "counter_samples": _generate_counter_samples(rng),
        "metric_specs": _build_metric_specs(),
        "lookup_specs": _build_lookup_specs(),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(pa.Table.from_pylist(rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def _random_choice_or_null(rng: random.Random, pool: list, null_share: float = 0.08):
    return None if rng.random() < null_share else rng.choice(pool)


def _generate_tags(rng: random.Random, null_share: float = 0.08) -> dict:
    pools = (_STATUSES, _CACHE_RESULTS, _HOSTS, _ORIGINS, _CACHE_GROUPS, _CDNS)
    return {
        name: _random_choice_or_null(rng, pool, null_share)
        for name, pool in zip(_TAGS, pools)
    }


def _generate_arrival_times(
    rng: random.Random, start: datetime, count: int, gaps: list
) -> list[datetime]:
    times = [start]
    while len(times) < count:
        times.append(times[-1] + timedelta(seconds=rng.choice(gaps)))
    return times


def _generate_payload(rng: random.Random, event_time: datetime) -> str | None:
    millis = round(event_time.timestamp() * 1000)
    iso = event_time.isoformat(timespec="milliseconds").replace("+00:00", "Z")
    timestamp_variants = [
        *[[("cqtq", millis)]] * 8,
        *[[("@timestamp", f'"{iso}"')]] * 3,
        [("cqtq", f'"{millis}.75"'), ("@timestamp", '"never"')],
        [
            ("cqtq", rng.choice(["null", -1, 0, millis * 1000])),
            ("@timestamp", f'"{iso}"'),
        ],
        [
            (
                "@timestamp",
                rng.choice(["null", '"2024-02-30T00:00:00.000Z"', f'"{iso[:19]}Z"']),
            )
        ],
        [],
    ]
    log_types = [
        "custom_ats_2",
        "custom_ats_2_tls",
        ["custom_ats_2"],
        ["custom_ats_2_tls"],
        2,
        None,
    ]
    log_tags = [
        ["a"],
        ["include"],
        ["include", 1],
        ["a", None],
        "include",
        '["include"]',
        [],
        None,
    ]
    values = _generate_tags(rng) | {
        "type": rng.choice(log_types),
        "tags": rng.choice(log_tags),
    }
    values |= rng.choice(
        [{}, {}, {"pssc": 200}, {"crc": False}, {"shn": ["o", 2]}, {"PHN": "h9"}]
    )
    values |= rng.choice(
        [{}, {"via": {"phn": "relay"}}, {"upstream": rng.choice(_HOSTS)}]
    )
    fields = rng.choice([[], [], [("phn", '"overridden"')]]) + rng.choice(
        timestamp_variants
    )
    fields += [
        (key, json.dumps(value)) for key, value in values.items() if rng.random() > 0.03
    ]
    fields += [(key, rng.choice(_MEASURE_JSON_LITERALS)) for key in ("b", "ttms")]
    text = "{" + ", ".join(f'"{key}": {value}' for key, value in fields) + "}"
    edge_cases = [
        None,
        "",
        "null",
        "{}",
        text[:-9],
        f"[{text}]",
        text + text,
        text + " x",
        f" {text}\n",
    ]
    return rng.choice(edge_cases) if rng.random() < 0.1 else text


def _generate_raw_logs(rng: random.Random) -> list[dict]:
    gaps = [0, 0, 0, 0.001, 1, 1, 5, 5, 10, 30, 30, 895, 900, 1800]
    rows, start = [], datetime(2024, 3, 5, tzinfo=UTC)
    for index, arrival in enumerate(_generate_arrival_times(rng, start, 700, gaps)):
        is_duplicate = rows and rng.random() < 0.1
        payload = _generate_payload(rng, arrival - rng.choice(_DELAYS))
        rows.append(
            {
                "seq": index * 3 - 50,
                "arrived_at": arrival,
                "shipper": _random_choice_or_null(
                    rng, ["h1", "h1", "", "unknown", "a b,c=d"]
                ),
                "payload": (
                    rng.choice(rows[-30:])["payload"] if is_duplicate else payload
                ),
            }
        )
    return rows


def _generate_edge_requests(rng: random.Random) -> list[dict]:
    gaps = [*[0] * 60, *[1] * 20, 60, 60, 240, 300, 360, 38_000]
    rows = []
    start = datetime(2024, 2, 26, tzinfo=UTC)
    for request_id, arrival in enumerate(
        _generate_arrival_times(rng, start, 1800, gaps)
    ):
        delay = rng.choice(_DELAYS) if rng.random() < 0.3 else timedelta(0)
        row = {
            "request_id": request_id,
            "arrived_at": arrival,
            "event_time": arrival - delay,
        }
        row |= _generate_tags(rng) | {
            "b": _random_choice_or_null(rng, _MEASURE_VALUES),
            "ttms": _random_choice_or_null(rng, _MEASURE_VALUES),
        }
        row |= {
            "chi": _random_choice_or_null(rng, _HOSTS),
            "url": _random_choice_or_null(rng, ["/a", "/a?x?y", "?q", "", "/A"]),
        }
        rows += [row] * rng.choice([1, 1, 1, 1, 3])
    return rows


def _generate_metric_changelog(rng: random.Random) -> list[dict]:
    names = [
        "count_pssc",
        "count_crc",
        "sum_b",
        "mean_ttms",
        "mean_ttms",
        "count_crc_2",
    ]
    rows = []
    for _ in range(700):
        name = rng.choice(names)
        tags = _generate_tags(rng, null_share=0)
        point = {
            "measurement": name,
            "pssc": _random_choice_or_null(
                rng, [tags["pssc"]], 0.1 if name == "count_pssc" else 0.9
            ),
            "crc": _random_choice_or_null(
                rng, [tags["crc"]], 0.1 if name == "count_crc" else 0.9
            ),
            "phn": tags["phn"],
            "shn": tags["shn"],
            "window_start": _REFERENCE_TIME
            - timedelta(minutes=rng.choice(_WINDOW_AGES)),
        }
        for _ in range(rng.choice([1, 1, 2, 5])):
            means = [
                0.5,
                3.0,
                3.0,
                -2.25,
                1e7,
                rng.random(),
                float("nan"),
                float("inf"),
            ]
            values = {
                "value_long": _random_choice_or_null(rng, _MEASURE_VALUES),
                "value_double": _random_choice_or_null(rng, means),
            }
            written_at = point["window_start"] + rng.choice(_DELAYS)
            rows.append(point | values | {"written_at": written_at})
    return _assign_sequence_numbers(rng, rows)


def _assign_sequence_numbers(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Shuffle ``rows`` and assign ``seq`` values so large that adjacent ones collide as doubles."""
    rng.shuffle(rows)
    return [row | {"seq": 2**60 + index} for index, row in enumerate(rows)]


def _generate_lookup_changelog(rng: random.Random) -> list[dict]:
    cache_hosts = [*_HOSTS, *(f"n{index}" for index in range(25))]
    pools = {
        "phn_to_cachegroup": (_HOSTS[:-1], _CACHE_GROUPS),
        "cachegroup_to_cdn": (_CACHE_GROUPS[:-1], _CDNS),
        "phn_to_upstream": (cache_hosts, cache_hosts),
    }
    entries = [
        (name, rng.choice(keys), _random_choice_or_null(rng, values, 0.15))
        for name, (keys, values) in pools.items()
        for _ in range(120)
    ]
    for _ in range(55):
        entries.append(
            ("phn_to_cachegroup", f"n{rng.randrange(40)}", f"g{rng.randrange(40)}")
        )
    return _assign_sequence_numbers(
        rng,
        [
            dict(zip(("lookup_name", "lookup_key", "lookup_value"), entry))
            | {
                "written_at": _REFERENCE_TIME
                - timedelta(minutes=rng.choice(_WINDOW_AGES))
            }
            for entry in entries
        ],
    )


def _generate_search_documents(rng: random.Random, revisions: list[dict]) -> list[dict]:
    documents_by_id = {}
    for revision in rng.choices(revisions, k=900):
        document = {
            key: revision[key] for key in revision if key not in ("seq", "written_at")
        }
        document |= {
            "cachegroup": _random_choice_or_null(rng, _CACHE_GROUPS, 0.3),
            "cdn": _random_choice_or_null(rng, _CDNS, 0.4),
        }
        tags = "".join(
            f",{name}={document[name]}" for name in _TAGS if document[name] is not None
        )
        natural_key = f"{document['measurement']}{tags}{document['window_start'].timestamp():.0f}000"
        documents_by_id[hashlib.sha1(natural_key.encode()).hexdigest()] = document | {
            "indexed_at": _REFERENCE_TIME + timedelta(hours=rng.randrange(2)),
            "note": _random_choice_or_null(rng, ["checked", "", "suspect"], 0.6),
        }
    return [
        document | {"doc_id": doc_id} for doc_id, document in documents_by_id.items()
    ]


def _generate_series_lines(rng: random.Random, documents: list[dict]) -> list[dict]:
    lines = []
    for document in rng.choices(documents, k=700):
        escaped = {
            name: re.sub("([,= ])", r"\\\1", document[name] or "") for name in _TAGS
        }
        tags = "".join(f",{name}={text}" for name, text in escaped.items() if text)
        series_key = document["measurement"] + tags
        value = document["value_long"] or 0
        field_value = rng.choice(
            [value, value, value, f"{value}.0", f"{value}.5", f"{value}e0", "1i"]
        )
        nanos = f"{document['window_start'].timestamp():.0f}000000000"
        line = f"{series_key} value={field_value} {nanos}"
        edge_cases = [
            "",
            f"# {line}",
            line[:-20],
            line + "0",
            line + " ",
            line.replace("\\ ", " "),
        ]
        for suffix in (",rack=r\\,phn\\=7", ",rack=", "\\", "\\\\ x"):
            edge_cases.append(f"{series_key}{suffix} value=1 {nanos}")
        lines.append(
            {"line_text": rng.choice(edge_cases) if rng.random() < 0.25 else line}
        )
    return _assign_sequence_numbers(rng, lines)


def _generate_counter_samples(rng: random.Random) -> list[dict]:
    rows = []
    for hostname in ("a", "A", ""):
        total = 0
        for sampled_at in _generate_arrival_times(
            rng, _REFERENCE_TIME, 120, [0, 10, 10, 10, 60, 4000]
        ):
            total = rng.choice([total, total, total + 5, total + 90, 0, 2])
            rows.append(
                {"hostname": hostname, "sampled_at": sampled_at, "message_total": total}
            )
    return rows


def _build_metric_specs() -> list[dict]:
    lookup_chain = ["phn_to_cachegroup", "cachegroup_to_cdn"]
    specs = [
        ("sum_b", "sum", "b", ["phn", "shn"], lookup_chain),
        ("sum_bytes", "sum", "b", ["PHN", "phn"], lookup_chain[::-1]),
        (
            "by_origin",
            "count",
            "b",
            ["shn"],
            ["origin_to_host", *lookup_chain, "gone", None, "gone"],
        ),
        (
            "fallback",
            "mean",
            "ttms",
            ["phn"],
            ["phn_to_upstream", "upstream_to_cdn", "phn_to_cdn"],
        ),
        ("own_group", "count", None, ["phn", "cachegroup"], lookup_chain),
        ("a,b=c", "count", None, [], None),
        ("no_action", None, "b", ["phn"], []),
        ("no_field", "mean", None, ["phn"], lookup_chain),
        ("no_tags", "count", None, None, lookup_chain),
        ("null_tag", "count", None, ["phn", None], lookup_chain),
    ]
    columns = (
        "metric_name",
        "agg_action",
        "action_field",
        "tag_fields",
        "lookup_names",
    )
    return [dict(zip(columns, row)) for row in specs]


def _build_lookup_specs() -> list[dict]:
    specs = [
        ("phn_to_cachegroup", "phn", "cachegroup"),
        ("cachegroup_to_cdn", "cachegroup", "cdn"),
        ("origin_to_host", "shn", "phn"),
        ("phn_to_upstream", "phn", "upstream"),
        ("upstream_to_cdn", "upstream", "cdn"),
        ("phn_to_cdn", "phn", "cdn"),
        ("phn_to_rack", "phn", "rack"),
    ]
    return [
        dict(zip(("lookup_name", "key_field", "value_field"), row)) for row in specs
    ]
