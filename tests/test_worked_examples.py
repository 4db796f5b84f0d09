"""Test the built-in queries on small synthetic datasets against hand-calculated results."""

import hashlib
import json
from datetime import UTC, datetime, timedelta
from math import exp

import pytest

from minutemill.plans.catalog import all_queries
from minutemill.sources.tables import SCHEMAS
from tests.support import (
    assert_same_rows,
    make_timestamp,
    create_df,
    make_payload,
    collect_sorted_rows,
)

HOSTS = "phn_to_cachegroup"
GROUPS = "cachegroup_to_cdn"
START_EPOCH_NANOS = 1_704_067_200_000_000_000
# Two distinct tag sets that serialize to the same series key.
COLLIDING_TAGS = [{"phn": "a,shn=b", "shn": "c"}, {"phn": "a", "shn": "b,shn=c"}]


@pytest.fixture
def archive(spark, home):
    """Provide a function that writes tables (adding ``seq`` to dict rows) and returns a query runner."""

    def write_tables(**tables):
        for name, rows in tables.items():
            rows = [
                {"seq": seq} | row if type(row) is dict else row
                for seq, row in enumerate(rows)
            ]
            create_df(spark, SCHEMAS[name], rows).write.parquet(
                f"{home}/{name}.parquet"
            )
        return lambda query_name: all_queries()[query_name](spark, home)

    return write_tables


def make_point_row(measurement, value, minute=0, **more) -> dict:
    value_column = "value_double" if measurement == "mean_ttms" else "value_long"
    defaults = {
        "phn": "h",
        "shn": "o",
        "window_start": make_timestamp(minute),
        "written_at": make_timestamp(minute),
    }
    return {"measurement": measurement, value_column: value} | defaults | more


def make_lookup_row(name, key, value, written_at=make_timestamp()) -> dict:
    return {
        "lookup_name": name,
        "lookup_key": key,
        "lookup_value": value,
        "written_at": written_at,
    }


def make_log_row(payload, seconds=0, shipper="s") -> dict:
    return {
        "arrived_at": make_timestamp(seconds=seconds),
        "shipper": shipper,
        "payload": payload,
    }


def compute_doc_id(series: str) -> str:
    return hashlib.sha1(f"{series}{START_EPOCH_NANOS // 10**6}".encode()).hexdigest()


def test_route_rates_decay_over_empty_ticks_and_expire_after_15_minutes(archive):
    matching_payload = make_payload(type="custom_ats_2", cachegroup="us-ga-atlanta")
    run_query = archive(
        raw_logs=[make_log_row(None, seconds) for seconds in (0, 4.999, 60, 900)]
        + [make_log_row(matching_payload, 5)]
    )
    rate_per_event = (1 - exp(-1 / 12)) / 5

    assert_same_rows(
        collect_sorted_rows(run_query("route_rates")),
        [
            ("dropped", make_timestamp(), 2, 2 * rate_per_event),
            (
                "dropped",
                make_timestamp(1),
                1,
                rate_per_event + 2 * rate_per_event * exp(-1),
            ),
            (
                "dropped",
                make_timestamp(15),
                1,
                rate_per_event + rate_per_event * exp(-14),
            ),
            ("processed", make_timestamp(seconds=5), 1, rate_per_event),
        ],
    )


def test_stall_detection_and_throughput_handle_counter_resets(archive):
    totals = enumerate([0, 0, 5, 9, 9, 9, 2, 8])
    samples = [
        ("a", make_timestamp(seconds=10 * tick), total) for tick, total in totals
    ]
    run_query = archive(
        counter_samples=[
            *samples,
            samples[2],
            ("a", make_timestamp(1, 10), 2),
            ("b", make_timestamp(), 9),
        ]
    )

    assert collect_sorted_rows(run_query("detect_stalls")) == [
        ("a", make_timestamp(seconds=40), 9, make_timestamp(seconds=30)),
        ("a", make_timestamp(seconds=50), 9, make_timestamp(seconds=30)),
    ]
    assert collect_sorted_rows(run_query("counter_throughput")) == [
        ("a", make_timestamp(0), 6, 0, 9, 9 / 60),
        ("a", make_timestamp(1), 2, 1, 8, 8 / 60),
        ("b", make_timestamp(0), 1, 0, 0, 0),
    ]


def test_message_counts_and_lookup_changelog_use_only_valid_events(archive):
    full_payload = make_payload(make_timestamp(), phn="h", cachegroup="", cdn="c")
    partial_payload = make_payload(make_timestamp(), phn="h")
    no_timestamp_payload = make_payload(phn="h", cachegroup="g")
    run_query = archive(
        raw_logs=[
            make_log_row(full_payload, 0, "a b"),
            make_log_row(full_payload, 9.9, "a b"),
            make_log_row(partial_payload, 10, "a b"),
        ]
        + [
            make_log_row(no_timestamp_payload, 1, "a b"),
            make_log_row(partial_payload, 1, ""),
            make_log_row(partial_payload, 2, None),
        ]
    )

    assert collect_sorted_rows(run_query("message_count")) == [
        (
            "a b",
            make_timestamp(seconds=10),
            2,
            2,
            r"messageCount,hostname=a\ b value=2",
        ),
        (
            "a b",
            make_timestamp(seconds=20),
            1,
            3,
            r"messageCount,hostname=a\ b value=3",
        ),
        (
            "unknown",
            make_timestamp(seconds=10),
            2,
            2,
            "messageCount,hostname=unknown value=2",
        ),
    ]
    assert collect_sorted_rows(run_query("write_lookup_changelog")) == [
        *((GROUPS, seq, "", "c") for seq in (0, 1)),
        *((HOSTS, seq, "h", "") for seq in (0, 1)),
    ]


def test_ratio_requires_numerator_and_is_null_for_missing_or_zero_denominator(archive):
    run_query = archive(
        metric_changelog=[
            make_point_row("sum_b", 1),
            make_point_row("sum_b", 100),
            make_point_row("sum_b", 7, 1),
        ]
        + [
            make_point_row("count_pssc", 3, pssc="200"),
            make_point_row("count_pssc", 5, pssc="404"),
        ]
        + [
            make_point_row("sum_b", 9, 2),
            make_point_row("count_pssc", 0, 2),
            make_point_row("count_pssc", 4, 3),
        ]
    )

    assert [row[2:] for row in collect_sorted_rows(run_query("join_metric_ratio"))] == [
        (make_timestamp(0), 100, 8, 12.5),
        (make_timestamp(1), 7, None, None),
        (make_timestamp(2), 9, 0, None),
    ]


def test_compaction_retains_tombstone_exactly_two_hours_old(archive):
    retention_cutoff = datetime(2024, 3, 6, 22, tzinfo=UTC)
    run_query = archive(
        metric_changelog=[
            make_point_row("sum_b", 1, minute, written_at=retention_cutoff)
            for minute in range(3)
        ]
        + [
            make_point_row("sum_b", 2, 0),
            make_point_row("sum_b", None, 1, written_at=retention_cutoff),
        ]
        + [
            make_point_row(
                "sum_b",
                None,
                2,
                written_at=retention_cutoff - timedelta(microseconds=1),
            )
        ]
    )

    assert collect_sorted_rows(run_query("compact_changelog"), "seq", "value_long") == [
        (3, 2),
        (4, None),
    ]


def test_rebuilt_changelog_emits_cumulative_value_per_arrival_tick(archive):
    base_row = {"phn": "h", "shn": "o", "event_time": make_timestamp()}
    requests = [(0, 5), (29.9, 5), (30, 0), (45, None), (3600, -1)]
    run_query = archive(
        edge_requests=[
            base_row | {"arrived_at": make_timestamp(0, seconds), "b": num_bytes}
            for seconds, num_bytes in requests
        ]
    )

    assert [
        row[3:] for row in collect_sorted_rows(run_query("write_metric_changelog"))
    ] == [
        (1, make_timestamp(0, 30), 10),
        (2, make_timestamp(1), 10),
        (3, make_timestamp(60, 30), 9),
    ]


def test_five_errors_alert_until_error_rate_drops_below_five_percent(archive):
    requests = [(0, "503")] * 5 + [(1, "200")] * 95 + [(2, "5xx"), (2, None)]
    request_rows = (
        {
            "arrived_at": make_timestamp(minute),
            "event_time": make_timestamp(minute),
            "pssc": status,
        }
        for minute, status in requests
    )
    run_query = archive(edge_requests=[row | {"cdn": "c"} for row in request_rows])

    assert [
        row[1:] for row in collect_sorted_rows(run_query("stream_sliding_error_rate"))
    ] == [
        (make_timestamp(-4), 5, 5, 1, True),
        (make_timestamp(-3), 100, 5, 0.05, True),
        *((make_timestamp(minute), 101, 5, 5 / 101, False) for minute in (-2, -1, 0)),
        (make_timestamp(1), 96, 0, 0, False),
        (make_timestamp(2), 1, 0, 0, False),
    ]


def test_upserts_and_reconciles_both_sinks(spark, archive):
    def make_document(host, value):
        fields = {
            "doc_id": compute_doc_id(f"sum_b,phn={host},shn=o"),
            "indexed_at": make_timestamp(5),
            "note": "mine",
        }
        return make_point_row("sum_b", value, phn=host, **fields)

    def make_line(host, value):
        return f"sum_b,phn={host},shn=o value={value} {START_EPOCH_NANOS}"

    lines = [
        make_line("same", 9),
        make_line("same", 1),
        make_line("old", "5.0"),
        make_line("lone", 3),
        "cut of",
    ]
    run_query = archive(
        metric_changelog=[
            make_point_row("sum_b", 1, phn=host) for host in ("same", "old", "new")
        ],
        lookup_changelog=[],
        search_documents=[
            make_document("same", 1),
            make_document("old", 7),
            make_document("gone", 3),
        ],
        series_lines=list(enumerate(lines)),
    )
    index_df = run_query("upsert_documents")

    assert collect_sorted_rows(index_df, "phn", "value_long", "note", "outcome") == [
        ("gone", 3, "mine", "kept"),
        ("new", 1, None, "inserted"),
        ("old", 1, "mine", "updated"),
        ("same", 1, "mine", "unchanged"),
    ]
    stored_df = spark.read.parquet(*index_df.inputFiles())
    assert collect_sorted_rows(stored_df, "indexed_at") == [
        (None,),
        (make_timestamp(5),),
        (make_timestamp(5),),
        (make_timestamp(5),),
    ]
    assert collect_sorted_rows(run_query("upsert_series_lines"), "line", "outcome") == [
        (make_line("lone", 3), "kept"),
        (make_line("new", 1), "inserted"),
        (make_line("old", 1), "updated"),
        (make_line("same", 1), "unchanged"),
    ]
    assert collect_sorted_rows(
        run_query("reconcile_index_with_store"), "phn", "problem", "documents"
    ) == [
        ("gone", "orphan", 1),
        ("new", "missing", 0),
        ("old", "outdated", 1),
    ]
    assert collect_sorted_rows(run_query("reconcile_sinks")) == [
        ("sum_b", make_timestamp(), 1, 1, 1, 1)
    ]


def test_upsert_deduplicates_points_by_doc_id(archive):
    revisions = [
        make_point_row("sum_b", value, **tags)
        for value, tags in enumerate(COLLIDING_TAGS)
    ]
    run_query = archive(
        metric_changelog=revisions, lookup_changelog=[], search_documents=[]
    )

    assert collect_sorted_rows(run_query("upsert_documents"), "phn", "value_long") == [
        ("a", 1)
    ]


def test_nan_mean_is_exported_as_json_null(archive):
    run_query = archive(
        metric_changelog=[make_point_row("mean_ttms", float("nan"))],
        lookup_changelog=[],
    )

    [(doc,)] = collect_sorted_rows(run_query("export_search_documents"), "doc")

    assert json.loads(doc, parse_constant=pytest.fail)["value"] is None


def test_declared_series_match_with_and_without_enrichment(archive):
    run_query = archive(
        raw_logs=[
            make_log_row(make_payload(make_timestamp(), rack=f"r{i}", **tags))
            for i, tags in enumerate(COLLIDING_TAGS)
        ],
        metric_specs=[
            ("both", "count", None, ["phn", "shn"], ["racks"]),
            ("twice", "count", None, ["phn", "phn"], ["racks"]),
        ],
        lookup_specs=[("racks", "phn", "rack")],
    )

    enriched_rows = collect_sorted_rows(
        run_query("enrich_declared_metrics"), "series", "value_long", "enriched_series"
    )

    assert enriched_rows == [
        ("both,phn=a,shn=b,shn=c", 2, "both,phn=a,shn=b,shn=c,rack=r1"),
        ("twice,phn=a,phn=a", 1, "twice,phn=a,phn=a,rack=r1"),
        ("twice,phn=a,shn=b,phn=a,shn=b", 1, "twice,phn=a,shn=b,phn=a,shn=b,rack=r0"),
    ]
    aggregated_rows = collect_sorted_rows(
        run_query("aggregate_declared_metrics"), "series", "value_long"
    )
    assert aggregated_rows == [row[:2] for row in enriched_rows]


def test_mapping_written_exactly_at_cutoff_takes_effect_next_minute(archive):
    mapping_updates = [
        ("g1", make_timestamp(0, 59.999)),
        ("g1", make_timestamp(0, 30)),
        ("g2", make_timestamp(1)),
        (None, make_timestamp(2)),
        ("g1", make_timestamp(9)),
    ]
    run_query = archive(
        metric_changelog=[
            make_point_row("sum_b", 1, minute) for minute in range(-1, 3)
        ],
        lookup_changelog=[
            *(make_lookup_row(HOSTS, "h", *update) for update in mapping_updates),
            make_lookup_row(GROUPS, "g2", "c"),
        ],
    )

    assert collect_sorted_rows(
        run_query("enrich_as_of"), "window_start", "cachegroup", "cdn"
    ) == [
        (make_timestamp(-1), None, None),
        (make_timestamp(0), "g1", None),
        (make_timestamp(1), "g2", "c"),
        (make_timestamp(2), None, None),
    ]
    assert [row[1:] for row in collect_sorted_rows(run_query("lookup_history"))] == [
        ("g2", 5, "c", make_timestamp(), None, 1),
        ("h", 0, "g1", make_timestamp(0, 59.999), make_timestamp(1), 2),
        ("h", 2, "g2", make_timestamp(1), make_timestamp(2), 1),
        ("h", 4, "g1", make_timestamp(9), None, 1),
    ]


def test_cdn_hierarchy_reports(archive):
    run_query = archive(
        lookup_changelog=[
            make_lookup_row(HOSTS, host, "g") for host in ("h", "i", "idle", "x")
        ]
        + [make_lookup_row(HOSTS, "x", None), make_lookup_row(GROUPS, "g", "c")],
        metric_changelog=[
            *(
                make_point_row("sum_b", 60),
                make_point_row("sum_b", 30, phn="i", shn="p"),
                make_point_row("sum_b", 5, phn="x"),
            ),
            *(
                make_point_row("count_pssc", count, pssc=status)
                for status, count in {"200": 6, "503": 2, "5xx": 1}.items()
            ),
            make_point_row("count_pssc", 1, 4, phn="i", pssc="404"),
            *(
                make_point_row("count_crc", count, crc=crc)
                for crc, count in {"TCP_HIT": 3, "tcp_hit": 1}.items()
            ),
            *(
                make_point_row("mean_ttms", 10.0),
                make_point_row("mean_ttms", 110.0, 4, phn="i"),
            ),
            make_point_row("mean_ttms", 900.0, 30),
        ],
    )

    assert [
        row[1:] for row in collect_sorted_rows(run_query("traffic_rollup_by_cdn"))
    ] == [
        ("all", None, None, None, 95, 10, 3),
        ("cachegroup", None, None, None, 5, 0, 1),
        ("cachegroup", "c", "g", None, 90, 10, 2),
        ("cdn", None, None, None, 5, 0, 1),
        ("cdn", "c", None, None, 90, 10, 2),
        ("host", None, None, "x", 5, 0, 1),
        ("host", "c", "g", "h", 60, 9, 1),
        ("host", "c", "g", "i", 30, 1, 1),
    ]
    assert collect_sorted_rows(run_query("status_mix_by_cachegroup")) == [
        ("g", make_timestamp(), 10, 6, 0, 1, 2, 1, 0.2)
    ]
    assert collect_sorted_rows(run_query("cache_hit_ratio_by_origin")) == [
        ("c", "o", make_timestamp(), 4, 3, 0.75)
    ]
    assert collect_sorted_rows(run_query("weighted_latency_by_cachegroup")) == [
        ("g", make_timestamp(), 3, 1, 10, 20, 900)
    ]
    assert collect_sorted_rows(
        run_query("top_origins_by_bytes"), "cdn", "place", "shn", "total_bytes", "share"
    ) == [
        (None, 1, "o", 5, 1),
        ("c", 1, "o", 60, 2 / 3),
        ("c", 2, "p", 30, 1 / 3),
    ]
    assert collect_sorted_rows(run_query("host_load_imbalance")) == [
        ("g", make_timestamp(), 3, 2, 90, "h", 60, 2)
    ]
    assert collect_sorted_rows(run_query("unmapped_lookup_keys")) == [
        (HOSTS, "x", "removed", 1, make_timestamp(), make_timestamp(), 5)
    ]


def test_store_health_reports(archive):
    revisions = [(5, 1), (None, 2), (2, 10), (6, 10.001), (4, 11)]
    run_query = archive(
        metric_changelog=[
            make_point_row("count_pssc", count, written_at=make_timestamp(minute))
            for count, minute in revisions
        ]
        + [make_point_row("count_pssc", 1, 60), make_point_row("count_pssc", 1, 61)]
        + [make_point_row("count_pssc", 1, 60, pssc="")]
    )

    assert [
        row[1:] for row in collect_sorted_rows(run_query("series_cardinality"))
    ] == [
        (make_timestamp(0), 1, 1, 1, 1),
        (make_timestamp(60), 3, 2, 1, 2),
    ]
    regressions_df = run_query("revision_regressions")
    assert collect_sorted_rows(
        regressions_df,
        "seq",
        "value_long",
        "previous_seq",
        "previous_value",
        "recovered",
    ) == [
        (2, 2, 0, 5, True),
        (4, 4, 3, 6, False),
    ]
    assert [
        row[5:] for row in collect_sorted_rows(run_query("missed_by_trailing_export"))
    ] == [(make_timestamp(), 2, 4, make_timestamp(11))]
