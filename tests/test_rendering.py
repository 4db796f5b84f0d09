"""Serialization and round-trip tests for line protocol, search documents and Kafka records."""

import gzip
import json

import pytest
from pyspark.sql.functions import col, lit

from minutemill import cdn
from minutemill.jobs.rekey import migrate_index
from minutemill.operators import records
from minutemill.operators.render import malformed_lines, points_from_lines, render
from minutemill.plans import exports
from minutemill.plans.statements import cte_statement
from minutemill.sinks.files import write_bulk_files, write_line_files
from minutemill.sources.feed import logs_from_records
from minutemill.sources.tables import SCHEMAS, read_table
from tests.support import (
    assert_same_rows,
    make_timestamp,
    create_df,
    collect_sorted_rows,
    run_sql,
)

POINT_SCHEMA = """
    seq bigint, measurement string, tags map<string, string>, window_start timestamp,
    value_long bigint, value_double double"""
START_EPOCH_NANOS = 1704067200000000000


def create_point_df(spark, tags, value_long=1, value_double=None):
    row = (0, "m", list(tags.items()), make_timestamp(), value_long, value_double)
    return create_df(spark, POINT_SCHEMA, [row])


def test_tags_are_escaped_in_lines_and_preserved_in_documents(spark):
    tags = {"shn": 'a b,c="d"', "crc": "", "phn": "動画\\"}
    [(line, series, doc)] = collect_sorted_rows(
        render(create_point_df(spark, tags, -7)), "line", "series", "doc"
    )

    assert line == f'm,shn=a\\ b\\,c\\="d",phn=動画\\ value=-7 {START_EPOCH_NANOS}'
    assert series == 'm,shn=a b,c="d",crc=,phn=動画\\'
    timestamp_field = {"@timestamp": "2024-01-01T00:00:00.000Z"}
    assert json.loads(doc) == {
        "measurement": "m",
        **tags,
        "value": -7,
        **timestamp_field,
    }


@pytest.mark.parametrize(
    "text", ["a value=1 2", "x\\,y", ",shn=other", " ,=" * 40_000], ids=len
)
def test_point_round_trips_through_line_protocol(spark, text):
    rendered_df = render(create_point_df(spark, {"phn": text}, None, 1 / 3 * 1e-9))
    lines_df = rendered_df.select("seq", col("line").alias("line_text"))

    assert collect_sorted_rows(points_from_lines(lines_df, ["phn", "shn"])) == [
        (0, "m", text, None, START_EPOCH_NANOS, 1 / 3 * 1e-9)
    ]


def test_detects_malformed_lines(spark):
    # Synthetic lines, each malformed in a different way.
    invalid_lines = [
        "",
        "# m value=1 2",
        "m value=1",
        "m,a=b c value=1 2",
        "m,a= value=1 2",
    ]
    invalid_lines += [
        "m value=1i 2",
        f"m value=1 {2**63}",
        "m value=1 2\n",
        "m,a=b\\ value=1 2",
    ]
    lines_df = create_df(
        spark, SCHEMAS["series_lines"], enumerate([*invalid_lines, "m value=1 2"])
    )

    assert [
        text for _, text in collect_sorted_rows(malformed_lines(lines_df))
    ] == invalid_lines


def test_line_files_are_gzipped_and_partitioned_by_measurement_with_one_line_per_point(
    spark, tmp_path
):
    write_line_files(
        render(create_point_df(spark, {"phn": "two\nlines"})), str(tmp_path / "out")
    )

    [file] = (tmp_path / "out").glob("measurement=m/*.gz")
    assert (
        gzip.decompress(file.read_bytes()).decode()
        == f"m,phn=two\\nlines value=1 {START_EPOCH_NANOS}\n"
    )


def test_bulk_files_alternate_action_and_document_lines(spark, tmp_path):
    rows = [(0, "m", [], make_timestamp(minute), minute, None) for minute in range(5)]
    points_df = create_df(spark, POINT_SCHEMA, rows)
    write_bulk_files(
        render(points_df.coalesce(1)), str(tmp_path / "out"), "traffic", batch_size=2
    )

    lines_per_file = [
        file.read_text().splitlines()
        for file in sorted((tmp_path / "out").glob("part-*"))
    ]
    assert [len(lines) for lines in lines_per_file] == [4, 4, 2]
    entries = [json.loads(line) for lines in lines_per_file for line in lines]
    expected = collect_sorted_rows(render(points_df), "window_start", "doc_id", "doc")
    for (_, doc_id, doc), action, update in zip(
        expected, entries[::2], entries[1::2], strict=True
    ):
        assert action == {"update": {"_index": "traffic", "_id": doc_id}}
        assert update == {"doc": json.loads(doc), "doc_as_upsert": True}


@pytest.mark.parametrize("archive", ["sample_dir", "awkward_dir"])
def test_exported_lines_match_reference_sql(spark, request, archive):
    data_dir = request.getfixturevalue(archive)
    columns = ["seq", "line_head", "time_ns", "value_long", "value_double"]
    expected = run_sql(data_dir, cte_statement("rendered")).select(columns)

    actual = collect_sorted_rows(exports.export_line_protocol(spark, data_dir))

    assert_same_rows([row[:-1] for row in actual], collect_sorted_rows(expected))
    for _, line_head, time_ns, value_long, value_double, line in actual:
        value_text = line.removeprefix(f"{line_head} value=").removesuffix(
            f" {time_ns}"
        )
        assert repr(json.loads(value_text)) == repr(
            value_double if value_long is None else value_long
        )


@pytest.mark.parametrize("archive", ["sample_dir", "awkward_dir"])
def test_exported_documents_match_reference_sql(spark, request, archive):
    data_dir = request.getfixturevalue(archive)
    expected = run_sql(data_dir, cte_statement("rendered"))
    points_by_id = {row["doc_id"]: row for row in expected.to_pylist()}

    actual = collect_sorted_rows(exports.export_search_documents(spark, data_dir))

    assert [row[0] for row in actual] == sorted(points_by_id)
    for doc_id, series, timestamp, value_long, value_double, doc in actual:
        expected_point, fields = points_by_id[doc_id], json.loads(doc)
        assert series == expected_point["series"]
        assert timestamp == f"{expected_point['window_start']:%Y-%m-%dT%H:%M}:00.000Z"
        assert repr((value_long, value_double)) == repr(
            (expected_point["value_long"], expected_point["value_double"])
        )
        value = value_double if value_long is None else value_long
        assert repr(fields.pop("value")) == repr(value).replace("nan", "None")
        field_names = (
            name
            for name in ("measurement", *cdn.ENRICHED_TAGS)
            if expected_point[name] is not None
        )
        assert fields == {"@timestamp": timestamp} | {
            name: expected_point[name] for name in field_names
        }


def test_migration_deletes_old_ids_that_are_not_reused(spark, awkward_dir, home):
    documents_df = read_table(spark, awkward_dir, "search_documents")

    index_df, obsolete_df = migrate_index(documents_df, home)

    old_ids = set(collect_sorted_rows(documents_df, "doc_id"))
    new_ids = set(collect_sorted_rows(index_df, "stable_id"))
    assert old_ids & new_ids
    assert set(collect_sorted_rows(obsolete_df)) == old_ids - new_ids
    assert set(documents_df.columns) - {"doc_id"} <= set(index_df.columns)


def test_changelog_rows_round_trip_through_kafka_records(spark):
    def simulate_broker(records_df):
        return records_df.select(
            "topic", *(col(name).cast("binary") for name in ("key", "value"))
        )

    revision_df = create_point_df(spark, {"z": "a,b", "a": ""}, 2**63 - 1).withColumn(
        "written_at", lit(make_timestamp(1))
    )
    pair_rows = [
        (1, make_timestamp(), "l", "k", ""),
        (2, make_timestamp(), "l", "", None),
    ]
    pairs_df = create_df(spark, SCHEMAS["lookup_changelog"], pair_rows)

    decoded_revision_df = records.revisions_from_records(
        simulate_broker(records.revisions_to_records(revision_df))
    )
    decoded_pairs_df = records.pairs_from_records(
        simulate_broker(records.pairs_to_records(pairs_df))
    )

    assert collect_sorted_rows(
        decoded_revision_df, *revision_df.columns
    ) == collect_sorted_rows(revision_df)
    assert collect_sorted_rows(
        decoded_pairs_df, *pairs_df.columns
    ) == collect_sorted_rows(pairs_df)


def test_kafka_records_are_ordered_by_time_then_partition_and_offset(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    kafka_records = [
        (b"h1", b"first", 0, 900, make_timestamp()),
        (None, b"second", 0, 901, make_timestamp()),
        (None, b"third", 1, 5, make_timestamp()),
        (None, b"fourth", 0, 902, make_timestamp(seconds=0.001)),
    ]
    logs = collect_sorted_rows(
        logs_from_records(create_df(spark, schema, kafka_records))
    )

    assert [row[3] for row in logs] == ["first", "second", "third", "fourth"]
    assert [row[2] for row in logs] == ["h1", None, None, None]
    assert len({row[0] for row in logs}) == 4
