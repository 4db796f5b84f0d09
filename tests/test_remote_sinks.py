"""Tests for remote sink delivery, using stub transports instead of the network."""

import gzip
import io
import json
import os
import urllib.request
from collections import Counter
from urllib.error import HTTPError

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from minutemill.plans import exports
from minutemill.plans.statements import cte_statement
from minutemill.sinks.http import (
    DeliveryError,
    HttpTransport,
    Request,
    Response,
    RetryPolicy,
    post,
    record_only,
)
from minutemill.sinks.remote import (
    DeliveryConfig,
    dry_run,
    read_journal,
    search_index_sink,
    series_database_sink,
)
from minutemill.spec import SearchIndex, SeriesDatabase
from tests.support import assert_same_rows, collect_sorted_rows, run_sql

DATABASE = SeriesDatabase(
    "http://series.example:8086/", "edge traffic", "weekly", batch_size=4
)
INDEX = SearchIndex("http://search.example:9200", "traffic", doc_type="doc")
NO_DELAY_RETRIES = RetryPolicy(attempts=4, pause_seconds=0)


def make_stub_transport(*outcomes):
    """Return a transport that returns or raises each outcome in order, and its request log."""
    remaining, received = list(outcomes), []

    def transport(request: Request) -> Response:
        received.append(request)
        outcome = remaining.pop(0)
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    return transport, received


def test_line_requests_are_gzipped_and_target_configured_database(spark):
    request = series_database_sink(DATABASE).endpoint.request(
        "r", ["a value=1 1", "é value=2 2"]
    )

    assert (
        request.url
        == "http://series.example:8086/write?db=edge+traffic&rp=weekly&precision=ns"
    )
    assert request.headers["Content-Encoding"] == "gzip"
    assert gzip.decompress(request.body).decode() == "a value=1 1\né value=2 2\n"


def test_bulk_entry_includes_index_type_and_id(spark):
    document_df = spark.range(1).select(
        lit("d1").alias("doc_id"), lit('{"a":1}').alias("doc")
    )

    [(entry,)] = collect_sorted_rows(document_df, search_index_sink(INDEX).entry)

    assert [json.loads(line) for line in entry.splitlines()] == [
        {"update": {"_index": "traffic", "_type": "doc", "_id": "d1"}},
        {"doc": {"a": 1}, "doc_as_upsert": True},
    ]


def test_post_retries_http_connection_and_bulk_errors(spark):
    endpoint = search_index_sink(INDEX).endpoint
    request = endpoint.request("r", ["entry"])
    transport, received = make_stub_transport(
        Response(429),
        ConnectionResetError(),
        Response(200, b'{"errors": true}'),
        Response(200, b'{"errors": false}'),
    )

    post(request, endpoint, transport, NO_DELAY_RETRIES)

    assert received == [request] * 4


def test_post_raises_when_retries_are_exhausted(spark):
    endpoint = series_database_sink(DATABASE).endpoint
    transport, _ = make_stub_transport(*[Response(500, b"disk full")] * 4)

    with pytest.raises(DeliveryError, match="disk full"):
        post(endpoint.request("r", ["entry"]), endpoint, transport, NO_DELAY_RETRIES)


def create_lines_df(spark, count: int):
    return spark.range(count, numPartitions=1).select(
        col("id").cast("string").alias("line")
    )


def test_delivery_error_fails_the_job(spark):
    sink = series_database_sink(
        DATABASE, DeliveryConfig(lambda _: Response(503), NO_DELAY_RETRIES)
    )

    with pytest.raises(PythonException, match="status 503"):
        sink.write(create_lines_df(spark, 1))


@pytest.mark.parametrize(("count", "sizes"), [(10, [2, 4, 4]), (4, [4]), (0, [])])
def test_flushes_final_partial_batch_and_skips_empty_batches(spark, home, count, sizes):
    assert (
        series_database_sink(DATABASE, dry_run(home)).write(
            create_lines_df(spark, count)
        )
        == count
    )

    entries_per_request = Counter(
        name
        for (name,) in collect_sorted_rows(read_journal(spark, home), "request_name")
    )
    assert sorted(entries_per_request.values()) == sizes


def test_task_retry_does_not_duplicate_journal_entries(spark, home):
    def crash_on_first_attempt(request: Request) -> Response:
        response = record_only(request)
        if "9" in response.recording and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return response

    sink = series_database_sink(
        DATABASE, DeliveryConfig(crash_on_first_attempt, journal=home)
    )

    assert sink.write(create_lines_df(spark, 10)) == 10
    assert collect_sorted_rows(read_journal(spark, home), "text") == [
        (str(i),) for i in range(10)
    ]


def test_http_transport_converts_http_error_to_response(monkeypatch):
    def raise_bad_request(http_request: urllib.request.Request, timeout: float):
        assert (
            http_request.get_method(),
            http_request.data,
            http_request.get_header("A"),
        ) == ("POST", b"body", "b")
        raise HTTPError(
            http_request.full_url, 400, "Bad Request", None, io.BytesIO(b"why")
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_bad_request)

    request = Request("r", "http://series.example/write", {"A": "b"}, b"body")
    assert HttpTransport()(request) == Response(400, b"why")


@pytest.mark.parametrize("archive", ["sample_dir", "awkward_dir"])
def test_full_export_sends_each_point_once_per_sink(spark, request, archive):
    data_dir = request.getfixturevalue(archive)
    points = run_sql(data_dir, cte_statement("rendered")).to_pylist()

    sent_rows = collect_sorted_rows(exports.send_export_batches(spark, data_dir))

    # Newlines in tags are escaped so they do not terminate the line.
    expected = [
        (sink, point[column].replace("\n", "\\n"), point["value_long"])
        for point in points
        for sink, column in (("lines", "line"), ("documents", "doc_id"))
        if point["measurement"] in ("count_pssc", "sum_b")
    ]
    assert_same_rows([row[:3] for row in sent_rows], expected)
    for (sink, _, batch_size), entry_count in Counter(
        (row[0], *row[3:]) for row in sent_rows
    ).items():
        assert entry_count == batch_size <= {"lines": 2000, "documents": 25000}[sink]
