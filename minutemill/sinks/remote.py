"""HTTP sinks that write rendered points to a database from all tasks in parallel."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from urllib.parse import urlencode
from uuid import uuid4

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode_outer, zeroifnull

from minutemill.functions.line_protocol import escape_newlines
from minutemill.functions.numbers import sum_or_zero
from minutemill.functions.series import bulk_upsert
from minutemill.sinks import http
from minutemill.sinks.http import Endpoint, HttpTransport, RetryPolicy, Transport, post
from minutemill.spec import SearchIndex, SeriesDatabase
from minutemill.storage.files import SharedFolder
from minutemill.storage.workspace import write_table

# Pickle the module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(http)

_RECEIPT_SCHEMA = "request_name string, request_size int, recorded array<string>"
_JOURNAL_SCHEMA = "request_name string, request_size int, position int, text string"


@dataclass(frozen=True)
class DeliveryConfig:
    """Transport, retry and journal settings for HTTP requests.

    If ``journal`` is set, every successful request is logged to that folder along with anything the
    transport recorded. Spark commits the journal files, so task retries don't duplicate entries.
    """

    transport: Transport = HttpTransport()
    retries: RetryPolicy = RetryPolicy()
    journal: str | None = None


def dry_run(journal_path: str) -> DeliveryConfig:
    """Return a config that records every request under ``journal_path`` without sending it."""
    return DeliveryConfig(http.record_only, journal=journal_path)


def read_journal(spark: SparkSession, journal_path: str) -> DataFrame:
    """Read the ``text``, ``request_name`` and ``request_size`` of every journal entry."""
    SharedFolder(spark, journal_path).create()
    return spark.read.schema(_JOURNAL_SCHEMA).parquet(
        journal_path, recursiveFileLookup=True
    )


@dataclass(frozen=True)
class RemoteSink:
    """Posts the ``entry`` text of each point. A request that keeps failing fails the job."""

    entry: Column
    endpoint: Endpoint
    delivery: DeliveryConfig

    def write(self, rendered_df: DataFrame) -> int:
        """Send the points and return how many the database accepted."""
        receipts_df = self._send(rendered_df.select(self.entry.alias("entry")))
        if self.delivery.journal:
            entries = posexplode_outer("recorded").alias("position", "text")
            entries_df = receipts_df.select("request_name", "request_size", entries)
            journal_df = write_table(
                entries_df, f"{self.delivery.journal}/{uuid4().hex}"
            )
            receipts_df = journal_df.filter(zeroifnull("position") == 0)
        return receipts_df.agg(sum_or_zero("request_size")).first()[0]

    def _send(self, entries_df: DataFrame) -> DataFrame:
        """Return one receipt row per request. Every evaluation of the result sends the requests."""
        endpoint = self.endpoint
        transport = self.delivery.transport
        retries = self.delivery.retries

        def send_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pending = (
                entry for batch in batches for entry in batch.column(0).to_pylist()
            )
            while entries := list(islice(pending, endpoint.batch_size)):
                request = endpoint.request(uuid4().hex, entries)
                recorded = endpoint.entries(
                    post(request, endpoint, transport, retries).recording
                )
                yield pa.record_batch(
                    {
                        "request_name": [request.name],
                        "request_size": pa.array([len(entries)], pa.int32()),
                        "recorded": pa.array([recorded], pa.list_(pa.string())),
                    }
                )

        return entries_df.mapInArrow(send_partition, _RECEIPT_SCHEMA)


def series_database_sink(
    database: SeriesDatabase, delivery: DeliveryConfig = DeliveryConfig()
) -> RemoteSink:
    """Create a sink that writes gzip-compressed line protocol."""
    params = {
        "db": database.database,
        "rp": database.retention_policy,
        "precision": "ns",
    }
    query = urlencode({name: value for name, value in params.items() if value})
    endpoint = Endpoint(
        url=f"{database.url.rstrip('/')}/write?{query}",
        headers={
            "Content-Type": "text/plain; charset=utf-8",
            "Content-Encoding": "gzip",
            **database.headers,
        },
        batch_size=database.batch_size,
    )
    return RemoteSink(escape_newlines(col("line")), endpoint, delivery)


def search_index_sink(
    index: SearchIndex, delivery: DeliveryConfig = DeliveryConfig()
) -> RemoteSink:
    """Create a sink that upserts documents by ID through the bulk API."""
    endpoint = Endpoint(
        url=f"{index.url.rstrip('/')}/_bulk",
        headers={"Content-Type": "application/x-ndjson", **index.headers},
        batch_size=index.batch_size,
        is_bulk_api=True,
    )
    action = bulk_upsert(col("doc_id"), col("doc"), index.index, index.doc_type)
    return RemoteSink(action, endpoint, delivery)
