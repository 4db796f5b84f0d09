"""Helpers for building small inputs and comparing results."""

import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from time import monotonic, sleep
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from minutemill.sources.tables import LOG_SCHEMA, SCHEMAS
from minutemill.spec import Folder
from minutemill.storage.versioned import VersionedTable

START = datetime(2024, 1, 1, tzinfo=UTC)


def make_timestamp(
    minutes: float = 0, seconds: float = 0, hours: float = 0
) -> datetime:
    """Return the timestamp at the given offset from 2024-01-01 00:00 UTC."""
    return START + timedelta(hours=hours, minutes=minutes, seconds=seconds)


def make_payload(event_time: datetime | None = None, **fields) -> str:
    """Build a JSON log payload, storing the optional event time in ``cqtq`` as epoch milliseconds."""
    time_field = (
        {} if event_time is None else {"cqtq": round(event_time.timestamp() * 1000)}
    )
    return json.dumps(time_field | fields)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries. Missing keys become nulls."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_logs_df(spark: SparkSession, payloads: Iterable[str | None]) -> DataFrame:
    """Create a logs DataFrame with the row index as ``seq`` and a fixed shipper and arrival time."""
    return create_df(
        spark,
        LOG_SCHEMA,
        [(seq, START, "s", payload) for seq, payload in enumerate(payloads)],
    )


def append_and_read_stream(
    spark: SparkSession, folder: str, schema: str, rows: Iterable
) -> DataFrame:
    """Append ``rows`` to a Parquet directory and read it as a streaming DataFrame."""
    create_df(spark, schema, rows).coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(schema).parquet(folder)


class LogProducer:
    """Writes logs with increasing sequence numbers to a directory."""

    def __init__(self, spark: SparkSession, folder: Folder):
        self._spark = spark
        self._path = folder.path
        self._sent = 0

    def send(self, arrived_at: datetime, *payloads: str | None) -> None:
        """Append one file of logs with the same arrival time."""
        rows = [
            (seq, arrived_at, "s", payload)
            for seq, payload in enumerate(payloads, self._sent)
        ]
        append_and_read_stream(self._spark, self._path, LOG_SCHEMA, rows)
        self._sent += len(rows)


def count_written_rows(folder: str) -> int:
    """Count the rows in all Parquet files under ``folder``, including files no longer in use."""
    return sum(
        pq.read_metadata(file).num_rows for file in Path(folder).rglob("*.parquet")
    )


def collect_sorted_rows(result: DataFrame | pa.Table, *columns) -> list[tuple]:
    """Collect rows as tuples with timezone-aware timestamps, sorted with nulls first."""
    if isinstance(result, DataFrame):
        result = result.select(*columns or "*").toArrow()
    values = (
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in result.columns
    )
    return sorted(zip(*(column.to_pylist() for column in values)), key=_sort_key)


def _sort_key(row: tuple) -> list:
    """Build a sort key with doubles rounded and placed last, as their final digits vary by engine."""
    exact_key = [
        (value is not None, None if isinstance(value, float) else value)
        for value in row
    ]
    return [exact_key, [f"{value:.6e}" for value in row if isinstance(value, float)]]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in an in-process DuckDB database with a view for each archived table."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement).to_arrow_table()


@contextmanager
def running(*queries: StreamingQuery) -> Iterator[None]:
    """Assert that ``queries`` are still active after the block, and always stop them on exit."""
    try:
        yield
        assert all(query.isActive for query in queries)
    finally:
        for query in queries:
            query.stop()


def wait_until(condition: Callable[[], bool], seconds: float = 120) -> None:
    """Poll until ``condition`` is true, failing after a timeout of ``seconds``."""
    deadline = monotonic() + seconds
    while not condition():
        assert monotonic() < deadline
        sleep(0.2)


@contextmanager
def crash_after(table: VersionedTable) -> Iterator[None]:
    """Simulate a job crash immediately after any commit to ``table`` within the block."""
    commit = table._commit

    def commit_and_crash(*args) -> None:
        commit(*args)
        raise RuntimeError("simulated crash")

    with mock.patch.object(table, "_commit", commit_and_crash):
        yield


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    )
