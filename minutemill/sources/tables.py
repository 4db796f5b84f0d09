"""Readers and explicit schemas for a deployment's archived Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from minutemill.spec import Folder, Lookup, Metric, SpecError

LOG_SCHEMA = "seq bigint, arrived_at timestamp, shipper string, payload string"

SCHEMAS = {
    "raw_logs": LOG_SCHEMA,
    "edge_requests": """
        request_id bigint, arrived_at timestamp, event_time timestamp, phn string, shn string,
        pssc string, crc string, b bigint, ttms bigint, cachegroup string, cdn string,
        chi string, url string""",
    "metric_changelog": """
        seq bigint, written_at timestamp, measurement string, pssc string, crc string,
        phn string, shn string, window_start timestamp, value_long bigint, value_double double""",
    "lookup_changelog": """
        seq bigint, written_at timestamp, lookup_name string, lookup_key string,
        lookup_value string""",
    "search_documents": """
        doc_id string, indexed_at timestamp, measurement string, pssc string, crc string,
        phn string, shn string, cachegroup string, cdn string, window_start timestamp,
        value_long bigint, value_double double, note string""",
    "series_lines": "seq bigint, line_text string",
    "counter_samples": "hostname string, sampled_at timestamp, message_total bigint",
    "metric_specs": """
        metric_name string, agg_action string, action_field string, tag_fields array<string>,
        lookup_names array<string>""",
    "lookup_specs": "lookup_name string, key_field string, value_field string",
}

# Metric and lookup declarations become query expressions, so their tables must stay small.
MAX_DECLARATIONS = 10_000


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read ``table_name`` from a single Parquet file or a folder of Parquet files."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{folder}/{table_name}.parquet"
    )


def log_feed(folder: str) -> Folder:
    """Return a feed that reads the raw logs in place as a single batch."""
    # The streaming file source only accepts a single file if its path is a glob.
    return Folder(f"{folder}/{{raw_logs.parquet}}", "parquet")


def ensure_parallelism(df: DataFrame, partition_col: str) -> DataFrame:
    """Repartition a scan across all cores if it has too few partitions; otherwise keep it as is."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, partition_col)
        if 2 * df.rdd.getNumPartitions() <= cores
        else df
    )


def read_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw logs with enough partitions for parsing, which costs far more than the scan."""
    return ensure_parallelism(read_table(spark, folder, "raw_logs"), "seq")


def read_metrics(spark: SparkSession, folder: str) -> tuple[Metric, ...]:
    """Read the metrics declared in the ``metric_specs`` table, including invalid ones."""
    return tuple(
        Metric(
            name,
            action,
            field,
            None if tags is None else tuple(tags),
            tuple(lookups or ()),
        )
        for name, action, field, tags, lookups in _read_declarations(
            spark, folder, "metric_specs"
        )
    )


def read_lookups(spark: SparkSession, folder: str) -> tuple[Lookup, ...]:
    """Read the lookups declared in the ``lookup_specs`` table."""
    return tuple(
        Lookup(*row) for row in _read_declarations(spark, folder, "lookup_specs")
    )


def _read_declarations(spark: SparkSession, folder: str, table_name: str) -> list:
    rows = read_table(spark, folder, table_name).take(MAX_DECLARATIONS + 1)
    if len(rows) > MAX_DECLARATIONS:
        raise SpecError(f"{table_name} has more than {MAX_DECLARATIONS} rows")
    return sorted(rows, key=lambda row: row[0])
