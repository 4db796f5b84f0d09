"""Convert changelog rows to and from Kafka records with JSON keys and values.

The topic is named after the metric or lookup. The record key identifies the point or lookup key,
so a compacted topic retains exactly the current state.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, struct, to_json

RECORD_SCHEMA = "topic string, key binary, value binary"
_JSON_OPTIONS = {"timeZone": "UTC"}


def revisions_to_records(revisions: DataFrame) -> DataFrame:
    """Serialize each point revision as a Kafka record."""
    value = struct("value_long", "value_double", "seq", "written_at")
    return revisions.select(
        col("measurement").alias("topic"),
        to_json(struct("tags", "window_start"), _JSON_OPTIONS).alias("key"),
        to_json(value, _JSON_OPTIONS).alias("value"),
    )


def revisions_from_records(records: DataFrame) -> DataFrame:
    """Deserialize Kafka records into point revisions. Inverse of :func:`revisions_to_records`."""
    key_schema = "tags map<string, string>, window_start timestamp"
    value_schema = (
        "value_long bigint, value_double double, seq bigint, written_at timestamp"
    )
    return records.select(
        col("topic").alias("measurement"),
        from_json(col("key").cast("string"), key_schema).alias("key"),
        from_json(col("value").cast("string"), value_schema).alias("value"),
    ).select("measurement", "key.*", "value.*")


def pairs_to_records(pairs: DataFrame) -> DataFrame:
    """Serialize each lookup key-value pair as a Kafka record."""
    return pairs.select(
        col("lookup_name").alias("topic"),
        col("lookup_key").alias("key"),
        to_json(struct("lookup_value", "seq", "written_at"), _JSON_OPTIONS).alias(
            "value"
        ),
    )


def pairs_from_records(records: DataFrame) -> DataFrame:
    """Deserialize Kafka records into lookup pairs. Inverse of :func:`pairs_to_records`."""
    value_schema = "lookup_value string, seq decimal(38, 0), written_at timestamp"
    return records.select(
        col("topic").alias("lookup_name"),
        col("key").cast("string").alias("lookup_key"),
        from_json(col("value").cast("string"), value_schema).alias("value"),
    ).select("lookup_name", "lookup_key", "value.*")
