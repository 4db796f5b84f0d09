"""Kafka sinks. Requires Spark's Kafka connector on the classpath."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, struct

from minutemill.sources.feed import SHIPPER_HEADER
from minutemill.spec import Brokers, Topic

_PRODUCER_OPTIONS = {"kafka.compression.type": "gzip"}


def publish_records(records_df: DataFrame, brokers: Brokers) -> None:
    """Publish a batch of ``topic``, ``key`` and ``value`` rows with at-least-once delivery."""
    options = _PRODUCER_OPTIONS | brokers.connection
    records_df.write.format("kafka").options(**options).mode("append").save()


def publish_logs(logs_df: DataFrame, topic: Topic) -> None:
    """Publish payloads with the shipper as a header. Keying by shipper would skew partitions."""
    header = struct(
        lit(SHIPPER_HEADER).alias("key"), col("shipper").cast("binary").alias("value")
    )
    records_df = logs_df.select(
        lit(topic.name).alias("topic"),
        col("payload").alias("value"),
        array(header).alias("headers"),
    )
    publish_records(records_df, topic.brokers)
