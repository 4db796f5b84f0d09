"""A stored metric that is updated incrementally from batches of requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from minutemill.operators.aggregate import metric_value, window_totals
from minutemill.operators.points import with_date
from minutemill.spec import Metric
from minutemill.storage.versioned import TransactionId, VersionedTable

_ADDITIVE_COLUMNS = ("total", "events", "loads")


class IncrementalMetric:
    """Stores each window's total and event count, so that even a mean can be updated incrementally."""

    def __init__(self, spark: SparkSession, path: str, metric: Metric):
        self.table = VersionedTable(spark, path, ["date"])
        self._metric = metric
        self._point = (*metric.tags, "window_start")

    def merge(self, load_id: str, requests: DataFrame) -> None:
        """Merge a load, rewriting only affected date partitions. A repeated ``load_id`` is a no-op."""
        totals = with_date(window_totals(requests, self._metric))
        self.table.merge(
            totals.withColumn("loads", lit(1).cast("long")),
            self._add_up,
            TransactionId(load_id),
        )

    def read(self) -> DataFrame:
        """Return every point with its ``total``, ``events``, ``loads`` and metric value."""
        return self.table.read().select(
            *self._point, *_ADDITIVE_COLUMNS, metric_value(self._metric)
        )

    def _add_up(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS)
        return existing.unionByName(updates).groupBy(*self._point, "date").agg(*sums)
