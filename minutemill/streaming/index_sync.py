"""Keeps a search index in sync with the live points in a changelog of standard metrics."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from minutemill import cdn
from minutemill.functions.series import tag_map
from minutemill.operators.aggregate import VALUE_COLUMNS
from minutemill.operators.changelog import (
    is_tombstone,
    latest_by_key,
    masked_value_columns,
)
from minutemill.operators.points import with_date
from minutemill.operators.render import point_id
from minutemill.storage.keyed import KeyedTable
from minutemill.storage.versioned import TransactionId
from minutemill.streaming import runner

_DOCUMENT_KEY = ("stable_id", *cdn.POINT)


class IndexSync:
    """An index table whose IDs exclude lookup-derived tags, so they are stable when a host moves.

    Deleted documents remain in the table as tombstones. A tombstone's ``seq`` prevents an older
    revision from restoring the document, so revisions may arrive out of order.
    """

    def __init__(self, spark: SparkSession, home: str):
        self.table = KeyedTable(spark, f"{home}/index", _DOCUMENT_KEY, ["date"])
        self._checkpoint = f"{home}/state"

    def start(
        self, changelog: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Apply a stream of revisions. Each micro-batch upserts only the affected documents."""
        revisions = changelog.withColumns(masked_value_columns(cdn.STANDARD.metrics))
        projected_df = revisions.select(*cdn.POINT, *VALUE_COLUMNS, "seq")
        return runner.for_each_batch(projected_df, self._apply, self._checkpoint, every)

    def read(self) -> DataFrame:
        """Return the documents as of the last committed batch, excluding tombstones."""
        return self.table.current().filter(~is_tombstone()).drop("date")

    def _apply(self, revisions: DataFrame, txn_id: TransactionId) -> None:
        latest_df = with_date(latest_by_key(revisions, cdn.POINT))
        self.table.upsert(
            latest_df.withColumn("stable_id", point_id(tag_map(cdn.TAGS))), txn_id
        )
