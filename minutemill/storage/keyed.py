"""Merge-on-read tables that support upserts by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, lit

from minutemill.operators.changelog import latest_by_key
from minutemill.storage.versioned import TransactionId, VersionedTable


class KeyedTable(VersionedTable):
    """A changelog whose current state is the row with the highest ``seq`` for each key.

    Updates are appended, so write cost scales with the size of the update rather than the table.
    Superseded rows are filtered out on read and removed during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
        schema: str | None = None,
        sort_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, partition_by, schema, sort_by)
        self._keys = list(dict.fromkeys([*keys, *partition_by]))

    def as_revisions(self, df: DataFrame) -> DataFrame:
        """Add ``written_at`` and a ``seq`` set to the next table version, above all earlier ones."""
        seq = lit(self.version + 1).cast("long")
        return df.withColumns({"seq": seq, "written_at": current_timestamp()})

    def upsert(self, df: DataFrame, txn_id: TransactionId | None = None) -> None:
        """Append ``df`` and run any compaction that is due."""
        self.append(df, txn_id)
        self.tidy(
            lambda existing_df: latest_by_key(existing_df, self._keys, few_per_key=True)
        )

    def current(self) -> DataFrame:
        """Return the latest row for each key."""
        return latest_by_key(self.read(), self._keys, few_per_key=True)
