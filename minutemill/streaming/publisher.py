"""Base class for windowed jobs, in which every input row is either aggregated or quarantined."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.streaming import StreamingQuery

from minutemill.functions.clock import utc_date
from minutemill.operators.events import time_reject_reason
from minutemill.operators.points import with_date
from minutemill.operators.rejects import LAGGING
from minutemill.session import run_concurrently
from minutemill.spec import AcceptancePolicy
from minutemill.storage.keyed import KeyedTable
from minutemill.storage.versioned import TransactionId, VersionedTable
from minutemill.streaming import runner


class WindowPublisher:
    """Maintains a ``changelog`` of windows and a ``set_aside`` quarantine table under ``home``.

    A row is quarantined as ``too_late`` or ``too_early`` relative to its own arrival time, or as
    ``lagging`` if it arrived on time but was delivered after its window's state was evicted.
    """

    def __init__(
        self,
        spark: SparkSession,
        home: str,
        keys: Sequence[str],
        acceptance: AcceptancePolicy,
        schema: str | None = None,
    ):
        window_key = [*keys, "window_start"]
        self.changelog = KeyedTable(
            spark, f"{home}/changelog", window_key, ["date"], schema
        )
        self.set_aside = VersionedTable(spark, f"{home}/set_aside", ["date"])
        self._checkpoint = f"{home}/state"
        self._acceptance = acceptance

    def read(self) -> DataFrame:
        """Return the latest revision of each window."""
        return self.changelog.current().drop("seq", "written_at", "date")

    def _start(
        self,
        windows: DataFrame,
        inputs: DataFrame,
        expiry: Column,
        every: timedelta | None,
        output_mode: str = "update",
    ) -> StreamingQuery:
        """Publish ``windows`` built from ``inputs``; state is evicted at the ``expiry`` watermark."""
        lagging_reason = when(expiry <= col(runner.RELEASED_UNTIL), LAGGING)
        reason = coalesce(time_reject_reason(self._acceptance), lagging_reason)

        def quarantine(df: DataFrame, txn_id: TransactionId) -> None:
            annotated_df = df.withColumns(
                {"reason": reason, "date": utc_date("arrived_at")}
            )
            self.set_aside.append(annotated_df, txn_id)
            self.set_aside.tidy()

        def publish_batch(
            updates: DataFrame, rejects: DataFrame, txn_id: TransactionId
        ) -> None:
            revisions = self.changelog.as_revisions(with_date(updates))
            run_concurrently(
                updates.sparkSession,
                lambda: self.changelog.upsert(revisions, txn_id),
                lambda: quarantine(rejects, txn_id),
            )

        return runner.for_each_result(
            windows,
            inputs,
            publish_batch,
            self._checkpoint,
            every,
            output_mode,
            reason.isNotNull(),
        )
