"""Helpers for starting and awaiting streaming queries.

Every job takes ``every``: the micro-batch trigger interval, or None to process all currently
available data and then stop.
"""

import json
import logging
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, struct, timestamp_millis, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from minutemill.functions.clock import format_interval
from minutemill.session import default_settings, stream_partitions, temporary_settings
from minutemill.storage.files import SharedFolder
from minutemill.storage.versioned import TransactionId
from minutemill.storage.workspace import cached

log = logging.getLogger(__name__)

RELEASED_UNTIL = "released_until"

_STREAMING = "org.apache.spark.sql.execution.streaming"
_ROCKSDB = "spark.sql.streaming.stateStore.rocksdb"
_CHANGELOG_CHECKPOINTING = f"{_ROCKSDB}.changelogCheckpointing.enabled"
# A day of open windows for every series does not fit on the heap, so state is kept on disk.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
}
_BACKLOG_SETTINGS = {
    _CHANGELOG_CHECKPOINTING: "false",
    f"{_ROCKSDB}.trackTotalNumberOfRows": "false",
}
# On a mounted disk, the default checkpoint file manager spawns several processes per file rename.
_MOUNTED_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}
# A no-data micro-batch would only evict state, which the next batch with data does anyway.
_UPDATE_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    every: timedelta | None,
) -> StreamingQuery:
    """Start ``writer``, resuming from ``checkpoint`` if it has run before."""
    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": format_interval(every)}
    )
    settings = _STATE_SETTINGS | {
        "spark.sql.shuffle.partitions": str(stream_partitions(spark))
    }
    # Only a long-running query lives long enough to compact its state changelog into a snapshot.
    settings[_CHANGELOG_CHECKPOINTING] = "false" if every is None else "true"
    if SharedFolder(spark, checkpoint).is_mounted:
        settings |= _MOUNTED_DISK_SETTINGS
    with default_settings(spark, settings):
        return writer.trigger(**trigger).start(
            queryName=checkpoint, checkpointLocation=checkpoint
        )


def backlog_settings(spark: SparkSession) -> AbstractContextManager:
    """Tune queries started within this context for a few large batches.

    State is checkpointed as snapshots, so a restart does not have to replay the changelog.
    Progress reports omit the state row count, because tracking it costs a lookup per update.
    """
    return default_settings(spark, _BACKLOG_SETTINGS)


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, TransactionId], None],
    checkpoint: str,
    every: timedelta | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and a transaction ID that is stable across replays."""
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        # Stateful streams disable AQE. The streaming plan is fixed by now, so it can be re-enabled.
        with temporary_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            handler(batch_df, TransactionId(query_id or checkpoint, batch_id))

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return start(spark, writer, checkpoint, every)


def with_reusable_exchange(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition ``df`` so that two branches of a query share its expensive upstream computation.

    Spark reuses identical exchanges. Observing every column stops the branches from pushing
    their own filters and projections below the shuffle, which would prevent that reuse. Observed
    metrics are interpreted row by row, so the checksum covers only a sample.
    """
    checksum = bit_xor(when(F.hash(partition_key) % 1024 == 0, F.hash(*df.columns)))
    return df.repartition(partition_key).observe("checksum", checksum.alias("rows"))


def for_each_result(
    results: DataFrame,
    inputs: DataFrame,
    handler: Callable[[DataFrame, DataFrame, TransactionId], None],
    checkpoint: str,
    every: timedelta | None,
    output_mode: str = "update",
    input_filter: Column | None = None,
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch of a stateful query's ``results`` and ``inputs``.

    Spark silently drops late rows whose state has been evicted. To account for those rows, the
    inputs get a ``released_until`` column holding the watermark applied to the batch. If
    ``input_filter`` is given, only matching inputs are kept.
    """
    spark = results.sparkSession
    is_result = col("_result").isNotNull()

    def split_batch(batch_df: DataFrame, txn_id: TransactionId) -> None:
        df = batch_df.withColumn(
            RELEASED_UNTIL, _previous_watermark(spark, checkpoint, txn_id.number)
        )
        with cached(
            df if input_filter is None else df.filter(is_result | input_filter)
        ) as cached_df:
            # Force evaluation, even on replay: the state store commits only if the batch is computed.
            cached_df.count()
            batch_inputs = cached_df.filter(~is_result).drop("_result")
            handler(
                cached_df.filter(is_result).select("_result.*"), batch_inputs, txn_id
            )

    nested_results = results.select(struct("*").alias("_result"))
    combined = nested_results.unionByName(inputs, allowMissingColumns=True)
    with default_settings(spark, _UPDATE_SETTINGS if output_mode == "update" else {}):
        return for_each_batch(combined, split_batch, checkpoint, every, output_mode)


def _previous_watermark(spark: SparkSession, checkpoint: str, batch_id: int) -> Column:
    """Read the previous batch's watermark from the second line of its offset log file."""
    if batch_id == 0:
        return timestamp_millis(lit(0))
    offsets = SharedFolder(spark, f"{checkpoint}/offsets").read_text(str(batch_id - 1))
    return timestamp_millis(
        lit(json.loads(offsets.splitlines()[1])["batchWatermarkMs"])
    )


def run_periodically(
    spark: SparkSession, action: Callable[[], object], checkpoint: str, every: timedelta
) -> StreamingQuery:
    """Repeat ``action`` until stopped. A rate source drives the query, so it needs no input data."""
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    return for_each_batch(ticks, lambda *_: action(), checkpoint, every)


@contextmanager
def while_running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Yield ``query`` and stop it when the context exits."""
    try:
        yield query
    finally:
        query.stop()


def await_all(*queries: StreamingQuery) -> None:
    """Log progress until all ``queries`` terminate. If one fails, stop the others and raise."""
    last_logged_ids = dict.fromkeys(queries, -1)
    try:
        while last_logged_ids:
            for query in list(last_logged_ids):
                terminated = query.awaitTermination(1)
                last_logged_ids[query] = _log_batches(query, last_logged_ids[query])
                if terminated:
                    del last_logged_ids[query]
    finally:
        for query in queries:
            query.stop()


def dropped_by_watermark(progress: StreamingQueryProgress) -> int:
    """Return the number of late rows dropped in a batch, counted after partial aggregation."""
    return sum(
        operator.numRowsDroppedByWatermark for operator in progress.stateOperators
    )


def _log_batches(query: StreamingQuery, last_logged_id: int) -> int:
    """Log non-empty batches after ``last_logged_id`` and return the last batch ID logged."""
    latest_progress = query.lastProgress
    if latest_progress is None or latest_progress.batchId == last_logged_id:
        return last_logged_id
    for progress in query.recentProgress:
        if progress.batchId > last_logged_id and progress.numInputRows:
            last_logged_id = progress.batchId
            log.info(
                "%s #%d: %d rows", query.name, last_logged_id, progress.numInputRows
            )
            if dropped_by_watermark(progress):
                log.warning("%s set lagging rows aside; raise max_disorder", query.name)
    return last_logged_id
