"""Tests for versioned tables and the shared working directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from minutemill.storage.versioned import (
    ConcurrentModificationError,
    TransactionId,
    VersionedTable,
)
from minutemill.storage.workspace import materialize, shared_root
from tests.support import create_df, collect_sorted_rows, count_written_rows

SCHEMA = "part string, value bigint"


@pytest.fixture
def table(spark, home):
    return VersionedTable(spark, home, ["part"], SCHEMA)


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, SCHEMA, values)


def test_new_table_reads_as_empty_only_when_schema_is_provided(spark, table, home):
    assert table.read().columns == ["part", "value"] and table.read().isEmpty()
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, home).read()


def test_transactions_are_idempotent_across_instances(spark, table, rows, home):
    for batch_id in range(3):
        table.append(rows(("a", batch_id)), TransactionId("job", batch_id))
    reopened_table = VersionedTable(spark, home, ["part"])
    reopened_table.append(rows(("a", 1)), TransactionId("job", 1))
    reopened_table.append(rows(("a", 7)), TransactionId("another job", 1))

    assert collect_sorted_rows(table.read(), "value") == [(0,), (1,), (2,), (7,)]
    assert table.version == 4


def test_partition_values_support_arbitrary_strings(table, rows):
    values = [("007", 1), ("a/b=c *{x}", 2), (None, 3)]
    table.append(rows(*values))
    assert set(collect_sorted_rows(table.read())) == set(values)

    table.replace_where(rows(), lambda partition: partition["part"] == "a/b=c *{x}")
    assert collect_sorted_rows(table.read()) == [(None, 3), ("007", 1)]


def test_merge_rewrites_only_affected_partitions(table, rows):
    def sum_by_partition(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        assert collect_sorted_rows(existing_df) == [("b", 2)]
        return (
            existing_df.union(updates_df)
            .groupBy("part")
            .agg(F.sum("value").alias("value"))
        )

    table.append(rows(("a", 1), ("b", 2)))
    table.merge(rows(("b", 10), ("c", 3)), sum_by_partition)

    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 12), ("c", 3)]
    unused_names = [Path(path).name for path in table.unused_paths()]
    assert unused_names == ["part=b", "part=b", "000000000001.json"]


def test_stale_instance_reads_latest_version_after_manifest_cleanup(
    spark, table, rows, home
):
    table.append(rows(("a", 0)))
    writer = VersionedTable(spark, home, ["part"])
    for value in (1, 2):
        writer.replace(rows(("a", value)))

    for manifest in (path for path in writer.unused_paths() if path.endswith(".json")):
        Path(manifest).unlink()

    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(VersionedTable(spark, home).read())
        == [("a", 2)]
    )


def test_failed_write_leaves_table_unchanged(table, rows):
    table.append(rows(("a", 1)))
    failing_df = rows(("a", 5), ("b", 0)).withColumn("value", expr("10 div value"))

    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(failing_df, TransactionId("job"))

    assert collect_sorted_rows(table.read()) == [("a", 1)]
    assert not table.has_applied(TransactionId("job"))


def test_reads_use_snapshot_isolation(table, rows):
    table.append(rows(("a", 1)))
    snapshot_df = table.read()
    table.replace(rows(("a", 2)))

    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [("a", 1)],
        [("a", 2)],
    )


def test_compaction_skips_unfragmented_partitions_and_preserves_concurrent_appends(
    table, rows
):
    def with_concurrent_write(concurrent_write):
        def double_values(existing_df: DataFrame) -> DataFrame:
            concurrent_write(rows(("a", 7)))
            return existing_df.withColumn("value", col("value") * 2)

        return double_values

    table.append(rows(("a", 1), ("b", 1)))
    table.append(rows(("a", 2)))
    table.consolidate(with_concurrent_write(table.append))
    assert collect_sorted_rows(table.read()) == [("a", 2), ("a", 4), ("a", 7), ("b", 1)]

    with pytest.raises(ConcurrentModificationError):
        table.consolidate(with_concurrent_write(table.replace))
    assert collect_sorted_rows(table.read()) == [("a", 7)]


def test_compaction_bounds_fragmentation_and_write_amplification_and_merges_idle_partitions(
    table, rows, home
):
    def count_data_dirs(partition_value: str) -> int:
        files = table.read(
            lambda partition: partition["part"] == partition_value
        ).inputFiles()
        return len({Path(file).parent for file in files})

    for value in range(72):
        table.append(rows(("busy", value), *([("idle", value)] if value < 3 else [])))
        table.tidy()
        assert count_data_dirs("busy") <= 15

    assert (count_data_dirs("busy"), count_data_dirs("idle")) == (2, 1)
    assert table.read().count() == 75 and count_written_rows(home) < 3 * 75


def test_materialize_truncates_lineage_using_shared_directory(spark, rows):
    materialized_df = materialize(rows(("a", 1)))
    root = shared_root(spark).removeprefix("file:")
    assert all(root in path for path in materialized_df.inputFiles())


def make_stub_session(master: str, checkpoint_dir: str | None):
    """Return a minimal SparkSession stub for resolving the shared directory."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_shared_root_falls_back_to_temp_directory_only_in_local_mode():
    assert shared_root(make_stub_session("yarn", "hdfs:///shared/")) == "hdfs:///shared"
    assert Path(shared_root(make_stub_session("local[2]", None))).is_dir()
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            shared_root(make_stub_session(master, None))
