"""Parquet tables with atomic commits and idempotent writes.

Each transaction writes a new folder under ``data``, then commits a versioned manifest listing the
active folders. Readers use the latest manifest, so an interrupted job leaves the table unchanged.
Files are never deleted: :meth:`VersionedTable.unused_paths` lists candidates for cleanup.
"""

import json
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from threading import RLock
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from minutemill.storage.files import SharedFolder
from minutemill.storage.workspace import cluster_by

# Number of same-level folders in a partition that triggers compaction into the next level.
_FAN_IN = 8
# A partition left untouched for more than this many commits is compacted into a single folder.
_IDLE_CHANGES = 64

Rewrite = Callable[[DataFrame], DataFrame]
PartitionFilter = Callable[[Mapping[str, str]], bool]


class TransactionId(NamedTuple):
    """Identifies a transaction to detect replays. Numbers increase monotonically per writer."""

    writer: str
    number: int = 0


class ConcurrentModificationError(RuntimeError):
    """Raised when another job has replaced the rows that this transaction read."""


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    applied: dict[str, int] = field(default_factory=dict)


def _manifest_name(version: int) -> str:
    return f"{version:012d}.json"


def _partition(folder: str) -> str:
    return folder.partition("/")[2]


def _partition_values(folder: str) -> dict[str, str]:
    segments = (segment.partition("=") for segment in folder.split("/")[1:])
    return {name: unquote(value) for name, _, value in segments}


def _version_and_level(folder: str) -> tuple[int, int]:
    """Parse the table version at write time and the compaction level from a folder name."""
    match = re.match(r"write=v(\d+)-(\d+)-", folder)
    return (int(match[1]), int(match[2])) if match else (0, 0)


class VersionedTable:
    """A versioned table at ``path``. Pass ``schema`` to read it as empty before the first commit.

    A write is a no-op if its :class:`TransactionId` has already been committed. Compacted data is
    sorted by ``sort_by``, so filters on those columns can skip most row groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        schema: StructType | str | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.path = path
        self._spark = spark
        self._partition_by = tuple(partition_by)
        self._sort_by = tuple(sort_by)
        self._empty_schema = schema
        self._data = SharedFolder(spark, f"{path}/data")
        self._manifests = SharedFolder(spark, f"{path}/manifests")
        self._known = _Manifest()
        self._lock = RLock()

    @property
    def version(self) -> int:
        """The current table version, equal to the number of commits."""
        return self._current().version

    def has_applied(self, txn_id: TransactionId | None) -> bool:
        """Return whether the transaction has already been committed."""
        return (
            txn_id is not None
            and self._current().applied.get(txn_id.writer, -1) >= txn_id.number
        )

    def last_applied(self, writer: str) -> int | None:
        """Return the writer's last committed transaction number, or None if there is none."""
        return self._current().applied.get(writer)

    def read(self, predicate: PartitionFilter = lambda _: True) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later commits.

        ``predicate`` receives partition values as strings and prunes partitions before file listing.
        """
        folders = [
            name
            for name in self._current().folders
            if predicate(_partition_values(name))
        ]
        return self._read(folders, self._stored_schema())

    def append(self, df: DataFrame, txn_id: TransactionId | None = None) -> None:
        """Append ``df`` to the table."""
        if not self.has_applied(txn_id):
            self._commit(self._write(df), [], df.schema, txn_id)

    def replace(self, df: DataFrame, txn_id: TransactionId | None = None) -> None:
        """Overwrite the entire table with ``df``."""
        self.replace_where(df, lambda _: True, txn_id)

    def replace_where(
        self,
        df: DataFrame,
        predicate: PartitionFilter,
        txn_id: TransactionId | None = None,
    ) -> None:
        """Replace the partitions whose values, as strings, match ``predicate`` with ``df``."""
        if not self.has_applied(txn_id):
            removed = [
                name
                for name in self._current().folders
                if predicate(_partition_values(name))
            ]
            self._commit(self._write(df), removed, df.schema, txn_id)

    def replace_matching(self, df: DataFrame, column: str) -> None:
        """Write ``df``, overwriting every partition whose ``column`` value appears in it."""
        added = self._write(df)
        written_values = {_partition_values(name)[column] for name in added}
        existing = self._current().folders
        removed = [
            name
            for name in existing
            if _partition_values(name)[column] in written_values
        ]
        self._commit(added, removed, df.schema, None)

    def consolidate(self, transform: Rewrite = lambda df: df) -> None:
        """Fully compact each partition that spans multiple folders, applying ``transform``.

        Single-folder partitions are not read, and concurrent appends are preserved.
        """
        existing = self._current().folders
        folder_counts = Counter(map(_partition, existing))
        if folders := [
            name for name in existing if folder_counts[_partition(name)] > 1
        ]:
            self._rewrite(
                folders,
                transform,
                1 + max(_version_and_level(name)[1] for name in folders),
            )

    def tidy(self, transform: Rewrite = lambda df: df) -> None:
        """Run tiered compaction on full levels and idle partitions, applying ``transform``.

        Calling this after each append keeps the folder count per partition low, with logarithmic
        write amplification. ``transform`` may receive only a subset of a partition's rows.
        """
        current = self._current()
        partitions = defaultdict(list)
        pending_by_level = defaultdict(list)
        for name in current.folders:
            partitions[_partition(name)].append(name)
        for folders in partitions.values():
            versions, levels = zip(*map(_version_and_level, folders))
            if len(folders) > 1 and current.version - max(versions) > _IDLE_CHANGES:
                pending_by_level[max(levels) + 1] += folders
                continue
            for name, level in zip(folders, levels):
                if levels.count(level) >= _FAN_IN:
                    pending_by_level[level + 1].append(name)
        for level, to_compact in pending_by_level.items():
            # A conflict means a concurrent compaction has already rewritten these folders.
            with suppress(ConcurrentModificationError):
                self._rewrite(to_compact, transform, level)

    def merge(
        self,
        updates: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        txn_id: TransactionId | None = None,
        gathered: bool = False,
    ) -> None:
        """Overwrite the partitions affected by ``updates`` with ``combine(existing, updates)``.

        Other partitions are neither read nor written. Updates to a new partition are written
        as is. Set ``gathered`` to skip the shuffle when ``updates`` is already clustered by the
        partition columns.
        """
        if self.has_applied(txn_id):
            return
        staged = self._write(updates, gathered=gathered)
        existing = self._current().folders
        common_partitions = set(map(_partition, staged)) & set(
            map(_partition, existing)
        )
        removed = [name for name in existing if _partition(name) in common_partitions]
        added = [name for name in staged if _partition(name) not in common_partitions]
        schema = self._stored_schema() if existing else updates.schema
        if common_partitions:
            overlapping = [
                name for name in staged if _partition(name) in common_partitions
            ]
            merged_df = combine(
                self._read(removed, schema), self._read(overlapping, updates.schema)
            )
            added += self._write(merged_df)
        self._commit(added, removed, schema, txn_id)

    def unused_paths(self) -> list[str]:
        """List the data folders and manifests that the latest version does not reference.

        A running job may still be reading or writing some of them, so only delete paths that have
        been listed for longer than the maximum batch duration.
        """
        current = self._current()
        folders = set(self._leaves("write=*")) - set(current.folders)
        latest_name = _manifest_name(current.version)
        manifests = (
            name for name in self._manifests.matching("*.json") if name < latest_name
        )
        return [
            *(f"{self._data.path}/{name}" for name in sorted(folders)),
            *(f"{self._manifests.path}/{name}" for name in manifests),
        ]

    def _current(self) -> _Manifest:
        """Return the latest manifest, listing files only if the cached one is missing or too old."""
        with self._lock:
            latest_name = self._newest_name()
            if latest_name not in (None, _manifest_name(self._known.version)):
                self._known = _Manifest(
                    **json.loads(self._manifests.read_text(latest_name))
                )
            return self._known

    def _newest_name(self) -> str | None:
        cached_version = self._known.version
        if self._manifests.has(_manifest_name(cached_version)):
            for version in range(cached_version, cached_version + _IDLE_CHANGES):
                if not self._manifests.has(_manifest_name(version + 1)):
                    return _manifest_name(version)
        return self._manifests.last_matching("*.json")

    def _stored_schema(self) -> StructType | str:
        if self._known.schema is not None:
            return StructType.fromJson(self._known.schema)
        if self._empty_schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return self._empty_schema

    def _leaves(self, write_dir: str) -> list[str]:
        segments = [write_dir, *(f"{column}=*" for column in self._partition_by)]
        return self._data.matching("/".join(segments))

    def _read(self, folders: Sequence[str], schema: StructType | str) -> DataFrame:
        if not folders:
            # limit(0) lets the optimizer treat this as an empty relation and skip execution.
            return self._spark.createDataFrame([], schema).limit(0)
        paths = [f"{self._data.path}/{name}" for name in folders]
        reader = self._spark.read.schema(schema).option("basePath", self._data.path)
        return reader.parquet(*paths).select(*schema.names)

    def _write(
        self, df: DataFrame, level: int = 0, gathered: bool = False
    ) -> list[str]:
        write_dir = f"write=v{self.version}-{level}-{uuid4().hex}"
        if self._partition_by and not gathered:
            df = cluster_by(df, self._partition_by)
        elif level:
            df = df.hint("rebalance")
        if level and self._sort_by:
            df = df.sortWithinPartitions(*self._partition_by, *self._sort_by)
        df.write.partitionBy(*self._partition_by).parquet(
            f"{self._data.path}/{write_dir}"
        )
        return self._leaves(write_dir)

    def _rewrite(self, folders: list[str], transform: Rewrite, level: int) -> None:
        existing_df = self._read(folders, self._stored_schema())
        rewritten_df = transform(existing_df).select(*existing_df.columns)
        self._commit(
            self._write(rewritten_df, level), folders, rewritten_df.schema, None
        )

    def _commit(
        self,
        added: list[str],
        removed: list[str],
        schema: StructType,
        txn_id: TransactionId | None,
    ) -> None:
        with self._lock:
            while True:
                current = self._current()
                if not set(removed) <= set(current.folders):
                    raise ConcurrentModificationError(
                        f"{self.path} was rewritten by another job"
                    )
                manifest = _Manifest(
                    version=current.version + 1,
                    schema=schema.jsonValue(),
                    folders=sorted(set(current.folders) - set(removed) | set(added)),
                    applied=current.applied
                    | ({txn_id.writer: txn_id.number} if txn_id else {}),
                )
                name = _manifest_name(manifest.version)
                if self._manifests.publish_text(name, json.dumps(asdict(manifest))):
                    self._known = manifest
                    return
                if not self._manifests.has(name):
                    raise OSError(f"cannot publish {self._manifests.path}/{name}")
