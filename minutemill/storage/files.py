"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class SharedFolder:
    """A directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path_type(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._path_type(f"{self.path}/{name}")

    @property
    def is_mounted(self) -> bool:
        """Whether the directory is on a local or network mount rather than in a storage service."""
        return self._system.getUri().getScheme() == "file"

    def create(self) -> None:
        """Create the directory unless its path, which may be a glob, already has a match."""
        if self._system.globStatus(self._at("")) is None:
            self._system.mkdirs(self._at(""))

    def has(self, name: str) -> bool:
        """Return whether the named file or directory exists."""
        return self._system.exists(self._at(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob, relative to this directory."""
        depth = pattern.count("/") + 1
        matches = self._system.globStatus(self._at(pattern)) or []
        return sorted(
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in matches
        )

    def last_matching(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, without fetching all matches into Python."""
        matches = self._system.globStatus(self._at(pattern))
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory within this directory, e.g. to commit staged output."""
        if not self._system.rename(self._at(name), self._at(new_name)):
            raise OSError(f"cannot move {name} to {new_name} in {self.path}")

    def publish_text(self, name: str, text: str) -> bool:
        """Atomically create a small file. Return False if it already exists or the rename fails.

        Exactly one of two concurrent calls succeeds, provided rename never overwrites (as on HDFS).
        """
        temp_path = self._at(f".draft-{uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.has(name) and self._system.rename(temp_path, self._at(name))
