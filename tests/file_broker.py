"""A fake Spark Kafka connector whose bootstrap servers are a directory with one file per topic."""

import json
import time
from collections.abc import Iterator
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)


def produce(servers: str, topic: str, key: str | None, value: str, headers=()) -> None:
    """Append one record to a topic."""
    with Path(servers, topic).open("a") as file:
        file.write(json.dumps([key, value, headers, time.time()]) + "\n")


def _consume(options: dict) -> list[tuple]:
    records = []
    for topic in options["subscribe"].split(","):
        topic_path = Path(options["kafka.bootstrap.servers"], topic)
        for offset, line in enumerate(
            topic_path.read_text().splitlines() if topic_path.exists() else []
        ):
            key, value, headers, epoch_seconds = json.loads(line)
            metadata = topic, 0, offset, datetime.fromtimestamp(epoch_seconds, UTC)
            headers = [(name, text and text.encode()) for name, text in headers]
            if epoch_seconds * 1000 >= int(options.get("startingtimestamp", 0)):
                records.append(
                    (key and key.encode(), value.encode(), *metadata, headers)
                )
    return records


class _Client:
    def __init__(self, options: dict):
        self.options = options


class _Reader(_Client, DataSourceReader):
    def read(self, partition) -> Iterator[tuple]:
        return iter(_consume(self.options))


class _StreamReader(_Client, SimpleDataSourceStreamReader):
    def initialOffset(self) -> dict:
        starts_at_latest = self.options["startingoffsets"] == "latest"
        return {"next": len(_consume(self.options)) if starts_at_latest else 0}

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        records = _consume(self.options)
        return iter(records[start["next"] :]), {"next": len(records)}

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        return iter(_consume(self.options)[start["next"] : end["next"]])


class _Writer(_Client, DataSourceWriter):
    def write(self, iterator) -> WriterCommitMessage:
        servers = self.options["kafka.bootstrap.servers"]
        for record in (row.asDict() for row in iterator):
            headers = [
                (name, value and value.decode())
                for name, value in record.get("headers", [])
            ]
            produce(
                servers, record["topic"], record.get("key"), record["value"], headers
            )
        return WriterCommitMessage()

    def commit(self, *_) -> None:
        """No-op: records are visible as soon as they are written."""


class FileBroker(DataSource):
    """A file-backed data source with the same options and columns as the ``kafka`` format."""

    def schema(self) -> str:
        return """key binary, value binary, topic string, partition int, offset bigint,
            timestamp timestamp, headers array<struct<key string, value binary>>"""

    def reader(self, schema) -> _Reader:
        return _Reader(dict(self.options))

    def simpleStreamReader(self, schema) -> _StreamReader:
        return _StreamReader(dict(self.options))

    def writer(self, schema, overwrite) -> _Writer:
        return _Writer(dict(self.options))
