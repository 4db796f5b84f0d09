"""End-to-end test of stages linked only by Kafka topics, using a fake broker and synthetic logs."""

from datetime import UTC, datetime

import pytest
from pyspark import cloudpickle
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from minutemill.jobs.exporter import Exporter
from minutemill.sinks.tables import line_table
from minutemill.sources.stores import TopicStore
from minutemill.spec_file import parse_spec
from minutemill.streaming.aggregator import Aggregator
from minutemill.streaming.prefilter import Forwarder
from minutemill.streaming.runner import await_all
from tests import file_broker
from tests.support import make_payload, collect_sorted_rows

SPEC = """
job: {home: "${WORK}/home"}
prefilter:
  feed: {bootstrap_servers: "${WORK}", input_topic: raw, start: earliest}
  contains: {type: access}
kafka:
  input: {bootstrap_servers: "${WORK}", input_topic: filtered, app_id: topics, start: earliest}
  changelogs: {bootstrap_servers: "${WORK}"}
global_tables: [{name: host_rack, key: host, value: rack}]
agg: [{name: bytes, action: sum, action_field: b, tags: [host], group_by: [host_rack]}]
tables: {lines: "${WORK}/lines"}
"""


@pytest.fixture(autouse=True)
def stand_in_for_kafka(spark, monkeypatch):
    cloudpickle.register_pickle_by_value(file_broker)
    spark.dataSource.register(file_broker.FileBroker)
    for builder_cls in (
        DataFrameReader,
        DataFrameWriter,
        DataStreamReader,
        DataStreamWriter,
    ):

        def patched_format(self, source, original_format=builder_cls.format):
            return original_format(
                self, file_broker.FileBroker.name() if source == "kafka" else source
            )

        monkeypatch.setattr(builder_cls, "format", patched_format)


def test_kafka_pipeline_filters_aggregates_and_exports_logs(spark, home):
    spec = parse_spec(SPEC, {"WORK": home})
    window_start = datetime.now(UTC).replace(second=0, microsecond=0)
    for log_type, rack, num_bytes in [
        ("access", "r1", 3),
        ("access", "r2", 4),
        ("probe", "r3", 90),
    ]:
        payload = make_payload(
            window_start, type=log_type, host="h", rack=rack, b=num_bytes
        )
        file_broker.produce(home, "raw", "edge-1", payload)

    await_all(Forwarder(spark, spec).start())
    (aggregator := Aggregator(spark, spec)).catch_up()
    Exporter(spark, spec, TopicStore(spark, spec)).export_trailing(window_start)

    expected_line = (
        f"bytes,host=h,rack=r2 value=7 {window_start.timestamp():.0f}000000000"
    )
    assert collect_sorted_rows(line_table(spark, spec).read(), "line") == [
        (expected_line,)
    ]
    assert collect_sorted_rows(aggregator.messages.totals(), "name", "messages") == [
        ("edge-1", 2)
    ]
