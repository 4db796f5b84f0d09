"""Test the CLI on synthetic logs, using the test Spark session."""

import gzip
from datetime import UTC, datetime

import pytest

from minutemill.cli import main
from minutemill.jobs.rebuild import metric_table
from minutemill.sinks.remote import read_journal
from tests.support import make_payload, collect_sorted_rows

SPEC = """
job: {name: cli, home: "${WORK}"}
feed: {folder: "${WORK}/logs", format: text}
agg: [{name: bytes, action: sum, action_field: b, tags: [phn]}]
influxdb: {connection: "http://series.example", db_name: traffic}
"""


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("WORK", str(tmp_path))
    monkeypatch.setattr("minutemill.cli.build_session", lambda *_: spark)
    (tmp_path / "spec.yml").write_text(SPEC)
    return lambda command: main(command.replace("@", str(tmp_path)).split())


@pytest.fixture
def minute(tmp_path) -> datetime:
    """Write two logs for the current minute to the feed and return the start of that minute."""
    now = datetime.now(UTC).replace(second=0, microsecond=0)
    lines = "\n".join(make_payload(now, phn="h", b=num_bytes) for num_bytes in (3, 4))
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "first.log.gz").write_bytes(gzip.compress(lines.encode()))
    return now


def test_validate_returns_error_code_for_invalid_spec(run, tmp_path, capsys):
    (tmp_path / "wrong.yml").write_text(SPEC.replace("sum", "max"))

    assert run("validate @/spec.yml") == 0
    assert run("validate @/wrong.yml") == 2
    assert "unknown action 'max'" in capsys.readouterr().err


def test_aggregate_repair_compact_export_and_backfill(spark, run, minute, tmp_path):
    assert run("aggregate @/spec.yml --once --dry-run @/counts") == 0
    assert run("repair @/spec.yml") == 0
    assert run("compact @/spec.yml") == 0
    assert run("export @/spec.yml --once --dry-run @/trailing") == 0
    for folder in ("backfill", "backfill-again"):
        assert (
            run(f"backfill @/spec.yml --now {minute.isoformat()} --dry-run @/{folder}")
            == 0
        )

    expected_line = f"bytes,phn=h value=7 {minute.timestamp():.0f}000000000"
    for folder in ("trailing", "backfill", "backfill-again"):
        assert collect_sorted_rows(
            read_journal(spark, str(tmp_path / folder)), "text"
        ) == [(expected_line,)]


def test_rebuild(spark, run, minute, tmp_path):
    assert (
        run(f"rebuild @/spec.yml @/logs @/table --format text --date {minute.date()}")
        == 0
    )

    table = metric_table(spark, str(tmp_path / "table"))
    assert collect_sorted_rows(table.read(), "window_start", "value_long") == [
        (minute, 7)
    ]


def test_query(spark, run, awkward_dir, tmp_path):
    assert run(f"query windowed_sum {awkward_dir} --output @/result") == 0

    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert result_df.columns == ["phn", "shn", "window_start", "value_long"]
