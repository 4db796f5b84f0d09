"""Command-line interface with one subcommand per job."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from minutemill.jobs.compaction import compact_store
from minutemill.jobs.exporter import Exporter, configured_sinks
from minutemill.jobs.rebuild import metric_table, rebuild
from minutemill.jobs.repair import Repair
from minutemill.jobs.stack import (
    drain_stack,
    start_aggregator,
    start_prefilter,
    start_stack,
)
from minutemill.plans.catalog import all_queries
from minutemill.session import build_session
from minutemill.sinks.remote import DeliveryConfig, dry_run, read_journal
from minutemill.sources.stores import JobStore, TopicStore
from minutemill.spec import Folder, Spec, SpecError
from minutemill.spec_file import load_spec
from minutemill.storage.workspace import new_folder, shared_root
from minutemill.streaming.aggregator import Aggregator
from minutemill.streaming.prefilter import Forwarder
from minutemill.streaming.runner import await_all
from minutemill.streaming.watchdog import create_message_counter

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("minutemill").setLevel(logging.INFO)
    try:
        arguments.run(arguments)
    except SpecError as error:
        print(f"invalid specification: {error}", file=sys.stderr)
        return 2
    return 0


def _validate(arguments: Arguments) -> None:
    """Check a specification without starting Spark."""
    spec = load_spec(arguments.spec)
    print(
        f"{spec.name}: {len(spec.metrics)} metrics and {len(spec.lookups)} lookups are valid"
    )


def _prefilter(arguments: Arguments) -> None:
    """Forward the wanted logs of the raw feed to the aggregator's feed."""
    spark, spec = _load_deployment(arguments)
    forwarder = Forwarder(spark, spec)
    if arguments.once:
        await_all(forwarder.start())
    else:
        await_all(*start_prefilter(spark, spec))
    print(forwarder.route_counts())


def _aggregate(arguments: Arguments) -> None:
    """Turn the feed into changelogs of metrics and lookups."""
    spark, spec = _load_deployment(arguments)
    if arguments.once:
        Aggregator(spark, spec, _delivery(arguments)).catch_up()
    else:
        await_all(*start_aggregator(spark, spec, _delivery(arguments)))


def _export(arguments: Arguments) -> None:
    """Send the most recent windows to the sinks, again and again."""
    exporter = _build_exporter(arguments)
    if arguments.once:
        exporter.export_trailing(arguments.now)
    else:
        exporter.run()


def _backfill(arguments: Arguments) -> None:
    """Send all windows of the backfill horizon to the sinks once."""
    # Track dry-run progress separately so a real run does not treat its chunks as delivered.
    progress_folder = (
        new_folder(_create_session(arguments), "dry-backfill")
        if arguments.dry_run
        else None
    )
    _build_exporter(arguments).backfill(
        arguments.now, arguments.chunks_at_once, progress_folder
    )


def _run_stack(arguments: Arguments) -> None:
    """Run the pre-filter, the aggregator and the exporter together."""
    spark, spec = _load_deployment(arguments)
    if arguments.once:
        drain_stack(spark, spec, _delivery(arguments))
    else:
        await_all(*start_stack(spark, spec, _delivery(arguments)))


def _rebuild(arguments: Arguments) -> None:
    """Recompute enriched metrics from archived log files."""
    spark, spec = _load_deployment(arguments)
    archive = Folder(arguments.archive, arguments.format)
    run_folder = new_folder(spark, "rebuild")
    rebuild(
        spark,
        spec,
        archive,
        metric_table(spark, arguments.table),
        run_folder,
        arguments.date,
    )
    print(f"rejects and learned lookups are in {run_folder}")


def _compact(arguments: Arguments) -> None:
    """Compact the aggregator's changelogs and list the paths that they no longer use."""
    spark, spec = _load_deployment(arguments)
    store = JobStore(spark, spec.home)
    compact_store(store, arguments.now)
    prefilter_counters = [Forwarder(spark, spec).tally] if spec.prefilter else []
    for table_store in (
        store,
        create_message_counter(spark, spec),
        *prefilter_counters,
    ):
        for path in table_store.unused_paths():
            print(path)


def _repair(arguments: Arguments) -> None:
    """Count the quarantined events that were only late or timed in a wrong unit."""
    Repair(*_load_deployment(arguments)).run()


def _show_journal(arguments: Arguments) -> None:
    """Show the first entries that a dry run recorded."""
    read_journal(_create_session(arguments), arguments.folder).select("text").show(
        truncate=False
    )


def _query(arguments: Arguments) -> None:
    """Run a ready-made query over a folder of archived tables."""
    result = all_queries()[arguments.name](
        _create_session(arguments), arguments.data_dir
    )
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=60)


def _create_session(arguments: Arguments) -> SparkSession:
    settings = dict(setting.split("=", 1) for setting in arguments.conf)
    return build_session(f"minutemill {arguments.command}", settings)


def _load_deployment(arguments: Arguments) -> tuple[SparkSession, Spec]:
    spec = load_spec(arguments.spec)
    spark = _create_session(arguments)
    home = spec.home or f"{shared_root(spark)}/minutemill/jobs/{spec.name}"
    return spark, replace(spec, home=home)


def _delivery(arguments: Arguments) -> DeliveryConfig:
    return dry_run(arguments.dry_run) if arguments.dry_run else DeliveryConfig()


def _build_exporter(arguments: Arguments) -> Exporter:
    spark, spec = _load_deployment(arguments)
    store = (
        TopicStore(spark, spec) if arguments.from_topics else JobStore(spark, spec.home)
    )
    return Exporter(
        spark, spec, store, configured_sinks(spark, spec, _delivery(arguments))
    )


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    options = {
        "spec": {"help": "the YAML specification"},
        "archive": {"help": "the folder of archived logs"},
        "table": {"help": "the folder of the metric table"},
        "folder": {"help": "the folder that was given to --dry-run"},
        "name": {
            "choices": sorted(all_queries()),
            "metavar": "name",
            "help": "one of %(choices)s",
        },
        "data_dir": {"help": "the folder of archived tables"},
        "--once": {
            "action": "store_true",
            "help": "do what there is to do now, then stop",
        },
        "--now": {
            "type": _parse_timestamp,
            "default": datetime.now(UTC),
            "help": "the time to act as of",
        },
        "--dry-run": {
            "metavar": "FOLDER",
            "help": "record remote requests there, send none",
        },
        "--from-topics": {
            "action": "store_true",
            "help": "read the changelogs from Kafka",
        },
        "--chunks-at-once": {"type": int, "help": "chunks per delivery to each sink"},
        "--format": {"default": "json", "choices": ["json", "parquet", "text"]},
        "--date": {
            "type": date.fromisoformat,
            "action": "append",
            "help": "a date to replace",
        },
        "--output": {
            "metavar": "FOLDER",
            "help": "write Parquet there instead of showing rows",
        },
        "--conf": {
            "action": "append",
            "default": [],
            "metavar": "KEY=VALUE",
            "help": "for Spark",
        },
    }
    parser = argparse.ArgumentParser(
        "minutemill", description="Turns JSON logs into metrics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[[Arguments], None], *option_names: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in (*option_names, "--conf"):
            subparser.add_argument(option, **options[option])

    add_command("validate", _validate, "spec")
    add_command("prefilter", _prefilter, "spec", "--once")
    add_command("aggregate", _aggregate, "spec", "--once", "--dry-run")
    add_command(
        "export", _export, "spec", "--once", "--now", "--dry-run", "--from-topics"
    )
    add_command(
        "backfill",
        _backfill,
        "spec",
        "--now",
        "--chunks-at-once",
        "--dry-run",
        "--from-topics",
    )
    add_command("stack", _run_stack, "spec", "--once", "--dry-run")
    add_command("rebuild", _rebuild, "spec", "archive", "table", "--format", "--date")
    add_command("compact", _compact, "spec", "--now")
    add_command("repair", _repair, "spec")
    add_command("journal", _show_journal, "folder")
    add_command("query", _query, "name", "data_dir", "--output")
    return parser
