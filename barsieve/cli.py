"""Command-line interface for running jobs and named queries."""

import argparse
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import date

from pyspark.sql import SparkSession

from barsieve.jobs import (
    evening,
    expiry,
    files,
    loads,
    monitoring,
    polling,
    restatement,
    retention,
    sharing,
    snapshots,
)
from barsieve.operators.settings import Preset, collect_usable_presets
from barsieve.plans.catalog import QUERIES
from barsieve.plans.inputs import InputTables
from barsieve.runtime import get_session
from barsieve.schemas import INPUT_SCHEMAS
from barsieve.sources.inputs import read_input, read_pages
from barsieve.sources.own_files import OwnFiles
from barsieve.sources.store import publish_snapshot


def _get_spark_session(args: argparse.Namespace) -> SparkSession:
    return get_session(dict(args.conf))


def _parse_conf_entry(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def _run_evening_command(args: argparse.Namespace) -> None:
    """Load the fetched pages, scan them, update the signal history and write the reports."""
    spark = _get_spark_session(args)
    with OwnFiles(args.output) if args.expire else nullcontext() as owned_files:
        for run_date in args.run_date:
            messages = evening.run_evening(
                spark, args.input, args.output, run_date, args.catch_up
            )
            print(f"{messages.count()} messages for {run_date} in {args.output}/outbox")
            if owned_files:
                sizes = expiry.expire_store(spark, args.output, owned_files).collect()
                print(
                    f"{sum(row.bytes_before - row.bytes_after for row in sizes)} bytes freed"
                )


def _list_unused_files_command(args: argparse.Namespace) -> None:
    """List a store's unreferenced files and their sizes without deleting them."""
    for path, size in expiry.find_unused_store_files(
        _get_spark_session(args), args.output
    ):
        print(f"{size}\t{path}")


def _consolidate_command(args: argparse.Namespace) -> None:
    """Merge loaded bars, history pages, daily files and vendor files into one history table."""
    spark = _get_spark_session(args)
    raw_bars = read_input(spark, args.input, "bars")
    pages = read_pages(spark, args.input, "history_pages")
    history = loads.consolidate_history(
        raw_bars, pages, args.daily, args.vendor, args.output
    )
    print(f"{history.count()} bars in {args.output}/bar_history")


def _restate_command(args: argparse.Namespace) -> None:
    """Restate the rebuilt signal history from new and corrected bars, and log the changes."""
    inputs = InputTables(_get_spark_session(args), args.input)
    raw_bars = inputs.table("bars")
    presets = inputs.presets()
    restatement.initialize_history(raw_bars, presets, args.output)
    changes = restatement.restate(raw_bars, presets, args.output)
    print(f"{changes.count()} changes in {args.output}/restatements")


def _trim_command(args: argparse.Namespace) -> None:
    """Trim a store's signal history or tick log to its most recent rows."""
    signals, ticks = retention.trim_store(
        _get_spark_session(args), args.output, args.signals, args.ticks
    )
    print(f"{signals.count()} signals and {ticks.count()} ticks kept in {args.output}")


def _share(args: argparse.Namespace) -> None:
    """Sync the CSV mirror of a store's signal history or tick log."""
    published_count = sharing.publish_store(
        _get_spark_session(args), args.output, args.repair
    )
    print(f"{published_count} parts published in {args.output}")


def _load_presets(args: argparse.Namespace) -> list[Preset]:
    return collect_usable_presets(
        snapshots.read_presets(_get_spark_session(args), args.presets)
    )


def _scan_files_command(args: argparse.Namespace) -> None:
    """Scan per-symbol CSV files or a stored table using presets from a JSON file."""
    spark = _get_spark_session(args)
    if args.table:
        run = files.scan_bars(
            files.read_bar_table(spark, args.table), _load_presets(args), args.output
        )
    else:
        run = files.scan_files(spark, args.bars, args.presets, args.output)
    print(f"{run.count()} signals in {args.output}/signals")


def _backtest_command(args: argparse.Namespace) -> None:
    """Backtest presets from a JSON file against vendor files or a stored table."""
    spark = _get_spark_session(args)
    presets = _load_presets(args)
    if args.table:
        summary = files.backtest_bars(
            files.read_bar_table(spark, args.table), presets, args.output
        )
    else:
        summary = files.backtest_files(spark, args.vendor, presets, args.output)
    print(f"{summary.count()} results in {args.output}/summary")


def _poll(args: argparse.Namespace) -> None:
    """Process fetched quote pages, once or as a stream, and write new alerts to the outbox."""
    spark = _get_spark_session(args)
    dirs = (args.input, args.state, args.outbox)
    monitor = polling.PollingMonitor(
        spark, *dirs, args.signals, args.keep_ticks, args.share
    )
    if args.interval:
        monitor.start(args.pages, args.interval).awaitTermination()
    else:
        monitor.process(
            spark.read.schema(INPUT_SCHEMAS["quote_pages"]).parquet(args.pages)
        )
    print(f"{monitor.read().count()} messages in {args.outbox}")


def _monitor_command(args: argparse.Namespace) -> None:
    """Stream ticks from a directory and write subscriber alerts to the outbox."""
    spark = _get_spark_session(args)
    dirs = (args.input, args.state, args.outbox)
    published_log = sharing.PublishedTickLog(spark, args.state)
    mirrors = (published_log.ticks, published_log.flags) if args.share else ()
    retention_paths = (
        f"{args.state}/tick_log",
        f"{args.state}/state",
        *(mirror.path for mirror in mirrors),
    )
    with (
        nullcontext() if args.keep_ticks is None else OwnFiles(*retention_paths)
    ) as owned_files:
        monitor = monitoring.open_monitor(spark, *dirs, args.signals, args.share)
        query = monitor.start(args.ticks, args.interval)
        if owned_files:
            retention.await_with_retention(
                query, monitor.log, args.keep_ticks, owned_files, copies=mirrors
            )
        query.awaitTermination()
        if args.share:
            published_log.follow(monitor.log)
    print(f"{monitor.read().count()} messages in {args.outbox}")


def _record_command(args: argparse.Namespace) -> None:
    """Stream ticks regardless of trading hours and track alert flags without sending messages."""
    recorder = monitoring.open_recorder(
        _get_spark_session(args), args.input, args.state, args.signals
    )
    recorder.start(args.ticks, args.interval).awaitTermination()
    print(f"{recorder.read().count()} pairs tracked in {args.state}")


def _query_command(args: argparse.Namespace) -> None:
    """Run a named query and show its first rows, or write the full result to a table."""
    result = QUERIES[args.name](_get_spark_session(args), args.input)
    if args.output:
        print(f"{publish_snapshot(result, args.output).count()} rows in {args.output}")
    else:
        result.show()


def _list_queries_command(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in QUERIES.items():
        print(f"{name:26}{query.__doc__.splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="barsieve")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_conf_entry,
        metavar="KEY=VALUE",
        help="a Spark setting; may be repeated",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(run=handler)
        for option in path_options:
            command_parser.add_argument(f"--{option}", required=True, metavar="PATH")
        return command_parser

    evening_parser = add_command("evening", _run_evening_command, "input", "output")
    evening_parser.add_argument(
        "--run-date",
        required=True,
        nargs="+",
        type=date.fromisoformat,
        metavar="YYYY-MM-DD",
    )
    evening_parser.add_argument(
        "--catch-up", action="store_true", help="ignore pages of later days"
    )
    evening_parser.add_argument(
        "--expire",
        action="store_true",
        help="delete what this command wrote and then superseded",
    )
    add_command("unused", _list_unused_files_command, "output")
    trim_parser = add_command("trim", _trim_command, "output")
    trim_parser.add_argument(
        "--signals", type=int, default=retention.MAX_RETAINED_SIGNALS, metavar="ROWS"
    )
    trim_parser.add_argument(
        "--ticks", type=int, default=retention.MAX_RETAINED_TICKS, metavar="ROWS"
    )
    share_parser = add_command("share", _share, "output")
    share_parser.add_argument(
        "--repair", action="store_true", help="reread the copy and mend any damage"
    )
    add_command(
        "consolidate", _consolidate_command, "input", "daily", "vendor", "output"
    )
    add_command("restate", _restate_command, "input", "output")
    for subparser, dir_option in (
        (add_command("scan-files", _scan_files_command, "presets", "output"), "--bars"),
        (add_command("backtest", _backtest_command, "presets", "output"), "--vendor"),
    ):
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(dir_option, metavar="PATH")
        source_group.add_argument(
            "--table", metavar="PATH", help="stored bars, such as bar_history"
        )
    poll_parser = add_command("poll", _poll, "input", "pages", "state", "outbox")
    alert_parsers = (
        add_command("monitor", _monitor_command, "input", "ticks", "state", "outbox"),
        poll_parser,
    )
    for subparser in alert_parsers:
        subparser.add_argument(
            "--keep-ticks", type=int, metavar="ROWS", help="trim the log as it grows"
        )
        subparser.add_argument(
            "--share", action="store_true", help="publish the log after every batch"
        )
    for subparser in (
        *alert_parsers,
        add_command("record", _record_command, "input", "ticks", "state"),
    ):
        subparser.add_argument(
            "--signals", metavar="PATH", help="the evening job's runs, to follow"
        )
        subparser.add_argument(
            "--interval", help="such as '30 seconds'; default: catch up and stop"
        )
    query_parser = add_command("query", _query_command, "input")
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument("--output", metavar="PATH")
    add_command("list", _list_queries_command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    args = _build_parser().parse_args(argv)
    args.run(args)
