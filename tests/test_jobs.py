"""Idempotency tests: jobs can be rerun or resumed without losing or duplicating data."""

import json
import shutil
from datetime import date, datetime, timedelta
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit, make_date, month, when

from barsieve import cli, runtime
from barsieve.jobs import (
    evening,
    loads,
    monitoring,
    numbered_logs,
    reporting,
    signals,
    tick_store,
)
from barsieve.operators import indicators
from barsieve.operators.tick_log import get_logged_flags
from barsieve.plans.inputs import InputTables
from barsieve.schemas import SIGNAL_SCHEMA
from barsieve.sources.csv_tables import CsvMirror, CsvSnapshot
from barsieve.sources.store import DatedSnapshotTable, SnapshotTable
from tests.brute_force import reports, scan, sources, tables
from tests.compare import assert_same_rows, rows_of
from tests.made_up_market import LAST_DAY, RUN_DAYS, write_table
from tests.stores import opened_parts, get_rewritten_partitions, stop, read_all_versions


def test_evening_job_resumes_after_interruption(spark, market, tmp_path, monkeypatch):
    command = [
        "evening",
        "--input",
        market,
        "--output",
        str(tmp_path),
        "--run-date",
        str(LAST_DAY),
    ]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(reporting, "stamp_recipients", stop)
        cli.main(command)
    with mock.patch.object(
        indicators, "_one_pass", wraps=indicators._one_pass
    ) as indicator_pass:
        cli.main(command)
    assert indicator_pass.call_count == 1

    (outbox,) = read_all_versions(spark, tmp_path / "outbox")
    assert_same_rows(outbox, reports.daily_run(market), skip=["message"])
    for name in ("signal_history", "bars", "load_log", "index_history"):
        *_, first_run, second_run = read_all_versions(spark, tmp_path / name)
        assert_same_rows(second_run, first_run.to_pylist())

    history = read_all_versions(spark, tmp_path / "signal_history")[-1].to_pylist()
    expected_run = scan.scan(sources.history_load(market), tables.presets(market))
    assert sum(row["rec_date"] == LAST_DAY for row in history) == len(expected_run) > 0
    assert_same_rows(
        signals.history_csv_mirror(spark, f"{tmp_path}/shared_signals").read(), history
    )
    subscribers = read_all_versions(spark, tmp_path / "subscribers")[-1].to_pylist()
    sent_at = datetime(2024, 3, 8, 20)
    notified_ids = [
        row["subscriber_id"] for row in subscribers if row["last_sent"] == sent_at
    ]
    assert sorted(notified_ids) == sorted(set(outbox["subscriber_id"].to_pylist()))


def test_consecutive_evening_runs_preserve_archive_last_sent_and_charts(
    spark, market, tmp_path
):
    input_dir = str(tmp_path / "in")
    output_dir = tmp_path / "out"
    previous_day = LAST_DAY - timedelta(days=1)
    shutil.copytree(market, input_dir)
    pages = tables.table(market, "history_pages")
    earlier_fetch = {"fetched_at": datetime(2024, 3, 7, 18)}
    earlier_pages = [
        page | earlier_fetch | {"page_id": -page["page_id"]} for page in pages
    ]
    earlier_pages = [page for page in earlier_pages if page["symbol"] != "UP-W1"]
    write_table(
        f"{input_dir}/history_pages.parquet", "history_pages", earlier_pages + pages
    )
    image_settings = {"wants_message": "1", "wants_image": "1", "send_limit": 4}
    subscribers = [row | image_settings for row in tables.table(market, "subscribers")]
    write_table(f"{input_dir}/subscribers.parquet", "subscribers", subscribers)
    first_outbox = rows_of(
        evening.run_evening(
            spark, input_dir, str(output_dir), previous_day, catching_up=True
        )
    )

    inactive_id = first_outbox[0]["subscriber_id"]
    subscribers = [
        row | {"active": "0"} if row["subscriber_id"] == inactive_id else row
        for row in subscribers
    ]
    write_table(f"{input_dir}/subscribers.parquet", "subscribers", subscribers)
    second_outbox = rows_of(
        evening.run_evening(
            spark, input_dir, str(output_dir), LAST_DAY, catching_up=True
        )
    )

    stored_subscribers = tables.sort_rows(
        read_all_versions(spark, output_dir / "subscribers")[-1].to_pylist(), "-row_no"
    )
    last_sent = {row["subscriber_id"]: row["last_sent"] for row in stored_subscribers}
    assert last_sent[inactive_id] == datetime(2024, 3, 7, 20)
    assert {last_sent[row["subscriber_id"]] for row in second_outbox} == {
        datetime(2024, 3, 8, 20)
    }

    for messages, charts in zip(
        (first_outbox, second_outbox),
        read_all_versions(spark, output_dir / "charts"),
        strict=True,
    ):
        chart_keys = {row["chart_key"] for row in messages} - {None}
        assert chart_keys <= set(charts["chart_key"].to_pylist())
    assert chart_keys

    runs = tables.group_rows(
        rows_of(evening.run_archive_table(spark, str(output_dir)).read()), "rec_date"
    )
    assert runs[previous_day,] and "UP-W1" not in {
        row["symbol"] for row in runs[previous_day,]
    }
    audit_df = evening.audit_evening_runs(spark, str(output_dir))
    count_columns = ["detail_messages", "image_messages"]
    latest_df = audit_df.filter(audit_df.rec_date == LAST_DAY)
    assert_same_rows(latest_df, reports.evening_archive(market), skip=count_columns)


def test_backfill_does_not_overwrite_newer_state(spark, market, tmp_path):
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    previous_day = LAST_DAY - timedelta(days=1)
    shutil.copytree(market, input_dir)
    pages = tables.table(market, "history_pages")
    earlier_fetch = {"fetched_at": datetime(2024, 3, 7, 18)}
    earlier_pages = [
        page | earlier_fetch | {"page_id": -page["page_id"]} for page in pages[::2]
    ]
    write_table(
        f"{input_dir}/history_pages.parquet", "history_pages", earlier_pages[:5] + pages
    )

    def read_current_state():
        table_names = ("bars", "charts", "load_log", "subscribers")
        snapshots = [
            SnapshotTable(spark, f"{output_dir}/{name}").read() for name in table_names
        ]
        history = signals.history_table(spark, f"{output_dir}/signal_history").read()
        return [*snapshots, history.filter(history.rec_date == LAST_DAY)]

    evening.run_evening(spark, input_dir, output_dir, LAST_DAY)
    state_before = list(map(rows_of, read_current_state()))
    backfill_outbox = rows_of(
        evening.run_evening(
            spark, input_dir, output_dir, previous_day, catching_up=True
        )
    )
    for actual, expected in zip(read_current_state(), state_before, strict=True):
        assert expected
        assert_same_rows(actual, expected, skip=["stamped"])

    assert {row["rec_date"] for row in backfill_outbox} == {previous_day}
    assert (
        0
        < DatedSnapshotTable(spark, f"{output_dir}/bars")
        .read_as_of(previous_day)
        .count()
        < len(state_before[0])
    )
    assert evening.run_archive_table(spark, output_dir).parts() == {
        str(previous_day),
        str(LAST_DAY),
    }


def test_last_sent_is_monotonic_for_out_of_order_reports(spark, market, tmp_path):
    inputs = InputTables(spark, market)
    recipients = runtime.materialize(inputs.recipients())
    for day, is_latest in ((5, True), (8, True), (6, False), (8, True), (4, False)):
        subscribers = reporting.stamp_recipients(
            inputs.table("subscribers"), recipients, date(2024, 3, day), str(tmp_path)
        )
        assert subscribers.filter("stamped").count() == is_latest * recipients.count()
    assert (
        subscribers.filter("last_sent = TIMESTAMP_NTZ '2024-03-08 20:00'").count()
        == recipients.count()
    )


def test_upsert_reads_and_publishes_only_changed_partitions(spark, market, tmp_path):
    seed_df = InputTables(spark, market).history()
    history = signals.open_history(seed_df, str(tmp_path))
    mirror = signals.history_csv_mirror(spark, f"{tmp_path}/shared")
    template = runtime.materialize(seed_df.dropDuplicates(["symbol", "preset"]))

    def upsert_and_publish(day, stale_since=None):
        bar_day = when(col("symbol") == "HOT", stale_since or day).otherwise(day)
        run_df = template.withColumn("bar_date", make_date(lit(2024), lit(4), bar_day))
        with opened_parts(history) as read_partitions, opened_parts(
            mirror
        ) as verified_partitions:
            signals.upsert_run(history, run_df, date(2024, 4, day))
            mirror.follow(history)
        return read_partitions, verified_partitions, get_rewritten_partitions(mirror)

    upsert_and_publish(1), upsert_and_publish(2)
    assert upsert_and_publish(3) == ({"2024-04-03"},) * 3
    assert upsert_and_publish(4, stale_since=2) == ({"2024-04-02", "2024-04-04"},) * 3
    assert upsert_and_publish(5, stale_since=2) == ({"2024-04-04", "2024-04-05"},) * 3
    published_version = mirror.find()
    assert upsert_and_publish(5, stale_since=2)[0] == {"2024-04-05"}
    assert mirror.find() == published_version

    with opened_parts(history) as read_partitions:
        numbered_logs.trim(history, template.count() + 1)
    assert read_partitions == {"2024-04-04", "2024-04-05"} == history.parts()
    mirror.follow(history)
    assert_same_rows(mirror.read(), rows_of(history.read()))


def test_trim_retains_entire_latest_run(spark, market, tmp_path):
    seed_df = InputTables(spark, market).history()
    history = signals.open_history(seed_df, str(tmp_path))
    template = seed_df.filter("bar_date IS NOT NULL").dropDuplicates(
        ["symbol", "preset"]
    )
    template = runtime.materialize(template)

    def upsert_and_read(day):
        run_df = template.withColumn("bar_date", lit(day))
        signals.upsert_run(history, run_df, day)
        return rows_of(history.read().sort("row_no"))

    upsert_and_read(date(2024, 3, 11))
    rows = upsert_and_read(date(2024, 3, 12))
    assert get_rewritten_partitions(history) == {"2024-03-12"}
    assert upsert_and_read(date(2024, 3, 12)) == rows
    assert len({row["row_no"] for row in rows}) == len(rows)
    latest_run = rows[-template.count() :]
    assert latest_run == scan.sort_for_report(
        row for row in rows if row["rec_date"].day == 12
    )

    for _ in range(2):
        cli.main(
            ["trim", "--output", str(tmp_path), "--signals", str(len(latest_run) + 3)]
        )
        assert rows_of(history.read().sort("row_no")) == rows[-len(latest_run) - 3 :]
    assert get_rewritten_partitions(history) == {"2024-03-11"}


@pytest.mark.parametrize(
    "days", [(14, 11, 13, 12), (11, 12, 13, 14, 12)], ids=["late", "repeated"]
)
def test_trim_retains_same_rows_regardless_of_run_order(spark, market, tmp_path, days):
    seed_df = InputTables(spark, market).history()
    history = signals.open_history(seed_df, str(tmp_path))
    template = runtime.materialize(seed_df.dropDuplicates(["symbol", "preset"]))
    for day in (date(2024, 4, day) for day in days):
        signals.upsert_run(history, template.withColumn("bar_date", lit(day)), day)

    run_order = when(month("rec_date") == 4, col("rec_date")).asc_nulls_first()
    rows = rows_of(history.read().sort(run_order, "row_no"))
    run_size = template.count()
    for limit in (4 * run_size + 2, 2 * run_size + 1, run_size, 1):
        cli.main(["trim", "--output", str(tmp_path), "--signals", str(limit)])
        assert_same_rows(history.read(), rows[-limit:])


def test_symbol_without_new_bar_moves_to_new_run(spark, market, tmp_path):
    seed_df = InputTables(spark, market).history().filter("bar_date IS NOT NULL")
    history = signals.open_history(seed_df.limit(0), str(tmp_path))
    run_df = runtime.materialize(seed_df.dropDuplicates(["symbol"]))
    signals.upsert_run(history, run_df, date(2024, 3, 11))
    signals.upsert_run(history, run_df.filter("symbol = 'HOT'"), date(2024, 3, 12))
    actual = history.read()
    assert actual.count() == run_df.count()
    assert actual.filter("day(rec_date) = 12").select("symbol").collect() == [("HOT",)]


def test_empty_rerun_deletes_rows_for_run_date(spark, market, tmp_path):
    seed_df = InputTables(spark, market).history()
    history = signals.open_history(seed_df, str(tmp_path))
    signals.upsert_run(history, seed_df.limit(0), RUN_DAYS[1])
    assert {row["rec_date"] for row in rows_of(history.read())} == set(RUN_DAYS) - {
        RUN_DAYS[1]
    }
    (undated,) = read_all_versions(spark, tmp_path / "undated_signals")
    assert undated.num_rows == seed_df.filter("bar_date IS NULL").count() > 0


def test_monitor_builds_watchlist_from_stored_history(spark, market, tmp_path):
    state_dir = str(tmp_path / "state")
    history_path = str(tmp_path / "signal_history")
    with pytest.raises(FileNotFoundError, match="no signal history"):
        monitoring.open_recorder(spark, market, state_dir, signals=history_path)

    history = signals.open_history(
        InputTables(spark, market).history(), str(tmp_path)
    ).read()
    entries = history.filter("signal_label = 'Entry'").select(
        "rec_date", "symbol", "preset"
    )
    watchlist_source = monitoring.open_recorder(
        spark, market, state_dir, signals=history_path
    ).watchlist
    watchlist = watchlist_source.for_batch(InputTables(spark, market).table("ticks"), 0)
    watched = watchlist.entries.rows.select(entries.columns)
    assert set() < set(watched.collect()) <= set(entries.collect())


def test_incomplete_csv_mirror_write_is_rejected(spark, market, tmp_path, monkeypatch):
    history = InputTables(spark, market).history()
    original_save = CsvMirror._save
    previous_rows = rows_of(
        signals.publish_history(history.filter("symbol = 'HOT'"), str(tmp_path))
    )
    monkeypatch.setattr(
        CsvMirror,
        "_save",
        lambda self, df, path, partition_by: original_save(
            self, df.limit(5), path, partition_by
        ),
    )
    with pytest.raises(RuntimeError, match="reads back as"):
        signals.publish_history(history, str(tmp_path))
    assert_same_rows(
        signals.history_csv_mirror(spark, str(tmp_path)).read(), previous_rows
    )


def test_refresh_removes_symbols_missing_from_load(spark, market, tmp_path):
    raw_bars = InputTables(spark, market).table("bars")
    loads.refresh_bar_store(raw_bars, str(tmp_path))
    stored_bars = loads.refresh_bar_store(
        raw_bars.filter("symbol = 'FLAT'"), str(tmp_path)
    )
    assert stored_bars.select("symbol").distinct().collect() == [("FLAT",)]


def test_older_load_does_not_replace_current_snapshot(spark, market, tmp_path):
    raw_bars = InputTables(spark, market).table("bars")
    store = DatedSnapshotTable(spark, f"{tmp_path}/bars")
    for symbol, day, expected_symbol in (
        ("HOT", 8, "HOT"),
        ("FLAT", 7, "HOT"),
        ("S21", 8, "S21"),
        ("S20", None, "S20"),
        ("A.B", 8, "A.B"),
    ):
        as_of = day and date(2024, 3, day)
        loaded = loads.refresh_bar_store(
            raw_bars.filter(raw_bars.symbol == symbol), str(tmp_path), as_of
        )
        assert (loaded.first().symbol, store.read().first().symbol) == (
            symbol,
            expected_symbol,
        )
    assert store.read_as_of(date(2024, 3, 7)).first().symbol == "FLAT"


def test_scan_and_backtest_read_consolidated_history(spark, market, tmp_path):
    files_dir = InputTables(spark, market).file_folder()
    output_dir = str(tmp_path)
    presets_path = tmp_path / "p.json"
    preset = tables.presets(market)[0]
    presets_path.write_text(json.dumps({preset["preset"]: preset}))
    source_args = ["--daily", f"{files_dir}/daily", "--vendor", f"{files_dir}/vendor"]
    for _ in range(2):
        cli.main(
            ["consolidate", "--input", market, *source_args, "--output", output_dir]
        )
    for job in ("scan-files", "backtest"):
        cli.main(
            [
                job,
                "--table",
                f"{output_dir}/bar_history",
                "--presets",
                str(presets_path),
                "--output",
                output_dir,
            ]
        )

    bars = list(sources.consolidate_bar_history(market))
    assert SnapshotTable(spark, f"{output_dir}/bar_history").read().count() == len(bars)
    run_df = CsvSnapshot(
        spark, f"{output_dir}/signals", f"{SIGNAL_SCHEMA}, run_rank bigint"
    ).read()
    assert_same_rows(run_df, scan.scan(bars, [preset]))
    assert read_all_versions(spark, tmp_path / "summary")[0].num_rows > 0


def test_index_upsert_handles_out_of_order_and_duplicate_pages(spark, market, tmp_path):
    pages = InputTables(spark, market).table("index_pages")
    for batch_filter in (
        "hour(fetched_at) > 12",
        "hour(fetched_at) < 12",
        "page_id % 2 = 0",
    ):
        history = loads.upsert_index_history(pages.filter(batch_filter), str(tmp_path))
    assert_same_rows(history, sources.index_performance_upsert(market))


def test_tick_merge_is_idempotent(spark, market, tmp_path):
    inputs = InputTables(spark, market)
    log = tick_store.open_tick_log(inputs.table("tick_log"), str(tmp_path))
    watchlist = inputs.watchlist()

    def merge(ticks):
        monitoring.log_ticks(log, ticks, watchlist)
        return log.read()

    first_result, second_result = (merge(inputs.table("ticks")) for _ in range(2))
    assert_same_rows(second_result, rows_of(first_result))
    assert second_result.select("row_no").distinct().count() == second_result.count()

    assert (
        merge(inputs.table("ticks").filter("day(ts) = 8")).count()
        == second_result.count()
    )
    assert {partition[:10] for partition in get_rewritten_partitions(log.table)} == {
        "2024-03-08",
        "state-3",
    }
    flags = rows_of(log.state())
    cli.main(["trim", "--output", str(tmp_path), "--ticks", "2"])
    assert [row.ts.day for row in log.read().collect()] == [8, 8]
    assert_same_rows(log.state(), flags)


def test_trim_of_seeded_tick_log_preserves_all_flags(spark, market, tmp_path):
    seed_df = InputTables(spark, market).table("tick_log")
    SnapshotTable(spark, f"{tmp_path}/tick_log", seed_df.schema).seed(seed_df)
    cli.main(["trim", "--output", str(tmp_path), "--ticks", "3"])
    log = tick_store.TickLog(spark, str(tmp_path))
    row_numbers = [
        row["row_no"]
        for row in tables.sort_rows(tables.table(market, "tick_log"), "row_no")
    ]
    assert sorted(row.row_no for row in log.read().collect()) == row_numbers[-3:]
    assert_same_rows(log.state(), rows_of(get_logged_flags(seed_df)), skip=["reached"])


def test_backtest_cli_writes_curves_and_summary(spark, market, tmp_path, capsys):
    presets_path = tmp_path / "presets.json"
    presets_path.write_text(json.dumps({"only": tables.presets(market)[0]}, indent=2))
    vendor_dir = f"{InputTables(spark, market).file_folder()}/vendor"
    cli.main(
        [
            "backtest",
            "--vendor",
            vendor_dir,
            "--presets",
            str(presets_path),
            "--output",
            str(tmp_path),
        ]
    )
    (curves,), (summary,) = read_all_versions(
        spark, tmp_path / "curves"
    ), read_all_versions(spark, tmp_path / "summary")
    assert sum(summary["bar_count"].to_pylist()) == curves.num_rows > 0
    assert max(summary["last_date"].to_pylist()) == date(2024, 3, 7)
    assert capsys.readouterr().out.startswith(f"{summary.num_rows} results")


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert runtime.new_work_dir(configured_spark, "scan").startswith(
        "hdfs:///shared/scan-"
    )
