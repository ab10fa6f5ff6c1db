"""Check that streaming output is independent of batching, duplicates, ordering and failures."""

import random
from datetime import date, datetime
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from barsieve import cli
from barsieve.jobs import signals
from barsieve.jobs.monitoring import load_followed_runs, open_monitor, open_recorder
from barsieve.plans import intraday_sql, streams_sql
from barsieve.plans.inputs import InputTables
from barsieve.sources.expiry import expire
from barsieve.sources.own_files import OwnFiles
from barsieve.sources.store import AppendTable
from barsieve.streaming import quotes
from barsieve.streaming.alerts import AlertLatch
from barsieve.streaming.base import BatchLog, MergeOnReadTable, TrimmableTable
from barsieve.streaming.scan import IncrementalScan
from barsieve.streaming.tick_log import LiveTickLog
from tests.brute_force import monitor, scan, tables
from tests.compare import assert_same_rows, rows_of, run_sql
from tests.made_up_market import LAST_DAY, write_table
from tests.stores import opened_parts


@pytest.fixture
def deliver(tmp_path):
    """Return a helper that writes rows to the inbox as one file and runs a job to completion."""
    inbox, file_ids = tmp_path / "inbox", count()
    inbox.mkdir()

    def write_and_run(job, rows):
        if rows:
            write_table(inbox / f"{next(file_ids)}.parquet", job.source, rows)
        job.start(str(inbox)).awaitTermination()

    return write_and_run


@pytest.fixture(scope="module")
def ticks(market):
    return tables.sort_rows(tables.table(market, "ticks"), "seq")


@pytest.fixture(scope="module")
def salted_watchlist(spark, market):
    return InputTables(spark, market).watchlist().pinned(broadcast_rows=0)


def fail_after(func):
    """Wrap ``func`` to raise after it runs, simulating a crash before Spark commits the batch."""

    def wrapper(*args):
        func(*args)
        raise InterruptedError

    return wrapper


@pytest.mark.parametrize(
    ("job_type", "sql"),
    [
        (quotes.ClassifiedTicks, streams_sql.STREAM_CLASSIFIED_TICKS),
        (quotes.MinuteSnapshots, streams_sql.STREAM_MINUTE_SNAPSHOTS),
        (quotes.QuoteStateRecorder, streams_sql.SILENT_RECORDER),
    ],
    ids=["classified", "minutes", "recorder"],
)
def test_handles_out_of_order_and_duplicate_ticks(
    spark, market, tmp_path, deliver, ticks, salted_watchlist, job_type, sql
):
    assert salted_watchlist.entries.salts > 1
    shuffled = random.Random(0).sample(ticks, len(ticks))
    for batch in (shuffled[:2000], shuffled[1000:]):
        job = job_type(spark, str(tmp_path / "job"), salted_watchlist)
        deliver(job, batch)
    assert_same_rows(job.read(), run_sql(sql, market).to_pylist())


def test_late_tick_merges_two_sessions_after_crash(
    spark, tmp_path, deliver, monkeypatch
):
    def make_tick(seq, minute):
        return seq, "A", datetime(2024, 3, 10, 2, minute), 0

    job = quotes.PollingSessions(spark, str(tmp_path / "job"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job.table, "upsert", fail_after(job.table.upsert))
        deliver(job, [make_tick(1, 0), make_tick(2, 10)])
    assert job.read().count() == 2
    deliver(job, [make_tick(2, 10), make_tick(3, 5)])
    assert job.read().collect() == [
        ("A", make_tick(1, 0)[2], make_tick(2, 10)[2], 3, 3)
    ]


def test_alert_is_written_in_same_batch_as_its_tick(
    spark, market, tmp_path, deliver, ticks, salted_watchlist
):
    job = AlertLatch(spark, str(tmp_path / "job"), salted_watchlist)
    for start, end in ((0, 1200), (600, len(ticks))):
        deliver(job, ticks[start:end])
        last_seq = ticks[end - 1]["seq"]
        expected = [
            row for row in monitor.stream_alert_latch(market) if row["seq"] <= last_seq
        ]
        assert_same_rows(job.read(), expected)


def test_monitor_recovers_from_crash(spark, market, tmp_path, deliver, ticks):
    def reopen():
        return open_monitor(
            spark, market, str(tmp_path / "state"), str(tmp_path / "outbox")
        )

    job = reopen()
    deliver(job, ticks[:1200])
    job.process = fail_after(job.process)
    with pytest.raises(StreamingQueryException):
        deliver(job, ticks[1200:])
    job = reopen()
    deliver(job, [])

    assert_same_rows(job.read(), monitor.intraday_monitor(market), skip=["message"])
    for alert in rows_of(job.read()):
        suffix = " with a stop at {stop_price:g} ({stop_pct:g}% lower)"
        template = "{side} {symbol} at {last_price:g}" + suffix * (
            alert["stop_price"] is not None
        )
        assert alert["message"].startswith(template.format(**alert))
    expected_log = run_sql(intraday_sql.MERGE_TICK_LOG, market).to_pylist()
    log = job.log.read().toArrow()
    assert_same_rows(log.select(["symbol", "preset", "ts", "volume"]), expected_log)
    assert len(log["row_no"].unique()) == len(log)


@pytest.fixture
def scan_for(spark, market, frame, tmp_path):
    """Return a helper that upserts a scan run with one Entry symbol and a 10 to 20 channel."""
    empty_df = InputTables(spark, market).history().limit(0)
    history = signals.open_history(empty_df, str(tmp_path))
    schema = """symbol string, preset string, bar_date date, signal_label string,
        breakout_l double, breakout_ml double, breakout_mh double, breakout_h double"""

    def upsert_scan_run(symbol, day):
        run = frame(
            schema, [(symbol, "quick", date(2024, 4, day), "Entry", 10, 12.5, 17.5, 20)]
        )
        run = run.unionByName(empty_df, allowMissingColumns=True)
        signals.upsert_run(history, run, date(2024, 4, day))
        return history.path

    return upsert_scan_run


def make_ticks(day, price):
    """Return one tick for each of the synthetic symbols OLD and NEW."""
    symbols = enumerate(("OLD", "NEW"))
    return [
        (10 * day + n, symbol, datetime(2024, 4, day, 10), price)
        for n, symbol in symbols
    ]


def test_running_monitor_picks_up_new_scans(spark, market, tmp_path, scan_for):
    inbox = tmp_path / "inbox"
    path = scan_for("OLD", 1)
    inbox.mkdir()
    job = open_monitor(
        spark, market, str(tmp_path / "state"), str(tmp_path / "outbox"), path
    )
    recorder = open_recorder(spark, market, str(tmp_path / "recorder"), path)
    write_table(inbox / "0.parquet", "ticks", make_ticks(2, 15))
    queries = [
        stream.start(str(inbox), "100 milliseconds") for stream in (job, recorder)
    ]
    try:
        for query in queries:
            query.processAllAvailable()
        scan_for("NEW", 2)
        write_table(tmp_path / "1.parquet", "ticks", make_ticks(3, 18))
        (tmp_path / "1.parquet").rename(inbox / "1.parquet")
        # Wait twice: the first call may return on a file listing started before the file arrived.
        for query in queries * 2:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert job.alerts.read().select("symbol", "side").collect() == [("NEW", "buy")]
    recorded = (
        recorder.read()
        .select("symbol", "last_price", "buy_sent")
        .sort("symbol")
        .collect()
    )
    assert recorded == [("NEW", 18, True), ("OLD", 15, False)]


def test_batch_retried_after_newer_scan_uses_original_watchlist(
    spark, market, tmp_path, deliver, scan_for
):
    def reopen(path):
        return open_monitor(
            spark, market, str(tmp_path / "state"), str(tmp_path / "outbox"), path
        )

    job = reopen(scan_for("OLD", 1))
    job.classify = fail_after(job.classify)
    with pytest.raises(StreamingQueryException):
        deliver(job, make_ticks(3, 18))
    job = reopen(scan_for("NEW", 2))
    deliver(job, [])
    assert job.alerts.read().select("symbol", "side").collect() == [("OLD", "buy")]
    changes = AppendTable(spark, str(tmp_path / "state/state/changes")).read(after=0)
    assert (
        changes.select("symbol", "preset").distinct().count()
        == 1
        < job.state.read().count()
    )


def test_batch_reads_only_partitions_of_effective_runs(
    spark, market, frame, tmp_path, scan_for
):
    for day in (1, 2, 3, 5, 8):
        path = scan_for("OLD" if day < 5 else "NEW", day)
    runs = load_followed_runs(spark, market, str(tmp_path / "state"), path)

    def run_batch(batch_id, days):
        rows = [tick for day in days for tick in make_ticks(day, 18)]
        batch = frame(
            "seq long, symbol string, ts timestamp_ntz, last_price double", rows
        )
        batch = batch.selectExpr("*", "last_price AS low_price")
        with opened_parts(signals.history_table(spark, path)) as partitions_read:
            classified = runs.for_batch(batch, batch_id).classify(batch)
        return (
            sorted(
                classified.selectExpr("day(ts)", "day(rec_date)", "symbol").collect()
            ),
            partitions_read,
        )

    assert run_batch(0, [8]) == ([(8, 5, "NEW")], {"2024-04-05"})
    assert run_batch(1, [1, 3, 9]) == (
        [(3, 2, "OLD"), (9, 8, "NEW")],
        {"2024-04-02", "2024-04-08"},
    )
    assert run_batch(2, [8]) == ([(8, 5, "NEW")], set())
    assert run_batch(3, []) == ([], set())


def test_monitor_resumes_with_full_state_after_trim(
    spark, market, tmp_path, deliver, ticks
):
    state_dir, limit = str(tmp_path / "state"), 25

    def open_and_trim():
        job = open_monitor(spark, market, state_dir, str(tmp_path / "outbox"))
        cli.main(["trim", "--output", state_dir, "--ticks", str(limit)])
        assert job.log.table.read().count() == limit
        return job

    for batch in (ticks[:900], ticks[900:]):
        deliver(open_and_trim(), batch)
    job = open_and_trim()
    assert_same_rows(job.read(), monitor.intraday_monitor(market), skip=["message"])
    expected_pairs = list(monitor.monitor_with_retention(market, limit))
    assert_same_rows(job.log.pairs(), expected_pairs)
    assert any(pair["buy_sent"] and not pair["kept_rows"] for pair in expected_pairs)
    latest_rows = monitor.live_tick_log(market)[-limit:]
    assert_same_rows(
        job.log.read(), latest_rows, skip=["row_no", "buy_sent", "sell_sent"]
    )
    assert spark.read.parquet(*job.log.table.read().inputFiles()).count() == limit


def test_monitor_applies_tick_retention_limit(spark, market, tmp_path):
    path_args = [f"--{name}={tmp_path / name}" for name in ("ticks", "state", "outbox")]
    (tmp_path / "ticks").mkdir()
    write_table(tmp_path / "ticks/0.parquet", "ticks", tables.table(market, "ticks"))
    cli.main(["monitor", "--input", market, *path_args, "--keep-ticks", "7"])
    pairs = LiveTickLog(spark, str(tmp_path / "state")).pairs()
    assert_same_rows(pairs, monitor.monitor_with_retention(market, 7))


def test_compaction_applies_cutoff_and_expiry_retains_live_files(
    spark, frame, tmp_path
):
    def collect_sorted(df):
        return sorted(row.n for row in df.collect())

    table = TrimmableTable(
        spark, str(tmp_path), "n bigint", lambda df: df.distinct(), ["n"], 3
    )
    with OwnFiles() as own_files:
        for batch_id, batch in enumerate([[5, 7], [6], [1, 8], [2, 9], [10]]):
            table.upsert(frame("n bigint", zip(batch)), batch_id)
            if batch_id < 2:
                table.trim(2)
            expire(table, own_files)
    assert collect_sorted(AppendTable(spark, f"{tmp_path}/base").read()) == [6, 7, 8]
    assert (
        collect_sorted(table.read(through=3))
        == [6, 7, 8, 9]
        == collect_sorted(table.read())[:-1]
    )
    assert collect_sorted(AppendTable(spark, f"{tmp_path}/changes").read()) == [
        2,
        9,
        10,
    ]


def test_new_monitor_rejects_non_empty_outbox(spark, market, tmp_path):
    AppendTable(spark, str(tmp_path / "outbox")).append(spark.range(1), 0)
    with pytest.raises(ValueError, match="another state folder"):
        open_monitor(spark, market, str(tmp_path / "state"), str(tmp_path / "outbox"))


def test_bar_correction_removes_signal(spark, market, tmp_path, deliver):
    job = IncrementalScan(
        spark, str(tmp_path / "job"), InputTables(spark, market).presets()
    )
    deliver(job, tables.table(market, "bars"))
    deliver(job, [(10**9, "UP-W1", LAST_DAY, 1, 1, 1, 1, 1)])
    expected = [row for row in scan.daily_scan(market) if row["symbol"] != "UP-W1"]
    assert len(expected) < len(scan.daily_scan(market))
    assert_same_rows(job.read(), expected)
    for table in ("bars", "signals"):
        changes = AppendTable(spark, f"{tmp_path}/job/{table}/changes")
        first_count, second_count = (
            changes.read_versions([batch_id]).count() for batch_id in (0, 1)
        )
        assert second_count == 1 < first_count


def test_merge_on_read_table_is_correct_after_compaction_and_retries(
    spark, frame, tmp_path
):
    def sum_values(df):
        return df.selectExpr("sum(n) AS n")

    table = MergeOnReadTable(
        spark, str(tmp_path), "n bigint", sum_values, compact_every=2
    )
    for batch_id in (0, 1, 1, 2, 3, 4):
        table.upsert(frame("n bigint", [(10**batch_id,)]), batch_id)
    assert table.read().collect() == [(11111,)]
    assert len({file.split("/")[-2] for file in table.read().inputFiles()}) == 2


def test_batch_log_reads_compacted_files(spark, frame, tmp_path):
    log = BatchLog(spark, str(tmp_path), "n bigint", compact_every=2)
    for batch_id in (0, 1, 1, 2, 3, 4):
        log.append(frame("n bigint", [(batch_id,)]), batch_id)
    assert sorted(log.read().collect()) == [(n,) for n in range(5)]
    assert len({file.split("/")[-2] for file in log.read().inputFiles()}) == 3
