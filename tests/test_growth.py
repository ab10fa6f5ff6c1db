"""Scalability tests: shuffles per row and task sizes stay bounded as the input grows."""

import json
import shutil
from datetime import date
from unittest.mock import Mock, patch

import pytest
from pyspark.sql.functions import expr, lit

from barsieve.jobs import monitoring, restatement, retention, sharing, tick_store
from barsieve.operators import alerts, bars, evaluation, search, tick_log
from barsieve.operators.rolling import (
    derive_series,
    newest,
    partition_agg,
    rolling,
    with_series,
)
from barsieve.operators.scan import rebuild_signal_history
from barsieve.operators.settings import Preset
from barsieve.operators.ticks import Watchlist
from barsieve.plans.catalog import QUERIES
from barsieve.plans.inputs import InputTables
from barsieve.runtime import create_small_df
from barsieve.schemas import INPUT_SCHEMAS
from barsieve.streaming import quotes, replay
from barsieve.streaming.alerts import AlertLatch, IntradayMonitor
from barsieve.streaming.base import TrimmableTable
from barsieve.streaming.tick_log import LiveTickLog
from tests.brute_force import evaluation as brute_force
from tests.compare import assert_same_rows, rows_of

PRESETS = [Preset(f"p{n}", 0, 0, 1e6, 3, 12 + n, 20, 7, 5, 2) for n in range(2)]


@pytest.fixture
def tasks_of(spark, tmp_path_factory):
    """Return a function that runs an action and reads its task metrics from the event log."""

    def collect_task_metrics(action):
        log_dir = tmp_path_factory.mktemp("events")
        jvm = spark._jvm
        context = spark.sparkContext._jsc.sc()
        conf = context.getConf().set("spark.eventLog.compress", "false")
        conf.set("spark.eventLog.rolling.enabled", "false")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "tasks", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
        )
        context.listenerBus().waitUntilEmpty()
        listener.start()
        context.addSparkListener(listener)
        try:
            action()
            context.listenerBus().waitUntilEmpty()
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (log_dir / "tasks").read_text().splitlines())
        return [event["Task Metrics"] for event in events if "Task Metrics" in event]

    return collect_task_metrics


def count_shuffled_records(tasks):
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )


def count_scanned_records(tasks):
    return sum(task["Input Metrics"]["Records Read"] for task in tasks)


@pytest.fixture
def watching(spark, frame):
    """Return a factory for synthetic watchlists with two presets per symbol in every run."""

    def make_watchlist(num_symbols, num_runs=1):
        entries = spark.range(2 * num_symbols * num_runs).selectExpr(
            "id AS row_no",
            "'local' AS origin",
            f"date_sub(DATE '2024-06-21', int(id DIV {2 * num_symbols})) AS rec_date",
            "rec_date AS bar_date",
            f"'S' || (id DIV 2 % {num_symbols}) AS symbol",
            "'p' || (id % 2) AS preset",
            "'Entry' AS signal_label",
            "10D AS breakout_l",
            "12.5D AS breakout_ml",
            "17.5D AS breakout_mh",
            "20D AS breakout_h",
        )
        empty_df = frame(INPUT_SCHEMAS["signal_log"], [])
        return Watchlist.from_log(
            empty_df.unionByName(entries, allowMissingColumns=True)
        )

    return make_watchlist


@pytest.fixture
def polling(spark, frame):
    """Return a factory for synthetic ticks, one per symbol per minute.

    ``hot_ticks`` adds that many extra ticks to the first symbol to simulate skew.
    """

    def make_ticks(num_symbols, minutes, hot_ticks=0):
        base_count = num_symbols * minutes
        offset_sql = (
            f"IF(id < {base_count}, id DIV {num_symbols} * 60, id % {60 * minutes})"
        )
        ticks = spark.range(base_count + hot_ticks).selectExpr(
            "id AS seq",
            f"'S' || IF(id < {base_count}, id % {num_symbols}, 0) AS symbol",
            f"timestampadd(SECOND, {offset_sql}, TIMESTAMP_NTZ '2024-06-24 10:00') AS ts",
            "double(8 + id % 11) AS last_price",
        )
        return frame(INPUT_SCHEMAS["ticks"], []).unionByName(
            ticks, allowMissingColumns=True
        )

    return make_ticks


@pytest.mark.parametrize(
    "job_type",
    [
        quotes.QuoteStateRecorder,
        quotes.MinuteSnapshots,
        quotes.ClassifiedTicks,
        AlertLatch,
    ],
)
def test_large_watchlist_is_not_replicated_to_every_task(
    spark, tmp_path, configure, tasks_of, watching, polling, job_type
):
    watchlist = watching(3000)
    ticks = polling(200, 3, hot_ticks=300)
    broadcast_job = job_type(spark, str(tmp_path / "broadcast"), watchlist.pinned())
    broadcast_job.process(ticks, 0)
    configure("spark.sql.shuffle.partitions", "16")
    salted_job = job_type(
        spark, str(tmp_path / "salted"), watchlist.pinned(broadcast_rows=0)
    )
    assert (
        0
        < count_shuffled_records(tasks_of(lambda: salted_job.process(ticks, 0)))
        < 4 * 6000
    )
    assert_same_rows(salted_job.read(), rows_of(broadcast_job.read()))


def test_large_watchlist_join_spreads_hot_symbol_across_partitions(
    configure, watching, polling
):
    configure("spark.sql.shuffle.partitions", "16")
    classified = (
        watching(300)
        .pinned(broadcast_rows=0)
        .classify(polling(300, 10, hot_ticks=9000))
    )
    partition_counts = (
        classified.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    sizes = [row["count"] for row in partition_counts.collect()]
    assert sum(sizes) == 24_000 and max(sizes) < 24_000 / 3


def test_unwatched_ticks_are_filtered_without_shuffle(tasks_of, watching, polling):
    watched_df = watching(100).pinned(broadcast_rows=0).watchable(polling(1000, 1))
    actual = []
    assert (
        count_shuffled_records(tasks_of(lambda: actual.extend(watched_df.collect())))
        == 0
    )
    assert sorted(tick.seq for tick in actual) == list(range(100))


@pytest.fixture
def log(frame, polling, tmp_path):
    """Return a tick log seeded with one minute of 20 symbols, half under an unwatched preset."""
    log_rows = polling(20, 1).selectExpr(
        "*", "seq + 1 AS row_no", "'p' || (seq % 2 * 2) AS preset"
    )
    empty_df = frame(INPUT_SCHEMAS["tick_log"], [])
    seed_df = empty_df.unionByName(log_rows.drop("seq"), allowMissingColumns=True)
    return tick_store.open_tick_log(seed_df, str(tmp_path))


def test_new_log_rows_are_shuffled_once(tasks_of, watching, polling, log):
    watchlist = watching(200)
    ticks = polling(300, 60)
    new_count = 200 * 60 * 2
    assert (
        count_shuffled_records(
            tasks_of(lambda: monitoring.log_ticks(log, ticks, watchlist))
        )
        < 2 * new_count
    )
    row_numbers = [row.row_no for row in log.read().select("row_no").collect()]
    assert sorted(row_numbers) == [*range(2, 21, 2), *range(21, 21 + new_count)]


def test_publishing_log_does_not_shuffle_ticks(
    spark, tmp_path, configure, monkeypatch, tasks_of, watching, polling, log
):
    monkeypatch.setattr(tick_store, "TICKS_PER_TASK", 2000, raising=False)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monitoring.log_ticks(log, polling(200, 60), watching(200))
    published_log = sharing.PublishedTickLog(spark, str(tmp_path))
    published_rows = []
    assert (
        count_shuffled_records(tasks_of(lambda: published_log.follow(log))) < 24_000 / 4
    )
    assert (
        count_shuffled_records(
            tasks_of(lambda: published_rows.extend(rows_of(published_log.read())))
        )
        < 24_000 / 4
    )
    assert_same_rows(log.read().drop("row_no"), published_rows)


def test_log_maintenance_shuffle_is_bounded_without_broadcast(
    spark, tmp_path, configure, tasks_of, watching, polling, log
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    watchlist = watching(200).pinned(broadcast_rows=0)
    ticks = polling(300, 60)

    def log_and_trim():
        monitoring.log_ticks(log, ticks, watchlist)
        retention.trim_store(spark, str(tmp_path), ticks=3)

    assert count_shuffled_records(tasks_of(log_and_trim)) < 3 * 24_000
    retained = (
        log.read().sort("row_no").selectExpr("minute(ts)", "symbol", "preset").collect()
    )
    assert retained == [(59, "S198", "p1"), (59, "S199", "p0"), (59, "S199", "p1")]


@pytest.fixture
def waves(spark):
    """Return a factory for synthetic daily bars with sinusoidal prices, ending 26 June 2024."""

    def make_bars(num_symbols, num_days):
        return spark.range(0, num_symbols * num_days, 1, 4).selectExpr(
            f"'S' || (id % {num_symbols}) AS symbol",
            f"date_sub(DATE '2024-06-26', int(id DIV {num_symbols})) AS bar_date",
            f"round(40 + 9 * sin(id / {num_symbols} / 4 + id % {num_symbols}) + sin(id), 2) AS close_price",
            "close_price AS open_price",
            "close_price + 1 AS high_price",
            "close_price - 1 AS low_price",
            "1000000L AS volume",
        )

    return make_bars


def breadth(signals):
    schema = "as_of date, return_3m double, return_ytd double"
    index_df = create_small_df(signals.sparkSession, [(date(2024, 6, 1), 1, 2)], schema)
    return evaluation.market_breadth(signals, index_df)


def summary(signals):
    return evaluation.strategy_summary(evaluation.strategy_curves(signals))


def leaderboard(signals):
    return evaluation.preset_leaderboard(summary(signals))


@pytest.mark.parametrize(
    "evaluate",
    [
        evaluation.strategy_curves,
        breadth,
        evaluation.cut_loss_trades,
        summary,
        evaluation.trade_ledger,
        leaderboard,
    ],
)
def test_evaluation_task_count_scales_with_input_size(
    monkeypatch, tasks_of, waves, evaluate
):
    def run_evaluation():
        return evaluate(evaluation.compute_historical_signals(waves(400, 110), PRESETS))

    expected = rows_of(run_evaluation())
    monkeypatch.setattr(evaluation, "SIGNALS_PER_TASK", 6000, raising=False)
    tasks = tasks_of(lambda: assert_same_rows(run_evaluation(), expected))
    max_task_bars = max(
        task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks
    )
    assert expected and max_task_bars * len(PRESETS) < 2 * 6000


def test_search_input_is_compact_and_results_are_independent_of_pack_size(
    monkeypatch, waves
):
    def run_search():
        return search.search_presets(waves(24, 150), PRESETS, population=32, patience=0)

    with patch.object(search, "_trade", wraps=search._trade) as trade_spy:
        packed_trials = rows_of(run_search())
    assert trade_spy.call_args.args[0].toArrow().nbytes < 64 * 24 * 150
    assert any(trial["buys"] for trial in packed_trials)
    monkeypatch.setattr(search, "_SYMBOLS_PER_PACK", 1)
    assert_same_rows(run_search(), packed_trials)


def test_replay_does_not_reshuffle_historical_bars_each_day(
    tmp_path, tasks_of, waves, polling
):
    shifted_ts_sql = "timestampadd(DAY, seq DIV 10, ts) AS ts"
    ticks = polling(10, 3).selectExpr("* EXCEPT (ts)", shifted_ts_sql)
    tasks = tasks_of(
        lambda: monitoring.replay_trading_days(
            waves(10, 3000), PRESETS, ticks, str(tmp_path)
        )
    )
    assert len(list(tmp_path.glob("runs/v*"))) == 3
    assert count_shuffled_records(tasks) < 1.5 * 30_000


@pytest.mark.parametrize("days", [9, 120])
def test_newest_only_matches_latest_rows_of_full_computation(waves, days):
    close = derive_series("close", "close_price")
    nested = rolling("sum", rolling("min", close, 27), 8)
    for series in (
        [nested, newest("sum", rolling("max", close, 3), 7)],
        [partition_agg("sum", nested)],
    ):
        columns = ["symbol", "bar_date", *map(str, series)]
        expected = with_series(waves(5, days), series).filter(
            "bar_date = DATE '2024-06-26'"
        )
        actual = with_series(waves(5, days), series, newest_only=True).select(columns)
        assert_same_rows(actual.fillna(-1.0), rows_of(expected.fillna(-1.0)))


def test_replayed_batch_is_split_into_multiple_files(spark, tmp_path):
    job = Mock(spark=spark, folder=str(tmp_path))
    replay.replay(job, spark.range(0, 800_000, 1, 1), "id", batches=1)
    inbox_df = spark.read.parquet(f"{tmp_path}/inbox")
    assert inbox_df.count() == 800_000 and len(inbox_df.inputFiles()) >= 4


@pytest.mark.parametrize("crowd", [0, 300], ids=["plain", "newest_replace_each_other"])
def test_trim_merges_only_latest_rows(spark, tmp_path, tasks_of, crowd):
    def merge(df):
        return df.groupBy("name").max("n").toDF("name", "n")

    table = TrimmableTable(spark, str(tmp_path), "name long, n long", merge, ["n"])
    table.upsert(
        spark.range(50_000 + crowd).selectExpr("least(id, 49999) AS name", "id AS n"), 0
    )
    assert count_shuffled_records(tasks_of(lambda: table.trim(50))) < 5000
    retained = sorted(row.n for row in table.read().collect())
    assert retained == [*range(49_950, 49_999), 49_999 + crowd]


def test_minute_snapshots_are_shuffled_once_before_preset_fan_out(
    spark, tmp_path, tasks_of, watching, polling
):
    job = quotes.MinuteSnapshots(spark, str(tmp_path), watching(200).pinned())
    actual = []
    ticks = polling(200, 30, hot_ticks=1)
    job.process(ticks.filter("seq < 3000"), 0)
    assert (
        count_shuffled_records(
            tasks_of(lambda: job.process(ticks.filter("seq >= 3000"), 1))
        )
        <= 3001
    )
    assert (
        count_shuffled_records(tasks_of(lambda: actual.extend(job.read().collect())))
        < 12_000 / 10
    )
    late_rows = sorted(
        (row.symbol, row.preset, row.seq) for row in actual if row.tick_count == 2
    )
    assert len(actual) == 12_000 and late_rows == [
        ("S0", "p0", 6000),
        ("S0", "p1", 6000),
    ]


def test_minute_counts_accumulate_without_batch_ids_and_across_compaction(
    spark, tmp_path, watching, polling
):
    job = quotes.MinuteSnapshots(spark, str(tmp_path), watching(1).pinned())
    ticks = polling(1, 2)
    job.process(ticks, 0)
    job.table.upsert(job.read(), 1)
    job.process(ticks, 99)
    job.process(ticks.filter("seq = 1"), 100)
    assert (tmp_path / "snapshots/base").exists()
    counts = job.read().select("seq", "preset", "tick_count").collect()
    assert sorted(counts) == [(0, "p0", 3), (0, "p1", 3), (1, "p0", 4), (1, "p1", 4)]


def test_batch_does_not_shuffle_old_runs_or_symbols(
    spark, tmp_path, tasks_of, watching, polling
):
    watchlist = watching(100, num_runs=20).pinned(broadcast_rows=500)
    ticks = polling(100, 5)
    job = quotes.ClassifiedTicks(spark, str(tmp_path), watchlist)
    assert count_shuffled_records(tasks_of(lambda: job.process(ticks, 0))) < 50
    assert job.read().groupBy("rec_date").count().collect() == [
        (date(2024, 6, 21), 1000)
    ]


def test_upsert_and_trim_shuffles_bars_once(
    spark, market, tmp_path, monkeypatch, tasks_of, waves
):
    monkeypatch.setattr(bars, "BARS_PER_TASK", 20_000, raising=False)
    input_dir = str(tmp_path / "market")
    shutil.copytree(market, input_dir, ignore=shutil.ignore_patterns("bars.parquet"))
    raw_bars = waves(40, 3000).selectExpr(
        "*", "monotonically_increasing_id() AS bar_id"
    )
    raw_bars.write.parquet(f"{input_dir}/bars.parquet")
    tasks = tasks_of(lambda: QUERIES["upsert_and_trim_logs"](spark, input_dir))
    assert 120_000 <= count_shuffled_records(tasks) < 1.5 * 120_000


@pytest.mark.parametrize("hot", [0, 20_000], ids=["even", "one_symbol_reloaded"])
def test_bar_deduplication_task_size_is_bounded(spark, frame, tasks_of, hot):
    raw_bars = spark.range(20_000 + hot).selectExpr(
        "id AS bar_id",
        "'S' || IF(id < 20000, id % 500, 0) AS symbol",
        "date_add(DATE '2024-01-01', int(id DIV 500 % 30)) AS bar_date",
        "double(id) AS close_price",
    )
    raw_bars = frame(INPUT_SCHEMAS["bars"], []).unionByName(
        raw_bars, allowMissingColumns=True
    )
    actual = []
    repartitioned = bars.repartition_by_symbol(
        raw_bars, bars.current_bars, per_task=2000
    )
    tasks = tasks_of(lambda: actual.extend(rows_of(repartitioned)))
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < 3 * 2000
    )
    assert_same_rows(bars.current_bars(raw_bars), actual)


def test_alert_latch_does_not_shuffle_unwatched_ticks(
    spark, tmp_path, tasks_of, watching, polling
):
    watchlist, ticks = watching(10), polling(300, 60)
    job = AlertLatch(spark, str(tmp_path), watchlist.pinned(broadcast_rows=0))
    assert count_shuffled_records(tasks_of(lambda: job.process(ticks, 0))) < 18_000 / 2
    expected = rows_of(alerts.replay_alerts(watchlist.classify(ticks)))
    assert expected
    assert_same_rows(job.read(), expected)


@pytest.mark.parametrize(
    "name",
    [
        "market_breadth",
        "cut_loss_trades",
        "strategy_summary",
        "trade_ledger",
        "preset_leaderboard",
    ],
)
def test_evaluation_does_not_buffer_file_splits(
    spark, market, monkeypatch, tasks_of, name
):
    inputs, results = InputTables(spark, market), []
    half_count = inputs.table("bars").count() // 2
    monkeypatch.setattr(
        evaluation, "SIGNALS_PER_TASK", half_count * len(inputs.presets())
    )
    tasks = tasks_of(lambda: results.append(QUERIES[name](spark, market).toArrow()))
    scan_tasks = [task for task in tasks if count_shuffled_records([task]) > half_count]
    assert [task["Peak Execution Memory"] for task in scan_tasks] == [0]
    assert_same_rows(results[0], getattr(brute_force, name)(market))


@pytest.mark.parametrize(
    "name",
    ["cut_loss_trades", "strategy_summary", "trade_ledger", "preset_leaderboard"],
)
def test_evaluation_with_skewed_duplicates_does_not_buffer_file_splits(
    spark, market, tmp_path, monkeypatch, tasks_of, name
):
    inputs = InputTables(spark, market)
    input_dir = str(tmp_path / "market")
    results = []
    raw_bars = inputs.table("bars")
    half_count = raw_bars.count() // 2
    duplicates = (
        raw_bars.dropna().limit(1).crossJoin(spark.range(half_count)).drop("id")
    )
    shutil.copytree(market, input_dir, ignore=shutil.ignore_patterns("bars.parquet"))
    raw_bars.union(duplicates).coalesce(1).write.parquet(f"{input_dir}/bars.parquet")
    monkeypatch.setattr(
        evaluation, "SIGNALS_PER_TASK", half_count * len(inputs.presets())
    )
    tasks = tasks_of(lambda: results.append(QUERIES[name](spark, input_dir).toArrow()))
    scan_tasks = [task for task in tasks if task["Input Metrics"]["Records Read"]]
    assert [
        task["Peak Execution Memory"]
        for task in scan_tasks
        if count_shuffled_records([task]) > half_count
    ] == [0]
    assert_same_rows(results[0], getattr(brute_force, name)(market))


@pytest.mark.parametrize("reloaded", [0, 1], ids=["no_symbol", "another_symbol"])
def test_repartition_keeps_null_symbols_whichever_key_is_skewed(spark, frame, reloaded):
    raw_bars = spark.range(600).selectExpr(
        "id AS bar_id",
        f"'S' || nullif(IF(id < 300, id % 10, {reloaded}), 0) AS symbol",
        "date_add(DATE '2024-01-01', int(id DIV 10 % 20)) AS bar_date",
        "double(id) AS close_price",
    )
    raw_bars = frame(INPUT_SCHEMAS["bars"], []).unionByName(
        raw_bars, allowMissingColumns=True
    )
    repartitioned = bars.repartition_by_symbol(
        raw_bars, bars.current_bars, per_task=100
    )
    assert_same_rows(repartitioned, rows_of(bars.current_bars(raw_bars)))


def test_single_preset_evaluation_respects_bars_per_task(monkeypatch, tasks_of, waves):
    def run_evaluation():
        return summary(
            evaluation.compute_historical_signals(waves(400, 110), PRESETS[:1])
        )

    expected = rows_of(run_evaluation())
    monkeypatch.setattr(evaluation, "BARS_PER_TASK", 3000, raising=False)
    tasks = tasks_of(lambda: assert_same_rows(run_evaluation(), expected))
    max_task_bars = max(
        task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks
    )
    assert expected and max_task_bars < 2 * 3000


def test_ledger_with_many_trades_uses_no_more_memory_than_sorting_signals(
    spark, tasks_of
):
    results = []
    signals = spark.range(200 * 101).selectExpr(
        "'S' || (id % 200) AS symbol",
        "'p' AS preset",
        "date_add(DATE '2024-01-01', int(id DIV 200)) AS bar_date",
        "IF(id DIV 200 % 2 = 0, 10D, 11D) AS close_price",
        "IF(id DIV 200 % 2 = 0, 'Entry', 'Exit') AS signal_label",
    )

    def measure_peak_memory(df):
        tasks = tasks_of(lambda: results.append(rows_of(df)))
        return max(task["Peak Execution Memory"] for task in tasks)

    assert measure_peak_memory(evaluation.trade_ledger(signals)) <= measure_peak_memory(
        evaluation.with_positions(signals)
    )
    trades = [
        (row["trade_no"], row["bars_held"], row["return_pct"]) for row in results[0]
    ]
    closed_trades = [(trade_no, 1, 10.0) for trade_no in range(1, 51)]
    open_trade = (51, 0, 0.0)
    assert sorted(trades) == sorted([*closed_trades, open_trade] * 200)


def test_leaderboard_shuffles_symbol_preset_pairs_once(spark, configure, tasks_of):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    actual = []
    summary_df = spark.range(20_000).selectExpr(
        "'S' || (id DIV 2) AS symbol",
        "'p' || (id % 2) AS preset",
        "0D AS hold_pct",
        "0D AS strategy_pct",
        "double(id) AS delayed_pct",
    )
    tasks = tasks_of(
        lambda: actual.extend(evaluation.preset_leaderboard(summary_df).collect())
    )
    assert count_shuffled_records(tasks) < 1.5 * 20_000
    rankings = sorted(
        (row.place, row.preset, row.symbols, row.median_delayed_pct) for row in actual
    )
    assert rankings == [(1, "p1", 10_000, 10_000.0), (2, "p0", 10_000, 9999.0)]


def test_restatement_shuffles_rows_once_per_step(
    spark, tmp_path, monkeypatch, configure, tasks_of, waves
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    for limit_name in ("ROWS_PER_TASK", "LOADS_PER_TASK"):
        monkeypatch.setattr(restatement, limit_name, 2000, raising=False)
    output_dir = str(tmp_path)
    original_bars = waves(100, 110)
    corrections = original_bars.filter("bar_date = DATE '2024-05-15'")
    corrected = original_bars.union(
        corrections.withColumn("close_price", original_bars.close_price + 5)
    )
    raw_bars = corrected.selectExpr("*", "monotonically_increasing_id() AS bar_id")

    init_tasks = tasks_of(
        lambda: restatement.initialize_history(
            raw_bars, PRESETS, output_dir, corrected=False
        )
    )
    history = restatement.rebuilt_history_table(spark, output_dir)
    input_count = raw_bars.count()
    stored_count = history.read().count()
    restated_count = 100 * 43
    assert input_count <= count_shuffled_records(init_tasks) < 1.1 * input_count

    restate_tasks = tasks_of(lambda: restatement.restate(raw_bars, PRESETS, output_dir))
    assert count_shuffled_records(restate_tasks) < 1.1 * input_count + 2 * (
        stored_count + len(PRESETS) * restated_count
    )
    assert (
        max(
            task["Shuffle Read Metrics"]["Total Records Read"] for task in restate_tasks
        )
        < input_count
    )
    rebuilt = rebuild_signal_history(
        bars.current_bars(raw_bars).drop("bar_id"), PRESETS
    )
    assert_same_rows(history.read(), rows_of(rebuilt))
    assert len(history.read().inputFiles()) < len(history.parts()) + 12


@pytest.mark.parametrize(
    "broadcast_rows, scans", [(500, 3), (50, 5)], ids=["short", "long"]
)
def test_monitor_limits_batch_scans_and_keeps_unlabelled_pairs(
    spark, frame, tmp_path, tasks_of, watching, polling, broadcast_rows, scans
):
    base_ticks = polling(100, 100)
    null_overrides = {
        "symbol": expr("nullif(symbol, 'S2')"),
        "last_price": expr("IF(symbol = 'S1', NULL, last_price)"),
    }
    base_ticks.union(base_ticks.filter("symbol = 'S3'")).withColumns(
        null_overrides
    ).write.parquet(f"{tmp_path}/ticks")
    ticks = spark.read.parquet(f"{tmp_path}/ticks")
    watchlist = watching(100).pinned(broadcast_rows)
    subscriber_schema = (
        "subscriber_id string, destination string, preset string, realtime boolean"
    )
    subscribers = frame(subscriber_schema, [("made-up", "nowhere", "p0", True)])
    empty_log = frame(INPUT_SCHEMAS["tick_log"], [])
    output_dirs = (f"{tmp_path}/state", f"{tmp_path}/outbox")
    monitor = IntradayMonitor(spark, *output_dirs, watchlist, subscribers, empty_log)

    tasks = tasks_of(lambda: monitor.process(ticks, 0))
    assert (
        count_scanned_records(tasks) - monitor.alerts.read().count()
        < (scans + 0.5) * ticks.count()
    )
    expected = alerts.replay_alerts(watching(100).classify(ticks.distinct()))
    assert_same_rows(monitor.alerts.read(), rows_of(expected))
    alerts_by_pair = {
        (row.symbol, row.preset): row.alerts for row in monitor.log.pairs().collect()
    }
    assert (
        len(alerts_by_pair) == 2 * 99
        and alerts_by_pair["S1", "p0"] == 0 < alerts_by_pair["S3", "p0"]
    )


def test_trim_scans_large_log_about_once(spark, frame, tmp_path, tasks_of, polling):
    log = LiveTickLog(spark, str(tmp_path))
    empty_df = frame(INPUT_SCHEMAS["tick_log"], [])
    ticks = polling(1000, 200).selectExpr(
        "seq AS row_no", "symbol", "ts", "'p' AS preset"
    )
    new_df = tick_log.prepare_new_rows(
        empty_df.unionByName(ticks, allowMissingColumns=True), "row_no"
    )
    seed_df = new_df.filter("row_no % 100 = 0").withColumn("is_new", lit(False))
    log.table.upsert(seed_df.withColumn("ts", expr("nullif(ts, ts)")), 0)
    log.table.upsert(seed_df.withColumn("ts", expr("ts + INTERVAL 1 DAY")), 1)
    log.table.upsert(new_df.coalesce(1), 2)

    assert count_scanned_records(tasks_of(lambda: log.trim(6500))) < 1.5 * 204_000
    retained_stats = (
        log.table.read().selectExpr("count(*)", "min(row_no)", "min(is_new)").first()
    )
    assert retained_stats == (6500, 200_000 - 6500, True)
