"""Batch queries over recorded ticks and the monitor's tick log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_percentile, expr

from barsieve.functions import clock
from barsieve.jobs import monitoring, polling, sharing, tick_store
from barsieve.operators import alerts, coverage, tick_log, ticks
from barsieve.operators.settings import get_current_subscribers
from barsieve.plans.inputs import InputTables
from barsieve.runtime import new_work_dir
from barsieve.schemas import LEVEL_COLUMNS, PAIR_KEY, names
from barsieve.sources.inputs import read_input, read_pages


def watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the symbols and price levels to monitor for each run, with their validity periods."""
    return ticks.build_watchlists(read_input(spark, data_dir, "signal_log"))


def session_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated ticks polled during trading sessions, with date and time columns."""
    ticks_df = InputTables(spark, data_dir).session_ticks()
    return ticks_df.withColumn("session_name", clock.session_name("ts")).selectExpr(
        "seq",
        "symbol",
        "ts",
        "session_name",
        "date(ts) AS trade_date",
        "hour(ts) AS tick_hour",
        "minute(ts) AS tick_minute",
        f"{clock.format_time('ts')} AS time_text",
        f"{clock.format_date('date(ts)')} AS date_text",
        "last_price",
    )


def classify_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join in-session ticks to the channel levels valid at tick time and assign signal labels."""
    inputs = InputTables(spark, data_dir)
    return (
        inputs.watchlist()
        .classify(inputs.session_ticks())
        .select(names(ticks.CLASSIFIED_TICK_SCHEMA))
    )


def _get_replayed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_ticks_df = read_input(spark, data_dir, "ticks")
    return alerts.replay_alerts(classify_ticks(spark, data_dir), raw_ticks_df)


def alert_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the ticks in time order and return the buy and sell alerts they trigger."""
    return alerts.with_alert_message(_get_replayed_alerts(spark, data_dir))


def route_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the replayed alerts to realtime subscribers, as a baseline to verify a live outbox."""
    subscribers_df = get_current_subscribers(read_input(spark, data_dir, "subscribers"))
    return alerts.route_alerts(
        _get_replayed_alerts(spark, data_dir), alerts.listeners(subscribers_df)
    )


def alert_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each buy alert to its sell alert and compute the round-trip return."""
    return alerts.compute_round_trips(
        classify_ticks(spark, data_dir), read_input(spark, data_dir, "ticks")
    )


def prior_alert_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the alert flags of the latest watchlist from the tick log."""
    latest_watchlist_df = watchlists(spark, data_dir).filter("is_latest")
    return tick_log.restore_flags(
        latest_watchlist_df, read_input(spark, data_dir, "tick_log")
    )


def backfill_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all tick log rows with the current alert flags of their symbol and preset."""
    log_df = read_input(spark, data_dir, "tick_log")
    backfilled_df = tick_log.overwrite_flags(log_df, tick_log.get_logged_flags(log_df))
    return backfilled_df.select(
        "row_no", *PAIR_KEY, "ts", "last_price", *tick_log.FLAG_COLUMNS
    )


def merge_tick_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the classified ticks into the tick log, keyed by symbol, preset and minute."""
    inputs = InputTables(spark, data_dir)
    log_table = tick_store.open_tick_log(
        inputs.table("tick_log"), new_work_dir(spark, "tick-log")
    )
    monitoring.log_ticks(log_table, inputs.table("ticks"), inputs.watchlist())
    return _select_minute_rows(log_table.read())


def tick_log_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the tick log as CSV, upsert new ticks, republish incrementally and read it back."""
    inputs = InputTables(spark, data_dir)
    work_dir = new_work_dir(spark, "shared-ticks")
    log_table = tick_store.open_tick_log(inputs.table("tick_log"), work_dir)
    sharing.publish_store(spark, work_dir)
    monitoring.log_ticks(log_table, inputs.table("ticks"), inputs.watchlist())
    sharing.publish_store(spark, work_dir)
    return _select_minute_rows(sharing.PublishedTickLog(spark, work_dir).read())


def _select_minute_rows(log_df: DataFrame) -> DataFrame:
    tick_cols = (
        "ts",
        "last_price",
        "low_price",
        "volume",
        *LEVEL_COLUMNS,
        "signal_label",
    )
    minute_expr = f"{clock.truncate_to_minute('ts')} AS minute_start"
    return log_df.selectExpr(*PAIR_KEY, minute_expr, *tick_cols, *tick_log.FLAG_COLUMNS)


def quote_page_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a polling cycle on raw quote pages: parse, classify, update flags and write the log."""
    inputs = InputTables(spark, data_dir)
    log_table = tick_store.open_tick_log(
        inputs.table("tick_log"), new_work_dir(spark, "polling")
    )
    cycle_df = polling.poll_cycle(
        log_table, read_pages(spark, data_dir, "quote_pages"), inputs.watchlist()
    )
    tick_cols = ("page_id", "preset", "symbol", "ts", "last_price", "low_price")
    return cycle_df.select(
        *tick_cols, *LEVEL_COLUMNS, "signal_label", "side", *tick_log.FLAG_COLUMNS
    )


def poll_to_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the polling monitor on overlapping batches of quote pages and return its outbox.

    Each of the three batches holds a new third of the pages and redelivers the preceding sixth.
    """
    pages_df = read_pages(spark, data_dir, "quote_pages")
    work_dir = new_work_dir(spark, "cycles")
    fetch_time = expr(clock.epoch_seconds("fetched_at"))
    quantiles = pages_df.select(
        approx_percentile(fetch_time, [n / 6 for n in range(5)])
    ).first()[0]
    _, p17, p33, p50, p67 = quantiles or [0] * 5
    for batch_filter in (
        fetch_time <= p33,
        fetch_time.between(p17, p67),
        fetch_time >= p50,
    ):
        polling.run_cycle(
            pages_df.filter(batch_filter),
            data_dir,
            f"{work_dir}/state",
            f"{work_dir}/outbox",
        )
    return polling.open_page_outbox(spark, f"{work_dir}/outbox").read()


def daily_bars_from_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticks into provisional daily bars and left join the loaded close price."""
    inputs = InputTables(spark, data_dir)
    provisional_df = ticks.aggregate_daily_bars(inputs.session_ticks())
    loaded_df = inputs.bars().selectExpr(
        "symbol", "bar_date AS trade_date", "close_price AS loaded_close"
    )
    return provisional_df.join(loaded_df, ["symbol", "trade_date"], "left")


def approx_poll_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct symbols and symbol-minutes polled, per day and overall."""
    return coverage.compute_poll_coverage(read_input(spark, data_dir, "ticks"))
