"""Backtest the daily reports as equal-weight portfolios.

A *plan* is a preset and a pick limit. It buys each day's top Entry picks at the close and sells
each at its next Exit. A plan holds a symbol if and only if the symbol's best pick rank since its
last Exit is within the plan's limit, so a single pass over the bars covers all limits.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    expr,
    product,
    struct,
)

from barsieve.functions.select import (
    SYMBOL_PRESET_WINDOW,
    SYMBOL_WINDOW,
    CUMULATIVE_FRAME,
)
from barsieve.operators.ranking import top_n_per_group
from barsieve.operators.reports import PICK_ORDER, PICKS_PER_SIDE
from barsieve.operators.scan import backfill
from barsieve.operators.settings import Preset
from barsieve.runtime import materialize, create_small_df, run_concurrently
from barsieve.schemas import PAIR_KEY

_NOT_HELD_RANK = 2**31


def compute_portfolio_curves(
    bars: DataFrame, presets: Sequence[Preset], recipients: DataFrame
) -> DataFrame:
    """Return trades, holdings and equity (starting at 1) per recipient plan and trading day.

    ``market_equity`` is a benchmark that holds every symbol from its first bar. Trading costs are
    ignored. A symbol with no positive close on a given day keeps its value. Only the plans (at most
    one per subscriber sheet row) are broadcast, and only daily aggregates are compounded.
    """
    recipient_plans = recipients.selectExpr("preset", f"{PICKS_PER_SIDE} AS pick_limit")
    plans = recipient_plans.filter("pick_limit > 0").distinct().collect()
    active_presets = [
        preset for preset in presets if preset.name in {name for name, _ in plans}
    ]
    max_picks = max((limit for _, limit in plans), default=0)
    daily_growth, orders = run_concurrently(
        bars.sparkSession,
        lambda: materialize(_compute_daily_growth(bars)),
        lambda: _build_orders(bars, active_presets, max_picks),
    )
    plans_df = create_small_df(
        bars.sparkSession, plans, "preset string, pick_limit int"
    )

    agg_exprs = (
        "sum(IF(before > pick_limit AND after <= pick_limit, symbols, 0)) AS buys",
        "sum(IF(before <= pick_limit AND after > pick_limit, symbols, 0)) AS sells",
        "sum(IF(before <= pick_limit, symbols, 0)) AS priced",
        "sum(IF(before <= pick_limit, growth, 0)) AS growth",
    )
    key_columns = ["preset", "pick_limit", "bar_date"]
    by_plan = _aggregate_by_best_rank(daily_growth, orders).join(
        broadcast(plans_df), "preset"
    )
    trades = by_plan.groupBy(key_columns).agg(*map(expr, agg_exprs))
    all_plans = plans_df.agg(collect_list(struct("*"))).scalar()
    calendar = (
        _compute_market_equity(daily_growth)
        .withColumn("plans", all_plans)
        .selectExpr("*", "inline(plans)")
    )
    curves = _compound_equity(
        calendar.join(trades, key_columns, "left").fillna(0), key_columns[:2]
    )
    return curves.select(
        *key_columns, "buys", "sells", "holdings", "equity", "market_equity"
    )


def _compute_daily_growth(bars: DataFrame) -> DataFrame:
    price = "IF(close_price > 0, close_price, NULL)"
    return bars.selectExpr(
        "symbol",
        "bar_date",
        f"coalesce({price} / lag({price}) IGNORE NULLS OVER ({SYMBOL_WINDOW}), 1) AS growth",
        f"row_number() OVER ({SYMBOL_WINDOW}) = 1 AS is_first",
    )


def _build_orders(
    bars: DataFrame, presets: Sequence[Preset], max_picks: int
) -> DataFrame:
    """Return all exits and each day's top ``max_picks`` entries, ranked in ``place``."""
    history = backfill(bars, presets, ["change_d", "change_w", "nday_drawdown"])
    columns = (
        "bar_date",
        "signal_label",
        "change_d",
        "change_w",
        "nday_drawdown",
        "volume",
    )
    signals = materialize(
        history.filter("signal_label IS NOT NULL").select(*PAIR_KEY, *columns)
    )
    entries = signals.filter("signal_label = 'Entry'")
    entries = entries.selectExpr("*", "struct(preset, bar_date) AS report")
    picks = top_n_per_group(entries, "report", PICK_ORDER, max_picks, "place")
    exits = signals.filter("signal_label = 'Exit'").selectExpr(
        *PAIR_KEY, "bar_date", f"{_NOT_HELD_RANK}L"
    )
    return materialize(picks.select(*PAIR_KEY, "bar_date", "place").union(exits))


def _aggregate_by_best_rank(daily_growth: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate symbol counts and growth by preset, day and best rank since the last Exit.

    ``before`` and ``after`` hold that rank before and after the day's orders.
    """
    picked_pairs = (
        orders.filter(f"place < {_NOT_HELD_RANK}").select(*PAIR_KEY).distinct()
    )
    since_exit_window = (
        f"(PARTITION BY symbol, preset, exits ORDER BY bar_date {CUMULATIVE_FRAME})"
    )
    return (
        daily_growth.join(picked_pairs, "symbol")
        .join(orders, [*PAIR_KEY, "bar_date"], "left")
        .selectExpr(
            "*",
            f"count_if(place = {_NOT_HELD_RANK}) OVER ({SYMBOL_PRESET_WINDOW} {CUMULATIVE_FRAME}) AS exits",
        )
        .selectExpr(
            "*",
            f"coalesce(min(place) OVER {since_exit_window}, {_NOT_HELD_RANK}) AS after",
        )
        .selectExpr(
            "*",
            f"lag(after, 1, {_NOT_HELD_RANK}) OVER ({SYMBOL_PRESET_WINDOW}) AS before",
        )
        .groupBy("preset", "bar_date", "before", "after")
        .agg(count("*").alias("symbols"), F.sum("growth").alias("growth"))
    )


def _compute_market_equity(daily_growth: DataFrame) -> DataFrame:
    agg_exprs = (
        "count_if(is_first) AS buys",
        "0L AS sells",
        "count_if(NOT is_first) AS priced",
        "sum(IF(is_first, 0, growth)) AS growth",
    )
    curve = _compound_equity(
        daily_growth.groupBy("bar_date").agg(*map(expr, agg_exprs)), []
    )
    return curve.selectExpr("bar_date", "equity AS market_equity")


def _compound_equity(
    daily_totals: DataFrame, partition_columns: Sequence[str]
) -> DataFrame:
    """Add ``holdings`` and ``equity``. The input ``growth`` is a sum over ``priced`` holdings."""
    cumulative_window = Window.partitionBy(*partition_columns).orderBy("bar_date")
    with_holdings = daily_totals.withColumn(
        "holdings", F.sum(col("buys") - col("sells")).over(cumulative_window)
    )
    opening_holdings = "(holdings - buys + sells)"
    mean_growth = expr(
        f"coalesce(try_divide(growth + ({opening_holdings} - priced), {opening_holdings}), 1)"
    )
    return with_holdings.withColumn(
        "equity", product(mean_growth).over(cumulative_window)
    )
