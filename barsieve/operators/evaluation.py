"""Backtest the signal rules by applying them at every historical bar and measuring returns.

The strategy holds one share, long only, without costs or compounding. All operators reuse the
symbol partitioning from the indicator step until results are aggregated across symbols.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from barsieve.functions.exact import from_units, price_return, rounded_percent, to_units
from barsieve.functions.select import (
    SYMBOL_PRESET_WINDOW,
    PRECEDING_FRAME,
    CUMULATIVE_FRAME,
)
from barsieve.operators.bars import BARS_PER_TASK, repartition_by_symbol
from barsieve.operators.dates import AsOf
from barsieve.operators.indicators import IndicatorScope, compute_indicators
from barsieve.operators.keyed import keep_first
from barsieve.operators.ranking import with_row_number
from barsieve.operators.scan import with_conditions
from barsieve.operators.settings import Preset
from barsieve.runtime import materialize
from barsieve.schemas import PAIR_KEY

EVALUATION_HORIZON = 100
EVALUATION_INDICATORS = (
    "value_m",
    "sma_s",
    "sma_l",
    "sto_k",
    "sto_d",
    "gl_ratio",
    "gl_ratio_slow",
    "breakout_l",
)

# Unlike the daily scan, entries skip the screen and volume checks, and exits skip the mean check.
ENTRY_RULE = ("sma_up", "sto_up", "gl_up", "above_mean")
EXIT_RULE = ("sma_down", "gl_down", "value_ok", "price_ok")

# Target number of (bar, preset) rows for each task to sort and process.
SIGNALS_PER_TASK = 2_000_000

_SO_FAR = f"({SYMBOL_PRESET_WINDOW} {CUMULATIVE_FRAME})"
_BEFORE = f"({SYMBOL_PRESET_WINDOW} {PRECEDING_FRAME})"


def compute_historical_signals(
    bars: DataFrame,
    presets: Sequence[Preset],
    columns: Sequence[str] = (),
    clean: Callable[[DataFrame], DataFrame] = lambda bars: bars,
) -> DataFrame:
    """Label each bar that ends a window of 100 consecutive closes, using only that window.

    ``bars`` may be raw loads if ``clean`` deduplicates them by symbol and date. Partitions are
    sized explicitly because AQE would use the compressed size of the bars, before they are exploded
    by preset. Cleaning and sorting cost the same for any number of presets, so the partition size
    is capped when there are few presets.
    """
    required_columns = ["unbroken_close_avg", *EVALUATION_INDICATORS, *columns]
    bars_per_task = min(SIGNALS_PER_TASK / max(len(presets), 1), BARS_PER_TASK)
    bars = repartition_by_symbol(bars, clean, bars_per_task)
    df = compute_indicators(
        bars, presets, required_columns, IndicatorScope(EVALUATION_HORIZON)
    )
    eligible_df = df.withColumnRenamed("unbroken_close_avg", "close_avg").dropna(
        subset="close_avg"
    )
    label_expr = f"""CASE WHEN {" AND ".join(ENTRY_RULE)} THEN 'Entry'
        WHEN {" AND ".join(EXIT_RULE)} THEN 'Exit' END AS signal_label"""
    return with_conditions(eligible_df, ENTRY_RULE + EXIT_RULE).selectExpr(
        "*", label_expr
    )


def with_positions(signals: DataFrame) -> DataFrame:
    """Add the position after (``is_long``) and before (``was_long``) each bar, and its ``move``.

    ``is_long`` is null until the first label. ``move`` and ``first_close`` are in price units.
    """
    return signals.selectExpr("*", f"{to_units('close_price')} AS close").selectExpr(
        "*",
        f"last(signal_label = 'Entry', true) OVER {_SO_FAR} AS is_long",
        f"coalesce(last(signal_label = 'Entry', true) OVER {_BEFORE}, false) AS was_long",
        f"coalesce(close - lag(close) OVER ({SYMBOL_PRESET_WINDOW}), 0) AS move",
        f"first(close) OVER {_SO_FAR} AS first_close",
    )


def strategy_curves(signals: DataFrame) -> DataFrame:
    """Compute cumulative buy-and-hold and strategy returns as a percentage of the first close.

    ``strategy_pct`` includes the move of the bar that triggers an entry, which is not tradable.
    ``delayed_pct`` trades at that bar's close and so has no look-ahead bias.
    """
    conditions = {
        "hold_pct": "true",
        "strategy_pct": "is_long",
        "delayed_pct": "was_long",
    }
    return_exprs = [
        f"{rounded_percent(f'sum(IF({condition}, move, 0)) OVER {_SO_FAR}', 'first_close')} AS {name}"
        for name, condition in conditions.items()
    ]
    return with_positions(signals).selectExpr(
        *PAIR_KEY,
        "bar_date",
        f"count(*) OVER {_SO_FAR} AS bar_no",
        "close_price",
        "CASE is_long WHEN true THEN 'Entry' WHEN false THEN 'Exit' END AS stance",
        *return_exprs,
    )


def strategy_summary(curves: DataFrame) -> DataFrame:
    """Summarize final returns, time in the market and maximum drawdown per symbol and preset."""
    final_aliases = {"close_price": "last_close"} | {
        name: name for name in ("hold_pct", "strategy_pct", "delayed_pct")
    }
    agg_exprs = (
        "min(bar_date) AS first_date",
        "max(bar_date) AS last_date",
        "count(*) AS bar_count",
        "count_if(stance = 'Entry') AS bars_long",
        *(
            f"max_by({column}, bar_date) AS {name}"
            for column, name in final_aliases.items()
        ),
        "rint(max(peak - delayed_pct) * 100) / 100 AS worst_setback",
    )
    peaks_df = curves.selectExpr("*", f"max(delayed_pct) OVER {_SO_FAR} AS peak")
    return peaks_df.groupBy(*PAIR_KEY).agg(*map(expr, agg_exprs))


def _select_trade_rows(signals: DataFrame) -> DataFrame:
    """Select the rows from each opening Entry through its Exit, numbered by ``trade_no``."""
    in_trade_df = with_positions(signals).filter("is_long OR was_long")
    return in_trade_df.selectExpr(
        "*", f"count_if(NOT was_long) OVER {_SO_FAR} AS trade_no"
    )


def trade_ledger(signals: DataFrame) -> DataFrame:
    """Return one row per round-trip trade, valuing open trades at the last bar.

    After filtering to bars that start or end a trade, each entry is followed by its own end. Trades
    can therefore be paired in date order, without a per-task hash table.
    """
    bar_expr = f"struct(bar_date, close_price, is_long, count(*) OVER {_SO_FAR} AS bar_no) AS bar"
    is_last_expr = f"lead(bar_date) OVER ({SYMBOL_PRESET_WINDOW}) IS NULL AS is_last"
    return (
        with_positions(signals)
        .selectExpr(
            *PAIR_KEY, "bar_date", "is_long", "was_long", bar_expr, is_last_expr
        )
        .filter("is_long <> was_long OR (is_long AND is_last)")
        .selectExpr(
            "*",
            f"count_if(NOT was_long) OVER {_SO_FAR} AS trade_no",
            f"coalesce(lead(bar) OVER ({SYMBOL_PRESET_WINDOW}), bar) AS ending",
        )
        .filter("NOT was_long")
        .selectExpr(
            *PAIR_KEY,
            "trade_no",
            "bar_date AS entry_date",
            "IF(ending.is_long, NULL, ending.bar_date) AS exit_date",
            "bar.close_price AS entry_price",
            "IF(ending.is_long, NULL, ending.close_price) AS exit_price",
            "ending.bar_no - bar.bar_no AS bars_held",
            f"{price_return('bar.close_price', 'ending.close_price')} AS return_pct",
        )
    )


def cut_loss_trades(signals: DataFrame) -> DataFrame:
    """Return round-trip trades with a stop-loss on a close below the entry bar's channel low.

    Each stop determines where the next trade can open, so this needs a sequential fold. An Exit
    always closes the position, so each Entry-to-Exit segment is folded independently.
    """
    bar_expr = (
        "struct(bar_date, close_price, breakout_l, signal_label = 'Entry' AS enter)"
    )
    transitions_expr = """aggregate(path, slice(path, 1, 0), (turns, bar) -> IF(
        IF(size(turns) % 2 = 0,
           bar.enter,
           NOT bar.enter OR bar.close_price < element_at(turns, -1).breakout_l),
        concat(turns, array(bar)),
        turns))"""
    trades_expr = """inline(transform(sequence(0, size(turns) - 1, 2),
        i -> struct(turns[i] AS opening, get(turns, i + 1) AS closing)))"""
    return (
        _select_trade_rows(signals)
        .groupBy(*PAIR_KEY, "trade_no")
        .agg(expr(f"sort_array(collect_list({bar_expr})) AS path"))
        .selectExpr(*PAIR_KEY, f"{transitions_expr} AS turns")
        .selectExpr(*PAIR_KEY, trades_expr)
        .selectExpr("*", "opening.bar_date AS bar_date")
        .selectExpr(
            *PAIR_KEY,
            f"count(*) OVER {_SO_FAR} AS trade_no",
            "opening.bar_date AS entry_date",
            "closing.bar_date AS exit_date",
            "opening.close_price AS entry_price",
            "opening.breakout_l AS stop_price",
            "closing.close_price AS exit_price",
            """CASE WHEN closing IS NULL THEN 'open'
                WHEN closing.close_price < opening.breakout_l THEN 'stop'
                ELSE 'signal' END AS reason""",
            f"{price_return('opening.close_price', 'closing.close_price')} AS return_pct",
        )
    )


def exact_sum_sql(column: str) -> str:
    """Build SQL for an order-independent sum of a two-decimal column, in whole hundredths."""
    return f"sum(rint({column} * 100))"


def build_return_aggregates(*return_columns: str) -> list[str]:
    """Build aggregates for the symbol count, the number beating buy-and-hold, and mean returns."""
    return [
        "count(delayed_pct) AS symbols",
        "count_if(delayed_pct > hold_pct) AS beat_hold",
        *(
            f"try_divide({exact_sum_sql(name)}, count({name}) * 100) AS mean_{name}"
            for name in return_columns
        ),
    ]


def preset_leaderboard(summary: DataFrame) -> DataFrame:
    """Rank presets by mean delayed return across all symbols, and include the exact median.

    The (symbol, preset) rows are sorted once and stay distributed. Only the per-preset totals and
    the sorted partitions' offsets are broadcast or ranked in a single partition.
    """
    return_columns = ("hold_pct", "strategy_pct", "delayed_pct")
    returns_df = materialize(summary.select(*PAIR_KEY, *return_columns).dropna())
    ranked_df = with_row_number(
        returns_df, "preset", ["delayed_pct", "symbol"], "position", few_groups=True
    )
    totals_df = returns_df.groupBy("preset").agg(
        *map(expr, build_return_aggregates(*return_columns))
    )
    is_median_row = expr("position IN ((symbols + 1) DIV 2, symbols DIV 2 + 1)")
    median_expr = (
        f"{exact_sum_sql('delayed_pct')} / (count(*) * 100) AS median_delayed_pct"
    )
    median_rows_df = ranked_df.join(broadcast(totals_df), "preset").filter(
        is_median_row
    )
    stats_df = median_rows_df.groupBy(totals_df.columns).agg(expr(median_expr))
    rank_expr = "row_number() OVER (ORDER BY mean_delayed_pct DESC, preset) AS place"
    return stats_df.selectExpr("preset", rank_expr, *stats_df.columns[1:])


def evaluate_walk_forward(signals: DataFrame) -> DataFrame:
    """Return the prior quarter's best preset and its out-of-sample gain per symbol and quarter."""
    quarter_window = "(PARTITION BY symbol, preset ORDER BY quarter_start)"
    gains_df = (
        with_positions(signals)
        .groupBy(*PAIR_KEY, expr("trunc(bar_date, 'quarter') AS quarter_start"))
        .agg(
            expr(f"{from_units('sum(IF(was_long, move, 0))')} AS test_gain"),
            expr(f"{from_units('sum(move)')} AS hold_gain"),
        )
        .selectExpr(
            "*",
            f"lag(test_gain) OVER {quarter_window} AS train_gain",
            f"lag(quarter_start) OVER {quarter_window} AS trained_in",
        )
        .filter("add_months(trained_in, 3) = quarter_start")
        .select(
            "symbol", "quarter_start", "preset", "train_gain", "test_gain", "hold_gain"
        )
    )
    return keep_first(gains_df, ["symbol", "quarter_start"], ["-train_gain", "preset"])


def market_breadth(signals: DataFrame, index_history: DataFrame) -> DataFrame:
    """Aggregate signals and long positions per preset and day, with as-of index returns."""
    agg_exprs = (
        "count(*) AS symbols",
        "count_if(signal_label = 'Entry') AS entries",
        "count_if(signal_label = 'Exit') AS exits",
        "count_if(above_mean) AS above_mean",
        "count_if(is_long) / count(*) AS long_share",
    )
    breadth_df = (
        with_positions(signals).groupBy("preset", "bar_date").agg(*map(expr, agg_exprs))
    )
    index_df = materialize(
        index_history.selectExpr("as_of AS index_as_of", "return_3m", "return_ytd")
    )
    as_of_df = AsOf.among(index_df, "index_as_of").attach(
        breadth_df, col("bar_date"), "left"
    )
    return as_of_df.join(index_df, "index_as_of", "left").select(
        *breadth_df.columns, *index_df.columns
    )
