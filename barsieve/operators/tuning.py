"""Tune the presets' moving-average lengths without recomputing their other indicators.

The lengths only affect the trend condition. `build_decision_points` evaluates all other conditions
once and keeps the bars that could still produce a signal; `compute_final_returns` then scores any
lengths with an array aggregate over those bars, without a window or a shuffle.
"""

from collections.abc import Iterable, Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from barsieve.functions.exact import mean_cents, rounded_percent, to_units
from barsieve.functions.select import (
    SYMBOL_PRESET_WINDOW,
    SYMBOL_WINDOW,
    CUMULATIVE_FRAME,
)
from barsieve.operators.evaluation import (
    ENTRY_RULE,
    EVALUATION_HORIZON,
    EXIT_RULE,
    exact_sum_sql,
    compute_historical_signals,
    build_return_aggregates,
)
from barsieve.operators.settings import Preset
from barsieve.runtime import materialize, create_small_df
from barsieve.schemas import PAIR_KEY

GRID_SHORTS = (5, 10, 20)
GRID_LONGS = (25, 50, 75)
SHORT_STEP, LONG_STEP, MAX_MOVES = 2, 5, 6

_SETTING_SCHEMA = "preset string, sma_short int, sma_long int"


class Setting(NamedTuple):
    """A preset name with overrides for its moving-average lengths."""

    preset: str
    sma_short: int
    sma_long: int

    def neighbours(self) -> list["Setting"]:
        """Return the valid settings one step away, smaller lengths first."""
        steps = ((-SHORT_STEP, 0), (0, -LONG_STEP), (0, LONG_STEP), (SHORT_STEP, 0))
        lengths = [
            (self.sma_short + short, self.sma_long + long) for short, long in steps
        ]
        return [
            Setting(self.preset, short, long)
            for short, long in lengths
            if 2 <= short < long <= EVALUATION_HORIZON
        ]


def build_decision_points(bars: DataFrame, presets: Sequence[Preset]) -> DataFrame:
    """Per symbol and preset, collect the evaluated bars that meet a rule's non-trend conditions.

    ``totals[n]`` is the prefix sum of the symbol's first n closes, so any moving average can be
    computed from the difference of two totals. Prices are scaled by `to_units`; the size of both
    arrays is bounded by the number of trading dates.
    """
    close = to_units("close_price")
    prefix_sums = (
        bars.selectExpr(
            "*",
            f"sum(coalesce({close}, 0)) OVER ({SYMBOL_WINDOW} {CUMULATIVE_FRAME}) AS total",
        )
        .groupBy("symbol")
        .agg(expr("sort_array(collect_list(struct(bar_date, total))).total AS totals"))
        .selectExpr("symbol", "array_prepend(totals, 0D) AS totals")
    )
    entry_condition = " AND ".join(
        condition for condition in ENTRY_RULE if condition != "sma_up"
    )
    exit_condition = " AND ".join(
        condition for condition in EXIT_RULE if condition != "sma_down"
    )
    point_struct = (
        f"struct(int(bar_no) AS bar_no, {entry_condition} AS enters, close, before)"
    )
    agg_exprs = (
        f"sort_array(collect_list(IF({entry_condition} OR {exit_condition}, {point_struct}, NULL))) AS points",
        "min_by(close, bar_no) AS first_close",
        "max_by(close, bar_no) AS last_close",
    )
    return (
        compute_historical_signals(bars, presets, ["bar_no"])
        .selectExpr("*", f"{close} AS close")
        .selectExpr(
            "*", f"coalesce(lag(close) OVER ({SYMBOL_PRESET_WINDOW}), close) AS before"
        )
        .groupBy(*PAIR_KEY)
        .agg(*map(expr, agg_exprs))
        .join(prefix_sums.hint("merge"), "symbol")
    )


def compute_final_returns(
    decision_points: DataFrame, settings: Iterable[Setting]
) -> DataFrame:
    """Compute the final ``hold_pct``, ``strategy_pct`` and ``delayed_pct`` per symbol and setting.

    Opening a position adds the price change from that point to the last close, and closing a
    position subtracts it.
    """
    short_sma, long_sma = (
        mean_cents(f"totals[bar.bar_no] - totals[bar.bar_no - {length}]", length)
        for length in ("sma_short", "sma_long")
    )
    sign = "IF(bar.enters, 1, -1)"
    gains_expr = f"""aggregate(
        IF(greatest(sma_short, sma_long) <= {EVALUATION_HORIZON}, points, array()),
        struct(false AS is_long, 0D AS strategy, 0D AS delayed),
        (state, bar) -> IF(
            bar.enters <> state.is_long AND ({short_sma} - {long_sma}) * {sign} > 0,
            struct(
                bar.enters AS is_long,
                state.strategy + (last_close - bar.before) * {sign} AS strategy,
                state.delayed + (last_close - bar.close) * {sign} AS delayed),
            state))"""
    settings_df = create_small_df(
        decision_points.sparkSession, settings, _SETTING_SCHEMA
    )
    return (
        decision_points.join(broadcast(settings_df), "preset")
        .selectExpr("*", f"inline(array({gains_expr}))")
        .selectExpr(
            *Setting._fields,
            "symbol",
            f"{rounded_percent('last_close - first_close', 'first_close')} AS hold_pct",
            f"{rounded_percent('strategy', 'first_close')} AS strategy_pct",
            f"{rounded_percent('delayed', 'first_close')} AS delayed_pct",
        )
    )


def run_grid_search(
    bars: DataFrame,
    presets: Sequence[Preset],
    short_lengths: Sequence[int] = GRID_SHORTS,
    long_lengths: Sequence[int] = GRID_LONGS,
) -> DataFrame:
    """Aggregate returns over all symbols for every combination of preset, short and long length."""
    settings = [
        Setting(p.name, short, long)
        for p, short, long in product(presets, short_lengths, long_lengths)
    ]
    agg_exprs = map(expr, build_return_aggregates("strategy_pct", "delayed_pct"))
    returns = compute_final_returns(build_decision_points(bars, presets), settings)
    results = returns.groupBy(*Setting._fields).agg(*agg_exprs)
    grid = create_small_df(bars.sparkSession, settings, _SETTING_SCHEMA)
    return grid.join(results, list(Setting._fields), "left").fillna(
        0, ["symbols", "beat_hold"]
    )


def run_hill_climbing(
    bars: DataFrame, presets: Sequence[Preset], max_moves: int = MAX_MOVES
) -> DataFrame:
    """Move each preset to its best neighbouring lengths while the score improves, up to ``max_moves``.

    A setting's score is the sum of the symbols' delayed returns. All presets are scored together in
    one Spark job per move, and only the scores are collected to the driver.
    """
    decision_points = materialize(build_decision_points(bars, presets))
    paths = [
        [Setting(preset.name, preset.sma_short, preset.sma_long)] for preset in presets
    ]
    scores: dict[Setting, float] = {}

    def update_scores(settings: Iterable[Setting]) -> None:
        unscored = sorted(set(settings) - scores.keys())
        if unscored:
            by_setting = compute_final_returns(decision_points, unscored).groupBy(
                *Setting._fields
            )
            score_rows = by_setting.agg(
                expr(f"coalesce({exact_sum_sql('delayed_pct')}, 0)")
            ).collect()
            scores.update(
                dict.fromkeys(unscored, 0.0)
                | {Setting(*row[:3]): row[3] for row in score_rows}
            )

    active_paths = paths
    for _ in range(max_moves):
        update_scores(
            setting
            for path in active_paths
            for setting in (path[-1], *path[-1].neighbours())
        )
        best_settings = [
            max([path[-1], *path[-1].neighbours()], key=scores.get)
            for path in active_paths
        ]
        moves = [
            (path, best)
            for path, best in zip(active_paths, best_settings, strict=True)
            if best != path[-1]
        ]
        for path, best in moves:
            path.append(best)
        active_paths = [path for path, _ in moves]
    update_scores(path[0] for path in paths)

    rows = [
        (
            setting.preset,
            round_no,
            *setting[1:],
            scores[setting] / 100,
            setting == path[-1],
        )
        for path in paths
        for round_no, setting in enumerate(path)
    ]
    schema = """preset string, round_no int, sma_short int, sma_long int, score double,
        is_final boolean"""
    return create_small_df(bars.sparkSession, rows, schema)
