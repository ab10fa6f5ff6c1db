"""Brute-force reference implementation of the historical evaluation, computed bar by bar."""

import statistics
from collections import Counter
from datetime import date, timedelta
from functools import cache
from itertools import product

from tests.brute_force import scan, sources, tables
from tests.brute_force.tables import above, exact, percent_diff, round_or_none, values


def _get_signal_label(row):
    if all(values(row, "sma_up sto_up gl_up above_mean")):
        return "Entry"
    return "Exit" if all(values(row, "sma_down gl_down value_ok price_ok")) else None


def evaluate(bars, presets):
    """Return a list of labelled rows for each (symbol, preset) pair, omitting pairs with no rows."""
    pairs = []
    for history, preset in product(tables.group_by_symbol(bars), presets):
        rows = []
        for end in range(100, len(history) + 1):
            window = history[end - 100 : end]
            if all(bar["close_price"] is not None for bar in window):
                row = scan.evaluate_conditions(window, preset, "breakout_l") | {
                    "history": history,
                    "end": end,
                }
                rows.append(row | {"signal_label": _get_signal_label(row)})
        pairs += [rows] if rows else []
    return pairs


@cache
def _evaluate_pairs(folder):
    return evaluate(tables.bars(folder), tables.presets(folder))


def _build_equity_curve(rows):
    first_close = prev_close = exact(rows[0]["close_price"])
    stance = None
    cumulative_pnl = Counter()
    curve = []
    for bar_no, row in enumerate(rows, 1):
        close = exact(row["close_price"])
        change, prev_close = close - prev_close, close
        was_long = stance == "Entry"
        stance = row["signal_label"] or stance
        pnl = {
            "hold": change,
            "strategy": change * (stance == "Entry"),
            "delayed": change * was_long,
        }
        cumulative_pnl.update(pnl)
        returns = {
            f"{name}_pct": round_or_none(
                percent_diff(cumulative_pnl[name], 0, first_close), 2
            )
            for name in pnl
        }
        curve.append(row | pnl | returns | {"bar_no": bar_no, "stance": stance})
    return curve


def _summarize_backtest(rows):
    curve = _build_equity_curve(rows)
    delayed_returns = scan.drop_nulls(row["delayed_pct"] for row in curve)
    peak, drawdowns = 0, []
    for value in delayed_returns:
        peak = max(peak, value)
        drawdowns.append(peak - value)
    return curve[-1] | {
        "first_date": curve[0]["bar_date"],
        "last_date": curve[-1]["bar_date"],
        "bar_count": len(curve),
        "bars_long": sum(row["stance"] == "Entry" for row in curve),
        "last_close": curve[-1]["close_price"],
        "worst_setback": max(drawdowns, default=None),
    }


def historical_signals(folder):
    return [row for rows in _evaluate_pairs(folder) for row in rows]


@cache
def strategy_curves(folder):
    return [
        row for rows in _evaluate_pairs(folder) for row in _build_equity_curve(rows)
    ]


def strategy_summary(folder):
    return [_summarize_backtest(rows) for rows in _evaluate_pairs(folder)]


def vendor_backtest(folder):
    return map(
        _summarize_backtest,
        evaluate(sources.read_vendor_files(folder), tables.presets(folder)),
    )


def _simulate_trades(folder, with_stop):
    for rows in _evaluate_pairs(folder):
        trades = []
        for row in rows:
            if trades and trades[-1]["reason"] == "open":
                trade = trades[-1]
                trade |= {
                    "bars_held": trade["bars_held"] + 1,
                    "value": exact(row["close_price"]),
                }
                stop_hit = with_stop and above(trade["stop_price"], trade["value"])
                if stop_hit or row["signal_label"] == "Exit":
                    trade |= {
                        "exit_date": row["bar_date"],
                        "exit_price": row["close_price"],
                    }
                    trade["reason"] = "stop" if stop_hit else "signal"
            elif row["signal_label"] == "Entry":
                price = exact(row["close_price"])
                trades.append(
                    row
                    | {
                        "trade_no": len(trades) + 1,
                        "entry_date": row["bar_date"],
                        "bars_held": 0,
                    }
                    | {
                        "entry_price": price,
                        "value": price,
                        "stop_price": row["breakout_l"],
                    }
                    | {"exit_date": None, "exit_price": None, "reason": "open"}
                )
        for trade in trades:
            final_price = (
                None if with_stop and trade["reason"] == "open" else trade["value"]
            )
            yield trade | {
                "return_pct": percent_diff(
                    final_price, trade["entry_price"], trade["entry_price"]
                )
            }


def trade_ledger(folder):
    return _simulate_trades(folder, with_stop=False)


def cut_loss_trades(folder):
    return _simulate_trades(folder, with_stop=True)


def _aggregate_summaries(summaries):
    rows = [row for row in summaries if row["delayed_pct"] is not None]
    means = {
        f"mean_{name}": scan.mean([row[name] for row in rows])
        for name in ("hold_pct", "strategy_pct", "delayed_pct")
    }
    delayed_returns = [row["delayed_pct"] for row in rows]
    return means | {
        "symbols": len(rows),
        "beat_hold": sum(row["delayed_pct"] > row["hold_pct"] for row in rows),
        "score": sum(delayed_returns),
        "median_delayed_pct": statistics.median(delayed_returns) if rows else None,
    }


def preset_leaderboard(folder):
    groups = tables.group_rows(strategy_summary(folder), "preset")
    preset_stats = [
        {"preset": name} | _aggregate_summaries(rows)
        for (name,), rows in groups.items()
    ]
    ranked = tables.sort_rows(
        (row for row in preset_stats if row["symbols"]), "-mean_delayed_pct preset"
    )
    return [row | {"place": rank} for rank, row in enumerate(ranked, 1)]


@cache
def _evaluate_sma_variant(folder, name, short, long):
    sma_params = {"preset": name, "sma_short": short, "sma_long": long}
    summaries = []
    for rows in (rows for rows in _evaluate_pairs(folder) if rows[0]["preset"] == name):
        series = scan.IndicatorSeries(rows[0]["history"], sma_params)
        relabelled = []
        for row in rows:
            smas = series.sma_s(row["end"] - 1), series.sma_l(row["end"] - 1)
            fits_window = max(short, long) <= 100
            row = row | {
                "sma_up": fits_window and above(*smas),
                "sma_down": fits_window and above(*smas[::-1]),
            }
            relabelled.append(row | {"signal_label": _get_signal_label(row)})
        summaries.append(_build_equity_curve(relabelled)[-1])
    return sma_params | _aggregate_summaries(summaries)


def sma_grid_sweep(folder):
    grid = product(tables.presets(folder), (5, 10, 20), (25, 50, 75))
    return [
        _evaluate_sma_variant(folder, preset["preset"], short, long)
        for preset, short, long in grid
    ]


def tune_sma_lengths(folder):
    for preset in tables.presets(folder):
        search_path = [
            _evaluate_sma_variant(folder, *values(preset, "preset sma_short sma_long"))
        ]
        while len(search_path) <= 6:
            name, short, long = values(search_path[-1], "preset sma_short sma_long")
            candidates = [
                (short - 2, long),
                (short + 2, long),
                (short, long - 5),
                (short, long + 5),
            ]
            neighbours = [
                _evaluate_sma_variant(folder, name, a, b)
                for a, b in candidates
                if 2 <= a < b <= 100
            ]
            improvements = [
                variant
                for variant in neighbours
                if variant["score"] > search_path[-1]["score"]
            ]
            if not improvements:
                break
            search_path.append(
                tables.sort_rows(improvements, "-score sma_short sma_long")[0]
            )
        for round_no, variant in enumerate(search_path):
            yield variant | {
                "round_no": round_no,
                "is_final": round_no == len(search_path) - 1,
            }


def _quarter_start(day):
    return date(day.year, day.month - (day.month - 1) % 3, 1)


def walk_forward_presets(folder):
    rows = [
        row | {"quarter": _quarter_start(row["bar_date"])}
        for row in strategy_curves(folder)
    ]
    quarters = tables.group_rows(rows, "symbol quarter")

    def sum_gain(rows, name, column="delayed"):
        return sum(row[column] for row in rows if row["preset"] == name)

    for (symbol, start), rows in quarters.items():
        if train_rows := quarters.get(
            (symbol, _quarter_start(start - timedelta(days=1)))
        ):
            best_preset = min(
                {row["preset"] for row in rows},
                key=lambda name: (-sum_gain(train_rows, name), name),
            )
            yield {
                "symbol": symbol,
                "quarter_start": start,
                "preset": best_preset,
                "train_gain": sum_gain(train_rows, best_preset),
                "test_gain": sum_gain(rows, best_preset),
                "hold_gain": sum_gain(rows, best_preset, "hold"),
            }


def market_breadth(folder):
    index_rows = tables.sort_rows(sources.index_performance_upsert(folder), "as_of")
    for (name, day), rows in tables.group_rows(
        strategy_curves(folder), "preset bar_date"
    ).items():
        latest_index = ([{}] + [row for row in index_rows if row["as_of"] <= day])[-1]
        yield {
            "preset": name,
            "bar_date": day,
            "symbols": len(rows),
            "entries": sum(row["signal_label"] == "Entry" for row in rows),
            "exits": sum(row["signal_label"] == "Exit" for row in rows),
            "above_mean": sum(row["above_mean"] for row in rows),
            "long_share": sum(row["stance"] == "Entry" for row in rows) / len(rows),
            "index_as_of": latest_index.get("as_of"),
            "return_3m": latest_index.get("return_3m"),
            "return_ytd": latest_index.get("return_ytd"),
        }
