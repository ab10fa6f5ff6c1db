"""Brute-force reference implementation of the indicators and daily scan rules, computed bar by bar."""

from fractions import Fraction
from functools import cache

from tests.brute_force import tables
from tests.brute_force.tables import above, exact, percent_diff, round_or_none


def mean(numbers):
    if not numbers or any(number is None for number in numbers):
        return None
    return Fraction(sum(numbers), len(numbers))


def drop_nulls(numbers):
    return [number for number in numbers if number is not None]


@cache
def _mean_price(prices):
    return mean([exact(price) for price in prices])


@cache
def _drawdown_pct(top, low):
    return percent_diff(exact(top), exact(low), exact(top))


@cache
def _gain_and_loss(close, low, high):
    close = exact(close)
    low = exact(low)
    high = exact(high)
    gain = close / low - 1 if close is not None and low else None
    return gain, 1 - close / high if close is not None and high else None


@cache
def _gain_loss_ratio(bars):
    gain, loss = (
        mean(series)
        for series in zip(*(_gain_and_loss(*bar) for bar in bars), strict=True)
    )
    if gain is None or loss is None or gain == loss == 0:
        return None
    return round(gain / loss, 2) if loss else Fraction(0)


class IndicatorSeries:
    """Indicators for one symbol's bars (oldest first) and one preset, each evaluated at bar index i."""

    def __init__(self, bars, preset):
        self.bars, self.preset = bars, preset
        columns = ("high_price", "low_price", "close_price", "volume")
        self.highs, self.lows, self.closes, self.volumes = (
            [b[c] for b in bars] for c in columns
        )

    def row(self, i, names):
        indicators = {name: getattr(self, name)(i) for name in names.split()}
        return self.bars[i] | {"preset": self.preset["preset"]} | indicators

    def _over(self, length, i, source, agg_func):
        length = self.preset.get(length, length)
        if i + 1 < length:
            return None
        indices = range(i + 1 - length, i + 1)
        window = (
            [source(j) for j in indices]
            if callable(source)
            else source[indices.start : indices.stop]
        )
        return (
            None if any(value is None for value in window) else agg_func(tuple(window))
        )

    def _every(self, indicator):
        return drop_nulls(map(indicator, range(len(self.bars))))

    def _close(self, i):
        return exact(self.closes[i]) if i >= 0 else None

    def _change(self, i, bars):
        base = self._close(len(self.bars) - 1 - bars)
        return round_or_none(
            percent_diff(self._close(i), self._close(i - bars), base), 2
        )

    def day_no(self, i):
        return 101 - len(self.bars) + i

    def value_m(self, i):
        if None not in (self.volumes[i], self.closes[i]):
            return round(self.volumes[i] * self._close(i) / 10**6, 2)

    def change_d(self, i):
        return self._change(i, 1)

    def change_w(self, i):
        return self._change(i, 5)

    def change_m(self, i):
        return self._change(i, 20)

    def volume_sma_s(self, i):
        return self._over(2, i, self.volumes, mean)

    def volume_sma_l(self, i):
        return self._over(20, i, self.volume_sma_s, mean)

    def volume_break_h(self, i):
        return self._over(5, i, self.volumes, max)

    def volume_avg(self, _):
        return mean(drop_nulls(self.volumes))

    def close_avg(self, _):
        return _mean_price(tuple(drop_nulls(self.closes)))

    def sma_s(self, i):
        return round_or_none(self._over("sma_short", i, self.closes, _mean_price), 2)

    def sma_l(self, i):
        return round_or_none(self._over("sma_long", i, self.closes, _mean_price), 2)

    def _raw(self, i):
        low = exact(self._over("sto_fast", i, self.lows, min))
        high = exact(self._over("sto_fast", i, self.highs, max))
        return (
            None
            if low is None or high is None
            else percent_diff(self._close(i), low, high - low)
        )

    def _k(self, i):
        return self._over("sto_slow", i, self._raw, mean)

    def sto_k(self, i):
        return round_or_none(self._k(i), 2)

    def sto_d(self, i):
        return round_or_none(self._over("sto_slow", i, self._k, mean), 2)

    def breakout_h(self, i):
        return exact(self._over("breakout_high", i, self.highs, max))

    def breakout_l(self, i):
        return exact(self._over("breakout_low", i, self.lows, min))

    def breakout_m(self, i):
        return round_or_none(mean([self.breakout_h(i), self.breakout_l(i)]), 2)

    def breakout_mh(self, i):
        return mean([self.breakout_m(i), self.breakout_h(i)])

    def breakout_ml(self, i):
        return mean([self.breakout_m(i), self.breakout_l(i)])

    def _extent(self, i):
        low = self._over("breakout_low", i, self.lows, min)
        return self.closes[i], low, self._over("breakout_low", i, self.highs, max)

    def gain(self, i):
        return round_or_none(_gain_and_loss(*self._extent(i))[0], 6)

    def loss(self, i):
        return round_or_none(_gain_and_loss(*self._extent(i))[1], 6)

    def gl_ratio(self, i):
        return self._over("breakout_low", i, self._extent, _gain_loss_ratio)

    def gl_ratio_slow(self, i):
        return self._over(3, i, self.gl_ratio, mean)

    def gl_ratio_avg(self, _):
        return mean(self._every(self.gl_ratio))

    def drawdown(self, i):
        return _drawdown_pct(
            self._over("breakout_high", i, self.highs, max), self.lows[i]
        )

    def max_drawdown(self, _):
        return round_or_none(max(self._every(self.drawdown), default=None), 2)

    def nday_drawdown(self, i):
        return round_or_none(
            self._over(min(30, self.preset["breakout_high"]), i, self.drawdown, max), 1
        )

    def range_pct(self, i):
        return _drawdown_pct(self.highs[i], self.lows[i])

    def nday_range(self, i):
        return round_or_none(self._over("breakout_low", i, self.range_pct, max), 1)

    def atr_pct(self, i):
        return round_or_none(self._over("breakout_high", i, self.nday_range, mean), 1)


TESTED = "value_m sma_s sma_l sto_k sto_d gl_ratio gl_ratio_slow volume_break_h"
PER_BAR = f"""{TESTED} day_no change_d change_w change_m volume_sma_s volume_sma_l breakout_l
    breakout_h breakout_m breakout_mh breakout_ml gain loss drawdown nday_drawdown nday_range
    atr_pct"""
CONSTANT = "volume_avg gl_ratio_avg max_drawdown"


def evaluate_conditions(bars, preset, columns=""):
    """Return the latest bar in ``bars`` with its indicators and all condition flags."""
    series = IndicatorSeries(bars, preset)
    last_index = len(bars) - 1
    row = series.row(last_index, f"{TESTED} close_avg {columns}")
    close = exact(row["close_price"])
    volume_highs = row["volume_break_h"], series.volume_break_h(last_index - 1)
    min_value_m = exact(preset["min_value"]) / 10**6
    return row | {
        "sma_up": above(row["sma_s"], row["sma_l"]),
        "sto_up": above(row["sto_k"], row["sto_d"]),
        "gl_up": above(row["gl_ratio"], row["gl_ratio_slow"]),
        "volume_up": None not in volume_highs and volume_highs[0] >= volume_highs[1],
        "sma_down": above(row["sma_l"], row["sma_s"]),
        "gl_down": above(row["gl_ratio_slow"], row["gl_ratio"]),
        "value_ok": row["value_m"] is not None and row["value_m"] >= min_value_m,
        "price_ok": close is not None
        and preset["price_min"] < row["close_price"] < preset["price_max"],
        "above_mean": above(close, row["close_avg"]),
    }


def score_latest_bar(bars, preset, columns=""):
    row = evaluate_conditions(bars[-101:], preset, columns)
    entry_flags = tables.values(row, "sma_up sto_up gl_up volume_up")
    exit_flags = tables.values(row, "sma_down gl_down")
    return row | {
        "buy_score": sum(entry_flags) - sum(exit_flags),
        "eligible": all(tables.values(row, "value_ok price_ok above_mean")),
        "signal_label": (
            "Entry" if all(entry_flags) else "Exit" if all(exit_flags) else None
        ),
    }


def explain(bars, presets):
    histories = [
        history for history in tables.group_by_symbol(bars) if len(history) >= 21
    ]
    return [
        score_latest_bar(history, p, f"{PER_BAR} {CONSTANT}")
        for history in histories
        for p in presets
    ]


def sort_for_report(run):
    return tables.sort_rows(
        run, "signal_label preset -value_m -gl_ratio -buy_score symbol"
    )


def scan(bars, presets):
    run = sort_for_report(row for row in explain(bars, presets) if row["eligible"])
    rec_date = max((bar["bar_date"] for bar in bars), default=None)
    return [
        row | {"rec_date": rec_date, "run_rank": rank}
        for rank, row in enumerate(run, 1)
    ]


@cache
def daily_scan(folder):
    return scan(tables.bars(folder), tables.presets(folder))


@cache
def rule_flags(folder):
    return explain(tables.bars(folder), tables.presets(folder))


def screen_funnel(folder):
    for preset in tables.presets(folder):
        remaining = [
            row for row in rule_flags(folder) if row["preset"] == preset["preset"]
        ]
        counts = {
            "symbols": len(tables.group_by_symbol(tables.bars(folder))),
            "long_enough": len(remaining),
        }
        stages = {
            "pass_value": "value_ok",
            "pass_price": "price_ok",
            "eligible": "above_mean",
        }
        for stage, flag in stages.items():
            remaining = [row for row in remaining if row[flag]]
            counts[stage] = len(remaining)
        for stage, label in {
            "entries": "Entry",
            "exits": "Exit",
            "unlabelled": None,
        }.items():
            counts[stage] = sum(row["signal_label"] == label for row in remaining)
        yield preset | counts


def signal_history_upsert(folder):
    rec_date = max((bar["bar_date"] for bar in tables.bars(folder)), default=None)
    existing_rows = [
        row
        for row in tables.sort_rows(tables.table(folder, "signal_log"), "row_no")
        if row["origin"] == "local" and row["bar_date"] and row["rec_date"] != rec_date
    ]
    key = "bar_date symbol preset"
    return {
        tables.values(row, key): row for row in existing_rows + daily_scan(folder)
    }.values()


@cache
def indicator_table(folder):
    rows = []
    for history in tables.group_by_symbol(tables.bars(folder)):
        for preset in tables.presets(folder) if len(history) >= 21 else []:
            series = IndicatorSeries(history[-101:], preset)
            constants = series.row(0, CONSTANT)
            rows += [
                constants | series.row(i, PER_BAR) for i in range(len(series.bars))
            ]
    return rows


def compute_indicator_history(folder, columns):
    for history in tables.group_by_symbol(tables.bars(folder)):
        for series in (
            IndicatorSeries(history, preset) for preset in tables.presets(folder)
        ):
            yield from (series.row(i, columns) for i in range(len(history)))


def slow_stochastic(folder):
    return compute_indicator_history(folder, "sto_k sto_d")


def gain_loss_ratio(folder):
    return compute_indicator_history(folder, "gain loss gl_ratio gl_ratio_slow")


def regime_flags(folder):
    def at_least(left, right):
        return None if left is None or right is None else left >= right

    for row in indicator_table(folder):
        k = row["sto_k"]
        yield row | {
            "sma_on": at_least(row["sma_s"], row["sma_l"]),
            "sto_on": at_least(k, row["sto_d"]),
            "gl_on": at_least(row["gl_ratio"], row["gl_ratio_slow"]),
            "gl_over_one": at_least(row["gl_ratio"], 1),
            "sto_band": (
                None if k is None else sum(k >= threshold for threshold in (20, 50, 80))
            ),
        }


def _backfill_signals(bars, presets):
    columns = """change_d change_w breakout_h breakout_l breakout_mh breakout_ml nday_drawdown
        max_drawdown"""
    rows = [
        score_latest_bar(history[:end], preset, columns)
        | {"ahead": history[end : end + 20]}
        for history in tables.group_by_symbol(bars)
        for preset in presets
        for end in range(21, len(history) + 1)
    ]
    return [row for row in rows if row["eligible"]]


@cache
def scan_backfill(folder):
    return _backfill_signals(tables.bars(folder), tables.presets(folder))


def signal_restatement(folder):
    dated_bars = [row for row in tables.table(folder, "bars") if row["bar_date"]]
    original_bars = tables.latest_per_key(dated_bars, "symbol bar_date", "-bar_id")
    bar_columns = "symbol bar_date open_price high_price low_price close_price volume"
    corrected = tables.group_rows(
        original_bars, bar_columns
    ).keys() - tables.group_rows(tables.bars(folder), bar_columns)
    key_columns = "symbol preset bar_date"
    value_columns = "signal_label buy_score"
    old, new = (
        {
            tables.values(row, key_columns): tables.values(row, value_columns)
            for row in rows
        }
        for rows in (
            _backfill_signals(original_bars, tables.presets(folder)),
            scan_backfill(folder),
        )
    )
    for key in old | new:
        if old.get(key) != new.get(key):
            corrected_dates = [
                day
                for symbol, day, *_ in corrected
                if symbol == key[0] and day <= key[2]
            ]
            action = (
                "insert" if key not in old else "delete" if key not in new else "update"
            )
            row = (
                *key,
                action,
                *old.get(key, [None] * 2),
                *new.get(key, [None] * 2),
                max(corrected_dates),
            )
            columns = """symbol preset bar_date action old_label old_score new_label new_score
                corrected_date"""
            yield dict(zip(columns.split(), row, strict=True))


def signal_forward_returns(folder):
    outcomes = []
    for row in scan_backfill(folder):
        for horizon in (n for n in (1, 5, 20) if n <= len(row["ahead"])):
            close = exact(row["close_price"])
            future_close = exact(row["ahead"][horizon - 1]["close_price"])
            if (return_pct := percent_diff(future_close, close, close)) is not None:
                label = row["signal_label"] or "Neutral"
                outcomes.append(
                    row
                    | {"signal_label": label, "bars_ahead": horizon, "r": return_pct}
                )
    for group in tables.group_rows(
        outcomes, "preset signal_label buy_score bars_ahead"
    ).values():
        returns = [row["r"] for row in group]
        positive_count = sum(return_pct > 0 for return_pct in returns)
        yield group[0] | {
            "outcomes": len(group),
            "rises": positive_count,
            "mean_return_pct": mean(returns),
        }
