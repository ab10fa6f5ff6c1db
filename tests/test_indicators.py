import random
from dataclasses import asdict, replace
from datetime import date, timedelta

import pytest

from barsieve.operators import evaluation
from barsieve.operators import indicators as indicators_module
from barsieve.operators.bars import current_bars
from barsieve.operators.indicators import compute_indicators
from barsieve.operators.rolling import (
    derive_series,
    newest,
    rolling_agg,
    rolling,
    with_series,
)
from barsieve.operators.settings import Preset
from barsieve.schemas import INPUT_SCHEMAS
from tests.brute_force.scan import IndicatorSeries
from tests.compare import assert_same_rows, rows_of

TINY_PRESET = Preset("tiny", 0, 0, 100, 2, 3, 3, 2, 3, 2)
CANDLES = [
    (10, 11, 9, 10),
    (10, 12, 10, 12),
    (12, 13, 11, 11),
    (11, 12, 10, 10),
    (10, 14, 10, 14),
    (14, 16, 13, 16),
]
EXPECTED_INDICATORS = {
    "change_d": [None, 14.29, -7.14, -7.14, 28.57, 14.29],
    "return_d": [None, 20, -8.33, -9.09, 40, 14.29],
    "sma_s": [None, 11, 11.5, 10.5, 12, 15],
    "sma_l": [None, None, 11, 11, 11.67, 13.33],
    "sto_k": [None, None, None, 25, 50, 100],
    "sto_d": [None, None, None, None, 37.5, 75],
    "breakout_h": [None, None, 13, 13, 14, 16],
    "breakout_l": [None, 9, 10, 10, 10, 10],
    "breakout_mh": [None, None, 12.25, 12.25, 13, 14.5],
    "breakout_ml": [None, None, 10.75, 10.75, 11, 11.5],
    "gain": [None, 0.333333, 0.1, 0, 0.4, 0.6],
    "loss": [None, 0, 0.153846, 0.230769, 0, 0],
    "gl_ratio": [None, None, 2.82, 0.26, 1.73, 0],
    "gl_ratio_avg": [1.2025] * 6,
    "max_drawdown": [28.57] * 6,
    "nday_drawdown": [None, None, None, None, 28.6, 28.6],
    "nday_range": [None, 18.2, 16.7, 16.7, 28.6, 28.6],
    "atr_pct": [None, None, None, 17.2, 20.7, 24.6],
}


def day(bar_index):
    return date(2024, 1, 1) + timedelta(days=2 * bar_index)


@pytest.fixture
def bars(frame):
    def make_bars(candles):
        rows = [(n, "A", day(n), *candle, 100) for n, candle in enumerate(candles)]
        return current_bars(frame(INPUT_SCHEMAS["bars"], rows))

    return make_bars


def test_indicators_match_hand_computed_values(bars):
    actual = compute_indicators(
        bars(CANDLES), [TINY_PRESET], list(EXPECTED_INDICATORS)
    ).sort("bar_date")
    assert (
        actual.select(*EXPECTED_INDICATORS).toArrow().to_pydict() == EXPECTED_INDICATORS
    )


def test_non_finite_prices_become_null(bars):
    (bar,) = rows_of(bars([(float("nan"), float("inf"), float("-inf"), 0)]))
    assert [bar[f"{name}_price"] for name in ("open", "high", "low", "close")] == [
        None
    ] * 3 + [0]


def test_no_presets_returns_empty_df_with_same_schema(bars):
    empty_df, populated_df = (
        compute_indicators(bars(CANDLES), presets, ["sma_s"])
        for presets in ([], [TINY_PRESET])
    )
    assert empty_df.isEmpty()
    assert empty_df.dtypes == populated_df.dtypes


def test_window_longer_than_history_returns_nulls(bars):
    actual = compute_indicators(
        bars(CANDLES), [replace(TINY_PRESET, sma_long=2**31 - 1)], ["sma_l"]
    )
    assert [row["sma_l"] for row in rows_of(actual)] == [None] * len(CANDLES)


def test_window_length_must_be_positive():
    with pytest.raises(ValueError, match="length below 1"):
        replace(TINY_PRESET, sto_slow=0)


def test_many_presets_are_computed_in_multiple_passes(bars, monkeypatch):
    monkeypatch.setattr(indicators_module, "MAX_SERIES_PER_PASS", 12)
    history = bars(CANDLES * 4)
    presets = [
        replace(TINY_PRESET, name=f"p{n}", sma_short=n, sma_long=n + 7)
        for n in range(1, 9)
    ]
    sorted_bars = rows_of(history.sort("bar_date"))
    expected = [
        IndicatorSeries(sorted_bars, asdict(preset) | {"preset": preset.name}).row(
            i, "sma_s sma_l"
        )
        for preset in presets
        for i in range(len(sorted_bars))
    ]
    actual = compute_indicators(history, presets, ["sma_s", "sma_l"])
    assert_same_rows(actual.select("preset", "bar_date", "sma_s", "sma_l"), expected)


@pytest.mark.parametrize("length", [1, 4, 5, 6, 26, 131])
def test_rolling_windows_match_list_slices(frame, length):
    rng = random.Random(length)
    values = [None if n in (3, 40) else rng.randint(-99, 99) for n in range(200)]
    x = derive_series("x", "number")
    series = [
        *(rolling(agg, x, length) for agg in ("sum", "max", "min")),
        *(rolling_agg(agg, x, length) for agg in ("sum", "count", "max")),
        *(newest(agg, x, length) for agg in ("sum", "max")),
    ]
    rows = [("A", day(n), value) for n, value in enumerate(values)]
    series_df = with_series(
        frame("symbol string, bar_date date, number double", rows), series
    )
    actual = (
        series_df.sort("bar_date")
        .selectExpr(*(f"nanvl({s}, NULL)" for s in series))
        .collect()
    )

    for end, row in enumerate(actual, 1):
        non_null = [n for n in values[max(end - length, 0) : end] if n is not None]
        full_window_aggs = [
            f(non_null) if len(non_null) == length else None for f in (sum, max, min)
        ]
        partial_window_aggs = [
            sum(non_null),
            len(non_null),
            max(non_null, default=None),
        ]
        assert list(row) == [
            *full_window_aggs,
            *partial_window_aggs,
            sum(values[-length:]),
            max(values[-length:]),
        ]


def test_returns_match_hand_computed_values(frame):
    labelled_closes = [
        (10, None),
        (11, "Entry"),
        (12, None),
        (11, "Exit"),
        (13, None),
        (12, "Entry"),
    ]
    schema = "symbol string, preset string, bar_date date, close_price double, signal_label string"
    signals = frame(
        schema, [("A", "p", day(n), *bar) for n, bar in enumerate(labelled_closes)]
    )
    curve = evaluation.strategy_curves(signals).sort("bar_no").toArrow().to_pydict()
    assert curve["stance"] == [None, "Entry", "Entry", "Exit", "Exit", "Entry"]
    assert curve["hold_pct"] == [0, 10, 20, 10, 30, 20]
    assert curve["strategy_pct"] == [0, 10, 20, 20, 20, 10]
    assert curve["delayed_pct"] == [0, 0, 10, 0, 0, 0]


def test_stop_loss_overrides_signal_and_no_trade_opens_on_exit_bar(frame):
    labelled_closes = [
        (10, "Entry"),
        (9, None),
        (8, "Entry"),
        (8, "Entry"),
        (6, "Exit"),
        (7, "Entry"),
    ]
    schema = """symbol string, preset string, bar_date date, close_price double,
        signal_label string, breakout_l double"""
    rows = [
        ("A", "p", day(n), close, label, close - 1)
        for n, (close, label) in enumerate(labelled_closes)
    ]
    trades = evaluation.cut_loss_trades(frame(schema, rows)).sort("trade_no")
    assert trades.select(
        "entry_date", "exit_date", "reason", "return_pct"
    ).collect() == [
        (day(0), day(2), "stop", -20),
        (day(3), day(4), "stop", -25),
        (day(5), None, "open", None),
    ]
