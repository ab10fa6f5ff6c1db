"""Genetic search over all nine preset parameters, with out-of-sample validation.

The evaluation rules ignore ``breakout_high`` and don't screen entries, so they cannot distinguish
all settings. Candidates are therefore backtested the way a subscriber trades a preset: buy at the
close when the daily scan signals Entry and the price is in one of the monitor's buy zones; sell at
the close when the exit conditions hold or the price breaks the previous bar's channel low.

Every condition depends on at most one pair of window lengths. The indicators are therefore
computed once for all pairs, and each generation only combines precomputed condition results, so a
single cheap pass evaluates hundreds of presets.
"""

import random
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import astuple
from functools import reduce
from itertools import chain, count, product
from math import ceil
from operator import and_, or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
)

from barsieve.functions.select import SYMBOL_WINDOW, CUMULATIVE_FRAME, UNBOUNDED_FRAME
from barsieve.operators.bars import MIN_BARS, SCAN_HORIZON
from barsieve.operators.dates import with_calendar
from barsieve.operators.indicators import IndicatorScope
from barsieve.operators.scan import apply_daily_rules
from barsieve.operators.settings import LENGTH_COLUMNS, THRESHOLD_COLUMNS, Preset
from barsieve.runtime import materialize, register_pickle_by_value, create_small_df

register_pickle_by_value(__name__)

SEARCH_SPACE = {
    "min_value": (0.0, 5e5, 1e6, 3e6, 1e7, 2.5e7),
    "price_min": (0.0, 1.0, 5.0, 10.0, 20.0),
    "price_max": (10.0, 30.0, 60.0, 100.0, 2000.0, 1e6),
    "sma_short": (3, 5, 10, 20),
    "sma_long": (12, 20, 25, 50, 75),
    "breakout_high": (20, 30, 40, 55),
    "breakout_low": (7, 10, 20, 25),
    "sto_fast": (5, 9, 14),
    "sto_slow": (2, 3, 5),
}

# End of each period as a fraction of all trading dates. The train period drives the search, the
# validation period selects the proposals, and the test period is only reported.
PERIOD_ENDS = {"train": 0.5, "validation": 0.75, "test": 1.0}

# Groups of parameters that are inherited together, in Preset field order.
_LENGTH_GENES = (LENGTH_COLUMNS[0:2], LENGTH_COLUMNS[2:4], LENGTH_COLUMNS[4:6])
_GENES = (*((name,) for name in THRESHOLD_COLUMNS), *_LENGTH_GENES)
_MUTATION_RATE = 0.25

# The (entry, exit, stop) conditions for each pair of window lengths. A buy needs all entry
# conditions; a sell needs all exit conditions or any one stop condition.
_IN_BUY_ZONE = "close_price > breakout_mh OR close_price > breakout_l AND close_price < breakout_ml"
_VOTES = (
    (
        f"sma_up AND volume_up AND above_mean AND bar_no >= {MIN_BARS}",
        "sma_down",
        "false",
    ),
    (f"gl_up AND ({_IN_BUY_ZONE})", "gl_down", "close_price < prior_breakout_l"),
    ("sto_up", "true", "false"),
)
_BITS_PER_PROBE = sum(map(len, _VOTES))
_PROBES_PER_WORD = 63 // _BITS_PER_PROBE

# The column and comparison operator for each threshold.
_SCREENS = (
    ("value_m", np.greater_equal),
    ("close_price", np.greater),
    ("close_price", np.less),
)

_PACKED = "continues binary, votes array<binary>, screens array<binary>, ahead binary"
_SYMBOLS_PER_PACK = 500


class Trial(NamedTuple):
    """Backtest result for a candidate: its buy count and mean return per symbol in each period."""

    preset: Preset
    generation: int
    buys: int
    returns: tuple[float, ...]


def with_remaining_returns(bars: DataFrame) -> DataFrame:
    """Add each symbol's total (``_all``) and remaining (``_ahead``) daily return sums per period.

    Buying at a bar's close earns the remaining returns, and selling forfeits what remains then.
    """
    price = "IF(close_price > 0, close_price, NULL)"
    prev_price = f"lag({price}) IGNORE NULLS OVER ({SYMBOL_WINDOW})"
    date_fraction = "(dates_before + 1) / (dates_before + 1 + dates_after)"
    cases = " ".join(
        f"WHEN {date_fraction} <= {end} THEN '{name}'"
        for name, end in PERIOD_ENDS.items()
    )
    sum_exprs = []
    for name in PERIOD_ENDS:
        period_sum = f"sum(IF(period = '{name}', daily, 0))"
        total, cumulative = (
            f"{period_sum} OVER ({SYMBOL_WINDOW} {frame})"
            for frame in (UNBOUNDED_FRAME, CUMULATIVE_FRAME)
        )
        sum_exprs += [
            f"{total} AS {name}_all",
            f"{total} - {cumulative} AS {name}_ahead",
        ]
    return (
        with_calendar(bars, "bar_date", among=bars)
        .selectExpr(
            *bars.columns,
            f"CASE {cases} END AS period",
            f"coalesce(100 * ({price} / {prev_price} - 1), 0) AS daily",
        )
        .selectExpr(*bars.columns, *sum_exprs)
    )


def _get_allele(preset: Preset, gene: Sequence[str]) -> tuple:
    return tuple(getattr(preset, name) for name in gene)


def _build_symbol_paths(history: DataFrame, alleles: Mapping[tuple, list]) -> DataFrame:
    """Collect each symbol's tradable bars in date order, with `_VOTES` results for all length pairs.

    Probe preset i contributes three bits for the i-th allele of each length gene. A bar's ``votes``
    is an array of 64-bit words, each packing the bits of several probes.
    """
    probes = [
        Preset(
            str(i),
            0,
            0,
            0,
            *chain(*(alleles[g][i % len(alleles[g])] for g in _LENGTH_GENES)),
        )
        for i in range(max(len(alleles[gene]) for gene in _LENGTH_GENES))
    ]
    level_columns = ["breakout_l", "breakout_ml", "breakout_mh", "prior_breakout_l"]
    bitmask = " + ".join(
        f"IF({condition}, {1 << bit}, 0)"
        for bit, condition in enumerate(chain(*_VOTES))
    )
    bar_columns = [
        "bar_date",
        "close_price",
        "value_m",
        *(f"{name}_ahead" for name in PERIOD_ENDS),
    ]
    shifted_bits = f"shiftleft(bigint(bits), probe % {_PROBES_PER_WORD} * {_BITS_PER_PROBE}) AS bits"
    word_indices = range(ceil(len(probes) / _PROBES_PER_WORD))
    word_aggs = ", ".join(
        f"bit_or(IF(word = {word}, bits, 0))" for word in word_indices
    )
    return (
        apply_daily_rules(history, probes, level_columns, IndicatorScope(SCAN_HORIZON))
        .filter("close_price > 0")
        .selectExpr(
            "symbol", *bar_columns, "int(preset) AS probe", f"{bitmask} AS bits"
        )
        .selectExpr(
            "symbol",
            *bar_columns,
            f"probe DIV {_PROBES_PER_WORD} AS word",
            shifted_bits,
        )
        .groupBy("symbol", *bar_columns)
        .agg(expr(f"array({word_aggs}) AS votes"))
        .groupBy("symbol")
        .agg(sort_array(collect_list(struct(*bar_columns, "votes"))).alias("path"))
    )


def _pack_paths(paths: DataFrame, alleles: Mapping[tuple, list]) -> DataFrame:
    """Concatenate batches of `_build_symbol_paths` rows into bitsets with one bit per bar.

    ``continues`` is set for every bar except a symbol's first. ``screens`` has one bitset per allele
    of each threshold, and ``ahead`` holds the remaining returns as doubles, period by period.
    """
    min_values, *price_limits = (
        [limit for (limit,) in alleles[(name,)]] for name in THRESHOLD_COLUMNS
    )
    min_values_m = [
        Preset("", value, 0, 0, 1, 1, 1, 1, 1, 1).min_value_m for value in min_values
    ]

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _SYMBOLS_PER_PACK):
                yield _build_packed_batch(
                    batch["path"].slice(start, _SYMBOLS_PER_PACK),
                    [min_values_m, *price_limits],
                )

    return paths.select("path").mapInArrow(pack_partition, _PACKED)


def _build_packed_batch(
    paths: pa.ListArray, thresholds: Sequence[Sequence[float]]
) -> pa.RecordBatch:
    bars = paths.flatten()
    path_lengths = paths.value_lengths().to_numpy()

    def get_column(name: str) -> np.ndarray:
        return bars.field(name).to_numpy(zero_copy_only=False)

    def pack_bits(flags: np.ndarray) -> bytes:
        return np.packbits(flags, bitorder="little").tobytes()

    words = bars.field("votes").flatten().to_numpy().reshape(len(bars), -1).T.copy()
    masks = [1 << bit for bit in range(_PROBES_PER_WORD * _BITS_PER_PROBE)]
    same_symbol = np.ones(len(bars), bool)
    same_symbol[np.cumsum(path_lengths) - path_lengths] = False
    packed_row = {
        "continues": pack_bits(same_symbol),
        "votes": [pack_bits(word & mask > 0) for word in words for mask in masks],
        "screens": [
            pack_bits(compare(get_column(name), limit))
            for (name, compare), limits in zip(_SCREENS, thresholds, strict=True)
            for limit in limits
        ],
        "ahead": np.array(
            [get_column(f"{period}_ahead") for period in PERIOD_ENDS]
        ).tobytes(),
    }
    return pa.RecordBatch.from_pylist([packed_row])


def _trade(
    packed_df: DataFrame, candidates: Sequence[Preset], alleles: Mapping
) -> list[np.ndarray]:
    """Backtest each candidate and return its buy count and period returns, summed over symbols."""
    screens = [
        (name, limit) for name in THRESHOLD_COLUMNS for (limit,) in alleles[(name,)]
    ]
    encoded_candidates = [
        (
            [
                screens.index((name, getattr(preset, name)))
                for name in THRESHOLD_COLUMNS
            ],
            [alleles[gene].index(_get_allele(preset, gene)) for gene in _LENGTH_GENES],
        )
        for preset in candidates
    ]

    def backtest_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(encoded_candidates), 1 + len(PERIOD_ENDS)))
        for packed_row in chain.from_iterable(batch.to_pylist() for batch in batches):
            totals += _backtest_packed_batch(packed_row, encoded_candidates)
        yield pa.record_batch(
            {"figure": np.arange(totals.size), "total": totals.ravel()}
        )

    totals_df = (
        packed_df.mapInArrow(backtest_partition, "figure long, total double")
        .groupBy("figure")
        .sum("total")
    )
    totals = np.zeros((len(encoded_candidates), 1 + len(PERIOD_ENDS)))
    for flat_index, total in totals_df.collect():
        totals.flat[flat_index] = total
    return list(totals)


def _backtest_packed_batch(
    packed_row: Mapping, encoded_candidates: Sequence[tuple]
) -> list[list[float]]:
    def to_bitset(bits: bytes) -> int:
        return int.from_bytes(bits, "little")

    def unpack_bits(bitset: int) -> np.ndarray:
        byte_array = np.frombuffer(
            bitset.to_bytes(len(packed_row["continues"]), "little"), np.uint8
        )
        return np.unpackbits(byte_array, bitorder="little").view(bool)

    same_symbol = to_bitset(packed_row["continues"])
    conditions, screens = (
        list(map(to_bitset, packed_row[name])) for name in ("votes", "screens")
    )
    remaining_returns = np.frombuffer(packed_row["ahead"]).reshape(len(PERIOD_ENDS), -1)

    results = []
    for screen_indices, probe_indices in encoded_candidates:
        offsets = [
            _BITS_PER_PROBE * probe + 3 * gene
            for gene, probe in enumerate(probe_indices)
        ]
        entries, exits, stops = zip(
            *(conditions[offset : offset + 3] for offset in offsets), strict=True
        )
        sells = reduce(and_, exits) | reduce(or_, stops)
        buys = reduce(and_, [*entries, *(screens[i] for i in screen_indices)]) & ~sells
        # Forward-fill positions by addition: each buy's carry propagates to the next sell or symbol.
        holds = buys | same_symbol & ~sells
        was_long = ((holds + buys) ^ holds ^ buys) & same_symbol
        opened = buys & ~was_long
        closed = sells & was_long
        trade_indices = np.flatnonzero(unpack_bits(opened | closed))
        signs = 2.0 * unpack_bits(opened)[trade_indices] - 1
        results.append(
            [
                np.sum(signs > 0),
                *(signs @ returns[trade_indices] for returns in remaining_returns),
            ]
        )
    return results


def _generate_offspring(
    parents: Sequence[Preset],
    known_presets: Sequence[Preset],
    size: int,
    alleles: Mapping[tuple, list],
    rng: random.Random,
) -> list[Preset]:
    """Generate new valid candidates by crossover and mutation, or randomly if there are no parents."""
    seen_values = {astuple(preset)[1:] for preset in known_presets}
    seen_names = {preset.name for preset in known_presets}
    children = []
    for _ in range(50 * size):
        parent_pair = rng.choices(parents, k=2) if parents else []
        genes = (
            (
                _get_allele(rng.choice(parent_pair), gene)
                if parent_pair and rng.random() > _MUTATION_RATE
                else rng.choice(alleles[gene])
            )
            for gene in _GENES
        )
        values = tuple(chain(*genes))
        child = Preset(f"found-{rng.getrandbits(32):08x}", *values)
        is_valid = (
            child.sma_short < child.sma_long and child.price_min < child.price_max
        )
        if is_valid and values not in seen_values and child.name not in seen_names:
            children.append(child)
            seen_values.add(values)
            seen_names.add(child.name)
        if len(children) == size:
            break
    return children


def search_presets(
    bars: DataFrame,
    presets: Sequence[Preset],
    space: Mapping[str, Sequence] = SEARCH_SPACE,
    population: int = 256,
    elite: int = 16,
    patience: int = 2,
    proposals: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Return all evaluated settings, current presets included, ranked by train return (``place``).

    The search stops early once the top ``elite`` returns have not improved for ``patience``
    consecutive generations. Returns are sums of daily percent returns, averaged over symbols;
    ``*_edge_pct`` is the excess return over buy-and-hold. Among new settings that trade and beat
    buy-and-hold in the validation period, the best in that period are marked ``proposed``. The test
    period is never used for selection.
    """
    alleles = {
        gene: sorted(
            {*product(*map(space.get, gene)), *(_get_allele(p, gene) for p in presets)}
        )
        for gene in _GENES
    }
    history = materialize(with_remaining_returns(bars))
    symbol_totals = history.groupBy("symbol").max(
        *(f"{name}_all" for name in PERIOD_ENDS)
    )
    mean_exprs = [
        coalesce(avg(f"`{name}`"), lit(0.0)) for name in symbol_totals.columns[1:]
    ]
    symbol_count, *hold_returns = symbol_totals.agg(F.count("*"), *mean_exprs).first()
    packed_df = materialize(_pack_paths(_build_symbol_paths(history, alleles), alleles))

    rng = random.Random(seed)
    trials = []
    elite_history = []
    for generation in count():
        known_presets = [trial.preset for trial in trials] or list(presets)
        parents = known_presets[:elite] if trials else []
        candidates = ([] if trials else known_presets) + _generate_offspring(
            parents, known_presets, population, alleles, rng
        )
        for candidate, (buys, *return_sums) in zip(
            candidates, _trade(packed_df, candidates, alleles)
        ):
            returns = tuple(
                round(total / max(symbol_count, 1), 9) for total in return_sums
            )
            trials.append(Trial(candidate, generation, int(buys), returns))
        trials.sort(key=lambda trial: (-trial.returns[0], trial.preset.name))
        elite_history.append([trial.returns[0] for trial in trials[:elite]])
        if generation >= patience and elite_history[-1] == elite_history[-1 - patience]:
            break

    new_trials = [trial for trial in trials if trial.preset not in presets]
    outperformers = [
        trial
        for trial in new_trials
        if trial.returns[1] and trial.returns[1] > hold_returns[1]
    ]
    proposed_trials = sorted(outperformers, key=lambda trial: -trial.returns[1])[
        :proposals
    ]
    rows = []
    for rank, trial in enumerate(trials, 1):
        excess_returns = [
            actual - baseline
            for actual, baseline in zip(trial.returns, hold_returns, strict=True)
        ]
        metrics = [round(metric, 6) for metric in (*trial.returns, *excess_returns)]
        flags = (trial.preset not in presets, trial in proposed_trials)
        counts = (trial.generation, rank, trial.buys)
        rows.append((*astuple(trial.preset), *counts, *metrics, *flags))
    schema_fields = [
        "preset string",
        *(f"{name} double" for name in THRESHOLD_COLUMNS),
        *(f"{name} int" for name in (*LENGTH_COLUMNS, "generation", "place")),
        "buys bigint",
        *(
            f"{name}_{kind}_pct double"
            for kind in ("return", "edge")
            for name in PERIOD_ENDS
        ),
        "is_new boolean",
        "proposed boolean",
    ]
    return create_small_df(bars.sparkSession, rows, ", ".join(schema_fields))
