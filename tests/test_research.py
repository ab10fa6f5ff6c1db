"""Check approximate queries and searches against exact or exhaustive reference results."""

from bisect import bisect_left, bisect_right
from datetime import date, timedelta
from itertools import product

import numpy as np
import pytest

from barsieve.operators import clusters, coverage, search, similarity
from barsieve.operators.evaluation import ENTRY_RULE
from barsieve.operators.settings import LENGTH_COLUMNS, THRESHOLD_COLUMNS, Preset
from barsieve.plans import intraday, research
from barsieve.schemas import OHLCV_SCHEMA
from tests.brute_force import evaluation, scan, tables
from tests.compare import rows_of
from tests.made_up_market import LAST_DAY


def test_approx_quantiles_are_within_rank_tolerance(spark, market):
    rows = rows_of(research.approx_screen_quantiles(spark, market))
    bars = tables.bars(market)
    assert len(rows) == 12 * len({bar["bar_date"].replace(day=1) for bar in bars})
    for row in rows:
        month_bars = [
            bar for bar in bars if bar["bar_date"].replace(day=1) == row["month_start"]
        ]
        by_volume = row["measure"] == "value"
        factors = [
            (bar["close_price"], bar["volume"] if by_volume else 1)
            for bar in month_bars
        ]
        values = sorted(a * b for a, b in factors if None not in (a, b))
        ranks = range(
            bisect_left(values, row["estimate"]), bisect_right(values, row["estimate"])
        )
        rank_error = min(
            abs(rank + 1 - len(values) * row["pct"] / 100) for rank in ranks
        )
        assert row["value_count"] == len(values)
        assert rank_error <= 0.005 * len(values) + 1


def test_poll_coverage_on_edge_case_ticks(spark, market):
    ticks = tables.table(market, "ticks")
    rows = rows_of(intraday.approx_poll_coverage(spark, market))
    assert {row["period_name"] for row in rows} == {"all"} | {
        f"{t['ts']:%F}" for t in ticks
    }
    for row in rows:
        polled = [
            tick for tick in ticks if row["period_name"] in ("all", f"{tick['ts']:%F}")
        ]
        symbol_minutes = {(tick["symbol"], f"{tick['ts']:%F %R}") for tick in polled}
        assert row["row_count"] == len(polled)
        assert row["symbols"] == pytest.approx(
            len({symbol for symbol, _ in symbol_minutes}), abs=2
        )
        assert row["symbol_minutes"] == pytest.approx(len(symbol_minutes), rel=0.05)


def test_poll_coverage_at_high_cardinality(spark):
    ticks = spark.range(400_000).selectExpr(
        "string(id % 100000) AS symbol",
        "timestampadd(DAY, id DIV 200000, TIMESTAMP_NTZ '2024-01-01 10:00') AS ts",
    )
    total = coverage.compute_poll_coverage(ticks).filter("period_name = 'all'").first()
    assert total[2:] == pytest.approx((100_000, 200_000), rel=0.03)


def test_rule_weights_match_gradient_descent_on_unaggregated_rows(spark, market):
    cutoff = LAST_DAY - timedelta(days=90)
    expected = {}
    for rows in tables.group_rows(
        evaluation.historical_signals(market), "preset"
    ).values():
        features = np.array(
            [[1, *(row[flag] for flag in ENTRY_RULE)] for row in rows], dtype=float
        )
        forward_bars = [(row["history"][row["end"] + 4 :] or [{}])[0] for row in rows]
        labels = [
            (
                None
                if bar.get("close_price") is None
                else bar["close_price"] > row["close_price"]
            )
            for row, bar in zip(rows, forward_bars, strict=True)
        ]
        labelled_idx = [i for i, label in enumerate(labels) if label is not None]
        train_idx = [i for i in labelled_idx if forward_bars[i]["bar_date"] < cutoff]
        x = features[train_idx]
        y = np.array([labels[i] for i in train_idx])
        weights = np.zeros(5)
        assert len(train_idx) > 30
        for _ in range(5000):
            weights -= (x.T @ (1 / (1 + np.exp(-x @ weights)) - y) + weights) / (
                2 * len(train_idx)
            )
        for row, label, logit in zip(rows, labels, features @ weights, strict=True):
            if row["bar_date"] >= cutoff:
                key = tables.values(row, "symbol preset bar_date")
                expected[key] = (
                    label,
                    pytest.approx(1 / (1 + np.exp(-logit)), abs=1e-6),
                )
    predictions = research.rule_weight_model(spark, market).collect()
    assert {row[:3]: row[3:] for row in predictions} == expected


def assert_near_optimal_clusters(rows, k):
    points = np.array([tables.values(row, "range_pct log_value") for row in rows])
    scale = np.where(np.ptp(points, axis=0), points.std(axis=0), 1)
    points = (points - points.mean(axis=0)) / scale
    labels = np.array([row["group_no"] - 1 for row in rows])
    assert set(labels) == set(range(k))

    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(k)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).all()
    assert (np.diff(centroids[:, 0]) >= -1e-12).all()

    assignments = np.eye(k)[list(product([0], *[range(k)] * (len(rows) - 1)))]
    sums = np.einsum("spg,pf->sgf", assignments, points)
    sizes = assignments.sum(axis=1).clip(1)
    optimal_cost = (points**2).sum() - ((sums**2).sum(axis=2) / sizes).sum(axis=1).max()
    assert distances.min(axis=1).sum() <= 1.05 * optimal_cost + 1e-12


def test_risk_clusters_on_edge_case_bars(spark, market):
    rows = rows_of(research.risk_clusters(spark, market))
    assert_near_optimal_clusters(rows, 4)
    expected = {}
    for history in tables.group_by_symbol(tables.bars(market)):
        bars = [
            tables.values(b, "high_price low_price close_price volume")
            for b in history[-101:]
        ]
        if (
            len(traded := [bar for bar in bars if all(tables.above(v, 0) for v in bar)])
            >= 21
        ):
            high, low, close, volume = np.array(traded).T
            features = np.mean(100 * (high - low) / high), np.log10(
                np.mean(volume * close)
            )
            expected[history[0]["symbol"]] = pytest.approx(features)
    assert {
        row["symbol"]: (row["range_pct"], row["log_value"]) for row in rows
    } == expected


@pytest.mark.parametrize(
    ("points", "groups"),
    [
        ([(0.1, 5)] * 3, 1),
        ([(0.1, 1), (0.1, 1), (0.1, 2), (0.1, 9)], 3),
        ([(1, 1), (1.0001, 1), (1.003, 1), (50, 2), (50.0001, 2), (99, 7)], 4),
    ],
    ids=["one point", "constant feature", "tight blobs"],
)
def test_risk_clusters_on_degenerate_points(frame, points, groups):
    clustered, model = clusters.fit_risk_clusters(
        frame("range_pct double, log_value double", points)
    )
    assert_near_optimal_clusters(rows_of(clustered), groups)
    assert model.count() == groups


def test_risk_clusters_on_large_heavy_tailed_sample(frame):
    points = np.random.default_rng(0).standard_t(3, size=(30_000, 2))
    clustered, _ = clusters.fit_risk_clusters(
        frame("range_pct double, log_value double", points)
    )
    *features, labels = (column.to_numpy() for column in clustered.toArrow().columns)
    scaled = (np.transpose(features) - points.mean(axis=0)) / points.std(axis=0)

    def compute_centroid_distances(assignments):
        centroids = [
            scaled[assignments == cluster].mean(axis=0) for cluster in range(4)
        ]
        return ((scaled[:, None] - centroids) ** 2).sum(axis=2)

    def compute_kmeans_cost(seed):
        initial_centroids = scaled[np.random.default_rng(seed).choice(len(scaled), 4)]
        distances = ((scaled[:, None] - initial_centroids) ** 2).sum(axis=2)
        for _ in range(40):
            distances = compute_centroid_distances(distances.argmin(axis=1))
        return distances.min(axis=1).sum()

    distances = compute_centroid_distances(labels - 1)
    assert (distances.argmin(axis=1) == labels - 1).mean() >= 0.99
    cost = distances[np.arange(len(labels)), labels - 1].sum()
    assert cost <= 1.05 * min(map(compute_kmeans_cost, range(5)))


def assert_near_neighbours(actual, symbols, returns, tolerance):
    corr = np.corrcoef(returns)
    index = {symbol: i for i, symbol in enumerate(symbols)}
    np.fill_diagonal(corr, -2)
    k = min(5, len(symbols) - 1)
    by_symbol = tables.group_rows(
        tables.sort_rows(actual, "-correlation neighbour"), "symbol"
    )
    assert sorted(by_symbol) == sorted((symbol,) for symbol in symbols)
    for (symbol,), rows in by_symbol.items():
        assert [row["place"] for row in rows] == list(range(1, k + 1))
        exact = {
            row["neighbour"]: corr[index[symbol], index[row["neighbour"]]]
            for row in rows
        }
        assert [row["correlation"] for row in rows] == pytest.approx(
            list(exact.values()), abs=1e-9
        )
    top_k_mean = np.sort(corr)[:, -k:].mean()
    assert np.mean([row["correlation"] for row in actual]) >= top_k_mean - tolerance
    cutoffs = np.sort(corr)[:, -k] - 1e-9
    assert (
        np.mean([row["correlation"] >= cutoffs[index[row["symbol"]]] for row in actual])
        >= 0.9
    )


def test_similar_symbols_on_edge_case_bars(spark, market):
    days = sorted({bar["bar_date"] for bar in tables.bars(market)})[-101:]
    returns = {}
    for history in tables.group_by_symbol(tables.bars(market)):
        closes = np.array(
            [bar["close_price"] or 0 for bar in history if bar["bar_date"] in days]
        )
        if (closes > 0).sum() == len(days) and np.ptp(closes[1:] / closes[:-1]):
            returns[history[0]["symbol"]] = closes[1:] / closes[:-1] - 1
    actual = rows_of(research.similar_symbols(spark, market))
    assert_near_neighbours(actual, list(returns), list(returns.values()), 1e-9)


@pytest.mark.parametrize("sector_strength", [0, 0.8], ids=["pure noise", "sectors"])
def test_nearest_neighbours_with_many_duplicate_vectors(frame, sector_strength):
    rng = np.random.default_rng(0)
    sector_returns = rng.normal(size=(12, 100))[rng.integers(12, size=900)]
    returns = sector_strength * sector_returns + rng.normal(size=(900, 100))
    returns[:300] = returns[0]
    centred = returns - returns.mean(axis=1, keepdims=True)
    unit_vectors = centred / np.linalg.norm(centred, axis=1, keepdims=True)
    symbols = [f"S{n}" for n in range(900)]
    vectors = frame(
        "symbol string, vector array<double>", zip(symbols, unit_vectors, strict=True)
    )
    actual = rows_of(similarity.find_nearest_neighbours(vectors, tile_rows=40))
    assert_near_neighbours(actual, symbols, returns, 0.03)


@pytest.mark.parametrize("size", [1500, 6000])
def test_nearest_neighbours_meet_tolerance_across_input_sizes(frame, size):
    returns = np.random.default_rng(size).normal(size=(size, 100))
    centred = returns - returns.mean(axis=1, keepdims=True)
    unit_vectors = centred / np.linalg.norm(centred, axis=1, keepdims=True)
    symbols = [f"S{n}" for n in range(size)]
    vectors = frame(
        "symbol string, vector array<double>", zip(symbols, unit_vectors, strict=True)
    )
    assert_near_neighbours(
        rows_of(similarity.find_nearest_neighbours(vectors)), symbols, returns, 0.03
    )


def reference_backtest(history, preset, periods):
    """Return one symbol's buy count and its strategy and buy-and-hold returns per period."""
    returns = np.zeros(3)
    benchmark = np.zeros(3)
    buys = 0
    is_long = False
    price = None
    for end, bar in enumerate(history, 1):
        if not tables.above(bar["close_price"], 0):
            continue
        change = 100 * (bar["close_price"] / price - 1) if price else 0
        price = bar["close_price"]
        benchmark[periods[bar["bar_date"]]] += change
        returns[periods[bar["bar_date"]]] += change * is_long
        lookback = history[:end][-101:]
        close = tables.exact(price)
        row = scan.score_latest_bar(
            lookback, preset, "breakout_l breakout_ml breakout_mh"
        )
        stop_price = scan.IndicatorSeries(lookback, preset).breakout_l(
            len(lookback) - 2
        )
        channel_low, channel_mid_low = tables.values(row, "breakout_l breakout_ml")
        in_low_zone = tables.above(close, channel_low) and tables.above(
            channel_mid_low, close
        )
        in_buy_zone = in_low_zone or tables.above(close, row["breakout_mh"])
        if row["signal_label"] == "Exit" or tables.above(stop_price, close):
            is_long = False
        elif (
            end >= 21
            and row["eligible"]
            and row["signal_label"] == "Entry"
            and in_buy_zone
        ):
            buys, is_long = buys + (not is_long), True
    return buys, returns, benchmark


def test_preset_search_scores_match_reference_backtest(spark, market):
    trials = tables.sort_rows(
        rows_of(research.full_preset_search(spark, market)), "place"
    )
    existing_presets = {row["preset"] for row in trials if not row["is_new"]}
    assert existing_presets == {preset["preset"] for preset in tables.presets(market)}
    for parameter in (*THRESHOLD_COLUMNS, *LENGTH_COLUMNS):
        assert len({row[parameter] for row in trials if row["is_new"]}) > 1

    days = sorted({bar["bar_date"] for bar in tables.bars(market)})
    periods = {
        d: (n > len(days) / 2) + (n > len(days) * 0.75) for n, d in enumerate(days, 1)
    }
    for trial in trials[:3]:
        results = [
            reference_backtest(h, trial, periods)
            for h in tables.group_by_symbol(tables.bars(market))
        ]
        buys, returns, benchmark = (
            np.mean(part, axis=0) for part in zip(*results, strict=True)
        )
        assert trial["buys"] == pytest.approx(buys * len(results))
        for metric, expected in {
            "return": returns,
            "edge": returns - benchmark,
        }.items():
            actual = [trial[f"{period}_{metric}_pct"] for period in search.PERIOD_ENDS]
            assert actual == pytest.approx(list(expected), abs=1e-5)


def test_preset_search_finds_synthetic_edge_without_test_period_leakage(frame):
    # Synthetic prices follow long sine waves, so trend following beats buy-and-hold.
    rng, rows = np.random.default_rng(1), []
    for symbol, n in product(range(4), range(480)):
        close = round(
            40 + 12 * np.sin(2 * np.pi * n / 120 + symbol) + rng.normal(0, 0.3), 2
        )
        day = date(2022, 1, 1) + timedelta(days=n)
        rows.append((f"W{symbol}", day, close, close + 0.5, close - 0.5, close, 10**6))
    idle = Preset("idle", 1e12, 0, 1, 5, 20, 20, 10, 9, 3)
    bars = frame(f"symbol string, bar_date date, {OHLCV_SCHEMA}", rows)
    trials = search.search_presets(bars, [idle])
    proposed = rows_of(trials.filter("proposed"))
    assert len(proposed) == 5
    assert all(row["min_value"] < 1e12 and row["test_edge_pct"] > 5 for row in proposed)
    assert trials.selectExpr("max(generation)").first()[0] > 2

    test_start = date(2022, 1, 1) + timedelta(days=360)
    perturbed = [
        row if row[1] < test_start else (*row[:2], 1, 1, 1, 1, 1) for row in rows
    ]
    rerun = search.search_presets(frame(bars.schema.toDDL(), perturbed), [idle]).filter(
        "proposed"
    )
    assert {row.preset for row in rerun.collect()} == {
        row["preset"] for row in proposed
    }
