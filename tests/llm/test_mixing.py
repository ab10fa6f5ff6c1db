"""Test source mixing: per-source targets, exact budgets and seeded sampling."""

import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barsieve.llm.frames import checkpoint_table
from barsieve.llm.mixing import (
    assign_round_robin_weights,
    fit_budget,
    mix_sources,
    plan_mix,
    compute_source_targets,
)
from tests.llm.made_up_text import to_sorted_tuples, make_edge_case_rows, split

DOCS_SCHEMA = "doc_id long, text string, source string"


@pytest.fixture
def targets(frame):
    """Return a function that maps each source name to its target, capped at two epochs."""

    def compute_targets(sizes, weights, budget):
        rows = [(name, size, weights.get(name)) for name, size in sizes.items()]
        sources_df = frame("source string, source_size long, weight double", rows)
        return {
            row.source: row.target
            for row in compute_source_targets(sources_df, budget, 2).collect()
        }

    return compute_targets


def reference_targets(sizes, weights, budget):
    """Compute targets with exact fractions, allocating in the order sources reach their cap."""
    allocations = {}
    remaining_weight = sum(weights.values())
    for name in sorted(sizes, key=lambda name: Fraction(sizes[name], weights[name])):
        allocations[name] = min(
            budget * weights[name] / remaining_weight, 2 * sizes[name]
        )
        budget = budget - allocations[name]
        remaining_weight = remaining_weight - weights[name]
    return {name: float(target) for name, target in allocations.items()}


def test_redistributes_excess_until_no_target_exceeds_cap(targets):
    sizes = {"a": 10, "b": 40, None: 1000, "d": 5}
    weights = {"a": 3, "b": 1, None: 2}
    assert targets(sizes, weights, Fraction(300)) == {
        "a": 20,
        "b": 80,
        None: 200,
        "d": 0,
    }
    assert sum(targets(sizes, weights, Fraction(9999)).values()) == 2100
    degenerate_weights = {"a": -1, "b": float("nan"), None: 0.1, "d": 0}
    assert targets(sizes, degenerate_weights, Fraction(300)) == {
        "a": 0,
        "b": 0,
        None: 300,
        "d": 0,
    }


def test_many_sources_get_exact_targets_without_collecting_to_driver(
    frame, monkeypatch
):
    rng = random.Random(0)
    names = [
        *sorted(["", "\uffff", "\U00010000", *(f"host{n}" for n in range(600))]),
        None,
    ]
    sizes = {name: int(rng.lognormvariate(2, 1.5)) for name in names}
    docs_df = frame(
        DOCS_SCHEMA,
        [(0, "w " * sizes[name], name) for name in rng.sample(names, len(names))],
    )
    original_collect = type(docs_df).collect
    collected_counts = []

    def spy_collect(df):
        collected_counts.append(len(rows := original_collect(df)))
        return rows

    monkeypatch.setattr(type(docs_df), "collect", spy_collect)
    plan_df = plan_mix(
        docs_df, assign_round_robin_weights(docs_df, (3, 1, 2)), budget_share=1.5
    )
    assert max(collected_counts) == 1
    weights = dict(zip(names, cycle((3, 1, 2))))
    budget = Fraction(3, 2) * sum(sizes.values())
    assert dict(plan_df.select("source", "target").collect()) == reference_targets(
        sizes, weights, budget
    )


def test_weights_table_allows_duplicate_and_unknown_sources(frame):
    docs_df = frame(
        DOCS_SCHEMA, [(n, "w", source) for n in range(10) for source in ("a", None)]
    )
    weights_df = frame(
        "source string, weight int", [("a", 1), ("a", 3), (None, 1), ("absent", 9)]
    )
    mixed_rows = mix_sources(docs_df, weights_df).collect()
    assert Counter(row.source for row in mixed_rows) == {"a": 15, None: 5}


@settings(deadline=None, database=None, max_examples=5000)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 12), min_size=1, max_size=5),
    st.data(),
)
def test_fit_budget_finds_closest_subset_sum(histogram, data):
    lengths, counts = np.array(sorted(histogram.items())).T
    budget, subset_sums = data.draw(st.integers(0, int(lengths @ counts))), {0}
    for length in np.repeat(lengths, counts):
        subset_sums |= {total + length for total in subset_sums}
    selected_counts = fit_budget(lengths, counts, budget)
    assert ((selected_counts >= 0) & (selected_counts <= counts)).all()
    assert abs(lengths @ selected_counts - budget) == min(
        abs(total - budget) for total in subset_sums
    )


@pytest.mark.parametrize(
    ("histogram", "budget", "nearest"),
    [
        ({4: 1, 6: 1}, 3, 4),
        ({30: 1, 90: 1}, 75, 90),
        ({30: 1, 121: 1}, 75.6, 121),
        ({3001: 10_000, 3002: 10_000}, 27_009_000, 27_009_000),
        ({3001: 10**10, 3002: 10**10}, 10**13 + 1500, 10**13 + 1500),
        ({19_999: 10**6, 20_000: 10**6}, 10**10 + 777, 10**10 + 777),
        ({1: 1, 10: 10**9, 20: 10**9}, 10**10 + 4, 10**10 + 1),
    ],
)
def test_fit_budget_finds_nearest_total_on_edge_cases(histogram, budget, nearest):
    lengths, counts = np.array(list(histogram.items())).T
    assert {
        lengths @ fit_budget(lengths, counts, budget, seed) for seed in range(5)
    } == {nearest}


def test_mixing_does_not_shuffle_texts(frame, capsys):
    docs_df = frame(DOCS_SCHEMA, [(n, "w " * (n % 9), "a") for n in range(200)])
    mix_sources(checkpoint_table(docs_df, "docs"), {"a": 1}, budget_share=0.5).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == plan.count("BroadcastExchange") > 0


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    lengths = np.arange(1, 5001)
    counts = np.full(5000, 10**6)
    selected_counts = fit_budget(lengths, counts, 3_141_592_653_589)
    assert lengths @ selected_counts == 3_141_592_653_589
    assert np.ptp(selected_counts) < 0.05 * selected_counts.mean()


def test_mix_meets_targets_regardless_of_partitioning(frame, configure):
    rng = random.Random(0)
    sizes = [7 if n % 3 == 0 else rng.randrange(90) for n in range(900)]
    rows = [
        (n, "w " * size, rng.choice(["a", "a", "b", None]))
        for n, size in enumerate(sizes)
    ]

    def collect_plan(seed):
        weights = {"a": 1, "b": 9, None: 2}
        return sorted(
            plan_mix(frame(DOCS_SCHEMA, rows), weights, 1.1, seed=seed).collect()
        )

    baseline = collect_plan(0)
    source_totals = Counter()
    for row in baseline:
        source_totals[row.source] += row.size * row.copies
    assert source_totals == {row.source: round(row.target) for row in baseline}
    copies = {(row.source, row.copies) for row in baseline}
    assert copies == {("a", 0), ("a", 1), ("b", 2), (None, 1), (None, 2)}
    configure("spark.sql.shuffle.partitions", "17")
    assert collect_plan(0) == baseline != collect_plan(1)


def test_mixing_preserves_edge_case_rows_and_extra_columns(frame):
    rows = [(*row, source) for row in make_edge_case_rows() for source in ("a", None)]
    rows += [(70, "a b", "twins")] * 4 + [
        (71, None, "wordless"),
        (72, "a", "unweighted"),
    ]
    docs_df = frame(DOCS_SCHEMA, rows).selectExpr(
        "*", "'x' AS size", "'y' AS row", "'z' AS plan"
    )
    mixed_df = mix_sources(
        docs_df, {"a": 1, None: 1, "twins": 1, "wordless": 1}, budget_share=5
    )
    weighted_rows = [(*row, "x", "y", "z") for row in rows[:-2]]
    assert to_sorted_tuples(mixed_df.collect()) == to_sorted_tuples(weighted_rows * 2)

    duplicate_rows = plan_mix(
        docs_df.filter("source = 'twins'"), {"twins": 1}, 0.75
    ).collect()
    assert sorted(row.copies for row in duplicate_rows) == [0, 1, 1, 1]
    assert all(
        row.size == len(split(row.text)) and row.plan == "z" for row in duplicate_rows
    )
    assert mix_sources(docs_df.limit(0), {}).collect() == []
