"""Test grammar-based run detection against a brute-force search of every period and position."""

import hashlib
import random
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from barsieve.llm.batches import sizes_to_offsets
from barsieve.llm.periodic_runs import find_periodic_runs, summarize_runs
from barsieve.llm.repair import build_grammar
from tests.llm.made_up_text import to_sorted_tuples, make_edge_case_rows, split, words


def reference_periodic_runs(text, min_words=6, min_repeats=4):
    """Return the (start, length, period) of each run and the collapsed text."""
    period_by_span, tokens = {}, split(text)
    codes = np.unique(np.array(tokens, object), return_inverse=True)[1]
    for period in range(1, len(tokens) // min_repeats + 1):
        matches = np.concatenate([[False], codes[:-period] == codes[period:], [False]])
        start, stop = np.flatnonzero(matches[1:] != matches[:-1]).reshape(-1, 2).T
        length = stop - start + period
        for i in np.flatnonzero(length >= max(min_words, min_repeats * period)):
            period_by_span.setdefault((int(start[i]), int(length[i])), period)
    runs = sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )
    dropped = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    return runs, " ".join(token for n, token in enumerate(tokens) if n not in dropped)


def summary(doc_id, text):
    runs, collapsed = reference_periodic_runs(text)
    start, length, period = max(runs, key=lambda run: run[1], default=(None,) * 3)
    serialized = "".join(f"{run[0]},{run[1]},{run[2]}\n" for run in runs), collapsed
    digests = (hashlib.sha256(value.encode()).hexdigest() for value in serialized)
    return (
        doc_id,
        len(runs),
        start,
        length,
        period,
        length and 1000 * length // period,
        *digests,
    )


def make_nested_repeats(rng, depth):
    """Generate a word list of nested repeats, with random truncation and corruption."""
    if depth == 0:
        return rng.choices("abc"[: rng.randint(1, 3)], k=rng.randint(1, 3))
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in make_nested_repeats(rng, depth - 1)
    ]
    repeated = unit * rng.randint(1, 5) + unit[: rng.randrange(len(unit))]
    if rng.random() < 0.3:
        repeated[rng.randrange(len(repeated))] = "x"
    return repeated


def make_adversarial_texts():
    rng, fibonacci = random.Random(0), ["a", "ab"]
    while len(fibonacci[-1]) < 600:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    thue_morse = ["ab"[n.bit_count() % 2] for n in range(1024)]
    growing_prefixes = [word for n in range(40) for word in words(0, n)]
    fixed_cases = [
        fibonacci[-1],
        thue_morse,
        thue_morse * 4,
        growing_prefixes,
        "a" * 5,
        "a" * 6,
        "a" * 3000,
    ]
    return [
        " ".join(text)
        for text in (
            *fixed_cases,
            *(make_nested_repeats(rng, n % 4) for n in range(1500)),
        )
    ]


@pytest.mark.parametrize("limits", [(6, 4), (2, 2), (9, 3)])
def test_finds_and_collapses_all_runs(docs, limits):
    actual = find_periodic_runs(
        docs(enumerate(make_adversarial_texts())), *limits
    ).collect()
    assert (
        len(actual) == len(make_adversarial_texts())
        and max(len(row.runs) for row in actual) > 20
    )
    for row in actual:
        assert (row.runs, row.collapsed) == reference_periodic_runs(
            row.text, *limits
        ), row.text


def test_nested_runs_match_hand_computed_values(docs):
    row = find_periodic_runs(
        docs([(1, "go " + "ha ha\nha  ha ha ha no " * 4 + "end")])
    ).first()
    assert row.runs == [(1, 6, 1), (1, 28, 7), (8, 6, 1), (15, 6, 1), (22, 6, 1)]
    assert row.collapsed == "go ha no end"


def test_supports_text_derived_from_higher_order_function(docs):
    doubled = expr(
        "array_join(transform(split(text, ' '), word -> word || ' ' || word), ' ')"
    )
    runs_df = find_periodic_runs(
        docs([(1, "a a a")]).repartition(2).withColumn("text", doubled)
    )
    assert summarize_runs(runs_df).collect() == [summary(1, "a a a a a a")]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=60), max_size=4))
def test_rule_expands_to_same_items_at_every_occurrence(sequences):
    items = np.array(sum(sequences, []), int)
    offsets = sizes_to_offsets(list(map(len, sequences)))
    grammar, nodes = build_grammar(items, offsets), set()
    for rule, size in enumerate(grammar.size):
        positions = grammar.places[grammar.offsets[rule] : grammar.offsets[rule + 1]]
        assert len({tuple(items[pos : pos + size]) for pos in positions}) == 1
        nodes |= {(pos, pos + size) for pos in positions}
    assert len(nodes) == len(items) - len(sequences)
    assert all(
        stop - start == 1 or (start, stop) in nodes for start, stop in pairwise(offsets)
    )


def test_long_periodic_input_has_small_grammar():
    items = np.tile(np.arange(10), 10_000)
    assert len(build_grammar(items, np.array([0, len(items)])).size) < 50


def test_handles_edge_case_rows_and_very_long_period(docs):
    rows = [*make_edge_case_rows(), (60, " ".join(words(60, 9000) * 4))]
    rows += [(61, "a b " * 4), (62, "a b " * 3 + "a")]
    runs_df = find_periodic_runs(docs(rows, clash="found runs collapsed"))
    assert runs_df.select("found").distinct().collect() == [("extra",)]
    assert to_sorted_tuples(summarize_runs(runs_df).collect()) == to_sorted_tuples(
        summary(*r) for r in rows
    )
    assert find_periodic_runs(docs([])).collect() == []
    assert find_periodic_runs(docs([(1, None)])).first()[2:] == ([], "")
