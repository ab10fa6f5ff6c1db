"""Test text statistics against plain Python counts, and learned rules against held-out labels."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from barsieve.llm import text_statistics
from barsieve.llm.decision_list import Condition, Rule, first_matching_rule, learn_rules
from barsieve.llm.quality import filter_quality, evaluate_quality, learn_quality_rules
from tests.llm.made_up_text import (
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
    split,
    words,
)

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def counted(text):
    tokens = split(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split(line)]
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aé#  \n\t", max_size=40), min_size=1, max_size=5))
def test_counts_do_not_leak_between_adjacent_texts(texts):
    actual = text_statistics._compute_text_counts(
        pa.array(texts, pa.string())
    ).to_pylist()
    assert [tuple(row[name] for name in BASE_METRICS) for row in actual] == list(
        map(counted, texts)
    )


def test_edge_case_rows_are_evaluated_independently(docs):
    evaluated_df = evaluate_quality(
        docs(make_edge_case_rows(), clash="n_words KEPT row a.b"), []
    )
    expected = []
    for doc_id, text in make_edge_case_rows():
        n_words, *_, n_repeat_words = counts = counted(text)
        failed = n_words < 50 or 2 * n_repeat_words > n_words
        expected.append((doc_id, *counts, failed, not failed, "extra"))
    actual = evaluated_df.select(
        "doc_id", *BASE_METRICS, "base_failed", "kept", "`a.b`"
    ).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_sequential_covering_recovers_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(0)

    def generate_examples():
        features = dict(zip("xyz", rng.random((3, 4000)), strict=True))
        return features, (features["x"] > 0.7) & (features["y"] <= 0.4) | (
            features["z"] > 0.9
        )

    features, labels = generate_examples()
    rules = learn_rules(features, labels ^ (rng.random(4000) < 0.05))
    test_features, test_labels = generate_examples()
    assert (
        np.mean(
            np.any([rule.holds(test_features) for rule in rules], axis=0) == test_labels
        )
        > 0.98
    )
    assert len(rules) <= 3 and max(len(rule.conditions) for rule in rules) <= 3


def test_noise_and_constant_features_yield_no_rules():
    rng = np.random.default_rng(0)
    labels = rng.random(500) < 0.3
    assert learn_rules({"noise": rng.random(500), "tied": np.ones(500)}, labels) == []
    assert learn_rules({"x": rng.random(9)}, np.ones(9, bool)) == []


def test_returns_name_of_first_matching_rule(spark):
    narrow_rule = Rule((Condition("x", True, 1), Condition("x", False, 2)))
    rules = [narrow_rule, Rule((Condition("x", True, 0),))]
    rule_names = (
        spark.range(3).select(first_matching_rule(rules, {"x": col("id")})).collect()
    )
    assert rule_names == [(None,), ("x > 0",), ("x > 1 and x <= 2",)]


def test_learned_rules_reject_unlabelled_junk_and_keep_clean_text(docs, frame):
    # Synthetic junk: all-caps text, symbol-heavy text and numeric tables.
    corruptions = {
        0: str.upper,
        1: "{}###".format,
        2: lambda word: str(int.from_bytes(word.encode())),
    }
    rows = [
        (n, " ".join(map(corruptions.get(n % 10, str), words(n, 60 + n))))
        for n in range(300)
    ]
    labels = [(n, int(n % 10 > 2)) for n in range(200)] + [
        (None, 0),
        (5, None),
        (999, 0),
        (0, 0),
    ]
    corpus = docs(rows, clash="row rule poor quality")
    rules = learn_quality_rules(
        corpus, frame("doc_id long, quality int", labels), max_examples=180
    )
    filtered_df = filter_quality(corpus, rules)
    assert filtered_df.columns == corpus.columns
    actual_ids = {row.doc_id for row in filtered_df.collect()}
    clean_ids = {n for n in range(300) if n % 10 > 2}
    assert actual_ids <= clean_ids and len(actual_ids) >= 0.98 * len(clean_ids)


def test_empty_tables_yield_no_rules_or_rows(docs, frame):
    empty_labels = frame("doc_id long, quality int", [])
    assert learn_quality_rules(docs([(1, generate_text(1, 60))]), empty_labels) == []
    assert (
        evaluate_quality(
            docs([]), learn_quality_rules(docs([]), empty_labels)
        ).collect()
        == []
    )
