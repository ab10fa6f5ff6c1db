"""Test the GRU against a token-by-token reference and finite differences, and on held-out text."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from barsieve.llm import gru, lm_training
from barsieve.llm.lexicon import tokenize
from barsieve.llm.lm_scoring import score_documents, train_language_model
from tests.llm.made_up_text import (
    to_sorted_tuples,
    lower_split,
    make_edge_case_rows,
    generate_text,
    words,
)


@pytest.fixture
def weights():
    rng = np.random.default_rng(0)
    initial_weights = gru.initialize_weights(np.ones((3, 4)) / 12, 5, 0)
    return {
        name: rng.normal(0, 0.7, values.shape)
        for name, values in initial_weights.items()
    }


def reference_score(weights, symbols):
    def log_softmax(logits):
        return logits - np.log(np.exp(logits).sum())

    state = np.zeros(len(weights["embedding"]))
    total = 0.0
    for previous, symbol in zip([gru.END, *symbols], symbols):
        inputs = np.append(weights["embedding"][:, previous], 1)
        update, reset = np.split(
            1 / (1 + np.exp(-weights["gates"] @ np.append(state, inputs))), 2
        )
        candidate = np.tanh(weights["candidate"] @ np.append(inputs, reset * state))
        state = update * state + (1 - update) * candidate
        class_id, member_id = divmod(symbol, weights["member"].shape[1])
        total += log_softmax(weights["class"] @ np.append(state, 1))[class_id]
        total += log_softmax(weights["member"][class_id] @ np.append(state, 1))[
            member_id
        ]
    return total


def test_hidden_state_carries_across_windows_and_resets_between_texts(weights):
    rng = np.random.default_rng(1)
    texts = [[*rng.integers(1, 12, size), gru.END] for size in (0, 150, *range(100))]
    actual = gru.log_likelihoods(
        weights, np.concatenate(texts), np.array(list(map(len, texts)))
    )
    assert actual == pytest.approx(
        [reference_score(weights, text) for text in texts], rel=1e-6
    )


def test_gradients_match_finite_differences(weights):
    rng = np.random.default_rng(2)
    inputs = rng.integers(0, 12, (6, 4))
    targets = rng.integers(-1, 12, (6, 4))
    state = rng.normal(size=(5, 4))

    def forward(params):
        recurrence = gru.Recurrence(params, inputs, state)
        return recurrence, gru.Prediction(params, recurrence.states, targets)

    recurrence, prediction = forward(weights)
    gradients, state_gradients = prediction.gradients()
    gradients |= recurrence.gradients(state_gradients)
    for name, values in weights.items():
        step = 1e-6 * rng.normal(size=values.shape)
        perturbed = (weights | {name: values + sign * step} for sign in (-1, 1))
        log_prob_minus, log_prob_plus = (
            forward(params)[1].log_probability for params in perturbed
        )
        assert (log_prob_minus - log_prob_plus).sum() / 2 == pytest.approx(
            (gradients[name] * step).sum(), rel=1e-5
        )


def test_counts_and_full_text_scores_match_reference_on_edge_cases(docs):
    training_rows = make_edge_case_rows()[::2] + make_edge_case_rows()[-4:-2]
    model = train_language_model(docs(training_rows), hidden=4, classes=4, members=5)
    counts = Counter(
        token for _, text in training_rows for token in [*lower_split(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    assert (model.lexicon.n_tokens, model.lexicon.n_distinct) == (
        counts.total(),
        len(counts),
    )

    # Within each symbol, the probabilities of its words and of one unseen word per suffix sum to 1.
    symbols = model.lexicon.read(tokenize(pa.array([" ".join(filter(None, counts))])))
    smoothed_counts = [counts[word] + 0.1 for word in [*filter(None, counts), None]]
    unseen_mass = model.lexicon.mass - np.bincount(symbols, smoothed_counts, 20)
    assert sorted(unseen_mass) == pytest.approx([0] * 10 + [0.1] * 10, abs=1e-6)

    scored_df = score_documents(
        docs(make_edge_case_rows(), clash="row score scores n"), model, local_words=300
    )
    rows = scored_df.select(
        "doc_id", "n_tokens", "n_known", "unigram_score", "score"
    ).collect()
    assert scored_df.select("row", "scores", "n").distinct().collect() == [
        ("extra",) * 3
    ]
    expected = []
    for doc_id, text in make_edge_case_rows():
        token_counts = np.array([counts[token] for token in [*lower_split(text), None]])
        symbols = model.lexicon.read(tokenize(pa.array([text], pa.string())))
        within_symbol_score = np.log10(
            (token_counts + 0.1) / model.lexicon.mass[symbols]
        ).sum()
        score = (
            reference_score(model.weights, symbols) / math.log(10) + within_symbol_score
        )
        unigram_score = np.log10((token_counts + 0.1) / smoothed_total).sum()
        expected.append(
            (
                doc_id,
                len(token_counts),
                int((token_counts > 0).sum()),
                unigram_score,
                score,
            )
        )
    for row, expected_row in zip(
        to_sorted_tuples(rows), to_sorted_tuples(expected), strict=True
    ):
        assert row[:3] == expected_row[:3] and row[3:] == pytest.approx(
            expected_row[3:], rel=1e-5
        )


def test_learned_word_order_generalizes_to_held_out_texts(docs):
    # A synthetic language in which each word has only two possible successors.
    rng = random.Random(0)
    vocabulary = sorted(set(words(0, 40)))

    def generate_sentence():
        indices = np.cumsum([rng.randrange(40), *rng.choices([1, 7], k=99)])
        return [vocabulary[index % len(vocabulary)] for index in indices]

    train_df = docs([(n, " ".join(generate_sentence())) for n in range(800)])
    model = train_language_model(train_df, classes=10, members=10)
    texts = [text := generate_sentence(), rng.sample(text, len(text))]
    held_out_df = docs([(n, " ".join(text)) for n, text in enumerate(texts)])
    original, shuffled = score_documents(held_out_df, model).sort("doc_id").collect()
    assert original.unigram_score == pytest.approx(shuffled.unigram_score)
    assert shuffled.score < original.unigram_score < 2 * original.score


def test_model_trained_on_empty_corpus_can_score(docs):
    model = train_language_model(docs([]))
    row = score_documents(docs([(1, "a b")]), model).first()
    assert (row.n_tokens, row.n_known, row.unigram_score) == (3, 0, pytest.approx(0))
    assert -20 < row.score < 0
    assert score_documents(docs([]), model).collect() == []


def test_schedule_doubles_batch_size_and_covers_corpus():
    for n_tokens in (10**6, 10**8, 10**13):
        stages = lm_training.build_training_schedule(n_tokens)
        batch_sizes = [stage.shards * stage.lanes for stage in stages]
        assert sum(
            batch_sizes
        ) * lm_training.UPDATES_PER_SHARD * gru.WINDOW == pytest.approx(
            n_tokens, rel=0.02
        )
        assert batch_sizes[2:] == pytest.approx(
            [2 * size for size in batch_sizes[1:-1]], rel=0.1
        )
        assert max(stage.lanes for stage in stages) <= gru.MOST_LANES


def test_model_is_independent_of_partitioning(docs, configure, monkeypatch):
    monkeypatch.setattr(gru, "MOST_LANES", 16)
    train_df = docs([(n, generate_text(n, 150)) for n in range(2000)])
    held_out_df = docs([(n, generate_text(n, 150)) for n in range(2000, 2030)])
    assert lm_training.build_training_schedule(2000 * 151)[-1].shards == 4

    def compute_per_token_scores(n_partitions):
        configure("spark.sql.shuffle.partitions", str(n_partitions // 2))
        model = train_language_model(
            train_df.repartition(n_partitions), hidden=8, classes=8, members=8
        )
        scored_rows = score_documents(held_out_df, model).sort("doc_id").collect()
        return [row.score / row.n_tokens for row in scored_rows]

    assert compute_per_token_scores(4) == pytest.approx(
        compute_per_token_scores(64), abs=1e-3
    )
