"""Test near-duplicate groups against an all-pairs reference, and sketches against theory."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import expr

from barsieve.llm import hyperminhash, near_dedup, tiles
from barsieve.llm.batches import sizes_to_offsets
from barsieve.llm.components import connected_components
from barsieve.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from barsieve.llm.tiles import SimilarityConfig
from barsieve.operators import joins
from tests.llm.made_up_text import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    lower_split,
    generate_text,
    words,
)


def reference_near_dedup(rows, threshold_pct):
    shingles = {}
    for doc_id, text in rows:
        tokens = lower_split(text)
        shingles[doc_id] = {
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
        }
    labels = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if labels[a] != labels[b] and (n_shared := len(shingles[a] & shingles[b])):
            if 100 * n_shared >= threshold_pct * (
                len(shingles[a]) + len(shingles[b]) - n_shared
            ):
                low, high = sorted((labels[a], labels[b]))
                labels = {
                    doc_id: low if label == high else label
                    for doc_id, label in labels.items()
                }
    return [
        (doc_id, len(shingles[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in shingles
    ]


def apply_random_edits(tokens, rng, n_edits):
    tokens = list(tokens)
    for position in rng.sample(range(len(tokens)), n_edits):
        tokens[position] = f"edit{rng.getrandbits(30)}"
    return tokens


def build_sketches(hash_sets):
    flat_hashes = np.concatenate([np.sort(hashes) for hashes in hash_sets])
    return hyperminhash.compute_sketches(
        hyperminhash.ShingleSets(
            flat_hashes, sizes_to_offsets(list(map(len, hash_sets)))
        )
    )


def make_random_sketch_pairs(n_shared, n_unique, n_pairs):
    hashes = np.random.default_rng(n_shared).integers(
        0, 2**64, (n_pairs, n_shared + 2 * n_unique), "u8"
    )
    return build_sketches(hashes[:, :-n_unique]), build_sketches(hashes[:, n_unique:])


def test_register_encodes_leading_zeros_and_mantissa():
    value = 0b0001_1010_0000_0011 << 40
    registers = build_sketches(
        [np.array([7 << 56 | value, 7 << 56 | 1 << 55], np.uint64)]
    )[0]
    assert (np.flatnonzero(registers).tolist(), registers[7]) == (
        [7],
        (3 + 1) << 10 | 0b1010000000,
    )


def test_jaccard_estimate_corrects_for_expected_collisions():
    a, b = make_random_sketch_pairs(0, 1500, 3000)
    sizes = np.full(3000, 1500)
    expected = hyperminhash.expected_collisions(sizes, sizes).sum()
    assert ((a == b) & (a != 0)).sum() == pytest.approx(expected, rel=0.25)
    estimates, _ = hyperminhash.estimate_jaccard(
        *make_random_sketch_pairs(1000, 500, 300), sizes[0], sizes[0]
    )
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)


@pytest.mark.parametrize("own", [3, 15, 150])
def test_pairs_at_threshold_pass_lsh_banding_and_estimate_filter(own):
    a, b = make_random_sketch_pairs(34 * own // 3, own, 2000)
    band_width = hyperminhash.choose_band_width(0.85, 1e-5)
    set_size = 37 * own // 3
    assert (
        (
            hyperminhash.compute_band_keys(a, band_width)
            == hyperminhash.compute_band_keys(b, band_width)
        )
        .any(axis=1)
        .all()
    )
    estimates = hyperminhash.estimate_jaccard(a, b, set_size, set_size)
    assert hyperminhash.may_reach_threshold(*estimates, 0.85, 1e-5).all()


@pytest.mark.parametrize(
    ("percent", "block", "crowd"),
    [(85, 1 << 19, 256), (80, 20_000, 256), (85, 20_000, 0)],
)
def test_duplicate_groups_match_all_pairs_reference(docs, percent, block, crowd):
    rng, texts = random.Random(percent), []
    texts += [
        apply_random_edits(words(1, 120), rng, rng.randrange(5)) for _ in range(150)
    ]
    for _ in range(25):
        texts.append(
            apply_random_edits(texts[-1] if len(texts) > 150 else words(2, 100), rng, 1)
        )
    texts += [words(3, 100) + words(100 + n, rng.randrange(5, 40)) for n in range(60)]
    texts += [
        words(4, 4 + size) for size in (100, percent, percent * percent // 100 - 1)
    ]
    texts += [
        words(5, 20_000),
        apply_random_edits(words(5, 20_000), rng, 200),
        words(5, 10_000),
    ]
    texts += [words(6, size) for size in range(1, 14)] + [["ONE"], ["école"], ["École"]]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    config = SimilarityConfig(percent / 100, block_shingles=block, crowd=crowd)
    result_df = find_near_duplicates(docs(rows), config)
    assert sorted(result_df.drop("row_key").collect()) == reference_near_dedup(
        rows, percent
    )


def test_candidates_sharing_a_passage_are_pruned_to_true_duplicates(docs, monkeypatch):
    rows = [
        (n, f"{generate_text(0, 150)} {generate_text(n, 45)}") for n in range(1, 400)
    ]
    rows.append((400, f"{rows[-1][1]} and more"))
    candidate_counts = []
    original_confirmed_links = near_dedup.confirmed_links

    def spy_confirmed_links(members_df, *args):
        candidate_counts.append(members_df.select("node").distinct().count())
        return original_confirmed_links(members_df, *args)

    monkeypatch.setattr(near_dedup, "confirmed_links", spy_confirmed_links)
    dropped_df = find_near_duplicates(docs(rows)).filter("NOT kept")
    assert dropped_df.select("doc_id", "component_id").collect() == [(400, 399)]
    assert candidate_counts[0] > 300 and candidate_counts[1] <= 2


def make_templated_pages(count):
    """Yield synthetic 400-word pages that differ in ten fields, each drawn from 50 values."""
    rng, template = random.Random(0), words(1, 400)
    for doc_id in range(count):
        fields = {
            position: f"field{position}={rng.randrange(50)}"
            for position in range(20, 400, 40)
        }
        yield doc_id, " ".join(
            fields.get(position, word) for position, word in enumerate(template)
        )


@pytest.mark.parametrize("percent", [85, 80])
def test_templated_texts_produce_few_candidate_pairs_and_exact_comparisons(
    docs, monkeypatch, percent
):
    rows, candidate_counts, verified_counts = list(make_templated_pages(700)), [], []
    rows += [(1000 + n, " ".join(text.split()[n:])) for n, text in rows[:70]]
    original_seats = tiles._seats
    original_per_tile = tiles._per_tile

    def count_candidate_pairs(members_df, *args):
        pairs_df = members_df.groupBy("bucket").agg(
            expr("count(*) * count_if(probe) AS pairs")
        )
        candidate_counts.append(pairs_df.selectExpr("sum(pairs)").first()[0])
        return original_seats(members_df, *args)

    def count_verified_pairs(assignments_df, *args):
        if "partners" in assignments_df.columns:
            verified_counts.append(
                assignments_df.selectExpr("sum(size(partners))").first()[0]
            )
        return original_per_tile(assignments_df, *args)

    monkeypatch.setattr(tiles, "_seats", count_candidate_pairs)
    monkeypatch.setattr(tiles, "_per_tile", count_verified_pairs)
    result_df = find_near_duplicates(
        docs(rows), SimilarityConfig(percent / 100, crowd=20)
    ).drop("row_key")
    assert sorted(result_df.collect()) == reference_near_dedup(rows, percent)
    assert sum(candidate_counts) < len(rows) ** 2 / 3
    # A truncated copy is paired with its original once for each of the ten fields.
    assert verified_counts[0] < 50 * len(rows) and verified_counts[1] < 700 + 70 * 10


@pytest.mark.parametrize("broadcast_rows", [1000, 0], ids=["broadcast", "shuffled"])
def test_deduplicates_repeated_rows_and_null_ids(docs, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    expected = [(7, text), (None, other_text), (8, None), (9, None), (7, "same id")]
    docs_df = docs(
        [*expected, (7, text), (None, f"{text} x"), (None, other_text)],
        clash="node row_key kept",
    )
    actual = drop_near_duplicates(docs_df).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (*row, *["extra"] * 3) for row in expected
    )


def test_empty_input_returns_no_rows(docs):
    assert drop_near_duplicates(docs([])).collect() == []


def test_handles_skewed_group_without_broadcast(docs, monkeypatch, configure):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(0)
    texts = [
        apply_random_edits(words(1, 120), rng, rng.randrange(5)) for _ in range(100)
    ]
    texts += [
        apply_random_edits(words(2 + n // 2, 120), rng, n % 3) for n in range(200)
    ]
    rows = list(enumerate(map(" ".join, rng.sample(texts, len(texts)))))
    result_df = find_near_duplicates(
        docs(rows), SimilarityConfig(block_shingles=20_000)
    )
    assert sorted(result_df.drop("row_key").collect()) == reference_near_dedup(rows, 80)


def test_connected_components_on_long_path_star_and_degenerate_edges(frame):
    path = random.Random(0).sample(range(200), 200)
    leaves = range(500, 900)
    edges = [
        *zip(path, path[1:]),
        *((999, n) for n in leaves),
        (5, 5),
        (None, 1),
        (500, 999),
    ]
    actual = connected_components(frame("a long, b long", edges)).collect()
    assert sorted(actual) == [(n, 0) for n in range(200)] + [
        (n, 500) for n in (*leaves, 999)
    ]
