"""Test packing plans against bounds and exhaustive search, and the sequence round trip."""

import random
from collections import Counter, defaultdict
from functools import cache
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barsieve.llm.byte_level import ByteLevelEncoder
from barsieve.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from barsieve.llm.packing_plan import PackingPlan, build_linear_groups, plan_packing
from barsieve.llm.tokenizing import read_tokenizer_definition
from tests.llm.made_up_text import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    make_edge_case_rows,
    generate_text,
)


def reference_pieces(rows, tokenizer_file, capacity):
    """Return (doc_id, piece, start, length, ids) for each piece, using the tokenizers library."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece, stop in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(stop - capacity, 0)
            pieces.append(
                (doc_id, piece, start, stop - start, ids[start:stop].tobytes())
            )
    return pieces


def count_sequences(packed, capacity):
    """Return the sequence count, asserting that IDs and offsets are contiguous and none overflow."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


@cache
def fewest_sequences(sizes, capacity, free_space=0):
    if not sizes:
        return 0
    remainders = {
        size: sizes[:i] + sizes[i + 1 :]
        for i, size in enumerate(sizes)
        if size <= free_space
    }
    candidates = [
        fewest_sequences(rest, capacity, free_space - size)
        for size, rest in remainders.items()
    ]
    return min(
        candidates or [1 + fewest_sequences(sizes[1:], capacity, capacity - sizes[0])]
    )


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 25)),
    st.integers(0, 40),
    st.integers(1, 30),
)
def test_plan_places_each_piece_exactly_once(histogram, small_threshold, n_groups):
    plan = PackingPlan(
        np.array([histogram.get(n, 0) for n in range(41)]), small_threshold, n_groups
    )
    placed = [
        SimpleNamespace(
            length=slots.length,
            rank=slots.first_rank + i,
            sequence_id=slots.first_sequence + i // slots.per_sequence,
            offset=slots.first_offset + i % slots.per_sequence * slots.length,
        )
        for slots in plan.slots
        for i in range(slots.count)
    ]
    expected = [
        (length, rank) for length, count in histogram.items() for rank in range(count)
    ]
    assert sorted((piece.length, piece.rank) for piece in placed) == sorted(expected)
    assert count_sequences(placed, 40) == plan.n_sequences


def test_small_inputs_are_within_one_sequence_of_optimal():
    rng, excess = random.Random(0), Counter()
    for _ in range(150):
        sizes = tuple(sorted(rng.choices(range(3, 19), k=11)))
        plan = plan_packing(np.bincount(sizes, minlength=25), 256, (3, 4, 8))
        excess[plan.n_sequences - fewest_sequences(sizes, 24)] += 1
    assert set(excess) <= {0, 1} and excess[0] > 140


def test_configurations_beat_best_fit_decreasing_on_its_worst_case():
    # The classic worst case, where best-fit decreasing uses 11/9 of the optimal sequence count.
    counts = np.zeros(1001, int)
    counts[[510, 270, 260, 230]] = np.array([6, 6, 6, 12]) * 10**9
    assert PackingPlan(counts, small=1000, groups=5).n_sequences == 11 * 10**9
    assert plan_packing(counts, 5, (3, 4, 8)).n_sequences < 9.001 * 10**9


def test_long_sequences_are_packed_tightly():
    capacity = 32_768
    sizes = (
        np.random.default_rng(0).lognormal(8.8, 0.8, 200_000).astype(int) % capacity + 1
    )
    plan = plan_packing(np.bincount(sizes, minlength=capacity + 1), 256, (3, 4, 8))
    assert sum(slots.count for slots in plan.slots) == len(sizes)
    assert plan.n_sequences < 1.005 * sizes.sum() / capacity


def test_linear_groups_have_equal_size_and_round_lengths_up():
    counts = np.array([0, 9, 9, 1, 2, 7, 1, 1])
    assert build_linear_groups(counts, small=2, groups=4) == {
        7: {7: 1, 6: 1, 5: 1},
        5: {5: 6},
        4: {4: 2, 3: 1},
    }


def test_cached_encoding_matches_tokenizers_library(
    byte_tokenizer_file, tokenizer_file
):
    rng = random.Random(0)
    spaces = "     \n\t\r\x0b\x1c\x85\xa0\N{LINE SEPARATOR}\N{IDEOGRAPHIC SPACE}"
    parts = [*"ab'é×ж漢1.,", *spaces, "'s", "<|endoftext|>"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=n % 30)) for n in range(6000)),
    ]
    for file in (byte_tokenizer_file, tokenizer_file):
        encoder = ByteLevelEncoder(read_tokenizer_definition(file))
        for batch in (
            pa.array(texts)[3:],
            pa.array(texts),
            pa.array([None], pa.string()),
        ):
            expected = [encoder.encode_text(text or "") for text in batch.to_pylist()]
            assert encoder.encode(batch).to_pylist() == expected


def test_edge_case_rows_round_trip_through_sequences(docs, byte_tokenizer_file):
    rows = [
        *make_edge_case_rows(),
        *((n, generate_text(n, n % 40)) for n in range(100, 400)),
        (99, "a" + " a" * 62),
    ]
    corpus = docs(rows, clash="cut place row rank length")
    packed = pack_pieces(chunk_documents(corpus, byte_tokenizer_file, 64, 2), 64)
    assert packed.select("cut", "place", "row", "rank").distinct().collect() == [
        ("extra",) * 4
    ]
    expected = reference_pieces(rows, byte_tokenizer_file, 64)
    assert (
        count_sequences(packed.collect(), 64)
        <= 1.01 * sum(row[3] for row in expected) / 64
    )

    recovered = [
        (doc_id, piece, bytes(sequence.token_ids[4 * offset : 4 * (offset + length)]))
        for sequence in assemble_sequences(packed).collect()
        for offset, length, doc_id, piece in sequence.segments
    ]
    assert to_sorted_tuples(recovered) == to_sorted_tuples(
        (*row[:2], row[4]) for row in expected
    )
    assert (
        pack_pieces(chunk_documents(docs([]), byte_tokenizer_file, 64, 2), 64).collect()
        == []
    )
    assert chunk_documents(docs([(1, "")]), byte_tokenizer_file, 64, 2).first()[:4] == (
        1,
        0,
        0,
        1,
    )


def test_packing_is_independent_of_partitioning_and_rejects_oversized_pieces(
    frame, configure
):
    rows = [(n, 0, 5 if n % 3 else 1 + n % 16) for n in range(500)]
    pieces = frame("doc_id long, piece int, length long", rows)
    baseline = sorted(pack_pieces(pieces, 16).collect())
    configure("spark.sql.shuffle.partitions", "9")
    assert sorted(pack_pieces(pieces.repartition(7), 16).collect()) == baseline
    with pytest.raises(ValueError, match="not 1 to 15 tokens"):
        pack_pieces(pieces, 15)
