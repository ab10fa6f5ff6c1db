"""HyperMinHash sketches of word shingles (Yu and Weber, 2017), LSH banding and Jaccard estimation.

Each shingle is hashed into one of `NUM_REGISTERS` buckets. A bucket stores its minimum hash as a
16-bit float: 6 bits for the leading zero count, and the `MANTISSA_BITS` bits after the first 1.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from barsieve.llm.batches import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    splitmix64,
    split_words,
)

NUM_REGISTERS = 256
MANTISSA_BITS = 10

_BUCKET_BITS = 8
_VALUE_BITS = 52
_HASH_MULTIPLIERS = splitmix64(
    np.arange(1, NUM_REGISTERS + 1, dtype=np.uint64)
) | np.uint64(1)
# Column j is the order in which buckets are probed for a register to fill empty bucket j.
_DENSIFICATION_ORDER = (
    splitmix64(np.arange(NUM_REGISTERS**2, dtype=np.uint64))
    .reshape(NUM_REGISTERS, -1)
    .argsort(0)
)
_DENSIFICATION_ORDER = _DENSIFICATION_ORDER.astype(np.uint8)


class ShingleSets(NamedTuple):
    """Sorted, distinct 64-bit shingle hashes. Text i has ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> ShingleSets:
    """Hash and deduplicate the word n-grams of each text after ASCII lowercasing.

    A non-blank text with fewer than ``shingle_words`` words produces a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.binary()).to_pylist()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )
    # Zero-pad each text so that shingles do not cross text boundaries.
    padded = np.insert(
        word_hashes[words.codes], np.repeat(words.offsets[1:], shingle_words), 0
    )
    windows = sum(
        padded[i : len(padded) - shingle_words + i] * _HASH_MULTIPLIERS[i]
        for i in range(shingle_words)
    )
    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    hashes = splitmix64(
        windows[
            concat_ranges(
                words.offsets[:-1] + shingle_words * np.arange(len(texts)), n_shingles
            )
        ]
    )

    offsets = sizes_to_offsets(n_shingles)
    for start, stop in zip(offsets, offsets[1:]):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    is_first[offsets[:-1][n_shingles > 0]] = True
    return ShingleSets(hashes[is_first], sizes_to_offsets(is_first)[offsets])


def compute_sketches(shingle_sets: ShingleSets) -> np.ndarray:
    """Return one row of registers per shingle set, with 0 for empty buckets."""
    bucket = (shingle_sets.hashes >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)
    register_idx = offsets_to_segment_ids(shingle_sets.offsets) * NUM_REGISTERS + bucket
    min_idx = np.flatnonzero(np.diff(register_idx, prepend=-1))
    value = (
        shingle_sets.hashes[min_idx]
        << np.uint64(_BUCKET_BITS)
        >> np.uint64(64 - _VALUE_BITS)
    )
    fraction, exponent = np.frexp(np.maximum(value, 1))
    leading_zeros = _VALUE_BITS - exponent
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros((len(shingle_sets.offsets) - 1, NUM_REGISTERS), "<u2")
    registers.ravel()[register_idx[min_idx]] = (
        leading_zeros + 1
    ) << MANTISSA_BITS | mantissa
    return registers


def choose_band_width(threshold: float, miss_rate: float) -> int:
    """Return the largest band width with a false negative rate <= ``miss_rate`` at ``threshold``."""
    miss_probs = {
        n: (1 - threshold**n) ** (NUM_REGISTERS // n)
        for n in range(1, NUM_REGISTERS + 1)
    }
    return max(
        (width for width, prob in miss_probs.items() if prob <= miss_rate), default=1
    )


def compute_band_keys(registers: np.ndarray, band_width: int) -> np.ndarray:
    """Return one LSH key per band of ``band_width`` registers for each sketch.

    Empty buckets are filled by densification (Shrivastava, 2017). Otherwise short texts would
    collide on bands just because the same buckets are empty.
    """
    tagged = registers | np.arange(NUM_REGISTERS, dtype=np.uint64) << np.uint64(16)
    rows, empty_cols = np.nonzero(
        (registers == 0) & registers.any(axis=1, keepdims=True)
    )
    for source_cols in _DENSIFICATION_ORDER:
        found = registers[rows, source_cols[empty_cols]] != 0
        tagged[rows[found], empty_cols[found]] = tagged[
            rows[found], source_cols[empty_cols[found]]
        ]
        rows = rows[~found]
        empty_cols = empty_cols[~found]
    n_bands = NUM_REGISTERS // band_width
    weighted = (tagged * _HASH_MULTIPLIERS)[:, : n_bands * band_width]
    return (
        weighted.reshape(len(registers), n_bands, band_width).sum(axis=2).view(np.int64)
    )


def estimate_jaccard(
    sketches_a: np.ndarray,
    sketches_b: np.ndarray,
    size_a: np.ndarray,
    size_b: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated Jaccard similarity and non-empty bucket count of each sketch pair.

    Distinct hashes can round to the same register value, so the expected number of collisions
    between disjoint sets of these sizes is subtracted from the matches.
    """
    n_empty = _count_true_per_row((sketches_a | sketches_b) == 0)
    n_matches = _count_true_per_row(sketches_a == sketches_b) - n_empty
    n_nonempty = NUM_REGISTERS - n_empty
    return (
        np.maximum(n_matches - expected_collisions(size_a, size_b), 0) / n_nonempty,
        n_nonempty,
    )


def expected_collisions(size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Return the expected number of matching registers between two disjoint sets.

    A bucket's minimum x is exponentially distributed, and the values that round to the same
    register span about x / (2 ln 2) / 2 ** MANTISSA_BITS. This integrates both densities over that
    interval.
    """
    load_factor = (size_a + size_b) / NUM_REGISTERS
    overlap = size_a / (size_a + size_b) * size_b / (size_a + size_b)
    per_bucket = (
        overlap * (1 - np.exp(-load_factor) * (1 + load_factor)) / (2 * math.log(2))
    )
    return NUM_REGISTERS * per_bucket / 2**MANTISSA_BITS


def may_reach_threshold(
    estimate: np.ndarray, n_nonempty: np.ndarray, threshold: float, miss_rate: float
):
    """Return a mask of the pairs whose true similarity may reach ``threshold``.

    A pair is rejected only if, by the Chernoff bound, a pair at ``threshold`` would get such a low
    estimate with probability below ``miss_rate``.
    """
    observed = np.clip(estimate, 1e-9, 1 - 1e-9)
    expected = min(threshold, 1 - 1e-9)
    kl_divergence = observed * np.log(observed / expected) + (1 - observed) * np.log(
        (1 - observed) / (1 - expected)
    )
    return (observed >= expected) | (n_nonempty * kl_divergence <= -math.log(miss_rate))


def _count_true_per_row(mask: np.ndarray) -> np.ndarray:
    return np.bitwise_count(mask.view(np.uint64)).sum(axis=1, dtype=np.int64)
