"""Build a Re-Pair grammar (Larsson and Moffat, 1999) for a batch of sequences.

Re-Pair replaces the most frequent pair of adjacent symbols with a new symbol until no pair repeats.
Here, each pass replaces every occurrence whose pair is more frequent than both overlapping pairs;
these are the occurrences that the sequential algorithm would replace first. The remaining symbols
of each sequence are then paired as well, so every rule is binary and every sequence has one root.
"""

from typing import NamedTuple

import numpy as np

from barsieve.llm.batches import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    find_segment_offsets,
    splitmix64,
)


class Grammar(NamedTuple):
    """A binary grammar where rule r expands to ``size[r]`` items, ``split[r]`` from its left child.

    Rule r occurs at the input positions ``places[offsets[r]:offsets[r + 1]]``.
    """

    size: np.ndarray
    split: np.ndarray
    places: np.ndarray
    offsets: np.ndarray


def build_grammar(items: np.ndarray, offsets: np.ndarray) -> Grammar:
    """Build one grammar shared by all the sequences ``items[offsets[i]:offsets[i + 1]]``."""
    symbols, sequence_ids = items.astype(np.uint64), offsets_to_segment_ids(offsets)
    boundaries, next_symbol = np.arange(len(items) + 1), int(items.max(initial=0)) + 1
    rules_by_pass = [(np.zeros(0, np.int64),) * 4]
    while len(pair_starts := np.flatnonzero(sequence_ids[:-1] == sequence_ids[1:])):
        selected, rule_offsets = _select_pairs_to_replace(symbols, pair_starts)
        first_idx = selected[rule_offsets[:-1]]
        n_occurrences = np.diff(rule_offsets)
        start = boundaries[first_idx]
        rules_by_pass.append(
            (
                boundaries[first_idx + 2] - start,
                boundaries[first_idx + 1] - start,
                boundaries[selected],
                n_occurrences,
            )
        )
        symbols[selected] = next_symbol + offsets_to_segment_ids(rule_offsets)
        next_symbol += len(n_occurrences)
        symbols, sequence_ids, boundaries = (
            np.delete(arr, selected + 1) for arr in (symbols, sequence_ids, boundaries)
        )
    size, split, positions, n_occurrences = map(
        np.concatenate, zip(*rules_by_pass, strict=True)
    )
    return Grammar(size, split, positions, sizes_to_offsets(n_occurrences))


def _select_pairs_to_replace(
    symbols: np.ndarray, pair_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return non-overlapping occurrences grouped by pair, and the offsets of the groups.

    Frequency ties are broken by a hash, which keeps the derivation trees shallow.
    """
    pair_hashes = splitmix64(
        symbols[pair_starts] << np.uint64(32) | symbols[pair_starts + 1]
    )
    _, pair_ids, counts = np.unique(
        pair_hashes, return_inverse=True, return_counts=True
    )
    ranks = np.zeros(len(symbols) + 1, np.int64)
    ranks[pair_starts + 1] = pair_rank = counts[pair_ids] * len(counts) + pair_ids
    prev_rank = ranks[pair_starts]
    next_rank = ranks[pair_starts + 2]
    # In a run such as "a a a a" the pair overlaps itself, so select every other occurrence.
    run_start = np.maximum.accumulate(np.where(pair_rank == prev_rank, 0, pair_starts))
    is_selected = (
        (pair_rank >= prev_rank)
        & (pair_rank >= next_rank)
        & ((pair_starts - run_start) % 2 == 0)
    )
    if counts.max() > 1:
        is_selected &= counts[pair_ids] > 1
    order = np.argsort(pair_ids[is_selected], kind="stable")
    return pair_starts[is_selected][order], find_segment_offsets(
        pair_ids[is_selected][order]
    )
