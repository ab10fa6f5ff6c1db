"""Detect and collapse periodic word repetitions using a grammar-compressed form of the text.

A *run* is a maximal span of words with smallest period q: no adjacent word extends it. In the
text's derivation tree, a run crosses the boundary between the two children of the lowest rule that
covers it. Each rule is therefore searched only once, however often it is used. Runs that cross its
boundary are mapped to every occurrence of the rule, and partial runs are merged into maximal ones.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode_outer

from barsieve.llm.batches import (
    TokenizedTexts,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    sliced_udf,
    slice_by_weight,
    split_words,
    make_struct_array,
)
from barsieve.llm.frames import unique_column_name
from barsieve.llm.repair import Grammar, build_grammar

_RESULT_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed string"
)
_PERIOD_BATCH_SIZE = 1 << 19


class _RunThresholds(NamedTuple):
    words: int
    repeats: int


def find_periodic_runs(
    docs: DataFrame, min_words: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Add the ``runs`` and ``collapsed`` form of each full text, in one pass without a shuffle.

    A run has a ``start`` (zero-based word index), a ``length`` of at least ``min_words`` words and
    ``min_repeats`` periods, and a ``period``. Runs may overlap and nest, and are sorted by start,
    then period. The collapsed text drops every word that falls after the first period of any run
    containing it, and joins the remaining words with single spaces.

    Null, empty or blank text has no runs and collapses to an empty string. Each row is processed
    independently, including duplicates and rows with a null id, with no upper limit on length or
    period. Other columns are preserved unless their names collide with an output column. Empty
    input produces empty output.
    """
    if min_repeats < 2:
        raise ValueError("a run needs at least two periods")
    thresholds = _RunThresholds(min_words, min_repeats)

    def detect_runs(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        start, stop, period = _runs(words, thresholds)
        run_offsets = np.searchsorted(start, words.offsets)
        relative_start = start - words.offsets[offsets_to_segment_ids(run_offsets)]
        runs = make_struct_array(
            start=relative_start, length=stop - start, period=period
        )
        return make_struct_array(
            runs=pa.ListArray.from_arrays(run_offsets, runs),
            collapsed=_remove_intervals(words, start + period, stop),
        )

    temp_col = unique_column_name(docs, "found")
    # Without a generator, Spark duplicates the UDF call for each field, which fails if the call
    # contains a lambda.
    runs_df = docs.withColumn(
        temp_col, explode_outer(array(sliced_udf(detect_runs, _RESULT_SCHEMA)("text")))
    )
    return runs_df.withColumns(
        {field: col(temp_col)[field] for field in ("runs", "collapsed")}
    ).drop(temp_col)


def summarize_runs(runs_df: DataFrame) -> DataFrame:
    """Return the run count, longest run and result digests for each row of `find_periodic_runs`.

    Ties for the longest run go to the earliest. Its four columns are null if there are no runs.
    """
    ranked_expr = "transform(runs, run -> struct(-run.length AS shortness, run))"
    lines_expr = r"transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n'))"
    longest_df = runs_df.selectExpr(
        "doc_id", "runs", "collapsed", f"array_min({ranked_expr}).run AS longest"
    )
    return longest_df.selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "longest.*",
        "1000 * longest.length DIV longest.period AS exponent_milli",
        f"sha2(array_join({lines_expr}, ''), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )


def _runs(words: TokenizedTexts, thresholds: _RunThresholds) -> np.ndarray:
    """Return the sorted start, stop and period of all runs, using positions in ``words.codes``."""
    positions, offsets = _find_repetitive_passages(words, thresholds)
    items = words.codes[positions]
    grammar = build_grammar(items, offsets)
    run_batches = _find_boundary_crossing_runs(
        grammar, _LongestCommonExtension(items), thresholds
    )
    rule, start, stop, period = np.hstack([np.zeros((4, 0), np.int64), *run_batches])
    n_occurrences = np.diff(grammar.offsets)[rule]
    occurrence_starts = positions[
        grammar.places[concat_ranges(grammar.offsets[rule], n_occurrences)]
    ]
    start, stop, period = np.repeat([start, stop, period], n_occurrences, axis=1)
    return _merge_maximal_runs(
        start + occurrence_starts, stop + occurrence_starts, period
    )


def _find_repetitive_passages(
    words: TokenizedTexts, thresholds: _RunThresholds
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of words that could be in a run, and the offsets of their passages.

    In a run of r periods, every bigram occurs at least r - 1 times. No run crosses a bigram that
    is less frequent than that in its text, so no rule needs to span one.
    """
    if not len(words.codes):
        return np.zeros(0, np.int64), np.zeros(1, np.int64)
    text_ids = offsets_to_segment_ids(words.offsets)
    vocab_size = len(words.vocabulary)
    bigram_keys = (
        text_ids[:-1] * vocab_size + words.codes[:-1]
    ) * vocab_size + words.codes[1:]
    _, bigram_ids, counts = np.unique(
        bigram_keys, return_inverse=True, return_counts=True
    )
    is_boundary = (counts[bigram_ids] < thresholds.repeats - 1) | (
        text_ids[:-1] != text_ids[1:]
    )
    boundaries = np.flatnonzero(np.concatenate([[True], is_boundary, [True]]))
    long_enough = np.diff(boundaries) >= thresholds.words
    sizes = np.diff(boundaries)[long_enough]
    return concat_ranges(boundaries[:-1][long_enough], sizes), sizes_to_offsets(sizes)


class _LongestCommonExtension:
    """Exact longest common extension (LCE) queries on a sequence, in logarithmic time.

    Uses prefix doubling: equal substrings of length 1, 2, 4, ... are assigned the same id
    (Karp, Miller and Rosenberg, 1972).
    """

    def __init__(self, items: np.ndarray) -> None:
        self.items, self._names = items, [items]

    def agreement(
        self, a: np.ndarray, b: np.ndarray, max_length: np.ndarray, back: bool = False
    ):
        """Return the match length starting at ``a`` and ``b``, capped at ``max_length``.

        If ``back`` is set, match backwards over the items before these positions instead.
        """
        length = np.zeros_like(a)
        for level in reversed(range(int(max_length.max(initial=0)).bit_length())):
            width = 1 << level
            substring_ids = self._level(level)
            in_bounds = np.flatnonzero(length + width <= max_length)
            shift = -length[in_bounds] - width if back else length[in_bounds]
            length[in_bounds] += width * (
                substring_ids[a[in_bounds] + shift]
                == substring_ids[b[in_bounds] + shift]
            )
        return length

    def _level(self, level: int) -> np.ndarray:
        while len(self._names) <= level:
            prev_ids = self._names[-1].astype(np.int64)
            width = 1 << len(self._names) - 1
            encoded_pairs = pc.dictionary_encode(
                prev_ids[:-width] << 32 | prev_ids[width:]
            )
            self._names.append(encoded_pairs.indices.to_numpy())
        return self._names[level]


def _find_boundary_crossing_runs(
    grammar: Grammar, lce: _LongestCommonExtension, thresholds: _RunThresholds
) -> Iterator[np.ndarray]:
    """Yield rule, start, stop and period of runs in each rule's expansion that cross its boundary.

    Such a run has a full period on at least one side. So either the first word after the boundary
    equals the word one period earlier, or the last word before it equals the word one period later.
    """
    n_periods = grammar.size // thresholds.repeats
    rule_start = grammar.places[grammar.offsets[:-1]]
    boundary = rule_start + grammar.split
    rule_end = rule_start + grammar.size

    def extend_from_anchor(
        anchor: np.ndarray, rule: np.ndarray, period: np.ndarray
    ) -> np.ndarray:
        in_bounds = np.flatnonzero(
            (anchor >= rule_start[rule]) & (anchor + period < rule_end[rule])
        )
        matched = in_bounds[
            lce.items[anchor[in_bounds]] == lce.items[(anchor + period)[in_bounds]]
        ]
        anchor = anchor[matched]
        rule = rule[matched]
        period = period[matched]
        shifted_anchor = anchor + period
        anchor_offset = anchor - rule_start[rule]
        start = anchor_offset - lce.agreement(
            anchor, shifted_anchor, anchor_offset, back=True
        )
        stop = (
            anchor_offset
            + period
            + lce.agreement(anchor, shifted_anchor, rule_end[rule] - shifted_anchor)
        )
        is_run = stop - start >= np.maximum(
            thresholds.words, thresholds.repeats * period
        )
        return np.stack([rule, start, stop, period])[:, is_run]

    for rule_slice in slice_by_weight(n_periods, _PERIOD_BATCH_SIZE):
        rule = np.repeat(
            np.arange(rule_slice.start, rule_slice.stop), n_periods[rule_slice]
        )
        period = concat_ranges(
            np.ones_like(n_periods[rule_slice]), n_periods[rule_slice]
        )
        runs = np.hstack(
            [
                extend_from_anchor(boundary[rule] - shift, rule, period)
                for shift in (period, 1)
            ]
        )
        # A run also matches at multiples of its period. Deduplicate, keeping the smallest period.
        runs = runs[:, np.lexsort(runs[::-1])]
        yield runs[:, np.diff(runs[:3], prepend=-1).any(axis=0)]


def _merge_maximal_runs(
    start: np.ndarray, stop: np.ndarray, period: np.ndarray
) -> np.ndarray:
    """Merge each partial run into the longer run of the same period that contains it."""
    partial_runs = np.stack([start, stop, period])[
        :, np.lexsort((-stop, start, period))
    ]
    running_max = np.maximum.accumulate(partial_runs[2] << 32 | partial_runs[1])
    runs = partial_runs[:, np.diff(running_max, prepend=0) > 0]
    return runs[:, np.argsort(runs[0], kind="stable")]


def _remove_intervals(
    words: TokenizedTexts, start: np.ndarray, stop: np.ndarray
) -> pa.Array:
    """Return each text's words outside the given intervals, joined by single spaces."""
    size = len(words.codes) + 1
    coverage = np.cumsum(
        np.bincount(start, minlength=size) - np.bincount(stop, minlength=size)
    )
    keep_mask = coverage[:-1] == 0
    decoded_words = words.vocabulary.cast(pa.string()).take(words.codes[keep_mask])
    return pc.binary_join(
        pa.ListArray.from_arrays(
            sizes_to_offsets(keep_mask)[words.offsets], decoded_words
        ),
        " ",
    )
