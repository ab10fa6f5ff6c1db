"""Count and ratio metrics that measure how closely a text resembles natural prose."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from barsieve.llm.batches import (
    TokenizedTexts,
    value_lengths,
    sizes_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    sliced_udf,
    split_words,
    make_struct_array,
)

COUNT_METRICS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in 3-word windows that occur twice or more, the first included",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "n_short_words": "words of up to three code points",
    "n_upper_words": "words whose cased letters are all capitals",
    "n_digit_words": "words with a digit",
    "n_letterless_words": "words without a letter",
}

# Maps each ratio to its (numerator, denominator) count columns.
RATIO_METRICS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "upper_word_share": ("n_upper_words", "n_words"),
    "digit_word_share": ("n_digit_words", "n_words"),
    "letterless_word_share": ("n_letterless_words", "n_words"),
}


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the `COUNT_METRICS` columns for the full ``text``, overwriting any that already exist.

    All counts are 0 for null, empty or blank text. Does not trigger a shuffle.
    """
    counts = sliced_udf(
        _compute_text_counts, ", ".join(f"{name} long" for name in COUNT_METRICS)
    )("text")
    return docs.withColumns({name: counts[name] for name in COUNT_METRICS})


def build_ratio_columns() -> dict[str, Column]:
    """Build `RATIO_METRICS` expressions from the `COUNT_METRICS`; a zero denominator gives 0."""
    return {
        name: col(numerator) / greatest(col(denominator), lit(1))
        for name, (numerator, denominator) in RATIO_METRICS.items()
    }


def _compute_text_counts(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    text_ids = offsets_to_segment_ids(words.offsets)
    text_word_codes = _factorize(text_ids * len(words.vocabulary) + words.codes)
    n_lines, n_distinct_lines = _count_lines(texts)

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return segment_sums(
            vocab_values.to_numpy(zero_copy_only=False)[words.codes], words.offsets
        )

    word_lengths = pc.utf8_length(words.vocabulary)
    return make_struct_array(
        n_words=np.diff(words.offsets),
        word_chars=sum_per_text(word_lengths),
        n_symbols=sum_per_text(
            pc.count_substring_regex(words.vocabulary, "[#*$%&|<>]")
        ),
        n_dup_lines=n_lines - n_distinct_lines,
        n_repeat_words=_count_repeated_words(words, text_word_codes, text_ids),
        n_lines=n_lines,
        n_distinct_words=segment_sums(
            _is_first_occurrence(text_word_codes), words.offsets
        ),
        n_short_words=sum_per_text(pc.less_equal(word_lengths, 3)),
        n_upper_words=sum_per_text(pc.utf8_is_upper(words.vocabulary)),
        n_digit_words=sum_per_text(pc.match_substring_regex(words.vocabulary, r"\pN")),
        n_letterless_words=sum_per_text(
            pc.invert(pc.match_substring_regex(words.vocabulary, r"\pL"))
        ),
    )


def _count_repeated_words(
    words: TokenizedTexts, text_word_codes: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Count the words in each text that belong to a repeated trigram.

    ``text_word_codes`` must hold one code per distinct (text, word) pair.
    """
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    base = len(text_word_codes)
    bigrams = _factorize(text_word_codes[starts] * base + text_word_codes[starts + 1])
    trigrams = _factorize(bigrams * base + text_word_codes[starts + 2])
    repeated_starts = starts[np.bincount(trigrams)[trigrams] > 1]
    is_repeated = np.zeros(len(text_word_codes), bool)
    is_repeated[repeated_starts[:, None] + np.arange(3)] = True
    return segment_sums(is_repeated, words.offsets)


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    offsets = sizes_to_offsets(value_lengths(line_lists))
    has_word = value_lengths(pc.ascii_trim_whitespace(lines)) > 0
    is_first = _is_first_occurrence(
        _factorize(offsets_to_segment_ids(offsets) * len(lines) + _factorize(lines))
    )
    return segment_sums(has_word, offsets), segment_sums(has_word & is_first, offsets)


def _factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode values as zero-based integer codes, in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
