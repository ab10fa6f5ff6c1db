"""Exact corpus word counts and the fixed-size symbol vocabulary of the neural language model.

The most frequent words get dedicated symbols. Every other word maps to a *suffix bucket*, a hash
of its last bytes, which still captures much about language, part of speech and punctuation.
"""

from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, log2, octet_length

from barsieve.llm.batches import (
    TokenizedTexts,
    value_lengths,
    splitmix64,
    split_words,
    slice_texts,
)
from barsieve.llm.frames import checkpoint_table
from barsieve.llm.gru import END

SMOOTHING = 0.1
# End-of-text token. The empty string cannot collide with a real word.
END_TOKEN = ""

_SUFFIX_BYTES = 3
_MAX_WORD_BYTES = 32
_PREAGGREGATION_BYTES = 32 << 20


class Lexicon(NamedTuple):
    """Vocabulary and training token statistics, with a size independent of the corpus.

    ``symbols`` holds the symbol id of each entry in ``words``, then of each suffix bucket. ``mass``
    holds the total smoothed word count per symbol, reserving one unseen word per suffix bucket.
    """

    words: pa.Array
    symbols: np.ndarray
    mass: np.ndarray
    n_tokens: int
    n_distinct: int

    def read(self, tokenized: TokenizedTexts) -> np.ndarray:
        """Encode texts as one flat array of symbol ids, with `END` after each text."""
        word_idx = (
            pc.index_in(tokenized.vocabulary, self.words).fill_null(-1).to_numpy()
        )
        suffix_bucket = hash_suffixes(tokenized.vocabulary) % (
            len(self.symbols) - len(self.words)
        )
        symbols = self.symbols[
            np.where(word_idx >= 0, word_idx, len(self.words) + suffix_bucket)
        ]
        return np.insert(symbols[tokenized.codes], tokenized.offsets[1:], END)


def tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words after ASCII lowercasing."""
    return split_words(pc.ascii_lower(texts))


def hash_suffixes(words: pa.Array) -> np.ndarray:
    """Return a 15-bit hash of the last `_SUFFIX_BYTES` bytes of each word."""
    lengths = value_lengths(words)
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(words)], words.cast(pa.binary())), b""
    )
    data = np.frombuffer(joined[0].as_py() + b"\0", np.uint8)
    end_offsets = np.cumsum(lengths)
    suffixes = np.zeros(len(words), np.uint64)
    for i in range(1, _SUFFIX_BYTES + 1):
        suffixes = (
            suffixes << np.uint64(8) | data[np.where(lengths >= i, end_offsets - i, -1)]
        )
    return (splitmix64(suffixes) >> np.uint64(49)).astype(np.int32)


def count_words(docs: DataFrame) -> DataFrame:
    """Return the ``count`` and suffix hash (``ending``) of each ``word`` in the ``text`` column.

    `END_TOKEN` is counted once per text. Counts are pre-aggregated within each task, so a frequent
    word contributes few rows to the shuffle.
    """

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        grouped = pa.concat_tables(tables).group_by("word", use_threads=False)
        sums = grouped.aggregate([("n", "sum")]).select(["word", "n_sum"])
        return [
            batch.append_column("ending", hash_suffixes(batch["word"]))
            for batch in sums.to_batches()
        ]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = []
        for texts in (
            batch["text"][span]
            for batch in batches
            for span in slice_texts(batch["text"])
        ):
            tokenized = tokenize(texts)
            vocabulary = pa.concat_arrays(
                [tokenized.vocabulary.cast(pa.string()), pa.array([END_TOKEN])]
            )
            counts = np.append(np.bincount(tokenized.codes), len(texts))
            tables.append(pa.table({"word": vocabulary, "n": counts}))
            if sum(table.nbytes for table in tables) > _PREAGGREGATION_BYTES:
                yield from merge_counts(tables)
                tables = []
        if tables:
            yield from merge_counts(tables)

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "word string, n_sum long, ending int"
    )
    return checkpoint_table(
        partial_counts.groupBy("word", "ending").agg(F.sum("n_sum").alias("count")),
        "words",
    )


def build_lexicon(counts: DataFrame, n_symbols: int) -> Lexicon:
    """Assign up to half of ``n_symbols`` to frequent words and the rest to suffix buckets.

    Symbols after `END` are numbered by descending frequency, so that each class holds symbols with
    similar counts.
    """
    by_frequency = _filter_short_words(counts).orderBy(
        col("word") != END_TOKEN, desc("count"), "word"
    )
    top_rows = by_frequency.limit(n_symbols // 2).collect() or [(END_TOKEN, 0, 0)]
    words, top_suffixes, top_counts = zip(*top_rows, strict=True)
    by_suffix = counts.groupBy("ending").agg(F.sum("count"), count("*")).toArrow()
    suffixes, n_tokens, n_distinct = (column.to_numpy() for column in by_suffix.columns)

    n_buckets = n_symbols - len(words)
    top_mass = np.array(top_counts) + SMOOTHING
    bucket_mass = np.bincount(
        suffixes % n_buckets, n_tokens + SMOOTHING * n_distinct, n_buckets
    )
    top_bucket_mass = np.bincount(
        np.array(top_suffixes) % n_buckets, top_mass, n_buckets
    )
    mass = np.concatenate(
        [top_mass, np.maximum(bucket_mass - top_bucket_mass, 0) + SMOOTHING]
    ).round(3)
    order = np.lexsort((-mass, np.arange(n_symbols) != END))
    symbols = order.argsort().astype(np.int16 if n_symbols < 1 << 15 else np.int32)
    totals = int(n_tokens.sum()), int(n_distinct.sum())
    return Lexicon(pa.array(words), symbols, mass[order], *totals)


def get_most_common_words(counts: DataFrame, max_words: int) -> pa.Table:
    """Return the ``word`` and ``count`` of up to ``max_words`` of the most frequent short words."""
    level = floor(4 * log2("count")).alias("level")
    histogram = sorted(
        _filter_short_words(counts).groupBy(level).count().collect(), reverse=True
    )
    running_totals = accumulate(row["count"] for row in histogram)
    top_levels = [
        row.level
        for row, total in zip(histogram, running_totals, strict=True)
        if total <= max_words
    ]
    return (
        _filter_short_words(counts)
        .filter(level.isin(top_levels))
        .select("word", "count")
        .toArrow()
    )


def _filter_short_words(counts: DataFrame) -> DataFrame:
    return counts.filter(octet_length("word") <= _MAX_WORD_BYTES)
