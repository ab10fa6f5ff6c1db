"""Score documents with a GRU language model trained on the corpus itself.

    P(word | history) = P(symbol | history) * (count(word) + 0.1) / mass(symbol)

The first factor comes from the network and the second from exact word counts, so every word has a
probability regardless of vocabulary size. See `barsieve.llm.lm_training` for the training schedule.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    struct,
)

from barsieve.llm import gru
from barsieve.llm.batches import (
    TokenizedTexts,
    sizes_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    group_text_slices,
)
from barsieve.llm.frames import unique_column_name, checkpoint_table
from barsieve.llm.lexicon import (
    SMOOTHING,
    Lexicon,
    build_lexicon,
    get_most_common_words,
    count_words,
    tokenize,
)
from barsieve.llm.lm_training import train_network

_SCORING_BATCH_BYTES = 48 << 20
_SCORE_COLUMNS = ("n_tokens", "n_known", "unigram_score", "score")
_PARTIAL_SCORE_SCHEMA = "n_tokens long, n_known long, log_counts double, rare array<string>, log_rest double"


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: full word ``counts``, the symbol ``lexicon`` and the network ``weights``."""

    counts: DataFrame
    lexicon: Lexicon
    weights: gru.Weights


def train_language_model(
    docs: DataFrame,
    hidden: int = 32,
    classes: int = 48,
    members: int = 48,
    learning_rate: float = 0.02,
    seed: int = 0,
) -> LanguageModel:
    """Count words and train a model with ``classes * members`` symbols on the untruncated ``text``.

    Null text is treated as empty, and duplicate rows are each counted. Empty input produces a model
    that is uniform over its symbols. Counts and weights do not depend on how ``docs`` is partitioned.
    """
    counts = count_words(docs)
    lexicon = build_lexicon(counts, classes * members)
    prior = (lexicon.mass / lexicon.mass.sum()).reshape(classes, members)
    initial_weights = gru.initialize_weights(prior, hidden, seed)
    weights = train_network(docs, lexicon, initial_weights, learning_rate, seed)
    return LanguageModel(counts, lexicon, weights)


def score_documents(
    docs: DataFrame, model: LanguageModel, local_words: int = 1 << 19
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known``, ``unigram_score`` and ``score``.

    Tokens are the words of a text plus one end token; known tokens are those seen in training. The
    scores are the log10 probability of the full text under the smoothed unigram counts and under the
    model. Counts for up to ``local_words`` frequent words are broadcast, and the rest are joined.

    Null or empty text has only the end token. Every row is scored, including duplicates and rows
    with a null id. Other columns pass through unless an output column of the same name overwrites
    them. Empty input produces empty output.
    """
    lexicon, weights = model.lexicon, model.weights
    common_words_bc = docs.sparkSession.sparkContext.broadcast(
        get_most_common_words(model.counts, local_words)
    )

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for slices in group_text_slices(batches, _SCORING_BATCH_BYTES):
            yield _compute_partial_scores(
                slices, lexicon, weights, common_words_bc.value
            )

    partial_scores = arrow_udf(score_batches, _PARTIAL_SCORE_SCHEMA)("text").alias(
        "partial"
    )
    passthrough = struct("*").withField("text", lit(False)).alias("carried")
    row_id = monotonically_increasing_id().alias("row")
    scored = checkpoint_table(
        docs.select(passthrough, partial_scores).select(row_id, "carried", "partial.*"),
        "scores",
    )

    # Partial scores treat every rare word as unseen. Add a correction for those seen in training.
    rare_words = scored.select("row", explode("rare").alias("word"))
    known_by_row = rare_words.join(model.counts.hint("shuffle_hash"), "word").groupBy(
        "row"
    )
    correction = log10(1 + col("count") / SMOOTHING)
    corrections = known_by_row.agg(
        count("*").alias("n"), F.sum(correction).alias("gain")
    )
    with_corrections = scored.join(corrections, "row", "left")
    log_counts = col("log_counts") + coalesce("gain", lit(0))
    log_total = math.log10(lexicon.n_tokens + SMOOTHING * (lexicon.n_distinct + 1))
    scores = struct(
        "n_tokens",
        (col("n_known") + coalesce("n", lit(0))).alias("n_known"),
        (log_counts - col("n_tokens") * log_total).alias("unigram_score"),
        (log_counts + col("log_rest")).alias("score"),
    )
    temp_col = unique_column_name(docs, "scores")
    unpacked = with_corrections.select("carried.*", scores.alias(temp_col))
    return unpacked.withColumns(
        {field: col(temp_col)[field] for field in _SCORE_COLUMNS}
    ).drop(temp_col, "text")


def _compute_partial_scores(
    slices: list, lexicon: Lexicon, weights: gru.Weights, common_words: pa.Table
):
    """Return each text's `_look_up` statistics and the score term that needs no per-word counts."""
    symbols, stats_batches, log_masses = [], [], []
    for tokenized in map(tokenize, slices):
        symbols.append(lexicon.read(tokenized))
        stats_batches.append(_look_up(tokenized, lexicon, common_words))
        starts = tokenized.offsets[:-1] + np.arange(len(tokenized.offsets) - 1)
        log_masses.append(np.add.reduceat(np.log10(lexicon.mass)[symbols[-1]], starts))
    stats = pa.concat_batches(stats_batches)
    ln_likelihoods = gru.log_likelihoods(
        weights, np.concatenate(symbols), stats["n_tokens"].to_numpy()
    )
    log_rest = ln_likelihoods / math.log(10) - np.concatenate(log_masses)
    return stats.append_column("log_rest", pa.array(log_rest)).to_struct_array()


def _look_up(
    tokenized: TokenizedTexts, lexicon: Lexicon, common_words: pa.Table
) -> pa.RecordBatch:
    """Return each text's token counts, sum of log10(count + 0.1) and words not in ``common_words``."""
    n_tokens = np.diff(tokenized.offsets) + 1
    counts = np.zeros(len(tokenized.vocabulary) + 1)
    vocab_idx = pc.index_in(common_words["word"], tokenized.vocabulary).fill_null(
        len(tokenized.vocabulary)
    )
    counts[vocab_idx.to_numpy()] = common_words["count"].to_numpy()
    is_rare = (counts == 0)[tokenized.codes]
    n_rare = segment_sums(is_rare, tokenized.offsets)
    end_mass = lexicon.mass[gru.END]
    log_counts = np.log10(counts + SMOOTHING)[tokenized.codes]
    rare_words = tokenized.vocabulary.take(tokenized.codes[is_rare])
    return pa.record_batch(
        {
            "n_tokens": n_tokens,
            "n_known": n_tokens - n_rare - (end_mass < 1),
            "log_counts": np.bincount(
                offsets_to_segment_ids(tokenized.offsets), log_counts, len(n_tokens)
            )
            + np.log10(end_mass),
            "rare": pa.ListArray.from_arrays(sizes_to_offsets(n_rare), rare_words),
        }
    )
