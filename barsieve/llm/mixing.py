"""Mix sources to target weights by sampling whole documents to meet exact token budgets.

Each source is repeated for as many full epochs as its target allows. Filling the remainder is a
subset-sum problem, solved on a histogram of exact document lengths rather than on the documents.
"""

import heapq
import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count_if,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    nanvl,
    shiftright,
    struct,
    when,
    xxhash64,
)

from barsieve.llm.frames import unique_column_name, checkpoint_table, word_count
from barsieve.operators.joins import broadcast_if_small
from barsieve.operators.ranking import asc_nulls_last_keys, with_row_number
from barsieve.runtime import materialize, shuffle_partitions, create_small_df

# Weights keyed by source name, or a ``source``/``weight`` DataFrame for any number of sources.
Weights = Mapping[str | None, float] | DataFrame

_STRATUM_KEYS = ["source", "size"]


def assign_round_robin_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign the weights in ``pattern`` round-robin to sources sorted by code point, nulls last."""
    sources = materialize(docs.select(col("source").cast("string")).distinct())
    numbered = with_row_number(
        sources.withColumn("deck", lit(0)),
        "deck",
        asc_nulls_last_keys("source"),
        "place",
    )
    weight = lit(list(map(float, pattern)))[(col("place") - 1) % len(pattern)]
    return numbered.select("source", weight.alias("weight"))


def compute_source_targets(
    sources: DataFrame, budget: Fraction, max_epochs: int
) -> DataFrame:
    """Add ``target``, each source's share of ``budget`` given its ``source_size`` and ``weight``.

    Targets are capped at ``max_epochs`` epochs, and the excess goes to the other sources. Each
    iteration runs one aggregation to find the capped sources and redistributes the remaining budget,
    until no more sources reach their cap. Weights are summed to 18 decimal places, so the result is
    independent of row order. Null, NaN and non-positive weights get a target of zero.
    """
    weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    cap = col("source_size") * max_epochs
    share = lit(0.0)
    n_capped = -1
    while True:
        is_capped = cap <= share
        totals = sources.select(
            count_if(is_capped).alias("n_full"),
            F.sum(when(is_capped, cap).otherwise(0)).alias("spent"),
            F.sum(when(~is_capped, weight.cast("decimal(38, 18)"))).alias(
                "open_weight"
            ),
        ).first()
        if totals.n_full <= n_capped or not totals.open_weight:
            return sources.withColumn("target", least(share, cap))
        share = weight * float(budget - totals.spent) / float(totals.open_weight)
        n_capped = totals.n_full


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: float, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each length to sample so that the total is closest to ``budget``.

    ``lengths`` must be positive and ascending. A proportional sample of every length comes within
    one document of the budget and preserves the length distribution. A bounded knapsack then closes
    the gap by adding and removing documents, growing its DP table until the result is provably
    optimal. The table needs room for at most one document of each length, regardless of the number
    of documents.
    """
    rng = np.random.default_rng(seed)
    length_gcd = int(np.gcd.reduce(lengths))
    lengths = lengths // length_gcd
    total = int(lengths @ counts)
    target = min(Fraction(budget) / length_gcd, total)
    cumulative_counts = np.floor(
        np.cumsum(counts) * float(target / total) + rng.random()
    )
    sample_counts = np.minimum(
        np.diff(cumulative_counts, prepend=0).astype(int), counts
    )
    gap = target - int(lengths @ sample_counts)
    order = rng.permutation(len(lengths))
    radius = 2 * math.ceil(abs(gap) + int(lengths[-1]))
    # Any longer move sequence could be reordered to repeat a partial sum, and therefore shortened.
    addable = np.minimum(counts - sample_counts, radius)
    removable = np.minimum(sample_counts, radius)
    max_radius = radius + int(lengths.sum())
    while True:
        delta = _bounded_knapsack(
            lengths,
            _generate_moves(order, addable, removable),
            gap,
            min(radius, max_radius),
        )
        if 2 * abs(gap - int(lengths @ delta)) <= 1 or radius >= max_radius:
            return sample_counts + delta
        radius *= 8


def _bounded_knapsack(
    lengths: np.ndarray, moves: Iterator[tuple[int, int]], gap: Fraction, radius: int
) -> np.ndarray:
    """Return the count deltas whose total length is closest to ``gap``.

    Only partial sums within ``radius`` of 0 are searched.
    """
    reachable = np.zeros(2 * radius + 1, bool)
    backpointers = np.zeros(2 * radius + 1, np.int32)
    reachable[radius], target_idx, applied_moves, noop_moves = (
        True,
        radius + round(gap),
        [],
        set(),
    )
    for move in (move for move in moves if move not in noop_moves):
        if reachable[target_idx]:
            break
        length, is_add = lengths[move[0]], move[1] > 0
        low = reachable[:-length]
        high = reachable[length:]
        newly_reached = (
            np.flatnonzero(low > high) + length
            if is_add
            else np.flatnonzero(high > low)
        )
        if len(newly_reached):
            reachable[newly_reached], backpointers[newly_reached] = True, len(
                applied_moves
            )
            applied_moves.append(move)
            noop_moves.clear()
        else:
            noop_moves.add(move)

    sums = np.flatnonzero(reachable) - radius
    remaining = sums[np.abs(sums - float(gap)).argmin()]
    delta = np.zeros(len(lengths), int)
    while remaining:
        length_idx, sign = applied_moves[backpointers[radius + remaining]]
        delta[length_idx] += sign
        remaining -= sign * lengths[length_idx]
    return delta


def _generate_moves(
    order: np.ndarray, addable: np.ndarray, removable: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield a ``(length index, sign)`` move for each document that can be added or removed.

    The moves for each length are interleaved evenly across the sequence. Any subset can then be
    spaced evenly too, so its partial sums deviate by at most one document of each length.
    """

    def space_evenly(count: int, length_idx: int, sign: int) -> Iterator[tuple]:
        return (((i + 0.5) / count, (length_idx, sign)) for i in range(count))

    directions = (addable.tolist(), 1), (removable.tolist(), -1)
    streams = [
        space_evenly(counts[idx], idx, sign)
        for idx in order.tolist()
        for counts, sign in directions
    ]
    return (move for _, move in heapq.merge(*streams, key=itemgetter(0)))


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_epochs: int = 2,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size`` and ``copies``, and its source's ``source_size`` and ``target``.

    A budget of ``budget_share`` times the corpus size is split across sources by ``weights``, and no
    document is used more than ``max_epochs`` times. ``size`` defaults to the word count of the full
    text. Sources are never collected to the driver, so they can be high-cardinality (e.g. web hosts).
    Sampling runs on a narrow projection and produces one cutoff per source and length, so ``docs``
    is scanned twice and is not shuffled as long as the cutoffs are small enough to broadcast.

    A null source matches the weight key ``None``. A source without a weight gets no copies, and one
    with several weights uses the largest. Null or empty text has size 0 and is included once per full
    epoch of its source. Duplicate rows and rows with a null id are treated as ordinary documents.
    Ties in length are broken by a seeded hash of id and text, so the sample does not depend on
    partitioning. Other columns pass through unless an output column of the same name overwrites
    them. Empty input produces empty output.
    """
    size = word_count("text") if size is None else greatest(size.cast("long"), lit(0))
    keyed_docs = docs.select(
        struct("*").alias("row"),
        _source_key(),
        size.alias("size"),
        xxhash64("doc_id", "text", lit(seed)).alias("draw"),
    )
    # Bucket by ranges of the random key to split up skewed lengths without changing the sample.
    bucket = shiftright("draw", 64 - shuffle_partitions(docs.sparkSession).bit_length())
    sample_keys = checkpoint_table(keyed_docs.drop("row"), "draws").withColumn(
        "bucket", bucket
    )
    counts = materialize(sample_keys.groupBy(*_STRATUM_KEYS, "bucket").count())
    budgets = broadcast_if_small(
        _compute_source_budgets(
            counts, weights, Fraction(str(budget_share)), max_epochs
        )
    )
    cutoffs = materialize(
        _compute_sample_cutoffs(
            sample_keys, counts, _compute_sample_counts(counts, budgets, seed)
        )
    )

    copies = col("epochs") + when(col("chosen"), 1).otherwise(0)
    plan = struct("size", "source_size", "target", copies.alias("copies"))
    planned = _mark_sampled_rows(keyed_docs, cutoffs).join(budgets, "source")
    temp_col = unique_column_name(docs, "plan")
    output_cols = {
        field: col(temp_col)[field]
        for field in ("size", "source_size", "target", "copies")
    }
    return (
        planned.select("row.*", plan.alias(temp_col))
        .withColumns(output_cols)
        .drop(temp_col)
    )


def mix_sources(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated by the ``copies`` that `plan_mix` assigns."""
    temp_col = unique_column_name(docs, "row")
    planned = plan_mix(docs.withColumn(temp_col, struct("*")), weights, **options)
    return planned.select(inline(array_repeat(temp_col, col("copies"))))


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return struct(col("source").cast("string").alias("name")).alias("source")


def _compute_source_budgets(
    counts: DataFrame, weights: Weights, budget_share: Fraction, max_epochs: int
) -> DataFrame:
    """Return each source's size and target, split into full ``epochs`` and a token ``remainder``."""
    if isinstance(weights, Mapping):
        weight_rows = ((name, float(weight)) for name, weight in weights.items())
        weights = create_small_df(
            counts.sparkSession, weight_rows, "source string, weight double"
        )
    token_counts = counts.selectExpr("source", "size * count AS tokens")
    combined = token_counts.unionByName(
        weights.select(_source_key(), "weight"), allowMissingColumns=True
    )
    agg_exprs = F.sum("tokens").alias("source_size"), F.max("weight").alias("weight")
    sources = materialize(
        combined.groupBy("source").agg(*agg_exprs).dropna(subset="source_size")
    )
    corpus_size = sources.agg(F.sum("source_size")).first()[0] or 0
    remainder = "target % greatest(source_size, 1)"
    return compute_source_targets(
        sources, budget_share * corpus_size, max_epochs
    ).selectExpr(
        "source",
        "source_size",
        "target",
        f"int((target - {remainder}) / greatest(source_size, 1)) AS epochs",
        f"{remainder} AS remainder",
    )


def _compute_sample_counts(
    counts: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """Return the number of documents to sample for an extra copy, per source and length."""

    def fit_source_budget(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("size")
        lengths = histogram["size"].to_numpy()
        available = histogram["count"].to_numpy()
        sample_counts = fit_budget(
            lengths, available, histogram["remainder"][0].as_py(), seed
        )
        return histogram.select(_STRATUM_KEYS).append_column(
            "take", pa.array(sample_counts)
        )

    # Each source's group has one row per distinct length, regardless of its document count.
    by_length = counts.filter("size > 0").groupBy(_STRATUM_KEYS)
    histograms = by_length.agg(F.sum("count").alias("count")).join(budgets, "source")
    schema = "source struct<name: string>, size long, take long"
    return (
        histograms.filter("remainder > 0")
        .groupBy("source")
        .applyInArrow(fit_source_budget, schema)
    )


def _compute_sample_cutoffs(
    sample_keys: DataFrame, counts: DataFrame, sample_counts: DataFrame
) -> DataFrame:
    """Return the last sampled random key (``last_draw``) per source and length.

    ``count`` is the number of rows with that key, and ``take`` is how many of them to sample.
    """

    def find_cutoff_group(groups: DataFrame, order_col: str) -> DataFrame:
        running_total = F.sum("count").over(
            Window.partitionBy(_STRATUM_KEYS).orderBy(order_col)
        )
        remaining = groups.withColumn(
            "take", col("take") - running_total + col("count")
        )
        return remaining.filter("take BETWEEN 1 AND count")

    cutoff_buckets = find_cutoff_group(
        counts.join(sample_counts, _STRATUM_KEYS), "bucket"
    ).drop("count")
    bucket_rows = sample_keys.join(
        broadcast_if_small(cutoff_buckets), [*_STRATUM_KEYS, "bucket"]
    )
    cutoffs = find_cutoff_group(
        bucket_rows.groupBy(*_STRATUM_KEYS, "take", "draw").count(), "draw"
    )
    return cutoffs.withColumnRenamed("draw", "last_draw")


def _mark_sampled_rows(keyed_docs: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Flag rows up to each cutoff as ``chosen``, ranking only the duplicates that straddle one."""
    rows = keyed_docs.join(broadcast_if_small(cutoffs), _STRATUM_KEYS, "left")
    rows = rows.withColumn("chosen", expr("draw <= last_draw"))
    if cutoffs.filter("take < count").isEmpty():
        return rows
    needs_tiebreak = expr("draw <=> last_draw AND take < count")
    tied_rows = materialize(
        rows.filter(needs_tiebreak).withColumn("tie", monotonically_increasing_id())
    )
    numbered = with_row_number(
        tied_rows.withColumn("twin", struct(*_STRATUM_KEYS)), "twin", ["tie"], "place"
    )
    resolved = numbered.withColumn("chosen", expr("place <= take")).select(rows.columns)
    return rows.filter(~needs_tiebreak).union(resolved)
