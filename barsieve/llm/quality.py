"""Quality filtering with a short, interpretable decision list learned from labelled documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, isnull, lit, struct, xxhash64

from barsieve.llm.decision_list import Rule, first_matching_rule, learn_rules
from barsieve.llm.text_statistics import (
    RATIO_METRICS,
    build_ratio_columns,
    with_text_statistics,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000, seed: int = 0
) -> list[Rule]:
    """Learn ordered rules that reject documents similar to those with a ``quality`` label of 0.

    The rules are fitted on a seeded sample of at most ``max_examples`` labelled documents, which
    bounds both the broadcast labels and the collected statistics. Documents that fail the base
    filter are excluded, since they are rejected regardless of the rules. Labels with a null id, a
    null value or no matching document are ignored, and examples are deduplicated. Returns no rules
    if there are no examples.
    """
    sample_hash = xxhash64("doc_id", lit(seed))
    valid_labels = labels.selectExpr("doc_id", "quality = 0 AS poor").dropna()
    sampled_labels = valid_labels.orderBy(sample_hash, "doc_id", "poor").limit(
        max_examples
    )
    labelled_df = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    features_df = with_text_statistics(labelled_df).withColumns(
        {**build_ratio_columns(), "fails": _fails_base_filter()}
    )
    columns = ["doc_id", "poor", "fails", *RATIO_METRICS]
    examples_df = (
        features_df.select(columns)
        .distinct()
        .orderBy(sample_hash, *columns)
        .limit(max_examples)
    )
    table = examples_df.toArrow()
    passes_base_filter = ~table["fails"].to_numpy().astype(bool)
    features = {
        name: table[name].to_numpy()[passes_base_filter] for name in RATIO_METRICS
    }
    return learn_rules(
        features, table["poor"].to_numpy().astype(bool)[passes_base_filter], seed
    )


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add text statistics, ``base_failed``, the first ``rule`` that rejects the text, and ``kept``.

    The base filter rejects texts with fewer than `MIN_WORDS` words, including null and empty ones,
    or with more than `MAX_REPEAT_PERCENT` of their words in repeated phrases. Each row, including
    duplicates and rows with a null id, is evaluated independently on its full text in one pass
    without a shuffle. Other columns are preserved unless their names collide with an output column.
    Empty input produces empty output.
    """
    evaluated_df = with_text_statistics(docs).withColumns(
        {
            "base_failed": _fails_base_filter(),
            "rule": first_matching_rule(rules, build_ratio_columns()),
        }
    )
    return evaluated_df.withColumn("kept", ~col("base_failed") & isnull("rule"))


def filter_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that `evaluate_quality` keeps, preserving the input schema."""
    nested_df = docs.select("text", struct("*").alias("row"))
    return evaluate_quality(nested_df, rules).filter("kept").select("row.*")


def _fails_base_filter() -> Column:
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)
