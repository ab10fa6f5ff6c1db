"""Queries for preset tuning and market structure analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub, lit

from barsieve.operators import (
    clusters,
    coverage,
    rule_weights,
    search,
    similarity,
    tuning,
)
from barsieve.operators.dates import get_latest_date
from barsieve.plans.inputs import InputTables
from barsieve.runtime import materialize, new_work_dir
from barsieve.schemas import PAIR_KEY, PRESET_RECORD_SCHEMA
from barsieve.sources.keyed_json import write_keyed_json
from barsieve.sources.store import publish_snapshot


def sma_grid_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a grid search over moving-average lengths around each preset, across all symbols."""
    inputs = InputTables(spark, data_dir)
    return tuning.run_grid_search(inputs.bars(), inputs.presets())


def tune_sma_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each preset's moving-average lengths by hill climbing until returns stop improving."""
    inputs = InputTables(spark, data_dir)
    return tuning.run_hill_climbing(inputs.bars(), inputs.presets())


def full_preset_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all nine parameters for presets that outperform buy-and-hold out of sample.

    The proposed presets are also written as a snapshot that the scan can read.
    """
    inputs = InputTables(spark, data_dir)
    trials_df = search.search_presets(inputs.bars(), inputs.presets())
    proposals_df = trials_df.filter("proposed").withColumn(
        "description", lit("Proposed by the search")
    )
    write_keyed_json(
        proposals_df, new_work_dir(spark, "proposals"), "preset", PRESET_RECORD_SCHEMA
    )
    return trials_df


def rule_weight_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit entry condition weights and predict the probability of a rise for the last 90 days.

    To avoid leakage, training only uses bars whose label was known before that holdout period.
    """
    inputs = InputTables(spark, data_dir)
    presets = inputs.presets()
    examples_df = materialize(
        rule_weights.build_training_examples(inputs.bars(), presets)
    )
    cutoff = date_sub(
        get_latest_date(inputs.table("bars"), "bar_date"), rule_weights.HOLDOUT_DAYS
    )
    model_df = rule_weights.fit(examples_df.filter(col("week_end") < cutoff), presets)
    stored_model_df = publish_snapshot(model_df, new_work_dir(spark, "rule-weights"))
    predictions_df = rule_weights.predict(
        examples_df.filter(col("bar_date") >= cutoff), stored_model_df
    )
    return predictions_df.select(*PAIR_KEY, "bar_date", "rose", "probability")


def risk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols by daily range and liquidity so each cluster can have its own preset."""
    clusters_df, model_df = clusters.fit_risk_clusters(
        clusters.compute_risk_features(InputTables(spark, data_dir).horizon())
    )
    publish_snapshot(model_df, new_work_dir(spark, "risk-groups"))
    return clusters_df


def similar_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's five nearest neighbours by returns, to help avoid correlated picks."""
    return similarity.find_nearest_neighbours(
        similarity.build_return_vectors(InputTables(spark, data_dir).bars())
    )


def approx_screen_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly percentiles of price and traded value, for setting preset thresholds."""
    return coverage.compute_screen_quantiles(InputTables(spark, data_dir).bars())
