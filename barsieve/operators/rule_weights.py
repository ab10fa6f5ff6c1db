"""Per-preset logistic regression that weights entry conditions by how well they predict a rise.

Four binary features have at most 16 distinct combinations. Spark aggregates any amount of history
into counts per combination, which are sufficient statistics for an exact fit.
"""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, count_if

from barsieve.operators.evaluation import ENTRY_RULE, compute_historical_signals
from barsieve.operators.settings import Preset
from barsieve.runtime import create_small_df

HOLDOUT_DAYS = 90

_WEIGHT_COLUMNS = [f"{condition}_weight" for condition in ENTRY_RULE]
WEIGHTS_MODEL_SCHEMA = ", ".join(
    ["preset string", *(f"{name} double" for name in ("intercept", *_WEIGHT_COLUMNS))]
)


def build_training_examples(bars: DataFrame, presets: Sequence[Preset]) -> DataFrame:
    """Return the entry conditions and label for each evaluated bar.

    ``rose`` is whether the close was higher five bars later, and ``week_end`` is that bar's date.
    """
    signals = compute_historical_signals(bars, presets, ["rose", "week_end"])
    return signals.select(
        "symbol", "preset", "bar_date", *ENTRY_RULE, "rose", "week_end"
    )


def _fit_logistic_regression(
    features: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> np.ndarray:
    """Minimize summed log loss plus an L2 penalty (0.5 * ||w||^2) using damped Newton steps."""
    design_matrix = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(200):
        probability = 1 / (1 + np.exp(-design_matrix @ weights))
        gradient = design_matrix.T @ (trials * probability - successes) + weights
        hessian = (
            design_matrix.T * (trials * probability * (1 - probability))
        ) @ design_matrix + np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(step).sum())
        if np.abs(step).max() < 1e-10:
            break
    return weights


def fit(training_df: DataFrame, presets: Sequence[Preset]) -> DataFrame:
    """Fit the coefficients for each preset. A preset with no labelled examples gets all zeros."""
    counts_df = training_df.groupBy("preset", *ENTRY_RULE).agg(
        count("rose"), count_if("rose")
    )
    counts_by_preset = defaultdict(list)
    for preset_name, *values in sorted(counts_df.collect()):
        counts_by_preset[preset_name].append(values)
    models = []
    for preset in presets:
        matrix = np.array(counts_by_preset[preset.name], dtype=float).reshape(
            -1, len(ENTRY_RULE) + 2
        )
        models.append(
            (
                preset.name,
                *_fit_logistic_regression(matrix[:, :-2], matrix[:, -2], matrix[:, -1]),
            )
        )
    return create_small_df(training_df.sparkSession, models, WEIGHTS_MODEL_SCHEMA)


def predict(df: DataFrame, model: DataFrame) -> DataFrame:
    """Add the ``probability`` of a rise from each row's entry conditions and preset weights."""
    terms = [
        f"int({condition}) * {weight}"
        for condition, weight in zip(ENTRY_RULE, _WEIGHT_COLUMNS, strict=True)
    ]
    probability = f"1 / (1 + exp(-(intercept + {' + '.join(terms)}))) AS probability"
    return df.join(broadcast(model), "preset").selectExpr(*df.columns, probability)
