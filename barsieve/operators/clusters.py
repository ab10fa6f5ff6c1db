"""K-means clustering of symbols by daily range and liquidity.

A single k-means run can converge to a poor local optimum, so Spark ML fits all symbols from several
seeds. The lowest-cost fit is then refined with Lloyd iterations until almost no symbol is closer to
another cluster's mean than to its own.
"""

from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    expr,
    hypot,
    lit,
    stddev_pop,
    struct,
)

from barsieve.functions.exact import percent, to_units
from barsieve.operators.bars import MIN_BARS
from barsieve.runtime import materialize, create_small_df, run_concurrently

FEATURE_COLUMNS = ("range_pct", "log_value")
CLUSTER_MODEL_SCHEMA = """group_no int, range_pct double, log_value double, range_mean double, range_scale double,
    value_mean double, value_scale double"""

_NUM_SEEDS = 12
_CONVERGENCE_THRESHOLD = 0.005


def compute_risk_features(bars: DataFrame) -> DataFrame:
    """Compute mean daily range (%) and log10 of mean traded value for symbols with enough bars."""
    high = to_units("high_price")
    low = to_units("low_price")
    aggs = (
        "count(*) AS bar_count",
        f"avg({percent(f'{high} - {low}', high)}) AS range_pct",
        "log10(avg(volume * close_price)) AS log_value",
    )
    return (
        bars.filter(
            "high_price > 0 AND low_price > 0 AND close_price > 0 AND volume > 0"
        )
        .groupBy("symbol")
        .agg(*map(expr, aggs))
        .filter(f"bar_count >= {MIN_BARS}")
        .drop("bar_count")
    )


def _best_fit(points: DataFrame, num_clusters: int) -> np.ndarray:
    """Run k-means on all points with several seeds and return the lowest-cost centroids."""
    vectors = points.select(array_to_vector(array("x", "y")).alias("features"))

    def fit(seed: int) -> tuple[float, np.ndarray]:
        model = KMeans(k=num_clusters, seed=seed, tol=0.01).fit(vectors)
        return model.summary.trainingCost, np.array(model.clusterCenters())

    results = run_concurrently(
        points.sparkSession, *(partial(fit, seed) for seed in range(_NUM_SEEDS))
    )
    return min(results, key=lambda result: result[0])[1]


def _centroid_distances(centroids: np.ndarray) -> Column:
    return array(*(hypot(col("x") - x, col("y") - y) for x, y in centroids.tolist()))


def _nearest_centroid(centroids: np.ndarray) -> Column:
    return array_position(
        _centroid_distances(centroids), array_min(_centroid_distances(centroids))
    ).cast("int")


def _refine_centroids(
    points: DataFrame, centroids: np.ndarray, num_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd iterations to convergence and return the final centroids and their cluster means.

    Convergence means that almost no symbol would be reassigned. An empty cluster is reseeded at
    the point farthest from its nearest centroid. Every iteration lowers the cost.
    """
    while True:
        cluster_means = points.groupBy(_nearest_centroid(centroids).alias("group")).avg(
            "x", "y"
        )
        mean_rows = np.array(sorted(cluster_means.collect()))
        centroids = centroids[mean_rows[:, 0].astype(int) - 1]
        means = mean_rows[:, 1:]
        if len(centroids) < num_clusters:
            distance_and_point = struct(
                array_min(_centroid_distances(centroids)), "x", "y"
            )
            distance, *farthest = points.agg(F.max(distance_and_point)).first()[0]
            if distance > 0:
                centroids = np.vstack([centroids, farthest])
                continue
        is_reassigned = (_nearest_centroid(centroids) != _nearest_centroid(means)).cast(
            "int"
        )
        if points.agg(avg(is_reassigned)).first()[0] <= _CONVERGENCE_THRESHOLD:
            return centroids, means
        centroids = means


def fit_risk_clusters(
    features: DataFrame, num_clusters: int = 4
) -> tuple[DataFrame, DataFrame]:
    """Cluster the output of `compute_risk_features` and return the assignments and fitted model.

    Both features are standardised first, and ``group_no`` increases with the daily range. There
    are fewer than ``num_clusters`` clusters only if there are fewer distinct points. The model
    (`CLUSTER_MODEL_SCHEMA`) holds each cluster's means in the original feature units, and the
    scaling parameters.
    """
    spark = features.sparkSession
    features = materialize(features)
    moments = features.agg(
        *map(avg, FEATURE_COLUMNS), *map(stddev_pop, FEATURE_COLUMNS)
    ).first()
    if moments[0] is None:
        return features.withColumn("group_no", lit(1)), create_small_df(
            spark, [], CLUSTER_MODEL_SCHEMA
        )
    mean, stddev = np.reshape(moments, (2, 2))
    # Treat a feature that varies only by rounding error as constant; an infinite scale maps it to 0.
    scale = np.where(stddev > 1e-13 * np.abs(mean), stddev, np.inf)
    axes = zip("xy", FEATURE_COLUMNS, mean.tolist(), scale.tolist(), strict=True)
    points = features.withColumns({axis: (col(f) - m) / s for axis, f, m, s in axes})

    centroids, means = _refine_centroids(
        points, _best_fit(points, num_clusters), num_clusters
    )
    order = np.lexsort((means[:, 1], means[:, 0]))
    model_rows = [
        (group_no, *(mean + stddev * centroid), mean[0], scale[0], mean[1], scale[1])
        for group_no, centroid in enumerate(means[order], 1)
    ]
    assignments = points.select(
        *features.columns, _nearest_centroid(centroids[order]).alias("group_no")
    )
    return assignments, create_small_df(spark, model_rows, CLUSTER_MODEL_SCHEMA)
