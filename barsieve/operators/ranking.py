"""Row numbering, top-N and retention helpers that avoid shuffling a whole group to one task.

An ``order`` is a list of ascending SQL sort expressions that must leave no ties within a group.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    lit,
    row_number,
    sort_array,
)

from barsieve.runtime import materialize

# Maximum number of keys sent to a single task when finding a log's retention cutoff.
KEYS_IN_ONE_TASK = 500_000

# Maximum number of sampled keys at or above a candidate cutoff.
_KEYS_DRAWN = 200

# monotonically_increasing_id() stores the partition ID above this many low-order bits.
_ROW_ID_BITS = 33


def asc_nulls_last_keys(column: str) -> tuple[str, str]:
    """Return sort keys that order ``column`` ascending with nulls last."""
    return f"{column} IS NULL", column


def desc_nulls_last_keys(column: str) -> tuple[str, str]:
    """Return sort keys that order a numeric ``column`` descending with nulls last."""
    return f"{column} IS NULL", f"0L - {column}"


def with_row_number(
    rows: DataFrame,
    group_column: str,
    order: Sequence[str],
    name: str,
    few_groups: bool = False,
) -> DataFrame:
    """Add column ``name`` with the 1-based row number within each group, sorted by ``order``.

    The rows are range-partitioned and sorted across the cluster. Each partition numbers its own
    slice of a group, and only the slice sizes are brought together to compute offsets. The sort
    samples its input first, so materialize ``rows`` if it is expensive to compute. With
    ``few_groups`` the offsets are broadcast, which preserves the sort order and partitioning.
    """
    sorted_df = rows.orderBy(group_column, *map(expr, order))
    indexed_df = materialize(
        sorted_df.selectExpr("*", "monotonically_increasing_id() AS _row")
    )
    indexed_df = indexed_df.selectExpr(
        "*", f"shiftright(_row, {_ROW_ID_BITS}) AS _slice"
    )
    slice_stats = indexed_df.groupBy(group_column, "_slice").agg(
        expr("count(*) AS size"), expr("max(_row) AS last_row")
    )
    cumulative_size = f"sum(size) OVER (PARTITION BY {group_column} ORDER BY _slice)"
    offsets = slice_stats.selectExpr(
        group_column, "_slice", f"{cumulative_size} - last_row AS _offset"
    )
    if few_groups:
        offsets = broadcast(materialize(offsets))
    with_offsets = indexed_df.join(offsets, [group_column, "_slice"])
    return with_offsets.selectExpr(*rows.columns, f"_row + _offset AS {name}")


def get_max_number(rows: DataFrame, column: str) -> int:
    """Return the maximum value of ``column``, or 0 if there is none."""
    return rows.agg(F.max(column)).first()[0] or 0


def top_n_per_group(
    rows: DataFrame, group_column: str, order: Sequence[str], count: int, name: str
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a 1-based rank in column ``name``.

    Spark applies the window group limit before the shuffle only up to a threshold. For larger
    limits, this falls back to `with_row_number`.
    """
    threshold = rows.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if count < int(threshold):
        window = Window.partitionBy(group_column).orderBy(*map(expr, order))
        ranked_df = rows.withColumn(name, row_number().over(window))
    else:
        ranked_df = with_row_number(rows, group_column, order, name)
    return ranked_df.filter(col(name) <= count)


def validate_retention_limit(rows: int) -> None:
    """Reject a limit that would empty a log, since its numbering resumes from the latest row."""
    if rows < 1:
        raise ValueError("each log must keep at least one row")


def find_retention_cutoff(rows: DataFrame, key: Column, limit: int):
    """Return the ``limit``-th largest value of a unique ``key``, or None if all rows are retained.

    Only keys are shuffled. The top keys of each partition are merged in a single task if there are
    few enough; otherwise all keys are ranked across the cluster. This scales to any limit and any
    log size.
    """
    keys = materialize(rows.select(key.alias("key")))
    if (key_count := keys.count()) <= limit:
        return None
    if min(key_count, limit * keys.rdd.getNumPartitions()) <= KEYS_IN_ONE_TASK:
        return keys.orderBy(desc("key")).limit(limit).agg(F.min("key")).first()[0]
    ranked_df = with_row_number(keys.withColumn("log", lit(0)), "log", ["key"], "place")
    return ranked_df.filter(col("place") == key_count - limit + 1).first().key


def estimate_cutoffs(rows: DataFrame, key: Column, limit: int) -> Iterator:
    """Yield ``key`` cutoffs that retain about 2, 16, 128, ... times ``limit`` rows, then None.

    The cutoffs are estimated by sampling and let a top-N search skip most of a large table. The
    caller tries each in turn until enough rows are at or above one; None means the whole table.
    None is yielded once a sample shows that a cutoff would prune less than half of the rows, so
    the table never has to be counted.
    """
    target_rows = 2 * limit
    while True:
        cutoff_rank = min(target_rows, _KEYS_DRAWN)
        sample_df = rows.sample(cutoff_rank / target_rows, seed=0).select(
            key.alias("key")
        )
        top_keys_df = sample_df.orderBy(desc("key")).limit(2 * cutoff_rank)
        keys = top_keys_df.agg(sort_array(collect_list("key"), asc=False)).first()[0]
        if len(keys) < 2 * cutoff_rank:
            break
        yield keys[cutoff_rank - 1]
        target_rows *= 8
    yield None


def retain_latest_records(
    rows: DataFrame, count: int, order: Sequence[str], id_column: str, age: str
) -> DataFrame:
    """Return the latest ``count`` records by the ``order`` columns, ranked in ``recency``.

    Rows are deduplicated on ``id_column``. ``age`` is a numeric SQL expression that must be
    non-decreasing in ``order``. Its quantiles select progressively larger fractions of the most
    recent rows, up to the whole table, and the search stops at the first fraction with enough
    records, so older rows are never sorted.
    """
    latest_first = [desc(column) for column in order]
    quantiles = "array(0.9999, 0.999, 0.99, 0.9, 0.5, 0)"
    stats = rows.selectExpr(
        f"approx_percentile({age}, {quantiles}, 20000)", "count(*)"
    ).first()
    cutoffs = zip(stats[0] or [], (1e-4, 1e-3, 1e-2, 0.1, 0.5), strict=False)
    filters = [
        f"{age} >= {cutoff}"
        for cutoff, fraction in cutoffs
        if fraction * stats[1] > count
    ]
    for predicate in (*filters, "true"):
        deduplicated_df = rows.filter(predicate).dropDuplicates([id_column])
        latest_df = materialize(deduplicated_df.orderBy(*latest_first).limit(count))
        if predicate == "true" or latest_df.count() == count:
            break
    return latest_df.withColumn(
        "recency", row_number().over(Window.orderBy(*latest_first))
    )
