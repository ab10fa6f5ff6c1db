"""Bulk table operations by key: deduplicate, look up, update and delete.

Deduplication uses aggregates, which combine rows map-side before the shuffle, so a hot key with
a third of the table costs no more than any other key.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from barsieve.operators.joins import skew_aware_join

_FIXED_WIDTH_TYPES = {
    "boolean",
    "int",
    "bigint",
    "double",
    "date",
    "timestamp",
    "timestamp_ntz",
}


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys``, keeping the whole row with the greatest ``order_by`` values.

    ``order_by`` is a list of non-null SQL expressions. Null keys compare equal. Rows that tie on
    ``order_by`` must be exact duplicates.
    """
    return _deduplicate("max_by", df, keys, order_by)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate like `keep_last`, but keep the row with the smallest ``order_by`` values."""
    return _deduplicate("min_by", df, keys, order_by)


def _deduplicate(
    agg_func: str, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    value_types = {f"`{name}`": dtype for name, dtype in df.dtypes if name not in keys}
    grouped = df.groupBy(*keys)
    if len(order_by) == 1 and _FIXED_WIDTH_TYPES.issuperset(value_types.values()):
        # Per-column aggregates keep the buffers fixed-width, so Spark can use hash aggregation
        # instead of sort aggregation.
        agg_exprs = [
            expr(f"{agg_func}({name}, {order_by[0]}) AS {name}") for name in value_types
        ]
        return grouped.agg(*agg_exprs).select(df.columns)
    row_expr = f"{agg_func}(struct({', '.join(value_types)}), struct({', '.join(order_by)})) AS winner"
    columns = [
        f"`{name}`" if name in keys else f"winner.`{name}`" for name in df.columns
    ]
    return grouped.agg(expr(row_expr)).selectExpr(*columns)


def lookup_first(
    table: DataFrame, keys_df: DataFrame, key: str, order_by: str
) -> DataFrame:
    """Return ``has_record`` and the first matching record, or nulls, per distinct non-null key."""
    first_rows_df = keep_first(table, [key], [order_by])
    joined_df = keys_df.select(key).dropna().distinct().join(first_rows_df, key, "left")
    value_columns = [name for name in table.columns if name != key]
    return joined_df.select(
        key, col(order_by).isNotNull().alias("has_record"), *value_columns
    )


def update_first(
    table: DataFrame,
    updates: DataFrame,
    key: str,
    column: str,
    order_by: str,
    merge: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """Set ``column`` on the first row of each key in ``updates`` and flag the row as ``updated``.

    With ``merge``, the value becomes ``merge(current, new)``, and the row is flagged only if the
    result equals the new value. A function such as ``F.greatest`` makes updates idempotent and
    order-independent. ``updates`` must have one row per key, and ``order_by`` must be unique in
    ``table``. A key or column missing from the table is a no-op.
    """
    if column not in table.columns:
        return table.withColumn("updated", lit(False))
    first_rows_df = table.groupBy(key).agg(F.min(order_by).alias(order_by))
    targets_df = first_rows_df.join(updates, key).select(
        order_by, struct(column).alias("new")
    )
    is_matched = col("new").isNotNull()
    current = col(column)
    new = col("new")[column]
    return (
        skew_aware_join(table, targets_df, [order_by], "left")
        .withColumn(
            column,
            when(is_matched, merge(current, new) if merge else new).otherwise(current),
        )
        .select(*table.columns, (is_matched & current.eqNullSafe(new)).alias("updated"))
    )


def delete_keys(table: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop the rows of ``table`` that match a row of ``keys_df`` on every ``keys_df`` column."""
    return skew_aware_join(
        table, keys_df.distinct(), keys_df.columns, "left_anti"
    ).select(table.columns)
