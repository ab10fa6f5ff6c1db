"""DataFrame helpers shared by the corpus operators."""

import string
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_count,
    struct,
    transform,
    translate,
    xxhash64,
)

from barsieve.operators.joins import broadcast_if_small
from barsieve.runtime import materialize, new_work_dir
from barsieve.sources.paths import HadoopPath

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SCRATCH_PATHS: ContextVar[list[HadoopPath] | None] = ContextVar(
    "scratch", default=None
)


def null_to_empty(column: str | Column) -> Column:
    """Replace nulls in a string column with the empty string."""
    return coalesce(column, lit(""))


def word_count(column: str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return regexp_count(null_to_empty(column), lit(WORD_PATTERN)).cast("long")


def ascii_lower(column: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return translate(column, string.ascii_uppercase, string.ascii_lowercase)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` reads it in a loop."""
    return transform(array(value), func)[0]


def row_key() -> Column:
    """Build a key from the id and text hash, to distinguish documents with duplicate or null ids."""
    return struct(col("doc_id"), xxhash64(null_to_empty("text")).alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name, based on ``name``, that is not already used in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def repartition_if_needed(df: DataFrame, key: str) -> DataFrame:
    """Repartition a freshly read table by ``key`` if its file splits would leave most cores idle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, key) if df.rdd.getNumPartitions() * 2 <= cores else df


def checkpoint_table(df: DataFrame, label: str, by: str | None = None) -> DataFrame:
    """Write ``df`` to the shared work directory as Parquet and read it back, allowing column pruning.

    If ``by`` is given, the output is partitioned by that column to allow partition pruning.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path, partitionBy=by)
    if (scratch_paths := _SCRATCH_PATHS.get()) is not None:
        scratch_paths.append(HadoopPath(df.sparkSession, path))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_with_cleanup(compute: Callable[[], DataFrame], label: str) -> DataFrame:
    """Checkpoint the result of ``compute``, then delete its intermediate checkpoints.

    Only the directories that `checkpoint_table` created while ``compute`` ran are deleted.
    """
    scratch_paths = []
    token = _SCRATCH_PATHS.set(scratch_paths)
    try:
        df = compute()
    finally:
        _SCRATCH_PATHS.reset(token)
    result_df = checkpoint_table(df, label)
    for path in scratch_paths:
        path.remove_tree()
    return result_df


def filter_by_verdicts(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the deduplicated rows of ``docs`` whose `row_key` is marked ``kept`` in ``verdicts``.

    ``verdicts`` has one row per row of ``docs``. Only rejected and duplicate keys are joined. Rows
    with the same id and text are treated as duplicates, and an arbitrary one is retained.
    """
    key_counts_df = verdicts.groupBy("row_key", "kept").count()
    rejected_or_duplicate_df = materialize(
        key_counts_df.filter("NOT kept OR count > 1")
    )

    def join_on_row_key(keys_df: DataFrame, how: str) -> DataFrame:
        join_key = unique_column_name(docs, "row_key")
        lookup_df = broadcast_if_small(keys_df.select(col("row_key").alias(join_key)))
        return docs.join(lookup_df, row_key() == col(join_key), how)

    unique_df = join_on_row_key(rejected_or_duplicate_df, "left_anti")
    duplicate_keys_df = rejected_or_duplicate_df.filter("kept")
    if duplicate_keys_df.isEmpty():
        return unique_df
    dedup_key = unique_column_name(docs, "row_key")
    duplicates_df = join_on_row_key(duplicate_keys_df, "left_semi").withColumn(
        dedup_key, row_key()
    )
    return unique_df.union(duplicates_df.dropDuplicates([dedup_key]).drop(dedup_key))
