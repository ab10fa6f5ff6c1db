"""Audit filter overlap: what each filter removes, and at what cost, for every filter ordering.

Each filter is evaluated once per document. Spark counts documents by part and by the bitmask of
failed filters, so a part has at most one row per mask regardless of its size. A task builds a
decision diagram from those rows and derives each ordering's steps from its all-pass path.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    length,
    lit,
    regexp_count,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barsieve.llm.batches import (
    offsets_to_segment_ids,
    sliced_udf,
    split_words,
    make_struct_array,
)
from barsieve.llm.decision_diagram import FailureDiagram
from barsieve.llm.frames import unique_column_name, null_to_empty, checkpoint_table
from barsieve.operators.joins import skew_aware_join

# The audit produces n * n! rows per part, which is 322,560 at this limit.
MAX_FILTERS = 8

_STEP_SCHEMA = """part string, filter_order string, step int, filter string, kept long, removed long,
    redundant long, unique_fails long, shapley long"""
_PROFILE_COLUMNS = (
    "n_words",
    "n_distinct_words",
    "n_capitals",
    "n_code_points",
    "is_copy",
)


def audit_filters(
    docs: DataFrame,
    filters: Mapping[str, Column],
    part: Column,
    losses: Mapping[str, Column] | None = None,
    separator: str = "",
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and 1-based ``step``, for all filter orderings.

    ``filters`` maps names to failure conditions, and an ordering is labeled with the names joined
    by ``separator``. Each step counts the documents ``kept`` after it, ``removed`` by it, and
    ``redundant`` (failing its ``filter`` but removed earlier). ``unique_fails`` counts those that
    fail no other filter, and ``shapley`` sums the filter's removals over all orderings. Each entry
    in ``losses`` adds a column counting the removed documents that match its condition.

    A null condition is treated as false, and a null part as the empty string. Duplicate rows and
    rows without an id are all counted. Only the given expressions are read, so column names cannot
    collide and text length is not limited. Empty input produces empty output.
    """
    filter_names, losses = list(filters), losses or {}
    if not 1 <= len(filter_names) <= MAX_FILTERS:
        raise ValueError(f"all orders can be listed for 1 to {MAX_FILTERS} filters")
    schema = StructType.fromDDL(
        ", ".join([_STEP_SCHEMA, *(f"`{name}` long" for name in losses)])
    )
    arrow_schema = to_arrow_schema(schema)

    def audit_group(key: tuple, group: pa.Table) -> pa.Table:
        weights = zip(
            group["mask"].to_pylist(), map(tuple, group["weight"].to_pylist())
        )
        steps = _generate_audit_steps(
            FailureDiagram(len(filter_names), dict(weights)), filter_names, separator
        )
        columns = zip(*((key[0].as_py(), *step) for step in steps), strict=True)
        return pa.table(list(map(list, columns)), schema=arrow_schema)

    mask = sum(
        when(fails, 1 << bit).otherwise(0) for bit, fails in enumerate(filters.values())
    )
    count_flags = array(lit(True), *losses.values()).alias("counted")
    evaluated_df = docs.select(
        null_to_empty(part.cast("string")).alias("part"),
        mask.alias("mask"),
        count_flags,
    )
    weight = array(*(count_if(col("counted")[i]) for i in range(1 + len(losses))))
    mask_counts_df = evaluated_df.groupBy("part", "mask").agg(weight.alias("weight"))
    return mask_counts_df.groupBy("part").applyInArrow(audit_group, schema)


def profile_texts(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with the statistics that common filters use, reading each full text once.

    Adds ``n_words``, ``n_distinct_words`` (case-sensitive), ``n_capitals`` (A to Z),
    ``n_code_points``, and ``is_copy``: whether a row with a smaller ``doc_id`` has the same text,
    compared by SHA-256. Null text is treated as empty. Rows tied for the smallest id and rows
    without an id are not flagged as duplicates. Other columns pass through, unless an added column
    has the same name.
    """
    text = null_to_empty("text")
    stats_df = docs.select(
        struct("*").dropFields("text").alias("row"),
        unhex(sha2(text, 256)).alias("digest"),
        sliced_udf(_count_words, "n_words long, n_distinct_words long")("text").alias(
            "words"
        ),
        regexp_count(text, lit("[A-Z]")).cast("long").alias("n_capitals"),
        length(text).cast("long").alias("n_code_points"),
    )
    stats_df = checkpoint_table(stats_df, "profiles")
    digests_df = stats_df.groupBy("digest").agg(
        F.min("row.doc_id").alias("first"), count("*").alias("n")
    )
    is_copy = expr("coalesce(row.doc_id > first, false) AS is_copy")
    profile_col = unique_column_name(docs, "profile")
    profile = struct("words.*", "n_capitals", "n_code_points", is_copy).alias(
        profile_col
    )
    joined_df = skew_aware_join(
        stats_df, digests_df.where("n > 1"), ["digest"], "left"
    ).select("row.*", profile)
    return joined_df.withColumns(
        {field: col(profile_col)[field] for field in _PROFILE_COLUMNS}
    ).drop(profile_col)


def _count_words(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    word_keys = np.sort(offsets_to_segment_ids(words.offsets) << 32 | words.codes)
    n_distinct = np.bincount(
        word_keys[np.diff(word_keys, prepend=-1) > 0] >> 32, minlength=len(texts)
    )
    return make_struct_array(
        n_words=np.diff(words.offsets), n_distinct_words=n_distinct
    )


def _generate_audit_steps(
    diagram: FailureDiagram, filter_names: Sequence[str], separator: str
) -> Iterator[tuple]:
    """Yield one audit row per filter ordering and step.

    A filter's total failures equal its removals when it runs first, and its unique failures equal
    its removals when it runs last.
    """
    paths = {order: list(diagram.all_pass_path()) for order in diagram.every_order()}
    total_fails = {}
    unique_fails = {}
    shapley = Counter()
    for order, path in paths.items():
        removals = {filter_idx: removed[0] for filter_idx, _, removed in path}
        total_fails[order[0]], unique_fails[order[-1]] = (
            removals[order[0]],
            removals[order[-1]],
        )
        shapley.update(removals)
    for order, path in paths.items():
        label = separator.join(filter_names[filter_idx] for filter_idx in order)
        for step, (filter_idx, (kept, *_), (removed, *loss_counts)) in enumerate(
            path, 1
        ):
            overlap = (
                total_fails[filter_idx] - removed,
                unique_fails[filter_idx],
                shapley[filter_idx],
            )
            yield label, step, filter_names[
                filter_idx
            ], kept, removed, *overlap, *loss_counts
