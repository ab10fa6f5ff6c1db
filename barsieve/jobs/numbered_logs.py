"""Manage partitioned tables whose rows are numbered in write order, using partition statistics."""

from bisect import bisect_left
from collections.abc import Collection
from functools import partial
from itertools import groupby

from pyspark.sql.functions import col

from barsieve.operators.ranking import validate_retention_limit, find_retention_cutoff
from barsieve.sources.store import PartitionedSnapshotTable


def row_number_aggregates(row_number_expr: str = "row_no") -> tuple[str, ...]:
    """Return the aggregates stored as partition statistics. Null row numbers are ignored."""
    return (
        f"count({row_number_expr}) AS n_rows",
        f"min({row_number_expr}) AS first",
        f"max({row_number_expr}) AS last",
    )


def max_row_number_excluding(
    partition_stats: dict[str, dict], excluded: Collection[str]
) -> int:
    """Return the highest row number outside the ``excluded`` partitions, or 0 if there is none."""
    return max(
        (
            stats.get("last", 0)
            for name, stats in partition_stats.items()
            if name not in excluded
        ),
        default=0,
    )


def trim(
    table: PartitionedSnapshotTable, limit: int, late_partitions: Collection[str] = ()
) -> None:
    """Retain the ``limit`` most recently written rows. Fully expired partitions are never read.

    Each of ``late_partitions`` is treated as if written in partition order, that is, before all
    partitions whose names sort after it.
    """
    validate_retention_limit(limit)
    partition_stats = {
        name: stats for name, stats in table.summaries().items() if stats["n_rows"]
    }
    if _total_row_count(partition_stats) <= limit:
        return
    # Row numbers give the order between two late partitions. Find the segment containing the cutoff.
    for _, names in groupby(
        sorted(partition_stats, reverse=True),
        partial(bisect_left, sorted(late_partitions)),
    ):
        segment = {name: partition_stats.pop(name) for name in names}
        if _total_row_count(segment) >= limit:
            break
        limit -= _total_row_count(segment)
    cutoff = _min_retained_row_number(table, segment, limit)

    partitions_to_drop = partition_stats.keys() | {
        name for name in segment if segment[name]["last"] < cutoff
    }
    partitions_to_rewrite = {
        name for name in segment if segment[name]["first"] < cutoff
    } - partitions_to_drop
    retained_rows = table.read_parts(partitions_to_rewrite).filter(
        col("row_no") >= cutoff
    )
    if table.parts():
        table.replace_parts(
            retained_rows, partitions_to_rewrite, forget=partitions_to_drop
        )
    else:
        table.replace(retained_rows)


def _total_row_count(partition_stats: dict[str, dict]) -> int:
    return sum(stats["n_rows"] for stats in partition_stats.values())


def _min_retained_row_number(
    table: PartitionedSnapshotTable, partition_stats: dict[str, dict], limit: int
) -> int:
    """Return the lowest of the top ``limit`` row numbers in the given partitions."""
    remaining = limit
    for boundary_stats in sorted(
        partition_stats.values(), key=lambda stats: -stats["first"]
    ):
        if (remaining := remaining - boundary_stats["n_rows"]) <= 0:
            break
    candidates = [
        name
        for name in partition_stats
        if partition_stats[name]["last"] >= boundary_stats["first"]
    ]
    cutoff = find_retention_cutoff(table.read_parts(candidates), col("row_no"), limit)
    return (
        min(partition_stats[name]["first"] for name in candidates)
        if cutoff is None
        else cutoff
    )
