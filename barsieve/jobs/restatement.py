"""Apply bar corrections to the rebuilt signal history and log which past signals they change."""

from collections.abc import Sequence
from functools import partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from barsieve.functions.select import UNBOUNDED_FRAME
from barsieve.operators.bars import (
    current_bars,
    original_bars,
    select_bars_to_recompute,
    revised_bars,
    repartition_by_symbol,
)
from barsieve.operators.joins import skew_aware_join
from barsieve.operators.scan import REBUILT_HISTORY_SCHEMA, rebuild_signal_history
from barsieve.operators.settings import Preset
from barsieve.runtime import materialize
from barsieve.schemas import PAIR_KEY, names
from barsieve.sources.store import AppendTable, PartitionedSnapshotTable

CHANGE = """symbol string, preset string, bar_date date, action string, old_label string,
    new_label string, old_score int, new_score int, corrected_date date"""

# Target task sizes: rows for a task that sorts, and loads for one that also deduplicates by hashing.
ROWS_PER_TASK = 150_000
LOADS_PER_TASK = 100_000

_MONTH = "trunc(bar_date, 'month')"
_KEY = (*PAIR_KEY, "bar_date")


def rebuilt_history_table(spark: SparkSession, folder: str) -> PartitionedSnapshotTable:
    """Return the ``rebuilt_history`` table in ``folder``, partitioned by month."""
    return PartitionedSnapshotTable(
        spark, f"{folder}/rebuilt_history", REBUILT_HISTORY_SCHEMA, part=_MONTH
    )


def initialize_history(
    loads: DataFrame, presets: Sequence[Preset], folder: str, corrected: bool = True
) -> DataFrame:
    """Build the history if it does not exist, from either ``corrected`` or originally loaded bars."""
    history = rebuilt_history_table(loads.sparkSession, folder)
    if history.find():
        return history.read()
    clean_bars = current_bars if corrected else original_bars
    bars = repartition_by_symbol(loads, clean_bars, LOADS_PER_TASK).drop("bar_id")
    metadata = _extent(loads, presets) | {"corrected": corrected}
    return history.seed(rebuild_signal_history(bars, presets), metadata)


def restate(loads: DataFrame, presets: Sequence[Preset], folder: str) -> DataFrame:
    """Update `rebuilt_history_table` with all ``loads`` so far and return the full change log.

    The table stores the last processed ``bar_id`` and date as a watermark. A table without one is
    assumed to contain all of ``loads``, uncorrected. A new correction or late-arriving bar
    recomputes only the bars whose lookback window includes it. A symbol's new days are appended
    but not logged. Each history version has a matching version of the ``restatements`` log, which
    is written first and is rewritten if the job fails between the two writes.
    """
    history = rebuilt_history_table(loads.sparkSession, folder)
    change_log = AppendTable(loads.sparkSession, f"{folder}/restatements", CHANGE)
    if not history.find():
        raise FileNotFoundError(f"no rebuilt history in {folder}")
    target_state = _extent(loads, presets) | {"corrected": True}
    applied_state = history.note() or target_state | {"corrected": False}
    if applied_state["presets"] != target_state["presets"]:
        raise ValueError(f"the history in {folder} was built under other presets")
    if applied_state == target_state:
        return change_log.read()

    last_bar_date = lit(applied_state["bar_date"]).cast("date")
    is_processed = (col("bar_id") <= lit(applied_state["bar_id"])) & (
        col("bar_date") <= last_bar_date
    )
    if applied_state["corrected"]:
        new_loads = loads.filter("bar_date IS NOT NULL").filter(
            ~is_processed.eqNullSafe(True)
        )
        loads = skew_aware_join(
            loads, new_loads.select("symbol").distinct(), ["symbol"], "left_semi"
        )
    revise_bars = partial(
        revised_bars, seen=is_processed, corrected=applied_state["corrected"]
    )
    bars = select_bars_to_recompute(
        repartition_by_symbol(loads, revise_bars, ROWS_PER_TASK)
    )
    rescanned = materialize(_rescan_affected_bars(bars, presets))

    months = history.parts_of(rescanned)
    existing = history.read_parts(months)
    change_log.rewrite(
        _diff_signals(existing, rescanned.filter("NOT new_day")),
        history.find().number + 1,
    )
    history.replace_parts(
        _merge_rescanned(existing, rescanned), months, note=target_state, gathered=True
    )
    return change_log.read()


def _extent(loads: DataFrame, presets: Sequence[Preset]) -> dict:
    watermark = loads.selectExpr(
        "max(bar_id) AS bar_id", "string(max(bar_date)) AS bar_date"
    )
    return watermark.first().asDict() | {"presets": sorted(map(repr, presets))}


def _rescan_affected_bars(bars: DataFrame, presets: Sequence[Preset]) -> DataFrame:
    """Recompute the history of bars affected by a change. Null-symbol bars are never restated.

    Every affected bar gets a row, with null values if it is not ``eligible``, so the result also
    identifies which stored rows are stale.
    """
    marker_columns = ("eligible", "changed_date", "new_day")
    rows = rebuild_signal_history(
        bars.filter("symbol IS NOT NULL"), presets, marker_columns, every_bar=True
    )
    value_columns = (name for name in names(REBUILT_HISTORY_SCHEMA) if name not in _KEY)
    masked_exprs = (f"IF(eligible, {name}, NULL) AS {name}" for name in value_columns)
    return rows.filter("changed_date IS NOT NULL").selectExpr(
        *_KEY, *masked_exprs, *marker_columns
    )


def _diff_signals(existing: DataFrame, rescanned: DataFrame) -> DataFrame:
    """Return inserted, deleted and updated signals of ``rescanned`` bars with their correction date.

    A single shuffle by bar both finds the existing rows of those bars and matches them to new rows.
    """
    old = existing.selectExpr(
        *_KEY, "signal_label AS old_label", "buy_score AS old_score", "true AS was"
    )
    new = rescanned.selectExpr(
        *_KEY,
        "signal_label AS new_label",
        "buy_score AS new_score",
        "eligible",
        "changed_date",
    )
    corrected_date_sql = f"max(changed_date) OVER (PARTITION BY symbol, bar_date ORDER BY preset {UNBOUNDED_FRAME})"
    combined = old.unionByName(new, allowMissingColumns=True)
    restated = combined.withColumn("corrected_date", expr(corrected_date_sql)).filter(
        "corrected_date IS NOT NULL"
    )
    value_columns = (
        "old_label",
        "new_label",
        "old_score",
        "new_score",
        "corrected_date",
    )
    matched = restated.groupBy("symbol", "bar_date", "preset").agg(
        *(F.max(name).alias(name) for name in value_columns),
        expr("count_if(was) > 0 AS was"),
        expr("count_if(eligible) > 0 AS now"),
    )
    action_sql = """CASE WHEN now AND NOT was THEN 'insert' WHEN was AND NOT now THEN 'delete'
        WHEN NOT (old_label <=> new_label AND old_score <=> new_score) THEN 'update' END"""
    changes = matched.withColumn("action", expr(action_sql)).filter(
        "action IS NOT NULL"
    )
    return changes.select(names(CHANGE))


def _merge_rescanned(existing: DataFrame, rescanned: DataFrame) -> DataFrame:
    """Replace the rows of ``rescanned`` bars in ``existing`` and cluster the result by month.

    Range partitioning by month and symbol co-locates each bar's rows and limits a task to a few
    months, so one shuffle serves both the merge and the write.
    """
    updates = rescanned.drop("changed_date", "new_day")
    rows = existing.unionByName(updates, allowMissingColumns=True).withColumn(
        "month", expr(_MONTH)
    )
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, ceil(rows.count() / ROWS_PER_TASK))
    is_rescanned = "count(eligible) OVER (PARTITION BY month, symbol, bar_date) > 0"
    return (
        rows.repartitionByRange(num_partitions, "month", "symbol")
        .withColumn("is_rescanned", expr(is_rescanned))
        .filter("eligible OR NOT is_rescanned")
        .select(names(REBUILT_HISTORY_SCHEMA))
    )
