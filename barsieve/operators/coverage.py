"""Market-wide estimates from mergeable sketches, and sessionization of polled ticks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from barsieve.functions.clock import epoch_seconds
from barsieve.functions.select import PRECEDING_FRAME

PERCENTILES = (10, 25, 50, 75, 90, 99)
SESSION_GAP_SECONDS = 300

POLLING_SESSION_SCHEMA = """symbol string, first_ts timestamp_ntz, last_ts timestamp_ntz, tick_count bigint,
    no_price_count bigint"""

# The relative rank error is at most 1/2000; distinct counts have a standard error of 0.7%.
_QUANTILE_ACCURACY = 2000
_SKETCH_BITS = 15


def compute_screen_quantiles(
    bars: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate monthly percentiles of close and traded value across all symbols."""
    fractions = ", ".join(str(pct / 100) for pct in percentiles)
    unpivot_expr = "stack(2, 'close', close_price, 'value', volume * close_price) AS (measure, value)"
    return (
        bars.selectExpr("trunc(bar_date, 'month') AS month_start", unpivot_expr)
        .filter("value IS NOT NULL")
        .groupBy("month_start", "measure")
        .agg(
            expr("count(*) AS value_count"),
            expr(
                f"approx_percentile(value, array({fractions}), {_QUANTILE_ACCURACY}) AS estimate"
            ),
        )
        .withColumn("pct", lit(list(percentiles)))
        .selectExpr(
            "month_start", "measure", "value_count", "inline(arrays_zip(pct, estimate))"
        )
        .select("month_start", "measure", "pct", "value_count", "estimate")
    )


def compute_poll_coverage(ticks: DataFrame) -> DataFrame:
    """Estimate distinct symbols and symbol-minutes per day, plus an ``all`` row for the total.

    The total merges the daily HLL sketches, so the ticks are read once and never shuffled.
    """
    distinct_keys = {
        "symbols": "symbol",
        "symbol_minutes": f"symbol, {epoch_seconds('ts')} DIV 60",
    }
    sketches = [
        expr(f"hll_sketch_agg(xxhash64({key}), {_SKETCH_BITS}) AS {name}")
        for name, key in distinct_keys.items()
    ]
    daily_sketches = ticks.groupBy(expr("date(ts) AS day")).agg(
        expr("count(*) AS row_count"), *sketches
    )
    daily = daily_sketches.selectExpr(
        "string(day) AS period_name", "row_count", *distinct_keys
    )
    total = daily_sketches.selectExpr(
        "'all'",
        "coalesce(sum(row_count), 0)",
        *(f"hll_union_agg({name})" for name in distinct_keys),
    )
    estimates = [f"hll_sketch_estimate({name}) AS {name}" for name in distinct_keys]
    return daily.union(total).selectExpr("period_name", "row_count", *estimates)


def _aggregate_sessions(sessions: DataFrame, group_expr: str) -> DataFrame:
    aggs = (
        "min(first_ts) AS first_ts",
        "max(last_ts) AS last_ts",
        "sum(tick_count) AS tick_count",
        "sum(no_price_count) AS no_price_count",
    )
    keyed = sessions.selectExpr("*", f"{group_expr} AS part")
    return keyed.groupBy("symbol", "part").agg(*map(expr, aggs)).drop("part")


def build_partial_sessions(
    ticks: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Pre-aggregate each symbol's ticks into time buckets of ``gap_seconds``.

    A session cannot break within a bucket. Regardless of skew, this leaves one row per symbol and
    bucket for `join_spells` to merge.
    """
    single_tick_sessions = ticks.selectExpr(
        "symbol",
        "ts AS first_ts",
        "ts AS last_ts",
        "1 AS tick_count",
        "int(coalesce(last_price, 0) = 0) AS no_price_count",
    )
    return _aggregate_sessions(
        single_tick_sessions, f"{epoch_seconds('first_ts')} DIV {gap_seconds}"
    )


def join_spells(pieces: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Merge each symbol's partial sessions that overlap or are at most ``gap_seconds`` apart."""
    window_spec = "PARTITION BY symbol ORDER BY first_ts"
    previous_end = f"max(last_ts) OVER ({window_spec} {PRECEDING_FRAME})"
    marked = pieces.selectExpr(
        "*", f"first_ts - {previous_end} > INTERVAL {gap_seconds} SECONDS AS after_gap"
    )
    return _aggregate_sessions(marked, f"count_if(after_gap) OVER ({window_spec})")
