"""Deduplicate raw loads to one bar per symbol and date, and select the scan's lookback horizon."""

from collections.abc import Callable, Mapping
from datetime import date
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, when, xxhash64

from barsieve.functions.exact import (
    UNITS_PER_WHOLE,
    exact_difference,
    percent,
    to_units,
)
from barsieve.functions.select import SYMBOL_WINDOW, UNBOUNDED_FRAME
from barsieve.operators.dates import with_calendar
from barsieve.operators.keyed import keep_first, keep_last
from barsieve.schemas import PRICE_COLUMNS

# The scan's lookback in bars, and the minimum history needed to compute a one-month change.
# Symbols with fewer bars than the minimum are skipped.
SCAN_HORIZON = 101
MIN_BARS = 21

# Target number of raw bars for one task to clean and sort.
BARS_PER_TASK = 400_000


def _nullify_non_finite_prices(raw_bars: DataFrame) -> DataFrame:
    prices = [
        f"IF(abs({name}) < double('inf'), {name}, NULL) AS {name}"
        for name in PRICE_COLUMNS
    ]
    return raw_bars.selectExpr("symbol", "bar_date", "bar_id", *prices, "volume")


def current_bars(raw_bars: DataFrame) -> DataFrame:
    """Keep the entire last-loaded row per symbol and date, with non-finite prices set to null."""
    dated = _nullify_non_finite_prices(raw_bars).filter("bar_date IS NOT NULL")
    return keep_last(dated, ["symbol", "bar_date"], ["bar_id"])


def original_bars(raw_bars: DataFrame) -> DataFrame:
    """Like `current_bars`, but keep the first-loaded row, ignoring later corrections."""
    dated = _nullify_non_finite_prices(raw_bars).filter("bar_date IS NOT NULL")
    return keep_first(dated, ["symbol", "bar_date"], ["bar_id"])


def repartition_by_symbol(
    raw_bars: DataFrame,
    clean: Callable[[DataFrame], DataFrame],
    per_task: float | None = None,
) -> DataFrame:
    """Apply ``clean`` to ``raw_bars``, partitioned by symbol into tasks of bounded size.

    Each task gets about ``per_task`` rows (default `BARS_PER_TASK`), and the task count is a
    multiple of the cluster's cores. Repartitioning first lets cleaning and window functions share
    one shuffle, and no task holds a whole file split. Skewed symbols that exceed ``per_task`` on
    their own are deduplicated separately, then unioned with the rest in a second shuffle. There
    are fewer such symbols than tasks.
    """
    per_task = per_task or BARS_PER_TASK
    cores = raw_bars.sparkSession.sparkContext.defaultParallelism
    # Unlike the symbol, its hash is never null, so every row matches exactly one of the filters.
    key = xxhash64("symbol")
    skewed_keys_agg = collect_list(when(col("count") > per_task, key))
    row_count, skewed_keys = (
        raw_bars.groupBy("symbol").count().agg(F.sum("count"), skewed_keys_agg).first()
    )
    if (row_count or 0) <= per_task:
        return clean(raw_bars)
    num_partitions = cores * ceil(row_count / per_task / cores)
    if not skewed_keys:
        return clean(raw_bars.repartition(num_partitions, "symbol"))
    unskewed = clean(
        raw_bars.filter(~key.isin(skewed_keys)).repartition(num_partitions, "symbol")
    )
    return unskewed.union(clean(raw_bars.filter(key.isin(skewed_keys)))).repartition(
        num_partitions, "symbol"
    )


def revised_bars(
    raw_bars: DataFrame, seen: Column, corrected: bool = True
) -> DataFrame:
    """Return the current bars, flagged as ``changed`` or ``added`` relative to the ``seen`` rows.

    The baseline is the last-loaded ``seen`` version of each bar if ``corrected`` is true, and the
    first-loaded version otherwise.
    """
    values = f"struct({', '.join(PRICE_COLUMNS)}, volume)"
    agg_func = "max_by" if corrected else "min_by"
    dated = (
        _nullify_non_finite_prices(raw_bars)
        .filter("bar_date IS NOT NULL")
        .withColumn("seen", seen)
    )
    versions = dated.groupBy("symbol", "bar_date").agg(
        expr(f"max_by({values}, bar_id) AS now"),
        expr(f"{agg_func}({values}, IF(seen, bar_id, NULL)) AS was"),
    )
    flags = ("NOT was <=> now AS changed", "was IS NULL AS added")
    return versions.selectExpr("symbol", "bar_date", "now.*", *flags)


def select_bars_to_recompute(
    revised: DataFrame, horizon: int = SCAN_HORIZON
) -> DataFrame:
    """Select the `revised_bars` with a change in their horizon, plus the lookback bars they need.

    Affected bars get the date of the most recent change as ``changed_date``. ``new_day`` is true
    if the bar and all later bars of its symbol are newly added.
    """
    lookback = f"({SYMBOL_WINDOW} ROWS BETWEEN {horizon - 1} PRECEDING AND CURRENT ROW)"
    lookahead = (
        f"({SYMBOL_WINDOW} ROWS BETWEEN CURRENT ROW AND {horizon - 1} FOLLOWING)"
    )
    last_seen_date = (
        f"max(IF(added, NULL, bar_date)) OVER ({SYMBOL_WINDOW} {UNBOUNDED_FRAME})"
    )
    flagged = revised.selectExpr(
        "*",
        f"coalesce(bar_date > {last_seen_date}, true) AS new_day",
        f"max(changed) OVER ({SYMBOL_WINDOW} {UNBOUNDED_FRAME}) AS has_change",
    )
    candidates = flagged.filter("has_change").selectExpr(
        "*",
        f"max(IF(changed, bar_date, NULL)) OVER {lookback} AS changed_date",
        f"max(changed) OVER {lookahead} AS leads_up",
    )
    selected = candidates.filter("changed_date IS NOT NULL OR leads_up")
    return selected.drop("changed", "added", "has_change", "leads_up")


def get_trailing_bars(bars: DataFrame, horizon: int = SCAN_HORIZON) -> DataFrame:
    """Return each symbol's last ``horizon`` bars, with ``day_no`` ending at ``horizon - 1``.

    Numbering from the oldest bar leaves the rows in the sort order that the indicators need.
    """
    bars_after = f"count(*) OVER ({SYMBOL_WINDOW} {UNBOUNDED_FRAME}) - row_number() OVER ({SYMBOL_WINDOW})"
    return bars.withColumn(
        "day_no", expr(f"int({horizon - 1} - ({bars_after}))")
    ).filter("day_no >= 0")


def get_horizon_bars_since(bars: DataFrame, start_date: date) -> DataFrame:
    """Return the bars that `get_trailing_bars` selects as of ``start_date`` or any later date."""
    is_history = col("bar_date") <= start_date
    return (
        get_trailing_bars(bars.filter(is_history))
        .drop("day_no")
        .union(bars.filter(~is_history))
    )


def compute_history_stats(bars: DataFrame) -> DataFrame:
    """Compute each symbol's bar count, averages and extremes, ignoring nulls but not zeros."""
    aggs = (
        "count(*) AS bar_count",
        "min(bar_date) AS first_date",
        "max(bar_date) AS last_date",
        "avg(volume) AS volume_avg",
        f"try_divide(sum({to_units('close_price')}), count(close_price) * {UNITS_PER_WHOLE}) AS close_avg",
        "max(volume) AS volume_max",
        "min(low_price) AS low_min",
        "max(high_price) AS high_max",
    )
    return bars.groupBy("symbol").agg(*map(expr, aggs))


def latest_bars(raw_bars: DataFrame) -> DataFrame:
    """Return each symbol's latest bar, with its staleness in trading days as ``days_behind``."""
    dated = _nullify_non_finite_prices(raw_bars).filter("bar_date IS NOT NULL")
    latest = keep_last(dated, ["symbol"], ["bar_date", "bar_id"])
    return with_calendar(latest, "bar_date", among=dated).selectExpr(
        "symbol", "bar_date", *PRICE_COLUMNS, "volume", "dates_after AS days_behind"
    )


def audit_bar_quality(raw_bars: DataFrame) -> DataFrame:
    """Report dropped rows, invalid bars, missing trading days and ``scannable`` per symbol."""
    incomplete = " OR ".join(f"{name} IS NULL" for name in (*PRICE_COLUMNS, "volume"))
    implausible = f"least({', '.join(PRICE_COLUMNS)}) <= 0 OR high_price < low_price"
    daily_aggs = (
        "count(*) AS loads",
        f"max_by(bar_date IS NOT NULL AND ({incomplete}), bar_id) AS incomplete",
        f"max_by(bar_date IS NOT NULL AND ({implausible}), bar_id) AS implausible",
    )
    symbol_aggs = (
        "sum(loads) AS raw_rows",
        "sum(IF(bar_date IS NULL, loads, 0)) AS undated",
        "count(bar_date) AS kept",
        "count_if(incomplete) AS incomplete",
        "count_if(implausible) AS implausible",
        "max(dates_before) - min(dates_before) + 1 AS market_days",
    )
    daily = (
        _nullify_non_finite_prices(raw_bars)
        .groupBy("symbol", "bar_date")
        .agg(*map(expr, daily_aggs))
    )
    return (
        with_calendar(daily, "bar_date", among=raw_bars)
        .groupBy("symbol")
        .agg(*map(expr, symbol_aggs))
        .selectExpr(
            "symbol",
            "raw_rows",
            "undated",
            "raw_rows - undated - kept AS superseded",
            "kept",
            "incomplete",
            "implausible",
            "coalesce(market_days - kept, 0) AS missing_days",
            f"kept >= {MIN_BARS} AS scannable",
        )
    )


def reconcile_bars(store: DataFrame, vendor: DataFrame) -> DataFrame:
    """Compare two sources per symbol, reporting unmatched dates and close price differences."""
    store_closes = store.selectExpr(
        "symbol", "bar_date", "close_price AS ours", "true AS in_store"
    )
    vendor_closes = vendor.selectExpr(
        "symbol", "bar_date", "close_price AS theirs", "true AS in_vendor"
    )
    gap_pct = percent(
        f"abs({to_units('theirs')} - {to_units('ours')})", to_units("ours")
    )
    aggs = (
        "count_if(in_vendor IS NULL) AS store_only",
        "count_if(in_store IS NULL) AS vendor_only",
        "count_if(in_store AND in_vendor) AS in_both",
        "count_if(in_store AND in_vendor AND NOT ours <=> theirs) AS close_differs",
        f"max(IF(ours > 0, {gap_pct}, NULL)) AS max_gap_pct",
    )
    joined = store_closes.join(vendor_closes, ["symbol", "bar_date"], "full")
    return joined.groupBy("symbol").agg(*map(expr, aggs))


def consolidate(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Merge ``sources``, given in priority order, into one bar per symbol and date.

    Each source must be unique on symbol and date. The entire bar comes from the first ``source``
    with a positive close, falling back to the first that has the bar. ``close_spread`` is the
    range of the positive closes across the ``source_count`` candidates.
    """
    value_cols = (*PRICE_COLUMNS, "volume")
    ranked_sources = (
        df.select("symbol", "bar_date", *value_cols, lit(rank).alias("rank"))
        for rank, df in enumerate(sources.values())
    )
    precedence = f"IF(close_price > 0, rank, rank + {len(sources)})"
    valid_close = "IF(close_price > 0, close_price, NULL)"
    aggs = (
        *(f"min_by({name}, {precedence}) AS {name}" for name in (*value_cols, "rank")),
        "int(count(*)) AS source_count",
        f"max({valid_close}) AS most",
        f"min({valid_close}) AS least",
    )
    grouped = reduce(DataFrame.union, ranked_sources).groupBy("symbol", "bar_date")
    return grouped.agg(*map(expr, aggs)).select(
        "symbol",
        "bar_date",
        *value_cols,
        lit(list(sources))[col("rank")].alias("source"),
        "source_count",
        expr(f"{exact_difference('most', 'least')} AS close_spread"),
    )
