"""Query the signal history, merge its local and shared copies, and detect changes between runs."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from barsieve.functions.exact import from_units, to_units
from barsieve.operators.dates import get_latest_date, with_calendar
from barsieve.operators.keyed import keep_last
from barsieve.schemas import PAIR_KEY

# Deduplication order: prefer the shared copy, then the most recently written row.
COPY_PRECEDENCE = ("origin = 'shared'", "row_no")

_BAR_KEY = ("bar_date", *PAIR_KEY)


def select_local_copy(signal_log: DataFrame) -> DataFrame:
    """Select the rows written by the scan."""
    return signal_log.filter("origin = 'local'").drop("origin")


def select_shared_copy(signal_log: DataFrame) -> DataFrame:
    """Select the rows from the published sheet."""
    return signal_log.filter("origin = 'shared'").drop("origin")


def merge_copies(signal_log: DataFrame) -> DataFrame:
    """Merge both copies, keeping one whole row per bar date, symbol, preset and close price."""
    return keep_last(
        signal_log, ["bar_date", *PAIR_KEY, "close_price"], COPY_PRECEDENCE
    )


def runs(history: DataFrame) -> DataFrame:
    """Return the most recently written row for each run, symbol and preset."""
    return keep_last(history, ["rec_date", *PAIR_KEY], ["row_no"])


def latest_run(history: DataFrame) -> DataFrame:
    """Return the rows of `runs` with the latest ``rec_date``."""
    return runs(history.filter(col("rec_date") == get_latest_date(history, "rec_date")))


def get_superseded_rows(history: DataFrame, run_df: DataFrame) -> DataFrame:
    """Return the history rows that match ``run_df`` on bar date, symbol and preset.

    Rows for other bar dates are filtered out before the shuffle.
    """
    bar_dates_df = broadcast(run_df.select("bar_date").distinct())
    return history.join(bar_dates_df, "bar_date", "left_semi").join(
        run_df, list(_BAR_KEY), "left_semi"
    )


def exclude_superseded_rows(run_df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Drop the rows of ``run_df`` that match ``other_df`` on bar date, symbol and preset."""
    return run_df.join(other_df, list(_BAR_KEY), "left_anti").select(run_df.columns)


def get_retained_history(
    history: DataFrame, run_df: DataFrame, rec_date: date | None
) -> DataFrame:
    """Return the history rows retained when ``run_df`` replaces the run for ``rec_date``.

    Rows are deduplicated by bar date, symbol and preset. The new run takes precedence, so a symbol
    without a new bar moves to the new run. History rows with a null ``bar_date`` are dropped.
    """
    run_date = lit(rec_date).cast("date")
    other_runs_df = history.filter(
        col("bar_date").isNotNull() & ~col("rec_date").eqNullSafe(run_date)
    )
    deduplicated_df = keep_last(other_runs_df, _BAR_KEY, ["row_no"])
    return deduplicated_df.join(run_df, list(_BAR_KEY), "left_anti").select(
        history.columns
    )


def with_profile(signals: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left-join profiles to add ``has_profile``, the uppercase company name, market and sector."""
    lookup_df = profiles.selectExpr(
        "symbol", "true AS has_profile", "upper(company) AS company", "market", "sector"
    )
    return signals.join(lookup_df, "symbol", "left").fillna(False, ["has_profile"])


def summarize_by_sector(signals: DataFrame) -> DataFrame:
    """Aggregate the output of `with_profile` by run, preset, market and sector."""
    entry_value_expr = from_units(
        f"sum(IF(signal_label = 'Entry', {to_units('value_m')}, NULL))"
    )
    agg_exprs = (
        "count(*) AS signals",
        "count_if(signal_label = 'Entry') AS entries",
        "count_if(signal_label = 'Exit') AS exits",
        f"coalesce({entry_value_expr}, 0) AS entry_value_m",
    )
    entry_share_expr = (
        "try_divide(entries, sum(entries) OVER (PARTITION BY rec_date, preset))"
    )
    return (
        signals.fillna("(unknown)", ["market", "sector"])
        .groupBy("rec_date", "preset", "market", "sector")
        .agg(*map(expr, agg_exprs))
        .selectExpr("*", f"{entry_share_expr} AS entry_share")
    )


def compute_preset_consensus(signals: DataFrame) -> DataFrame:
    """List the Entry and Exit presets and their consensus for each run and labelled symbol."""
    agg_exprs = (
        "count(*) AS preset_count",
        "sort_array(collect_list(IF(signal_label = 'Entry', preset, NULL))) AS entry_presets",
        "sort_array(collect_list(IF(signal_label = 'Exit', preset, NULL))) AS exit_presets",
        "coalesce(sum(buy_score), 0) AS score_sum",
    )
    verdict_expr = """CASE WHEN size(exit_presets) = 0 THEN 'Entry'
        WHEN size(entry_presets) = 0 THEN 'Exit' ELSE 'Mixed' END AS verdict"""
    return (
        signals.groupBy("rec_date", "symbol")
        .agg(*map(expr, agg_exprs))
        .filter("size(entry_presets) + size(exit_presets) > 0")
        .selectExpr("*", verdict_expr)
    )


def signal_changes(signals: DataFrame) -> DataFrame:
    """Find (symbol, preset) pairs that were added, removed or relabelled since the previous run.

    ``runs_held`` is the number of runs the previous state lasted. Absences are inferred from gaps
    between a pair's rows, which avoids cross-joining pairs with runs.
    """
    pair_window = "(PARTITION BY symbol, preset ORDER BY run_no)"
    transitions_expr = """stack(2,
        run_no, rec_date, previous_date, old_state, state,
        run_no + 1, next_date, rec_date, state, IF(leaves, 'Absent', state)
        ) AS (run_no, rec_date, previous_run, old_state, new_state)"""
    return (
        with_calendar(signals, "rec_date", among=signals)
        .selectExpr(
            "*", "dates_before AS run_no", "coalesce(signal_label, 'Neutral') AS state"
        )
        .selectExpr(
            "*",
            f"""IF(lag(run_no) OVER {pair_window} = run_no - 1, lag(state) OVER {pair_window}, 'Absent')
                AS old_state""",
            f"NOT lead(run_no) OVER {pair_window} <=> run_no + 1 AND dates_after > 0 AS leaves",
        )
        .selectExpr(*PAIR_KEY, transitions_expr)
        .filter("old_state <> new_state AND run_no > 0")
        .selectExpr(
            "rec_date",
            *PAIR_KEY,
            "previous_run",
            "old_state",
            "new_state",
            f"run_no - lag(run_no, 1, 0) OVER {pair_window} AS runs_held",
        )
    )
