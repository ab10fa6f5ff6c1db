"""Operators for the monitor's log of classified ticks, whose two flags track the last alert sent."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from barsieve.functions.clock import truncate_to_minute
from barsieve.operators.alerts import DEFAULT_PAIR_FLAGS
from barsieve.operators.joins import broadcast_if_small, skew_aware_join
from barsieve.operators.keyed import keep_last
from barsieve.operators.ranking import with_row_number
from barsieve.operators.ticks import Watchlist
from barsieve.schemas import INPUT_SCHEMAS, PAIR_KEY, names

FLAG_COLUMNS = tuple(DEFAULT_PAIR_FLAGS)
LAST_FLAG_AGGREGATES = [
    f"max_by({flag}, IF({flag} IS NULL, NULL, row_no)) AS {flag}"
    for flag in FLAG_COLUMNS
]
_COLUMNS = names(INPUT_SCHEMAS["tick_log"])
VALUE_COLUMNS = [name for name in _COLUMNS if name not in ("row_no", *FLAG_COLUMNS)]

# Stored and shared logs are partitioned by 15-minute interval of tick time, e.g. 2024-06-28T1015.
PARTITION_MINUTES = 15
QUARTER_HOUR_SQL = f"""format_string(
    '%sT%02d%02d', string(date(ts)), hour(ts), minute(ts) - minute(ts) % {PARTITION_MINUTES})"""


def get_logged_flags(tick_log: DataFrame) -> DataFrame:
    """Return each pair's last non-null flag values in write order, row count and latest timestamp."""
    agg_exprs = (
        *LAST_FLAG_AGGREGATES,
        "count(*) AS logged_rows",
        "max(ts) AS last_logged_at",
    )
    return tick_log.groupBy(*PAIR_KEY).agg(*map(expr, agg_exprs))


def summarize_log_by_pair(tick_log: DataFrame) -> DataFrame:
    """Return the row count, time range and latest price for each pair."""
    agg_exprs = (
        "count(*) AS kept_rows",
        "min(ts) AS first_ts",
        "max(ts) AS last_ts",
        "max_by(last_price, ts) AS last_price",
    )
    return tick_log.groupBy(*PAIR_KEY).agg(*map(expr, agg_exprs))


def restore_flags(pairs: DataFrame, tick_log: DataFrame) -> DataFrame:
    """Restore the flags for each of ``pairs`` from the log, using defaults where none were logged."""
    state = pairs.select(*PAIR_KEY).join(
        get_logged_flags(tick_log), list(PAIR_KEY), "left"
    )
    return state.fillna({**DEFAULT_PAIR_FLAGS, "logged_rows": 0})


def overwrite_flags(rows: DataFrame, flags: DataFrame) -> DataFrame:
    """Replace each log row's flags with its pair's values from ``flags``."""
    joined_df = skew_aware_join(
        rows.drop(*FLAG_COLUMNS),
        flags.select(*PAIR_KEY, *FLAG_COLUMNS),
        PAIR_KEY,
        "left",
    )
    return joined_df.select(_COLUMNS)


def select_non_default_flags(state: DataFrame) -> DataFrame:
    """Select the pairs with non-default flags, broadcast if small for a join with the log."""
    is_non_default = " OR ".join(
        f"{flag} <> {default}" for flag, default in DEFAULT_PAIR_FLAGS.items()
    )
    return broadcast_if_small(
        state.select(*PAIR_KEY, *FLAG_COLUMNS).filter(is_non_default)
    )


def prepare_stored_rows(tick_log: DataFrame) -> DataFrame:
    """Project stored log rows to the input schema of `last_per_minute`."""
    return tick_log.selectExpr("row_no", *VALUE_COLUMNS, "false AS is_new")


def get_minute_closing_ticks(ticks: DataFrame) -> DataFrame:
    """Return the last tick per symbol and minute. Earlier ticks are never logged for any preset."""
    with_minute = ticks.selectExpr("*", f"{truncate_to_minute('ts')} AS minute")
    return keep_last(with_minute, ["symbol", "minute"], ["ts", "seq"]).drop("minute")


def prepare_new_rows(classified_ticks: DataFrame, tick_id: str) -> DataFrame:
    """Project classified ticks for `last_per_minute`, using ``tick_id`` as a provisional ``row_no``."""
    return classified_ticks.selectExpr(
        f"{tick_id} AS row_no", *VALUE_COLUMNS, "true AS is_new"
    )


def build_minute_closing_rows(ticks: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Build new log rows from each pair's last tick per minute, deduplicating before preset fan-out."""
    return prepare_new_rows(
        watchlist.classify(get_minute_closing_ticks(watchlist.watchable(ticks))), "seq"
    )


def last_per_minute(rows: DataFrame) -> DataFrame:
    """Deduplicate by pair and minute, keeping the latest new row, or else the last one stored."""
    with_minute = rows.selectExpr("*", f"{truncate_to_minute('ts')} AS minute")
    order_by = ["is_new", "IF(is_new, ts, minute)", "row_no"]
    return keep_last(with_minute, [*PAIR_KEY, "minute"], order_by).drop("minute")


def derive_flags_from_labels(classified_ticks: DataFrame) -> DataFrame:
    """Derive each pair's flags from its latest label. Pairs with no labelled tick are omitted."""
    latest_is_entry = expr(
        "max_by(signal_label = 'Entry', struct(ts, seq)) AS buy_sent"
    )
    pairs = (
        classified_ticks.filter("signal_label IS NOT NULL")
        .groupBy(*PAIR_KEY)
        .agg(latest_is_entry)
    )
    return pairs.selectExpr("*", "NOT buy_sent AS sell_sent")


def get_retained_log_rows(tick_log: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Return the last stored row for each pair and minute that is absent from ``new_rows``.

    Only the keys of new rows are shuffled, and only for minutes present in the log. The number of
    distinct minutes is bounded by the calendar, so they are safe to broadcast.
    """
    minute_expr = f"{truncate_to_minute('ts')} AS minute"
    logged_minutes = broadcast(tick_log.selectExpr(minute_expr).distinct())
    new_keys = new_rows.selectExpr("row_no", *PAIR_KEY, "ts", "is_new", minute_expr)
    overlapping_keys = new_keys.join(logged_minutes, "minute", "left_semi").drop(
        "minute"
    )
    rows = prepare_stored_rows(tick_log).unionByName(
        overlapping_keys, allowMissingColumns=True
    )
    return last_per_minute(rows).filter("NOT is_new")


def assign_row_numbers_after(new_rows: DataFrame, last_row_no: int) -> DataFrame:
    """Assign increasing ``row_no`` values after ``last_row_no``, ordered by time, tick and preset."""
    order_by = ["ts", "row_no", "preset"]
    single_group_df = new_rows.withColumn("log", lit(0))
    numbered_df = with_row_number(
        single_group_df, "log", order_by, "place", few_groups=True
    )
    return numbered_df.withColumn("row_no", col("place") + last_row_no).select(
        new_rows.columns
    )
