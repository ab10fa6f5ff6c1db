"""Select the symbols and fetched pages to ingest, and audit the load results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barsieve.operators.bars import SCAN_HORIZON
from barsieve.operators.keyed import keep_first, keep_last
from barsieve.runtime import shuffle_partitions
from barsieve.schemas import PRICE_COLUMNS, PROFILE_RECORD_SCHEMA, names
from barsieve.sources import pages

_IS_LOADABLE = "symbol RLIKE '^[A-Z]'"


def get_symbol_universe(listings: DataFrame) -> DataFrame:
    """Return distinct listed symbols starting with an uppercase ASCII letter, unnormalized."""
    agg_exprs = ("min(line_no) AS first_line", "count(*) AS times_listed")
    return listings.filter(_IS_LOADABLE).groupBy("symbol").agg(*map(expr, agg_exprs))


def get_current_profiles(listings: DataFrame, profile_pages: DataFrame) -> DataFrame:
    """Return the profile from each listed symbol's latest valid page."""
    latest_df = keep_last(
        pages.profiles(profile_pages), ["symbol"], ["fetched_at", "page_id"]
    )
    listed_df = latest_df.join(listings.select("symbol").distinct(), "symbol")
    return listed_df.select("symbol", *names(PROFILE_RECORD_SCHEMA))


def get_load_attempts(profiles: DataFrame, history_pages: DataFrame) -> DataFrame:
    """Return the latest fetched page, if any, and fetch times for each loadable profiled symbol.

    The partition count is fixed because pages compress so well that Spark would otherwise parse
    them in too few tasks.
    """
    recency_expr = "IF(html IS NULL, NULL, struct(fetched_at, page_id))"
    agg_exprs = (
        f"max_by(page_id, {recency_expr}) AS page_id",
        f"max_by(html, {recency_expr}) AS html",
        "min(fetched_at) AS first_fetch",
        "max(fetched_at) AS last_fetch",
    )
    fetches_df = history_pages.groupBy("symbol").agg(*map(expr, agg_exprs))
    symbols_df = profiles.filter(_IS_LOADABLE).select("symbol")
    repartitioned_df = symbols_df.repartition(
        shuffle_partitions(profiles.sparkSession), "symbol"
    )
    return repartitioned_df.join(fetches_df.hint("merge"), "symbol", "left")


def parse_loaded_bars(attempts: DataFrame) -> DataFrame:
    """Parse the bars from each load attempt's page, keeping the first row for duplicate dates."""
    bars = keep_first(
        pages.parse_history_bars(attempts), ["symbol", "bar_date"], ["row_index"]
    )
    day_no_expr = f"{SCAN_HORIZON - 1} - row_index AS day_no"
    return bars.selectExpr(
        "symbol", "bar_date", day_no_expr, *PRICE_COLUMNS, "adj_close", "volume"
    )


def parse_page_bars(history_pages: DataFrame) -> DataFrame:
    """Parse bars from all pages, keeping the latest page's first row for each symbol and date."""
    parsed_df = pages.parse_history_bars(history_pages, carry=["fetched_at"])
    return keep_last(
        parsed_df, ["symbol", "bar_date"], ["fetched_at", "page_id", "-row_index"]
    )


def build_load_audit(attempts: DataFrame, bars: DataFrame) -> DataFrame:
    """Build one audit row with attempted, loaded and failed symbol counts and the load times."""
    bar_counts_df = bars.groupBy("symbol").agg(expr("count(*) AS bars"))
    return attempts.join(bar_counts_df, "symbol", "left").selectExpr(
        "count(*) AS attempted",
        "count(bars) AS loaded",
        "count_if(bars IS NULL) AS failed",
        "count_if(page_id IS NULL) AS no_page",
        "count_if(page_id IS NOT NULL AND bars IS NULL) AS unreadable",
        "coalesce(sum(bars), 0) AS bar_count",
        "min(first_fetch) AS started_at",
        "max(last_fetch) AS finished_at",
    )


def upsert_index_returns(
    index_pages: DataFrame, existing_df: DataFrame | None = None
) -> DataFrame:
    """Upsert each day's index returns from its latest complete page into ``existing_df``.

    Rows record their source page, so an older or replayed page never overwrites a newer one.
    """
    complete_df = (
        pages.parse_index_returns(index_pages).filter("complete").drop("complete")
    )
    combined_df = (
        complete_df if existing_df is None else complete_df.unionByName(existing_df)
    )
    return keep_last(combined_df, ["as_of"], ["fetched_at", "page_id"])
