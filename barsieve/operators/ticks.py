"""Filter polled quotes by session, join them to the active watchlist, and label Entry or Exit.

Everything except the aggregations supports both batch and streaming DataFrames.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from barsieve.functions.clock import TRADING_SESSIONS, Session, session_name
from barsieve.operators.dates import AsOf, with_calendar
from barsieve.operators.history import COPY_PRECEDENCE, merge_copies, runs
from barsieve.operators.joins import BROADCAST_ROWS, Lookup
from barsieve.operators.keyed import keep_last
from barsieve.runtime import materialize, run_concurrently
from barsieve.schemas import LEVEL_COLUMNS, PAIR_KEY

CLASSIFIED_TICK_SCHEMA = """seq bigint, preset string, symbol string, ts timestamp_ntz, rec_date date,
    last_price double, low_price double, breakout_h double, breakout_l double, breakout_mh double,
    breakout_ml double, signal_label string"""

# The first matching rule applies: in the channel's lowest quarter, below the channel, back inside
# it after a dip below, in or above its highest quarter. A last price of 0 means no trade.
TICK_LABEL_SQL = """CASE
    WHEN last_price = 0 THEN NULL
    WHEN last_price > breakout_l AND last_price < breakout_ml THEN 'Entry'
    WHEN last_price < breakout_l THEN 'Exit'
    WHEN last_price > breakout_l AND low_price < breakout_l THEN 'Entry'
    WHEN last_price > breakout_mh THEN 'Entry'
    END"""


def filter_session_ticks(
    ticks: DataFrame, sessions: Sequence[Session] = TRADING_SESSIONS
) -> DataFrame:
    """Keep only the ticks polled during one of ``sessions``."""
    return ticks.filter(session_name("ts", sessions).isNotNull())


def deduplicate_ticks(ticks: DataFrame) -> DataFrame:
    """Deduplicate redelivered ticks by ``seq``, and by preset if that column is present.

    Duplicates are identical in every column. Including the string columns in the key keeps them out
    of the aggregation buffer, which lets Spark use a hash aggregate instead of a sort aggregate.
    """
    string_columns = [name for name, dtype in ticks.dtypes if dtype == "string"]
    return ticks.dropDuplicates(["seq", *string_columns])


def get_run_entries(signal_log: DataFrame) -> DataFrame:
    """Return each run's Entry rows and levels, collapsing its other rows into one null-symbol row."""
    entry_key = [
        f"IF(signal_label = 'Entry', {name}, NULL) AS {name}" for name in PAIR_KEY
    ]
    signal_columns = (
        "rec_date",
        "bar_date",
        *PAIR_KEY,
        "close_price",
        "signal_label",
        *LEVEL_COLUMNS,
    )
    merged_df = merge_copies(signal_log.select(*signal_columns, "origin", "row_no"))
    keyed_df = merged_df.selectExpr(
        "rec_date", *entry_key, *LEVEL_COLUMNS, "origin", "row_no"
    )
    return keep_last(keyed_df, ["rec_date", *PAIR_KEY], COPY_PRECEDENCE).drop(
        "origin", "row_no"
    )


def build_watchlists(signal_log: DataFrame) -> DataFrame:
    """Return each run's Entry rows, valid from the next day through the day of the next run."""
    run_entries = materialize(get_run_entries(signal_log))
    return with_calendar(
        run_entries.filter("symbol IS NOT NULL"), "rec_date", among=run_entries
    ).selectExpr(
        *run_entries.columns,
        "date_add(rec_date, 1) AS valid_from",
        "next_date AS valid_to",
        "next_date IS NULL AS is_latest",
    )


@dataclass(frozen=True)
class Watchlist:
    """The symbols and breakout levels to monitor for each run in the signal history."""

    runs: AsOf
    entries: Lookup

    @classmethod
    def from_log(cls, signal_log: DataFrame) -> "Watchlist":
        """Build a watchlist from both copies of the history. Runs without entries match no ticks."""
        run_entries = materialize(get_run_entries(signal_log))
        entries = Lookup(
            run_entries.filter("symbol IS NOT NULL"), ("rec_date", "symbol")
        )
        return cls(AsOf.among(run_entries, "rec_date"), entries)

    @classmethod
    def from_runs(
        cls, stored_signals: DataFrame, run_date_by_day: Mapping[date, date]
    ) -> "Watchlist":
        """Build a pinned watchlist covering only the days in ``run_date_by_day``."""
        is_active_run = col("rec_date").isin(list(set(run_date_by_day.values())))
        entries = stored_signals.filter(
            is_active_run & expr("signal_label = 'Entry'")
        ).fillna({"row_no": 0})
        latest_entries = runs(
            entries.select("rec_date", *PAIR_KEY, *LEVEL_COLUMNS, "row_no")
        ).drop("row_no")
        run_date_by_prev_day = {
            day - timedelta(days=1): run_date
            for day, run_date in run_date_by_day.items()
        }
        run_lookup = AsOf.known(
            stored_signals.sparkSession, "rec_date", run_date_by_prev_day
        )
        return cls(run_lookup, Lookup(latest_entries, ("rec_date", "symbol")).pinned())

    def pinned(self, broadcast_rows: int = BROADCAST_ROWS) -> "Watchlist":
        """Return a copy of this watchlist prepared for a stream-static join."""
        spark = self.entries.rows.sparkSession
        tasks = (self.runs.pinned, lambda: self.entries.pinned(broadcast_rows))
        return Watchlist(*run_concurrently(spark, *tasks))

    def fitted_to(self, ticks: DataFrame) -> "Watchlist":
        """Prune the watchlist to the active runs for ``ticks``, then to their symbols if still large."""
        dated_ticks = self._dated(ticks)
        return Watchlist(
            self.runs,
            self.entries.narrowed_to(dated_ticks, "rec_date").fitted_to(dated_ticks),
        )

    def watchable(self, ticks: DataFrame) -> DataFrame:
        """Prefilter to the ticks watched by any preset. The result may include false positives."""
        return self.entries.may_match(self._dated(ticks)).select(ticks.columns)

    def classify(self, ticks: DataFrame) -> DataFrame:
        """Join each tick to every preset that watches its symbol, adding levels and a signal label.

        The active run is the latest one before the tick's date. There is no fallback to older runs.
        """
        watched_ticks = self.entries.join(self._dated(ticks), spread_by="ts")
        return watched_ticks.selectExpr("*", f"{TICK_LABEL_SQL} AS signal_label")

    def _dated(self, ticks: DataFrame) -> DataFrame:
        return self.runs.attach(ticks, expr("date_sub(date(ts), 1)"), "inner")


def aggregate_daily_bars(ticks: DataFrame) -> DataFrame:
    """Aggregate traded ticks into provisional daily OHLCV bars. Tick volume is cumulative per day."""
    agg_exprs = (
        "count(*) AS tick_count",
        "min_by(last_price, struct(ts, seq)) AS open_price",
        "max(last_price) AS high_price",
        "min(last_price) AS low_price",
        "max_by(last_price, struct(ts, seq)) AS close_price",
        "max(volume) AS volume",
    )
    by_symbol_day = ticks.filter("last_price > 0").groupBy(
        "symbol", expr("date(ts) AS trade_date")
    )
    return by_symbol_day.agg(*map(expr, agg_exprs))
