"""Ingest bars and index returns from raw loads and fetched pages into stored tables."""

from datetime import date

from pyspark.sql import DataFrame

from barsieve.operators import ingestion
from barsieve.operators.bars import consolidate, current_bars
from barsieve.runtime import materialize, run_concurrently
from barsieve.schemas import BAR_STORE_SCHEMA
from barsieve.sources.bar_files import read_daily_bars, read_vendor_files
from barsieve.sources.store import DatedSnapshotTable, SnapshotTable, publish_snapshot

INDEX_HISTORY_SCHEMA = """as_of date, return_3m double, return_6m double, return_ytd double,
    fetched_at timestamp_ntz, page_id bigint"""


def refresh_bar_store(
    raw_bars: DataFrame, store_dir: str, as_of: date | None = None
) -> DataFrame:
    """Overwrite the ``bars`` table with the current bars in ``raw_bars``; quarantine undated rows.

    If ``as_of`` is earlier than the store's date, the data is stored under that date and does not
    replace the current snapshot.
    """
    spark = raw_bars.sparkSession
    bars, _ = run_concurrently(
        spark,
        lambda: DatedSnapshotTable(spark, f"{store_dir}/bars", BAR_STORE_SCHEMA).store(
            current_bars(raw_bars), as_of
        ),
        lambda: publish_snapshot(
            raw_bars.filter("bar_date IS NULL"), f"{store_dir}/undated_bars", as_of
        ),
    )
    return bars


def load_history(
    profiles: DataFrame,
    history_pages: DataFrame,
    store_dir: str,
    as_of: date | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Overwrite the ``bars`` and ``load_log`` tables from each profiled symbol's latest page.

    Symbols with a missing or unparseable page are counted in the load log and otherwise skipped.
    See `refresh_bar_store` for the behavior of ``as_of``.
    """
    attempts = ingestion.get_load_attempts(
        materialize(profiles.select("symbol")), history_pages
    )
    bars = publish_snapshot(
        ingestion.parse_loaded_bars(attempts), f"{store_dir}/bars", as_of
    )
    return bars, publish_snapshot(
        ingestion.build_load_audit(attempts, bars), f"{store_dir}/load_log", as_of
    )


def consolidate_history(
    raw_bars: DataFrame,
    history_pages: DataFrame,
    daily_dir: str,
    vendor_dir: str,
    store_dir: str,
) -> DataFrame:
    """Overwrite the ``bar_history`` table with the highest-priority bar per symbol and date.

    Source precedence is loaded bars, fetched pages, daily files, then vendor files. The result is
    valid input for both the scan and the backtest.
    """
    spark = raw_bars.sparkSession
    sources = {
        "store": current_bars(raw_bars),
        "page": ingestion.parse_page_bars(history_pages),
        "daily": read_daily_bars(spark, daily_dir),
        "vendor": read_vendor_files(spark, vendor_dir),
    }
    return publish_snapshot(consolidate(sources), f"{store_dir}/bar_history")


def upsert_index_history(index_pages: DataFrame, path: str) -> DataFrame:
    """Upsert complete pages by date into the table at ``path``, creating it if needed."""
    table = SnapshotTable(index_pages.sparkSession, path, INDEX_HISTORY_SCHEMA)
    return table.replace(ingestion.upsert_index_returns(index_pages, table.read()))
