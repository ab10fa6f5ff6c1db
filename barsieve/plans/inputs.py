"""Cleaned input tables shared by the named queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barsieve.operators import history, ingestion, settings
from barsieve.operators.bars import (
    current_bars,
    repartition_by_symbol,
    get_trailing_bars,
)
from barsieve.operators.ticks import Watchlist, deduplicate_ticks, filter_session_ticks
from barsieve.runtime import new_work_dir
from barsieve.sources.archive import unpack_files
from barsieve.sources.inputs import read_input


class InputTables:
    """Accessors for the input tables in a data directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        """Read a raw input table by name."""
        return read_input(self.spark, self.folder, name)

    def bars(self) -> DataFrame:
        """Return the bars, deduplicated by symbol and date."""
        return current_bars(self.table("bars")).drop("bar_id")

    def bars_by_symbol(self) -> DataFrame:
        """Return the deduplicated bars, partitioned by symbol for time series operations."""
        return repartition_by_symbol(self.table("bars"), current_bars).drop("bar_id")

    def latest_bar_date(self) -> date | None:
        """Return the latest bar date, which is also the date of the current run."""
        return self.table("bars").selectExpr("max(bar_date)").first()[0]

    def horizon(self) -> DataFrame:
        """Return the bars in the scan's lookback window."""
        return get_trailing_bars(self.bars())

    def preset_table(self) -> DataFrame:
        """Return one row per preset, including unusable presets."""
        return settings.get_current_presets(self.table("presets"))

    def presets(self) -> list[settings.Preset]:
        """Collect the usable presets to the driver."""
        return settings.collect_usable_presets(self.preset_table())

    def recipients(self) -> DataFrame:
        """Return the subscribers who receive the daily report."""
        subscribers_df = settings.get_current_subscribers(self.table("subscribers"))
        return settings.get_report_recipients(subscribers_df, self.preset_table())

    def profiles(self) -> DataFrame:
        """Return the company profiles of the listed symbols."""
        return ingestion.get_current_profiles(
            self.table("listings"), self.table("profile_pages")
        )

    def history(self) -> DataFrame:
        """Return the local copy of the signal history, including duplicates."""
        return history.select_local_copy(self.table("signal_log"))

    def runs(self) -> DataFrame:
        """Return the signal history, deduplicated by run, symbol and preset."""
        return history.runs(self.history())

    def latest_run(self) -> DataFrame:
        """Return the rows of the latest stored run."""
        return history.latest_run(self.history())

    def latest_run_date(self) -> date | None:
        """Return the date of the latest stored run."""
        return self.history().selectExpr("max(rec_date)").first()[0]

    def session_ticks(self) -> DataFrame:
        """Return the deduplicated ticks polled during trading sessions."""
        return deduplicate_ticks(filter_session_ticks(self.table("ticks")))

    def watchlist(self) -> Watchlist:
        """Build the monitor's watchlist of price levels from the stored runs."""
        return Watchlist.from_log(self.table("signal_log"))

    def file_folder(self) -> str:
        """Unpack archived bar files into ``daily`` and ``vendor`` under a new directory."""
        work_dir = new_work_dir(self.spark, "bar-files")
        unpack_files(self.table("bar_files"), work_dir, subfolders=("daily", "vendor"))
        return work_dir
