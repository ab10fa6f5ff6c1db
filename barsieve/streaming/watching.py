"""Watchlist sources for tick streams: a static watchlist, or one loaded from the scan runs table."""

from bisect import bisect_left
from datetime import date
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from barsieve.operators.ticks import Watchlist
from barsieve.sources.store import PartitionedSnapshotTable, get_or_compute
from barsieve.streaming.base import StreamJob

# Batches with and without late ticks alternate and need different watchlists, so cache several.
_MAX_CACHED_WATCHLISTS = 4


class DynamicWatchlist:
    """A watchlist that loads only the scan runs in effect on the dates of each batch's ticks.

    New scan runs are picked up automatically. The table version used by each batch is recorded
    under ``folder``, so a batch retried after a newer scan still produces the same result.
    """

    def __init__(self, runs: PartitionedSnapshotTable, folder: str):
        self._runs, self._folder = runs, folder
        self._run_dates = lru_cache(1)(self._read_run_dates)
        self._watchlist = lru_cache(_MAX_CACHED_WATCHLISTS)(self._read_watchlist)

    def for_batch(self, ticks: DataFrame, batch_id: int) -> Watchlist:
        """Return the watchlist for ``ticks``, pinned to the version of the batch's first attempt."""
        version = get_or_compute(self._runs.spark, self._folder, batch_id, self._newest)
        if version >= 0 and not self._runs.find(version):
            raise FileNotFoundError(
                f"version {version} of {self._runs.path} is gone too soon"
            )
        return self.for_ticks(ticks, version)

    def for_ticks(self, ticks: DataFrame, version: int | None = None) -> Watchlist:
        """Return the watchlist for ``ticks``, however late, as of ``version`` (default: latest)."""
        version = self._newest() if version is None else version
        run_dates = self._run_dates(version)
        tick_dates = sorted(
            day for (day,) in ticks.selectExpr("date(ts)").distinct().collect()
        )
        effective_runs = (
            (day, run_dates[index - 1])
            for day in tick_dates
            if (index := bisect_left(run_dates, day))
        )
        return self._watchlist(version, tuple(effective_runs))

    def _newest(self) -> int:
        return version.number if (version := self._runs.find()) else -1

    def _read_run_dates(self, version: int) -> list[date]:
        partitions = self._runs.parts(version) or self._runs.parts_of(
            self._runs.read(version)
        )
        return sorted(map(date.fromisoformat, partitions))

    def _read_watchlist(
        self, version: int, effective_runs: tuple[tuple[date, date], ...]
    ) -> Watchlist:
        runs_df = self._runs.read_parts(
            {run_date.isoformat() for _, run_date in effective_runs}, version
        )
        return Watchlist.from_runs(runs_df, dict(effective_runs))


WatchlistSource = Watchlist | DynamicWatchlist


class WatchingJob(StreamJob):
    """A streaming job that classifies ticks against a static `Watchlist` or a `DynamicWatchlist`."""

    source = "ticks"

    def __init__(self, spark: SparkSession, folder: str, watchlist: WatchlistSource):
        super().__init__(spark, folder)
        self.watchlist = watchlist
        self._follows = isinstance(watchlist, DynamicWatchlist)
        self.in_force = lru_cache(1)(self._find_in_force)

    def classify(self, ticks: DataFrame, batch_id: int) -> DataFrame:
        """Return a batch's ticks with the levels and label of every preset that watches them."""
        return self.in_force(ticks, batch_id).classify(ticks)

    def watchable(self, stream: DataFrame) -> DataFrame:
        """Prefilter the stream, dropping nearly all ticks that can never match the watchlist."""
        return stream if self._follows else self.watchlist.watchable(stream)

    def _days(self, ticks: DataFrame) -> DataFrame:
        """Return ticks covering every date in the batch. Override with a subset to avoid a scan."""
        return ticks

    def _find_in_force(self, ticks: DataFrame, batch_id: int) -> Watchlist:
        if self._follows:
            return self.watchlist.for_batch(self._days(ticks), batch_id).fitted_to(
                ticks
            )
        return self.watchlist.fitted_to(ticks)
