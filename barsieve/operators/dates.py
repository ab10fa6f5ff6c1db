"""Calendars built from a table's distinct dates, and as-of lookups against them.

A table of any size has at most one distinct date per calendar day. This bound makes it safe to
sort the dates in a single partition and broadcast them.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, least, lit

from barsieve.runtime import materialize, create_small_df


def _build_calendar(df: DataFrame, date_col: str) -> DataFrame:
    entry = f"""named_struct(
        '{date_col}', day, 'previous_date', get(days, i - 1), 'next_date', get(days, i + 1),
        'dates_before', bigint(i), 'dates_after', bigint(size(days) - 1 - i))"""
    sorted_dates = (
        df.select(date_col)
        .distinct()
        .selectExpr(f"sort_array(collect_list({date_col})) AS days")
    )
    return sorted_dates.selectExpr(f"inline(transform(days, (day, i) -> {entry}))")


def with_calendar(df: DataFrame, date_col: str, among: DataFrame) -> DataFrame:
    """Left join ``df`` to a calendar of the distinct ``date_col`` values in ``among``.

    Adds ``previous_date`` and ``next_date``, and the counts ``dates_before`` and ``dates_after``.
    """
    return df.join(broadcast(_build_calendar(among, date_col)), date_col, "left")


def get_latest_date(df: DataFrame, date_col: str) -> Column:
    """Return the maximum of ``date_col`` as a scalar subquery."""
    return df.selectExpr(f"max({date_col})").scalar()


@dataclass(frozen=True)
class AsOf:
    """As-of lookup that maps a day to the latest known date on or before it, using an equi-join."""

    days: DataFrame
    latest: Column

    @classmethod
    def among(cls, df: DataFrame, date_col: str) -> "AsOf":
        """Build a lookup from the distinct ``date_col`` values in ``df``."""
        date_range = (
            f"sequence({date_col}, coalesce(date_sub(next_date, 1), {date_col}))"
        )
        days = _build_calendar(df, date_col).selectExpr(
            date_col, f"explode({date_range}) AS lookup_day"
        )
        return cls(days, get_latest_date(df, date_col))

    @classmethod
    def known(
        cls, spark: SparkSession, date_col: str, as_of_dates: Mapping[date, date]
    ) -> "AsOf":
        """Build a lookup covering only the days in the precomputed ``as_of_dates`` mapping."""
        days = create_small_df(
            spark, as_of_dates.items(), f"lookup_day date, {date_col} date"
        )
        return cls(days, lit(None).cast("date"))

    def pinned(self) -> "AsOf":
        """Return a materialized copy of the lookup, for reuse across streaming micro-batches."""
        days = materialize(self.days)
        latest = days.selectExpr("max(lookup_day)").first()[0]
        return AsOf(days, lit(latest).cast("date"))

    def attach(self, df: DataFrame, day: Column, how: str) -> DataFrame:
        """Add the as-of date for ``day``.

        The join type ``how`` determines whether rows before the earliest date are kept.
        """
        keyed = df.withColumn("lookup_day", least(day, self.latest))
        return keyed.join(broadcast(self.days), "lookup_day", how).drop("lookup_day")
