"""Spark SQL expression builders for trading sessions and exchange-local timestamps.

``date_trunc`` and ``date_format`` convert a ``timestamp_ntz`` through the Spark session time zone,
which shifts values that fall in a daylight-saving gap. These expressions avoid that shift.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import time

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, when


@dataclass(frozen=True)
class Session:
    """A Monday-to-Friday trading session with inclusive bounds at minute granularity.

    The session wraps past midnight if ``start`` is not before ``end``.
    """

    name: str
    start: time
    end: time

    def covers(self, ts: str) -> str:
        """Return a SQL predicate that is true when timestamp ``ts`` falls within this session."""
        start, end = (
            bound.hour * 60 + bound.minute for bound in (self.start, self.end)
        )
        minute = minute_of_day(ts)
        logical_op = "AND" if start < end else "OR"
        return f"weekday(date({ts})) < 5 AND ({minute} >= {start} {logical_op} {minute} <= {end})"


# Polling hours in exchange-local time.
TRADING_SESSIONS = (
    Session("morning", time(9, 45), time(12, 45)),
    Session("afternoon", time(14, 15), time(17, 15)),
)


def session_name(ts: str, sessions: Sequence[Session] = TRADING_SESSIONS) -> Column:
    """Return the name of the first session containing ``ts``, or null if there is none."""
    names = [when(expr(session.covers(ts)), session.name) for session in sessions]
    return coalesce(*names, lit(None).cast("string"))


def minute_of_day(ts: str) -> str:
    """Return the number of whole minutes since midnight."""
    return f"(hour({ts}) * 60 + minute({ts}))"


def epoch_seconds(ts: str) -> str:
    """Return whole seconds of local wall-clock time since 1900-01-01 (not the Unix epoch)."""
    return f"bigint({ts} - TIMESTAMP_NTZ '1900-01-01 00:00:00')"


def truncate_to_minute(ts: str) -> str:
    """Truncate ``ts`` to the minute, preserving the date."""
    return (
        f"timestampadd(MINUTE, {minute_of_day(ts)}, CAST(date({ts}) AS timestamp_ntz))"
    )


def format_time(ts: str) -> str:
    """Format the time of day as HH:mm:ss."""
    return f"substr(string({ts}), 12, 8)"


def format_date(date_expr: str) -> str:
    """Format a date as dd/MM/yyyy."""
    return f"date_format({date_expr}, 'dd/MM/yyyy')"
