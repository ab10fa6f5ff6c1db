"""Load input tables as lists of dicts, plus helpers shared by the brute-force modules."""

from collections import defaultdict
from fractions import Fraction
from functools import cache

import pyarrow.parquet as pq

PERIOD_COLUMNS = (
    "sma_short",
    "sma_long",
    "breakout_high",
    "breakout_low",
    "sto_fast",
    "sto_slow",
)
LEVEL_COLUMNS = ("breakout_h", "breakout_l", "breakout_mh", "breakout_ml")


@cache
def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@cache
def exact(number):
    return None if number is None else Fraction(repr(number))


def round_or_none(value, places):
    return None if value is None else round(value, places)


def percent_diff(high, low, base):
    return None if None in (high, low) or not base else 100 * (high - low) / base


def above(left, right):
    return left is not None and right is not None and left > right


def values(row, columns):
    return tuple(row[column] for column in columns.split())


def group_rows(rows, columns):
    groups = defaultdict(list)
    for row in rows:
        groups[values(row, columns)].append(row)
    return groups


def sort_rows(rows, columns):
    """Sort by the given columns with nulls last. A leading dash means descending order."""

    def sort_key(row, column):
        value = row[column.lstrip("-")]
        return (
            (1, 0)
            if value is None
            else (0, -value if column.startswith("-") else value)
        )

    return sorted(
        rows, key=lambda row: [sort_key(row, column) for column in columns.split()]
    )


def latest_per_key(rows, keys, order_by):
    return list({values(row, keys): row for row in sort_rows(rows, order_by)}.values())


def presets(data_dir):
    named_rows = [row for row in table(data_dir, "presets") if row["preset"]]
    return [
        row
        for row in latest_per_key(named_rows, "preset", "row_no")
        if None not in values(row, "min_value price_min price_max")
        and all((row[column] or 0) >= 1 for column in PERIOD_COLUMNS)
    ]


def subscribers(data_dir):
    rows_with_id = [
        row for row in table(data_dir, "subscribers") if row["subscriber_id"]
    ]
    flags = ("active", "realtime", "wants_message", "wants_image")
    return [
        row
        | {
            flag: (row[flag] or "").strip(" ").lower() in ("1", "true", "yes")
            for flag in flags
        }
        for row in latest_per_key(rows_with_id, "subscriber_id", "row_no")
    ]


def bars(data_dir):
    dated_rows = [row for row in table(data_dir, "bars") if row["bar_date"]]
    return latest_per_key(dated_rows, "symbol bar_date", "bar_id")


def group_by_symbol(rows):
    return list(group_rows(sort_rows(rows, "bar_date"), "symbol").values())
