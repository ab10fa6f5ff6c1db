"""Helpers for comparing a result with expected rows, ignoring row order."""

import math
from fractions import Fraction

import duckdb
import pyarrow as pa

from barsieve.schemas import INPUT_SCHEMAS

# These columns average many unrounded terms, so their last digits depend on summation order.
ORDER_DEPENDENT_COLUMNS = {"mean_return_pct", "equity", "market_equity"}


def rows_of(df):
    """Collect a DataFrame's rows as dicts."""
    return df.toArrow().to_pylist()


def run_sql(sql, data_dir):
    """Run a DuckDB query over the input tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(actual, expected, skip=()):
    """Assert that the rows are equal, ignoring row order and the columns in ``skip``.

    Doubles must equal the double nearest to the exact value, except in
    `ORDER_DEPENDENT_COLUMNS`, which are compared with a tolerance.
    """
    table = actual if isinstance(actual, pa.Table) else actual.toArrow()
    columns = sorted(
        set(table.column_names) - set(skip),
        key=lambda c: (c in ORDER_DEPENDENT_COLUMNS, c),
    )

    def normalize(rows):
        cells = [
            [
                float(row[name]) if isinstance(row[name], Fraction) else row[name]
                for name in columns
            ]
            for row in rows
        ]
        return sorted(cells, key=lambda row: [(cell is None, cell) for cell in row])

    actual_rows = normalize(table.to_pylist())
    expected_rows = normalize(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        mismatches = {
            name: (a, b)
            for name, a, b in zip(columns, actual_row, expected_row, strict=True)
            if a != b
            and not (
                name in ORDER_DEPENDENT_COLUMNS and math.isclose(a, b, abs_tol=1e-12)
            )
        }
        assert (
            not mismatches
        ), f"(actual, expected) {mismatches} in {dict(zip(columns, expected_row, strict=True))}"
