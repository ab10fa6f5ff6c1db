"""Opt-in store maintenance: expire unreferenced files and report table stats to verify integrity."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from barsieve.jobs.retention import find_tick_log
from barsieve.jobs.signals import history_csv_mirror
from barsieve.runtime import create_small_df
from barsieve.sources.expiry import (
    Table,
    expire,
    get_stored_bytes,
    find_unreferenced_files,
)
from barsieve.sources.own_files import OwnFiles
from barsieve.sources.store import AppendTable, SnapshotTable

# Tables that jobs maintain in a store: snapshots (read at the latest version) and append-only logs.
_SNAPSHOT_TABLES = (
    """bar_history bars charts curves index_history load_log pending preset_snapshot
    profile_snapshot rebuilt_history runs shared_flags shared_signals shared_ticks signal_history
    signals subscriber_snapshot subscribers summary undated_bars undated_signals
    watchlists""".split()
)
_LOG_TABLES = ("outbox", "restatements")


def get_store_tables(spark: SparkSession, store_dir: str) -> dict[str, Table]:
    """Return the tables that ``store_dir`` may contain, keyed by name. Other paths are ignored."""
    table_classes = dict.fromkeys(_SNAPSHOT_TABLES, SnapshotTable) | dict.fromkeys(
        _LOG_TABLES, AppendTable
    )
    tables = {
        name: table_cls(spark, f"{store_dir}/{name}")
        for name, table_cls in table_classes.items()
    }
    return tables | {"tick_log": find_tick_log(spark, store_dir).table}


def expire_store(
    spark: SparkSession, store_dir: str, owned_files: OwnFiles
) -> DataFrame:
    """Delete the superseded versions, old charts and aborted writes that this run left in a store.

    Files still referenced by a table are retained regardless of age, as are files outside
    ``owned_files``. Every table remains readable if the job is interrupted. Returns each
    ``table_name`` with its size in bytes before and after expiry.
    """
    sizes = []
    for name, table in get_store_tables(spark, store_dir).items():
        bytes_before = get_stored_bytes(table)
        expire(table, owned_files)
        sizes.append((name, bytes_before, get_stored_bytes(table)))
    return create_small_df(
        spark, sizes, "table_name string, bytes_before long, bytes_after long"
    )


def find_unused_store_files(
    spark: SparkSession, store_dir: str
) -> Iterator[tuple[str, int]]:
    """Yield the path and size of each unreferenced file, regardless of which run wrote it."""
    for table in get_store_tables(spark, store_dir).values():
        yield from find_unreferenced_files(table)


def build_evening_inventory(
    spark: SparkSession, store_dir: str, sizes: DataFrame
) -> DataFrame:
    """Return row counts, symbol counts and date ranges for the evening job's main tables.

    The statistics are joined with ``sizes``, the output of `expire_store`.
    """
    # (short name, directory, date column) for each table.
    table_specs = (
        ("bars", "bars", "bar_date"),
        ("charts", "charts", "bar_date"),
        ("signals", "signal_history", "rec_date"),
        ("shared", "shared_signals", "rec_date"),
        ("index", "index_history", "as_of"),
        ("archive", "runs", "rec_date"),
        ("outbox", "outbox", "rec_date"),
    )

    def compute_table_stats(short_name: str, name: str, date_col: str) -> DataFrame:
        path = f"{store_dir}/{name}"
        table_cls = AppendTable if name in _LOG_TABLES else SnapshotTable
        is_csv = name == "shared_signals"
        schema = f"symbol string, {date_col} date"
        table = (
            history_csv_mirror(spark, path)
            if is_csv
            else table_cls(spark, path, schema)
        )
        return table.read().select(
            lit(name).alias("folder"),
            lit(short_name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct("symbol").alias("symbols"),
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
        )

    table_stats = reduce(
        DataFrame.union, (compute_table_stats(*spec) for spec in table_specs)
    )
    return table_stats.join(
        sizes.withColumnRenamed("table_name", "folder"), "folder"
    ).drop("folder")
