"""Maintain the signal history: upsert runs, publish a CSV mirror and purge unlisted symbols."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from barsieve.jobs import numbered_logs
from barsieve.operators.history import (
    exclude_superseded_rows,
    get_superseded_rows,
    get_retained_history,
)
from barsieve.operators.keyed import delete_keys
from barsieve.operators.ranking import get_max_number
from barsieve.operators.scan import build_ranked_run
from barsieve.runtime import materialize, run_concurrently
from barsieve.schemas import SIGNAL_SCHEMA, names
from barsieve.sources.csv_tables import CsvMirror, checksum_sql
from barsieve.sources.store import SnapshotTable, PartitionedSnapshotTable

HISTORY_SCHEMA = f"row_no bigint, {SIGNAL_SCHEMA}"

_BAR_DATES_AGG = "sort_array(collect_set(bar_date)) AS bar_dates"
_RUN_PARTITIONING = {
    "part": "rec_date",
    "summary": (
        *numbered_logs.row_number_aggregates(),
        _BAR_DATES_AGG,
        checksum_sql(names(HISTORY_SCHEMA)),
    ),
}


def history_table(spark: SparkSession, path: str) -> PartitionedSnapshotTable:
    """Return a signal table partitioned by run, with per-run row stats, bar dates and checksum."""
    return PartitionedSnapshotTable(spark, path, HISTORY_SCHEMA, **_RUN_PARTITIONING)


def get_run_partitions(rec_date: date | None) -> set[str]:
    """Return the history partition for the run of ``rec_date``, or an empty set if there is no run."""
    return {rec_date.isoformat()} if rec_date else set()


def open_history(initial_rows: DataFrame, folder: str) -> PartitionedSnapshotTable:
    """Open the ``signal_history`` table, seeding it from ``initial_rows`` on first use.

    Rows without a bar date cannot be matched with later runs and are written to ``undated_signals``.
    """
    spark = initial_rows.sparkSession
    rows = initial_rows.select(names(HISTORY_SCHEMA))
    table = history_table(spark, f"{folder}/signal_history")
    undated_table = SnapshotTable(spark, f"{folder}/undated_signals", HISTORY_SCHEMA)
    run_concurrently(
        spark,
        lambda: table.find() or table.seed(rows.filter("bar_date IS NOT NULL")),
        lambda: undated_table.seed(rows.filter("bar_date IS NULL")),
    )
    return table


def upsert_run(
    history: PartitionedSnapshotTable, run: DataFrame, rec_date: date | None
) -> None:
    """Upsert a run into the history, replacing any earlier run of the same date.

    Rows are numbered in report order after all retained rows, so reruns are idempotent. Only stored
    runs that share a bar date with this run are read, and only those with superseded rows are
    rewritten. A run upserted out of order never supersedes rows of a later run, and is recorded as
    late for `trim_history`.
    """
    run_date = lit(rec_date).cast("date")
    run_partitions = get_run_partitions(rec_date)
    run = (
        run.withColumn("rec_date", run_date)
        if "run_rank" in run.columns
        else build_ranked_run(run, run_date)
    )
    summaries = history.summaries() if history.parts() else {}
    metadata = history.note()
    newest_run = max([metadata.get("newest_run", ""), *run_partitions])
    late_runs = (summaries.keys() & metadata.get("late_runs", ())) | (
        run_partitions - {newest_run}
    )

    overlapping_runs = _find_overlapping_runs(run, history, summaries)
    if later_runs := {
        partition
        for partition in overlapping_runs
        if str(rec_date) < partition <= newest_run
    }:
        run = exclude_superseded_rows(run, history.read_parts(later_runs))

    affected_runs = run_partitions | (overlapping_runs - later_runs)
    retained = materialize(
        get_retained_history(history.read_parts(affected_runs), run, rec_date)
    )
    offset = max(
        get_max_number(retained, "row_no"),
        numbered_logs.max_row_number_excluding(summaries, affected_runs),
    )
    numbered = run.select(col("run_rank") + offset, *names(SIGNAL_SCHEMA))
    new_metadata = {"newest_run": newest_run, "late_runs": sorted(late_runs)}
    history.replace_parts(retained.union(numbered), affected_runs, note=new_metadata)


def trim_history(history: PartitionedSnapshotTable, limit: int) -> None:
    """Retain the latest ``limit`` rows.

    A run that was backfilled or rerun after a later one is treated as written on its own run date,
    so it never evicts the run that reports and monitors depend on.
    """
    numbered_logs.trim(history, limit, history.note().get("late_runs", ()))


def _find_overlapping_runs(
    run: DataFrame, history: PartitionedSnapshotTable, summaries: dict[str, dict]
) -> set[str]:
    """Return the stored runs that share a (pair, bar date) key with ``run``.

    Each key is stored at most once, and the key of a symbol that has stopped trading is carried
    forward from run to run. So the latest run is checked first, and older runs only for unmatched keys.
    """

    def find_candidate_partitions(rows: DataFrame) -> list[str]:
        dates = {
            str(bar_date)
            for (bar_date,) in rows.select("bar_date").distinct().collect()
        }
        return sorted(
            partition
            for partition, summary in summaries.items()
            if dates & set(summary["bar_dates"])
        )

    if not summaries or not (partitions := find_candidate_partitions(run)):
        return set()
    if len(partitions) > 1:
        unmatched = exclude_superseded_rows(run, history.read_parts(partitions[-1:]))
        partitions = {partitions[-1], *find_candidate_partitions(unmatched)}
    return history.parts_of(get_superseded_rows(history.read_parts(partitions), run))


def history_csv_mirror(spark: SparkSession, path: str) -> CsvMirror:
    """Return the CSV mirror of the history, with one directory per run."""
    return CsvMirror(spark, path, HISTORY_SCHEMA, **_RUN_PARTITIONING)


def publish_history(history: DataFrame, path: str) -> DataFrame:
    """Sync the CSV mirror with ``history``, provided the data passes round-trip verification."""
    mirror = history_csv_mirror(history.sparkSession, path)
    mirror.follow(history.select(names(HISTORY_SCHEMA)))
    return mirror.read()


def purge_unlisted(table: SnapshotTable, listings: DataFrame) -> DataFrame:
    """Delete every row of ``table`` whose symbol is not in ``listings``."""
    rows = table.read()
    listed_symbols = listings.select("symbol").distinct()
    unlisted_symbols = (
        rows.select("symbol").distinct().join(listed_symbols, "symbol", "left_anti")
    )
    return table.replace(delete_keys(rows, unlisted_symbols))
