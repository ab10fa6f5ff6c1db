"""End-to-end evening job: load settings and pages, scan, and write charts, history and reports."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, to_date

from barsieve.jobs import loads, reporting, signals, snapshots
from barsieve.operators.charts import CHART_KEY, scan_with_charts
from barsieve.operators.history import select_local_copy
from barsieve.operators.scan import RANKED_RUN_SCHEMA, rank_runs
from barsieve.operators.settings import get_report_recipients, collect_usable_presets
from barsieve.runtime import materialize, run_concurrently
from barsieve.schemas import PAIR_KEY, names
from barsieve.sources.inputs import read_input
from barsieve.sources.store import (
    AppendTable,
    PartitionedSnapshotTable,
    publish_snapshot,
)

ARCHIVED_RUN_SCHEMA = f"{RANKED_RUN_SCHEMA}, chart_key string, chart_rows bigint"


def run_evening(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_date: date | None,
    catching_up: bool = False,
) -> DataFrame:
    """Scan the pages in ``input_dir`` for ``run_date`` and return the run's messages.

    Set ``catching_up`` when backfilling to ignore pages fetched after ``run_date``. The tables in
    ``output_dir`` persist across runs. Each stage overwrites or upserts its table in a single
    commit, so the job can be rerun after a failure at any point. Charts are committed before the
    messages that reference them.

    Dates may be processed in any order. A backfill adds its own run and messages, and stores its
    bars, profiles and charts under its own date so they do not supersede newer snapshots.
    """
    read_table = partial(read_input, spark, input_dir)

    def load_pages(name: str) -> DataFrame:
        fetched_by_run_date = to_date("fetched_at") <= lit(run_date)
        return (
            read_table(name).filter(fetched_by_run_date)
            if catching_up
            else read_table(name)
        )

    def load_market_data() -> tuple[DataFrame, DataFrame]:
        listings = read_table("listings")
        path = f"{output_dir}/profile_snapshot"
        profiles = snapshots.refresh_profiles(
            listings, load_pages("profile_pages"), path, run_date
        )
        bars, _ = loads.load_history(
            profiles, load_pages("history_pages"), output_dir, run_date
        )
        return profiles, bars

    raw_subscribers = read_table("subscribers")
    (profiles, bars), presets, subscribers, history, _ = run_concurrently(
        spark,
        load_market_data,
        partial(
            snapshots.refresh_presets,
            read_table("presets"),
            f"{output_dir}/preset_snapshot",
        ),
        partial(
            snapshots.refresh_subscribers,
            raw_subscribers,
            f"{output_dir}/subscriber_snapshot",
        ),
        partial(
            signals.open_history,
            select_local_copy(read_table("signal_log")),
            output_dir,
        ),
        partial(
            loads.upsert_index_history,
            load_pages("index_pages"),
            f"{output_dir}/index_history",
        ),
    )

    eligible_rows, chart_rows = scan_with_charts(
        bars, collect_usable_presets(presets), profiles
    )
    dated_rows = eligible_rows.withColumn("rec_date", lit(run_date).cast("date"))
    run, charts = run_concurrently(
        spark,
        lambda: materialize(rank_runs(dated_rows)),
        lambda: publish_snapshot(chart_rows, f"{output_dir}/charts", run_date),
    )

    def update_history() -> None:
        signals.upsert_run(history, run, run_date)
        signals.history_csv_mirror(spark, f"{output_dir}/shared_signals").follow(
            history
        )

    recipients = get_report_recipients(subscribers, presets)
    messages, *_ = run_concurrently(
        spark,
        partial(
            reporting.report, run, run_date, recipients, raw_subscribers, output_dir
        ),
        partial(_archive_run, run, charts, run_date, output_dir),
        update_history,
    )
    return messages


def run_archive_table(spark: SparkSession, output_dir: str) -> PartitionedSnapshotTable:
    """Return the ``runs`` table, which archives each full ranked run with all its indicators."""
    return PartitionedSnapshotTable(
        spark, f"{output_dir}/runs", ARCHIVED_RUN_SCHEMA, part="rec_date"
    )


def _archive_run(
    run: DataFrame, charts: DataFrame, run_date: date | None, output_dir: str
) -> None:
    archive_rows = run.join(
        charts.groupBy(*PAIR_KEY).count(), list(PAIR_KEY), "left"
    ).selectExpr(
        *names(RANKED_RUN_SCHEMA),
        f"IF(signal_label IS NULL, NULL, {CHART_KEY}) AS chart_key",
        "coalesce(count, 0) AS chart_rows",
    )
    run_archive_table(run.sparkSession, output_dir).replace_parts(
        archive_rows, signals.get_run_partitions(run_date)
    )


def audit_evening_runs(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the archived runs with per-row message counts and an ``in_history`` flag."""
    join_keys = ["symbol", "preset", "rec_date"]
    outbox_schema = (
        "symbol string, preset string, rec_date date, kind string, channel string"
    )
    details = (
        AppendTable(spark, f"{output_dir}/outbox", outbox_schema)
        .read()
        .filter("kind = 'detail'")
    )
    message_counts = details.groupBy(join_keys).agg(
        expr("count(*) AS detail_messages"),
        expr("count_if(channel = 'image') AS image_messages"),
    )
    history = signals.history_table(spark, f"{output_dir}/signal_history").read()
    return (
        run_archive_table(spark, output_dir)
        .read()
        .join(message_counts, join_keys, "left")
        .join(
            history.selectExpr(*join_keys, "true AS in_history").distinct(),
            join_keys,
            "left",
        )
        .fillna({"detail_messages": 0, "image_messages": 0, "in_history": False})
    )
