"""Queries that report the latest stored run to the subscribers."""

from pyspark.sql import DataFrame, SparkSession

from barsieve.jobs import reporting
from barsieve.operators import reports
from barsieve.operators.scan import rank_runs
from barsieve.operators.settings import get_usable_preset_names
from barsieve.plans.inputs import InputTables
from barsieve.runtime import new_work_dir
from barsieve.schemas import PAIR_KEY


def signal_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the latest run's Entry and Exit symbols per preset and format the digest message."""
    inputs = InputTables(spark, data_dir)
    presets = get_usable_preset_names(inputs.preset_table())
    return reports.build_digests(
        rank_runs(inputs.latest_run()), presets, inputs.latest_run_date()
    )


def route_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join active subscribers to their preset's latest signals and select the delivery channel."""
    inputs = InputTables(spark, data_dir)
    routed_df = reports.route_signals(
        rank_runs(inputs.latest_run()), inputs.recipients()
    )
    signal_cols = (*PAIR_KEY, "rec_date", "signal_label", "run_rank")
    return routed_df.select("subscriber_id", *signal_cols, "channel", "destination")


def top_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the latest run's top exits and entries per subscriber, based on their send limit."""
    inputs = InputTables(spark, data_dir)
    pick_cols = (
        "subscriber_id",
        "pick_no",
        "preset",
        "signal_label",
        "side_rank",
        "symbol",
    )
    metric_cols = ("close_price", "change_d", "change_w", "nday_drawdown", "volume")
    return reports.top_picks(inputs.latest_run(), inputs.recipients()).select(
        *pick_cols, *metric_cols
    )


def daily_report_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each subscriber's digest and detail messages for the latest run to an outbox."""
    inputs = InputTables(spark, data_dir)
    work_dir = new_work_dir(spark, "report")
    run_df = rank_runs(inputs.latest_run())
    subscribers_df = inputs.table("subscribers")
    messages_df = reporting.report(
        run_df, inputs.latest_run_date(), inputs.recipients(), subscribers_df, work_dir
    )
    metadata_cols = ("subscriber_id", "message_no", "rec_date", "preset", "destination")
    return messages_df.select(
        *metadata_cols, "kind", "channel", "symbol", "chart_key", "message"
    )


def stamp_last_sent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set ``last_sent`` to the report time on each recipient's first subscriber row."""
    inputs = InputTables(spark, data_dir)
    work_dir = new_work_dir(spark, "stamp")
    subscribers_df = inputs.table("subscribers")
    updated_df = reporting.stamp_recipients(
        subscribers_df, inputs.recipients(), inputs.latest_run_date(), work_dir
    )
    return updated_df.select(
        "row_no", "subscriber_id", "preset", "active", "last_sent", "stamped"
    )
