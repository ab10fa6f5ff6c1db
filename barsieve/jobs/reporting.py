"""Write a run's reports to the outbox table. Delivery is left to downstream consumers."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame

from barsieve.operators import reports
from barsieve.runtime import materialize, run_concurrently
from barsieve.sources.store import (
    AppendTable,
    SnapshotTable,
    date_to_version,
    publish_snapshot,
)

# Nominal send time of reports. A constant rather than the wall clock keeps reruns deterministic.
REPORT_TIME = time(20, 0)


def stamp_recipients(
    sheet: DataFrame, recipients: DataFrame, rec_date: date | None, folder: str
) -> DataFrame:
    """Write the subscriber sheet to ``subscribers``, updating the recipients' ``last_sent``.

    Subscribers keep their stored timestamp if they receive no report or if that timestamp is later
    than this report.
    """
    table = SnapshotTable(sheet.sparkSession, f"{folder}/subscribers", sheet.schema)
    existing = table.read() if table.find() else None
    sent_at = rec_date and datetime.combine(rec_date, REPORT_TIME)
    return publish_snapshot(
        reports.update_last_sent(sheet, recipients, sent_at, existing), table.path
    )


def report(
    run: DataFrame,
    rec_date: date | None,
    recipients: DataFrame,
    sheet: DataFrame,
    folder: str,
) -> DataFrame:
    """Append a ranked run's messages to ``outbox``, update ``last_sent`` and return the messages.

    A run's messages are committed atomically and versioned by its date, so reruns are idempotent.
    """
    spark = run.sparkSession
    signals, recipients_df = run_concurrently(
        spark, lambda: materialize(run), lambda: materialize(recipients)
    )
    messages = reports.build_report_messages(signals, recipients_df, rec_date)
    outbox = AppendTable(spark, f"{folder}/outbox", messages.schema)
    committed_messages = outbox.append(
        messages, date_to_version(rec_date) if rec_date else 0
    )
    stamp_recipients(sheet, recipients_df, rec_date, folder)
    return committed_messages
