"""Build each subscriber's digest and detail messages from one run of signals.

``run`` has one row per symbol and preset, and must include ``run_rank`` for digests.
``recipients`` comes from `barsieve.operators.settings.get_report_recipients`.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, lit

from barsieve.functions.clock import format_date
from barsieve.functions.messages import DETAIL_MESSAGE, DIGEST_MESSAGE
from barsieve.operators.charts import CHART_KEY
from barsieve.operators.joins import skew_aware_join
from barsieve.operators.keyed import update_first
from barsieve.operators.ranking import (
    asc_nulls_last_keys,
    desc_nulls_last_keys,
    top_n_per_group,
)

PICK_ORDER = (
    *asc_nulls_last_keys("change_d"),
    *asc_nulls_last_keys("change_w"),
    *asc_nulls_last_keys("nday_drawdown"),
    *desc_nulls_last_keys("volume"),
    "symbol",
)
PICKS_PER_SIDE = "int(greatest(rint(send_limit / 2), 0))"

_HAS_SIGNAL_LABEL = "signal_label IN ('Entry', 'Exit')"
_CHANNEL_SQL = "CASE WHEN NOT wants_message THEN 'none' WHEN wants_image THEN 'image' ELSE 'text' END"


def build_digests(
    run: DataFrame, preset_names: DataFrame, rec_date: date | None
) -> DataFrame:
    """Return each preset's Entry and Exit symbols in report order, with its digest message."""
    ranked_symbol = "struct(run_rank, symbol)"
    label_by_column = {"entry_symbols": "Entry", "exit_symbols": "Exit"}
    agg_exprs = [
        f"sort_array(collect_list(IF(signal_label = '{label}', {ranked_symbol}, NULL))).symbol AS {name}"
        for name, label in label_by_column.items()
    ]
    symbol_lists = (
        run.filter(_HAS_SIGNAL_LABEL).groupBy("preset").agg(*map(expr, agg_exprs))
    )
    return (
        preset_names.join(symbol_lists, "preset", "left")
        .withColumn("rec_date", lit(rec_date).cast("date"))
        .selectExpr(
            "preset",
            "rec_date",
            f"{format_date('rec_date')} AS date_text",
            *(f"coalesce({name}, array()) AS {name}" for name in label_by_column),
        )
        .selectExpr("*", f"{DIGEST_MESSAGE} AS message")
    )


def route_signals(run: DataFrame, recipients: DataFrame) -> DataFrame:
    """Join each recipient to their preset's Entry and Exit rows and add the ``channel``."""
    joined_df = skew_aware_join(
        run.filter(_HAS_SIGNAL_LABEL), recipients, ["preset"], "inner"
    )
    return joined_df.selectExpr("*", f"{_CHANNEL_SQL} AS channel")


def top_picks(run: DataFrame, recipients: DataFrame) -> DataFrame:
    """Return each recipient's top exits and entries by `PICK_ORDER`, half the send limit per side.

    Each side is ranked once per preset and truncated to the largest limit before the join with
    the recipients. ``pick_no`` numbers exits before entries.
    """
    limits = recipients.selectExpr("*", f"{PICKS_PER_SIDE} AS per_side")
    max_per_side = limits.selectExpr("coalesce(max(per_side), 0)").first()[0]
    signals = run.filter(_HAS_SIGNAL_LABEL).selectExpr(
        "*", "struct(preset, signal_label) AS side"
    )
    exit_counts = run.groupBy("preset").agg(
        expr("count_if(signal_label = 'Exit') AS exits")
    )
    pick_offset = "IF(signal_label = 'Entry', least(per_side, exits), 0)"
    return (
        top_n_per_group(signals, "side", PICK_ORDER, max_per_side, "place")
        .join(limits.join(exit_counts, "preset"), "preset")
        .filter("place <= per_side")
        .selectExpr(
            "*", "int(place) AS side_rank", f"int(place + {pick_offset}) AS pick_no"
        )
    )


def build_report_messages(
    run: DataFrame, recipients: DataFrame, rec_date: date | None
) -> DataFrame:
    """Build each recipient's digest (message 0) and, if opted in, one detail message per pick."""
    recipient_columns = ("subscriber_id", "preset", "destination")
    digests = build_digests(run, recipients.select("preset").distinct(), rec_date)
    digest_messages = recipients.join(digests, "preset").selectExpr(
        *recipient_columns,
        "0 AS message_no",
        "'digest' AS kind",
        "'text' AS channel",
        "bigint(size(entry_symbols)) AS entry_count",
        "bigint(size(exit_symbols)) AS exit_count",
        "message",
    )
    detail_messages = top_picks(run, recipients.filter("wants_message")).selectExpr(
        *recipient_columns,
        "pick_no AS message_no",
        "'detail' AS kind",
        f"{_CHANNEL_SQL} AS channel",
        "symbol",
        f"IF(wants_image, {CHART_KEY}, NULL) AS chart_key",
        "signal_label",
        "close_price",
        "change_m",
        f"{DETAIL_MESSAGE} AS message",
    )
    messages = digest_messages.unionByName(detail_messages, allowMissingColumns=True)
    return messages.withColumn("rec_date", lit(rec_date).cast("date"))


def carry_over_last_sent(sheet: DataFrame, stored_sheet: DataFrame) -> DataFrame:
    """Copy each subscriber's ``last_sent`` from ``stored_sheet`` to the hand-edited ``sheet``."""
    last_sent_df = stored_sheet.groupBy("subscriber_id").agg(
        expr("min_by(last_sent, row_no) AS last_sent")
    )
    updated_df = update_first(
        sheet, last_sent_df.dropna(), "subscriber_id", "last_sent", "row_no"
    )
    return updated_df.drop("updated")


def update_last_sent(
    sheet: DataFrame,
    recipients: DataFrame,
    sent_at: datetime | None,
    stored_sheet: DataFrame | None = None,
) -> DataFrame:
    """Set ``last_sent`` on each recipient's first sheet row and flag the row as ``stamped``.

    ``sent_at`` is in local time; if it is None, no row is flagged. Timestamps that earlier reports
    wrote to ``stored_sheet`` are carried over and never decrease, even if reports run out of order.
    """
    last_sent_col = (
        lit(sent_at and sent_at.isoformat()).cast("timestamp_ntz").alias("last_sent")
    )
    updates = recipients.select("subscriber_id", last_sent_col).dropna()
    sheet, merge_fn = (
        (sheet, None)
        if stored_sheet is None
        else (carry_over_last_sent(sheet, stored_sheet), greatest)
    )
    updated_df = update_first(
        sheet, updates, "subscriber_id", "last_sent", "row_no", merge_fn
    )
    return updated_df.withColumnRenamed("updated", "stamped")
