"""One alert per state transition: buy on an Entry while flat, sell on an Exit while long.

The rule is sequential and the data is skewed (one symbol may have a third of all ticks), so no
window here spans all ticks of a high-volume pair. Ticks are split into consecutive *blocks*.
`mark_transitions` finds the label changes within each block, and `resolve_transitions` scans one
summary row per block to derive each block's initial state.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, lit

from barsieve.functions.clock import epoch_seconds
from barsieve.functions.exact import price_return, rounded_percent, to_units
from barsieve.functions.messages import ALERT_MESSAGE
from barsieve.functions.select import PRECEDING_FRAME, CUMULATIVE_FRAME
from barsieve.operators.joins import Lookup
from barsieve.runtime import materialize, shuffle_partitions
from barsieve.schemas import PAIR_KEY, names

ALERT_SCHEMA = """seq bigint, preset string, symbol string, ts timestamp_ntz, alert_no bigint, side string,
    last_price double, stop_price double, stop_pct double"""
OUTBOX_SCHEMA = """subscriber_id string, seq bigint, destination string, symbol string, preset string,
    ts timestamp_ntz, side string, last_price double, stop_price double, stop_pct double,
    message string"""
ALERT_INPUT_COLUMNS = (
    *PAIR_KEY,
    "seq",
    "ts",
    "last_price",
    "breakout_l",
    "signal_label",
)

# A pair with no prior state is treated as having sold, so it cannot sell before it has bought.
DEFAULT_PAIR_FLAGS = {"buy_sent": False, "sell_sent": True}

PRECEDING_BLOCKS_WINDOW = (
    f"(PARTITION BY symbol, preset ORDER BY block {PRECEDING_FRAME})"
)

# Target block size. The square root of the symbol's tick count is used instead if it is larger.
TICKS_PER_BLOCK = 1000


def assign_time_blocks(
    ticks: DataFrame, raw_ticks: DataFrame | None = None
) -> DataFrame:
    """Add a ``block`` column that increases with ``ts``.

    Blocks are sized from the symbols and timestamps of ``raw_ticks``, which defaults to ``ticks``.
    Passing the raw table avoids computing ``ticks`` twice.
    """
    return _assign_blocks(
        ticks, ticks if raw_ticks is None else raw_ticks, epoch_seconds("ts"), 3600
    )


def assign_arrival_blocks(ticks: DataFrame, raw_ticks: DataFrame) -> DataFrame:
    """Like `assign_time_blocks`, but ``block`` increases with ``seq``."""
    return _assign_blocks(ticks, raw_ticks, "seq", 2**32)


def _assign_blocks(
    ticks: DataFrame, raw_ticks: DataFrame, position: str, bucket_size: int
) -> DataFrame:
    """Split skewed symbols into blocks, sized by their tick rate over non-empty buckets.

    At most one symbol per shuffle partition is split, which bounds the broadcast size. Any other
    symbol has less than one task's share of the ticks and gets a single block.
    """
    buckets = raw_ticks.groupBy("symbol", expr(f"{position} DIV {bucket_size}")).agg(
        expr("count(*) AS n"), expr(f"max({position}) - min({position}) + 1D AS extent")
    )
    symbol_stats = (
        buckets.groupBy("symbol").sum("n", "extent").toDF("symbol", "n", "extent")
    )
    skewed = symbol_stats.filter(f"n > {TICKS_PER_BLOCK}").orderBy(desc("n"), "symbol")
    width_expr = (
        f"ceil(extent * greatest({TICKS_PER_BLOCK}, sqrt(n)) / n) AS block_width"
    )
    widths = skewed.limit(shuffle_partitions(ticks.sparkSession)).selectExpr(
        "symbol", width_expr
    )
    joined = ticks.join(broadcast(widths), "symbol", "left")
    return joined.selectExpr(
        *ticks.columns, f"coalesce({position} DIV block_width, 0) AS block"
    )


def mark_transitions(ticks: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Set ``turn`` on each block's first labelled tick and on every label change.

    ``turn_no`` is the running count of these transitions within the block.
    """
    block_window = f"PARTITION BY symbol, preset, block ORDER BY {', '.join(order_by)}"
    previous_label = f"last(signal_label, true) OVER ({block_window} {PRECEDING_FRAME})"
    is_transition = (
        f"signal_label IS NOT NULL AND NOT signal_label <=> {previous_label} AS turn"
    )
    transition_no = (
        f"count_if(turn) OVER ({block_window} {CUMULATIVE_FRAME}) AS turn_no"
    )
    return ticks.selectExpr("*", is_transition).selectExpr("*", transition_no)


def resolve_transitions(
    marked: DataFrame, initial_state: DataFrame | None = None
) -> DataFrame:
    """Add each row's alert ``side``, the pair's running ``alert_no``, and its updated flags.

    ``marked`` must contain at least the transitions from `mark_transitions` and is read twice.
    ``initial_state`` holds each pair's starting ``buy_sent`` and ``sell_sent``; a pair with both
    set never alerts.
    """
    block_aggs = (
        "max(turn_no) AS turns",
        "max(turn_no = 1 AND signal_label = 'Entry') AS rises",
    )
    blocks = marked.groupBy(*PAIR_KEY, "block").agg(*map(expr, block_aggs))
    if initial_state is None:
        blocks = blocks.withColumns(
            {name: lit(flag) for name, flag in DEFAULT_PAIR_FLAGS.items()}
        )
    else:
        flags = initial_state.select(*PAIR_KEY, *DEFAULT_PAIR_FLAGS)
        blocks = blocks.join(flags, list(PAIR_KEY), "left").fillna(DEFAULT_PAIR_FLAGS)

    # Transitions alternate, so a block's first label and transition count determine its last label.
    ends_long = "IF(turns = 0, NULL, rises = (turns % 2 = 1))"
    already_sent = "coalesce(rises = was_long, IF(rises, buy_sent, sell_sent), false)"
    block_states = (
        blocks.selectExpr(
            "*", f"last({ends_long}, true) OVER {PRECEDING_BLOCKS_WINDOW} AS was_long"
        )
        .selectExpr(
            "*",
            f"IF(buy_sent AND sell_sent, turns, least(int({already_sent}), turns)) AS silent",
        )
        .selectExpr(
            "*",
            f"coalesce(sum(turns - silent) OVER {PRECEDING_BLOCKS_WINDOW}, 0) AS before",
        )
    )
    is_long = "IF(turn_no = 0, was_long, rises = (turn_no % 2 = 1))"
    return marked.join(block_states, [*PAIR_KEY, "block"]).selectExpr(
        *marked.columns,
        f"CASE WHEN turn AND turn_no > silent THEN IF({is_long}, 'buy', 'sell') END AS side",
        "before + greatest(turn_no - silent, 0) AS alert_no",
        f"IF(alert_no = 0, buy_sent, {is_long}) AS buy_sent",
        f"IF(alert_no = 0, sell_sent, NOT {is_long}) AS sell_sent",
    )


def extract_alerts(resolved: DataFrame, tick_id_col: str = "seq") -> DataFrame:
    """Filter resolved rows to alerts. Buy alerts use the channel low as the suggested stop."""
    price = to_units("last_price")
    stop = to_units("stop_price")
    return resolved.filter("side IS NOT NULL").selectExpr(
        tick_id_col,
        "preset",
        "symbol",
        "ts",
        "alert_no",
        "side",
        "last_price",
        "IF(side = 'buy', breakout_l, NULL) AS stop_price",
        f"{rounded_percent(f'{price} - {stop}', price)} AS stop_pct",
    )


def with_alert_message(alerts: DataFrame) -> DataFrame:
    """Add the subscriber-facing ``message`` column to each alert."""
    return alerts.selectExpr("*", f"{ALERT_MESSAGE} AS message")


def listeners(subscribers: DataFrame) -> Lookup:
    """Build a lookup of ``realtime`` subscribers by preset, including inactive ones.

    The lookup is broadcast if it is small, and salted otherwise.
    """
    realtime = subscribers.filter("realtime").select(
        "subscriber_id", "destination", "preset"
    )
    return Lookup(realtime, ("preset",)).pinned()


def route_alerts(
    alerts: DataFrame, subscribers: Lookup, schema: str = OUTBOX_SCHEMA
) -> DataFrame:
    """Fan out each alert to one message per subscriber of its preset (see `listeners`)."""
    return subscribers.join(with_alert_message(alerts), spread_by="ts").select(
        names(schema)
    )


def replay_alerts(
    classified: DataFrame, raw_ticks: DataFrame | None = None
) -> DataFrame:
    """Replay classified ticks in time order and return all alerts, with each pair starting flat."""
    labelled = classified.filter("signal_label IS NOT NULL").select(
        *ALERT_INPUT_COLUMNS
    )
    transitions = mark_transitions(
        assign_time_blocks(labelled, raw_ticks), ["ts", "seq"]
    ).filter("turn")
    return extract_alerts(resolve_transitions(materialize(transitions)))


def compute_round_trips(
    classified: DataFrame, raw_ticks: DataFrame | None = None
) -> DataFrame:
    """Match each buy with its sell and aggregate the prices between them.

    Open trips are valued at their latest price. Ticks between consecutive transitions are
    pre-aggregated into segments within each block, so only segments are resolved and regrouped.
    """
    priced = (
        classified.filter("last_price <> 0")
        .select(*ALERT_INPUT_COLUMNS)
        .drop("breakout_l")
    )
    marked = mark_transitions(assign_time_blocks(priced, raw_ticks), ["ts", "seq"])
    row_number = "row_number() OVER (PARTITION BY symbol, preset, block ORDER BY ts, seq) AS place"
    segment_aggs = (
        "max(turn) AS turn",
        "IF(min_by(signal_label = 'Entry', place), 'Entry', 'Exit') AS signal_label",
        *(f"min_by({name}, place) AS {name}" for name in ("seq", "ts", "last_price")),
        "count(*) AS ticks",
        "max(last_price) AS best",
        "min(last_price) AS worst",
        "max_by(last_price, place) AS final",
    )
    segments = marked.selectExpr("*", row_number).groupBy(*PAIR_KEY, "block", "turn_no")
    resolved = resolve_transitions(materialize(segments.agg(*map(expr, segment_aggs))))

    # In a segment that starts with a sell, only the sell tick belongs to the round trip.
    trip_aggs = (
        "max(IF(side = 'buy', seq, NULL)) AS buy_seq",
        "max(IF(side = 'buy', ts, NULL)) AS buy_ts",
        "max(IF(side = 'sell', ts, NULL)) AS sell_ts",
        "max(IF(side = 'buy', last_price, NULL)) AS buy_price",
        "max(IF(side = 'sell', last_price, NULL)) AS sell_price",
        "sum(IF(buy_sent, ticks, 1)) AS tick_count",
        "max(IF(buy_sent, best, last_price)) AS best_price",
        "min(IF(buy_sent, worst, last_price)) AS worst_price",
        "max_by(IF(buy_sent, final, last_price), struct(block, turn_no)) AS valued_at",
    )
    return (
        resolved.filter("buy_sent OR side = 'sell'")
        .groupBy(*PAIR_KEY, expr("(alert_no + 1) DIV 2"))
        .agg(*map(expr, trip_aggs))
        .selectExpr(
            "buy_seq",
            "preset",
            "symbol",
            "buy_ts",
            "sell_ts",
            "buy_price",
            "sell_price",
            "tick_count",
            "best_price",
            "worst_price",
            f"{price_return('buy_price', 'valued_at')} AS return_pct",
        )
    )
