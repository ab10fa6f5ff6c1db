"""Operator tests on small synthetic inputs with hand-calculated expected results."""

from datetime import date, datetime

from barsieve.operators import alerts, charts, history, reports, ticks
from barsieve.schemas import OHLCV_SCHEMA

JUNE = {day: date(2024, 6, day) for day in range(1, 31)}
CLASSIFIED_SCHEMA = """symbol string, preset string, seq bigint, ts timestamp_ntz, last_price double,
    breakout_l double, signal_label string"""


def ts_at_minute(minute):
    return datetime(2024, 6, 24, 10, minute)


def test_top_picks_rank_exits_first_and_round_half_limit_to_even(frame):
    signals_df = frame(
        """symbol string, preset string, signal_label string, change_d double, change_w double,
        nday_drawdown double, volume bigint""",
        [
            ("OUT", "p", "Exit", 9, 9, 9, 1),
            ("NULLS", "p", "Entry", None, 0, 0, 1),
            ("THIN", "p", "Entry", 1, 2, 3, 10),
            ("THICK", "p", "Entry", 1, 2, 3, 20),
            ("DIP", "p", "Entry", -1, 9, 9, 1),
            ("IDLE", "p", None, -5, 0, 0, 1),
        ],
    )
    limits = [("one", "p", 1), ("five", "p", 5), ("seven", "p", 7), ("none", "p", None)]
    recipients_df = frame("subscriber_id string, preset string, send_limit int", limits)
    picks_df = reports.top_picks(signals_df, recipients_df)
    assert sorted(
        picks_df.select("subscriber_id", "pick_no", "side_rank", "symbol").collect()
    ) == [
        ("five", 1, 1, "OUT"),
        ("five", 2, 1, "DIP"),
        ("five", 3, 2, "THICK"),
        ("seven", 1, 1, "OUT"),
        ("seven", 2, 1, "DIP"),
        ("seven", 3, 2, "THICK"),
        ("seven", 4, 3, "THIN"),
        ("seven", 5, 4, "NULLS"),
    ]


def test_signal_changes_count_absence_from_first_run(frame):
    rows = [(JUNE[day], "STEADY", "p", None) for day in (3, 4, 7, 10)]
    rows += [
        (JUNE[3], "A", "p", "Entry"),
        (JUNE[4], "A", "p", "Entry"),
        (JUNE[10], "A", "p", None),
    ]
    rows += [(JUNE[7], "B", "p", None), (JUNE[10], "B", "p", "Exit")]
    runs_df = frame(
        "rec_date date, symbol string, preset string, signal_label string", rows
    )
    assert sorted(history.signal_changes(runs_df).collect()) == [
        (JUNE[7], "A", "p", JUNE[4], "Entry", "Absent", 2),
        (JUNE[7], "B", "p", JUNE[4], "Absent", "Neutral", 2),
        (JUNE[10], "A", "p", JUNE[7], "Absent", "Neutral", 1),
        (JUNE[10], "B", "p", JUNE[7], "Neutral", "Exit", 1),
    ]


def test_zone_density_sums_overlapping_but_not_adjacent_zones(frame):
    # Upper wicks span 10-14, 12-16 and 16-17, with weights 1/8, 1/16 and 0. No lower wicks.
    rows = [(10, 14, 10, 10, 100), (12, 16, 12, 12, 50), (16, 17, 16, 16, 0)]
    bars = [("A", JUNE[day], *bar) for day, bar in enumerate(rows, 3)]
    zones_df = charts.compute_price_zones(
        frame(f"symbol string, bar_date date, {OHLCV_SCHEMA}", bars)
    )
    assert sorted(charts.zone_density(zones_df).collect()) == [
        ("A", "resistance", 10, 12, 1, 0.125),
        ("A", "resistance", 12, 14, 2, 0.1875),
        ("A", "resistance", 14, 16, 1, 0.0625),
        ("A", "resistance", 16, 17, 1, 0),
    ]


def test_round_trips_skip_untraded_ticks_and_mark_open_position_to_market(frame):
    series = [
        (9, "Exit"),
        (10, "Entry"),
        (0, None),
        (12, "Entry"),
        (8, "Exit"),
        (7, "Exit"),
    ]
    series += [(20, "Entry"), (25, None), (None, None)]
    rows = [
        ("A", "p", n, ts_at_minute(n), price, 9.5, label)
        for n, (price, label) in enumerate(series)
    ]
    assert sorted(
        alerts.compute_round_trips(frame(CLASSIFIED_SCHEMA, rows)).collect()
    ) == [
        (1, "p", "A", ts_at_minute(1), ts_at_minute(4), 10, 8, 3, 12, 8, -20),
        (6, "p", "A", ts_at_minute(6), None, 20, None, 2, 25, 20, 25),
    ]


def test_buy_message_includes_stop_loss_rounded_half_to_even(frame):
    rows = [
        ("A", "p", 1, ts_at_minute(1), 8, 7.75, "Entry"),
        ("A", "p", 2, ts_at_minute(2), 7.5, 7.75, "Exit"),
    ]
    alerts_df = alerts.with_alert_message(
        alerts.replay_alerts(frame(CLASSIFIED_SCHEMA, rows))
    ).sort("alert_no")
    assert [row.message for row in alerts_df.collect()] == [
        "buy A at 8 with a stop at 7.75 (3.12% lower)",
        "sell A at 7.5",
    ]


def test_run_without_entries_closes_previous_watchlist(frame):
    log_df = frame(
        """row_no bigint, origin string, rec_date date, close_price double, signal_label string,
        breakout_l double""",
        [
            (1, "shared", JUNE[3], 10, "Entry", 1),
            (2, "local", JUNE[3], 11, "Entry", 2),
            (3, "local", JUNE[7], 10, "Exit", 3),
            (4, "local", JUNE[10], 10, "Entry", None),
        ],
    )
    level_exprs = [f"9D AS breakout_{level}" for level in ("h", "mh", "ml")]
    log_df = log_df.selectExpr(
        "*", "rec_date AS bar_date", "'A' AS symbol", "'p' AS preset", *level_exprs
    )
    result_df = ticks.build_watchlists(log_df).select(
        "valid_from", "valid_to", "breakout_l", "is_latest"
    )
    assert sorted(result_df.collect()) == [
        (JUNE[4], JUNE[7], 1, False),
        (JUNE[11], None, None, True),
    ]
