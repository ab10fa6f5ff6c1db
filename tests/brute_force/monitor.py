"""Brute-force reference implementation of the monitor: a loop over ticks with alert state in a dict."""

from collections import Counter, defaultdict

from tests.brute_force import scan, sources, tables
from tests.brute_force.tables import (
    LEVEL_COLUMNS,
    above,
    exact,
    latest_per_key,
    sort_rows,
    table,
    values,
)


def _get_signal_label(tick):
    last, low, breakout_low = values(tick, "last_price low_price breakout_l")
    rules = [
        (not last, None),
        (above(last, breakout_low) and above(tick["breakout_ml"], last), "Entry"),
        (above(breakout_low, last), "Exit"),
        (above(breakout_low, low) and above(last, breakout_low), "Entry"),
        (above(last, tick["breakout_mh"]), "Entry"),
    ]
    return next((label for condition, label in rules if condition), None)


def _is_in_session(tick):
    hhmm = f"{tick['ts']:%H%M}"
    return tick["ts"].weekday() < 5 and (
        "0945" <= hhmm <= "1245" or "1415" <= hhmm <= "1715"
    )


def classify(folder, ticks):
    dedup_key = "bar_date symbol preset close_price"
    signals = latest_per_key(table(folder, "signal_log"), dedup_key, "origin row_no")
    runs = {row["rec_date"] for row in signals}
    entries = [row for row in signals if row["signal_label"] == "Entry"]
    entries = latest_per_key(entries, "rec_date symbol preset", "origin row_no")
    watchlist = tables.group_rows(entries, "rec_date symbol")
    return _join_watchlist(ticks, runs, watchlist)


def _join_watchlist(ticks, runs, watchlist):
    for tick in filter(_is_in_session, ticks):
        run_date = max((day for day in runs if day < tick["ts"].date()), default=None)
        for entry in watchlist[run_date, tick["symbol"]]:
            levels = {
                name: None if entry[name] is None else float(entry[name])
                for name in LEVEL_COLUMNS
            }
            row = tick | levels | {"preset": entry["preset"], "rec_date": run_date}
            yield row | {"signal_label": _get_signal_label(row)}


def _apply_alert_latch(rows, logged=(), skip_stale=False):
    flags = defaultdict(lambda: {"buy_sent": False, "sell_sent": True})
    for row in sort_rows(logged, "row_no"):
        logged_flags = {
            flag: row[flag]
            for flag in ("buy_sent", "sell_sent")
            if row[flag] is not None
        }
        flags[values(row, "symbol preset")] |= logged_flags
    latest_ts, alert_counts = {}, Counter()
    for row in rows:
        key = values(row, "symbol preset")
        side = {"Entry": "buy", "Exit": "sell"}.get(row["signal_label"])
        if side and skip_stale:
            latest_ts[key] = max(row["ts"], latest_ts.get(key, row["ts"]))
            side = side if row["ts"] == latest_ts[key] else None
        if side and not flags[key][f"{side}_sent"]:
            flags[key] = {"buy_sent": side == "buy", "sell_sent": side == "sell"}
            alert_counts[key] += 1
        else:
            side = None
        stop_price = row["breakout_l"] if side == "buy" else None
        price = exact(row["last_price"])
        stop_pct = tables.round_or_none(
            tables.percent_diff(price, exact(stop_price), price), 2
        )
        alert = {
            "side": side,
            "alert_no": alert_counts[key],
            "stop_price": stop_price,
            "stop_pct": stop_pct,
        }
        yield row | flags[key] | alert


def _load_classified_ticks(folder, order):
    return classify(
        folder, sort_rows(latest_per_key(table(folder, "ticks"), "seq", "seq"), order)
    )


def alert_replay(folder):
    return [
        row
        for row in _apply_alert_latch(_load_classified_ticks(folder, "ts seq"))
        if row["side"]
    ]


def stream_alert_latch(folder):
    return [
        row
        for row in _apply_alert_latch(
            _load_classified_ticks(folder, "seq"), skip_stale=True
        )
        if row["side"]
    ]


def _join_subscribers(folder, rows):
    subscribers = tables.group_rows(
        (s for s in tables.subscribers(folder) if s["realtime"]), "preset"
    )
    return [
        subscriber | row
        for row in rows
        if row["side"]
        for subscriber in subscribers[row["preset"],]
    ]


def route_alerts(folder):
    return _join_subscribers(folder, alert_replay(folder))


def intraday_monitor(folder):
    logged = table(folder, "tick_log")
    return _join_subscribers(
        folder,
        _apply_alert_latch(
            _load_classified_ticks(folder, "seq"), logged, skip_stale=True
        ),
    )


def quote_page_monitor(folder):
    ticks = sort_rows(sources.parse_quote_pages(folder), "ts page_id")
    return _apply_alert_latch(classify(folder, ticks), table(folder, "tick_log"))


def poll_to_outbox(folder):
    return _join_subscribers(folder, quote_page_monitor(folder))


def live_tick_log(folder):
    """Return the live monitor's full tick log, in the order that retention evicts its rows."""
    rows = [*sort_rows(table(folder, "tick_log"), "row_no")]
    rows += sort_rows(_load_classified_ticks(folder, "seq"), "ts seq preset")
    bucketed = [
        row | {"minute": f"{row['ts']:%F %R}", "place": n} for n, row in enumerate(rows)
    ]
    return sort_rows(latest_per_key(bucketed, "symbol preset minute", "place"), "place")


def monitor_with_retention(folder, limit=20_000):
    full_log = live_tick_log(folder)
    logged = table(folder, "tick_log")
    retained = tables.group_rows(sort_rows(full_log[-limit:], "ts"), "symbol preset")
    # Append an unlabelled sentinel tick per (symbol, preset) to read its final alert flags.
    sentinels = [
        row | {"signal_label": None}
        for row in latest_per_key(full_log, "symbol preset", "")
    ]
    states = _apply_alert_latch(
        [*_load_classified_ticks(folder, "seq"), *sentinels], logged, skip_stale=True
    )
    for state in latest_per_key(states, "symbol preset", ""):
        rows = retained[values(state, "symbol preset")]
        first, last = (rows[0], rows[-1]) if rows else ({}, {})
        time_range = {"first_ts": first.get("ts"), "last_ts": last.get("ts")}
        counts = {"kept_rows": len(rows), "alerts": state["alert_no"]}
        yield state | time_range | counts | {"last_price": last.get("last_price")}


def scan_and_monitor(folder):
    ticks = sort_rows(latest_per_key(table(folder, "ticks"), "seq", "seq"), "seq")
    bars = tables.bars(folder)
    signals = []
    for day in {tick["ts"].date() for tick in ticks}:
        signals += scan.scan(
            [bar for bar in bars if bar["bar_date"] < day], tables.presets(folder)
        )
    entries = [row for row in signals if row["signal_label"] == "Entry"]
    watchlist = tables.group_rows(
        latest_per_key(entries, "rec_date symbol preset", ""), "rec_date symbol"
    )
    return _apply_alert_latch(
        _join_watchlist(ticks, {bar["bar_date"] for bar in bars}, watchlist),
        skip_stale=True,
    )


def upsert_and_trim_logs(folder):
    def append_and_rank(log_name, existing_rows, new_rows):
        existing_rows = sort_rows(existing_rows, "row_no")
        max_row_no = max((row["row_no"] for row in existing_rows), default=0)
        rows = existing_rows + [
            row | {"row_no": row_no}
            for row_no, row in enumerate(new_rows, max_row_no + 1)
        ]
        return [
            row | {"log_name": log_name, "recency": n}
            for n, row in enumerate(rows[::-1], 1)
        ]

    history = scan.signal_history_upsert(folder)
    existing_rows = [row for row in history if "run_rank" not in row]
    for row in append_and_rank("signals", existing_rows, scan.daily_scan(folder))[
        :6000
    ]:
        record = {"record_date": row["bar_date"], "price": row["close_price"]}
        yield row | record | dict.fromkeys(["ts", "buy_sent", "sell_sent"])

    logged = sort_rows(table(folder, "tick_log"), "row_no")
    latest_by_minute = {}
    flags = defaultdict(lambda: {"buy_sent": False, "sell_sent": True})
    for row in logged + list(_load_classified_ticks(folder, "ts seq")):
        key, label = values(row, "symbol preset"), "seq" in row and row["signal_label"]
        latest_by_minute[*key, f"{row['ts']:%F %R}"] = row
        flag_updates = (
            {"buy_sent": label == "Entry", "sell_sent": label == "Exit"}
            if label
            else row
        )
        flags[key] |= {
            flag: flag_updates[flag]
            for flag in flags[key]
            if flag_updates.get(flag) is not None
        }
    existing_rows = [row for row in latest_by_minute.values() if "seq" not in row]
    new_rows = sort_rows(
        (row for row in latest_by_minute.values() if "seq" in row), "ts seq preset"
    )
    for row in append_and_rank("ticks", existing_rows, new_rows)[:20_000]:
        record = {
            "rec_date": None,
            "record_date": row["ts"].date(),
            "price": row["last_price"],
        }
        yield row | record | flags[values(row, "symbol preset")]
