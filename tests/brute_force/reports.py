"""Brute-force reference implementation of the reports, chart exports and profile joins."""

from statistics import fmean

from tests.brute_force import scan, sources, tables
from tests.brute_force.tables import exact, table, values


def _runs(folder):
    local_signals = [
        row for row in table(folder, "signal_log") if row["origin"] == "local"
    ]
    return tables.latest_per_key(local_signals, "rec_date symbol preset", "row_no")


def _build_outbox(folder, run, rec_date):
    valid_presets = {preset["preset"] for preset in tables.presets(folder)}
    for subscriber in tables.subscribers(folder):
        if not subscriber["active"] or subscriber["preset"] not in valid_presets:
            continue
        by_label = tables.group_rows(run, "preset signal_label")
        exits, entries = (
            by_label[subscriber["preset"], label] for label in ("Exit", "Entry")
        )
        null_fields = dict.fromkeys(
            ["symbol", "signal_label", "close_price", "change_m", "chart_key"]
        )
        counts = {"entry_count": len(entries), "exit_count": len(exits)}
        base_message = subscriber | {
            "rec_date": rec_date,
            "message_no": 0,
            "channel": "text",
        }
        yield base_message | null_fields | counts | {"kind": "digest"}

        limit = (
            max(round((subscriber["send_limit"] or 0) / 2), 0)
            * subscriber["wants_message"]
        )
        order = "change_d change_w nday_drawdown -volume symbol"
        picks = [
            pick
            for side in (exits, entries)
            for pick in tables.sort_rows(side, order)[:limit]
        ]
        for message_no, pick in enumerate(picks, 1):
            detail = {"kind": "detail", "message_no": message_no, "chart_key": None}
            if subscriber["wants_image"]:
                detail |= {
                    "channel": "image",
                    "chart_key": f"{pick['preset']}_{pick['symbol']}",
                }
            yield pick | base_message | dict.fromkeys(counts) | detail


def daily_report_outbox(folder):
    rec_date = max((row["rec_date"] for row in _runs(folder)), default=None)
    return _build_outbox(
        folder, [row for row in _runs(folder) if row["rec_date"] == rec_date], rec_date
    )


def daily_run(folder):
    fetch_dates = [page["fetched_at"].date() for page in table(folder, "history_pages")]
    run = scan.scan(sources.history_load(folder), tables.presets(folder))
    return _build_outbox(folder, run, max(fetch_dates, default=None))


def _load_profiles(folder):
    return {
        row["symbol"]: {
            "company": row["company"].upper(),
            "market": row["market"],
            "sector": row["sector"],
        }
        for row in sources.profile_refresh(folder)
    }


def signals_with_profile(folder):
    profiles = _load_profiles(folder)
    null_profile = dict.fromkeys(["company", "market", "sector"])
    return [
        row
        | profiles.get(row["symbol"], null_profile)
        | {"has_profile": row["symbol"] in profiles}
        for row in _runs(folder)
    ]


def sector_signal_summary(folder):
    default_profile = {"market": "(unknown)", "sector": "(unknown)"}
    rows = [
        row if row["has_profile"] else row | default_profile
        for row in signals_with_profile(folder)
    ]
    by_label = tables.group_rows(rows, "rec_date preset signal_label")
    for key, group in tables.group_rows(rows, "rec_date preset market sector").items():
        entries = [row for row in group if row["signal_label"] == "Entry"]
        total_entries = len(by_label[*key[:2], "Entry"])
        yield group[0] | {
            "signals": len(group),
            "entries": len(entries),
            "exits": sum(row["signal_label"] == "Exit" for row in group),
            "entry_value_m": sum(exact(row["value_m"]) or 0 for row in entries),
            "entry_share": len(entries) / total_entries if total_entries else None,
        }


def signal_chart_export(folder):
    profiles = _load_profiles(folder)
    charts = tables.group_rows(scan.indicator_table(folder), "symbol preset")
    for signal in scan.daily_scan(folder):
        symbol, preset, label = values(signal, "symbol preset signal_label")
        rows = charts[symbol, preset] if label and symbol in profiles else []
        max_volume = max(scan.drop_nulls(row["volume"] for row in rows), default=0)
        for row in rows:
            open_price, close_price, volume = values(
                row, "open_price close_price volume"
            )
            yield {
                **row,
                **profiles[symbol],
                "chart_key": f"{preset}_{symbol}",
                "signal_label": label,
                "candle_down": (
                    None
                    if None in (open_price, close_price)
                    else open_price >= close_price
                ),
                "zone_weight": (
                    volume / max_volume / 8
                    if max_volume and volume is not None
                    else None
                ),
            }


def scan_daily_files(folder):
    bars = tables.latest_per_key(
        sources.read_daily_files(folder), "symbol bar_date", "-line_no"
    )
    return scan.scan(bars, tables.presets(folder))


def evening_archive(folder):
    """Return the archive rows for the synthetic dataset's single run date; test_jobs.py covers multiple runs."""
    (rec_date,) = {page["fetched_at"].date() for page in table(folder, "history_pages")}
    bars = tables.group_rows(sources.history_load(folder), "symbol")
    messages = tables.group_rows(daily_run(folder), "symbol preset")
    for row in scan.scan(sources.history_load(folder), tables.presets(folder)):
        symbol, preset, label = values(row, "symbol preset signal_label")
        yield row | {
            "rec_date": rec_date,
            "chart_key": label and f"{preset}_{symbol}",
            "chart_rows": min(len(bars[symbol,]), 101) if label else 0,
            "detail_messages": len(messages[symbol, preset]),
            "image_messages": sum(
                m["channel"] == "image" for m in messages[symbol, preset]
            ),
            "in_history": True,
        }


def store_expiry(folder):
    """Summarize each stored table. Like `evening_archive`, this assumes a single run date."""
    run = list(evening_archive(folder))
    bars = list(sources.history_load(folder))
    local_signals = [
        row for row in table(folder, "signal_log") if row["origin"] == "local"
    ]
    prior_signals = [
        row
        for row in local_signals
        if row["bar_date"] and row["rec_date"] != run[0]["rec_date"]
    ]
    history = tables.latest_per_key(
        tables.sort_rows(prior_signals, "row_no") + run, "bar_date symbol preset", ""
    )
    recent_bars = {
        rows[0]["symbol"]: rows[-101:] for rows in tables.group_by_symbol(bars)
    }
    charts = [
        bar for row in run if row["signal_label"] for bar in recent_bars[row["symbol"]]
    ]
    for table_name, rows, date_column in (
        ("bars", bars, "bar_date"),
        ("charts", charts, "bar_date"),
        ("signals", history, "rec_date"),
        ("shared", history, "rec_date"),
        ("index", list(sources.index_performance_upsert(folder)), "as_of"),
        ("archive", run, "rec_date"),
        ("outbox", list(daily_run(folder)), "rec_date"),
    ):
        dates = [row[date_column] for row in rows]
        symbols = {row.get("symbol") for row in rows} - {None}
        date_range = {"first_date": min(dates), "last_date": max(dates)}
        yield {
            "table_name": table_name,
            "row_count": len(rows),
            "symbols": len(symbols),
        } | date_range


def portfolio_backtest(folder):
    valid_presets = {preset["preset"] for preset in tables.presets(folder)}
    subscribers = [
        s
        for s in tables.subscribers(folder)
        if s["active"] and s["preset"] in valid_presets
    ]
    portfolios = {(s["preset"], round((s["send_limit"] or 0) / 2)) for s in subscribers}
    signals = tables.group_rows(
        scan.scan_backfill(folder), "preset bar_date signal_label"
    )
    bars_by_date = sorted(tables.group_rows(tables.bars(folder), "bar_date").items())
    for preset, limit in (portfolio for portfolio in portfolios if portfolio[1] > 0):
        holdings, universe, prev_closes, equity = (
            set(),
            set(),
            {},
            {"equity": 1, "market_equity": 1},
        )
        for (day,), bars in bars_by_date:
            closes = {
                b["symbol"]: b["close_price"]
                for b in bars
                if (b["close_price"] or 0) > 0
            }
            growth = {
                symbol: closes[symbol] / prev_closes[symbol]
                for symbol in closes.keys() & prev_closes
            }
            for name, symbols in {
                "equity": holdings,
                "market_equity": universe,
            }.items():
                equity[name] *= fmean(
                    [growth.get(symbol, 1) for symbol in symbols] or [1]
                )
            order = "change_d change_w nday_drawdown -volume symbol"
            picks = tables.sort_rows(signals[preset, day, "Entry"], order)[:limit]
            buys = {row["symbol"] for row in picks} - holdings
            sells = {row["symbol"] for row in signals[preset, day, "Exit"]} & holdings
            holdings, prev_closes = holdings - sells | buys, prev_closes | closes
            universe |= {bar["symbol"] for bar in bars}
            counts = {"buys": len(buys), "sells": len(sells), "holdings": len(holdings)}
            yield {
                "preset": preset,
                "pick_limit": limit,
                "bar_date": day,
            } | counts | equity
