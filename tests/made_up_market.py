"""Generate a small synthetic market dataset with many edge cases for the tests.

All symbols, companies, subscribers and pages are fictional, and malformed records are
intentional. Prices use a coarse tick size so that ties in rounding and comparisons are common.
"""

import random
import re
from datetime import date, datetime, timedelta
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq

from barsieve.schemas import INPUT_SCHEMAS, PRICE_COLUMNS

HOT = "HOT"
EDGE_CASE_SYMBOLS = ("A.B", "R&D", "TWO WORDS", "9LIVES", "Éclair")
SYMBOLS = (HOT, *EDGE_CASE_SYMBOLS, "FLAT", "UP-W1", "DIRTY", "S21", "S20")
QUOTED_PRESET = 'it\'s "${odd}" \\ ≤'
PRESETS = ("quick", QUOTED_PRESET, "long")
LAST_DAY = date(2024, 3, 8)
# Tests run in the New York time zone, where DST skips 02:00 to 03:00 on 10 March 2024.
RUN_DAYS = [date(2024, 3, day) for day in (1, 4, 5, 7, 9)]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_table(path, table_name, rows):
    """Write dicts, or tuples in column order, to Parquet using the schema of ``table_name``."""
    fields = [field.split() for field in INPUT_SCHEMAS[table_name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=False))
        for r in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def _format_price_cells(bar, missing):
    return [
        missing if bar[name] is None else f"{bar[name]:,.8f}" for name in PRICE_COLUMNS
    ]


class MarketGenerator:
    """Generate rows for each input table from a single random seed."""

    def __init__(self, seed):
        self.chance = random.Random(seed)
        self.ids = count(7, 3)
        lengths = {
            "S21": 21,
            "S20": 20,
            "9LIVES": 100,
            "Éclair": 60,
            HOT: 230,
            "A.B": 210,
        }
        self.paths = {
            symbol: self._path(symbol, lengths.get(symbol, 135)) for symbol in SYMBOLS
        }

    def write(self, output_dir):
        for name in INPUT_SCHEMAS:
            rows = list(getattr(self, name)())
            self.chance.shuffle(rows)
            write_table(f"{output_dir}/{name}.parquet", name, rows)

    def _pick(self, *options):
        return self.chance.choice(options)

    def _often(self, value, otherwise=None, probability=0.9):
        return value if self.chance.random() < probability else otherwise

    def _path(self, symbol, length):
        end = LAST_DAY - timedelta(days=9 * (symbol == "Éclair"))
        days = [
            day for n in range(400) if (day := end - timedelta(days=n)).weekday() < 5
        ]
        tick_size = {"A.B": 0.005, "R&D": 25, "TWO WORDS": 0.00000125}.get(symbol, 0.25)
        level, bars = 80, []
        for index, day in enumerate(reversed(days[:length])):
            drift = 1 if (index + length) // 9 % 3 else -1
            step = {"FLAT": 0, "UP-W1": 1}.get(
                symbol, self.chance.randint(-3, 3) + drift
            )
            open_level, level = level, max(level + step, 8)
            wicks = [
                0 if symbol in ("FLAT", "UP-W1") else self._pick(0, 0, 1, 2)
                for _ in "hl"
            ]
            ohlc = (
                open_level,
                max(open_level, level) + wicks[0],
                min(open_level, level) - wicks[1],
                level,
            )
            bar = {
                name: round(ticks * tick_size, 8)
                for name, ticks in zip(PRICE_COLUMNS, ohlc, strict=True)
            }
            bar["volume"] = self._pick(0, 500, 20_000, 20_000, 61_000, 3_000_000_000)
            if symbol == "DIRTY" and self.chance.random() < 0.12:
                corrupt_column = self._pick(
                    "open_price", "high_price", "low_price", "volume"
                )
                bar[corrupt_column] = self._pick(None, 0, -1)
            bars.append({"symbol": symbol, "bar_date": day} | bar)
        if symbol == "DIRTY":
            bars[3]["close_price"], bars[103]["close_price"] = None, 0
        if symbol == HOT:
            bars[115]["close_price"] = None
        return bars

    def bars(self):
        latest_bars = [bar for series in self.paths.values() for bar in series]
        latest_bars += [
            {"symbol": symbol, "close_price": 1} for symbol in (HOT, "UNDATED")
        ]
        self.chance.shuffle(latest_bars)
        stale_bars = [
            bar | {"close_price": 999, "volume": 1} for bar in latest_bars[::7]
        ]
        rows = [bar | {"bar_id": next(self.ids)} for bar in stale_bars + latest_bars]
        return rows + rows[::11] + rows[-1:] * 300

    def presets(self):
        yield 1, "quick", "Replaced below", 0, 0, 10, 9, 9, 9, 9, 9, 9
        yield 2, "quick", 'Two\nlines, "quoted"', 10_000, 0, 2500, 2, 8, 6, 4, 4, 2
        yield 3, QUOTED_PRESET, None, 0, 0, 1e9, 4, 27, 33, 1, 1, 3
        yield 4, "long", "", 0, 0.4, 30, 1, 101, 101, 50, 7, 1
        yield 5, "unfinished", None, 0, 0, 10, 2, 3, 4, 5, 6, 7
        yield 6, "unfinished", None, 0, 0, 10, 2, None, 4, 5, 6, 7
        yield 7, "Quick", None, 0, 0, 10, 2, 3, 0, 5, 6, 7
        yield 8, "", None, 0, 0, 10, 2, 3, 4, 5, 6, 7
        yield 9, None

    def subscribers(self):
        for _ in range(60):
            subscriber_id = self._often(
                f"desk-{self.chance.randrange(40)}", self._pick(None, "", "DESK-1")
            )
            truthy, falsy = ("1", " Yes ", "TRUE"), ("FALSE", "", None)
            flags = [
                self._often(self._pick(*truthy), self._pick(*falsy), 0.7)
                for _ in range(4)
            ]
            yield (
                next(self.ids),
                subscriber_id,
                self._pick(None, "", ' "ø"\r\n\\ '),
                self._often(
                    self._pick(*PRESETS), self._pick("unfinished", "retired", None)
                ),
                self._pick("inbox-1", "inbox-2", None),
                self._pick(None, -3, 0, 1, 3, 5, 7, 50),
                *flags,
                self._pick(None, datetime(2024, 3, 10, 2, 30, 0, 123456)),
            )

    def listings(self):
        symbols = [
            *SYMBOLS[:-1],
            HOT,
            None,
            None,
            "",
            "hot",
            " FLAT",
            "FLAT ",
            "NO PAGE",
        ]
        return [(next(self.ids), symbol) for symbol in symbols]

    def _levels(self):
        levels = {
            "breakout_l": 10,
            "breakout_ml": 11,
            "breakout_mh": 13,
            "breakout_h": 14,
        }
        offset = self._pick(0, 0.5)
        return {name: self._often(level + offset) for name, level in levels.items()}

    def signal_log(self):
        metrics = "value_m change_d change_w change_m gl_ratio nday_drawdown max_drawdown".split()
        for _ in range(420):
            run_date = self._pick(*RUN_DAYS)
            labels = (
                ("Exit", None)
                if run_date == RUN_DAYS[2]
                else ("Entry", "Entry", "Exit", None)
            )
            yield {
                "row_no": next(self.ids),
                "origin": self._pick("local", "shared"),
                "rec_date": run_date,
                "bar_date": self._often(run_date, self._pick(None, LAST_DAY), 0.8),
                "symbol": self._pick(HOT, HOT, *SYMBOLS, ' "gone",\r\n', ""),
                "preset": self._pick(*PRESETS, "retired"),
                "signal_label": self._pick(*labels),
                "buy_score": self._often(self.chance.randint(-2, 4)),
                "close_price": self._often(self._pick(12, 12.005, 1.2e7)),
                "volume": self._often(self._pick(100, 12_000_000_000)),
                **{name: self._pick(None, -1.25, 0, 2.675, 2.675) for name in metrics},
                **self._levels(),
            }

    def _poll(self):
        day = datetime(2024, 3, self._pick(1, 4, 5, 6, 8, 8, 10, 11, 11))
        hour, minute = self._pick(
            (2, 30), (9, 42), (11, 12), (12, 42), (14, 12), (17, 12)
        )
        boundary_seconds = (0, 60, 179.999999, 180, 239, 240, 540, 840.000001)
        seconds = self._pick(*boundary_seconds, self.chance.randrange(900))
        return {
            "symbol": self._pick(HOT, self._pick(*SYMBOLS, "UNWATCHED")),
            "ts": day + timedelta(hours=hour, minutes=minute, seconds=seconds),
            "last_price": self._pick(
                None, 0, 9.5, 9.5, 10, 10.75, 11, 12, 12, 12.8, 13, 16
            ),
            "low_price": self._often(10.5, self._pick(None, 0, 9.5), 0.7),
            "volume": self._often(self.chance.randrange(1000)),
        }

    def ticks(self):
        polls = [self._poll() for _ in range(2500)]
        for poll in polls:
            poll["arrival"] = poll["ts"] + timedelta(
                minutes=self._often(0, self._pick(2, 1500))
            )
        polls.sort(key=lambda poll: poll["arrival"])
        ticks = [poll | {"seq": next(self.ids)} for poll in polls]
        return ticks + ticks[::9] + ticks[1500:1501] * 300

    def tick_log(self):
        states = (True, False, False, None)
        for _ in range(200):
            flags = {f"{side}_sent": self._pick(*states) for side in ("buy", "sell")}
            row = {
                "row_no": next(self.ids),
                "preset": self._pick(*PRESETS),
                "signal_label": None,
            }
            yield self._poll() | self._levels() | flags | row

    def _page(self, symbol, body, fetched_at):
        html = f"<html><body><p>Terms &amp; notes</p>{body}</body></html>"
        if self.chance.random() < 0.3:
            html = re.sub(r"</?\w+", lambda tag: tag[0].upper(), html)
        invalid_html = self._pick(
            None, "<h1>Not available</h1>", html[: len(html) // 2]
        )
        row = {"page_id": next(self.ids), "symbol": symbol, "fetched_at": fetched_at}
        return row | {"html": self._often(html, invalid_html, 0.85)}

    def _table(self, rows):
        def render_cell(text):
            return self._pick(
                f"<td>{text}</td>", f'<td class="n">\r\n <b>{text}</b> </td>'
            )

        body = "\n".join(f"<tr>{''.join(map(render_cell, row))}</tr>" for row in rows)
        return (
            f'<table><tbody id="a">{body}</tbody></table><table><tbody></tbody></table>'
        )

    def history_pages(self):
        for symbol in SYMBOLS * 2:
            rows = [
                ["Trading paused"],
                ["31/02/2024", *"12345678"],
                ["1/2/2024", *"12345678"],
            ]
            for bar in reversed(self.paths[symbol][-101:]):
                *other_prices, close = _format_price_cells(bar, missing="n/a")
                volume_thousands = f"{(bar['volume'] or 0) / 1000:,.3f}"
                volume = self._often(volume_thousands, self._pick("0.0025", "-"), 0.99)
                rows.append(
                    [
                        f"{bar['bar_date']:%d/%m/%Y}",
                        *other_prices,
                        "-",
                        close,
                        "+1",
                        "",
                        volume,
                    ]
                )
            rows.append([rows[5][0], *"12345678"])
            yield self._page(
                symbol, self._table(rows), datetime(2024, 3, 8, self._pick(18, 19))
            )

    def quote_pages(self):
        placeholders = {None: "n/a", 0: "-"}
        for poll in (self._poll() for _ in range(400)):
            last, low = (
                placeholders.get(poll[name], poll[name])
                for name in ("last_price", "low_price")
            )
            cells = [
                "Open",
                last,
                "-0.5",
                "+1.5 %",
                "",
                "1e3",
                "1,234.50",
                low,
                "2.5",
                "1.005",
                1,
            ]
            rows = [
                self._often(["Label", cell], ["Lone label"], 0.98) for cell in cells
            ]
            table = self._table(rows[: self._pick(9, 10, 11, 11)])
            yield self._page(poll["symbol"], table, poll["ts"])

    def profile_pages(self):
        for symbol in (*SYMBOLS[:-2], "S20", "NO PAGE") * 3:
            name = self._pick(
                "ÉTOILE &amp; SØN \nWORKS", "GROUP : TRADERS&#39; &lt;UNION&gt;", ""
            )
            title = f'<div class="col-xs-12 col-md-12 col-lg-8">\n<h3>{symbol} : {name} </h3></div>'
            market = self._pick("Main", "-")
            sector = self._pick("A &amp; B", "")
            texts = ["9.9", "-", "", "1,000 M", market, "Caf&eacute;", sector, *"12345"]
            cells = [
                f'<div id=x class="col-xs-9 col-md-5">\n <i>{t}</i>\t</div>'
                for t in texts
            ]
            body = self._often(title, "") + "".join(cells[: self._pick(10, 11, 11, 12)])
            fetched_at = datetime(2024, 3, self._pick(1, 2))
            yield self._page(symbol, f'<div class="row">{body}</div>', fetched_at)

    def index_pages(self):
        for _ in range(40):
            cells = ["<b>Return</b>"]
            for _ in range(self._pick(2, 3, 3, 4)):
                text = self._often(f" {self.chance.uniform(-9, 9):+.2f}%", "-")
                cells.append(f"<font size=1>{text}</font><font>*</font>")
            body = "".join(
                f'<div class="col-xs-4 text-right">{cell}</div>' for cell in cells
            )
            fetched_at = datetime(
                2024, 2, self.chance.randint(1, 20), self._pick(9, 18)
            )
            yield self._page(
                None, f'<div class="col-xs-4"><font>0</font></div>{body}', fetched_at
            )

    def _daily_file(self, series):
        header = "Day,Date,Open,High,Low,Close,adjClose,Volume"
        lines = [header]
        for index, bar in enumerate(
            [*reversed(series[-105:]), series[-1] | {"close_price": 1}]
        ):
            prices = [
                f'"{cell}"' if "," in cell else cell
                for cell in _format_price_cells(bar, "-")
            ]
            date_fields = f"{100 - index},{bar['bar_date']:%d/%m/%Y}"
            lines.append(
                ",".join([date_fields, *prices, prices[-1], f"{bar['volume']}.5"])
            )
        lines += [header, lines[9], lines[2] + ",9", "", "1,30/02/2024,1,1,1,1,1,1"]
        return self._pick("\n", "\r\n").join(
            [*lines, "2,01/01/2001,,,,,,", lines[3][:19]]
        )

    def _vendor_file(self, series):
        columns = {"Date": "bar_date", "Volume": "volume"}
        columns |= {name: f"{name.lower()}_price" for name in ("High", "Low", "Close")}
        columns |= self._pick({}, {"Open": "open_price", "Adj Close": "volume"})
        headers = self.chance.sample(sorted(columns), len(columns))
        stale_bar = series[-2] | {"close_price": 1.0}
        corrected_bar = series[-3] | {"close_price": 7.5}
        lines = [",".join(headers)]
        for bar in [stale_bar, *series[-120:-1], corrected_bar]:
            cells = [bar[columns[header]] for header in headers]
            texts = [
                f"{cell:.8f}" if isinstance(cell, float) else str(cell)
                for cell in cells
            ]
            lines.append(",".join(texts).replace("None", "null"))
        return self._pick("\n", "\r\n").join([*lines, lines[0], lines[1][:8]])

    def bar_files(self):
        for symbol, series in self.paths.items():
            yield f"daily/{symbol}.csv", self._daily_file(series)
            yield f"vendor/{symbol}.BK.csv", self._vendor_file(series)
        yield "daily/.INDEX.csv", self._daily_file(self.paths[HOT])
        yield "vendor/_SPOT.BK.csv", self._vendor_file(self.paths["A.B"])
        yield "daily/EMPTY.csv", ""
        yield "vendor/EMPTY.BK.csv", ""
        yield "vendor/HOT.tmp", "Date\n2024-01-01"
        yield "vendor/100%+ONLY.BK.csv", "Close,Date\n1.5,2024-01-02\n"


def write_market_without_settings(output_dir):
    """Write the synthetic dataset with empty presets and subscribers tables."""
    MarketGenerator(seed=0).write(output_dir)
    for name in ("presets", "subscribers"):
        write_table(f"{output_dir}/{name}.parquet", name, [])


def write_empty_market(output_dir):
    """Write the synthetic presets and subscribers, leaving all other input tables empty."""
    generator = MarketGenerator(seed=0)
    for name in INPUT_SCHEMAS:
        rows = getattr(generator, name)() if name in ("presets", "subscribers") else []
        write_table(f"{output_dir}/{name}.parquet", name, rows)
