"""Brute-force reference implementation of ingestion, using the standard library's HTML and CSV parsers."""

import csv
import re
from datetime import datetime
from fractions import Fraction
from functools import cache
from html.parser import HTMLParser

from tests.brute_force import tables
from tests.brute_force.tables import exact, latest_per_key, table

QUOTE_FIELDS = (
    """last_price price_change change_pct prior_close open_price high_price low_price
    volume traded_value""".split()
)
PROFILE_FIELDS = """pe dividend pbv market_cap market industry sector listed_on par
    authorized_capital paid_up_capital""".split()


class Element:
    def __init__(self, tag, css_class=None):
        self.tag = tag
        self.css_class = css_class
        self.children = []
        self.closed = False

    def text(self):
        return "".join(c if isinstance(c, str) else c.text() for c in self.children)

    def walk(self, tag):
        for child in (child for child in self.children if isinstance(child, Element)):
            yield from [child] * (child.tag == tag)
            yield from child.walk(tag)

    def find(self, tag, css_class=None):
        return [
            e for e in self.walk(tag) if e.closed and css_class in (None, e.css_class)
        ]


class Page(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = Element("root")
        self.open = [self.root]
        self.feed(html or "")

    def handle_starttag(self, tag, attrs):
        element = Element(tag, dict(attrs).get("class"))
        self.open[-1].children.append(element)
        self.open.append(element)

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in self.open):
            while (element := self.open.pop()).tag != tag:
                pass
            element.closed = True

    def handle_data(self, data):
        self.open[-1].children.append(data)


def _parse_table_rows(html):
    body = next(Page(html).root.walk("tbody"), None)
    rows = body.find("tr") if body and body.closed else []
    return [[cell.text() for cell in row.find("td")] for row in rows]


def _strip_number_formatting(text):
    return re.sub(r"[,+%\s]", "", text)


def _parse_number(text, multiplier=1, whole=False):
    if not text.removeprefix("-").replace(".", "", 1).isdigit():
        return None
    return (
        round(Fraction(text) * multiplier)
        if whole
        else float(Fraction(text) * multiplier)
    )


def _parse_date(text, date_format):
    try:
        return datetime.strptime(text, date_format).date() if len(text) == 10 else None
    except ValueError:
        return None


def _parse_page_bars(page):
    for index, cells in enumerate(_parse_table_rows(page["html"])):
        if len(cells) >= 9 and (day := _parse_date(cells[0].strip(), "%d/%m/%Y")):
            positions = dict(
                open_price=1, high_price=2, low_price=3, close_price=5, adj_close=5
            )
            prices = {
                name: _parse_number(_strip_number_formatting(cells[position]))
                for name, position in positions.items()
            }
            volume = _parse_number(_strip_number_formatting(cells[8]), 1000, whole=True)
            yield page | prices | {
                "row_index": index,
                "bar_date": day,
                "volume": volume,
            }


def parse_history_pages(folder):
    return [
        bar for page in table(folder, "history_pages") for bar in _parse_page_bars(page)
    ]


@cache
def parse_quote_pages(folder):
    ticks = []
    for page in table(folder, "quote_pages"):
        if len(rows := _parse_table_rows(page["html"])) >= 10:
            ticks.append(page | {"ts": page["fetched_at"]})
            for name, cells in zip(QUOTE_FIELDS, rows[1:], strict=False):
                text = (
                    _strip_number_formatting(cells[1]) if len(cells) > 1 else "missing"
                )
                multiplier = 1000 if name == "traded_value" else 1
                text = "0" if text in ("", "-") else text
                ticks[-1][name] = _parse_number(
                    text, multiplier, whole=name == "volume"
                )
    return ticks


def stream_quote_board(folder):
    valid_quotes = tables.group_rows(
        tables.sort_rows(parse_quote_pages(folder), "ts page_id"), "symbol"
    )
    for key, pages in tables.group_rows(table(folder, "quote_pages"), "symbol").items():
        quote = (
            valid_quotes[key][-1]
            if valid_quotes[key]
            else dict.fromkeys(["page_id", "ts", *QUOTE_FIELDS])
        )
        counts = {
            "good_pages": len(valid_quotes[key]),
            "bad_pages": len(pages) - len(valid_quotes[key]),
        }
        yield quote | counts | {"symbol": key[0]}


@cache
def profile_refresh(folder):
    listed_symbols = {row["symbol"] for row in table(folder, "listings")}
    profiles = []
    for page in (
        page
        for page in table(folder, "profile_pages")
        if page["symbol"] in listed_symbols
    ):
        root = Page(page["html"]).root
        titles = root.find("div", "col-xs-12 col-md-12 col-lg-8")
        cells = [cell.text().strip() for cell in root.find("div", "col-xs-9 col-md-5")]
        if titles and len(cells) >= 11:
            name = titles[0].text().rpartition(":")[2].replace("\n", "").strip()
            fields = dict(zip(PROFILE_FIELDS, cells, strict=False))
            profiles.append(
                page | fields | {"company": name[:1].upper() + name[1:].lower()}
            )
    return latest_per_key(profiles, "symbol", "fetched_at page_id")


def index_performance_upsert(folder):
    valid_rows = []
    for page in table(folder, "index_pages"):
        divs = Page(page["html"]).root.find("div", "col-xs-4 text-right")
        fonts = [div.find("font") for div in divs]
        returns = [
            _parse_number(_strip_number_formatting(matches[0].text()))
            for matches in fonts
            if matches
        ][:3]
        if len(returns) == 3 and None not in returns:
            fields = dict(
                zip(("return_3m", "return_6m", "return_ytd"), returns, strict=True)
            )
            valid_rows.append(page | fields | {"as_of": page["fetched_at"].date()})
    return latest_per_key(valid_rows, "as_of", "fetched_at page_id")


def _load_fetch_attempts(folder):
    symbols = {
        row["symbol"]
        for row in profile_refresh(folder)
        if "A" <= row["symbol"][:1] <= "Z"
    }
    pages = [
        page for page in table(folder, "history_pages") if page["symbol"] in symbols
    ]
    fetched_pages = [page for page in pages if page["html"] is not None]
    return symbols, pages, latest_per_key(fetched_pages, "symbol", "fetched_at page_id")


@cache
def history_load(folder):
    bars = [
        bar
        for page in _load_fetch_attempts(folder)[2]
        for bar in _parse_page_bars(page)
    ]
    deduped_bars = latest_per_key(bars, "symbol bar_date", "-row_index")
    return [bar | {"day_no": 100 - bar["row_index"]} for bar in deduped_bars]


def history_load_audit(folder):
    symbols, pages, latest_pages = _load_fetch_attempts(folder)
    loaded_symbols = {bar["symbol"] for bar in history_load(folder)}
    fetch_times = [page["fetched_at"] for page in pages]
    yield {
        "attempted": len(symbols),
        "loaded": len(loaded_symbols),
        "failed": len(symbols) - len(loaded_symbols),
        "no_page": len(symbols) - len(latest_pages),
        "unreadable": len(latest_pages) - len(loaded_symbols),
        "bar_count": len(history_load(folder)),
        "started_at": min(fetch_times, default=None),
        "finished_at": max(fetch_times, default=None),
    }


def _files(folder, pattern):
    for file in table(folder, "bar_files"):
        if match := re.fullmatch(pattern, file["file_path"]):
            yield match[1], [
                next(csv.reader([line]), []) for line in file["body"].splitlines()
            ]


def read_daily_files(folder):
    columns = "day_no bar_date open_price high_price low_price close_price adj_close volume".split()
    for symbol, lines in _files(folder, r"daily/([^/]+)\.csv"):
        for line_no, fields in enumerate(lines):
            if len(fields) == 8 and (day := _parse_date(fields[1], "%d/%m/%Y")):
                bar = {
                    name: _parse_number(
                        text.replace(",", ""), whole=name in ("day_no", "volume")
                    )
                    for name, text in zip(columns, fields, strict=True)
                }
                yield bar | {"symbol": symbol, "bar_date": day, "line_no": line_no}


def read_vendor_files(folder):
    bars = {}
    for symbol, lines in _files(folder, r"vendor/([^/]+)\.BK\.csv"):
        for fields in (fields for fields in lines[1:] if len(fields) == len(lines[0])):
            record = dict(zip(lines[0], fields, strict=True))
            if day := _parse_date(record.get("Date", ""), "%Y-%m-%d"):
                price_columns = ("Open", "High", "Low", "Close")
                bar = {
                    f"{name.lower()}_price": _parse_number(record.get(name, ""))
                    for name in price_columns
                }
                volume = _parse_number(record.get("Volume", ""), whole=True)
                bars[symbol, day] = bar | {
                    "symbol": symbol,
                    "bar_date": day,
                    "volume": volume,
                }
    return list(bars.values())


def consolidate_bar_history(folder):
    fetch_times = {
        page["page_id"]: page["fetched_at"] for page in table(folder, "history_pages")
    }
    page_bars = [
        bar | {"at": fetch_times[bar["page_id"]]} for bar in parse_history_pages(folder)
    ]
    bars_by_source = {
        "store": tables.bars(folder),
        "page": tables.latest_per_key(
            page_bars, "symbol bar_date", "at page_id -row_index"
        ),
        "daily": tables.latest_per_key(
            read_daily_files(folder), "symbol bar_date", "-line_no"
        ),
        "vendor": read_vendor_files(folder),
    }
    candidates = (
        bar | {"source": source}
        for source, bars in bars_by_source.items()
        for bar in bars
    )
    for bars in tables.group_rows(candidates, "symbol bar_date").values():
        valid_bars = [bar for bar in bars if tables.above(bar["close_price"], 0)]
        closes = [exact(bar["close_price"]) for bar in valid_bars]
        spread = max(closes) - min(closes) if closes else None
        yield (valid_bars or bars)[0] | {
            "source_count": len(bars),
            "close_spread": spread,
        }


def reconcile_bar_sources(folder):
    store_bars = tables.group_rows(tables.bars(folder), "symbol")
    vendor_bars = tables.group_rows(read_vendor_files(folder), "symbol")
    for key in store_bars.keys() | vendor_bars.keys():
        store_closes, vendor_closes = (
            {bar["bar_date"]: exact(bar["close_price"]) for bar in source[key]}
            for source in (store_bars, vendor_bars)
        )
        matched = [
            (store_closes[day], vendor_closes[day])
            for day in store_closes.keys() & vendor_closes.keys()
        ]
        pct_diffs = [
            100 * abs(a - b) / a
            for a, b in matched
            if b is not None and tables.above(a, 0)
        ]
        yield {
            "symbol": key[0],
            "store_only": len(store_closes) - len(matched),
            "vendor_only": len(vendor_closes) - len(matched),
            "in_both": len(matched),
            "close_differs": sum(a != b for a, b in matched),
            "max_gap_pct": max(pct_diffs, default=None),
        }
