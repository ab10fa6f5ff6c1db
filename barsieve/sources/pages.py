"""Extract bars, quotes, profiles and index returns from fetched pages.

Each parser is a narrow transformation that works on both batch and streaming DataFrames. Failed,
truncated or unrecognized pages yield no values and never raise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from barsieve.functions import cells, markup
from barsieve.functions.select import evaluate_once
from barsieve.schemas import QUOTE_SCHEMA, names

# CSS classes and zero-based cell positions that locate the values in each page.
PROFILE_TITLE_CLASS = "col-xs-12 col-md-12 col-lg-8"
PROFILE_CELL_CLASS = "col-xs-9 col-md-5"
INDEX_CELL_CLASS = "col-xs-4 text-right"
HISTORY_PRICE_CELLS = {
    "open_price": 1,
    "high_price": 2,
    "low_price": 3,
    "close_price": 5,
}
HISTORY_VOLUME_CELL = 8
PROFILE_CELLS = (
    "pe",
    "dividend",
    "pbv",
    "market_cap",
    "market",
    "industry",
    "sector",
    "listed_on",
    "par",
    "authorized_capital",
    "paid_up_capital",
)
INDEX_RETURNS = ("return_3m", "return_6m", "return_ytd")


def parse_history_bars(pages: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Parse one bar per row of each page's first table, with a zero-based ``row_index``.

    Rows with too few cells or an invalid date are dropped, leaving gaps in ``row_index``. Source
    volume is in thousands. Page columns listed in ``carry`` are passed through.
    """
    price_exprs = [
        f"{cells.number(markup.clean_numeric_cell(f'get(cell, {position})'))} AS {name}"
        for name, position in HISTORY_PRICE_CELLS.items()
    ]
    volume_expr = cells.whole_number(
        markup.clean_numeric_cell(f"get(cell, {HISTORY_VOLUME_CELL})"), zeros=3
    )
    date_expr = cells.parse_day_first_date(
        cells.trim_whitespace(markup.strip_tags("get(cell, 0)"))
    )
    rows_expr = f"posexplode_outer({markup.extract_table_rows('html')}) AS (row_index, table_row)"
    return (
        pages.selectExpr("page_id", "symbol", *carry, rows_expr)
        .selectExpr("*", evaluate_once(markup.elements("table_row", "td"), "cell"))
        .selectExpr("*", evaluate_once(date_expr, "bar_date"))
        .filter(f"size(cell) > {HISTORY_VOLUME_CELL} AND bar_date IS NOT NULL")
        .selectExpr(
            "page_id",
            "row_index",
            "symbol",
            "bar_date",
            *price_exprs,
            "close_price AS adj_close",
            f"{volume_expr} AS volume",
            *carry,
        )
    )


def _quote_field_sql(name: str, position: int) -> str:
    cell_expr = f"get(cell, {position})"
    value_expr = f"IF({cell_expr} IN ('', '-'), '0', {cell_expr})"
    if name == "volume":
        return f"{cells.whole_number(value_expr)} AS {name}"
    return f"{cells.number(value_expr, zeros=3 if name == 'traded_value' else 0)} AS {name}"


def parse_quote_attempts(pages: DataFrame) -> DataFrame:
    """Parse each quote page into one row with the quote fields and a ``readable`` flag.

    Values are read by position from the second cell of rows 1 to 9, ignoring the labels. Blanks
    and dashes are parsed as 0. Source traded value is in thousands.
    """
    field_names = names(QUOTE_SCHEMA)
    second_cell = markup.clean_numeric_cell(
        f"get({markup.elements('table_row', 'td')}, 1)"
    )
    value_rows = f"slice({markup.extract_table_rows('html')}, 2, {len(field_names)})"
    values_expr = evaluate_once(
        f"transform({value_rows}, table_row -> {second_cell})", "cell"
    )
    return pages.selectExpr(
        "page_id", "symbol", "fetched_at AS ts", values_expr
    ).selectExpr(
        "page_id",
        "symbol",
        "ts",
        *(
            _quote_field_sql(name, position)
            for position, name in enumerate(field_names)
        ),
        f"size(cell) <=> {len(field_names)} AS readable",
    )


def parse_quote_ticks(pages: DataFrame) -> DataFrame:
    """Parse one tick per readable quote page, using the fetch time as its timestamp."""
    return parse_quote_attempts(pages).filter("readable").drop("readable")


def profiles(
    pages: DataFrame,
    title_class: str = PROFILE_TITLE_CLASS,
    cell_class: str = PROFILE_CELL_CLASS,
) -> DataFrame:
    """Parse a company profile from each page with a title and all cells. Values remain strings."""
    page_cols = ("page_id", "symbol", "fetched_at")
    text_exprs = [
        f"{cells.trim_whitespace(markup.text(f'get(cell, {position})'))} AS {name}"
        for position, name in enumerate(PROFILE_CELLS)
    ]
    return (
        pages.selectExpr(
            "*",
            evaluate_once(
                f"get({markup.extract_divs('html', title_class)}, 0)", "title"
            ),
        )
        .selectExpr(
            *page_cols,
            "title",
            evaluate_once(markup.extract_divs("html", cell_class), "cell"),
        )
        .filter(f"title IS NOT NULL AND size(cell) >= {len(PROFILE_CELLS)}")
        .selectExpr(*page_cols, f"{markup.text('title')} AS title", *text_exprs)
        .selectExpr(
            *page_cols,
            f"{cells.parse_company_name('title')} AS company",
            *PROFILE_CELLS,
        )
    )


def parse_index_returns(
    pages: DataFrame, cell_class: str = INDEX_CELL_CLASS
) -> DataFrame:
    """Parse each market summary page into one row with three returns and a ``complete`` flag."""
    first_font = markup.clean_numeric_cell(f"get({markup.elements('div', 'font')}, 0)")
    values_expr = f"array_compact(transform({markup.extract_divs('html', cell_class)}, div -> {first_font}))"
    return pages.selectExpr(
        "page_id", "fetched_at", evaluate_once(values_expr, "cell")
    ).selectExpr(
        "date(fetched_at) AS as_of",
        *(
            f"{cells.number(f'get(cell, {i})')} AS {name}"
            for i, name in enumerate(INDEX_RETURNS)
        ),
        "fetched_at",
        "page_id",
        " AND ".join(f"{name} IS NOT NULL" for name in INDEX_RETURNS) + " AS complete",
    )
