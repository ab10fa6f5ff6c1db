from datetime import date, datetime, time
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barsieve.functions import cells, clock, exact, markup, messages
from barsieve.runtime import create_small_df

DIVISORS = st.sampled_from([8, 160, 3200, 777])


@pytest.fixture
def holds(frame):
    """Return a helper asserting that an expression on ``x`` maps each input to its expected value."""

    def assert_expression(expression, data_type, cases):
        df = frame(f"x {data_type}", [(value,) for value in cases])
        results = [row[0] for row in df.selectExpr(expression).collect()]
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_expression


def test_decimal_ties_round_to_even(holds):
    cases = {
        2.675: 2.68,
        2.665: 2.66,
        1.005: 1.0,
        1.015: 1.02,
        -2.675: -2.68,
        2.66500001: 2.67,
    }
    holds(
        exact.rounded_ratio(exact.to_units("x"), exact.UNITS_PER_WHOLE, 2),
        "double",
        cases,
    )


def test_rounding_avoids_negative_zero(holds):
    holds(f"string({exact.rounded_ratio('x', '1', 2)})", "double", {-0.001: "0.0"})


def test_rounding_detects_ties_despite_floating_point_error(holds):
    cases = {
        2.5000000000000004: 2,
        3.4999999999999996: 4,
        2.500000001: 3,
        3.499999999: 3,
    }
    holds(exact.round_with_tolerance("x"), "double", cases)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(st.integers(0, 10**8), DIVISORS), min_size=40))
def test_percentages_equal_exact_fractions(spark, thousandths):
    df = create_small_df(
        spark, [(a / 1000, b / 1000) for a, b in thousandths], "a double, b double"
    )
    result_df = df.selectExpr(
        exact.rounded_percent(exact.to_units("a"), exact.to_units("b"))
    )
    expected = [float(round(Fraction(100 * a, b), 2)) for a, b in thousandths]
    assert [row[0] for row in result_df.collect()] == expected


def test_number_parsing_accepts_only_plain_decimals(holds):
    invalid = ["", "-", "n/a", "NaN", "Infinity", "1e3", "1d", "0x1", "1.2.3", None]
    valid = {"+1,234.50": 1234.5, " <b>-0.5</b> %": -0.5, "7.": 7, ".5": 0.5}
    holds(
        cells.number(markup.clean_numeric_cell("x")),
        "string",
        valid | dict.fromkeys(invalid),
    )


def test_thousands_are_scaled_before_rounding(holds):
    cases = {"0.0025": 2, "0.0035": 4, "1.0005": 1000, "8.1875": 8188, "9" * 30: None}
    holds(cells.whole_number("x", zeros=3), "string", cases)


def test_date_parsing_rejects_malformed_and_invalid_dates(holds):
    invalid = dict.fromkeys(
        ["29/02/2023", "1/2/2024", "2024-02-01", "01/02/2024 x", "01/01/0000"]
    )
    holds(
        cells.parse_day_first_date("x"),
        "string",
        {"29/02/2024": date(2024, 2, 29)} | invalid,
    )


def test_parses_boolean_flags(holds):
    cases = dict.fromkeys(["1", " Yes ", "TRUE"], True)
    holds(
        cells.parse_boolean("x"),
        "string",
        cases | dict.fromkeys(["FALSE", "", "y", "1\n", None], False),
    )


def test_parses_company_names(holds):
    cases = {
        "ABC : ACME HOLDINGS": "Acme holdings",
        "ÉTÉ\n ØL": "Été øl",
        "A : B :": "",
    }
    holds(cells.parse_company_name("x"), "string", cases)


def test_extracts_rows_only_from_first_table_if_closed(holds):
    # Synthetic HTML; the second page is intentionally malformed.
    cases = {
        "<TBODY id=a><tr>1</tr><TR class=b>2</TR></TBODY><tbody><tr>3</tr></tbody>": [
            "1",
            "2",
        ],
        "<tbody><tr>1</tr><tbody><tr>3</tr></tbody>": [],
        "<p>no table</p>": [],
    }
    holds(markup.extract_table_rows("x"), "string", cases)


def test_extracts_all_rows_from_large_pages(holds):
    page = "<i>notice</i>" * 50_000 + f"<tbody>{'<tr><td>1</td></tr>' * 50_000}</tbody>"
    holds(f"size({markup.extract_table_rows('x')})", "string", {page: 50_000})


def collect_session_names(frame, sessions, timestamps):
    df = frame(
        "ts timestamp_ntz", [(datetime.fromisoformat(text),) for text in timestamps]
    )
    return [row[0] for row in df.select(clock.session_name("ts", sessions)).collect()]


def test_session_bounds_use_minute_granularity(frame):
    monday = [
        f"2024-06-24 {t}"
        for t in ("09:44:59", "09:45:00", "12:45:59", "12:46:00", "17:15")
    ]
    actual = collect_session_names(
        frame, clock.TRADING_SESSIONS, [*monday, "2024-06-29 10:00"]
    )
    assert actual == [None, "morning", "morning", None, "afternoon", None]


def test_session_can_span_midnight(frame):
    timestamps = [
        f"2024-06-25 {t}" for t in ("21:59", "22:00", "00:00", "02:00:59", "02:01")
    ]
    actual = collect_session_names(
        frame, [clock.Session("night", time(22), time(2))], timestamps
    )
    assert actual == [None, "night", "night", "night", None]


def test_local_times_in_dst_gap_are_preserved(holds):
    dst_gap_ts = datetime(2024, 3, 10, 2, 30, 59, 999999)
    holds(
        clock.truncate_to_minute("x"),
        "timestamp_ntz",
        {dst_gap_ts: datetime(2024, 3, 10, 2, 30)},
    )
    holds(clock.format_time("x"), "timestamp_ntz", {dst_gap_ts: "02:30:59"})


def test_message_numbers_avoid_scientific_notation(holds):
    holds(
        messages.format_plain_number("x"),
        "double",
        {1.2e7: "12000000", 1e-5: "0.00001", None: "n/a"},
    )


def test_detail_message(frame):
    schema = """symbol string, close_price double, change_m double, breakout_l double,
        breakout_h double, nday_drawdown double, max_drawdown double, volume bigint"""
    pick_df = frame(schema, [("A.B", 12.5, None, 10, 14.25, 7, 8.65, 12_000_000_000)])
    assert pick_df.selectExpr(messages.DETAIL_MESSAGE).first()[0].splitlines() == [
        "A.B closed at 12.5",
        "Change over a month: n/a%",
        "Channel: 10 to 14.25",
        "Drawdown: 7.0% lately, 8.6% at worst",
        "Shares traded: 12000000000",
    ]
