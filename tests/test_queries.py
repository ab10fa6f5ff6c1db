"""Check every deterministic named query against DuckDB SQL or a brute-force reference."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from barsieve.plans import (
    history_sql,
    indicators_sql,
    ingestion_sql,
    intraday_sql,
    reporting_sql,
    streams_sql,
)
from barsieve.plans.catalog import QUERIES
from tests.brute_force import evaluation, monitor, reports, scan, sources
from tests.compare import assert_same_rows, run_sql
from tests.made_up_market import write_empty_market, write_market_without_settings

SQL_MODULES = (
    history_sql,
    indicators_sql,
    ingestion_sql,
    intraday_sql,
    reporting_sql,
    streams_sql,
)
REFERENCE_SQL = {
    name: getattr(module, name.upper())
    for module in SQL_MODULES
    for name in QUERIES
    if hasattr(module, name.upper())
}
BRUTE_FORCE = {
    name: getattr(module, name)
    for module in (evaluation, monitor, reports, scan, sources)
    for name in QUERIES
    if hasattr(module, name)
} | {"stream_incremental_scan": scan.daily_scan}

# These queries are estimates or searches; test_research.py checks their accuracy.
APPROXIMATE_QUERIES = {
    "approx_poll_coverage",
    "approx_screen_quantiles",
    "full_preset_search",
    "risk_clusters",
    "rule_weight_model",
    "similar_symbols",
}

# Message text and measured byte sizes are covered by the job tests.
NONDETERMINISTIC_COLUMNS = ("message", "bytes_before", "bytes_after")

CASES = [
    *(("odd", name) for name in QUERIES if name not in APPROXIMATE_QUERIES),
    ("sample", "daily_scan"),
    ("sample", "history_load"),
    ("sample", "read_vendor_files"),
    ("sample", "strategy_summary"),
    ("sample", "quote_page_monitor"),
    ("sample", "scan_and_monitor"),
    ("sample", "consolidate_bar_history"),
    ("sample", "poll_to_outbox"),
    ("empty", "consolidate_bar_history"),
    ("empty", "poll_to_outbox"),
    ("empty", "tick_log_publish"),
    ("empty", "monitor_with_retention"),
    ("empty", "scan_and_monitor"),
    ("empty", "upsert_and_trim_logs"),
    ("empty", "signal_restatement"),
    ("unset", "portfolio_backtest"),
    ("empty", "scan_daily_files"),
    ("empty", "history_load_audit"),
    ("empty", "daily_report_outbox"),
    ("empty", "stream_alert_latch"),
    ("unset", "screen_funnel"),
    ("unset", "tune_sma_lengths"),
]


@pytest.fixture(scope="module")
def folders(market, sample_data, tmp_path_factory):
    empty_dir, unset_dir = (
        str(tmp_path_factory.mktemp(name)) for name in ("empty", "unset")
    )
    write_empty_market(empty_dir)
    write_market_without_settings(unset_dir)
    return {
        "odd": market,
        "sample": sample_data,
        "empty": empty_dir,
        "unset": unset_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, since query planning dominates on tables this small."""

    def run_query(dataset, name):
        return QUERIES[name](spark, folders[dataset]).toArrow()

    tests = [item for item in request.session.items if item.module is request.module]
    selected_cases = [item.callspec.params["case"] for item in tests]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference(folders, results, case):
    (dataset, name), result = case, results[case].result()
    assert name in REFERENCE_SQL or name in BRUTE_FORCE
    assert result.num_rows > 0 or dataset in ("empty", "unset")
    if name in REFERENCE_SQL:
        expected = run_sql(REFERENCE_SQL[name], folders[dataset])
        assert result.column_names == expected.column_names
        assert_same_rows(result, expected.to_pylist())
    if name in BRUTE_FORCE:
        assert_same_rows(
            result, BRUTE_FORCE[name](folders[dataset]), skip=NONDETERMINISTIC_COLUMNS
        )
    if "message" in result.column_names:
        assert result["message"].null_count == 0
