"""Check that restatement applies and logs corrections and late bars, and adds new days unlogged."""

import shutil

import pytest
from pyspark.sql.functions import lit

from barsieve import cli
from barsieve.jobs import restatement
from barsieve.operators.bars import (
    original_bars,
    select_bars_to_recompute,
    revised_bars,
)
from barsieve.operators.scan import rebuild_signal_history
from barsieve.plans.inputs import InputTables
from barsieve.sources.store import AppendTable, PartitionedSnapshotTable
from tests.brute_force import scan, tables
from tests.compare import assert_same_rows, rows_of
from tests.made_up_market import LAST_DAY, write_table
from tests.stores import get_rewritten_partitions, stop


def test_restatement_is_idempotent(spark, market, tmp_path, monkeypatch):
    inputs = InputTables(spark, market)
    history = restatement.rebuilt_history_table(spark, str(tmp_path))
    raw_bars = inputs.table("bars")
    presets = inputs.presets()
    history.seed(
        rebuild_signal_history(original_bars(raw_bars).drop("bar_id"), presets)
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedSnapshotTable, "replace_parts", stop)
        restatement.restate(raw_bars, presets, str(tmp_path))
    for _ in range(2):
        log = restatement.restate(raw_bars, presets, str(tmp_path))
        assert history.find().number == 1
    assert_same_rows(history.read(), scan.scan_backfill(market))
    assert_same_rows(log, scan.signal_restatement(market))
    with pytest.raises(ValueError, match="other presets"):
        restatement.restate(raw_bars, presets[1:], str(tmp_path))


def test_new_day_is_added_for_all_symbols_and_not_logged(spark, market, tmp_path):
    inputs = InputTables(spark, market)
    output_dir = str(tmp_path)
    raw_bars = inputs.table("bars")
    presets = inputs.presets()
    earlier_bars = raw_bars.filter(raw_bars.bar_date < LAST_DAY)
    restatement.initialize_history(earlier_bars, presets, output_dir, corrected=False)
    corrections = rows_of(restatement.restate(earlier_bars, presets, output_dir))
    assert corrections
    assert_same_rows(restatement.restate(raw_bars, presets, output_dir), corrections)
    history = restatement.rebuilt_history_table(spark, output_dir)
    assert_same_rows(history.read(), scan.scan_backfill(market))
    assert get_rewritten_partitions(history) == {"2024-03-01"}


def test_late_bar_recomputes_only_affected_lookback_windows(spark, market, tmp_path):
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    shutil.copytree(market, input_dir)
    hot_bars = tables.sort_rows(
        (bar for bar in tables.bars(market) if bar["symbol"] == "HOT"), "bar_date"
    )
    late_bar = hot_bars[10] | {"bar_id": 10**9}
    late_key = ("HOT", late_bar["bar_date"])
    others = [
        b
        for b in tables.table(market, "bars")
        if (b["symbol"], b["bar_date"]) != late_key
    ]
    for rows in (others, [*others, late_bar]):
        write_table(f"{input_dir}/bars.parquet", "bars", rows)
        cli.main(["restate", "--input", input_dir, "--output", output_dir])

    assert_same_rows(
        restatement.rebuilt_history_table(spark, output_dir).read(),
        scan.scan_backfill(market),
    )
    log = AppendTable(spark, f"{output_dir}/restatements").read()
    assert log.select("symbol", "corrected_date").distinct().collect() == [late_key]
    raw_bars = InputTables(spark, input_dir).table("bars")
    rescanned = select_bars_to_recompute(
        revised_bars(raw_bars, raw_bars.bar_id < 10**9)
    )
    assert rescanned.selectExpr("count(*)", "count(changed_date)").first() == (111, 101)
    assert len(hot_bars) > 111


def test_restatement_handles_duplicates_and_preserves_null_symbol_rows(
    spark, market, tmp_path
):
    inputs = InputTables(spark, market)
    output_dir = str(tmp_path)
    raw_bars = inputs.table("bars")
    presets = inputs.presets()
    null_symbol_bars = raw_bars.withColumns(
        {"symbol": lit(None).cast("string"), "bar_id": raw_bars.bar_id + 10**9}
    )
    all_bars = raw_bars.union(raw_bars).union(null_symbol_bars)
    initial_history = restatement.initialize_history(
        all_bars, presets, output_dir, corrected=False
    )
    null_symbol_rows = rows_of(initial_history.filter("symbol IS NULL"))
    assert null_symbol_rows

    assert_same_rows(
        restatement.restate(all_bars, presets, output_dir),
        scan.signal_restatement(market),
    )
    history = restatement.rebuilt_history_table(spark, output_dir).read()
    assert_same_rows(history.filter("symbol IS NULL"), null_symbol_rows)
    assert_same_rows(history.filter("symbol IS NOT NULL"), scan.scan_backfill(market))
