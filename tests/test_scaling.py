"""Check that physical plans stay scalable and that hot keys are spread across tasks."""

import re

import pytest

from barsieve.operators import alerts, tick_log
from barsieve.operators.joins import skew_aware_join
from barsieve.plans.catalog import QUERIES

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.fixture
def plan(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "indicator_table",
        "rule_flags",
        "cut_loss_trades",
        "walk_forward_presets",
        "zone_density",
    ],
)
def test_bars_are_shuffled_once_to_deduplicate_and_once_by_symbol(
    spark, market, plan, name
):
    plan_text = plan(QUERIES[name](spark, market))
    exchanges = re.findall(r"Exchange \w+\(?([^)]*)", plan_text)
    shuffle_keys = [re.sub(r"#\d+|, \d+$", "", exchange) for exchange in exchanges]
    assert shuffle_keys == ["symbol", "symbol, bar_date"]
    assert "partial_max_by" in plan_text
    assert not any(operator in plan_text for operator in UNSCALABLE_OPERATORS)


@pytest.mark.parametrize(
    "name", ["classify_ticks", "signal_changes", "top_picks", "latest_bars"]
)
def test_lookups_are_equi_joins(spark, market, plan, name):
    plan_text = plan(QUERIES[name](spark, market))
    assert not any(operator in plan_text for operator in UNSCALABLE_OPERATORS)


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, market, plan):
    plan_text = plan(QUERIES["moving_averages"](spark, market))
    assert "PushedFilters: [IsNotNull(bar_date)]" in plan_text
    assert (
        "struct<bar_id:bigint,symbol:string,bar_date:date,close_price:double>"
        in plan_text
    )


def test_hot_key_alerting_on_every_tick_is_spread_across_tasks(spark, configure):
    configure("spark.sql.shuffle.partitions", "24")
    ticks = spark.range(21_600).selectExpr(
        "'HOT' AS symbol",
        "'p' AS preset",
        "id AS seq",
        "timestampadd(SECOND, id, TIMESTAMP_NTZ '2024-06-24 10:00') AS ts",
        "12D AS last_price",
        "10D AS breakout_l",
        "IF(id % 2 = 0, 'Entry', 'Exit') AS signal_label",
    )
    transitions = alerts.mark_transitions(
        alerts.assign_time_blocks(ticks), ["ts", "seq"]
    ).where("turn")
    tasks = (
        transitions.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(row["count"] for row in tasks) <= 21_600 / 4
    assert alerts.replay_alerts(ticks).where("alert_no = seq + 1").count() == 21_600


def test_skew_join_splits_hot_key_when_flags_are_too_large_to_broadcast(
    spark, configure, plan
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    configure("spark.sql.shuffle.partitions", "32")
    log = spark.range(30_000).selectExpr(
        "id AS row_no",
        "IF(id % 3 = 0, 'HOT', string(id % 999)) AS symbol",
        "'p' AS preset",
        "TIMESTAMP_NTZ '2024-06-24 10:00' AS ts",
        "id % 2 = 0 AS buy_sent",
        "true AS sell_sent",
    )
    joined = skew_aware_join(
        log, tick_log.get_logged_flags(log), ["symbol", "preset"], "left"
    )
    assert len(joined.collect()) == 30_000
    assert "skew=true" in plan(joined)


def test_only_hot_symbols_are_split_into_blocks_for_any_partition_count(
    spark, configure
):
    ticks = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, 'HOT', string(id % 50)) AS symbol",
        "timestampadd(SECOND, id, TIMESTAMP_NTZ '2024-06-24 10:00') AS ts",
    )
    configure("spark.sql.adaptive.coalescePartitions.enabled", "true")
    results = []
    for num_partitions in ("8", "200", "2000"):
        configure("spark.sql.shuffle.partitions", num_partitions)
        results.append(
            set(alerts.assign_time_blocks(ticks).select("symbol", "block").collect())
        )
    assert results[0] == results[1] == results[2]
    assert len([block for symbol, block in results[0] if symbol != "HOT"]) == 50
    assert 10 <= len([block for symbol, block in results[0] if symbol == "HOT"]) <= 11
