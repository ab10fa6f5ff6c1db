"""Check that trimming retains the same rows with single-task and distributed cutoff searches."""

import random

import pytest
from pyspark.sql.functions import col

from barsieve.jobs import numbered_logs
from barsieve.operators import ranking
from barsieve.sources.store import PartitionedSnapshotTable
from barsieve.streaming.base import TrimmableTable

NUMBERS = random.Random(0).sample(range(-500, 500), 300)


@pytest.fixture(autouse=True, params=[0, 10**6], ids=["cluster", "one_task"])
def keys_in_one_task(request, monkeypatch):
    monkeypatch.setattr(ranking, "KEYS_IN_ONE_TASK", request.param)


def test_retention_cutoff_matches_full_sort(frame):
    df = frame("n long", zip(NUMBERS)).repartition(7)
    cutoffs = [
        ranking.find_retention_cutoff(df, col("n"), limit)
        for limit in (1, 120, 299, 300)
    ]
    assert cutoffs == [max(NUMBERS), sorted(NUMBERS)[-120], sorted(NUMBERS)[1], None]
    assert ranking.find_retention_cutoff(df.limit(0), col("n"), 1) is None


def test_trim_breaks_ties_on_skewed_leading_sort_key(spark, frame, tmp_path):
    rows = [("busy" if n % 3 else f"a{n}", n) for n in NUMBERS]
    schema = "name string, n long"
    table = TrimmableTable(spark, str(tmp_path), schema, lambda df: df, ["name", "n"])
    table.upsert(frame(schema, rows), 0)
    table.trim(50)
    assert sorted(table.read().collect()) == sorted(rows)[-50:]


def test_numbered_log_is_trimmed_at_and_within_partition_boundaries(
    spark, frame, tmp_path
):
    partitioning = {
        "part": "(row_no + 500) DIV 250",
        "summary": numbered_logs.row_number_aggregates(),
    }
    table = PartitionedSnapshotTable(
        spark, str(tmp_path), "row_no long", **partitioning
    )
    table.replace_parts(frame("row_no long", zip(NUMBERS)), ())
    for limit in (sum(n >= 0 for n in NUMBERS), 20):
        numbered_logs.trim(table, limit)
        assert (
            sorted(row.row_no for row in table.read().collect())
            == sorted(NUMBERS)[-limit:]
        )
