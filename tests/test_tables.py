"""Tests for keyed updates, ranking, and table storage formats."""

import json
import random
from datetime import date

import pytest
from pyspark.errors import AnalysisException, PySparkException, PythonException
from pyspark.sql.functions import greatest

from barsieve.operators import keyed, ranking
from barsieve.sources import csv_tables
from barsieve.sources.archive import qualify_path, unpack_files
from barsieve.sources.bar_files import (
    DAILY_HEADERS,
    read_daily_files,
    write_daily_files,
)
from barsieve.sources.keyed_json import read_keyed_json, write_keyed_json
from barsieve.sources.store import AppendTable, SnapshotTable, PartitionedSnapshotTable

SHEET_SCHEMA = "row_no bigint, who string, note string"
# Synthetic values that are easily lost or corrupted in a CSV or JSON round trip.
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " padded ",
    'a "quote", a comma',
    "\\",
    "two\r\nlines\n",
    "#ø≤",
    "null",
]


def test_update_first_modifies_only_first_match(frame):
    target_df = frame(
        SHEET_SCHEMA,
        [(5, "a", "late"), (2, "a", "early"), (3, "b", "x"), (4, None, "y")],
    )
    updates_df = frame(
        "who string, note string", [("a", None), ("unknown", "z"), (None, "z")]
    )
    assert keyed.update_first(target_df, updates_df, "who", "note", "row_no").sort(
        "row_no"
    ).collect() == [
        (2, "a", None, True),
        (3, "b", "x", False),
        (4, None, "y", False),
        (5, "a", "late", False),
    ]


def test_update_first_applies_merge_function(frame):
    target_df = frame(
        SHEET_SCHEMA, [(1, "a", "m"), (2, "b", "m"), (3, "c", None), (4, "d", "m")]
    )
    updates_df = frame(
        "who string, note string", [("a", "z"), ("b", "a"), ("c", "a"), ("d", None)]
    )
    merged_df = keyed.update_first(
        target_df, updates_df, "who", "note", "row_no", merge=greatest
    )
    actual = merged_df.sort("row_no").select("note", "updated").collect()
    assert actual == [("z", True), ("m", False), ("a", True), ("m", False)]


def test_update_first_ignores_unknown_column(frame):
    target_df = frame(SHEET_SCHEMA, [(1, "a", "x")])
    updates_df = frame("who string, age int", [("a", 3)])
    updated_df = keyed.update_first(target_df, updates_df, "who", "age", "row_no")
    assert updated_df.collect() == [(1, "a", "x", False)]


@pytest.mark.parametrize("count", [3, 1500])
def test_top_n_per_group_below_and_above_window_limit(frame, count):
    rng = random.Random(0)
    rows = [(rng.choice("aaab"), n, rng.choice([None, 1, 2])) for n in range(2400)]
    sort_keys = [*ranking.desc_nulls_last_keys("score"), "id"]
    top_df = ranking.top_n_per_group(
        frame("team string, id int, score int", rows), "team", sort_keys, count, "n"
    )
    rows.sort(key=lambda row: (-(row[2] or 0), row[1]))
    top_rows_by_team = [
        [row for row in rows if row[0] == team][:count] for team in "ab"
    ]
    expected = [
        (*row, rank)
        for team_rows in top_rows_by_team
        for rank, row in enumerate(team_rows, 1)
    ]
    assert top_df.sort("team", "n").collect() == expected


@pytest.mark.parametrize("copies", [0, 900, 5000])
def test_retention_expands_search_past_duplicates(frame, copies):
    log_df = frame("id bigint", [(n,) for n in [*range(3000), *[2999] * copies]])
    retained_df = ranking.retain_latest_records(log_df, 20, ["id"], "id", age="id")
    assert sorted(retained_df.collect()) == [(n, 3000 - n) for n in range(2980, 3000)]


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "table"), "id bigint")
    assert table.read().collect() == []
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(9).selectExpr("IF(id = 8, raise_error('stop'), id) AS id")
        )
    assert table.read().count() == 3
    assert table.replace(table.read().filter("id > 0")).count() == 2
    assert table.seed(spark.range(50)).count() == 2


def test_partitioned_table_overwrites_only_specified_partitions(spark, tmp_path):
    def read_ids():
        return sorted(
            row.id for row in SnapshotTable(spark, table.path).read().collect()
        )

    table = PartitionedSnapshotTable(
        spark, str(tmp_path / "table"), "id bigint", part="id DIV 10"
    )
    table.seed(spark.range(8, 12))
    table.replace_parts(table.read_parts({"2"}).union(spark.range(20, 22)), {"2"})
    table.replace_parts(spark.range(15, 16), {"1", "2"})
    assert read_ids() == [8, 9, 15]
    with pytest.raises(ValueError, match="not replaced"):
        table.replace_parts(spark.range(3), {"1"})
    assert read_ids() == [8, 9, 15]
    table.replace_parts(table.read_parts({"0"}).filter("id != 9"), {"0"})
    assert (read_ids(), table.parts()) == ([8, 15], {"0", "1", "2"})
    table.replace_parts(spark.range(0), set(), forget={"1", "2"})
    assert (read_ids(), table.parts()) == ([8], {"0"})


def test_summaries_reflect_partition_changes(spark, tmp_path):
    summary_exprs = ("count(*) AS n", "max(id) AS top")
    table = PartitionedSnapshotTable(
        spark, str(tmp_path), "id bigint", part="id DIV 10", summary=summary_exprs
    )
    assert table.summaries() == {}
    table.seed(spark.range(8, 22))
    assert table.summaries()["1"] == {"n": 10, "top": 19}
    table.replace_parts(table.read(), set())
    table.replace_parts(spark.range(30, 31), {"1"}, forget={"2"})
    assert table.summaries() == {"0": {"n": 2, "top": 9}, "3": {"n": 1, "top": 30}}


def test_read_returns_latest_rewrite_of_version(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    for row_count in range(12):
        table.rewrite(spark.range(0, row_count, 1, 1), 7)
    assert table.read().count() == table.read_versions([7]).count() == 11


def test_append_is_idempotent_per_version(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "with space"), "id bigint")
    for row_count, version in ((2, 0), (3, 1), (40, 1)):
        table.append(spark.range(row_count), version)
    assert (table.read().count(), table.read(after=0).count()) == (5, 3)


def test_csv_round_trip(spark, frame, tmp_path):
    rows = [(n, text, text) for n, text in enumerate(EDGE_CASE_STRINGS)]
    path = str(tmp_path / "sheet")
    csv_tables.create_csv(frame(SHEET_SCHEMA, rows[:4]), path)
    csv_tables.append_csv(frame(SHEET_SCHEMA, rows[4:]), path)
    with pytest.raises(AnalysisException, match="already exists"):
        csv_tables.create_csv(frame(SHEET_SCHEMA, rows), path)
    assert (
        csv_tables.read_csv(spark, path, SHEET_SCHEMA).sort("row_no").collect() == rows
    )


def test_csv_preserves_microseconds(spark, tmp_path):
    source_df = spark.sql("SELECT TIMESTAMP_NTZ '2024-03-10 02:30:59.999999' AS ts")
    csv_tables.create_csv(source_df, f"{tmp_path}/times")
    loaded_df = csv_tables.read_csv(spark, f"{tmp_path}/times", source_df.schema)
    assert loaded_df.collect() == source_df.collect()


def test_empty_csv_snapshot_includes_header(spark, frame, tmp_path):
    csv_tables.CsvSnapshot(spark, str(tmp_path), SHEET_SCHEMA).replace(
        frame(SHEET_SCHEMA, [])
    )
    assert [file.read_text() for file in tmp_path.glob("*/*.csv")] == [
        "row_no,who,note\n"
    ]


def test_fingerprint_detects_value_in_wrong_column(frame):
    dfs = [frame(SHEET_SCHEMA, [row]) for row in ((1, "a", None), (1, None, "a"))]
    assert csv_tables.compute_fingerprint(dfs[0]) != csv_tables.compute_fingerprint(
        dfs[1]
    )


def test_keyed_json_replaces_previous_snapshot_with_single_object(
    spark, frame, tmp_path
):
    rows = [(f"key {text}", text) for text in EDGE_CASE_STRINGS]
    for snapshot_rows in ([("old", "gone")], rows):
        snapshot_df = frame("who string, note string", snapshot_rows)
        write_keyed_json(snapshot_df, str(tmp_path), "who", "note string")
    latest_file = max(tmp_path.glob("*/*.txt"))
    assert json.loads(latest_file.read_text()) == {
        key: {"note": note} for key, note in rows
    }
    assert set(
        read_keyed_json(spark, str(tmp_path), "who", "note string").collect()
    ) == set(rows)


def test_keyed_json_reads_handwritten_file(spark, tmp_path):
    file = tmp_path / "presets.json"
    file.write_text(json.dumps({"a": {"size": 3, "other": 1}, "b": {}}, indent=4))
    records_df = read_keyed_json(spark, str(file), "name", "size int")
    assert records_df.collect() == [("a", 3), ("b", None)]


def test_archived_files_are_restored_unchanged(frame, tmp_path):
    files = {"a/R&D x.csv": "ø\r\n1\n", "empty.gz": ""}
    unpack_files(frame("file_path string, body string", files.items()), str(tmp_path))
    assert {name: (tmp_path / name).read_bytes().decode() for name in files} == files


def test_unpack_files_rejects_path_traversal(frame, tmp_path):
    archive_df = frame("file_path string, body string", [("../escaped", "x")])
    with pytest.raises(PythonException, match="leaves its folder"):
        unpack_files(archive_df, str(tmp_path / "inside"))
    assert not (tmp_path / "escaped").exists()


def test_daily_export_rejects_symbol_that_is_invalid_file_name(frame, tmp_path):
    numeric_exprs = [f"1 AS {name}" for name in DAILY_HEADERS if name != "bar_date"]
    bars_df = frame("symbol string, bar_date date", [("A/B", date(2024, 1, 2))])
    with pytest.raises(PySparkException, match="not a file name"):
        write_daily_files(bars_df.selectExpr("*", *numeric_exprs), str(tmp_path))


def test_second_daily_export_drops_absent_symbols(spark, frame, tmp_path):
    numeric_exprs = [f"1 AS {name}" for name in DAILY_HEADERS if name != "bar_date"]
    for symbols in ("ABC", "B"):
        bars_df = frame(
            "symbol string, bar_date date", [(s, date(2024, 1, 2)) for s in symbols]
        )
        write_daily_files(bars_df.selectExpr("*", *numeric_exprs), str(tmp_path))
    assert read_daily_files(spark, str(tmp_path)).select("symbol").collect() == [("B",)]


def test_path_without_scheme_resolves_to_default_filesystem(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("fs.defaultFS", "viewfs://cluster/")
    session.conf.set("fs.viewfs.mounttable.cluster.link./shared", tmp_path.as_uri())
    assert qualify_path(session, "/shared/files") == "viewfs://cluster/shared/files"
    assert qualify_path(spark, "/shared/files") == "file:/shared/files"


def test_skewed_partition_write_is_distributed_across_all_tasks(
    spark, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "true")
    table = PartitionedSnapshotTable(
        spark, str(tmp_path), "id long", part="least(id DIV 10, 11)"
    )
    table.replace_parts(spark.range(400), set(map(str, range(12))))
    assert sorted(row.id for row in table.read().collect()) == list(range(400))
    files = list(tmp_path.glob("*/part=*/*.parquet"))
    assert len({file.name.split("-")[1] for file in files}) == 4 and len(files) < 12 + 4
    assert sum(file.parent.name == "part=11" for file in files) > 1
