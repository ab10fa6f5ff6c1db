"""Test that expiry deletes only the current run's superseded files and preserves table rows."""

import shutil
from contextlib import ExitStack
from datetime import date, timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from barsieve import cli
from barsieve.jobs import evening, expiry, signals
from barsieve.sources.expiry import expire, find_unreferenced_files
from barsieve.sources.own_files import OwnFiles
from barsieve.sources.paths import HadoopPath
from barsieve.sources.store import (
    AppendTable,
    DatedSnapshotTable,
    SnapshotTable,
    PartitionedSnapshotTable,
    list_committed_versions,
    new_version,
)
from tests.compare import assert_same_rows, rows_of
from tests.made_up_market import LAST_DAY


def ids(table):
    return sorted(row.id for row in table.read().collect())


def list_data_dirs(root):
    return sorted(
        {str(file.parent.relative_to(root)) for file in root.rglob("*.parquet")}
    )


def test_keeps_referenced_partitions_from_older_versions(spark, tmp_path):
    table = PartitionedSnapshotTable(
        spark, str(tmp_path), "id bigint", part="id DIV 10"
    )
    with OwnFiles() as own_files:
        table.replace_parts(spark.range(5, 120, 10), set())
        table.replace_parts(spark.range(100, 102), {"10"}, forget=set("023456789"))
    expire(table, own_files)
    assert ids(table) == [15, 100, 101, 115] and not list(
        find_unreferenced_files(table)
    )
    assert list_data_dirs(tmp_path) == [
        "v0000000000-0/part=1",
        "v0000000000-0/part=11",
        "v0000000001-0/part=10",
    ]


def test_deletes_only_files_written_by_current_run(spark, tmp_path):
    table = DatedSnapshotTable(spark, str(tmp_path), "id bigint")
    table.store(spark.range(1), date(2024, 1, 1))
    with OwnFiles() as own_files:
        table.store(spark.range(2), date(2024, 1, 2))
        table.store(spark.range(3), date(2024, 1, 3))
    unmanaged_files = [tmp_path / "v0020240102-0/mine.txt", tmp_path / "notes.txt"]
    for file in unmanaged_files:
        file.write_text("not the store's")
    expire(DatedSnapshotTable(spark, tmp_path.as_uri()), own_files)

    assert list_data_dirs(tmp_path) == ["v0020240101-0", "v0020240103-0"]
    assert all(file.exists() for file in unmanaged_files)
    first_path, *_ = (
        path for path, _ in find_unreferenced_files(table) if "v0020240101-0" in path
    )
    assert first_path.endswith("/_SUCCESS")


def test_removes_failed_write_and_keeps_retry_readable(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    with OwnFiles() as own_files:
        table.rewrite(spark.range(9), 4)
        with pytest.raises(PySparkException):
            table.rewrite(
                spark.range(1).selectExpr("IF(id = 0, raise_error('no'), id) AS id"), 4
            )
        table.rewrite(spark.range(2), 4)
    expire(table, own_files)
    table.append(spark.range(50), 4)
    assert ids(table) == [0, 1] and list_data_dirs(tmp_path) == ["v0000000004-2"]


def test_keeps_version_committed_during_expiry(spark, tmp_path, monkeypatch):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    original_in_use = AppendTable.in_use
    with OwnFiles() as own_files, ExitStack() as pending_write:
        version_dir = pending_write.enter_context(new_version(spark, table.path, 0))
        table._save(spark.range(3), version_dir)
        side_effects = iter([lambda: None, pending_write.close])
        monkeypatch.setattr(
            AppendTable,
            "in_use",
            lambda self: (original_in_use(self), next(side_effects)())[0],
        )
        expire(table, own_files)
    assert own_files.versions() and ids(table) == [0, 1, 2]


def test_interrupted_expiry_leaves_no_partial_committed_version(
    spark, tmp_path, monkeypatch
):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    original_remove = HadoopPath.remove
    with OwnFiles() as own_files:
        for row_count in (10, 11, 12):
            table.replace(spark.range(row_count))
    for max_deletes in count():
        delete_budget = iter(range(max_deletes))
        monkeypatch.setattr(
            HadoopPath,
            "remove",
            lambda path, budget=delete_budget: (next(budget), original_remove(path)),
        )
        try:
            expire(table, own_files)
            break
        except StopIteration:
            for version, _ in list_committed_versions(spark, table.path):
                assert table.read(version).count() == 10 + version
    assert max_deletes > 3 and [path.name for path in tmp_path.iterdir()] == [
        "v0000000002-0"
    ]


def test_evening_runs_expire_files_without_data_loss(spark, market, tmp_path, capsys):
    output_dir, run_dates = str(tmp_path / "out"), [
        str(LAST_DAY - timedelta(days=2)),
        str(LAST_DAY),
    ]
    cli.main(
        [
            "evening",
            "--input",
            market,
            "--output",
            output_dir,
            "--expire",
            "--run-date",
            *run_dates,
        ]
    )
    assert int(capsys.readouterr().out.splitlines()[-1].split()[0]) > 0
    cli.main(["unused", "--output", output_dir])
    assert capsys.readouterr().out == ""
    assert list_data_dirs(Path(output_dir, "charts")) == ["v0020240308-0"]

    def read_tables():
        tables = expiry.get_store_tables(spark, output_dir)
        tables["shared_signals"] = signals.history_csv_mirror(
            spark, f"{output_dir}/shared_signals"
        )
        names = "bars charts signal_history shared_signals index_history runs outbox".split()
        return [tables[name].read() for name in names]

    rows_before = list(map(rows_of, read_tables()))
    assert len({row["rec_date"] for row in rows_before[-1]}) == 2
    evening.run_evening(spark, market, output_dir, LAST_DAY)

    # Unused files from another run are listed but not deleted. A copy without them has the same rows.
    sizes_df = expiry.expire_store(spark, output_dir, OwnFiles())
    assert sizes_df.filter("bytes_before != bytes_after").isEmpty()
    unused_paths = {
        path.removeprefix("file:")
        for path, _ in expiry.find_unused_store_files(spark, output_dir)
    }
    assert unused_paths

    def ignore_unused(directory, names):
        return [name for name in names if f"{directory}/{name}" in unused_paths]

    output_dir = shutil.copytree(output_dir, f"{tmp_path}/copy", ignore=ignore_unused)
    for actual, expected in zip(read_tables(), rows_before, strict=True):
        assert_same_rows(actual, expected)
