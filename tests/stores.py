"""Test helpers for inspecting stored tables and the partitions that jobs read and write."""

from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrameReader

from barsieve.sources.store import SnapshotTable, list_version_dirs


def read_all_versions(spark, path):
    """Return the contents of each table version as an Arrow table, oldest first."""
    table = SnapshotTable(spark, str(path))
    snapshots = []
    for version_dir in list_version_dirs(spark, str(path)):
        is_partitioned = (version_dir / "_parts.json").exists()
        df = (
            table.read(int(version_dir.name[1:11]))
            if is_partitioned
            else spark.read.parquet(version_dir.path)
        )
        snapshots.append(df.toArrow())
    return snapshots[::-1]


def get_rewritten_partitions(table):
    """Return the partitions written by the latest version, excluding any carried over."""
    latest_files = [
        file for file in table.read().inputFiles() if table.find().folder in file
    ]
    return {file.split("part=")[1].split("/")[0] for file in latest_files}


@contextmanager
def opened_parts(table):
    """Record which partitions of ``table`` are opened for reading inside the ``with`` block."""
    partitions = set()
    original_load = DataFrameReader.load

    def load_spy(reader, paths, *args, **options):
        table_paths = (path for path in paths if path.startswith(f"{table.path}/"))
        partitions.update(path.rpartition("part=")[2] for path in table_paths)
        return original_load(reader, paths, *args, **options)

    with patch.object(DataFrameReader, "load", load_spy):
        yield partitions


def stop(*_, **__):
    """Raise ``InterruptedError`` to simulate a job interruption at the patched step."""
    raise InterruptedError
