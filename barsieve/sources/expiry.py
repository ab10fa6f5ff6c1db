"""Reclaim storage from table versions that the current table state no longer references.

The library only deletes files written by the current run, as tracked by `OwnFiles`. Files left by
other runs are listed instead, so they can be cleaned up with external storage tooling.
"""

from collections.abc import Iterator
from typing import Protocol

from pyspark.sql import SparkSession

from barsieve.sources.own_files import OwnFiles
from barsieve.sources.paths import HadoopPath
from barsieve.sources.store import SUCCESS_MARKER, list_version_dirs


class Table(Protocol):
    """Interface for stored tables that support version expiry."""

    spark: SparkSession
    path: str

    def in_use(self) -> dict[str, set[str]]:
        """Map each versioned path to the subdirectories that must be retained."""


def get_stored_bytes(table: Table) -> int:
    """Return the total size of the table's files in bytes, including superseded versions."""
    return HadoopPath(table.spark, table.path).size()


def find_unreferenced_files(table: Table) -> Iterator[tuple[str, int]]:
    """Yield the URI and size of each unreferenced file from superseded versions or aborted writes.

    Files are yielded in safe deletion order, with each version's success marker first. An
    in-progress write is indistinguishable from an aborted one.
    """
    for version_dir, referenced_prefixes in _find_superseded_versions(table):
        file_sizes = {
            path.uri(): size for path, size in version_dir.walk() if size is not None
        }
        for uri in sorted(file_sizes, key=_marker_first_sort_key):
            if not uri.startswith(referenced_prefixes):
                yield uri, file_sizes[uri]


def expire(table: Table, own_files: OwnFiles) -> None:
    """Delete the unreferenced files tracked by ``own_files``, leaving the table's rows unchanged.

    The success marker is deleted first, so an interruption never leaves a partial version that
    looks committed. Safe to run concurrently with the table's writer, but not with readers of a
    superseded version.
    """
    tracked_versions = own_files.versions()
    for version_dir, referenced_prefixes in _find_superseded_versions(table):
        version_prefix, _, attempt = version_dir.path.rpartition("-")
        # Attempts are probed sequentially, so keep an emptied directory while a later one exists.
        has_next_attempt = HadoopPath(
            table.spark, f"{version_prefix}-{int(attempt) + 1}"
        ).exists()
        owned_uris = tracked_versions.get(version_dir.uri(), [])[
            : -1 if has_next_attempt else None
        ]
        for uri in sorted(owned_uris, key=_marker_first_sort_key):
            if not f"{uri}/".startswith(referenced_prefixes):
                HadoopPath(table.spark, uri).remove()
        if owned_uris and not referenced_prefixes:
            own_files.forget(version_dir)


def _marker_first_sort_key(uri: str) -> bool:
    return not uri.endswith(f"/{SUCCESS_MARKER}")


def _find_superseded_versions(
    table: Table,
) -> Iterator[tuple[HadoopPath, tuple[str, ...]]]:
    """Yield each superseded version with the URI prefixes of its still-referenced partitions.

    Versions are listed before references are checked, so a write that starts in between is
    excluded.
    """
    dirs_by_path = {
        path: list(list_version_dirs(table.spark, path)) for path in table.in_use()
    }
    for path, in_use in table.in_use().items():
        root_uri = HadoopPath(table.spark, path).uri()
        for version in (
            version for version in dirs_by_path[path] if version.name not in in_use
        ):
            partition_dirs = (
                name for name in in_use if name.startswith(f"{version.name}/")
            )
            yield version, tuple(f"{root_uri}/{name}/" for name in partition_dirs)
