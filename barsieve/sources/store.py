"""Versioned tables that support safe overwrites and appends on any shared file system.

Overwriting a directory in place deletes the old data before the new data exists. Instead, each
write goes to a new numbered subdirectory and is committed by a ``_SUCCESS`` marker, so a failed
job leaves the previous version readable. Each table has a single writer, and writes never delete
files.
"""

import json
import posixpath
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date
from itertools import count, groupby, takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, xxhash64
from pyspark.sql.types import StructType

from barsieve.runtime import shuffle_partitions
from barsieve.sources.own_files import OwnFiles
from barsieve.sources.paths import HadoopPath

SUCCESS_MARKER = "_SUCCESS"

_VERSION_DIGITS = 10
_PARTITIONS_FILE = "_parts.json"
_SUMMARIES_FILE = "_summaries.json"
_METADATA_FILE = "_note.json"


class Version(NamedTuple):
    """A committed write to a table."""

    number: int
    folder: str


def date_to_version(day: date) -> int:
    """Convert a date to a YYYYMMDD version number, such as 20240628."""
    return day.year * 10_000 + day.month * 100 + day.day


def _iter_attempt_paths(table_dir: HadoopPath, version: int) -> Iterator[HadoopPath]:
    return (
        table_dir / f"v{version:0{_VERSION_DIGITS}}-{attempt}" for attempt in count()
    )


def list_version_dirs(spark: SparkSession, path: str) -> Iterator[HadoopPath]:
    """List all version directories under ``path``, committed or not, by descending version."""
    candidates = HadoopPath(spark, path).glob(
        f"v{'[0-9]' * _VERSION_DIGITS}-*", reverse=True
    )
    return (
        candidate
        for candidate in candidates
        if candidate.name[_VERSION_DIGITS + 2 :].isdecimal()
    )


def list_committed_versions(
    spark: SparkSession, path: str, version: int | None = None
) -> Iterator[Version]:
    """Yield the committed versions under ``path``, latest first, or only the given ``version``.

    If a version has several committed attempts, the latest is used. A specific version is looked
    up directly, without listing the others.
    """
    if version is None:
        version_dirs = list_version_dirs(spark, path)
    else:
        version_dirs = takewhile(
            HadoopPath.exists, _iter_attempt_paths(HadoopPath(spark, path), version)
        )
    for digits, attempts in groupby(
        version_dirs, lambda d: d.name[1 : 1 + _VERSION_DIGITS]
    ):
        latest_first = sorted(
            attempts, key=lambda d: -int(d.name[_VERSION_DIGITS + 2 :])
        )
        if committed_dir := next(
            (d for d in latest_first if (d / SUCCESS_MARKER).exists()), None
        ):
            yield Version(int(digits), committed_dir.path)


@contextmanager
def new_version(
    spark: SparkSession, path: str, version: int | None = None
) -> Iterator[HadoopPath]:
    """Yield a directory for ``version`` (default: the next) and commit unless the block raises."""
    if version is None:
        version = next(
            (latest.number + 1 for latest in list_committed_versions(spark, path)), 0
        )
    version_dir = next(
        d
        for d in _iter_attempt_paths(HadoopPath(spark, path), version)
        if not d.exists()
    )
    try:
        yield version_dir
        (version_dir / SUCCESS_MARKER).write_text("")
    finally:
        OwnFiles.record(version_dir)


def get_or_compute(
    spark: SparkSession, path: str, version: int, compute: Callable[[], object]
):
    """Return the value stored for ``version``, or call ``compute`` and persist its result."""
    if existing := next(list_committed_versions(spark, path, version), None):
        return json.loads(
            HadoopPath(spark, f"{existing.folder}/{_METADATA_FILE}").read_text()
        )
    with new_version(spark, path, version) as version_dir:
        (version_dir / _METADATA_FILE).write_text(json.dumps(result := compute()))
    return result


@dataclass(frozen=True)
class _VersionedTable:
    spark: SparkSession
    path: str
    schema: str | StructType | None = None
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    def find(self, version: int | None = None) -> Version | None:
        """Return the given committed ``version`` (default: the latest), or None if missing."""
        return next(list_committed_versions(self.spark, self.path, version), None)

    def rewrite(
        self, rows: DataFrame, version: int | None, note: dict | None = None
    ) -> DataFrame:
        """Write ``rows`` as ``version``, even if it already exists, and read them back."""
        with new_version(self.spark, self.path, version) as version_dir:
            self._save(rows, version_dir)
            if note:
                (version_dir / _METADATA_FILE).write_text(json.dumps(note))
        return self._load([version_dir.path])

    def _write_once(self, rows: DataFrame, version: int | None) -> DataFrame:
        if version is not None and (existing := self.find(version)):
            return self._load([existing.folder])
        return self.rewrite(rows, version)

    def _save(
        self, rows: DataFrame, version_dir: HadoopPath, by: str | None = None
    ) -> None:
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.save(version_dir.path, self.format, partitionBy=by, **self.options)

    def _load(self, paths: list[str]) -> DataFrame:
        return self.spark.read.load(paths, self.format, self.schema, **self.options)


class SnapshotTable(_VersionedTable):
    """A table whose current state is its latest committed version."""

    def read(self, through: int | None = None) -> DataFrame:
        """Read the latest version up to ``through``, or an empty typed DataFrame if none exists."""
        version = self._newest(through)
        if (manifest := self._json(version, _PARTITIONS_FILE)) is None:
            return self._load([version.folder] if version else [])
        return self._load_parts(manifest.values())

    def replace(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and read it back. ``rows`` may derive from the table.

        An explicit ``version`` is written at most once, which makes retries idempotent.
        """
        return self._write_once(rows, version)

    def seed(self, rows: DataFrame, note: dict | None = None) -> DataFrame:
        """Initialize the table with ``rows`` if it does not exist, then read it."""
        return self.read() if self.find() else self.rewrite(rows, None, note)

    def note(self, through: int | None = None) -> dict:
        """Return the metadata committed with the latest version up to ``through``."""
        return self._json(self._newest(through), _METADATA_FILE) or {}

    def in_use(self) -> dict[str, set[str]]:
        """Map the table's path to the subdirectories referenced by its current snapshot."""
        if not (version := self.find()):
            return {self.path: set()}
        partition_dirs = filter(
            None, (self._json(version, _PARTITIONS_FILE) or {}).values()
        )
        return {self.path: {posixpath.basename(version.folder), *partition_dirs}}

    def _newest(self, through: int | None) -> Version | None:
        if (exact_match := self.find(through)) or through is None:
            return exact_match
        return next(
            (
                v
                for v in list_committed_versions(self.spark, self.path)
                if v.number <= through
            ),
            None,
        )

    def _json(self, version: Version | None, filename: str) -> dict | None:
        file = version and HadoopPath(self.spark, f"{version.folder}/{filename}")
        return json.loads(file.read_text()) if file and file.exists() else None

    def _load_parts(self, partition_dirs: Iterable[str | None]) -> DataFrame:
        return self._load(
            [f"{self.path}/{subdir}" for subdir in partition_dirs if subdir]
        )


class DatedSnapshotTable(SnapshotTable):
    """A snapshot table versioned by date, so a late load never supersedes a newer snapshot."""

    def store(self, rows: DataFrame, as_of: date | None) -> DataFrame:
        """Write ``rows`` as the snapshot for ``as_of`` (None: latest date) and read them back."""
        version = date_to_version(as_of) if as_of else self.note().get("day")
        return self.rewrite(rows, version, note=version and {"day": version})

    def read_as_of(self, day: date) -> DataFrame:
        """Read the latest snapshot dated on or before ``day``."""
        return self.read(date_to_version(day))


@dataclass(frozen=True)
class PartitionedSnapshotTable(SnapshotTable):
    """A snapshot table that supports overwriting individual partitions, such as dates.

    ``part`` is the SQL expression for the partition key. Each version has a manifest of partition
    locations, which points to older versions for unchanged partitions. It also stores the
    ``summary`` SQL aggregates per partition, so jobs need not scan partitions they do not modify.
    An unpartitioned table is partitioned by the first partition-level write.
    """

    part: str = field(kw_only=True)
    summary: Sequence[str] = field(kw_only=True, default=())

    def parts(self, through: int | None = None) -> set[str]:
        """Return the partitions that have been written, including empty ones."""
        return set(self._json(self._newest(through), _PARTITIONS_FILE) or ())

    def part_folders(self) -> list[str]:
        """Return the paths of the non-empty partitions."""
        partition_dirs = (self._json(self.find(), _PARTITIONS_FILE) or {}).values()
        return [f"{self.path}/{subdir}" for subdir in partition_dirs if subdir]

    def parts_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values in ``rows``."""
        return {
            partition
            for (partition,) in rows.selectExpr(f"string({self.part})")
            .distinct()
            .collect()
        }

    def read_parts(
        self, partitions: Collection[str], through: int | None = None
    ) -> DataFrame:
        """Read the rows an overwrite of ``partitions`` would replace: all rows if unpartitioned."""
        if (manifest := self._json(self._newest(through), _PARTITIONS_FILE)) is None:
            return self.read(through)
        return self._load_parts(map(manifest.get, partitions))

    def summarize(self, rows: DataFrame, by: str | None = None) -> dict[str, dict]:
        """Compute ``summary`` over ``rows`` per partition, or per ``by`` value, omitting nulls."""
        summary_json = expr(f"to_json(struct({', '.join(self.summary)}))")
        summary_df = rows.groupBy(expr(f"string({by or self.part})")).agg(summary_json)
        return {
            partition: json.loads(summary)
            for partition, summary in summary_df.collect()
        }

    def summaries(self) -> dict[str, dict]:
        """Return each non-empty partition's ``summary``, scanning only if none were stored."""
        stored = self._json(self.find(), _SUMMARIES_FILE)
        return (
            self.summarize(self.read())
            if stored is None and self.find()
            else stored or {}
        )

    def replace_parts(
        self,
        rows: DataFrame,
        partitions: Collection[str],
        forget: Collection[str] = (),
        note: dict | None = None,
        validate: Callable[[dict[str, dict]], None] | None = None,
        gathered: bool = False,
    ) -> None:
        """Atomically overwrite ``partitions`` with ``rows`` and drop the partitions in ``forget``.

        ``rows`` replaces everything that `read_parts` returns for ``partitions``. ``note`` is
        merged into the table's metadata. ``validate`` receives the summaries of the written rows
        and can abort the commit by raising. Set ``gathered`` to skip the shuffle when each task
        already holds only a few partitions.
        """
        previous_manifest = self._json(self.find(), _PARTITIONS_FILE) or {}
        manifest = {
            key: subdir
            for key, subdir in previous_manifest.items()
            if key not in forget
        }
        manifest |= dict.fromkeys(partitions)
        output_df = rows.selectExpr("*", f"string({self.part}) AS part")
        output_df = (
            output_df
            if gathered
            else _repartition_for_write(output_df, len(partitions))
        )
        with new_version(self.spark, self.path) as version_dir:
            self._save(output_df, version_dir, by="part")
            written_dirs = {
                subdir.name.removeprefix("part="): posixpath.join(
                    version_dir.name, subdir.name
                )
                for subdir in version_dir.glob("part=*")
            }
            if conflicting_partitions := sorted(filter(manifest.get, written_dirs)):
                raise ValueError(
                    f"rows were given for parts that are not replaced: {conflicting_partitions}"
                )
            if self.summary:
                old_summaries = self.summaries() if any(manifest.values()) else {}
                new_summaries = self.summarize(self._load_parts(written_dirs.values()))
                if validate:
                    validate(new_summaries)
                summaries = {
                    key: old_summaries[key]
                    for key in filter(manifest.get, old_summaries)
                } | new_summaries
                (version_dir / _SUMMARIES_FILE).write_text(json.dumps(summaries))
            (version_dir / _PARTITIONS_FILE).write_text(
                json.dumps(manifest | written_dirs)
            )
            if metadata := self.note() | (note or {}):
                (version_dir / _METADATA_FILE).write_text(json.dumps(metadata))


def _repartition_for_write(rows: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition so that each ``part`` is written to few files and large partitions are split.

    The rebalance hint considers only size, so it assigns many small partitions to one task, which
    writes their files sequentially. Range partitioning is used instead when partitions far
    outnumber tasks.
    """
    num_tasks = shuffle_partitions(rows.sparkSession)
    if num_partitions <= 2 * num_tasks:
        return rows.hint("rebalance", "part")
    return rows.repartitionByRange(num_tasks, "part", xxhash64(*rows.columns))


class AppendTable(_VersionedTable):
    """An append-only table whose content is the union of all committed versions."""

    def read(self, after: int = -1, through: int | None = None) -> DataFrame:
        """Read all versions above ``after``. An upper bound ``through`` avoids listing versions."""
        if through is not None:
            return self.read_versions(range(after + 1, through + 1))
        newer_versions = takewhile(
            lambda v: v.number > after, list_committed_versions(self.spark, self.path)
        )
        return self._load([version.folder for version in newer_versions])

    def read_versions(self, version_numbers: Iterable[int]) -> DataFrame:
        """Read the given versions, skipping any that do not exist."""
        return self._load(
            [version.folder for version in map(self.find, version_numbers) if version]
        )

    def append(self, rows: DataFrame, version: int) -> DataFrame:
        """Append ``rows`` unless ``version`` already exists, and read that version back."""
        return self._write_once(rows, version)

    def in_use(self) -> dict[str, set[str]]:
        """Map the table's path to the subdirectories of its committed versions."""
        versions = list_committed_versions(self.spark, self.path)
        return {self.path: {posixpath.basename(version.folder) for version in versions}}


def publish_snapshot(
    rows: DataFrame, path: str, as_of: date | None = None
) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``rows`` and read them back with their schema.

    If ``as_of`` is earlier than the current snapshot's date, the rows are stored under that date
    and do not replace the current snapshot.
    """
    return DatedSnapshotTable(rows.sparkSession, path, rows.schema).store(rows, as_of)
