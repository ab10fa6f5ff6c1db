"""Base class for starting and resuming streaming jobs, and tables versioned by micro-batch."""

import posixpath
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import takewhile
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from barsieve.operators.ranking import (
    validate_retention_limit,
    estimate_cutoffs,
    find_retention_cutoff,
)
from barsieve.runtime import materialize, shuffle_partitions
from barsieve.sources.inputs import stream_input
from barsieve.sources.store import AppendTable, SnapshotTable, list_committed_versions

_STREAM_START_LOCK = threading.Lock()


@contextmanager
def _override_shuffle_partitions(
    spark: SparkSession, partitions: int | None
) -> Iterator[None]:
    """Temporarily override the shuffle partition count while a starting query copies the config."""
    with _STREAM_START_LOCK:
        original_partitions = shuffle_partitions(spark)
        spark.conf.set(
            "spark.sql.shuffle.partitions", partitions or original_partitions
        )
        try:
            yield
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


class StreamJob(ABC):
    """A job that streams Parquet files from a directory and stores its state under ``folder``.

    A new instance on the same folder resumes from the checkpoint. Every write is keyed by
    batch ID, so retrying a batch after a failure is idempotent.
    """

    source: str

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self,
        input_path: str,
        interval: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Trigger a batch every ``interval``, or if it is unset, process available data and stop.

        The first start fixes the query's shuffle ``partitions``, defaulting to the session's value.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(stream_input(self.spark, input_path, self.source)).trigger(
            **trigger
        )
        with _override_shuffle_partitions(self.spark, partitions):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations to ``stream`` and configure its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result for all data processed so far."""


class _BatchTable:
    """A table with one version per batch, compacted every ``compact_every`` batches."""

    def __init__(
        self, batches: AppendTable, compacted: AppendTable, compact_every: int
    ):
        self._batches = batches
        self._compacted = compacted
        self._compact_every = compact_every

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return bool(self._batches.find(batch_id))

    def _write(self, df: DataFrame, batch_id: int) -> DataFrame:
        if self.has(batch_id):
            # Stateful operators upstream commit their state only when the batch is consumed.
            df.write.format("noop").mode("append").save()
        return self._batches.append(df, batch_id)

    def _is_due(self, batch_id: int) -> bool:
        return (batch_id + 1) % self._compact_every == 0

    def _last_compaction(self, through: int | None) -> int:
        """Return the last compaction's batch ID, or -1. ``through`` avoids a directory listing."""
        if through is None:
            return latest.number if (latest := self._compacted.find()) else -1
        candidate_ids = reversed(
            range(self._compact_every - 1, through + 1, self._compact_every)
        )
        return next(filter(self._compacted.find, candidate_ids), -1)


class BatchLog(_BatchTable):
    """An append-only table. Older batches are read from compacted multi-batch bundles."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        compact_every: int = 100,
    ):
        bundles = AppendTable(spark, f"{path}/bundles", schema)
        super().__init__(AppendTable(spark, path, schema), bundles, compact_every)

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch idempotently and return its stored rows."""
        stored_df = self._write(df, batch_id)
        if self._is_due(batch_id):
            uncompacted_df = self._batches.read(
                self._last_compaction(batch_id - 1), batch_id
            )
            self._compacted.append(uncompacted_df.hint("rebalance"), batch_id)
        return stored_df

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        last_compacted = self._last_compaction(None)
        bundle_ids = range(
            self._compact_every - 1, last_compacted + 1, self._compact_every
        )
        return self._compacted.read_versions(bundle_ids).union(
            self._batches.read(after=last_compacted)
        )


class MergeOnReadTable(_BatchTable):
    """A table stored as per-batch deltas, so write cost scales with the batch, not the table.

    ``merge`` combines rows from any number of batches into the table's rows, and must accept its
    own output. Every ``compact_every`` batches the result is stored as a base snapshot for later
    reads. ``arrange`` sets the layout of written data, e.g. sorting by commonly filtered columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        merge: Callable[[DataFrame], DataFrame],
        compact_every: int = 100,
        arrange: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        changes_table = AppendTable(spark, f"{path}/changes", schema)
        super().__init__(
            changes_table, AppendTable(spark, f"{path}/base", schema), compact_every
        )
        self.spark = spark
        self.path = path
        self._merge = merge
        self._arrange = arrange

    def last_batch(self) -> int | None:
        """Return the ID of the latest committed batch, if any."""
        return latest.number if (latest := self._batches.find()) else None

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Apply a batch's changes idempotently."""
        self._write(self._arrange(changes_df), batch_id)
        if self._is_due(batch_id):
            self._compacted.append(self._arrange(self.read(batch_id)), batch_id)

    def changes(self, after: int, through: int) -> DataFrame | None:
        """Return unmerged changes for batches in ``(after, through]``, or None if any expired."""
        has_all_batches = all(map(self.has, range(after + 1, through + 1)))
        return self._batches.read(after, through) if has_all_batches else None

    def read(
        self,
        through: int | None = None,
        keys: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Return the merged table as of batch ``through``, or the latest batch by default.

        ``keys`` and ``where`` filter rows before the merge, so the merge must treat matching rows
        independently of the others.
        """
        df = self._unmerged(through)
        if where is not None:
            df = df.filter(where)
        if keys is not None:
            df = df.join(keys, keys.columns, "left_semi").select(df.columns)
        return self._merge(df)

    def in_use(self) -> dict[str, set[str]]:
        """Return the version directories needed for reads and for retrying the last batch."""
        _, base_batch_id = self._base((self.last_batch() or 0) - 1)
        return _version_dirs_since(
            self._compacted, base_batch_id
        ) | _version_dirs_since(self._batches, base_batch_id + 1)

    def _unmerged(self, through: int | None) -> DataFrame:
        base_table, base_batch_id = self._base(through)
        return base_table.read_versions([base_batch_id]).unionByName(
            self._batches.read(base_batch_id, through)
        )

    def _base(self, through: int | None) -> tuple[AppendTable, int]:
        """Return the table and batch ID of the latest base snapshot up to ``through``."""
        return self._compacted, self._last_compaction(through)


class TrimmableTable(MergeOnReadTable):
    """A merge-on-read table that can be trimmed to its last N rows, even during batch writes.

    ``order`` lists SQL expressions of primitive types that form a unique sort key, and a merge may
    only replace a row with one that sorts later. A trim writes the retained rows to a directory
    separate from the writer's, along with a *floor*: the sort key of the first retained row. Reads
    and compactions drop all rows below the floor.

    Filters on the sort key cannot be pushed down to Parquet. ``may_reach`` builds a pushdown
    predicate on stored columns, which must hold for every row at or above a given sort key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        merge: Callable[[DataFrame], DataFrame],
        order: Sequence[str],
        compact_every: int = 100,
        arrange: Callable[[DataFrame], DataFrame] = lambda df: df,
        may_reach: Callable[[Sequence], Column] = lambda sort_key: lit(True),
    ):
        super().__init__(spark, path, schema, merge, compact_every, arrange)
        self._trims = AppendTable(spark, f"{path}/trims", schema)
        self._place = _as_struct(map(expr, order))
        self._may_reach = may_reach

    def trim(self, limit: int) -> None:
        """Retain the last ``limit`` rows. This is a no-op if the table is within the limit.

        A row below a cutoff cannot replace one above it, so only rows above it are merged. The
        cutoff is lowered until more than ``limit`` merged rows remain.
        """
        validate_retention_limit(limit)
        if (through := self.last_batch()) is None:
            return
        for cutoff in estimate_cutoffs(self._unmerged(through), self._place, limit):
            cutoff_filter = cutoff and self._may_reach(cutoff) & self._reaches(cutoff)
            candidates_df = materialize(self.read(through, where=cutoff_filter))
            if floor := list(
                find_retention_cutoff(candidates_df, self._place, limit) or ()
            ):
                retained_df = self._arrange(candidates_df.filter(self._reaches(floor)))
                self._trims.rewrite(retained_df, through, note={"floor": floor})
                return

    def floor(self) -> list | None:
        """Return the sort key of the first row retained by the latest trim, if any."""
        return SnapshotTable(self.spark, self._trims.path).note().get("floor")

    def read(
        self,
        through: int | None = None,
        keys: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        floor, df = self.floor(), super().read(through, keys, where)
        return df.filter(self._reaches(floor)) if floor else df

    def in_use(self) -> dict[str, set[str]]:
        _, base_batch_id = self._base((self.last_batch() or 0) - 1)
        last_trim_id = trim.number if (trim := self._trims.find()) else 0
        return super().in_use() | _version_dirs_since(
            self._trims, min(base_batch_id, last_trim_id)
        )

    def _reaches(self, floor: Sequence) -> Column:
        return self._place >= _as_struct(map(lit, floor))

    def _base(self, through: int | None) -> tuple[AppendTable, int]:
        trim_ids = (
            trim.number
            for trim in list_committed_versions(self.spark, self._trims.path)
        )
        last_trim_id = next(
            (n for n in trim_ids if through is None or n <= through), -1
        )
        return max(
            (self._trims, last_trim_id), super()._base(through), key=itemgetter(1)
        )


def _as_struct(columns: Iterable[Column]) -> Column:
    return struct(*(column.alias(f"key_{n}") for n, column in enumerate(columns)))


def _version_dirs_since(table: AppendTable, min_version: int) -> dict[str, set[str]]:
    versions = takewhile(
        lambda version: version.number >= min_version,
        list_committed_versions(table.spark, table.path),
    )
    return {table.path: {posixpath.basename(version.folder) for version in versions}}
