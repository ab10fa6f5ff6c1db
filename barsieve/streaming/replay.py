"""Replay a recorded table through a streaming job, to backfill or to reproduce a day."""

from collections.abc import Callable, Mapping
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_percentile, col, count
from pyspark.sql.streaming import StreamingQuery

from barsieve.runtime import shuffle_partitions, run_concurrently
from barsieve.sources.paths import HadoopPath
from barsieve.streaming.base import StreamJob

# Every state store partition commits files in every batch, so use few partitions for small inputs.
_ROWS_PER_PARTITION = 1_000_000

# A batch of sorted input is written by few tasks. Cap the file size so all cores can read it.
_ROWS_PER_FILE = 200_000


def _choose_partition_count(job: StreamJob, row_count: int) -> int:
    target_partitions = max(
        job.spark.sparkContext.defaultParallelism, row_count // _ROWS_PER_PARTITION
    )
    return min(target_partitions, shuffle_partitions(job.spark))


def _write_to_inbox(rows: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    rows.write.option("maxRecordsPerFile", _ROWS_PER_FILE).parquet(folder, mode=mode)


def replay(
    job: StreamJob,
    recorded_df: DataFrame,
    arrival_column: str,
    batches: int = 3,
    upkeep: Callable[[], object] = lambda: None,
) -> DataFrame:
    """Feed ``recorded_df`` to ``job`` in ``arrival_column`` order and return the job's result.

    Rows are written to the job's input directory in roughly equal batches. The job stops after each
    batch and resumes from its checkpoint for the next. The ``upkeep`` callback runs before the
    first batch and after every batch.
    """
    fractions = [step / batches for step in range(1, batches + 1)]
    quantiles = approx_percentile(arrival_column, fractions, 100 * batches)
    row_count, boundaries = recorded_df.agg(count("*"), quantiles).first()
    input_path = f"{job.folder}/inbox"
    upkeep()
    for lower, upper in pairwise([None, *sorted(set(boundaries or []))[:-1], None]):
        batch_df = (
            recorded_df
            if lower is None
            else recorded_df.filter(col(arrival_column) > lower)
        )
        batch_df = (
            batch_df if upper is None else batch_df.filter(col(arrival_column) <= upper)
        )
        _write_to_inbox(batch_df, input_path, "append")
        job.start(
            input_path, partitions=_choose_partition_count(job, row_count)
        ).awaitTermination()
        upkeep()
    return job.read()


def replay_live(
    job: StreamJob,
    recorded_df: DataFrame,
    arrival_column: str,
    callbacks: Mapping[int, Callable[[], None]],
) -> DataFrame:
    """Like `replay`, but run a new job as a single query that is never restarted.

    Each key of ``callbacks`` is an ``arrival_column`` value. A batch ends just before that value,
    and the corresponding callback runs before the next batch.
    """
    job_dir, query = HadoopPath(job.spark, job.folder), None
    partitions = _choose_partition_count(job, recorded_df.count())
    try:
        for batch_id, (start, stop) in enumerate(
            pairwise([None, *sorted(callbacks), None])
        ):
            batch_df = (
                recorded_df
                if stop is None
                else recorded_df.filter(col(arrival_column) < stop)
            )
            if start is not None:
                batch_df = batch_df.filter(col(arrival_column) >= start)
            # Stage the files first so the running query never sees a partially written batch.
            staging_dir = job_dir / f"staged/{batch_id}"
            callback = callbacks.get(start, lambda: None)
            run_concurrently(
                job.spark,
                callback,
                partial(_write_to_inbox, batch_df, staging_dir.path),
            )
            staging_dir.move_to(job_dir / f"inbox/{batch_id}")
            query = query or job.start(
                f"{job.folder}/inbox/*", "100 milliseconds", partitions
            )
            while not any(
                progress.batchId == batch_id
                for progress in _get_completed_progress(query)
            ):
                query.processAllAvailable()
    finally:
        if query:
            query.stop()
    return job.read()


def _get_completed_progress(query: StreamingQuery) -> list:
    """Return the query's recent progress reports, excluding idle triggers."""
    return [
        progress
        for progress in query.recentProgress
        if "addBatch" in progress.durationMs
    ]
