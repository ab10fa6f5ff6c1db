"""Utilities for processing Arrow batches of text in memory-bounded slices inside Spark tasks."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 1 << 21
_ROW_OVERHEAD_BYTES = 1024
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: text i is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace. A null or blank text yields no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        sizes_to_offsets(value_lengths(word_lists)),
    )


def value_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list, with 0 for nulls."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy().astype(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer ``values`` within each segment."""
    return np.diff(sizes_to_offsets(values)[offsets])


def find_segment_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the offsets of segments of consecutive equal ``keys``. The input must not be empty."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total weight up to ``limit``. A heavier item gets its own slice."""
    cumulative_weights = sizes_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            int(
                np.searchsorted(
                    cumulative_weights, cumulative_weights[start] + limit, "right"
                )
            )
            - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def slice_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts that are small enough to expand in memory."""
    return slice_by_weight(value_lengths(texts) + _ROW_OVERHEAD_BYTES, limit)


def group_text_slices(
    batches: Iterable[pa.Array], limit: int
) -> Iterator[list[pa.Array]]:
    """Yield text slices in groups of about ``limit`` bytes, regardless of batch boundaries."""
    group, group_bytes = [], 0
    for texts in (
        batch[span] for batch in batches for span in slice_texts(batch, 2 * SLICE_BYTES)
    ):
        if not group:
            pa.default_memory_pool().release_unused()
        group.append(texts)
        group_bytes += value_lengths(texts).sum() + len(texts) * _ROW_OVERHEAD_BYTES
        if group_bytes >= limit:
            yield group
            group, group_bytes = [], 0
    if group:
        yield group


def with_small_arrow_batches(df: DataFrame) -> DataFrame:
    """Return ``df`` in a cloned session that limits Arrow batches to the size of a few slices.

    By default a batch can reach 64 MB and is buffered several times outside the executor's heap. If
    the session already sets a batch size, ``df`` is returned unchanged.
    """
    spark = df.sparkSession
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is not None:
        return df
    cloned_session = spark.newSession()
    view_name = f"rows_{uuid.uuid4().hex}"
    for key, value in spark.conf.getAll.items() - cloned_session.conf.getAll.items():
        cloned_session.conf.set(key, value)
    cloned_session.conf.set(_ARROW_BATCH_BYTES_CONF, 2 * SLICE_BYTES)
    df.createGlobalTempView(view_name)
    try:
        return cloned_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine named arrays into a single struct array."""
    return pa.record_batch(fields).to_struct_array()


def sliced_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to size-bounded slices of texts or lists."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for span in slice_texts(batch):
                yield func(batch[span])

    return arrow_udf(apply, return_type)


def cache_per_worker(
    spark: SparkSession, factory: Callable, source: object
) -> Callable:
    """Return a getter for use in tasks that computes ``factory(source)`` once per Python worker.

    ``source`` is broadcast, so it must be bounded in size and consist of standard types.
    """
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_build():
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["source"])
        return cache["built"]

    return get_or_build
