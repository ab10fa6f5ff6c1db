"""Write a corpus as raw token ID shards with a minimal perfect hash index, and read it back.

See `barsieve.llm.token_format` for the file format. Only one row per file is collected to the
driver; executors write token IDs and index entries directly to shared storage.
"""

from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, crc32, struct, xxhash64
from tokenizers import Tokenizer

from barsieve.llm.batches import (
    value_lengths,
    sizes_to_offsets,
    cache_per_worker,
    find_segment_offsets,
    slice_by_weight,
    slice_texts,
)
from barsieve.llm.token_format import (
    LOCATION_FIELDS,
    TokenStore,
    make_attempt_filename,
    create_file,
    write_index_part,
)
from barsieve.llm.tokenizing import TextEncoder, read_tokenizer_definition
from barsieve.runtime import materialize
from barsieve.sources.archive import qualify_path

KEYS_PER_INDEX_PART = 1 << 18

_LOCATION_SCHEMA = "doc_id long, shard int, offset long, n_tokens long"
_IDS_PER_BATCH = 1 << 20


def write_token_store(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int
) -> TokenStore:
    """Tokenize each full ``text``, append ``end_id`` and store it in ascending ``doc_id`` order.

    ``folder`` must be accessible to all executors and must not already contain a store. Documents
    are range-partitioned and sorted once, and each partition is streamed to one shard. Null or
    empty text is stored as just ``end_id``. Rows with a null ``doc_id`` are stored last. Rows with
    a duplicate ``doc_id`` are all stored, ordered by text hash, and the index points to the first.
    Other columns are ignored. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    tokenizer_json = read_tokenizer_definition(tokenizer_file)
    folder = qualify_path(spark, folder)
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    id_type = "<u2" if max_token_id < 1 << 16 else "<u4"
    written = _write_shards(docs, folder, tokenizer_json, end_id, id_type)
    written.write.parquet(f"{folder}/documents")
    locations = spark.read.schema(written.schema).parquet(f"{folder}/documents")

    aggregations = (F.sum("n_tokens").alias("n_ids"), count("doc_id").alias("n_keys"))
    shard_stats = sorted(
        locations.groupBy("shard", "file").agg(*aggregations).collect()
    )
    starts = accumulate((row.n_ids for row in shard_stats), initial=0)
    shards = {row.shard: (row.file, start) for row, start in zip(shard_stats, starts)}
    n_partitions = max(
        sum(row.n_keys for row in shard_stats) // KEYS_PER_INDEX_PART + 1, len(shards)
    )
    store = TokenStore(
        folder,
        id_type,
        n_partitions,
        shards,
        _write_index(locations, folder, n_partitions),
    )
    store.commit()
    return store


def open_token_store(spark: SparkSession, folder: str) -> TokenStore:
    """Open the store at ``folder``. A path without a scheme uses Spark's default file system."""
    return TokenStore.open(qualify_path(spark, folder))


def fetch_documents(
    store: TokenStore, keys: DataFrame, packed: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` for the ``keys`` in the store.

    ``start`` is the document's global token offset. ``token_ids`` is an array or, if ``packed``,
    a single binary value of little-endian unsigned 32-bit integers.
    """
    return _load_token_payloads(store, _lookup_locations(store, keys), packed)


def read_documents(
    spark: SparkSession, store: TokenStore, packed: bool = False
) -> DataFrame:
    """Read all documents, including unindexed ones, with the same schema as `fetch_documents`."""
    locations = spark.read.schema(_LOCATION_SCHEMA).parquet(f"{store.folder}/documents")
    indexed = materialize(_lookup_locations(store, locations))
    unindexed = locations.join(indexed, ["shard", "offset"], "left_anti")
    return _load_token_payloads(store, indexed.unionByName(unindexed), packed)


def _write_shards(
    docs: DataFrame, folder: str, tokenizer_json: str, end_id: int, id_type: str
):
    """Return each document's location and ``file``. Evaluating the result writes the shards."""
    get_encoder = cache_per_worker(docs.sparkSession, TextEncoder, tokenizer_json)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        filename = make_attempt_filename("shard", shard, "ids")
        with create_file(folder, filename) as file:
            for rows in (
                batch[span] for batch in batches for span in slice_texts(batch["text"])
            ):
                encoded = get_encoder().encode(rows["text"])
                sizes = value_lengths(encoded)
                token_ids = np.insert(
                    encoded.flatten().to_numpy(), np.cumsum(sizes), end_id
                )
                file.write(token_ids.astype(id_type))
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"],
                        "shard": np.full(len(rows), shard, np.int32),
                        "offset": tokens_written + sizes_to_offsets(sizes + 1)[:-1],
                        "n_tokens": sizes + 1,
                        "file": pa.repeat(filename, len(rows)),
                    }
                )
                tokens_written += len(token_ids)

    with_sort_keys = docs.select(
        col("doc_id").cast("long"), "text", xxhash64("text").alias("tie")
    )
    sorted_docs = with_sort_keys.orderBy(asc_nulls_last("doc_id"), "tie")
    return sorted_docs.mapInArrow(write_shard, f"{_LOCATION_SCHEMA}, file string")


def _write_index(
    locations: DataFrame, folder: str, n_partitions: int
) -> dict[int, tuple[str, int]]:
    """Write one hash table per key partition, each with up to about `KEYS_PER_INDEX_PART` keys."""

    def write_partition(table: pa.Table) -> pa.Table:
        partition_id = table["part"][0].as_py()
        filename = write_index_part(folder, partition_id, table)
        return pa.table(
            {"part": [partition_id], "file": [filename], "size": [len(table)]}
        )

    first_locations = (
        locations.dropna()
        .groupBy("doc_id")
        .agg(F.min(struct(*LOCATION_FIELDS)).alias("place"))
    )
    with_partition_id = first_locations.select(
        "doc_id", "place.*", _index_partition_id(n_partitions).alias("part")
    )
    index_files = with_partition_id.groupBy("part").applyInArrow(
        write_partition, "part long, file string, size long"
    )
    return {
        partition_id: (filename, n_keys)
        for partition_id, filename, n_keys in index_files.collect()
    }


def _index_partition_id(n_partitions: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_partitions


def _lookup_locations(store: TokenStore, keys: DataFrame) -> DataFrame:
    """Shuffle keys by index partition and return the locations of those found in the index."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition_id, rows in _runs(batches, "part"):
            found_keys, entries = store.look_up(partition_id, rows["doc_id"].to_numpy())
            yield pa.record_batch(
                {"doc_id": found_keys} | {c: entries[c].copy() for c in LOCATION_FIELDS}
            )

    distinct_keys = keys.select(col("doc_id").cast("long")).dropna().distinct()
    partitioned = distinct_keys.withColumn(
        "part", _index_partition_id(store.index_parts)
    ).repartition("part")
    return partitioned.sortWithinPartitions("part").mapInArrow(
        look_up, _LOCATION_SCHEMA
    )


def _load_token_payloads(
    store: TokenStore, locations: DataFrame, packed: bool
) -> DataFrame:
    def load_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in _runs(batches, "shard"):
            offsets = rows["offset"].to_numpy()
            sizes = rows["n_tokens"].to_numpy()
            for span in slice_by_weight(sizes, _IDS_PER_BATCH):
                token_ids = store.read_ids(shard, offsets[span], sizes[span])
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"][span],
                        "start": store.shards[shard][1] + offsets[span],
                        "n_tokens": sizes[span],
                        "token_ids": _build_token_id_array(
                            token_ids, sizes[span], packed
                        ),
                    }
                )

    # Location rows are tiny but expand to large payloads, so their partitions must not be coalesced.
    by_shard = locations.repartitionById(max(len(store.shards), 1), "shard")
    token_ids_type = "binary" if packed else "array<int>"
    schema = f"doc_id long, start long, n_tokens long, token_ids {token_ids_type}"
    return by_shard.sortWithinPartitions("shard", "offset").mapInArrow(
        load_partition, schema
    )


def _runs(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in filter(len, batches):
        keys = batch[column].to_numpy()
        for start, stop in pairwise(find_segment_offsets(keys)):
            yield int(keys[start]), batch[start:stop]


def _build_token_id_array(
    token_ids: np.ndarray, sizes: np.ndarray, packed: bool
) -> pa.Array:
    offsets = sizes_to_offsets(sizes).astype(np.int32)
    if not packed:
        return pa.ListArray.from_arrays(offsets, token_ids.astype(np.int32))
    buffers = [None, pa.py_buffer(4 * offsets), pa.py_buffer(token_ids.astype("<u4"))]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)
