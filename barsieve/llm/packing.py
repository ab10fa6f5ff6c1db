"""Pack documents into few training sequences, splitting only those that exceed the capacity.

Spark computes a histogram of piece lengths, and `barsieve.llm.packing_plan` solves the bin packing
problem on that histogram for the whole corpus at once. Each piece is then ranked among pieces of
the same length, and its rank determines its sequence and offset. The pieces are never collected.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode_outer,
    expr,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from barsieve.llm.batches import (
    value_lengths,
    sizes_to_offsets,
    cache_per_worker,
    concat_ranges,
    sliced_udf,
    make_struct_array,
)
from barsieve.llm.byte_level import ByteLevelEncoder
from barsieve.llm.frames import unique_column_name, checkpoint_table
from barsieve.llm.packing_plan import SlotRange, plan_packing
from barsieve.llm.tokenizing import read_tokenizer_definition
from barsieve.operators.ranking import with_row_number

_PIECE_COLUMN_TYPES = {
    "piece": "int",
    "start": "long",
    "length": "long",
    "token_ids": "binary",
}
_ID_BYTES = 4


def chunk_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id``, and replace it with one row per ``piece``.

    A document with more than ``capacity`` tokens is split into full-length pieces, except for the
    first, which may be shorter. Each piece has its ``start`` in the document, its ``length``, and
    its ``token_ids`` as little-endian unsigned 32-bit integers.

    Null or empty text yields only ``end_id``. Duplicate rows and rows with a null id each get their
    own pieces. Other columns are preserved unless their names collide with an output column.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, ByteLevelEncoder, read_tokenizer_definition(tokenizer_file)
    )

    def chunk_texts(texts: pa.Array) -> pa.Array:
        encoded = get_encoder().encode(texts)
        token_counts = value_lengths(encoded)
        token_ids = np.insert(
            encoded.flatten().to_numpy(), np.cumsum(token_counts), end_id
        ).astype("<u4")
        n_pieces = token_counts // capacity + 1
        first_length = token_counts % capacity + 1
        piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        stop = np.repeat(first_length, n_pieces) + piece_idx * capacity
        length = np.minimum(stop, capacity)
        byte_offsets = (sizes_to_offsets(length) * _ID_BYTES).astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(token_ids)]
        pieces = make_struct_array(
            piece=piece_idx.astype(np.int32),
            start=stop - length,
            length=length,
            token_ids=pa.Array.from_buffers(pa.binary(), len(piece_idx), buffers),
        )
        return pa.ListArray.from_arrays(sizes_to_offsets(n_pieces), pieces)

    fields_ddl = ", ".join(
        f"{field}: {dtype}" for field, dtype in _PIECE_COLUMN_TYPES.items()
    )
    temp_col = unique_column_name(docs, "cut")
    chunk_udf = sliced_udf(chunk_texts, f"array<struct<{fields_ddl}>>")
    exploded_df = docs.withColumn(temp_col, explode_outer(chunk_udf("text")))
    return exploded_df.withColumns(
        {field: col(temp_col)[field] for field in _PIECE_COLUMN_TYPES}
    ).drop(temp_col, "text")


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    groups: int = 256,
    small_divisors: tuple[int, ...] = (3, 4, 8),
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` in that sequence, both contiguous from 0.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other
    length raises ValueError. Large pieces are divided into ``groups`` groups. Each value in
    ``small_divisors`` is tried, treating pieces up to ``capacity // divisor`` as small, and the
    plan with the fewest sequences is used.

    Pieces of equal length are assigned slots in order of a hash of their id, so the packing does
    not depend on partitioning. Duplicate rows and rows with a null id each get their own slot.
    Other columns are preserved unless their names collide with an output column. Empty input
    produces empty output.
    """
    id_hash = xxhash64("doc_id", "piece").alias("draw")
    # Break ties between rows with the same id, so that a skewed key can be split across partitions.
    tiebreaker = monotonically_increasing_id().alias("tie")
    keyed_df = checkpoint_table(
        pieces.select(struct("*").alias("row"), "length", id_hash, tiebreaker), "pieces"
    )
    counts = _count_by_length(keyed_df, capacity)
    slots = np.array(
        sorted(plan_packing(counts, groups, small_divisors).slots), np.int64
    )
    # The plan is safe to broadcast: the capacity bounds its size, usually a few rows per length.
    broadcast_plan = pieces.sparkSession.sparkContext.broadcast(
        slots.reshape(-1, len(SlotRange._fields)).T
    )

    def assign_slots(length: pa.Array, rank: pa.Array) -> pa.Array:
        slots = SlotRange(*broadcast_plan.value)
        range_offsets = sizes_to_offsets(slots.count)
        global_rank = sizes_to_offsets(counts)[length.to_numpy()] + rank.to_numpy() - 1
        range_idx = np.searchsorted(range_offsets, global_rank, "right") - 1
        sequence_idx, position = np.divmod(
            global_rank - range_offsets[range_idx], slots.per_sequence[range_idx]
        )
        return make_struct_array(
            sequence_id=slots.first_sequence[range_idx] + sequence_idx,
            offset=slots.first_offset[range_idx] + position * slots.length[range_idx],
        )

    temp_col = unique_column_name(pieces, "place")
    assign_slots_udf = arrow_udf(assign_slots, "sequence_id long, offset long")
    ranked_df = with_row_number(keyed_df, "length", ["draw", "tie"], "rank")
    packed_df = ranked_df.select(
        "row.*", assign_slots_udf("length", "rank").alias(temp_col)
    )
    slot_columns = {field: col(temp_col)[field] for field in ("sequence_id", "offset")}
    return packed_df.withColumns(slot_columns).drop(temp_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids`` and ``segments`` for attention masking.

    Attention must not cross segment boundaries. A sequence has at most as many pieces as tokens,
    which bounds the size of each group in the aggregation.
    """
    segment = struct("offset", "length", "doc_id", "piece").alias("segment")
    parts = sort_array(collect_list(struct(segment, "token_ids"))).alias("parts")
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "parts.segment AS segments",
            "aggregate(parts.token_ids, X'', (whole, ids) -> concat(whole, ids)) AS token_ids",
        )
    )


def _count_by_length(df: DataFrame, capacity: int) -> np.ndarray:
    counts = np.zeros(capacity + 1, np.int64)
    length_or_zero = expr(f"IF(length BETWEEN 1 AND {capacity}, length, 0)")
    for length, count in df.groupBy(length_or_zero).count().collect():
        counts[length] = count
    if counts[0]:
        raise ValueError(f"{counts[0]} pieces are not 1 to {capacity} tokens long")
    return counts
