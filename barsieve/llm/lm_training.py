"""Train the GRU model on all documents with a schedule that is independent of partitioning.

Documents are assigned to *stages* by hash: the last stage has half of the corpus, the previous one
a quarter, and so on down to a few pages of text. Every stage runs `UPDATES_PER_SHARD` updates, so
the batch size doubles from stage to stage. When a batch is too large for one task, the same hash
splits the stage into *shards* of up to `SHARD_TOKENS` tokens on average. Each shard trains a model
replica, and Spark averages the replicas before the next stage. Every document is used exactly once.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, length, lit, pmod, xxhash64

from barsieve.llm import gru
from barsieve.llm.batches import sliced_udf
from barsieve.llm.frames import checkpoint_table
from barsieve.llm.lexicon import Lexicon, tokenize
from barsieve.runtime import shuffle_partitions

UPDATES_PER_SHARD = 192
SHARD_TOKENS = UPDATES_PER_SHARD * gru.WINDOW * gru.MOST_LANES

_MIN_LANES = 8
_RANDOM_KEY_BITS = 62


class TrainingStage(NamedTuple):
    """A stage that trains ``shards`` replicas with batch size ``lanes``. Stage 0 runs last."""

    number: int
    shards: int
    lanes: int


def build_training_schedule(n_tokens: int) -> list[TrainingStage]:
    """Return the stages for a corpus of ``n_tokens``, in order. The first two are equal in size."""
    batch_sizes = [n_tokens / (UPDATES_PER_SHARD * gru.WINDOW)]
    while batch_sizes[-1] >= 2 * _MIN_LANES:
        batch_sizes[-1:] = [batch_sizes[-1] / 2] * 2
    stages = []
    for number, batch_size in enumerate(batch_sizes):
        n_shards = max(math.ceil(batch_size / gru.MOST_LANES), 1)
        stages.append(
            TrainingStage(
                number, n_shards, max(math.ceil(batch_size / n_shards), _MIN_LANES)
            )
        )
    return stages[::-1]


def train_network(
    docs: DataFrame,
    lexicon: Lexicon,
    weights: gru.Weights,
    learning_rate: float,
    seed: int,
) -> gru.Weights:
    """Train for one epoch on ``docs`` and return the updated ``weights``.

    Texts are encoded first, so only their two-byte symbol ids are shuffled.
    """
    stages = build_training_schedule(lexicon.n_tokens)

    def encode(texts: pa.Array) -> pa.Array:
        tokenized = tokenize(texts)
        symbols = lexicon.read(tokenized)
        byte_offsets = (
            tokenized.offsets + np.arange(len(tokenized.offsets))
        ) * symbols.itemsize
        buffers = [
            None,
            pa.py_buffer(byte_offsets.astype(np.int32)),
            pa.py_buffer(symbols),
        ]
        return pa.Array.from_buffers(pa.binary(), len(texts), buffers)

    random_key = pmod(xxhash64("doc_id", "text", lit(seed)), lit(1 << _RANDOM_KEY_BITS))
    encoded = docs.select(
        random_key.alias("draw"), sliced_udf(encode, "binary")("text").alias("symbols")
    )
    leading_zeros = _RANDOM_KEY_BITS - length(F.bin("draw"))
    encoded = encoded.withColumn("stage", least(leading_zeros, lit(stages[0].number)))
    encoded = checkpoint_table(encoded, "symbols", by="stage")

    # Run the single-shard stages together: they need no averaging and total at most two shards' tokens.
    single_shard_stages = [stage for stage in stages if stage.shards == 1]
    for stage_group in [
        single_shard_stages,
        *([stage] for stage in stages[len(single_shard_stages) :]),
    ]:
        weights = _train_shards(
            encoded, stage_group, weights, learning_rate, lexicon.symbols.dtype
        )
    return weights


def _train_shards(
    encoded: DataFrame,
    stages: Sequence[TrainingStage],
    weights: gru.Weights,
    learning_rate: float,
    dtype: np.dtype,
) -> gru.Weights:
    """Train one replica per shard and average the replicas, weighted by token count."""
    lanes_by_stage = {stage.number: stage.lanes for stage in stages}
    n_shards = stages[0].shards

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for _, shard_inputs in groupby(
            _iter_shard_inputs(batches, dtype), itemgetter(0)
        ):
            trainer = gru.Trainer(weights, learning_rate)
            n_tokens = 0
            for _, stage, symbols in shard_inputs:
                trainer.learn(symbols, lanes_by_stage[stage])
                n_tokens += len(symbols)
            total += n_tokens * np.concatenate(
                [[1.0], *map(np.ravel, trainer.weights.values())]
            )
        if np.ndim(total):
            yield pa.record_batch({"sums": [total.tobytes()]})

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            np.frombuffer(value.as_py()) for batch in batches for value in batch["sums"]
        )
        if np.ndim(total):
            yield pa.record_batch({"sums": [total.tobytes()]})

    n_partitions = min(n_shards, shuffle_partitions(encoded.sparkSession))
    stage_rows = encoded.filter(col("stage").isin(list(lanes_by_stage)))
    sharded = stage_rows.selectExpr(
        "*", f"int(draw % {n_shards}) AS shard"
    ).repartitionById(n_partitions, "shard")
    ordered = sharded.sortWithinPartitions("shard", "draw")
    replica_sums = ordered.mapInArrow(train_partition, "sums binary").repartition(
        math.isqrt(n_partitions)
    )
    partial_sums = replica_sums.mapInArrow(sum_partition, "sums binary").collect()
    if not partial_sums:
        return weights
    total = sum(np.frombuffer(row.sums) for row in partial_sums)
    end_offsets = np.cumsum([values.size for values in weights.values()])
    means = np.split((total[1:] / total[0]).astype(np.float32), end_offsets[:-1])
    return {
        name: mean.reshape(weights[name].shape)
        for name, mean in zip(weights, means, strict=True)
    }


def _iter_shard_inputs(
    batches: Iterator[pa.RecordBatch], dtype: np.dtype
) -> Iterator[tuple]:
    """Yield ``(shard, stage, symbols)``, in several chunks if duplicate rows have skewed a shard."""

    def iter_rows() -> Iterator[tuple]:
        for batch in filter(len, batches):
            keys = zip(
                batch["shard"].to_pylist(), batch["stage"].to_pylist(), strict=True
            )
            yield from zip(keys, batch["symbols"].to_pylist(), strict=True)

    for key, rows in groupby(iter_rows(), itemgetter(0)):
        buffer = bytearray()
        for _, symbols in rows:
            if len(buffer) > 8 * SHARD_TOKENS * dtype.itemsize:
                yield *key, np.frombuffer(buffer, dtype)
                buffer = bytearray()
            buffer += symbols
        yield *key, np.frombuffer(buffer, dtype)
