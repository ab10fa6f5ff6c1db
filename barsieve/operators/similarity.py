"""Approximate nearest-neighbour search for the symbols with the most correlated daily returns.

Once return vectors are centred and normalized to unit length, their dot product is the Pearson
correlation. Locality-sensitive hashing (LSH) with random projections assigns them to small buckets,
using more hash levels as the symbol count grows. Symbols are compared only within a bucket, which
avoids a cross join. Hash tables are added until a random audit sample, whose exact neighbours are
known, shows with high confidence that the remaining error is small. The bucket search shuffles only
half-precision copies of the vectors; exact correlations are computed for a shortlist.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, xxhash64

from barsieve.functions.exact import to_units
from barsieve.functions.select import evaluate_once
from barsieve.operators.bars import SCAN_HORIZON
from barsieve.operators.ranking import top_n_per_group
from barsieve.runtime import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

TILE_ROWS = 128
_CHUNK_ROWS = 1024
_DIRECTIONS_PER_LEVEL = 128
# Shortlist more candidates than requested, because half precision may misorder near ties.
_EXTRA_CANDIDATES = 2
_MIN_TOLERANCE = 0.001
_HALF_PRECISION_ERROR = 2e-4
_CANDIDATE_SCHEMA = "symbol string, neighbour string, closeness double"


def build_return_vectors(bars: DataFrame, days: int = SCAN_HORIZON) -> DataFrame:
    """Build a centred unit ``vector`` of each symbol's daily returns over the latest trading dates.

    Symbols are dropped unless they have a positive close on all these dates and non-constant returns.
    """
    dates_desc = bars.select("bar_date").distinct().sort(desc("bar_date"))
    dates = [row.bar_date for row in dates_desc.take(days)]
    recent_bars = bars.filter(
        col("bar_date") >= lit(min(dates, default=None)).cast("date")
    )
    close_struct = f"struct(bar_date, {to_units('close_price')} AS close)"
    returns_expr = (
        "transform(slice(closes, 2, size(closes)), (close, i) -> close / closes[i] - 1)"
    )
    return (
        recent_bars.filter("close_price > 0")
        .groupBy("symbol")
        .agg(expr(f"sort_array(collect_list({close_struct})).close AS closes"))
        .filter(f"size(closes) = {len(dates)}")
        .selectExpr("symbol", f"{returns_expr} AS returns")
        .filter("array_min(returns) < array_max(returns)")
        .selectExpr(
            "*",
            evaluate_once(
                "aggregate(returns, 0D, (s, r) -> s + r) / size(returns)", "mean"
            ),
        )
        .selectExpr(
            "*",
            evaluate_once(
                "aggregate(returns, 0D, (s, r) -> s + pow(r - mean, 2))", "squares"
            ),
        )
        .selectExpr(
            "symbol", "transform(returns, r -> (r - mean) / sqrt(squares)) AS vector"
        )
    )


def _to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["vector"].flatten().to_numpy().reshape(len(batch), -1)


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(offset, _CHUNK_ROWS)
            for offset in range(0, len(batch), _CHUNK_ROWS)
        )


def _top_k_neighbours(
    symbols: pa.Array, candidates: pa.Array, similarity: np.ndarray, count: int
):
    """Return the ``count`` most similar ``candidates`` for each symbol, excluding self-matches."""
    self_indices = pc.index_in(symbols, candidates).fill_null(-1).to_numpy()
    similarity[self_indices >= 0, self_indices[self_indices >= 0]] = -np.inf
    top_indices = np.argpartition(-similarity, min(count, len(candidates)) - 1, axis=1)[
        :, :count
    ]
    rows, positions = np.nonzero(top_indices != self_indices[:, None])
    columns = top_indices[rows, positions]
    arrays = (
        symbols.take(rows),
        candidates.take(columns),
        similarity[rows, columns].astype(float),
    )
    return pa.record_batch(list(arrays), ["symbol", "neighbour", "closeness"])


def _find_audit_candidates(
    vectors: DataFrame, audit_batch: pa.RecordBatch, count: int, for_audit: bool
) -> DataFrame:
    """Find neighbour candidates by brute-force comparison with the audit sample.

    If ``for_audit`` is true, search all symbols for each audit symbol; otherwise do the reverse.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            queries, candidates = (
                (audit_batch, chunk) if for_audit else (chunk, audit_batch)
            )
            similarity = _to_matrix(queries) @ _to_matrix(candidates).T
            yield _top_k_neighbours(
                queries["symbol"], candidates["symbol"], similarity, count
            )

    return vectors.mapInArrow(search_partition, _CANDIDATE_SCHEMA)


def _hash_vectors(
    vectors: DataFrame, centroid: np.ndarray, table_ids: range, num_buckets: float
) -> DataFrame:
    """Emit each symbol's half-precision vector (``signature``) and bucket (``cell``) per hash table.

    The bucket ID encodes the nearest random direction at each level.
    """
    levels = max(math.ceil(math.log(num_buckets, _DIRECTIONS_PER_LEVEL)), 1)
    width = math.ceil(num_buckets ** (1 / levels))

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            matrix = _to_matrix(chunk)
            signatures = pa.array([row.tobytes() for row in matrix.astype(np.float16)])
            signature_batch = chunk.select(["symbol"]).append_column(
                "signature", signatures
            )
            for table_id in table_ids:
                directions = np.random.default_rng(table_id).normal(
                    size=(levels, len(centroid), width)
                )
                nearest = ((matrix - centroid) @ directions).argmax(axis=2)
                bucket_ids = (
                    table_id * width**levels + width ** np.arange(levels) @ nearest
                )
                yield signature_batch.append_column("cell", pa.array(bucket_ids))

    return vectors.mapInArrow(
        assign_buckets, "symbol string, signature binary, cell long"
    )


def _find_bucket_candidates(
    hashed_df: DataFrame, count: int, tile_rows: int
) -> DataFrame:
    """Find candidates within buckets, range-sorting skewed ones into random tiles of bounded size."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            fp16_values = np.frombuffer(
                b"".join(batch["signature"].to_pylist()), np.float16
            )
            matrix = fp16_values.reshape(len(batch), -1).astype(np.float32)
            results = []
            boundaries = np.flatnonzero(
                np.diff(batch["cell"].to_numpy(), prepend=-1, append=-1)
            )
            for start, stop in pairwise(boundaries):
                num_tiles = math.ceil((stop - start) / (2 * tile_rows))
                for tile in np.array_split(np.arange(start, stop), num_tiles):
                    symbols = batch["symbol"].take(tile)
                    results.append(
                        _top_k_neighbours(
                            symbols, symbols, matrix[tile] @ matrix[tile].T, count
                        )
                    )
            yield pa.concat_batches(results)

    return hashed_df.orderBy("cell", xxhash64("cell", "symbol")).mapInArrow(
        search_partition, _CANDIDATE_SCHEMA
    )


def _shortlist_candidates(candidates: DataFrame, count: int) -> DataFrame:
    pairs = candidates.groupBy("symbol", "neighbour").agg(
        F.max("closeness").alias("closeness")
    )
    return materialize(
        top_n_per_group(pairs, "symbol", ["-closeness", "neighbour"], count, "place")
    )


def _collect_audit_similarities(
    shortlist: DataFrame, audit_symbols: list[str], count: int
) -> np.ndarray:
    """Collect the top ``count`` similarities into a matrix with one row per audit symbol."""
    top_candidates = shortlist.filter(
        col("symbol").isin(audit_symbols) & (col("place") <= count)
    )
    rows = sorted(top_candidates.select("symbol", "place", "closeness").collect())
    return np.reshape([row.closeness for row in rows], (len(audit_symbols), -1))


def find_nearest_neighbours(
    vectors: DataFrame,
    count: int = 5,
    tolerance: float = 0.03,
    recall: float = 0.9,
    risk: float = 0.001,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Find ``count`` neighbours per `build_return_vectors` row, or all others if there are fewer.

    Correlations are exact, but neighbour selection is approximate. With probability of about
    1 - ``risk``, the mean correlation is at most ``tolerance`` below that of the true nearest
    neighbours, and a fraction ``recall`` of the results are true nearest neighbours or tie with them.
    The audit sample has 2 ln(1 / risk) / tolerance symbols, enough to hit any group of symbols that
    could cause that much error on its own. It is the only data sent to every task.
    """
    if tolerance < _MIN_TOLERANCE:
        raise ValueError(
            f"half precision needs a tolerance of {_MIN_TOLERANCE} or more"
        )
    vectors = materialize(vectors.select("symbol", "vector"))
    symbol_count = vectors.count()
    if symbol_count < 2:
        columns = ("symbol", "1 AS place", "symbol AS neighbour", "1D AS correlation")
        return vectors.selectExpr(*columns).limit(0)
    shortlist_size = count + _EXTRA_CANDIDATES
    audit_size = max(math.ceil(2 * math.log(1 / risk) / tolerance), shortlist_size)
    sample = vectors.orderBy(xxhash64("symbol"), "symbol").limit(audit_size).toArrow()
    (audit_batch,) = sample.combine_chunks().to_batches()
    audit_symbols = audit_batch["symbol"].to_pylist()
    centroid = _to_matrix(audit_batch).mean(axis=0)
    exact_df = _find_audit_candidates(vectors, audit_batch, count, for_audit=True)
    exact_scores = _collect_audit_similarities(
        top_n_per_group(exact_df, "symbol", ["-closeness"], count, "place"),
        audit_symbols,
        count,
    )

    # Seed the shortlist from the audit sample so that every symbol has enough neighbours.
    shortlist = _shortlist_candidates(
        _find_audit_candidates(vectors, audit_batch, shortlist_size, for_audit=False),
        shortlist_size,
    )
    table_ids = range(1)
    margin_factor = NormalDist().inv_cdf(1 - risk) / math.sqrt(len(audit_symbols))
    while True:
        approx_scores = _collect_audit_similarities(shortlist, audit_symbols, count)
        missed = approx_scores < exact_scores[:, -1:] - _HALF_PRECISION_ERROR
        losses = np.array([exact_scores - approx_scores, missed]).mean(axis=2)
        upper_bounds = losses.mean(axis=1) + margin_factor * losses.std(axis=1, ddof=1)
        if (upper_bounds <= (tolerance, 1 - recall)).all():
            return _rerank_candidates(shortlist, vectors, count)
        hashed_df = _hash_vectors(
            vectors, centroid, table_ids, symbol_count / tile_rows
        )
        new_candidates = _find_bucket_candidates(hashed_df, shortlist_size, tile_rows)
        shortlist = _shortlist_candidates(
            shortlist.drop("place").union(new_candidates), shortlist_size
        )
        table_ids = range(table_ids.stop, 2 * table_ids.stop)


def _rerank_candidates(
    shortlist: DataFrame, vectors: DataFrame, count: int
) -> DataFrame:
    dot_product = "aggregate(zip_with(vector, other, (a, b) -> a * b), 0D, (total, term) -> total + term)"
    pairs = shortlist.join(vectors.toDF("neighbour", "other"), "neighbour").join(
        vectors, "symbol"
    )
    correlations = pairs.selectExpr(
        "symbol", "neighbour", f"round({dot_product}, 12) AS correlation"
    )
    top_neighbours = top_n_per_group(
        correlations, "symbol", ["-correlation", "neighbour"], count, "place"
    )
    return top_neighbours.selectExpr(
        "symbol", "int(place) AS place", "neighbour", "correlation"
    )
