"""Compare members of arbitrarily large LSH buckets in bounded tiles, without a row per pair.

Some members of a bucket are *probes*, which must be compared with every bucket member in a
different component. Probes and members are each hash-partitioned into blocks, and a tile pairs one
probe block with one member block. Each tile is processed in two passes: the first selects candidate
pairs using sketches and the rarest shingles, and the second verifies them, loading only the
candidates' texts. A tile emits only the edges needed to connect its matching components.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, least, lit, when

from barsieve.llm import hyperminhash
from barsieve.llm.batches import (
    SLICE_BYTES,
    value_lengths,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_segment_offsets,
    slice_by_weight,
)
from barsieve.runtime import materialize, shuffle_partitions

# Fixed overhead added to each member's shingle count, which bounds the members per block.
_MEMBER_WEIGHT = 1024
_MEMBERS_PER_PROBE = 32
_SKETCH_COLUMNS = ("node", "registers", "bands", "prefix", "n_after")
_PAIRS_AT_ONCE = 1 << 14
_BITMAP_WORDS_AT_ONCE = 1 << 17


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria and search settings for near-duplicate detection.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``threshold``. For a pair exactly at the threshold, LSH banding and the
    sketch estimate each have a false-negative rate below ``miss_rate``; the rate is far lower for
    more similar pairs. ``block_shingles`` controls the work per tile, and a bucket with more than
    ``crowd`` probes is considered large enough to split. Neither affects the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-5
    block_shingles: int = 1 << 19
    crowd: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    def reached(self, intersection, union):
        """Check exactly whether ``intersection / union`` meets the threshold (to six decimals)."""
        return intersection * 1_000_000 >= union * self.millionths

    @property
    def millionths(self) -> int:
        """The threshold as an integer in parts per million."""
        return round(self.threshold * 1_000_000)


def confirmed_links(
    members: DataFrame, sketches: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges between components that contain near duplicates of each other.

    ``members`` has ``bucket``, ``band``, ``node``, ``n_shingles``, ``component`` and ``probe``. A
    pair that collides in a band before ``band`` is handled by that band's bucket. ``sketches`` and
    ``texts`` have one row per ``node``. If the sketches also include ``prefix`` (the start of each
    shingle set in a global order) and ``n_after`` (the number of remaining shingles), prefix
    filtering prunes most dissimilar pairs.
    """
    tile_rows = _seats(materialize(members), config.block_shingles)
    sketch_columns = [name for name in sketches.columns if name in _SKETCH_COLUMNS]
    with_sketches = tile_rows.join(sketches.select(sketch_columns), "node")
    schema = "tile long, node long, component long, partners array<long>"
    candidates = _per_tile(
        with_sketches, lambda tiles: _find_candidate_pairs(tiles, config), schema
    )
    with_texts = candidates.join(texts, "node")
    return _per_tile(
        with_texts,
        lambda tiles: _verify_candidate_pairs(tiles, config),
        "a long, b long",
    )


def _seats(members: DataFrame, block_shingles: int) -> DataFrame:
    """Assign members to tiles, returning one row per (member, tile).

    ``asks`` marks rows in the tile's probe block, and ``answers`` marks rows in its member block.
    """
    weight = col("n_shingles") + _MEMBER_WEIGHT
    probe_weight = F.sum(when(col("probe"), weight))
    # Probes are replicated to every member block, so small blocks are cheap when probes are few.
    member_block_size = least(probe_weight * _MEMBERS_PER_PROBE, lit(block_shingles))
    grid_sizes = members.groupBy("bucket").agg(
        ceil(probe_weight / block_shingles).alias("height"),
        ceil(F.sum(weight) / member_block_size).alias("width"),
    )
    with_blocks = members.join(materialize(grid_sizes), "bucket").selectExpr(
        "*",
        "pmod(xxhash64(node), height) AS own_i",
        "pmod(xxhash64(node), width) AS own_j",
    )
    grid_column = (
        "transform(sequence(0L, height - 1), i -> named_struct('i', i, 'j', own_j))"
    )
    grid_row = (
        "transform(sequence(0L, width - 1), j -> named_struct('i', own_i, 'j', j))"
    )
    exploded = with_blocks.selectExpr(
        "*", f"inline(if(probe, array_union({grid_column}, {grid_row}), {grid_column}))"
    )
    return exploded.selectExpr(
        "xxhash64(bucket, i, j) AS tile",
        "probe AND i = own_i AS asks",
        "j = own_j AS answers",
        *("band", "node", "n_shingles", "component", "probe"),
    )


def _per_tile(tile_rows: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply ``func`` to batches of complete tiles, combining small tiles into one batch."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in filter(len, batches):
            tile_offsets = find_segment_offsets(batch["tile"].to_numpy())
            for span in slice_by_weight(
                np.diff(tile_offsets) * (batch.nbytes // len(batch)), SLICE_BYTES
            ):
                rows = batch[tile_offsets[span.start] : tile_offsets[span.stop]]
                if buffered and buffered[-1]["tile"][-1] != rows["tile"][0]:
                    yield func(pa.concat_batches(buffered))
                    buffered = []
                buffered.append(rows)
        if buffered:
            yield func(pa.concat_batches(buffered))

    partitioned = tile_rows.repartition(
        shuffle_partitions(tile_rows.sparkSession), "tile"
    )
    return partitioned.sortWithinPartitions("tile").mapInArrow(
        process_partition, schema
    )


def _find_candidate_pairs(
    batch: pa.RecordBatch, config: SimilarityConfig
) -> pa.RecordBatch:
    """List each probe's candidate matches in ``partners`` and drop rows in no candidate pair."""
    columns = (
        "tile",
        "asks",
        "answers",
        "probe",
        "band",
        "node",
        "n_shingles",
        "component",
    )
    tile, in_probe_block, in_member_block, is_probe, band, node, size, component = (
        batch[name].to_numpy(zero_copy_only=False) for name in columns
    )
    bands = batch["bands"].flatten().to_numpy().reshape(len(batch), -1)
    registers = np.frombuffer(b"".join(batch["registers"].to_pylist()), "<u2")
    registers = registers.reshape(len(batch), -1)

    def passes_sketch_filter(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        estimate = hyperminhash.estimate_jaccard(
            registers[a], registers[b], size[a], size[b]
        )
        return hyperminhash.may_reach_threshold(
            *estimate, config.threshold, config.miss_rate
        )

    def passes_band_filter(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        first_match = (bands[a] == bands[b]).argmax(axis=1)
        return (first_match >= band[a]) & (
            bands[a, first_match] == bands[b, first_match]
        )

    predicates = (
        lambda a, b: in_member_block[b] & (component[a] != component[b]),
        lambda a, b: ~is_probe[b] | (node[a] < node[b]),
        lambda a, b: config.reached(
            np.minimum(size[a], size[b]), np.maximum(size[a], size[b])
        ),
        passes_band_filter,
        *(
            [_build_prefix_filter(batch, config)]
            if "prefix" in batch.column_names
            else []
        ),
        passes_sketch_filter,
    )
    tile_offsets = find_segment_offsets(tile)
    probe_rows = np.flatnonzero(in_probe_block)
    probe_tiles = np.searchsorted(tile_offsets, probe_rows, "right") - 1
    starts = tile_offsets[probe_tiles]
    tile_sizes = np.diff(tile_offsets)[probe_tiles]
    pairs = [np.zeros((2, 0), int)]
    for span in slice_by_weight(tile_sizes, _PAIRS_AT_ONCE):
        chunk = np.stack(
            [
                np.repeat(probe_rows[span], tile_sizes[span]),
                concat_ranges(starts[span], tile_sizes[span]),
            ]
        )
        for predicate in predicates:
            chunk = chunk[:, predicate(*chunk)]
        pairs.append(chunk)
    left, right = pairs = np.hstack(pairs)
    offsets = sizes_to_offsets(np.bincount(left, minlength=len(batch)))
    partners = pa.ListArray.from_arrays(offsets, node[right])
    with_partners = batch.select(["tile", "node", "component"]).append_column(
        "partners", partners
    )
    return with_partners.take(np.unique(pairs))


def _build_prefix_filter(batch: pa.RecordBatch, config: SimilarityConfig) -> Callable:
    """Build the prefix and positional filter (Xiao et al., 2008), which has no false negatives.

    The prefixes give the exact overlap up to the end of whichever prefix ends first. Assuming that
    all of that set's remaining shingles also match gives an upper bound on the total overlap.
    """
    prefixes = batch["prefix"]
    keys = prefixes.flatten().to_numpy()
    offsets = sizes_to_offsets(value_lengths(prefixes))
    size = batch["n_shingles"].to_numpy()
    n_after = batch["n_after"].to_numpy()
    overlaps = _OverlapBitmaps(batch, keys, offsets)
    last_key = keys[offsets[1:] - 1]

    def may_match(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        max_overlap = (
            overlaps.count(a, b) + n_after[np.where(last_key[a] <= last_key[b], a, b)]
        )
        return config.reached(max_overlap, size[a] + size[b] - max_overlap)

    return may_match


def _verify_candidate_pairs(
    batch: pa.RecordBatch, config: SimilarityConfig
) -> pa.RecordBatch:
    """Verify pairs by exact Jaccard similarity and link each component to its lowest reachable ID."""
    shingle_sets = hyperminhash.build_shingle_sets(batch["text"], config.shingle_words)
    a = offsets_to_segment_ids(sizes_to_offsets(value_lengths(batch["partners"])))
    size = np.diff(shingle_sets.offsets)
    tile = offsets_to_segment_ids(find_segment_offsets(batch["tile"].to_numpy()))
    node, partner = (
        pc.index_in(nodes, batch["node"]).to_numpy()
        for nodes in (batch["node"], batch["partners"].flatten())
    )
    b = pc.index_in(tile[a] << 32 | partner, pa.array(tile << 32 | node)).to_numpy()
    intersection = _OverlapBitmaps(batch, *shingle_sets).count(a, b)
    is_match = config.reached(intersection, size[a] + size[b] - intersection)

    components, component_codes = np.unique(
        batch["component"].to_numpy(), return_inverse=True
    )
    edges = component_codes[np.stack([a[is_match], b[is_match]])]
    parent = np.arange(len(components))
    while (parent[edges[0]] != parent[edges[1]]).any():
        np.minimum.at(parent, parent[edges].max(axis=0), parent[edges].min(axis=0))
        parent = parent[parent]
    is_merged = parent != np.arange(len(components))
    return pa.record_batch(
        {"a": components[is_merged], "b": components[parent[is_merged]]}
    )


class _OverlapBitmaps:
    """Per-row bitmaps for set intersection, limited to items that repeat within the row's tile."""

    def __init__(
        self, batch: pa.RecordBatch, items: np.ndarray, offsets: np.ndarray
    ) -> None:
        row_ids = offsets_to_segment_ids(offsets)
        tile_ids = offsets_to_segment_ids(
            find_segment_offsets(batch["tile"].to_numpy())
        )
        tile_item_keys = (
            tile_ids[row_ids] << 32 | pc.dictionary_encode(items).indices.to_numpy()
        )
        keys, key_codes, counts = np.unique(
            tile_item_keys, return_inverse=True, return_counts=True
        )
        ranks = sizes_to_offsets(counts > 1)
        is_repeated = (counts > 1)[key_codes]
        bit_index = (ranks[:-1] - ranks[np.searchsorted(keys, keys >> 32 << 32)])[
            key_codes[is_repeated]
        ]
        self._bitmaps = np.zeros(
            (len(batch), bit_index.max(initial=0) // 64 + 1), np.uint64
        )
        word_index = row_ids[is_repeated] * self._bitmaps.shape[1] + bit_index // 64
        np.bitwise_or.at(
            self._bitmaps.ravel(),
            word_index,
            np.uint64(1) << (bit_index % 64).astype(np.uint64),
        )

    def count(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the intersection size for each pair of rows, which must be in the same tile."""
        counts = np.zeros(len(a), np.int64)
        bitmaps = self._bitmaps
        step = _BITMAP_WORDS_AT_ONCE // bitmaps.shape[1] + 1
        for span in (slice(start, start + step) for start in range(0, len(a), step)):
            counts[span] = np.bitwise_count(bitmaps[a[span]] & bitmaps[b[span]]).sum(
                axis=1
            )
        return counts
