"""Near-duplicate detection with HyperMinHash: sketch, band, estimate, verify and cluster.

Texts with identical shingle sets collapse into one node, and nodes that share a band key share an
LSH bucket. Bucket sizes are never capped. Buckets are resolved in two passes, so the cost of a very
large duplicate cluster is roughly linear in its size:

1. Compare every member with its bucket's first member, then compute connected components.
2. In buckets that still span several components, compare the nodes outside the largest component
   with all members, prefix-filtering on their rarest shingles. A text whose rarest shingles are all
   unique to it is skipped, so boilerplate shared by many distinct texts adds no comparisons. Texts
   from the same template are compared only if they share such a shingle (`barsieve.llm.crowds`).

After that, any two nodes in a bucket have been compared, or are known to be connected or dissimilar.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    max_by,
    monotonically_increasing_id,
    posexplode,
    struct,
)

from barsieve.llm import hyperminhash
from barsieve.llm.batches import sliced_udf, make_struct_array
from barsieve.llm.components import connected_components
from barsieve.llm.crowds import build_shingle_prefixes, split_skewed_buckets
from barsieve.llm.frames import filter_by_verdicts, row_key, checkpoint_table
from barsieve.llm.tiles import SimilarityConfig, confirmed_links
from barsieve.operators.joins import broadcast_if_small
from barsieve.runtime import materialize

DEFAULT_SIMILARITY = SimilarityConfig()


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``row_key`` for each row.

    ``component_id`` is the smallest id reachable over verified edges, and that document is kept.
    Texts are not truncated. A text with fewer words than a shingle has a single shingle; null, empty
    or blank text has none and matches nothing. A null id is kept only if its group has no non-null
    id. If distinct texts share the smallest id, one of them is kept. Duplicate rows get the same
    result. Other columns are ignored, and empty input produces empty output.
    """
    sketches = _sketch_documents(docs, similarity)
    # Rows with identical shingle sets are represented by their smallest node id.
    distinct_sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("node").alias("set_node"))
    )
    distinct_sets = materialize(distinct_sets)
    members = _build_bucket_members(sketches, distinct_sets, similarity)
    candidate_nodes = broadcast_if_small(members.select("node").distinct())
    candidates = checkpoint_table(
        sketches.join(candidate_nodes, "node", "left_semi"), "candidates"
    )
    texts = _load_candidate_texts(docs, candidates)

    first_pass_edges = confirmed_links(
        _merge_buckets_by_first_member(members), candidates, texts, similarity
    )
    components = connected_components(first_pass_edges)
    unresolved = materialize(_find_unresolved_buckets(members, components))
    with_prefixes = candidates.join(
        build_shingle_prefixes(unresolved, texts, similarity), "node"
    )
    with_prefixes = checkpoint_table(with_prefixes, "prefixes")
    unresolved = split_skewed_buckets(
        unresolved.join(with_prefixes, "node", "left_semi"), with_prefixes, similarity
    )
    second_pass_edges = confirmed_links(unresolved, with_prefixes, texts, similarity)
    components = connected_components(components.union(second_pass_edges))

    rows = sketches.join(distinct_sets, "digest", "left")
    rows = rows.join(
        components.withColumnRenamed("node", "set_node"), "set_node", "left"
    )
    group_id = coalesce("component", "set_node", "node").alias("group")
    rows = materialize(rows.select("row_key", "n_shingles", group_id))
    nulls_last_key = struct(isnull("row_key.doc_id"), "row_key")
    representatives = materialize(
        rows.groupBy("group").agg(F.min(nulls_last_key)["row_key"].alias("winner"))
    )
    return rows.join(representatives, "group").selectExpr(
        "row_key.doc_id",
        "n_shingles",
        "winner.doc_id AS component_id",
        "row_key = winner AS kept",
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Deduplicate ``docs``, keeping one row with all its columns per near-duplicate group."""
    return filter_by_verdicts(docs, find_near_duplicates(docs, similarity))


def _sketch_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Sketch each row and assign it a ``node`` id, checkpointing the result to keep ids stable."""
    band_width = hyperminhash.choose_band_width(
        similarity.threshold, similarity.miss_rate
    )

    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = hyperminhash.build_shingle_sets(texts, similarity.shingle_words)
        registers = hyperminhash.compute_sketches(shingle_sets)
        hashes_per_text = np.split(shingle_sets.hashes, shingle_sets.offsets[1:-1])
        return make_struct_array(
            n_shingles=np.diff(shingle_sets.offsets),
            digest=pa.array(
                [xxhash.xxh3_128_digest(hashes) for hashes in hashes_per_text]
            ),
            registers=pa.array([row.tobytes() for row in registers]),
            bands=pa.array(list(hyperminhash.compute_band_keys(registers, band_width))),
        )

    schema = "n_shingles long, digest binary, registers binary, bands array<long>"
    sketched = docs.select(
        row_key().alias("row_key"),
        sliced_udf(sketch_batch, schema)("text").alias("sketch"),
    )
    node_id = monotonically_increasing_id().alias("node")
    return checkpoint_table(sketched.select(node_id, "row_key", "sketch.*"), "sketches")


def _build_bucket_members(
    sketches: DataFrame, distinct_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members of each non-singleton LSH bucket, with its ``size`` and ``first`` member."""
    n_shingles = col("n_shingles")
    # A set so small that one extra shingle puts it below the threshold can only match exactly.
    eligible = sketches.filter(similarity.reached(n_shingles, n_shingles + 1))
    deduplicated = eligible.join(
        distinct_sets, col("node") == col("set_node"), "left_semi"
    )
    banded = deduplicated.select(
        "node", n_shingles, posexplode("bands").alias("band", "bucket")
    )
    buckets = banded.groupBy("bucket").agg(
        count("*").alias("size"), F.min("node").alias("first")
    )
    shared_buckets = materialize(buckets.filter("size > 1"))
    return checkpoint_table(
        banded.join(shared_buckets.hint("shuffle_hash"), "bucket"), "buckets"
    )


def _load_candidate_texts(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Checkpoint the ``text`` of each candidate ``node`` to avoid rescanning the corpus."""
    candidate_keys = broadcast_if_small(candidates.select("row_key", "node"))
    matched = docs.select(row_key().alias("row_key"), "text").join(
        candidate_keys, "row_key"
    )
    return checkpoint_table(
        matched.select("node", "text").dropDuplicates(["node"]), "texts"
    )


def _merge_buckets_by_first_member(members: DataFrame) -> DataFrame:
    """Merge buckets that have the same first member, and mark that member as the only probe."""
    merged = members.selectExpr("first AS bucket", "node", "n_shingles").distinct()
    return merged.selectExpr(
        "*", "0 AS band", "node AS component", "node = bucket AS probe"
    )


def _find_unresolved_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return buckets that span several components, marking nodes outside the largest as probes.

    Each bucket's first member is excluded because it has already been compared with all the others.
    """
    labelled = members.filter("size > 2 AND node != first").join(
        components, "node", "left"
    )
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", "node"))
    )
    component_counts = labelled.groupBy("bucket", "component").count()
    bucket_stats = component_counts.groupBy("bucket").agg(
        max_by("component", "count").alias("largest"), count("*").alias("n_components")
    )
    unresolved = labelled.join(
        materialize(bucket_stats.filter("n_components > 1")), "bucket"
    )
    return unresolved.selectExpr(
        "bucket",
        "band",
        "node",
        "n_shingles",
        "component",
        "component != largest AS probe",
    )
