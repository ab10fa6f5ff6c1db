"""Split skewed buckets, such as pages generated from one template, using prefix filtering.

With shingles in a global order, rarest first, two sets can reach the similarity threshold only if a
short prefix of the smaller set overlaps a somewhat longer prefix of the other (Xiao et al., 2008).
A member of a skewed bucket therefore only needs comparing with members that share such a shingle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, expr

from barsieve.llm import hyperminhash
from barsieve.llm.batches import sliced_udf
from barsieve.llm.frames import checkpoint_table
from barsieve.llm.tiles import SimilarityConfig
from barsieve.runtime import materialize

_NODE_COLUMNS = ["node", "n_shingles", "component"]
# Approximate cost, in comparisons, of shuffling a member to one additional bucket.
_MEMBERSHIP_COST = 50


def build_shingle_prefixes(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each member's rarest shingles, enough that the other ``n_after`` cannot match alone.

    Shingles unique to one member sort first and are omitted from the ``prefix``. A member whose
    prefix is then empty cannot match any other and is dropped.
    """

    def hash_shingles(text_batch: pa.Array) -> pa.Array:
        shingle_sets = hyperminhash.build_shingle_sets(
            text_batch, similarity.shingle_words
        )
        return pa.ListArray.from_arrays(
            shingle_sets.offsets, shingle_sets.hashes.view(np.int64)
        )

    set_sizes = members.select("node", "n_shingles").distinct()
    shingle = explode_outer(sliced_udf(hash_shingles, "array<long>")("text")).alias(
        "shingle"
    )
    shingles = checkpoint_table(
        texts.join(members, "node", "left_semi").select("node", shingle), "shingles"
    )
    shared_shingles = materialize(
        shingles.groupBy("shingle").count().filter("count > 1")
    )
    sort_key = "shiftleft(floor(2 * log2(count)), 56) | shiftrightunsigned(shingle, 8)"
    sorted_shingles = expr(f"sort_array(collect_list({sort_key})) AS shared")
    shingle_lists = (
        shingles.join(shared_shingles, "shingle")
        .groupBy("node")
        .agg(sorted_shingles)
        .join(set_sizes, "node")
    )
    n_after = f"(n_shingles * {similarity.millionths} - 1) DIV 1000000 AS n_after"
    matchable = shingle_lists.selectExpr("node", "shared", n_after).filter(
        "size(shared) > n_after"
    )
    prefix = "slice(shared, 1, int(size(shared) - n_after)) AS prefix"
    return matchable.selectExpr("node", prefix, "n_after")


def split_skewed_buckets(
    members: DataFrame, prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Rebucket ``members`` to reduce comparisons while every similar pair still shares a bucket.

    Each member stays in its LSH band buckets, or moves to its prefix buckets (see
    `build_shingle_prefixes`) if that is cheaper. Members that stay are also added to the prefix
    buckets, so they are still compared with those that moved.
    """
    members = _with_bucket_stats(members)
    if members.filter(col("probes") > similarity.crowd).isEmpty():
        return members
    cost = expr(f"sum(IF(probe, size, probes) + {_MEMBERSHIP_COST})")
    nodes = materialize(members.groupBy(_NODE_COLUMNS).agg(cost.alias("by_bands")))
    postings = _with_bucket_stats(_build_prefix_buckets(nodes, prefixes, similarity))
    costs = nodes.join(
        postings.groupBy("node").agg(cost.alias("by_shingles")), "node", "left"
    )
    moved_nodes = costs.filter("coalesce(by_shingles, 0) < by_bands").selectExpr(
        "node", "true AS moved"
    )
    moved_nodes = materialize(moved_nodes)

    # Each relevant pair has a moved member and a short-prefix member. Probe with the smaller group.
    postings = postings.join(moved_nodes, "node", "left").fillna({"moved": False})
    moved_counts = (
        postings.groupBy("bucket")
        .agg(expr("count_if(moved) AS movers"))
        .filter("movers > 0")
    )
    prefix_members = postings.join(materialize(moved_counts), "bucket").selectExpr(
        "bucket",
        "0 AS band",
        *_NODE_COLUMNS,
        "IF(movers < probes, moved, probe) AS probe",
    )
    return (
        members.join(moved_nodes, "node", "left_anti")
        .select(prefix_members.columns)
        .union(prefix_members)
    )


def _build_prefix_buckets(
    nodes: DataFrame, prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build a bucket per short-prefix shingle, whose probes have that shingle in their short prefix.

    Shingles with identical posting lists, such as those overlapping one word, share a bucket.
    """
    node_prefixes = prefixes.select("node", "prefix", "n_after").join(nodes, "node")
    postings = node_prefixes.selectExpr(
        *_NODE_COLUMNS,
        "size(prefix) + n_after AS n_shared",
        "posexplode(prefix) AS (place, shingle)",
    )
    n_remaining = col("n_shared") - col("place")
    in_short_prefix = similarity.reached(
        n_remaining, 2 * col("n_shingles") - n_remaining
    ).alias("probe")
    postings = postings.select(*_NODE_COLUMNS, "shingle", in_short_prefix)
    agg_exprs = (
        "bit_xor(xxhash64(node)) AS bucket",
        "count(*) > 1 AND max(probe) AS is_needed",
    )
    buckets = materialize(
        postings.groupBy("shingle").agg(*map(expr, agg_exprs)).filter("is_needed")
    )
    memberships = postings.join(buckets, "shingle").groupBy("bucket", *_NODE_COLUMNS)
    return memberships.agg(F.max("probe").alias("probe"))


def _with_bucket_stats(members: DataFrame) -> DataFrame:
    """Add the ``size`` and the number of ``probes`` of each member's bucket."""
    members = materialize(members)
    agg_exprs = ("count(*) AS size", "count_if(probe) AS probes")
    return members.join(
        materialize(members.groupBy("bucket").agg(*map(expr, agg_exprs))), "bucket"
    )
