"""Join a large, possibly skewed fact table with a lookup table that has few rows per key."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
)

from barsieve.runtime import materialize, shuffle_partitions

BROADCAST_ROWS = 500_000
MAX_SALTS = 128


def skew_aware_join(
    facts: DataFrame, side: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join batch inputs so that AQE can broadcast a small ``side`` or split skewed partitions.

    AQE only applies skew handling when both join inputs come directly from a shuffle. An input
    that was just aggregated by the join keys does not, so ``side`` is rebalanced first.
    """
    return facts.join(side.hint("rebalance"), list(keys), how)


def broadcast_if_small(side: DataFrame) -> DataFrame:
    """Materialize a narrow join input and broadcast it if it has at most `BROADCAST_ROWS` rows.

    Broadcasting avoids shuffling the other input. Larger inputs use a shuffle hash join.
    """
    side = materialize(side)
    return (
        broadcast(side) if side.count() <= BROADCAST_ROWS else side.hint("shuffle_hash")
    )


@dataclass(frozen=True)
class Lookup:
    """The lookup side of an inner join, with few rows per join key.

    A lookup larger than ``broadcast_rows`` uses a shuffle join, in which each hot key in ``busy``
    is salted across ``salts`` buckets.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    salts: int = 1
    broadcast_rows: int = BROADCAST_ROWS
    is_broadcast: bool = False
    busy: DataFrame | None = None

    def pinned(self, broadcast_rows: int = BROADCAST_ROWS) -> "Lookup":
        """Materialize the lookup for streaming, where the join runs per micro-batch without AQE.

        A small lookup is broadcast; a larger one is filtered for each batch by `fitted_to`.
        """
        lookup_df = materialize(self.rows)
        if lookup_df.count() <= broadcast_rows:
            return Lookup(broadcast(lookup_df), self.keys, is_broadcast=True)
        num_salts = min(max(shuffle_partitions(lookup_df.sparkSession), 2), MAX_SALTS)
        return Lookup(lookup_df, self.keys, num_salts, broadcast_rows)

    def narrowed_to(self, facts: DataFrame, key: str) -> "Lookup":
        """Filter the lookup to rows whose ``key`` occurs in ``facts``, using a broadcast semi-join.

        The distinct values are broadcast, so ``key`` must have low cardinality, such as a date.
        """
        if self._is_settled_for(facts):
            return self
        key_values_df = broadcast(facts.select(key).distinct())
        filtered_df = self.rows.join(key_values_df, key, "left_semi").select(
            self.rows.columns
        )
        return Lookup(filtered_df, self.keys).pinned(self.broadcast_rows)

    def fitted_to(self, facts: DataFrame) -> "Lookup":
        """Filter the lookup to the rows needed to join with ``facts`` or a subset of it.

        If the result is still too large to broadcast, only the N hottest keys are salted, where N
        is the number of salts. No unsalted key can then exceed 1/N of the join output.
        """
        if self._is_settled_for(facts):
            return self
        keys = list(self.keys)
        fact_counts_df = facts.groupBy(keys).agg(count("*").alias("_facts"))
        matched_lookup = Lookup(self.rows.join(fact_counts_df, keys), self.keys).pinned(
            self.broadcast_rows
        )
        filtered_lookup = replace(
            matched_lookup, rows=matched_lookup.rows.select(self.rows.columns)
        )
        if filtered_lookup.is_broadcast:
            return filtered_lookup
        join_sizes_df = matched_lookup.rows.groupBy(keys).agg(
            F.sum("_facts").alias("_load")
        )
        hot_keys_df = join_sizes_df.orderBy(desc("_load"), *keys).limit(
            filtered_lookup.salts
        )
        return replace(filtered_lookup, busy=materialize(hot_keys_df.select(keys)))

    def may_match(self, facts: DataFrame) -> DataFrame:
        """Prefilter batch or streaming ``facts`` to rows with a match, allowing false positives.

        If there are too many keys to broadcast, a bounded-size, single-hash Bloom filter is
        broadcast instead. The join keys must have the same types on both sides.
        """
        if self.salts == 1:
            return facts.join(self.rows, list(self.keys), "left_semi").select(
                facts.columns
            )
        hash_expr = f"xxhash64({', '.join(self.keys)})"
        word_index_expr = f"pmod(shiftright({hash_expr}, 6), {BROADCAST_ROWS}) AS _word"
        bitmask_expr = f"shiftleft(1L, int({hash_expr} & 63))"
        bitmap_df = self.rows.groupBy(expr(word_index_expr)).agg(
            expr(f"bit_or({bitmask_expr}) AS _bits")
        )
        candidates_df = facts.selectExpr("*", word_index_expr).join(
            broadcast(materialize(bitmap_df)), "_word"
        )
        return candidates_df.filter(f"(_bits & {bitmask_expr}) <> 0").select(
            facts.columns
        )

    def join(self, facts: DataFrame, spread_by: str) -> DataFrame:
        """Join to ``facts``, salting hot keys by ``spread_by``, which must vary within a key.

        For a stream, hot keys can only be detected and salted per micro-batch in ``foreachBatch``.
        """
        side = self if self.salts == 1 else self.fitted_to(facts)
        keys = list(self.keys)
        if side.busy is None:
            return facts.join(side.rows, keys)

        def with_salt(df: DataFrame, salt: Column) -> DataFrame:
            hot_keys_df = broadcast(side.busy.withColumn("_salts", lit(side.salts)))
            return (
                df.join(hot_keys_df, keys, "left")
                .withColumn("salt", salt)
                .drop("_salts")
            )

        num_salts = coalesce("_salts", lit(1))
        salted_df = with_salt(facts, pmod(F.hash(spread_by), num_salts))
        replicated_df = with_salt(side.rows, explode(sequence(lit(0), num_salts - 1)))
        return salted_df.join(replicated_df.hint("shuffle_hash"), [*keys, "salt"]).drop(
            "salt"
        )

    def _is_settled_for(self, facts: DataFrame) -> bool:
        return self.is_broadcast or self.busy is not None or facts.isStreaming
