"""Exact deduplication by content-defined chunking, using only built-in Spark functions.

Each text is split into chunks and represented by its recipe, the ordered list of chunk identifiers.
Documents are compared by recipe, so full texts are never shuffled. A chunk is shuffled only if its
fingerprint occurs more than once, for a byte-for-byte check against hash collisions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    get,
    lit,
    map_from_entries,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from barsieve.llm.frames import (
    filter_by_verdicts,
    bind_once,
    null_to_empty,
    row_key,
    checkpoint_table,
)
from barsieve.operators.joins import broadcast_if_small
from barsieve.runtime import materialize

# A word and its trailing whitespace, or one character if no whitespace follows within 32.
_WORD_PATTERN = r"(?s)\S{0,32}+\s|."
# A chunk with more than this many bytes per expected word is assumed to lack spaces.
_WORD_BYTES = 64


def split_content_defined_chunks(text: Column, mean_words: int = 128) -> Column:
    """Split ``text`` into content-defined chunks that concatenate back to the original.

    A chunk ends where the hash of the last few words is a multiple of ``mean_words``. A passage is
    therefore split the same way at any position, and an edit changes only nearby chunks. Words are
    delimited by spaces. Oversized chunks are split again, at any whitespace and between characters.
    """

    def split_if_oversized(chunk: Column) -> Column:
        subchunks = _chunk_words(
            regexp_extract_all(chunk, lit(_WORD_PATTERN), 0), "", 3, mean_words
        )
        is_oversized = octet_length(chunk) > _WORD_BYTES * mean_words
        return when(is_oversized, subchunks).otherwise(array(chunk))

    return flatten(
        transform(
            _chunk_words(split(text, " "), " ", 2, mean_words), split_if_oversized
        )
    )


def _chunk_words(
    words: Column, separator: str, window_size: int, mean_words: int
) -> Column:
    def split_into_chunks(words: Column) -> Column:
        def is_boundary(n: Column) -> Column:
            window_hash = F.hash(
                *(get(words, n - offset) for offset in range(window_size, 0, -1))
            )
            return (window_hash % mean_words == 0) | (n == size(words))

        def build_chunks(boundaries: Column) -> Column:
            def build_chunk(end: Column, i: Column) -> Column:
                start = coalesce(get(boundaries, i - 1), lit(0))
                body = array_join(F.slice(words, start + 1, end - start), separator)
                return concat(body, when(end < size(words), separator).otherwise(""))

            return transform(boundaries, build_chunk)

        return bind_once(
            F.filter(sequence(lit(1), size(words)), is_boundary), build_chunks
        )

    return bind_once(words, split_into_chunks)


def find_exact_duplicates(
    docs: DataFrame,
    carry: Sequence[str] = (),
    mean_words: int = 128,
    fingerprint: Callable[[Column], Column] = xxhash64,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``row_key`` and ``carry`` per row.

    Among identical texts of any length, the one with the largest ``doc_id`` is kept. A null text is
    treated as empty. A row with a null id is kept only if every id in its group is null. Duplicate
    rows each count towards ``group_size`` and get the same ``kept`` value. Other columns are dropped
    unless listed in ``carry``, and empty input yields empty output. The result does not depend on
    ``mean_words`` or ``fingerprint``.
    """
    chunked = docs.select(
        row_key().alias("row_key"),
        struct("doc_id", *carry).alias("carried"),
        split_content_defined_chunks(null_to_empty("text"), mean_words).alias("chunks"),
    )
    fingerprints = transform("chunks", lambda chunk: fingerprint(chunk))
    recipes = checkpoint_table(
        chunked.select("row_key", "carried", fingerprints.alias("recipe")), "recipes"
    )
    chunks = chunked.select(
        "row_key", posexplode_outer("chunks").alias("position", "chunk")
    )
    recipes = _resolve_fingerprint_collisions(
        recipes, chunks.withColumn("fingerprint", fingerprint(col("chunk")))
    )

    # Checkpoint the groups so adaptive query execution can split skewed partitions in the join.
    groups = recipes.groupBy("recipe").agg(
        F.max("row_key.doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    is_kept = col("row_key.doc_id").eqNullSafe(col("keep_id"))
    return recipes.join(materialize(groups), "recipe").select(
        "carried.*", "keep_id", "group_size", is_kept.alias("kept"), "row_key"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by text, keeping one row per distinct text with all its columns."""
    return filter_by_verdicts(docs, find_exact_duplicates(docs))


def _resolve_fingerprint_collisions(recipes: DataFrame, chunks: DataFrame) -> DataFrame:
    """Resolve hash collisions so that equal recipe entries always refer to identical chunks.

    Distinct chunks that share a fingerprint are assigned variant numbers, and each chunk is then
    identified by its (fingerprint, variant) pair.
    """
    duplicate_fingerprints = _find_duplicate_fingerprints(
        recipes.select(explode("recipe").alias("fingerprint"))
    )
    chunks = chunks.join(
        broadcast_if_small(duplicate_fingerprints), "fingerprint", "left_semi"
    )
    collisions = broadcast_if_small(
        _find_duplicate_fingerprints(chunks.select("fingerprint", "chunk").distinct())
    )
    if collisions.isEmpty():
        return recipes

    colliding_chunks = materialize(
        chunks.join(collisions, "fingerprint", "left_semi").distinct()
    )
    variant_number = row_number().over(
        Window.partitionBy("fingerprint").orderBy("chunk")
    )
    variants = (
        colliding_chunks.select("fingerprint", "chunk")
        .distinct()
        .withColumn("variant", variant_number)
    )
    variant_by_position = map_from_entries(collect_list(struct("position", "variant")))
    numbered_chunks = colliding_chunks.join(
        materialize(variants), ["fingerprint", "chunk"]
    )
    row_variants = numbered_chunks.groupBy("row_key").agg(
        variant_by_position.alias("variants")
    )
    chunk_ids = transform(
        "recipe",
        lambda fingerprint, i: struct(fingerprint, try_element_at("variants", i)),
    )
    return recipes.join(row_variants, "row_key", "left").withColumn("recipe", chunk_ids)


def _find_duplicate_fingerprints(df: DataFrame) -> DataFrame:
    return df.groupBy("fingerprint").count().filter("count > 1").select("fingerprint")
