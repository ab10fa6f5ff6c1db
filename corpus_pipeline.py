"""Corpus pipeline: quality filtering, exact and near deduplication, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last preserve the schema of ``docs``.
Each result is checkpointed to Parquet, so losing an executor recomputes at most one stage.
Every stage accepts empty input, never truncates text, and passes through extra columns regardless
of their names.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from barsieve.llm.batches import with_small_arrow_batches
from barsieve.llm.bpe import round_trip
from barsieve.llm.exact_dedup import drop_exact_duplicates
from barsieve.llm.frames import repartition_if_needed, checkpoint_with_cleanup
from barsieve.llm.mixing import assign_round_robin_weights, mix_sources
from barsieve.llm.near_dedup import drop_near_duplicates
from barsieve.llm.quality import filter_quality, learn_quality_rules
from barsieve.llm.queries import (
    MIX_OPTIONS,
    MIX_WEIGHTS,
    read_table,
    find_word_tokenizer_file,
)


def _prepare_docs(docs: DataFrame) -> DataFrame:
    """Repartition if needed and use small Arrow batches.

    Shuffles fill the executor heaps, leaving little memory for Python workers.
    """
    return with_small_arrow_batches(repartition_if_needed(docs, "doc_id"))


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality check or the rules learned from ``labels``.

    Null and empty texts are dropped. Duplicate rows and rows with a null ID are evaluated normally.
    """
    docs = _prepare_docs(docs)
    return filter_quality(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest ID.

    Null text is treated as empty, null IDs rank lowest, and identical rows are kept once.
    """
    return drop_exact_duplicates(_prepare_docs(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each cluster of near-duplicate texts.

    Texts match at 80% similarity of their five-word shingles. This is lower than the near-duplicate
    report's 85% threshold, because a missed duplicate hurts a training corpus more than a dropped
    variant. Texts without words never match, and identical rows are kept once.
    """
    return drop_near_duplicates(_prepare_docs(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times so that each source meets its target share of words.

    A null source forms its own group, and texts without words are included in full epochs.
    Duplicate rows count separately, and ties in length are broken by a seeded hash.
    """
    return mix_sources(
        _prepare_docs(docs),
        assign_round_robin_weights(docs, MIX_WEIGHTS),
        **MIX_OPTIONS
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and the round-tripped ``decoded`` text.

    Null or empty text yields no tokens, and duplicate rows are each encoded. Existing columns with
    these names are overwritten.
    """
    tokenized_df = round_trip(_prepare_docs(docs), find_word_tokenizer_file())
    return tokenized_df.withColumn("n_tokens", size("token_ids").cast("long")).drop(
        "text"
    )


STAGES = [
    ("quality_rules", keep_quality),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix),
    ("bpe_round_trip", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the ``documents`` table in ``sf_dir``, retaining only each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_with_cleanup(partial(stage, spark, docs, sf_dir), name)
    return docs
