"""Run the corpus operators with production settings on a folder of ``NAME.parquet`` tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, expr, sha2

from barsieve.llm.batches import with_small_arrow_batches
from barsieve.llm.bpe import round_trip
from barsieve.llm.chat import DEFAULT_TEMPLATE, format_conversations, extract_loss_texts
from barsieve.llm.exact_dedup import find_exact_duplicates
from barsieve.llm.filter_audit import audit_filters, profile_texts
from barsieve.llm.frames import null_to_empty, repartition_if_needed
from barsieve.llm.html_text import extract_main_text
from barsieve.llm.lm_scoring import score_documents, train_language_model
from barsieve.llm.mixing import assign_round_robin_weights, plan_mix
from barsieve.llm.near_dedup import find_near_duplicates
from barsieve.llm.packing import chunk_documents, pack_pieces
from barsieve.llm.quality import evaluate_quality, learn_quality_rules
from barsieve.llm.tiles import SimilarityConfig
from barsieve.llm.token_store import read_documents, write_token_store
from barsieve.llm.url_filter import RULES_SCHEMA, classify_urls
from barsieve.operators.joins import skew_aware_join
from barsieve.runtime import create_small_df, new_work_dir

END_TOKEN_ID = 2
SEQUENCE_TOKENS = 1024
# The conditions under which a document fails each audited filter.
AUDITED_FILTERS = {
    "A": "n_words < 200",
    "B": "100 * n_distinct_words < 50 * n_words",
    "C": "100 * n_capitals > 2 * n_code_points",
    "D": "has_symbol",
    "E": "is_copy",
}
MIX_WEIGHTS = (3, 1, 2)
MIX_OPTIONS = {"budget_share": 1.5, "max_epochs": 2}
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def find_word_tokenizer_file(folder: str | None = None) -> str:
    """Return the path of the word-level BPE file in ``folder``, defaulting to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_tokenizer_file(folder: str | None = None) -> str:
    """Like `find_word_tokenizer_file`, but for the byte-level BPE file."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base filter and learned rules."""
    docs = _read_documents(spark, folder)
    rules = learn_quality_rules(docs, read_table(spark, folder, "labels"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluate_quality(docs, rules).select(
        "doc_id", *count_columns, "base_failed", "kept", "rule"
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss-mask text parsed from the result."""
    text = col("text")
    parsed_df = format_conversations(turns).withColumns(
        {
            "turns": DEFAULT_TEMPLATE.parse(text),
            "loss": array_join(extract_loss_texts(text, col("loss_spans")), ""),
        }
    )
    lines_expr = r"transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))"
    return parsed_df.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2(array_join({lines_expr}, ''), 256) AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "bigint(length(text)) AS formatted_chars",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count sampled from each document for a mix 1.5 times the corpus size."""
    docs = _read_documents(spark, folder)
    plan = plan_mix(docs, assign_round_robin_weights(docs, MIX_WEIGHTS), **MIX_OPTIONS)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return round_trip(
        _read_documents(spark, folder), find_word_tokenizer_file()
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token store, and read each back through the index."""
    docs = read_table(spark, folder, "documents")
    store = write_token_store(
        docs, new_work_dir(spark, "tokens"), find_word_tokenizer_file(), END_TOKEN_ID
    )
    stored_df = read_documents(spark, store, packed=True)
    return stored_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )


def lm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a model trained with a 10% holdout."""
    held_out = crc32(null_to_empty(col("doc_id").cast("string"))) % 10 == 0
    docs = with_small_arrow_batches(_read_documents(spark, folder))
    docs = docs.select("doc_id", "text", held_out.alias("held_out"))
    model = train_language_model(docs.filter("NOT held_out"))
    return score_documents(docs, model).selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        f"{model.lexicon.n_tokens}L AS train_tokens",
        "unigram_score AS base_score",
        "score",
    )


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents into connected components at 85% or higher five-word shingle similarity."""
    components_df = find_near_duplicates(
        _read_documents(spark, folder), SimilarityConfig(threshold=0.85)
    )
    return components_df.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained among all documents with identical text."""
    docs = _read_documents(spark, folder).withColumn(
        "text_sha256", sha2(null_to_empty("text"), 256)
    )
    duplicates_df = find_exact_duplicates(docs, carry=["text_sha256"])
    return duplicates_df.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, by a direct rule match or through an alias."""
    rules = create_small_df(spark, URL_RULES, RULES_SCHEMA)
    return classify_urls(read_table(spark, folder, "pages"), rules).drop("url")


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    pages = extract_main_text(
        repartition_if_needed(read_table(spark, folder, "pages"), "page_id")
    )
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count removed documents and lost labelled texts per source, for every order of five filters."""
    has_symbol = col("text").rlike("[#$%&*|]").alias("has_symbol")
    docs = profile_texts(
        _read_documents(spark, folder).select("doc_id", "text", "source", has_symbol)
    )
    label_aggs = expr("bool_or(quality = 1) AS good"), expr(
        "bool_or(toxic = 1) AS toxic"
    )
    labels = read_table(spark, folder, "labels").groupBy("doc_id").agg(*label_aggs)
    return audit_filters(
        skew_aware_join(docs, labels, ["doc_id"], "left"),
        {name: expr(condition) for name, condition in AUDITED_FILTERS.items()},
        part=col("source"),
        losses={"good_lost": col("good"), "toxic_lost": col("toxic")},
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document, or piece of a long one, in 1,024-token sequences."""
    docs = _read_documents(spark, folder).select("doc_id", "text")
    pieces = chunk_documents(docs, byte_tokenizer_file(), SEQUENCE_TOKENS, END_TOKEN_ID)
    checksums_df = pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    return pack_pieces(checksums_df, SEQUENCE_TOKENS)


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_needed(read_table(spark, folder, "documents"), "doc_id")
