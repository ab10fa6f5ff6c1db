"""Test each pipeline stage on a synthetic corpus with injected defects."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from barsieve.llm.frames import checkpoint_table, checkpoint_with_cleanup
from barsieve.sources.paths import HadoopPath
from tests.llm.made_up_text import make_edge_case_rows, generate_text, split, words

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def tables(frame, tmp_path):
    def write_tables(rows, labels):
        doc_rows = [
            (*row, None, ["a", "b", None][n % 3], None) for n, row in enumerate(rows)
        ]
        docs = frame(DOCS_SCHEMA, doc_rows).selectExpr(
            "*", "1 AS kept", "2 AS row_key", "3 AS copies"
        )
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        frame("doc_id long, quality int", labels).write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        return str(tmp_path)

    return write_tables


def test_each_stage_processes_previous_stage_output(spark, tables, tokenizer_file):
    clean = [(n, generate_text(n, 100 + n % 50)) for n in range(100, 190)]
    junk = [(n, "### ".join(words(n, 80))) for n in range(200, 215)]
    duplicates = [(300, clean[0][1]), (301, f"{clean[1][1]} and more")]
    labels = [(n, int(n < 200)) for n, _ in clean[:60] + junk[:10]]
    data_dir = tables(clean + junk + duplicates + make_edge_case_rows(), labels)

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = checkpoint_table(stage(spark, docs, data_dir), name)
        results.append(docs.collect())
    filtered, exact_deduped, near_deduped, mixed, tokenized = (
        Counter(r.doc_id for r in rows) for rows in results
    )

    assert filtered == Counter([*range(100, 190), 300, 301, 50, 52, 52, None])
    assert filtered - exact_deduped == Counter([100, 52])
    assert exact_deduped - near_deduped == Counter([301])
    assert (
        mixed == tokenized
        and set(mixed) <= set(near_deduped)
        and max(mixed.values()) == 2
    )
    words_before, words_after = (
        sum(len(split(row.text)) for row in rows) for rows in results[2:4]
    )
    assert abs(words_after - 1.5 * words_before) <= 30_000
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = {row.doc_id: tokenizer.encode(row.text).ids for row in results[3]}
    assert all(row.token_ids == expected[row.doc_id] for row in results[4])


def test_cleanup_deletes_only_intermediate_checkpoints(spark):
    input_df = checkpoint_table(spark.range(5), "given")
    intermediate_files = []

    def compute():
        intermediate_files.extend(
            (
                doubled := checkpoint_table(input_df.union(input_df), "doubled")
            ).inputFiles()
        )
        return doubled

    assert (checkpoint_with_cleanup(compute, "result").count(), input_df.count()) == (
        10,
        5,
    )
    assert intermediate_files and not any(
        HadoopPath(spark, file).exists() for file in intermediate_files
    )


def test_empty_corpus_returns_empty_result(spark, tables):
    result = corpus_pipeline.run(spark, tables([], []))
    assert result.collect() == [] and {"doc_id", "token_ids", "decoded"} <= set(
        result.columns
    )


def test_downstream_stages_handle_edge_case_rows_in_isolation(spark, tables):
    data_dir = tables(make_edge_case_rows(), [])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    original_conf = spark.conf.getAll
    exact_deduped, near_deduped, mixed, tokenized = (
        stage(spark, docs, data_dir).collect()
        for _, stage in corpus_pipeline.STAGES[1:]
    )
    assert spark.conf.getAll == original_conf

    def count_dropped_ids(rows):
        return Counter(doc_id for doc_id, _ in make_edge_case_rows()) - Counter(
            row.doc_id for row in rows
        )

    input_counts = Counter(docs.collect())
    assert all(
        set(rows) <= set(input_counts) for rows in (exact_deduped, near_deduped, mixed)
    )
    assert count_dropped_ids(exact_deduped) == Counter([0, 52]) and count_dropped_ids(
        near_deduped
    ) == Counter([52])
    assert all(
        input_counts[row] <= Counter(mixed)[row] <= 2 * input_counts[row]
        for row in input_counts
    )
    assert not count_dropped_ids(tokenized) and len(tokenized) == input_counts.total()
    assert {
        (row.n_tokens, row.decoded) for row in tokenized if row.doc_id in (0, 1, 2)
    } == {(0, "")}
