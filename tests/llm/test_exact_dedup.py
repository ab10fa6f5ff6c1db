"""Test that chunk-based deduplication finds exactly the identical texts despite hash collisions."""

import random

import pytest
from pyspark.sql.functions import col, length, xxhash64

from barsieve.llm.exact_dedup import (
    split_content_defined_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from barsieve.operators import joins
from tests.llm.made_up_text import to_sorted_tuples, make_edge_case_rows, generate_text

SIMILAR_TEXTS = [
    "a b",
    "b a",
    "a  b",
    "a b ",
    " a b",
    "A b",
    "a\nb",
    "a b a b",
    "ab",
    "a b",
]


def reference_exact_dedup(rows):
    for doc_id, text in rows:
        group = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in group if other_id is not None), default=None
        )
        yield doc_id, keep_id, len(group), doc_id == keep_id


def test_chunks_reconstruct_text_and_are_stable_after_insertion(docs):
    text = generate_text(1, 5000)
    docs_df = docs([(0, text), (1, f"some new words {text}"), (2, ""), (3, "  a  ")])
    rows = docs_df.select(
        "text", split_content_defined_chunks(col("text"), 50).alias("chunks")
    ).collect()
    assert all("".join(row.chunks) == row.text for row in rows)
    assert 50 < len(rows[0].chunks) < 200
    assert len(set(rows[0].chunks) - set(rows[1].chunks)) <= 2


@pytest.mark.parametrize(
    "alphabet", [["ab\n", "c\t", *"defghij"], "漢字仮名中文日本語🙂한글"]
)
def test_chunking_is_content_defined_for_texts_without_spaces(docs, alphabet):
    text = "".join(random.Random(0).choices(alphabet, k=40_000))
    docs_df = docs([(0, text), (1, f"new{text}")])
    chunks, shifted_chunks = (
        row[0]
        for row in docs_df.select(
            split_content_defined_chunks(col("text"), 50)
        ).collect()
    )
    assert "".join(chunks) == text and max(map(len, chunks)) < len(text) / 10
    assert len(set(chunks) - set(shifted_chunks)) <= 2


@pytest.mark.parametrize("fingerprint", [xxhash64, length], ids=["hash", "clashing"])
def test_duplicate_groups_match_full_text_comparison(docs, fingerprint):
    long_text = generate_text(50, 60_000)
    rows = [
        *make_edge_case_rows(),
        *enumerate([*SIMILAR_TEXTS, long_text, long_text[:-1] + "!"], 100),
    ]
    docs_df = docs(rows, clash="recipe chunks row_key keep_id")
    result_df = find_exact_duplicates(
        docs_df, mean_words=16, fingerprint=fingerprint
    ).drop("row_key")
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        reference_exact_dedup(rows)
    )


@pytest.mark.parametrize("broadcast_rows", [1000, 0], ids=["broadcast", "shuffled"])
def test_keeps_one_row_per_text(docs, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    expected = [(9, "a"), (1, "b"), (None, "c"), (5, None)]
    rows = [*expected, (9, "a"), (1, "a"), (None, "a"), (None, "c"), (4, "")]
    actual = drop_exact_duplicates(docs(rows, clash="row_key count")).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (*row, "extra", "extra") for row in expected
    )


def test_empty_input_returns_no_rows(docs):
    assert drop_exact_duplicates(docs([])).collect() == []


def test_hot_key_uses_skew_join_and_no_python_udfs(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    configure("spark.sql.shuffle.partitions", "32")
    text_expr = "IF(id % 3 = 0, 'hot', string(id)) AS text"
    result_df = find_exact_duplicates(
        spark.range(30_000).selectExpr("id AS doc_id", text_expr)
    )
    hot_group_sizes = [
        row.group_size for row in result_df.collect() if row.keep_id == 29_997
    ]
    assert hot_group_sizes == [10_000] * 10_000
    result_df.explain()
    plan = capsys.readouterr().out
    assert "skew=true" in plan and "Python" not in plan
