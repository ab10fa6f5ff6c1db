"""Test corpus queries on the sample tables against SQL, the tokenizers library or plain Python."""

import hashlib
import html
import re
import zlib
from collections import Counter
from itertools import cycle

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from barsieve.llm import queries, queries_sql
from tests.brute_force.tables import sort_rows, table
from tests.compare import assert_same_rows, rows_of
from tests.llm.made_up_text import split
from tests.llm.test_near_dedup import reference_near_dedup
from tests.llm.test_packing import count_sequences, reference_pieces
from tests.llm.test_quality import BASE_METRICS, counted


@pytest.fixture(scope="module")
def texts(sample_data):
    rows = sort_rows(table(sample_data, "documents"), "doc_id")
    return {row["doc_id"]: row["text"] for row in rows}


@pytest.fixture(scope="module")
def sql(sample_data, texts):
    held_out = [zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in texts]
    with duckdb.connect() as connection:
        connection.register(
            "folds", pa.table({"doc_id": list(texts), "held_out": held_out})
        )
        for name in ("conversations", "documents", "labels", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_data}/{name}.parquet'"
            )
        yield lambda statement: pa.table(connection.sql(statement)).to_pylist()


def test_quality_rules(spark, sample_data, texts):
    rows = {
        row["doc_id"]: row for row in rows_of(queries.quality_rules(spark, sample_data))
    }
    assert all(
        tuple(map(rows[doc_id].get, BASE_METRICS)) == counted(texts[doc_id])
        for doc_id in texts
    )
    for label in table(sample_data, "labels"):
        row = rows[label["doc_id"]]
        assert row["kept"] == (label["quality"] == 1 and not row["base_failed"])


def test_chat_digests(spark, sample_data, sql):
    digests = queries.chat_digests(
        queries.read_table(spark, sample_data, "conversations")
    )
    assert_same_rows(
        digests, sql(queries_sql.TURN_HASHES_SQL), skip=["formatted_chars"]
    )


def test_source_mix(spark, sample_data, sql):
    mix = queries.source_mix(spark, sample_data).toArrow()
    sampled_sizes = Counter()
    assert_same_rows(
        mix.select(["doc_id", "size", "source_size"]), sql(queries_sql.SOURCE_SIZES_SQL)
    )
    for row in mix.to_pylist():
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        sampled_sizes[row["source"], row["target"]] += row["taken"]
    assert sum(target for _, target in sampled_sizes) == pytest.approx(
        1.5 * sum(mix["size"].to_numpy())
    )
    assert list(sampled_sizes.values()) == pytest.approx(
        [target for _, target in sampled_sizes], rel=0.05
    )


def test_source_targets_are_proportional_to_weights_up_to_cap(spark, sample_data):
    sizes = Counter()
    for row in table(sample_data, "documents"):
        sizes[row["source"]] += len(split(row["text"]))
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = dict(zip(names, cycle([3, 1, 2]))), {}
    while True:
        share = (1.5 * sizes.total() - sum(capped.values())) / sum(weights.values())
        over_cap = {
            n: 2 * sizes[n]
            for n, weight in weights.items()
            if weight * share > 2 * sizes[n]
        }
        if not over_cap:
            break
        capped |= over_cap
        weights = {
            name: weight for name, weight in weights.items() if name not in over_cap
        }
    targets = dict(
        queries.source_mix(spark, sample_data).select("source", "target").collect()
    )
    assert capped and targets == pytest.approx(
        capped | {n: w * share for n, w in weights.items()}
    )


def test_bpe_round_trip_and_token_files(spark, sample_data, texts, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected_digests = []
    expected_stored = []
    start = 0
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        serialized = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(value.encode()).hexdigest() for value in serialized)
        expected_digests.append((doc_id, len(ids), *digests))
        expected_stored.append(
            (doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        )
        start += len(ids) + 1
    assert (
        sorted(queries.bpe_round_trip(spark, sample_data).collect()) == expected_digests
    )
    assert sorted(queries.token_files(spark, sample_data).collect()) == expected_stored


def test_lm_scores(spark, sample_data, sql):
    rows = sort_rows(rows_of(queries.lm_scores(spark, sample_data)), "doc_id")
    for row, expected in zip(
        rows, sort_rows(sql(queries_sql.UNIGRAM_SCORES_SQL), "doc_id"), strict=True
    ):
        assert {name: row[name] for name in expected} == pytest.approx(expected)
    gains = [row["score"] - row["base_score"] for row in rows if row["held_out"]]
    assert np.median(gains) > 0


def test_near_dedup(spark, sample_data, texts):
    actual = queries.near_dedup(spark, sample_data).collect()
    assert sorted(actual) == reference_near_dedup(texts.items(), 85)


def test_exact_dedup(spark, sample_data, sql):
    assert_same_rows(
        queries.exact_dedup(spark, sample_data), sql(queries_sql.EXACT_DEDUP_SQL)
    )


def test_url_filter(spark, sample_data, sql):
    verdicts = {host + path: verdict for verdict, host, path in queries.URL_RULES}
    rule_matches = sql(queries_sql.MATCHING_URL_RULES_SQL)
    expected = [
        row | {"verdict": verdicts.get(row["rule"], "allow")} for row in rule_matches
    ]
    assert_same_rows(
        queries.url_filter(spark, sample_data), expected, skip=["blocked_by"]
    )


def test_html_extraction(spark, sample_data):
    expected = []
    for page in table(sample_data, "pages"):
        article = re.search(
            "<article>(.*)</article>", page["html"].replace("<b>", ""), re.S
        )[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append(page | {"text": text, "n_chars": len(text)})
    assert_same_rows(queries.html_extraction(spark, sample_data), expected)


def test_filter_audit(spark, sample_data, sql):
    assert_same_rows(
        queries.filter_audit(spark, sample_data), sql(queries_sql.FILTER_STEPS_SQL)
    )


def test_packed_pieces(spark, sample_data, texts, byte_tokenizer_file):
    packed = queries.packed_pieces(spark, sample_data).collect()
    pieces = reference_pieces(texts.items(), byte_tokenizer_file, 1024)
    assert sorted(row[:5] for row in packed) == [
        (*row[:4], zlib.crc32(row[4])) for row in pieces
    ]
    assert (
        count_sequences(packed, 1024)
        <= 1.01 * sum(row.length for row in packed) / 1024 + 1
    )
