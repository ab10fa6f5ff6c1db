"""Test that token stores hold the tokenizer's IDs in key order and resolve exactly the stored keys."""

from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from barsieve.llm import perfect_hash
from barsieve.llm.batches import splitmix64
from barsieve.llm.token_format import TokenStore
from barsieve.llm.token_store import (
    fetch_documents,
    open_token_store,
    read_documents,
    write_token_store,
)
from tests.llm.made_up_text import to_sorted_tuples, make_edge_case_rows, generate_text


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text, end_id=2: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 10, 50_000])
def test_hash_is_minimal_and_perfect(size):
    key_hashes = splitmix64(np.arange(size, dtype=np.uint64))
    pilots = perfect_hash.find_pilots(key_hashes)
    slots = perfect_hash.slots(
        key_hashes, pilots[perfect_hash.assign_buckets(key_hashes, size)], size
    )
    assert sorted(slots) == list(range(size))


def test_shards_contain_raw_ids_in_key_order(
    spark, docs, frame, tmp_path, tokenizer_file, ids_of
):
    rows = [
        (key, generate_text(key, key % 40))
        for key in (-(2**63), *range(-99, 900, 3), 2**63 - 1)
    ]
    store_dir = tmp_path / "with space"
    write_token_store(docs(rows[::-1]), str(store_dir), tokenizer_file, end_id=2)
    shards = [np.fromfile(path, "<u2") for path in sorted(store_dir.glob("*.ids"))]
    assert len(shards) > 1
    assert np.concatenate(shards).tolist() == [
        n for _, text in rows for n in ids_of(text)
    ]

    # Partial files left by a failed task must never be read.
    (store_dir / "shard-000000-lost.ids").write_bytes(b"half")
    store = TokenStore.open(str(store_dir))
    assert open_token_store(spark, str(store_dir)) == store
    assert all(store[key].tolist() == ids_of(text) for key, text in rows)
    for missing_key in range(-98, 100, 3):
        with pytest.raises(KeyError):
            store[missing_key]
    keys = frame("doc_id long", [(3,), (3,), (4,), (None,), (600,), (606,)])
    fetched = fetch_documents(store, keys, packed=True).collect()
    actual = [
        (row.doc_id, np.frombuffer(row.token_ids, "<u4").tolist()) for row in fetched
    ]
    assert sorted(actual) == [(key, ids_of(dict(rows)[key])) for key in (3, 600, 606)]


def test_edge_case_rows_round_trip(spark, docs, tmp_path, tokenizer_file, ids_of):
    corpus = docs(make_edge_case_rows(), clash="tie shard offset")
    store_dir = str(tmp_path / "store")
    store = write_token_store(corpus, store_dir, tokenizer_file, end_id=70_000)
    actual = read_documents(spark, store).sort("start").collect()
    expected = [
        (doc_id, ids_of(text, 70_000)) for doc_id, text in make_edge_case_rows()
    ]
    assert to_sorted_tuples(
        (row.doc_id, row.token_ids) for row in actual
    ) == to_sorted_tuples(expected)
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in expected]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    assert store[52].tolist() == next(
        row.token_ids for row in actual if row.doc_id == 52
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(corpus, store_dir, tokenizer_file, end_id=2)


def test_empty_input_creates_empty_store(spark, docs, tmp_path, tokenizer_file):
    store = write_token_store(
        docs([]), str(tmp_path / "store"), tokenizer_file, end_id=2
    )
    assert read_documents(spark, store).collect() == []
    with pytest.raises(KeyError):
        store[1]
