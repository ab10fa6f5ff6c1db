"""Test the prefix encoder against a reference BPE implementation and the tokenizers library."""

import json
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barsieve.llm import tokenizing
from barsieve.llm.bpe import (
    PrefixEncoder,
    PrefixModel,
    decode_ids,
    encode_texts,
    round_trip,
)
from tests.llm.made_up_text import to_sorted_tuples, make_edge_case_rows, generate_text


def reference_bpe_merge(text, merges):
    parts = list(text)
    while candidates := [
        (merges.index(p), i) for i, p in enumerate(pairwise(parts)) if p in merges
    ]:
        i = min(candidates)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


@settings(deadline=None, database=None, max_examples=300)
@given(st.randoms(use_true_random=False), st.text("abc", max_size=30))
def test_prefix_model_matches_reference_for_random_merge_tables(rng, text):
    tokens, merges = list("abc"), []
    for _ in range(25):
        pair = rng.choice(tokens[:9]), rng.choice(tokens[:9])
        if "".join(pair) not in tokens:
            tokens.append("".join(pair))
            merges.append(pair)
    model = PrefixModel({token: n for n, token in enumerate(tokens)}, merges)
    assert [tokens[n] for n in model.encode(text)] == reference_bpe_merge(text, merges)


@pytest.mark.parametrize("encoder_type", [PrefixEncoder, tokenizing.TextEncoder])
def test_fast_paths_and_small_cache_preserve_token_ids(
    tokenizer_file, encoder_type, monkeypatch
):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 2000)
    encoder = encoder_type(tokenizing.read_tokenizer_definition(tokenizer_file))
    hf_tokenizer = Tokenizer.from_file(tokenizer_file)

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(
            st.text() | st.text("aAsTÉßÿ .,!'\n\N{COMBINING DIAERESIS}"), min_size=1
        )
    )
    def assert_ids_match(texts):
        expected = [
            hf_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected

    assert_ids_match()


@pytest.mark.parametrize("kind", ["tokenizer_file", "byte_tokenizer_file"])
def test_encode_and_decode_match_tokenizers_library_on_edge_cases(docs, request, kind):
    path = request.getfixturevalue(kind)
    hf_tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in make_edge_case_rows():
        ids = hf_tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append(
            (doc_id, ids, hf_tokenizer.decode(ids, skip_special_tokens=False))
        )
    decoded_df = decode_ids(
        encode_texts(docs(make_edge_case_rows(), clash="token_ids decoded"), path), path
    )
    for result_df in (
        decoded_df,
        round_trip(docs(make_edge_case_rows(), clash="token_ids decoded"), path),
    ):
        actual = result_df.select("doc_id", "token_ids", "decoded").collect()
        assert to_sorted_tuples(actual) == to_sorted_tuples(expected)


def test_handles_unknown_ids_and_empty_input(docs, frame, tokenizer_file):
    token_ids_df = frame(
        "token_ids array<int>", [(None,), ([],), ([0, None, -1, 10**6, 49407],)]
    )
    decoded = decode_ids(token_ids_df, tokenizer_file).select("decoded").collect()
    assert decoded == [("",), ("",), ("! <|endoftext|>",)]
    assert encode_texts(docs([]), tokenizer_file).collect() == []
    assert round_trip(docs([]), tokenizer_file).collect() == []


def test_ignores_truncation_and_rejects_unsupported_models(
    docs, tokenizer_file, tmp_path
):
    hf_tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = hf_tokenizer.encode(generate_text(1, 30)).ids
    hf_tokenizer.enable_truncation(5)
    assert (
        PrefixEncoder(hf_tokenizer.to_str()).encode_text(generate_text(1, 30))
        == expected
    )

    definition = json.loads(hf_tokenizer.to_str())
    definition["model"]["byte_fallback"] = True
    (tmp_path / "other.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="byte_fallback"):
        encode_texts(docs([]), str(tmp_path / "other.json"))
