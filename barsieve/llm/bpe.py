"""Byte-pair encoding (BPE) by dynamic programming over prefixes, and the matching decoder.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning that BPE would leave that pair unchanged. Each prefix of a piece therefore has exactly one
possible last token: the vocabulary suffix of that prefix which is compatible with the last token
of the preceding text. An Aho-Corasick automaton finds these suffixes in one pass, and the ids are
then recovered by backtracking from the end. Merges are never applied explicitly.
"""

import json
import math
import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from barsieve.llm.batches import (
    value_lengths,
    sizes_to_offsets,
    cache_per_worker,
    sliced_udf,
    make_struct_array,
)
from barsieve.llm.tokenizing import TextEncoder, read_tokenizer_definition

_PAIR_CACHE_SIZE = 1 << 16
# A word-final character is a distinct symbol, represented by a private-use code point.
_FIRST_FINAL_SYMBOL = 0xF0000
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout unk_token continuing_subword_prefix byte_fallback ignore_merges".split()
)
_UNSUPPORTED_TOKEN_OPTIONS = "single_word lstrip rstrip".split()


class PrefixModel:
    """A BPE model built from a vocabulary and its merges in rank order."""

    def __init__(
        self, vocabulary: dict[str, int], merges: list, end_of_word_suffix: str = ""
    ) -> None:
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        self._ranks = {
            (vocabulary[a], vocabulary[b]): rank for rank, (a, b) in enumerate(pairs)
        }
        # For each token, the (rank, left, right) of the merge that produces it.
        self._origin = [(-1, None, None)] * (max(vocabulary.values()) + 1)
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self.compatible)

        token_symbols = {
            token: text for text, token in vocabulary.items() if len(text) == 1
        }
        self._alphabet = frozenset(token_symbols.values())
        self._finals = {}
        for text, token in vocabulary.items():
            if text[1:] == end_of_word_suffix:
                final_symbol = (
                    chr(_FIRST_FINAL_SYMBOL + len(self._finals))
                    if end_of_word_suffix
                    else text
                )
                self._finals[text[0]] = token_symbols[token] = final_symbol
        for rank, (a, b) in enumerate(pairs):
            left, right, token = vocabulary[a], vocabulary[b], vocabulary[a + b]
            # Skip unreachable merges, which an earlier merge always preempts.
            if (
                left in token_symbols
                and right in token_symbols
                and self.compatible(left, right, rank)
            ):
                token_symbols[token] = token_symbols[left] + token_symbols[right]
                self._origin[token] = (rank, left, right)

        self._suffixes = ahocorasick.Automaton()
        for token, symbols in token_symbols.items():
            self._suffixes.add_word(symbols, (token, len(symbols)))
        self._suffixes.make_automaton()

    def compatible(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Return whether no merge ranked below ``rank_limit`` crosses the boundary of two tokens.

        The tokens' own merges are undone, latest first. At each step, the two parts adjacent to
        the boundary must not merge with each other earlier than the merge just undone.
        """
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_suffix = self._origin[left]
            right_rank, right_prefix, _ = self._origin[right]
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False

    def encode(self, piece: str) -> list[int]:
        """Return the token ids of one piece, dropping out-of-vocabulary characters."""
        prefix = piece[:-1]
        if not self._alphabet.issuperset(prefix):
            prefix = "".join(filter(self._alphabet.__contains__, prefix))
        symbols = prefix + self._finals.get(piece[-1:], "")

        # Entry i holds the last token and the backpointer of the prefix ending at symbol i.
        last_tokens, backpointers = [], []
        for end, (token, length) in self._suffixes.iter(symbols):
            if end == len(last_tokens) and (
                length > end or self._compatible(last_tokens[end - length], token)
            ):
                last_tokens.append(token)
                backpointers.append(end - length)
        ids, end = [], len(symbols) - 1
        while end >= 0:
            ids.append(last_tokens[end])
            end = backpointers[end]
        return ids[::-1]


class PrefixEncoder(TextEncoder):
    """An encoder backed by `PrefixModel`. The tokenizers library only normalises and pre-tokenizes."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        super().__init__(_strip_model(config))
        model = config["model"]
        end_of_word_suffix = model.get("end_of_word_suffix") or ""
        self._model = PrefixModel(model["vocab"], model["merges"], end_of_word_suffix)
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def encode_piece(self, piece: str) -> list[int]:
        return self._model.encode(piece)

    def encode_text(self, text: str) -> list[int]:
        ids = []
        for segment in self._around_added.split(text):
            if segment in self._added:
                ids.append(self._added[segment])
            else:
                for piece in self.pieces(segment):
                    ids += self._model.encode(piece)
        return ids


class Decoder:
    """Decodes token ids to text, including special tokens."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        id_to_text = {token: text for text, token in config["model"]["vocab"].items()}
        id_to_text |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        self._tokens = pa.array(
            map(id_to_text.get, range(max(id_to_text) + 1)), pa.string()
        )
        self._finish = Tokenizer.from_str(_strip_model(config)).decoder

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each id list, joining tokens with spaces if the tokenizer defines no decoder."""
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        tokens = self._tokens.take(pc.if_else(in_range, ids, None))
        offsets = sizes_to_offsets(value_lengths(id_lists))
        if tokens.null_count:
            offsets = sizes_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        token_lists = pa.ListArray.from_arrays(offsets, tokens.drop_null())
        if self._finish is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(map(self._finish.decode, token_lists.to_pylist()), pa.string())


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``token_ids``, the encoding of the full ``text``, matching the tokenizers library.

    No special tokens are added, and nothing is truncated or padded. A null or empty text yields no
    ids. Runtime is linear in the text length, even for a single very long word. Rows are encoded
    independently without a shuffle, including duplicates and rows with a null id. Other columns
    pass through, but an existing ``token_ids`` is replaced. Empty input yields empty output.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession, PrefixEncoder, _read_validated_tokenizer(tokenizer_file)
    )
    encode_udf = sliced_udf(lambda texts: get_encoder().encode(texts), "array<int>")
    return docs.withColumn("token_ids", encode_udf("text"))


def decode_ids(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace ``decoded``, the text of ``token_ids``, matching the tokenizers library.

    A null list decodes to an empty string. Null and unknown ids are skipped.
    """
    get_decoder = cache_per_worker(
        df.sparkSession, Decoder, read_tokenizer_definition(tokenizer_file)
    )
    decode_udf = sliced_udf(lambda id_lists: get_decoder().decode(id_lists), "string")
    return df.withColumn("decoded", decode_udf("token_ids"))


def round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Apply `encode_texts` and then `decode_ids`, using one Python worker per task instead of two."""

    def build_codec(definition: str) -> tuple[PrefixEncoder, Decoder]:
        return PrefixEncoder(definition), Decoder(definition)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        encoder, decoder = get_codec()
        id_lists = encoder.encode(texts)
        return make_struct_array(token_ids=id_lists, decoded=decoder.decode(id_lists))

    get_codec = cache_per_worker(
        docs.sparkSession, build_codec, _read_validated_tokenizer(tokenizer_file)
    )
    result = sliced_udf(encode_and_decode, "token_ids array<int>, decoded string")(
        "text"
    )
    return docs.withColumns({name: result[name] for name in ("token_ids", "decoded")})


def _strip_model(config: dict) -> str:
    """Return the tokenizer definition with an empty model, to save memory. Other steps are kept."""
    return json.dumps(config | {"model": {"type": "BPE", "vocab": {}, "merges": []}})


def _read_validated_tokenizer(tokenizer_file: str) -> str:
    """Read a tokenizer definition, raising ValueError if `PrefixEncoder` cannot reproduce its ids."""
    config = json.loads(definition := read_tokenizer_definition(tokenizer_file))
    model = config["model"]
    added_tokens = config["added_tokens"]
    token_options = _UNSUPPORTED_TOKEN_OPTIONS + ["normalized"] * bool(
        config["normalizer"]
    )
    unsupported = [option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    unsupported += [
        option
        for option in token_options
        if any(token[option] for token in added_tokens)
    ]
    if unsupported or "merges" not in model:
        raise ValueError(
            f"only plain BPE models are supported, not {unsupported or model.get('type')}"
        )
    return definition
