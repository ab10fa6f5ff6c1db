"""Batch-encode texts with a ``tokenizer.json`` file, caching token IDs for each distinct word."""

import re
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from barsieve.llm.batches import split_words

ID_LISTS = pa.list_(pa.int32())
CACHE_BYTES = 48 << 20

_SPACED_OUT = " a\t\tb\nc\x0bd\x0ce\r\n"
# A plain word consists of Latin-1 letters with optional trailing punctuation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_MARKS = ".,;:!?"
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{_MARKS}]*)")


def read_tokenizer_definition(tokenizer_file: str) -> str:
    """Read a tokenizer file on the driver. Executors do not need a copy of the file."""
    return Path(tokenizer_file).read_text(encoding="utf-8")


class TextEncoder:
    """Encodes text with the tokenizers library, without special tokens, truncation or padding.

    Two fast paths are enabled if test inputs show that the tokenizer supports them. If it splits on
    and discards whitespace, texts are encoded word by word, with the results cached in Arrow arrays
    of about `CACHE_BYTES`. If it also normalizes plain words character by character, those words
    are passed directly to its model. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._tokenize = self.tokenizer.model.tokenize
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        has_whitespace_token = any(token.split() != [token] for token in added_tokens)
        self._by_word = (
            not has_whitespace_token and self.pieces(_SPACED_OUT) == _SPACED_OUT.split()
        )
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], ID_LISTS)

        self._spelling = {
            ord(char): "".join(self.pieces(char)) for char in _LETTERS + _MARKS
        }
        expected_pieces = [
            chars.translate(self._spelling) for chars in (_LETTERS, _MARKS)
        ]
        has_plain_token = any(
            set(token) <= set(_LETTERS + _MARKS) for token in added_tokens
        )
        self._by_letter = (
            not has_plain_token and self.pieces(_LETTERS + _MARKS) == expected_pieces
        )

    def pieces(self, text: str) -> list[str]:
        """Normalize and pre-tokenize text into the pieces passed to the tokenizer's model."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer is not None else text
        if pre_tokenizer is None:
            return [text]
        return [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]

    def encode_piece(self, piece: str) -> list[int]:
        """Return the model's token IDs for a single piece from `pieces`."""
        return [token.id for token in self._tokenize(piece)]

    def encode_text(self, text: str) -> list[int]:
        """Return the token IDs for a text, bypassing the fast paths."""
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs for each text, treating null as an empty string."""
        if not self._by_word:
            return pa.array(
                map(self.encode_text, texts.fill_null("").to_pylist()), ID_LISTS
            )
        words = split_words(texts)
        ids_per_word = self._look_up(words.vocabulary.cast(pa.string())).take(
            words.codes
        )
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(words.offsets), ids_per_word.values
        )

    def _encode_word(self, word: str) -> list[int]:
        if not (self._by_letter and (match := _PLAIN_WORD.fullmatch(word))):
            return self.encode_text(word)
        ids = self.encode_piece(match[1].translate(self._spelling))
        return (
            ids + self.encode_piece(match[2].translate(self._spelling))
            if match[2]
            else ids
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return token IDs for distinct ``words``. If the cache overflows, evict all other words."""
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(input_indices >= 0)
        slots = np.full(len(words), -1)
        slots[input_indices[cache_hits]] = cache_hits
        new_words = words.filter(slots < 0)
        slots[slots < 0] = len(self._words) + np.arange(len(new_words))
        new_ids = pa.array(map(self._encode_word, new_words.to_pylist()), ID_LISTS)
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        ids = self._ids.take(slots)
        if self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._words, self._ids = words, ids
        pa.default_memory_pool().release_unused()
        return ids
