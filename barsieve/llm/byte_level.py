"""Batch encoding for byte-level BPE tokenizers that encodes each distinct word only once."""

import re
import string

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from barsieve.llm.tokenizing import TextEncoder

_IS_SPACE = np.isin(np.arange(256), list(string.whitespace.encode()))
_PLAIN_WORD_PATTERN = re.compile("( [A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")


class ByteLevelEncoder(TextEncoder):
    """A `TextEncoder` that extends word caching to tokenizers that preserve whitespace.

    The byte-level pre-tokenizer always splits where whitespace follows non-whitespace, and uses no
    lookbehind. A text's ids are therefore the concatenated ids of its words, each including its
    leading whitespace. Other tokenizers fall back to `TextEncoder`.
    """

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        pre_tokenizer = self.tokenizer.pre_tokenizer
        added_tokens = self.tokenizer.get_added_tokens_decoder()
        self._applies = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self.tokenizer.normalizer is None
            and not any(
                t.rstrip or t.content.split() != [t.content]
                for t in added_tokens.values()
            )
        )
        self._as_bytes = [
            "".join(self.pieces(chr(code_point))) for code_point in range(256)
        ]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._applies:
            return super().encode(texts)
        words, offsets = _split_before_whitespace(texts)
        ids_per_word = self._look_up(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(offsets), ids_per_word.values
        )

    def _encode_word(self, word: str) -> list[int]:
        if not self._applies:
            return super()._encode_word(word)
        if not (match := _PLAIN_WORD_PATTERN.fullmatch(word)):
            return self.encode_text(word)
        ids = self.encode_piece(match[1].translate(self._as_bytes))
        return ids + self.encode_piece(match[2]) if match[2] else ids


def _split_before_whitespace(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts where whitespace begins, returning the words and each text's word offsets.

    Splits occur only after a character known not to be whitespace: printable ASCII, or U+00C0 to
    U+07FF. A missed split is harmless and only produces a longer word.
    """
    texts = texts.fill_null("").cast(pa.string())
    _, offset_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(
        offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    )
    raw_bytes = np.frombuffer(
        data_buffer, np.uint8, text_offsets[-1] - text_offsets[0], text_offsets[0]
    )
    space_indices = np.flatnonzero(_IS_SPACE[raw_bytes[2:]]) + 2
    prev_byte = raw_bytes[space_indices - 1]
    lead_byte = raw_bytes[space_indices - 2]
    is_boundary = np.zeros(len(raw_bytes) + 1, bool)
    is_boundary[
        space_indices[
            (prev_byte > 0x20) & (prev_byte < 0x7F)
            | (lead_byte > 0xC2) & (lead_byte < 0xE0)
        ]
    ] = True
    is_boundary[text_offsets - text_offsets[0]] = True
    boundaries = (np.flatnonzero(is_boundary) + text_offsets[0]).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data_buffer
    )
    return words.dictionary_encode(), np.searchsorted(boundaries, text_offsets)
