"""Encode batches of text into token ids with the `tokenizers` library, caching ids per word.

A byte-level tokenizer splits text into pre-tokens with a fixed regex, and no token crosses a
pre-token boundary. Some of those boundaries can be detected from two adjacent bytes alone. The
segments between them repeat so often that caching their ids avoids most of the work, and the result
is identical to encoding the full text. Other tokenizers fall back to encoding full texts.
"""

from __future__ import annotations

import json
import os
import re
import string
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa

from lakecourier.llm import batches

# A worker clears its encoding cache once it exceeds this size.
CACHE_BYTES = 192 << 20
# Python's memory overhead per cache entry, excluding the segment's text and token ids.
_CACHE_ENTRY_BYTES = 130

# UTF-8 lead bytes of non-ASCII characters that may be whitespace.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Delimiters that commonly follow a word.
_WORD_END_BYTES = b".,;:!?\n"
# A word of Latin letters is a single pre-token, so it can be passed directly to the tokenizer model.
_SINGLE_PRETOKEN_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ſ]+")
# A byte-level model maps each printable byte to the same code point, and non-printable bytes
# (including space) to consecutive code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_CODE_POINT = [
    0x100 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]


class TextEncoder:
    """Encode text with the tokenizer in the JSON `definition`, without adding special tokens."""

    def __init__(self, definition: str, special_as_text: bool = False):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_as_text
        self._memo, self._memo_bytes = {}, 0
        self._is_letter = _byte_mask(string.ascii_letters.encode())
        self._opens_word, self._ends_word = _get_boundary_bytes(json.loads(definition))
        self._model = self._tokenizer.model if self._opens_word.any() else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, offsets = batches.flatten(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & self._opens_word.take(data[1:])
        # Ignore the lookahead at a text's last byte, since it reads into the next text.
        is_boundary[offsets[1:] - 1] = False
        is_boundary[1:-1] |= self._is_letter.take(data[:-1]) & self._ends_word.take(
            data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = batches.binary_slices(
            data, boundaries[:-1], boundaries[1:]
        ).dictionary_encode()
        if self._memo_bytes > CACHE_BYTES:
            self._memo, self._memo_bytes = {}, 0
        distinct = segments.dictionary.to_numpy(zero_copy_only=False)
        get_cached = self._memo.get
        encoded = pa.array(
            [get_cached(segment) or self._learn(segment) for segment in distinct],
            pa.large_binary(),
        )
        ids, byte_offsets = batches.flatten(encoded.take(segments.indices))
        return (
            ids.view(np.uint32),
            byte_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )

    def _learn(self, segment: bytes) -> bytes:
        text = segment.decode(errors="replace")
        if self._model and _SINGLE_PRETOKEN_PATTERN.fullmatch(text):
            byte_level_text = segment.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            ids = [token.id for token in self._model.tokenize(byte_level_text)]
        else:
            ids = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
        packed = self._memo[segment] = array("I", ids).tobytes()
        self._memo_bytes += len(segment) + len(packed) + _CACHE_ENTRY_BYTES
        return packed


@lru_cache(maxsize=1)
def shared_encoder(definition: str, special_as_text: bool) -> TextEncoder:
    """Return a cached encoder shared by all tasks in a Python worker."""
    return TextEncoder(definition, special_as_text)


def _get_boundary_bytes(config: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks of bytes that guarantee a pre-token boundary.

    Bytes in the first imply a boundary before a preceding space; bytes in the second imply one
    after a preceding letter.
    """
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens") or []
    reserved_bytes = set("".join(token["content"] for token in added_tokens).encode())
    has_fixed_boundaries = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not any(
            " " in token["content"] or token["content"].isalpha()
            for token in added_tokens
        )
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
    )
    if not has_fixed_boundaries:
        return _byte_mask(()), _byte_mask(())
    lead_bytes = {token["content"].encode()[0] for token in added_tokens} | set(
        _WHITESPACE_LEAD_BYTES
    )
    return _byte_mask(set(range(33, 256)) - lead_bytes), _byte_mask(
        set(_WORD_END_BYTES) - reserved_bytes
    )


def _byte_mask(byte_values: bytes | set[int] | tuple) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))
