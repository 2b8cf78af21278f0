"""Vectorized tokenization of text batches, without allocating a Python object per token."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from routepulse.llm.arrays import flatten_bytes


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens: text ``i`` has the ``vocabulary`` indices ``codes[offsets[i]:offsets[i + 1]]``."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array


def spaced_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace, lowercasing only ASCII letters."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    return _tokenize_by_mask(
        data, offsets, ~(_in_char_range(data, "\t", "\r") | (data == ord(" ")))
    )


def unpunctuated_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into runs of ASCII alphanumerics and non-ASCII characters, lowercasing only ASCII letters."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    return _tokenize_by_mask(
        data,
        offsets,
        _in_char_range(data, "a", "z")
        | _in_char_range(data, "0", "9")
        | (data >= 0x80),
    )


def tokenize_letter_runs(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into lowercased runs of Unicode letters and combining marks."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    token_mask = _in_char_range(data, "a", "z")
    non_ascii_idx = np.flatnonzero(data >= 0x80)
    characters, inverse = np.unique(
        code_points(data[non_ascii_idx].tobytes().decode()), return_inverse=True
    )
    is_letter = np.array(
        [unicodedata.category(chr(code_point))[0] in "LM" for code_point in characters],
        bool,
    )
    token_mask[non_ascii_idx] = is_letter[inverse][
        np.cumsum(data[non_ascii_idx] >= 0xC0) - 1
    ]
    return _tokenize_by_mask(data, offsets, token_mask)


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word, deterministic across machines."""
    return np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, vocabulary.cast(pa.large_binary()).to_numpy(False)
        ),
        np.uint64,
    )


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


def _tokenize_by_mask(
    data: np.ndarray, offsets: np.ndarray, token_mask: np.ndarray
) -> TokenizedTexts:
    continues_token = np.zeros(len(data) + 1, bool)
    continues_token[1:-1] = token_mask[1:] & token_mask[:-1]
    continues_token[offsets] = False
    starts = np.flatnonzero(token_mask & ~continues_token[:-1])
    ends = np.flatnonzero(token_mask & ~continues_token[1:])
    token_offsets = np.concatenate([[0], np.cumsum(ends + 1 - starts)])
    tokens = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(token_offsets), pa.py_buffer(data[token_mask])
    )
    encoded = tokens.dictionary_encode()
    return TokenizedTexts(
        encoded.indices.to_numpy(),
        np.searchsorted(starts, offsets),
        encoded.dictionary.cast(pa.string()),
    )
