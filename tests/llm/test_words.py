"""Tests for the vectorised tokenizers against reference regular expressions."""

import re
import string

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from routepulse.llm.arrays import split_batches, align_batches_by_key
from routepulse.llm.words import tokenize_letter_runs, spaced_words, unpunctuated_words

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def listed(words) -> list[list[str]]:
    tokens = words.vocabulary.take(words.codes).to_pylist()
    return [tokens[start:stop] for start, stop in zip(words.offsets, words.offsets[1:])]


@pytest.mark.parametrize(
    ("split", "word"),
    [
        (spaced_words, r"[^\x20\x09-\x0D]+"),
        (unpunctuated_words, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
)
@settings(deadline=None)
@given(
    texts=st.lists(
        st.text("aZ9 \t\n\x0b\x1c\x00_.É 😀", max_size=12), min_size=1, max_size=6
    )
)
def test_tokenizer_matches_reference_regex(split, word, texts):
    column = pa.array(["skipped", *texts]).slice(1)
    assert listed(split(column)) == [
        re.findall(word, text.translate(ASCII_LOWER)) for text in texts
    ]


def test_letter_tokenizer_handles_multiple_scripts_and_keeps_combining_marks():
    texts = pa.array(["Ça va—Привет, 12x", "", "हिन्दी 😀 中文"])
    assert listed(tokenize_letter_runs(texts)) == [
        ["ça", "va", "привет", "x"],
        [],
        ["हिन्दी", "中文"],
    ]


@settings(deadline=None)
@given(
    keys=st.lists(st.integers(0, 6), max_size=30).map(sorted),
    max_bytes=st.integers(1, 12),
)
def test_aligned_batches_preserve_rows_and_do_not_split_keys(keys, max_bytes):
    batch = pa.record_batch(
        {
            "key": pa.array(keys, pa.int64()),
            "text": pa.array(["ab"] * len(keys), pa.string()),
        }
    )
    batch_keys = [
        aligned["key"].to_pylist()
        for aligned in align_batches_by_key(
            split_batches([batch], "text", max_bytes), "key"
        )
    ]
    assert sum(batch_keys, []) == keys
    assert all(
        previous[-1] != current[0]
        for previous, current in zip(batch_keys, batch_keys[1:])
    )
