"""Tests for suffix array construction against a naive suffix sort."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from routepulse.llm.suffix_sort import (
    longest_common_prefixes,
    sort_by_doubling,
    sort_by_lyndon_groups,
)

REPETITIVE_SEQUENCES = st.lists(
    st.tuples(st.lists(st.integers(0, 3), max_size=5), st.integers(1, 6)), max_size=8
).map(lambda runs: [symbol for unit, repeats in runs for symbol in unit * repeats])


@pytest.mark.parametrize("sort", [sort_by_doubling, sort_by_lyndon_groups])
@settings(max_examples=500, deadline=None)
@given(symbols=REPETITIVE_SEQUENCES | st.lists(st.integers(0, 50), max_size=60))
def test_suffix_array_matches_naive_sort(sort, symbols):
    assert sort(np.array(symbols, np.int64)).tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )


@settings(max_examples=300, deadline=None)
@given(symbols=REPETITIVE_SEQUENCES.filter(len))
def test_longest_common_prefixes_of_adjacent_suffixes(symbols):
    suffix_array = sorted(range(len(symbols)), key=lambda i: symbols[i:])
    expected = [
        len(os.path.commonprefix([symbols[a:], symbols[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert longest_common_prefixes(
        np.array(symbols), np.array(suffix_array)
    ).tolist() == [0, *expected]


@pytest.mark.parametrize("unit", [[0], [1, 0], [0, 1, 0, 0, 1]])
def test_long_repeats_sort_in_subquadratic_time(unit):
    symbols = np.array(unit * 50_000 + [2])
    assert np.array_equal(sort_by_lyndon_groups(symbols), sort_by_doubling(symbols))
