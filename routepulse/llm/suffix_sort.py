"""Suffix array construction for a single shard, given as an array of non-negative integer symbols."""

from collections import defaultdict

import numpy as np

from routepulse.llm.arrays import change_mask


def sort_by_doubling(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    size = len(symbols)
    rank = np.append(symbols.astype(np.int64) + 1, 0)
    suffix_array = np.arange(size)
    tied = np.arange(size)
    prefix_len = 1
    while len(tied):
        suffixes = suffix_array[tied]
        keys = rank[suffixes] << 32 | rank[np.minimum(suffixes + prefix_len, size)]
        sort_idx = np.argsort(keys)
        suffix_array[tied] = suffixes = suffixes[sort_idx]
        is_group_start = change_mask(keys[sort_idx])
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start) + 1
        tied = tied[~(is_group_start & np.roll(is_group_start, -1))]
        prefix_len *= 2
    return suffix_array


def sort_by_lyndon_groups(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array in two non-recursive passes, regardless of repeat length.

    Based on Baier, "Linear-time suffix sorting: a new approach for suffix array construction"
    (2016). The first pass groups suffixes by their longest Lyndon prefix. The second scans the
    completed part of the array in ascending order and assigns each suffix the next free slot in
    its group once the suffix that follows its Lyndon prefix has been visited.
    """
    size = len(symbols)
    group_of, previous_smaller = _lyndon_groups(
        np.append(symbols.astype(np.int64) + 1, 0)
    )
    suffix_array = [size] * (size + 1)
    next_slot = list(range(size + 1))
    for current in suffix_array:
        suffix = current - 1
        while suffix >= 0 and (group := group_of[suffix]) >= 0:
            suffix_array[next_slot[group]] = suffix
            next_slot[group] += 1
            group_of[suffix] = -1
            suffix = previous_smaller[suffix]
    return np.array(suffix_array[1:], np.int64)


def _lyndon_groups(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """Return each suffix's group, identified by its start index, and the nearest smaller suffix to its left.

    Suffixes are initially grouped by first symbol, and groups are processed in descending order. A processed
    group's prefix extends the prefixes of its members' previous smaller suffixes, so those suffixes split
    into new groups at the end of their current ones. Suffixes extended by more members sort higher.
    """
    counts = np.bincount(symbols)
    by_symbol = np.argsort(symbols, kind="stable")
    order = by_symbol.tolist()
    rank = np.argsort(by_symbol).tolist()
    group_of = (np.cumsum(counts) - counts)[symbols].tolist()
    group_end = np.cumsum(counts)[symbols[by_symbol]].tolist()
    previous_smaller = [-1] * len(symbols)

    end = len(symbols)
    while end > 1:
        start = group_of[order[end - 1]]
        extension_counts = {}
        for member in sorted(order[start:end]):
            left = member - 1
            while left >= 0 and group_of[left] >= start:
                left = previous_smaller[left]
            previous_smaller[member] = left
            if left >= 0:
                extension_counts[left] = extension_counts.get(left, 0) + 1

        splits = defaultdict(list)
        for suffix, count in extension_counts.items():
            splits[count, group_of[suffix]].append(suffix)
        for (_, group), suffixes in sorted(splits.items(), reverse=True):
            split_end = group_end[group]
            group_end[group] = split_start = split_end - len(suffixes)
            group_end[split_start] = split_end
            for target, suffix in enumerate(suffixes, split_start):
                displaced, source = order[target], rank[suffix]
                order[source], rank[displaced] = displaced, source
                order[target], rank[suffix], group_of[suffix] = (
                    suffix,
                    target,
                    split_start,
                )
        end = start
    return group_of, previous_smaller


def longest_common_prefixes(
    symbols: np.ndarray, suffix_array: np.ndarray
) -> np.ndarray:
    """Return the LCP array: each suffix's common prefix length with its predecessor (Kasai et al., 2001)."""
    size = len(symbols)
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    text = [*symbols.tolist(), -1]
    lcp, length = [], 0
    for suffix, predecessor in enumerate(predecessors.tolist()):
        length = max(length - 1, 0) if predecessor < size else 0
        while text[suffix + length] == text[predecessor + length]:
            length += 1
        lcp.append(length)
    return np.array(lcp, np.int64)[suffix_array]
