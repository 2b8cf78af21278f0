"""Detect benchmark contamination in training documents using word-level suffix arrays.

Each task splits its documents into shards, builds a suffix array per shard, and searches it for every
suffix of every benchmark item. The documents are not shuffled.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routepulse.llm.arrays import (
    Batches,
    to_list_array,
    merge_spans,
    parent_indices,
    concat_ranges,
    split_batches,
    to_struct_array,
)
from routepulse.llm.corpus import (
    ROW_KEY_TYPE,
    row_key,
    sanitized_text,
    exclude_documents,
)
from routepulse.llm.suffix_sort import sort_by_doubling
from routepulse.llm.words import TokenizedTexts, unpunctuated_words
from routepulse.sources.scratch import stored

SHARD_BYTES = 2 << 20
BENCHMARK_BLOCK_BYTES = 8 << 20
_BYTES_PER_ITEM = 32
_MATCH_SCHEMA = f"""key {ROW_KEY_TYPE}, n_words long, longest_match long,
    spans array<struct<start: long, end: long>>, item_ids array<string>"""


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: float = 5
) -> DataFrame:
    """Report the overlap between each row of ``docs`` and the items (``item_id``, ``text``) of ``benchmark``.

    Words are compared after stripping ASCII punctuation and lowercasing A to Z. A match is at least
    ``window`` consecutive words of an item, or the whole item if it is shorter. Returns ``doc_id``,
    the row ``key``, ``n_words``, the matched ``spans`` (0-based word offsets), ``n_hit`` (matched word
    count), ``longest_match`` (in words), the sorted ``item_ids`` as strings, and ``contaminated``,
    which is true if the document has matches covering at least ``min_percent`` of its words.

    The benchmark is shipped to the tasks in blocks of about ``BENCHMARK_BLOCK_BYTES``, with one pass over
    the documents per block; spans from different blocks may overlap.

    Null and empty texts have no words and match nothing. Matches never cross document boundaries. Rows
    with duplicate or null ids each get a result. Item ids are deduplicated, and an item with a null id
    can match but is not listed. Other columns are ignored, and either table may be empty.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    texts = docs.select(row_key(), sanitized_text())
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitized_text()
    ).distinct()
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws("", "item_id", "text")) + _BYTES_PER_ITEM)
    ).first()[0]
    n_blocks = math.ceil((total_bytes or 1) / BENCHMARK_BLOCK_BYTES)

    def match_block(block: int) -> DataFrame:
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        ).toArrow()
        words = unpunctuated_words(block_items["text"].combine_chunks())
        search = partial(
            _search_shards,
            items=words,
            item_ids=block_items["item_id"].combine_chunks(),
            window=window,
        )
        return texts.mapInArrow(search, _MATCH_SCHEMA)

    matches = (
        match_block(0)
        if n_blocks == 1
        else _merge_passes([stored(match_block(i), "matches") for i in range(n_blocks)])
    )
    hit_positions = F.array_distinct(
        F.flatten(
            F.transform(
                "spans", lambda span: F.sequence(span["start"], span["end"] - 1)
            )
        )
    )
    return matches.select(
        "key.doc_id",
        "key",
        "n_words",
        "spans",
        F.size(hit_positions).cast("long").alias("n_hit"),
        "longest_match",
        F.sort_array(F.array_distinct(F.array_compact("item_ids"))).alias("item_ids"),
    ).withColumn(
        "contaminated",
        (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= min_percent * F.col("n_words")),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: float = 5
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`find_contamination` flags as contaminated, preserving all columns."""
    return exclude_documents(
        docs,
        find_contamination(docs, benchmark, window, min_percent).filter("contaminated"),
    )


def _merge_passes(passes: list[DataFrame]) -> DataFrame:
    """Merge the per-block results in ``passes`` into one row per input document."""
    return (
        reduce(DataFrame.union, passes)
        .groupBy("key", "n_words")
        .agg(
            F.max("longest_match").alias("longest_match"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("spans")))).alias(
                "spans"
            ),
            F.flatten(F.collect_set("item_ids")).alias("item_ids"),
            (F.count("*") / len(passes)).cast("int").alias("rows"),
        )
        .withColumn("rows", F.explode(F.sequence(F.lit(1), "rows")))
    )


def _search_shards(
    batches: Batches, items: TokenizedTexts, item_ids: pa.Array, window: int
) -> Batches:
    for shard in split_batches(batches, "text", SHARD_BYTES):
        words = unpunctuated_words(shard["text"])
        doc_indices = np.arange(shard.num_rows + 1)
        # Terminate each document with a unique sentinel that cannot occur in a benchmark item.
        symbols = np.insert(
            words.codes, words.offsets[1:], len(words.vocabulary) + doc_indices[:-1]
        )
        offsets = words.offsets + doc_indices
        position_to_doc = parent_indices(offsets)
        suffix_array = sort_by_doubling(symbols)
        query_symbols = (
            pc.index_in(items.vocabulary, words.vocabulary)
            .fill_null(-1)
            .to_numpy()[items.codes]
        )

        match_lengths = np.zeros(len(symbols), np.int64)
        pairs = [np.empty(0, np.int64)]
        for length, item, low, high, is_new in _iter_matches(
            symbols, suffix_array, query_symbols, items.offsets, window
        ):
            _, unique_indices = np.unique(low, return_index=True)
            match_lengths[
                suffix_array[concat_ranges(low[unique_indices], high[unique_indices])]
            ] = length
            item, low, high = np.unique(
                [item[is_new], low[is_new], high[is_new]], axis=1
            )
            pairs.append(
                position_to_doc[suffix_array[concat_ranges(low, high)]] << 32
                | np.repeat(item, high - low)
            )
        pairs = np.unique(np.concatenate(pairs))

        starts = np.flatnonzero(match_lengths)
        starts, ends = merge_spans(starts, starts + match_lengths[starts])
        doc_starts = offsets[position_to_doc[starts]]
        yield pa.record_batch(
            {
                "key": shard["key"],
                "n_words": np.diff(words.offsets),
                "longest_match": np.maximum.reduceat(match_lengths, offsets[:-1]),
                "spans": to_list_array(
                    np.searchsorted(starts, offsets),
                    to_struct_array(start=starts - doc_starts, end=ends - doc_starts),
                ),
                "item_ids": to_list_array(
                    np.searchsorted(pairs >> 32, doc_indices),
                    item_ids.take(pairs & 0xFFFFFFFF),
                ),
            }
        )


def _iter_matches(
    symbols: np.ndarray,
    suffix_array: np.ndarray,
    query_symbols: np.ndarray,
    item_offsets: np.ndarray,
    window: int,
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Search for all item suffixes at once, narrowing their ``suffix_array`` ranges word by word until none remain.

    For each length with qualifying matches, yields the length, the item indices, the lower and upper
    range bounds, and a mask of the matches that have just reached their minimum length.
    """
    item = parent_indices(item_offsets)
    item_end = item_offsets[item + 1]
    min_length = np.minimum(np.diff(item_offsets), window)[item]
    suffix = np.flatnonzero(np.arange(len(query_symbols)) + min_length <= item_end)
    low = np.zeros_like(suffix)
    high = np.full_like(suffix, len(suffix_array))
    for length in count(1):
        target = query_symbols[suffix + length - 1]
        low = _lower_bound(target, symbols[length - 1 :], suffix_array, low, high)
        high = _lower_bound(target + 1, symbols[length - 1 :], suffix_array, low, high)
        is_match = (low < high) & (min_length[suffix] <= length)
        if is_match.any():
            yield length, item[suffix[is_match]], low[is_match], high[
                is_match
            ], min_length[suffix[is_match]] == length
        can_extend = (low < high) & (suffix + length < item_end[suffix])
        if not can_extend.any():
            return
        suffix = suffix[can_extend]
        low = low[can_extend]
        high = high[can_extend]


def _lower_bound(
    target: np.ndarray,
    symbols: np.ndarray,
    suffix_array: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Binary search each range of ``suffix_array`` for the first index whose symbol is at least its ``target``."""
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        mid = (low[active] + high[active]) // 2
        is_below = symbols[suffix_array[mid]] < target[active]
        low[active[is_below]] = mid[is_below] + 1
        high[active[~is_below]] = mid[~is_below]
        active = active[low[active] < high[active]]
    return low
