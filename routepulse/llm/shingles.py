"""Word shingle sets, represented as sorted arrays of 64-bit hashes."""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routepulse.llm.arrays import (
    Batches,
    chain_hashes,
    change_mask,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    split_batches,
)
from routepulse.llm.corpus import keep_most_frequent
from routepulse.llm.words import spaced_words, hash_words
from routepulse.sources.scratch import stored

MAX_COMMON_SHINGLES = 2_000_000
_SLICE_BYTES = 4 << 20


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingle hashes. A shorter, non-empty text yields one shingle."""
    words = spaced_words(texts)
    lengths = np.diff(words.offsets)
    # Zero-pad each text so that one with fewer than ``width`` words still forms a full shingle.
    word_hashes = np.insert(
        hash_words(words.vocabulary)[words.codes],
        np.repeat(words.offsets[1:], width),
        0,
    )
    shingles = word_hashes
    for step in range(1, width):
        shingles = chain_hashes(shingles[:-1], word_hashes[step:])
    starts = lengths_to_offsets(lengths + width)[:-1]
    stops = starts + np.maximum(lengths - width + 1, lengths > 0)
    sorted_shingles = (
        np.sort(shingles[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    )
    return [hashes[change_mask(hashes)] for hashes in sorted_shingles]


def to_bitsets(shingle_sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return one bitset per set and the set sizes. Only shingles that occur in multiple sets are assigned a bit."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    codes, _ = pd.factorize(np.concatenate(shingle_sets))
    is_shared = np.bincount(codes) > 1
    row_idx = parent_indices(lengths_to_offsets(sizes))[is_shared[codes]]
    bit_idx = np.cumsum(is_shared)[codes[is_shared[codes]]]
    bitsets = np.zeros((len(shingle_sets), is_shared.sum() // 64 + 1), np.uint64)
    np.add.at(
        bitsets,
        (row_idx, bit_idx // 64),
        np.uint64(1) << (bit_idx % 64).astype(np.uint64),
    )
    return bitsets, sizes


def build_rare_prefixes(
    texts: DataFrame, width: int, min_percent: int, common_above: int
) -> DataFrame:
    """Return a ``prefix`` of rare shingles and a ``mostly_common`` flag for the ``text`` of each ``row``.

    Two texts with a Jaccard similarity of at least ``min_percent`` either share a prefix shingle or are
    both ``mostly_common``. This is prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): under any global
    shingle ordering, prefixes longer than the allowed difference between two similar sets must overlap.
    Here, shingles that occur in more than ``common_above`` texts are ordered last.
    """
    texts = stored(texts, "crowd")
    counts = texts.mapInArrow(
        partial(_count_shingles, width=width), "shingle long, count long"
    )
    counts = (
        counts.groupBy("shingle")
        .agg(F.sum("count").alias("count"))
        .where(F.col("count") > common_above)
    )
    common = (
        keep_most_frequent(stored(counts, "common-shingles"), MAX_COMMON_SHINGLES)
        .toArrow()["shingle"]
        .to_numpy()
    )
    extract_prefixes = partial(
        _extract_prefixes, common=pd.Index(common), width=width, min_percent=min_percent
    )
    return stored(
        texts.mapInArrow(
            extract_prefixes, "row long, prefix array<long>, mostly_common boolean"
        ),
        "prefixes",
    )


def _count_shingles(batches: Batches, width: int) -> Batches:
    for batch in split_batches(batches, "text", _SLICE_BYTES):
        shingles, counts = np.unique(
            np.concatenate(build_shingle_sets(batch["text"], width)), return_counts=True
        )
        yield pa.record_batch({"shingle": shingles.view(np.int64), "count": counts})


def _extract_prefixes(
    batches: Batches, common: pd.Index, width: int, min_percent: int
) -> Batches:
    for batch in split_batches(batches, "text", _SLICE_BYTES):
        shingle_sets = build_shingle_sets(batch["text"], width)
        sizes, shingles = np.array(
            [len(shingles) for shingles in shingle_sets]
        ), np.concatenate(shingle_sets).view(np.int64)
        rare_idx = np.flatnonzero(common.get_indexer(shingles) < 0)
        rare_offsets = np.searchsorted(rare_idx, lengths_to_offsets(sizes))
        required_lengths = sizes * (100 - min_percent) // 100 + 1
        prefix_lengths = np.minimum(required_lengths, np.diff(rare_offsets))
        prefix = to_list_array(
            lengths_to_offsets(prefix_lengths),
            shingles[
                rare_idx[
                    concat_ranges(rare_offsets[:-1], rare_offsets[:-1] + prefix_lengths)
                ]
            ],
        )
        yield pa.record_batch(
            {
                "row": batch["row"],
                "prefix": prefix,
                "mostly_common": prefix_lengths < required_lengths,
            }
        )
