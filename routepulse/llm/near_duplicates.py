"""Near-duplicate detection with MinHash and locality-sensitive hashing (LSH).

1. Compute a MinHash signature from each text's set of word shingles, and deduplicate identical sets.
2. Bucket texts by LSH band and add edges between those in a bucket whose signatures are similar
   enough. The connected components are clusters of candidate duplicates.
3. Verify edges within each cluster on the full shingle sets. Their connected components are the result.

Boilerplate creates oversized buckets of non-duplicates, where comparing all pairs would take
quadratic time. Texts with enough distinctive words are rebucketed by their rare shingles instead
(prefix filtering), which loses no edges.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routepulse.llm.arrays import (
    Batches,
    chain_hashes,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    split_batches,
)
from routepulse.llm.corpus import doc_id, sanitized_text
from routepulse.llm.group_links import SimilarityPredicate, build_spanning_edges
from routepulse.llm.shingles import to_bitsets, build_rare_prefixes, build_shingle_sets
from routepulse.llm.star_components import find_connected_components
from routepulse.operators.skew import with_duplicate_key_aggregates, lookup_join
from routepulse.sources.scratch import stored

_SLICE_BYTES = 1 << 19
_SKETCH_SCHEMA = (
    "node long, n_shingles long, digest binary, signature binary, buckets array<long>"
)


@dataclass(frozen=True)
class MinHash:
    """MinHash settings. Texts match if their Jaccard similarity is at least ``min_percent``.

    Similarity is computed on shingles of ``shingle_words`` words. Given enough ``hashes``, LSH banding and
    the signature check each have a false negative probability of at most ``miss_chance`` for a pair exactly
    at the threshold. It drops steeply for more similar pairs.
    """

    min_percent: int = 80
    shingle_words: int = 5
    hashes: int = 256
    miss_chance: float = 1e-5
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.min_percent <= 100
            or self.shingle_words < 1
            or not 1 <= self.hashes <= 1_000
        ):
            raise ValueError(
                "min_percent must be from 1 to 100, shingle_words positive and hashes from 1 to 1000"
            )

    @property
    def band_width(self) -> int:
        """The largest number of hashes per band that keeps the false negative rate within ``miss_chance``."""
        widths = range(1, self.hashes + 1)
        miss_rates = (
            (1 - (self.min_percent / 100) ** width) ** (self.hashes // width)
            for width in widths
        )
        return max(
            (
                width
                for width, rate in zip(widths, miss_rates)
                if rate <= self.miss_chance
            ),
            default=1,
        )

    @property
    def min_agreements(self) -> int:
        """The highest threshold on matching signature values that meets ``miss_chance``, from the binomial CDF."""
        n, p = self.hashes, self.min_percent / 100
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(probability <= self.miss_chance for probability in cdf)


def find_near_duplicates(
    docs: DataFrame, method: MinHash = MinHash(), block_rows: int = 256
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (its component's smallest id) and ``kept``.

    Texts are split on ASCII whitespace and A-Z is lowercased. A text shorter than one shingle forms a
    single shingle. Shingles are compared by 64-bit hash. ``block_rows`` controls how large buckets and
    clusters are split across tasks and does not affect the result.

    Null texts and texts without words match nothing. Rows with the same id each get an output row and
    belong to one component. A row with a null id matches nothing, has no component and is kept.
    Other columns are ignored. Empty input gives empty output.
    """
    texts = docs.select(doc_id().alias("node"), sanitized_text())
    sketches = stored(
        texts.mapInArrow(partial(_compute_sketches, method=method), _SKETCH_SCHEMA),
        "sketches",
    )
    valid_sketches = sketches.filter(
        F.col("node").isNotNull() & (F.col("n_shingles") > 0)
    )
    exact_edges = with_duplicate_key_aggregates(
        valid_sketches, ["digest"], "node", original=F.min("node")
    ).select("node", "original")

    buckets = _find_candidate_buckets(
        valid_sketches, texts, method, crowd_size=2 * block_rows
    )
    compare_signatures = partial(
        _compare_signatures, min_agreements=method.min_agreements
    )
    clusters = find_connected_components(
        build_spanning_edges(buckets, compare_signatures, block_rows)
    )
    roots = clusters.select("component", "component").distinct()
    candidates = (
        clusters.union(roots).join(texts, "node").toDF("node", "group", "payload")
    )
    verified_edges = build_spanning_edges(
        candidates, partial(_compare_shingles, method=method), block_rows
    )

    component = F.coalesce("component", "node")
    return sketches.join(
        find_connected_components(verified_edges.union(exact_edges)), "node", "left"
    ).select(
        F.col("node").alias("doc_id"),
        "n_shingles",
        component.alias("component_id"),
        F.col("component").isNull().alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_near_duplicates` keeps, with all their columns.

    Rows are also deduplicated on id and text. That step only shuffles rows with duplicate ids.
    """
    ids = (
        find_near_duplicates(docs, method)
        .groupBy("doc_id", "kept")
        .agg((F.count("*") > 1).alias("shared"))
    )
    ids = stored(ids.filter("shared or not kept"), "duplicates")
    rows = docs.select(F.struct("*").alias("row"), doc_id())
    unique_id_rows = lookup_join(
        rows, ids.filter("shared").select("doc_id"), ["doc_id"], "left_anti", "row.text"
    )
    duplicate_id_rows = lookup_join(
        rows, ids.filter("kept").select("doc_id"), ["doc_id"], "left_semi", "row.text"
    )
    kept_unique_rows = unique_id_rows.join(ids.select("doc_id"), "doc_id", "left_anti")
    return kept_unique_rows.select("row.*").union(
        duplicate_id_rows.select("row.*").dropDuplicates(["doc_id", "text"])
    )


def _find_candidate_buckets(
    sketches: DataFrame, texts: DataFrame, method: MinHash, crowd_size: int
) -> DataFrame:
    """Return the members of buckets with multiple distinct shingle sets, with their signatures as the payload."""
    first_sketch = F.min_by(F.struct("node", "signature", "buckets"), "node").alias(
        "first"
    )
    deduped = (
        sketches.groupBy("digest")
        .agg(first_sketch)
        .select("first.*", F.monotonically_increasing_id().alias("row"))
    )
    deduped = stored(deduped, "originals")
    banded = deduped.select("row", F.explode("buckets").alias("group"))
    candidates = stored(
        with_duplicate_key_aggregates(
            banded, ["group"], "row", crowded=F.count("*") > crowd_size
        ),
        "buckets",
    )

    if not candidates.filter("crowded").isEmpty():
        skewed_rows = deduped.join(
            candidates.filter("crowded").select("row").distinct(), "row"
        ).join(texts, "node")
        prefixes = build_rare_prefixes(
            skewed_rows.select("row", "text"),
            method.shingle_words,
            method.min_percent,
            crowd_size,
        )
        by_prefix = with_duplicate_key_aggregates(
            prefixes.select("row", F.explode("prefix").alias("group")), ["group"], "row"
        )
        fallback_rows = candidates.filter("crowded").join(
            prefixes.filter("mostly_common"), "row", "left_semi"
        )
        candidates = (
            candidates.filter("not crowded")
            .unionByName(fallback_rows)
            .drop("crowded")
            .unionByName(by_prefix)
        )
    return candidates.join(deduped, "row").select(
        "group", "node", F.col("signature").alias("payload")
    )


def _compute_sketches(batches: Batches, method: MinHash) -> Batches:
    """Compute each text's shingle count, shingle set digest, MinHash signature and LSH buckets.

    Each hash is the upper half of the 64-bit value a * x + b for 32-bit x, a strongly universal family.
    """
    coefficients = np.random.default_rng(method.seed).integers(
        1 << 64, size=(method.hashes, 2), dtype=np.uint64
    )
    width = method.band_width
    n_bands = method.hashes // width
    for batch in split_batches(batches, "text", _SLICE_BYTES):
        shingle_sets = build_shingle_sets(batch["text"], method.shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        keys = np.concatenate(shingle_sets) >> np.uint64(32)
        nonempty_rows = np.flatnonzero(sizes)
        starts = lengths_to_offsets(sizes)[nonempty_rows]
        values = np.empty_like(keys)
        minhashes = np.zeros((method.hashes, batch.num_rows), np.uint64)
        for minhash_row, (factor, addend) in zip(minhashes, coefficients):
            np.add(np.multiply(keys, factor, out=values), addend, out=values)
            minhash_row[nonempty_rows] = np.minimum.reduceat(
                values, starts
            ) >> np.uint64(32)

        buckets = np.tile(
            np.arange(1, n_bands + 1, dtype=np.uint64)[:, None], batch.num_rows
        )
        for offset in range(width):
            buckets = chain_hashes(buckets, minhashes[offset : n_bands * width : width])
        yield pa.record_batch(
            {
                "node": batch["node"],
                "n_shingles": sizes,
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                # The low byte of each MinHash value is enough to count matches; collisions only raise the count.
                "signature": [
                    signature.tobytes() for signature in minhashes.astype(np.uint8).T
                ],
                "buckets": to_list_array(
                    np.arange(batch.num_rows + 1) * n_bands,
                    buckets.T.ravel().view(np.int64),
                ),
            }
        )


def _compare_signatures(
    payloads: pa.Array, tiles: list[slice], min_agreements: int
) -> Iterator[SimilarityPredicate]:
    def is_similar(signatures: np.ndarray, row: int, others: np.ndarray) -> np.ndarray:
        return (signatures[others] == signatures[row]).sum(
            axis=1, dtype=np.int16
        ) >= min_agreements

    signature_matrix = flatten_bytes(payloads)[0].reshape(len(payloads), -1)
    return (partial(is_similar, signature_matrix[tile]) for tile in tiles)


def _compare_shingles(
    texts: pa.Array, tiles: list[slice], method: MinHash
) -> Iterator[SimilarityPredicate]:
    def is_similar(
        bitsets: np.ndarray, sizes: np.ndarray, row: int, others: np.ndarray
    ) -> np.ndarray:
        overlap = np.bitwise_count(bitsets[others] & bitsets[row]).sum(
            axis=1, dtype=np.int64
        )
        return (overlap > 0) & (
            100 * overlap >= method.min_percent * (sizes[row] + sizes[others] - overlap)
        )

    shingle_sets = build_shingle_sets(texts, method.shingle_words)
    return (partial(is_similar, *to_bitsets(shingle_sets[tile])) for tile in tiles)
