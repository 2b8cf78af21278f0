"""Exact substring deduplication of a corpus using suffix arrays.

A window is a substring of the minimum length that counts as a repeat. A suffix array of the whole corpus
would not fit on one machine, so windows are first partitioned so that identical ones are co-located:

1. A window's anchor (minimizer) is its fixed-length substring with the lowest hash. Identical windows have
   the same anchor at the same offset. Adjacent windows usually share an anchor and are grouped into a piece.
2. A piece with a unique anchor cannot contain a repeat. The remaining pieces are shuffled by anchor.
3. A suffix array is built for each shard of pieces and used to find the exact repeated windows.

If an anchor is too frequent for one shard, its pieces are split again with a longer anchor. This
separates pieces that differ, while identical pieces are recorded as repeats and deduplicated.
"""

from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routepulse.llm import arrays
from routepulse.llm.arrays import Batches
from routepulse.llm.corpus import ROW_KEY_TYPE, row_key
from routepulse.llm.suffix_sort import longest_common_prefixes, sort_by_lyndon_groups
from routepulse.operators.skew import with_duplicate_key_aggregates
from routepulse.sources.scratch import stored

CHUNK_BYTES = 1 << 16
SHARD_BYTES = 1 << 19
# Bytes per suffix array symbol. Symbols are aligned to anchors, so identical windows have the same alignment.
SYMBOL_BYTES = 32

_LOCATION_COLUMNS = ["key", "offset"]
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_PIECES_TYPE = "array<struct<anchor: long, start: long, windows: long, anchor_at: long, times: long>>"


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 400, max_pieces_per_anchor: int = 1_000
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once.

    All occurrences are removed, including overlapping ones and those within the same text. Each output row
    has ``doc_id``, the text's UTF-8 length ``n_bytes``, the maximal removed ``spans`` as byte offsets, and
    the remaining bytes in ``kept``, which may be cut mid-character. ``max_pieces_per_anchor`` limits how
    many pieces one anchor sends to a single task and does not affect the result.

    Null text is treated as empty. Repeats never cross document boundaries. Rows with duplicate or null ids
    each get a result, and the text of a duplicate row counts as a repeat. Other columns are ignored, and
    empty input produces empty output.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    texts = docs.select(
        row_key(), F.coalesce("text", F.lit("")).cast("binary").alias("data")
    )
    repeats = _find_repeats(
        _split_into_chunks(texts, min_bytes), min_bytes, max_pieces_per_anchor
    )
    spans = repeats.groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    schema = f"doc_id long, n_bytes long, spans {_SPANS_TYPE}, kept binary"
    return texts.join(stored(spans, "repeats"), "key", "left").mapInArrow(
        _remove_spans, schema
    )


def _split_into_chunks(texts: DataFrame, width: int) -> DataFrame:
    """Split texts into bounded chunks that overlap by ``width - 1`` bytes, so each window is in exactly one."""
    offsets = F.sequence(F.lit(0), F.length("data") - width, F.lit(CHUNK_BYTES))
    chunks = F.transform(
        offsets,
        lambda offset: _segment_struct(
            F.lit(0).cast("long"), offset, CHUNK_BYTES + width - 1
        ),
    )
    return texts.filter(F.length("data") >= width).select("key", F.inline(chunks))


def _segment_struct(
    base_offset: Column, start: Column, length: Column | int, *extra_fields: Column
) -> Column:
    data = F.substring("data", (start + 1).cast("int"), F.lit(length).cast("int"))
    return F.struct(
        (base_offset + start).alias("offset"), data.alias("data"), *extra_fields
    )


def _find_repeats(segments: DataFrame, width: int, max_pieces: int) -> DataFrame:
    """Return spans (``key``, ``start``, ``end``) that together cover all repeated windows in ``segments``."""
    span_dfs = []
    for anchor_bytes in sorted({(width + 2) // 3, width - width // 25, width}):
        schema = f"key {ROW_KEY_TYPE}, offset long, length int, digest binary, pieces {_PIECES_TYPE}"
        extract_metadata = partial(
            _extract_piece_metadata, width=width, anchor_bytes=anchor_bytes
        )
        piece_metadata = stored(
            _with_digest(segments).mapInArrow(extract_metadata, schema), "outlines"
        )
        pieces = stored(
            _find_shared_pieces(segments, piece_metadata, width, max_pieces), "pieces"
        )
        shards = (
            pieces.filter(~F.col("crowded"))
            .repartition("anchor")
            .sortWithinPartitions("anchor")
        )
        shard_spans = shards.mapInArrow(
            partial(_search_shards, width=width),
            f"key {ROW_KEY_TYPE}, start long, end long",
        )
        span_dfs += [
            shard_spans,
            _find_duplicate_segments(piece_metadata),
            _find_periodic_runs(piece_metadata, width),
        ]
        segments = pieces.filter("crowded").select(*_LOCATION_COLUMNS, "data")
        if segments.isEmpty():
            break
    else:
        # The final anchor spans the whole window, so each remaining segment is a single window.
        span_dfs.append(_find_duplicate_segments(_with_digest(segments)))
    return reduce(DataFrame.union, span_dfs)


def _with_digest(segments: DataFrame) -> DataFrame:
    return segments.withColumns(
        {"length": F.length("data"), "digest": F.unhex(F.sha2("data", 256))}
    )


def _find_duplicate_segments(hashed_segments: DataFrame) -> DataFrame:
    duplicates = with_duplicate_key_aggregates(
        hashed_segments, ["digest"], F.struct(*_LOCATION_COLUMNS)
    )
    return duplicates.select("key", "offset", F.col("offset") + F.col("length"))


def _find_periodic_runs(piece_metadata: DataFrame, width: int) -> DataFrame:
    runs = (
        piece_metadata.filter(F.array_max("pieces.times") > 1)
        .select(*_LOCATION_COLUMNS, F.inline("pieces"))
        .filter("times > 1")
    )
    start = F.col("offset") + F.col("start")
    return runs.select(
        "key", start, start + F.col("times") * F.col("windows") + (width - 1)
    )


def _find_shared_pieces(
    segments: DataFrame, piece_metadata: DataFrame, width: int, max_pieces: int
) -> DataFrame:
    """Deduplicate identical segments, then return the pieces with a non-unique anchor along with their bytes."""
    first_segment = F.min_by(
        F.struct(*_LOCATION_COLUMNS, "pieces"), F.struct(*_LOCATION_COLUMNS)
    ).alias("first")
    pieces = (
        piece_metadata.groupBy("digest")
        .agg(first_segment)
        .select("first.key", "first.offset", F.inline("first.pieces"))
    )
    shared_pieces = (
        with_duplicate_key_aggregates(
            pieces,
            ["anchor"],
            F.struct(*_LOCATION_COLUMNS),
            crowded=F.count("*") > max_pieces,
        )
        .groupBy(*_LOCATION_COLUMNS)
        .agg(
            F.collect_list(
                F.struct("start", "windows", "anchor", "anchor_at", "crowded")
            ).alias("pieces")
        )
    )

    def with_bytes(piece: Column) -> Column:
        extra_fields = (
            piece[name].alias(name) for name in ("anchor", "anchor_at", "crowded")
        )
        return _segment_struct(
            F.col("offset"),
            piece["start"],
            piece["windows"] + (width - 1),
            *extra_fields,
        )

    # Materialize the piece list first to release the anchor shuffles before the segment bytes are shuffled.
    source_segments = segments.dropDuplicates(_LOCATION_COLUMNS).join(
        stored(shared_pieces, "wanted-pieces"), _LOCATION_COLUMNS
    )
    return source_segments.select("key", F.inline(F.transform("pieces", with_bytes)))


def _sliding_reduce(
    combine: Callable, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Reduce each sliding window of ``window_size`` values with ``combine``, doubling the covered length per pass."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def _extract_piece_metadata(batches: Batches, width: int, anchor_bytes: int) -> Batches:
    """Replace each segment's bytes with its list of pieces, run-length encoded with the count in ``times``."""
    position_mask = np.uint64(0xFFFFFFFF)
    for batch in arrays.split_batches(batches, "data", 2 * CHUNK_BYTES):
        data, offsets = arrays.flatten_bytes(batch["data"])
        hashes = _sliding_reduce(
            arrays.chain_hashes, data.astype(np.uint64), anchor_bytes
        )
        packed_keys = hashes << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
        minimizers = _sliding_reduce(np.minimum, packed_keys, width - anchor_bytes + 1)

        is_piece_start = arrays.change_mask(minimizers)
        is_piece_start[offsets[:-1]] = True
        starts = np.flatnonzero(is_piece_start)
        segment_idx = np.searchsorted(offsets, starts, "right") - 1
        stops = np.minimum(
            np.append(starts[1:], len(minimizers)), offsets[segment_idx + 1] - width + 1
        )
        starts, stops, segment_idx = (
            column[starts < stops] for column in (starts, stops, segment_idx)
        )
        anchor_positions = (minimizers[starts] & position_mask).astype(np.int64)

        is_run_start = arrays.change_mask(hashes[anchor_positions], segment_idx)
        text, ends = data.tobytes(), stops + width - 1
        for i in np.flatnonzero(~is_run_start):
            is_run_start[i] = (
                text[starts[i] : ends[i]] != text[starts[i - 1] : ends[i - 1]]
            )
        run_starts = np.flatnonzero(is_run_start)
        pieces = arrays.to_struct_array(
            anchor=hashes[anchor_positions[run_starts]].view(np.int64),
            start=(starts - offsets[segment_idx])[run_starts],
            windows=(stops - starts)[run_starts],
            anchor_at=(anchor_positions - starts)[run_starts],
            times=np.diff(run_starts, append=len(starts)),
        )
        piece_lists = arrays.to_list_array(
            np.searchsorted(starts[run_starts], offsets), pieces
        )
        yield batch.drop_columns("data").append_column("pieces", piece_lists)


def _search_shards(batches: Batches, width: int) -> Batches:
    symbol_bytes = min(SYMBOL_BYTES, width)
    for shard in arrays.align_batches_by_key(
        arrays.split_batches(batches, "data", SHARD_BYTES), "anchor"
    ):
        data, offsets = arrays.flatten_bytes(shard["data"])
        lengths = np.diff(offsets)
        padding = -shard["anchor_at"].to_numpy() % symbol_bytes
        padded_offsets = symbol_bytes * arrays.lengths_to_offsets(
            (padding + lengths) // symbol_bytes + 1
        )
        piece_starts = padded_offsets[:-1] + padding
        text = np.zeros(padded_offsets[-1], np.uint8)
        is_window_start = np.zeros(padded_offsets[-1], bool)
        text[arrays.concat_ranges(piece_starts, piece_starts + lengths)] = data
        is_window_start[
            arrays.concat_ranges(piece_starts, piece_starts + lengths - width + 1)
        ] = True

        is_repeated = _mark_repeated_windows(text, is_window_start, width, symbol_bytes)
        starts, stops = (
            np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        piece_idx = np.searchsorted(piece_starts, starts, "right") - 1
        shift = shard["offset"].to_numpy()[piece_idx] - piece_starts[piece_idx]
        spans = {"start": starts + shift, "end": stops + shift + width - 1}
        yield pa.record_batch({"key": shard["key"].take(piece_idx), **spans})


def _mark_repeated_windows(
    text: np.ndarray, is_window_start: np.ndarray, width: int, symbol_bytes: int
) -> np.ndarray:
    """Flag windows that match another window with the same offset from a symbol boundary.

    The suffix array sorts the symbol-aligned suffixes. A stable sort by the preceding byte then orders
    the suffixes that start one byte earlier, and so on. Identical windows are adjacent in each ordering.
    """
    positions, lcp_bytes = _sort_suffixes(text, symbol_bytes)
    is_candidate = np.maximum(lcp_bytes, np.roll(lcp_bytes, -1)) > width - symbol_bytes
    positions = positions[is_candidate]
    lcp_bytes = lcp_bytes[is_candidate]
    rank = np.arange(len(positions))
    prefix_group = np.zeros(len(positions), np.int64)
    is_repeated = np.zeros(len(text), bool)
    for prefix_len in range(symbol_bytes):
        window_idx = np.flatnonzero(is_window_start[positions] & (positions >= 0))
        suffix_group = np.cumsum(lcp_bytes < width - prefix_len)[rank[window_idx]]
        matches_previous = ~arrays.change_mask(prefix_group[window_idx], suffix_group)
        is_repeated[
            positions[window_idx[matches_previous | np.roll(matches_previous, -1)]]
        ] = True

        sort_idx = np.argsort(text[positions - 1], kind="stable")
        positions = positions[sort_idx] - 1
        rank = rank[sort_idx]
        prefix_group = np.cumsum(
            arrays.change_mask(text[positions], prefix_group[sort_idx])
        )
    return is_repeated


def _sort_suffixes(
    text: np.ndarray, symbol_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and longest common prefix (LCP) array of the symbol-aligned suffixes, in bytes."""
    _, symbols = np.unique(text.view(f"S{symbol_bytes}"), return_inverse=True)
    suffix_array = sort_by_lyndon_groups(symbols)
    lcp_symbols = longest_common_prefixes(symbols, suffix_array)
    lcp_bytes = lcp_symbols * symbol_bytes
    blocks = text.reshape(-1, symbol_bytes)
    mismatch_idx = 1 + np.flatnonzero(
        suffix_array[:-1] + lcp_symbols[1:] < len(symbols)
    )
    previous, current = (
        blocks[suffix_array[rank] + lcp_symbols[mismatch_idx]]
        for rank in (mismatch_idx - 1, mismatch_idx)
    )
    lcp_bytes[mismatch_idx] += (previous != current).argmax(axis=1)
    return suffix_array * symbol_bytes, lcp_bytes


def _remove_spans(batches: Batches) -> Batches:
    for batch in arrays.split_batches(batches, "data", SHARD_BYTES):
        kept_bytes, spans = batch["data"].to_pylist(), [[]] * batch.num_rows
        for row in np.flatnonzero(batch["spans"].is_valid()):
            span_bounds = (
                field.to_numpy() for field in batch["spans"][row].values.flatten()
            )
            starts, ends = (
                bounds.tolist() for bounds in arrays.merge_spans(*span_bounds)
            )
            spans[row] = list(zip(starts, ends))
            kept_bytes[row] = b"".join(
                kept_bytes[row][start:stop]
                for start, stop in zip([0, *ends], [*starts, None])
            )
        yield pa.record_batch(
            {
                "doc_id": batch["key"].field("doc_id"),
                "n_bytes": pc.binary_length(batch["data"]).cast(pa.int64()),
                "spans": pa.array(
                    spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
                ),
                "kept": pa.array(kept_bytes, pa.binary()),
            }
        )
