"""Exchange clustering: reassign words between classes to improve the likelihood of a class bigram model.

The gain of a move follows Martin, Liermann and Ney, "Algorithms for bigram and trigram word
clustering" (1998). As in Uszkoreit and Brants (2008), each task evaluates moves for its own words against
class counts that are fixed for the pass, and only a subset of words may move in each pass.

The clustered items are units, with IDs starting at 0. Unit 0 marks text boundaries and is the only member
of class 0. Every task holds the full class assignment: one byte per unit, for up to 256 classes.
"""

from collections.abc import Iterable
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from routepulse.llm.arrays import (
    Batches,
    change_mask,
    to_list_array,
    pack_numbers,
    to_struct_array,
)
from routepulse.sources.scratch import stored

# Units are assigned to blocks round-robin to spread out frequent units. Each key packs the block, the side
# (0 for successors, 1 for predecessors), the unit's index in the block and, in the low 32 bits, the neighbour ID.
BIGRAMS_SCHEMA = "block long, keys binary, counts binary"
_ADJACENCY_TYPE = (
    "struct<sizes: binary, neighbours: binary, counts: binary, count_bytes: long>"
)
_BLOCKS_SCHEMA = f"block long, after {_ADJACENCY_TYPE}, before {_ADJACENCY_TYPE}"
_BLOCK_UNITS = 256
_BUFFERED_PAIRS = 1 << 21


def count_unit_bigrams(sequences: Iterable[np.ndarray], n_units: int) -> Batches:
    """Yield bigram counts for ``sequences`` as ``BIGRAMS_SCHEMA`` rows. A block may span several rows."""

    def encode_keys(
        unit_ids: np.ndarray, side: int, neighbours: np.ndarray
    ) -> np.ndarray:
        local_idx, block = np.divmod(unit_ids, _n_blocks(n_units))
        return ((2 * block + side) * _BLOCK_UNITS + local_idx).astype(
            np.int64
        ) << 32 | neighbours

    def aggregate_keys(key_arrays: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(key_arrays), return_counts=True)
        block = keys // (2 * _BLOCK_UNITS << 32)
        offsets = np.append(np.flatnonzero(change_mask(block)), len(block))
        keys = pack_numbers(offsets, keys)
        counts = pack_numbers(offsets, counts)
        return pa.record_batch(
            {"block": block[offsets[:-1]], "keys": keys, "counts": counts}
        )

    buffer = []
    for units in sequences:
        buffer += [
            encode_keys(units[:-1], 0, units[1:]),
            encode_keys(units[1:], 1, units[:-1]),
        ]
        if sum(map(len, buffer)) >= _BUFFERED_PAIRS:
            yield aggregate_keys(buffer)
            buffer = []
    if buffer:
        yield aggregate_keys(buffer)


def cluster_units(
    bigrams: DataFrame, initial_classes: np.ndarray, n_classes: int, n_passes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run exchange clustering and return the highest-likelihood class assignment and its transition counts."""
    by_block = bigrams.repartition("block").sortWithinPartitions("block")
    merged = stored(
        by_block.mapInArrow(_merge_block_rows, _BLOCKS_SCHEMA), "neighbours"
    )

    def compute_transitions(classes: np.ndarray) -> np.ndarray:
        count_fn = partial(_count_transitions, classes=classes, n_classes=n_classes)
        partial_counts = (
            merged.drop("before")
            .mapInArrow(count_fn, "cells array<long>")
            .toArrow()["cells"]
        )
        return (
            partial_counts.combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, n_classes, n_classes)
            .sum(axis=0)
        )

    classes = initial_classes.astype(np.min_scalar_type(n_classes - 1))
    transitions = compute_transitions(classes)
    best = (classes, transitions)
    unsampled = np.ones(len(classes), bool)
    for pass_idx in range(n_passes):
        # The final pass includes any units not yet sampled, so each is evaluated at least once.
        may_move = (np.random.default_rng(pass_idx).random(len(classes)) < 0.6) | (
            unsampled & (pass_idx == n_passes - 1)
        )
        may_move[0] = False
        unsampled &= ~may_move
        find_moves = partial(
            _find_best_moves,
            classes=classes,
            transitions=transitions,
            may_move=may_move,
        )
        moves = merged.mapInArrow(find_moves, "unit int, class int").toArrow()
        if moves.num_rows:
            classes = classes.copy()
            classes[moves["unit"].to_numpy()] = moves["class"].to_numpy()
            transitions = compute_transitions(classes)
            best = max(
                best,
                (classes, transitions),
                key=lambda candidate: log_likelihood(candidate[1]),
            )
    return best


def log_likelihood(transitions: np.ndarray) -> float:
    """Return the class-dependent part of the corpus log likelihood."""
    return _n_log_n(transitions).sum() - 2 * _n_log_n(transitions.sum(axis=1)).sum()


def exchange_gains(
    transitions: np.ndarray,
    source_class: int | np.ndarray,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_loops: int | np.ndarray,
) -> np.ndarray:
    """Return the log likelihood, up to a constant, after moving a unit from ``source_class`` to each class.

    ``outgoing`` and ``incoming`` count its successors and predecessors by class, excluding ``self_loops``.
    For batched input with one row per unit, return one row per unit, evaluating each move independently.
    """
    shape, transitions = outgoing.shape, transitions.astype(np.float64)
    (source_class, self_loops), (outgoing, incoming) = np.atleast_1d(
        source_class, self_loops
    ), np.atleast_2d(outgoing, incoming)
    source_idx = (np.arange(len(source_class)), source_class)
    unit_counts = outgoing.sum(axis=1) + self_loops
    # Removing a unit changes only the row and column of its source class.
    row = transitions[source_class] - outgoing
    column = transitions.T[source_class] - incoming
    diagonal, class_counts = (
        np.tile(counts, (len(source_class), 1))
        for counts in (transitions.diagonal(), transitions.sum(axis=1))
    )
    row[source_idx] = column[source_idx] = diagonal[source_idx] = (
        row[source_idx] - incoming[source_idx] - self_loops
    )
    class_counts[source_idx] -= unit_counts
    return (
        _adjacency_gains(transitions.T, source_class, outgoing, row, column)
        + _adjacency_gains(transitions, source_class, incoming, column, row)
        + (
            _n_log_n_delta(diagonal + outgoing, incoming + self_loops[:, None])
            - _n_log_n_delta(diagonal, incoming)
        )
        - 2 * _n_log_n_delta(class_counts, unit_counts[:, None])
    ).reshape(shape)


def _adjacency_gains(
    matrix: np.ndarray,
    source_class: np.ndarray,
    counts: np.ndarray,
    source_column: np.ndarray,
    source_row: np.ndarray,
) -> np.ndarray:
    """Return the gain per unit and target class from one side's neighbours, given their ``counts`` by class.

    Neighbours in class ``c`` add to ``matrix[c]``, and those in the unit's source class add to ``source_row``.
    If the unit stays in its source class, they add to ``source_column``.
    """
    n_classes = len(matrix)
    source_idx = (np.arange(len(source_class)), source_class)
    gains = _n_log_n_delta(source_row, counts[source_idx][:, None])
    unit_idx, other_class = np.nonzero(
        (counts > 0) & (np.arange(n_classes) != source_class[:, None])
    )
    # Most units share a few small counts, so compute each distinct (count, class) pair only once.
    pairs, inverse = np.unique(
        counts[unit_idx, other_class].astype(np.int64) * n_classes + other_class,
        return_inverse=True,
    )
    deltas = _n_log_n_delta(matrix[pairs % n_classes], pairs[:, None] // n_classes)
    group_starts = np.flatnonzero(change_mask(unit_idx))
    gains[unit_idx[group_starts]] += np.add.reduceat(deltas[inverse], group_starts)
    gains[source_idx] = _n_log_n_delta(source_column, counts).sum(axis=1)
    return gains


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _n_log_n_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    return _n_log_n(counts + increments) - _n_log_n(counts)


def _n_blocks(n_units: int) -> int:
    return -(-n_units // _BLOCK_UNITS)


def _sum_counts_by_key(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys)
    group_starts = np.flatnonzero(change_mask(keys[order]))
    return keys[order[group_starts]], np.add.reduceat(counts[order], group_starts)


def _rows(batches: Batches) -> Iterable[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0]
        for batch in batches
        for i in range(batch.num_rows)
    )


def _merge_block_rows(batches: Batches) -> Batches:
    """Merge partial counts from rows sorted by block, keeping only one block's totals and a buffer in memory."""
    for block, rows in groupby(_rows(batches), lambda row: row["block"]):
        partial_counts, n_buffered = [], 0
        for row in rows:
            partial_counts.append(
                (
                    np.frombuffer(row["keys"], np.int64),
                    np.frombuffer(row["counts"], np.int64),
                )
            )
            n_buffered += len(partial_counts[-1][0])
            if n_buffered >= _BUFFERED_PAIRS:
                partial_counts = [_sum_counts_by_key(partial_counts)]
                n_buffered = 0
        keys, counts = _sum_counts_by_key(partial_counts)
        split = np.searchsorted(keys, (2 * block + 1) * _BLOCK_UNITS << 32)
        outgoing = _encode_adjacency(keys[:split], counts[:split])
        incoming = _encode_adjacency(keys[split:], counts[split:])
        yield pa.record_batch({"block": [block], "after": outgoing, "before": incoming})


def _encode_adjacency(keys: np.ndarray, counts: np.ndarray) -> pa.StructArray:
    """Encode the adjacency lists for one side of a block compactly, since every pass rereads them."""
    counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
    return to_struct_array(
        sizes=[np.bincount((keys >> 32) % _BLOCK_UNITS).tobytes()],
        neighbours=[keys.astype(np.int32).tobytes()],
        counts=[counts.tobytes()],
        count_bytes=[counts.itemsize],
    )


def _decode_adjacency(adjacency: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode one side of a block into parallel arrays of block-local unit indices, neighbour IDs and counts."""
    sizes = np.frombuffer(adjacency["sizes"], np.int64)
    counts = np.frombuffer(adjacency["counts"], f"u{adjacency['count_bytes']}")
    return (
        np.repeat(np.arange(len(sizes)), sizes),
        np.frombuffer(adjacency["neighbours"], np.int32),
        counts,
    )


def _count_transitions(
    batches: Batches, classes: np.ndarray, n_classes: int
) -> Batches:
    flat_counts = np.zeros(n_classes**2, np.int64)
    for row in _rows(batches):
        local_idx, neighbours, counts = _decode_adjacency(row["after"])
        row_offsets = (
            classes[row["block"] :: _n_blocks(len(classes))].astype(np.int64)
            * n_classes
        )
        np.add.at(
            flat_counts,
            row_offsets[local_idx] + classes.take(neighbours),
            counts.astype(np.int64),
        )
    yield pa.record_batch({"cells": to_list_array([0, len(flat_counts)], flat_counts)})


def _find_best_moves(
    batches: Batches, classes: np.ndarray, transitions: np.ndarray, may_move: np.ndarray
) -> Batches:
    n_classes = len(transitions)

    def count_neighbours(
        adjacency: dict, unit_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        local_idx, neighbours, counts = _decode_adjacency(adjacency)
        is_self_loop = neighbours == unit_ids[local_idx]
        flat_idx = local_idx * n_classes + classes.take(neighbours)
        by_class = np.bincount(
            flat_idx, counts * ~is_self_loop, len(unit_ids) * n_classes
        ).reshape(-1, n_classes)
        return by_class, np.bincount(
            local_idx[is_self_loop], counts[is_self_loop], len(unit_ids)
        )

    for row in _rows(batches):
        unit_ids = np.arange(row["block"], len(classes), _n_blocks(len(classes)))
        (outgoing, self_loops), (incoming, _) = count_neighbours(
            row["after"], unit_ids
        ), count_neighbours(row["before"], unit_ids)
        candidates = np.flatnonzero(may_move[unit_ids])
        source_class = classes[unit_ids[candidates]]
        gains = exchange_gains(
            transitions,
            source_class,
            outgoing[candidates],
            incoming[candidates],
            self_loops[candidates],
        )
        best_class = 1 + gains[:, 1:].argmax(axis=1)
        improves = (
            gains[:, 1:].max(axis=1)
            > gains[np.arange(len(candidates)), source_class] + 1e-6
        )
        yield pa.record_batch(
            {
                "unit": unit_ids[candidates[improves]].astype(np.int32),
                "class": best_class[improves].astype(np.int32),
            }
        )
