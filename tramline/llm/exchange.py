"""Exchange clustering for the class bigram model of Brown et al. (1992).

The exchange algorithm (Kneser and Ney, 1993) moves one word at a time to the class that maximizes
the training likelihood. As in Uszkoreit and Brants (2008), bigram counts stay distributed, sharded
by word. In each sweep, every shard reassigns half of its words starting from the same class
counts, which are then recomputed. The only shared state is those counts and the class assignment
of each word ID, which takes one byte for up to 256 classes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tramline.llm.arrays import (
    sizes_to_offsets,
    pack,
    sizes_to_row_indices,
    run_starts,
    mix64,
    unpack,
)
from tramline.sources.scratch import materialize_with_shuffle_cleanup

PARTIAL_COUNTS_SCHEMA = (
    "shard long, side long, places binary, neighbours binary, counts binary"
)
_SIDE_COLUMNS = [
    [f"{side}_{field}" for field in ("sizes", "words", "n")]
    for side in ("after", "before")
]
_WORDS_PER_SHARD = 4096
_TOKENS_PER_SHARD = 1 << 19
_SHARDS_PER_FILE = 4
_PAIRS_PER_BATCH = 1 << 20
# Limits on a block of words reassigned together: word count and approximate fraction of all tokens.
_BLOCK_WORDS = 256
_BLOCK_FRACTION = 1 / 1024


def shard_count(num_words: int, num_tokens: int) -> int:
    """Choose the shard count from corpus size alone, so results are reproducible on any cluster."""
    if num_words >= 1 << 31:
        raise OverflowError(f"the numbers of {num_words} words do not fit 31 bits")
    return min(
        num_words,
        max(-(-num_words // _WORDS_PER_SHARD), num_tokens // _TOKENS_PER_SHARD),
    )


def compute_partial_counts(
    bigrams: Iterable[tuple[np.ndarray, np.ndarray]], shards: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate arrays of first and second word IDs into `PARTIAL_COUNTS_SCHEMA` rows."""
    arrays = (np.array(pair, np.uint32) for pair in bigrams)
    for buffer in arrays:
        while (
            buffer.shape[1] < _PAIRS_PER_BATCH
            and (next_array := next(arrays, None)) is not None
        ):
            buffer = np.hstack([buffer, next_array])
        pa.default_memory_pool().release_unused()
        yield _pieces(buffer[0], buffer[1], 0, shards)
        yield _pieces(buffer[1], buffer[0], 1, shards)


def cluster(
    partial_counts: DataFrame,
    num_words: int,
    shards: int,
    num_classes: int,
    sweeps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the class assignments and class bigram counts with the highest likelihood seen.

    `partial_counts` is the output of `compute_partial_counts`, with word IDs in [0, num_words).
    Word 0 is the text boundary token, and class 0 is reserved for it.
    """
    sc = partial_counts.sparkSession.sparkContext
    columns = ", ".join(f"{name} binary" for side in _SIDE_COLUMNS for name in side)
    num_partitions = max(shards // _SHARDS_PER_FILE, min(shards, sc.defaultParallelism))
    by_shard = partial_counts.repartition(num_partitions, "shard").groupBy("shard")
    packed_shards = materialize_with_shuffle_cleanup(
        by_shard.applyInArrow(_pack_shard, f"shard long, {columns}")
    )
    assignments = np.append(0, 1 + np.arange(num_words - 1) % (num_classes - 1))
    assignments = assignments.astype(np.min_scalar_type(num_classes - 1))
    assignments_bc = sc.broadcast(assignments)
    pairs = _count_class_pairs(packed_shards, shards, assignments_bc, num_classes)
    best = assignments, pairs
    for sweep in range(sweeps):
        run_sweep = partial(
            _exchange, shards=shards, shared=assignments_bc, pairs=pairs, sweep=sweep
        )
        updates = packed_shards.mapInArrow(
            run_sweep, "shard long, classes binary"
        ).collect()
        assignments = assignments.copy()
        for shard, shard_classes in updates:
            assignments[shard::shards] = np.frombuffer(shard_classes, assignments.dtype)
        assignments_bc.unpersist()
        assignments_bc = sc.broadcast(assignments)
        pairs = _count_class_pairs(packed_shards, shards, assignments_bc, num_classes)
        best = max(
            best, (assignments, pairs), key=lambda state: log_likelihood(state[1])
        )
    assignments_bc.unpersist()
    return best


def log_likelihood(pairs: np.ndarray) -> float:
    """Return the class-dependent term of the training log likelihood."""
    return _x_log_x(pairs).sum() - 2 * _x_log_x(pairs.sum(axis=1)).sum()


def insertion_gains(
    pairs: np.ndarray,
    successors: np.ndarray,
    predecessors: np.ndarray,
    self_count: float,
):
    """Return the `log_likelihood` gain, up to a constant, from inserting a word into each class.

    `pairs` excludes the word's own bigrams. `successors` and `predecessors` count its neighbours
    by class, and `self_count` is the number of times it follows itself.
    """
    baseline = _x_log_x(pairs)
    diagonal = pairs.diagonal()
    gains = (_x_log_x(pairs + successors) - baseline).sum(axis=1)
    gains += (_x_log_x(pairs + predecessors[:, None]) - baseline).sum(axis=0)
    # Correct the diagonal: each sum updated it separately, but it gains all three counts at once.
    gains += _x_log_x(diagonal + successors + predecessors + self_count) + _x_log_x(
        diagonal
    )
    gains -= _x_log_x(diagonal + successors) + _x_log_x(diagonal + predecessors)
    class_totals = pairs.sum(axis=1) + predecessors
    return gains - 2 * (
        _x_log_x(class_totals + successors.sum() + self_count) - _x_log_x(class_totals)
    )


def move_gains(
    pairs: np.ndarray,
    contexts: np.ndarray,
    self_counts: np.ndarray,
    old_classes: np.ndarray,
) -> np.ndarray:
    """Compute `insertion_gains` for many words, each removed independently from its old class.

    `contexts` holds neighbour counts indexed by word, side and class. Every word must have at
    least one neighbour. Both `contexts` and `pairs` include all of a word's bigrams.
    """
    indices = np.arange(len(old_classes))
    diagonal = pairs.diagonal()
    class_totals = pairs.sum(axis=1)
    word_counts = contexts[:, 0].sum(axis=1)
    other_contexts = contexts.copy()
    old_successors, old_predecessors = contexts[indices, :, old_classes].T - self_counts
    other_contexts[indices, :, old_classes] = 0
    successors = other_contexts[:, 0]
    predecessors = other_contexts[:, 1]
    # Most counts are zero or small, so evaluate each distinct count once per class and side.
    stacked_pairs = np.vstack([pairs.T, pairs])
    flat_contexts = other_contexts.reshape(len(old_classes), -1)
    word_idx, context_idx = np.nonzero(contexts.reshape(flat_contexts.shape))
    keys = (
        flat_contexts[word_idx, context_idx].astype(np.int64) * len(stacked_pairs)
        + context_idx
    )
    keys, inverse = np.unique(keys, return_inverse=True)
    deltas = _x_log_x_delta(
        stacked_pairs[keys % len(stacked_pairs)], keys[:, None] // len(stacked_pairs)
    )
    gains = np.add.reduceat(
        np.ascontiguousarray(deltas.T).take(inverse, 1), run_starts(word_idx), 1
    ).T
    row = pairs[old_classes] - successors
    column = pairs.T[old_classes] - predecessors
    gains += _x_log_x_delta(column, old_successors[:, None]) + _x_log_x_delta(
        row, old_predecessors[:, None]
    )
    gains += _x_log_x_delta(
        diagonal + successors, predecessors + self_counts[:, None]
    ) - _x_log_x_delta(diagonal, predecessors)
    gains -= 2 * _x_log_x_delta(class_totals, word_counts[:, None])
    intra_class = old_successors + old_predecessors + self_counts
    reinsertion_gains = (
        _x_log_x_delta(row, successors) + _x_log_x_delta(column, predecessors)
    ).sum(axis=1)
    gains[indices, old_classes] = (
        reinsertion_gains
        + _x_log_x_delta(diagonal[old_classes] - intra_class, intra_class)
        - 2 * _x_log_x_delta(class_totals[old_classes] - word_counts, word_counts)
    )
    return gains


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _x_log_x_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + increments) - _x_log_x(counts)


def _pieces(
    word_ids: np.ndarray, neighbours: np.ndarray, side: int, shards: int
) -> pa.RecordBatch:
    """Count bigrams into one row per shard. Side 0 holds successors and side 1 predecessors."""
    shard_size = int(word_ids.max(initial=0)) // shards + 1
    keys = (word_ids % shards * shard_size + word_ids // shards).astype(
        np.uint64
    ) << 32 | neighbours
    keys.sort()
    starts = run_starts(keys)
    keys, counts = keys[starts], np.diff(starts, append=len(keys)).astype(np.uint32)
    shard, word_idx = np.divmod((keys >> 32).astype(np.uint32), shard_size)
    starts = run_starts(shard)
    offsets = np.append(starts, len(keys))
    return pa.record_batch(
        {
            "shard": shard[starts].astype(np.int64),
            "side": np.full(len(starts), side),
            "places": pack(word_idx.astype(np.uint16), offsets),
            "neighbours": pack(keys.astype(np.uint32), offsets),
            "counts": pack(counts, offsets),
        }
    )


def _pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a shard's partial counts into one row, using the smallest count dtype that fits."""
    totals = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(_SIDE_COLUMNS)
    for batch in batches:
        # Buffer input until it is as large as the totals, so large totals are rarely re-sorted.
        buffer, min_bytes = [batch], sum(keys.nbytes for keys, _ in totals)
        while (
            sum(b.nbytes for b in buffer) < min_bytes
            and (next_batch := next(batches, None)) is not None
        ):
            buffer.append(next_batch)
        partial_counts = pa.Table.from_batches(buffer)
        row = {"shard": [batch["shard"][0].as_py()]}
        sides = partial_counts["side"].to_numpy()
        for side in np.unique(sides):
            side_rows, (keys, counts) = (
                partial_counts.filter(sides == side),
                totals[side],
            )
            word_idx = unpack(side_rows["places"], np.uint16)[0].astype(np.int64)
            keys = np.append(
                keys, word_idx << 32 | unpack(side_rows["neighbours"], np.uint32)[0]
            )
            counts = np.append(counts, unpack(side_rows["counts"], np.uint32)[0])
            order = keys.argsort(kind="stable")
            starts = run_starts(keys := keys[order])
            totals[side] = keys[starts], np.add.reduceat(counts[order], starts)
    for names, (keys, counts) in zip(_SIDE_COLUMNS, totals):
        downcast_counts = counts.astype(np.min_scalar_type(counts.max()))
        arrays = np.bincount(keys >> 32), keys.astype(np.uint32), downcast_counts
        row |= {name: [array.tobytes()] for name, array in zip(names, arrays)}
    yield pa.record_batch(row)


def _unpack_bigrams(
    batch: pa.RecordBatch, row: int, side: int
) -> tuple[np.ndarray, ...]:
    """Return one side of a shard's bigrams as (shard-local word indices, neighbour IDs, counts)."""
    sizes, neighbours, counts = (
        batch[name][row].as_buffer() for name in _SIDE_COLUMNS[side]
    )
    neighbours = np.frombuffer(neighbours, np.uint32)
    counts = np.frombuffer(counts, f"u{counts.size // len(neighbours)}")
    return sizes_to_row_indices(np.frombuffer(sizes, np.int64)), neighbours, counts


def _count_class_pairs(
    packed_shards: DataFrame, shards: int, shared: Broadcast, num_classes: int
):
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        assignments = shared.value
        pairs = np.zeros(num_classes * num_classes)
        for batch in batches:
            for row, shard in enumerate(batch["shard"].to_pylist()):
                word_idx, neighbours, counts = _unpack_bigrams(batch, row, 0)
                row_offsets = assignments[shard::shards].astype(np.int64) * num_classes
                pairs += np.bincount(
                    row_offsets[word_idx] + assignments.take(neighbours),
                    counts,
                    len(pairs),
                )
        yield pa.record_batch({"pairs": [pairs.tobytes()]})

    partial_counts = packed_shards.select("shard", *_SIDE_COLUMNS[0]).mapInArrow(
        count_partition, "pairs binary"
    )
    flat_counts, _ = unpack(partial_counts.toArrow()["pairs"], np.float64)
    return flat_counts.reshape(-1, num_classes, num_classes).sum(axis=0)


def _exchange(
    batches: Iterator[pa.RecordBatch],
    shards: int,
    shared: Broadcast,
    pairs: np.ndarray,
    sweep: int,
) -> Iterator[pa.RecordBatch]:
    """Run one exchange sweep and yield each shard's updated class assignments."""
    assignments = shared.value
    num_classes = len(pairs)
    for batch in batches:
        for row, shard in enumerate(batch["shard"].to_pylist()):
            word_ids = np.arange(shard, len(assignments), shards)
            contexts = np.zeros((len(word_ids), 2, num_classes))
            local_bigrams = []
            for side in range(2):
                word_idx, neighbours, counts = _unpack_bigrams(batch, row, side)
                flat_idx = word_idx * num_classes + assignments.take(neighbours)
                contexts[:, side] = np.bincount(
                    flat_idx, counts, len(word_ids) * num_classes
                ).reshape(-1, num_classes)
                neighbour_idx = neighbours // shards
                in_shard = np.flatnonzero(neighbour_idx * shards + shard == neighbours)
                side_bigrams = (
                    word_idx[in_shard],
                    np.full(len(in_shard), side),
                    neighbour_idx[in_shard],
                    counts[in_shard],
                )
                local_bigrams.append(np.array(side_bigrams, np.int64))
            parity = mix64(word_ids.view(np.uint64) + (sweep // 2 << 32)) % 2
            candidates = np.flatnonzero(
                (parity == sweep % 2) & (word_ids > 0) & contexts.any(axis=(1, 2))
            )
            classes = assignments[word_ids]
            _reassign_words(
                candidates, classes, pairs.copy(), contexts, np.hstack(local_bigrams)
            )
            yield pa.record_batch({"shard": [shard], "classes": [classes.tobytes()]})


def _reassign_words(
    candidates: np.ndarray,
    classes: np.ndarray,
    pairs: np.ndarray,
    contexts: np.ndarray,
    local_bigrams: np.ndarray,
) -> None:
    """Move each candidate to its best class, updating `classes`, `pairs` and `contexts` in place.

    Frequent words move individually. Rarer words barely affect the counts, so they move in blocks.
    `local_bigrams` holds the word index, side, neighbour index and count of intra-shard bigrams.
    """
    word_idx, side, neighbour_idx, counts = local_bigrams[:, local_bigrams[2].argsort()]
    self_counts = np.bincount(
        word_idx, counts * ((word_idx == neighbour_idx) & (side == 0)), len(classes)
    )
    cumulative_fractions = (
        sizes_to_offsets(contexts[candidates, 0].sum(axis=1).astype(np.int64))[:-1]
        / pairs.sum()
    )
    block_starts = run_starts(
        cumulative_fractions // _BLOCK_FRACTION
        + np.arange(len(candidates)) // _BLOCK_WORDS
    )
    for block in np.split(candidates, block_starts)[1:]:
        old_classes = classes.copy()
        gains = move_gains(
            pairs, contexts[block], self_counts[block], old_classes[block]
        )
        classes[block] = 1 + gains[:, 1:].argmax(axis=1)
        moved = block[classes[block] != old_classes[block]]
        membership_delta = np.zeros((len(pairs), len(moved)))
        membership_delta[classes[moved], np.arange(len(moved))] = 1
        membership_delta[old_classes[moved], np.arange(len(moved))] = -1
        # Update each bigram's first word before its second, so counts stay correct if both moved.
        pairs += membership_delta @ contexts[moved, 0]
        affected = slice(*np.searchsorted(neighbour_idx, [block[0], block[-1] + 1]))
        np.subtract.at(
            contexts,
            (word_idx[affected], side[affected], old_classes[neighbour_idx[affected]]),
            counts[affected],
        )
        np.add.at(
            contexts,
            (word_idx[affected], side[affected], classes[neighbour_idx[affected]]),
            counts[affected],
        )
        pairs += (membership_delta @ contexts[moved, 1]).T
