"""Packing of documents into training sequences with the minimum bin slack heuristic.

Each sequence takes the longest remaining piece, then the multiset of remaining lengths that comes
closest to filling it (Gupta and Ho, 1999; Fleszar and Hindi, 2002). That multiset is found by
subset-sum dynamic programming on an integer bitset and recovered by backtracking.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, octet_length, pmod, rpad, xxhash64

from tramline.llm.arrays import MEGABYTE, pack, unpack
from tramline.llm.documents import select_texts
from tramline.llm.tokens import Encoder

_BYTES_PER_DOCUMENT = 64


def pack_documents(
    documents: DataFrame,
    encoder: Encoder,
    capacity: int = 4096,
    max_slack: float = 0.01,
    pool_bytes: int = 4 * MEGABYTE,
) -> DataFrame:
    """Tokenize documents and pack each token into exactly one sequence of at most `capacity`.

    An oversized document is split into full sequences and one remainder. Other documents are
    split only if no combination of whole pieces keeps a sequence's unused fraction within
    `max_slack`, as when many documents share a length that packs poorly. Set `max_slack` to 1 to
    disable these splits.

    Returns one row per piece: `doc_id`, its `start` and `length` within the document's
    `doc_tokens` tokens, `sequence_id`, its `offset` in the sequence, and the token `ids` as
    little-endian uint32. A null or empty text encodes to just the end token. Document ids are
    handled as in `deduplicate_by_id`.

    Documents are hash-partitioned by id into pools of about `pool_bytes` of text, which are packed
    independently; only a pool's last sequence can be underfilled. `sequence_id` is the pool number
    times 2^32 plus a counter. The result does not depend on input order or partitioning.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be at least 1, not {capacity}")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, doc_offsets in encoder.encode(batches):
            yield pa.record_batch(
                {"doc_id": doc_ids, "ids": pack(token_ids, doc_offsets)}
            )

    pack_pool = partial(_pack_pool, encoder.dtype, capacity, int(max_slack * capacity))
    texts = select_texts(documents)
    total_bytes = (
        texts.agg(F.sum(octet_length("text") + _BYTES_PER_DOCUMENT)).first()[0] or 0
    )
    return (
        texts.mapInArrow(encode, "doc_id long, ids binary")
        .withColumn(
            "pool", pmod(xxhash64("doc_id"), lit(1 + total_bytes // pool_bytes))
        )
        .groupBy("pool")
        .applyInArrow(
            lambda pool: pack_pool(pool),
            "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
            " ids binary",
        )
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with `ids` padded to `capacity` and piece `lengths` in order."""
    sorted_pieces = expr(
        "sort_array(collect_list(struct(offset, length, ids))) AS pieces"
    )
    token_ids = expr(
        "aggregate(pieces, binary(''), (ids, piece) -> concat(ids, piece.ids))"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            rpad(token_ids, 4 * capacity, lit(pad_id.to_bytes(4, "little"))).alias(
                "ids"
            ),
            col("pieces.length").alias("lengths"),
        )
    )


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], target: int
) -> Counter[int]:
    """Return the multiset of lengths with the largest sum that does not exceed `target`.

    `length_counts` holds (length, count) pairs in order of preference. Bit s of `reachable` is set
    if the sum s is achievable. Binary splitting divides each count into multiplicities of 1, 2, 4
    and so on, which can be combined to form any smaller count.
    """
    reachable, mask, steps = 1, (2 << target) - 1, []
    for length, count in length_counts:
        count = min(count, target // length)
        multiplicity = 1
        while count:
            steps.append((length, multiplicity, reachable))
            reachable = (reachable | reachable << length * multiplicity) & mask
            count -= multiplicity
            multiplicity = min(2 * multiplicity, count)
        if reachable >> target:
            break
    selected = Counter()
    total = reachable.bit_length() - 1
    for length, multiplicity, prev_reachable in reversed(steps):
        if not total:
            break
        if not prev_reachable >> total & 1:
            selected[length] += multiplicity
            total -= length * multiplicity
    return selected


class _PendingPieces:
    """Pieces waiting to be packed, keyed by length and stored as (document index, start)."""

    def __init__(self) -> None:
        self.lengths: list[int] = []
        self._pieces: dict[int, list[tuple[int, int]]] = {}

    def put(self, doc_index: int, start: int, length: int) -> None:
        if not self._pieces.setdefault(length, []):
            insort(self.lengths, length)
        self._pieces[length].append((doc_index, start))

    def take(self, length: int) -> tuple[int, int, int]:
        if len(self._pieces[length]) == 1:
            del self.lengths[bisect_left(self.lengths, length)]
        return *self._pieces[length].pop(), length

    def up_to(self, max_length: int) -> Iterator[tuple[int, int]]:
        """Yield (length, count) pairs up to `max_length`, longest first.

        This order saves the short pieces for gaps that are hard to fill.
        """
        for length in reversed(self.lengths[: bisect_right(self.lengths, max_length)]):
            yield length, len(self._pieces[length])


def fill_sequences(
    sizes: Iterable[int], capacity: int, slack: int
) -> Iterator[list[tuple[int, int, int]]]:
    """Pack documents of the given sizes into sequences of (document index, start, length)."""
    pending = _PendingPieces()
    for doc_index, size in enumerate(sizes):
        remainder = size % capacity
        yield from (
            [(doc_index, start, capacity)]
            for start in range(0, size - remainder, capacity)
        )
        if remainder:
            pending.put(doc_index, size - remainder, remainder)
    while pending.lengths:
        free_space = capacity - pending.lengths[-1]
        sequence = [pending.take(pending.lengths[-1])]
        for length in solve_subset_sum(
            pending.up_to(free_space), free_space
        ).elements():
            sequence.append(pending.take(length))
            free_space -= length
        if free_space > slack and pending.lengths:
            doc_index, start, length = pending.take(pending.lengths[-1])
            sequence.append((doc_index, start, free_space))
            pending.put(doc_index, start + free_space, length - free_space)
        yield sequence


def _pack_pool(dtype: np.dtype, capacity: int, slack: int, pool: pa.Table) -> pa.Table:
    pool = pool.sort_by("doc_id")
    token_ids, doc_offsets = unpack(pool["ids"], dtype)
    sizes, pieces = np.diff(doc_offsets), []
    sequences = fill_sequences(sizes.tolist(), capacity, slack)
    for sequence_id, sequence in enumerate(sequences, pool["pool"][0].as_py() << 32):
        offset = 0
        for doc_index, start, length in sequence:
            pieces.append((doc_index, start, length, sequence_id, offset))
            offset += length
    doc_index, start, length, sequence_id, offset = np.array(sorted(pieces)).T
    return pa.table(
        {
            "doc_id": pool["doc_id"].take(doc_index),
            "start": start,
            "length": length,
            "doc_tokens": sizes[doc_index],
            "sequence_id": sequence_id,
            "offset": offset,
            "ids": pack(
                token_ids.astype("<u4"),
                np.append(doc_offsets[doc_index] + start, len(token_ids)),
            ),
        }
    )
