"""Count how many of a document's hashed keys also occur under another owner.

A corpus has about as many such keys as words, and nearly all are unique. One Spark row per key
would be many times larger than the text, so keys are shuffled to hash buckets as packed arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tramline.llm.arrays import MEGABYTE, chunks, pack, run_starts, unpack
from tramline.operators.sizing import get_shuffle_partitions

KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_KEYS_PER_BUCKET = 500_000
_HOT_KEY_THRESHOLD = 8
_MOST_HOLDERS = 1 << 16


def count_shared_keys(
    df: DataFrame, column: str, keys_of: KeyExtractor, total_keys: int
) -> DataFrame:
    """Return `doc_id` and the `shared` key count for rows that share a key with another `owner`.

    `keys_of` maps a chunk of `column` to well-mixed 64-bit keys and their row indices, and
    `total_keys` is the estimated number of keys. The count is an upper bound intended for
    filtering. It can overcount because keys are compared only by bucket plus 31 bits, and because
    a key is assumed shared if it occurs in more than 8 rows of one chunk or 65,536 rows overall.

    A key that is hot within a chunk is sent to its bucket once and its other occurrences are
    salted. Buckets are also read incrementally, so task memory does not grow with key frequency.
    """
    buckets = max(2 * get_shuffle_partitions(df), total_keys // _KEYS_PER_BUCKET)
    # Sort so that chunking and bucket assignment are deterministic across task retries.
    packed = (
        df.select("doc_id", "owner", column)
        .sortWithinPartitions("doc_id")
        .mapInArrow(
            partial(_partition_keys, column=column, keys_of=keys_of, buckets=buckets),
            "bucket long, tags binary, doc_ids binary, owners binary",
        )
    )
    shared = packed.groupBy("bucket").applyInArrow(
        _find_docs_with_shared_keys, "doc_id long"
    )
    return shared.groupBy("doc_id").agg(count("*").alias("shared"))


def _partition_keys(
    batches: Iterator[pa.RecordBatch], column: str, keys_of: KeyExtractor, buckets: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, column, 4 * MEGABYTE):
        keys, row_idx = keys_of(chunk[column])
        sorted_keys = np.sort(keys)
        hot_keys = np.unique(
            sorted_keys[_HOT_KEY_THRESHOLD:][
                sorted_keys[_HOT_KEY_THRESHOLD:] == sorted_keys[:-_HOT_KEY_THRESHOLD]
            ]
        )
        is_hot = pc.is_in(pa.array(keys), pa.array(hot_keys)).to_numpy(
            zero_copy_only=False
        )
        tags = keys.astype(np.uint32) << 1 | is_hot
        hot_idx = np.flatnonzero(is_hot)
        salted_idx = np.delete(hot_idx, np.unique(keys[hot_idx], return_index=True)[1])
        bucket = (keys >> 32).view(np.int64)
        bucket[salted_idx] += salted_idx
        bucket %= buckets
        order = _order(bucket)
        bucket, row_idx = bucket[order], row_idx[order]
        starts = run_starts(bucket)
        offsets = np.append(starts, len(bucket))
        yield pa.record_batch(
            {
                "bucket": bucket[starts],
                "tags": pack(tags[order], offsets),
                "doc_ids": pack(chunk["doc_id"].to_numpy()[row_idx], offsets),
                "owners": pack(chunk["owner"].to_numpy()[row_idx], offsets),
            }
        )


def _find_docs_with_shared_keys(
    bucket: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Stream a bucket and yield a `doc_id` per shared entry, buffering only unshared entries."""
    shared_keys = tags = np.zeros(0, np.uint32)
    doc_ids = owners = np.zeros(0, np.int64)
    is_shared = np.zeros(0, bool)
    for table in _coalesce_batches(bucket):
        shared_keys = np.union1d(shared_keys, tags[is_shared] >> 1)
        new_tags, _ = unpack(table["tags"], np.uint32)
        tags = np.append(
            tags[~is_shared], new_tags | np.isin(new_tags >> 1, shared_keys)
        )
        doc_ids = np.append(doc_ids[~is_shared], unpack(table["doc_ids"], np.int64)[0])
        owners = np.append(owners[~is_shared], unpack(table["owners"], np.int64)[0])
        is_shared = _has_shared_key(tags, owners)
        yield pa.record_batch({"doc_id": doc_ids[is_shared]})


def _coalesce_batches(bucket: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine batches up to twice the expected bucket size, so most buckets fit in one table."""
    batches, n_entries = [], 0
    for batch in bucket:
        batches.append(batch)
        n_entries += len(unpack(batch["tags"], np.uint32)[0])
        if n_entries >= 2 * _KEYS_PER_BUCKET:
            yield pa.Table.from_batches(batches)
            batches, n_entries = [], 0
    if n_entries:
        yield pa.Table.from_batches(batches)


def _has_shared_key(tags: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Flag entries whose key has multiple owners, the hot-key bit set, or too many occurrences."""
    order = _order(tags)
    tags, owners = tags[order], owners[order]
    is_same_key = np.append(False, tags[1:] >> 1 == tags[:-1] >> 1)
    implies_shared = (tags & 1 == 1) | is_same_key & (owners != np.roll(owners, 1))
    key_ids = np.cumsum(~is_same_key)
    is_shared = np.bincount(key_ids) > _MOST_HOLDERS
    is_shared[key_ids[implies_shared]] = True
    mask = np.zeros(len(order), bool)
    mask[order[is_shared[key_ids]]] = True
    return mask


def _order(values: np.ndarray) -> np.ndarray:
    """Return a stable argsort of 32-bit values, using the much faster `np.sort`."""
    packed = values.astype(np.uint64) << 32 | np.arange(len(values), dtype=np.uint64)
    return (np.sort(packed) & 0xFFFFFFFF).view(np.int64)
