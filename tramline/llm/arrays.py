"""Ragged arrays within a task, stored as one flat NumPy array plus row `offsets`."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MEGABYTE = 1 << 20
_BYTES_PER_ROW = 64


def chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = 2 * MEGABYTE
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `limit` bytes of `column`.

    This bounds a task's memory by the limit plus its longest row.
    """
    for batch in batches:
        values = batch[column]
        if pa.types.is_nested(values.type):
            sizes = (
                pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64)
                * 8
            )
        else:
            sizes = pc.binary_length(values).fill_null(0).to_numpy()
        starts = run_starts(sizes_to_offsets(sizes + _BYTES_PER_ROW)[:-1] // limit)
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)


def release_memory() -> None:
    """Return freed memory to the OS, since a reused worker would otherwise retain it.

    Arrow has its own memory pool. NumPy and others use the C heap, which only glibc can trim.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def sizes_to_row_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row's values as raw bytes in a binary column, which Spark moves without parsing."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def unpack(column: pa.Array | pa.ChunkedArray, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row offsets of a binary or string column without nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an array column from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a numeric array column without nulls into its values and their row indices."""
    return column.flatten().to_numpy(), sizes_to_row_indices(
        column.value_lengths().to_numpy()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values
