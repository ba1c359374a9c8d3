"""Elias-Fano encoding of n sorted integers up to u, using about 2 + log2(u / n) bits each.

The low bits of each value are packed contiguously. For the high bits, value i sets bit
`(value >> low_bits) + i` of a bit vector, so decoding it is a select query for the i-th set bit.
The position of every 256th set bit is sampled to limit each select to a short scan (Vigna, 2013).
"""

from __future__ import annotations

import struct

import numpy as np

# Header fields: value count, bit vector length, low bits per value.
_HEADER_FORMAT = "<IIB"
_BLOCK_SIZE = 256


class EliasFano:
    """A read-only sequence backed by the output of `encode`. Trailing bytes are ignored."""

    def __init__(self, data: bytes | memoryview) -> None:
        self._count, self._high_bits, self._low_bits = struct.unpack_from(
            _HEADER_FORMAT, data
        )
        num_blocks = -(-self._count // _BLOCK_SIZE)
        low_bytes = -(-self._count * self._low_bits // 8)
        section_ends = np.cumsum(
            [
                struct.calcsize(_HEADER_FORMAT),
                4 * num_blocks,
                low_bytes,
                -(-self._high_bits // 8),
            ]
        )
        _, samples, self._lows, self._highs, _ = np.split(
            np.frombuffer(data, np.uint8), section_ends
        )
        self._samples = samples.view("<u4")
        self.nbytes = int(section_ends[-1])

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        """Encode a non-decreasing sequence of up to a billion unsigned 64-bit integers."""
        values, count = np.asarray(values, np.uint64), len(values)
        if (values[1:] < values[:-1]).any():
            raise ValueError("the numbers must not decrease")
        if not count:
            return struct.pack(_HEADER_FORMAT, 0, 0, 0)
        low_bits = max((int(values[-1]) // count).bit_length() - 1, 0)
        lows = values[:, None] >> np.arange(low_bits, dtype=np.uint64) & 1
        set_positions = (values >> low_bits).astype(np.int64) + np.arange(count)
        highs = np.zeros(set_positions[-1] + 1, bool)
        highs[set_positions] = True
        packed = (
            np.packbits(bits.astype(bool), bitorder="little") for bits in (lows, highs)
        )
        header = struct.pack(_HEADER_FORMAT, count, len(highs), low_bits)
        return b"".join([header, set_positions[::_BLOCK_SIZE].astype("<u4"), *packed])

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: int) -> int:
        if not 0 <= index < self._count:
            raise IndexError(index)
        return int(self.select(index, index + 1)[0])

    def select(self, start: int, stop: int) -> np.ndarray:
        """Return the values at indices [start, stop), decoding only the blocks containing them."""
        if start >= stop:
            return np.zeros(0, np.uint64)
        next_block = (stop - 1) // _BLOCK_SIZE + 1
        start_bit = int(self._samples[start // _BLOCK_SIZE])
        end_bit = (
            int(self._samples[next_block])
            if next_block < len(self._samples)
            else self._high_bits
        )
        set_positions = np.flatnonzero(_unpack_bits(self._highs, start_bit, end_bit))[
            start % _BLOCK_SIZE :
        ][: stop - start]
        highs = (start_bit + set_positions - np.arange(start, stop)).astype(np.uint64)
        lows = _unpack_bits(self._lows, start * self._low_bits, stop * self._low_bits)
        weights = np.uint64(1) << np.arange(self._low_bits, dtype=np.uint64)
        return (
            highs << self._low_bits
            | lows.reshape(stop - start, self._low_bits) @ weights
        )


def _unpack_bits(packed: np.ndarray, start_bit: int, end_bit: int) -> np.ndarray:
    bits = np.unpackbits(packed[start_bit // 8 : -(-end_bit // 8)], bitorder="little")
    return bits[start_bit % 8 :][: end_bit - start_bit]
