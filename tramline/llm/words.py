"""Vectorized word tokenization and hashing that avoids creating a Python object per word.

Words are delimited by spaces and the control characters from tab to carriage return.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tramline.llm.arrays import mix64, unpack

_PACKED_SPACES = int.from_bytes(b" " * 8)
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32
_NGRAM_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class TokenizedTexts:
    """Word offsets for a chunk of texts.

    Word i is `data[starts[i]:ends[i]]`, and `bounds[t]` is the index of the first word of text t.
    """

    def __init__(self, texts: pa.Array) -> None:
        space_terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()), b"", b" "
        )
        self.data, self.text_starts = unpack(space_terminated, np.uint8)
        self.blank = (self.data == ord(" ")) | (self.data - np.uint8(ord("\t")) < 5)
        boundaries = np.flatnonzero(np.diff(self.blank, prepend=True))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, processing eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts

        def read_lane(word_idx: np.ndarray | slice, offset: int) -> np.ndarray:
            # Words contain no spaces, so after XOR with spaces a zero byte marks the word's end.
            lanes = uint64_windows[self.starts[word_idx] + offset] ^ _PACKED_SPACES
            return lanes & _PREFIX_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]

        hashes = mix64(read_lane(slice(None), 0))
        remaining_idx = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            hashes[remaining_idx] = mix64(
                hashes[remaining_idx] ^ read_lane(remaining_idx, offset)
            )
            remaining_idx = remaining_idx[lengths[remaining_idx] > offset + 8]
        for i in remaining_idx:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes


def hash_ngrams(hashes: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Hash every n-gram of `size` words, including those that span text boundaries."""
    num_ngrams = max(len(hashes) - size + 1, 0)
    if seed:
        hashes = mix64(hashes + seed)
    ngram_hashes = hashes[:num_ngrams].copy()
    for offset in range(1, size):
        ngram_hashes *= _NGRAM_HASH_MULTIPLIER
        ngram_hashes += hashes[offset : offset + num_ngrams]
    return mix64(ngram_hashes)
