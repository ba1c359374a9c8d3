"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006) for sets of word shingles.

Sets with a high Jaccard similarity have similar sizes and differ in few elements. For each size
band, element hashes are split into partitions, and each partition into `cells`. A signature hashes
a set's projection onto a subset of a partition's cells, and all subsets that omit `tolerance` cells
are enumerated. Two sets therefore share a signature in every partition where they differ by at
most `tolerance` elements, and there are too many partitions for similar sets to mismatch in all.

Three refinements reduce false positives while preserving this guarantee:

- Empty projections, which unrelated sets would share, produce no signature. A partition can then
  mismatch with as many differences as it has non-empty cells, if that is less than `tolerance + 1`.
- Partitions are added until similar sets must share `required` signatures rather than just one,
  which is more than a line of boilerplate can produce.
- The rare set that occupies too few cells gets fallback signatures common to all such sets.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tramline.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    sizes_to_row_indices,
    mix64,
)
from tramline.llm.words import TokenizedTexts, hash_ngrams

_SMALLEST_BAND = 16
_DIFFERENCES_PER_REQUIRED_SIGNATURE = 11


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the count per text.

    Texts are ASCII-lowercased. A text with fewer than `shingle_words` words has one shingle, or
    none if it has no words.
    """
    words = TokenizedTexts(pc.ascii_lower(texts))
    padded = np.insert(
        words.hashes(), np.repeat(words.bounds[1:], shingle_words - 1), 0
    )
    sizes = np.maximum(words.counts - shingle_words + 1, np.minimum(words.counts, 1))
    starts = words.bounds[:-1] + (shingle_words - 1) * np.arange(len(sizes))
    shingles = hash_ngrams(padded, shingle_words)[concat_ranges(starts, sizes)]
    offsets = sizes_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    duplicates_before = np.searchsorted(np.flatnonzero(~is_first), offsets)
    return shingles[is_first[:-1]], np.diff(offsets - duplicates_before)


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for a Jaccard `threshold`. Size bands are bounded by powers of two."""

    threshold: Fraction
    cells: int = 3
    tolerance: int = 1

    def required(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of signatures a set of each size shares with any similar set."""
        band = _size_band(sizes)
        return 1 + self._differences(band, band) // _DIFFERENCES_PER_REQUIRED_SIGNATURE

    def signatures(
        self, elements: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return signatures and their set indices for the output of `shingle_sets`, in set order.

        A pair is matched in the band of its larger set, so a set near a band's upper bound also
        gets signatures for the next band.
        """
        max_match_sizes = sizes * self.threshold.denominator // self.threshold.numerator
        signatures = [np.zeros(0, np.uint64)]
        set_indices = [np.zeros(0, np.int64)]
        band, is_active = _size_band(sizes), sizes > 0
        while is_active.any():
            match_sizes = np.minimum(max_match_sizes, band)[is_active]
            active_elements = elements[np.repeat(is_active, sizes)]
            for band_signatures, indices in self._in_band(
                active_elements, sizes[is_active], band[is_active], match_sizes
            ):
                signatures.append(band_signatures)
                set_indices.append(np.flatnonzero(is_active)[indices])
            is_active = is_active & (max_match_sizes > band)
            band = 2 * band
        set_indices = np.concatenate(set_indices)
        order = np.argsort(set_indices, kind="stable")
        return np.concatenate(signatures)[order], set_indices[order]

    def _in_band(
        self,
        elements: np.ndarray,
        sizes: np.ndarray,
        band: np.ndarray,
        match_sizes: np.ndarray,
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        required = self.required(band)
        mismatch_cost = self.tolerance + 1
        margin = mismatch_cost * (required - 1)
        target_cost = self._differences(band, band) + margin + 1
        n_partitions = np.ceil(
            1.05 * target_cost / mismatch_cost + np.sqrt(target_cost)
        ).astype(np.int64)
        partition_offsets = sizes_to_offsets(n_partitions)
        set_indices = sizes_to_row_indices(n_partitions)

        cell_indices = (elements >> 32).view(np.int64) * np.repeat(
            n_partitions * self.cells, sizes
        ) >> 32
        cell_indices += np.repeat(partition_offsets[:-1] * self.cells, sizes)
        cell_hashes = np.zeros(partition_offsets[-1] * self.cells, np.uint64)
        np.add.at(cell_hashes, cell_indices, elements)
        cell_hashes = cell_hashes.reshape(-1, self.cells).T.copy()

        # A partition needs signatures only if a similar set could mismatch in all earlier ones.
        cumulative_cost = sizes_to_offsets(
            np.minimum(np.count_nonzero(cell_hashes, axis=0), mismatch_cost)
        )
        cost_limit = (
            cumulative_cost[partition_offsets[:-1]]
            + self._differences(sizes, match_sizes)
            + margin
        )
        in_prefix = cumulative_cost[:-1] <= cost_limit[set_indices]
        cell_hashes = cell_hashes[:, in_prefix]
        set_indices = set_indices[in_prefix]
        salt, signatures = mix64(band.view(np.uint64)), []
        for subset_index, subset in enumerate(
            combinations(cell_hashes, self.cells - self.tolerance)
        ):
            projection = sum(subset)
            non_empty = np.flatnonzero(projection)
            indices = set_indices[non_empty]
            signatures.append(
                (mix64(projection[non_empty] + salt[indices] + subset_index), indices)
            )

        fallback_counts = required * (
            cumulative_cost[partition_offsets[1:]] <= cost_limit
        )
        ordinals = concat_ranges(np.zeros_like(fallback_counts), fallback_counts)
        sparse_indices = sizes_to_row_indices(fallback_counts)
        return [
            *signatures,
            (mix64(salt[sparse_indices] + ordinals.view(np.uint64)), sparse_indices),
        ]

    def _differences(
        self, left_sizes: np.ndarray, right_sizes: np.ndarray
    ) -> np.ndarray:
        """Return the maximum Hamming distance between two similar sets of the given sizes."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            (left_sizes + right_sizes)
            * (denominator - numerator)
            // (denominator + numerator)
        )


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Round each size up to a power of two, with a minimum of `_SMALLEST_BAND`."""
    return np.int64(1) << np.frexp(np.maximum(sizes, _SMALLEST_BAND) - 1)[1]
