"""Cosine similarity between two bounded blocks of vectors, computed inside a task.

A vector is either an array of numbers or a sparse struct of `size`, `indices` and `values`.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Compare scores at six decimals so that floating-point noise does not affect the ranking.
SCORE_DECIMALS = 6
_MAX_SCORES_PER_BATCH = 2_000_000

# Per level: its vectors, and their row indices grouped into one cell per next-level vector.
LeaderTree = list[tuple[np.ndarray, list[np.ndarray]]]


def to_normalized_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert non-null, non-zero vectors of equal size to a matrix with L2-normalized rows."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if pa.types.is_struct(vectors.type):
        sizes, indices, values = vectors.flatten()
        rows = np.repeat(np.arange(len(vectors)), indices.value_lengths().to_numpy())
        matrix = np.zeros((len(vectors), sizes[0].as_py()))
        matrix[rows, indices.flatten().to_numpy()] = values.flatten().to_numpy()
    else:
        matrix = (
            vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
        )
    matrix /= np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]
    return matrix


def iter_top_k_pairs(
    queries: np.ndarray,
    items: np.ndarray,
    k: int,
    filters: Sequence[tuple] = (),
    above: float | None = None,
    refused: Sequence[tuple] = (),
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield query indices, item indices and scores for each query's top `k` items, best first.

    Ties are broken by the lower item index. Each entry of `filters` is a pair of arrays (query
    codes, item codes): an item qualifies if the codes match or the query's code is negative.
    `above` is an optional exclusive lower bound on the score. Each entry of `refused` is an
    exclusion filter: (query indices, the code excluded for each, item codes).
    """
    num_items = len(items)
    k = min(k, num_items)
    batch_size = max(1, _MAX_SCORES_PER_BATCH // num_items)
    for start in range(0, len(queries), batch_size):
        scores = queries[start : start + batch_size] @ items.T
        sort_keys = (
            np.arange(num_items)
            - np.floor(scores * 10**SCORE_DECIMALS + 0.5) * num_items
        )
        if above is not None:
            sort_keys[scores <= above] = np.inf
        for query_codes, item_codes in filters:
            codes = query_codes[start : start + batch_size, None]
            sort_keys[(codes >= 0) & (codes != item_codes)] = np.inf
        for query_indices, codes, item_codes in refused:
            in_batch = (query_indices >= start) & (query_indices < start + batch_size)
            if in_batch.any():
                excluded = np.zeros((len(scores), item_codes.max() + 1), bool)
                excluded[query_indices[in_batch] - start, codes[in_batch]] = True
                sort_keys[excluded[:, item_codes]] = np.inf
        rows = np.arange(len(scores))[:, None]
        top_k = np.argpartition(sort_keys, k - 1, axis=1)[:, :k]
        top_k = top_k[rows, np.argsort(sort_keys[rows, top_k], axis=1)]
        query_rows, ranks = np.nonzero(np.isfinite(sort_keys[rows, top_k]))
        item_rows = top_k[query_rows, ranks]
        yield query_rows + start, item_rows, scores[query_rows, item_rows]


def build_leader_tree(levels: Sequence[np.ndarray], probes: int) -> LeaderTree:
    """Group each level of unit vectors into cells around those of the next, smaller level."""
    vectors, *upper_levels = levels
    if not upper_levels:
        return [(vectors, [])]
    upper_tree = build_leader_tree(upper_levels, probes)
    cells = _build_inverted_index(
        find_nearest_leaders(vectors, upper_tree, 1, probes), len(upper_levels[0])
    )
    return [(vectors, cells), *upper_tree]


def find_nearest_leaders(
    queries: np.ndarray, tree: LeaderTree, k: int, probes: int
) -> np.ndarray:
    """Return the indices of the top `k` lowest-level vectors in each query's nearest cells.

    Queries with fewer than `k` candidates fall back to a brute-force search of the whole level.
    """
    (vectors, cells), *upper_tree = tree
    k, hits = min(k, len(vectors)), []
    if upper_tree:
        queries_by_cell = _build_inverted_index(
            find_nearest_leaders(queries, upper_tree, probes, probes), len(cells)
        )
        for cell_queries, members in zip(queries_by_cell, cells):
            if len(cell_queries) and len(members):
                pairs = iter_top_k_pairs(queries[cell_queries], vectors[members], k)
                hits += [
                    (cell_queries[i], members[j], scores) for i, j, scores in pairs
                ]
    top_k = np.empty((len(queries), k), np.int64)
    has_k_hits = np.zeros(len(queries), bool)
    if hits:
        query_rows, item_rows, scores = map(np.concatenate, zip(*hits))
        item_rows = item_rows[
            np.lexsort(
                [item_rows, -np.floor(scores * 10**SCORE_DECIMALS + 0.5), query_rows]
            )
        ]
        counts = np.bincount(query_rows, minlength=len(queries))
        has_k_hits = counts >= k
        top_k[has_k_hits] = item_rows[
            (counts.cumsum() - counts)[has_k_hits, None] + np.arange(k)
        ]
    fallback_rows = np.flatnonzero(~has_k_hits)
    for query_rows, item_rows, _ in iter_top_k_pairs(
        queries[fallback_rows], vectors, k
    ):
        top_k[fallback_rows[query_rows[::k]]] = item_rows.reshape(-1, k)
    return top_k


def _build_inverted_index(assignments: np.ndarray, num_cells: int) -> list[np.ndarray]:
    """For each cell, return the indices of the `assignments` rows containing it, ascending."""
    rows = np.argsort(assignments, axis=None, kind="stable") // assignments.shape[1]
    return np.split(
        rows, np.bincount(assignments.ravel(), minlength=num_cells).cumsum()[:-1]
    )


def iter_top_k_items(
    queries: pa.Table,
    items: pa.Table,
    k: int,
    filters: Sequence[str],
    exclusions: Sequence[str] = (),
) -> Iterator[pa.Table]:
    """Yield `query_id`, `score` and the non-embedding columns of each query's top `k` items."""
    if not len(queries) or not len(items):
        return
    items = items.sort_by("item_id")
    filter_codes = [encode_filter(queries[name], items[name]) for name in filters]
    exclusion_codes = [
        encode_exclusions(queries[name], items[name]) for name in exclusions
    ]
    matrices = to_normalized_matrix(queries["embedding"]), to_normalized_matrix(
        items["embedding"]
    )
    for query_rows, item_rows, scores in iter_top_k_pairs(
        *matrices, k, filter_codes, refused=exclusion_codes
    ):
        hits = items.drop_columns("embedding").take(item_rows)
        hits = hits.append_column("query_id", queries["query_id"].take(query_rows))
        yield hits.append_column("score", pa.array(scores))


def encode_filter(
    query_values: pa.ChunkedArray, item_values: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode an equality filter for `iter_top_k_pairs`.

    Nulls and values that appear in no query are encoded as -1.
    """
    dictionary = query_values.drop_null().unique()
    return tuple(
        pc.index_in(side, dictionary).fill_null(-1).to_numpy()
        for side in (query_values, item_values)
    )


def encode_exclusions(
    exclusions: pa.ChunkedArray, item_values: pa.ChunkedArray
) -> tuple[np.ndarray, ...]:
    """Dictionary-encode per-query exclusion lists for `iter_top_k_pairs`. Nulls exclude nothing."""
    exclusions = exclusions.combine_chunks()
    dictionary = item_values.unique()
    rows = np.repeat(
        np.arange(len(exclusions)), exclusions.value_lengths().fill_null(0).to_numpy()
    )
    codes = (
        pc.index_in(exclusions.flatten(), dictionary, skip_nulls=True)
        .fill_null(-1)
        .to_numpy()
    )
    return (
        rows[codes >= 0],
        codes[codes >= 0],
        pc.index_in(item_values, dictionary).to_numpy(),
    )


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
