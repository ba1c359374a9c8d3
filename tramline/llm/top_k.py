"""Exact top-k maximum inner product search using histogram selection.

Each pass scores all rows against a block of queries and builds a 256-bin score histogram per
query. The counts are aggregated across tasks to find the bin containing the k-th score, and later
passes subdivide that bin until it is a single value. A final pass selects the scores above that
threshold plus as many ties as needed. Only counts are shuffled or sorted, never vectors or scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    format_string,
    raise_error,
    transform,
    when,
)

from tramline.llm.arrays import from_lists, concat_ranges
from tramline.llm.documents import deduplicate_by_id
from tramline.operators.ranking import top_k_per_group
from tramline.sources.scratch import materialize, union_materialized

_HITS_SCHEMA = "query_id long, vec_id long, score long"
_BIN_BITS = 8
_BINS = 1 << _BIN_BITS
_VALUES_PER_BLOCK = 1 << 21
_LONG_LIMIT = 2**63
_MAX_EXACT_DOUBLE_INT = 2**53


def quantize(vectors: DataFrame, scale: float = 1024.0) -> DataFrame:
    """Materialize `vec_id` and `vector`, computed as floor(scale * x) for each x in `embedding`.

    Integer vectors give exact scores and well-defined ties. A vector is dropped only if it is null
    or contains a null or non-finite value. Raises an error if a scaled value overflows 64 bits.
    Ids are handled as in `deduplicate_by_id`.
    """
    df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(embedding AS array<double>) AS x"
    )
    finite_df = deduplicate_by_id(df, "vec_id", "x").where(
        "forall(x, one -> abs(one) < double('inf'))"
    )
    overflow_message = format_string(
        "a scaled value of vector %d does not fit 64 bits", "vec_id"
    )

    def quantize_value(x: Column) -> Column:
        scaled = x * float(scale)
        in_range = (scaled >= -float(_LONG_LIMIT)) & (scaled < float(_LONG_LIMIT))
        return when(in_range, floor(scaled)).otherwise(raise_error(overflow_message))

    return materialize(
        finite_df.select("vec_id", transform("x", quantize_value).alias("vector"))
    )


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 10, block_queries: int = 4096
) -> DataFrame:
    """Return the top `k` candidates by inner product for each query, or all if there are fewer.

    Both inputs must come from `quantize`. Returns `query_id`, 1-based `rank`, `vec_id` and `score`.
    Ties are broken by ascending `vec_id`. The candidate with the query's own id is excluded, and
    shorter vectors are zero-padded. Raises an error if a score overflows 64 bits.

    Queries are sent to tasks in blocks of at most `block_queries` queries and two million values.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    candidates = candidates.select("vec_id", "vector")
    bound = math.ceil(1.001 * _max_vector_norm(queries) * _max_vector_norm(candidates))
    hits = []
    for ids, matrix in _blocks(queries, block_queries):
        matrix = matrix.astype(
            np.float64 if bound < _MAX_EXACT_DOUBLE_INT else np.int64
        )
        low = np.full(len(ids), -min(bound, _LONG_LIMIT))
        needed = np.full(len(ids), k)
        range_bits = min((2 * bound).bit_length(), 64)
        search = _SearchState(
            ids, matrix, low, needed, range_bits, may_overflow=bound >= _LONG_LIMIT
        )
        while search.range_bits:
            search = _narrow_search(search, candidates)
        hits.append(
            materialize(
                candidates.mapInArrow(
                    partial(_select_local_top_k, search), _HITS_SCHEMA
                )
            )
        )
    hits_df = (
        union_materialized(hits)
        if hits
        else candidates.sparkSession.createDataFrame([], _HITS_SCHEMA)
    )
    ranked_df = top_k_per_group(
        hits_df, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class _SearchState:
    """Search state for a block of queries.

    Each query has `needed` results left to select from the score range [low, low + 2^range_bits).
    """

    ids: np.ndarray
    matrix: np.ndarray
    low: np.ndarray
    needed: np.ndarray
    range_bits: int
    may_overflow: bool = False

    @property
    def bin_bits(self) -> int:
        return max(self.range_bits - _BIN_BITS, 0)

    def scores(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield sorted candidate ids, scores and a mask of non-self scores >= `low`, per chunk."""
        width = self.matrix.shape[1]
        chunk_size = max(1, _VALUES_PER_BLOCK // max(self.matrix.shape))
        for batch in batches:
            for offset in range(0, len(batch), chunk_size):
                chunk = batch.slice(offset, chunk_size).sort_by("vec_id")
                ids = chunk["vec_id"].to_numpy()
                vectors = _to_matrix(chunk["vector"], width).astype(self.matrix.dtype)
                scores = (self.matrix @ vectors.T).astype(np.int64)
                non_self_mask = self.ids[:, None] != ids
                if self.may_overflow:
                    self._require_fit(ids, vectors, non_self_mask)
                yield ids, scores, non_self_mask & (scores >= self.low[:, None])

    def _require_fit(
        self, ids: np.ndarray, vectors: np.ndarray, non_self_mask: np.ndarray
    ) -> None:
        """Raise if an exact score overflows int64. Wraparound in intermediate sums is harmless."""
        upper_bounds = (
            np.abs(self.matrix.astype(np.float64))
            @ np.abs(vectors.astype(np.float64)).T
        )
        for query_idx, candidate_idx in zip(
            *np.nonzero(non_self_mask & (upper_bounds >= _LONG_LIMIT / 2))
        ):
            score = self.matrix[query_idx].astype(object) @ vectors[
                candidate_idx
            ].astype(object)
            if not -_LONG_LIMIT <= score < _LONG_LIMIT:
                raise OverflowError(
                    f"the score of vectors {self.ids[query_idx]} and {ids[candidate_idx]} does not fit 64 bits;"
                    " quantize with a smaller scale"
                )

    def is_needed(self, query_idx: np.ndarray) -> np.ndarray:
        """Return a mask of the first `needed` entries per query. `query_idx` must be ascending."""
        counts = np.bincount(query_idx, minlength=len(self.ids))
        return concat_ranges(np.zeros_like(counts), counts) < self.needed[query_idx]

    def hits(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> pa.RecordBatch:
        """Build a result batch from query indices, candidate ids and scores."""
        return pa.record_batch(
            {"query_id": self.ids[query_idx], "vec_id": ids, "score": scores}
        )


def _narrow_search(search: _SearchState, candidates: DataFrame) -> _SearchState:
    """Run one pass, narrowing each query's range to the bin containing its k-th score."""
    counts_df = candidates.mapInArrow(
        partial(_histograms, search), "query long, bin long, n long"
    )
    bin_desc_window = Window.partitionBy("query").orderBy(desc("bin"))
    top_bins = (
        counts_df.groupBy("query", "bin")
        .agg(F.sum("n").alias("n"))
        .withColumn("above", F.sum("n").over(bin_desc_window) - col("n"))
        .where(col("above") < int(search.needed.max()))
        .select("query", "bin", "above")
        .toArrow()
        .sort_by([("query", "ascending"), ("bin", "ascending")])
    )
    query_idx, bins, counts_above = (column.to_numpy() for column in top_bins.columns)
    eligible_idx = np.flatnonzero(counts_above < search.needed[query_idx])
    cutoff_idx = eligible_idx[np.unique(query_idx[eligible_idx], return_index=True)[1]]
    low = search.low.copy()
    needed = search.needed.copy()
    low[query_idx[cutoff_idx]] += bins[cutoff_idx] << search.bin_bits
    needed[query_idx[cutoff_idx]] -= counts_above[cutoff_idx]
    return replace(search, low=low, needed=needed, range_bits=search.bin_bits)


def _histograms(
    search: _SearchState, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's score histograms, pruning bins already ruled out by its higher scores."""
    counts = np.zeros((len(search.ids), _BINS + 2), np.int64)
    bin_offsets = np.arange(len(search.ids))[:, None] * (_BINS + 2) + 1
    for _, scores, is_eligible in search.scores(batches):
        relative_scores = (scores - search.low[:, None]).view(np.uint64)
        bins = np.minimum(relative_scores >> search.bin_bits, _BINS).view(np.int64)
        bins = np.where(is_eligible, bins, -1) + bin_offsets
        counts += np.bincount(bins.ravel(), minlength=counts.size).reshape(counts.shape)
    # A narrow range uses only the first bins. Scores above it were counted in earlier passes.
    counts = counts[:, 1 : 1 + min(_BINS, 1 << search.range_bits)]
    counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    query_idx, bins = np.nonzero((counts > 0) & (counts_above < search.needed[:, None]))
    yield pa.record_batch(
        {"query": query_idx, "bin": bins, "n": counts[query_idx, bins]}
    )


def _select_local_top_k(
    search: _SearchState, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's hits above the k-th score, plus the required ties with the smallest ids.

    Each task returns at most k rows per query, regardless of how many duplicate vectors it reads.
    """
    tied_query_idx = tied_ids = np.zeros(0, np.int64)
    for ids, scores, is_eligible in search.scores(batches):
        is_tied = scores == search.low[:, None]
        query_idx, candidate_idx = np.nonzero(is_eligible & ~is_tied)
        yield search.hits(
            query_idx, ids[candidate_idx], scores[query_idx, candidate_idx]
        )
        query_idx, candidate_idx = np.nonzero(is_eligible & is_tied)
        is_needed = search.is_needed(query_idx)
        tied_query_idx = np.append(tied_query_idx, query_idx[is_needed])
        tied_ids = np.append(tied_ids, ids[candidate_idx[is_needed]])
        order = np.lexsort([tied_ids, tied_query_idx])
        selected_idx = order[search.is_needed(tied_query_idx[order])]
        tied_query_idx = tied_query_idx[selected_idx]
        tied_ids = tied_ids[selected_idx]
    yield search.hits(tied_query_idx, tied_ids, search.low[tied_query_idx])


def _blocks(
    queries: DataFrame, block_queries: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    ids, vectors, width = [], [], 0
    for vec_id, vector in queries.select("vec_id", "vector").toLocalIterator(True):
        num_values = (len(ids) + 1) * max(width, len(vector))
        if ids and (len(ids) >= block_queries or num_values > _VALUES_PER_BLOCK):
            yield np.array(ids), _to_matrix(
                pa.array(vectors, pa.list_(pa.int64())), width
            )
            ids, vectors, width = [], [], 0
        ids.append(vec_id)
        vectors.append(vector)
        width = max(width, len(vector))
    if ids:
        yield np.array(ids), _to_matrix(pa.array(vectors, pa.list_(pa.int64())), width)


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Stack vectors as matrix rows, truncated or zero-padded to `width`."""
    values, row_idx = from_lists(vectors)
    sizes = vectors.value_lengths().to_numpy()
    col_idx = concat_ranges(np.zeros_like(sizes), sizes)
    matrix = np.zeros((len(vectors), width), np.int64)
    in_bounds = col_idx < width
    matrix[row_idx[in_bounds], col_idx[in_bounds]] = values[in_bounds]
    return matrix


def _squared_norm(column: str):
    return expr(f"aggregate({column}, 0D, (total, one) -> total + double(one) * one)")


def _max_vector_norm(vectors: DataFrame) -> float:
    return math.sqrt(vectors.agg(F.max(_squared_norm("vector"))).first()[0] or 0)
