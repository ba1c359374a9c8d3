import math
import random
from operator import mul

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import with_conflicting_columns
from tests.samples import make_dataframe
from tramline.llm import top_k
from tramline.llm.top_k import quantize, top_inner_products

INVALID_VECTORS = [None, [1.0, None], [math.nan, 1.0], [-math.inf, 0.0]]


def brute_force(vectors, query_ids, k):
    quantized = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in vectors.items()
    }
    for query_id in query_ids:
        scores = {
            vec_id: sum(map(mul, quantized[query_id], vector))
            for vec_id, vector in quantized.items()
        }
        top_ids = sorted(
            set(quantized) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        )


def search(spark, vectors, query_filter, **options):
    rows = [
        *vectors.items(),
        *enumerate(INVALID_VECTORS, 10_000),
        (None, [9.0]),
        *vectors.items(),
    ]
    df = make_dataframe(spark, "vec_id bigint, embedding array<double>", rows)
    quantized_df = quantize(with_conflicting_columns(df)).repartition(3, "vec_id")
    return top_inner_products(quantized_df.where(query_filter), quantized_df, **options)


@pytest.mark.parametrize("spread, block_queries", [(1.0, 20), (0.002, 100), (4e5, 100)])
def test_hits_match_brute_force(spark, spread, block_queries):
    rng = random.Random(9)
    vectors = {
        n: [rng.uniform(-spread, spread) for _ in range(5)] for n in range(-20, 300)
    }
    vectors |= dict.fromkeys(range(0, 300, 3), vectors[1])
    vectors |= {10: [0.0] * 5, 20: [], 40: [spread], 41: [spread] * 7}
    hits = search(spark, vectors, "vec_id % 10 = 0", block_queries=block_queries)
    assert_same_rows(hits, brute_force(vectors, range(-20, 300, 10), 10))


@pytest.mark.parametrize(
    "vectors", [{0: [1.0]}, {0: [1.0], 1: [-1.0], 2: [0.5]}, {0: [], 1: []}]
)
def test_returns_all_candidates_when_fewer_than_k(spark, vectors):
    assert_same_rows(search(spark, vectors, "true"), brute_force(vectors, vectors, 10))


@pytest.mark.parametrize("large", [2e6, 8e12])
def test_large_norm_vector_works_as_query_and_candidate(spark, large):
    vectors = {0: [large, 1.0], 1: [1.0, 0.5], 2: [-1.0, 0.25], 3: [0.001, -1.0]}
    assert_same_rows(
        search(spark, vectors, "true", k=2), brute_force(vectors, vectors, 2)
    )


@pytest.mark.parametrize("vectors", [{0: [1e30, 1.0], 1: [1.0]}, {0: [3e6], 1: [-3e6]}])
def test_raises_on_int64_overflow(spark, vectors):
    with pytest.raises(Exception, match="does not fit 64 bits"):
        search(spark, vectors, "true").collect()


def test_task_returns_k_rows_per_query_despite_duplicate_vectors():
    id_batches = np.random.default_rng(3).permutation(5000).reshape(-1, 50)
    batches = [
        pa.record_batch({"vec_id": vec_ids, "vector": [[2, 1]] * 50})
        for vec_ids in id_batches
    ]
    queries = np.array([[2, 1], [0, 3]])
    kth_scores = np.array([5, 3])
    state = top_k._SearchState(
        np.array([1, 9000]), queries, kth_scores, np.array([3, 3]), 0
    )
    hits = pa.Table.from_batches(top_k._select_local_top_k(state, batches)).to_pylist()
    expected = [
        (1, 0, 5),
        (1, 2, 5),
        (1, 3, 5),
        (9000, 0, 3),
        (9000, 1, 3),
        (9000, 2, 3),
    ]
    assert [tuple(row.values()) for row in hits] == expected


@pytest.mark.parametrize("largest", [300, 5000, 1_000_000])
def test_scores_just_above_last_range_are_not_double_counted(spark, largest):
    vectors = {0: [1 / 1024]} | {n: [(largest - 7 * n) / 1024] for n in range(1, 30)}
    assert_same_rows(
        search(spark, vectors, "vec_id = 0"), brute_force(vectors, [0], 10)
    )
