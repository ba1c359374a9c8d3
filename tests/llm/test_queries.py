"""Test the built-in corpus queries against reference SQL and on empty tables."""

import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    create_duckdb_connection,
)
from tramline.llm import queries, statements

SQL_BY_QUERY = {
    queries.without_repeated_passages: statements.WITHOUT_REPEATED_PASSAGES,
    queries.without_common_lines: statements.WITHOUT_COMMON_LINES,
    queries.near_duplicates: statements.NEAR_DUPLICATES,
    queries.nearest_vectors: statements.NEAREST_VECTORS,
}
QUERIES_WITHOUT_SQL = [
    queries.benchmark_leaks,
    queries.languages,
    queries.stored_token_ids,
    queries.class_model_scores,
    queries.packed_pieces,
]


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, medium_data, query):
    assert_matches_sql(query(spark, medium_data), medium_data, SQL_BY_QUERY[query])


def test_class_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, medium_data
):
    doc_ids = pq.read_table(f"{medium_data}/documents.parquet")["doc_id"].to_pylist()
    is_held_out = [zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in doc_ids]
    connection = create_duckdb_connection(medium_data)
    connection.register("folds", pa.table({"doc_id": doc_ids, "held_out": is_held_out}))
    rows = queries.class_model_scores(spark, medium_data).collect()
    expected = connection.execute(statements.UNIGRAM_SCORES).fetchall()
    assert_same_rows([row[:6] for row in rows], expected)
    held_out_rows = [row for row in rows if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out_rows) / sum(
        row.n_tokens for row in held_out_rows
    )
    assert 10**-gain < 0.7


@pytest.mark.parametrize("query", [*SQL_BY_QUERY, *QUERIES_WITHOUT_SQL])
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
