"""Validate the catalog queries against their reference SQL statements."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql, create_duckdb_connection
from tramline.queries import statements
from tramline.queries.catalog import QUERIES

QUERIES_WITH_SQL = [name for name in statements.names() if name in QUERIES]
QUERIES_WITH_JOINS = [
    "matches_with_players",
    "country_metrics_by_role",
    "answer_metric_requests",
    "age_mismatches",
    "duration_outliers",
    "keyword_search",
    "refresh_metrics_from_changes",
    "refresh_all_tables",
]
EMPTY_INPUT_ROW_COUNTS = {
    "build_all_tables": 5,
    "refresh_all_tables": 4,
    "hard_court_break_conversion": 1,
    "named_filter_metrics": 5,
    "fact_profile": 29,
    "quality_report": 9,
}


def run_concurrently(func, query_names):
    """Return a future per query, using a thread pool as one small query leaves most cores idle."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(func, name) for name in query_names}


@pytest.fixture(scope="module", params=["small_data", "awkward_data"])
def comparisons(spark, request):
    data_dir = request.getfixturevalue(request.param)

    def compare_with_sql(name):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, statements.statement(name)
        )

    return run_concurrently(compare_with_sql, QUERIES_WITH_SQL)


@pytest.fixture(scope="module")
def results_without_data(spark, empty_data):
    return run_concurrently(
        lambda name: QUERIES[name](spark, empty_data).collect(), QUERIES
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_JOINS)
def test_query_matches_sql_with_broadcast_disabled(
    spark, medium_data, no_broadcast, name
):
    assert_matches_sql(
        QUERIES[name](spark, medium_data), medium_data, statements.statement(name)
    )


@pytest.mark.parametrize(
    "name", ["win_streaks", "fact_profile", "quality_history", "duration_outliers"]
)
def test_query_matches_sql_when_groups_span_blocks(
    spark, awkward_data, many_partitions, name
):
    assert_matches_sql(
        QUERIES[name](spark, awkward_data), awkward_data, statements.statement(name)
    )


@pytest.mark.parametrize(
    "name, key, table",
    [
        ("search_match_summaries", "request_id", "search_requests"),
    ],
)
def test_query_returns_one_row_per_key_on_edge_case_data(
    spark, awkward_data, name, key, table
):
    expected = (
        create_duckdb_connection(awkward_data)
        .execute(f"SELECT DISTINCT {key} FROM {table}")
        .fetchall()
    )
    actual = [(row[key],) for row in QUERIES[name](spark, awkward_data).collect()]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(results_without_data, name):
    assert len(results_without_data[name].result()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
