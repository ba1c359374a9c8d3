"""Tests for the physical plan properties that determine query scalability."""

import re

import pytest

from tests import samples
from tests.comparing import assert_same_rows
from tramline.narrative.summarizers import enrich_matches
from tramline.queries.catalog import QUERIES
from tramline.queries.inputs import read_clean_matches, read_clean_players
from tramline.semantic.query import Field, SemanticModel
from tramline.semantic.requests import answer_requests
from tramline.sources import schemas


def count_plan_nodes(plan, pattern):
    return len(re.findall(rf"^\(\d+\) {pattern}", plan, re.MULTILINE))


def test_metric_query_uses_column_pruning_and_predicate_pushdown(
    spark, small_data, plan_of
):
    plan = plan_of(QUERIES["hard_court_break_conversion"](spark, small_data))
    assert "EqualTo(surface,Hard)" in plan
    assert (
        "ReadSchema: struct<surface:string,l_bpsaved:double,l_bpfaced:double>" in plan
    )


def test_enrichment_avoids_shuffles_and_python_udfs(spark, small_data, plan_of):
    plan = plan_of(enrich_matches(read_clean_matches(spark, small_data)))
    assert "Exchange" not in plan and "Python" not in plan


def test_players_are_joined_only_for_requested_sides(spark, small_data, plan_of):
    model = SemanticModel(
        read_clean_matches(spark, small_data), read_clean_players(spark, small_data)
    )
    for group_by, num_joins in [
        (["surface"], 0),
        ([Field("hand", "loser"), Field("sex", "loser")], 1),
    ]:
        assert (
            count_plan_nodes(plan_of(model.query(["upsets"], group_by)), r"\w+Join")
            == num_joins
        )


def test_metric_request_broadcast_join_feeds_aggregation_directly(
    spark, small_data, plan_of
):
    plan = plan_of(QUERIES["answer_metric_requests"](spark, small_data))
    assert re.search(
        r"HashAggregate .*\n.* Project .*\n.* BroadcastHashJoin Inner", plan
    )


def test_player_join_shuffles_only_columns_requested_for_that_side(spark, plan_of):
    columns = "request_id", "metric_term", "dimension_term", "player_side"
    rows = [
        (1, "total_aces", "country", "winner"),
        (2, "total_matches", "country", "loser"),
        (3, "max_match_duration", "match_round", "winner"),
    ]
    requests = samples.make_dataframe(
        spark, schemas.METRIC_REQUESTS, [dict(zip(columns, x)) for x in rows]
    )
    matches = samples.matches(spark, samples.make_match(winner_id=1, loser_id=2))
    inflated_stats_df = spark.range(20 << 20).where("id = 0")
    players = samples.players(spark, samples.make_player(1, country="ESP")).crossJoin(
        inflated_stats_df
    )
    synonyms = samples.make_dataframe(spark, schemas.MODEL_TERMS, [])
    result = answer_requests(requests, synonyms, matches, players)
    shuffled_cols = " ".join(re.findall(r"\) Exchange\nInput .*", plan_of(result)))
    assert (
        shuffled_cols.count("winner_aces") == 1
        and "match_duration_minutes" not in shuffled_cols
    )
    assert_same_rows(
        result, [(1, "ok", "ESP", 10.0), (2, "ok", None, 1.0), (3, "ok", "QF", 95.0)]
    )


def test_large_player_table_is_not_broadcast(spark, small_data, no_broadcast, plan_of):
    assert "Broadcast" not in plan_of(
        QUERIES["matches_with_players"](spark, small_data)
    )


@pytest.mark.parametrize(
    "name",
    [
        "all_metrics_by_tournament",
        "named_filter_metrics",
        "custom_quality_checks",
        "head_to_head",
    ],
)
def test_query_uses_one_scan_and_one_shuffle(spark, small_data, plan_of, name):
    plan = plan_of(QUERIES[name](spark, small_data))
    assert count_plan_nodes(plan, "Scan") == count_plan_nodes(plan, "Exchange") == 1


@pytest.mark.parametrize("name", ["longest_matches", "vector_search", "keyword_search"])
def test_top_k_limits_before_shuffle_and_avoids_cross_joins(
    spark, small_data, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, small_data))
    assert re.search(r"row_number\(\), 10, Partial", plan)
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_keyword_search_uses_one_shuffle_and_no_explode(spark, small_data, plan_of):
    plan = plan_of(QUERIES["keyword_search"](spark, small_data))
    assert (
        count_plan_nodes(plan, "Exchange") == 1
        and count_plan_nodes(plan, "Generate") == 0
    )


def test_selective_request_filters_are_pushed_down_to_fallback_scan(
    spark, medium_data, plan_of
):
    plan = plan_of(QUERIES["approximate_vector_search"](spark, medium_data))
    assert re.search(r"/by_filters/.*\nPushedFilters: .*Or\(.*tournament_name", plan)
