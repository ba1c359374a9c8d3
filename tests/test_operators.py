import random
import re
import threading
from collections import Counter, defaultdict
from contextlib import ExitStack
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, spark_partition_id
from pyspark.sql.types import StringType

from tests.comparing import assert_same_rows
from tests.samples import make_dataframe
from tramline.operators.changes import apply_changes, classify_changes
from tramline.operators.graphs import connected_components
from tramline.operators.inference import apply_model
from tramline.operators.joins import lookup_join, split_by_bloom_filter
from tramline.operators.neighbors import (
    BLOCK_SIZE,
    find_approximate_neighbors,
    assign_cells,
    sample_leaders,
    find_exact_neighbors,
)
from tramline.operators.sequences import (
    find_longest_runs,
    explode_range,
    with_running_totals,
)
from tramline.operators.similarity import build_leader_tree, find_nearest_leaders
from tramline.session import setting, run_concurrently


def test_lookup_join_avoids_skew_from_hot_and_null_keys(
    spark, no_broadcast, many_partitions
):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 1000 END AS key"
    df = spark.range(60_000).selectExpr("id", key_expr)
    lookup_df = spark.range(900).selectExpr("id AS key", "id * 2 AS value")
    joined_df = lookup_join(df, lookup_df, ["key"], ["id"])
    assert_same_rows(
        joined_df, df.join(lookup_df, "key", "left").select(joined_df.columns)
    )
    sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(sizes) < 60_000 / 4


def test_bloom_filter_split_has_no_false_negatives_or_row_shuffle(
    spark, no_broadcast, plan_of
):
    df = spark.range(100_000).selectExpr("nullif(id, 7) AS id")
    candidate_df, unmatched_df = split_by_bloom_filter(
        df, spark.range(0, 100_000, 10), ["id"]
    )
    assert candidate_df.where("id % 10 = 0").count() == 10_000
    assert 89_900 < unmatched_df.count() == 100_000 - candidate_df.count()
    assert "hashpartitioning" not in plan_of(candidate_df.union(unmatched_df))


@pytest.mark.parametrize("kind", ["bigint", "int"])
def test_apply_changes_is_exact_with_saturated_bloom_filter(
    spark, no_broadcast, monkeypatch, kind
):
    monkeypatch.setattr("tramline.operators.joins._SIEVE_WORDS", 1)
    df = make_dataframe(
        spark, "id bigint", [(None,), (99,), *((n,) for n in range(100))]
    )
    changes = make_dataframe(
        spark, f"id {kind}, _deleted boolean", [(n, n > 0) for n in range(-1, 40)]
    )
    expected = [(n,) for n in (None, -1, 0, 99, *range(40, 100))]
    assert_same_rows(apply_changes(df, changes, ["id"]), expected)


def test_running_totals_span_block_boundaries(spark, many_partitions):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 6 + ["cold", None]), n, rng.randint(-5, 9))
        for n in range(900)
    ]
    expected = []
    for group in ("hot", "cold", None):
        group_rows = [row for row in rows if row[0] == group]
        totals = list(accumulate(row[2] for row in group_rows))
        expected += [
            (*row, total, totals[-1]) for row, total in zip(group_rows, totals)
        ]
    result = with_running_totals(
        make_dataframe(spark, "g string, n int, x int", rows), ["g"], ["n"], ["x"]
    )
    assert_same_rows(result, expected)


@pytest.mark.parametrize("win_rate", [0.5, 0.995])
def test_longest_runs_span_block_boundaries(spark, many_partitions, win_rate):
    rng = random.Random(2)
    rows = [(0, n, rng.random() < win_rate) for n in range(1500)]
    rows += [(1, n, True) for n in range(700)] + [(2, 0, False)]
    rows += [(3, n, n % 4 > 0) for n in range(900)]
    expected = []
    for group, group_rows in groupby(rows, lambda row: row[0]):
        runs = [
            (flag, list(run)) for flag, run in groupby(group_rows, lambda row: row[2])
        ]
        longest = max((run for flag, run in runs if flag), key=len, default=[])
        bounds = (longest[0][1], longest[-1][1]) if longest else (None, None)
        expected.append((group, len(longest), *bounds, len(runs[-1][1]) * runs[-1][0]))
    df = make_dataframe(
        spark, "g int, n int, flag boolean", rng.sample(rows, len(rows))
    )
    assert_same_rows(find_longest_runs(df, ["g"], ["n"], "flag", "n"), expected)


def test_longest_runs_partition_count_scales_with_source_size(spark, plan_of):
    df = (
        spark.range(20 << 20)
        .where("id < 600")
        .selectExpr("0 AS g", "id", "id != 500 AS flag")
    )
    runs = find_longest_runs(df, ["g"], ["id"], "flag", "id")
    assert (
        re.findall(r"Exchange .*, (\d+)\), [A-Z]", plan_of(runs, "simple"))
        == ["20"] * 3
    )
    assert_same_rows(runs, [(0, 500, 0, 499, 99)])


def test_explode_range_handles_empty_and_long_ranges(spark):
    ranges = make_dataframe(
        spark, "low bigint, high bigint", [(3, 2), (4, 4), (1, 250_001)]
    )
    grouped = explode_range(ranges, "low", "low", "high", "n").groupBy("low")
    result = grouped.agg(count("n"), count_distinct("n"), F.max("n"))
    assert_same_rows(result, [(4, 1, 1, 4), (1, 250_001, 250_001, 250_001)])


def test_connected_components_of_chain_star_self_loop_and_pair(
    spark, many_partitions, no_broadcast
):
    chain = random.Random(3).sample(range(401), 401)
    edges = list(zip(chain, chain[1:])) + [(1300, 1000 + n) for n in range(300)]
    edges += [(-7, -7), (2000, 2001), (2001, 2000)]
    edges_df = make_dataframe(spark, "source bigint, target bigint", edges).repartition(
        8
    )
    members = defaultdict(list)
    for node, component in sorted(connected_components(edges_df).collect()):
        members[component].append(node)
    expected = [[-7], list(range(401)), list(range(1000, 1301)), [2000, 2001]]
    assert members == {nodes[0]: nodes for nodes in expected}


def test_apply_model_raises_on_output_count_mismatch(spark):
    column = apply_model("text", lambda: lambda texts: texts[1:], StringType())
    with pytest.raises(Exception, match="0 outputs for 1 texts"):
        make_dataframe(spark, "text string", [("a",)]).select(column).collect()


def _make_vectors_df(spark, id_col, matrix, colours):
    rows = [
        (index, vector.tolist(), colours[index]) for index, vector in enumerate(matrix)
    ]
    return make_dataframe(
        spark, f"{id_col} bigint, embedding array<double>, colour string", rows
    )


def _cosine_similarities(queries, items):
    normalized = [
        m / np.linalg.norm(m, axis=1, keepdims=True) for m in (queries, items)
    ]
    return normalized[0] @ normalized[1].T


@pytest.mark.parametrize("block_size", [1000, 16])
def test_exact_neighbors_match_brute_force_in_broadcast_and_blocked_modes(
    spark, block_size
):
    rng = np.random.default_rng(0)
    queries = rng.normal(size=(40, 5))
    items = rng.normal(size=(90, 5))
    items[::3] = items[0] * rng.uniform(1, 9, size=(30, 1))
    query_colours = rng.choice(np.array([None, "red", "rare", "absent"]), 40)
    item_colours = rng.choice(np.array([None, "red", "rare"]), 90, p=[0.3, 0.67, 0.03])
    expected = []
    for query, scores in enumerate(_cosine_similarities(queries, items)):
        candidates = [
            item
            for item in range(90)
            if query_colours[query] in (None, item_colours[item])
        ]
        top_k = sorted(candidates, key=lambda item: (-round(scores[item], 6), item))[:6]
        expected += [
            (query, rank, item, float(scores[item]))
            for rank, item in enumerate(top_k, 1)
        ]
    inputs = _make_vectors_df(
        spark, "query_id", queries, query_colours
    ), _make_vectors_df(spark, "item_id", items, item_colours)
    hits = find_exact_neighbors(*inputs, k=6, filters=["colour"], block_size=block_size)
    assert_same_rows(hits.select("query_id", "position", "item_id", "score"), expected)


def test_approximate_neighbors_handle_duplicates_and_too_many_leaders_to_broadcast(
    spark,
):
    points = np.random.default_rng(1).normal(size=(3000, 4))
    points[::3] = points[0]
    inputs = [
        _make_vectors_df(spark, id_col, points, [None] * 3000)
        for id_col in ("query_id", "item_id")
    ]
    hits = find_approximate_neighbors(
        *inputs, k=3, cell_size=8, block_size=100
    ).collect()
    scores = _cosine_similarities(points, points)
    third_best = np.sort(scores, axis=1)[:, -3]
    assert (
        set(Counter(hit.query_id for hit in hits).values()) == {3} and len(hits) == 9000
    )
    assert all(
        abs(hit.score - scores[hit.query_id, hit.item_id]) < 1e-9 for hit in hits
    )
    assert (
        np.mean([hit.score >= third_best[hit.query_id] - 1e-6 for hit in hits]) > 0.95
    )


def test_approximate_neighbors_maintain_recall_with_multilevel_leader_tree(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(30, 64))
    for num_children, noise_scale in ((50, 0.6), (24, 0.3)):
        points = np.repeat(points, num_children, axis=0)
        points += noise_scale * rng.normal(size=points.shape)
    items = _make_vectors_df(spark, "item_id", points, [None] * len(points))
    queries = items.where("item_id % 100 = 0").withColumnRenamed("item_id", "query_id")
    assert sample_leaders(items, cell_size=8).count() > BLOCK_SIZE
    hits = find_approximate_neighbors(queries, items, k=6, cell_size=8).collect()
    sixth_best = np.sort(_cosine_similarities(points[::100], points), axis=1)[:, -6]
    assert len(hits) == 6 * len(sixth_best)
    assert (
        np.mean([hit.score >= sixth_best[hit.query_id // 100] - 1e-6 for hit in hits])
        >= 0.85
    )


def test_map_side_cell_assignment_avoids_shuffle_and_matches_blocked_mode(
    spark, plan_of
):
    points = np.random.default_rng(4).normal(size=(5500, 16))
    leaders = _make_vectors_df(spark, "cell", points[:5000], [None] * 5000).drop(
        "colour"
    )
    items = _make_vectors_df(spark, "item_id", points[5000:], [None] * 500)
    assigned_df = assign_cells(items, leaders)
    assert "Exchange" not in plan_of(assigned_df)
    assert_same_rows(assigned_df, assign_cells(items, leaders, block_size=200))


def test_leader_search_falls_back_to_brute_force_with_too_few_candidates():
    angles = np.array([0.0, 0.1, 0.2, 1.5, 3.0, 3.1])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    tree = build_leader_tree([points, points[[0, 3, 4]]], probes=1)
    assert find_nearest_leaders(points[[3, 0]], tree, 3, probes=1).tolist() == [
        [3, 2, 1],
        [0, 1, 2],
    ]


def test_each_leader_level_is_a_small_sample_of_the_level_below(spark):
    items = spark.range(200_000).selectExpr("array(double(id), 1D) AS embedding")
    leaders = sample_leaders(items)
    assert 0 < sample_leaders(leaders, level=1).count() < leaders.count() / 50


def test_classify_changes_ignores_delete_of_missing_key(spark):
    previous_df = make_dataframe(spark, "id int", [(1,), (2,), (3,)])
    changes = make_dataframe(
        spark,
        "id int, _deleted boolean",
        [(1, True), (2, False), (4, False), (5, True)],
    )
    states = classify_changes(previous_df, changes, ["id"])
    assert_same_rows(states, [(1, "removed"), (2, "changed"), (4, "added")])


def test_concurrent_jobs_inherit_local_properties_without_sharing_them(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2, timeout=60)

    def run_job(name):
        sc.setLocalProperty("owner", f"{sc.getLocalProperty('owner')} {name}")
        barrier.wait()
        return sc.getLocalProperty("owner")

    sc.setLocalProperty("owner", "caller")
    assert run_concurrently(spark, lambda: run_job("a"), lambda: run_job("b")) == [
        "caller a",
        "caller b",
    ]


def test_setting_persists_until_last_overlapping_context_exits(spark):
    conf_key = "spark.sql.sources.bucketing.autoBucketedScan.enabled"
    with ExitStack() as stack:
        stack.enter_context(setting(spark, conf_key, "false"))
        with setting(spark, conf_key, "false"):
            stack.close()
            assert spark.conf.get(conf_key, None) == "false"
    assert spark.conf.get(conf_key, None) is None
