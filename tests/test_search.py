from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests import samples
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    create_duckdb_connection,
    get_expected_rows,
)
from tramline.queries import refreshes, search, summaries
from tramline.queries.statements import statement, prepend_dependencies
from tramline.search.corpus import DOCUMENT_COLUMNS
from tramline.search.index import SearchIndex
from tramline.search.vectors import recall


def make_corpus_df(spark, *documents):
    schema = ", ".join(
        ["row_id bigint", *(f"{name} string" for name in DOCUMENT_COLUMNS[1:])]
    )
    return samples.make_dataframe(spark, schema, documents)


def unit_vectors(data_dir):
    vectors = {}
    for row in pq.read_table(f"{data_dir}/match_stories.parquet").to_pylist():
        vector = np.array(row["embedding"] or [], dtype=float)
        if len(vector) == 64 and np.isfinite(vector).all() and vector.any():
            vectors[row["row_id"]] = vector / np.linalg.norm(vector)
    return vectors


def assert_ranked(hits):
    """Assert (query, position, id, score) rows rank from 1 by descending rounded score, then id."""
    sort_keys = defaultdict(list)
    for query_id, position, doc_id, score in sorted(hits):
        assert position == len(sort_keys[query_id]) + 1
        sort_keys[query_id].append((-round(score, 6), doc_id))
    assert all(keys == sorted(set(keys)) for keys in sort_keys.values())


def test_filters_apply_before_ranking_and_require_declared_attributes(spark, tmp_path):
    index = SearchIndex(spark, str(tmp_path))
    index.build(
        make_corpus_df(
            spark, (1, "a fierce battle", "QF"), (2, "routine", "F"), (3, "?!", "F")
        )
    )
    assert [hit.row_id for hit in index.search("BATTLE, fierce").collect()] == [1]
    assert [
        hit[1:3] for hit in index.search("battle", 5, match_round="F").collect()
    ] == [(2, 0.0)]
    assert index.search("...").isEmpty()
    with pytest.raises(ValueError, match="tournament_surface"):
        index.search("battle", tournament_surface="Clay")


def test_update_embeds_only_new_and_changed_texts(spark, tmp_path, encoder):
    index = SearchIndex(spark, str(tmp_path / "index"), encoder.embedder())
    index.build(make_corpus_df(spark, (1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, "e")))
    encoder.new_texts()
    updated_df = make_corpus_df(
        spark, (1, "a"), (2, "b", "F"), (3, "cc"), (5, "zzz"), (6, "f")
    )
    index.update(updated_df)
    assert encoder.new_texts() == ["cc", "f", "zzz"]

    rebuilt = SearchIndex(spark, str(tmp_path / "rebuilt"), encoder.embedder())
    rebuilt.build(updated_df)
    assert_same_rows(index.documents(), rebuilt.documents())
    version = index.table.version
    index.update(updated_df)
    assert index.table.version == version


def test_vectors_from_different_embedder_are_not_reused(spark, tmp_path, encoder):
    SearchIndex(spark, str(tmp_path / "index")).build(
        make_corpus_df(spark, (1, "a"), (2, "b"))
    )
    index = SearchIndex(spark, str(tmp_path / "index"), encoder.embedder())
    for invalid_call in (
        lambda: index.search("a"),
        lambda: index.add(make_corpus_df(spark, (3, "c"))),
    ):
        with pytest.raises(ValueError, match="made by hashed-tokens-256"):
            invalid_call()
    index.update(make_corpus_df(spark, (2, "bb")), touched=make_corpus_df(spark, (2,)))
    assert encoder.new_texts() == ["a", "bb"]
    assert index.search("b").first().row_id == 2
    assert_same_rows(index.components(), [(1, 0, 1.0), (2, 1, 2.0)])


@pytest.mark.parametrize("folder", ["large_data", "awkward_data"])
def test_approximate_search_has_high_recall(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    scores = (
        create_duckdb_connection(data_dir)
        .execute(statement("vector_scores"))
        .fetchall()
    )
    exact_scores = {row[:2]: row[2] for row in scores}
    exact_hits = get_expected_rows(data_dir, "vector_search")
    cutoffs = {row.request_id: row.score for row in sorted(exact_hits)}
    hits = search.approximate_vector_search(spark, data_dir).collect()
    assert_ranked(hits)
    assert Counter(hit.request_id for hit in hits) == Counter(
        row.request_id for row in exact_hits
    )
    assert all(
        abs(hit.score - exact_scores[hit.request_id, hit.row_id]) < 1e-9 for hit in hits
    )
    assert np.mean([hit.score >= cutoffs[hit.request_id] - 1e-6 for hit in hits]) >= 0.9


@pytest.mark.parametrize("folder", ["large_data", "awkward_data"])
def test_similar_matches_have_high_recall(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    vectors = unit_vectors(data_dir)
    matrix = np.array(list(vectors.values()))
    cutoffs = {
        row_id: np.partition(matrix @ vector, -6)[-6]
        for row_id, vector in vectors.items()
    }
    hits = search.similar_matches(spark, data_dir).collect()
    assert_ranked(hits)
    assert Counter(hit.row_id for hit in hits) == dict.fromkeys(vectors, 5)
    for row_id, _, neighbor_id, score in hits:
        assert (
            neighbor_id != row_id
            and abs(score - vectors[row_id] @ vectors[neighbor_id]) < 1e-9
        )
    assert np.mean([hit.score >= cutoffs[hit.row_id] - 1e-6 for hit in hits]) >= 0.9


def test_theme_clusters_are_compact_deterministic_and_report_centroid_distance(
    spark, medium_data
):
    vectors = unit_vectors(medium_data)
    rows = sorted(search.story_themes(spark, medium_data).collect())
    assert [row.row_id for row in rows] == sorted(vectors)
    points = np.array([vectors[row.row_id] for row in rows])
    labels = np.array([row.theme for row in rows])
    assert set(labels) == set(range(12))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(12)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert np.allclose(
        assigned_distances, [row.distance for row in rows], rtol=0, atol=1e-9
    )
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.95
    assert assigned_distances.sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 2
    assert_same_rows(search.story_themes(spark, medium_data), rows)


def test_equal_vectors_share_a_theme(spark, awkward_data):
    vectors = unit_vectors(awkward_data)
    themes_by_vector = defaultdict(set)
    rows = search.story_themes(spark, awkward_data).collect()
    for row in rows:
        themes_by_vector[vectors[row.row_id].tobytes()].add(row.theme)
    assert len(rows) == len(vectors) and all(
        len(themes) == 1 for themes in themes_by_vector.values()
    )


def test_learned_word_vectors_outperform_hashed_tokens_on_unseen_queries(
    spark, medium_data
):
    relevance = {
        row[:2]: row.score for row in get_expected_rows(medium_data, "vector_scores")
    }

    def mean_relevance(hits_df):
        pairs = hits_df.select("request_id", "row_id").collect()
        return np.mean([relevance[pair] for pair in pairs if pair in relevance])

    model_hits_df = search.model_search_index(spark, medium_data).where("position = 1")
    assert (
        mean_relevance(model_hits_df)
        > mean_relevance(search.answer_search_requests(spark, medium_data)) + 0.05
    )


def test_generated_summaries_are_searched_like_source_stories(
    spark, small_data, tmp_path
):
    summary_rows = summaries.rule_based_summaries(spark, small_data).collect()
    tables = {
        name: pq.read_table(f"{small_data}/{name}.parquet").to_pylist()
        for name in ("matches_raw", "search_requests")
    }
    tables["match_stories"] = [
        dict(row_id=row.row_id, story=row.match_summary) for row in summary_rows
    ]
    reference_dir = samples.write_source_tables(tmp_path, tables)
    result_df = search.search_match_summaries(spark, small_data)
    assert_matches_sql(result_df, reference_dir, statement("answer_search_requests"))


def test_recall_credits_ties_and_penalizes_missing_hits(spark):
    schema = "request_id bigint, score double"
    exact_df = samples.make_dataframe(
        spark, schema, [(1, 0.9), (1, 0.8), (2, 0.5), (3, 0.1)]
    )
    approximate_df = samples.make_dataframe(
        spark, schema, [(1, 0.8), (1, 0.7), (2, 0.5)]
    )
    assert_same_rows(
        recall(approximate_df, exact_df),
        [(1, 2, 1, 0.5), (2, 1, 1, 1.0), (3, 1, 0, 0.0)],
    )


def test_recall_is_reported_for_every_request_that_has_hits(spark, medium_data):
    expected_counts = Counter(
        row.request_id for row in get_expected_rows(medium_data, "vector_search")
    )
    rows = search.approximate_search_recall(spark, medium_data).collect()
    assert {row.request_id: row.hits for row in rows} == expected_counts
    assert np.mean([row.recall for row in rows]) >= 0.9


def test_index_cells_update_incrementally(spark, tmp_path, encoder, monkeypatch):
    def get_hit_ids():
        hits_df = index.search("fff", k=2, approximate=True).orderBy("position")
        return [hit.row_id for hit in hits_df.collect()]

    documents = [
        (n, "a" * (1 + n % 9) + "b" * (n // 9 % 9) + "c" * (n // 81))
        for n in range(700)
    ]
    index = SearchIndex(spark, str(tmp_path / "index"), encoder.embedder())
    index.build(make_corpus_df(spark, *documents, (1000, "f"), (1001, "fa")))
    index.update_cells()
    initial_parts = index.cells.members.version.parts
    index.update(
        make_corpus_df(spark, *documents[1:], (0, "ffa"), (1001, "a"), (1002, "ff"))
    )

    with monkeypatch.context() as patcher:
        patcher.setattr(index.cells.by_filters, "merge", lambda changes: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            index.update_cells()
    assert get_hit_ids() == [1000, 1001]
    index.update_cells()
    assert (
        get_hit_ids() == [1002, 0]
        and index.cells.members.version.parts == initial_parts
    )
    version = index.cells.centres.version
    index.update_cells()
    assert index.cells.centres.version == version


def test_approximate_index_has_high_recall_before_and_after_refresh(spark, large_data):
    rows = refreshes.refresh_approximate_index(spark, large_data).collect()
    changed_sources = (
        "changed_matches AS matches_raw, changed_stories AS match_stories, "
    )
    for stage, sources in (("before", ""), ("after", changed_sources)):
        ranking_sql = f"-- uses: {sources}hashed_search_ranking\n"
        ranking_sql += (
            "SELECT request_id, position, row_id, score FROM hashed_search_ranking"
        )
        ranked_rows = (
            create_duckdb_connection(large_data)
            .execute(prepend_dependencies(ranking_sql))
            .fetchall()
        )
        exact_scores = {
            (request_id, row_id): score for request_id, _, row_id, score in ranked_rows
        }
        exact_hits = sorted(row for row in ranked_rows if row[1] <= 10)
        cutoffs = {request_id: score for request_id, *_, score in exact_hits}
        hits = [row[1:] for row in rows if row.stage == stage]
        assert_ranked(hits)
        assert Counter(hit[0] for hit in hits) == Counter(row[0] for row in exact_hits)
        assert all(abs(hit[3] - exact_scores[hit[0], hit[2]]) < 1e-9 for hit in hits)
        assert (
            np.mean(
                [score >= cutoffs[request_id] - 1e-6 for request_id, *_, score in hits]
            )
            >= 0.9
        )
