"""Queries that index and search match summaries, mainly the source stories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tramline.model.cleaning import clean_matches, clean_players
from tramline.plans import steps
from tramline.queries.inputs import (
    create_learned_story_index,
    create_story_index,
    open_warehouse,
)
from tramline.search.combined import fuse_rankings, compute_hit_statistics
from tramline.search.corpus import build_story_corpus, get_story_vectors, usable
from tramline.search.embedders import HASHING_EMBEDDER, Embedder
from tramline.search.keywords import search_by_keywords
from tramline.search.themes import cluster_themes
from tramline.search.vectors import (
    CellIndex,
    find_nearest_documents,
    recall,
    find_similar_documents,
)
from tramline.semantic.metrics import HEADLINE_METRICS
from tramline.sources.readers import SourceFolder
from tramline.sources.scratch import materialize, new_scratch_path


def _load_story_corpus(sources: SourceFolder) -> DataFrame:
    return build_story_corpus(sources.stories, clean_matches(sources.matches))


def _load_story_vectors(sources: SourceFolder) -> DataFrame:
    return get_story_vectors(sources.stories, clean_matches(sources.matches))


def _run_vector_search(sources: SourceFolder) -> DataFrame:
    hits_df = find_nearest_documents(
        usable(sources.search_requests), _load_story_vectors(sources)
    )
    return hits_df.select("request_id", "position", "row_id", "score")


def _run_indexed_search(
    sources: SourceFolder, documents_df: DataFrame, output_dir: str | None = None
) -> DataFrame:
    index = CellIndex(
        sources.spark, output_dir or new_scratch_path(sources.spark, "cell-index")
    )
    index.build(documents_df)
    hits_df = index.search(usable(sources.search_requests))
    return hits_df.select("request_id", "position", "row_id", "score")


def search_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source story with its match attributes."""
    return _load_story_corpus(SourceFolder(spark, data_dir))


def build_search_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    embedder: Embedder = HASHING_EMBEDDER,
) -> DataFrame:
    """Embed and store every story, and return the non-zero components of the stored vectors."""
    return create_story_index(
        SourceFolder(spark, data_dir), output_dir, embedder
    ).components()


def answer_search_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top story for each saved question, applying the request's filters."""
    sources = SourceFolder(spark, data_dir)
    return create_story_index(sources, output_dir).best_answers(sources.search_requests)


def search_match_summaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate and index summaries from raw matches, then return each saved question's top hit."""
    sources = SourceFolder(spark, data_dir)
    warehouse = open_warehouse(spark, output_dir)
    steps.load_matches(warehouse, sources.matches)
    steps.update_enriched(warehouse)
    steps.update_search_index(warehouse)
    return warehouse.search_index.best_answers(sources.search_requests)


def search_one_question(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    question: str = "a fierce battle with a comeback on clay",
) -> DataFrame:
    """Return the top ten stories for `question`, across all matches and within Grand Slams."""
    scopes = {"all": {}, "grand_slam": {"tournament_level": "Grand Slam"}}
    index = create_story_index(SourceFolder(spark, data_dir), output_dir)
    hits_df = index.search_scopes(question, scopes, k=10)
    return hits_df.select("scope", "position", "row_id", "score", "match_summary")


def model_search_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top five stories per saved question, using word vectors trained on the stories."""
    sources = SourceFolder(spark, data_dir)
    hits_df = create_learned_story_index(sources, output_dir).search_many(
        sources.search_requests, k=5
    )
    return hits_df.select("request_id", "position", "row_id", "score", "match_summary")


def vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each saved request's ten nearest stories by exact search over the source embeddings."""
    return _run_vector_search(SourceFolder(spark, data_dir))


def approximate_vector_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Approximate `vector_search` with a stored index, probing only the cells near each request."""
    sources = SourceFolder(spark, data_dir)
    return _run_indexed_search(sources, _load_story_vectors(sources), output_dir)


def approximate_search_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-request recall of approximate search against exact search, for index tuning."""
    sources = SourceFolder(spark, data_dir)
    documents_df = materialize(_load_story_vectors(sources))
    exact_hits_df = find_nearest_documents(
        usable(sources.search_requests), documents_df
    )
    return recall(_run_indexed_search(sources, documents_df), exact_hits_df)


def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stories for each saved request by keyword relevance."""
    sources = SourceFolder(spark, data_dir)
    return search_by_keywords(sources.search_requests, _load_story_corpus(sources))


def hybrid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five stories per saved request by fusing vector and keyword rankings."""
    sources = SourceFolder(spark, data_dir)
    keyword_hits_df = search_by_keywords(
        sources.search_requests, _load_story_corpus(sources)
    )
    return fuse_rankings(
        {"vector": _run_vector_search(sources), "keyword": keyword_hits_df}
    )


def search_with_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match statistics over each saved request's hits, with the top hit's players."""
    sources = SourceFolder(spark, data_dir)
    return compute_hit_statistics(
        sources.search_requests,
        _run_vector_search(sources),
        clean_matches(sources.matches),
        clean_players(sources.players),
        [metric for metric in HEADLINE_METRICS if metric.name != "total_matches"],
    )


def similar_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five semantically similar stories for each story."""
    return find_similar_documents(usable(SourceFolder(spark, data_dir).stories))


def story_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stories into twelve themes by semantic similarity."""
    return cluster_themes(usable(SourceFolder(spark, data_dir).stories))
