"""Shared input readers and setup helpers for queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tramline.model.cleaning import clean_matches, clean_players
from tramline.operators.sizing import ensure_parallelism
from tramline.plans.warehouse import Warehouse
from tramline.search.corpus import build_story_corpus
from tramline.search.embedders import HASHING_EMBEDDER, Embedder
from tramline.search.index import SearchIndex
from tramline.search.word_vectors import learn_word_vectors, word_vector_embedder
from tramline.sources.readers import SourceFolder
from tramline.sources.scratch import new_scratch_path

# Roles used to demonstrate the row access policy: one restricted and one unrestricted.
EXAMPLE_ROLES = ("USA_PLAYERS_VIEWERS", "ANALYST")


def read_clean_matches(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Read and clean the source matches. Set `spread` to parallelize expensive per-row work."""
    raw_df = SourceFolder(spark, data_dir).matches
    return clean_matches(ensure_parallelism(raw_df, "row_id") if spread else raw_df)


def read_clean_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the source players."""
    return clean_players(SourceFolder(spark, data_dir).players)


def open_warehouse(spark: SparkSession, output_dir: str | None, **options) -> Warehouse:
    """Open the warehouse in `output_dir`, or an empty one in the shared scratch directory."""
    return Warehouse(
        spark, output_dir or new_scratch_path(spark, "warehouse"), **options
    )


def create_story_index(
    sources: SourceFolder, output_dir: str | None, embedder: Embedder = HASHING_EMBEDDER
) -> SearchIndex:
    """Build, persist and return a search index of the source stories."""
    index = open_warehouse(sources.spark, output_dir, embedder=embedder).search_index
    index.build(build_story_corpus(sources.stories, clean_matches(sources.matches)))
    return index


def create_learned_story_index(
    sources: SourceFolder, output_dir: str | None
) -> SearchIndex:
    """Build the story index with word vectors trained on the stories and stored alongside it."""
    warehouse = open_warehouse(sources.spark, output_dir)
    vectors_table = warehouse.table("word_vectors", "word")
    vectors_table.replace(learn_word_vectors(sources.stories))
    return create_story_index(
        sources, warehouse.root, word_vector_embedder(vectors_table.read())
    )
