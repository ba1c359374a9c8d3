"""Search corpus builders. Each document is a match summary plus the match's attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tramline.functions import vectors
from tramline.operators.joins import split_by_bloom_filter
from tramline.operators.sizing import fits_broadcast
from tramline.sources.schemas import EMBEDDING_SIZE

FILTERABLE_COLUMNS = ("match_round", "tournament_name", "tournament_level")
ATTRIBUTE_COLUMNS = (*FILTERABLE_COLUMNS, "tournament_surface", "tournament_league")
DOCUMENT_COLUMNS = ("row_id", "match_summary", *ATTRIBUTE_COLUMNS)


def build_summary_corpus(enriched: DataFrame) -> DataFrame:
    """Return one document per enriched match with a non-null summary."""
    return enriched.where("match_summary IS NOT NULL").select(*DOCUMENT_COLUMNS)


def build_story_corpus(stories: DataFrame, matches: DataFrame) -> DataFrame:
    """Return one document per source story that joins to a clean match."""
    return build_summary_corpus(_join_match_attributes(stories, matches))


def get_story_vectors(stories: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the story corpus's valid precomputed embeddings with their filterable columns."""
    documents = _join_match_attributes(usable(stories), matches).where(
        "match_summary IS NOT NULL"
    )
    return documents.select("row_id", "embedding", *FILTERABLE_COLUMNS)


def usable(df: DataFrame, size: int = EMBEDDING_SIZE) -> DataFrame:
    """Filter to rows whose `embedding` is a non-zero vector of `size` finite values."""
    return df.where(vectors.is_valid_vector("embedding", size))


def _join_match_attributes(stories: DataFrame, matches: DataFrame) -> DataFrame:
    attributes = matches.select("row_id", *ATTRIBUTE_COLUMNS)
    # If the join would shuffle both sides, first prune matches with no story using a Bloom filter.
    if not any(
        side.isStreaming or fits_broadcast(side) for side in (stories, attributes)
    ):
        attributes, _ = split_by_bloom_filter(attributes, stories, ["row_id"])
    return stories.withColumnRenamed("story", "match_summary").join(
        attributes, "row_id"
    )
