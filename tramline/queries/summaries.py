"""Queries that parse scores and generate or validate match summaries."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tramline.model import sets
from tramline.narrative.claims import find_unsupported_claims
from tramline.narrative.prompts import with_prompts
from tramline.narrative.rules import with_rule_based_summary
from tramline.operators.inference import ModelLoader, make_per_text_loader
from tramline.plans import completions
from tramline.queries.inputs import read_clean_matches, open_warehouse
from tramline.sources.readers import SourceFolder

# Offline stub for a hosted language model.
_DIGEST_MODEL = make_per_text_loader(
    lambda text: hashlib.sha256(text.encode()).hexdigest()
)


def match_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each match score into one row per set."""
    return sets.explode_match_sets(read_clean_matches(spark, data_dir, spread=True))


def classify_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each match was a battle, a comeback or a domination."""
    labelled_df = sets.with_moods(read_clean_matches(spark, data_dir, spread=True))
    return labelled_df.select("row_id", "sets_played", "tight_sets", *sets.MOODS)


def match_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the language model prompt for each match summary."""
    prompts_df = with_prompts(read_clean_matches(spark, data_dir, spread=True))
    return prompts_df.select("row_id", "match_data", "prompt")


def complete_prompts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = "sha-256",
    load_model: ModelLoader = _DIGEST_MODEL,
    rows_per_commit: int = completions.ROWS_PER_COMMIT,
    min_commits: int = completions.MIN_COMMITS,
) -> DataFrame:
    """Run inference on each match's data and persist the output, skipping rows already stored."""
    matches_df = with_prompts(read_clean_matches(spark, data_dir, spread=True))
    prompts_df = matches_df.selectExpr("row_id", "match_data AS prompt")
    table = open_warehouse(spark, output_dir).table("completions", "row_id")
    return completions.complete_prompts(
        prompts_df, table, model_name, load_model, rows_per_commit, min_commits
    )


def rule_based_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a factual summary of each match without a language model."""
    return with_rule_based_summary(
        read_clean_matches(spark, data_dir, spread=True)
    ).selectExpr("row_id", "match_summary IS NOT NULL AS has_summary", "match_summary")


def unsupported_story_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source stories that claim a match classification the score does not support."""
    return find_unsupported_claims(
        SourceFolder(spark, data_dir).stories, read_clean_matches(spark, data_dir)
    )
