"""Queries that build the warehouse tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tramline.analytics.tournaments import get_latest_matches
from tramline.model.access import apply_row_policy
from tramline.narrative.summarizers import Summarizer
from tramline.plans import runs, steps
from tramline.plans.ingestion import LineLoader
from tramline.queries.inputs import EXAMPLE_ROLES, read_clean_players, open_warehouse
from tramline.sources.readers import SourceFolder
from tramline.sources.scratch import new_scratch_path


def clean_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the clean matches table, renaming columns, decoding codes and casting types."""
    warehouse = open_warehouse(spark, output_dir)
    steps.load_matches(warehouse, SourceFolder(spark, data_dir).matches)
    return warehouse.matches_clean.read()


def clean_players(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the clean players table, decoding handedness and parsing birthdates."""
    warehouse = open_warehouse(spark, output_dir)
    steps.load_players(warehouse, SourceFolder(spark, data_dir).players, replace=True)
    return warehouse.players_clean.read()


def enrich_matches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    summarizer: Summarizer | None = None,
) -> DataFrame:
    """Write the enriched table, adding ten percentages and a text summary to each clean match."""
    warehouse = open_warehouse(spark, output_dir, summarizer=summarizer)
    steps.load_matches(warehouse, SourceFolder(spark, data_dir).matches)
    steps.update_enriched(warehouse)
    return warehouse.matches_enriched.read()


def build_all_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the clean, enriched, index and quality tables, and report on each."""
    sources = SourceFolder(spark, data_dir)
    return runs.build_all(
        open_warehouse(spark, output_dir), sources.matches, sources.players
    )


def ingest_match_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load comma-separated result lines into a raw match table, quarantining malformed ones."""
    loader = LineLoader(spark, output_dir or new_scratch_path(spark, "ingestion"))
    loader.load(SourceFolder(spark, data_dir).match_lines)
    return loader.outcomes()


def players_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean player rows visible to a restricted and an unrestricted role."""
    players = read_clean_players(spark, data_dir)
    role_views = [
        apply_row_policy(players, role).select(lit(role).alias("caller_role"), "*")
        for role in EXAMPLE_ROLES
    ]
    return reduce(DataFrame.union, role_views)


def match_preview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the ten most recent enriched matches, building the table if it does not exist."""
    enriched_table = (warehouse := open_warehouse(spark, output_dir)).matches_enriched
    if not enriched_table.exists():
        enrich_matches(spark, data_dir, warehouse.root)
    return get_latest_matches(enriched_table.read())
