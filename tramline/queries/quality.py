"""Queries that measure and audit data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tramline.model.appearances import SEASON
from tramline.model.cleaning import clean_matches
from tramline.quality import audits, measure
from tramline.quality.conversions import find_match_failures, find_player_failures
from tramline.quality.expectations import (
    MATCH_EXPECTATIONS,
    PLAUSIBILITY_EXPECTATIONS,
    PLAYER_EXPECTATIONS,
)
from tramline.quality.history import get_latest_measurement, record_measurement
from tramline.queries.inputs import (
    read_clean_matches,
    read_clean_players,
    open_warehouse,
)
from tramline.sources.readers import SourceFolder


def _with_table_name(name: str, df: DataFrame) -> DataFrame:
    return df.select(lit(name).alias("table_name"), "*")


def _read_matches_with_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_matches(
        SourceFolder(spark, data_dir).matches, keep=["row_id", "loaded_at"]
    )


def quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the nine declared expectations, then persist and return the pass/fail results."""
    tables = {
        "matches_clean": read_clean_matches(spark, data_dir),
        "players_clean": read_clean_players(spark, data_dir),
    }
    history = open_warehouse(spark, output_dir).quality_results
    record_measurement(history, measure.quality_report(tables))
    return get_latest_measurement(history).select(
        "table_name", "expectation", "value", "passed"
    )


def quality_violation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that violate each expectation, for correction at the source."""
    match_violations_df = measure.find_violating_rows(
        read_clean_matches(spark, data_dir), MATCH_EXPECTATIONS, "row_id"
    )
    player_violations_df = measure.find_violating_rows(
        read_clean_players(spark, data_dir), PLAYER_EXPECTATIONS, "bigint(player_id)"
    )
    return _with_table_name("matches_clean", match_violations_df).union(
        _with_table_name("players_clean", player_violations_df)
    )


def quality_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill half-hourly quality measurements from the matches' load timestamps."""
    return measure.backfill_measurements(
        _read_matches_with_load_time(spark, data_dir), MATCH_EXPECTATIONS
    )


def custom_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run plausibility checks by season to locate data quality issues."""
    matches_df = read_clean_matches(spark, data_dir).selectExpr("*", SEASON)
    results_df = measure.measure(matches_df, PLAUSIBILITY_EXPECTATIONS, by=["season"])
    return results_df.select(
        "season", "expectation", "value", "rows_measured", "passed"
    )


def conversion_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that fail conversion: lenient builds null them and strict builds reject them."""
    sources = SourceFolder(spark, data_dir)
    return find_match_failures(sources.matches).union(
        find_player_failures(sources.players)
    )


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate values of the declared keys, `match_id` and `player_id`."""
    match_duplicates_df = audits.find_duplicate_keys(
        read_clean_matches(spark, data_dir), "match_id"
    )
    player_duplicates_df = audits.find_duplicate_keys(
        read_clean_players(spark, data_dir), "player_id"
    )
    return _with_table_name("matches_enriched", match_duplicates_df).union(
        _with_table_name("players_clean", player_duplicates_df)
    )


def orphan_player_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find player IDs referenced by matches but missing from the players table."""
    return audits.find_orphan_player_ids(
        read_clean_matches(spark, data_dir), read_clean_players(spark, data_dir)
    )


def repeated_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches loaded more than once, as exact duplicates or conflicting versions."""
    return audits.find_duplicate_matches(_read_matches_with_load_time(spark, data_dir))


def age_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recorded ages more than a year off the age derived from the player's birthdate."""
    return audits.age_mismatches(
        read_clean_matches(spark, data_dir), read_clean_players(spark, data_dir)
    )


def duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find match durations that are outliers for their surface and format."""
    return audits.duration_outliers(read_clean_matches(spark, data_dir))
