"""Queries about players: profiles, records and ratings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tramline.analytics import estimates, ratings
from tramline.analytics import players as records
from tramline.model import players as register
from tramline.model.cleaning import SIDES
from tramline.queries.inputs import (
    read_clean_matches,
    read_clean_players,
    open_warehouse,
)


def player_profiles(
    spark: SparkSession, data_dir: str, as_of: date = date(2026, 1, 1)
) -> DataFrame:
    """Return each player's full name, generation and age in the year of `as_of`."""
    return register.build_player_profiles(read_clean_players(spark, data_dir), as_of)


def matches_with_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each match to its winner and loser profiles."""
    profile_cols = ("full_name", "country", "gender", "hand", "generation")
    joined_df = register.with_match_profiles(
        read_clean_matches(spark, data_dir),
        read_clean_players(spark, data_dir),
        profile_cols,
    )
    player_cols = [f"{side}_{name}" for side in SIDES for name in ("id", *profile_cols)]
    return joined_df.select("row_id", "match_date", "tournament_name", *player_cols)


def player_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's wins, losses, titles, best rank and career span."""
    return records.compute_career_stats(
        read_clean_matches(spark, data_dir), read_clean_players(spark, data_dir)
    )


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the head-to-head record and most recent winner for each pair of opponents."""
    return records.head_to_head(read_clean_matches(spark, data_dir))


def player_serve_and_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's share of serve and return points won, by surface."""
    return records.compute_serve_and_return_stats(read_clean_matches(spark, data_dir))


def player_pressure_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's win-loss record in tight sets, battles and comebacks."""
    return records.compute_pressure_records(
        read_clean_matches(spark, data_dir, spread=True)
    )


def win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's longest and current win streaks."""
    return records.win_streaks(read_clean_matches(spark, data_dir))


def rolling_year_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's record over the 52 weeks before every event they played."""
    return records.compute_rolling_form(read_clean_matches(spark, data_dir))


def season_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's ranking by season, to track rank changes."""
    return records.compute_rank_history(read_clean_matches(spark, data_dir))


def approximate_active_players(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct player counts per league and season from persisted sketches."""
    sketches_table = open_warehouse(spark, output_dir).table("player_sketches")
    sketches_table.replace(
        estimates.build_season_sketches(read_clean_matches(spark, data_dir))
    )
    return estimates.estimate_active_players(sketches_table.read())


def season_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's Elo rating at the end of every season they played."""
    return ratings.compute_season_elo(read_clean_matches(spark, data_dir))


def player_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit all-time Bradley-Terry strengths so that players who never met can be ranked."""
    return ratings.fit_bradley_terry(read_clean_matches(spark, data_dir))


def player_circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the player graph, within which ratings are comparable."""
    return ratings.find_player_components(read_clean_matches(spark, data_dir))
