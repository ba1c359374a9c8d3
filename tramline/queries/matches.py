"""Queries about tournaments, trends and individual matches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tramline.analytics import estimates, predictions, tournaments, trends
from tramline.queries.inputs import read_clean_matches, read_clean_players

TRAINING_CUTOFF = date(2015, 1, 1)


def tournament_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each edition's field, champion, runner-up and the champion's time on court."""
    return tournaments.summarize_editions(read_clean_matches(spark, data_dir))


def grand_slam_title_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten players with the most Grand Slam titles in each league."""
    return tournaments.get_title_leaders(
        read_clean_matches(spark, data_dir), read_clean_players(spark, data_dir)
    )


def longest_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each season's ten longest matches, with the players' names."""
    return tournaments.longest_matches(
        read_clean_matches(spark, data_dir), read_clean_players(spark, data_dir)
    )


def upsets_by_rank_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the upset rate by rank gap, surface and format."""
    return trends.compute_upsets_by_rank_gap(read_clean_matches(spark, data_dir))


def surface_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute aces per match by season, surface and league."""
    return trends.compute_ace_trends(read_clean_matches(spark, data_dir))


def approximate_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate match duration quantiles by surface, level and format."""
    group_cols = ["tournament_surface", "tournament_level", "tournament_best_of_sets"]
    return estimates.estimate_duration_quantiles(
        read_clean_matches(spark, data_dir), group_cols
    )


def win_probability_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict win probabilities from `cutoff` onward with a model trained on earlier matches."""
    return predictions.win_probabilities(read_clean_matches(spark, data_dir), cutoff)


def duration_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Estimate match durations from points played, to impute missing values."""
    return predictions.estimated_durations(read_clean_matches(spark, data_dir), cutoff)
