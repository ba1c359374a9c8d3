"""Queries over the semantic model's metrics, dimensions and filters."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from tramline.model.appearances import SEASON
from tramline.queries.inputs import (
    EXAMPLE_ROLES,
    read_clean_matches,
    read_clean_players,
)
from tramline.semantic import metrics, reports
from tramline.semantic.catalog import count_dimension_values
from tramline.semantic.query import Condition, Field, SemanticModel, fact_metric
from tramline.semantic.requests import answer_requests
from tramline.sources.readers import SourceFolder

_YEAR = Field("match_date", grain="year")


def _matches(spark: SparkSession, data_dir: str) -> SemanticModel:
    return SemanticModel(read_clean_matches(spark, data_dir))


def _load_semantic_model(spark: SparkSession, data_dir: str) -> SemanticModel:
    return SemanticModel(
        read_clean_matches(spark, data_dir), read_clean_players(spark, data_dir)
    )


def _with_season(df: DataFrame) -> DataFrame:
    return df.selectExpr("year(match_year) AS season", "* EXCEPT (match_year)")


def hard_court_break_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the winners' average break-point conversion on hard courts."""
    metrics_df = _matches(spark, data_dir).query(
        ["break point conversion"], filters=["hard court"]
    )
    return metrics_df.toDF("average_breakpoint_conversion")


def serve_metrics_by_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten serve metrics by court surface."""
    return _matches(spark, data_dir).query(
        metrics.SERVE_METRICS, by=["tournament_surface"]
    )


def break_point_metrics_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six break-point metrics by tournament level."""
    return _matches(spark, data_dir).query(
        metrics.BREAK_POINT_METRICS, by=["tournament_level"]
    )


def length_metrics_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven count and length metrics by round and match format."""
    dimensions = ["match_round", "tournament_best_of_sets"]
    return _matches(spark, data_dir).query(metrics.LENGTH_METRICS, dimensions)


def upset_metrics_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly upset metrics and the rank, seed and age gaps between opponents."""
    dimensions = [Field("match_date", grain="month")]
    return _matches(spark, data_dir).query(metrics.UPSET_METRICS, dimensions)


def all_metrics_by_tournament(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 29 metrics for each tournament."""
    return _matches(spark, data_dir).query(
        list(metrics.METRICS), by=["tournament_name"]
    )


def entry_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare results between qualifiers, wild cards and direct entrants by tournament level."""
    return _matches(spark, data_dir).query(
        ["total_matches", "upset_percentage", "average_ranking_difference"],
        by=["tournament_level", "winner_entry", "loser_entry"],
    )


def hand_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare results between left- and right-handed players by surface."""
    return _load_semantic_model(spark, data_dir).query(
        ["total_matches", "average_aces_per_match", "upset_percentage"],
        by=["tournament_surface", Field("hand", "winner"), Field("hand", "loser")],
    )


def ad_hoc_metric_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query long hard-court finals by year, winner's country and loser's hand, using synonyms."""
    return _load_semantic_model(spark, data_dir).query(
        ["match count", "upset rate", "aces per match"],
        by=[
            Field("date", grain="year"),
            Field("nationality", side="winner"),
            Field("handedness", side="loser"),
        ],
        filters=["finals", "hard court"],
        where=[Condition("match length", ">", 120)],
    )


def facts_by_player_age(
    spark: SparkSession, data_dir: str, as_of: date = date(2026, 1, 1)
) -> DataFrame:
    """Compute ad hoc aggregates of match facts by the winner's age in the year of `as_of`."""
    model = SemanticModel(
        read_clean_matches(spark, data_dir),
        read_clean_players(spark, data_dir),
        as_of=as_of,
    )
    facts = {
        "min": "winning player rank",
        "max": "aces by winner",
        "avg": "match length",
    }
    selected_metrics = [
        "match count",
        *(fact_metric(agg_func, fact) for agg_func, fact in facts.items()),
    ]
    return model.query(selected_metrics, by=[Field("current age", side="winner")])


def generation_win_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each generation's share of wins by season and gender."""
    wins_df = _load_semantic_model(spark, data_dir).query(
        ["total_matches", "matches_with_age_advantage"],
        by=[_YEAR, Field("gender", "winner"), Field("generation", "winner")],
    )
    total_wins = F.sum("total_matches").over(
        Window.partitionBy("season", "winner_gender")
    )
    return _with_season(wins_df).select(
        "season",
        col("winner_gender").alias("gender"),
        col("winner_generation").alias("generation"),
        "total_matches",
        try_divide(100 * col("total_matches"), total_wins).alias("win_share"),
        "matches_with_age_advantage",
    )


def country_metrics_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics by winner and loser country for a restricted and an unrestricted role."""
    matches_df = read_clean_matches(spark, data_dir)
    players_df = read_clean_players(spark, data_dir)
    dimensions = [Field("country", "winner"), Field("country", "loser")]
    role_dfs = [
        SemanticModel(matches_df, players_df, role)
        .query(["total_matches", "upset_percentage"], dimensions)
        .select(lit(role).alias("caller_role"), "*")
        for role in EXAMPLE_ROLES
    ]
    return reduce(DataFrame.union, role_dfs)


def named_filter_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline metrics for each of the five named filters."""
    return reports.metrics_by_filter(
        read_clean_matches(spark, data_dir), metrics.HEADLINE_METRICS
    )


def metrics_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of the headline metrics over season, surface and level, with subtotals."""
    grouping_flags = dict(
        season="by_season", tournament_surface="by_surface", tournament_level="by_level"
    )
    matches_df = read_clean_matches(spark, data_dir).selectExpr("*", SEASON)
    return reports.cube(matches_df, metrics.HEADLINE_METRICS, grouping_flags)


def formatted_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten percentage metrics by surface, with formatted display strings."""
    metrics_df = _matches(spark, data_dir).query(
        reports.PERCENTAGE_METRICS, by=["tournament_surface"]
    )
    unpivoted_df = reports.one_row_per_metric(metrics_df, reports.PERCENTAGE_METRICS)
    return unpivoted_df.selectExpr(
        "*", f"{reports.as_percentage('value')} AS formatted"
    )


def season_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each season's five tournaments with the most upsets, most aces and shortest matches."""
    descending_by_metric = {
        "upset_percentage": True,
        "average_aces_per_match": True,
        "average_match_duration": False,
    }
    metrics_df = _matches(spark, data_dir).query(
        list(descending_by_metric), by=[_YEAR, "tournament_name"]
    )
    valid_df = _with_season(metrics_df).dropna(subset=["season", "tournament_name"])
    return reports.leaderboards(valid_df, descending_by_metric, within=["season"], k=5)


def fact_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric fact's completeness, range, mean and median."""
    return reports.fact_profile(read_clean_matches(spark, data_dir))


def answer_metric_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved metric requests, applying each caller's row access policy."""
    sources = SourceFolder(spark, data_dir)
    matches_df = read_clean_matches(spark, data_dir, spread=True)
    players_df = read_clean_players(spark, data_dir)
    return answer_requests(
        sources.metric_requests, sources.model_terms, matches_df, players_df
    )


def dimension_value_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each declared dimension's values, including spelling variants a filter would miss."""
    return count_dimension_values(
        read_clean_matches(spark, data_dir), read_clean_players(spark, data_dir)
    )
