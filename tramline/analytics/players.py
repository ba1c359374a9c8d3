"""Per-player statistics.

Matches can be heavily skewed towards one player id, so each job pre-aggregates before shuffling
by player, and none runs a window function over a player's individual matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, max_by, struct, unix_date, zeroifnull

from tramline.functions.conversions import percent
from tramline.model.appearances import (
    MATCH_NUMBER,
    MATCH_ORDER,
    APPEARANCE_ORDER,
    SEASON,
    explode_appearances,
    opponents,
    own,
)
from tramline.model.cleaning import SIDES
from tramline.model.players import join_player_profiles
from tramline.model.sets import with_moods
from tramline.operators.sequences import find_longest_runs


def compute_career_stats(matches: DataFrame, players: DataFrame) -> DataFrame:
    """Compute each player's wins, losses, titles, best rank, aces and first and last match dates.

    Players missing from `players` are included.
    """
    career_stats = (
        explode_appearances(matches)
        .groupBy("player_id")
        .agg(
            expr("count_if(won) AS wins"),
            expr("count_if(lost) AS losses"),
            expr("100 * count_if(won) / count(*) AS win_percentage"),
            expr(
                "count(DISTINCT if(won AND match_round = 'F', tournament_id, NULL)) AS titles"
            ),
            expr(f"min(if({own('rank')} > 0, {own('rank')}, NULL)) AS best_rank"),
            expr(f"sum({own('aces')}) AS aces"),
            expr("min(match_date) AS first_date"),
            expr("max(match_date) AS last_date"),
        )
    )
    enriched = join_player_profiles(career_stats, players, full_name="full_name")
    return enriched.select("player_id", "full_name", *career_stats.columns[1:])


def head_to_head(matches: DataFrame) -> DataFrame:
    """Compute the record of each pair of opponents. `player_a` has the numerically lower id."""
    valid_matches = matches.where("winner_id != loser_id").selectExpr(
        "*", MATCH_NUMBER, "bigint(winner_id) < bigint(loser_id) AS a_won"
    )
    pair_stats = valid_matches.groupBy(
        expr("if(a_won, winner_id, loser_id) AS player_a"),
        expr("if(a_won, loser_id, winner_id) AS player_b"),
    ).agg(
        expr("count(*) AS meetings"),
        expr("count_if(a_won) AS wins_a"),
        expr("count_if(NOT a_won) AS wins_b"),
        expr("min(match_date) AS first_date"),
        expr("max(match_date) AS last_date"),
        max_by("a_won", struct(*MATCH_ORDER)).alias("a_won_last"),
    )
    return pair_stats.selectExpr(
        "* EXCEPT (a_won_last)", "if(a_won_last, player_a, player_b) AS last_winner_id"
    )


def compute_serve_and_return_stats(matches: DataFrame) -> DataFrame:
    """Compute serve and return point win percentages per player and surface, as ratios of sums."""
    for side in SIDES:
        points_won = (
            f"double({side}_first_serve_points_won) + {side}_second_serve_points_won"
        )
        matches = matches.selectExpr("*", f"{points_won} AS {side}_serve_wins").where(
            f"{side}_service_points > 0 AND {side}_serve_wins IS NOT NULL"
        )
    served, received = (
        f"sum(double({stat('service_points')}))" for stat in (own, opponents)
    )
    serve_pct = percent(f"sum({own('serve_wins')})", served)
    return_pct = percent(f"{received} - sum({opponents('serve_wins')})", received)
    return (
        explode_appearances(matches)
        .groupBy("player_id", "tournament_surface")
        .agg(
            expr("count(*) AS appearances"),
            expr(f"{serve_pct} AS serve_points_won_percentage"),
            expr(f"{return_pct} AS return_points_won_percentage"),
        )
    )


def compute_pressure_records(matches: DataFrame) -> DataFrame:
    """Count the tight sets, `battle` matches and comebacks that each player won and lost."""
    return (
        explode_appearances(with_moods(matches))
        .groupBy("player_id")
        .agg(
            expr(f"sum({own('tight_sets')}) AS tight_sets_won"),
            expr(f"sum({opponents('tight_sets')}) AS tight_sets_lost"),
            expr("count_if(battle AND won) AS battles_won"),
            expr("count_if(battle AND lost) AS battles_lost"),
            expr("count_if(comeback AND won) AS comebacks_made"),
            expr("count_if(comeback AND lost) AS comebacks_conceded"),
        )
    )


def win_streaks(matches: DataFrame) -> DataFrame:
    """Compute each player's longest win streak, its date range, and their current streak."""
    results = explode_appearances(matches).select("player_id", *APPEARANCE_ORDER, "won")
    return find_longest_runs(
        results, ["player_id"], APPEARANCE_ORDER, "won", "match_date"
    ).toDF(
        "player_id", "longest_streak", "streak_start", "streak_end", "current_streak"
    )


def compute_rolling_form(matches: DataFrame, lookback_days: int = 364) -> DataFrame:
    """Compute each player's record over the `lookback_days` before each of their match dates."""
    daily_results = (
        explode_appearances(matches.where("match_date IS NOT NULL"))
        .groupBy("player_id", "match_date")
        .agg(expr("count_if(won) AS wins"), expr("count_if(lost) AS losses"))
        .withColumn("day", unix_date("match_date"))
    )
    player_window = Window.partitionBy("player_id").orderBy("day")
    lookback_window = player_window.rangeBetween(-lookback_days, -1)
    return daily_results.select(
        "player_id",
        "match_date",
        zeroifnull(F.sum("wins").over(lookback_window)).alias("prior_wins"),
        zeroifnull(F.sum("losses").over(lookback_window)).alias("prior_losses"),
        (col("day") - lag("day").over(player_window)).alias("days_since_last"),
    ).selectExpr(
        "* EXCEPT (days_since_last)",
        f"{percent('prior_wins', 'prior_wins + prior_losses')} AS prior_win_percentage",
        "days_since_last",
    )


def compute_rank_history(matches: DataFrame) -> DataFrame:
    """Compute each player's best and closing rank per season, and places gained year over year."""
    appearances = explode_appearances(
        matches.where("match_date IS NOT NULL")
    ).selectExpr("*", SEASON, f"{own('rank')} AS rank")
    season_ranks = (
        appearances.where("rank > 0")
        .groupBy("player_id", "season")
        .agg(
            F.min("rank").alias("best_rank"),
            max_by("rank", struct(*APPEARANCE_ORDER)).alias("closing_rank"),
        )
    )
    prev_season_window = (
        Window.partitionBy("player_id").orderBy("season").rangeBetween(-1, -1)
    )
    places_gained = F.max("closing_rank").over(prev_season_window) - col("closing_rank")
    return season_ranks.withColumn("places_gained", places_gained)
