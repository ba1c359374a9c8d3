"""Tournament editions, title holders and notable matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_last, expr

from tramline.functions.sql import all_of
from tramline.model.appearances import SEASON, explode_appearances
from tramline.model.players import join_player_profiles
from tramline.operators.ranking import top_k_per_group
from tramline.semantic.fields import FILTERS

_IS_FINAL = FILTERS["final_round_matches"]


def summarize_editions(matches: DataFrame) -> DataFrame:
    """Summarize each edition's name, start date, player count, finalists and champion's minutes.

    Names and players are aggregated in two stages to spread a skewed edition across tasks.
    """
    matches = matches.where("tournament_id IS NOT NULL")
    edition_metadata = (
        matches.groupBy("tournament_id", "tournament_name")
        .agg(expr("count(*) AS uses"), expr("min(match_date) AS start_date"))
        .groupBy("tournament_id")
        .agg(
            expr(
                "min_by(tournament_name, struct(tournament_name IS NULL, -uses, tournament_name))"
            ).alias("tournament_name"),
            expr("min(start_date) AS start_date"),
            expr("sum(uses) AS match_rows"),
        )
    )
    player_stats = (
        explode_appearances(matches, with_unknown=True)
        .groupBy("tournament_id", "player_id")
        .agg(
            expr(f"max(if(won AND {_IS_FINAL}, row_id, NULL)) AS final_won"),
            expr(f"max(if(lost AND {_IS_FINAL}, row_id, NULL)) AS final_lost"),
            expr(
                "sum(if(won AND player_id IS NOT NULL, match_duration_minutes, NULL)) minutes"
            ),
        )
    )
    edition_stats = player_stats.groupBy("tournament_id").agg(
        expr("count(player_id) AS players"),
        expr("max_by(player_id, final_won) AS champion_id"),
        expr("max_by(player_id, final_lost) AS runner_up_id"),
        expr("max_by(minutes, final_won) AS champion_minutes"),
    )
    return edition_metadata.join(edition_stats, "tournament_id")


def get_title_leaders(
    matches: DataFrame,
    players: DataFrame,
    filter_name: str = "grand_slam_matches",
    k: int = 10,
) -> DataFrame:
    """Return each league's top `k` players by title count, after applying the named filter."""
    finals = matches.where(
        all_of(
            [
                FILTERS[filter_name],
                _IS_FINAL,
                "winner_id IS NOT NULL",
                "tournament_id IS NOT NULL",
            ]
        )
    )
    title_counts = finals.groupBy(
        "tournament_league", col("winner_id").alias("player_id")
    ).agg(
        expr("count(DISTINCT tournament_id) AS titles"),
        expr("max(match_date) AS latest_title"),
    )
    order_by = [desc("titles"), expr("bigint(player_id)")]
    leaders = top_k_per_group(title_counts, ["tournament_league"], order_by, k)
    enriched = join_player_profiles(
        leaders, players, full_name="full_name", country="country"
    )
    player_cols = ["player_id", "full_name", "country"]
    return enriched.select(
        "tournament_league", "position", *player_cols, "titles", "latest_title"
    )


def longest_matches(matches: DataFrame, players: DataFrame, k: int = 10) -> DataFrame:
    """Each season's `k` longest matches. Names are looked up for those matches only."""
    valid_matches = matches.where(
        "match_date IS NOT NULL AND match_duration_minutes IS NOT NULL"
    )
    order_by = [desc("match_duration_minutes"), "row_id"]
    longest = top_k_per_group(
        valid_matches.selectExpr("*", SEASON), ["season"], order_by, k
    )
    longest = join_player_profiles(
        longest, players, "winner_id", winner_name="full_name"
    )
    longest = join_player_profiles(longest, players, "loser_id", loser_name="full_name")
    return longest.select(
        "season",
        "position",
        "row_id",
        "match_duration_minutes",
        "tournament_name",
        "match_round",
        "winner_name",
        "loser_name",
        "match_score",
    )


def get_latest_matches(matches: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` most recent matches, ranked deterministically, as a table preview."""
    latest = top_k_per_group(matches, [], [desc_nulls_last("match_date"), "row_id"], k)
    preview_cols = [
        "tournament_name",
        "match_round",
        "winner_id",
        "loser_id",
        "match_score",
    ]
    return latest.select("position", "row_id", *preview_cols)
