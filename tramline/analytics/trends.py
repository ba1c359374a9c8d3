"""Match trends by season, surface and rank gap."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tramline.functions.sql import first_label
from tramline.model.appearances import SEASON
from tramline.semantic.metrics import METRICS


def compute_upsets_by_rank_gap(
    matches: DataFrame, band_starts: Sequence[int] = (1, 10, 50, 100, 500)
) -> DataFrame:
    """Compute the upset rate by surface, match format and rank gap band."""
    bands = {
        f"gap < {end}": f"{start}-{end - 1}" for start, end in pairwise(band_starts)
    }
    band = first_label(bands | {"true": f"{band_starts[-1]}+"})
    rank_gaps = matches.selectExpr(
        "*", f"{METRICS['average_ranking_difference'].value} AS gap"
    )
    return (
        rank_gaps.where(col("gap") >= band_starts[0])
        .groupBy(
            "tournament_surface", "tournament_best_of_sets", expr(f"{band} AS gap_band")
        )
        .agg(
            expr("count(*) AS ranked_matches"),
            METRICS["total_upsets"].column,
            METRICS["upset_percentage"].column,
        )
    )


def compute_ace_trends(matches: DataFrame) -> DataFrame:
    """Compute average aces per match by league, surface and season.

    Includes the previous season's average and a five-season rolling average.
    """
    group_cols = ["tournament_league", "tournament_surface"]
    season_totals = (
        matches.selectExpr(
            *group_cols, SEASON, f"{METRICS['average_aces_per_match'].value} AS aces"
        )
        .where("season IS NOT NULL AND aces IS NOT NULL")
        .groupBy(*group_cols, "season")
        .agg(expr("count(*) AS measured_matches"), expr("sum(aces) AS aces"))
    )

    def rolling_average(start: int, end: int):
        window = (
            Window.partitionBy(*group_cols).orderBy("season").rangeBetween(start, end)
        )
        return F.sum("aces").over(window) / F.sum("measured_matches").over(window)

    return season_totals.select(
        *group_cols,
        "season",
        "measured_matches",
        expr("aces / measured_matches AS average_aces_per_match"),
        rolling_average(-1, -1).alias("previous_average"),
        rolling_average(-4, 0).alias("five_season_average"),
    )
