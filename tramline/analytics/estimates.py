"""Approximate aggregations using fixed-size sketches, where exact results would need a large shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, hll_sketch_agg, percentile_approx

from tramline.model.appearances import SEASON, explode_appearances

# 2^15 registers give a standard error of about 0.6% in at most 32 KB per sketch.
_REGISTER_BITS = 15
_RANK_ACCURACY = 10_000
_SKETCH_AGGREGATES = (
    "sum(match_rows) AS match_rows",
    "hll_sketch_estimate(hll_union_agg(sketch)) AS players",
)


def build_season_sketches(matches_df: DataFrame) -> DataFrame:
    """Return the match count and a HyperLogLog sketch of player IDs per league and season."""
    appearances_df = explode_appearances(
        matches_df.where("match_date IS NOT NULL"), with_unknown=True
    )
    return appearances_df.groupBy("tournament_league", expr(SEASON)).agg(
        expr("count_if(won) AS match_rows"),
        hll_sketch_agg("player_id", _REGISTER_BITS).alias("sketch"),
    )


def estimate_active_players(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct players per league and season; a null season marks the league rollup."""
    group_cols = ["tournament_league", "season"]
    return sketches_df.groupingSets([group_cols, group_cols[:1]], *group_cols).agg(
        *map(expr, _SKETCH_AGGREGATES)
    )


def estimate_active_players_between(
    sketches_df: DataFrame, start_season: int, end_season: int
) -> DataFrame:
    """Estimate distinct players per league over an inclusive season range without rescanning matches."""
    filtered_df = sketches_df.where(col("season").between(start_season, end_season))
    return filtered_df.groupBy("tournament_league").agg(*map(expr, _SKETCH_AGGREGATES))


def estimate_duration_quantiles(
    matches_df: DataFrame,
    group_cols: Sequence[str],
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate match duration percentiles per group, as columns like `p50`, within 0.01% rank error."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles_df = (
        matches_df.where("match_duration_minutes IS NOT NULL")
        .groupBy(*group_cols)
        .agg(
            expr("count(*) AS measured_matches"),
            percentile_approx(
                "match_duration_minutes", probabilities, _RANK_ACCURACY
            ).alias("found"),
        )
    )
    percentile_exprs = [
        f"found[{index}] AS p{percentile}"
        for index, percentile in enumerate(percentiles)
    ]
    return quantiles_df.selectExpr(*group_cols, "measured_matches", *percentile_exprs)
