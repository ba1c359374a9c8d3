"""Audits that compare rows with each other or with the players table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from tramline.model.appearances import explode_appearances, own
from tramline.model.cleaning import MATCH_COLUMNS
from tramline.model.players import with_player_columns
from tramline.operators.changes import content_hash
from tramline.operators.joins import lookup_join, anti_join
from tramline.operators.quantiles import build_histogram, value_at_rank
from tramline.sources.scratch import materialize

MATCH_NATURAL_KEY = ("tournament_id", "match_id", "winner_id", "loser_id")
_DAYS_PER_YEAR = 365.25


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the duplicated non-null values of `key` as `key_value` and `row_count`."""
    grouped = df.where(f"{key} IS NOT NULL").groupBy(col(key).alias("key_value"))
    return grouped.agg(expr("count(*) AS row_count")).where("row_count > 1")


def find_orphan_player_ids(matches: DataFrame, players: DataFrame) -> DataFrame:
    """Return player IDs that are referenced by `matches` but missing from `players`.

    Aggregates before the join to avoid skew.
    """
    referenced_ids = (
        explode_appearances(matches)
        .groupBy("player_id")
        .agg(
            expr("count_if(won) AS as_winner"),
            expr("count_if(lost) AS as_loser"),
            expr("min(match_date) AS first_date"),
            expr("max(match_date) AS last_date"),
        )
    )
    return anti_join(referenced_ids, players, ["player_id"])


def find_duplicate_matches(matches: DataFrame) -> DataFrame:
    """Return matches loaded more than once. `versions = 1` indicates exact duplicates.

    Requires `loaded_at`. The first pass shuffles only a hash of the natural key. The few rows with
    a repeated hash are then grouped by the full key, with a content hash of their 42 columns to
    distinguish versions.
    """
    hashed = matches.withColumn("identity", xxhash64(*MATCH_NATURAL_KEY))
    duplicate_hashes = materialize(
        hashed.groupBy("identity").count().where("count > 1").drop("count")
    )
    candidates = lookup_join(
        hashed, duplicate_hashes, ["identity"], ["row_id"], "left_semi"
    )
    versions = candidates.groupBy(*MATCH_NATURAL_KEY, content_hash(MATCH_COLUMNS)).agg(
        expr("count(*) AS copies"), expr("max(struct(loaded_at, row_id)) AS latest")
    )
    return (
        versions.groupBy(*MATCH_NATURAL_KEY)
        .agg(
            expr("sum(copies) AS copies"),
            expr("count(*) AS versions"),
            expr("max(latest).row_id AS latest_row_id"),
        )
        .where("copies > 1")
    )


def age_mismatches(
    matches: DataFrame, players: DataFrame, tolerance: float = 1.0
) -> DataFrame:
    """Return appearances whose recorded age and birthdate disagree by over `tolerance` years."""
    appearances = explode_appearances(matches).selectExpr(
        "row_id",
        "if(won, 'winner', 'loser') AS side",
        "player_id",
        f"{own('age')} AS recorded_age",
        "match_date",
    )
    return (
        with_player_columns(
            appearances, players, {"player_id": {"birthdate": "birthdate"}}
        )
        .selectExpr(
            "* EXCEPT (match_date, birthdate)",
            f"datediff(match_date, birthdate) / {_DAYS_PER_YEAR}D AS expected_age",
        )
        .where(expr("abs(recorded_age - expected_age)") > tolerance)
    )


def duration_outliers(
    matches: DataFrame,
    by: Sequence[str] = ("tournament_surface", "tournament_best_of_sets"),
    iqr_multiplier: float = 3.0,
) -> DataFrame:
    """Return durations that are non-positive or outside their group's IQR bounds.

    The bounds lie `iqr_multiplier` interquartile ranges beyond the lower and upper quartiles.
    """
    duration_col = "match_duration_minutes"
    durations = matches.select("row_id", duration_col, *by).where(
        f"{duration_col} IS NOT NULL"
    )
    quartiles = (
        build_histogram(durations, by, duration_col)
        .groupBy(*by)
        .agg(
            expr(f"{value_at_rank(duration_col, '(n + 3) DIV 4')} AS lower_quartile"),
            expr(
                f"{value_at_rank(duration_col, '(3 * n + 3) DIV 4')} AS upper_quartile"
            ),
        )
    )
    margin = f"{iqr_multiplier}D * (double(upper_quartile) - lower_quartile)"
    within_bounds = f"{duration_col} BETWEEN lower_quartile - {margin} AND upper_quartile + {margin}"
    return (
        lookup_join(
            durations, materialize(quartiles), by, ["row_id"], "inner", null_safe=True
        )
        .where(f"{duration_col} <= 0 OR NOT {within_bounds}")
        .drop(*by)
    )
