"""Catalog of dimension values and their case and whitespace variants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower, struct, trim

from tramline.model.players import build_player_profiles
from tramline.semantic.fields import MATCH_DIMENSIONS, PLAYER_DIMENSIONS


def count_dimension_values(matches: DataFrame, players: DataFrame) -> DataFrame:
    """Return the `row_count` per `dimension` and `value` in the clean tables, including nulls.

    Values that differ only in case or surrounding spaces are treated as variants. `usual_value`
    is the most frequent variant, and `missed_rows` counts the rows with other variants, which an
    exact filter on `value` would miss.
    """
    player_values = _unpivot_dimensions(
        build_player_profiles(players), PLAYER_DIMENSIONS
    )
    grouped = (
        _unpivot_dimensions(matches, MATCH_DIMENSIONS)
        .union(player_values)
        .groupBy("dimension", "value")
    )
    variant_window = Window.partitionBy("dimension", lower(trim("value")))
    return grouped.agg(count("*").alias("row_count")).select(
        "*",
        F.min(struct(-col("row_count"), "value"))
        .over(variant_window)["value"]
        .alias("usual_value"),
        (F.sum("row_count").over(variant_window) - col("row_count")).alias(
            "missed_rows"
        ),
    )


def _unpivot_dimensions(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    string_values = df.select(*(col(name).cast("string") for name in dimensions))
    return string_values.unpivot([], list(dimensions), "dimension", "value")
