"""The ten serve and break-point percentages of a match."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from tramline.functions.conversions import percent
from tramline.functions.sql import alias_expressions
from tramline.model.cleaning import SIDES


class Ratio(NamedTuple):
    """A numerator (`part`) and denominator (`whole`), as SQL expressions over a clean match."""

    part: str
    whole: str


def _build_serve_ratios(side: str) -> dict[str, Ratio]:
    service_points = f"{side}_service_points"
    first_serves_in = f"{side}_first_serves_in"
    return {
        f"{side}_first_serve_percentage": Ratio(first_serves_in, service_points),
        f"{side}_first_serve_win_percentage": Ratio(
            f"{side}_first_serve_points_won", first_serves_in
        ),
        f"{side}_second_serve_win_percentage": Ratio(
            f"{side}_second_serve_points_won",
            f"(double({service_points}) - {first_serves_in})",
        ),
    }


def _break_point_ratio(numerator: str, server: str) -> Ratio:
    faced_column = f"{server}_break_points_faced"
    return Ratio(numerator, f"if({faced_column} > 0, {faced_column}, NULL)")


SERVE_RATIOS = _build_serve_ratios("winner") | _build_serve_ratios("loser")
CONVERSION_RATIOS = {
    f"{side}_break_point_conversion_rate": _break_point_ratio(
        f"double({server}_break_points_faced) - {server}_break_points_saved", server
    )
    for side, server in zip(SIDES, reversed(SIDES))
}
SAVE_RATIOS = {
    f"{side}_break_point_save_percentage": _break_point_ratio(
        f"{side}_break_points_saved", side
    )
    for side in SIDES
}
RATIOS = SERVE_RATIOS | CONVERSION_RATIOS | SAVE_RATIOS


def with_percentages(matches: DataFrame) -> DataFrame:
    """Add any missing percentage columns to clean matches, without rounding or clamping."""
    existing_columns = set(matches.columns)
    missing_exprs = {
        name: percent(*ratio)
        for name, ratio in RATIOS.items()
        if name not in existing_columns
    }
    return (
        matches.selectExpr("*", *alias_expressions(missing_exprs))
        if missing_exprs
        else matches
    )
