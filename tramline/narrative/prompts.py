"""Build LLM prompts for match summaries."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit

from tramline.functions.conversions import format_two_decimals
from tramline.functions.sql import all_of, literal
from tramline.model.percentages import (
    CONVERSION_RATIOS,
    RATIOS,
    SAVE_RATIOS,
    with_percentages,
)

INSTRUCTIONS = (
    "You are a tennis reporter. Describe the match below in a single paragraph, relying on "
    "nothing but its data.\n"
    "Lead with whatever sets it apart, such as a gap in age or rank or its length, and convey "
    "its mood: a comeback, a battle, a domination or simply a routine win.\n"
    "Stay truthful. Only a 7-6 set is tight. Call it a battle only if it went to five sets out "
    "of five, or to three out of three with a tight one.\n"
    "Let the statistics explain the result, but put them into words and quote no figures."
)

# Template for the prompt's match data. Placeholders are columns of the enriched match.
MATCH_DATA_TEMPLATE = """\
Tournament: {tournament_name} ({tournament_level})
Surface: {tournament_surface}
Round: {match_round}
Duration: {match_duration_minutes} minutes
Winner:
- Rank: {winner_rank}
- Aces: {winner_aces}
- Age: {winner_age}
- Double Faults: {winner_double_faults}
- First Serves In: {winner_first_serves_in}
- First Serve Points Won: {winner_first_serve_points_won}
- Second Serve Points Won: {winner_second_serve_points_won}
- Service Games: {winner_service_games}
- Break Points Saved: {winner_break_points_saved}
- First serve percentage: {winner_first_serve_percentage}
- First serve win percentage: {winner_first_serve_win_percentage}
- Break Points Conversion Rate: {winner_break_point_conversion_rate}
- Break Points Save Percentage: {winner_break_point_save_percentage}
Loser:
- Player ID: {loser_id}
- Rank: {loser_rank}
- Age: {loser_age}
- Aces: {loser_aces}
- Double Faults: {loser_double_faults}
- First Serves In: {loser_first_serves_in}
- First Serve Points Won: {loser_first_serve_points_won}
- Second Serve Points Won: {loser_second_serve_points_won}
- Service Games: {loser_service_games}
- Break Points Saved: {loser_break_points_saved}
- Break Points Faced: {loser_break_points_faced}
- First serve percentage: {loser_first_serve_percentage}
- First serve win percentage: {loser_first_serve_win_percentage}
- Break Points Conversion Rate: {loser_break_point_conversion_rate}
- Break Points Save Percentage: {loser_break_point_save_percentage}
Score: {match_score}"""
_NOT_APPLICABLE = "N/A"
_OPTIONAL_COLUMNS = {*CONVERSION_RATIOS, *SAVE_RATIOS}
_COLUMN_PREFIXES = {
    column: prefix for prefix, column, _, _ in Formatter().parse(MATCH_DATA_TEMPLATE)
}

HAS_PROMPT = all_of(
    f"{name} IS NOT NULL" for name in _COLUMN_PREFIXES if name not in _OPTIONAL_COLUMNS
)


def _format_column(column: str) -> str:
    if column in _OPTIONAL_COLUMNS:
        return f"coalesce({format_two_decimals(column)}, {literal(_NOT_APPLICABLE)})"
    if column in RATIOS or column.endswith("_age"):
        return format_two_decimals(column)
    return f"string({column})"


def with_prompts(matches: DataFrame, instructions: str = INSTRUCTIONS) -> DataFrame:
    """Add `match_data` (the rendered template) and `prompt` (the instructions plus `match_data`).

    Both are null if any value other than a break-point rate is null, which avoids paying for
    inference on matches with incomplete data.
    """
    concat_args = ", ".join(
        f"{literal(prefix)}, {_format_column(name)}"
        for name, prefix in _COLUMN_PREFIXES.items()
    )
    return (
        with_percentages(matches)
        .selectExpr("*", f"concat({concat_args}) AS match_data")
        .withColumn(
            "prompt", concat(lit(f"{instructions}\nMatch data:\n"), "match_data")
        )
    )
