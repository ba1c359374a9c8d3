"""Player profiles and the winner and loser joins between matches and players."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tramline.functions.sql import alias_expressions, first_label
from tramline.model.cleaning import SIDES
from tramline.operators.joins import HotKeys, join_on, lookup_join

# Maps each generation to its last birth year (inclusive).
GENERATIONS = {
    "Greatest Generation": 1927,
    "Silent Generation": 1945,
    "Baby Boomers": 1964,
    "Gen X": 1980,
    "Millennials": 1996,
    "Gen Z": 2012,
}

PROFILE_EXPRESSIONS = {
    "player_id": "player_id",
    "full_name": "concat(first_name, ' ', last_name)",
    "country": "country",
    "gender": "gender",
    "hand": "hand",
    "generation": first_label(
        {
            f"year(birthdate) <= {last_year}": name
            for name, last_year in GENERATIONS.items()
        }
    ),
}


def player_age(as_of: date | None = None) -> str:
    """Return SQL for the age a player reaches in the year of `as_of` (default: current year)."""
    return f"({as_of.year if as_of else 'year(current_date())'} - year(birthdate))"


def build_player_profiles(players: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return each clean player's id, full name, country, gender, hand, generation and age."""
    return players.selectExpr(
        *alias_expressions(PROFILE_EXPRESSIONS), f"{player_age(as_of)} AS player_age"
    )


def with_player_columns(
    df: DataFrame,
    players: DataFrame,
    columns: Mapping[str, Mapping[str, str]],
    salt_columns: Sequence[str] = ("row_id",),
) -> DataFrame:
    """Left join player attributes onto `df` by player id.

    `columns` maps a join key, such as `winner_id`, to the new columns and their expressions over
    clean players. All rows are preserved, with nulls for null or unmatched ids. The join is skipped
    for keys with no new columns. `salt_columns` distinguishes a player's rows to mitigate skew.
    """
    joined_df = df
    for id_column, expressions in columns.items():
        if expressions:
            lookup_df = players.selectExpr(
                f"player_id AS {id_column}", *alias_expressions(expressions)
            )
            join_keys = [id_column]
            joined_df = lookup_join(
                joined_df,
                lookup_df,
                join_keys,
                salt_columns,
                hot_keys=HotKeys(df, join_keys),
            )
    return joined_df


def with_match_profiles(
    matches: DataFrame, players: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Add winner and loser profile attributes, prefixed by side (e.g. `winner_country`)."""
    columns = {
        f"{side}_id": {
            f"{side}_{name}": PROFILE_EXPRESSIONS[name] for name in attributes
        }
        for side in SIDES
    }
    return with_player_columns(matches, players, columns)


def join_player_profiles(
    df: DataFrame, players: DataFrame, id_column: str = "player_id", **attributes: str
) -> DataFrame:
    """Add profile attributes to a report that has few rows per player, and therefore no skew."""
    columns = alias_expressions(
        {name: PROFILE_EXPRESSIONS[attribute] for name, attribute in attributes.items()}
    )
    profiles = players.selectExpr(f"player_id AS {id_column}", *columns)
    return join_on(df, profiles, [id_column], "left")
