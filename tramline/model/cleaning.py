"""Transform raw feeds into clean matches and players.

Cleaning is a single projection that never drops or merges rows, so it works the same on tables,
streams and change feeds. Values that cannot be converted become null; `quality.conversions`
reports those values and can fail a build on them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tramline.functions import conversions as convert
from tramline.functions.sql import alias_expressions, literal
from tramline.sources.schemas import SERVE_COUNTS

SIDES = ("winner", "loser")

# Mappings from feed codes to the labels used in the clean tables.
LEVELS = {"G": "Grand Slam", "M": "Masters", "A": "ATP Tour", "F": "Futures"}
ENTRY_TYPES = {
    "WC": "Wild Card",
    "Q": "Qualifier",
    "LL": "Lucky Loser",
    "PR": "Protected Rating",
}
HANDS = {"R": "Right", "L": "Left"}
DIRECT_ENTRY = "Draw"
MISSING_MARKER = "nan"


class ColumnRule(NamedTuple):
    """Maps the raw column `source` to a clean column, applying `convert` if provided."""

    source: str
    convert: Callable[[str], str] | None = None

    @property
    def expression(self) -> str:
        """The SQL expression that computes the clean value from a raw row."""
        return self.convert(self.source) if self.convert else self.source


def _build_side_rules(side: str, unlisted_entry: str) -> dict[str, ColumnRule]:
    converters = {
        "id": convert.decimal_text,
        "seed": convert.whole_number_from_text,
        "entry": lambda code: convert.decode(
            code, ENTRY_TYPES, otherwise=unlisted_entry
        ),
        "age": convert.finite,
        "rank": convert.whole_number,
        "rank_points": convert.whole_number,
    }
    return {
        f"{side}_{name}": ColumnRule(f"{side}_{name}", converter)
        for name, converter in converters.items()
    }


MATCH_RULES = {
    "tournament_id": ColumnRule("tourney_id"),
    "tournament_name": ColumnRule("tourney_name"),
    "tournament_level": ColumnRule(
        "tourney_level", lambda code: convert.decode(code, LEVELS)
    ),
    "tournament_draw_size": ColumnRule("draw_size"),
    "tournament_league": ColumnRule("league"),
    "tournament_best_of_sets": ColumnRule("best_of"),
    "tournament_surface": ColumnRule("surface"),
    "match_id": ColumnRule("match_num", convert.decimal_text),
    "match_round": ColumnRule("round"),
    "match_date": ColumnRule("tourney_date"),
    "match_duration_minutes": ColumnRule("minutes", convert.whole_number),
    # The fallbacks differ intentionally: reports treat unmapped winner entries as direct entries.
    **_build_side_rules("winner", unlisted_entry=literal(DIRECT_ENTRY)),
    **_build_side_rules(
        "loser", unlisted_entry=f"nullif(loser_entry, {literal(MISSING_MARKER)})"
    ),
    "match_score": ColumnRule("score"),
    **{
        f"{side}_{name}": ColumnRule(f"{side[0]}_{raw_name}", convert.whole_number)
        for side in SIDES
        for raw_name, name in SERVE_COUNTS.items()
    },
}

PLAYER_RULES = {
    "player_id": ColumnRule("player_id", convert.decimal_text),
    "first_name": ColumnRule("name_first"),
    "last_name": ColumnRule("name_last"),
    "hand": ColumnRule("hand", lambda code: convert.decode(code, HANDS)),
    "country": ColumnRule("country"),
    "gender": ColumnRule("gender"),
    "birthdate": ColumnRule("birthdate", convert.compact_date),
}

MATCH_COLUMNS = tuple(MATCH_RULES)
PLAYER_COLUMNS = tuple(PLAYER_RULES)
SERVE_COLUMNS = tuple(
    f"{side}_{name}" for side in SIDES for name in SERVE_COUNTS.values()
)


def clean_matches(raw_df: DataFrame, keep: Sequence[str] = ("row_id",)) -> DataFrame:
    """Return the columns in `keep`, followed by the 42 clean match columns."""
    return _apply_rules(raw_df, MATCH_RULES, keep)


def clean_players(raw_df: DataFrame) -> DataFrame:
    """Return the seven clean player columns."""
    return _apply_rules(raw_df, PLAYER_RULES, keep=())


def _apply_rules(
    raw_df: DataFrame, rules: Mapping[str, ColumnRule], keep: Sequence[str]
) -> DataFrame:
    return raw_df.selectExpr(
        *keep,
        *alias_expressions({name: rule.expression for name, rule in rules.items()}),
    )
