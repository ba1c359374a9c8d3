"""Dimension, fact and filter definitions, with field lookup by name or synonym."""

from __future__ import annotations

from functools import cache

from tramline.model.cleaning import SERVE_COLUMNS, SIDES
from tramline.model.players import PROFILE_EXPRESSIONS
from tramline.semantic.metrics import METRICS
from tramline.semantic.synonyms import SYNONYMS

MATCH_DIMENSIONS = (
    "tournament_surface",
    "tournament_level",
    "tournament_name",
    "match_round",
    "match_date",
    "winner_entry",
    "loser_entry",
    "winner_id",
    "loser_id",
)
PLAYER_DIMENSIONS = tuple(PROFILE_EXPRESSIONS)
DATE_GRAINS = ("year", "quarter", "month", "week")

NUMERIC_FACTS = (
    "match_duration_minutes",
    "tournament_best_of_sets",
    "tournament_draw_size",
    *(
        f"{side}_{name}"
        for side in SIDES
        for name in ("seed", "age", "rank", "rank_points")
    ),
    *SERVE_COLUMNS,
)
MATCH_FACTS = (*NUMERIC_FACTS, "match_score")
PLAYER_FACTS = ("player_age",)

# Maps each filter name to the (column, value) pair of its equality predicate.
FILTERED_VALUES = {
    "clay_court_matches": ("tournament_surface", "Clay"),
    "final_round_matches": ("match_round", "F"),
    "grand_slam_matches": ("tournament_level", "Grand Slam"),
    "grass_court_matches": ("tournament_surface", "Grass"),
    "hard_court_matches": ("tournament_surface", "Hard"),
}
FILTERS = {
    name: f"{column} = '{value}'" for name, (column, value) in FILTERED_VALUES.items()
}

DECLARED_FIELDS = {
    "metric": tuple(METRICS),
    "dimension": MATCH_DIMENSIONS + PLAYER_DIMENSIONS,
    "fact": MATCH_FACTS + PLAYER_FACTS,
    "filter": tuple(FILTERS),
}


class FieldError(ValueError):
    """Raised when a query references an undeclared field or uses a field incorrectly."""


@cache
def terms(kind: str) -> dict[str, str]:
    """Map the lowercase names and synonyms of all fields of this kind to their declared names."""
    return {
        term: name
        for name in DECLARED_FIELDS[kind]
        for term in (name, name.replace("_", " "), *SYNONYMS.get(name, ()))
    }


def resolve_field_name(term: str, *kinds: str) -> str:
    """Resolve `term` to a field of one of `kinds`, ignoring case and surrounding whitespace."""
    for kind in kinds:
        if name := terms(kind).get(term.strip().lower()):
            return name
    raise FieldError(f"{term!r} is not a declared {' or '.join(kinds)}")
