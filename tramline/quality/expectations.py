"""Data quality metrics and the expectations declared on the clean tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from tramline.functions.sql import any_of, is_one_of
from tramline.model.cleaning import SERVE_COLUMNS, SIDES

# Accepted values for the declared expectations.
ACCEPTED_ROUNDS = ("R16", "R32", "F", "SF", "QF")
ACCEPTED_HANDS = ("Right", "Left", "Unknown")
EARLIEST_DATE = date(1950, 1, 1)

KNOWN_ROUNDS = ("R128", "R64", "R32", "R16", "QF", "SF", "F", "RR")


@dataclass(frozen=True)
class DataMetric:
    """An integer metric computed by a SQL aggregate over columns of a table.

    Row-count metrics also have a `violation` predicate, so violating rows can be listed and
    counts can be summed across subsets of a table.
    """

    name: str
    columns: tuple[str, ...]
    aggregate: str
    violation: str | None = None


@dataclass(frozen=True)
class Expectation:
    """A metric and its pass condition, a SQL predicate on `value` and `rows_measured`."""

    name: str
    metric: DataMetric
    passes: str = "value = 0"


def violation_count(name: str, columns: Sequence[str], violation: str) -> DataMetric:
    """Count the rows where `violation` is true. A null result is not a violation."""
    return DataMetric(name, tuple(columns), f"count_if({violation})", violation)


def null_count(column: str) -> DataMetric:
    """Count the nulls in a column."""
    return violation_count("null_count", [column], f"{column} IS NULL")


def unaccepted_value_count(column: str, accepted: Sequence[str]) -> DataMetric:
    """Count the non-null values that are not in `accepted`."""
    return violation_count(
        "unaccepted_values", [column], f"NOT {is_one_of(column, accepted)}"
    )


def missing_or_early_count(column: str, earliest: date) -> DataMetric:
    """Count the dates that are null or before `earliest`."""
    return violation_count(
        "missing_or_early", [column], f"({column} >= DATE '{earliest}') IS NOT TRUE"
    )


def part_exceeds_whole_count(part: str, whole: str) -> DataMetric:
    """Count the matches in which the `part` count exceeds its total, `whole`, for either player."""
    pairs = [(f"{side}_{part}", f"{side}_{whole}") for side in SIDES]
    columns = [column for pair in pairs for column in pair]
    return violation_count(
        "part_exceeds_whole", columns, any_of(" > ".join(pair) for pair in pairs)
    )


MATCH_EXPECTATIONS = (
    *(
        Expectation(f"no_null_{column}", null_count(column))
        for column in ("tournament_id", "match_id", "winner_id", "loser_id")
    ),
    Expectation("valid_round", unaccepted_value_count("match_round", ACCEPTED_ROUNDS)),
    Expectation("valid_dates", missing_or_early_count("match_date", EARLIEST_DATE)),
    Expectation(
        "no_invalid_first_serve",
        part_exceeds_whole_count("first_serve_points_won", "first_serves_in"),
    ),
    Expectation(
        "no_invalid_break_points",
        part_exceeds_whole_count("break_points_saved", "break_points_faced"),
    ),
)
PLAYER_EXPECTATIONS = (
    Expectation("valid_winner_hand", unaccepted_value_count("hand", ACCEPTED_HANDS)),
)
DECLARED_EXPECTATIONS = {
    "matches_clean": MATCH_EXPECTATIONS,
    "players_clean": PLAYER_EXPECTATIONS,
}

# Additional checks that surface quality issues in the source feed. Not part of the regular report.
PLAUSIBILITY_EXPECTATIONS = (
    Expectation("known_round", unaccepted_value_count("match_round", KNOWN_ROUNDS)),
    Expectation(
        "distinct_opponents",
        violation_count(
            "equal_values", ["winner_id", "loser_id"], "winner_id = loser_id"
        ),
    ),
    Expectation(
        "serves_within_points",
        part_exceeds_whole_count("first_serves_in", "service_points"),
    ),
    Expectation(
        "no_negative_counts",
        violation_count(
            "negative_values", SERVE_COLUMNS, f"least({', '.join(SERVE_COLUMNS)}) < 0"
        ),
    ),
    Expectation(
        "duration_mostly_known",
        null_count("match_duration_minutes"),
        passes="5 * value <= rows_measured",
    ),
)
