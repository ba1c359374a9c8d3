"""Parse match scores into sets and classify each match's mood."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tramline.functions import scores
from tramline.functions.sql import alias_expressions

MOODS = ("battle", "comeback", "domination")


def explode_match_sets(
    matches: DataFrame, keep: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Explode each clean match into one row per set, numbered from 1."""
    sets_expr = (
        f"arrays_zip({scores.winner_games('match_score')}, {scores.loser_games('match_score')}, "
        f"{scores.tiebreak_points('match_score')})"
    )
    return matches.selectExpr(
        *keep, f"posexplode({sets_expr}) AS (index, games)"
    ).selectExpr(
        *keep,
        "index + 1 AS set_number",
        "games.`0` AS winner_games",
        "games.`1` AS loser_games",
        "games.`2` AS tiebreak_points",
        f"{scores.is_tiebreak_set('games.`0`', 'games.`1`')} AS tight",
    )


def with_moods(matches: DataFrame) -> DataFrame:
    """Add set counts and the three mood flags to clean matches. The new columns are never null.

    `battle` means five sets out of five, or three out of three with a tight (tiebreak) set.
    `comeback` means the winner lost the first set. `domination` means the winner lost no sets and
    none was tight. All flags are false for annotated scores. `winner_tight_sets` and
    `loser_tight_sets` break down `tight_sets` by who won the set.
    """
    score_expr = "coalesce(match_score, '')"
    outcome_expr = (
        f"struct(won < lost AS lost, {scores.is_tiebreak_set('won', 'lost')} AS tight)"
    )
    games_args = f"{scores.winner_games(score_expr)}, {scores.loser_games(score_expr)}"
    count_exprs = {
        "sets_played": "size(_sets)",
        "tight_sets": "size(array_remove(_sets.tight, false))",
        "winner_tight_sets": "size(filter(_sets, one -> one.tight AND NOT one.lost))",
        "_finished": f"size(_sets) > 0 AND NOT {scores.is_annotated(score_expr)}",
    }
    derived_exprs = {
        "loser_tight_sets": "tight_sets - winner_tight_sets",
        "battle": "_finished AND sets_played <=> tournament_best_of_sets "
        "AND (sets_played = 5 OR sets_played = 3 AND tight_sets > 0)",
        "comeback": "_finished AND get(_sets, 0).lost",
        "domination": "_finished AND tight_sets = 0 AND NOT array_contains(_sets.lost, true)",
    }
    return (
        matches.selectExpr(
            "*", f"zip_with({games_args}, (won, lost) -> {outcome_expr}) AS _sets"
        )
        .selectExpr("*", *alias_expressions(count_exprs))
        .selectExpr("* EXCEPT (_sets, _finished)", *alias_expressions(derived_exprs))
    )
