"""Unpivot matches into appearances, with one row per match and player."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Chronological sort keys for matches, ascending with nulls first.
MATCH_ORDER = ("match_date", "tournament_id", "match_number", "row_id")
APPEARANCE_ORDER = (*MATCH_ORDER, "lost")

MATCH_NUMBER = "bigint(match_id) AS match_number"
SEASON = "year(match_date) AS season"


def explode_appearances(matches: DataFrame, with_unknown: bool = False) -> DataFrame:
    """Explode each clean match into a winner row and a loser row in a single scan.

    Adds `player_id`, `won`, `lost` and `match_number`. Rows with a null `player_id` are dropped
    unless `with_unknown` is set. Use `own` and `opponents` to select other per-side columns.
    """
    appearances = matches.selectExpr(
        "*", "explode(array(true, false)) AS won"
    ).selectExpr("*", f"{own('id')} AS player_id", "NOT won AS lost", MATCH_NUMBER)
    return appearances if with_unknown else appearances.where("player_id IS NOT NULL")


def own(name: str) -> str:
    """Return SQL for the player's value of a winner/loser column pair, such as "rank"."""
    return f"if(won, winner_{name}, loser_{name})"


def opponents(name: str) -> str:
    """Return SQL for the opponent's value of a winner/loser column pair."""
    return f"if(won, loser_{name}, winner_{name})"
