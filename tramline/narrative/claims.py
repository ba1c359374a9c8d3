"""Validate the claims in a match summary against the score."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tramline.functions.sql import any_of, literal
from tramline.model.sets import MOODS, with_moods


def mention_count_expr(normalized_text: str, mood: str) -> str:
    """Return SQL that counts mentions of `mood` not directly preceded by "not a".

    `normalized_text` must be the output of `normalize_text_expr`.
    """
    return f"regexp_count({normalized_text}, ' {mood}(?<! not a {mood})(?= )')"


def normalize_text_expr(text: str) -> str:
    """Return SQL that normalizes `text` to lowercase words with exactly one space around each."""
    return (
        rf"regexp_replace(concat(' ', lower({text}), ' '), r'[^\p{{L}}\p{{N}}]+', ' ')"
    )


def has_unsupported_claim(normalized_text: str) -> str:
    """Return a SQL predicate for whether the text claims a mood whose flag is false for the row.

    `normalized_text` must be the output of `normalize_text_expr`.
    """
    return any_of(
        f"NOT {mood} AND {mention_count_expr(normalized_text, mood)} > 0"
        for mood in MOODS
    )


def find_unsupported_claims(stories: DataFrame, matches: DataFrame) -> DataFrame:
    """Return one row per story and claimed mood that the match score does not support.

    Stories are reduced to three mention counts before the join to avoid shuffling their text.
    """
    mention_counts_df = stories.selectExpr(
        "row_id", f"{normalize_text_expr('story')} AS words"
    ).selectExpr(
        "row_id",
        *(f"{mention_count_expr('words', mood)} AS {mood}_mentions" for mood in MOODS),
    )
    stack_args = ", ".join(
        f"{literal(mood)}, {mood}_mentions, {mood}" for mood in MOODS
    )
    return (
        with_moods(mention_counts_df.join(matches, "row_id"))
        .selectExpr(
            "row_id",
            "match_score",
            f"stack({len(MOODS)}, {stack_args}) AS (claim, mentions, holds)",
        )
        .where("mentions > 0 AND NOT holds")
        .selectExpr("row_id", "claim", "bigint(mentions) AS mentions", "match_score")
    )
