"""Evaluate a table of saved metric requests, applying each caller's row access policy."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tramline.functions.sql import all_of, first_label, is_one_of
from tramline.model.cleaning import SIDES
from tramline.operators.sizing import fits_broadcast
from tramline.semantic.batches import CONDITION, answer_batch
from tramline.semantic.fields import DECLARED_FIELDS, FILTERED_VALUES, PLAYER_DIMENSIONS


def resolve_requests(requests: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Validate each request's terms against the declared fields and a synonym table.

    Adds a `valid` flag and the request columns that `answer_batch` expects.
    """
    for kind in ("metric", "dimension", "filter"):
        requests = _resolve_field_name(requests, synonyms, kind)
    is_player_dim = f"coalesce({is_one_of('dimension_name', PLAYER_DIMENSIONS)}, false)"
    is_valid = all_of(
        [
            "metric_name IS NOT NULL",
            "dimension_term IS NULL OR dimension_name IS NOT NULL",
            "filter_term IS NULL OR filter_name IS NOT NULL",
            f"NOT {is_player_dim} OR coalesce({is_one_of('player_side', SIDES)}, false)",
        ]
    )
    dim_expr = (
        f"if({is_player_dim}, concat(player_side, '_', dimension_name), dimension_name)"
    )
    cases = " ".join(
        f"WHEN '{name}' THEN struct('{column}', '=', false, array('{value}'))"
        for name, (column, value) in FILTERED_VALUES.items()
    )
    return requests.selectExpr(
        "*",
        f"{is_valid} AS valid",
        "caller_role AS role",
        f"array_compact(array({dim_expr})) AS dimensions",
        f"array_compact(array(cast(CASE filter_name {cases} END AS {CONDITION}))) AS conditions",
    )


def _resolve_field_name(
    requests: DataFrame, synonyms: DataFrame, kind: str
) -> DataFrame:
    term_column = f"{kind}_term"
    declared_names = DECLARED_FIELDS[kind]
    field_synonyms = synonyms.where(is_one_of("field_name", declared_names))
    return (
        requests.withColumn(term_column, expr(f"lower(trim({term_column}))"))
        .join(
            field_synonyms.selectExpr(f"term AS {term_column}", "field_name"),
            term_column,
            "left",
        )
        .selectExpr(
            "* EXCEPT (field_name)",
            f"if({is_one_of(term_column, declared_names)}, {term_column}, field_name) AS {kind}_name",
        )
    )


def answer_requests(
    requests: DataFrame, synonyms: DataFrame, matches: DataFrame, players: DataFrame
) -> DataFrame:
    """Return one row per request and group, or a single "rejected" row for an invalid request."""
    resolved = resolve_requests(requests, synonyms)
    valid_requests = resolved.where("valid")
    batches = (
        [valid_requests]
        if fits_broadcast(players)
        else _split_by_player_side(valid_requests)
    )
    results = reduce(
        DataFrame.union, (answer_batch(batch, matches, players) for batch in batches)
    )
    accepted = results.selectExpr(
        "request_id", "'ok' AS status", "get(group_values, 0) AS group_value", "value"
    )
    rejected = resolved.where("NOT valid").selectExpr(
        "request_id", "'rejected' AS status"
    )
    return accepted.unionByName(rejected, allowMissingColumns=True)


def _split_by_player_side(requests: DataFrame) -> list[DataFrame]:
    """Split requests by the player join they need: none, winner or loser.

    Each player join then shuffles only the match data needed by that side's requests.
    """
    side_cases = {
        is_one_of(
            "get(dimensions, 0)", (f"{side}_{name}" for name in PLAYER_DIMENSIONS)
        ): side
        for side in SIDES
    }
    return [
        requests.where(expr(first_label(side_cases)).eqNullSafe(side))
        for side in (None, *SIDES)
    ]
