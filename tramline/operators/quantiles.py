"""Exact order statistics without collecting a group's values into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tramline.operators.sequences import with_running_totals


def build_histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and distinct value (including null), with its count and rank range.

    `copies` is the number of rows with that value. `first_place` and `last_place` are its first
    and last 1-based rank among the group's `n` non-null values in ascending order.
    """
    counts = df.groupBy(*group_cols, value_col).count()
    counts = counts.selectExpr("*", f"if({value_col} IS NULL, 0, count) AS places")
    return with_running_totals(counts, group_cols, [value_col], ["places"]).selectExpr(
        *group_cols,
        value_col,
        "count AS copies",
        "running_places - places + 1 AS first_place",
        "running_places AS last_place",
        "overall_places AS n",
    )


def value_at_rank(value_col: str, rank_expr: str) -> str:
    """Return a SQL aggregate over `build_histogram` output that selects the value at a given rank.

    `rank_expr` is a SQL expression and may reference `n`.
    """
    return f"max(if({rank_expr} BETWEEN first_place AND last_place, {value_col}, NULL))"
