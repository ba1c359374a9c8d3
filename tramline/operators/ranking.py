"""Top-k ranking within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str | Column],
    order_cols: Sequence[str | Column],
    k: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the top `k` rows of each group, ranked from 1. `order_cols` should break all ties.

    Spark limits each group to `k` rows per task before the shuffle, so a large group never lands
    in a single partition. With no `group_cols`, the whole input is ranked using a bounded heap
    per task.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    if not group_cols:
        df = df.orderBy(*order_cols).limit(k)
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= k)


def first_per_group(
    df: DataFrame,
    group_cols: Sequence[str | Column],
    order_cols: Sequence[str | Column],
) -> DataFrame:
    """Return the first row of each group, ordered by `order_cols`."""
    return top_k_per_group(df, group_cols, order_cols, 1, "_position").drop("_position")


def rounded_score_desc(decimals: int = 6) -> Column:
    """Return a descending sort key on `score`, rounded to ignore floating-point noise."""
    return expr(f"floor(score * 1e{decimals} + 0.5D)").desc()
