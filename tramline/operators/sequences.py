"""Order-dependent operators that scale to groups of any size.

A window partitioned by a key sends all rows of that key to one task. These operators instead
range-partition the rows into evenly sized blocks, process each block independently, and merge one
small partial aggregate per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lit,
    row_number,
    spark_partition_id,
    when,
    zeroifnull,
)

from tramline.operators.joins import join_on
from tramline.operators.sizing import estimate_task_count, get_shuffle_partitions
from tramline.sources.scratch import materialize

_BLOCK_COLUMN = "_block"
_COPIES_PER_TASK = 100_000


def _assign_range_blocks(
    df: DataFrame, order_cols: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Add each row's range partition ID as its block. Lower blocks hold only earlier rows."""
    partitioned = (
        df.repartitionByRange(num_partitions, *order_cols)
        if num_partitions
        else df.repartitionByRange(*order_cols)
    )
    return partitioned.withColumn(_BLOCK_COLUMN, spark_partition_id())


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add a running total and a group total for each non-null integer column in `value_cols`.

    `running_NAME` is the group's cumulative sum up to and including the current row, ordered by
    `order_cols`, which must be unique within a group. `overall_NAME` sums the whole group.
    """
    # Range boundaries are sampled, so materialize to give both consumers below the same blocks.
    blocks = materialize(_assign_range_blocks(df, [*group_cols, *order_cols]))
    group_window = Window.partitionBy(*group_cols).orderBy(_BLOCK_COLUMN)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        blocks.groupBy(*group_cols, _BLOCK_COLUMN)
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .select(
            *group_cols,
            _BLOCK_COLUMN,
            *(
                zeroifnull(F.sum(name).over(preceding_window)).alias(f"running_{name}")
                for name in value_cols
            ),
            *(
                F.sum(name).over(full_window).alias(f"overall_{name}")
                for name in value_cols
            ),
        )
    )
    block_window = Window.partitionBy(*group_cols, _BLOCK_COLUMN).orderBy(*order_cols)
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    running_totals = {
        f"running_{name}": col(f"running_{name}") + F.sum(name).over(running_window)
        for name in value_cols
    }
    joined = join_on(
        blocks, offsets, [*group_cols, _BLOCK_COLUMN], "inner", null_safe=True
    )
    return joined.withColumns(running_totals).drop(_BLOCK_COLUMN)


def find_longest_runs(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    flag_col: str,
    label_col: str,
) -> DataFrame:
    """Find each group's longest and final run of consecutive rows where `flag_col` is true.

    Returns the group columns, the run lengths `longest` and `final`, and the `label_col` values of
    the first and last row of the earliest longest run as `first_label` and `last_label`.
    """
    # Set the partition count explicitly, or Spark would coalesce partitions by compressed size.
    num_partitions = max(get_shuffle_partitions(df), estimate_task_count(df))
    blocks = _assign_range_blocks(
        df, [*group_cols, *order_cols], num_partitions
    ).repartitionById(num_partitions, col(_BLOCK_COLUMN))
    segments = _find_candidate_runs(blocks, group_cols, order_cols, flag_col, label_col)
    if group_cols:
        segments = segments.repartition(num_partitions, *group_cols)
    # A segment with `piece` 0 continues the previous block's last one; any other starts a new run.
    segment_window = Window.partitionBy(*group_cols).orderBy(_BLOCK_COLUMN, "piece")
    non_empty_block = f"if(length > 0, {_BLOCK_COLUMN}, NULL)"
    runs = (
        segments.withColumn("run", count_if(col("piece") > 0).over(segment_window))
        .groupBy(*group_cols, "run")
        .agg(
            expr("sum(length) AS run_length"),
            expr(f"min_by(first_label, {non_empty_block}) AS first_label"),
            expr(f"max_by(last_label, {non_empty_block}) AS last_label"),
        )
    )
    return (
        runs.groupBy(*group_cols)
        .agg(
            expr(
                "max(struct(run_length AS longest, -run, first_label, last_label)) AS best"
            ),
            expr("max_by(run_length, run) AS final"),
        )
        .select(
            *group_cols, "best.longest", "best.first_label", "best.last_label", "final"
        )
    )


def _find_candidate_runs(
    blocks: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    flag_col: str,
    label_col: str,
) -> DataFrame:
    """Split each block where `flag_col` is false, keeping its first, last and longest segments."""
    block_window = Window.partitionBy(*group_cols, _BLOCK_COLUMN)
    running_window = block_window.orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, 0
    )
    numbered = blocks.withColumns(
        {
            "piece": count_if(~col(flag_col)).over(running_window),
            "place": when(col(flag_col), row_number().over(running_window)),
        }
    )
    segments = numbered.groupBy(*group_cols, _BLOCK_COLUMN, "piece").agg(
        expr("count(place) AS length"),
        expr(f"min_by({label_col}, place) AS first_label"),
        expr(f"max_by({label_col}, place) AS last_label"),
    )
    longest = F.max(expr("struct(length, -piece AS earliness)")).over(block_window)
    is_candidate = col("piece").isin(
        lit(0), F.max("piece").over(block_window), -longest["earliness"]
    )
    return segments.withColumn("matters", is_candidate).where("matters")


def explode_range(
    df: DataFrame, key_col: str, start: str, end: str, output_col: str
) -> DataFrame:
    """Repeat each row for every integer in [`start`, `end`], spreading long ranges across tasks.

    `key_col` is the only input column used for partitioning. Other columns may come from a
    non-deterministic model, which could move a row to a different partition on task retry.
    """
    chunks = df.where(f"{start} <= {end}").selectExpr(
        "*", f"explode(sequence(bigint({start}), {end}, {_COPIES_PER_TASK})) AS _start"
    )
    sequence_expr = f"sequence(_start, least(_start + {_COPIES_PER_TASK - 1}, {end}))"
    # Set the partition count explicitly, or Spark would coalesce these few small rows into one task.
    partitioned = chunks.repartition(
        df.sparkSession.sparkContext.defaultParallelism, key_col, "_start"
    )
    return partitioned.selectExpr(
        "*", f"explode({sequence_expr}) AS {output_col}"
    ).drop("_start")
