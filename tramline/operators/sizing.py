"""DataFrame size estimates for partitioning and broadcast decisions."""

from __future__ import annotations

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from tramline.session import setting

MIN_BYTES_PER_TASK = 128 * 1024
# Rows take 20 to 40 times their Parquet size when sorted in memory.
STORED_BYTES_PER_TASK = 8 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a scan is based on file sizes."""
    return _get_plan_bytes(df._jdf.queryExecution().optimizedPlan())


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the number of tasks needed to sort `df` in memory from the size of its sources.

    Sources of unknown size are ignored.
    """
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (_get_plan_bytes(sources.apply(i)) for i in range(sources.size()))
    unknown_size = _get_sql_conf(df).defaultSizeInBytes()
    return math.ceil(
        sum(size for size in sizes if size != unknown_size) / STORED_BYTES_PER_TASK
    )


def is_large(df: DataFrame) -> bool:
    """Return whether `df` reads more data than a single task should hold in memory."""
    return estimate_task_count(df) > 1


def limit_scan_partition_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap scan partitions at a size that a task can sort in memory.

    A scan task also sorts its rows for a ranking or a shuffle to more than 200 partitions.
    A default 128 MB partition would then expand to gigabytes and spill.
    """
    return setting(
        spark, "spark.sql.files.maxPartitionBytes", str(2 * STORED_BYTES_PER_TASK)
    )


def _get_plan_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `rows` stays within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    return estimate_size_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's initial number of shuffle partitions."""
    return _get_sql_conf(df).numShufflePartitions()


def ensure_parallelism(df: DataFrame, *key: str) -> DataFrame:
    """Repartition a small input across the available cores before expensive per-row work.

    Spark reads a few megabytes in a single task even when other cores are idle. An input with
    enough bytes or files to keep the cores busy is returned unchanged, without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_tasks = min(num_cores, size_bytes // MIN_BYTES_PER_TASK)
    is_small = size_bytes < num_cores * _get_sql_conf(df).filesOpenCostInBytes()
    if is_small and num_tasks > max(1, len(df.inputFiles())):
        return df.repartition(num_tasks, *key)
    return df
