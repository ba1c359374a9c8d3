"""Scratch space on shared storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tramline.session import setting
from tramline.sources.files import Folder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SCOPED_SCRATCH_PATHS: ContextVar[list[str]] = ContextVar("made_in_block")


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, usually configured with `spark.checkpoint.dir`.

    Only local sessions may leave it unset, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tramline-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's scratch directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_scratch_root(spark)}/tramline-{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` to scratch storage as Parquet and read it back.

    This truncates the lineage and gives the optimizer the actual data size instead of an
    estimate, so it can tell whether the result is small enough to broadcast.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    _SCOPED_SCRATCH_PATHS.get([]).append(path)
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def is_file_scan(df: DataFrame) -> bool:
    """Return whether `df` is a plain file scan that can be reread without recomputation."""
    is_leaf_plan = df._jdf.queryExecution().optimizedPlan().children().isEmpty()
    return is_leaf_plan and bool(df.inputFiles())


def union_materialized(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union one or more `materialize` results with the same schema, using a single file scan."""
    directories = {
        unquote(uri.rsplit("/", 1)[0]) for df in dfs for uri in df.inputFiles()
    }
    return dfs[0].sparkSession.read.schema(dfs[0].schema).parquet(*directories)


def enable_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily have Spark delete each write's shuffle files as soon as the write completes.

    Otherwise they accumulate on executor disks until the plan is garbage collected.
    """
    return setting(spark, _SHUFFLE_CLEANUP_KEY, "true")


def materialize_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Materialize the result of a large shuffle and delete its shuffle files immediately."""
    with enable_shuffle_cleanup(df.sparkSession):
        return materialize(df)


@contextmanager
def temporary_steps(spark: SparkSession, keep_last: bool = False) -> Iterator[None]:
    """On exit, delete the results materialized in this context, except the last if `keep_last`."""
    scratch_paths: list[str] = []
    token = _SCOPED_SCRATCH_PATHS.set(scratch_paths)
    try:
        yield
    finally:
        _SCOPED_SCRATCH_PATHS.reset(token)
        if keep_last and scratch_paths:
            _SCOPED_SCRATCH_PATHS.get([]).append(scratch_paths.pop())
        for parent, name in (path.rsplit("/", 1) for path in scratch_paths):
            Folder(spark, parent).remove(name)
