"""Spark session helpers: tuned defaults, temporary settings and concurrent job execution."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"
_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Cleaning dozens of columns makes whole-stage codegen emit one huge method. HotSpot never
    # JIT-compiles methods over 8,000 bytes and optimizes poorly well below that, causing up to a 5x
    # slowdown. Above this limit, Spark falls back to many short methods with the same results.
    _HUGE_METHOD_LIMIT_KEY: "4500",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_OVERRIDE_REF_COUNTS: Counter[tuple[int, str]] = Counter()
_SETTINGS_LOCK = Lock()


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. `master` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("tramline").config(
        map={**_DEFAULTS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless it is already set on the session.

    When contexts overlap, as in concurrent jobs, the first value applies until all of them exit.
    """
    key = id(spark), name
    with _SETTINGS_LOCK:
        if is_unset := spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
        if is_temporary := is_unset or key in _OVERRIDE_REF_COUNTS:
            _OVERRIDE_REF_COUNTS[key] += 1
    try:
        yield
    finally:
        if is_temporary:
            with _SETTINGS_LOCK:
                _OVERRIDE_REF_COUNTS[key] -= 1
                if not _OVERRIDE_REF_COUNTS[key]:
                    del _OVERRIDE_REF_COUNTS[key]
                    spark.conf.unset(name)


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap codegen method size so wide-row code JIT-compiles in external sessions."""
    return setting(spark, _HUGE_METHOD_LIMIT_KEY, _DEFAULTS[_HUGE_METHOD_LIMIT_KEY])


def use_zstd_compression(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily write Parquet with Zstandard, which compresses text much better than Snappy."""
    return setting(spark, "spark.sql.parquet.compression.codec", "zstd")


@contextmanager
def footer_counts(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable V2 aggregate pushdown so row counts come from Parquet footers."""
    with (
        setting(
            spark, "spark.sql.sources.useV1SourceList", "avro,csv,json,kafka,orc,text"
        ),
        setting(spark, "spark.sql.parquet.aggregatePushdown", "true"),
    ):
        yield


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent jobs concurrently so that small jobs do not leave the cluster idle.

    Waits for all jobs, then returns their results or raises the first error in submission order.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        # Each job gets its own copy of the caller's job group and other local properties.
        targets = [inheritable_thread_target(spark)(job) for job in jobs]
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
