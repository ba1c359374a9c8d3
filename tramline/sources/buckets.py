"""Read and write hash-bucketed Parquet directories, so joins on the bucket key avoid a shuffle.

Spark stores the bucket count in its catalog rather than with the files. Each directory is therefore
registered as an external table just long enough to plan the write or the read.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tramline.functions.sql import literal
from tramline.operators.shuffles import disable_arrow_byte_limit, repartition_compressed
from tramline.operators.sizing import MIN_BYTES_PER_TASK, STORED_BYTES_PER_TASK
from tramline.session import setting

_MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_AUTO_BUCKETED_SCAN_KEY = "spark.sql.sources.bucketing.autoBucketedScan.enabled"
# Spark's default for `spark.sql.sources.bucketing.maxBuckets`.
_MAX_BUCKETS = 100_000


def compute_bucket_count(spark: SparkSession, size_bytes: int) -> int:
    """Return a bucket count that uses the available cores and avoids oversized buckets."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, size_bytes // MIN_BYTES_PER_TASK
    )
    return min(
        max(1, parallelism, math.ceil(size_bytes / STORED_BYTES_PER_TASK)), _MAX_BUCKETS
    )


def write_buckets(
    rows: DataFrame,
    path: str,
    key: Sequence[str],
    count: int,
    order: Sequence[str],
    in_place: bool = False,
) -> DataFrame:
    """Write `rows` to a new directory with each bucket sorted by `order`, and read them back.

    If the input already has the same bucketing, `in_place` skips the shuffle and writes one bucket
    per task. Any other rows still go to the correct bucket, at the cost of extra files. Without
    `order`, a task does not buffer rows unless it encounters a second bucket.
    """
    spark = rows.sparkSession
    partitioned = rows if in_place else repartition_compressed(rows, count, key)
    writer = partitioned.write.bucketBy(count, *key)
    with (
        _external_table(spark) as table,
        setting(spark, _AUTO_BUCKETED_SCAN_KEY, "false"),
        nullcontext() if in_place else disable_arrow_byte_limit(rows, count),
        nullcontext() if order else setting(spark, _MAX_CONCURRENT_WRITERS_KEY, "2"),
    ):
        (writer.sortBy(*order) if order else writer).saveAsTable(
            table, format="parquet", path=path
        )
        return spark.table(table)


def read_buckets(
    spark: SparkSession, path: str, schema: StructType, key: Sequence[str], count: int
) -> DataFrame:
    """Read a directory written by `write_buckets` with the same bucket key and count."""
    with _external_table(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({', '.join(key)}) INTO {count} BUCKETS LOCATION {literal(path)}"
        )
        return spark.table(table)


@contextmanager
def _external_table(spark: SparkSession) -> Iterator[str]:
    table = f"tramline_{uuid.uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
