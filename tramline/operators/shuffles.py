"""Shuffle wide DataFrames as compressed columnar blocks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, nullcontext

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tramline.operators.sizing import is_large
from tramline.session import setting

_TARGET_COLUMN = "_target"
_INTEGRAL_TYPES = {"int", "bigint", "date"}
_PRIMITIVE_TYPES = {"boolean", "double", "string", *_INTEGRAL_TYPES}
_MIN_COLUMNS = 16
# Bytes a task buffers before splitting them into one block per target partition.
_PORTION_BYTES = 64 << 20
# With more partitions, a block has too few rows to compress well.
_MAX_PARTITIONS = 1024
# Blocks are small and read in full, so dictionaries and statistics would only add overhead.
_BLOCK_WRITE_OPTIONS = {
    "compression": "zstd",
    "use_dictionary": False,
    "write_statistics": False,
    "store_schema": False,
}


def repartition_compressed(df: DataFrame, count: int, key: Sequence[str]) -> DataFrame:
    """Repartition like `df.repartition(count, *key)` while shuffling fewer bytes.

    Spark's row-based shuffle format uses eight bytes for even the smallest number and compresses
    poorly. Large inputs with many primitive columns are therefore shuffled as Parquet blocks,
    which bit-pack integers.
    """
    if not _should_compress_shuffle(df, count):
        return df.repartition(count, *key)
    integral_columns = [name for name, dtype in df.dtypes if dtype in _INTEGRAL_TYPES]
    encodings = dict.fromkeys(integral_columns, "DELTA_BINARY_PACKED")

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffered, size = [], 0
        for batch in batches:
            buffered.append(batch)
            if (size := size + batch.nbytes) >= _PORTION_BYTES:
                yield pa.Table.from_batches(buffered)
                buffered, size = [], 0
        if buffered:
            yield pa.Table.from_batches(buffered)

    def encode_blocks(chunk: pa.Table) -> Iterator[pa.RecordBatch]:
        chunk, start = chunk.sort_by(_TARGET_COLUMN).combine_chunks(), 0
        counts = (
            field.to_pylist()
            for field in chunk[_TARGET_COLUMN].value_counts().flatten()
        )
        for target, length in sorted(zip(*counts)):
            block = chunk.slice(start, length).drop_columns(_TARGET_COLUMN)
            sink = pa.BufferOutputStream()
            pq.write_table(
                block, sink, column_encoding=encodings, **_BLOCK_WRITE_OPTIONS
            )
            payload = pa.array([sink.getvalue().to_pybytes()])
            yield pa.record_batch(
                [pa.array([target], pa.int32()), payload], [_TARGET_COLUMN, "block"]
            )
            start += length

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks in map(encode_blocks, iter_chunks(batches)):
            yield from blocks

    def deserialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch["block"]:
                parquet_file = pq.ParquetFile(pa.BufferReader(block.as_buffer()))
                yield from parquet_file.iter_batches(use_threads=False)

    with_target_df = df.withColumn(_TARGET_COLUMN, pmod(F.hash(*key), lit(count)))
    blocks_df = with_target_df.mapInArrow(
        serialize, f"{_TARGET_COLUMN} int, block binary"
    )
    return blocks_df.repartitionById(count, _TARGET_COLUMN).mapInArrow(
        deserialize, df.schema
    )


def disable_arrow_byte_limit(df: DataFrame, count: int) -> AbstractContextManager[None]:
    """Limit Arrow batches by row count only while `repartition_compressed` runs.

    With any lower byte limit, Spark recomputes the size of every column in the batch for each row.
    """
    if not _should_compress_shuffle(df, count):
        return nullcontext()
    return setting(
        df.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", str(2**31 - 1)
    )


def _should_compress_shuffle(df: DataFrame, count: int) -> bool:
    dtypes = [dtype for _, dtype in df.dtypes]
    is_wide = len(dtypes) >= _MIN_COLUMNS and _PRIMITIVE_TYPES.issuperset(dtypes)
    return is_wide and count <= _MAX_PARTITIONS and is_large(df)
