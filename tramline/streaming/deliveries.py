"""Helpers for applying streaming micro-batches to tables exactly once."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tramline.sources.files import Folder
from tramline.sources.readers import read_source_stream
from tramline.sources.scratch import temporary_steps
from tramline.sources.tables import Table


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch, which Spark replays if the query stops before checkpointing it.

    To keep writes idempotent, jobs skip tables for which `is_in` is true and write to the others
    with `receipt` as the table properties, which are committed atomically with the data.
    """

    rows: DataFrame
    number: int
    stream_id: str

    @property
    def receipt(self) -> dict[str, int]:
        """The table properties that mark this batch as committed."""
        return {f"stream {self.stream_id}": self.number}

    def is_in(self, table: Table) -> bool:
        """Return whether this batch has already been committed to `table`."""
        properties = table.version.properties
        return all(
            properties.get(key, -1) >= batch_id
            for key, batch_id in self.receipt.items()
        )


@dataclass(frozen=True)
class Feed:
    """A Parquet input directory and the checkpoint location of a job that reads it.

    By default, a job processes the available files and stops. With `keep_running`, it triggers
    every `interval`, falling back to the job's own default. `max_bytes` splits a large backlog
    into multiple micro-batches.
    """

    folder: str
    checkpoint: str
    keep_running: bool = False
    interval: timedelta | None = None
    max_bytes: int | None = None

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the input directory as a streaming DataFrame."""
        return read_source_stream(spark, self.folder, schema, self.max_bytes)

    def start(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[MicroBatch], None],
        default_interval: timedelta,
    ) -> StreamingQuery:
        """Start a query that calls `process_batch` on each batch of a stream built on `read`."""
        checkpoint = Folder(stream_df.sparkSession, self.checkpoint)

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_steps(stream_df.sparkSession):
                process_batch(
                    MicroBatch(
                        batch_df,
                        batch_id,
                        json.loads(checkpoint.read_text("metadata"))["id"],
                    )
                )

        writer = stream_df.writeStream.outputMode("update").foreachBatch(on_batch)
        if self.keep_running:
            seconds = (self.interval or default_interval).total_seconds()
            writer = writer.trigger(processingTime=f"{seconds} seconds")
        else:
            writer = writer.trigger(availableNow=True)
        return writer.option("checkpointLocation", self.checkpoint).start()
