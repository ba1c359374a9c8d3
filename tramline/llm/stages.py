"""Run corpus stages sequentially, checkpointing each so that an interrupted run can resume."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit

from tramline.sources.files import Folder
from tramline.sources.scratch import enable_shuffle_cleanup

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


class StagedCorpus:
    """Pipeline over the documents in `data_dir`, checkpointed per stage as Parquet under `folder`.

    `side_tables` lists the other tables in `data_dir` that the stages read.
    """

    def __init__(
        self,
        spark: SparkSession,
        stages: Sequence[Stage],
        data_dir: str,
        folder: str,
        side_tables: Sequence[str] = (),
    ) -> None:
        if len(dict(stages)) < len(stages):
            raise ValueError("each stage needs a name of its own")
        self._spark = spark
        self._stages = dict(stages)
        self._data_dir = data_dir
        self._inputs = [
            f"{data_dir}/{name}.parquet" for name in ("documents", *side_tables)
        ]
        self._folder = folder

    def read(self, stage: str) -> DataFrame:
        """Return a stage's checkpointed output, running the stage first if needed."""
        if stage not in self._stages:
            raise KeyError(f"no stage is called {stage}")
        return next(
            df for name, df in zip(self._stages, self._results()) if name == stage
        )

    def run(self) -> DataFrame:
        """Run all pending stages and return the output of the last stage.

        A stage is up to date if it was built from the previous stage's current output, or from
        input files with the current names, sizes and modification times. Code changes are not
        detected: rename a stage to rerun it and all downstream stages. Old outputs are never
        deleted.
        """
        return [self._documents(), *self._results()][-1]

    def fates(self) -> DataFrame:
        """Run pending stages and return each `doc_id` with its `dropped_by` stage, null if kept."""
        snapshots = [self._documents(), *self._results()]
        ids_by_stage = (
            df.selectExpr("bigint(doc_id) AS doc_id", f"{n_passed} AS passed").dropna()
            for n_passed, df in enumerate(snapshots)
        )
        dropped_by = get(lit(list(self._stages)), F.max("passed")).alias("dropped_by")
        return reduce(DataFrame.union, ids_by_stage).groupBy("doc_id").agg(dropped_by)

    def _results(self) -> Iterator[DataFrame]:
        """Yield each stage's output. A marker file records its directory after a complete write."""
        documents = self._documents()
        version = self._input_fingerprint()
        for name, stage in self._stages.items():
            folder = Folder(self._spark, f"{self._folder}/{name}")
            marker = f"made-from-{version}"
            if not folder.has(marker):
                output_df = stage(self._spark, documents, self._data_dir)
                output_name = f"rows-{uuid.uuid4().hex}"
                with enable_shuffle_cleanup(self._spark):
                    output_df.write.parquet(folder.path_of(output_name))
                folder.publish_text(marker, output_name)
            version = folder.read_text(marker)
            documents = self._spark.read.parquet(folder.path_of(version))
            yield documents

    def _documents(self) -> DataFrame:
        return self._spark.read.parquet(self._inputs[0])

    def _input_fingerprint(self) -> str:
        """Hash the input file listing without opening any files."""
        files = self._spark.read.load(
            self._inputs, "binaryFile", recursiveFileLookup=True
        )
        return str(
            files.selectExpr(
                "bit_xor(xxhash64(path, length, modificationTime))"
            ).first()[0]
        )
