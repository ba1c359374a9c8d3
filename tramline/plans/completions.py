"""Incremental batch inference with an expensive text model, persisting completions for reuse."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StringType

from tramline.operators.changes import DELETED_COLUMN
from tramline.operators.inference import ModelLoader, apply_model
from tramline.operators.joins import anti_join
from tramline.operators.sizing import ensure_parallelism
from tramline.sources.scratch import materialize
from tramline.sources.tables import Table

ROWS_PER_COMMIT = 1_000_000
MIN_COMMITS = 5


def complete_prompts(
    prompts: DataFrame,
    completions: Table,
    model_name: str,
    load_model: ModelLoader,
    rows_per_commit: int = ROWS_PER_COMMIT,
    min_commits: int = MIN_COMMITS,
) -> DataFrame:
    """Generate a `completion` for each row's `prompt` and upsert it by the table's key.

    Rows with a stored completion for the same model and prompt are skipped, and stored rows whose
    key is no longer in `prompts` are deleted. Results are committed in at least `min_commits`
    batches of up to roughly `rows_per_commit` rows, so an interruption loses at most one batch.
    Returns the stored rows.
    """
    key = completions.key
    request_hash = xxhash64(lit(model_name), "prompt").alias("request_hash")
    pending = prompts.select(*key, "prompt", request_hash)
    is_first_run = not completions.exists()
    if not is_first_run:
        existing = completions.read().drop("completion")
        deletes = anti_join(existing, prompts, key)
        completions.merge(
            deletes.selectExpr(
                "*", "string(NULL) AS completion", f"true AS {DELETED_COLUMN}"
            )
        )
        pending = anti_join(pending, existing, [*key, "request_hash"])
    write = completions.append if is_first_run else completions.merge
    for batch in _split_into_batches(pending, key, rows_per_commit, min_commits):
        completion = apply_model("prompt", load_model, StringType()).alias("completion")
        write(batch.select(*key, completion, "request_hash"))
    return completions.read().select(*key, "completion")


def _split_into_batches(
    df: DataFrame, key: list[str], batch_size: int, min_batches: int
) -> list[DataFrame]:
    row_count = df.count()
    num_batches = max(math.ceil(row_count / batch_size), min(min_batches, row_count), 1)
    bucketed = df.withColumn("portion", pmod(xxhash64(*key), lit(num_batches)))
    staged = materialize(
        bucketed.hint("rebalance", "portion"), partition_by=["portion"]
    )
    return [
        ensure_parallelism(staged.where(f"portion = {i}"), *key)
        for i in range(num_batches)
    ]
