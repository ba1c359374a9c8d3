"""Batch inference over a text column with a user-supplied model."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BatchModel = Callable[[list[str]], Sequence]
ModelLoader = Callable[[], BatchModel]


def make_per_text_loader(predict_fn: Callable[[str], object]) -> ModelLoader:
    """Wrap a single-text function that needs no initialization as a `ModelLoader`."""
    return lambda: lambda texts: [predict_fn(text) for text in texts]


def apply_model(
    text_col: str | Column,
    load_model: ModelLoader,
    return_type: DataType,
    batch_size: int = 256,
) -> Column:
    """Return the model's output for each text. Null texts skip the model and yield null.

    Each task calls `load_model` once, on its first non-null text, and passes the model batches of
    at most `batch_size` texts. The UDF is marked non-deterministic so that the optimizer never
    duplicates it into a filter and runs inference twice.
    """
    arrow_type = to_arrow_type(return_type)

    def predict(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = None
        for array in arrays:
            texts, outputs = array.drop_null().to_pylist(), []
            if texts and model is None:
                model = load_model()
            for start in range(0, len(texts), batch_size):
                batch = texts[start : start + batch_size]
                batch_outputs = list(model(batch))
                if len(batch_outputs) != len(batch):
                    raise ValueError(
                        f"got {len(batch_outputs)} outputs for {len(batch)} texts"
                    )
                outputs.extend(batch_outputs)
            output_iter = iter(outputs)
            valid_mask = array.is_valid().to_pylist()
            yield pa.array(
                [next(output_iter) if valid else None for valid in valid_mask],
                arrow_type,
            )

    return arrow_udf(predict, return_type).asNondeterministic()(text_col)
