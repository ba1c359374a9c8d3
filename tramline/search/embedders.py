"""Text embedders backed by a model or by feature hashing."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, FloatType

from tramline.operators.inference import ModelLoader, apply_model

# Matches sequences of Unicode letters and numbers, consistent with `functions.text.tokens`.
TOKEN_PATTERN = re.compile(r"[^\W_]+")
_SPARSE_VECTOR_TYPE = "struct<size: int, indices: array<int>, values: array<double>>"


@dataclass(frozen=True)
class Embedder:
    """A named text embedding function.

    `add_vectors(df, text_column)` adds an `embedding` column, which is null if the text is null
    or cannot be embedded. Embeddings are only compared and reused under the same `name`, so
    change the name whenever the model changes.
    """

    name: str
    add_vectors: Callable[[DataFrame, str], DataFrame]


def _make_column_embedder(name: str, embed: Callable[[str], Column]) -> Embedder:
    return Embedder(name, lambda df, column: df.withColumn("embedding", embed(column)))


def make_model_embedder(name: str, load_model: ModelLoader) -> Embedder:
    """Create a dense embedder from a user-supplied model. Zero or non-finite vectors become null."""

    def load_model_with_validation():
        model = load_model()
        return lambda texts: [
            (
                vector
                if vector is not None and np.isfinite(vector).all() and np.any(vector)
                else None
            )
            for vector in model(texts)
        ]

    return _make_column_embedder(
        name,
        lambda column: apply_model(
            column, load_model_with_validation, ArrayType(FloatType())
        ),
    )


def make_hashing_embedder(buckets: int = 256) -> Embedder:
    """Create an embedder that produces sparse, L2-normalized vectors of hashed token counts.

    The vectors are purely lexical, but require no model. A token's bucket is the first four bytes
    of its MD5 digest, modulo `buckets` (Weinberger et al., "Feature hashing for large scale
    multitask learning", 2009). Each distinct word in a batch is hashed once, which is several
    times faster than hashing every occurrence in SQL.
    """

    def hash_word(word: str) -> list[int]:
        digests = (
            hashlib.md5(token.encode()).digest()
            for token in TOKEN_PATTERN.findall(word.lower())
        )
        return [int.from_bytes(digest[:4], "big") % buckets for digest in digests]

    def embed(texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = words.flatten().dictionary_encode()
        vocab_buckets = pa.array(
            map(hash_word, encoded.dictionary.to_pylist()), pa.list_(pa.int64())
        )
        word_buckets = vocab_buckets.take(encoded.indices)
        text_indices = (
            words.value_parent_indices()
            .take(word_buckets.value_parent_indices())
            .to_numpy()
        )
        bucket_indices = word_buckets.flatten().to_numpy()
        flat_indices, counts = np.unique(
            text_indices * buckets + bucket_indices, return_counts=True
        )
        row_indices = flat_indices // buckets
        norms = np.sqrt(np.bincount(row_indices, counts.astype(float) ** 2, len(texts)))
        offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1)).astype(
            np.int32
        )
        fields = {
            "size": pa.array(np.full(len(texts), buckets, np.int32)),
            "indices": pa.ListArray.from_arrays(
                offsets, (flat_indices % buckets).astype(np.int32)
            ),
            "values": pa.ListArray.from_arrays(offsets, counts / norms[row_indices]),
        }
        null_mask = pa.array(norms == 0)
        return pa.StructArray.from_arrays(fields.values(), list(fields), mask=null_mask)

    # Mark the UDF non-deterministic so filtering on its result does not embed every text twice.
    return _make_column_embedder(
        f"hashed-tokens-{buckets}",
        lambda column: arrow_udf(embed, _SPARSE_VECTOR_TYPE).asNondeterministic()(
            column
        ),
    )


HASHING_EMBEDDER = make_hashing_embedder()
