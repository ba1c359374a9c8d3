"""Naive Bayes language profiles over hashed byte 4-grams of a text's letters."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, element_at, lit, pmod, xxhash64

from tramline.llm.arrays import sizes_to_offsets, chunks, unpack

UNDETERMINED = "und"
_NGRAM_BYTES = 4
_BUCKET_BITS = 17
_BUCKETS = 1 << _BUCKET_BITS
_MAX_LANGUAGES = 256
# Minimum probability mass each language reserves for names, codes and foreign words.
_FOREIGN_SHARE = 0.05
_LETTERS_ONLY = np.array(
    [b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint8
)


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language n-gram models.

    `log_ratios[l, g]` is the log ratio of n-gram g's probability in language l to its probability
    under a uniform model. The first language is always `und`, the uniform model. It outscores all
    known languages when most of a text's n-grams are unseen, as with other scripts or encoded data.
    """

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    def likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return one row of language likelihoods per text, normalized to sum to 1.

        A text without any letter n-grams is always `und`.
        """
        buckets, counts = _hash_ngrams(texts)
        starts = sizes_to_offsets(counts)[:-1]
        has_ngrams = counts > 0
        scores = np.zeros((len(texts), len(self.languages)))
        scores[~has_ngrams, 1:] = -np.inf
        for language_index in range(1, len(self.languages)):
            ratios = self.log_ratios[language_index].take(buckets)
            scores[has_ngrams, language_index] = np.add.reduceat(
                ratios, starts[has_ngrams]
            )
        # Scale the scores down because overlapping n-grams count each byte several times.
        weights = np.exp((scores - scores.max(axis=1, keepdims=True)) / _NGRAM_BYTES)
        return weights / weights.sum(axis=1, keepdims=True)


def fit_profiles(
    labelled: DataFrame, sample_per_language: int = 2000
) -> LanguageProfiles:
    """Fit profiles on `doc_id`, `text` and `lang`, using about `sample_per_language` rows each.

    Rows are sampled by id hash. Rows with a null, blank or `und` label are excluded; if none
    remain, every text is classified as `und`. Raises ValueError for more than 256 languages.
    """
    training_df = labelled.selectExpr(
        "doc_id",
        "coalesce(string(text), '') AS text",
        "lower(trim(string(lang))) AS lang",
    ).where(~col("lang").isin("", UNDETERMINED))
    doc_counts = dict(
        training_df.groupBy("lang").count().orderBy("lang").take(_MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} different values")
    language_index = array_position(
        lit(list(doc_counts)).cast("array<string>"), col("lang")
    ).cast("int")
    doc_count = element_at(
        lit(list(doc_counts.values())).cast("array<long>"), language_index
    )
    sample = training_df.where(
        pmod(xxhash64("doc_id"), doc_count) < sample_per_language
    )
    sparse_counts = (
        sample.select(language_index.alias("language"), "text")
        .mapInArrow(_count_ngrams, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((1 + len(doc_counts), _BUCKETS), np.float32)
    counts.flat[sparse_counts["cell"].to_numpy()] = sparse_counts["n"].to_numpy()
    total = counts.sum(axis=1, keepdims=True)
    n_distinct = (counts > 0).sum(axis=1, keepdims=True)
    # Witten-Bell smoothing: estimate the unseen mass from the rate of new n-grams in training.
    unseen_mass = np.maximum(
        (n_distinct + 1) / (total + n_distinct + 1), _FOREIGN_SHARE
    ).astype(np.float32)
    ratios = unseen_mass + (1 - unseen_mass) * _BUCKETS * counts / np.maximum(total, 1)
    return LanguageProfiles((UNDETERMINED, *doc_counts), np.log(ratios))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        buckets, counts = _hash_ngrams(chunk["text"])
        language_indices = np.repeat(
            chunk["language"].to_numpy().astype(np.int64), counts
        )
        flat_indices, totals = np.unique(
            language_indices * _BUCKETS + buckets, return_counts=True
        )
        yield pa.record_batch({"cell": flat_indices, "n": totals})


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of every n-gram and the n-gram count of each text.

    Texts are lowercased, and each run of non-letter ASCII characters is collapsed to one space.
    """
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts).cast(pa.string()), "", " "
    )
    data, offsets = unpack(padded, np.uint8)
    data = _LETTERS_ONLY.take(data)
    keep_mask = data != 32
    keep_mask[1:] |= data[:-1] != 32
    keep_mask[offsets[:-1]] = True
    sizes = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int32)
    data = np.concatenate([data[keep_mask], np.zeros(_NGRAM_BYTES, np.uint8)])
    ngrams = np.ndarray(len(data) - _NGRAM_BYTES, "<u4", data, strides=(1,))
    is_within_text = np.ones(len(ngrams), bool)
    for offset_from_end in range(1, _NGRAM_BYTES):
        is_within_text[
            (np.cumsum(sizes) - offset_from_end)[sizes >= offset_from_end]
        ] = False
    buckets = (ngrams * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS)[is_within_text]
    return buckets.astype(np.intp), np.maximum(sizes - _NGRAM_BYTES + 1, 0)
