"""Score texts with a class-based bigram language model (Brown et al., 1992).

    P(word | previous) = P(class of word | class of previous) * P(word | class of word)

Texts are tokenized into ASCII-lowercased words followed by an end token, the empty string.
Exchange clustering assigns a class to each word that meets a minimum count, based on its bigrams.
Rarer words have too little context to cluster individually, so they are bucketed by suffix, which
also gives unseen words a class. Word counts are always exact.

The vocabulary grows with the corpus, so it stays in a DataFrame. The most frequent words (the
lexicon) are sent to tasks, and the IDs, classes and counts of the rest are looked up with a join.
In this module, out-of-vocabulary (OOV) means not in the lexicon.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    get,
    isnull,
    lit,
    log10,
    pmod,
    row_number,
    split,
    xxhash64,
    zeroifnull,
)

from tramline.llm import exchange
from tramline.llm.arrays import (
    MEGABYTE,
    sizes_to_offsets,
    chunks,
    pack,
    mix64,
    to_lists,
    unpack,
)
from tramline.llm.documents import select_texts
from tramline.llm.words import TokenizedTexts
from tramline.operators.joins import HotKeys, lookup_join
from tramline.session import setting
from tramline.sources.scratch import (
    materialize,
    materialize_with_shuffle_cleanup,
    temporary_steps,
)

_SUFFIX_BYTES = 3
_MAX_FREQUENT_WORD_LENGTH = 64
_INDEXING_GROUP_SIZE = 4096
_CHUNKS_PER_AGGREGATION = 10
_RARE_FIELD = "rare array<struct<word string, own int, previous_word string, previous int, next int>>"


@dataclass(frozen=True)
class Lexicon:
    """The most frequent `words` and their `counts`, with the end token at index 0.

    Maps any word to a clustering unit: its index if it is among the first `clustered` words,
    otherwise one of `endings` suffix hash buckets. An OOV word may have a dedicated unit in the
    full vocabulary, which takes precedence over its suffix bucket.
    """

    words: pa.Array
    counts: np.ndarray
    clustered: int
    endings: int

    def find(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's lexicon index (-1 if missing) and clustering unit."""
        indices = (
            pc.index_in(words.cast(pa.binary()), self.words).fill_null(-1).to_numpy()
        )
        data, offsets = unpack(words, np.uint8)
        data = np.append(data, np.uint8(0))
        suffixes = np.zeros(len(words), np.uint64)
        for i in range(1, _SUFFIX_BYTES + 1):
            suffixes = (
                suffixes << 8
                | data[np.where(np.diff(offsets) >= i, offsets[1:] - i, -1)]
            )
        suffix_units = self.clustered + (mix64(suffixes) % self.endings).view(np.int64)
        return indices, np.where(
            (indices >= 0) & (indices < self.clustered), indices, suffix_units
        )


@dataclass(frozen=True)
class ClassModel:
    """A fitted class-based bigram model.

    `vocabulary` holds every training `word` with its count `n` and `word_class`. `class_pairs`
    holds the class bigram counts, and `class_words` the number of distinct words per class.
    """

    vocabulary: DataFrame
    lexicon: Lexicon
    class_of_unit: np.ndarray
    class_pairs: np.ndarray
    class_words: np.ndarray


def fit_class_model(
    documents: DataFrame,
    classes: int = 64,
    min_count: int = 5,
    endings: int = 1024,
    sweeps: int = 8,
    broadcast_words: int = 1 << 17,
) -> ClassModel:
    """Count all words and bigrams in the documents and cluster the words into `classes` classes.

    Words seen at least `min_count` times are clustered individually, and the rest are grouped into
    `endings` suffix buckets. Each sweep of the exchange algorithm visits half of these units.
    `broadcast_words` caps the number of words (up to 64 bytes each) sent to tasks. It affects cost
    and the order in which words are visited, but not which words are clustered.
    Null text is treated as empty, IDs follow `deduplicate_by_id`, and empty input produces a
    uniform model.
    """
    if classes < 2 or endings < 1 or min_count < 1:
        raise ValueError(
            "needs two classes, an ending, and a minimum count of 1 or more"
        )
    spark = documents.sparkSession
    texts = select_texts(documents)
    with temporary_steps(spark, keep_last=True), _use_small_batches(spark):
        word_counts = texts.mapInArrow(_count_words, "word string, n long")
        vocabulary = materialize_with_shuffle_cleanup(
            word_counts.groupBy("word").agg(F.sum("n").alias("n"))
        )
        lexicon = _build_lexicon(vocabulary, min_count, endings, broadcast_words)
        oov_index, num_units = _index_oov_words(
            vocabulary.where(col("n") >= min_count), lexicon
        )
        shards = exchange.shard_count(
            num_units, vocabulary.agg(F.sum("n")).first()[0] or 0
        )
        partial_counts = _count_bigrams(texts, lexicon, oov_index, shards)
        class_of_unit, class_pairs = exchange.cluster(
            partial_counts, num_units, shards, classes, sweeps
        )

        def assign_classes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                unit = pc.coalesce(
                    batch["code"], pa.array(lexicon.find(batch["word"])[1])
                )
                word_class = pa.array(class_of_unit[unit.to_numpy()], pa.int64())
                yield batch.select(["word", "n"]).append_column(
                    "word_class", word_class
                )

        indexed_words = vocabulary.join(oov_index.hint("shuffle_hash"), "word", "left")
        vocabulary = materialize_with_shuffle_cleanup(
            indexed_words.mapInArrow(
                assign_classes, "word string, n long, word_class long"
            )
        )
    class_words = np.zeros(classes)
    for word_class, count in vocabulary.groupBy("word_class").count().collect():
        class_words[word_class] = count
    return ClassModel(vocabulary, lexicon, class_of_unit, class_pairs, class_words)


def score_documents(
    documents: DataFrame, model: ClassModel, smoothing: float = 0.1
) -> DataFrame:
    """Return `n_tokens`, `n_known`, `score`, `perplexity` and `base_score` for each `doc_id`.

    `score` is the text's log10 probability. Both factors use additive `smoothing`, and every class
    except the end token's reserves mass for one unknown word. `base_score` is the log10 probability
    under a unigram model with one unknown word, and `n_known` counts the tokens seen in training.
    Null or empty text is scored as a single end token, and IDs follow `deduplicate_by_id`.
    """
    if smoothing <= 0:
        raise ValueError(f"smoothing must be positive, not {smoothing}")
    transitions = model.class_pairs + smoothing
    transitions /= transitions.sum(axis=1, keepdims=True)
    class_mass = model.class_pairs.sum(axis=0) + smoothing * np.append(
        1, model.class_words[1:] + 1
    )
    unigram_mass = model.class_pairs.sum() + smoothing * (model.class_words.sum() + 1)
    # A token's probability is its smoothed count times a factor that depends only on the classes.
    log_factors = np.log10(transitions / class_mass)
    classes = model.class_of_unit[: model.lexicon.clustered + model.lexicon.endings]
    score_batches = partial(
        _score_frequent, model.lexicon, classes, log_factors, smoothing
    )
    score_fields = "doc_id long, n_tokens long, by_class double, by_count double"
    with _use_small_batches(documents.sparkSession):
        partial_scores = materialize(
            select_texts(documents).mapInArrow(
                score_batches, f"{score_fields}, {_RARE_FIELD}"
            )
        )
    factors = split(lit(" ".join(map(str, log_factors.flat))), " ").cast(
        "array<double>"
    )
    incoming_factor = get(factors, col("previous") * len(log_factors) + col("own"))
    outgoing_factor = get(factors, col("own") * len(log_factors) + col("next"))
    known_words = model.vocabulary.selectExpr("word", "n", "int(word_class) AS code")
    oov_scores = (
        _with_codes(partial_scores.selectExpr("doc_id", "inline(rare)"), known_words)
        .groupBy("doc_id")
        .agg(
            count_if(isnull("n")).alias("n_unknown"),
            F.sum(log10(zeroifnull("n") + smoothing)).alias("by_rare_count"),
            F.sum(incoming_factor + zeroifnull(outgoing_factor)).alias("by_rare_class"),
        )
    )
    count_score = col("by_count") + zeroifnull("by_rare_count")
    return (
        partial_scores.join(oov_scores, "doc_id", "left")
        .select(
            "doc_id",
            "n_tokens",
            (col("n_tokens") - zeroifnull("n_unknown")).alias("n_known"),
            (count_score + col("by_class") + zeroifnull("by_rare_class")).alias(
                "score"
            ),
            (count_score - col("n_tokens") * math.log10(unigram_mass)).alias(
                "base_score"
            ),
        )
        .withColumn("perplexity", expr("pow(10, -score / n_tokens)"))
    )


def _use_small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to one chunk, since several copies of each batch are held off-heap."""
    return setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(3 * MEGABYTE)
    )


def _build_lexicon(
    vocabulary: DataFrame, min_count: int, endings: int, max_words: int
) -> Lexicon:
    short_words = vocabulary.where(
        f"octet_length(word) BETWEEN 1 AND {_MAX_FREQUENT_WORD_LENGTH}"
    )
    top_words = short_words.orderBy(desc("n"), "word").limit(max_words).toArrow()
    num_texts = vocabulary.where("word = ''").agg(F.sum("n")).first()[0] or 0
    words = pa.concat_arrays(
        [pa.array([b""]), *top_words["word"].cast(pa.binary()).chunks]
    )
    counts = np.append(num_texts, top_words["n"].to_numpy())
    return Lexicon(words, counts, 1 + int((counts[1:] >= min_count).sum()), endings)


def _index_oov_words(words: DataFrame, lexicon: Lexicon) -> tuple[DataFrame, int]:
    """Assign each OOV `word` a new unit ID as `code`. Return the mapping and total unit count."""

    def filter_oov(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(lexicon.find(batch["word"])[0] < 0)

    num_groups = words.count() // _INDEXING_GROUP_SIZE + 1
    words = words.select("word").mapInArrow(filter_oov, "word string")
    words = materialize(
        words.withColumn("part", pmod(xxhash64("word"), lit(num_groups)))
    )
    group_sizes = words.groupBy("part").count().toArrow().sort_by("part")
    offsets = (
        lexicon.clustered
        + lexicon.endings
        + sizes_to_offsets(group_sizes["count"].to_numpy())
    )
    group_offsets = pa.table(
        {"part": group_sizes["part"].to_numpy(), "start": offsets[:-1]}
    )
    with_offsets = words.join(
        broadcast(words.sparkSession.createDataFrame(group_offsets)), "part"
    )
    code = (
        col("start") + row_number().over(Window.partitionBy("part").orderBy("word")) - 1
    )
    return materialize_with_shuffle_cleanup(
        with_offsets.select("word", code.cast("int").alias("code"))
    ), int(offsets[-1])


def _tokenize_batch(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.Array, pa.Array, np.ndarray, np.ndarray]]:
    """Yield (document IDs, token dictionary, token indices, document offsets) for each chunk."""
    for chunk in chunks([batch], limit=4 * MEGABYTE):
        words = TokenizedTexts(pc.ascii_lower(chunk["text"]))
        sizes = np.insert(words.ends - words.starts, words.bounds[1:], 0)
        tokens = pack(
            words.data[~words.blank], sizes_to_offsets(sizes)
        ).dictionary_encode()
        dictionary = tokens.dictionary.view(pa.string())
        yield chunk["doc_id"], dictionary, tokens.indices.to_numpy(), sizes_to_offsets(
            words.counts + 1
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk_counts = (
        pa.table({"word": dictionary, "n": np.bincount(tokens)})
        for batch in batches
        for _, dictionary, tokens, _ in _tokenize_batch(batch)
    )
    while tables := list(islice(chunk_counts, _CHUNKS_PER_AGGREGATION)):
        counts = pa.concat_tables(tables)
        totals = counts.group_by("word", use_threads=False).aggregate([("n", "sum")])
        yield from pa.table({"word": totals["word"], "n": totals["n_sum"]}).to_batches()


def _count_bigrams(
    texts: DataFrame, lexicon: Lexicon, oov_index: DataFrame, shards: int
) -> DataFrame:
    """Return partial counts of all unit bigrams. Only bigrams with an OOV word need a join.

    Each text is treated as following an end token. Chunks also finish with an end token, so
    wrapping around gives the first text the correct context.
    """

    def iter_lexicon_bigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for _, dictionary, tokens, _ in _tokenize_batch(batch):
                indices, units = lexicon.find(dictionary)
                units = np.where(indices < 0, -1, units).astype(np.int32)[tokens]
                previous = np.roll(units, 1)
                in_lexicon = (previous >= 0) & (units >= 0)
                yield previous[in_lexicon], units[in_lexicon]

    def extract_oov(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, dictionary, tokens, offsets in _tokenize_batch(batch):
                indices, units = lexicon.find(dictionary)
                oov_tokens = _extract_oov_tokens(
                    dictionary, tokens, offsets, indices < 0, units
                )
                yield pa.record_batch({"doc_id": doc_ids, "rare": oov_tokens})

    def iter_oov_bigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            yield batch["previous"].to_numpy(), batch["own"].to_numpy()
            with_next = batch.drop_null()
            yield with_next["own"].to_numpy(), with_next["next"].to_numpy()

    def count_per_partition(df: DataFrame, iter_bigrams: Callable) -> DataFrame:
        return df.mapInArrow(
            lambda batches: exchange.compute_partial_counts(
                iter_bigrams(batches), shards
            ),
            exchange.PARTIAL_COUNTS_SCHEMA,
        )

    oov_tokens = materialize(
        texts.mapInArrow(extract_oov, f"doc_id long, {_RARE_FIELD}")
    )
    joined = _with_codes(oov_tokens.selectExpr("doc_id", "inline(rare)"), oov_index)
    joined = joined.select("previous", "own", "next")
    return count_per_partition(texts, iter_lexicon_bigrams).union(
        count_per_partition(joined, iter_oov_bigrams)
    )


def _extract_oov_tokens(
    dictionary: pa.Array,
    tokens: np.ndarray,
    offsets: np.ndarray,
    is_oov: np.ndarray,
    codes: np.ndarray,
) -> pa.Array:
    """Return each text's OOV tokens with their own and their neighbours' `codes`.

    A code is a unit ID or class ID. A bigram of two OOV tokens is recorded only on the second,
    which stores the first as `previous_word`; the first token's `next` is null.
    """
    positions = np.flatnonzero(is_oov[tokens])
    codes = codes.astype(np.int32)
    previous, current, following = (
        tokens.take(positions + shift, mode="wrap") for shift in (-1, 0, 1)
    )
    fields = {
        "word": dictionary.take(current),
        "own": codes[current],
        "previous_word": dictionary.take(pa.array(previous, mask=~is_oov[previous])),
        "previous": codes[previous],
        "next": pa.array(codes[following], mask=is_oov[following]),
    }
    return to_lists(
        pa.record_batch(fields).to_struct_array(), np.searchsorted(positions, offsets)
    )


def _with_codes(tokens: DataFrame, words: DataFrame) -> DataFrame:
    """Join OOV tokens to `words`, overriding suffix-based codes with `code` where matched."""

    def override_code(
        df: DataFrame,
        lookup: DataFrame,
        word_col: str,
        code_col: str,
        hot_key_source: DataFrame,
    ):
        lookup = lookup.withColumnRenamed("word", word_col)
        joined = lookup_join(
            df,
            lookup,
            [word_col],
            ["doc_id"],
            hot_keys=HotKeys(hot_key_source, [word_col]),
        )
        return joined.withColumn(code_col, coalesce("code", code_col)).drop("code")

    after_oov = tokens.where("previous_word IS NOT NULL")
    after_oov = override_code(
        after_oov, words.select("word", "code"), "previous_word", "previous", after_oov
    )
    all_tokens = (
        tokens.where("previous_word IS NULL")
        .unionByName(after_oov)
        .drop("previous_word")
    )
    return override_code(all_tokens, words, "word", "own", hot_key_source=tokens)


def _score_frequent(
    lexicon: Lexicon,
    class_of_unit: np.ndarray,
    log_factors: np.ndarray,
    smoothing: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Score each text's in-lexicon words and bigrams. Emit OOV tokens in `rare` to score later."""
    log_counts = np.append(np.log10(lexicon.counts + smoothing), 0)
    for batch in batches:
        for doc_ids, dictionary, tokens, offsets in _tokenize_batch(batch):
            indices, units = lexicon.find(dictionary)
            indices = np.where(lexicon.counts[indices] > 0, indices, -1)
            classes = class_of_unit[units]
            oov_tokens = _extract_oov_tokens(
                dictionary, tokens, offsets, indices < 0, classes
            )
            in_lexicon = (indices >= 0)[tokens]
            classes = classes[tokens]
            factors = log_factors[np.roll(classes, 1), classes] * (
                in_lexicon & np.roll(in_lexicon, 1)
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "n_tokens": np.diff(offsets),
                    "by_class": np.add.reduceat(factors, offsets[:-1]),
                    "by_count": np.add.reduceat(
                        log_counts[indices][tokens], offsets[:-1]
                    ),
                    "rare": oov_tokens,
                }
            )
