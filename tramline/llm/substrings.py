"""Exact substring deduplication using seed-and-extend.

A window is `min_words` consecutive words. It is a repeat if the same words start earlier, either
in a document with a smaller id or at an earlier position in the same document.

1. Winnowing (Schleimer et al., 2003) assigns each window an anchor: its word n-gram with the
   minimum hash. Equal windows have equal anchors, and adjacent windows usually share one, so only
   about one word in seven starts an anchor.
2. Each later occurrence of an anchor is joined to the first occurrence to form a seed. A passage
   shared by a million documents therefore produces a million seeds rather than all pairs.
3. The words around both occurrences are fetched, and each seed is extended in both directions up
   to the first mismatch. Matches of at least `min_words` words are repeats.
4. A window that differs from the anchor's first occurrence may still match another later one.
   These few windows, at the edges of repeats, are matched against each other so none is missed.

Words are compared by 64-bit hashes, and the windows in step 4 by 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, count_if, expr, struct

from tramline.llm.arrays import (
    sizes_to_offsets,
    chunks,
    from_lists,
    pack,
    concat_ranges,
    sizes_to_row_indices,
    run_starts,
    unpack,
)
from tramline.llm.documents import select_texts
from tramline.llm.words import TokenizedTexts, hash_ngrams
from tramline.operators.joins import lookup_join
from tramline.sources.scratch import (
    materialize,
    materialize_with_shuffle_cleanup,
    temporary_steps,
)

_PASSAGE_COLUMNS = ["doc_id", "start", "n_words"]
_SOURCE_PASSAGE_COLUMNS = ["source_id", "source_start", "n_words"]
_WINDOWS_PER_PASSAGE = 2048
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def find_repeats(
    documents: DataFrame, min_words: int = 20, anchor_words: int = 8
) -> DataFrame:
    """Find passages of at least `min_words` words that also start earlier in the corpus.

    Returns `doc_id`, `start` (a zero-based word offset) and `n_words`, plus the `source_id` and
    `source_start` of an earlier occurrence. Together the passages cover exactly the repeated
    windows; passages with different sources may overlap. `anchor_words` only affects performance:
    a smaller value produces fewer anchors, but more of them match by chance.
    """
    return _find_repeated_passages(select_texts(documents), min_words, anchor_words)


def remove_repeats(
    documents: DataFrame, min_words: int = 20, anchor_words: int = 8
) -> DataFrame:
    """Remove the passages found by `find_repeats`, keeping only the first occurrence of each.

    Returns `doc_id`, `n_words`, `n_removed`, the remaining `text` with its original whitespace,
    and `removed`, the maximal spans as `start` and `n_words`. Repeats are detected in the input,
    not in the remaining text. Null text is treated as empty, and ids are handled as in
    `deduplicate_by_id`.
    """
    texts = select_texts(documents)
    spans = _merge_spans(_find_repeated_passages(texts, min_words, anchor_words))
    texts_with_spans = texts.join(
        spans.hint("shuffle_hash"), "doc_id", "left"
    ).selectExpr("doc_id", "text", "coalesce(removed, array()) AS removed")
    return texts_with_spans.mapInArrow(
        _remove_spans,
        "doc_id long, n_words long, n_removed long, text string,"
        " removed array<struct<start: long, n_words: long>>",
    )


def _find_repeated_passages(
    texts: DataFrame, min_words: int, anchor_words: int
) -> DataFrame:
    if not 1 <= anchor_words <= min_words:
        raise ValueError(
            f"anchor_words must be between 1 and {min_words}, not {anchor_words}"
        )
    anchors = texts.mapInArrow(
        partial(_winnow, min_words=min_words, anchor_words=anchor_words),
        "anchor long, doc_id long, position long, start long, windows long",
    )
    with temporary_steps(texts.sparkSession, keep_last=True):
        with temporary_steps(texts.sparkSession, keep_last=True):
            seeds = _join_to_first(materialize(anchors), ["anchor"], "position")
            seeds = seeds.withColumn(
                "section", expr(f"start div {_WINDOWS_PER_PASSAGE}")
            )
            positions = collect_list("position").alias("seeds")
            chains = materialize_with_shuffle_cleanup(
                _merge_adjacent_runs(seeds, min_words, ["section"], positions)
            )
        extended = materialize_with_shuffle_cleanup(
            _with_words(chains, texts).mapInArrow(
                partial(_extend_seeds, min_words=min_words),
                "doc_id long, start long, windows long, source_id long, shift long,"
                " hash_high long, hash_low long",
            )
        )
    unmatched = extended.where("source_id IS NULL").drop("source_id", "shift")
    hash_matches = _join_to_first(unmatched, ["hash_high", "hash_low"], "start")
    return _merge_adjacent_runs(
        extended.where("source_id IS NOT NULL").unionByName(hash_matches), min_words
    )


def _winnow(
    batches: Iterator[pa.RecordBatch], min_words: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each anchor, its position, and the start and count of the windows that selected it."""
    for chunk in chunks(batches):
        words = TokenizedTexts(chunk["text"])
        ngram_hashes = hash_ngrams(words.hashes(), anchor_words)
        # Store the position in the low bits so the sliding minimum also gives the argmin.
        min_hashes = (ngram_hashes & ~_POSITION_MASK) | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        covered, width = 1, min_words - anchor_words + 1
        while step := min(covered, width - covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered += step
        window_starts = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - min_words + 1, 0)
        )
        anchor_positions = (min_hashes[window_starts] & _POSITION_MASK).astype(np.int64)
        run_offsets = run_starts(anchor_positions)
        row_idx = np.searchsorted(words.bounds, window_starts[run_offsets], "right") - 1
        yield pa.record_batch(
            {
                "anchor": ngram_hashes[anchor_positions[run_offsets]].view(np.int64),
                "doc_id": chunk["doc_id"].take(row_idx),
                "position": anchor_positions[run_offsets] - words.bounds[row_idx],
                "start": window_starts[run_offsets] - words.bounds[row_idx],
                "windows": np.diff(run_offsets, append=len(window_starts)),
            }
        )


def _join_to_first(df: DataFrame, keys: Sequence[str], pos_col: str) -> DataFrame:
    """Join later occurrences of each key to the first, adding `source_id` and position `shift`."""
    first_seen = (
        df.groupBy(*keys)
        .agg(
            F.min(struct("doc_id", pos_col)).alias("first"),
            count("*").alias("occurrences"),
        )
        .where("occurrences > 1")
        .selectExpr(
            *keys, "first.doc_id AS source_id", f"first.{pos_col} AS source_position"
        )
    )
    return (
        lookup_join(
            df,
            materialize_with_shuffle_cleanup(first_seen),
            keys,
            spread_by=["doc_id", pos_col],
            how="inner",
        )
        .withColumn("shift", col("source_position") - col(pos_col))
        .where("source_id != doc_id OR shift != 0")
        .drop("source_position")
    )


def _merge_adjacent_runs(
    runs: DataFrame, min_words: int, extra_keys: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Merge runs of windows that are contiguous in both a document and its source."""
    group_keys = ["doc_id", "source_id", "shift", *extra_keys]
    running_frame = (
        Window.partitionBy(group_keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    n_skipped = col("start") + col("windows") - F.sum("windows").over(running_frame)
    return (
        runs.withColumn("skipped", n_skipped)
        .groupBy(*group_keys, "skipped")
        .agg(
            F.min("start").alias("start"),
            (F.sum("windows") + min_words - 1).alias("n_words"),
            (F.min("start") + col("shift")).alias("source_start"),
            *extra_aggs,
        )
        .drop("shift", "skipped", *extra_keys)
    )


def _with_words(chains: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the hashed `words` and `source_words` of each chain, reading every text once.

    Requested spans are deduplicated, so their number is bounded by a text's length regardless of
    how many copies of it exist.
    """
    spans = (
        chains.select(_PASSAGE_COLUMNS)
        .union(chains.select(_SOURCE_PASSAGE_COLUMNS))
        .distinct()
    )
    doc_spans = spans.groupBy("doc_id").agg(
        expr("collect_list(struct(start, n_words)) AS wanted")
    )
    passages = materialize_with_shuffle_cleanup(
        texts.join(doc_spans.hint("shuffle_hash"), "doc_id").mapInArrow(
            _fetch_word_hashes, "doc_id long, start long, n_words long, words binary"
        )
    )
    sources = passages.toDF(*_SOURCE_PASSAGE_COLUMNS, "source_words")
    return lookup_join(
        chains, sources, _SOURCE_PASSAGE_COLUMNS, _PASSAGE_COLUMNS, "inner"
    ).join(passages, _PASSAGE_COLUMNS)


def _fetch_word_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the word hashes of the requested passages, zero-padding out-of-bounds positions."""
    for chunk in chunks(batches):
        words = TokenizedTexts(chunk["text"])
        hashes = np.append(words.hashes(), np.uint64(0))
        span_rows, starts, sizes = _flatten_spans(chunk["wanted"])
        splits = run_starts(sizes_to_offsets(sizes)[:-1] // len(hashes))[1:]
        for row_idx, start, size in np.split(
            np.stack([span_rows, starts, sizes]), splits, axis=1
        ):
            positions = concat_ranges(start, size)
            word_rows = np.repeat(row_idx, size)
            in_bounds = (positions >= 0) & (positions < words.counts[word_rows])
            span_hashes = hashes[
                np.where(in_bounds, positions + words.bounds[word_rows], -1)
            ]
            columns = [
                chunk["doc_id"].take(row_idx),
                start,
                size,
                pack(span_hashes, sizes_to_offsets(size)),
            ]
            yield pa.record_batch(columns, names=[*_PASSAGE_COLUMNS, "words"])


def _extend_seeds(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the matches found by extending the seeds, then the hashes of unmatched windows."""
    for chunk in chunks(batches, "words"):
        hashes, offsets = unpack(chunk["words"], np.uint64)
        source_hashes, _ = unpack(chunk["source_words"], np.uint64)
        start = chunk["start"].to_numpy()
        base_offsets = offsets[:-1] - start
        seeds, chain_idx = from_lists(chunk["seeds"])

        mismatches = np.concatenate(
            [[-1], np.flatnonzero(hashes != source_hashes), [len(hashes)]]
        )
        next_mismatch = np.searchsorted(mismatches, seeds + base_offsets[chain_idx])
        left = np.maximum(mismatches[next_mismatch - 1] + 1, offsets[chain_idx])
        right = np.minimum(mismatches[next_mismatch], offsets[chain_idx + 1])
        valid_idx = np.flatnonzero(right - left >= min_words)
        unique_idx = valid_idx[np.unique(left[valid_idx], return_index=True)[1]]
        chain_idx, left, n_windows = (
            chain_idx[unique_idx],
            left[unique_idx],
            (right - left)[unique_idx] - min_words + 1,
        )
        nulls = pa.nulls(len(unique_idx), pa.int64())
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(chain_idx),
                "start": left - base_offsets[chain_idx],
                "windows": n_windows,
                "source_id": chunk["source_id"].take(chain_idx),
                "shift": (chunk["source_start"].to_numpy() - start)[chain_idx],
                "hash_high": nulls,
                "hash_low": nulls,
            }
        )

        is_unmatched = np.zeros(len(hashes), bool)
        is_unmatched[concat_ranges(offsets[:-1], np.diff(offsets) - min_words + 1)] = (
            True
        )
        is_unmatched[concat_ranges(left, n_windows)] = False
        left = np.flatnonzero(is_unmatched)
        chain_idx = np.searchsorted(offsets, left, "right") - 1
        nulls = pa.nulls(len(left), pa.int64())
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(chain_idx),
                "start": left - base_offsets[chain_idx],
                "windows": np.ones_like(left),
                "source_id": nulls,
                "shift": nulls,
                "hash_high": hash_ngrams(hashes, min_words)[left].view(np.int64),
                "hash_low": hash_ngrams(hashes, min_words, seed=1)[left].view(np.int64),
            }
        )


def _merge_spans(repeats: DataFrame) -> DataFrame:
    """Merge each document's adjacent or overlapping repeats into a sorted `removed` array."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        repeats.selectExpr("doc_id", "start", "start + n_words AS stop")
        .withColumn("follows_gap", col("start") > prev_max_stop)
        .withColumn("span", count_if("follows_gap").over(doc_window))
        .groupBy("doc_id", "span")
        .agg(
            expr(
                "struct(min(start) AS start, max(stop) - min(start) AS n_words) AS words"
            )
        )
        .groupBy("doc_id")
        .agg(expr("sort_array(collect_list(words)) AS removed"))
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove each span and its trailing whitespace."""
    for chunk in chunks(batches):
        words = TokenizedTexts(chunk["text"])
        row_idx, start, size = _flatten_spans(chunk["removed"])
        first_word = words.bounds[row_idx] + start
        text_ends = words.text_starts[1:] - 1
        begin = words.starts[first_word]
        end = np.minimum(
            np.append(words.starts, len(words.data))[first_word + size],
            text_ends[row_idx],
        )
        keep_mask = np.ones(len(words.data), bool)
        keep_mask[concat_ranges(begin, end - begin)] = False
        keep_mask[text_ends] = False
        removed_words, removed_bytes = (
            np.bincount(row_idx, counts, len(chunk)).astype(np.int64)
            for counts in (size, end - begin)
        )
        cleaned = pack(
            words.data[keep_mask],
            sizes_to_offsets(np.diff(words.text_starts) - 1 - removed_bytes),
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "n_removed": removed_words,
                "text": cleaned.view(pa.string()),
                "removed": chunk["removed"],
            }
        )


def _flatten_spans(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, `start` and `n_words` of every span in an array column."""
    start, n_words = (field.to_numpy() for field in column.flatten().flatten())
    return sizes_to_row_indices(column.value_lengths().to_numpy()), start, n_words
