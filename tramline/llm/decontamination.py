"""Detect benchmark contamination in documents using approximate string matching.

By the pigeonhole principle, if a passage is split into k + 1 segments, any match within k edits
contains one segment unchanged. Tasks find segments with an Aho-Corasick automaton and compute the
edit distance around each hit with Myers' bit-parallel algorithm (1999). No text is shuffled.

Most hits are false positives. By the same principle, a true match has a hit whose group of n
adjacent segments needs fewer than n edits (Navarro and Baeza-Yates, 1999). A group fits in one
machine word, so this filter is vectorized across hits, and only those that pass are fully verified.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import chain, pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tramline.llm.arrays import sizes_to_offsets, chunks, concat_ranges
from tramline.llm.documents import deduplicate_by_id, select_texts
from tramline.sources.scratch import materialize, union_materialized

_MATCHES_SCHEMA = (
    "doc_id long, item_id long, is_whole boolean, distance long, error_budget long"
)
_WORD_BITS = 64
_HITS_PER_BATCH = 8192


class Passage(NamedTuple):
    """A normalized benchmark item or line, with the maximum edit distance for a match."""

    item_id: int | None
    is_whole: bool
    text: str
    budget: int


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    min_item_chars: int = 20,
    min_line_chars: int | None = 64,
    block_chars: int = 2_000_000,
) -> DataFrame:
    """Return one row for each document and benchmark item (`item_id`, `text`) found in it.

    Matching is case-insensitive, normalizes whitespace, and allows `error_rate` edits per
    character, rounded down. Lines of at least `min_line_chars` are also matched individually,
    since a question often leaks without its answer; pass None to disable this. Items shorter than
    `min_item_chars`, including null and empty ones, are too short to indicate contamination and
    never match. Duplicate items count once, and a null `item_id` is reported as null.

    The result has `doc_id`, `item_id`, `is_whole`, the minimum `distance` and `error_budget`.
    Whole-item matches take precedence over line matches. Null text is treated as empty, and IDs
    follow `deduplicate_by_id`.

    The benchmark is sent to tasks in blocks of `block_chars`, with one corpus scan per block.
    """
    if not 0 <= error_rate < 1:
        raise ValueError(f"error_rate must be at least 0 and below 1, not {error_rate}")
    texts = select_texts(documents)
    passages = _passages(benchmark, error_rate, min_item_chars, min_line_chars)
    block_matches = [
        materialize(texts.mapInArrow(partial(_search, passages=block), _MATCHES_SCHEMA))
        for block in _blocks(passages, block_chars)
    ]
    matches = (
        union_materialized(block_matches)
        if block_matches
        else texts.sparkSession.createDataFrame([], _MATCHES_SCHEMA)
    )
    return (
        matches.groupBy("doc_id", "item_id")
        .agg(
            expr("min(struct(NOT is_whole, distance, error_budget, is_whole)) AS best")
        )
        .select(
            "doc_id", "item_id", "best.is_whole", "best.distance", "best.error_budget"
        )
    )


def flag_leaks(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return `contaminated`, `n_items` and the best match's `item_id` and `distance` per `doc_id`.

    `item_id` and `distance` are null for clean documents. `options` are passed to `find_leaks`.
    """
    leaks = find_leaks(documents, benchmark, **options).groupBy("doc_id")
    leaks = leaks.agg(
        expr("count(*) AS n_items"),
        expr("min(struct(NOT is_whole, distance, item_id)) AS best"),
    )
    doc_ids = documents.selectExpr("bigint(doc_id) AS doc_id").dropna().distinct()
    return doc_ids.join(leaks, "doc_id", "left").selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best.item_id",
        "best.distance",
    )


def drop_leaks(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop documents matched by `find_leaks`, preserving all columns."""
    documents = deduplicate_by_id(documents)
    contaminated_ids = find_leaks(documents, benchmark, **options).select("doc_id")
    return documents.join(contaminated_ids.hint("shuffle_hash"), "doc_id", "left_anti")


def _normalize(text: str) -> str:
    return " ".join(text.lower().split())


def _passages(
    benchmark: DataFrame,
    error_rate: float,
    min_item_chars: int,
    min_line_chars: int | None,
) -> Iterator[Passage]:
    items = benchmark.selectExpr(
        "bigint(item_id)", "coalesce(string(text), '')"
    ).distinct()
    for item_id, text in items.toLocalIterator():
        full_text = _normalize(text)
        lines = {} if min_line_chars is None else map(_normalize, text.splitlines())
        min_lengths = dict.fromkeys(lines, min_line_chars) | {full_text: min_item_chars}
        for pattern, min_chars in min_lengths.items():
            if len(pattern) >= max(min_chars, 1):
                yield Passage(
                    item_id,
                    pattern == full_text,
                    pattern,
                    int(error_rate * len(pattern)),
                )


def _blocks(passages: Iterable[Passage], block_chars: int) -> Iterator[list[Passage]]:
    block, size = [], 0
    for passage in passages:
        if block and size + len(passage.text) > block_chars:
            yield block
            block, size = [], 0
        block.append(passage)
        size += len(passage.text)
    if block:
        yield block


def _search(
    batches: Iterator[pa.RecordBatch], passages: list[Passage]
) -> Iterator[pa.RecordBatch]:
    segment_index = _PieceIndex(passages)
    for chunk in chunks(batches):
        raw_texts = chunk["text"].cast(pa.binary()).to_pylist()
        texts = [_normalize(text.decode(errors="replace")) for text in raw_texts]
        matches = []
        for row, passage_id, start, end in segment_index.regions(texts):
            item_id, is_whole, pattern, max_edits = passages[passage_id]
            distance = substring_edit_distance(pattern, texts[row][max(start, 0) : end])
            if distance <= max_edits:
                matches.append(
                    (
                        chunk["doc_id"][row].as_py(),
                        item_id,
                        is_whole,
                        distance,
                        max_edits,
                    )
                )
        if matches:
            types = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64()]
            names = [field.split()[0] for field in _MATCHES_SCHEMA.split(",")]
            yield pa.record_batch(
                list(map(pa.array, zip(*matches), types)), names=names
            )


class _PieceIndex:
    """An Aho-Corasick index of passage segments, each mapped to its group of adjacent segments."""

    def __init__(self, passages: list[Passage]) -> None:
        self._passages = passages
        postings: dict[str, list[tuple[int, int, int]]] = {}
        groups = []
        for i, (_, _, text, max_edits) in enumerate(passages):
            offsets = [len(text) * j // (max_edits + 1) for j in range(max_edits + 2)]
            group_size = max(1, _WORD_BITS // (offsets[1] + 1))
            for first_segment in range(0, max_edits + 1, group_size):
                group_offsets = offsets[first_segment : first_segment + group_size + 1]
                for start, end in pairwise(group_offsets):
                    postings.setdefault(text[start:end], []).append(
                        (i, end - 1, len(groups))
                    )
                groups.append(
                    (
                        text[group_offsets[0] : group_offsets[-1]][:_WORD_BITS],
                        group_offsets[0],
                        len(group_offsets) - 2,
                    )
                )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, segment in enumerate(postings):
            self._automaton.add_word(segment, i)
        self._automaton.make_automaton()
        self._counts = np.array([len(entries) for entries in postings.values()])
        self._firsts = sizes_to_offsets(self._counts)
        self._places = np.array(list(chain.from_iterable(postings.values())))
        self._groups = np.array(
            [(len(text), start, max_edits) for text, start, max_edits in groups]
        )
        padded = "".join(text.ljust(_WORD_BITS) for text, _, _ in groups)
        self._group_symbols = _to_symbols(padded).reshape(-1, _WORD_BITS)

    def regions(self, texts: list[str]) -> list[list[int]]:
        """Return candidate match regions as [text index, passage index, start, end]."""
        joined = "\n".join(texts)
        symbols = _to_symbols(joined)
        text_offsets = sizes_to_offsets([len(text) + 1 for text in texts])
        hits = np.fromiter(chain.from_iterable(self._automaton.iter(joined)), np.int64)
        hit_ends, segment_ids = hits[::2], hits[1::2]
        candidates = set()
        batch_size = max(1, _HITS_PER_BATCH // self._counts[segment_ids].max(initial=1))
        for i in range(0, len(segment_ids), batch_size):
            batch_segments = segment_ids[i : i + batch_size]
            end = np.repeat(hit_ends[i : i + batch_size], self._counts[batch_segments])
            posting_indices = concat_ranges(
                self._firsts[batch_segments], self._counts[batch_segments]
            )
            passage_ids, offset, group_ids = self._places[posting_indices].T
            is_close = self._group_is_close(symbols, group_ids, end - offset)
            row = np.searchsorted(text_offsets, end, "right") - 1
            batch_candidates = np.stack(
                [row, passage_ids, end - offset - text_offsets[row]], axis=1
            )[is_close]
            candidates.update(map(tuple, batch_candidates.tolist()))
        regions: list[list[int]] = []
        for row, passage_id, match_start in sorted(candidates):
            _, _, text, max_edits = self._passages[passage_id]
            start = match_start - max_edits
            end = match_start + len(text) + max_edits
            if (
                regions
                and regions[-1][:2] == [row, passage_id]
                and start <= regions[-1][3]
            ):
                regions[-1][3] = end
            else:
                regions.append([row, passage_id, start, end])
        return regions

    def _group_is_close(
        self, symbols: np.ndarray, group_ids: np.ndarray, match_starts: np.ndarray
    ):
        lengths, offsets, max_edits = self._groups[group_ids].T
        patterns = self._group_symbols[group_ids]
        window_starts = match_starts + offsets - max_edits

        def compute_match_masks(step: int) -> np.ndarray:
            is_equal = (
                patterns == symbols.take(window_starts + step, mode="clip")[:, None]
            )
            return np.packbits(is_equal.ravel(), bitorder="little").view("<u8")

        match_masks = map(compute_match_masks, range((lengths + 2 * max_edits).max()))
        last_bit = np.uint64(1) << (lengths - 1).astype(np.uint64)
        return reduce(np.minimum, _myers(match_masks, lengths, last_bit)) <= max_edits


def _to_symbols(text: str) -> np.ndarray:
    """Return the low byte of each code point. Collisions can only add false positives."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint8)


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum Levenshtein distance between `pattern` and any substring of `text`."""
    char_masks: dict[str, int] = {}
    for position, character in enumerate(pattern):
        char_masks[character] = char_masks.get(character, 0) | 1 << position
    match_masks = (char_masks.get(character, 0) for character in text)
    return min(
        _myers(match_masks, len(pattern), 1 << len(pattern) - 1), default=len(pattern)
    )


def _myers(match_masks: Iterable, distance, last_bit) -> Iterator:
    """Yield the edit distance of the best match ending at each character, for ints or int arrays.

    Each match mask has a bit set for every pattern position equal to the text character. `v_pos`
    and `v_neg` mark vertical deltas of +1 and -1 in the distance matrix, and `h_pos` and `h_neg`
    mark the horizontal deltas.
    """
    full_mask = last_bit | (last_bit - 1)
    v_pos, v_neg = full_mask, 0
    for match_mask in match_masks:
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance = distance + (h_pos & last_bit != 0) - (h_neg & last_bit != 0)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & full_mask
        v_neg = diag_zero & h_pos << 1 & full_mask
        yield distance
