"""Encode texts as token ids using a tokenizer file from the `tokenizers` library.

Most words in a corpus are repeats, and the library spends most of its time re-encoding them.
To avoid this, texts are split before whitespace, each distinct segment is encoded once per
worker and cached, and a text's token ids are assembled from those of its segments.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tramline.llm.arrays import (
    MEGABYTE,
    sizes_to_offsets,
    chunks,
    pack,
    release_memory,
    unpack,
)

_REMEMBERED_BYTES = 64 * MEGABYTE
_BYTES_PER_SHELF = MEGABYTE
_BYTES_PER_CHUNK = 4 * MEGABYTE
_BYTES_PER_CALL = 16 * 1024
# Probe texts covering cases where a tokenizer might merge or insert tokens across whitespace.
_PROBES = [
    "It's 12 o'clock.\nOf the day,\n\nin the end:\r\n\tyes  no \n (é) ",
    " in the\tend; \u0301a\u00a0 b\u3000\n 語\n",
]


class EncodedChunk(NamedTuple):
    """Token ids for a chunk of documents. Document d starts at offset `bounds[d]`."""

    doc_ids: np.ndarray
    ids: np.ndarray
    bounds: np.ndarray


class Encoder:
    """Encodes full texts without adding special tokens, and appends `end_id` to each.

    The tokenizer file is read on the driver and broadcast, so executors do not need access to it.
    Truncation and padding are disabled. Texts are encoded unsplit if splitting on whitespace
    would change the tokenizer's output.

    By default, a literal special token in a text maps to its id, as in the library. Set
    `markers_as_text` to encode it as plain text, so that a crawled page cannot inject an
    end-of-document token.
    """

    def __init__(
        self,
        spark: SparkSession,
        tokenizer_file: str,
        end_id: int,
        markers_as_text: bool = False,
    ) -> None:
        tokenizer = Tokenizer.from_str(Path(tokenizer_file).read_text(encoding="utf-8"))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.end_id = end_id
        self._markers_as_text = markers_as_text
        max_token_id = max(end_id, *tokenizer.get_vocab().values())
        self.dtype = np.dtype("<u2" if max_token_id < 2**16 else "<u4")
        self.cuts_texts = all(self._can_cut(tokenizer, text) for text in _PROBES)
        # Workers reuse broadcast values across tasks, so the token cache stored here persists too.
        self._worker_state = spark.sparkContext.broadcast(
            {"definition": tokenizer.to_str()}
        )

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedChunk]:
        """Encode batches of `doc_id` and non-null `text`, preserving order. Call within a task."""
        state = self._worker_state.value
        if "memory" not in state:
            tokenizer = Tokenizer.from_str(state["definition"])
            tokenizer.encode_special_tokens = self._markers_as_text
            state["memory"] = _TokenCache(tokenizer, self.dtype)
        for chunk in chunks(batches, limit=_BYTES_PER_CHUNK):
            release_memory()
            yield self._encode_chunk(chunk, state["memory"])
        release_memory()

    def _encode_chunk(self, chunk: pa.RecordBatch, cache: _TokenCache) -> EncodedChunk:
        segments, segment_offsets = _split_texts(chunk["text"], self.cuts_texts)
        segments = segments.dictionary_encode()
        ids, offsets = unpack(
            cache.ids_of(segments.dictionary).take(segments.indices), self.dtype
        )
        offsets = offsets[segment_offsets]
        ids = np.insert(ids, offsets[1:], self.end_id)
        return EncodedChunk(
            chunk["doc_id"].to_numpy().copy(), ids, offsets + np.arange(len(offsets))
        )

    def _can_cut(self, tokenizer: Tokenizer, text: str) -> bool:
        segments, _ = _split_texts(pa.array([text]), at_blanks=True)
        ids, _ = unpack(_encode_each(tokenizer, segments, self.dtype), self.dtype)
        return ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


class _TokenCache:
    """Caches token ids by text segment. Once full, new segments are encoded but not cached.

    Entries are stored in small shards, so lookups and inserts do not copy the entire cache.
    """

    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype) -> None:
        self._tokenizer, self._dtype = tokenizer, dtype
        self._shelves = [
            pa.schema({"piece": pa.binary(), "ids": pa.binary()}).empty_table()
        ]

    def ids_of(self, segments: pa.Array) -> pa.Array:
        """Return the packed token ids for each segment. Segments must be distinct."""
        cached = pa.concat_tables(self._shelves)
        input_indices = pc.index_in(cached["piece"], segments)
        hit_indices = input_indices.drop_null().to_numpy()
        hit_ids = cached["ids"].filter(input_indices.is_valid())
        miss_indices = np.delete(np.arange(len(segments)), hit_indices)
        new_segments = segments.take(miss_indices)
        new_ids = _encode_each(self._tokenizer, new_segments, self._dtype)
        if cached.nbytes + new_ids.nbytes < _REMEMBERED_BYTES:
            self._shelve(pa.table({"piece": new_segments, "ids": new_ids}))
        ids = pa.concat_arrays([*hit_ids.chunks, new_ids])
        return ids.take(np.argsort(np.append(hit_indices, miss_indices)))

    def _shelve(self, entries: pa.Table) -> None:
        if self._shelves[-1].nbytes < _BYTES_PER_SHELF:
            entries = pa.concat_tables([self._shelves.pop(), entries]).combine_chunks()
        self._shelves.append(entries)


def _split_texts(texts: pa.Array, at_blanks: bool) -> tuple[pa.Array, np.ndarray]:
    """Return the segments of all texts and the index of each text's first segment."""
    data, offsets = unpack(texts, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    if at_blanks:
        is_boundary[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
            data[:-1] > ord(" ")
        )
        # Do not split runs of non-ASCII whitespace, whose UTF-8 lead byte is C2, E1, E2 or E3.
        is_boundary[2:-1] &= data[:-2] != 0xC2
        is_boundary[3:-1] &= data[:-3] - np.uint8(0xE1) > 2
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pack(data, boundaries), np.searchsorted(boundaries, offsets)


def _encode_each(tokenizer: Tokenizer, segments: pa.Array, dtype: np.dtype) -> pa.Array:
    encoded = [pa.array([], pa.binary())]
    for chunk in chunks([pa.record_batch({"text": segments})], limit=_BYTES_PER_CALL):
        words = [
            segment.decode(errors="replace") for segment in chunk["text"].to_pylist()
        ]
        encoding = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        sizes = np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))
        encoded.append(pack(np.array(encoding.ids, dtype), sizes_to_offsets(sizes)))
    return pa.concat_arrays(encoded)
