"""Store a corpus as binary token id files with Elias-Fano encoded document boundaries.

    FOLDER/manifest/          Parquet, one row per shard: name, sizes, doc_id range and `start`
    FOLDER/shards/NAME.ids    token ids of consecutive documents, little-endian, 16 or 32 bits each
    FOLDER/shards/NAME.index  a header, then the boundaries and doc_ids, both Elias-Fano encoded

An `.ids` file can be memory-mapped directly. The index takes about 2 bytes per document, compared
with 16 for tables of 64-bit offsets and ids.

Each task attempt writes uniquely named files, and Spark commits the manifest last, from successful
attempts only. A lost executor therefore leaves at most orphan files that are never read.
"""

from __future__ import annotations

import struct
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from tramline.llm.arrays import sizes_to_offsets, pack, run_starts
from tramline.llm.documents import select_texts
from tramline.llm.elias_fano import EliasFano
from tramline.llm.tokens import Encoder
from tramline.operators.sequences import with_running_totals
from tramline.operators.sizing import get_shuffle_partitions
from tramline.sources.files import Folder
from tramline.sources.scratch import materialize_with_shuffle_cleanup

# Magic bytes (format name and version), bytes per token id, and the first doc_id.
_HEADER_FORMAT = "<8sBq"
_MAGIC = b"TOKENEF1"
_IDS_PER_READ = 1 << 21


def write_token_files(
    documents: DataFrame, encoder: Encoder, folder: str, shard_tokens: int = 1 << 26
) -> None:
    """Tokenize the documents and write their token ids under `folder` in ascending `doc_id` order.

    The folder must be accessible to every executor through PyArrow (local, HDFS, S3, GCS or
    Azure). Raises `FileExistsError` if it already has a manifest. A shard is closed soon after
    reaching `shard_tokens` tokens, always at a document boundary. Null or empty text is encoded as
    just the end token, and document ids are handled as in `deduplicate_by_id`.
    """
    target = Folder(documents.sparkSession, folder)
    if target.has("manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    sorted_df = (
        select_texts(documents)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    shards = sorted_df.mapInArrow(
        partial(
            _write_shards, encoder=encoder, uri=target.uri(), shard_tokens=shard_tokens
        ),
        "name string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long,"
        " index_bytes long",
    )
    totals = with_running_totals(
        materialize_with_shuffle_cleanup(shards), [], ["first_doc_id"], ["n_tokens"]
    )
    manifest = totals.selectExpr(
        *shards.columns, "running_n_tokens - n_tokens AS start"
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest, one row per shard. `start` is the token count of all preceding shards."""
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored `doc_id` with its corpus-wide `start` offset, `n_tokens` and `ids`.

    `ids` is a binary column of little-endian unsigned 32-bit integers.
    """
    shards = read_manifest(spark, folder).select("name", "start")
    # Set the partition count explicitly, or Spark would put these few small rows in a single task.
    return shards.repartition(get_shuffle_partitions(shards), "name").mapInArrow(
        partial(_read_shards, uri=Folder(spark, folder).uri()),
        "doc_id long, start long, n_tokens long, ids binary",
    )


class Shard:
    """Random-access reader for one shard, suitable for a training data loader."""

    def __init__(self, folder_uri: str, name: str) -> None:
        self._system, folder = FileSystem.from_uri(folder_uri)
        self._path = f"{folder}/shards/{name}"
        with self._system.open_input_stream(f"{self._path}.index") as stream:
            index = memoryview(stream.read())
        magic, self._width, self._first_doc_id = struct.unpack_from(
            _HEADER_FORMAT, index
        )
        if magic != _MAGIC:
            raise ValueError(f"{self._path}.index is not a token index")
        body = index[struct.calcsize(_HEADER_FORMAT) :]
        self.boundaries = EliasFano(body)
        self._id_offsets = EliasFano(body[self.boundaries.nbytes :])

    def doc_ids(self) -> np.ndarray:
        """Return the shard's document ids in ascending order."""
        offsets = self._id_offsets.select(0, len(self._id_offsets))
        return offsets.view(np.int64) + self._first_doc_id

    def document(self, doc_id: int) -> np.ndarray:
        """Return a document's token ids, located by binary search using Elias-Fano select."""
        offset = doc_id - self._first_doc_id
        position = bisect_left(self._id_offsets, offset)
        if position == len(self._id_offsets) or self._id_offsets[position] != offset:
            raise KeyError(doc_id)
        return self.ids(self.boundaries[position], self.boundaries[position + 1])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Read the range [`start`, `end`) of the shard's concatenated token ids."""
        with self._system.open_input_file(f"{self._path}.ids") as file:
            data = file.read_at((end - start) * self._width, start * self._width)
        return np.frombuffer(data, f"<u{self._width}", end - start)


def _write_shards(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, uri: str, shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(uri)
    fs.create_dir(f"{folder}/shards")
    encoded_batches = encoder.encode(batches)
    for first_batch in encoded_batches:
        name = f"{first_batch.doc_ids[0]:020d}-{uuid.uuid4().hex[:12]}"
        doc_ids, sizes, n_tokens = [], [], 0
        with fs.open_output_stream(f"{folder}/shards/{name}.ids") as stream:
            for encoded in chain([first_batch], encoded_batches):
                stream.write(encoded.ids)
                doc_ids.append(encoded.doc_ids)
                sizes.append(np.diff(encoded.bounds))
                n_tokens += len(encoded.ids)
                if n_tokens >= shard_tokens:
                    break
        doc_ids = np.concatenate(doc_ids)
        index = (
            struct.pack(_HEADER_FORMAT, _MAGIC, encoder.dtype.itemsize, doc_ids[0])
            + EliasFano.encode(sizes_to_offsets(np.concatenate(sizes)))
            + EliasFano.encode((doc_ids - doc_ids[0]).view(np.uint64))
        )
        with fs.open_output_stream(f"{folder}/shards/{name}.index") as stream:
            stream.write(index)
        yield pa.record_batch(
            {
                "name": [name],
                "first_doc_id": doc_ids[:1],
                "last_doc_id": doc_ids[-1:],
                "n_documents": [len(doc_ids)],
                "n_tokens": [n_tokens],
                "index_bytes": [len(index)],
            }
        )


def _read_shards(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        shard = Shard(uri, entry["name"])
        doc_ids = shard.doc_ids()
        boundaries = shard.boundaries.select(0, len(doc_ids) + 1).astype(np.int64)
        batch_starts = run_starts(boundaries[:-1] // _IDS_PER_READ)
        for start, stop in zip(batch_starts, [*batch_starts[1:], len(doc_ids)]):
            offsets = boundaries[start : stop + 1]
            token_ids = shard.ids(offsets[0], offsets[-1]).astype("<u4")
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:stop],
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pack(token_ids, offsets - offsets[0]),
                }
            )
