import math
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    random_words,
    tokenizer_file,
)
from tramline.llm import queries
from tramline.llm.elias_fano import EliasFano
from tramline.llm.token_files import (
    Shard,
    read_manifest,
    read_token_files,
    write_token_files,
)
from tramline.llm.tokens import Encoder

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0   　́'.1éΣ語😀",
    " ",
    "'s",
    "The",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def encoders(spark, request):
    path = tokenizer_file(request.param)
    return Encoder(spark, path, end_id=7), Tokenizer.from_file(path)


def encode_texts(encoder, texts):
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    ((_, token_ids, offsets),) = encoder.encode([batch])
    return [doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])]


def reference_token_ids(tokenizer, text, end_id):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_cached_piece_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    assert encoder.cuts_texts
    assert encode_texts(encoder, texts) == [
        reference_token_ids(tokenizer, text, 7) for text in texts
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_special_tokens_can_be_encoded_as_plain_text(spark, name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    end_id = tokenizer.token_to_id("<|endoftext|>")
    text = "one<|endoftext|> <|endoftext|>\ntwo"
    assert reference_token_ids(tokenizer, text, end_id).count(end_id) == 3
    tokenizer.encode_special_tokens = True
    (token_ids,) = encode_texts(
        Encoder(spark, tokenizer_file(name), end_id, markers_as_text=True), [text]
    )
    assert (
        token_ids == reference_token_ids(tokenizer, text, end_id)
        and token_ids.count(end_id) == 1
    )


def test_prefix_space_tokenizer_skips_splitting_and_supports_ids_above_uint16(
    spark, tmp_path
):
    tokenizer = Tokenizer.from_file(tokenizer_file(TOKENIZER_FILES[0]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    encoder = Encoder(spark, str(tmp_path / "prefixed.json"), 70_000)
    texts = ["one\ntwo", ""]
    assert not encoder.cuts_texts
    assert encode_texts(encoder, texts) == [
        reference_token_ids(tokenizer, text, 70_000) for text in texts
    ]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 300)),
    st.integers(1, 90),
    st.data(),
)
def test_elias_fano_round_trips_any_slice(numbers, repeats, data):
    numbers = sorted(numbers * repeats)
    encoded = EliasFano(EliasFano.encode(np.array(numbers, np.uint64)) + b"other bytes")
    start = data.draw(st.integers(0, len(numbers)))
    stop = data.draw(st.integers(start, len(numbers)))
    assert len(encoded) == len(numbers)
    assert encoded.select(start, stop).tolist() == numbers[start:stop]


def test_elias_fano_size_is_near_optimal():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2000, 100_000))
    bits_per_offset = 8 * len(EliasFano.encode(offsets)) / len(offsets)
    assert bits_per_offset < 2.2 + math.log2(offsets[-1] / len(offsets))
    with pytest.raises(ValueError, match="must not decrease"):
        EliasFano.encode([2, 1])


def test_token_files_contain_all_documents_in_id_order(
    spark, many_partitions, tmp_path
):
    rng = random.Random(6)
    output_dir = tmp_path / "token files"
    tokenizer_path = tokenizer_file(TOKENIZER_FILES[0])
    texts = [" ".join(random_words(rng, size)) for size in [*range(700), 150_000]]
    texts = assign_doc_ids(texts + EDGE_CASE_TEXTS)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    encoder = Encoder(spark, tokenizer_path, end_id=0)
    tokens_by_doc = {
        doc_id: reference_token_ids(tokenizer, text, 0)
        for doc_id, text in texts.items()
    }
    write_token_files(documents(spark, texts), encoder, str(output_dir))

    offsets = accumulate(map(len, tokens_by_doc.values()), initial=0)
    assert sorted(read_token_files(spark, str(output_dir)).collect()) == [
        (doc_id, offset, len(token_ids), np.array(token_ids, "<u4").tobytes())
        for (doc_id, token_ids), offset in zip(tokens_by_doc.items(), offsets)
    ]
    shards = read_manifest(spark, str(output_dir)).orderBy("start").collect()
    shard_tokens = [
        np.fromfile(output_dir / "shards" / f"{shard.name}.ids", "<u2")
        for shard in shards
    ]
    assert len(shards) > 1
    assert np.array_equal(
        np.concatenate(shard_tokens), np.concatenate(list(tokens_by_doc.values()))
    )
    for entry in shards:
        shard = Shard(output_dir.as_uri(), entry.name)
        assert (
            shard.document(entry.last_doc_id).tolist()
            == tokens_by_doc[entry.last_doc_id]
        )
        with pytest.raises(KeyError):
            shard.document(10**7)
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, {1: "again"}), encoder, str(output_dir))


def test_job_reports_checksums_of_stored_token_ids(spark, small_data):
    tokenizer = Tokenizer.from_file(tokenizer_file(TOKENIZER_FILES[0]))
    expected, offset = [], 0
    for row in (
        pq.read_table(f"{small_data}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        token_ids = np.array(reference_token_ids(tokenizer, row["text"], 0), "<u4")
        expected.append((row["doc_id"], offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert_same_rows(queries.stored_token_ids(spark, small_data), expected)
