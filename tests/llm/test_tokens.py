"""Tests for worker memory usage during encoding. All texts are synthetic."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tests.llm.corpora import random_words, tokenizer_file
from tramline.llm import tokens
from tramline.llm.arrays import MEGABYTE

TOKENIZER_FILE = "word_bpe_49k.json"


def encode_text(encoder, text):
    (chunk,) = encoder.encode([pa.record_batch({"doc_id": [1], "text": [text]})])
    return chunk.ids.tolist()


def get_anonymous_rss_mb():
    return (
        int(Path("/proc/self/status").read_text().split("RssAnon:")[1].split()[0])
        // 1024
    )


def test_caching_new_word_does_not_copy_existing_entries(spark):
    encoder = tokens.Encoder(spark, tokenizer_file(TOKENIZER_FILE), end_id=2)
    encode_text(
        encoder, " ".join(f"{'tennis' * 30}{number}" for number in range(20_000))
    )
    pool = pa.default_memory_pool()
    bytes_before = pool.total_bytes_allocated()
    encode_text(encoder, "one more")
    assert pool.total_bytes_allocated() - bytes_before < MEGABYTE


def test_encoding_releases_freed_memory_to_os(spark):
    encoder = tokens.Encoder(spark, tokenizer_file(TOKENIZER_FILE), end_id=2)
    encode_text(encoder, "first")
    # The retained arrays fragment the heap, which prevents automatic trimming.
    retained_arrays = [np.ones(8192) for _ in range(2048)][::64]
    rss_before_mb = get_anonymous_rss_mb()
    encode_text(encoder, "second")
    assert len(retained_arrays) == 32 and rss_before_mb - get_anonymous_rss_mb() > 64


def test_token_ids_are_correct_across_cache_segments_and_when_cache_is_full(
    spark, monkeypatch
):
    monkeypatch.setattr(tokens, "_BYTES_PER_SHELF", 3000)
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 20_000)
    encoder = tokens.Encoder(spark, tokenizer_file(TOKENIZER_FILE), end_id=2)
    tokenizer = Tokenizer.from_file(tokenizer_file(TOKENIZER_FILE))
    rng = random.Random(1)
    for _ in range(60):
        text = " ".join(random_words(rng, rng.randrange(200), vocabulary=2000))
        assert encode_text(encoder, text) == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            2,
        ]
