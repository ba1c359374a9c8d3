from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows
from tramline.llm import shared_keys
from tramline.llm.arrays import from_lists, mix64
from tramline.session import setting


def bucket_row(keys, doc_ids, owners):
    columns = {"tags": np.uint32(keys) << 1, "doc_ids": doc_ids, "owners": owners}
    return pa.record_batch(
        {name: [values.tobytes()] for name, values in columns.items()}
    )


def get_shared_key_doc_ids(bucket):
    batches = shared_keys._find_docs_with_shared_keys(bucket)
    return sorted(doc_id for batch in batches for doc_id in batch["doc_id"].to_pylist())


def test_counts_match_brute_force_when_buckets_span_batches(spark):
    def extract_keys(column):
        values, row_indices = from_lists(column)
        return mix64(values.view(np.uint64)), row_indices

    rng = np.random.default_rng(1)
    owners_by_key = defaultdict(set)
    rows = [
        (n, n // 3, rng.choice(4000, 12, replace=False).tolist()) for n in range(300)
    ]
    for _, owner, keys in rows:
        for key in keys:
            owners_by_key[key].add(owner)
    expected = Counter(
        n for n, _, keys in rows for key in keys if len(owners_by_key[key]) > 1
    )
    df = spark.createDataFrame(rows, "doc_id long, owner long, keys array<long>")
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        counts = shared_keys.count_shared_keys(df, "keys", extract_keys, 3600)
        assert_same_rows(counts, expected.items())


def test_detects_shared_keys_across_bucket_splits(monkeypatch):
    monkeypatch.setattr(shared_keys, "_KEYS_PER_BUCKET", 20)
    rng = np.random.default_rng(2)
    keys = rng.integers(0, 700, 2000)
    doc_ids = np.arange(2000)
    owners = rng.integers(0, 2, 2000)
    column_chunks = (np.split(column, 100) for column in (keys, doc_ids, owners))
    expected = [n for n in doc_ids if len(set(owners[keys == keys[n]])) > 1]
    assert get_shared_key_doc_ids(map(bucket_row, *column_chunks)) == expected


@pytest.mark.parametrize("owners", [1, 8])
def test_hot_key_is_processed_in_bounded_batches(monkeypatch, owners):
    monkeypatch.setattr(shared_keys, "_KEYS_PER_BUCKET", 40)
    monkeypatch.setattr(shared_keys, "_MOST_HOLDERS", 100)
    batch_sizes = []
    original_has_shared_key = shared_keys._has_shared_key

    def has_shared_key_spy(tags, owners):
        batch_sizes.append(len(tags))
        return original_has_shared_key(tags, owners)

    monkeypatch.setattr(shared_keys, "_has_shared_key", has_shared_key_spy)
    chunks = np.split(np.arange(8000), 1000)
    assert get_shared_key_doc_ids(
        bucket_row([5] * 8, ids, ids % owners) for ids in chunks
    ) == list(range(8000))
    assert max(batch_sizes) <= 180
