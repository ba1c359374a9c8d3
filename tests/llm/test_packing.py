import random
import zlib
from collections import defaultdict
from itertools import accumulate, product

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    random_words,
    tokenizer_file,
)
from tramline.llm import queries
from tramline.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    fill_sequences,
    pack_documents,
)
from tramline.llm.tokens import Encoder

TOKENIZER_FILE = "word_bpe_49k.json"


def assert_contiguous(spans, total=None):
    starts, lengths = zip(*sorted(spans))
    *expected, end = accumulate(lengths, initial=0)
    assert list(starts) == expected and min(lengths) > 0 and total in (None, end)


def assert_packed(pieces, token_ids, capacity):
    """Assert that pieces cover each document exactly and fit contiguously within `capacity`.

    Return the number of sequences.
    """
    spans_by_doc = defaultdict(list)
    spans_by_sequence = defaultdict(list)
    for piece in pieces:
        assert piece.doc_tokens == len(token_ids[piece.doc_id])
        assert piece.offset + piece.length <= capacity
        spans_by_doc[piece.doc_id].append((piece.start, piece.length))
        spans_by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    for doc_id, tokens in token_ids.items():
        assert_contiguous(spans_by_doc[doc_id], len(tokens))
    for spans in spans_by_sequence.values():
        assert_contiguous(spans)
    return len(spans_by_sequence)


def reference_token_ids(texts):
    tokenizer = Tokenizer.from_file(tokenizer_file(TOKENIZER_FILE))
    return {
        doc_id: np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for doc_id, text in texts.items()
    }


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 7), max_size=4),
    st.integers(0, 150),
)
def test_subset_sum_solution_is_optimal(counts, capacity):
    choices = product(
        *(range(0, length * count + 1, length) for length, count in counts.items())
    )
    solution = solve_subset_sum(counts.items(), capacity)
    assert sum(solution.elements()) == max(
        total for total in map(sum, choices) if total <= capacity
    )
    assert all(count <= counts[length] for length, count in solution.items())


def test_finds_exact_packing_where_first_fit_decreasing_needs_extra_sequence():
    sequences = list(fill_sequences([5, 4, 4, 3, 2, 2], capacity=10, slack=10))
    assert [[length for *_, length in seq] for seq in sequences] == [
        [5, 2, 3],
        [4, 2, 4],
    ]


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 250) | st.just(51), max_size=60),
    st.sampled_from([0, 3, 100]),
)
def test_padding_is_within_slack_except_in_last_sequence(sizes, slack):
    sequences = list(fill_sequences(sizes, 100, slack))
    totals = [sum(length for *_, length in seq) for seq in sequences]
    assert (
        all(100 - slack <= total for total in totals[:-1])
        and max(totals, default=0) <= 100
    )
    for doc_index, size in enumerate(sizes):
        spans = [
            piece[1:] for seq in sequences for piece in seq if piece[0] == doc_index
        ]
        assert_contiguous(spans, size)
        assert slack < 100 or len(spans) == -(-size // 100)


def test_packs_every_token_once_regardless_of_partitioning(spark):
    rng = random.Random(7)
    sizes = [rng.randint(1, 90) for _ in range(150)] + [30_000]
    texts = assign_doc_ids(
        [" ".join(random_words(rng, size)) for size in sizes] + EDGE_CASE_TEXTS * 3
    )
    corpus = documents(spark, texts)
    token_ids = reference_token_ids(texts)
    encoder = Encoder(spark, tokenizer_file(TOKENIZER_FILE), end_id=2)
    packed, packed_after_repartition = (
        pack_documents(df, encoder, capacity=128, pool_bytes=50_000)
        for df in (corpus, corpus.repartition(7, "text"))
    )
    pieces = sorted(packed.collect())
    assert pieces == sorted(packed_after_repartition.collect())
    n_sequences = assert_packed(pieces, token_ids, 128)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed, 128, 9).collect()
    }
    assert len(sequences) == n_sequences
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        sequence_tokens = np.frombuffer(sequence.ids, "<u4")
        expected = token_ids[piece.doc_id][piece.start :][: piece.length]
        assert len(sequence_tokens) == 128 and np.array_equal(
            sequence_tokens[piece.offset :][: piece.length], expected
        )
        assert set(sequence_tokens[sum(sequence.lengths) :]) <= {9}


def test_packing_query_keeps_padding_below_one_percent(spark, medium_data):
    table = pq.read_table(f"{medium_data}/documents.parquet").to_pydict()
    token_ids = reference_token_ids(dict(zip(table["doc_id"], table["text"])))
    pieces = queries.packed_pieces(spark, medium_data).collect()
    assert sum(map(len, token_ids.values())) > 0.99 * 4096 * assert_packed(
        pieces, token_ids, 4096
    )
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
