"""Decontamination tests using synthetic benchmark items and deliberately corrupted copies."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows, create_duckdb_connection
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    with_conflicting_columns,
)
from tests.samples import make_dataframe
from tramline.llm import queries
from tramline.llm.decontamination import (
    drop_leaks,
    find_leaks,
    flag_leaks,
    substring_edit_distance,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def reference_edit_distance(pattern, text):
    """Return the minimum edit distance to any substring of `text`, using dynamic programming."""
    code_points = np.array(list(map(ord, text)), int)
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for i, character in enumerate(pattern, 1):
        row = np.append(
            i, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(character)))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row.min())


def apply_random_edits(rng, text, n_edits):
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "#", "#" + text[pos]]) + text[pos + 1 :]
    return text


@settings(deadline=None)
@given(st.text("abé", min_size=1, max_size=150), st.text("abé", max_size=200))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize("rate, block_chars", [(0.1, 10**6), (0.25, 400), (0.0, 10**6)])
def test_find_leaks_matches_brute_force(spark, rate, block_chars):
    rng = random.Random(5)

    def random_text(length):
        return "".join(rng.choices("abcš語", k=length))

    items = [random_text(size) for size in (20, 39, 64, 65, 130, 300)]
    texts = [
        random_text(rng.choice([0, 50]))
        + apply_random_edits(rng, item, int(rate * len(item)) + extra_edits)
        for item in items
        for extra_edits in (-2, 0, 0, 0, 1, 1, 2, 4)
    ]
    texts = assign_doc_ids(
        [*texts, random_text(40_000) + items[1] + items[2].upper(), *EDGE_CASE_TEXTS]
    )
    expected = [
        (doc_id, item_id, True, distance, int(rate * len(item)))
        for doc_id, text in texts.items()
        for item_id, item in enumerate(items)
        if (distance := reference_edit_distance(item, (text or "").lower()))
        <= rate * len(item)
    ]
    benchmark = make_dataframe(spark, BENCHMARK_SCHEMA, list(enumerate(items)))
    leaks = find_leaks(
        documents(spark, texts), benchmark, rate, block_chars=block_chars
    )
    assert_same_rows(leaks, expected)


def test_handles_edge_case_items_and_quoted_lines(spark):
    question = (
        "Which of the seven made-up rivers runs past the mill at the foot of the hill?"
    )
    item = f"{question}\nThe narrow one, which turns east behind the old orchard wall."
    items = [
        (1, item),
        (1, item),
        (2, None),
        (3, ""),
        (4, "the"),
        (None, "an item that has no id"),
    ]
    benchmark = with_conflicting_columns(make_dataframe(spark, BENCHMARK_SCHEMA, items))
    texts = {
        1: item.upper().replace(" ", " \n"),
        2: f"See: {question}",
        3: question[:40],
        4: None,
    }
    corpus = documents(spark, texts | {5: "Here is an item that has no id."})
    expected = [(1, True, 1, 1, 0), (2, True, 1, 1, 0), (5, True, 1, None, 0)]
    expected += [(doc_id, False, 0, None, None) for doc_id in (3, 4)]
    assert_same_rows(flag_leaks(corpus, benchmark), expected)
    clean_docs = drop_leaks(corpus, benchmark, min_line_chars=None)
    assert clean_docs.columns == corpus.columns
    assert_same_rows(clean_docs.select("doc_id"), [(2,), (3,), (4,)])
    assert find_leaks(corpus, benchmark.limit(0)).isEmpty()


def test_flags_all_exact_matches_and_few_other_documents(spark, large_data):
    exact_match_sql = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    flagged = queries.benchmark_leaks(spark, large_data).where("contaminated").collect()
    expected = create_duckdb_connection(large_data).execute(exact_match_sql).fetchall()
    assert {(row.doc_id,) for row in flagged} >= set(expected)
    assert len(flagged) <= 1.05 * len(expected)
