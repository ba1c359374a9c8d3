import random

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    random_words,
    split_words,
)
from tramline.llm.substrings import find_repeats, remove_repeats


def find_repeated_words(texts, window_size):
    seen, repeated_positions = set(), {}
    for doc_id, text in sorted(texts.items()):
        words, repeated_positions[doc_id] = split_words(text), set()
        for start in range(len(words) - window_size + 1):
            if (window := tuple(words[start : start + window_size])) in seen:
                repeated_positions[doc_id].update(range(start, start + window_size))
            seen.add(window)
    return repeated_positions


def generate_overlapping_texts():
    """Generate nested, edited excerpts so that many windows match a copy but not the original."""
    rng = random.Random(2)
    texts = [
        random_words(rng, 400),
        random_words(rng, 300, vocabulary=2),
        random_words(rng, 7) * 30,
    ]
    for _ in range(120):
        source = rng.choice(texts)
        start = rng.randrange(len(source))
        words = source[start : start + rng.choice([19, 20, 21, 60, 200])]
        if rng.random() < 0.5:
            words[rng.randrange(len(words))] = "edited"
        texts.append(
            random_words(rng, rng.randint(0, 4), 3)
            + words
            + random_words(rng, rng.randint(0, 4), 3)
        )
    long_doc = random_words(rng, 30_000)
    joined_texts = [
        rng.choice([" ", "\n", " \t"]).join(words)
        for words in [*texts, long_doc, long_doc[5:]]
    ]
    return assign_doc_ids(joined_texts + EDGE_CASE_TEXTS)


@pytest.mark.parametrize("min_words, anchor_words", [(20, 8), (6, 1)])
def test_removed_words_match_brute_force(spark, no_broadcast, min_words, anchor_words):
    texts = generate_overlapping_texts()
    repeated_positions = find_repeated_words(texts, min_words)
    rows = remove_repeats(documents(spark, texts), min_words, anchor_words).collect()
    assert sorted(row.doc_id for row in rows) == list(texts)
    for row in rows:
        words, removed = split_words(texts[row.doc_id]), repeated_positions[row.doc_id]
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert split_words(row.text) == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        span_starts = sorted(pos for pos in removed if pos - 1 not in removed)
        assert [span.start for span in row.removed] == span_starts
        assert removed or row.text == (texts[row.doc_id] or "")


def test_repeat_is_reported_once_with_full_length_and_source(spark):
    words = random_words(random.Random(3), 6000, vocabulary=10**9)
    excerpts = words, ["new", *words[100:5100], "end"], words[:19]
    texts = dict(enumerate(map(" ".join, excerpts), 1))
    repeats = find_repeats(documents(spark, texts))
    columns = "doc_id", "start", "n_words", "source_id", "source_start"
    assert_same_rows(repeats.select(*columns), [(2, 1, 5000, 1, 100)])
