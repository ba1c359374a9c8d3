import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    assign_doc_ids,
    split_words,
)
from tramline.llm.class_model import fit_class_model, score_documents
from tramline.llm.exchange import insertion_gains, log_likelihood, move_gains

# Synthetic grammar: every sentence has one word from each category, in this order.
WORD_CATEGORIES = [
    ["the", "a", "some", "that"],
    ["cat", "dog", "bird", "fox", "hen"],
    ["runs", "eats", "naps", "hides"],
]
NUM_CLASSES = 6


def generate_sentences(rng, count):
    return " ".join(
        rng.choice(category) for _ in range(count) for category in WORD_CATEGORIES
    )


def tokenize(text):
    return [*split_words(lower_ascii(text)), ""]


@pytest.fixture(scope="module")
def training():
    rng = random.Random(8)
    return assign_doc_ids(
        [generate_sentences(rng, size) for size in [*range(1, 40), 20_000]]
        + EDGE_CASE_TEXTS
    )


@pytest.fixture(scope="module")
def model(spark, training):
    options = {"endings": 8, "broadcast_words": 14}
    return fit_class_model(documents(spark, training), NUM_CLASSES, **options)


def test_insertion_gains_match_log_likelihood_change():
    rng = np.random.default_rng(0)
    tokens = rng.integers(0, 9, 500)
    word_to_class = rng.integers(0, 4, 9)
    counts = np.zeros((9, 9))
    np.add.at(counts, (np.roll(tokens, 1), tokens), 1)
    membership = np.eye(4)[word_to_class]
    membership[0] = 0
    next_counts = counts[0] @ membership
    prev_counts = counts[:, 0] @ membership
    gains = insertion_gains(
        membership.T @ counts @ membership, next_counts, prev_counts, counts[0, 0]
    )
    likelihoods = []
    for assignment in np.eye(4):
        membership[0] = assignment
        likelihoods.append(log_likelihood(membership.T @ counts @ membership))
    assert np.allclose(gains - gains[0], np.array(likelihoods) - likelihoods[0])


def test_batched_move_gains_match_per_word_insertion_gains():
    rng = np.random.default_rng(1)
    tokens = rng.zipf(1.3, 900) % 30
    word_to_class = rng.integers(0, 7, 30)
    counts = np.zeros((30, 30))
    membership = np.eye(7)[word_to_class]
    np.add.at(counts, (np.roll(tokens, 1), tokens), 1)
    contexts = np.stack([counts @ membership, counts.T @ membership], axis=1)
    gains = move_gains(
        membership.T @ counts @ membership, contexts, counts.diagonal(), word_to_class
    )
    for word in range(30):
        others = membership * (np.arange(30) != word)[:, None]
        word_context = (
            counts[word] @ others,
            counts[:, word] @ others,
            counts[word, word],
        )
        assert np.allclose(
            gains[word], insertion_gains(others.T @ counts @ others, *word_context)
        )


@pytest.mark.parametrize("options", [{}, {"broadcast_words": 2000}])
def test_large_vocabulary_with_shared_suffix_is_clustered_by_context(
    spark, no_broadcast, options
):
    # The synthetic words share a suffix, so only context distinguishes nouns from verbs.
    nouns, verbs = (
        [f"{prefix}{n}ing" for n in [*range(3000), "x" * 70]] for prefix in "nv"
    )
    lines = [
        f"the {a} {b} now"
        for k in range(5)
        for a, b in zip(nouns, verbs[k:] + verbs[:k])
    ]
    texts = assign_doc_ids(lines)
    model = fit_class_model(documents(spark, texts), 16, **options)
    word_to_class = dict(model.vocabulary.select("word", "word_class").collect())
    assert not {word_to_class[word] for word in nouns} & {
        word_to_class[word] for word in verbs
    }

    class_ids = np.array(
        [[0, *map(word_to_class.get, tokenize(text))] for text in texts.values()]
    )
    bigram_counts = np.zeros((16, 16))
    np.add.at(bigram_counts, (class_ids[:, :-1], class_ids[:, 1:]), 1)
    assert np.array_equal(model.class_pairs, bigram_counts)

    class_counts = bigram_counts.sum(axis=1)
    transitions = (bigram_counts[class_ids[:, :-1], class_ids[:, 1:]] + 0.1) / (
        class_counts[class_ids[:, :-1]] + 0.1 * 16
    )
    normalizer = (class_counts + 0.1 * (model.class_words + 1))[class_ids[:, 1:-1]]
    emissions = (np.array([len(lines), 5, 5, len(lines)]) + 0.1) / normalizer
    scored = score_documents(documents(spark, texts), model)
    scores = dict(scored.select("doc_id", "score").collect())
    expected = np.log10(transitions).sum(axis=1) + np.log10(emissions).sum(axis=1)
    assert np.allclose([scores[doc_id] for doc_id in texts], expected)


def test_word_categories_map_to_disjoint_classes(model):
    word_to_class = dict(model.vocabulary.select("word", "word_class").collect())
    class_sets = [
        {word_to_class[word] for word in category} for category in WORD_CATEGORIES
    ]
    assert (
        sum(map(len, class_sets)) == len(set().union(*class_sets))
        and word_to_class[""] == 0
    )


def test_scores_match_reference_implementation(spark, model, training):
    texts = assign_doc_ids(
        ["The cat runs", "runs cat the", "the unseen naps", *training.values()], 1
    )
    words = sorted({word for text in texts.values() for word in tokenize(text)})
    word_to_class = dict(
        zip(words, model.class_of_unit[model.lexicon.find(pa.array(words))[1]])
    )
    word_to_class |= dict(model.vocabulary.select("word", "word_class").collect())
    training_tokens = [tokenize(text) for text in training.values()]
    word_counts = Counter(word for tokens in training_tokens for word in tokens)
    bigram_counts = Counter(
        pair
        for tokens in training_tokens
        for pair in pairwise(map(word_to_class.get, ["", *tokens]))
    )
    class_counts = Counter(word_to_class[word] for word in word_counts.elements())
    class_vocab_sizes = Counter(word_to_class[word] for word in word_counts)

    def bigram_probability(prev_word, word):
        prev_class = word_to_class[prev_word]
        word_class = word_to_class[word]
        emission = (
            (word_counts[word] + 0.1)
            / (class_counts[word_class] + 0.1 * (class_vocab_sizes[word_class] + 1))
            if word
            else 1
        )
        return (
            emission
            * (bigram_counts[prev_class, word_class] + 0.1)
            / (class_counts[prev_class] + 0.1 * NUM_CLASSES)
        )

    expected = []
    normalizer = word_counts.total() + 0.1 * (len(word_counts) + 1)
    for doc_id, text in texts.items():
        tokens = tokenize(text)
        score = sum(
            math.log10(bigram_probability(*pair)) for pair in pairwise(["", *tokens])
        )
        base_score = sum(
            math.log10((word_counts[word] + 0.1) / normalizer) for word in tokens
        )
        n_known = sum(word in word_counts for word in tokens)
        expected.append(
            (
                doc_id,
                len(tokens),
                n_known,
                score,
                base_score,
                10 ** (-score / len(tokens)),
            )
        )
    rows = score_documents(documents(spark, texts), model).collect()
    assert_same_rows(rows, expected)
    scores = {texts[row.doc_id]: row.score for row in rows}
    assert scores["The cat runs"] > scores["runs cat the"] + 6


def test_model_fitted_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    model = fit_class_model(documents(spark, {}), classes=4, sweeps=1)
    scores = score_documents(documents(spark, {1: "a b"}), model)
    assert_same_rows(scores, [(1, 3, 0, 3 * math.log10(1 / 4), 0.0, 4.0)])
