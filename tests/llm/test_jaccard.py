import random
from fractions import Fraction
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    assign_doc_ids,
    random_words,
    split_words,
)
from tramline.llm import jaccard
from tramline.llm.partenum import PartEnum


def get_shingles(text, size):
    words = split_words(lower_ascii(text))
    starts = range(max(len(words) - size + 1, min(len(words), 1)))
    return frozenset(tuple(words[start : start + size]) for start in starts)


def brute_force_similar_pairs(shingle_sets, threshold):
    for left_id, right_id in combinations(sorted(shingle_sets), 2):
        overlap = len(shingle_sets[left_id] & shingle_sets[right_id])
        if overlap and overlap >= threshold * (
            union := len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - overlap
        ):
            yield left_id, right_id, overlap / union


def brute_force(texts, threshold, shingle_size):
    shingle_sets = {
        doc_id: get_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    groups = {doc_id: {doc_id} for doc_id in texts}
    for left_id, right_id, _ in brute_force_similar_pairs(shingle_sets, threshold):
        merged = groups[left_id] | groups[right_id]
        groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(groups[doc_id])) for doc_id in texts
    ]


def generate_similar_texts():
    """Generate texts for near-duplicate detection.

    Includes edited variants above and below the similarity threshold, a chain of overlapping
    texts, texts with a shared passage, and exact duplicates.
    """
    rng = random.Random(4)
    texts = [
        random_words(rng, size) for size in (4, 5, 8, 9, 20, 36, 64, 70, 130, 260, 300)
    ]
    for _ in range(250):
        words = list(rng.choice(texts))
        pos = rng.choice([0, len(words), rng.randint(0, len(words))])
        words[pos : pos + rng.randint(0, 1 + len(words) // 8)] = random_words(
            rng, rng.randint(0, 2)
        )
        texts.append(words)
    chain = random_words(rng, 500)
    passage = random_words(rng, 100)
    long_doc = random_words(rng, 20_004, 10**9)
    texts += [chain[start : start + 94] for start in range(0, 400, 10)]
    texts += [passage + random_words(rng, rng.randint(10, 30)) for _ in range(60)]
    texts += [long_doc, long_doc[:16_004], long_doc[4001:], *[passage[:30]] * 40]
    return assign_doc_ids([" ".join(words) for words in texts] + EDGE_CASE_TEXTS * 2)


@settings(max_examples=400, deadline=None)
@given(
    union=st.integers(1, 700),
    share=st.floats(0, 1),
    threshold=st.sampled_from(
        [Fraction(4, 5), Fraction(9, 10), Fraction(1, 3), Fraction(1)]
    ),
    shape=st.sampled_from([(3, 1), (4, 2), (1, 0)]),
    hash_bits=st.sampled_from([64, 64, 62, 40]),
    seed=st.integers(0, 2**32),
)
def test_sets_at_threshold_share_required_signatures(
    union, share, threshold, shape, hash_bits, seed
):
    elements = np.random.default_rng(seed).integers(1, 2**hash_bits, union, np.uint64)
    n_differing = int(union * (1 - threshold))
    n_left_only = int(n_differing * share)
    sets = elements[n_differing - n_left_only :], np.delete(
        elements, slice(n_differing - n_left_only, n_differing)
    )
    scheme = PartEnum(threshold, *shape)
    sizes = np.array([len(hashes) for hashes in sets])
    signatures, set_ids = scheme.signatures(np.concatenate(sets), sizes)
    shared = np.intersect1d(signatures[set_ids == 0], signatures[set_ids == 1])
    assert len(shared) >= scheme.required(sizes).max()


def test_unrelated_sets_rarely_share_signatures():
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 600, 2000)
    elements = rng.integers(1, 2**64, sizes.sum(), np.uint64)
    signatures, set_ids = PartEnum(Fraction(4, 5)).signatures(elements, sizes)
    _, inverse, counts = np.unique(signatures, return_inverse=True, return_counts=True)
    assert len(set(set_ids[counts[inverse] > 1])) < 10


def test_near_duplicate_groups_match_brute_force(spark):
    texts = generate_similar_texts()
    groups = jaccard.find_near_duplicate_groups(documents(spark, texts))
    assert_same_rows(groups, brute_force(texts, Fraction(4, 5), 5))


def test_groups_match_brute_force_with_small_tiles_and_no_fast_path(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(jaccard, "_QUICK_SIGNATURES", 0)
    monkeypatch.setattr(jaccard, "_TILE_SHINGLES", 2000)
    texts = generate_similar_texts()
    groups = jaccard.find_near_duplicate_groups(
        documents(spark, texts), 0.75, shingle_words=3
    )
    assert_same_rows(groups, brute_force(texts, Fraction(3, 4), 3))


def test_similarity_join_finds_all_similar_pairs_of_distinct_sets(spark):
    texts = generate_similar_texts()
    representatives = {}
    shingle_sets = {doc_id: get_shingles(text, 5) for doc_id, text in texts.items()}
    members = [
        (doc_id, len(shingles), representatives.setdefault(shingles or doc_id, doc_id))
        for doc_id, shingles in shingle_sets.items()
    ]
    distinct_sets = {
        doc_id: shingle_sets[doc_id] for doc_id in representatives.values()
    }
    result = jaccard.find_similar_pairs(documents(spark, texts))
    assert_same_rows(result.members, members)
    assert_same_rows(
        result.pairs, brute_force_similar_pairs(distinct_sets, Fraction(4, 5))
    )
