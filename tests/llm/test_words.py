import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.corpora import split_words
from tests.samples import make_dataframe
from tramline.llm.arrays import chunks
from tramline.llm.documents import deduplicate_by_id
from tramline.llm.words import TokenizedTexts

TEXT_FRAGMENTS = ["a", "b", "é", "\x00", " ", "\t", "\r\n", "abcdefg", "x" * 15]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), min_size=1
)


@settings(deadline=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = TokenizedTexts(pa.array(["skipped", *texts])[1:])
    words = [word for text in texts for word in split_words(text)]
    hashes = tokenized.hashes().tolist()
    assert tokenized.counts.tolist() == [len(split_words(text)) for text in texts]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@settings(deadline=None)
@given(TEXTS)
def test_chunks_preserve_rows_and_order(texts):
    batches = list(chunks([pa.record_batch({"text": texts})], limit=150))
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert all(1 <= len(batch) <= 3 for batch in batches)


def test_deduplication_keeps_max_text_per_id(spark):
    rows = [
        (1, "a", "x"),
        (1, "b", "x"),
        (1, "b", "y"),
        (2, None, None),
        (None, "c", "z"),
    ]
    df = make_dataframe(spark, "doc_id bigint, text string, row string", rows + rows)
    assert_same_rows(deduplicate_by_id(df), [(1, "b", "y"), (2, None, None)])
