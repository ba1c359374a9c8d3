import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpora import DOCUMENTS_SCHEMA, with_conflicting_columns
from tests.samples import make_dataframe
from tramline.sources.scratch import materialize


def test_each_stage_drops_targeted_documents_and_keeps_clean_ones(spark, small_data):
    source_rows = pq.read_table(f"{small_data}/documents.parquet").to_pylist()
    item = pq.read_table(f"{small_data}/benchmark.parquet")["text"][0].as_py()
    english_words = " ".join(
        row["text"] for row in source_rows if row["lang"] == "en"
    ).split()

    def make_text(index, size=150):
        """Build synthetic English-like text from every seventh source word, in reverse order."""
        return " ".join(english_words[::-7][150 * index :][:size])

    bad_texts_by_stage = {
        "language_id": {1000: None, 1001: "", 1002: "совсем другой язык " * 9},
        "line_dedup": {1003: "The end of the page"},
        "near_duplicates": {
            1004: make_text(0).upper(),
            1005: make_text(1) + " and more",
        },
        "decontamination": {1006: f"{make_text(11)} {item[:40]}x{item[41:]}"},
    }
    clean_texts = {
        -1 - index: f"{make_text(index)}\nThe end of the page" for index in range(10)
    }
    texts = clean_texts | {-50: " ".join(english_words[::-1])}
    texts |= {
        doc_id: text
        for cases in bad_texts_by_stage.values()
        for doc_id, text in cases.items()
    }
    rows = [*source_rows, *texts.items(), source_rows[0], (None, make_text(12))]
    docs = make_dataframe(spark, DOCUMENTS_SCHEMA, rows)
    expected_ids = set(texts)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(
            stage(spark, with_conflicting_columns(docs.union(docs)), small_data)
        )
        output_by_id = {row.doc_id: row for row in docs.collect()}
        expected_ids -= set(bad_texts_by_stage[name])
        assert docs.dtypes == make_dataframe(
            spark, DOCUMENTS_SCHEMA, []
        ).dtypes and docs.count() == len(output_by_id)
        assert set(output_by_id) & set(texts) == expected_ids
    assert (output_by_id[-1].text, output_by_id[-1].lang, output_by_id[-1].n_chars) == (
        make_text(0),
        "en",
        len(make_text(0)),
    )
    assert len(output_by_id) > 0.8 * len(source_rows)
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, small_data).collect()
    assert {piece.doc_id for piece in pieces} == set(output_by_id)


def test_empty_corpus_produces_no_sequences(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
