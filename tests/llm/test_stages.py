import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tramline.llm.stages import StagedCorpus


@pytest.fixture
def write(tmp_path):
    def write_doc_ids(name, doc_ids):
        table = pa.table({"doc_id": pa.array(doc_ids, pa.int64())})
        pq.write_table(table, tmp_path / f"{name}.parquet")

    write_doc_ids("documents", [1, 2, 2, 3, 4, 5, None])
    write_doc_ids("benchmark", [])
    return write_doc_ids


@pytest.fixture
def started():
    return []


@pytest.fixture
def corpus(spark, tmp_path, write, started):
    def make_corpus(**conditions):
        def make_stage(name):
            def apply_filter(spark, documents, data_dir):
                started.append(name)
                return documents.where(conditions[name])

            return name, apply_filter

        stages = list(map(make_stage, conditions))
        return StagedCorpus(
            spark, stages, str(tmp_path), str(tmp_path / "out"), ["benchmark"]
        )

    return make_corpus


def ids(df):
    return sorted(row.doc_id for row in df.collect())


def test_run_resumes_from_stage_that_failed_during_write(corpus, started):
    with pytest.raises(PySparkException, match="stopped"):
        corpus(
            odd="doc_id % 2 = 1", large="isnull(assert_true(doc_id < 5, 'stopped'))"
        ).run()
    for _ in range(2):
        assert ids(corpus(odd="doc_id % 2 = 1", large="doc_id > 1").run()) == [3, 5]
    assert started == ["odd", "large", "large"]


@pytest.mark.parametrize("changed, kept", [("documents", [7]), ("benchmark", [3, 5])])
def test_changed_input_files_rerun_all_stages(corpus, write, started, changed, kept):
    staged_corpus = corpus(odd="doc_id % 2 = 1", large="doc_id > 1")
    staged_corpus.run()
    write(changed, [7, 8])
    assert ids(staged_corpus.run()) == kept
    assert started == 2 * ["odd", "large"]


def test_renamed_stage_reruns_with_downstream_stages(corpus, started):
    corpus(first="true", odd="doc_id % 2 = 1", large="doc_id > 2").run()
    assert ids(
        corpus(first="true", even="doc_id % 2 = 0", large="doc_id > 2").run()
    ) == [4]
    assert started == ["first", "odd", "large", "even", "large"]


def test_reports_which_stage_dropped_each_document(corpus):
    outcomes = corpus(odd="doc_id % 2 = 1", large="doc_id > 1").fates().collect()
    assert sorted(outcomes) == [
        (1, "large"),
        (2, "odd"),
        (3, None),
        (4, "odd"),
        (5, None),
    ]


def test_stage_output_is_plain_parquet_without_extra_columns(corpus, started, tmp_path):
    staged_corpus = corpus(odd="doc_id % 2 = 1", none="false")
    assert ids(staged_corpus.run()) == []
    (stage_dir,) = (tmp_path / "out" / "odd").glob("rows-*")
    assert pq.read_table(stage_dir).to_pydict() == {"doc_id": [1, 3, 5]}
    assert ids(staged_corpus.read("odd")) == [1, 3, 5] and started == ["odd", "none"]


def test_rejects_duplicate_stage_names(spark):
    with pytest.raises(ValueError, match="name of its own"):
        StagedCorpus(spark, 2 * [("same", None)], "data", "out")
