import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory, small_data):
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for table_name in ("documents", "benchmark", "pages", "embeddings"):
        schema = pq.read_schema(f"{small_data}/{table_name}.parquet")
        pq.write_table(schema.empty_table(), corpus_dir / f"{table_name}.parquet")
    return str(corpus_dir)
