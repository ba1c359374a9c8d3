"""Tests for shuffle volume, write volume and per-task input size."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id, struct, to_json

from tests.comparing import assert_same_rows
from tramline.model.cleaning import clean_matches
from tramline.operators import joins, shuffles, sizing
from tramline.operators.changes import classify_changes
from tramline.plans import steps
from tramline.plans.warehouse import Warehouse
from tramline.queries.catalog import QUERIES
from tramline.search import vectors
from tramline.search.corpus import get_story_vectors
from tramline.session import setting
from tramline.sources.readers import SourceFolder
from tramline.sources.scratch import materialize
from tramline.sources.tables import Table
from tramline.streaming.deliveries import Feed
from tramline.streaming.matches import merge_changes


def count_shuffled_rows(node):
    metric = node.metrics().get("shuffleRecordsWritten")
    children = node.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


def run_without_broadcast(spark, build_df):
    """Return the collected rows and shuffled row count, with auto-broadcast and AQE disabled."""
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        df = build_df()
        return df.collect(), count_shuffled_rows(
            df._jdf.queryExecution().executedPlan()
        )


def test_matches_without_a_story_are_not_shuffled(spark, small_data):
    sources = SourceFolder(spark, small_data)
    inputs = sources.stories, clean_matches(sources.matches)
    rows, shuffled_count = run_without_broadcast(
        spark, lambda: get_story_vectors(*inputs)
    )
    assert 0 < shuffled_count <= 2 * sources.stories.count()
    assert sorted(rows) == sorted(get_story_vectors(*inputs).collect())


def test_exact_search_shuffles_fewer_rows_than_match_count(spark, medium_data):
    search = QUERIES["vector_search"]
    rows, shuffled_count = run_without_broadcast(
        spark, lambda: search(spark, medium_data)
    )
    assert 0 < shuffled_count < SourceFolder(spark, medium_data).matches.count()
    assert_same_rows(search(spark, medium_data), rows)


@pytest.mark.parametrize(
    "name",
    [
        "refresh_all_tables",
        "build_all_tables",
        "refresh_enriched_matches",
    ],
)
def test_stored_tables_use_zstd_compression(spark, small_data, tmp_path, name):
    QUERIES[name](spark, small_data, str(tmp_path))
    metadata = [pq.read_metadata(path) for path in tmp_path.rglob("*.parquet")]
    assert {m.row_group(0).column(0).compression for m in metadata if m.num_rows} == {
        "ZSTD"
    }


def test_write_uses_small_input_partitions_even_on_one_core(spark, tmp_path):
    spark.range(0, 120, 1, 12).write.parquet(source := str(tmp_path / "source"))
    table = Table(spark, str(tmp_path / "table"), ["id"])
    # Spark counts each file as at least 4 MB.
    with setting(spark, "spark.sql.files.minPartitionNum", "1"):
        table.replace(
            spark.read.parquet(source).withColumn("task", spark_partition_id())
        )
        assert spark.read.parquet(source).rdd.getNumPartitions() == 1
    assert_same_rows(table.read().groupBy("task").count(), [(0, 40), (1, 40), (2, 40)])


@pytest.fixture
def scan_shares(monkeypatch):
    """Record the maximum input partition size, in MB, in effect for each table write."""
    sizes_mb = []

    def make_spy(write):
        def write_spy(writer, target, **options):
            if "/rows-" in options.get("path", target):
                conf = writer._spark._jsparkSession.sessionState().conf()
                sizes_mb.append(conf.filesMaxPartitionBytes() >> 20)
            write(writer, target, **options)

        return write_spy

    for name in ("parquet", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter, name, make_spy(getattr(DataFrameWriter, name))
        )
    return sizes_mb


@pytest.mark.parametrize(
    "name",
    [
        "match_preview",
        "merge_match_changes",
        "refresh_metrics_from_changes",
    ],
)
def test_every_table_write_uses_small_input_partitions(
    spark, small_data, scan_shares, name
):
    QUERIES[name](spark, small_data)
    assert len(scan_shares) >= 2 and set(scan_shares) == {16}


def test_streaming_merge_uses_small_input_partitions(
    spark, small_data, tmp_path, scan_shares
):
    sources = SourceFolder(spark, small_data)
    warehouse = Warehouse(spark, str(tmp_path / "tables"))
    steps.load_matches(warehouse, sources.matches)
    sources.match_changes.write.parquet(input_dir := str(tmp_path / "inbox"))
    assert merge_changes(
        warehouse, Feed(input_dir, str(tmp_path / "checkpoint"))
    ).awaitTermination(300)
    assert scan_shares == [16, 16]


def test_cells_are_built_without_rematerializing_stored_documents(
    spark, small_data, tmp_path, monkeypatch
):
    def materialize_spy(df):
        materialized.append(set(df.columns))
        return materialize(df)

    QUERIES["build_search_index"](spark, small_data, str(tmp_path))
    index = Warehouse(spark, str(tmp_path)).search_index
    materialized = []
    monkeypatch.setattr(vectors, "materialize", materialize_spy)
    index.update_cells()
    assert materialized and all("cell" in columns for columns in materialized)
    for table in (index.cells.members, index.cells.by_filters):
        stored_df = table.read().selectExpr("item_id AS row_id")
        assert_same_rows(stored_df, index.documents().select("row_id"))


@pytest.fixture
def tiny_tasks(monkeypatch):
    """Lower the per-task size limit to 8 KB so that small inputs exceed it."""
    monkeypatch.setattr(sizing, "STORED_BYTES_PER_TASK", 8 << 10)


def count_shuffled_bytes(node):
    metric = node.metrics().get("shuffleBytesWritten")
    children = node.children()
    child_total = sum(
        count_shuffled_bytes(children.apply(i)) for i in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


def get_partitions_and_shuffle_bytes(df):
    """Return sorted (row JSON, partition ID) pairs and the number of shuffle bytes written."""
    with setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        tagged_df = df.select(to_json(struct("*")), spark_partition_id())
        return sorted(tagged_df.collect()), count_shuffled_bytes(
            tagged_df._jdf.queryExecution().executedPlan()
        )


@pytest.fixture
def bucketed_writes(monkeypatch):
    """Capture the DataFrame passed to each bucketed write, keyed by table name."""
    written_dfs = {}
    save = DataFrameWriter.saveAsTable

    def save_spy(writer, name, **options):
        written_dfs[options["path"].split("/")[-2]] = writer._df
        save(writer, name, **options)

    monkeypatch.setattr(DataFrameWriter, "saveAsTable", save_spy)
    return written_dfs


def test_load_preserves_bucket_assignment_with_fewer_shuffle_bytes(
    spark, medium_data, tmp_path, tiny_tasks, bucketed_writes
):
    table = Warehouse(spark, str(tmp_path)).matches_clean
    table.replace(matches := clean_matches(SourceFolder(spark, medium_data).matches))
    expected, baseline_bytes = get_partitions_and_shuffle_bytes(
        matches.repartition(table.version.parts[0].buckets, "row_id")
    )
    rows, shuffle_bytes = get_partitions_and_shuffle_bytes(
        bucketed_writes["matches_clean"].select(matches.columns)
    )
    assert rows == expected and 0 < shuffle_bytes < 0.6 * baseline_bytes
    assert len(table.read().inputFiles()) == table.version.parts[0].buckets > 1


def test_compressed_shuffle_preserves_edge_case_values_and_keys(
    spark, tiny_tasks, monkeypatch, plan_of
):
    monkeypatch.setattr(shuffles, "_PORTION_BYTES", 50_000)
    df = spark.range(0, 3000, 1, 2).selectExpr(
        "nullif(id % 700 - 50, 3) AS key",
        "array(double('nan'), -0D, double('-inf'), NULL, id / 7)[int(id % 5)] AS share",
        "array('', NULL, 'Łubamé', string(id))[int(id % 4)] AS name",
        "array(DATE '0001-01-01', DATE '9999-12-31', NULL)[int(id % 3)] AS day",
        "id % 2 = 0 AS flag",
        "bigint(NULL) AS nothing",
        *(f"nullif(int(id % {n}), 1) AS count_{n}" for n in range(2, 14)),
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "200"):
        for input_df in (df, df.where("key = 5"), df.where("key > 1000")):
            repartitioned_df = shuffles.repartition_compressed(input_df, 7, ["key"])
            assert "MapInArrow" in plan_of(repartitioned_df)
            expected, _ = get_partitions_and_shuffle_bytes(
                input_df.repartition(7, "key")
            )
            assert get_partitions_and_shuffle_bytes(repartitioned_df)[0] == expected


def test_refresh_after_compressed_shuffle_load_returns_same_rows(
    spark, small_data, bucketed_writes, plan_of, request
):
    refresh = QUERIES["refresh_enriched_matches"]
    expected = refresh(spark, small_data).collect()
    request.getfixturevalue("tiny_tasks")
    assert_same_rows(refresh(spark, small_data), expected)
    assert "MapInArrow" in plan_of(bucketed_writes["matches_clean"])


def test_enriched_rows_are_written_in_order_without_a_sort(
    spark, medium_data, tmp_path, monkeypatch
):
    def save_spy(writer, name, **options):
        max_writers.append(
            int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        save(writer, name, **options)

    warehouse = Warehouse(spark, str(tmp_path))
    save = DataFrameWriter.saveAsTable
    max_writers = []
    steps.load_matches(warehouse, SourceFolder(spark, medium_data).matches)
    monkeypatch.setattr(
        DataFrameWriter, "sortBy", lambda *_: pytest.fail("the rows were sorted")
    )
    monkeypatch.setattr(DataFrameWriter, "saveAsTable", save_spy)
    steps.update_enriched(warehouse)
    files = list((tmp_path / "matches_enriched").rglob("*.parquet"))
    assert (
        max_writers == [2]
        and len(files) == warehouse.matches_clean.version.parts[0].buckets
    )
    ids = [pq.read_table(path)["row_id"].to_pylist() for path in files]
    assert all(bucket == sorted(bucket) for bucket in ids)
    assert sum(map(len, ids)) == warehouse.matches_clean.read().count()


def test_recall_materializes_joined_vectors_once_for_both_searches(
    spark, small_data, monkeypatch
):
    def materialize_spy(df):
        materialized.append(set(df.columns))
        return materialize(df)

    searches = QUERIES["approximate_vector_search"], QUERIES["vector_search"]
    expected = vectors.recall(*(search(spark, small_data) for search in searches))
    materialized = []
    monkeypatch.setattr(vectors, "materialize", materialize_spy)
    result = QUERIES["approximate_search_recall"](spark, small_data)
    assert not any(
        "match_stories" in path or "matches_raw" in path for path in result.inputFiles()
    )
    assert materialized and all("cell" in columns for columns in materialized)
    assert_same_rows(result, expected)


def make_versioned_df(spark, ids, sequence):
    return spark.range(ids.start, ids.stop, 1, 1).selectExpr(
        "id", f"md5(string(id + {sequence})) AS value", f"{sequence}L AS _sequence"
    )


@pytest.fixture
def patched(spark, tmp_path):
    """Return a table with IDs 0-2999, where IDs 2000-2999 were upserted at sequence 5."""
    table = Table(spark, str(tmp_path / "patched"), ["id"])
    table.replace(make_versioned_df(spark, range(2500), 0).drop("_sequence"))
    table.merge(make_versioned_df(spark, range(2000, 3000), 5))
    return table


def test_read_with_large_patch_shuffles_only_patch_keys(
    spark, patched, tiny_tasks, plan_of
):
    plan = plan_of(patched.read())
    assert (
        "Broadcast" not in plan
        and "Bucketed: true" in plan
        and plan.count(") Exchange") == 1
    )
    expected = make_versioned_df(spark, range(2000), 0).union(
        make_versioned_df(spark, range(2000, 3000), 5)
    )
    assert_same_rows(patched.read(), expected.drop("_sequence"))


def test_merge_does_not_broadcast_previous_batches(
    spark, patched, tiny_tasks, monkeypatch, plan_of
):
    def write_spy(writer, path):
        plans.append(plan_of(writer._df))
        write(writer, path)

    plans, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    patched.merge(make_versioned_df(spark, range(1500, 2200), 4))
    patched.merge(make_versioned_df(spark, range(2800, 3500), 6))
    assert len(plans) == 2 and not any("Broadcast" in plan for plan in plans)
    assert plan_of(patched.read()).count(") Sort\n") == 1
    id_ranges = {
        0: range(1500),
        4: range(1500, 2000),
        5: range(2000, 2800),
        6: range(2800, 3500),
    }
    expected_dfs = (
        make_versioned_df(spark, ids, seq).drop("_sequence")
        for seq, ids in id_ranges.items()
    )
    assert_same_rows(
        patched.read(), [row for df in expected_dfs for row in df.collect()]
    )


def test_late_change_to_null_key_is_ignored_before_and_after_compaction(
    spark, patched, tiny_tasks
):
    def make_change(sequence):
        return spark.sql(
            f"SELECT bigint(NULL) id, 'v{sequence}' value, {sequence}L _sequence"
        )

    for sequence in (9, 8):
        patched.merge(make_change(sequence))
    patched.compact()
    patched.merge(make_change(7))
    assert_same_rows(patched.read().where("id IS NULL"), [(None, "v9")])


def test_previous_values_for_large_change_set_use_bucketed_join(
    spark, patched, tiny_tasks, plan_of
):
    previous_df = patched.read(patched.version_at(1), keys=patched.changes_since(1))
    plan = plan_of(previous_df)
    assert (
        "Broadcast" not in plan
        and "Bucketed: true" in plan
        and plan.count(") Exchange") == 1
    )
    assert_same_rows(
        previous_df, make_versioned_df(spark, range(2000, 2500), 0).drop("_sequence")
    )


def test_compressed_shuffle_writes_under_a_third_of_baseline_bytes(
    spark, medium_data, tiny_tasks
):
    matches = clean_matches(SourceFolder(spark, medium_data).matches)
    expected, baseline_bytes = get_partitions_and_shuffle_bytes(
        matches.repartition(4, "row_id")
    )
    rows, shuffle_bytes = get_partitions_and_shuffle_bytes(
        shuffles.repartition_compressed(matches, 4, ["row_id"])
    )
    assert rows == expected and 0 < shuffle_bytes < baseline_bytes / 3


def test_refresh_classifies_changed_rows_without_shuffling_them(
    spark, small_data, tiny_tasks
):
    refreshed_df = QUERIES["refresh_enriched_matches"](spark, small_data)
    rows, shuffled_count = run_without_broadcast(
        spark, lambda: refreshed_df.where("row_state != 'kept'")
    )
    # Only the previous version's keys for changed and removed rows are shuffled.
    assert {row.row_state for row in rows} == {
        "added",
        "changed",
    } and shuffled_count < len(rows)


@pytest.mark.parametrize("words", [1, 16, 1 << 19])
def test_in_place_classification_is_exact_for_any_bloom_filter_size(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "_SIEVE_WORDS", words)
    previous_df = spark.range(450).selectExpr("nullif(id % 400, 7) AS id")
    changes = spark.range(900).selectExpr(
        "id AS value", "nullif(id % 800, 9) AS id", "id % 3 = 0 AS _deleted"
    )
    expected = classify_changes(previous_df, changes, ["id"])
    states = classify_changes(previous_df, changes, ["id"], in_place=True)
    assert states.dtypes == expected.dtypes
    assert_same_rows(states, expected)
