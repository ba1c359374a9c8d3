import random

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tests.comparing import assert_same_rows
from tests.samples import make_dataframe
from tramline.sources import tables
from tramline.sources.files import Folder
from tramline.sources.tables import MAX_FOLDERS, Table

ROW_SCHEMA = "id bigint, value string"
CHANGES_SCHEMA = f"{ROW_SCHEMA}, _deleted boolean"
FEED_SCHEMA = f"{CHANGES_SCHEMA}, _sequence bigint"


@pytest.fixture
def table(spark, tmp_path):
    seeded_table = Table(spark, str(tmp_path / "table"), ["id"])
    seeded_table.replace(
        make_dataframe(spark, ROW_SCHEMA, [(1, "a"), (2, "b"), (None, "c")])
    )
    return seeded_table


def test_reading_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_replace_preserves_reader_snapshots_and_unmanaged_files(spark, table, tmp_path):
    (tmp_path / "table" / "notes.txt").write_text("mine")
    snapshot_df = table.read()
    table.replace(make_dataframe(spark, ROW_SCHEMA, [(9, "z")]))
    assert_same_rows(Table(spark, table.path).read(), [(9, "z")])
    assert snapshot_df.count() == 3
    assert len(table.unused_folders()) == 1
    assert (tmp_path / "table" / "notes.txt").exists()


def test_merge_inserts_updates_and_deletes(spark, table):
    previous_version = table.version
    changes = [(1, None, True), (None, "C", False), (3, "d", False), (4, None, True)]
    table.merge(make_dataframe(spark, CHANGES_SCHEMA, changes))
    assert_same_rows(table.read(), [(2, "b"), (None, "C"), (3, "d")])
    assert_same_rows(table.changes_since(previous_version.number), changes)


def test_changes_since_returns_none_after_replace(spark, table):
    table.replace(make_dataframe(spark, ROW_SCHEMA, [(1, "a"), (2, "b")]))
    previous_version = table.version
    table.replace(make_dataframe(spark, ROW_SCHEMA, [(2, "B"), (3, "c")]))
    assert table.changes_since(previous_version.number) is None


def test_failed_write_leaves_table_unchanged(spark, table):
    original_rows = table.read().collect()
    failing_df = spark.range(5).withColumn(
        "value", expr("if(id = 3, raise_error('stop'), 'x')")
    )
    for write in (table.replace, table.append, table.merge):
        with pytest.raises(Exception, match="stop"):
            write(failing_df)
    assert_same_rows(table.read(), original_rows)


def test_append_rejects_schema_mismatch(spark, table):
    with pytest.raises(ValueError, match="columns differ"):
        table.append(make_dataframe(spark, "id bigint, value bigint", [(7, 7)]))


def test_two_writers_cannot_commit_the_same_version(spark, tmp_path):
    Folder(spark, str(tmp_path)).publish_text("version", "first")
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path)).publish_text("version", "second")


def test_out_of_order_and_duplicate_changes_converge_across_compactions(spark, table):
    rng = random.Random(3)
    changes = [(rng.randint(1, 6), f"v{n}", rng.random() < 0.4, n) for n in range(25)]
    expected = {1: "a", 2: "b", None: "c"}
    for key, value, deleted, _ in changes:
        expected[key] = None if deleted else value

    pending = rng.sample(changes + changes[:8], 33)
    batch_count = 0
    while pending:
        batch = list({row[0]: row for row in pending}.values())
        table.merge(make_dataframe(spark, FEED_SCHEMA, batch))
        for row in batch:
            pending.remove(row)
        if (batch_count := batch_count + 1) % 3 == 0:
            table.compact()
            assert not table.version.patches
    assert_same_rows(table.read(), [row for row in expected.items() if row[1]])


def test_compaction_preserves_change_feed(spark, table):
    table.merge(make_dataframe(spark, CHANGES_SCHEMA, [(1, None, True)]))
    table.append(make_dataframe(spark, ROW_SCHEMA, [(5, "e")]))
    assert not table.needs_compaction()
    table.compact()
    assert_same_rows(table.changes_since(1), [(1, None, True), (5, "e", False)])
    assert table.changes_since(3).isEmpty()


def test_deleted_key_can_be_appended_again(spark, table):
    table.merge(make_dataframe(spark, CHANGES_SCHEMA, [(1, None, True)]))
    table.append(make_dataframe(spark, ROW_SCHEMA, [(1, "back")]))
    assert_same_rows(table.read().where("id = 1"), [(1, "back")])


def test_append_skips_late_rows_superseded_by_changes(spark, table):
    table.merge(
        make_dataframe(
            spark, FEED_SCHEMA, [(7, "corrected", False, 1), (8, None, True, 2)]
        )
    )
    table.compact()
    table.append(
        make_dataframe(
            spark, ROW_SCHEMA, [(7, "original"), (8, "original"), (9, "original")]
        )
    )
    assert_same_rows(table.read().where("id > 2"), [(7, "corrected"), (9, "original")])


def test_patch_count_stays_bounded_across_merges(spark, table):
    for i in range(MAX_FOLDERS + 2):
        table.merge(make_dataframe(spark, ROW_SCHEMA, [([None, 2][i % 2], str(i))]))
    reopened = Table(spark, table.path, ["id"])
    assert len(reopened.version.patches) <= MAX_FOLDERS
    assert_same_rows(reopened.changes_since(1), [(None, "8", False), (2, "9", False)])
    assert_same_rows(reopened.read(), [(None, "8"), (1, "a"), (2, "9")])
    with pytest.raises(ValueError, match="with its key"):
        Table(spark, table.path).read()


def test_part_count_stays_bounded_across_appends(spark, table):
    for row_id in range(10, 60):
        table.append(make_dataframe(spark, ROW_SCHEMA, [(row_id, "new")]))
        assert len(table.version.parts) <= MAX_FOLDERS
        if row_id == 29:
            start_version = table.version.number
    assert table.read().count() == 53 and table.version.only_grew_since(start_version)
    assert_same_rows(
        table.changes_since(start_version).select("id"), [(n,) for n in range(30, 60)]
    )


def test_compaction_is_triggered_by_patch_ratio_not_appends(
    spark, tmp_path, no_broadcast, monkeypatch
):
    def make_df(count):
        return spark.range(0, count, 1, 1).selectExpr(
            "id", f"md5(string(id * {count})) AS value"
        )

    monkeypatch.setattr(tables, "_NEGLIGIBLE_BYTES", 0)
    table = Table(spark, str(tmp_path / "a table"), ["id"])
    table.replace(make_df(20_000))
    table.append(make_df(21_000).where("id >= 20000"))
    table.merge(make_df(2000))
    assert len(table.version.patches) == 1 and table.version.parts[0].written_in == 1
    assert all(part.buckets for part in table.version.parts)
    table.merge(make_df(8000))
    assert not table.version.patches
    assert Table(spark, table.path, ["id"]).read().count() == 21_000


def test_rows_can_be_read_by_key(spark, table, plan_of):
    table.merge(
        make_dataframe(
            spark, CHANGES_SCHEMA, [(2, None, True), (3, "c", False), (4, "d", False)]
        )
    )
    keys_df = make_dataframe(spark, "id bigint", [(1,), (2,), (4,), (4,)])
    assert_same_rows(table.read(keys=keys_df), [(1, "a"), (4, "d")])
    assert table.read(keys=keys_df.limit(0)).isEmpty()
    assert "In(id, [1,2,4])" in plan_of(table.read(keys=keys_df))
    range_lookup_df = table.read(keys=spark.range(3, 900))
    assert_same_rows(range_lookup_df, [(3, "c"), (4, "d")])
    assert "GreaterThanOrEqual(id,3), LessThanOrEqual(id,899)" in plan_of(
        range_lookup_df
    )


@pytest.fixture(scope="module")
def from_a_large_source(spark, tmp_path_factory):
    """Return a small table written from a DataFrame whose size Spark estimates at 160 MB."""
    seeded_table = Table(spark, str(tmp_path_factory.mktemp("large")), ["id"])
    seeded_table.replace(spark.range(20 << 20).where("id % 10000 = 0"))
    return seeded_table


def test_bucket_count_scales_beyond_shuffle_partitions(from_a_large_source):
    assert from_a_large_source.version.parts[0].buckets >= 20


def test_derived_table_writes_one_bucket_per_task_without_shuffle(
    spark, from_a_large_source, tmp_path, monkeypatch, no_broadcast
):
    source_df = from_a_large_source.read().withColumn("task", spark_partition_id())
    derived_table = Table(spark, str(tmp_path), ["id"])
    monkeypatch.setattr(
        type(source_df), "repartition", lambda *_: pytest.fail("the rows were moved")
    )
    derived_table.replace(source_df, like=from_a_large_source)
    stored_df = derived_table.read()
    num_buckets = from_a_large_source.version.parts[0].buckets
    assert (
        stored_df.select("task").distinct().count()
        == len(stored_df.inputFiles())
        == num_buckets
    )
    keys_df = spark.range(0, 20 << 20, 10000)
    assert_same_rows(derived_table.read(keys=keys_df).select("id"), keys_df)


def test_writes_temporarily_set_codegen_huge_method_limit(spark, table, monkeypatch):
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    df = make_dataframe(spark, ROW_SCHEMA, [(7, "g")])
    observed_limits = []
    original_limit = spark.conf.get(conf_key)
    original_write = type(df.write).parquet

    def write_spy(writer, path):
        observed_limits.append(spark.conf.get(conf_key))
        original_write(writer, path)

    monkeypatch.setattr(type(df.write), "parquet", write_spy)
    spark.conf.unset(conf_key)
    try:
        table.append(df)
        assert (
            observed_limits == [original_limit]
            and spark.conf.get(conf_key, None) is None
        )
    finally:
        spark.conf.set(conf_key, original_limit)
