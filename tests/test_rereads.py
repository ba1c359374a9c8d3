"""Tests for redundant table scans during a refresh, and for null and duplicate key handling."""

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from tests.comparing import assert_same_rows
from tests.samples import make_dataframe, make_match, make_player
from tramline.narrative.summarizers import enrich_matches
from tramline.operators import sizing
from tramline.operators.changes import compute_changes
from tramline.queries import refreshes
from tramline.sources.tables import Table

ROW_SCHEMA = "id bigint, value string"


def get_scanned_initial_loads(df):
    """Return the names of the tables whose initial load files are scanned by `df`."""
    return {path.split("/")[-3] for path in df.inputFiles() if "/rows-000001-" in path}


@pytest.fixture
def table_reads(monkeypatch):
    """Count, per table, the writes that scan its initial load."""
    scan_counts = Counter()

    def track_scans(write):
        def wrapper(writer, target, **options):
            scan_counts.update(get_scanned_initial_loads(writer._df))
            write(writer, target, **options)

        return wrapper

    for name in ("parquet", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter, name, track_scans(getattr(DataFrameWriter, name))
        )
    return scan_counts


def test_refresh_assigns_row_states_without_rescanning_table(spark, small_data):
    changed_df = refreshes.refresh_enriched_matches(spark, small_data).where(
        "row_state != 'kept'"
    )
    assert {row.row_state for row in changed_df.collect()} == {"added", "changed"}
    assert not get_scanned_initial_loads(changed_df)


@pytest.mark.parametrize("task_bytes", [256, 8 << 20])
def test_counted_changes_give_same_states_for_null_and_duplicate_keys(
    spark, tmp_path, monkeypatch, task_bytes
):
    def build_merged_table(name, with_counts):
        table = Table(spark, str(tmp_path / name), ["id"])
        table.replace(make_dataframe(spark, ROW_SCHEMA, before))
        table.merge(
            compute_changes(
                table.read(),
                make_dataframe(spark, ROW_SCHEMA, after),
                ["id"],
                with_counts,
            )
        )
        return Table(spark, table.path, ["id"])

    before = [(1, "a"), (1, "b"), (2, "c"), (2, "c"), (3, None), (4, "d"), (None, "e")]
    after = [(1, "b"), (3, ""), (4, "d"), (5, "f"), (5, "f"), (None, "g")]
    baseline = build_merged_table("plain", False)
    counted = build_merged_table("counted", True)
    monkeypatch.setattr(sizing, "STORED_BYTES_PER_TASK", task_bytes)
    states_df = counted.states_since(1, whole_rows=True)
    assert (
        not get_scanned_initial_loads(states_df)
        and states_df.dtypes == baseline.states_since(1).dtypes
    )
    assert_same_rows(states_df, baseline.states_since(1))
    assert_same_rows(counted.read(), baseline.read())

    counted.merge(
        compute_changes(
            counted.read(), make_dataframe(spark, ROW_SCHEMA, [(5, "h")]), ["id"], True
        )
    )
    assert_same_rows(counted.states_since(1).where("id = 5"), [(5, "h", "added")])


def test_row_count_uses_parquet_footers_until_merge_supersedes_rows(
    spark, tmp_path, monkeypatch, plan_of
):
    def count_spy(df):
        plans.append(plan_of(df.groupBy().count()))
        return original_count(df)

    table = Table(spark, str(tmp_path), ["id"])
    plans = []
    table.replace(empty_df := make_dataframe(spark, ROW_SCHEMA, []))
    table.append(make_dataframe(spark, ROW_SCHEMA, [(1, "a"), (1, "a"), (None, None)]))
    table.merge(make_dataframe(spark, ROW_SCHEMA, [(1, "b")]))
    original_count = type(empty_df).count
    monkeypatch.setattr(type(empty_df), "count", count_spy)
    assert [table.row_count(table.version_at(number)) for number in (1, 2, 3)] == [
        0,
        3,
        2,
    ]
    assert ["PushedAggregation: [COUNT(*)]" in plan for plan in plans] == [
        True,
        True,
        False,
    ]
    assert spark.conf.get("spark.sql.sources.useV1SourceList", None) is None
