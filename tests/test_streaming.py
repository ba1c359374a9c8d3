"""Streaming results must match batch results regardless of arrival order, batching and restarts."""

import time
import uuid
from collections import defaultdict
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import samples
from tests.comparing import assert_matches_sql, assert_same_rows, get_expected_rows
from tests.samples import make_change, make_match
from tramline.plans import steps
from tramline.plans.warehouse import Warehouse
from tramline.quality.history import get_latest_measurement
from tramline.queries.inputs import (
    read_clean_matches,
    read_clean_players,
    create_story_index,
)
from tramline.queries.statements import statement
from tramline.semantic.metrics import METRICS
from tramline.semantic.query import Field, SemanticModel
from tramline.sources import schemas
from tramline.sources.readers import SchemaError, SourceFolder
from tramline.sources.scratch import get_scratch_root
from tramline.streaming.deliveries import Feed
from tramline.streaming.matches import merge_changes, refresh_matches
from tramline.streaming.quality import monitor_changes, monitor_quality
from tramline.streaming.search import update_best_hits, start_search_stream
from tramline.streaming.statistics import StreamingMetrics, PlayerRecords


class CrashingFeed(Feed):
    """A source that fails after a micro-batch is written, before Spark can checkpoint it."""

    def start(self, stream, process_batch, default_interval):
        def process_and_crash(batch):
            process_batch(batch)
            raise RuntimeError("crash")

        return super().start(stream, process_and_crash, default_interval)


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "inbox").mkdir()
    return Feed(str(tmp_path / "inbox"), str(tmp_path / "checkpoint"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "tables"))


def deliver_file(source, arrow_table):
    temp_path = Path(source.folder) / f"_{uuid.uuid4().hex}.parquet"
    pq.write_table(arrow_table, temp_path)
    temp_path.rename(temp_path.with_name(temp_path.name[1:]))


def replay_with_crash(data_dir, table_name, source, start_job):
    """Stream a table in three interleaved batches, crashing on the second, then rerun with no new data."""
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    deliver_file(source, arrow_table[2::3])
    start_job(source).awaitTermination()
    deliver_file(source, arrow_table[0::3])
    with pytest.raises(StreamingQueryException, match="crash"):
        start_job(CrashingFeed(source.folder, source.checkpoint)).awaitTermination()
    deliver_file(source, arrow_table[1::3])
    for _ in range(2):
        start_job(source).awaitTermination()


def test_matches_are_stored_and_summarized_exactly_once(
    spark, awkward_data, tmp_path, feed, writer
):
    warehouse = Warehouse(spark, str(tmp_path / "tables"), writer.summarizer())
    replay_with_crash(
        awkward_data,
        "matches_raw",
        feed,
        lambda source: refresh_matches(warehouse, source),
    )
    enriched_df = warehouse.matches_enriched.read()
    assert_matches_sql(
        enriched_df.drop("match_summary"), awkward_data, statement("match_percentages")
    )
    prompts = [
        row for row in get_expected_rows(awkward_data, "match_data") if row.match_data
    ]
    summarized_df = enriched_df.dropna(subset="match_summary")
    assert len(writer.new_texts()) == summarized_df.count() == len(prompts)


def test_stale_and_duplicate_changes_are_ignored(spark, awkward_data, warehouse, feed):
    steps.load_matches(warehouse, SourceFolder(spark, awkward_data).matches)
    replay_with_crash(
        awkward_data,
        "match_changes",
        feed,
        lambda source: merge_changes(warehouse, source),
    )
    assert_matches_sql(
        warehouse.matches_clean.read(), awkward_data, statement("merge_match_changes")
    )


def test_quality_history_records_one_measurement_per_micro_batch(
    awkward_data, warehouse, feed
):
    history = warehouse.table("history")
    replay_with_crash(
        awkward_data,
        "matches_raw",
        feed,
        lambda source: monitor_quality(history, source),
    )
    report = get_expected_rows(awkward_data, "quality_report")
    expected = [row[1:] for row in report if row.table_name == "matches_clean"]
    assert_same_rows(
        get_latest_measurement(history).select("expectation", "value", "passed"),
        expected,
    )
    values = defaultdict(list)
    for row in history.read().orderBy("measured_at").collect():
        values[row.expectation].append(row.value)
    assert all(
        len(series) == 3 and series == sorted(series) for series in values.values()
    )


def test_corrections_resolve_violations_without_duplicate_measurements(
    spark, warehouse, feed
):
    matches = [make_match(1, round="R64"), make_match(2, round="RR"), make_match(3)]
    steps.load_matches(warehouse, samples.raw_matches(spark, *matches))
    steps.load_players(
        warehouse, samples.raw_players(spark, samples.make_player(hand="U"))
    )
    for _ in range(2):
        warehouse.monitor.measure({"occasion": "first load"})
    changes = [
        make_change(5, 1),
        make_change(6, 2, "delete"),
        make_change(7, 3, round="BR"),
        make_change(8, 4),
    ]
    deliver_file(feed, samples.make_arrow_table(schemas.MATCH_CHANGES, changes))
    with pytest.raises(StreamingQueryException, match="crash"):
        monitor_changes(
            warehouse, CrashingFeed(feed.folder, feed.checkpoint)
        ).awaitTermination()
    steps.load_players(
        warehouse, samples.raw_players(spark, samples.make_player()), replace=True
    )
    deliver_file(
        feed,
        samples.make_arrow_table(
            schemas.MATCH_CHANGES, [make_change(4, 1, round="RR"), changes[2]]
        ),
    )
    monitor_changes(warehouse, feed).awaitTermination()
    series = defaultdict(list)
    for row in warehouse.monitor.history.read().orderBy("measurement").collect():
        series[row.expectation].append(
            (row.value, row.opened, row.resolved, row.passed)
        )
    assert series["valid_round"] == [
        (2, 2, 0, False),
        (1, 1, 2, False),
        (1, 0, 0, False),
    ]
    assert series["valid_winner_hand"] == [
        (1, 1, 0, False),
        (1, 0, 0, False),
        (0, 0, 1, True),
    ]
    assert len(series) == 9


def test_long_running_monitor_records_measurements_while_idle(spark, warehouse, feed):
    steps.load_matches(warehouse, samples.raw_matches(spark, make_match()))
    steps.load_players(warehouse, samples.raw_players(spark))
    polling_source = replace(
        feed, keep_running=True, interval=timedelta(milliseconds=200)
    )
    query = monitor_changes(warehouse, polling_source)
    history = warehouse.table("quality_movements")
    try:
        deadline = time.monotonic() + 120
        while history.version.number < 2:
            assert query.isActive and time.monotonic() < deadline
            time.sleep(0.1)
    finally:
        query.stop()
    assert_same_rows(history.read().select("rows_measured").distinct(), [(0,), (1,)])


def test_streaming_metrics_match_batch_query(spark, awkward_data, tmp_path, feed):
    dimensions = [Field("country", "winner"), Field("date", grain="year"), "surface"]
    players_df = read_clean_players(spark, awkward_data)
    streaming_metrics = StreamingMetrics(
        spark, str(tmp_path / "metrics"), list(METRICS), dimensions
    )
    replay_with_crash(
        awkward_data,
        "matches_raw",
        feed,
        lambda source: streaming_metrics.follow(source, players_df),
    )
    model = SemanticModel(read_clean_matches(spark, awkward_data), players_df)
    assert_same_rows(streaming_metrics.read(), model.query(list(METRICS), dimensions))


def test_player_records_order_late_arriving_matches_chronologically(
    spark, awkward_data, tmp_path, feed
):
    records = PlayerRecords(spark, str(tmp_path / "records"))
    scratch_root = Path(get_scratch_root(spark).removeprefix("file:"))
    existing_step_dirs = set(scratch_root.glob("*/step-*"))
    replay_with_crash(awkward_data, "matches_raw", feed, records.follow)
    assert set(scratch_root.glob("*/step-*")) == existing_step_dirs
    results, last_date = defaultdict(str), {}
    for row in sorted(
        get_expected_rows(awkward_data, "appearances"), key=lambda row: row.turn
    ):
        results[row.player_id] += "W" if row.won else "L"
        last_date[row.player_id] = row.match_date
    expected = [
        (
            player_id,
            outcomes.count("W"),
            outcomes.count("L"),
            last_date[player_id],
            outcomes[-5:],
        )
        for player_id, outcomes in results.items()
    ]
    assert_same_rows(records.read(), expected)


def test_saved_searches_keep_best_hit_across_micro_batches(
    spark, awkward_data, warehouse, feed
):
    index = warehouse.search_index
    hits_table = warehouse.table("hits")
    static_dfs = (
        read_clean_matches(spark, awkward_data),
        SourceFolder(spark, awkward_data).search_requests,
    )
    replay_with_crash(
        awkward_data,
        "match_stories",
        feed,
        lambda source: start_search_stream(index, hits_table, source, *static_dfs),
    )
    expected_hits = get_expected_rows(awkward_data, "answer_search_requests")
    assert_same_rows(hits_table.read(), [row[:3] for row in expected_hits])
    expected_ids = {
        (row.row_id,) for row in get_expected_rows(awkward_data, "build_search_index")
    }
    assert_same_rows(index.documents().select("row_id"), expected_ids)


def test_new_saved_search_is_backfilled_from_existing_stories(
    spark, awkward_data, warehouse
):
    sources = SourceFolder(spark, awkward_data)
    hits_table = warehouse.table("hits")
    index = create_story_index(sources, warehouse.root)
    update_best_hits(index, hits_table, sources.search_requests.where("request_id < 5"))
    update_best_hits(index, hits_table, sources.search_requests)
    expected_hits = get_expected_rows(awkward_data, "answer_search_requests")
    assert_same_rows(hits_table.read(), [row[:3] for row in expected_hits])


def test_long_running_stream_ingests_new_files(warehouse, feed):
    polling_source = replace(
        feed, keep_running=True, interval=timedelta(milliseconds=200)
    )
    query = refresh_matches(warehouse, polling_source)
    try:
        for row_id in (1, 2):
            deliver_file(
                feed, samples.make_arrow_table(schemas.MATCHES, [make_match(row_id)])
            )
            deadline = time.monotonic() + 120
            while warehouse.matches_enriched.version.number < row_id:
                assert query.isActive and time.monotonic() < deadline
                time.sleep(0.1)
        query.processAllAvailable()
    finally:
        query.stop()
    assert warehouse.matches_enriched.read().count() == 2


def test_stream_fails_to_start_on_missing_column(warehouse, feed):
    deliver_file(
        feed,
        samples.make_arrow_table(schemas.MATCHES, [make_match()]).drop_columns("score"),
    )
    with pytest.raises(SchemaError, match="score"):
        refresh_matches(warehouse, feed)
