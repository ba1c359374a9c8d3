"""Queries that run an initial table load followed by an incremental refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tramline.model.cleaning import PLAYER_COLUMNS, clean_matches
from tramline.narrative.summarizers import Summarizer
from tramline.operators.changes import (
    apply_changes,
    compare_snapshots,
    get_latest_changes,
)
from tramline.operators.joins import semi_join
from tramline.plans import runs, steps
from tramline.plans.metric_tables import MetricTable
from tramline.queries.inputs import open_warehouse
from tramline.search.corpus import build_story_corpus
from tramline.search.index import SearchIndex, compare_index_snapshots
from tramline.semantic.metrics import METRICS
from tramline.sources.readers import SourceFolder
from tramline.sources.scratch import materialize

_SEASON_METRICS = (
    "total_matches",
    "total_aces",
    "average_match_duration",
    "max_match_duration",
    "upset_percentage",
)


def merge_match_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into the clean matches table without rewriting it."""
    sources = SourceFolder(spark, data_dir)
    warehouse = open_warehouse(spark, output_dir)
    steps.load_matches(warehouse, sources.matches)
    steps.merge_match_changes(warehouse, sources.match_changes)
    return warehouse.matches_clean.read()


def refresh_enriched_matches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    summarizer: Summarizer | None = None,
) -> DataFrame:
    """Propagate changes to the enriched table, summarizing only "added" and "changed" rows."""
    sources = SourceFolder(spark, data_dir)
    warehouse = open_warehouse(spark, output_dir, summarizer=summarizer)
    enriched_table = warehouse.matches_enriched
    steps.load_matches(warehouse, sources.matches)
    steps.update_enriched(warehouse)
    base_version = enriched_table.version.number
    steps.merge_match_changes(warehouse, sources.match_changes)
    steps.update_enriched(warehouse)
    unchanged_df = enriched_table.unchanged_since(base_version).selectExpr(
        "*", "'kept' AS row_state"
    )
    changes_df = enriched_table.states_since(base_version, whole_rows=True)
    current_df = unchanged_df.unionByName(changes_df.where("row_state != 'removed'"))
    return current_df.selectExpr("row_id", "row_state", "* EXCEPT (row_id, row_state)")


def refresh_players(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the players table from a new full snapshot and report the changes."""
    sources = SourceFolder(spark, data_dir)
    warehouse = open_warehouse(spark, output_dir)
    table = warehouse.players_clean
    steps.load_players(warehouse, sources.players)
    before_df = table.read()
    steps.load_players(warehouse, sources.players_reload)
    return (
        compare_snapshots(before_df, table.read(), table.key, PLAYER_COLUMNS[1:])
        .selectExpr("player_id", "coalesce(after, before) AS latest", "row_state")
        .select("player_id", "latest.*", "row_state")
    )


def refresh_search_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply story and match changes to the story index, embedding only new or changed text."""
    sources = SourceFolder(spark, data_dir)
    index = open_warehouse(spark, output_dir).search_index
    index.build(build_story_corpus(sources.stories, clean_matches(sources.matches)))
    before_df = index.documents()
    _apply_story_changes(index, sources)
    after_df = index.documents().selectExpr(
        "* EXCEPT (embedding)",
        "bigint(size(embedding.indices)) AS buckets",
        "array_max(embedding.values) AS top_weight",
    )
    return compare_index_snapshots(before_df, after_df).drop("match_summary")


def refresh_approximate_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each saved question's top ten approximate hits, before and after story changes."""
    sources = SourceFolder(spark, data_dir)
    index = open_warehouse(spark, output_dir).search_index

    def refresh_and_search(stage: str) -> DataFrame:
        index.update_cells()
        hits_df = index.search_cells(sources.search_requests, k=10)
        return hits_df.selectExpr(
            f"'{stage}' AS stage", "request_id", "position", "row_id", "score"
        )

    index.build(build_story_corpus(sources.stories, clean_matches(sources.matches)))
    before_df = refresh_and_search("before")
    _apply_story_changes(index, sources)
    return before_df.union(refresh_and_search("after"))


def _apply_story_changes(index: SearchIndex, sources: SourceFolder) -> None:
    key_cols = index.table.key
    base_dfs = sources.stories.drop("embedding"), sources.matches.drop("loaded_at")
    change_feeds = sources.story_changes, sources.match_changes
    changed_keys_df = materialize(
        change_feeds[0]
        .select(key_cols)
        .union(change_feeds[1].select(key_cols))
        .distinct()
    )
    stories_df, matches_df = (
        apply_changes(
            semi_join(base_df, changed_keys_df, key_cols),
            get_latest_changes(feed_df, key_cols),
            key_cols,
        )
        for base_df, feed_df in zip(base_dfs, change_feeds)
    )
    index.update(
        build_story_corpus(stories_df, clean_matches(matches_df)), changed_keys_df
    )


def refresh_all_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """After a full build, run the daily refresh and report how each table changed."""
    sources = SourceFolder(spark, data_dir)
    warehouse = open_warehouse(spark, output_dir)
    if not warehouse.search_index.table.exists():
        runs.build_all(warehouse, sources.matches, sources.players)
    return runs.refresh_all(warehouse, sources.match_changes, sources.players_reload)


def refresh_metrics_from_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored metrics per season and surface from match changes."""
    sources = SourceFolder(spark, data_dir)
    warehouse = open_warehouse(spark, output_dir)
    metric_table = MetricTable(
        spark,
        f"{warehouse.root}/season_metrics",
        [METRICS[name] for name in _SEASON_METRICS],
        {"season": "year(match_date)", "tournament_surface": "tournament_surface"},
    )
    steps.load_matches(warehouse, sources.matches)
    metric_table.follow(warehouse.matches_clean)
    steps.merge_match_changes(warehouse, sources.match_changes)
    metric_table.follow(warehouse.matches_clean)
    return metric_table.read()
