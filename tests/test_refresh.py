"""An incremental refresh must match a full rebuild and run inference only on changed rows."""

from datetime import date

import pytest

from tests import samples
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.samples import make_change, make_match, make_player
from tramline.narrative.summarizers import enrich_matches
from tramline.plans import steps
from tramline.plans.metric_tables import MetricTable
from tramline.plans.warehouse import Warehouse
from tramline.queries import refreshes
from tramline.queries.statements import statement
from tramline.semantic.metrics import METRICS
from tramline.semantic.query import SemanticModel
from tramline.sources import tables
from tramline.sources.readers import SourceFolder

INITIAL_LOAD = [make_match(row_id, minutes=100.0 + row_id) for row_id in range(1, 7)]
CHANGES = [
    make_change(1, 1, minutes=101.0, winner_seed="3.0"),
    make_change(2, 2, minutes=202.0),
    make_change(3, 3, "delete"),
    make_change(4, 4, minutes=None),
    make_change(5, 7, "insert", minutes=207.0),
    make_change(6, 8, "delete"),
]


def _summaries(table):
    return dict(table.read().select("row_id", "match_summary").dropna().collect())


def test_refreshed_matches_include_row_state(spark, any_data):
    result = refreshes.refresh_enriched_matches(spark, any_data).selectExpr(
        "* EXCEPT (match_summary)", "match_summary IS NOT NULL AS has_summary"
    )
    assert_matches_sql(result, any_data, statement("refreshed_match_states"))


def test_metric_table_matches_full_rebuild_after_multiple_merges(
    spark, awkward_data, tmp_path
):
    sources = SourceFolder(spark, awkward_data)
    warehouse = Warehouse(spark, str(tmp_path))
    metrics = list(METRICS.values())
    group_by = ["match_round", "match_date"]
    table = MetricTable(
        spark, str(tmp_path / "metrics"), metrics, dict(zip(group_by, group_by))
    )
    steps.load_matches(warehouse, sources.matches)
    table.follow(warehouse.matches_clean)
    for batch_filter in ("change_id >= 60", "change_id < 60"):
        steps.merge_match_changes(warehouse, sources.match_changes.where(batch_filter))
        table.follow(warehouse.matches_clean)
    assert_same_rows(
        table.read(),
        SemanticModel(warehouse.matches_clean.read()).query(metrics, group_by),
    )


def test_metric_table_recomputes_max_and_drops_empty_group_after_deletes(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    metrics = [METRICS["max_match_duration"]]
    group_by = {"season": "year(match_date)"}
    table = MetricTable(spark, str(tmp_path / "metrics"), metrics, group_by)
    extra_matches = [
        make_match(7, tourney_date=None),
        make_match(8, tourney_date=date(1999, 1, 1)),
    ]
    steps.load_matches(
        warehouse, samples.raw_matches(spark, *INITIAL_LOAD, *extra_matches)
    )
    table.follow(warehouse.matches_clean)
    deletions = samples.changes(
        spark, make_change(1, 6, "delete"), make_change(2, 7, "delete")
    )
    for _ in range(2):
        steps.merge_match_changes(warehouse, deletions)
        table.follow(warehouse.matches_clean)
    assert_same_rows(table.read(), [(2020, 105), (1999, 95)])
    assert table.table.version.number == 2 and table.table.changes_since(1).count() == 2
