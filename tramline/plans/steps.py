"""Pipeline steps, one per stored table.

Each downstream table records the last upstream version it processed. A step therefore detects its
own pending changes, is a no-op when there are none, and can resume after any interruption.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tramline.model.cleaning import clean_matches, clean_players
from tramline.narrative.summarizers import enrich_matches
from tramline.operators.changes import (
    DELETED_COLUMN,
    SEQUENCE_COLUMN,
    compute_changes,
    get_upserts,
    get_latest_changes,
)
from tramline.operators.sizing import ensure_parallelism
from tramline.plans.warehouse import Warehouse
from tramline.quality.conversions import (
    find_match_failures,
    find_player_failures,
    raise_on_failures,
)
from tramline.quality.history import get_latest_measurement, record_measurement
from tramline.quality.measure import quality_report
from tramline.search.corpus import build_summary_corpus
from tramline.search.index import SearchIndex
from tramline.sources.scratch import materialize
from tramline.sources.tables import Properties, Table

_UPSTREAM_VERSION_KEY = "upstream_version"
_KEY_COLUMNS = ["row_id"]


def load_matches(warehouse: Warehouse, raw: DataFrame) -> None:
    """Create or fully replace `matches_clean`."""
    if warehouse.strict:
        raise_on_failures(find_match_failures(raw))
    warehouse.matches_clean.replace(clean_matches(ensure_parallelism(raw, "row_id")))


def append_matches(
    warehouse: Warehouse, raw: DataFrame, properties: Properties | None = None
) -> None:
    """Clean newly arrived raw rows and append them to `matches_clean`."""
    if warehouse.strict:
        raise_on_failures(find_match_failures(raw))
    warehouse.matches_clean.append(
        clean_matches(ensure_parallelism(raw, "row_id")), properties
    )


def merge_match_changes(warehouse: Warehouse, change_feed: DataFrame) -> None:
    """Merge a CDC feed of inserts, updates and deletes, in any order, into `matches_clean`."""
    changes = get_latest_changes(change_feed, _KEY_COLUMNS)
    if warehouse.strict:
        raise_on_failures(find_match_failures(get_upserts(changes)))
    warehouse.matches_clean.merge(
        clean_matches(changes, keep=[*_KEY_COLUMNS, DELETED_COLUMN, SEQUENCE_COLUMN])
    )


def load_players(warehouse: Warehouse, raw: DataFrame, replace: bool = False) -> None:
    """Sync `players_clean` with a full snapshot, writing only changes unless `replace` is set."""
    if warehouse.strict:
        raise_on_failures(find_player_failures(raw))
    table = warehouse.players_clean
    players = clean_players(raw)
    if table.exists() and not replace:
        table.merge(compute_changes(table.read(), players, table.key))
    else:
        table.replace(players)


def is_enriched_current(warehouse: Warehouse) -> bool:
    """Return whether `matches_enriched` reflects the current clean matches and summarizer."""
    stored_properties = warehouse.matches_enriched.version.properties
    return _get_enrichment_properties(warehouse).items() <= stored_properties.items()


def _get_enrichment_properties(warehouse: Warehouse) -> Properties:
    clean = warehouse.matches_clean
    summarizer = warehouse.summarizer
    return {_UPSTREAM_VERSION_KEY: clean.version.number, "summarizer": summarizer.name}


def update_enriched(warehouse: Warehouse, preimages: DataFrame | None = None) -> None:
    """Sync `matches_enriched` with `matches_clean`, summarizing only new or changed rows.

    Callers that already have the stored rows that the pending changes overwrite or delete can pass
    them as `preimages` to skip the table lookup.
    """
    warehouse.protect_stored_models()
    if is_enriched_current(warehouse):
        return
    clean = warehouse.matches_clean
    enriched = warehouse.matches_enriched
    summarizer = warehouse.summarizer
    stored_properties = enriched.version.properties
    properties = _get_enrichment_properties(warehouse)
    same_summarizer = stored_properties.get("summarizer") == summarizer.name
    changes = (
        clean.changes_since(stored_properties[_UPSTREAM_VERSION_KEY])
        if same_summarizer
        else None
    )
    if not same_summarizer:
        enriched.replace(
            enrich_matches(clean.read(), summarizer), properties, like=clean
        )
    elif clean.version.only_grew_since(stored_properties[_UPSTREAM_VERSION_KEY]):
        enriched.append(enrich_matches(get_upserts(changes), summarizer), properties)
    else:
        source_df = clean.read() if changes is None else get_upserts(changes)
        target_df = enriched.read(keys=changes) if preimages is None else preimages
        diff_df = materialize(
            compute_changes(
                target_df, source_df, _KEY_COLUMNS, counted=changes is not None
            )
        )
        # Delete records have all-null values, so they produce no prompt and no model call.
        enriched.merge(enrich_matches(diff_df, summarizer), properties)


def update_search_index(warehouse: Warehouse) -> None:
    """Sync the search index, and its cells if it has any, with `matches_enriched`."""
    warehouse.protect_stored_models()
    _update_documents(warehouse.search_index, warehouse.matches_enriched)
    if warehouse.search_index.cells.centres.exists():
        warehouse.search_index.update_cells()


def _update_documents(index: SearchIndex, enriched: Table) -> None:
    last_version = (
        index.table.version.properties.get(_UPSTREAM_VERSION_KEY)
        if index.has_own_vectors()
        else None
    )
    properties = {_UPSTREAM_VERSION_KEY: enriched.version.number}
    if last_version == enriched.version.number:
        return
    changes = enriched.changes_since(last_version) if last_version else None
    if not index.has_own_vectors():
        index.build(build_summary_corpus(enriched.read()), properties, like=enriched)
    elif changes is None:
        index.update(build_summary_corpus(enriched.read()), properties=properties)
    elif enriched.version.only_grew_since(last_version):
        index.add(build_summary_corpus(changes), properties)
    else:
        index.update(
            build_summary_corpus(get_upserts(changes)),
            touched=changes,
            properties=properties,
        )


def update_downstream_tables(warehouse: Warehouse) -> None:
    """Update the existing tables downstream of `matches_clean`."""
    if warehouse.matches_enriched.exists():
        update_enriched(warehouse)
        if warehouse.search_index.table.exists():
            update_search_index(warehouse)


def record_quality(
    warehouse: Warehouse,
    reset_history: bool = False,
    properties: Properties | None = None,
) -> DataFrame:
    """Check the clean tables, append the results to `quality_results` and return the new rows.

    Set `reset_history` to replace earlier results, for example after a full build.
    """
    tables = warehouse.matches_clean, warehouse.players_clean
    report = quality_report({table.name: table.read() for table in tables})
    record_measurement(warehouse.quality_results, report, reset_history, properties)
    return get_latest_measurement(warehouse.quality_results)
