"""Streaming jobs that update the match tables and, if present, the search index."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql.streaming import StreamingQuery

from tramline.plans import steps
from tramline.plans.warehouse import Warehouse
from tramline.sources import schemas
from tramline.streaming.deliveries import MicroBatch, Feed

# The freshness SLA is one day. Triggering every 12 hours leaves the other 12 for processing.
REFRESH_INTERVAL = timedelta(hours=12)


def refresh_matches(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Append incoming raw matches to the clean table and incrementally update downstream tables."""

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_in(warehouse.matches_clean):
            steps.append_matches(warehouse, batch.rows, batch.receipt)
        steps.update_enriched(warehouse)
        steps.update_downstream_tables(warehouse)

    return feed.start(
        feed.read(warehouse.spark, schemas.MATCHES), process_batch, REFRESH_INTERVAL
    )


def merge_changes(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Merge an out-of-order, at-least-once change feed into the clean table.

    The table tracks the last change to each row, including deleted rows, so replayed or
    superseded changes are ignored and no batch commit marker is needed.
    """

    def process_batch(batch: MicroBatch) -> None:
        steps.merge_match_changes(warehouse, batch.rows)
        steps.update_downstream_tables(warehouse)

    changes = feed.read(warehouse.spark, schemas.MATCH_CHANGES)
    return feed.start(changes, process_batch, timedelta(minutes=5))
