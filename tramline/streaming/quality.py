"""Streaming data quality monitoring for matches and match corrections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.streaming import StreamingQuery

from tramline.model.cleaning import clean_matches
from tramline.plans import steps
from tramline.plans.warehouse import Warehouse
from tramline.quality.expectations import MATCH_EXPECTATIONS, Expectation
from tramline.quality.history import record_measurement
from tramline.quality.measure import (
    MEASUREMENT_INTERVAL,
    compute_metric_values,
    evaluate_expectations,
)
from tramline.sources import schemas
from tramline.sources.tables import Table
from tramline.streaming.deliveries import MicroBatch, Feed


def monitor_quality(
    history: Table, feed: Feed, expectations: Sequence[Expectation] = MATCH_EXPECTATIONS
) -> StreamingQuery:
    """Append cumulative match quality metrics to `history` after each micro-batch.

    The totals come from a streaming aggregation, so earlier matches are never rescanned.
    """

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_in(history):
            # A replayed batch must still be executed, or the aggregation state would not advance.
            batch.rows.count()
        else:
            results = evaluate_expectations(batch.rows, expectations)
            record_measurement(history, results, properties=batch.receipt)

    matches = clean_matches(feed.read(history.spark, schemas.MATCHES))
    return feed.start(
        compute_metric_values(matches, expectations),
        process_batch,
        MEASUREMENT_INTERVAL,
    )


def monitor_changes(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Merge each batch of match changes, then run `warehouse.monitor` on matches and players.

    With `keep_running`, quality is measured on every trigger even without new data, so reloads of
    the players table are also detected.
    """
    spark = warehouse.spark
    monitor = warehouse.monitor

    def process_batch(batch: MicroBatch) -> None:
        steps.merge_match_changes(warehouse, batch.rows.where("change_id IS NOT NULL"))
        steps.update_downstream_tables(warehouse)
        monitor.measure(batch.receipt)

    changes = feed.read(spark, schemas.MATCH_CHANGES)
    if feed.keep_running:
        heartbeats = (
            spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
        )
        changes = changes.unionByName(heartbeats.select(), allowMissingColumns=True)
    return feed.start(changes, process_batch, MEASUREMENT_INTERVAL)
