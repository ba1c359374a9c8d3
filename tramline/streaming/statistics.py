"""Streaming jobs that incrementally update metrics and player records.

Each micro-batch is aggregated separately and then merged with the matching stored rows. This
avoids the skew of keyed streaming state, which sends all of a player's matches to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_list,
    desc_nulls_last,
    expr,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from tramline.model.appearances import APPEARANCE_ORDER, explode_appearances
from tramline.model.cleaning import clean_matches
from tramline.operators.ranking import top_k_per_group
from tramline.plans.metric_tables import MetricTable
from tramline.semantic.metrics import Metric
from tramline.semantic.query import Field, SemanticModel, as_field, as_metric
from tramline.sources import schemas
from tramline.sources.scratch import materialize
from tramline.sources.tables import Table
from tramline.streaming.deliveries import MicroBatch, Feed

_TRIGGER_INTERVAL = timedelta(minutes=5)


class StreamingMetrics:
    """Incrementally maintained metrics, grouped by the given dimensions and stored at `path`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        metrics: Sequence[Metric | str],
        by: Sequence[Field | str],
    ) -> None:
        self._spark = spark
        self._by = [as_field(field) for field in by]
        group_exprs = {field.label: field.expression for field in self._by}
        self._metrics = MetricTable(
            spark, path, [as_metric(metric) for metric in metrics], group_exprs
        )

    def read(self) -> DataFrame:
        """Return the metrics for all matches processed so far."""
        return self._metrics.read()

    def follow(self, feed: Feed, players: DataFrame | None = None) -> StreamingQuery:
        """Start aggregating incoming raw matches, with player dimensions from cleaned `players`."""

        def process_batch(batch: MicroBatch) -> None:
            if not batch.is_in(self._metrics.table):
                matches = SemanticModel(clean_matches(batch.rows), players).rows(
                    self._by
                )
                self._metrics.add(matches, batch.receipt)

        return feed.start(
            feed.read(self._spark, schemas.MATCHES), process_batch, _TRIGGER_INTERVAL
        )


class PlayerRecords:
    """Each player's wins, losses and latest results, stored at `path`."""

    def __init__(self, spark: SparkSession, path: str, form_length: int = 5) -> None:
        self.table = Table(spark, path, ["player_id"])
        self._form_length = form_length

    def read(self) -> DataFrame:
        """Return player records. `recent_form` lists recent results oldest first, e.g. "WWLWL"."""
        form_expr = "transform(reverse(latest), result -> if(result.lost, 'L', 'W'))"
        return self.table.read().selectExpr(
            "player_id",
            "wins",
            "losses",
            "latest[0].match_date AS last_date",
            f"array_join({form_expr}, '') AS recent_form",
        )

    def follow(self, feed: Feed) -> StreamingQuery:
        """Start updating records from raw matches. Late arrivals are sorted into match order."""

        def process_batch(batch: MicroBatch) -> None:
            if not batch.is_in(self.table):
                self.table.merge(
                    self._with_stored(self._records(batch.rows)), batch.receipt
                )

        matches = clean_matches(feed.read(self.table.spark, schemas.MATCHES))
        results = explode_appearances(matches).select("player_id", *APPEARANCE_ORDER)
        return feed.start(results, process_batch, _TRIGGER_INTERVAL)

    def _records(self, results: DataFrame) -> DataFrame:
        newest_first = [desc_nulls_last(name) for name in APPEARANCE_ORDER]
        latest_results = (
            top_k_per_group(results, ["player_id"], newest_first, self._form_length)
            .groupBy("player_id")
            .agg(
                sort_array(collect_list(struct(*APPEARANCE_ORDER)), False).alias(
                    "latest"
                )
            )
        )
        counts = results.groupBy("player_id").agg(
            expr("count_if(NOT lost) AS wins"), expr("count_if(lost) AS losses")
        )
        return counts.join(latest_results, "player_id")

    def _with_stored(self, records: DataFrame) -> DataFrame:
        if not self.table.exists():
            return records
        records = materialize(records)
        combined_records = records.unionByName(self.table.read(keys=records))
        sorted_results_expr = "sort_array(flatten(collect_list(latest)), false)"
        return combined_records.groupBy("player_id").agg(
            expr("sum(wins) AS wins"),
            expr("sum(losses) AS losses"),
            expr(f"slice({sorted_results_expr}, 1, {self._form_length}) AS latest"),
        )
