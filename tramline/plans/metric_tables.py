"""Materialized metric tables, maintained incrementally as matches change."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tramline.functions.sql import any_of
from tramline.model.cleaning import MATCH_COLUMNS
from tramline.model.percentages import with_percentages
from tramline.operators.changes import DELETED_COLUMN, get_upserts
from tramline.operators.joins import lookup_join
from tramline.semantic.metrics import (
    Metric,
    build_merge_aggregates,
    finalize_aggregates,
    compute_partial_aggregates,
)
from tramline.sources.scratch import materialize
from tramline.sources.tables import Properties, Table

_UPSTREAM_VERSION_KEY = "upstream_version"
_ROW_COUNT_METRIC = Metric("rows", "count", "1")
# Bounds on every match date a group has had, used to prune the scan when recomputing it.
_DATE_RANGE_METRICS = Metric("first_date", "min", "match_date"), Metric(
    "last_date", "max", "match_date"
)
_MAX_LISTED_GROUPS = 100
_IS_EMPTY = f"({_ROW_COUNT_METRIC.from_parts} = 0)"


class MetricTable:
    """Partial aggregates of `metrics` per group. `by` maps grouping columns to expressions."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        metrics: Sequence[Metric],
        by: Mapping[str, str],
    ) -> None:
        self.table = Table(spark, path, list(by))
        self.metrics = list(metrics)
        self.by = dict(by)
        self._stored = [_ROW_COUNT_METRIC, *_DATE_RANGE_METRICS, *metrics]

    def read(self) -> DataFrame:
        """Return the current value of each metric per group."""
        return finalize_aggregates(self.table.read(), self.metrics, list(self.by))

    def add(self, matches: DataFrame, properties: Properties | None = None) -> None:
        """Merge new matches into the aggregates, rewriting only the affected groups."""
        new_partials = self._partials(matches)
        if not self.table.exists():
            self.table.replace(new_partials, properties)
            return
        self.table.merge(self._combined_with_stored(new_partials), properties)

    def follow(self, matches: Table) -> None:
        """Apply pending inserts, updates and deletes from a table of clean matches.

        Sums and counts are adjusted using only the changed rows. A minimum or maximum cannot be
        retracted, so the few groups whose minimum or maximum was removed are recomputed.
        """
        last_version = self.table.version.properties.get(_UPSTREAM_VERSION_KEY)
        properties = {_UPSTREAM_VERSION_KEY: matches.version.number}
        if last_version == matches.version.number:
            return
        changes = matches.changes_since(last_version) if last_version else None
        if changes is None:
            self.table.replace(self._partials(matches.read()), properties)
            return
        preimages = matches.read(matches.version_at(last_version), keys=changes)
        deltas = self._partials(get_upserts(changes)).unionByName(
            self._retracted(self._partials(preimages)), allowMissingColumns=True
        )
        groups = self._with_true_extremes(self._combined_with_stored(deltas), matches)
        self.table.merge(groups.withColumn(DELETED_COLUMN, expr(_IS_EMPTY)), properties)

    def _with_true_extremes(self, groups: DataFrame, matches: Table) -> DataFrame:
        """Recompute the groups in which a retracted value equalled the minimum or maximum."""
        retracted_columns = [f"lost_{name}" for name in self._extremes]
        extreme_retracted = any_of(f"lost_{name} = {name}" for name in self._extremes)
        groups = materialize(
            groups.selectExpr(
                "*", f"{extreme_retracted} IS TRUE AND NOT {_IS_EMPTY} AS stale"
            )
        )
        valid = groups.where("NOT stale").drop("stale", *retracted_columns)
        stale = groups.where("stale")
        if stale.isEmpty():
            return valid
        by = list(self.by)
        candidates = self._grouped(matches.read().where(self._covering(stale)))
        affected = lookup_join(
            candidates, stale.select(by), by, matches.key, "left_semi", null_safe=True
        )
        return valid.unionByName(compute_partial_aggregates(affected, self._stored, by))

    def _covering(self, groups: DataFrame) -> Column:
        """Build a Parquet pushdown predicate that selects a superset of the matches in `groups`."""
        group_rows = groups.take(_MAX_LISTED_GROUPS + 1)
        if len(group_rows) > _MAX_LISTED_GROUPS:
            return lit(True)
        match_date, predicates = col("match_date"), []
        for group in group_rows:
            predicate = match_date.isNull() | match_date.between(
                *(group[bound.from_parts] for bound in _DATE_RANGE_METRICS)
            )
            for name in set(self.by) & set(MATCH_COLUMNS):
                predicate &= expr(self.by[name]).eqNullSafe(group[name])
            predicates.append(predicate)
        return reduce(or_, predicates)

    @property
    def _extremes(self) -> dict[str, str]:
        parts = (item for metric in self.metrics for item in metric.parts.items())
        return {
            name: agg_func for name, agg_func in parts if agg_func in ("min", "max")
        }

    def _grouped(self, matches: DataFrame) -> DataFrame:
        group_columns = {name: expr(expression) for name, expression in self.by.items()}
        return with_percentages(matches).withColumns(group_columns)

    def _partials(self, matches: DataFrame) -> DataFrame:
        return compute_partial_aggregates(
            self._grouped(matches), self._stored, list(self.by)
        )

    def _retracted(self, partials: DataFrame) -> DataFrame:
        """Negate sums and counts, and rename the min and max columns to `lost_*`."""
        additive = partials.drop(
            *self.by,
            *self._extremes,
            *(bound.from_parts for bound in _DATE_RANGE_METRICS),
        )
        return partials.selectExpr(
            *self.by,
            *(f"-{name} AS {name}" for name in additive.columns),
            *(f"{name} AS lost_{name}" for name in self._extremes),
        )

    def _combined_with_stored(self, partials: DataFrame) -> DataFrame:
        """Merge `partials` with the stored aggregates and return only the affected groups."""
        retracted_aggs = [
            expr(f"{agg_func}(lost_{name}) AS lost_{name}")
            for name, agg_func in self._extremes.items()
            if f"lost_{name}" in partials.columns
        ]
        return (
            partials.withColumn("touched", lit(True))
            .unionByName(self.table.read(), allowMissingColumns=True)
            .groupBy(*self.by)
            .agg(
                *build_merge_aggregates(self._stored),
                *retracted_aggs,
                expr("bool_or(touched) AS touched"),
            )
            .where("touched")
            .drop("touched")
        )
