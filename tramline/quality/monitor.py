"""Incrementally monitor the quality of the stored clean tables across updates and deletes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tramline.functions.sql import literal
from tramline.operators.changes import get_upserts
from tramline.quality.expectations import DECLARED_EXPECTATIONS, Expectation
from tramline.quality.history import get_latest_measurement, record_measurement
from tramline.quality.measure import passed, get_violation_conditions
from tramline.sources.tables import Properties, Table

_MEASURED_VERSIONS_KEY = "measured_versions"


class TableMonitor:
    """Incrementally measures the quality of keyed `tables` and appends the results to `history`.

    A measurement has one row per expectation with its `value`, pass/fail status, the table's
    `rows_measured`, and counts of violations `opened` and `resolved` since the previous one.
    Measurements are numbered from 0. Only the first does a full scan; later ones compare changed
    records with their previous versions and apply the deltas to the running totals.
    """

    def __init__(
        self,
        tables: Sequence[Table],
        history: Table,
        expectations: Mapping[str, Sequence[Expectation]] = DECLARED_EXPECTATIONS,
    ) -> None:
        self.tables = list(tables)
        self.history = history
        self._expectations = expectations

    def measure(self, properties: Properties | None = None) -> None:
        """Append a measurement, unless the history already has all the given `properties`.

        Include a run identifier in `properties` to make reruns idempotent.
        """
        state = self.history.version.properties
        if properties and properties.items() <= state.items():
            return
        current_versions = {table.name: table.version.number for table in self.tables}
        count_dfs = [
            self._movement(
                table, state.get(_MEASURED_VERSIONS_KEY, {}).get(table.name, 0)
            )
            for table in self.tables
        ]
        if self.history.exists():
            baseline_exprs = (
                "table_name",
                "expectation",
                "value",
                "rows_measured",
                "0L",
                "0L",
            )
            count_dfs.append(
                get_latest_measurement(self.history).selectExpr(*baseline_exprs)
            )
        all_expectations = [
            exp for table in self.tables for exp in self._expectations[table.name]
        ]
        sum_exprs = (F.sum(name).alias(name) for name in count_dfs[0].columns[2:])
        results_df = (
            reduce(DataFrame.union, count_dfs)
            .groupBy("table_name", "expectation")
            .agg(*sum_exprs)
        )
        results_df = results_df.selectExpr("*", f"{passed(all_expectations)} AS passed")
        commit_properties = {
            **(properties or {}),
            _MEASURED_VERSIONS_KEY: current_versions,
        }
        record_measurement(
            self.history, results_df, properties=commit_properties, first=0
        )

    def _movement(self, table: Table, since_version: int) -> DataFrame:
        """Compute the change in each expectation's counts since version `since_version`."""
        changes_df = table.changes_since(since_version) if since_version else None
        after_df = table.read() if changes_df is None else get_upserts(changes_df)
        conditions = get_violation_conditions(self._expectations[table.name])
        flag_exprs = ", ".join(
            f"({condition}) IS TRUE AS `{name}`"
            for name, condition in conditions.items()
        )
        comparison_df = after_df.selectExpr(*table.key, f"struct({flag_exprs}) AS now")
        if since_version:
            before_df = table.read(table.version_at(since_version), keys=changes_df)
            before_df = before_df.selectExpr(
                *table.key, f"struct({flag_exprs}) AS earlier"
            )
            comparison_df = comparison_df.join(before_df, table.key, "full")
        else:
            comparison_df = comparison_df.selectExpr(
                "*", "if(false, now, NULL) AS earlier"
            )
        count_exprs = ", ".join(
            f"struct({literal(name)} AS expectation,"
            f" count_if(now.`{name}` AND earlier.`{name}` IS NOT TRUE) AS opened,"
            f" count_if(earlier.`{name}` AND now.`{name}` IS NOT TRUE) AS resolved,"
            " count(now) - count(earlier) AS rows_measured)"
            for name in conditions
        )
        return comparison_df.selectExpr(f"inline(array({count_exprs}))").selectExpr(
            f"{literal(table.name)} AS table_name",
            "expectation",
            "opened - resolved AS value",
            "rows_measured",
            "opened",
            "resolved",
        )
