"""The stored history of quality measurements."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tramline.operators.changes import get_upserts
from tramline.sources.tables import Table


def record_measurement(
    history: Table,
    results: DataFrame,
    reset_history: bool = False,
    properties: Mapping[str, object] | None = None,
    first: int = 1,
) -> None:
    """Append results with a timestamp and a sequential measurement ID starting at `first`.

    With `reset_history`, replace earlier results and restart the sequence.
    """
    version = history.version
    measurement_id = (
        first if reset_history else version.properties.get("measurement", first - 1) + 1
    )
    measurement_df = results.selectExpr(
        "*", "current_timestamp() AS measured_at", f"{measurement_id} AS measurement"
    )
    write = history.replace if reset_history else history.append
    write(
        measurement_df,
        {
            **(properties or {}),
            "measurement": measurement_id,
            "measured_after": version.number,
        },
    )


def get_latest_measurement(history: Table) -> DataFrame:
    """Return the latest results, avoiding a scan of earlier measurements where possible."""
    properties = history.version.properties
    changes = history.changes_since(properties["measured_after"])
    df = history.read() if changes is None else get_upserts(changes)
    return df.where(f"measurement = {properties['measurement']}")
