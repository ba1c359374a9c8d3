"""Ingest result lines into a raw match table and quarantine malformed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tramline.operators.joins import anti_join
from tramline.operators.sizing import ensure_parallelism
from tramline.sources import schemas
from tramline.sources.readers import conform_to_schema
from tramline.sources.result_lines import parse_lines
from tramline.sources.scratch import materialize
from tramline.sources.tables import Table


class LineLoader:
    """Loader for `matches_raw` and `quarantine` in `folder`. `row_id` is the source `line_id`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.matches = Table(spark, f"{folder}/matches_raw", ["row_id"])
        self.quarantine = Table(spark, f"{folder}/quarantine", ["line_id"])

    def load(self, lines: DataFrame) -> None:
        """Load lines idempotently, skipping duplicates and lines already in either table."""
        lines = conform_to_schema(lines, schemas.MATCH_LINES, "the result lines")
        new_lines = ensure_parallelism(lines, "line_id").distinct()
        for table in (self.matches, self.quarantine):
            if table.exists():
                loaded_ids = table.read().selectExpr(f"{table.key[0]} AS line_id")
                new_lines = anti_join(new_lines, loaded_ids, ["line_id"])
        parsed = materialize(parse_lines(new_lines))
        accepted = parsed.where("status = 'ok'").selectExpr(
            "line_id AS row_id",
            *schemas.MATCH_FIELDS.names,
            "localtimestamp() AS loaded_at",
        )
        self.matches.append(accepted)
        self.quarantine.append(
            parsed.where("status != 'ok'").select(*lines.columns, "status")
        )

    def outcomes(self) -> DataFrame:
        """Return each loaded line's ID and status, with its typed values if it was accepted."""
        accepted = self.matches.read().selectExpr(
            "row_id AS line_id", "'ok' AS status", *schemas.MATCH_FIELDS.names
        )
        quarantined = self.quarantine.read().select("line_id", "status")
        return accepted.unionByName(quarantined, allowMissingColumns=True)
