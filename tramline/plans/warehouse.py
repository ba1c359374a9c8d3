"""The stored tables of one deployment."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tramline.model.access import apply_row_policy
from tramline.narrative.summarizers import RULE_BASED_SUMMARIZER, Summarizer
from tramline.quality.monitor import TableMonitor
from tramline.search.embedders import HASHING_EMBEDDER, Embedder
from tramline.search.index import SearchIndex
from tramline.semantic.query import SemanticModel
from tramline.sources.tables import Table


class Warehouse:
    """The tables under `root`, with the models that generate and embed the summaries.

    If `summarizer` or `embedder` is omitted, the offline default is used, unless that would
    overwrite another model's stored output. To switch models, pass the new one explicitly.

    With `strict`, a job fails before writing if a raw value cannot be converted or a serve
    percentage would divide by zero. Otherwise such values are stored as null.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        summarizer: Summarizer | None = None,
        embedder: Embedder | None = None,
        strict: bool = False,
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.summarizer = summarizer or RULE_BASED_SUMMARIZER
        self.embedder = embedder or HASHING_EMBEDDER
        self.strict = strict
        self.matches_clean = self.table("matches_clean", "row_id")
        self.players_clean = self.table("players_clean", "player_id")
        self.matches_enriched = self.table("matches_enriched", "row_id")
        self.search_index = SearchIndex(
            spark, f"{self.root}/search_index", self.embedder
        )
        self.quality_results = self.table("quality_results")
        clean_tables = self.matches_clean, self.players_clean
        self.monitor = TableMonitor(clean_tables, self.table("quality_movements"))
        self._chosen = {"summarizer": summarizer, "embedder": embedder}

    def table(self, name: str, *key: str) -> Table:
        """Return a handle to the table `name`, which may not exist yet."""
        return Table(self.spark, f"{self.root}/{name}", key)

    @property
    def derived_tables(self) -> list[Table]:
        """The tables derived from the sources, in dependency order."""
        return [
            self.matches_clean,
            self.players_clean,
            self.matches_enriched,
            self.search_index.table,
        ]

    def protect_stored_models(self) -> None:
        """Raise if an implicit default model would overwrite a table built by another model."""
        for model_type, table, model in (
            ("summarizer", self.matches_enriched, self.summarizer),
            ("embedder", self.search_index.table, self.embedder),
        ):
            stored_name = table.version.properties.get(model_type, model.name)
            if stored_name != model.name and not self._chosen[model_type]:
                raise ValueError(
                    f"{table.path} was made by {stored_name}; name the {model_type} to use"
                )

    def players(self, role: str | None) -> DataFrame:
        """Return the clean players, filtered by the row access policy for `role`."""
        return apply_row_policy(self.players_clean.read(), role)

    def model(self, role: str | None, as_of: date | None = None) -> SemanticModel:
        """Return the semantic model over the stored tables, scoped to `role`."""
        return SemanticModel(
            self.matches_enriched.read(), self.players_clean.read(), role, as_of
        )

    def create_views(self, role: str | None) -> None:
        """Register each table's current snapshot as a same-named temp view, scoped to `role`."""
        for table in (*self.derived_tables, self.quality_results):
            if table.exists():
                df = self.players(role) if table is self.players_clean else table.read()
                df.createOrReplaceTempView(table.name)
