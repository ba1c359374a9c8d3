"""Persistent search index of documents and their embeddings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, isnull, lit, struct, when
from pyspark.sql.types import ArrayType

from tramline.operators.changes import (
    DELETED_COLUMN,
    PREVIOUS_COUNT_COLUMN,
    compare_snapshots,
)
from tramline.operators.joins import anti_join
from tramline.search.corpus import DOCUMENT_COLUMNS, FILTERABLE_COLUMNS
from tramline.search.embedders import HASHING_EMBEDDER, Embedder
from tramline.search.vectors import LEXICAL_PROBES, CellIndex, find_nearest_documents
from tramline.sources.tables import Properties, Table

_KEY_COLUMNS = ["row_id"]


class SearchIndex:
    """A search index stored at `path`, built and queried with the same embedder."""

    def __init__(
        self, spark: SparkSession, path: str, embedder: Embedder = HASHING_EMBEDDER
    ) -> None:
        # Sort within each file so that filtered searches can skip most embedding data pages.
        self.table = Table(
            spark, path, _KEY_COLUMNS, order=["tournament_level", "match_round"]
        )
        self.cells = CellIndex(spark, f"{path}/cells")
        self.embedder = embedder

    def has_own_vectors(self) -> bool:
        """Return whether the index exists and was built with this embedder."""
        return self.table.version.properties.get("embedder") == self.embedder.name

    def documents(self) -> DataFrame:
        """Read the indexed documents.

        Raises `ValueError` on an embedder mismatch, which would produce meaningless scores.
        """
        self._require_own_vectors()
        return self.table.read()

    def components(self) -> DataFrame:
        """Return `row_id`, `bucket` and `weight` for each non-zero embedding component."""
        documents = self.documents()
        is_dense = isinstance(documents.schema["embedding"].dataType, ArrayType)
        sparse_explode_expr = "inline(arrays_zip(embedding.indices, embedding.values))"
        explode_expr = "posexplode(embedding)" if is_dense else sparse_explode_expr
        return documents.selectExpr(
            "row_id", f"{explode_expr} AS (bucket, weight)"
        ).where("weight != 0")

    def build(
        self,
        corpus: DataFrame,
        properties: Properties | None = None,
        like: Table | None = None,
    ) -> None:
        """Embed a corpus and overwrite the index, dropping documents with a null embedding."""
        properties = {**(properties or {}), "embedder": self.embedder.name}
        self.table.replace(self._embedded(corpus, "match_summary"), properties, like)

    def add(self, corpus: DataFrame, properties: Properties | None = None) -> None:
        """Embed and append documents, which must not already be in the index."""
        if not self.table.exists():
            self.build(corpus, properties)
            return
        self._require_own_vectors()
        self.table.append(self._embedded(corpus, "match_summary"), properties)

    def update(
        self,
        corpus: DataFrame,
        touched: DataFrame | None = None,
        properties: Properties | None = None,
    ) -> None:
        """Sync the index with `corpus`, embedding only new and changed texts.

        If `touched` is given, the update is limited to those row IDs, and `corpus` must contain
        just the ones that still exist. If the embedder has changed, all documents are re-embedded.
        """
        if not self.has_own_vectors():
            if touched is not None and self.table.exists():
                untouched = anti_join(self.table.read(), touched, _KEY_COLUMNS)
                corpus = corpus.unionByName(untouched.drop("embedding"))
            self.build(corpus, properties)
            return
        existing = self.table.read(keys=touched)
        count_columns = [] if touched is None else [PREVIOUS_COUNT_COLUMN]
        diff = compare_snapshots(
            existing,
            corpus,
            _KEY_COLUMNS,
            DOCUMENT_COLUMNS[1:],
            counted=bool(count_columns),
        )
        changed_rows = diff.where("row_state != 'kept'")
        same_text = expr("before.match_summary <=> after.match_summary")
        texts = changed_rows.withColumn(
            "text", when(~same_text, col("after.match_summary"))
        )
        embedding = when(same_text, col("before.embedding")).otherwise(col("embedding"))
        embedding = when(col("row_state") != "removed", embedding)
        changes = (
            self.embedder.add_vectors(texts, "text")
            .select(
                "row_id",
                "after.*",
                embedding.alias("embedding"),
                "row_state",
                *count_columns,
            )
            .withColumn(DELETED_COLUMN, isnull("embedding"))
            .where(f"NOT ({DELETED_COLUMN} AND row_state = 'added')")
        )
        self.table.merge(changes.drop("row_state"), properties)

    def embed_requests(self, requests: DataFrame) -> DataFrame:
        """Embed each request's `question` as `embedding`, dropping requests where it is null."""
        return self._embedded(requests.drop("embedding"), "question")

    def search_many(self, requests: DataFrame, k: int = 1) -> DataFrame:
        """Return the top `k` documents for each request's question, after applying its filters."""
        return find_nearest_documents(
            self.embed_requests(requests), self.documents(), k
        )

    def update_cells(self) -> None:
        """Build or incrementally update the approximate index from the indexed documents."""
        self.cells.follow(self.table)

    def search_cells(
        self, requests: DataFrame, k: int = 10, probes: int = LEXICAL_PROBES
    ) -> DataFrame:
        """Search like `search_many`, using the approximate index as of the last `update_cells`."""
        self._require_own_vectors()
        return self.cells.search(self.embed_requests(requests), k, probes)

    def best_answers(self, requests: DataFrame) -> DataFrame:
        """Return exactly one row per request with its top hit, or nulls if there are no hits."""
        hits = self.search_many(requests).drop("position")
        return requests.select("request_id").join(hits, "request_id", "left")

    def search(
        self, question: str, k: int = 1, approximate: bool = False, **where: str
    ) -> DataFrame:
        """Return the top `k` documents for one question, e.g. `search(text, 5, match_round="F")`."""
        return self.search_scopes(question, {"": where}, k, approximate).drop("scope")

    def search_scopes(
        self,
        question: str,
        scopes: Mapping[str, Mapping[str, str]],
        k: int = 1,
        approximate: bool = False,
    ) -> DataFrame:
        """Run `search` for several named filter sets in a single index scan."""
        invalid_columns = sorted(
            {name for filters in scopes.values() for name in filters}
            - set(FILTERABLE_COLUMNS)
        )
        if invalid_columns:
            raise ValueError(
                f"cannot filter on {', '.join(invalid_columns)}; only on {FILTERABLE_COLUMNS}"
            )
        request_structs = [
            struct(
                lit(scope).alias("request_id"),
                lit(question).cast("string").alias("question"),
                *(
                    lit(filters.get(name)).cast("string").alias(name)
                    for name in FILTERABLE_COLUMNS
                ),
            )
            for scope, filters in scopes.items()
        ]
        requests = self.table.spark.range(0, 1, 1, 1).select(
            inline(array(*request_structs))
        )
        search_fn = self.search_cells if approximate else self.search_many
        return search_fn(requests, k).withColumnRenamed("request_id", "scope")

    def _embedded(self, df: DataFrame, text_column: str) -> DataFrame:
        return self.embedder.add_vectors(df, text_column).where("embedding IS NOT NULL")

    def _require_own_vectors(self) -> None:
        stored_embedder = self.table.version.properties.get(
            "embedder", self.embedder.name
        )
        if stored_embedder != self.embedder.name:
            raise ValueError(
                f"{self.table.path} was made by {stored_embedder}, not {self.embedder.name}"
            )


def compare_index_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row per document in either snapshot, with column values from `after`.

    `row_state` is "added", "removed", "rewritten" (text changed), "relabelled" (only attributes
    changed) or "kept" (unchanged).
    """
    diff = compare_snapshots(
        before.drop("embedding"), after, _KEY_COLUMNS, DOCUMENT_COLUMNS[1:]
    )
    return diff.selectExpr(
        "row_id",
        "CASE WHEN row_state != 'changed' THEN row_state "
        "WHEN before.match_summary = after.match_summary THEN 'relabelled' "
        "ELSE 'rewritten' END AS row_state",
        "after.*",
    )
