"""Vector search for requests and documents that already have embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tramline.operators import neighbors
from tramline.operators.changes import DELETED_COLUMN
from tramline.operators.ranking import top_k_per_group
from tramline.search.corpus import FILTERABLE_COLUMNS
from tramline.sources.scratch import is_file_scan, materialize
from tramline.sources.tables import Properties, Table

# A question is farther from its nearest documents than they are from each other, so it needs
# more probes than a document-to-document search.
QUESTION_PROBES = 16
# Hashed token counts cluster less tightly than language model embeddings.
LEXICAL_PROBES = 32
# Minimum candidates per requested hit for a filtered request to be served from its probed cells.
_CANDIDATES_PER_HIT = 5
_UPSTREAM_VERSION_KEY = "upstream_version"


def _as_queries(requests: DataFrame) -> DataFrame:
    return requests.withColumnRenamed("request_id", "query_id")


def _as_items(documents: DataFrame) -> DataFrame:
    return documents.withColumnRenamed("row_id", "item_id")


def _as_results(hits: DataFrame) -> DataFrame:
    return hits.selectExpr(
        "query_id AS request_id",
        "position",
        "item_id AS row_id",
        "score",
        "* EXCEPT (query_id, position, item_id, score)",
    )


def find_nearest_documents(
    requests: DataFrame, documents: DataFrame, k: int = 10
) -> DataFrame:
    """Return the exact top `k` documents per request, applying its filters before ranking."""
    queries = _as_queries(requests)
    items = _as_items(documents)
    return _as_results(
        neighbors.find_exact_neighbors(queries, items, k, FILTERABLE_COLUMNS)
    )


class CellIndex:
    """An inverted file (IVF) index that groups vectors into cells and probes only the nearest.

    A second copy, sorted by the filterable columns, is the fallback for requests whose filters
    leave too few candidates in the probed cells. The centroids are committed last and record the
    versions of both copies, so an interrupted write leaves the previous index searchable.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        sort_columns = ["tournament_level", "tournament_name", "match_round"]
        self.members = Table(
            spark, f"{path}/members", ["item_id"], ["cell"], clustered=True
        )
        self.by_filters = Table(
            spark, f"{path}/by_filters", ["item_id"], sort_columns, clustered=True
        )
        self.centres = Table(spark, f"{path}/centres")

    def build(
        self,
        documents: DataFrame,
        cell_size: int = neighbors.CELL_SIZE,
        properties: Properties | None = None,
    ) -> None:
        """Rebuild the index.

        Documents are clustered around sampled leaders, then reassigned to the nearest centroid.
        """
        materialized = documents if is_file_scan(documents) else materialize(documents)
        self._build_from(_as_items(materialized), cell_size, properties)

    def _build_from(
        self, items: DataFrame, cell_size: int, properties: Properties | None
    ) -> None:
        """Build the index from `items`, which is scanned repeatedly and should be materialized."""
        initial_assignments = neighbors.assign_cells(
            items, materialize(neighbors.sample_leaders(items, cell_size))
        )
        centroids = materialize(neighbors.compute_centroids(initial_assignments))
        self.members.replace(materialize(neighbors.assign_cells(items, centroids)))
        self.by_filters.replace(items)
        self.centres.replace(
            neighbors.compute_centroids(self.members.read()), self._state(properties)
        )

    def update(self, changes: DataFrame, properties: Properties | None = None) -> None:
        """Upsert documents into their nearest cells and delete those flagged `_deleted`.

        Centroids are not recomputed, so call `build` again once the index has grown severalfold.
        """
        changes = _as_items(changes)
        upserts = neighbors.assign_cells(
            changes.where(f"NOT {DELETED_COLUMN}"), self.centres.read()
        )
        self.members.merge(
            upserts.unionByName(changes.where(DELETED_COLUMN), allowMissingColumns=True)
        )
        self.by_filters.merge(changes)
        self.centres.record(self._state(properties))

    def follow(self, upstream: Table) -> None:
        """Sync with an upstream table of embedded documents, incrementally where possible."""
        synced_version = self.centres.version.properties.get(_UPSTREAM_VERSION_KEY)
        properties = {_UPSTREAM_VERSION_KEY: upstream.version.number}
        if synced_version == upstream.version.number:
            return
        changes = upstream.changes_since(synced_version) if synced_version else None
        if changes is None:
            self._build_from(
                _as_items(upstream.read()), neighbors.CELL_SIZE, properties
            )
        else:
            self.update(changes, properties)

    def search(
        self, requests: DataFrame, k: int = 10, probes: int = QUESTION_PROBES
    ) -> DataFrame:
        """Return the approximate top `k` documents per request, with exact scores.

        A request returns fewer than `k` rows only if fewer documents qualify.
        """
        version = self.centres.version
        centroids = self.centres.read(version)
        members, by_filters = (
            table.read(table.version_at(version.properties[table.name]))
            for table in (self.members, self.by_filters)
        )
        options = {"min_candidates": k * _CANDIDATES_PER_HIT, "by_filters": by_filters}
        queries = _as_queries(requests)
        hits = neighbors.probe_cells(
            queries, centroids, members, k, FILTERABLE_COLUMNS, probes, **options
        )
        return _as_results(hits)

    def _state(self, properties: Properties | None) -> Properties:
        versions = {
            table.name: table.version.number
            for table in (self.members, self.by_filters)
        }
        return {**(properties or {}), **versions}


def find_similar_documents(documents: DataFrame, k: int = 5) -> DataFrame:
    """Return each document's approximate `k` nearest neighbors, excluding itself."""
    vectors = documents.select("row_id", "embedding")
    queries = vectors.withColumnRenamed("row_id", "query_id")
    hits = neighbors.find_approximate_neighbors(queries, _as_items(vectors), k + 1)
    candidates = hits.where("query_id != item_id").withColumnRenamed(
        "position", "place"
    )
    nearest = top_k_per_group(candidates, ["query_id"], ["place"], k)
    return nearest.selectExpr(
        "query_id AS row_id", "position", "item_id AS neighbor_id", "score"
    )


def recall(retrieved: DataFrame, exact: DataFrame) -> DataFrame:
    """Compute per-request recall, counting `retrieved` hits that reach the lowest `exact` score."""
    thresholds = exact.groupBy("request_id").agg(
        expr("count(*) AS hits"), expr("min(score) AS bar")
    )
    return (
        thresholds.join(retrieved, "request_id", "left")
        .groupBy("request_id", "hits")
        .agg(expr("count_if(score >= bar - 1e-6) AS good_hits"))
        .selectExpr("*", "good_hits / hits AS recall")
    )
