"""Exact and approximate nearest neighbour search by cosine similarity.

Queries have `query_id` and `embedding`; items have `item_id` and `embedding`. Both also have the
columns listed in `filters` and `refusals`. `filters` are equality filters: a query's non-null
value must equal the item's. `refusals` are exclusion filters: the item's value must not be in the
query's array. A search returns `query_id`, `position`, `score` and all item columns except the
embedding, ranked by score rounded to six decimals and then by `item_id`. Similarities are
computed blockwise within a task, and only each block's top hits are emitted as rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import and_, or_

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from tramline.functions import vectors
from tramline.operators.joins import lookup_join, anti_join
from tramline.operators.ranking import (
    rounded_score_desc,
    first_per_group,
    top_k_per_group,
)
from tramline.operators.similarity import (
    SCORE_DECIMALS,
    iter_top_k_items,
    build_leader_tree,
    find_nearest_leaders,
    to_normalized_matrix,
)
from tramline.operators.sizing import estimate_task_count, get_shuffle_partitions
from tramline.sources.scratch import materialize

# Upper bound on broadcast queries, and on the average number of vectors per side of a block.
BLOCK_SIZE = 4096
# Max blocks of leaders per task; affordable as each vector is compared with only a few leader cells.
_LEADER_BLOCKS = 16
CELL_SIZE = 128
PROBES = 8


def find_exact_neighbors(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    filters: Sequence[str] = (),
    block_size: int = BLOCK_SIZE,
    refusals: Sequence[str] = (),
) -> DataFrame:
    """Return the exact top `k` items for each query.

    Up to `block_size` queries are broadcast, with their filters pushed down to the scan, so the
    items are not shuffled. Larger query sets are shuffled in blocks and cogrouped with the items
    that match their filters.
    """
    queries = queries.select("query_id", "embedding", *filters, *refusals)
    local_queries = _collect_if_small(queries, block_size)
    if local_queries is None:
        sides = _assign_cells_by_filter(queries, items, filters)
        return _rank_hits(_search_cells(*sides, k, filters, block_size, refusals), k)
    items = items.where(_build_scan_filter(local_queries, filters))
    broadcast_queries = items.sparkSession.sparkContext.broadcast(local_queries)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hits in iter_top_k_items(
                broadcast_queries.value, pa.table(batch), k, filters, refusals
            ):
                yield from hits.to_batches()

    return _rank_hits(
        items.mapInArrow(search_partition, _hit_schema(queries, items)), k
    )


def find_approximate_neighbors(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    filters: Sequence[str] = (),
    cell_size: int = CELL_SIZE,
    probes: int = PROBES,
    block_size: int = BLOCK_SIZE,
    level: int = 0,
    refusals: Sequence[str] = (),
) -> DataFrame:
    """Return the approximate top `k` items per query, in O(n log n) comparisons at any input size.

    Uses cluster pruning (Chierichetti et al., "Finding near neighbors through cluster pruning",
    2007), applied recursively to the leaders at the next `level` until all cells of a level are
    probed. Among duplicate vectors only the `k` lowest IDs can be returned, so only those are
    indexed. `block_size` affects partitioning but not the result.
    """
    dedup_keys = [xxhash64("embedding"), F.hash("embedding"), *filters, *refusals]
    items = materialize(
        top_k_per_group(items, dedup_keys, ["item_id"], k).drop("position")
    )
    leaders = materialize(sample_leaders(items, cell_size, level))
    options = {"probes": probes, "block_size": block_size, "level": level}
    members = materialize(assign_cells(items, leaders, **options))
    return probe_cells(
        queries, leaders, members, k, filters, refusals=refusals, **options
    )


def sample_leaders(
    items: DataFrame, cell_size: int = CELL_SIZE, level: int = 0
) -> DataFrame:
    """Sample about one in `cell_size` distinct vectors as leaders, using a per-level hash.

    Returns the columns `cell` and `embedding`.
    """
    cell_id = xxhash64("embedding", *[lit(0)] * level)
    hashed = items.select(cell_id.alias("cell"), "embedding")
    sampled = hashed.where(pmod("cell", lit(cell_size)) == 0)
    return first_per_group(sampled, ["cell"], ["embedding"])


def assign_cells(
    items: DataFrame,
    leaders: DataFrame,
    probes: int = PROBES,
    block_size: int = BLOCK_SIZE,
    level: int = 0,
) -> DataFrame:
    """Assign each item the `cell` of its nearest leader, or null if there are no leaders."""
    nearest = _with_nearest_cells(
        items, "item_id", leaders, 1, probes, block_size, level
    )
    return nearest.withColumn("cell", get("cells", 0)).drop("cells")


def compute_centroids(members: DataFrame) -> DataFrame:
    """Compute each cell's centroid (mean direction), which represents it better than its leader."""
    members = members.where("cell IS NOT NULL")
    if isinstance(members.schema["embedding"].dataType, StructType):
        components = (
            "inline(arrays_zip(embedding.indices, embedding.values)) AS (axis, value)"
        )
        return (
            members.selectExpr("cell", "embedding.size", components)
            .groupBy("cell", "size", "axis")
            .agg(expr("struct(axis, sum(value) AS value) AS part"))
            .groupBy("cell", "size")
            .agg(expr("sort_array(collect_list(part)) AS parts"))
            .selectExpr(
                "cell", "struct(size, parts.axis indices, parts.value values) embedding"
            )
        )
    unit_vector = array_to_vector(expr(vectors.l2_normalize("embedding")))
    centroids = members.groupBy("cell").agg(
        vector_to_array(Summarizer.mean(unit_vector))
    )
    return centroids.toDF("cell", "embedding").where(
        f"{vectors.length('embedding')} > 0"
    )


def probe_cells(
    queries: DataFrame,
    leaders: DataFrame,
    members: DataFrame,
    k: int,
    filters: Sequence[str] = (),
    probes: int = PROBES,
    min_candidates: int = 0,
    block_size: int = BLOCK_SIZE,
    level: int = 0,
    by_filters: DataFrame | None = None,
    refusals: Sequence[str] = (),
) -> DataFrame:
    """Search only the members of each query's nearest cells.

    A query with fewer than `k` or `min_candidates` matches in those cells, e.g. under a selective
    filter, falls back to exact search, so it never returns fewer rows than exact search would.
    If given, the fallback reads `by_filters`, a copy of the members sorted by the filter columns.
    """
    queries = queries.select("query_id", "embedding", *filters, *refusals)
    routed_queries = materialize(
        _with_nearest_cells(
            queries, "query_id", leaders, probes, probes, block_size, level
        )
    )
    query_cells = routed_queries.withColumn("cell", explode("cells")).drop("cells")
    num_candidates = max(k, min_candidates)
    probed_members = _prune_unvisited_cells(members, query_cells, block_size)
    candidates = _search_cells(
        query_cells, probed_members, num_candidates, filters, block_size, refusals
    )
    hits = materialize(_rank_hits(candidates, num_candidates))
    fallback_queries = anti_join(
        routed_queries, hits.where(col("position") == num_candidates), ["query_id"]
    )
    hits = hits.where(col("position") <= k)
    if fallback_queries.isEmpty():
        return hits
    items = members.drop("cell") if by_filters is None else by_filters
    exact_hits = find_exact_neighbors(
        fallback_queries, items, k, filters, block_size, refusals
    )
    return anti_join(hits, fallback_queries, ["query_id"]).unionByName(exact_hits)


def _collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect `df` as an Arrow table, or return None if it has more than `max_rows` rows."""
    head = df.limit(max_rows + 1).toArrow()
    return head if len(head) <= max_rows else None


def _build_scan_filter(queries: pa.Table, filters: Sequence[str]) -> Column:
    """Build a pushdown predicate with one OR clause per combination of active filters."""
    values_by_filter_set = defaultdict(lambda: defaultdict(set))
    for query in queries.select(["query_id", *filters]).to_pylist():
        filter_values = values_by_filter_set[
            active := tuple(name for name in filters if query[name] is not None)
        ]
        for name in active:
            filter_values[name].add(query[name])
    clauses = (
        reduce(
            and_,
            (col(name).isin(values) for name, values in filter_values.items()),
            lit(True),
        )
        for filter_values in values_by_filter_set.values()
    )
    return reduce(or_, clauses, lit(False))


def _assign_cells_by_filter(
    queries: DataFrame, items: DataFrame, filters: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Assign a cell per combination of filter values, replicating items per active filter set."""

    def hash_filter_values(mask: Sequence[bool]) -> Column:
        values = (
            col(name) if is_active else lit(None)
            for name, is_active in zip(filters, mask)
        )
        return xxhash64(
            lit(0), *(part for value in values for part in (value, value.isNull()))
        )

    filter_masks = (
        queries.select(*(isnotnull(name) for name in filters)).distinct().collect()
    )
    cells = explode(array_distinct(array(*map(hash_filter_values, filter_masks))))
    return queries.withColumn(
        "cell", hash_filter_values([True] * len(filters))
    ), items.withColumn("cell", cells)


def _prune_unvisited_cells(
    members: DataFrame, query_cells: DataFrame, max_cells: int
) -> DataFrame:
    """Skip the files of unprobed cells with an IN filter, if at most `max_cells` are probed."""
    cells = _collect_if_small(query_cells.select("cell").distinct(), max_cells)
    if cells is None:
        return members
    return members.where(
        f"cell IN ({', '.join(map(str, cells['cell'].to_pylist())) or 'NULL'})"
    )


def _with_nearest_cells(
    df: DataFrame,
    id_col: str,
    leaders: DataFrame,
    num_cells: int,
    probes: int,
    block_size: int,
    level: int,
) -> DataFrame:
    """Add `cells`, the cell IDs of each row's nearest leaders, found by hierarchical search.

    If the leaders are small enough to broadcast, the search runs map-side. Otherwise the rows are
    shuffled to the next level's cells for an equivalent distributed search.
    """
    local_leaders = _collect_if_small(leaders, _LEADER_BLOCKS * block_size)
    if local_leaders is None:
        queries = df.select(col(id_col).alias("query_id"), "embedding")
        items = leaders.withColumnRenamed("cell", "item_id")
        options = {"probes": probes, "block_size": block_size, "level": level + 1}
        hits = find_approximate_neighbors(queries, items, num_cells, **options)
        cells = hits.groupBy("query_id").agg(collect_list("item_id"))
        return df.join(cells.toDF(id_col, "cells"), id_col)
    if not len(local_leaders):
        return df.withColumn("cells", array().cast("array<bigint>"))
    levels = [
        table.sort_by("cell")
        for table in (local_leaders, *_build_upper_levels(leaders, probes, level))
    ]
    tree = build_leader_tree(
        [to_normalized_matrix(table["embedding"]) for table in levels], probes
    )
    broadcast_index = df.sparkSession.sparkContext.broadcast(
        (levels[0]["cell"].to_numpy(), tree)
    )

    def find_nearest_cells(batch: pa.Array) -> pa.Array:
        cell_ids, leader_tree = broadcast_index.value
        indices = find_nearest_leaders(
            to_normalized_matrix(batch), leader_tree, num_cells, probes
        )
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * indices.shape[1]
        return pa.ListArray.from_arrays(offsets, cell_ids[indices.ravel()])

    return df.withColumn(
        "cells", arrow_udf(find_nearest_cells, "array<bigint>")("embedding")
    )


def _build_upper_levels(leaders: DataFrame, probes: int, level: int) -> list[pa.Table]:
    """Recursively sample and collect the upper levels of a small set of leaders.

    Stops before the first level with at most `probes` cells, as all of them would be probed.
    """
    parent_leaders = sample_leaders(leaders, level=level + 1)
    table = parent_leaders.toArrow()
    return (
        [table, *_build_upper_levels(parent_leaders, probes, level + 1)]
        if len(table) > probes
        else []
    )


def _search_cells(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    filters: Sequence[str],
    block_size: int,
    refusals: Sequence[str],
) -> DataFrame:
    """Compare queries and items within each `cell`, splitting large cells into a grid of tasks."""
    cell_entries = queries.selectExpr("cell", "true AS asks").union(
        items.selectExpr("cell", "false")
    )
    oversized_cells = materialize(
        cell_entries.groupBy("cell")
        .agg(
            expr(f"int(ceil(count_if(asks) / {block_size})) AS query_blocks"),
            expr(f"int(ceil(count_if(NOT asks) / {block_size})) AS item_blocks"),
        )
        .where("query_blocks > 1 OR item_blocks > 1")
    )
    num_partitions = estimate_task_count(cell_entries)
    grid_keys = ("cell", "query_block", "item_block")

    def group_by_block(df: DataFrame, side: str, other_side: str) -> GroupedData:
        replicated = lookup_join(
            df, oversized_cells, ["cell"], [f"{side}_id"]
        ).selectExpr(
            *df.columns,
            f"pmod(hash({side}_id), greatest({side}_blocks, 1)) AS {side}_block",
            f"explode(sequence(0, greatest({other_side}_blocks, 1) - 1)) AS {other_side}_block",
        )
        if num_partitions > get_shuffle_partitions(df):
            replicated = replicated.repartition(num_partitions, *grid_keys)
        return replicated.groupBy(*grid_keys)

    schema = _hit_schema(queries, items.drop("cell"))
    item_cols = items.drop("cell").columns
    empty_hits = to_arrow_schema(schema).empty_table()

    def search_block(query_block: pa.Table, item_block: pa.Table) -> pa.Table:
        hits = list(
            iter_top_k_items(
                query_block, item_block.select(item_cols), k, filters, refusals
            )
        )
        return pa.concat_tables(hits or [empty_hits])

    grid = group_by_block(queries, "query", "item").cogroup(
        group_by_block(items, "item", "query")
    )
    return grid.applyInArrow(search_block, schema)


def _hit_schema(queries: DataFrame, items: DataFrame) -> StructType:
    input_fields = [*items.drop("embedding").schema, queries.schema["query_id"]]
    fields = [StructField(field.name, field.dataType) for field in input_fields]
    return StructType([*fields, StructField("score", DoubleType())])


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(
        hits, ["query_id"], [rounded_score_desc(SCORE_DECIMALS), "item_id"], k
    )
