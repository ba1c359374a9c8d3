"""Graph operators on edge lists with numeric node IDs, robust to skew from high-degree nodes."""

from __future__ import annotations

import copy
import math
import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, expr, inline, struct

from tramline.operators.joins import HotKeys, lookup_join
from tramline.sources.buckets import write_buckets
from tramline.sources.scratch import materialize, new_scratch_path

_MAX_BUFFERED_EDGES = 1_000_000
_STAR_SCHEMA = "node bigint, parent bigint, has_child boolean"
_MIN_EDGES_PER_TASK = 10_000
_EDGES_PER_TILE = 1_000_000
_EDGES_PER_BLOCK = 200_000
_MESSAGE_SCHEMA = (
    "block int, tile int, is_source boolean, nodes array<bigint>, values array<double>"
)

# The output of one `EdgeGrid` step for one node block, keyed by column name.
NodeState = dict[str, np.ndarray]


class Edges:
    """An edge list with `source` and `target` columns, for repeated joins with node values."""

    def __init__(self, df: DataFrame) -> None:
        self.rows = df
        self._hot = {
            endpoint: HotKeys(df, [endpoint]) for endpoint in ("source", "target")
        }

    def where(self, condition: str) -> Edges:
        """Filter the edges, reusing the hot keys of the full edge list."""
        filtered = copy.copy(self)
        filtered.rows = self.rows.where(condition)
        return filtered

    def with_ends(self, nodes: DataFrame, value: str) -> DataFrame:
        """Join column `value` from `nodes` (keyed by `node`) as `at_source` and `at_target`."""
        df = self.rows
        for endpoint, opposite in (("source", "target"), ("target", "source")):
            node_values = nodes.selectExpr(
                f"node AS {endpoint}", f"{value} AS at_{endpoint}"
            )
            df = lookup_join(
                df, node_values, [endpoint], [opposite], hot_keys=self._hot[endpoint]
            )
        return df


class EdgeGrid:
    """A 2D-partitioned edge list (`source`, `target`, `weight`) for iterative aggregation.

    Nodes are hash-partitioned into blocks, each stored as one row of arrays. Edges are partitioned
    once into a square grid of tiles by their endpoints' blocks, which spreads a high-degree node
    over one grid row and column. A step never shuffles edges or previous results: it only sends
    node values to the tiles that need them and partial sums back to the blocks.
    """

    def __init__(self, edges: DataFrame) -> None:
        num_edges = max(1, edges.count())
        parallelism = min(
            edges.sparkSession.sparkContext.defaultParallelism,
            num_edges / _MIN_EDGES_PER_TASK,
        )
        grid_size = math.ceil(math.sqrt(max(parallelism, num_edges / _EDGES_PER_TILE)))
        self._count = grid_size * math.ceil(num_edges / grid_size / _EDGES_PER_BLOCK)
        tile_expr = f"pmod(hash(source), {grid_size}) * {grid_size} + pmod(hash(target), {grid_size}) AS tile"
        self._tiles = _stored(
            edges.selectExpr("source", "target", "weight", tile_expr),
            "tile",
            grid_size**2,
        )
        blocks = (
            self._tiles.selectExpr("tile", "stack(2, source, true, target, false)")
            .toDF("tile", "node", "is_source")
            .groupBy(
                "tile", "is_source", expr(f"pmod(hash(node), {self._count}) AS block")
            )
            .agg(expr("sort_array(collect_set(node)) AS nodes"))
            .groupBy("block")
            .agg(expr("collect_list(struct(tile, is_source, nodes)) AS routes"))
            .selectExpr(
                "*", "sort_array(array_distinct(flatten(routes.nodes))) AS nodes"
            )
        )
        self._blocks = _stored(blocks, "block", self._count)

    def step(
        self,
        previous_states: Sequence[DataFrame],
        value: Callable[[list[NodeState]], np.ndarray | float],
        terms: Callable[[np.ndarray, np.ndarray, np.ndarray], Sequence[np.ndarray]],
        update: Callable[
            [list[NodeState], np.ndarray, np.ndarray], Sequence[np.ndarray]
        ],
        columns: Sequence[str],
    ) -> DataFrame:
        """Run one message-passing step and store a row per block, with `columns` as double arrays.

        `previous_states` holds the results of earlier steps. `value(states)` returns the value of
        each node in a block, and `terms(weight, at_source, at_target)` returns the per-edge terms
        to sum. `update(states, as_source, as_target)` builds the output arrays from each term's
        sums over every node's outgoing and incoming edges.
        """
        state_cols = [f"state_{i}" for i in range(len(previous_states))]
        blocks = self._blocks
        for name, state in zip(state_cols, previous_states):
            packed = state.select(
                "block", struct(*state.drop("block").columns).alias(name)
            )
            blocks = blocks.join(packed.hint("shuffle_hash"), "block")

        def unpack_states(block: pa.Table | pa.RecordBatch) -> list[NodeState]:
            return [
                {key: _flatten_to_numpy(array) for key, array in block[name][0].items()}
                for name in state_cols
            ]

        def send_messages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (
                batch.slice(i, 1) for batch in batches for i in range(len(batch))
            ):
                nodes = _flatten_to_numpy(block["nodes"][0])
                values = np.broadcast_to(value(unpack_states(block)), nodes.shape)
                routes = pa.Table.from_struct_array(block["routes"][0].values)
                routes = routes.add_column(
                    0, "block", pa.repeat(block["block"][0], len(routes))
                )
                route_values = [
                    values[np.searchsorted(nodes, _flatten_to_numpy(ids))]
                    for ids in routes["nodes"]
                ]
                yield from _with_values(routes, route_values).to_batches()

        def aggregate_tile(edges: pa.Table, messages: pa.Table) -> pa.Table:
            return _sum_in_tile(edges, messages, terms)

        def update_block(block: pa.Table, messages: pa.Table) -> pa.Table:
            arrays = update(
                unpack_states(block),
                *_sum_in_block(_flatten_to_numpy(block["nodes"][0]), messages),
            )
            list_arrays = [
                pa.array([array], pa.list_(pa.float64())) for array in arrays
            ]
            return pa.table([block["block"], *list_arrays], ["block", *columns])

        tile_messages = blocks.mapInArrow(send_messages, _MESSAGE_SCHEMA).groupBy(
            "tile"
        )
        partial_sums = (
            self._tiles.groupBy("tile")
            .cogroup(tile_messages)
            .applyInArrow(aggregate_tile, _MESSAGE_SCHEMA)
        )
        cogrouped = (
            blocks.drop("routes")
            .groupBy("block")
            .cogroup(partial_sums.groupBy("block"))
        )
        schema = ", ".join(
            ["block int", *(f"{name} array<double>" for name in columns)]
        )
        return _stored(
            cogrouped.applyInArrow(update_block, schema), "block", self._count
        )

    def per_node(self, *results: DataFrame) -> DataFrame:
        """Explode step results into one row per `node`. Each array must hold one value per node."""
        blocks = self._blocks.selectExpr("block", "nodes AS node")
        for result in results:
            blocks = blocks.join(result.hint("shuffle_hash"), "block")
        return blocks.select(inline(arrays_zip(*blocks.drop("block").columns)))


def _stored(df: DataFrame, key: str, buckets: int) -> DataFrame:
    return write_buckets(
        df, new_scratch_path(df.sparkSession, "grid"), [key], buckets, [key]
    )


def _flatten_to_numpy(values: pa.ListScalar) -> np.ndarray:
    return values.values.to_numpy()


def _with_values(routes: pa.Table, values: Sequence[np.ndarray]) -> pa.Table:
    return routes.append_column("values", pa.array(values, pa.list_(pa.float64())))


def _sum_in_tile(edges: pa.Table, messages: pa.Table, terms: Callable) -> pa.Table:
    """Replace each node's value in `messages` with its per-term sums over the tile's edges."""
    sides, endpoint_values = [], []
    for endpoint in ("source", "target"):
        side_messages = messages.filter(
            messages["is_source"].to_numpy() == (endpoint == "source")
        )
        nodes, values = (
            side_messages[name].combine_chunks().flatten()
            for name in ("nodes", "values")
        )
        node_indices = pc.index_in(edges[endpoint], nodes).to_numpy()
        sides.append((side_messages.drop_columns("values"), node_indices))
        endpoint_values.append(values.to_numpy()[node_indices])
    edge_terms = terms(edges["weight"].to_numpy(), *endpoint_values)
    results = []
    for side_messages, node_indices in sides:
        sums = np.column_stack([np.bincount(node_indices, term) for term in edge_terms])
        offsets = np.cumsum(pc.list_value_length(side_messages["nodes"]).to_numpy())[
            :-1
        ]
        results.append(
            _with_values(
                side_messages, [chunk.ravel() for chunk in np.split(sums, offsets)]
            )
        )
    return pa.concat_tables(results)


def _sum_in_block(nodes: np.ndarray, messages: pa.Table) -> np.ndarray:
    """Merge the tiles' partial sums into an array indexed by (endpoint, term, node)."""
    num_terms = len(messages["values"][0]) // len(messages["nodes"][0])
    sums = np.zeros((2, num_terms, len(nodes)))
    for is_source, ids, values in zip(
        *messages.select(["is_source", "nodes", "values"]).columns
    ):
        side_sums = sums[0 if is_source.as_py() else 1]
        side_sums[:, np.searchsorted(nodes, _flatten_to_numpy(ids))] += (
            _flatten_to_numpy(values).reshape(-1, num_terms).T
        )
    return sums


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every `node` in `edges` with its `component`, the smallest node ID it is connected to.

    In each iteration, tasks contract their local edges so that each node points to the smallest
    node connected to it. A join then repoints every link to its grandparent (pointer jumping).
    This roughly halves the longest path and repeats until every component is a star. Each task
    emits at most one link for a high-degree node and the join is salted, so that node's
    neighbours are never collected in a single partition.
    """
    links = edges.selectExpr("bigint(source) AS node", "bigint(target) AS parent")
    while True:
        links = materialize(links.mapInArrow(_contract_edges, _STAR_SCHEMA))
        nodes = materialize(_aggregate_node_links(links))
        if nodes.where("has_two_parents OR is_inner").isEmpty():
            return nodes.select("node", "component")
        inner_nodes = nodes.where("is_inner").selectExpr("node AS parent", "component")
        links = (
            lookup_join(links.where("NOT has_child"), inner_nodes, ["parent"], ["node"])
            .selectExpr("node", "coalesce(component, parent) AS parent")
            .repartition("node")
            .sortWithinPartitions("node")
        )


def find_local_components(
    sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an in-memory edge list's distinct nodes and the smallest node connected to each."""
    nodes, endpoints = np.unique(
        np.concatenate([sources, targets]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parent]


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def contract_to_stars(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(buffer).columns
        )
        nodes, parents = find_local_components(*endpoints)
        has_child = np.isin(nodes, parents[parents < nodes])
        return pa.record_batch(
            {"node": nodes, "parent": parents, "has_child": has_child}
        )

    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        if sum(map(len, buffer)) >= _MAX_BUFFERED_EDGES:
            yield contract_to_stars(buffer)
            # Carry over the last link so a node spanning two buffers still has its parents merged.
            buffer = [buffer[-1][-1:]]
        buffer.append(batch)
    if buffer:
        yield contract_to_stars(buffer)


def _aggregate_node_links(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(
        expr("min(parent) AS component"),
        expr("min(parent) < max(if(parent < node, parent, NULL)) AS has_two_parents"),
        expr("any(has_child) AND min(parent) < node AS is_inner"),
    )


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
