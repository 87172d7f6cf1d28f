"""Maximum spanning forest and connected components of a correlation graph.

Uses Borůvka's algorithm: in each round, every component selects its strongest edge to another
component, and the two merge. The number of components at least halves per round. Edges are totally
ordered, by correlation and then by ticker, so the forest is unique.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.series import stack
from tidemark.operators.skew import join_salted
from tidemark.runtime import materialize

# Rounds are distributed until at most this many edges remain; a single task then runs the rest.
EDGES_PER_TASK = 1_000_000

_EDGE_COLUMNS = ("ticker_a", "ticker_b", "correlation")
_MERGE_SCHEMA = (
    "node string, root string, ticker_a string, ticker_b string, correlation double"
)


def maximum_spanning_forest(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the ``edges`` whose endpoints are not connected by any path of stronger edges."""
    return stack(_run_merge_rounds(edges, edges_per_task)).select(*_EDGE_COLUMNS)


def find_component_roots(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ticker in ``edges`` to the ``root`` of its connected component, omitting roots."""
    *earlier_rounds, last_round = _run_merge_rounds(edges, edges_per_task)
    roots = last_round.select("node", "root")
    for merges in reversed(earlier_rounds):
        roots = materialize(
            _follow(merges.select("node", "root"), roots).unionByName(roots)
        )
    return roots.withColumnRenamed("node", "ticker")


def boruvka_forest(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run Borůvka's algorithm in memory on edges between integer nodes, sorted strongest first.

    Returns each node's root and the index of the edge through which it merged (-1 for a root).
    """
    node_ids = np.arange(num_nodes)
    root = node_ids
    merge_edge = np.full(num_nodes, -1)
    edge_ids = np.arange(len(src))
    while len(edge_ids):
        strongest = np.full(num_nodes, len(edge_ids))
        for endpoints in (src, dst):
            np.minimum.at(strongest, endpoints, np.arange(len(edge_ids)))
        active_nodes = np.flatnonzero(strongest < len(edge_ids))
        parent = node_ids.copy()
        parent[active_nodes] = (
            src[strongest[active_nodes]] + dst[strongest[active_nodes]] - active_nodes
        )
        parent = np.where(
            (parent[parent] == node_ids) & (node_ids < parent), node_ids, parent
        )
        is_merged = parent != node_ids
        merge_edge[is_merged] = edge_ids[strongest[is_merged]]
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        root = parent[root]
        src = parent[src]
        dst = parent[dst]
        is_cross_edge = src != dst
        edge_ids = edge_ids[is_cross_edge]
        src = src[is_cross_edge]
        dst = dst[is_cross_edge]
    return root, merge_edge


def _run_merge_rounds(edges: DataFrame, edges_per_task: int) -> list[DataFrame]:
    """Return each round's merges: the component (``node``), its new ``root`` and the edge used."""
    endpoints = {"first": F.col("ticker_a"), "second": F.col("ticker_b")}
    remaining = materialize(edges.select(*_EDGE_COLUMNS).withColumns(endpoints))
    rounds = []
    while remaining.count() > edges_per_task:
        rounds.append(_merge_distributed(remaining))
        remaining = materialize(_contract_edges(remaining, rounds[-1]))
    return [*rounds, remaining.coalesce(1).mapInArrow(_merge_in_task, _MERGE_SCHEMA)]


def _strongest_edges(
    edges: DataFrame, group_cols: list[str], *extra_cols: str
) -> DataFrame:
    edge = F.struct(
        (-F.col("correlation")).alias("weakness"), *_EDGE_COLUMNS, *extra_cols
    )
    return (
        edges.groupBy(*group_cols)
        .agg(F.min(edge).alias("link"))
        .select(*group_cols, "link.*")
        .drop("weakness")
    )


def _merge_distributed(edges: DataFrame) -> DataFrame:
    both_directions = F.stack(F.lit(2), "first", "second", "second", "first").alias(
        "node", "root"
    )
    selected_edges = _strongest_edges(
        edges.select(*_EDGE_COLUMNS, both_directions), ["node"], "root"
    )
    # If two components select the same edge, only the one that sorts last merges into the other.
    deduplicated = selected_edges.groupBy(*_EDGE_COLUMNS).agg(
        F.max(F.struct("node", "root")).alias("merger")
    )
    merges = materialize(deduplicated.select("merger.*", *_EDGE_COLUMNS))
    while not merges.select("root").intersect(merges.select("node")).isEmpty():
        merges = materialize(_follow(merges, merges))
    return merges


def _follow(df: DataFrame, merges: DataFrame, column: str = "root") -> DataFrame:
    """Replace the component in ``column`` with the one it merged into, if any."""
    targets = merges.select(F.col("node").alias(column), F.col("root").alias("target"))
    joined = join_salted(df, targets, [column], salt_by=df.columns)
    return joined.withColumn(column, F.coalesce("target", column)).select(*df.columns)


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    """Apply ``merges`` and keep the strongest edge between each pair of remaining components."""
    relabeled = _follow(materialize(_follow(edges, merges, "first")), merges, "second")
    endpoints = {
        "first": F.least("first", "second"),
        "second": F.greatest("first", "second"),
    }
    cross_edges = relabeled.where(F.col("first") != F.col("second")).withColumns(
        endpoints
    )
    return _strongest_edges(cross_edges, ["first", "second"])


def _merge_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    sort_keys = [
        ("correlation", "descending"),
        ("ticker_a", "ascending"),
        ("ticker_b", "ascending"),
    ]
    edges = pa.Table.from_batches(batches).sort_by(sort_keys)
    components = pc.unique(
        pa.chunked_array(edges["first"].chunks + edges["second"].chunks)
    )
    src, dst = (
        pc.index_in(edges[endpoint], components).to_numpy()
        for endpoint in ("first", "second")
    )
    root, merge_edge = boruvka_forest(src, dst, len(components))
    merged_nodes = np.flatnonzero(merge_edge >= 0)
    forest_edges = {
        name: edges[name].take(merge_edge[merged_nodes]) for name in _EDGE_COLUMNS
    }
    merges = {
        "node": components.take(merged_nodes),
        "root": components.take(root[merged_nodes]),
    } | forest_edges
    yield from pa.table(merges).to_batches()
