"""Connected components and transitive closure of a hierarchy, each in a logarithmic number of iterations."""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from chartloom.functions.sql import cols
from chartloom.operators.joins import broadcast_if_few, lookup_join
from chartloom.sources.scratch import materialize

_Edges = Iterable[tuple]


def connected_components(edges: DataFrame, edges_per_task: int = 200_000) -> DataFrame:
    """Label each node with the minimum id in its connected component. `edges` has two id columns.

    Returns `node` and `root` for every non-root node. Alternates large-star and small-star steps
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The small-star step runs union-find on
    chunks of about `edges_per_task` edges, which contracts far more than one node's edges and never adds an edge.
    It first runs before any shuffle, so a high-degree node sends its task one edge per chunk, not one per neighbour.
    """
    links = materialize(edges.toDF("node", "root").where("node != root"))
    n_tasks = max(math.ceil(links.count() / edges_per_task), 1)

    def run_small_star(
        df: DataFrame, chunker: Callable[[_Edges, int], Iterable[_Edges]]
    ) -> DataFrame:
        contract = partial(
            _contract_local_components,
            schema=to_arrow_schema(df.schema),
            shares=chunker,
            at_once=edges_per_task,
        )
        return materialize(df.mapInArrow(contract, df.schema))

    links = run_small_star(links.coalesce(n_tasks), batched)
    # A graph that fits in a single chunk has already converged.
    while (
        n_tasks > 1 and not (junctions := materialize(_find_junctions(links))).isEmpty()
    ):
        by_node = (
            _large_star(links, junctions)
            .repartition(n_tasks, "node")
            .sortWithinPartitions("node")
        )
        links = run_small_star(by_node, _chunk_edges_by_node)
    return links


def _find_junctions(links: DataFrame) -> DataFrame:
    """Return junctions (nodes with an outgoing edge and degree > 1) as `root`, and their minimum neighbour as `beyond`.

    Edges always point to a smaller id, so a graph without junctions is a set of stars. Most nodes are never junctions.
    """
    endpoints = "inline(array(struct(node AS id, root AS onward), struct(root AS id, NULL AS onward)))"
    degrees = (
        links.selectExpr(endpoints)
        .groupBy("id")
        .agg(*cols(beyond="min(onward)", degree="count(*)"))
    )
    return degrees.where("beyond IS NOT NULL AND degree > 1").selectExpr(
        "id AS root", "beyond"
    )


def _large_star(links: DataFrame, junctions: DataFrame) -> DataFrame:
    """Redirect each edge that points to a junction to that junction's minimum neighbour."""
    return lookup_join(links, broadcast_if_few(junctions), ["root"]).selectExpr(
        "node", "coalesce(beyond, root) AS root"
    )


def _chunk_edges_by_node(links: _Edges, at_once: int) -> Iterator[_Edges]:
    """Split sorted edges into chunks, keeping all edges of a node in the same chunk."""
    chunk = []
    for _, node_edges in groupby(links, itemgetter(0)):
        chunk += node_edges
        if len(chunk) >= at_once:
            yield chunk
            chunk = []
    yield chunk


def _contract_local_components(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema, shares: Callable, at_once: int
) -> Iterator[pa.RecordBatch]:
    """Run union-find on each chunk of edges and link every non-root node to its local component's minimum id."""
    parent = {}

    def find(node):
        while parent.setdefault(node, node) != node:
            parent[node] = node = parent[parent[node]]
        return node

    edges = (
        edge
        for batch in batches
        for edge in zip(*(column.to_pylist() for column in batch.columns))
    )
    for chunk in shares(edges, at_once):
        parent.clear()
        for edge in chunk:
            min_root, max_root = sorted(map(find, edge))
            parent[max_root] = min_root
        nodes = [node for node in parent if parent[node] != node]
        yield pa.record_batch([nodes, [find(node) for node in nodes]], schema=schema)


def ancestors(parents: DataFrame) -> DataFrame:
    """Return the transitive closure of a (node, parent) table, with one row per `node` and `ancestor`.

    Each node is its own ancestor. A path ends at a parent with no row of its own, and cycles are
    traversed once. Uses pointer jumping, so each iteration doubles the path length.
    """
    paths = parents.toDF("node", "parent").selectExpr(
        "node",
        "array_distinct(array_compact(array(node, parent))) AS chain",
        "nullif(parent, node) AS tip",
    )
    while not paths.where("tip IS NOT NULL").isEmpty():
        extensions = paths.selectExpr(
            "node AS tip", "chain AS onward", "tip AS onward_tip"
        )
        paths = materialize(
            paths.join(extensions, "tip", "left").selectExpr(
                "node",
                "coalesce(array_union(chain, onward), chain) AS chain",
                "IF(array_contains(chain, onward_tip), NULL, onward_tip) AS tip",
            )
        )
    return paths.selectExpr("node", "explode(chain) AS ancestor")
