"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations grows with the logarithm of a component's size rather than with its diameter.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wakeledger.operators.in_task import runs_in_task
from wakeledger.operators.skew import lookup_join
from wakeledger.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must have two non-null ``bigint`` columns. Root nodes have no row in the result.
    """
    pairs = edges.toDF("node", "root").filter("node <> root")
    links = materialize(
        pairs.mapInArrow(_contract_edges, "node bigint, root bigint").distinct()
    )
    while not _is_star_forest(links):
        links = materialize(_small_star(materialize(_large_star(links))))
    return links


@runs_in_task
def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract the edges of each batch with union-find, as a map-side combine."""
    for batch in batches:
        parents: dict[int, int] = {}
        for edge in zip(batch["node"].to_pylist(), batch["root"].to_pylist()):
            low, high = sorted(_find_root(parents, endpoint) for endpoint in edge)
            if low != high:
                parents[high] = low
        nodes = list(parents)
        roots = [_find_root(parents, node) for node in nodes]
        yield pa.record_batch({"node": nodes, "root": roots}, schema=batch.schema)


def _find_root(parents: dict[int, int], node: int) -> int:
    while node in parents:
        parent = parents[node]
        parents[node] = parents.get(parent, parent)
        node = parent
    return node


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood."""
    reversed_edges = edges.selectExpr("root AS node", "node AS larger")
    return (
        lookup_join(reversed_edges, _get_min_neighbours(edges), ["node"])
        .selectExpr("larger AS node", "coalesce(smallest, node) AS root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    return (
        lookup_join(edges, _get_min_neighbours(edges), ["node"])
        .selectExpr("if(root = smallest, node, root) AS node", "smallest AS root")
        .distinct()
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that links to a root has no other incoming or outgoing edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, is_leaf)")
    degrees = endpoints.groupBy("node").agg(
        expr("bool_or(is_leaf) AND count(*) > 1 AS unsettled")
    )
    return degrees.filter("unsettled").isEmpty()
