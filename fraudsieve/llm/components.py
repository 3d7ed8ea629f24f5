"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fraudsieve.frames import NARROW_ROW_BYTES, broadcast_if_small, join_on_groups
from fraudsieve.storage.scratch import stage, staged_result

# Each iteration writes two tables. Scaling tasks with the edge count avoids thousands of tiny files on small graphs.
_EDGES_PER_TASK = 500_000


@staged_result
def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component, given bigint edges (``a``, ``b``).

    Root nodes have no row of their own. The edge count never grows, long paths halve with each iteration, and no
    node's adjacency list is ever collected in one place.
    """
    edges = stage(
        links.filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while True:
        n_edges = edges.count()
        n_tasks = max(ceil(n_edges / _EDGES_PER_TASK), 1)
        symmetric_edges = edges.selectExpr(
            "stack(2, high, low, low, high) AS (node, other)"
        )
        nodes = symmetric_edges.groupBy("node").agg(
            F.min("other").alias("lowest"), expr("count(*) AS degree")
        )
        # At convergence every component is a star, so any node with a smaller neighbour has degree 1.
        unconverged = nodes.filter("lowest < node AND degree > 1").selectExpr(
            "node AS low", "lowest"
        )
        unconverged = stage(unconverged.coalesce(n_tasks))
        if not (n_unconverged := unconverged.count()):
            return edges.selectExpr("high AS node", "low AS root")
        edges = _small_star(
            _large_star(edges, unconverged, n_unconverged), n_edges, n_tasks
        )


def _large_star(
    edges: DataFrame, unconverged: DataFrame, n_unconverged: int
) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    joined = join_on_groups(
        edges,
        broadcast_if_small(unconverged, n_unconverged * NARROW_ROW_BYTES),
        ["low"],
        "left",
    )
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


@staged_result
def _small_star(edges: DataFrame, n_edges: int, n_tasks: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    joined = join_on_groups(
        edges, broadcast_if_small(min_neighbors, n_edges * NARROW_ROW_BYTES), ["high"]
    )
    return (
        joined.selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")
        .distinct()
        .coalesce(n_tasks)
    )
