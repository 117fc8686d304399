"""Connected components for distributed edge tables and for small edge lists within a task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hintlens.functions.columns import alias_expressions
from hintlens.session import materialize, materialize_with_metrics

MAX_PASSES = 200


def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, identified by the minimum reachable ID.

    ``links`` is an edge list with two ID columns. Each iteration points a node at the parent of its
    smallest neighbour (pointer jumping) and moves its other edges to that neighbour, shortening
    every path by a constant factor. Adjacency lists are never collected, so components can be any size.
    """
    directed_edge_cols = alias_expressions(
        node="greatest(one, other)", target="least(one, other)"
    )
    links = materialize(
        links.toDF("one", "other").filter("one != other").select(*directed_edge_cols)
    )
    for _ in range(MAX_PASSES):
        parents = materialize(
            links.groupBy("node").agg(F.min("target").alias("parent"))
        )
        rewired_edges = links.join(parents, "node").filter("target != parent")
        rewired_edges = rewired_edges.select(
            *alias_expressions(node="target", target="parent", moved="true")
        )
        shortcut_edges = parents.join(
            parents.toDF("parent", "above"), "parent", "left"
        ).select(
            "node",
            *alias_expressions(
                target="coalesce(above, parent)", moved="above IS NOT NULL"
            ),
        )
        links, metrics = materialize_with_metrics(
            shortcut_edges.unionByName(rewired_edges.distinct()),
            moves="count_if(moved)",
        )
        if not metrics["moves"]:
            return parents.withColumnRenamed("parent", "component")
    raise RuntimeError(f"components did not settle in {MAX_PASSES} passes")


def local_components(n_nodes: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the minimum reachable index for each node, given the edges ``(one[i], other[i])``."""
    parents = np.arange(n_nodes)
    while len(one):
        np.minimum.at(parents, np.maximum(one, other), np.minimum(one, other))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        one, other = parents[one], parents[other]
        one, other = one[one != other], other[one != other]
    return parents
