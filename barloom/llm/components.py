"""Connected components of an edge list, computed by hooking and pointer jumping."""

from pyspark.sql import DataFrame

from barloom.functions.frames import aggregate, project
from barloom.llm.frames import materialize, with_group_aggregates
from barloom.operators.groups import salted_join


def connected_components(
    input_edges: DataFrame, num_files: int | None = None
) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node id in its connected component.

    Edges are given by the integer columns ``one`` and ``other``. Root nodes are omitted from the result. Each iteration
    redirects the edge to a node's smallest parent to its grandparent, and rewires its other edges to connect the
    parents. This halves path lengths, so the number of iterations is logarithmic in the component size. Every
    iteration is materialized to shared storage, with ``num_files`` as an optional file count hint. Salting keeps the
    edges of a high-degree node from ending up in a single task.
    """
    edges = materialize(_orient_edges(input_edges, "one", "other"), "links", num_files)
    while not _is_star_forest(edges):
        grandparents = aggregate(
            edges, ["node"], {"above": "min(parent)"}
        ).withColumnRenamed("node", "parent")
        with_min_parent = with_group_aggregates(
            edges, ["node"], "parent", {"lowest": ("min(parent)", "min")}
        )
        joined = salted_join(with_min_parent, grandparents, ["parent"], "node")
        edges = materialize(
            _orient_edges(
                joined, "IF(parent = lowest, node, lowest)", "coalesce(above, parent)"
            ),
            "links",
            num_files,
        )
    return edges.withColumnRenamed("parent", "root")


def _orient_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    endpoints = {"node": f"greatest({src}, {dst})", "parent": f"least({src}, {dst})"}
    return project(edges, [], endpoints).filter("node != parent").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node that has a parent appears in exactly one edge."""
    endpoints = edges.selectExpr("posexplode(array(node, parent)) AS (side, vertex)")
    return (
        aggregate(endpoints, ["vertex"], {"is_open": "min(side) = 0 AND count(*) > 1"})
        .filter("is_open")
        .isEmpty()
    )
