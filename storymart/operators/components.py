"""Connected components by hooking and contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from storymart.operators.forest import resolve_hierarchy
from storymart.runtime import materialize_with_metrics, union_all


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of the undirected graph with edges (`a`, `b`).

    Returns `id` and `component_id`, the minimum id in the component. The node with that minimum id is omitted.

    Each iteration hooks every node to its minimum neighbour, if that neighbour has a smaller id, and contracts each
    resulting tree to its root. The number of nodes that still have an edge at least halves every two iterations,
    regardless of graph diameter.
    """
    root_mappings = []
    while True:
        canonical_edges = (
            edges.filter("a != b")
            .selectExpr("least(a, b) AS low", "greatest(a, b) AS high")
            .distinct()
        )
        edges, metrics = materialize_with_metrics(canonical_edges, as_table=True)
        if not metrics["n_rows"]:
            break
        endpoints = edges.selectExpr(
            "stack(2, high, low, low, NULL) AS (id, parent_id)"
        )
        roots = resolve_hierarchy(
            endpoints.groupBy("id").agg(expr("min(parent_id) AS parent_id"))
        )
        root_mappings.append(
            roots.filter("id != root_id").selectExpr("id", "root_id AS component_id")
        )
        edges = edges.join(roots.selectExpr("id AS low", "root_id AS a"), "low").join(
            roots.selectExpr("id AS high", "root_id AS b"), "high"
        )

    if not root_mappings:
        return edges.selectExpr("high AS id", "low AS component_id")
    # Each node is merged into a root only once, but that root may be merged in a later iteration.
    # Resolve the mappings in reverse order, starting with the later, smaller ones.
    labels = root_mappings.pop()
    for mapping in reversed(root_mappings):
        final_ids = labels.selectExpr("id AS component_id", "component_id AS final_id")
        resolved = mapping.join(final_ids, "component_id", "left")
        labels = union_all(
            [
                resolved.selectExpr(
                    "id", "coalesce(final_id, component_id) AS component_id"
                ),
                labels,
            ]
        )
        labels, _ = materialize_with_metrics(labels, as_table=True)
    return labels
