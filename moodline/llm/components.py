"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step computes a per-node minimum with map-side aggregation, then runs a join that Spark splits on high-degree
nodes. No task collects a node's neighbours, and the number of steps is logarithmic in the component size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.llm.batches import skew_join_aggregate
from moodline.sources.scratch import stage


def _neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return the minimum of each node and its neighbours, and whether the node is already a star centre or leaf."""
    adjacency = edges.selectExpr(
        "inline(array(struct(high AS node, low AS other), struct(low AS node, high AS other)))"
    )
    return adjacency.groupBy("node").agg(
        F.expr("least(node, min(other)) AS root"),
        F.expr("min(other) > node OR count(*) = 1 AS in_star"),
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for each node connected to another, where ``root`` is the smallest node in its component.

    ``input_edges`` has two columns of the same type. Duplicate edges, self-loops and edges with a null endpoint are
    ignored.
    """
    pairs = input_edges.toDF("one", "other").filter("one != other")
    edges = stage(
        pairs.selectExpr(
            "greatest(one, other) AS high", "least(one, other) AS low"
        ).distinct(),
        "edges",
    )
    while True:
        nodes = stage(_neighbourhoods(edges), "nodes")
        if nodes.filter("NOT in_star").isEmpty():
            return nodes.select("node", "root")
        large_star = edges.join(nodes, F.col("low") == F.col("node")).select(
            "high", F.col("root").alias("low")
        )
        roots = large_star.groupBy("high").agg(F.min("low").alias("root"))
        small_star = skew_join_aggregate(large_star, roots, "high").selectExpr(
            "if(low = root, high, low) AS high", "root AS low"
        )
        edges = stage(small_star.distinct(), "edges")
