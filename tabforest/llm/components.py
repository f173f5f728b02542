"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforest.operators.joins import skew_safe_join
from tabforest.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given ``(node, other)`` edges, map each ``node`` to ``root``, its component's minimum id.

    The iteration count grows logarithmically with component size, even for a path graph. A node's
    neighbours are only aggregated, never collected into a list, and every step is materialized.
    """
    node = F.col("node")
    neighbour = F.col("other")
    min_node = F.col("least")
    edges = edges.select(
        F.greatest(node, neighbour).alias("node"),
        F.least(node, neighbour).alias("other"),
    )
    edges = materialize(edges.filter(node > neighbour).distinct())
    while True:
        symmetric_edges = edges.union(edges.select(neighbour, node))
        node_stats_df = materialize(
            symmetric_edges.groupBy(node).agg(
                F.least(node, F.min(neighbour)).alias("least"),
                F.count("*").alias("degree"),
            )
        )
        # Converged to a star forest once every node with a smaller neighbour has degree 1.
        if node_stats_df.filter((min_node < node) & (F.col("degree") > 1)).isEmpty():
            return node_stats_df.select(node, min_node.alias("root"))

        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
        reversed_edges = edges.select(neighbour.alias("node"), node.alias("other"))
        joined_df = skew_safe_join(reversed_edges, node_stats_df, "node", "degree")
        edges = materialize(
            joined_df.select(
                neighbour.alias("node"), min_node.alias("other")
            ).distinct()
        )

        # Small-star: connect each node and its smaller neighbours to the minimum among them.
        node_stats_df = edges.groupBy(node).agg(
            F.min(neighbour).alias("least"), F.count("*").alias("degree")
        )
        joined_df = skew_safe_join(edges, materialize(node_stats_df), "node", "degree")
        source_node = F.when(neighbour == min_node, node).otherwise(neighbour)
        edges = materialize(
            joined_df.select(
                source_node.alias("node"), min_node.alias("other")
            ).distinct()
        )
