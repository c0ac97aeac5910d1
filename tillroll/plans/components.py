"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the length of the longest path. Each step is a per-node minimum and a
join, so the neighbours of a high-degree node are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.joins import join_groups
from tillroll.workspace import materialize


def find_connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its component.

    ``links`` is a two-column undirected edge list. Root nodes have no output row of their own.
    """
    endpoint_cols = links.columns
    edges = materialize(
        links.select(
            F.greatest(*endpoint_cols).alias("high"),
            F.least(*endpoint_cols).alias("low"),
        )
        .filter(F.col("high") != F.col("low"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return (
        join_groups(edges, min_neighbours, ["low"], "left")
        .select("high", F.coalesce("least", "low").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        join_groups(edges, _min_neighbours(edges), ["high"])
        .select(new_high.alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    return (
        endpoints.groupBy("node")
        .agg(
            F.count("*").alias("degree"),
            F.bool_or(F.col("end") == "high").alias("has_lesser"),
        )
        .filter(F.col("has_lesser") & (F.col("degree") > 1))
        .isEmpty()
    )
