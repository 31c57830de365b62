"""Connected components by alternating large-star and small-star contraction.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the length of the longest path, and the edge list never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolewatch.operators.keyed import join_skewed
from rolewatch.session import materialize


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's smallest neighbour, if it has a smaller one."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("high", "low")
    return join_skewed(edges, min_neighbours, ["low"], "left").select(
        "high", F.coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to the smallest of them."""
    node = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        join_skewed(edges, _smallest_neighbours(edges), ["high"])
        .select(node.alias("high"), F.col("smallest").alias("low"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return True if every node with an edge to a smaller node has degree 1."""
    return (
        edges.unpivot([], ["high", "low"], "side", "node")
        .groupBy("node")
        .agg(
            F.count("*").alias("degree"),
            F.bool_or(F.col("side") == "high").alias("points"),
        )
        .filter(F.col("points") & (F.col("degree") > 1))
        .isEmpty()
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each node in a two-column edge list with the smallest node in its connected component.

    Returns ``node`` and ``component``. The smallest node of each component is omitted, as it is its own label.
    """
    endpoint_cols = input_edges.columns
    edges = input_edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    edges = materialize(edges.filter(F.col("high") != F.col("low")).distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")
