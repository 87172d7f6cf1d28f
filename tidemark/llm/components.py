"""Connected components of a graph of any size, by alternating large-star and small-star steps.

Both steps rewire edges towards smaller nodes while preserving connectivity, until every component
is a star centred on its smallest node (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014). The edges of a high-degree node are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.skew import with_group_aggregates
from tidemark.sources.parquet import stage


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``edges_df`` has the columns ``node`` and ``neighbour``. Roots have no row of their own.
    """
    endpoints = F.greatest("node", "neighbour"), F.least("node", "neighbour")
    oriented_df = edges_df.select(*endpoints).toDF("node", "neighbour")
    edges_df = stage(oriented_df.where(F.col("node") != F.col("neighbour")).distinct())
    while not _is_star_forest(edges_df):
        edges_df = stage(_small_star(stage(_large_star(edges_df))))
    return edges_df.withColumnRenamed("neighbour", "root")


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    both_directions = F.stack(F.lit(2), "node", "neighbour", "neighbour", "node")
    return edges_df.select(both_directions.alias("node", "neighbour"))


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    min_neighbour = F.min(F.least("node", "neighbour")).alias("smallest")
    return with_group_aggregates(
        edges_df, ["node"], [min_neighbour], salt_by=["neighbour"]
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours_df = _with_min_neighbour(_symmetrize_edges(edges_df)).where(
        F.col("neighbour") > F.col("node")
    )
    return larger_neighbours_df.select("neighbour", "smallest").toDF(
        "node", "neighbour"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("neighbour") == F.col("smallest"), F.col("node"))
    rewired_df = _with_min_neighbour(edges_df).select(
        source_node.otherwise(F.col("neighbour")), "smallest"
    )
    return rewired_df.toDF("node", "neighbour").distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has no other edge."""
    by_node = _symmetrize_edges(edges_df).groupBy("node")
    degrees_df = by_node.agg(
        F.count("*").alias("links"), F.min("neighbour").alias("smallest")
    )
    return (
        degrees_df.where(
            (F.col("links") > 1) & (F.col("smallest") < F.col("node"))
        ).count()
        == 0
    )
