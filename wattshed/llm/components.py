"""Connected components using the alternating large-star/small-star algorithm.

Based on Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and Beyond"
(2014). Each node's minimum neighbour is computed with partial aggregation and joined back with a salted join, so
no single task holds all of a node's edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.llm.shuffles import salted_join, materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, its component's minimum ID. Root nodes are omitted."""
    id_columns = pairs_df.columns
    edges_df = pairs_df.select(
        F.greatest(*id_columns).alias("node"), F.least(*id_columns).alias("root")
    )
    edges_df = materialize(
        edges_df.filter(F.col("node") != F.col("root")).distinct(), "links"
    )
    while not _is_star_forest(edges_df):
        edges_df = materialize(_large_star(_small_star(edges_df)), "links")
    return edges_df


def merge_components(components_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Update the components with new edges between their roots or previously unconnected IDs."""
    root_mapping_df = connected_components(edges_df)
    if root_mapping_df.isEmpty():
        return components_df
    return materialize(
        _remap_roots(components_df, root_mapping_df).unionByName(root_mapping_df),
        "components",
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every ``node`` has exactly one edge and no ``root`` also appears as a ``node``."""
    endpoints_df = edges_df.select("node", F.lit(True).alias("is_node")).union(
        edges_df.select("root", F.lit(False))
    )
    return (
        endpoints_df.groupBy("node")
        .agg((F.max("is_node") & (F.count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbour_df = edges_df.groupBy("node").agg(F.min("root").alias("least"))
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return salted_join(edges_df, min_neighbour_df, "node", "root").select(
        source_node.alias("node"), F.col("least").alias("root")
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    return _remap_roots(
        edges_df, edges_df.groupBy("node").agg(F.min("root"))
    ).distinct()


def _remap_roots(edges_df: DataFrame, root_mapping_df: DataFrame) -> DataFrame:
    joined_df = salted_join(
        edges_df, root_mapping_df.toDF("root", "next"), "root", "node", "left"
    )
    return joined_df.select("node", F.coalesce("next", "root").alias("root"))
