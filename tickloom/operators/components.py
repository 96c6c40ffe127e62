"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Adjacency lists are
never collected: each step aggregates a minimum, which combines map-side, and joins it back.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tickloom.functions.partitions import lookup
from tickloom.sources.scratch import (
    materialize,
    release_materialized,
    transient_shuffles,
)


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Root nodes are omitted. Each iteration is materialized, so losing an executor only requires
    recomputing one iteration.
    """
    node_cols = edge_list.columns
    directed_edges = edge_list.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("other")
    )
    with transient_shuffles(edge_list.sparkSession):
        edges = materialize(directed_edges.filter("node > other"), "zstd")
        while not _has_converged(edges):
            previous_edges, edges = edges, materialize(
                _small_star(_large_star(edges)), "zstd"
            )
            release_materialized(previous_edges)
    return edges.withColumnRenamed("other", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("via")).agg(
        F.min("other").alias("lowest")
    )
    joined = lookup(
        edges.withColumnRenamed("other", "via"), min_neighbours, ["via"], "left"
    )
    return joined.select("node", coalesce("lowest", "via").alias("other"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("lowest"))
    source_node = when(col("other") == col("lowest"), col("node")).otherwise(
        col("other")
    )
    joined = lookup(edges, min_neighbours, ["node"])
    return joined.select(
        source_node.alias("node"), col("lowest").alias("other")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return True if every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "other")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), count("*").alias("degree")
    )
    return degrees.filter("side = 0 AND degree > 1").isEmpty()
