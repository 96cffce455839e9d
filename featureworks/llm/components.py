"""Connected components using only DataFrame operations.

Large-star and small-star steps alternate until every node points to the smallest node in its component (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014). Long chains converge in a logarithmic number of steps, the edge
count never grows, and a node's neighbours are never collected into a single task.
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

from featureworks.operators.joins import Lookup, enrich
from featureworks.sources.workspace import Scratch, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by its smallest node. That node gets no row of its own.

    ``edges`` must have two columns of the same orderable type. Edge direction, duplicates, self-loops and edges with
    a null endpoint are ignored.
    """
    valid_edges = edges.toDF("a", "b").where(col("a") != col("b"))
    oriented_edges = valid_edges.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    with Scratch(edges.sparkSession, release_shuffles=True) as scratch:
        current_edges = scratch.table(oriented_edges.distinct())
        while not _is_star_forest(current_edges):
            current_edges = scratch.table(
                _small_star(scratch.table(_large_star(current_edges)))
            )
        return stored(current_edges.toDF("node", "component"))


def with_component(
    df: DataFrame, node_col: str, components: DataFrame, output_col: str
) -> DataFrame:
    """Add the component of ``node_col`` as ``output_col``. An isolated node is its own component."""
    joined = enrich(df, Lookup(components.toDF(node_col, output_col), [node_col]))
    return joined.withColumn(output_col, coalesce(output_col, node_col))


def _min_neighbour_lookup(edges: DataFrame, join_key: str) -> Lookup:
    return Lookup(
        edges.groupBy("high").agg(F.min("low")).toDF(join_key, "lowest"), [join_key]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = enrich(edges, _min_neighbour_lookup(edges, "low"))
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = enrich(edges, _min_neighbour_lookup(edges, "high"))
    source_node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(
        source_node.alias("high"), col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("points", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees.where("points = 1 AND edges > 1").count() == 0
