"""Connected components using the alternating small-star/large-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. Neighbourhoods are
reduced by partial aggregation and joined back with salted keys, so no single task processes all
edges of a high-degree node.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.joins import lookup
from halfstar.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_with_metrics,
)


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to its `component`, the smallest reachable node.

    Each component's smallest node is omitted. Self-loops, duplicate edges and nulls are ignored.
    """
    edges = _materialize_edges(edge_list)
    for contract in cycle((_small_star, _large_star)):
        endpoints = edges.selectExpr("stack(2, high, low, low, NULL) AS (node, lower)")
        nodes = endpoints.groupBy("node").agg(
            F.min("lower").alias("least"), F.count("*").alias("n")
        )
        nodes, metrics = materialize_with_metrics(
            nodes.filter("least IS NOT NULL"), unsettled="count_if(n > 1)"
        )
        if not metrics["unsettled"]:
            drop_materialized(edges)
            return nodes.selectExpr("node", "least AS component")
        contracted = _materialize_edges(contract(edges, nodes))
        drop_materialized(edges, nodes)
        edges = contracted


def with_component(df: DataFrame, components: DataFrame, node_col: str) -> DataFrame:
    """Add the `component` of each row's node, defaulting to the node itself."""
    joined = lookup(df, components.withColumnRenamed("node", node_col), node_col)
    return joined.withColumn("component", F.coalesce("component", node_col))


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup(edges, nodes.selectExpr("node AS high", "least"), "high")
    return joined.selectExpr("if(low = least, high, low)", "least")


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup(edges, nodes.selectExpr("node AS low", "least"), "low")
    return joined.selectExpr("high", "coalesce(least, low)")


def _materialize_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.toDF("a", "b").filter("a <> b")
    return materialize(
        valid_edges.selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        ).distinct()
    )
