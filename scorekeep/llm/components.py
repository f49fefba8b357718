"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    struct,
    when,
)

from scorekeep.llm.tasks import save
from scorekeep.operators.hot_keys import with_group_summary

LINKS_SCHEMA = "one BIGINT, other BIGINT"

# Each iteration roughly halves the longest path, so no graph on 64-bit ids approaches this limit.
MAX_ITERATIONS = 200


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = struct(col("high").alias("node"), col("low").alias("neighbour"))
    reverse = struct(col("low").alias("node"), col("high").alias("neighbour"))
    return edges.select(inline(array(forward, reverse)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that has a smaller neighbour has no other neighbour."""
    edges_by_node = _symmetrize_edges(edges).groupBy("node")
    bounds = edges_by_node.agg(
        F.min("neighbour").alias("least"), F.max("neighbour").alias("most")
    )
    return bounds.filter("least < node AND least < most").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    aggregates = [F.min("neighbour").alias("least")]
    edges_with_min = with_group_summary(
        _symmetrize_edges(edges), ["node"], aggregates, spread_by=["neighbour"]
    )
    return edges_with_min.filter("neighbour > node").select(
        col("neighbour").alias("high"), least("node", "least").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = with_group_summary(
        edges, ["high"], [F.min("low").alias("least")], spread_by=["low"]
    )
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return edges_with_min.select(
        new_high.alias("high"), col("least").alias("low")
    ).distinct()


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return `node` and `component_id` for every node except the smallest in each component.

    `links` (one, other) are undirected edges. Self-loops and edges with a null endpoint are ignored.
    """
    endpoints = [
        greatest("one", "other").alias("high"),
        least("one", "other").alias("low"),
    ]
    edges = save(links.filter("one <> other").select(*endpoints))
    for _ in range(MAX_ITERATIONS):
        if _is_star_forest(edges):
            return edges.distinct().toDF("node", "component_id")
        edges = save(_small_star(save(_large_star(edges))))
    raise RuntimeError(f"the components did not settle in {MAX_ITERATIONS} passes")


def with_components(df: DataFrame, key: str, links: DataFrame) -> DataFrame:
    """Add `component_id`, the smallest reachable `key`, and `kept`, true if that is the row's key.

    Rows with a null key get a null `component_id` and are marked as kept.
    """
    components = find_connected_components(links).withColumnRenamed("node", key)
    joined = df.join(components, key, "left")
    labelled = joined.withColumn(
        "component_id", coalesce("component_id", key).cast("long")
    )
    return labelled.withColumn("kept", col(key).eqNullSafe(col("component_id")))
