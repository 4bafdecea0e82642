"""Local (per-task) and distributed connected components for graphs with integer node ids."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from tipscope.llm.frames import salted_join, stored


def local_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each connected component to a star, linking every other node to its smallest node."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_root_mask = parent != np.arange(len(nodes))
    return nodes[non_root_mask], nodes[parent[non_root_mask]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one (node, root) row per non-root node, where root is the smallest node in its component.

    ``edges`` is (node, root) with ``root < node``. Large-star and small-star steps (Kiveris et al., 2014) alternate
    until convergence, which takes only a few iterations even for long chains. The edge count never increases.
    """
    edges = stored(edges.distinct().withColumn("moved", lit(True)), "links")
    while edges.agg(F.max("moved")).first()[0]:
        edges = stored(_small_star(_large_star(edges.drop("moved"))), "links")
    return edges.drop("moved")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's smallest neighbour, salting high-degree roots to handle skew."""
    parents = (
        edges.groupBy("node")
        .agg(F.min("root").alias("parent"))
        .withColumnRenamed("node", "root")
    )
    joined = salted_join(edges, parents, ["root"], spread_by="node", how="left")
    return joined.select(
        "node",
        coalesce("parent", "root").alias("root"),
        isnotnull("parent").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node, and its other smaller neighbours, to its smallest neighbour."""
    edges = edges.withColumn("least", F.min("root").over(Window.partitionBy("node")))
    needs_relink = col("root") != col("least")
    node = when(needs_relink, col("root")).otherwise(col("node"))
    relinked = edges.select(
        node.alias("node"),
        col("least").alias("root"),
        (col("moved") | needs_relink).alias("moved"),
    )
    return relinked.groupBy("node", "root").agg(F.max("moved").alias("moved"))
