"""In-memory and distributed connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least

from formcast.llm.shards import materialize


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge components along the edges in place. `roots` maps each node to its component's smallest node."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the smallest leader reachable from each node, given edges from `node` to a smaller `leader`.

    Each iteration replaces an edge's endpoints with their minimum leaders and links the larger to
    the smaller (after Liu and Tarjan, 2019), which halves path lengths. High-degree nodes are
    aggregated map-side before the shuffle, and adaptive query execution can split the skewed joins.
    """
    while True:
        min_leaders = materialize(
            edges.groupBy("node").agg(F.min("leader").alias("leader"))
        )
        endpoints = edges.join(min_leaders.toDF("node", "near"), "node").join(
            min_leaders.toDF("leader", "far"), "leader", "left"
        )
        dst_leader = coalesce("far", "leader")
        low = least("near", dst_leader)
        high = greatest("near", dst_leader)
        new_edges = endpoints.select(
            explode(array("node", high)).alias("node"),
            low.alias("leader"),
            (low != col("leader")).alias("moved"),
        )
        new_edges = new_edges.filter(col("node") != col("leader"))
        edges = materialize(
            new_edges.groupBy("node", "leader").agg(F.max("moved").alias("moved"))
        )
        if edges.filter("moved").isEmpty():
            return min_leaders
