"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, least, lit, struct, xxhash64

from formcast.sources.scratch import staged


def with_component(nodes: DataFrame, id_col: str, node_pairs: DataFrame) -> DataFrame:
    """Add a `component` column identifying each node's connected component.

    `node_pairs` is an edge list with two columns of node ids. Each iteration maps every node to
    the one with the smallest hash among itself and its neighbours. This shrinks the graph by a
    constant factor on average, so even a long path takes few iterations, and a clique takes one.
    """
    labelled_df = nodes.withColumn("component", col(id_col))
    symmetric_edges = expr(
        "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))"
    )
    edges = _distinct_edges(node_pairs.toDF("a", "b").select(symmetric_edges))
    iteration = 0
    while not edges.isEmpty():
        iteration += 1
        min_priority = least(
            F.min(_random_priority("other", iteration)),
            _random_priority("node", iteration),
        )
        representatives = staged(
            edges.groupBy("node").agg(min_priority["name"].alias("leader"))
        )
        labelled_df = _map_to_representatives(labelled_df, "component", representatives)
        edges = _distinct_edges(
            _map_to_representatives(
                _map_to_representatives(edges, "node", representatives),
                "other",
                representatives,
            )
        )
    return labelled_df


def _random_priority(column: str, iteration: int) -> Column:
    return struct(
        xxhash64(lit(iteration), column).alias("draw"), col(column).alias("name")
    )


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return staged(edges.filter(col("node") != col("other")).distinct())


def _map_to_representatives(
    df: DataFrame, column: str, representatives: DataFrame
) -> DataFrame:
    joined_df = df.join(representatives.toDF(column, "_leader"), column, "left")
    return joined_df.withColumn(column, coalesce("_leader", column)).select(*df.columns)
