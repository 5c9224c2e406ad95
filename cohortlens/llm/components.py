"""Distributed connected components, computed without collecting edges to the driver."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, greatest, least, when

from cohortlens.llm.steps import checkpoint_and_cleanup


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` and its ``root``, the minimum node id in its component.

    ``edges_df`` has two integer columns. Each iteration sets a node's parent to its smallest
    lower-numbered neighbour. Edges to a parent are redirected to the grandparent, and all other
    edges to the parents of their endpoints (Liu and Tarjan, 2019). The edge count never grows and
    path lengths halve until only star graphs remain. Both sides of each join are checkpointed so
    Spark can split the skewed partitions caused by high-degree nodes.
    """
    edges_df = edges_df.toDF("a", "b")
    while True:
        ordered_cols = greatest("a", "b").alias("high"), least("a", "b").alias("low")
        oriented_df = checkpoint_and_cleanup(
            edges_df.filter("a != b").select(*ordered_cols)
        )
        parents_df, converged = _find_parents(oriented_df)
        if converged:
            return parents_df.toDF("node", "root")
        joined_df = oriented_df.join(
            parents_df.toDF("high", "high_parent"), "high"
        ).join(parents_df.toDF("low", "low_parent"), "low", "left")
        is_parent_edge = col("low") == col("high_parent")
        edges_df = joined_df.select(
            when(is_parent_edge, col("high")).otherwise(col("high_parent")).alias("a"),
            coalesce("low_parent", "low").alias("b"),
        )


def map_to_roots(df: DataFrame, column: str, components_df: DataFrame) -> DataFrame:
    """Replace each node id in ``column`` with the root of its component."""
    joined_df = df.join(components_df.toDF(column, "root"), column, "left")
    return joined_df.withColumn(column, coalesce("root", column)).select(*df.columns)


def _find_parents(edges_df: DataFrame) -> tuple[DataFrame, bool]:
    """Return each node's parent and a convergence flag, true if no child has another neighbour."""
    symmetric_edges = expr(
        "inline(array((high AS node, low AS other), (low AS node, high AS other)))"
    )
    children_df = (
        edges_df.select(symmetric_edges)
        .groupBy("node")
        .agg(F.min("other").alias("parent"), F.max("other").alias("last"))
        .filter("parent < node")
    )
    observation = Observation()
    observed_df = children_df.observe(
        observation, count_if(col("last") != col("parent")).alias("inner")
    )
    parents_df = checkpoint_and_cleanup(observed_df.drop("last"))
    return parents_df, not observation.get["inner"]
