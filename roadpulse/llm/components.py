"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

Each step is a per-node min aggregation and a join that adaptive query execution can split on skew, so a
high-degree node's edges never all land in one task. The number of steps is logarithmic in practice.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.workspace import Stage


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame, stage: Stage) -> DataFrame:
    """Connect each node's children to that node's minimum parent."""
    min_parents_df = stage(_min_parents(edges)).withColumnRenamed("node", "parent")
    return edges.join(min_parents_df, "parent", "left").select(
        "node", F.coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame, stage: Stage) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    reparented_node = F.when(
        F.col("parent") == F.col("lowest"), F.col("node")
    ).otherwise(F.col("parent"))
    joined_df = edges.join(stage(_min_parents(edges)), "node")
    return joined_df.select(
        reparented_node.alias("node"), F.col("lowest").alias("parent")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints_df = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    return (
        endpoints_df.groupBy("end")
        .agg((F.max("is_child") * F.count("*")).alias("edges"))
        .where("edges > 1")
        .isEmpty()
    )


def connected_components(pairs: DataFrame, stage: Stage) -> DataFrame:
    """Map each ``doc_id`` to its ``component_id``, the smallest reachable id. Component roots are omitted.

    ``pairs`` has two id columns, in either order, and may contain duplicates.
    """
    id_cols = pairs.columns
    directed_df = pairs.select(
        F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("parent")
    )
    edges = stage(directed_df.where("node != parent").distinct())
    while not _is_star_forest(edges):
        for step in (_large_star, _small_star):
            edges = stage(step(edges, stage).distinct())
    return edges.toDF("doc_id", "component_id")


def with_component(
    df: DataFrame, components: DataFrame, of: str = "doc_id"
) -> DataFrame:
    """Add the ``component_id`` for the id in column ``of``. An id with no edges is its own component."""
    joined_df = df.join(components.toDF(of, "root"), of, "left")
    return joined_df.withColumn("component_id", F.coalesce("root", of)).drop("root")
