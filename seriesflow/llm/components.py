"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.joins import join_groups
from seriesflow.sources.tables import materialize

LINKS_SCHEMA = "node long, root long"


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's minimum node, given edges from `node` to a smaller `root`.

    The minimum nodes themselves have no output row. The algorithm converges in a logarithmic number
    of iterations, each materialized in the shared work directory. Skew from high-degree nodes is
    handled by partial aggregation and a splittable join.
    """
    while True:
        edges = materialize(_large_star(_small_star(edges)), "components")
        if edges.filter("moved").isEmpty():
            return edges.select("node", "root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum root, and connect its other roots to that root."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    is_moved = F.col("root") != F.col("smallest")
    return join_groups(edges, min_roots, ["node"]).select(
        F.when(is_moved, F.col("root")).otherwise(F.col("node")).alias("node"),
        F.col("smallest").alias("root"),
        is_moved.alias("moved"),
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Repoint each edge from its root to that root's own minimum root, if it has one."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("onward"))
    return (
        join_groups(
            edges, min_roots.withColumnRenamed("node", "root"), ["root"], "left"
        )
        .groupBy("node", F.coalesce("onward", "root").alias("root"))
        .agg(F.bool_or(F.col("moved") | F.col("onward").isNotNull()).alias("moved"))
    )
