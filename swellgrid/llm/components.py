"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.publish import publish


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of the edges (``a``, ``b``, both long) to the smallest node it is connected to.

    Each round hangs the larger neighbours of every node on its smallest one,
    then does the same with the smaller neighbours, until all trees are stars;
    that takes about as many rounds as the logarithm of the graph's diameter.
    The result has ``node`` and ``root``; roots are nodes too.
    """
    spark = edges.sparkSession
    edges = publish(spark, edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "component-edges")
    before = _state(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = publish(spark, both.groupBy("a").agg(F.least("a", F.min("b")).alias("top")), "component-tops")
        hung = publish(spark, both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("top").alias("b")).distinct(), "component-edges")
        lowest = publish(spark, hung.groupBy("a").agg(F.min("b").alias("top")), "component-tops")
        edges = publish(spark, hung.join(lowest, "a").select(F.col("b").alias("a"), F.col("top").alias("b")).where("a <> b")
                        .unionByName(lowest.select("a", F.col("top").alias("b"))).distinct(), "component-edges")
        if (after := _state(edges)) == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
