"""Connected components of a graph held in Spark, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.corpus import stored


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``(a, b)`` edges; ``root`` is its component's smallest node.

    Rounds alternate between linking each node's larger neighbours to its smallest one, and
    its smaller ones likewise, until every edge points to a root. Each round is stored, and the
    smallest neighbour is found by an aggregate, so one much-linked node is no single task.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "edges")
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.where("m < a").select("a", F.col("m").alias("b"))).distinct())
        large = stored(large, "edges")
        down = large.groupBy("a").agg(F.min("b").alias("m"))
        small = stored(large.join(down, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
                       .union(down.select("a", F.col("m").alias("b"))).distinct(), "edges")
        if small.join(small.select(F.col("a").alias("b")).distinct(), "b", "left_semi").isEmpty() and \
                small.count() == small.select("a").distinct().count():
            roots = small.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.union(roots.select(F.col("root").alias("node"), "root").distinct())
        edges = small
