"""Connected components of links, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.llm.shared import stage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named after its smallest node.

    Alternates two steps until nothing changes: each node's larger neighbours
    are linked to the smallest one around, then its smaller ones. The links
    shrink to stars around the smallest nodes after about log(n) rounds. All
    minima are combined before the shuffle, so a node with very many links
    doesn't fill one task.
    """
    edges = stage(links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("next"))
                  .distinct(), "links")
    seen = None
    while True:
        both = edges.union(edges.select(F.col("next"), F.col("node")).toDF("node", "next"))
        least = both.groupBy("node").agg(F.min("next").alias("low")).withColumn("low", F.least("low", "node"))
        large = (both.where("next > node").join(least, "node")
                 .select(F.col("next").alias("node"), F.col("low").alias("next")).distinct())
        lowest = large.groupBy("node").agg(F.min("next").alias("low"))
        small = (large.join(lowest, "node").where("next != low").select(F.col("next").alias("node"), "low")
                 .union(lowest.select("node", "low")).distinct().toDF("node", "next"))
        edges = stage(small, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "next").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("next").alias("node"), F.col("next").alias("component")).distinct()
    return edges.toDF("node", "component").union(roots)
