"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.corpus import written


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: columns ``node`` and ``component``.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats and
    self-links don't matter, and rows with a null are ignored. Nodes without a
    link to another node are not returned. Large-star and small-star steps
    alternate until the links form stars around the smallest nodes. Minima are
    pre-aggregated, so a node with very many links is never gathered in one task.
    """
    stars = written(spark, (
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    ), "links")
    before = None
    while True:
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        stars = written(spark, small.union(lowest.select("u", F.col("low").alias("v"))).distinct(), "stars")
        now = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            break
        before = now
    centres = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(centres)
