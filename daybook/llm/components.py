"""Connected components of a table of links, by contracting stars until only stars are left."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.sources.warehouse import fresh_folder


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _towards_smallest(edges: DataFrame, keep: str) -> DataFrame:
    """Link the neighbours that ``keep`` selects, and nodes themselves, to the smallest of their neighbourhood."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = edges.join(least, "a").where(keep).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).where("a != b")


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node is either linked to one smaller node or linked to by larger ones."""
    above = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    below = edges.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    ends = above.unionByName(below).groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return ends.where("up > 1 OR (up = 1 AND down = 1)").count() == 0


def components(links: DataFrame) -> DataFrame:
    """(node, root) of every node in ``links`` (a long, b long) that isn't the smallest of its component."""
    spark = links.sparkSession

    def written(df: DataFrame) -> DataFrame:
        folder = fresh_folder(spark, "components")
        df.write.parquet(folder)
        return spark.read.schema("a long, b long").parquet(folder)

    stars = written(_downwards(links.where("a != b")))
    while not _are_stars(stars):
        stars = written(_towards_smallest(_towards_smallest(_both_ways(stars), "b > a").transform(_turned), "true").transform(_downwards))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _turned(edges: DataFrame) -> DataFrame:
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def _downwards(edges: DataFrame) -> DataFrame:
    return _turned(edges).distinct()
