"""Connected groups of linked rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradedocs.session import stash


def connected(edges: DataFrame) -> DataFrame:
    """Each linked id with the smallest id that its links reach.

    ``edges`` has columns ``a`` and ``b``.  Every round points the neighbours of an
    id to the smallest of them, first the larger and then the smaller ones, until
    all point straight at their group's smallest id.  Columns: id, root.
    """
    spark = edges.sparkSession

    def stars(links: DataFrame, larger: bool) -> DataFrame:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        joined = both.join(least, "a")
        if larger:
            moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            moved = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        return moved.where("a <> b").distinct()

    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    links = stash(spark, links, "links")  # stored once, as every round reads its links more than once
    while True:
        links = stash(spark, stars(stars(links, True), False), "links")
        ends = links.selectExpr("a AS id", "1 AS up", "0 AS down").unionByName(links.selectExpr("b AS id", "0 AS up", "1 AS down"))
        ends = ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        if ends.where("up > 1 OR up + down > 1").isEmpty():
            break
    return links.select(F.col("a").alias("id"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct()
    )
