"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskdesk.llm.common import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) for every id in ``links`` (a, b).

    Links are rewritten until each id points at its component. A round joins every id's
    larger neighbours to its smallest one, then every id's smaller neighbours to the
    smallest of them (large star, small star). The number of rounds grows with the
    logarithm of the number of ids. The links stay in tables; the driver only learns
    whether a round changed any.
    """
    edges = links.select("a", "b").where("a != b")
    mark = None
    while True:
        for larger in (True, False):
            both = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
            back = edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
            around = both.unionByName(back)
            if not larger:
                around = around.where("v < u")
            least = around.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
            joined = around.join(least, "u")
            joined = (joined.where("v > u").select(F.col("m").alias("a"), F.col("v").alias("b")) if larger
                      else joined.select(F.col("m").alias("a"), F.col("v").alias("b"))
                      .unionByName(least.select(F.col("m").alias("a"), F.col("u").alias("b"))))
            edges = joined.where("a != b").distinct()
        edges = materialise(edges, "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    return edges.groupBy(F.col("b").alias("id")).agg(F.min("a").alias("component")).unionByName(
        edges.select(F.col("a").alias("id"), F.col("a").alias("component")).distinct())
