"""Connected components of a graph of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.tables import written


def components(links: DataFrame, job: str) -> DataFrame:
    """The smallest id that each linked id can reach.

    ``links`` has the long columns ``a`` and ``b``.  Each round first points
    all larger neighbours of an id at its smallest neighbour, then does the
    same for the smaller ones; the number of rounds grows with the logarithm
    of the longest path.  The links of every round are written, so lineage
    stays short.  Returns ``id`` and ``root``, one row per id that has a link
    to another id.
    """
    edges = written(links.select("a", "b").where("a <> b").distinct(), job)
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if tuple(now) == before:
            break
        before = tuple(now)
        edges = written(_point_smaller(_point_larger(edges)).distinct(), job)
    return edges.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root"))


def _point_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _point_smaller(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b")))
