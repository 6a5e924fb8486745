"""Connected components of a graph of links, by repeated star operations on a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabreport.llm.staging import staged


def _hung_to_least(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of each node to the least of them; ``edges`` point from larger to smaller."""
    around = edges.union(edges.select("b", "a")) if both_ways else edges
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    hung = around.join(least, "a")
    if both_ways:
        return hung.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    return hung.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (columns ``a`` and ``b``, long) but the roots.

    The root is the least node of the component. Each round turns chains into stars; links that
    already are stars take one. Links of a node to itself and repeated links change nothing.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        edges = staged(edges, "components")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, edges = now, _hung_to_least(_hung_to_least(edges, True), False)
