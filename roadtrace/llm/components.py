"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_dir, write_table


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every node of ``links`` (``a, b``, both long).

    A component is named by its smallest id. Self-links and nulls are ignored,
    repeated links count once. Each round hooks every node's larger neighbours
    to its smallest one and then the smaller ones likewise, until each
    component is a star; the number of rounds grows with the logarithm of the
    component's size. Nothing but the verdict of a round reaches the driver,
    and each round is written to the shared folder.
    """
    path = run_dir(links.sparkSession, "components")
    edges = write_table(links.where("a != b").select(
        F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).distinct(), f"{path}/0")
    turn = 0
    while not _is_star(edges):
        turn += 1
        both = edges.union(edges.select("high", "low")).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.min("other").alias("other")).select(
            "node", F.least("node", "other").alias("low"))
        hooked = (both.join(smallest, "node").where("other > node")
                  .select("low", F.col("other").alias("high")).distinct())
        lowest = hooked.groupBy("high").agg(F.min("low").alias("lowest"))
        joined = hooked.join(lowest, "high")
        edges = write_table(
            joined.select(F.col("lowest").alias("low"), F.explode(F.array("low", "high")).alias("high"))
            .where("low != high").distinct(), f"{path}/{turn}")
    roots = edges.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
    return roots.union(edges.select("high", "low"))


def _is_star(edges: DataFrame) -> bool:
    """Whether every node hangs on exactly one other, which hangs on none."""
    hung = edges.groupBy("high").agg(F.count("*").alias("n"))
    if not hung.where("n > 1").isEmpty():
        return False
    return edges.select(F.col("low").alias("high")).distinct().join(hung, "high", "left_semi").isEmpty()
