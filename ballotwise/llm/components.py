"""Connected components of a large graph, given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotwise.sources.stages import new_run_dir, write_and_reload


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest node it can reach.

    Returns node and root. Each round hangs every node's neighbours on the
    smallest of them, first the larger neighbours, then the others, until
    all edges lead to a root. The number of rounds grows with the logarithm
    of the longest path. Edges shrink or stay as many, and each round is
    written to shared storage, so a lost executor repeats one round at most.
    """
    spark, run = edges.sparkSession, new_run_dir(edges.sparkSession, "components")

    def hang(links: DataFrame, larger: bool) -> DataFrame:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        hung = both.join(least, "a")
        moved = hung.where("b > a") if larger else hung
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
        if not larger:
            moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
        return moved.where("a > b").distinct()

    # Every edge leads from its larger node to its smaller one.
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = write_and_reload(links, f"{run}/0")
    summary, step = None, 0
    while True:
        step += 1
        links = write_and_reload(hang(hang(links, larger=True), larger=False), f"{run}/{step}")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == summary:
            roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
        summary = now
