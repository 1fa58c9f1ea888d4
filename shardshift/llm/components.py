"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardshift.llm.frames import stored


def to_least(edges: DataFrame, up: bool) -> DataFrame:
    """Connect the neighbours of each node with the least of them and the node itself.

    With ``up`` only neighbours greater than the node move, so nodes of a star
    go to its least one; otherwise only lesser ones, so chains get shorter.
    """
    toward = edges.select(F.col("b").alias("n"), F.col("a").alias("other"))
    pairs = edges.select(F.col("a").alias("n"), F.col("b").alias("other"))
    pairs = pairs.union(toward) if up else pairs
    least = pairs.groupBy("n").agg(F.min("other").alias("least")).select("n", F.least("n", "least").alias("least"))
    moved = pairs.join(least, "n")
    if up:
        out = moved.filter("other > n").select(F.col("other").alias("a"), F.col("least").alias("b"))
    else:
        out = moved.filter("other != least").select(F.col("other").alias("a"), F.col("least").alias("b")).union(least.select(F.col("n").alias("a"), F.col("least").alias("b")))
    return out.filter("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the undirected ``edges (a, b)``; the root is the component's least node.

    Every round connects nodes with ever lesser ones and is written out, until a
    round changes nothing: all edges then lead to a root.  The number of rounds
    grows with the logarithm of the longest path.
    """
    current = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct()
    before = None
    while True:
        current = stored(to_least(to_least(current, up=True), up=False), "edges")
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
