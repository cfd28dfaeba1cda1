"""Connected components of a graph given as an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railmart.llm.staging import staged


def _stars(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Tie neighbours to the smallest id next to each node.

    With ``smaller_only`` the node's smaller neighbours and the node itself move there, else its
    larger neighbours do. Both keep the components and shorten the paths. ``edges`` are (a, b), b < a.
    """
    both = edges if smaller_only else edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    if smaller_only:
        moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = moved.union(least.select("a", F.col("least").alias("b")))
    else:
        least = least.select("a", F.least("a", "least").alias("least"))
        moved = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where("b < a").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, root) for every id with an edge; root is the smallest id of the component.

    ``edges`` has two id columns; direction, repeats and loops don't matter. Each pass is written to
    shared storage. The number of passes grows with the logarithm of the longest path.
    """
    a, b = edges.columns
    now = staged(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("b < a").distinct(), "links")
    while True:
        after = staged(_stars(_stars(now, False), True), "links")
        # A star forest maps to itself, so equal edge sets mean that every id is tied to its root.
        if after.exceptAll(now).isEmpty() and after.count() == now.count():
            break
        now = after
    return now.select(F.col("a").alias("id"), F.col("b").alias("root")).union(now.select("b", "b").distinct())
