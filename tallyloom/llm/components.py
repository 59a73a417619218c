"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """Label every node of `links` (columns `a`, `b`) with the least node it can reach.

    Returns `node` and `root`. Each round points every node at its least
    neighbour, follows these pointers to their ends, and joins what hangs
    together into one node; it ends when no link is left between nodes. A node
    may hold any share of the links: its links are aggregated before they move.
    Every step is a stored table of known size, so that Spark broadcasts the
    small ones of late rounds and reads them in few tasks.
    """
    labels = None
    links = stored(links.select("a", "b").filter("a != b"), "links")
    while labels is None or not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        pointers = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        roots = ends(stored(pointers.select("node", F.least("node", "least").alias("root")), "pointers"))
        links = stored(relabelled(relabelled(links, roots, "a"), roots, "b").filter("a != b").distinct(), "links")
        labels = roots if labels is None else stored(relabelled(labels, roots, "root"), "labels")
    return labels


def ends(pointers: DataFrame) -> DataFrame:
    """Follow `root` from node to node until it points at itself."""
    while True:
        onward = pointers.select(F.col("node").alias("root"), F.col("root").alias("next")).filter("root != next")
        moved = pointers.join(onward, "root", "left").select("node", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        moved = stored(moved, "pointers")
        pointers = moved.select("node", "root")
        if moved.filter("moved").isEmpty():
            return pointers


def relabelled(rows: DataFrame, roots: DataFrame, column: str) -> DataFrame:
    """Replace the nodes in `column` by their roots; nodes without one stay."""
    renamed = roots.select(F.col("node").alias(column), F.col("root").alias("_root")).filter(F.col(column) != F.col("_root"))
    joined = rows.join(renamed, column, "left")
    return joined.select(*(F.coalesce("_root", column).alias(column) if c == column else F.col(c) for c in rows.columns))
