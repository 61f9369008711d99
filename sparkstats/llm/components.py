"""Connected components of a distributed link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkstats.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every end of the links (a, b); component is the smallest node reachable.

    Each round points every node at its smallest neighbour, follows the
    pointers to their roots and keeps the links between different roots.
    Links, pointers and components stay distributed; a link table without
    rows gives a table without rows, and nodes without links do not occur.
    """
    ends = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    ends = stored(ends, "links")
    found = None
    while found is None or not ends.isEmpty():
        both = ends.union(ends.select("b", "a"))
        roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
                       .select("node", F.least("node", "low").alias("root")), "roots")
        while True:
            above = roots.select(F.col("node").alias("root"), F.col("root").alias("above"))
            moved = stored(roots.join(above, "root").select("node", F.col("above").alias("root"),
                                                            (F.col("above") != F.col("root")).alias("moved")), "roots")
            roots = moved.select("node", "root")
            if moved.where("moved").isEmpty():
                break
        if found is None:
            found = roots.withColumnRenamed("root", "component")
        else:
            step = roots.withColumnRenamed("node", "component")
            found = stored(found.join(step, "component", "left")
                           .select("node", F.coalesce("root", "component").alias("component")), "components")
        a, b = (roots.select(F.col("node").alias(x), F.col("root").alias(f"root_{x}")) for x in "ab")
        ends = stored(ends.join(a, "a").join(b, "b").where("root_a != root_b")
                      .select(F.greatest("root_a", "root_b").alias("a"), F.least("root_a", "root_b").alias("b"))
                      .distinct(), "links")
    return found
