"""Connected components of a graph whose links lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocast.llm.workspace import Workspace


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Each pass points every node to its smallest neighbour, follows the pointers twice, and replaces
    both ends of each link by where they lead. Links inside one node vanish, so the graph shrinks
    at least by half until none is left; the passes are then put together from the last to the
    first. Pointers are minima, taken before the shuffle; joins read written tables, so that a node
    with very many links can be split over tasks.
    """
    links = work.save(links.where(F.col("a") != F.col("b")).select("a", "b"), "links")
    passes: list[DataFrame] = []
    while not links.isEmpty():
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = work.save(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
                         .select("node", F.least("node", "low").alias("to")), "near")
        for _ in range(2):
            onward = near.select(F.col("node").alias("to"), F.col("to").alias("next"))
            further = work.save(near.join(onward, "to").select("node", F.col("next").alias("to")), "further")
            work.drop(near)
            near = further
        ends = near.select(F.col("node").alias("a"), F.col("to").alias("c"))
        moved = links.join(ends, "a").select(F.col("c"), "b")
        moved = work.save(moved.where(F.col("c") != F.col("b")), "half")
        ends = near.select(F.col("node").alias("b"), F.col("to").alias("d"))
        rest = work.save(moved.join(ends, "b").where(F.col("c") != F.col("d"))
                         .select(F.least("c", "d").alias("a"), F.greatest("c", "d").alias("b")).distinct(), "links")
        work.drop(moved)
        work.drop(links)
        links = rest
        passes.append(near)
    if not passes:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    named = passes.pop().withColumnRenamed("to", "component")
    while passes:
        later = named.select(F.col("node").alias("to"), F.col("component"))
        named = work.save(passes.pop().join(later, "to", "left").select("node", F.coalesce("component", "to").alias("component")), "named")
    return named
