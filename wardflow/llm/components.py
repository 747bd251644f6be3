"""Connected components of an edge table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.tables import staged


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)``; ``root`` is its component's least node.

    Each round sends every node to the least of itself and its neighbours, follows that pointer
    once more, and keeps only the edges between different targets. A component's least node never
    moves, so the graph shrinks to it; stars and cliques of any size take two or three rounds.
    The neighbour minimum is pre-aggregated before its shuffle, so a hub's edges do not meet in
    one task. Null ends and self-loops are ignored; an empty edge table gives an empty result.
    """
    left = staged(edges.select("a", "b").where("a <> b").distinct(), "edges")
    roots = None
    while not left.isEmpty():
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = staged(both.groupBy(F.col("a").alias("node"))
                      .agg(F.least(F.col("node"), F.min("b")).alias("next")), "pointers")
        jump = step.select(F.col("node").alias("next"), F.col("next").alias("root"))
        step = staged(step.join(jump, "next").select("node", "root"), "roots")
        ends = [step.select(F.col("node").alias(x), F.col("root").alias(f"root_{x}")) for x in "ab"]
        left = staged(left.join(ends[0], "a").join(ends[1], "b").where("root_a <> root_b")
                      .select(F.least("root_a", "root_b").alias("a"),
                              F.greatest("root_a", "root_b").alias("b")).distinct(), "edges")
        if roots is None:
            roots = step
        else:
            on = step.select(F.col("node").alias("root"), F.col("root").alias("further"))
            roots = roots.join(on, "root", "left").select(
                "node", F.coalesce("further", "root").alias("root"))
    if roots is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return staged(roots, "components")
