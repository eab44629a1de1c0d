"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.workspace import Workspace, join_small


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("_least"))


def connected_components(edges: DataFrame, ws: Workspace, name: str) -> DataFrame:
    """Rows ``(node, component)`` for every node of ``edges`` (columns a, b).

    The component is its smallest node. Each round links every node's larger
    neighbours, then its smaller ones, to the smallest neighbour; path lengths
    fall by a constant factor a round. Smallest neighbours are pre-aggregated and
    written, so that they can be broadcast while they are few: a node with very many
    neighbours is then no hot key. Each step is a plan of its own with one shuffle.
    """
    current = ws.stage(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{name}-0")
    state, step = None, 0
    while True:
        step += 1
        both = current.union(current.select("b", "a"))
        least = ws.stage(_least_neighbour(both), f"{name}-{step}-least")
        large = ws.stage(join_small(both, least, "a").where("b > a")
                         .select(F.col("b").alias("a"), F.col("_least").alias("b")).distinct(), f"{name}-{step}-large")
        lowest = ws.stage(_least_neighbour(large), f"{name}-{step}-lowest")
        after = ws.stage(
            join_small(large, lowest, "a").select(F.col("b").alias("a"), F.col("_least").alias("b"))
            .union(lowest).where("a <> b").distinct(), f"{name}-{step}")
        ws.drop(f"{name}-{step - 1}", *(f"{name}-{step}-{part}" for part in ("least", "large", "lowest")))
        found = after.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        current = after
        if found == state:
            break
        state = found
    return (current.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(current.select("b", "b").distinct()))
