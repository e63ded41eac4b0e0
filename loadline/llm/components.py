"""Connected components of a graph that no machine holds whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadline.llm.storage import staged


def _with_least(edges: DataFrame) -> DataFrame:
    """Each edge (node, other) with the least neighbour of ``node``; the minimum is taken before the shuffle."""
    return edges.join(edges.groupBy("node").agg(F.min("other").alias("least")), "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """The least id of each node's component, for nodes with an edge: ``node`` and ``component``.

    ``edges`` has two id columns, ``node`` and ``other``. Larger and then smaller
    neighbours are tied to the least one in turn until only stars are left; every
    round is written to shared storage, so a lost executor repeats one round at most.
    """
    pair = edges.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).where("node != other").distinct()
    current, before = staged(pair, "components"), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return current.withColumnRenamed("other", "component")
        before = state
        both = current.union(current.select("other", "node"))
        large = _with_least(both).where("other > node").select(F.col("other").alias("node"), F.least("least", "node").alias("other")).distinct()
        small = _with_least(large)
        tied = small.select("node", F.col("least").alias("other")).union(small.where("other != least").select("other", "least"))
        current = staged(tied.distinct(), "components")
