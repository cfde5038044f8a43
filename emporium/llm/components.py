"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.storage import stored


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("up", "down").cast("decimal(38,0)"))).first())


def component_labels(links: DataFrame) -> DataFrame:
    """(a, b) -> (node, label): the smallest node of the component, for all nodes but that one.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller ones. The number of rounds grows
    with the logarithm of the longest path, and links never exceed their first number.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("up"), F.least("a", "b").alias("down"))
                   .distinct(), "edges")
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select(F.col("down").alias("up"), F.col("up").alias("down")))
        low = both.groupBy("up").agg(F.min("down").alias("low")).select("up", F.least("up", "low").alias("low"))
        edges = stored(both.where("down > up").join(low, "up")
                       .select(F.col("down").alias("up"), F.col("low").alias("down")).distinct(), "edges")
        low = edges.groupBy("up").agg(F.min("down").alias("low"))
        handed = edges.join(low, "up").where("down <> low").select(F.col("down").alias("up"), F.col("low").alias("down"))
        edges = stored(handed.union(low.select("up", F.col("low").alias("down"))).distinct(), "edges")
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("up").alias("node"), F.col("down").alias("label"))
