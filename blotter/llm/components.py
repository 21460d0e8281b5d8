"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links(a, b)``; the component is its smallest id.

    Each round replaces links by links to the smallest neighbour, first towards
    larger ids and then towards smaller ones, which at least halves long chains.
    Hubs are only ever reduced by a grouped minimum and an equi-join, so one id
    with very many links is combined within tasks and split by adaptive joins.
    Every round is written to the checkpoint folder, so a lost executor costs
    one round at most. Links with a null end and links of an id to itself are
    left out.
    """
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct().checkpoint()
    before = _digest(edges)
    while before[0]:
        both = edges.union(edges.select("low", "high")).toDF("id", "other")
        least = both.groupBy("id").agg(F.min("other").alias("least")).select("id", F.least("id", "least").alias("least"))
        outward = both.filter("other > id").join(least, "id").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        least = outward.groupBy("high").agg(F.min("low").alias("least"))
        inward = outward.join(least, "high").filter("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = inward.union(least.select("high", F.col("least").alias("low"))).distinct().checkpoint()
        after = _digest(edges)
        if after == before:
            break
        before = after
    members = edges.select(F.col("high").alias("id"), F.col("low").alias("component"))
    return members.union(edges.select("low", "low").distinct())


def _digest(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("high", "low")).alias("x")).first()
    return row.n, row.x
